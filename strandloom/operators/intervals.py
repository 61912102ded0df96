"""Interval arithmetic on `reference_name`, `start` and `end`.

No step processes a whole reference in one task or compares all of its intervals pairwise, and a chromosome-length
interval costs no more than a short one. Features without a reference or a valid span are ignored.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    call_function,
    col,
    collect_set,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from strandloom.distributed.running import (
    max_before,
    min_after,
    sum_before,
    with_running,
)
from strandloom.distributed.skew import salted_join
from strandloom.functions.spans import has_valid_span, span_length
from strandloom.storage.scratch import materialize

_SPAN_COLUMNS = ["start", "end", "reference_name"]

# Cell width grows by a factor of 2 ** _LEVEL_BITS from one grid level to the next.
_LEVEL_BITS = 3


def _cell_index(position: Column, level: Column) -> Column:
    """Return the index of the cell of width 2 ** level that contains `position`."""
    return call_function("shiftright", position, level)


def _floor_log2(number: Column) -> Column:
    return length(F.bin(number)) - 1


def join_containing(
    points: DataFrame,
    position: str,
    intervals: DataFrame,
    start: str = "start",
    end: str = "end",
) -> DataFrame:
    """Join each point to every interval on the same reference that contains its `position`.

    Each interval is binned at the grid level whose cell width is close to its length, and each point probes one cell
    per level in use (at most 21). `reference_name` must be the only column the two DataFrames have in common.
    """
    pos_col = col(position)
    start_col = col(start)
    end_col = col(end)
    level = col("level")
    length_bits = least(_floor_log2(end_col - start_col) + 1, lit(62))
    with_level = intervals.withColumn("level", length_bits - length_bits % _LEVEL_BITS)
    levels = with_level.agg(collect_set(level)).first()[0]
    binned = with_level.withColumn(
        "cell",
        explode(
            sequence(_cell_index(start_col, level), _cell_index(end_col - 1, level))
        ),
    )
    probes = points.withColumn("level", explode(lit(levels or [0]))).withColumn(
        "cell", _cell_index(pos_col, level)
    )
    joined = salted_join(probes, binned, ["reference_name", "level", "cell"])
    return joined.where((start_col <= pos_col) & (pos_col < end_col)).drop(
        "level", "cell"
    )


def _add_other_prefix(spans: DataFrame) -> DataFrame:
    return spans.withColumnsRenamed(
        {name: f"other_{name}" for name in spans.columns if name != "reference_name"}
    )


def join_overlapping(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each pair of overlapping spans once, with the columns of `right` prefixed with `other_`.

    Two spans overlap only if one contains the start of the other, so this reduces to two point-in-interval joins.
    """
    right = _add_other_prefix(right)
    starting_in_left = join_containing(right, "other_start", left)
    starting_in_right = join_containing(
        left, "start", right, "other_start", "other_end"
    )
    return starting_in_left.unionByName(
        starting_in_right.where(col("other_start") < col("start"))
    )


def find_feature_overlaps(features: DataFrame) -> DataFrame:
    """Return each pair of overlapping features once. `same_strand` is null unless both features are stranded."""
    is_forward = when(
        col("strand").isin("FORWARD", "REVERSE"), col("strand") == "FORWARD"
    )
    spans = features.where(has_valid_span()).select(
        "feature_id", *_SPAN_COLUMNS, is_forward.alias("forward")
    )
    ids = col("feature_id"), col("other_feature_id")
    pairs = join_containing(_add_other_prefix(spans), "other_start", spans)
    return pairs.where((col("start") < col("other_start")) | (ids[0] < ids[1])).select(
        least(*ids).alias("left_id"),
        greatest(*ids).alias("right_id"),
        "reference_name",
        (least("end", "other_end") - col("other_start")).alias("overlap_length"),
        (col("forward") == col("other_forward")).alias("same_strand"),
    )


def compute_coverage(
    spans: DataFrame, by: Sequence[str] = ("reference_name",)
) -> DataFrame:
    """Return the maximal runs of constant, non-zero coverage `depth` within each `by` group."""
    start, end = col("start"), col("end")
    events = array(
        *(
            struct(pos.alias("at"), lit(delta).alias("step"))
            for pos, delta in ((start, 1), (end, -1))
        )
    )
    depth_changes = (
        spans.where(start < end)
        .dropna(subset=list(by))
        .select(*by, inline(events))
        .groupBy(*by, "at")
        .agg(F.sum("step").alias("step"))
        .where(col("step") != 0)
    )
    runs = with_running(
        depth_changes, by, "at", depth_before=sum_before("step"), end=min_after("at")
    )
    depth = col("depth_before") + col("step")
    return runs.where(depth > 0).select(
        *by, col("at").alias("start"), "end", depth.alias("depth")
    )


def _explode_tree_cells(spans: DataFrame, is_target: bool, max_level: int) -> DataFrame:
    """Explode each span into the segment tree cells that tile it and, up to `max_level`, those containing its start.

    Two spans overlap if and only if a tiling cell of one contains the start of the other. `tiles_target` indicates
    whether the target is the tiled side of a match in that cell. Positions are 1-based here, so the first cell of a
    level never tiles a span, and a start can be omitted on the levels where it falls in that cell.
    """
    level = col("level")
    first_position = col("start") + 1
    last_position = col("end")
    width = call_function("shiftleft", lit(1).cast("long"), level)
    first_cell = _cell_index(first_position - 1, level) + 1
    last_cell = _cell_index(last_position - width + 1, level)
    # A fully covered cell is a tiling cell only if the span does not also cover its parent.
    cells = array(
        when(level <= col("highest_start"), _cell_index(first_position, level)),
        when((first_cell <= last_cell) & (first_cell % 2 == 1), first_cell),
        when((first_cell <= last_cell) & (last_cell % 2 == 0), last_cell),
    )
    return (
        spans.withColumn(
            "highest_start", least(_floor_log2(first_position), lit(max_level))
        )
        .withColumn(
            "level",
            explode(
                sequence(lit(0), greatest(_floor_log2(span_length()), "highest_start"))
            ),
        )
        .select("*", posexplode(cells).alias("kind", "cell"))
        .where(col("cell").isNotNull())
        .withColumn("tiles_target", (col("kind") > 0) == is_target)
    )


def _find_overlapping_targets(queries: DataFrame, targets: DataFrame) -> DataFrame:
    """Return a few overlapping targets per query span, including the lowest id, without enumerating all pairs."""
    max_length = (
        queries.union(targets.select(*_SPAN_COLUMNS))
        .agg(F.max(span_length()))
        .first()[0]
        or 1
    )
    max_level = max_length.bit_length() - 1
    join_keys = ["cell", "level", "tiles_target", "reference_name"]
    min_ids = (
        _explode_tree_cells(targets, True, max_level)
        .groupBy(*join_keys)
        .agg(F.min("target_id").alias("target_id"))
    )
    joined = salted_join(
        _explode_tree_cells(queries, False, max_level), min_ids, join_keys
    )
    return joined.select(
        *_SPAN_COLUMNS, lit(0).cast("long").alias("distance"), "target_id"
    )


def _find_flanking_targets(queries: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the nearest target on each side of each query span's start, breaking ties by lowest id."""
    start = col("start")
    end = col("end")
    target_id = col("target_id")
    event_dfs = [
        queries.select("reference_name", start.alias("at"), lit(True).alias("asked")),
        targets.select(
            "reference_name",
            start.alias("at"),
            struct(start, target_id).alias("starting"),
        ),
        targets.select(
            "reference_name",
            (end - 1).alias("at"),
            struct(end, bitwise_not(target_id), target_id).alias("ending"),
        ),
    ]
    positions = (
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), event_dfs)
        .groupBy("at", "reference_name")
        .agg(
            F.max("asked").alias("asked"),
            F.max("ending").alias("ending"),
            F.min("starting").alias("starting"),
        )
    )
    flanks = with_running(
        positions,
        ["reference_name"],
        "at",
        before=max_before("ending"),
        after=min_after("starting"),
    )
    flanks = flanks.where("asked").select(
        "reference_name", col("at").alias("start"), "before", "after"
    )

    def build_candidate(gap: Column, side: str) -> Column:
        distance = when(gap < 0, 0).otherwise(gap + 1)
        return struct(
            distance.alias("distance"), col(side)["target_id"].alias("target_id")
        )

    candidates = array(
        build_candidate(start - col("before.end"), "before"),
        build_candidate(col("after.start") - end, "after"),
    )
    return salted_join(queries, flanks, ["start", "reference_name"]).select(
        *_SPAN_COLUMNS, inline(candidates)
    )


def find_nearest_features(queries: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the nearest target feature on the same reference for each query feature, breaking ties by lowest id.

    `distance` is 0 for overlapping spans and 1 for adjacent ones. If the reference has no targets, `target_id`,
    `target_name` and `distance` are null. Identical spans are deduplicated before the search.
    """
    queries = queries.where(has_valid_span())
    targets = targets.where(has_valid_span())
    query_spans = queries.select(*_SPAN_COLUMNS).distinct()
    target_spans = targets.groupBy(*_SPAN_COLUMNS).agg(
        F.min("feature_id").alias("target_id")
    )
    candidates = _find_overlapping_targets(query_spans, target_spans).union(
        _find_flanking_targets(query_spans, target_spans)
    )
    best = F.min(when(col("distance").isNotNull(), struct("distance", "target_id")))
    nearest = materialize(
        candidates.groupBy(*_SPAN_COLUMNS)
        .agg(best.alias("best"))
        .select(*_SPAN_COLUMNS, "best.*"),
        "nearest",
    )
    target_names = targets.select("feature_id", "name").toDF("target_id", "target_name")
    nearest_with_names = salted_join(nearest, target_names, ["target_id"], "left")
    result = salted_join(
        queries.select("feature_id", *_SPAN_COLUMNS),
        nearest_with_names,
        _SPAN_COLUMNS,
        "left",
    )
    return result.select("feature_id", "target_id", "target_name", "distance")
