"""Repair conversation structure so that user and assistant turns alternate after an optional system turn.

Rows are range-partitioned and sorted, which spreads long conversations across tasks, then split into *segments* of
bounded size. Edit planning uses only a one-character code per row. Each segment is reduced to its cheapest transitions
between four states. These determine the state of the conversation's minimum-cost path at each segment boundary, after
which each segment computes its edit script independently.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import cache
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    element_at,
    inline,
    lag,
    left,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    right,
    rtrim,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    struct,
    translate,
    try_subtract,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from strandloom.functions.text import digest
from strandloom.llm.columns import null_to_empty
from strandloom.llm.turn_edits import (
    DOOMED,
    END,
    EditCosts,
    TurnEditPlanner,
    Transition,
)
from strandloom.storage.scratch import materialize

# A segment has at most 2 ** STRETCH_BITS rows. This setting does not affect the results.
STRETCH_BITS = 12

# Ties on turn and role are broken by a text prefix of this length, then by a hash of the full text.
_SORT_PREFIX_CHARS = 64

_WHITESPACE = " \t\n\x0b\x0c\r"
_DEFECT_TYPES = ("blank", "duplicate", "truncated")
_STEP_SCHEMA = "array<struct<source:int,target:int,cost:long,label:int>>"
_EDIT_SCRIPT_SCHEMA = (
    "struct<cost:long,audit:string,turns:array<struct<row:int,edit:string,due:string>>>"
)


class RepairResult(NamedTuple):
    """The repaired turns and a per-conversation report.

    `turns` has `conv_id`, `turn` (consecutive from 0), `role`, `text`, `edit` and `original_turn`.

    `report` has one row per `conv_id`, with counts of `gaps` in the turn numbers, `blank`, `duplicate` and `truncated`
    rows, and `illegal` pairs of adjacent roles, plus the repair's `cost` and `audit` trail (one letter per edit).
    """

    turns: DataFrame
    report: DataFrame


def _apply_row_udf(
    func: Callable, return_type: str, *columns: Column | str, remember: bool = False
) -> Column:
    """Apply a lightweight row function as an Arrow UDF. If `remember` is set, memoize it within each batch."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_to_batch(*arrays: pa.Array) -> pa.Array:
        results = map(
            cache(func) if remember else func, *(array.to_pylist() for array in arrays)
        )
        return pa.array(list(results), arrow_type)

    return arrow_udf(apply_to_batch, return_type).asNondeterministic()(*columns)


def _assign_positions(turns: DataFrame) -> DataFrame:
    """Add a `place` position that increases through each conversation and is consecutive within a partition."""
    id_cols = [col(name).cast("long").alias(name) for name in ("conv_id", "turn")]
    df = turns.select(
        *id_cols,
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    # Identical rows can go in any order, so salt the range key with the source partition ID to avoid skew.
    df = df.withColumns({"digest": digest("text"), "origin": spark_partition_id()})
    sort_keys = [
        "conv_id",
        "turn",
        "role",
        left("text", lit(_SORT_PREFIX_CHARS)),
        "digest",
    ]
    sorted_df = (
        df.repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .drop("origin")
    )
    return materialize(
        sorted_df.withColumn("place", monotonically_increasing_id()),
        "turns",
        free_shuffles=True,
    )


def _build_segments(positioned_df: DataFrame, planner: TurnEditPlanner) -> DataFrame:
    """Return one row per segment, keyed by `first_place`, with its `codes`, role `initials`, counts and `step`."""
    first_seen_df = positioned_df.groupBy("conv_id", "role", "digest").agg(
        F.min("place").alias("place")
    )
    last_char = col("ending")
    role_initial = col("initial")
    defect = col("fault")
    df = positioned_df.select(
        "conv_id",
        "turn",
        "place",
        right(rtrim("text", lit(_WHITESPACE)), lit(1)).alias("ending"),
        coalesce(
            *(when(col("role").startswith(char), char) for char in "sua"), lit("x")
        ).alias("initial"),
    ).join(first_seen_df.select("place", lit(True).alias("is_first")), "place", "left")
    first_defect = (
        when(last_char == "", "blank")
        .when(col("is_first").isNull(), "duplicate")
        .when(~last_char.isin(*".!?"), "truncated")
    )
    code = when(defect.isNull(), role_initial).when(
        defect == "truncated", translate(role_initial, "suax", "SUAX")
    )
    df = df.withColumn("fault", first_defect).withColumn("code", code.otherwise(DOOMED))
    sorted_rows = sort_array(collect_list(struct("place", "code", "initial")))
    segments_df = df.groupBy(
        "conv_id", shiftright("place", STRETCH_BITS).alias("stretch")
    ).agg(
        F.min("place").alias("first_place"),
        array_join(sorted_rows["code"], "").alias("codes"),
        array_join(sorted_rows["initial"], "").alias("initials"),
        F.min("turn").alias("first_turn"),
        F.max("turn").alias("last_turn"),
        size(collect_set("turn")).alias("n_turns"),
        *(count_if(defect == name).alias(name) for name in _DEFECT_TYPES),
    )
    transitions = _apply_row_udf(planner.reduced, _STEP_SCHEMA, "codes", remember=True)
    return materialize(
        segments_df.withColumn("step", transitions), "stretches", free_shuffles=True
    )


def _compute_edit_scripts(
    segments_df: DataFrame, planner: TurnEditPlanner
) -> DataFrame:
    """Compute each segment's edit script and add the `_EDIT_SCRIPT_SCHEMA` fields as columns."""

    def find_boundary_states(steps: list[list[dict]]) -> list[tuple[int, int]]:
        return planner.crossings(
            [[Transition(**transition) for transition in step] for step in steps]
        )

    sorted_segments = sort_array(collect_list(struct("first_place", "step"))).alias(
        "own"
    )
    states = _apply_row_udf(
        find_boundary_states, "array<struct<entry:int,goal:int>>", "own.step"
    )
    paths_df = (
        segments_df.groupBy("conv_id")
        .agg(sorted_segments)
        .select("own.first_place", states.alias("states"))
    )
    boundaries_df = paths_df.select(
        element_at("first_place", -1).alias("last"),
        inline(arrays_zip("first_place", "states")),
    )
    codes = when(
        col("first_place") == col("last"), concat("codes", lit(END))
    ).otherwise(col("codes"))
    script = _apply_row_udf(
        planner.script,
        _EDIT_SCRIPT_SCHEMA,
        codes,
        "states.entry",
        "states.goal",
        remember=True,
    )
    # Force a sort-merge join: a broadcast would leave all of a conversation's segments in the task that found its path.
    scripts_df = (
        segments_df.drop("step")
        .join(boundaries_df.hint("merge"), "first_place")
        .withColumn("script", script)
    )
    return materialize(
        scripts_df.select("*", "script.*").drop("script"), "scripts", free_shuffles=True
    )


def _apply_edit_scripts(positioned_df: DataFrame, scripts_df: DataFrame) -> DataFrame:
    turn_offset = F.sum(size("turns")).over(
        Window.partitionBy("conv_id").orderBy("first_place")
    ) - size("turns")
    offsets_df = scripts_df.join(
        scripts_df.select("first_place", turn_offset.alias("n_before")).hint("merge"),
        "first_place",
    )
    edits_df = offsets_df.select(
        "first_place", "n_before", posexplode("turns").alias("number", "left")
    ).select(
        (col("first_place") + col("left.row")).alias("place"),
        (col("n_before") + col("number")).alias("new_turn"),
        "left.edit",
        "left.due",
    )
    is_kept = col("edit") == "K"
    is_original = col("edit") != "I"
    return edits_df.join(positioned_df, "place").select(
        "conv_id",
        col("new_turn").alias("turn"),
        when(is_kept, col("role")).otherwise(col("due")).alias("role"),
        when(is_original, col("text")).otherwise("").alias("text"),
        "edit",
        when(is_original, positioned_df["turn"]).alias("original_turn"),
    )


def _build_report(scripts_df: DataFrame) -> DataFrame:
    window = Window.partitionBy("conv_id").orderBy("first_place")
    initials = concat(
        null_to_empty(lag(right("initials", lit(1))).over(window)), "initials"
    )
    overlaps_previous = coalesce(
        lag("last_turn").over(window) == col("first_turn"), lit(False)
    )
    adjusted_df = scripts_df.withColumns(
        {
            "initials": initials,
            "n_turns": col("n_turns") - overlaps_previous.cast("int"),
        }
    )
    gaps = try_subtract(F.max("last_turn"), F.min("first_turn")) - F.sum("n_turns") + 1
    return adjusted_df.groupBy("conv_id").agg(
        when(F.sum("n_turns") > 0, gaps).otherwise(0).alias("gaps"),
        *(F.sum(name).alias(name) for name in _DEFECT_TYPES),
        F.sum(regexp_count("initials", lit("(?!su|ua|au).(?=.)"))).alias("illegal"),
        F.sum("cost").alias("cost"),
        array_join(
            sort_array(collect_list(struct("first_place", "audit")))["audit"], ""
        ).alias("audit"),
    )


def repair_conversations(
    turns: DataFrame, costs: EditCosts | None = None
) -> RepairResult:
    """Apply minimum-cost edits to (`conv_id`, `turn`, `role`, `text`) rows so role initials match `(s?(ua)+)?`.

    Each row is assigned the first defect that applies: blank if its text is empty or only whitespace, duplicate if its
    role and text occur earlier in the conversation, or truncated if it does not end in `.`, `!` or `?`. A row can be
    kept (K), relabeled as user or assistant (R) or deleted (D), and an empty turn can be inserted (I). Blank and
    duplicate rows are always deleted. Cost ties are broken by the lexicographic order of the edit letters. A repair may
    delete every turn.

    Rows are ordered by `turn` (nulls first), then by role and text; repeated rows count as duplicates. Null text is
    blank, and a null role is never kept as is. Rows with a null `conv_id` form one conversation, other columns are
    ignored, and empty input produces empty outputs. `gaps` ignores null turns and is null only on long overflow.
    """
    planner = TurnEditPlanner(costs or EditCosts())
    positioned_df = _assign_positions(turns)
    scripts_df = _compute_edit_scripts(_build_segments(positioned_df, planner), planner)
    return RepairResult(
        _apply_edit_scripts(positioned_df, scripts_df), _build_report(scripts_df)
    )


def hash_transcripts(turns: DataFrame) -> DataFrame:
    """Compute the `sha256` of each conversation's `role:text` lines, ordered by `turn` and joined with newlines.

    SHA-256 cannot be combined from partial results, so each conversation is streamed through it in constant memory.
    """

    def hash_lines(lines: Iterator[tuple[int, bytes]]) -> str:
        hasher = hashlib.sha256(next(lines)[1])
        for _, line in lines:
            hasher.update(b"\n" + line)
        return hasher.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for results in batched(
            (
                (conv_id, hash_lines(lines))
                for conv_id, lines in groupby(rows, itemgetter(0))
            ),
            4096,
        ):
            conv_ids, digests = zip(*results, strict=True)
            yield pa.record_batch(
                {"conv_id": pa.array(conv_ids, pa.int64()), "sha256": pa.array(digests)}
            )

    line = (
        concat(null_to_empty("role"), lit(":"), null_to_empty("text"))
        .cast("binary")
        .alias("line")
    )
    sorted_df = (
        turns.repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn")
        .select("conv_id", line)
    )
    return sorted_df.mapInArrow(hash_partition, "conv_id long, sha256 string")
