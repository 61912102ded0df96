"""Split long sequences into tiles to distribute the work, so that no single task processes a whole chromosome."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    substr,
    when,
)

from strandloom.distributed.skew import salted_join
from strandloom.functions.text import char_count, chunks
from strandloom.session import get_shuffle_partitions

# Tile width for sequence scans. A multiple of 3, so a codon has the same frame in its tile as in its sequence.
TILE_WIDTH = 48_000

# Tile width for span lookups. Kept small because each lookup scans its tile.
LOOKUP_TILE_WIDTH = 2_048


def cut(sequences: DataFrame, width: int, overlap: int = 0) -> DataFrame:
    """Return one row per tile, replacing `sequence` with `tile_start`, `tile` and the sequence's `total_length`.

    Tiles start every `width` characters and extend `overlap` characters into the next tile. Empty and null sequences
    produce no rows.
    """
    passthrough_columns = [name for name in sequences.columns if name != "sequence"]
    with_length = sequences.withColumn("total_length", char_count("sequence"))
    # Referencing the length here makes Spark compute it once per sequence rather than once per tile.
    tiles = when(col("total_length") > 0, chunks("sequence", width, overlap))
    return with_length.select(
        *passthrough_columns, "total_length", posexplode(tiles).alias("tile_no", "tile")
    ).select(
        *passthrough_columns,
        "total_length",
        (col("tile_no").cast("long") * width).alias("tile_start"),
        "tile",
    )


def split_for_scan(sequences: DataFrame, overlap: int = 0) -> DataFrame:
    """Apply `cut` with `TILE_WIDTH`, for callers that repartition the tiles themselves."""
    return cut(sequences, TILE_WIDTH, overlap)


def split_and_repartition(
    sequences: DataFrame, overlap: int = 0, width: int | None = None
) -> DataFrame:
    """Apply `cut` and repartition the tiles evenly. Input rows must be keyed by `sequence_id`."""
    tiles = cut(sequences, width or TILE_WIDTH, overlap)
    return tiles.repartition(
        get_shuffle_partitions(sequences.sparkSession), "sequence_id", "tile_start"
    )


def with_residues(
    spans: DataFrame, sequences: DataFrame, may_pile_up: bool = True
) -> DataFrame:
    """Add the `residues` of each span: the characters from `start` up to `end` of sequence `sequence_id`.

    Spans are joined only to the tiles they overlap, so no sequence is copied per span. The rows of `spans` must be
    distinct, non-empty and within the bounds of their sequence. Pass `may_pile_up=False` to skip skew detection when
    no tile can match a very large number of spans.
    """
    width = LOOKUP_TILE_WIDTH
    start = col("start")
    end = col("end")
    tile_start = col("tile_start")
    join_keys = ["sequence_id", "tile_start"]
    span_tiles = spans.withColumn(
        "tile_start", explode(sequence(start - start % width, end - 1, lit(width)))
    )
    tiles = cut(sequences.select("sequence_id", "sequence"), width).select(
        *join_keys, "tile"
    )
    joined = (
        salted_join(span_tiles, tiles, join_keys)
        if may_pile_up
        else span_tiles.join(tiles.hint("merge"), join_keys)
    )
    piece_start = greatest(start, tile_start)
    piece = substr(
        "tile",
        (piece_start - tile_start + 1).cast("int"),
        least(end - piece_start, lit(width)).cast("int"),
    )
    sorted_pieces = sort_array(collect_list(struct("tile_start", "piece")))["piece"]
    return (
        joined.withColumn("piece", piece)
        .groupBy(*spans.columns)
        .agg(array_join(sorted_pieces, "").alias("residues"))
    )
