"""Tiled, case-insensitive scans over DNA sequences with `sequence_id` and `sequence` columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    posexplode,
    rtrim,
    try_divide,
    when,
)

from strandloom.functions.alphabets import reverse_complement
from strandloom.functions.codons import STOP, find_stop_to_stop_runs, translate
from strandloom.functions.motifs import find_motif_matches
from strandloom.functions.text import ascii_upper, chunks, count_occurrences
from strandloom.operators import tiles as tiling


def _strand(is_reverse: Column) -> Column:
    return when(is_reverse, "REVERSE").otherwise("FORWARD").alias("strand")


def compute_gc_windows(
    sequences: DataFrame, width: int = 200, step: int = 100
) -> DataFrame:
    """Compute GC content in sliding windows, and the cumulative GC skew (G minus C) up to each window's end.

    `n_called` counts a window's A, C, G and T bases. The skew is summed within each tile and then across tiles.
    """
    if not 0 < step <= width:
        raise ValueError(
            f"step must be between 1 and the width, got {step} and {width}"
        )
    tile_width = max(tiling.TILE_WIDTH // step, 1) * step
    tile_key = ["sequence_id", "tile_start"]
    tiles = tiling.split_and_repartition(
        sequences.select("sequence_id", "sequence"), width - step, tile_width
    )
    tiles = tiles.select(*tile_key, ascii_upper("tile").alias("tile"))

    def gc_skew(text: Column) -> Column:
        return count_occurrences(text, "G") - count_occurrences(text, "C")

    def sum_preceding(value: Column, window_spec) -> Column:
        return coalesce(
            F.sum(value).over(window_spec.rowsBetween(Window.unboundedPreceding, -1)),
            lit(0),
        )

    sequence_window = Window.partitionBy("sequence_id").orderBy("tile_start")
    tile_skews = tiles.select(
        *tile_key, gc_skew(left("tile", lit(tile_width))).alias("skew")
    ).select(
        *tile_key, sum_preceding(col("skew"), sequence_window).alias("skew_before_tile")
    )
    text = col("text")
    start = col("tile_start") + col("window_no") * step
    windows = (
        tiles.select(
            *tile_key,
            posexplode(chunks("tile", step, width - step)).alias("window_no", "text"),
        )
        .where(col("window_no") < tile_width // step)
        .select(
            *tile_key,
            start.alias("start"),
            (start + length(text)).alias("end"),
            *(
                count_occurrences(text, bases).alias(f"n_{bases.lower()}")
                for bases in ("G", "C", "AT")
            ),
            gc_skew(left(text, lit(step))).alias("step_skew"),
        )
    )
    n_gc = col("n_g") + col("n_c")
    skew_in_tile = sum_preceding(
        col("step_skew"), Window.partitionBy(*tile_key).orderBy("start")
    )
    return windows.join(tile_skews, tile_key).select(
        "sequence_id",
        "start",
        "end",
        (n_gc + col("n_at")).alias("n_called"),
        try_divide(n_gc, n_gc + col("n_at")).alias("gc_fraction"),
        (col("skew_before_tile") + skew_in_tile + col("n_g") - col("n_c")).alias(
            "cumulative_skew"
        ),
    )


def find_motif_sites(sequences: DataFrame, motifs: Sequence[str]) -> DataFrame:
    """Find all sites of the IUPAC `motifs` on both strands, with spans in forward-strand coordinates.

    Overlapping sites are all reported, and a palindromic site is reported once per strand.
    """
    motifs = list(dict.fromkeys(motifs))
    tiles = tiling.split_and_repartition(
        sequences.select("sequence_id", "sequence"), overlap=max(map(len, motifs)) - 1
    )
    sites = tiles.select(
        "sequence_id", "tile_start", find_motif_matches("tile", motifs).alias("sites")
    )
    start = col("tile_start") + col("offset")
    return (
        sites.select("sequence_id", "tile_start", inline("sites"))
        .where(col("offset") < tiling.TILE_WIDTH)
        .select(
            "sequence_id",
            "motif",
            start.alias("start"),
            (start + length("motif")).alias("end"),
            _strand(col("reverse")),
        )
    )


def find_open_reading_frames(sequences: DataFrame, min_length: int = 150) -> DataFrame:
    """Find and translate open reading frames (ORFs) of at least `min_length` bases in all six frames.

    An ORF runs from the first ATG after a stop codon, or after the start of the frame, to the next stop codon. Its
    span is in forward-strand coordinates and includes that stop codon; the protein excludes it.
    """
    tiles = tiling.split_and_repartition(
        sequences.select("sequence_id", "sequence"), overlap=2
    )
    runs = tiles.select(
        "sequence_id",
        "tile_start",
        find_stop_to_stop_runs("tile", min_length).alias("runs"),
    )
    runs = runs.select("sequence_id", "tile_start", inline("runs"))

    # Codon positions increase along their own strand, so reverse-strand positions are negative.
    def to_strand_position(offset_column: str) -> Column:
        position = when(col(offset_column) >= 0, col("tile_start") + col(offset_column))
        return (
            when(col("reverse"), -position - 3).otherwise(position).alias(offset_column)
        )

    # Runs contained in one tile are partitioned by tile. Only boundary runs, two per frame, are merged across tiles.
    partition_keys = ["sequence_id", "reverse", "frame", "enclosing_tile"]
    runs = runs.withColumn(
        "enclosing_tile", when(col("enclosed"), col("tile_start"))
    ).select(
        *partition_keys, to_strand_position("first_start"), to_strand_position("stop")
    )
    descending_window = Window.partitionBy(*partition_keys).orderBy(
        coalesce("first_start", "stop").desc()
    )
    orfs = (
        runs.withColumn("stop", F.min("stop").over(descending_window))
        .groupBy(*partition_keys, "stop")
        .agg(F.min("first_start").alias("first_start"))
        .where(col("stop") + 3 - col("first_start") >= min_length)
    )
    bounds = [F.abs("first_start"), F.abs(col("stop") + 3)]
    spans = orfs.select(
        "sequence_id",
        "reverse",
        least(*bounds).alias("start"),
        greatest(*bounds).alias("end"),
    )
    coding_sequence = when(col("reverse"), reverse_complement("residues")).otherwise(
        col("residues")
    )
    return tiling.with_residues(spans, sequences, may_pile_up=False).select(
        "sequence_id",
        _strand(col("reverse")),
        "start",
        "end",
        rtrim(translate(coding_sequence), lit(STOP)).alias("protein"),
    )
