"""Sanger (Phred+33) quality strings, where each base's score is its character's ASCII code minus 33."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, length, lit, octet_length, rtrim

from strandloom.functions.vectorized import Texts, apply_text_kernel

SANGER_OFFSET = 33
MAX_QUALITY = 93


def is_sanger(quality: Column) -> Column:
    """Return whether every character is in the ASCII range 33 to 126."""
    return quality.rlike(r"\A[!-~]*\z")


def is_valid_read(sequence: Column, quality: Column) -> Column:
    """Return whether a read is non-empty and has a valid quality score for each base. Never returns null."""
    is_valid = (
        (sequence != "")
        & (length(sequence) == octet_length(quality))
        & is_sanger(quality)
    )
    return coalesce(is_valid, lit(False))


def trim_low_quality_tail(quality: Column, min_quality: int) -> Column:
    """Trim trailing scores below `min_quality` from the quality string."""
    return rtrim(
        quality,
        lit("".join(chr(SANGER_OFFSET + score) for score in range(min_quality))),
    )


def quality_totals(quality: Column | str) -> Column:
    """Return a struct of `total`, the sum of the quality scores, and `n_q30`, the number of scores of at least 30.

    Invalid quality characters and null inputs count as zero.
    """

    def compute_totals(texts: Texts) -> pa.Array:
        scores = texts.chars - np.uint8(SANGER_OFFSET)
        scores[scores > MAX_QUALITY] = 0
        return pa.StructArray.from_arrays(
            [texts.sums(scores), texts.sums(scores >= 30)], ["total", "n_q30"]
        )

    return apply_text_kernel(compute_totals, "struct<total:long,n_q30:long>", quality)
