"""Homomorphic fingerprints of the multiset of a text's paragraphs (Bellare and Micciancio 1997).

Each paragraph is hashed to a wide vector, and the fingerprint is the lane-wise sum of those vectors modulo 2 ** 32.
Fingerprints are therefore order-independent and can be updated incrementally: add or subtract a paragraph's vector
without reading the rest of the text. The hashed values are small and zero-centered, so the sum is also a random
projection that can estimate the overlap between two texts. Fingerprints resist accidental collisions, not adversarial
ones. Everything is implemented with native column expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    col,
    collect_list,
    flatten,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from strandloom.llm.columns import null_to_empty

# Each paragraph gets N_HASHES independent 64-bit hashes, each expanded into LANES_PER_HASH lanes.
N_HASHES = 4
LANES_PER_HASH = 32
N_LANES = N_HASHES * LANES_PER_HASH

# A lane can sum a million identical paragraphs before overflowing, which breaks similarity estimates but not equality.
VALUE_BITS = 12


def _wrap_to_int32(total: Column) -> Column:
    """Reduce a long modulo 2 ** 32 to a signed int."""
    return shiftright(shiftleft(total, 32), 32).cast("int")


def fingerprint(text: Column | str, separator: str = "\n") -> Column:
    """Compute a fingerprint as an array of `N_LANES` ints, splitting paragraphs on the regex `separator`.

    Empty paragraphs are ignored, so null or empty text gives all zeros. Duplicate paragraphs count once per occurrence.
    """
    paragraphs = array_remove(split(null_to_empty(text), separator), "")

    def hash_paragraphs(seed: Column) -> Column:
        return transform(paragraphs, lambda paragraph: xxhash64(seed, paragraph))

    def compute_lanes(paragraph_hashes: Column) -> Column:
        def sum_lane(lane: Column) -> Column:
            def accumulate(total: Column, paragraph_hash: Column) -> Column:
                return total + shiftright(
                    xxhash64(paragraph_hash.bitwiseXOR(lane)), 64 - VALUE_BITS
                ).bitwiseOR(1)

            return aggregate(
                paragraph_hashes, lit(0).cast("long"), accumulate, _wrap_to_int32
            )

        return transform(sequence(lit(1).cast("long"), lit(LANES_PER_HASH)), sum_lane)

    return flatten(
        transform(
            transform(sequence(lit(1), lit(N_HASHES)), hash_paragraphs), compute_lanes
        )
    )


def add_fingerprint(base: Column | str, delta: Column | str) -> Column:
    """Update `base` for paragraphs inserted anywhere, given their fingerprint `delta`. Null if either input is null."""
    return zip_with(
        base, delta, lambda left, right: _wrap_to_int32(left.cast("long") + right)
    )


def subtract_fingerprint(base: Column | str, delta: Column | str) -> Column:
    """Update `base` for deleted paragraphs, given their fingerprint `delta`. Null if either input is null."""
    return zip_with(
        base, delta, lambda left, right: _wrap_to_int32(left.cast("long") - right)
    )


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' paragraphs, with an error of about 0.05.

    Returns 1 if and only if the fingerprints are equal, as for two empty texts, and null if either is null.
    Only whole paragraphs match, so a single-paragraph text is no more similar to an edited copy than to any other text.
    Use `separator` to split such texts into sentences or words when fingerprinting them.
    """

    def accumulate(acc: Column, pair: Column) -> Column:
        return array(
            acc[0] + pair[0] * pair[1],
            acc[1] + (pair[0] - pair[1]) * (pair[0] - pair[1]),
        )

    def compute_tanimoto(acc: Column) -> Column:
        dot_product = greatest(acc[0], lit(0.0))
        squared_distance = acc[1]
        return when(squared_distance == 0, 1.0).otherwise(
            dot_product / (dot_product + squared_distance)
        )

    pairs = zip_with(
        left, right, lambda x, y: array(x.cast("double"), y.cast("double"))
    )
    return aggregate(pairs, array(lit(0.0), lit(0.0)), accumulate, compute_tanimoto)


def fingerprint_to_hex(lanes: Column | str) -> Column:
    """Format a fingerprint as a hexadecimal string with eight digits per lane."""
    return array_join(
        transform(lanes, lambda lane: F.right(F.hex(lane + (1 << 33)), lit(8))), ""
    )


def with_fingerprints(documents_df: DataFrame, separator: str = "\n") -> DataFrame:
    """Add a `fingerprint` of each `text`. Null or empty text gives all zeros, and duplicate rows get equal values."""
    return documents_df.withColumn("fingerprint", fingerprint("text", separator))


def aggregate_fingerprints(fingerprints_df: DataFrame, key: str) -> DataFrame:
    """Compute the combined `fingerprint` for each value of `key`, such as a source. Null keys form their own group.

    Useful for comparing two copies of a corpus. Partial aggregation before the shuffle avoids skew from large groups.
    """
    lanes_df = fingerprints_df.select(
        col(key).alias("key"), posexplode("fingerprint").alias("lane", "value")
    )
    total = _wrap_to_int32(
        pmod(F.sum(col("value").cast("decimal(10)")), lit(1 << 32)).cast("long")
    )
    totals_df = lanes_df.groupBy("key", "lane").agg(total.alias("total"))
    ordered_totals = sort_array(collect_list(struct("lane", "total")))["total"]
    return (
        totals_df.groupBy("key")
        .agg(ordered_totals.alias("fingerprint"))
        .toDF(key, "fingerprint")
    )
