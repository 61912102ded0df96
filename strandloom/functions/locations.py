"""Parse GenBank and EMBL feature locations, such as `complement(join(<3..9,X1.1:20..>31))`.

All functions expect a location with spaces and tabs removed.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    greatest,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    when,
)

ACCESSION_PREFIX_PATTERN = r"[A-Za-z0-9_.]*+:"
COMPLEMENT_PREFIX = "complement("


def parse_positions(location: Column) -> Column:
    """Return all 1-based positions in a location, ignoring digits that are part of an accession."""
    without_accessions = when(
        location.contains(":"), regexp_replace(location, ACCESSION_PREFIX_PATTERN, "")
    ).otherwise(location)
    positions = regexp_extract_all(without_accessions, lit("[0-9]+"), 0)
    return positions.try_cast("array<long>")


def count_segments(location: Column) -> Column:
    return (
        octet_length(location) - octet_length(replace(location, lit(","))) + 1
    ).cast("long")


def _infer_strand_from_segments(location: Column) -> Column:
    """Infer the strand by folding over the parenthesis and segment tokens.

    `depth` counts the open parentheses, starting from the outermost complement.
    """

    def make_state(depth: Column, inside: Column, outside: Column) -> Column:
        return struct(
            depth.alias("depth"), inside.alias("inside"), outside.alias("outside")
        )

    def update_state(acc: Column, token: Column) -> Column:
        in_complement = acc.depth > 0
        next_depth = when(
            in_complement | token.endswith(COMPLEMENT_PREFIX), acc.depth + 1
        ).otherwise(0)
        return (
            when(token.endswith("("), make_state(next_depth, acc.inside, acc.outside))
            .when(
                token == ")",
                make_state(greatest(acc.depth - 1, lit(0)), acc.inside, acc.outside),
            )
            .otherwise(
                make_state(
                    acc.depth, acc.inside | in_complement, acc.outside | ~in_complement
                )
            )
        )

    def to_strand(acc: Column) -> Column:
        return (
            when(~acc.inside, "FORWARD")
            .when(~acc.outside, "REVERSE")
            .otherwise("INDEPENDENT")
        )

    tokens = regexp_extract_all(location, lit(r"[^(),]*+\(|\)|(?<![^(,])[^(),]++"), 0)
    return aggregate(
        tokens, make_state(lit(0), lit(False), lit(False)), update_state, to_strand
    )


def parse_strand(location: Column) -> Column:
    """Return REVERSE if every segment is inside a complement, FORWARD if none is, and INDEPENDENT otherwise."""
    return (
        when(~location.contains(COMPLEMENT_PREFIX), "FORWARD")
        .when(~location.contains(","), "REVERSE")
        .otherwise(_infer_strand_from_segments(location))
    )
