"""Parse names and descriptions from header lines, and build header lines from them."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    left,
    length,
    lit,
    nullif,
    regexp_replace,
    split_part,
    substr,
    substring_index,
    when,
)

from strandloom.functions.text import first_word, trim_blanks

# A database-style identifier: [gi|number|]database|accession|entry name
DATABASE_ID_PATTERN = r"\A(?:gi\|[0-9]+\|)?[^|]+\|[^|]+\|[^|]*\z"


def read_name(header: Column | str) -> Column:
    """Return the FASTQ header up to its first space. Unlike in FASTA, a tab does not end the name."""
    return substring_index(header, " ", 1)


def parse_mate_number(name: Column) -> Column:
    """Return 1 or 2 for a read name ending in /1 or /2, and null otherwise."""
    return when(name.endswith("/1"), 1).when(name.endswith("/2"), 2)


def parse_template_name(name: Column) -> Column:
    """Strip the /1 or /2 suffix from a read name to get the template name shared by both mates."""
    return left(name, length(name) - 2)


def parse_entry_name(header: Column) -> Column:
    """Return the entry name of a database-style FASTA header, falling back to its unversioned accession.

    For any other header, return the first word.
    """
    identifier = first_word(header)
    entry_name = substring_index(identifier, "|", -1)
    accession = regexp_replace(
        split_part(identifier, lit("|"), lit(-2)), r"\.[0-9]+\z", ""
    )
    return (
        when(~identifier.rlike(DATABASE_ID_PATTERN), identifier)
        .when(entry_name != "", entry_name)
        .otherwise(accession)
    )


def parse_entry_description(header: Column) -> Column:
    """Return the text after the first word of a FASTA header, or null if there is none."""
    description = substr(header, length(first_word(header)) + 1)
    return nullif(trim_blanks(description), lit(""))


def joined_header(name: Column, description: Column) -> Column:
    """Join the name and description with a space, skipping nulls. Returns null if both are null."""
    return coalesce(concat(name, lit(" "), description), name, description)


def merged_header(name: Column, description: Column) -> Column:
    """Like `joined_header`, but return only the description if its first word is already the name."""
    return when(first_word(description) == name, description).otherwise(
        joined_header(name, description)
    )
