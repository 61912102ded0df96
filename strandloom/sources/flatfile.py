"""GenBank and EMBL flat-file readers. The formats use different keywords but share sequence and feature layouts.

A record runs from its marker line to the first line that starts with `//`. It is malformed if it has no name, is
not terminated before the next record or the end of the file, or contains an invalid residue.
"""

from collections.abc import Callable
from dataclasses import dataclass
from string import digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    format_string,
    get,
    lit,
    nullif,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring,
    substring_index,
    when,
)

from strandloom.functions import locations
from strandloom.functions.alphabets import (
    is_valid_sequence,
    alphabet_column,
    normalize_case,
)
from strandloom.functions.text import BLANKS, first_line, trim_blanks
from strandloom.schemas import FEATURES, POSITION_SCHEMA, SEQUENCES_SCHEMA
from strandloom.sources.records import (
    MarkerDelimitedFiles,
    OnMalformed,
    Records,
    select_position_columns,
)
from strandloom.sources.scan import Paths, TextScan, scan_text
from strandloom.validation import Report, Stringency, apply_stringency

END_OF_RECORD = "\n//"
FORMATTING_CHARS = "\n" + BLANKS + digits

# In a feature table the key starts in column 6, and locations and /qualifiers start in column 22.
FEATURE_START = r"\n(?=[^\n]{5}[^ \t\n])"
FIRST_QUALIFIER = r"\n[^\n]{21}/"
MARGINS_AND_WHITESPACE = r"\n[^\n]{0,21}+|[ \t]"


@dataclass(frozen=True)
class Dialect:
    """Keywords and patterns of a flat-file format. The callables extract lines from a record's text."""

    source: str
    marker: str
    name_pattern: str
    residue_keyword: str
    description_lines: Callable[[Column], Column]
    feature_lines: Callable[[Column], Column]


def _extract_section(body: Column, header_pattern: str) -> Column:
    """Extract the text after the first `header_pattern` match at a line start, up to the next unindented line."""
    return regexp_extract(
        body, rf"\n{header_pattern}([^\n]*+(?:\n(?![^ \t\n])[^\n]*+)*+)", 1
    )


def _extract_tagged_lines(body: Column, pattern: str) -> Column:
    """Extract the text that `pattern` captures at the start of each line, one match per output line."""
    return concat(
        lit("\n"), array_join(regexp_extract_all(body, lit(rf"\n{pattern}"), 1), "\n")
    )


GENBANK = Dialect(
    source="GenBank",
    marker="LOCUS",
    name_pattern=r"\A[ \t]*([^ \t]*)",
    residue_keyword="ORIGIN",
    description_lines=lambda body: _extract_section(body, "DEFINITION"),
    feature_lines=lambda body: _extract_section(body, r"FEATURES[^\n]*+"),
)

EMBL = Dialect(
    source="EMBL",
    marker="ID",
    name_pattern=r"\A[ \t]*([^ \t;]*)",
    residue_keyword="SQ",
    description_lines=lambda body: _extract_tagged_lines(body, r"DE([^\n]*)"),
    feature_lines=lambda body: _extract_tagged_lines(body, r"(FT[^\n]*)"),
)


def flat_files(
    scan: TextScan, dialect: Dialect, alphabet: str | Column
) -> MarkerDelimitedFiles:
    """Return the files of a scan, whose records use the sequences schema plus a raw `feature_table` text column."""
    alphabet_col = alphabet_column(alphabet)

    def extract_name(text: Column) -> Column:
        return regexp_extract(first_line(text), dialect.name_pattern, 1)

    def extract_sequence_block(body: Column) -> Column:
        return coalesce(
            get(split(body, rf"\n{dialect.residue_keyword}[^\n]*", 2), 1), lit("")
        )

    def detect_problem(text: Column) -> Column:
        has_valid_residues = is_valid_sequence(
            extract_sequence_block(substring_index(text, END_OF_RECORD, 1)),
            alphabet_col,
            ignoring=FORMATTING_CHARS,
            t_as_u=True,
        )
        return (
            when(extract_name(text) == "", "no name")
            .when(~text.contains(END_OF_RECORD), "not closed by //")
            .when(~coalesce(has_valid_residues, lit(False)), "illegal residue")
        )

    def parse_records(df: DataFrame) -> DataFrame:
        body = col("body")
        record_alphabet = col("alphabet")
        body_df = df.withColumns(
            {
                "alphabet": alphabet_col,
                "body": substring_index("text", END_OF_RECORD, 1),
            }
        )
        description = trim_blanks(
            regexp_replace(dialect.description_lines(body), r"[ \t]*+\n[ \t\n]*+", " ")
        )
        sequence = normalize_case("residues", record_alphabet, checked=True)
        return body_df.withColumn(
            "residues",
            regexp_replace(extract_sequence_block(body), f"[{FORMATTING_CHARS}]+", ""),
        ).withColumns(
            {
                "name": extract_name(col("text")),
                "description": nullif(description, lit("")),
                # GenBank and EMBL store RNA sequences with t in place of u.
                "sequence": when(
                    record_alphabet == "RNA", replace(sequence, lit("t"), lit("u"))
                ).otherwise(sequence),
                "length": octet_length("residues").cast("long"),
                "feature_table": dialect.feature_lines(body),
            }
        )

    return MarkerDelimitedFiles(
        scan, detect_problem, parse_records, [*SEQUENCES_SCHEMA.names, "feature_table"]
    )


def scan_flat_file(
    spark: SparkSession,
    path: Paths,
    dialect: Dialect,
    alphabet: str | Column,
    *,
    volumes: bool = False,
) -> Records:
    """Return all records of the GenBank or EMBL files at `path`, including malformed ones; see `flat_files`."""
    return flat_files(
        scan_text(spark, path, dialect.marker, volumes), dialect, alphabet
    ).records()


def extract_features(
    records: DataFrame,
    dialect: Dialect,
    stringency: str = Stringency.STRICT,
    report: Report | None = None,
) -> DataFrame:
    """Explode parsed records into one row per feature, with its position, the features columns and `n_segments`.

    A multi-segment location is a violation. If `stringency` does not fail the query, its bounding span is used.
    """
    entries = records.select(
        *POSITION_SCHEMA.names,
        col("name").alias("reference_name"),
        posexplode(split("feature_table", FEATURE_START)).alias("entry_index", "entry"),
    ).where(col("entry_index") > 0)
    location_lines = split(concat(lit("\n"), "entry"), FIRST_QUALIFIER, 2)[0]
    location = col("location")
    positions = col("positions")
    features = (
        entries.withColumn(
            "location", regexp_replace(location_lines, MARGINS_AND_WHITESPACE, "")
        )
        .withColumn("positions", locations.parse_positions(location))
        .select(
            *POSITION_SCHEMA.names,
            (col("entry_index") - 1).cast("long").alias("feature_index"),
            "reference_name",
            lit(dialect.source).alias("source"),
            trim_blanks(substring(first_line("entry"), 6, 16)).alias("feature_type"),
            (array_min(positions) - 1).alias("start"),
            array_max(positions).alias("end"),
            when(size(positions) > 0, locations.parse_strand(location)).alias("strand"),
            lit(None).cast("string").alias("name"),
            locations.count_segments(location).alias("n_segments"),
        )
    )
    error_message = format_string(
        "feature %d of %s is not contiguous", "feature_index", "reference_name"
    )
    return apply_stringency(
        features,
        f"{dialect.source} location",
        when(col("n_segments") > 1, error_message),
        stringency,
        report,
    )


def read_flat_file(
    spark: SparkSession,
    path: Paths,
    dialect: Dialect,
    alphabet: str | Column,
    *,
    on_malformed: str = OnMalformed.FAIL,
    with_position: bool = False,
    volumes: bool = False,
    report: Report | None = None,
) -> DataFrame:
    """Load flat files as a sequences table. See `read_fasta` for the arguments."""
    files = flat_files(
        scan_text(spark, path, dialect.marker, volumes), dialect, alphabet
    )
    records = files.keep(on_malformed, report, with_position)
    return select_position_columns(
        records.select(*POSITION_SCHEMA.names, *SEQUENCES_SCHEMA.names), with_position
    )


def read_flat_file_features(
    spark: SparkSession,
    path: Paths,
    dialect: Dialect,
    alphabet: str | Column,
    *,
    stringency: str = Stringency.STRICT,
    on_malformed: str = OnMalformed.FAIL,
    with_position: bool = False,
    volumes: bool = False,
    report: Report | None = None,
) -> DataFrame:
    """Load the feature tables of flat files as a features table. See `read_fasta` for the arguments.

    Under STRICT a spliced feature fails the query; the other stringency levels keep its bounding span.
    `with_position` also adds `feature_index`, the zero-based index of the feature within its record.
    """
    files = flat_files(
        scan_text(spark, path, dialect.marker, volumes), dialect, alphabet
    )
    records = files.keep(on_malformed, report, with_position)
    features = extract_features(records, dialect, stringency, report)
    return select_position_columns(
        features.select(*POSITION_SCHEMA.names, "feature_index", *FEATURES.names),
        with_position,
    )


def read_genbank(
    spark: SparkSession, path: Paths, alphabet: str | Column, **options
) -> DataFrame:
    """Load GenBank files as sequences, with the name from LOCUS and description from DEFINITION; see `read_flat_file`."""
    return read_flat_file(spark, path, GENBANK, alphabet, **options)


def read_embl(
    spark: SparkSession, path: Paths, alphabet: str | Column, **options
) -> DataFrame:
    """Load EMBL files as sequences, with the name from ID and description from DE; see `read_flat_file`."""
    return read_flat_file(spark, path, EMBL, alphabet, **options)


def read_genbank_features(
    spark: SparkSession, path: Paths, alphabet: str | Column, **options
) -> DataFrame:
    """Load the FEATURES sections of GenBank files; see `read_flat_file_features`."""
    return read_flat_file_features(spark, path, GENBANK, alphabet, **options)


def read_embl_features(
    spark: SparkSession, path: Paths, alphabet: str | Column, **options
) -> DataFrame:
    """Load the FT lines of EMBL files; see `read_flat_file_features`."""
    return read_flat_file_features(spark, path, EMBL, alphabet, **options)
