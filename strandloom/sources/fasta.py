"""FASTA reader. Each record starts at a `>` line and is malformed if it contains an invalid residue."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    octet_length,
    split,
    substr,
    when,
)

from strandloom.functions.alphabets import (
    is_valid_sequence,
    alphabet_column,
    normalize_case,
)
from strandloom.functions.headers import parse_entry_description, parse_entry_name
from strandloom.functions.text import (
    BLANKS,
    first_line,
    first_word,
    trim_blanks,
    remove_rare_chars,
)
from strandloom.schemas import SEQUENCES_SCHEMA
from strandloom.sources.records import (
    MarkerDelimitedFiles,
    OnMalformed,
    Records,
    select_position_columns,
)
from strandloom.sources.scan import Paths, scan_text
from strandloom.validation import Report

RECORD_MARKER = ">"
WHITESPACE_CHARS = "\n" + BLANKS


def fasta_files(
    spark: SparkSession,
    path: Paths,
    alphabet: str | Column,
    *,
    header: str = "plain",
    volumes: bool = False,
) -> MarkerDelimitedFiles:
    """Return the FASTA files at `path`, whose records use the sequences schema. See `read_fasta` for the arguments."""
    if header not in ("plain", "rich"):
        raise ValueError(f"header must be 'plain' or 'rich', got {header!r}")
    alphabet_col = alphabet_column(alphabet)
    header_col = col("header")

    def extract_sequence_block(text: Column) -> Column:
        return substr(text, length(first_line(text)) + 1)

    def detect_problem(text: Column) -> Column:
        return when(
            ~coalesce(
                is_valid_sequence(
                    extract_sequence_block(text),
                    alphabet_col,
                    ignoring=WHITESPACE_CHARS,
                ),
                lit(False),
            ),
            "illegal residue",
        )

    def parse_records(df: DataFrame) -> DataFrame:
        text = col("text")
        sections_df = df.withColumns(
            {
                "alphabet": alphabet_col,
                "header": trim_blanks(first_line(text)),
                "block": extract_sequence_block(text),
            }
        )
        residues = concat_ws("", split(remove_rare_chars(col("block"), BLANKS), "\n"))
        return sections_df.withColumn("residues", residues).withColumns(
            {
                "name": (
                    parse_entry_name(header_col)
                    if header == "rich"
                    else first_word(header_col)
                ),
                "description": (
                    parse_entry_description(header_col)
                    if header == "rich"
                    else header_col
                ),
                "sequence": normalize_case("residues", col("alphabet"), checked=True),
                "length": octet_length("residues").cast("long"),
            }
        )

    return MarkerDelimitedFiles(
        scan_text(spark, path, RECORD_MARKER, volumes),
        detect_problem,
        parse_records,
        SEQUENCES_SCHEMA.names,
    )


def scan_fasta(
    spark: SparkSession, path: Paths, alphabet: str | Column, **options
) -> Records:
    """Return all FASTA records, including malformed ones. See `fasta_files` for the options."""
    return fasta_files(spark, path, alphabet, **options).records()


def read_fasta(
    spark: SparkSession,
    path: Paths,
    alphabet: str | Column,
    *,
    header: str = "plain",
    on_malformed: str = OnMalformed.FAIL,
    with_position: bool = False,
    volumes: bool = False,
    report: Report | None = None,
) -> DataFrame:
    """Load FASTA files as a sequences table, validating the residues and normalizing their case.

    Args:
        path: A file, directory, glob or list of these, on any filesystem; plain or compressed.
        alphabet: DNA, RNA or PROTEIN, or a column that derives one of these from `source_file`.
        header: With `plain`, the name is the header's first word and the description is the whole header. With
            `rich`, identifiers such as `sp|P12345|NAME` are parsed and the description is the text after them.
        on_malformed: `fail`, `skip`, `truncate` or `refuse`; see `OnMalformed`.
        with_position: Add the `source_file` and `record_index` columns.
        volumes: Read each directory as a single file split at record boundaries, with its volumes ordered by name.
        report: Collects the counts that would otherwise be logged.
    """
    files = fasta_files(spark, path, alphabet, header=header, volumes=volumes)
    return select_position_columns(
        files.keep(on_malformed, report, with_position), with_position
    )
