"""Conversions between parsed records and the reads, sequences and features tables.

Each conversion is a validated projection, so it needs no shuffle, supports streaming and chains with
`DataFrame.transform`. Columns outside the input schema, such as ids, are passed through and placed first. See
`strandloom.validation` for `stringency` and `report`.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    format_string,
    length,
    lit,
    nullif,
    posexplode_outer,
    try_element_at,
    try_subtract,
    when,
)
from pyspark.sql.types import StructType

from strandloom import schemas
from strandloom.functions.alphabets import (
    ALPHABETS,
    ALPHABET_LABELS,
    is_valid_sequence,
    normalize_case,
)
from strandloom.functions.headers import joined_header, read_name
from strandloom.functions.text import char_count, map_values
from strandloom.validation import Report, Stringency, apply_stringency

STRICT = Stringency.STRICT

# Annotation key that stores a plain record's header line.
DESCRIPTION_KEY = "description_line"

# Placeholder term for an unspecified feature source or type.
WILDCARD_TERM = "ANY"

# Maps the strand tokens of parsed features to strand labels.
STRAND_OF_TOKEN = {"+": "FORWARD", "-": "REVERSE", ".": "INDEPENDENT", "?": "UNKNOWN"}


def is_null_record(schema: StructType) -> Column:
    """Return a predicate that is true when every column of `schema` is null."""
    return reduce(and_, (col(name).isNull() for name in schema.names))


def _project(df: DataFrame, input_cols: list[str], **output_cols: Column) -> DataFrame:
    extra_cols = [
        name
        for name in df.columns
        if name not in input_cols and name not in output_cols
    ]
    return df.select(
        *extra_cols, *(column.alias(name) for name, column in output_cols.items())
    )


def fastq_to_reads(
    records: DataFrame, stringency: str = STRICT, report: Report | None = None
) -> DataFrame:
    """Convert FASTQ records to DNA reads, leaving residues and quality scores unchanged.

    Null records are violations and are dropped.
    """
    is_null = is_null_record(schemas.FASTQ_RECORDS_SCHEMA)
    return _project(
        apply_stringency(
            records,
            "fastq_to_reads",
            when(is_null, "null record"),
            stringency,
            report,
            drop=is_null,
        ),
        schemas.FASTQ_RECORDS_SCHEMA.names,
        name=read_name("description"),
        description=col("description"),
        alphabet=lit("DNA"),
        sequence=col("sequence"),
        length=char_count("sequence"),
        quality_scores=col("quality"),
    )


def read_conversion_error() -> Column:
    """Return the reason a read cannot be converted to a FASTQ record, or null if it is valid."""
    return (
        when(
            col("name").isNull() & col("description").isNull(), "no name or description"
        )
        .when(col("sequence").isNull(), "no sequence")
        .when(col("quality_scores").isNull(), "no quality scores")
        .when(
            length("sequence") != length("quality_scores"),
            "sequence and quality scores differ in length",
        )
    )


def reads_to_fastq(
    reads: DataFrame, stringency: str = STRICT, report: Report | None = None
) -> DataFrame:
    """Convert reads to Sanger FASTQ records with the name and description as header. Invalid reads are dropped."""
    violation = read_conversion_error()
    return _project(
        apply_stringency(
            reads,
            "reads_to_fastq",
            violation,
            stringency,
            report,
            drop=violation.isNotNull(),
        ),
        schemas.READS_SCHEMA.names,
        description=joined_header(col("name"), col("description")),
        sequence=col("sequence"),
        quality=col("quality_scores"),
    )


def _alphabet_name_error() -> Column:
    name = col("alphabet_name")
    return when(name.isNull(), "no alphabet").when(
        ~name.isin(*ALPHABET_LABELS), format_string("unknown alphabet '%s'", name)
    )


def _to_sequences(
    records: DataFrame,
    operation: str,
    schema: StructType,
    description: Column,
    stringency: str,
    report: Report | None,
) -> DataFrame:
    is_null = is_null_record(schema)
    violation = when(is_null, "null record").otherwise(_alphabet_name_error())
    return _project(
        apply_stringency(
            records, operation, violation, stringency, report, drop=is_null
        ),
        schema.names,
        name=col("name"),
        description=description,
        alphabet=map_values(col("alphabet_name"), ALPHABET_LABELS),
        sequence=col("symbols"),
        length=char_count("symbols"),
    )


def plain_to_sequences(
    records: DataFrame, stringency: str = STRICT, report: Report | None = None
) -> DataFrame:
    """Convert plain records to sequences, taking the description from the `description_line` annotation.

    Violations are a null record, which is dropped, and a missing or unknown alphabet, which becomes null.
    """
    description = try_element_at("annotations", lit(DESCRIPTION_KEY))
    return _to_sequences(
        records,
        "plain_to_sequences",
        schemas.PLAIN_RECORDS_SCHEMA,
        description,
        stringency,
        report,
    )


def rich_to_sequences(
    records: DataFrame, stringency: str = STRICT, report: Report | None = None
) -> DataFrame:
    """Convert annotated records to sequences, omitting their features. Violations are as in `plain_to_sequences`."""
    return _to_sequences(
        records,
        "rich_to_sequences",
        schemas.RICH_RECORDS_SCHEMA,
        col("description"),
        stringency,
        report,
    )


def sequence_conversion_error() -> Column:
    """Return the reason a sequence fails alphabet validation, or null if it is valid or its alphabet is unknown."""
    alphabet = col("alphabet")
    sequence = col("sequence")
    return (
        when(alphabet.isNull(), "no alphabet")
        .when(alphabet.isin(*ALPHABETS) & sequence.isNull(), "no sequence")
        .when(~is_valid_sequence(sequence, alphabet), "illegal residue")
    )


def sequences_to_plain(
    sequences: DataFrame, stringency: str = STRICT, report: Report | None = None
) -> DataFrame:
    """Convert sequences to plain records with validated, case-normalized residues. PROTEIN maps to PROTEIN-TERM.

    Rows with violations are dropped. Rows with an alphabet other than the three known ones are also dropped, but do
    not count as violations.
    """
    alphabet = col("alphabet")
    description = col("description")
    violation = sequence_conversion_error()
    validated = apply_stringency(
        sequences,
        "sequences_to_plain",
        violation,
        stringency,
        report,
        drop=violation.isNotNull(),
    )
    # Null alphabets must pass this filter because Spark may push it down ahead of the validation.
    supported = validated.where(alphabet.isNull() | alphabet.isin(*ALPHABETS))
    description_map = when(
        description.isNotNull(), create_map(lit(DESCRIPTION_KEY), description)
    )
    return _project(
        supported,
        schemas.SEQUENCES_SCHEMA.names,
        name=col("name"),
        alphabet_name=when(alphabet == "PROTEIN", "PROTEIN-TERM").otherwise(alphabet),
        symbols=normalize_case("sequence", alphabet, checked=True),
        annotations=description_map.otherwise(create_map().cast("map<string,string>")),
    )


def rich_to_features(
    records: DataFrame, stringency: str = STRICT, report: Report | None = None
) -> DataFrame:
    """Explode annotated records into one row per feature, with its `feature_index` and a 0-based, half-open span.

    Violations are a null record, which produces no rows; a non-contiguous location, which keeps its bounding span;
    and an unknown strand token, which becomes null.
    """
    feature = col("feature")
    is_null = col("is_null_record")
    # A non-outer explode would let Spark filter out null records at the scan, before they are validated.
    exploded = (
        records.withColumn(
            "is_null_record", is_null_record(schemas.RICH_RECORDS_SCHEMA)
        )
        .select("*", posexplode_outer("features").alias("feature_index", "feature"))
        .where(col("feature_index").isNotNull() | is_null)
    )
    strand = map_values(feature["strand_token"], STRAND_OF_TOKEN)
    violation = (
        when(is_null, "null record")
        .when(~feature["location"]["contiguous"], "feature location is not contiguous")
        .when(
            feature["strand_token"].isNotNull() & strand.isNull(),
            "unknown strand token",
        )
    )

    def resolve_term(term_field: str, fallback_field: str) -> Column:
        return coalesce(
            nullif(feature[term_field], lit(WILDCARD_TERM)), feature[fallback_field]
        )

    return _project(
        apply_stringency(
            exploded, "rich_to_features", violation, stringency, report, drop=is_null
        ),
        [*schemas.RICH_RECORDS_SCHEMA.names, "feature", "is_null_record"],
        feature_index=col("feature_index").cast("long"),
        reference_name=col("name"),
        source=resolve_term("source_term", "source"),
        feature_type=resolve_term("type_term", "type"),
        start=try_subtract(feature["location"]["min"], lit(1)),
        end=feature["location"]["max"],
        strand=strand,
        name=feature["name"],
    )


def normalize_alphabet(
    records: DataFrame, stringency: str = STRICT, report: Report | None = None
) -> DataFrame:
    """Add the `alphabet` label for each `alphabet_name`. A missing or unknown name is a violation and maps to null."""
    validated = apply_stringency(
        records, "normalize_alphabet", _alphabet_name_error(), stringency, report
    )
    return validated.withColumn(
        "alphabet", map_values(col("alphabet_name"), ALPHABET_LABELS)
    )


def resolve_alphabet(
    sequences: DataFrame, stringency: str = STRICT, report: Report | None = None
) -> DataFrame:
    """Add the `alphabet_name` for each `alphabet` label. PROTEIN maps to PROTEIN, not PROTEIN-TERM.

    A missing or unknown label maps to null, but only a missing label is a violation.
    """
    alphabet = col("alphabet")
    validated = apply_stringency(
        sequences,
        "resolve_alphabet",
        when(alphabet.isNull(), "no alphabet"),
        stringency,
        report,
    )
    return validated.withColumn(
        "alphabet_name", when(alphabet.isin(*ALPHABETS), alphabet)
    )
