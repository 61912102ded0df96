"""Schemas of the tables that the library reads and returns. Every column is nullable.

Reads, sequences and features form the data model. The three record tables hold parsed but unconverted input, as
produced by other tools; `strandloom.operators.conversions` converts between the two groups.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
LONG = LongType()


def table(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas` followed by `columns`."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


SEQUENCES_SCHEMA = table(
    name=TEXT, description=TEXT, alphabet=TEXT, sequence=TEXT, length=LONG
)

READS_SCHEMA = table(SEQUENCES_SCHEMA, quality_scores=TEXT)

# Spans are 0-based and half-open. `reference_name` is the `name` of the parent sequence.
FEATURES = table(
    reference_name=TEXT,
    source=TEXT,
    feature_type=TEXT,
    start=LONG,
    end=LONG,
    strand=TEXT,
    name=TEXT,
)

# Source position of a loaded row; `record_index` is 0-based within its file.
POSITION_SCHEMA = table(source_file=TEXT, record_index=LONG)

FASTQ_RECORDS_SCHEMA = table(description=TEXT, sequence=TEXT, quality=TEXT)

PLAIN_RECORDS_SCHEMA = table(
    name=TEXT, alphabet_name=TEXT, symbols=TEXT, annotations=MapType(TEXT, TEXT)
)

# `min` and `max` are 1-based and closed, as in the flat files.
RICH_FEATURE_SCHEMA = table(
    source_term=TEXT,
    source=TEXT,
    type_term=TEXT,
    type=TEXT,
    location=table(min=LONG, max=LONG, contiguous=BooleanType()),
    strand_token=TEXT,
    name=TEXT,
)

RICH_RECORDS_SCHEMA = table(
    name=TEXT,
    description=TEXT,
    alphabet_name=TEXT,
    symbols=TEXT,
    features=ArrayType(RICH_FEATURE_SCHEMA),
)
