"""Export features as GFF3."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    regexp_extract_all,
    transform,
    when,
)

from strandloom.functions.spans import has_valid_span
from strandloom.functions.text import map_values
from strandloom.sinks.text import resolve_codec
from strandloom.validation import Report, Stringency, apply_stringency

VERSION_LINE = "##gff-version 3"

# Symbols for the GFF3 strand column; any other value is written as unstranded.
STRAND_SYMBOLS = {"FORWARD": "+", "REVERSE": "-", "UNKNOWN": "?"}

# Characters that GFF3 requires to be percent-encoded in all fields and in attribute values, respectively.
RESERVED = r"[%\x00-\x1f\x7f]"
RESERVED_IN_ATTRIBUTES = r"[%\x00-\x1f\x7f;=&,]"


def _percent_encode(text: Column, reserved_pattern: str) -> Column:
    def encode(character: Column) -> Column:
        return when(
            character.rlike(reserved_pattern),
            format_string("%%%02X", F.ascii(character)),
        ).otherwise(character)

    characters = regexp_extract_all(text, lit("(?s)."), 0)
    return when(
        text.rlike(reserved_pattern), array_join(transform(characters, encode), "")
    ).when(text != "", text)


def write_gff3(
    features: DataFrame,
    path: str,
    stringency: str = Stringency.STRICT,
    *,
    id_column: str = "feature_id",
    compression: str = "none",
    report: Report | None = None,
) -> None:
    """Write one line per feature to a new directory, starting each file with the GFF3 version line.

    `id_column` supplies the ID attribute. Features without a reference or a valid span are rejected as violations.
    """
    is_invalid = ~has_valid_span()
    valid_df = apply_stringency(
        features,
        "write_gff3",
        when(is_invalid, "no reference or span"),
        stringency,
        report,
        is_invalid,
    )
    leading_cols = ["reference_name", "source", "feature_type"]
    placeholder = lit(".")
    attributes = concat_ws(
        ";",
        concat(
            lit("ID="),
            _percent_encode(col(id_column).cast("string"), RESERVED_IN_ATTRIBUTES),
        ),
        concat(lit("Name="), _percent_encode(col("name"), RESERVED_IN_ATTRIBUTES)),
    )
    line = concat_ws(
        "\t",
        *(
            coalesce(_percent_encode(col(name), RESERVED), placeholder)
            for name in leading_cols
        ),
        col("start") + 1,
        "end",
        placeholder,
        coalesce(map_values(col("strand"), STRAND_SYMBOLS), placeholder),
        placeholder,
        attributes,
    )
    # Only the CSV writer can add a header line to every file. Its special characters are set to control characters,
    # which never remain after percent-encoding, so each value is written verbatim.
    valid_df.select(line.alias(VERSION_LINE)).write.options(comment="\x01").csv(
        path,
        header=True,
        compression=resolve_codec(compression),
        sep="\x02",
        quote="\x03",
        escape="\x04",
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
