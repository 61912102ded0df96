"""Export sequences as FASTA."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, concat_ws, lit

from strandloom.functions.alphabets import ALPHABETS, normalize_case
from strandloom.functions.headers import merged_header
from strandloom.functions.text import chunks, has_line_break
from strandloom.operators.conversions import sequence_conversion_error
from strandloom.sinks.text import write_lines
from strandloom.validation import Report, Stringency, apply_stringency


def write_fasta(
    sequences: DataFrame,
    path: str,
    stringency: str = Stringency.STRICT,
    *,
    compression: str = "none",
    width: int = 60,
    folders: Sequence[str] = (),
    report: Report | None = None,
) -> None:
    """Write sequences to a new directory without a shuffle, normalizing residue case and wrapping lines at `width`.

    The header is the description if it starts with the name, otherwise the name followed by the description. Rows
    that could not be read back are rejected as violations. `folders` lists the columns to partition the output by.
    """
    alphabet = col("alphabet")
    header = merged_header(col("name"), col("description"))
    violation = (
        sequence_conversion_error()
        .when(~alphabet.isin(*ALPHABETS), "unknown alphabet")
        .when(header.isNull(), "no name or description")
        .when(has_line_break(header), "line break in header")
    )
    valid_df = apply_stringency(
        sequences,
        "write_fasta",
        violation,
        stringency,
        report,
        drop=violation.isNotNull(),
    )
    residue_lines = chunks(normalize_case("sequence", alphabet, checked=True), width)
    record = concat_ws("\n", concat(lit(">"), header), residue_lines)
    write_lines(valid_df.withColumn("value", record), path, compression, folders)
