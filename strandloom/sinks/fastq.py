"""Export reads as Sanger FASTQ."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from strandloom.functions.headers import joined_header, merged_header
from strandloom.functions.quality import is_sanger
from strandloom.functions.text import has_line_break
from strandloom.operators.conversions import read_conversion_error
from strandloom.sinks.text import write_lines
from strandloom.validation import Report, Stringency, apply_stringency


def write_fastq(
    reads: DataFrame,
    path: str,
    stringency: str = Stringency.STRICT,
    *,
    compression: str = "none",
    dedupe_name: bool = False,
    folders: Sequence[str] = (),
    report: Report | None = None,
) -> None:
    """Write reads as four-line FASTQ records to a new directory, without a shuffle.

    The header is the name followed by the description, so a header loaded as `r1 x` is written as `r1 r1 x` unless
    `dedupe_name` is set. Rows that could not be read back are rejected as violations. `folders` lists the columns
    to partition the output by.
    """
    sequence = col("sequence")
    quality = col("quality_scores")
    header = (merged_header if dedupe_name else joined_header)(
        col("name"), col("description")
    )
    violation = (
        read_conversion_error()
        .when(~is_sanger(quality), "quality outside ASCII 33 to 126")
        .when(
            has_line_break(header) | has_line_break(sequence),
            "line break in header or sequence",
        )
    )
    valid_df = apply_stringency(
        reads, "write_fastq", violation, stringency, report, drop=violation.isNotNull()
    )
    record = concat(lit("@"), header, lit("\n"), sequence, lit("\n+\n"), quality)
    write_lines(valid_df.withColumn("value", record), path, compression, folders)
