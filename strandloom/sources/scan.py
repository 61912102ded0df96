"""Split text files into lines or records and index them within each file, without shuffling the text.

Spark's text source reads a file's splits in parallel but does not expose a row's position in the file. Here each split
gets its own partition, so Spark's row counter can number the rows of a split in the JVM as they are read. That is
enough to distinguish a file's first record from a header, so a plain load takes one pass. When the file-level position
is needed, a first pass counts the rows of each split and records its first malformed row, a cumulative sum converts the
counts to offsets, and this small index is joined to the rows of a second pass. Single-split files, which include gzip
and zstd files of any size, need no offsets and are excluded from the first pass.
When there are many files, each small uncompressed one is read as a single row, then split and numbered by an expression.

As elsewhere in Spark, files whose names start with `_` or `.` are skipped, and a leading byte order mark is dropped.
"""

import re
from codecs import BOM_UTF8
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    count,
    decode,
    encode,
    explode,
    flatten,
    format_string,
    is_valid_utf8,
    length,
    lit,
    octet_length,
    posexplode,
    raise_error,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from strandloom.functions.text import set_hash, remove_chars, remove_rare_chars
from strandloom.sources.splits import (
    FILES_PER_TASK,
    SPLIT_KEY,
    SplitReader,
    list_input_files,
    row_index_in_split,
    get_num_partitions,
)

Paths = str | Sequence[str]

# Broadcast threshold for tables with one row per file or split: about 300,000 splits, or 40 TB of text.
MAX_BROADCAST_BYTES = 100_000_000

_VOLUME_FOLDER_PATTERN = "volume=[0-9]+"
_INDEX_ROW_BYTES = 64
_LATIN_1 = "ISO-8859-1"

# Maximum path length in HDFS. Object stores and local filesystems have lower limits.
_MAX_PATH_BYTES = 8_000


def _is_in_volume_folder(path: Column) -> Column:
    suffix = substring_index(path, "/", -2)
    return suffix.startswith("volume=") & suffix.rlike(f"^{_VOLUME_FOLDER_PATTERN}/")


def _strip_volume_suffix(path: Column) -> Column:
    """Return a volume's parent directory. This runs for every line, so it only inspects the end of the path."""
    file_name, folder_and_name = (
        substring_index(path, "/", -n_levels) for n_levels in (1, 2)
    )
    volume_suffix = when(_is_in_volume_folder(path), folder_and_name).otherwise(
        file_name
    )
    return substr(
        path.cast("binary"),
        lit(1),
        octet_length(path) - octet_length(volume_suffix) - 1,
    ).cast("string")


def file_splits_window() -> WindowSpec:
    """Return a window over each `source_file`'s splits. Shorter paths sort first, so volume 9 precedes volume 10."""
    return Window.partitionBy("source_file").orderBy(length("path"), *SPLIT_KEY)


def with_offsets(splits_df: DataFrame) -> DataFrame:
    """Add `split_first`, the sum of `n_rows` over the file's preceding splits."""
    return splits_df.withColumn(
        "split_first", F.sum("n_rows").over(file_splits_window()) - col("n_rows")
    )


@dataclass(frozen=True)
class TextScan:
    """A scan that splits files before each line starting with `marker`; an empty marker yields individual lines.

    `rows` has `path`, `split_start`, a zero-based `number` within the split, and `text` with the marker and carriage
    returns removed. Text before a file's first marker is dropped. With `volumes`, each directory is one logical file
    whose volumes are files or `volume=<n>` subdirectories, ordered by name.
    `few_splits` means per-split tables are known to be small enough to broadcast; only then do numbered rows avoid a
    shuffle and keep their order. `whole_files` means every file is a single split. If only some are, `whole_and_cut`
    returns the single-split and multi-split rows separately.
    """

    rows: DataFrame
    marker: str
    volumes: bool
    few_splits: bool
    whole_files: bool = False
    whole_and_cut: Callable[[], tuple[DataFrame, DataFrame]] | None = None

    def parts(self) -> list["TextScan"]:
        """Return separate single-split and multi-split scans where possible, so only the latter needs a second pass."""
        if self.whole_and_cut is None:
            return [self]
        (single_split_df, multi_split_df), common_args = self.whole_and_cut(), (
            self.marker,
            self.volumes,
            self.few_splits,
        )
        return [
            TextScan(single_split_df, *common_args, whole_files=True),
            TextScan(multi_split_df, *common_args),
        ]

    def source_file(self) -> Column:
        return (
            _strip_volume_suffix(col("path")) if self.volumes else col("path")
        ).alias("source_file")

    def unnumbered(self) -> DataFrame:
        """Return `source_file`, `text` and a human-readable location (`whereabouts`) in a single pass."""
        location = format_string(
            "in piece %d after byte %d of %s", "number", "split_start", "path"
        )
        return self.rows.select(
            self.source_file(), "text", location.alias("whereabouts")
        )

    def index(self, problem: Column | None = None) -> DataFrame:
        """Build the split index in a single pass: one row per split with `source_file`, `n_rows` and `split_first`.

        `problem` is an expression over `text` and `source_file` that gives a validation error, or null if the row is
        valid. `n_malformed` counts the rows with an error, and `first_malformed` is the file-level index of the first.
        """
        problem = lit(None).cast("string") if problem is None else problem
        problem_counts = self.rows.select("*", self.source_file()).groupBy(
            *SPLIT_KEY, problem.alias("problem")
        )
        problem_counts = problem_counts.agg(
            count("*").alias("n"), F.min("number").alias("number"), self.source_file()
        )
        is_malformed = col("problem").isNotNull()
        splits_df = (
            problem_counts.repartition("source_file")
            .groupBy("source_file", *SPLIT_KEY)
            .agg(
                F.sum("n").alias("n_rows"),
                F.sum(when(is_malformed, col("n")).otherwise(0)).alias("n_malformed"),
                F.min(when(is_malformed, struct("number", "problem"))).alias("first"),
            )
        )
        first_error_cols = {
            "first_malformed": col("split_first") + col("first.number"),
            "problem": col("first.problem"),
        }
        return with_offsets(splits_df).withColumns(first_error_cols).drop("first")

    def numbered(self, index: DataFrame | None = None) -> DataFrame:
        """Join the split index in a second pass to return `source_file`, `text` and a zero-based file-level `index`.

        `first_malformed` is the minimum over the file, or null. `split_first` and `n_rows` describe the row's split.
        """
        first_malformed = (
            F.min("first_malformed")
            .over(Window.partitionBy("source_file"))
            .alias("first_malformed")
        )
        splits_df = self.index() if index is None else index
        splits_df = splits_df.select(
            *SPLIT_KEY, "source_file", "split_first", "n_rows", first_malformed
        )
        joined_df = self.rows.join(
            broadcast(splits_df) if self.few_splits else splits_df, SPLIT_KEY
        )
        file_changed_error = raise_error(
            concat(lit("a file changed while it was read: "), "path")
        )
        joined_df = joined_df.where(
            when(col("number") < col("n_rows"), True).otherwise(file_changed_error)
        )
        return joined_df.withColumn("index", col("split_first") + col("number")).drop(
            *SPLIT_KEY, "number"
        )

    def placed(self) -> DataFrame:
        """Like `numbered`, but return only `source_file`, `text` and `index`, so single-split files take one pass."""
        if self.whole_and_cut:
            return reduce(DataFrame.union, map(TextScan.placed, self.parts()))
        if self.whole_files:
            return self.rows.select(
                self.source_file(), "text", col("number").alias("index")
            )
        return self.numbered().select("source_file", "text", "index")


def _count_records_in_chunk(
    chunk: Column, is_first_chunk: Column, marker: str
) -> Column:
    """Return the array of records in a chunk, splitting on any markers the line separator missed.

    A file's first chunk has no line feed before its marker, and in other chunks carriage returns can mask a separator.
    """

    def split_on_marker(text: Column) -> Column:
        return split(remove_chars(text, "\r"), rf"\n\Q{marker}\E")

    records_after_header = F.slice(
        split_on_marker(concat(lit("\n"), chunk)), 2, 1 << 30
    )
    return (
        when(is_first_chunk, records_after_header)
        .when(chunk.contains("\r"), split_on_marker(chunk))
        .otherwise(array(chunk))
    )


def _chunks_to_scan_rows(pieces: DataFrame, marker: str) -> DataFrame:
    """Build `TextScan.rows` from the chunks the text source produces by splitting on a line feed plus `marker`."""
    pieces = pieces.withColumn("number", row_index_in_split())
    value = col("value")
    if not marker:
        return pieces.select(
            *SPLIT_KEY, "number", remove_rare_chars(value, "\r").alias("text")
        )
    records = _count_records_in_chunk(
        value, (col("split_start") == 0) & (col("number") == 0), marker
    )
    return pieces.select(*SPLIT_KEY, explode(records).alias("text")).withColumn(
        "number", row_index_in_split()
    )


def _files_to_scan_rows(files: DataFrame, marker: str) -> DataFrame:
    """Like `_chunks_to_scan_rows`, but first split each file's `content` exactly as the text source would."""
    content = col("content")
    text = col("content").cast("string")
    separator = "\n" + marker
    start = when(text.startswith(BOM_UTF8.decode()), len(BOM_UTF8)).otherwise(0)
    end = length(content) - when(
        text.endswith(separator), len(separator.encode())
    ).otherwise(0)
    files = files.where(content != lit(BOM_UTF8)).withColumn(
        "content", substr(content, start + 1, end - start)
    )

    # Splitting would replace invalid UTF-8 bytes. Latin-1 maps each byte to one character, so it round-trips losslessly.
    pattern = rf"\n\Q{marker}\E" if marker else "\n"
    latin1_chunks = split(decode(content, _LATIN_1), pattern.encode().decode(_LATIN_1))
    raw_chunks = transform(
        latin1_chunks, lambda chunk: encode(chunk, _LATIN_1).cast("string")
    )
    chunks = when(is_valid_utf8(text), split(text, pattern)).otherwise(raw_chunks)
    records = (
        flatten(
            transform(
                chunks, lambda chunk, i: _count_records_in_chunk(chunk, i == 0, marker)
            )
        )
        if marker
        else chunks
    )
    rows_df = files.select(*SPLIT_KEY, posexplode(records).alias("number", "text"))
    rows_df = rows_df.withColumn("number", col("number").cast("long"))
    if marker:
        return rows_df.select(*SPLIT_KEY, "text", "number")
    return rows_df.withColumn("text", remove_rare_chars(col("text"), "\r"))


def _can_broadcast_split_index(n_splits: int, path_bytes: float) -> bool:
    return n_splits * (_INDEX_ROW_BYTES + 2 * path_bytes) <= MAX_BROADCAST_BYTES


def _check_single_volume_files(source: DataFrame) -> tuple[bool, bool]:
    """Check that each file is its `source_file`'s only volume: for all files, and for those outside `volume=<n>`."""
    folders = [uri.rpartition("/")[0] for uri in list_input_files(source)]
    source_files = [
        re.sub(f"/{_VOLUME_FOLDER_PATTERN}$", "", folder) for folder in folders
    ]
    volume_counts = Counter(source_files)
    top_level_counts = (
        volume_counts[source_file]
        for source_file, folder in zip(source_files, folders, strict=True)
        if source_file == folder
    )
    return len(volume_counts) == len(source_files), set(top_level_counts) == {1}


def read_text(spark: SparkSession, path: Paths, separator: str = "\n") -> DataFrame:
    """Read files, directories (recursively) or globs with Spark's text source. The file extension selects the codec."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.text(paths, lineSep=separator, recursiveFileLookup=True)


def scan_text(
    spark: SparkSession, path: Paths, marker: str = "", volumes: bool = False
) -> TextScan:
    """List the files at `path` and plan a scan that splits them before each line starting with `marker`."""
    reader = SplitReader(spark)
    source = read_text(reader.session, path, "\n" + marker)
    listing = reader.plan(
        source,
        partial(_chunks_to_scan_rows, marker=marker),
        partial(_files_to_scan_rows, marker=marker),
    )
    can_broadcast = _can_broadcast_split_index(listing.most_splits, listing.path_bytes)
    if volumes:
        all_single_volume, can_separate = (
            _check_single_volume_files(source) if can_broadcast else (False, False)
        )
        separate_files = partial(
            listing.whole_and_cut, _is_in_volume_folder(col("_metadata.file_path"))
        )
    else:
        all_single_volume = True
        can_separate = True
        separate_files = listing.whole_and_cut
    all_single_split = all_single_volume and not listing.cuts_a_file
    separate_files = separate_files if can_separate and not all_single_split else None
    return TextScan(
        listing.rows, marker, volumes, can_broadcast, all_single_split, separate_files
    )


def compute_file_fingerprints(
    spark: SparkSession, path: Paths, volumes: bool = False
) -> DataFrame:
    """Return each `source_file`'s `n_lines` and a content hash independent of codec, line endings and splits."""
    lines_df = scan_text(spark, path, volumes=volumes).placed()
    return lines_df.groupBy("source_file").agg(
        count("*").alias("n_lines"), *set_hash(struct("index", "text"))
    )


def stream_text(spark: SparkSession, folder: str, marker: str) -> DataFrame:
    """Stream the files that arrive in `folder`. Each micro-batch can be passed directly to `scan_batch`."""
    reader = SplitReader(spark)
    return reader.pieces(
        reader.session.readStream.text(
            folder, lineSep="\n" + marker, recursiveFileLookup=True
        )
    )


def scan_batch(pieces: DataFrame, marker: str, volumes: bool = False) -> TextScan:
    """Build a scan of a `stream_text` micro-batch. Splits are coalesced because most incoming files are small."""
    n_splits = get_num_partitions(pieces)
    n_tasks = max(
        2 * pieces.sparkSession.sparkContext.defaultParallelism,
        n_splits // FILES_PER_TASK,
    )
    return TextScan(
        _chunks_to_scan_rows(pieces, marker).coalesce(n_tasks),
        marker,
        volumes,
        _can_broadcast_split_index(n_splits, _MAX_PATH_BYTES),
    )
