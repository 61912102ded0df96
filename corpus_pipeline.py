"""Pipeline from raw documents to packed training sequences: filter, deduplicate, tokenize and pack.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All stages except the
last preserve the input columns. `sf_dir` contains the `documents` and `labels` tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from strandloom.llm.byte_pairs import BytePairModel
from strandloom.llm.columns import nest_extra_columns, unnest_extra_columns
from strandloom.llm.jobs import BYTE_PAIR_MODEL, load, spread, tokenizer_file
from strandloom.llm.near_dedup import drop_near_duplicates
from strandloom.llm.packing import split_into_pieces, pack_pieces
from strandloom.llm.quality_rules import drop_low_quality
from strandloom.llm.suffix_dedup import remove_earlier_passages
from strandloom.llm.toxicity import drop_toxic, fit_chain_on_binary_labels
from strandloom.session import unless_configured
from strandloom.storage.scratch import save, new_scratch_path

# Spark's default batch sizes suit short rows. A batch of full documents is tens of megabytes, and the round trip to
# Python copies it several times in off-heap memory, which cannot spill to disk.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def _prepare_input(docs: DataFrame) -> DataFrame:
    """Apply any unset `SMALL_BATCH_CONF` options and distribute the rows across all cores.

    The options stay set on the session because stage results are evaluated lazily.
    """
    conf = docs.sparkSession.conf
    for key, value in SMALL_BATCH_CONF.items():
        conf.set(key, conf.get(key, None) or value)
    return spread(docs)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain fitted on the labels in `sf_dir`. Null and empty texts are kept."""
    chain = fit_chain_on_binary_labels(
        _prepare_input(load(spark, sf_dir, "documents")), load(spark, sf_dir, "labels")
    )
    return drop_toxic(_prepare_input(docs), chain)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null, empty and very short texts."""
    return drop_low_quality(_prepare_input(docs))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (80 percent overlap of 5-word shingles)."""
    return drop_near_duplicates(_prepare_input(docs))


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50 bytes or more that appear in an earlier document, and recompute `n_chars`.

    All rows are kept, even if their text becomes empty. Null texts stay null.
    """
    deduped_df = remove_earlier_passages(nest_extra_columns(_prepare_input(docs)))
    deduped_df = unnest_extra_columns(
        deduped_df.withColumn("text", when(col("text").isNotNull(), col("kept_text"))),
        docs,
    )
    return (
        deduped_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 tokens.

    Returns one row per document piece, with its token ids and its position in a sequence. A null or empty text
    produces a single end-of-text token.
    """
    return pack_pieces(
        split_into_pieces(
            _prepare_input(docs), BytePairModel(tokenizer_file(BYTE_PAIR_MODEL))
        )
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("quality_rules", filter_quality),
    ("minhash_near_dedup", dedup_documents),
    ("suffix_array_dedup", dedup_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, root: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each stage's output to a new Parquet table under `root`."""
    docs = load(spark, sf_dir, "documents")
    root = root or new_scratch_path(spark, "corpus")
    with unless_configured(spark, SMALL_BATCH_CONF):
        for name, stage in STAGES:
            docs = save(stage(spark, docs, sf_dir), f"{root}/{name}")
    return docs
