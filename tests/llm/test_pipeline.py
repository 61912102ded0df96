import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.support import (
    TABLE_SCHEMAS,
    find_duplicate_passage_positions,
    generate_prose,
)


@pytest.fixture(autouse=True)
def default_batches(spark):
    yield
    for key in corpus_pipeline.SMALL_BATCH_CONF:
        spark.conf.unset(key)


def test_stages_default_to_small_batches_without_overriding_user_conf(spark):
    user_set_key, unset_key = corpus_pipeline.SMALL_BATCH_CONF
    spark.conf.set(user_set_key, "9m")
    corpus_pipeline.filter_quality(
        spark, spark.createDataFrame([], TABLE_SCHEMAS["documents"]), ""
    )
    assert (spark.conf.get(user_set_key), spark.conf.get(unset_key)) == (
        "9m",
        corpus_pipeline.SMALL_BATCH_CONF[unset_key],
    )


@pytest.mark.parametrize(
    ("stage", "kept_ids"),
    [
        (corpus_pipeline.filter_toxicity, [0, 1, 2, 3, 3, 4]),
        (corpus_pipeline.filter_quality, [0, 3, 3, 4]),
        (corpus_pipeline.dedup_documents, [0, 1, 2, 3, 4]),
        (corpus_pipeline.dedup_passages, [0, 1, 2, 3, 3, 4]),
        (corpus_pipeline.pack_sequences, [0, 1, 2, 3, 3, 4]),
    ],
)
def test_stages_handle_edge_case_rows_and_empty_input(spark, tmp_path, stage, kept_ids):
    texts = [
        (None, generate_prose(0, 50)),
        (1, None),
        (2, ""),
        (3, generate_prose(3, 50)),
        (3, generate_prose(3, 50)),
        (4, generate_prose(4, 30_000)),
    ]
    source_df = spark.createDataFrame(
        [(*row, None, None, None) for row in texts], TABLE_SCHEMAS["documents"]
    ).coalesce(2)
    documents_df = source_df.withColumns(
        {
            name: lit("own")
            for name in ("kept", "is_toxic", "kept_text", "others", "length")
        }
    )
    spark.createDataFrame([(3, 1, 0)], TABLE_SCHEMAS["labels"]).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    source_df.write.parquet(str(tmp_path / "documents.parquet"))
    result = stage(spark, documents_df, str(tmp_path)).toArrow().to_pylist()
    assert (
        sorted(row["doc_id"] or 0 for row in result if not row.get("piece")) == kept_ids
    )
    if stage is not corpus_pipeline.pack_sequences:
        assert all(
            list(row) == documents_df.columns and (row["doc_id"], row["text"]) in texts
            for row in result
        )
        assert {row[name] for row in result for name in documents_df.columns[5:]} == {
            "own"
        }
    assert stage(spark, documents_df.limit(0), str(tmp_path)).count() == 0
