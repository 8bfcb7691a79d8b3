import pytest
from pyspark.sql.functions import col, spark_partition_id

from tallyhouse.llm import survivors
from tallyhouse.llm.bloom import BloomFilter
from tallyhouse.llm.frames import sha256, text_or_empty
from tests.support import sort_rows, rows


def make_dedup_decisions(docs):
    content_hash = sha256(text_or_empty("text")).alias("content")
    return docs.select(col("doc_id").cast("long").alias("id"), content_hash, "kept")


@pytest.mark.parametrize("filtering", ["sharp", "saturated", "none"])
def test_bloom_filter_does_not_affect_results(spark, monkeypatch, filtering):
    if filtering == "saturated":
        saturated_filter = BloomFilter.build(spark.range(5000), max_bytes=64)
        monkeypatch.setattr(BloomFilter, "build", lambda keys: saturated_filter)
    if filtering == "none":
        monkeypatch.setattr(survivors, "FILTER_KEYS", 0)
    retained = [
        (1, "a", True),
        (2, "b", True),
        (3, None, True),
        (None, "c", True),
        (5, "e", True),
    ]
    dropped = [
        (1, "a", True),
        (2, "other", False),
        (None, "d", False),
        *[(4, "a", False)] * 2,
    ]
    docs = spark.createDataFrame(
        retained + dropped, "doc_id int, text string, kept boolean"
    )
    assert rows(
        survivors.filter_retained_docs(
            docs, make_dedup_decisions(docs), "doc_id", "text"
        )
    ) == sort_rows(retained)


def test_unique_documents_are_not_shuffled(spark):
    docs = spark.range(4000, numPartitions=4).selectExpr(
        "id as doc_id",
        "string(id) as text",
        "id % 10 > 0 as kept",
        "id div 1000 as home",
    )
    retained_df = survivors.filter_retained_docs(
        docs, make_dedup_decisions(docs), "doc_id", "text"
    )
    partition_changed = [
        row[0]
        for row in retained_df.select(col("home") != spark_partition_id()).collect()
    ]
    assert len(partition_changed) == 3600 and sum(partition_changed) < 36
