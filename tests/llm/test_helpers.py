import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from tallyhouse.llm.arrays import Words, encode_row_keys
from tallyhouse.llm.bloom import BloomFilter
from tallyhouse.llm.frames import BLOCK_BYTES, HotKeys, blocks, add_file_order_index
from tallyhouse.llm.sampling import sample_by_label
from tallyhouse.sources.files import staged
from tests.llm.support import EDGE_CASE_TEXTS, split_words
from tests.support import assert_same_rows, rows, settings


def test_words_split_on_ascii_whitespace_only():
    words = Words.split(
        pa.array(["skipped", *EDGE_CASE_TEXTS]).fill_null("")[1:], lower=True
    )
    actual = np.split(words.spellings()[words.ids], words.offsets[1:-1])
    assert [[w.decode() for w in tokens] for tokens in actual] == [
        split_words(t, True) for t in EDGE_CASE_TEXTS
    ]


def test_row_keys_stay_distinct_when_packing_would_overflow():
    columns = list(np.random.default_rng(0).choice([0, 2**20, 2**21 - 1], (7, 3000)))
    assert len(set(encode_row_keys(columns))) == len(set(zip(*columns)))


def test_blocks_are_bounded_without_splitting_texts():
    texts = ["a" * size for size in [BLOCK_BYTES // 4] * 6 + [3 * BLOCK_BYTES, 0, 1]]
    text_blocks = list(blocks([pa.record_batch({"text": [*texts, None]})], "text"))
    assert [len(block) for block in text_blocks] == [4, 3, 3]


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_salted_join_matches_plain_join_and_reduces_skew(spark, how):
    skewed_df = spark.range(9000).selectExpr("id", "if(id % 3 = 0, id, 7) as key")
    lookup_df = spark.range(1, 9000, 2).selectExpr("id as key", "-id as value")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_join_conf):
        joined = HotKeys(skewed_df.groupBy("key").count(), "key").join(
            skewed_df, lookup_df, "id", how
        )
        assert_same_rows(joined, skewed_df.join(lookup_df, "key", how))
        assert (
            max(n for _, n in rows(joined.groupBy(spark_partition_id()).count())) < 3000
        )


@pytest.mark.parametrize(("max_bytes", "most_false"), [(1 << 20, 200), (64, 40_000)])
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, max_bytes, most_false):
    bloom = BloomFilter.build(spark.range(10_000), max_bytes=max_bytes)
    candidates = spark.range(50_000).filter(bloom.may_hold(col("id")))
    true_positives, false_positives = candidates.selectExpr(
        "count_if(id < 1e4)", "count_if(id >= 1e4)"
    ).first()
    assert (
        true_positives == 10_000
        and false_positives <= most_false
        and bloom.blocks.nbytes <= max_bytes
    )


def test_sample_respects_row_and_byte_limits_and_ignores_partitioning(spark):
    docs = spark.range(3000).selectExpr(
        "nullif(id, 5) as doc_id",
        "if(id < 10, 'rare', if(id < 1000, 'long', if(id < 2900, 'short', null))) as y",
        "repeat('a', if(y = 'long', 100, 1)) as text",
    )
    limits = {"rows_per_label": 50, "bytes_per_label": 1950}
    sample = sample_by_label(docs, docs, "y", **limits)
    expected = [("long", 49.5, 20), ("rare", 1.0, 9), ("short", 38.0, 50)]
    assert rows(sample.groupBy("label", "weight").count()) == expected
    assert_same_rows(
        sample_by_label(docs.union(docs), docs.repartition(3), "y", **limits), sample
    )
    with pytest.raises(ValueError, match="more than"):
        sample_by_label(docs, docs, "doc_id", **limits)


def test_file_order_index_recovers_write_order(spark):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        staged_df = staged(spark.range(500).orderBy(desc("id")))
    assert len(staged_df.inputFiles()) > 1
    assert sorted(add_file_order_index(staged_df, "n").collect()) == [
        (n, 499 - n) for n in range(500)
    ]
    filtered = add_file_order_index(staged_df.filter("id % 2 = 1"), "n").orderBy("n")
    assert [row.id for row in filtered.collect()] == list(range(499, 0, -2))


def test_file_order_index_handles_task_ids_over_five_digits(spark, tmp_path):
    task_ids = [7, 10_001, 99_999, 100_000, 1_000_000]
    for task_id in task_ids:
        pq.write_table(
            pa.table({"task": [task_id]}),
            tmp_path / f"part-{task_id:05d}-job-c000.parquet",
        )
    indexed = add_file_order_index(spark.read.parquet(str(tmp_path)), "n")
    assert rows(indexed, "n", "task") == list(enumerate(task_ids))
