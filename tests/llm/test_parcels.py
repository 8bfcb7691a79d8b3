from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import parcels
from tallyhouse.llm.arrays import Words, hash_ends, get_parent_indices
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, prose, split_words
from tests.llm.test_retries import inject_task_failure_once
from tests.support import rows

SIMILAR_URLS = [b"https://example.com/%05d/index.html" % n for n in range(20_000)]


def test_similar_keys_pack_into_compact_balanced_batches():
    counts = {b"": -(2**63), b"\xff\0": 2**63 - 1, **dict.fromkeys(SIMILAR_URLS, 1)}
    table = pa.table({"key": list(counts), "count": list(counts.values())})
    packed = pa.table(parcels._pack_by_bucket(table, 4))
    assert packed["rows"].to_pylist() == pytest.approx([5000] * 4, rel=0.1)
    assert packed.nbytes < 6 * len(counts)
    keys, (values,) = parcels._unpack_batches(packed, 1)
    assert sorted(zip(keys.to_pylist(), values)) == sorted(counts.items())


@pytest.mark.parametrize("least", [0, 5, 9, 100])
def test_keys_with_hash_collisions_are_counted_separately(monkeypatch, least):
    monkeypatch.setattr(parcels, "hash_whole", hash_ends)
    table = pa.table(
        {"key": [*SIMILAR_URLS[:3], b""] * 2, "count": [1, 2, 3, 4, 1, 3, 6, 1]}
    )
    expected = [(b"", 5), *zip(SIMILAR_URLS, [2, 5, 9])]
    totals = sorted(zip(*parcels._totals(table, least).to_pydict().values()))
    assert totals == [(key, count) for key, count in expected if count >= least]


@pytest.mark.parametrize("buckets", [1, 300])
def test_counts_and_joined_sums_are_exact_when_tasks_are_retried(spark, buckets):
    def build_lookups(block):
        words = Words.split(block)
        keys = words.vocabulary.take(words.ids)
        ones = np.ones(len(words.ids), np.int64)
        lookups = pa.table(
            {"key": keys, "text": get_parent_indices(words.offsets), "times": ones}
        )
        return [np.full(len(block), 7)], lookups

    def count_words(block):
        return (
            build_lookups(block)[1]
            .select(["key", "times"])
            .rename_columns(["key", "count"])
        )

    texts = [*map(prose, range(50)), *EDGE_CASE_TEXTS]
    word_counts = Counter(word for text in texts for word in split_words(text))
    docs = inject_task_failure_once(
        make_documents(spark, texts).selectExpr(
            "string(doc_id) id", "nvl(text, '') text"
        )
    )
    frequent_keys = parcels.find_frequent_keys(docs, count_words, 3, buckets)
    assert sorted(rows(frequent_keys)) == sorted(
        (w.encode(), n) for w, n in word_counts.items() if n >= 3
    )

    totals = (
        7
        + sum(word_counts[word] for word in split_words(text) if word_counts[word] >= 3)
        for text in texts
    )
    joined = parcels.join_and_sum(
        docs, build_lookups, ["count"], frequent_keys, buckets
    )
    assert sorted(rows(joined)) == sorted(
        (str(n), total) for n, total in enumerate(totals)
    )
