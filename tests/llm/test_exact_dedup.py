import hashlib

import pytest
from pyspark.sql.functions import length, xxhash64

from tallyhouse.llm.exact_dedup import drop_exact_duplicates, group_exact_duplicates
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    with_conflicting_columns,
)
from tests.support import sort_rows, rows


def brute_force_dedup(docs, select_canonical):
    ids_by_text = {}
    for doc_id, text in docs:
        ids_by_text.setdefault(text or "", []).append(doc_id)
    for text, doc_ids in ids_by_text.items():
        canonical_id = select_canonical(
            (doc_id for doc_id in doc_ids if doc_id is not None), default=None
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (doc_id, canonical_id, len(doc_ids), doc_id == canonical_id, digest)
            for doc_id in doc_ids
        )


@pytest.mark.parametrize(
    "options",
    [
        {"keep_largest": True},
        {"fan_in": 2},
        # Force digest collisions for nearly all texts, so only verification can distinguish them.
        {"fan_in": 3, "digest": lambda text: xxhash64(length(text) % 3)},
        {"compare_texts": True},
    ],
)
def test_duplicate_groups_match_brute_force(spark, early_salting, long_text, options):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(f"text {n % 170}" if n % 3 else "hot" for n in range(600)),
    ]
    texts += [long_text, long_text + ".", long_text, "Hot", "hot "]
    docs = [
        *enumerate(texts),
        (None, "hot"),
        (None, "no id"),
        (None, "no id"),
        (3, "one"),
    ]
    docs += [
        (-(2**63), "extremes"),
        (2**63 - 1, "extremes"),
        (3, "another text under one id"),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(docs, "doc_id long, text string")
    )
    expected = brute_force_dedup(docs, max if "keep_largest" in options else min)
    assert rows(group_exact_duplicates(df, **options)) == sort_rows(expected)


def test_keeps_one_full_row_per_text(spark):
    expected = [
        (1, "a", "x", "s"),
        (4, None, None, None),
        (None, "b", "x", "s"),
        (1, "c", "x", "s"),
    ]
    duplicates = [
        (1, "a", "x", "s"),
        (1, "a", "y", "s"),
        (2, "a", "x", "s"),
        (5, "", "x", "s"),
    ]
    duplicates += [(None, "a", "x", "s"), (None, "b", "x", "s")]
    docs = with_conflicting_columns(
        spark.createDataFrame(duplicates + expected, DOCUMENT_SCHEMA)
    )
    result = drop_exact_duplicates(docs)
    assert result.columns == docs.columns
    assert rows(result, "doc_id", "text", "lang", "source") == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert group_exact_duplicates(make_documents(spark, [])).isEmpty()
