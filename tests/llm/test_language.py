import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.language import ContextTree, LanguageIdentifier, iter_longest_ngrams
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_key,
    make_documents,
    prose,
    with_conflicting_columns,
)


def fit_single_language_model(texts, order):
    ngrams = np.concatenate(
        [ngrams for ngrams, _ in iter_longest_ngrams(pa.array(texts), order)]
    )
    return LanguageIdentifier(
        {"only": ContextTree(*np.unique(ngrams, return_counts=True))}, order
    )


def brute_force_bits(training_texts, text, order):
    bits = 0.0
    for position, byte in enumerate(text):
        excluded = set()
        for length in range(min(order, position), -1, -1):
            context = text[position - length : position]
            byte_counts = Counter(
                training_text[i]
                for training_text in training_texts
                for i in range(length, len(training_text))
                if training_text[i - length : i] == context
                and training_text[i] not in excluded
            )
            if byte_counts:
                bits -= math.log2(
                    byte_counts.get(byte, len(byte_counts))
                    / (byte_counts.total() + len(byte_counts))
                )
            if byte in byte_counts:
                break
            excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        (n, prose(n, 60, lang), lang, "s") for n, lang in enumerate(["aa", "bb"] * 20)
    ]
    docs += [
        (90, None, "aa", None),
        (91, prose(1), None, "s"),
        (None, prose(2), "cc", "s"),
    ]
    docs += docs[:1]
    return LanguageIdentifier.fit(
        with_conflicting_columns(spark.createDataFrame(docs, DOCUMENT_SCHEMA))
    )


@pytest.mark.parametrize("order", [0, 2, 3, 6])
def test_code_lengths_match_brute_force(order):
    training_texts = [prose(1, 30).encode(), b"a", b"", "kalö kalo".encode()]
    texts = [
        prose(2, 10).encode(),
        b"",
        b"k",
        "ka 漢 kalö".encode(),
        training_texts[0][:40],
    ]
    expected = [brute_force_bits(training_texts, text, order) for text in texts]
    assert fit_single_language_model(training_texts, order).code_lengths(
        pa.array(texts)
    )[:, 0] == pytest.approx(expected)


@pytest.mark.parametrize("extra", [b"", bytes(range(256))])
@pytest.mark.parametrize("context", [b"", b"k", b"kal", b"a l", b"??a", b"???"])
def test_next_byte_probabilities_sum_to_one(context, extra):
    (tree,) = fit_single_language_model(
        [prose(1, 200).encode(), extra], 3
    ).trees.values()
    ngrams = (int.from_bytes(b"\x01" + context) << 8) + np.arange(256)
    assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_text_longer_than_one_block_is_scored_in_full():
    text = prose(3, 100)
    bits_once, bits_twice, bits_many = fit_single_language_model(
        [prose(1)], 3
    ).code_lengths(pa.array([text, text * 2, text * 9000]))
    assert bits_many == pytest.approx(bits_once + 8999 * (bits_twice - bits_once))


def test_identifies_unseen_and_edge_case_texts(spark, model, long_text):
    texts = [
        prose(100, 12),
        prose(101, 12, "bb"),
        prose(5, 500, "bb") + long_text,
        *EDGE_CASE_TEXTS,
    ]
    result = collect_sorted_by_key(
        model.identify(with_conflicting_columns(make_documents(spark, texts)))
    )
    assert sorted(model.trees) == ["aa", "bb"]
    assert [row.lang_pred for row in result[:3]] == ["aa", "bb", "aa"]
    for row, text in zip(result, texts, strict=True):
        if any(map(str.isalpha, text or "")):
            assert row.lang_pred in model.trees and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.code_bits) == ("und", 0, None)


def test_keeps_only_recognised_languages(spark, model):
    texts = [
        prose(100),
        prose(101, 80, "bb"),
        None,
        "",
        "123 456",
        "漢字と仮名の文章です" * 5,
    ]
    docs = with_conflicting_columns(make_documents(spark, texts))
    assert (
        collect_sorted_by_key(model.keep_recognised(docs))
        == collect_sorted_by_key(docs)[:2]
    )
    assert (
        collect_sorted_by_key(model.keep_recognised(docs.union(docs), languages=["bb"]))
        == collect_sorted_by_key(docs)[1:2] * 2
    )


def test_ties_are_broken_alphabetically(spark):
    docs = spark.createDataFrame(
        [(1, "same", "zz", "s"), (2, "same", "yy", "s")], DOCUMENT_SCHEMA
    )
    prediction = LanguageIdentifier.fit(docs).identify(docs).first()
    assert (prediction.lang_pred, prediction.score) == ("yy", 0.5)


def test_handles_empty_input_and_empty_training_set(spark, model):
    empty_df = spark.createDataFrame([], DOCUMENT_SCHEMA)
    assert model.identify(empty_df).isEmpty()
    untrained = LanguageIdentifier.fit(empty_df)
    assert untrained.identify(make_documents(spark, ["a"])).first().lang_pred == "und"
    assert untrained.keep_recognised(
        make_documents(spark, ["a", "1", None])
    ).collect() == [(0, "a")]
