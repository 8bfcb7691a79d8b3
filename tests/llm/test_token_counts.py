from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import trim
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.llm.queries import get_default_tokenizer_path
from tallyhouse.llm.token_counts import TokenCountCache, TokenCounter
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_key,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import rows


@pytest.fixture
def cache(tmp_path):
    return TokenCountCache(
        str(tmp_path), TokenCounter.load(get_default_tokenizer_path())
    )


def test_shared_cache_isolates_counts_by_tokenizer(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, prose(1), "before <|endoftext|> <s> after"]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"):
        path = str(Path(get_default_tokenizer_path()).with_name(name))
        non_null_texts = [text or "" for text in texts]
        if name.endswith(".model"):
            expected = SentencePieceProcessor(model_file=path).encode(non_null_texts)
        else:
            expected = Tokenizer.from_file(path).encode_batch(
                non_null_texts, add_special_tokens=False
            )
        cache = TokenCountCache(str(tmp_path), TokenCounter.load(path))
        counts = collect_sorted_by_key(
            cache.count(with_conflicting_columns(make_documents(spark, texts)))
        )
        assert [row.n_tokens for row in counts] == list(map(len, expected))
        assert [row.n_bytes for row in counts] == [
            len(text.encode()) for text in non_null_texts
        ]


@pytest.mark.parametrize("bits_per_key", [16, 0])
def test_only_distinct_cache_misses_are_encoded(
    spark, tmp_path, early_salting, bits_per_key
):
    num_encoded = spark.sparkContext.accumulator(0)

    def count_characters(texts):
        lengths = [len(text) for text in texts.to_pylist()]
        num_encoded.add(sum(map(bool, lengths)))
        return lengths

    counter = TokenCounter("characters", count_characters)
    cache = TokenCountCache(str(tmp_path), counter, bits_per_key=bits_per_key)
    first = ["a" * n for n in range(1, 301)] + ["hot"] * 200
    second = first[150:] + ["b" * n for n in range(1, 301)] + ["new"] * 50
    for texts, cached_texts, expected_total in (
        (first, [], 301),
        (second, first, 602),
        (second, second, 602),
    ):
        counts = collect_sorted_by_key(cache.count(make_documents(spark, texts)))
        assert [row[2:] for row in counts] == [
            (len(text), text in cached_texts) for text in texts
        ]
        assert num_encoded.value == cache.entries(spark).count() == expected_total


def test_handles_edge_case_rows_and_normalised_texts(
    spark, cache, library_tokenizer, long_text
):
    docs = [(1, " a b "), (1, " a b "), (None, "a b"), (2, long_text)]
    trimming_cache = replace(cache, normalise=trim)
    counts = trimming_cache.count(spark.createDataFrame(docs, ["doc_id", "text"]))
    long_text_row = (2, len(long_text), len(library_tokenizer.encode(long_text)), False)
    assert rows(counts) == [
        (1, 3, 2, False),
        (1, 3, 2, False),
        long_text_row,
        (None, 3, 2, False),
    ]
    assert cache.entries(spark).count() == 2


def test_empty_input_returns_empty_result(spark, cache):
    assert cache.count(make_documents(spark, [])).isEmpty()
