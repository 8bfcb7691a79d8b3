import math
import random
from collections import Counter, defaultdict
from dataclasses import replace
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import suffix_tree
from tallyhouse.llm.arrays import ByteStringIndex, hash_ends
from tallyhouse.llm.bloom import BloomFilter
from tallyhouse.llm.suffix_tree import TreeGrowthParams, SuffixTreeModel
from tallyhouse.sources import files
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_key,
    make_documents,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import rows

GROWTH = TreeGrowthParams(min_count=3)


def make_corpus(seeds):
    """Yield random texts with phrases whose last word depends on the previous one to three words."""
    phrases = [
        "red apple",
        "New York city",
        "old York minster",
        "a to be done",
        "b to be seen",
    ]
    for seed in seeds:
        sampled = random.Random(seed).choices(phrases, k=4)
        yield " ".join(
            f"{phrase} {prose(10 * seed + n, 3)}" for n, phrase in enumerate(sampled)
        )


class ReferenceTree:
    """Dictionary-based, non-vectorized reference implementation of the suffix tree model."""

    def __init__(self, texts):
        self.after = defaultdict(Counter)
        for text in texts:
            for history, token in self.steps(text):
                for start in range(len(history) + 1):
                    self.after[history[start:]][token] += 1
        self.tokens = self.after[()].total()
        self.probability = cache(self.probability)
        selected = [
            context
            for context in list(self.after)
            if context and self.diverges(context)
        ]
        self.states = {
            context[start:] for context in selected for start in range(len(context) + 1)
        }

    @staticmethod
    def steps(text):
        tokens = ["", *split_words(text, lower=True), ""]
        for position in range(1, len(tokens)):
            yield tuple(tokens[max(position - GROWTH.max_depth, 0) : position]), tokens[
                position
            ]

    def own(self, context):
        return [
            token for token, n in self.after[context].items() if n >= GROWTH.min_count
        ]

    def probability(self, context, token):
        counts = self.after[context]
        if not context:
            return (counts[token] + 1) / (self.tokens + len(counts) + 1)
        prior = self.probability(context[1:], token)
        if counts[token] >= GROWTH.min_count:
            return (counts[token] + GROWTH.prior_count * prior) / (
                counts.total() + GROWTH.prior_count
            )
        remaining_mass, parent_remaining_mass = (
            1
            - sum(
                self.probability(state, frequent_token)
                for frequent_token in self.own(context)
            )
            for state in (context, context[1:])
        )
        return prior * remaining_mass / parent_remaining_mass

    def diverges(self, context):
        counts = self.after[context]
        if counts.total() < GROWTH.min_count:
            return False
        ratios = {
            t: self.probability(context, t) / self.probability(context[1:], t)
            for t in counts
        }
        gain = sum(n * math.log(ratios[token]) for token, n in counts.items())
        return gain > GROWTH.penalty * math.log(self.tokens) * max(
            len(self.own(context)), 1
        )

    def state(self, history):
        return history if history in self.states else self.state(history[1:])

    def score(self, text):
        return sum(
            math.log10(self.probability(self.state(h), t)) for h, t in self.steps(text)
        )


@pytest.fixture(scope="module")
def training():
    return [*make_corpus(range(200)), *EDGE_CASE_TEXTS * 2]


@pytest.fixture(scope="module")
def model(spark, training):
    return SuffixTreeModel.fit(
        with_conflicting_columns(make_documents(spark, training)), growth=GROWTH
    )


def test_scores_match_reference_implementation(spark, model, training, long_text):
    reference = ReferenceTree(training)
    assert {
        ("red",),
        ("new", "york"),
        ("a", "to", "be"),
        ("to", "be"),
    } <= reference.states
    assert ("york", "city") not in reference.states
    for state in reference.states:
        total = sum(
            reference.probability(state, token)
            for token in [*reference.after[()], "unknown"]
        )
        assert total == pytest.approx(1)

    texts = [
        *make_corpus(range(190, 230)),
        *EDGE_CASE_TEXTS,
        long_text,
        "a to be",
        "be done",
    ]
    scored = collect_sorted_by_key(
        model.score(with_conflicting_columns(make_documents(spark, texts)))
    )
    for row, text in zip(scored, texts, strict=True):
        tokens = [*split_words(text, lower=True), ""]
        assert row.n_tokens == len(tokens)
        assert row.n_known == sum(token in reference.after[()] for token in tokens)
        base_score = sum(
            math.log10(reference.probability((), token)) for token in tokens
        )
        assert (row.base_score, row.score) == pytest.approx(
            (base_score, reference.score(text))
        )


def test_context_improves_scores_for_held_out_but_not_reversed_texts(spark, model):
    texts = list(make_corpus(range(300, 320)))
    texts += [" ".join(reversed(text.split())) for text in texts]
    gains = [
        row.score - row.base_score
        for row in collect_sorted_by_key(model.score(make_documents(spark, texts)))
    ]
    assert min(gains[:20]) > 0 > max(gains[20:])


def test_null_and_duplicate_keys_are_scored_independently(spark, model):
    docs = spark.createDataFrame(
        [(1, "12345"), (1, "12345"), (None, "12345")], ["doc_id", "text"]
    )
    scored = rows(model.score(docs))
    assert [row[0] for row in scored] == [1, 1, None] and len(
        {row[1:] for row in scored}
    ) == 1


def test_learns_contexts_with_low_relative_frequency(spark):
    # Each of these 12,000 contexts has a relative frequency of 1 in 36,000 tokens.
    texts = [f"first{n} second{n}" for n in range(12_000)]
    model = SuffixTreeModel.fit(make_documents(spark, texts * 5))
    reference = ReferenceTree(texts * 5)
    assert all((text.split()[0],) in reference.states for text in texts)
    scored = collect_sorted_by_key(model.score(make_documents(spark, texts)))
    assert [row.score for row in scored] == pytest.approx(
        list(map(reference.score, texts))
    )


@pytest.mark.parametrize(
    "min_share, held_grams", [(0.03, 1000), (1.0, 1000), (0.0, 20)]
)
def test_in_memory_ngram_limits_do_not_affect_scores(
    spark, model, training, early_salting, monkeypatch, min_share, held_grams
):
    docs = make_documents(spark, [*make_corpus(range(190, 230)), *EDGE_CASE_TEXTS])
    expected = collect_sorted_by_key(model.score(docs))
    monkeypatch.setattr(suffix_tree, "_HELD_GRAMS", held_grams)
    monkeypatch.setattr(suffix_tree, "_SKEW_SAMPLE", 1.0)
    growth = replace(GROWTH, min_share=min_share)
    limited_model = SuffixTreeModel.fit(make_documents(spark, training), growth=growth)
    assert collect_sorted_by_key(limited_model.score(docs)) == expected
    assert limited_model.held_from > model.held_from
    assert (
        limited_model.grams.filter(f"count >= {limited_model.held_from}").count()
        <= held_grams
    )


def test_intermediate_files_are_cleaned_up(spark, training, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "shared_folder", lambda _: tmp_path.as_uri())
    original_conf = spark.conf.getAll
    model = SuffixTreeModel.fit(make_documents(spark, training), growth=GROWTH)
    model_files = set(tmp_path.rglob("*.parquet"))
    assert {path.as_uri() for path in model_files} == set(model.grams.inputFiles())

    scored = model.score(
        make_documents(spark, [" ".join(f"unseen{n}" for n in range(100_000))])
    )
    assert scored.first().n_tokens == 100_001
    assert (
        sum(
            path.stat().st_size
            for path in set(tmp_path.rglob("*.parquet")) - model_files
        )
        < 20_000
    )
    assert spark.conf.getAll == original_conf


def test_invalid_utf8_tokens_score_like_valid_tokens(spark):
    # The malformed tokens are synthetic test data.
    def fit_and_score(vocabulary):
        texts = [
            (n, b" ".join(vocabulary[n % 3 :] + vocabulary[: n % 2])) for n in range(60)
        ]
        docs = spark.createDataFrame(texts, "doc_id long, text binary").coalesce(1)
        return collect_sorted_by_key(
            SuffixTreeModel.fit(docs, growth=TreeGrowthParams(min_share=1.0)).score(
                docs
            )
        )

    assert fit_and_score([b"\xf0", b"b\xe2", b"\xff\xc3", b"\x80"]) == fit_and_score(
        [b"a", b"b", b"c", b"d"]
    )


def test_backoff_stays_finite_for_heavily_duplicated_text(spark):
    # The corpus repeats one text: tokens 1 to 4, each determined by the previous one. 0 marks the end.
    num_copies = 10**12
    tokens = [b"0", b"1", b"2", b"3", b"4", b"0"]
    unigrams = [
        (token, num_copies, (num_copies + 1) / (5 * num_copies + 6))
        for token in tokens[1:]
    ]
    level_df = spark.createDataFrame(
        unigrams, "key binary, count long, probability double"
    )
    for length in range(2, 5):
        keys = [
            b" ".join(tokens[start : start + length]) for start in range(7 - length)
        ]
        ngrams_df = spark.createDataFrame(
            [(key, num_copies) for key in keys], "key binary, count long"
        )
        level_df = suffix_tree._add_smoothed_probabilities(
            ngrams_df, level_df, TreeGrowthParams()
        ).localCheckpoint()
        contexts = suffix_tree._contexts(
            level_df, 5 * num_copies, TreeGrowthParams()
        ).collect()
        assert len(contexts) == len(keys) and all(
            math.isfinite(row.backoff) for row in contexts
        )


def test_fit_and_score_handle_empty_input(spark):
    model = SuffixTreeModel.fit(make_documents(spark, []))
    assert rows(model.score(make_documents(spark, ["a b"]))) == [(0, 3, 0, 0.0, 0.0)]
    assert model.score(make_documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "length, expected", [(2, [1, 1, 999, 1000]), (3, [1, 1, 999, 999])]
)
def test_deduplicates_ngram_keys_and_preserves_counts(length, expected):
    saturated_filter = BloomFilter(np.full((1, 8), -1))
    tokens = suffix_tree._TokenBatch(
        pa.array(["to be " * 1000]), ByteStringIndex(pa.array([b""]))
    )
    keys, ids = tokens.distinct(tokens.extensions(length, saturated_filter), length)
    assert len(keys) == len(keys.unique()) == 4
    assert sorted(np.bincount(ids)) == expected


def test_index_resolves_hash_collisions():
    colliding = [b"aaaaaaaa%dzzzzzzzz" % middle for middle in range(4)]
    assert len(set(hash_ends(pa.array(colliding)))) == 1
    lookup_keys = pa.array([*colliding, b"", b"\0", b"a"])
    assert list(
        ByteStringIndex(pa.array([b"a", *colliding[1:], b""])).find(lookup_keys)
    ) == [-1, 1, 2, 3, 4, -1, 0]
    assert (
        list(ByteStringIndex(pa.array([], pa.binary())).find(lookup_keys)) == [-1] * 7
    )
