from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.boosting import BoostingTrainer
from tallyhouse.llm.quality_rules import (
    REPORTED_STATISTICS,
    QualityRules,
    compute_text_statistics,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_key,
    make_documents,
    prose,
    with_conflicting_columns,
    split_words,
)


def brute_force(text):
    tokens = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def rules(spark, labelled):
    docs, labels = labelled
    invalid_labels = spark.createDataFrame([(None, 1), (500, None)], labels.schema)
    return QualityRules.fit(
        with_conflicting_columns(docs),
        labels.filter("doc_id < 400").union(invalid_labels),
    )


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text("ab é#  \n\n\r", max_size=40), min_size=1, max_size=5))
def test_statistics_match_brute_force(texts):
    stats = compute_text_statistics(pa.array(texts))
    assert list(zip(*map(stats.get, REPORTED_STATISTICS))) == list(
        map(brute_force, texts)
    )


def test_classifies_held_out_documents(rules, labelled):
    docs, labels = labelled
    scored = rules.judge(docs.filter("doc_id >= 400")).join(labels, "doc_id")
    assert scored.filter("base_failed or int(kept) != quality").isEmpty()


def test_handles_edge_case_texts_and_threshold_boundaries(spark, rules, long_text):
    repeated_words, filler = (
        " ".join(f"{prefix}{n}" for n in range(25)) for prefix in "ab"
    )
    boundary_text = f"{repeated_words} {filler} {repeated_words} {filler.upper()}"
    texts = [
        prose(1, 50),
        prose(1, 49),
        boundary_text,
        boundary_text[:-4],
        long_text,
        *EDGE_CASE_TEXTS * 2,
    ]
    scored = collect_sorted_by_key(
        rules.judge(with_conflicting_columns(make_documents(spark, texts)))
    )
    for row, text in zip(scored, texts, strict=True):
        assert tuple(row[name] for name in REPORTED_STATISTICS) == brute_force(text)
    assert [row.doc_id for row in scored if not row.base_failed] == [0, 2]
    assert not any(row.kept for row in scored if row.base_failed)


def test_untrained_rules_apply_only_base_thresholds(spark, labelled):
    docs, labels = labelled
    untrained = QualityRules.fit(docs.limit(0), labels.limit(0))
    scored = collect_sorted_by_key(
        untrained.judge(make_documents(spark, [prose(1), "short"]))
    )
    assert [(row.kept, row.score) for row in scored] == [(True, 0.5), (False, 0.5)]
    assert untrained.judge(docs.limit(0)).isEmpty()


@pytest.mark.parametrize("direction", [1, -1, 0])
def test_monotonic_constraint_holds_on_non_monotonic_data(direction):
    rng = np.random.default_rng(0)
    features = rng.random((2000, 2))
    labels = np.sin(9 * features[:, 0]) + features[:, 1] > 0.5
    ensemble = BoostingTrainer(trees=30, depth=4).fit(
        features, labels, np.ones(2000), [direction, 0]
    )
    grid = np.stack(np.meshgrid(*[np.linspace(0, 1, 60)] * 2), axis=-1)
    deltas = np.diff(ensemble.log_odds(grid.reshape(-1, 2)).reshape(60, 60))
    assert (direction * deltas >= -1e-12).all() and deltas.any()
    if not direction:
        assert ((ensemble.probabilities(features) > 0.5) == labels).mean() > 0.97
