import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.quality_classifier import HashedFeatures, QualityClassifier
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_key,
    make_documents,
    prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(labelled):
    docs, labels = labelled
    return QualityClassifier.fit(docs, labels.filter("doc_id < 400"))


def test_classifies_held_out_documents(model, labelled):
    docs, labels = labelled
    scored = model.score(docs.filter("doc_id >= 400")).join(labels, "doc_id")
    assert scored.filter("predicted != quality").count() <= 2


def test_scores_match_softmax_of_averaged_embeddings(spark, model, long_text):
    texts = [*EDGE_CASE_TEXTS, prose(1), prose(1), long_text]
    scored = collect_sorted_by_key(
        model.score(with_conflicting_columns(make_documents(spark, texts)))
    )
    for row, text in zip(scored, texts, strict=True):
        ((buckets, feature_weights),) = HashedFeatures(
            pa.array([text or ""]), len(model.embeddings)
        ).bags()
        exp_logits = np.exp(
            feature_weights @ model.embeddings[buckets] @ model.weights + model.biases
        )
        assert row.score == pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-4)
        assert row.predicted == (row.score >= 0.5)


def test_word_features_include_unigram_bigram_and_character_ngrams():
    ((_, feature_weights),) = HashedFeatures(pa.array(["é漢"]), 1 << 20).bags()
    assert sorted(feature_weights) == pytest.approx([1 / 18] * 6 + [1 / 3] * 2)


def test_fit_ignores_partitioning_duplicates_and_invalid_labels(spark, model, labelled):
    docs, labels = labelled
    invalid_labels = spark.createDataFrame(
        [(None, 1), (500, None), (501, 7)], labels.schema
    )
    labels = with_conflicting_columns(
        labels.filter("doc_id < 400").union(invalid_labels)
    )
    retrained = QualityClassifier.fit(
        with_conflicting_columns(docs.union(docs).repartition(3)), labels
    )
    assert np.array_equal(retrained.embeddings, model.embeddings)


def test_empty_training_set_gives_uniform_scores(spark, labelled):
    docs, labels = labelled
    untrained = QualityClassifier.fit(docs.limit(0), labels.limit(0))
    assert untrained.score(make_documents(spark, ["text"]), keep=[]).collect() == [
        (0.5, 1)
    ]
    assert untrained.score(docs.limit(0)).isEmpty()
