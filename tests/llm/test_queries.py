"""Check full-table queries on the sample data against SQL, the tokenizer and held-out labels."""

import hashlib
import struct

import pytest
from pyspark.sql.functions import avg, col, expr

from tallyhouse.llm import queries
from tests.llm.support import collect_sorted_by_key, run_sql, split_words
from tests.support import assert_same_table


@pytest.fixture
def docs(spark, sample_dir):
    return queries.read_table(spark, sample_dir, "documents")


@pytest.fixture
def labels(spark, sample_dir):
    return queries.read_table(spark, sample_dir, "labels")


def fraction_matching(df, condition):
    return df.agg(avg(expr(condition).cast("int"))).first()[0]


@pytest.mark.parametrize(
    ("query", "name"),
    [
        (queries.exact_duplicates, "exact_duplicates"),
        (queries.url_verdicts, "url_verdicts"),
        (queries.quality_verdicts, "document_statistics"),
        (queries.language_model_scores, "unigram_scores"),
        (queries.near_duplicates, "near_duplicates"),
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query, name):
    expected = run_sql(name, sample_dir)
    assert_same_table(
        query(spark, sample_dir).select(expected.column_names).toArrow(), expected
    )


def test_language_id_is_accurate_on_held_out_documents(spark, sample_dir, docs):
    predictions = queries.document_languages(spark, sample_dir).join(docs, "doc_id")
    assert fraction_matching(predictions.where("held_out"), "lang_pred = lang") >= 0.97


def test_quality_classifier_has_high_held_out_recall_for_both_labels(
    spark, sample_dir, labels
):
    scored = (
        queries.quality_scores(spark, sample_dir)
        .join(labels, "doc_id")
        .where("held_out")
    )
    for label in (0, 1):
        assert (
            fraction_matching(
                scored.where(col("quality") == label), "predicted = quality"
            )
            >= 0.9
        )


def test_quality_rules_keep_high_quality_and_drop_low_quality_documents(
    spark, sample_dir, labels
):
    scored = queries.quality_verdicts(spark, sample_dir).join(labels, "doc_id")
    assert fraction_matching(scored, "kept = (quality = 1 and not base_failed)") >= 0.99


def test_source_mixture_approximates_weighted_targets(spark, sample_dir, docs):
    plan = queries.source_mixture(spark, sample_dir).toPandas().sort_values("doc_id")
    assert list(plan["size"]) == [
        len(split_words(row.text)) for row in collect_sorted_by_key(docs)
    ]
    assert (plan["taken"] <= 3 * plan["size"]).all()
    source_groups = [group for _, group in plan.groupby("source")]
    weights = [i % 3 + 1 for i in range(len(source_groups))]
    for group, weight in zip(source_groups, weights):
        (target,) = set(group["target"])
        assert target == pytest.approx(plan["size"].sum() * weight / sum(weights))
        assert abs(group["taken"].sum() - target) <= group["size"].max() / 2


def test_tokens_match_library_tokenizer(spark, sample_dir, docs, library_tokenizer):
    counts = collect_sorted_by_key(queries.token_counts(spark, sample_dir))
    round_trips = collect_sorted_by_key(queries.token_round_trips(spark, sample_dir))
    for doc, count, round_trip in zip(
        collect_sorted_by_key(docs), counts, round_trips, strict=True
    ):
        ids = library_tokenizer.encode(doc.text, add_special_tokens=False).ids
        decoded = library_tokenizer.decode(ids, skip_special_tokens=False)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        digests = [
            hashlib.sha256(data).hexdigest() for data in (packed, decoded.encode())
        ]
        assert count == (doc.doc_id, len(doc.text.encode()), len(ids), len(ids) > 512)
        assert round_trip == (doc.doc_id, len(ids), *digests)
