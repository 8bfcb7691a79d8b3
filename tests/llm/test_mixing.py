import numpy as np
from pyspark.sql.functions import col, lit

from tallyhouse.llm.mixing import Curriculum, word_count
from tallyhouse.llm.queries import build_ramped_curriculum
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_physical_plan, rows, settings

SCHEDULE_SCHEMA = "source string, weights array<double>"


def make_documents_by_source(spark, counts):
    """Create the given number of documents per source. The tests treat each as 10 words long."""
    sources = [source for source, count in counts.items() for _ in range(count)]
    return spark.createDataFrame(list(enumerate(sources)), "doc_id long, source string")


def test_redistributes_budget_from_capped_sources(spark):
    # Sorted by name (nulls last), the sources have weights 1, 2, 3 and 1.
    # Source "a" exceeds its cap only after é's excess budget is redistributed.
    docs = make_documents_by_source(spark, {"B": 400, "a": 110, "é": 10, None: 480})
    plan = build_ramped_curriculum(docs).plan(docs, lit(10))
    totals = plan.groupBy("source", "source_size", "target").sum("taken")
    assert rows(totals) == [
        ("B", 4000, 3200.0, 3200),
        ("a", 1100, 3300.0, 3300),
        ("é", 100, 300.0, 300),
        (None, 4800, 3200.0, 3200),
    ]


def test_output_order_follows_source_schedules(spark):
    schedules = {
        "flat": [1.0, 1.0],
        "rising": [0.0, 4.0],
        "pausing": [3.0, 0.0, 0.0, 3.0],
    }
    docs = make_documents_by_source(spark, dict.fromkeys(schedules, 400))
    curriculum = Curriculum(
        spark.createDataFrame(list(schedules.items()), SCHEDULE_SCHEMA)
    )
    mixed = curriculum.mix(docs, lit(10)).toPandas()
    assert mixed["position"].is_monotonic_increasing and len(mixed) == 1200

    times = np.linspace(0, 1, 3001)
    for source, weights in schedules.items():
        cumulative_weights = (
            np.interp(times, np.linspace(0, 1, len(weights)), weights).cumsum() / 3000
        )
        cumulative_counts = np.searchsorted(
            mixed[mixed["source"] == source]["position"], times
        )
        assert np.abs(cumulative_counts - 300 * cumulative_weights).max() < 1


def test_mixture_depends_on_seed_but_not_partitioning(spark):
    docs = make_documents_by_source(spark, {"a": 300, "b": 50})
    schedules = build_ramped_curriculum(docs).schedules
    baseline = Curriculum(schedules).mix(docs, lit(10)).collect()
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            Curriculum(schedules).mix(docs.repartition(5), lit(10)).collect()
            == baseline
        )
    assert Curriculum(schedules, seed=1).mix(docs, lit(10)).collect() != baseline


def test_handles_edge_case_rows_and_schedules(spark, long_text):
    texts = [*EDGE_CASE_TEXTS, long_text]
    docs = [(n, text, None, "odd") for n, text in enumerate(texts)]
    docs += [(None, "a b", None, None), (20, "c d", None, None)] * 2
    docs += [
        (30, "e", None, "unlisted"),
        (31, "f", None, "weightless"),
        (32, "", None, "empty"),
    ]
    schedules = [("odd", [1.0, None]), (None, [0.0, 0.0]), (None, [1.0, 1.0])]
    schedules += [
        ("empty", [1.0, 1.0]),
        ("weightless", [0.0, -1.0]),
        ("unlisted", None),
    ]
    curriculum = Curriculum(
        spark.createDataFrame(schedules, SCHEDULE_SCHEMA), budget=5, max_repeats=2
    )
    df = with_conflicting_columns(spark.createDataFrame(docs, DOCUMENT_SCHEMA))
    plan = curriculum.plan(df, word_count(col("text")))

    assert len(plan_rows := plan.collect()) == len(docs)
    for row in plan_rows:
        expected_repeats = 2 if row.size and row.source in ("odd", None) else 0
        assert (row.size, row.taken) == (
            len(split_words(row.text)),
            expected_repeats * len(split_words(row.text)),
        )
        assert len(row.positions) == expected_repeats and row.own_0 == "extra"
    assert not any(
        node in get_physical_plan(plan)
        for node in ("Python", "Arrow", "Pandas", "Cartesian")
    )


def test_empty_input_returns_no_rows(spark):
    docs = make_documents_by_source(spark, {})
    assert build_ramped_curriculum(docs).mix(docs, lit(10)).isEmpty()
