from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, raise_error

import corpus_pipeline
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_key,
    replace_random_words,
    prose,
    with_conflicting_columns,
)
from tests.support import rows

STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_applies_every_stage(spark, tmp_path, library_tokenizer):
    languages = ["aa", "bb"] * 30
    clean_docs = [
        (n, prose(n, 150, lang), lang, f"s{n % 3}") for n, lang in enumerate(languages)
    ]
    dirty_docs = [
        (100, None, "aa", "s2"),
        (101, "123 456", "aa", "s2"),
        (102, clean_docs[2][1], "aa", "s2"),
        (103, replace_random_words(clean_docs[5][1], 1, 1), "bb", "s2"),
    ]
    spark.createDataFrame(clean_docs + dirty_docs, DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = collect_sorted_by_key(
        corpus_pipeline.run(spark, str(tmp_path)), "sequence"
    )

    assert [row.sequence for row in result] == list(range(60))
    assert Counter(row.source for row in result) == {"s0": 10, "s1": 20, "s2": 30}
    assert {row.doc_id for row in result if row.source == "s2"} == {
        *range(5, 60, 3),
        102,
    }
    assert "s0" not in {row.source for row in result[-10:]}
    texts_by_id = {doc_id: text for doc_id, text, *_ in clean_docs + dirty_docs}
    for row in result:
        ids = library_tokenizer.encode(
            texts_by_id[row.doc_id], add_special_tokens=False
        ).ids
        assert np.frombuffer(row.tokens, "<u4").tolist() == ids and row.lossless


@pytest.mark.parametrize(
    ("name", "keys"),
    [
        ("language_id", [1, 1, 2, None]),
        ("exact_dedup", [1, 2, 4, 5, None]),
        ("near_dedup", [1, 2, 3, 4, 5, None]),
        ("mix_sources", [1, 1, 2, None]),
        ("bpe_encode", [1, 1, 2, 3, 4, 5, None]),
    ],
)
def test_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, long_text, name, keys
):
    docs = [(1, prose(1, 500), "aa", None)] * 2 + [(2, long_text, None, None)]
    docs += [(None, prose(2), "aa", None)]
    docs += [(n, text, "aa", None) for n, text in enumerate(EDGE_CASE_TEXTS[:3], 3)]
    df = with_conflicting_columns(spark.createDataFrame(docs, DOCUMENT_SCHEMA))
    result = STAGES[name](spark, df, "")
    assert rows(result, "doc_id") == [(key,) for key in keys]
    assert name == "bpe_encode" or result.dtypes == df.dtypes


def test_empty_input_returns_no_rows(spark, tmp_path):
    spark.createDataFrame([], DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_resume_skips_completed_stages_unless_source_changed(
    spark, tmp_path, monkeypatch
):
    started_stages, failing_stages = [], {"second"}

    def make_stage(name):
        def add_one(spark, docs, sf_dir):
            started_stages.append(name)
            increment = (
                raise_error("failure made up for the test")
                if name in failing_stages
                else lit(1)
            )
            return docs.withColumn("id", col("id") + increment.cast("long"))

        return name, add_one

    def run_pipeline():
        return rows(
            corpus_pipeline.run_resumably(spark, str(tmp_path), str(tmp_path / "work"))
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_stage("first"), make_stage("second"), make_stage("last")],
    )
    spark.range(1).write.parquet(source_path := f"{tmp_path}/documents.parquet")
    with pytest.raises(Exception, match="made up"):
        run_pipeline()
    failing_stages.clear()
    assert run_pipeline() == [(3,)]
    assert started_stages == ["first", "second", "second", "last"]

    spark.range(1, 2).write.mode("append").parquet(source_path)
    assert run_pipeline() == [(3,), (4,)]
