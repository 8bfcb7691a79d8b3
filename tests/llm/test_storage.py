import numpy as np
import pytest
from pyspark.errors import AnalysisException

from tallyhouse.llm import storage
from tallyhouse.llm.language import LanguageIdentifier
from tallyhouse.llm.quality_classifier import QualityClassifier
from tallyhouse.llm.quality_rules import QualityRules
from tallyhouse.llm.suffix_tree import SuffixTreeModel
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_low_quality_text,
    prose,
)
from tests.support import assert_same_rows

MODELS = {
    "languages": (
        lambda docs: LanguageIdentifier.fit(docs, language="quality"),
        "identify",
    ),
    "classifier": (lambda docs: QualityClassifier.fit(docs, docs), "score"),
    "rules": (lambda docs: QualityRules.fit(docs, docs), "judge"),
    "suffix tree": (SuffixTreeModel.fit, "score"),
}


@pytest.mark.parametrize("size", [0, 80])
@pytest.mark.parametrize("name", MODELS)
def test_save_and_load_preserve_predictions(spark, tmp_path, name, size):
    fit, method_name = MODELS[name]
    examples = [
        (n, prose(n) if n % 2 else make_low_quality_text(n), n % 2) for n in range(size)
    ]
    training_df = spark.createDataFrame(
        examples, "doc_id long, text string, quality int"
    )
    model = fit(training_df.coalesce(1))
    model.save(spark, model_dir := str(tmp_path / "model"))
    loaded = type(model).load(spark, model_dir)
    docs = make_documents(
        spark, [*EDGE_CASE_TEXTS, prose(1000), make_low_quality_text(1000)]
    ).coalesce(1)
    assert_same_rows(
        getattr(loaded, method_name)(docs), getattr(model, method_name)(docs)
    )


def test_chunked_arrays_round_trip_and_reject_overwrite_or_wrong_model_type(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "PIECE_BYTES", 100)
    model_dir = str(tmp_path / "model")
    array = np.arange(300).reshape(100, 3)
    storage.save_arrays(spark, model_dir, QualityRules, {"table": array})
    with pytest.raises(AnalysisException, match="already exists"):
        storage.save_arrays(spark, model_dir, QualityRules, {"table": -array})
    assert np.array_equal(
        storage.load_arrays(spark, model_dir, QualityRules)["table"], array
    )
    with pytest.raises(ValueError, match="holds no QualityClassifier"):
        QualityClassifier.load(spark, model_dir)
