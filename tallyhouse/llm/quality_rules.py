"""Quality filtering with two fixed thresholds and boosted trees trained on document statistics."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.arrays import (
    Words,
    to_list_array,
    get_byte_buffers,
    encode_row_keys,
    get_parent_indices,
    sum_segments,
)
from tallyhouse.llm.boosting import BoostingTrainer, TreeEnsemble
from tallyhouse.llm.frames import column, map_texts
from tallyhouse.llm.sampling import sample_by_label
from tallyhouse.llm.storage import load_arrays, save_arrays

# Bytes to count, keyed by statistic name. UTF-8 continuation bytes do not start a character.
_BYTE_CLASSES = {
    "n_spaces": b" \t\n\v\f\r",
    "n_continuations": bytes(range(0x80, 0xC0)),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "n_digits": b"0123456789",
    "n_exclamations": b"!?",
}
REPORTED_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Model features as (numerator, denominator, monotonic constraint). The constraint is the only
# direction in which a higher ratio may move the score (0: unconstrained).
FEATURES = (
    ("n_words", None, 1),
    ("n_words", "n_lines", 0),
    ("word_chars", "n_words", 0),
    ("n_symbols", "n_words", -1),
    ("n_exclamations", "n_words", -1),
    ("n_capitals", "word_chars", -1),
    ("n_digits", "word_chars", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_doubled_words", "n_words", -1),
)


@dataclass(frozen=True)
class QualityRules:
    """A tree ensemble that predicts from `FEATURES` the probability that a document is good."""

    forest: TreeEnsemble

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        key: str = "doc_id",
        text: str = "text",
        label: str = "quality",
        rows_per_label: int = 5000,
        bytes_per_label: int = 32 << 20,
        boosting: BoostingTrainer = BoostingTrainer(),
    ) -> "QualityRules":
        """Train on a sample of untruncated texts whose `label` in `labels` is 1 (good) or 0.

        `rows_per_label` and `bytes_per_label` bound the sample, and only its features are collected
        to the driver. Rows with a null id or any other label are ignored. With no training
        examples, every score is 0.5.
        """
        sample = sample_by_label(
            docs,
            labels.where(column(label).cast("int").isin(0, 1)),
            label,
            rows_per_label=rows_per_label,
            bytes_per_label=bytes_per_label,
            key=key,
            text=text,
        )

        def extract_features(texts: pa.StringArray) -> list[pa.Array]:
            ratios = _features(compute_text_statistics(texts))
            return [
                to_list_array(ratios.ravel(), np.arange(len(texts) + 1) * len(FEATURES))
            ]

        featurized = map_texts(
            sample,
            "text",
            extract_features,
            "features array<double>",
            ["id", "label", "weight"],
        )
        examples = featurized.toArrow().sort_by(
            [("id", "ascending"), ("label", "ascending")]
        )
        features = (
            pc.list_flatten(examples["features"]).to_numpy().reshape(-1, len(FEATURES))
        )
        targets = examples["label"].cast(pa.int64()).to_numpy()
        weights = examples["weight"].to_numpy()
        weights = weights * len(weights) / max(weights.sum(), 1)
        return cls(
            boosting.fit(
                features, targets, weights, [constraint for *_, constraint in FEATURES]
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "QualityRules":
        """Load a model that `save` wrote to `folder`."""
        arrays = load_arrays(spark, folder, cls)
        return cls(TreeEnsemble(**arrays | {"depth": int(arrays["depth"])}))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder, so that later runs can score without labels."""
        save_arrays(spark, folder, type(self), vars(self.forest))

    def judge(
        self,
        docs: DataFrame,
        *,
        text: str = "text",
        keep: Sequence[str] | None = None,
        min_words: int = 50,
        max_repeat_percent: int = 50,
        min_score: float = 0.5,
    ) -> DataFrame:
        """Return the `keep` columns (all by default) plus `REPORTED_STATISTICS` and quality flags.

        `base_failed` flags a text with fewer than `min_words` words or more than
        `max_repeat_percent` of them repeated. Any other text is `kept` if its model `score` is at
        least `min_score`.

        A null text is treated as empty, so all its statistics are 0. Rows are scored independently,
        and output columns replace input columns of the same name.
        """

        def score_batch(texts: pa.StringArray) -> list[np.ndarray]:
            counts = compute_text_statistics(texts)
            n_words = counts["n_words"]
            n_repeat_words = counts["n_repeat_words"]
            failed = (n_words < min_words) | (
                100 * n_repeat_words > max_repeat_percent * n_words
            )
            scores = self.forest.probabilities(_features(counts))
            return [
                *map(counts.get, REPORTED_STATISTICS),
                failed,
                ~failed & (scores >= min_score),
                scores,
            ]

        statistics_schema = ", ".join(f"{name} long" for name in REPORTED_STATISTICS)
        output_schema = (
            f"{statistics_schema}, base_failed boolean, kept boolean, score double"
        )
        return map_texts(docs, text, score_batch, output_schema, keep)


def compute_text_statistics(texts: pa.StringArray) -> dict[str, np.ndarray]:
    """Compute exact character, word and line counts over the full length of each text.

    Besides the `_BYTE_CLASSES` counts, the result contains:

    - `n_words`, `word_chars`: words and the characters in them.
    - `n_doubled_words`: words equal to the preceding word.
    - `n_repeat_words`: words in trigrams that occur more than once.
    - `n_lines`: non-blank lines.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    """
    data, offsets = get_byte_buffers(texts)
    class_lookup = np.zeros(256, np.uint8)
    for class_id, byte_values in enumerate(_BYTE_CLASSES.values(), 1):
        class_lookup[list(byte_values)] = class_id
    class_ids = class_lookup.take(data)
    counts = {
        name: sum_segments(class_ids == class_id, offsets)
        for class_id, name in enumerate(_BYTE_CLASSES, 1)
    }
    counts["word_chars"] = (
        np.diff(offsets) - counts["n_spaces"] - counts["n_continuations"]
    )
    return (
        counts
        | _compute_word_statistics(Words.split(texts))
        | _compute_line_statistics(texts)
    )


def _compute_word_statistics(words: Words) -> dict[str, np.ndarray]:
    trigrams = words.windows(3)
    trigram_keys = pd.Series(
        encode_row_keys([get_parent_indices(trigrams.offsets), *trigrams.columns])
    )
    repeat_starts = trigrams.starts[trigram_keys.duplicated(keep=False).to_numpy()]
    is_repeated = np.zeros(len(words.ids), bool)
    is_repeated[repeat_starts[:, None] + np.arange(3)] = True

    is_doubled = np.diff(words.ids, prepend=-1) == 0
    is_doubled[words.offsets[:-1][np.diff(words.offsets) > 0]] = False
    return {
        "n_words": np.diff(words.offsets),
        "n_repeat_words": sum_segments(is_repeated, words.offsets),
        "n_doubled_words": sum_segments(is_doubled, words.offsets),
    }


def _compute_line_statistics(texts: pa.StringArray) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    offsets = lines.offsets.to_numpy()
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines.values)).to_numpy() > 0
    line_ids = lines.values.dictionary_encode().indices.to_numpy()
    is_duplicate = (
        pd.Series(encode_row_keys([get_parent_indices(offsets), line_ids]))
        .duplicated()
        .to_numpy()
    )
    return {
        "n_lines": sum_segments(has_word, offsets),
        "n_dup_lines": sum_segments(has_word & is_duplicate, offsets),
    }


def _features(counts: dict[str, np.ndarray]) -> np.ndarray:
    ratios = [
        counts[numer] / np.maximum(counts.get(denom, 1), 1)
        for numer, denom, _ in FEATURES
    ]
    return np.column_stack(ratios)
