"""A quality classifier over learned subword embeddings.

Words, word bigrams and character n-grams are hashed into buckets, each with a learned embedding.
A document's embedding is their average, and a softmax layer maps it to the probabilities of
label 0 and label 1. A word's n-grams have the same total weight as the word itself, so long words
do not dominate the average.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.arrays import (
    Words,
    hash_rows,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    sum_segments,
)
from tallyhouse.llm.frames import blocks, column, map_texts
from tallyhouse.llm.sampling import sample_by_label
from tallyhouse.llm.storage import load_arrays, save_arrays

NGRAM_LENGTHS = (2, 3, 4)
# Reserved bucket for a word followed by itself, so that repetition is learned once for all words.
_DOUBLED_WORD_FEATURE = 0

# A document's distinct bucket ids and their weights in its average.
FeatureBag = tuple[np.ndarray, np.ndarray]


class HashedFeatures:
    """Hashed features for a batch of texts. N-grams are hashed once per distinct word."""

    def __init__(self, texts: pa.StringArray, buckets: int):
        words = Words.split(texts)
        hashes = words.hashes()
        self._ids = words.ids
        self._offsets = words.offsets
        self._word_buckets = _hash_to_bucket(hashes, buckets)

        # The first word of each text is paired with a start-of-text marker.
        current = hashes[words.ids]
        previous = np.roll(current, 1)
        previous[words.offsets[:-1][np.diff(words.offsets) > 0]] = 0
        bigram_buckets = _hash_to_bucket(hash_rows([previous, current]), buckets)
        self._pair_buckets = np.where(
            previous == current, _DOUBLED_WORD_FEATURE, bigram_buckets
        )

        ngram_hashes, self._gram_offsets = _hash_character_ngrams(words.spellings())
        self._gram_buckets = _hash_to_bucket(ngram_hashes, buckets)

    def average(self, values: np.ndarray) -> np.ndarray:
        """Return each text's weighted average of per-bucket `values`, or 0 if it has no words."""
        ngram_sums = sum_segments(values[self._gram_buckets], self._gram_offsets)
        word_values = values[self._word_buckets] + ngram_sums / np.diff(
            self._gram_offsets
        )
        totals = sum_segments(
            word_values[self._ids] + values[self._pair_buckets], self._offsets
        )
        return totals / np.maximum(3 * np.diff(self._offsets), 1)

    def bags(self) -> list[FeatureBag]:
        """Return each text's bucket ids and weights, using the same weighting as `average`."""
        bags = []
        for start, end in pairwise(self._offsets):
            ids = self._ids[start:end]
            lengths = self._gram_offsets[ids + 1] - self._gram_offsets[ids]
            ngrams = self._gram_buckets[concat_ranges(self._gram_offsets[ids], lengths)]
            features = np.concatenate(
                [self._word_buckets[ids], self._pair_buckets[start:end], ngrams]
            )
            weights = np.concatenate(
                [np.ones(2 * len(ids)), np.repeat(1 / lengths, lengths)]
            )
            buckets, inverse_indices = np.unique(features, return_inverse=True)
            bucket_weights = np.bincount(inverse_indices, weights) / max(
                3 * len(ids), 1
            )
            bags.append((buckets, bucket_weights.astype(np.float32)))
        return bags


@dataclass(frozen=True)
class QualityClassifier:
    """A binary classifier with one embedding per hash bucket and a softmax output layer."""

    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        key: str = "doc_id",
        text: str = "text",
        label: str = "quality",
        rows_per_label: int = 2000,
        bytes_per_label: int = 8 << 20,
        buckets: int = 1 << 18,
        dimensions: int = 8,
        epochs: int = 5,
        learning_rate: float = 0.2,
        seed: int = 0,
    ) -> "QualityClassifier":
        """Train on a sample of untruncated texts whose `label` in `labels` is 0 or 1.

        `rows_per_label` and `bytes_per_label` bound the data collected to the driver. Rows with a
        null id or any other label are ignored. With no training examples, every score is 0.5.
        """
        sample = sample_by_label(
            docs,
            labels.filter(column(label).cast("int").isin(0, 1)),
            label,
            rows_per_label=rows_per_label,
            bytes_per_label=bytes_per_label,
            key=key,
            text=text,
        )
        examples = sample.toArrow().sort_by(
            [("id", "ascending"), ("label", "ascending")]
        )
        text_batches = (
            batch["text"] for batch in blocks(examples.to_batches(), "text")
        )
        bags = [
            bag
            for batch in text_batches
            for bag in HashedFeatures(batch, buckets).bags()
        ]
        targets = examples["label"].cast(pa.int64()).to_numpy()

        rng = np.random.default_rng(seed)
        model = cls(
            np.zeros((buckets, dimensions), np.float32),
            rng.normal(0, dimensions**-0.5, (dimensions, 2)).astype(np.float32),
            np.zeros(2, np.float32),
        )
        order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
        for index, rate in zip(
            order, np.linspace(learning_rate, 0, len(order), endpoint=False)
        ):
            model._descend(bags[index], targets[index], float(rate))
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "QualityClassifier":
        """Load a model that `save` wrote to `folder`."""
        return cls(**load_arrays(spark, folder, cls))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder, so that later runs can score without labels."""
        save_arrays(spark, folder, type(self), vars(self))

    def score(
        self, docs: DataFrame, *, text: str = "text", keep: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the `keep` columns of `docs` (all by default) plus `score` and `predicted`.

        `score` is the probability of label 1, and `predicted` is 1 when it is at least 0.5. A null,
        empty or blank text has a zero embedding, so its score depends only on the biases. Rows are
        scored independently, and output columns replace input columns of the same name.
        """
        # Averaging and the logits are linear, so tasks need only one scalar per bucket.
        margins = self.embeddings @ (self.weights[:, 1] - self.weights[:, 0])
        bias = float(self.biases[1] - self.biases[0])

        def score_batch(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
            log_odds = HashedFeatures(texts, len(margins)).average(margins) + bias
            scores = np.exp(-np.logaddexp(0, -log_odds))
            return scores, (scores >= 0.5).astype(np.int32)

        return map_texts(docs, text, score_batch, "score double, predicted int", keep)

    def _descend(self, bag: FeatureBag, label: int, learning_rate: float) -> None:
        """Apply one stochastic gradient descent step on a document's cross-entropy loss."""
        buckets, bucket_weights = bag
        vectors = self.embeddings.take(buckets, axis=0)
        pooled = bucket_weights @ vectors
        logits = pooled @ self.weights + self.biases
        errors = np.exp(logits - np.logaddexp.reduce(logits))
        errors[label] -= 1
        if len(buckets):
            # Scale so that the pooled embedding moves one full step regardless of bucket count.
            step_sizes = (
                learning_rate * bucket_weights / (bucket_weights @ bucket_weights)
            )
            self.embeddings[buckets] = vectors - np.outer(
                step_sizes, self.weights @ errors
            )
        self.weights[:] -= (
            learning_rate * np.outer(pooled, errors) / (1 + pooled @ pooled)
        )
        self.biases[:] -= learning_rate * errors


def _hash_to_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (hashes % np.uint64(buckets - 1)).astype(np.int32) + 1


def _hash_character_ngrams(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the character n-gram hashes of each space-padded word, and the per-word offsets."""
    joined = b" %b " % b"  ".join(words) if len(words) else b""
    code_points = np.frombuffer(
        joined.decode(errors="replace").encode("utf-32-le"), np.uint32
    )
    offsets = np.append(np.flatnonzero(code_points == ord(" "))[::2], len(code_points))
    remaining_chars = offsets[1:][get_parent_indices(offsets)] - np.arange(
        len(code_points)
    )
    hashes = [code_points.astype(np.uint64) << np.uint64(32)]
    for shift in range(1, max(NGRAM_LENGTHS)):
        hashes.append(hash_rows([hashes[-1] ^ np.roll(code_points, -shift)]))
    within_word = remaining_chars[:, None] >= NGRAM_LENGTHS
    ngrams = np.column_stack([hashes[length - 1] for length in NGRAM_LENGTHS])[
        within_word
    ]
    return ngrams, lengths_to_offsets(
        sum(np.maximum(np.diff(offsets) - n + 1, 0) for n in NGRAM_LENGTHS)
    )
