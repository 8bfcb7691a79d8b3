"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts with the counts of the bytes that followed them. The
predicted language is the one whose tree encodes the text in the fewest bits. Counts are frozen
during scoring, so a byte's code length depends only on the few bytes before it, and each distinct
n-gram is scored once per block.

An n-gram is a byte sequence packed into an integer below a leading 1 bit, with the newest byte in
the lowest position. Shifting out that byte leaves its context, and 1 is the empty context.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.llm.arrays import get_byte_buffers, sum_segments
from tallyhouse.llm.frames import (
    BLOCK_BYTES,
    blocks,
    map_texts,
    make_unique_column_name,
)
from tallyhouse.llm.sampling import sample_by_label
from tallyhouse.llm.storage import load_arrays, save_arrays

UNDETERMINED = "und"
MAX_ORDER = 6
_LEADING_BITS = 1 << 8 * np.arange(MAX_ORDER + 2)


class ContextTree:
    """PPM model for one language, using escape method C with full exclusion.

    Within a context, each observed byte is weighted by its count, and the escape symbol by the
    number of distinct bytes. After an escape, the next shorter context excludes the bytes seen in
    the longer one. After an escape from the empty context, all remaining bytes are equally likely.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        """Build the tree from the longest n-grams at each training position and their `counts`."""
        self.observed = np.stack([ngrams, counts])
        levels = [pd.Series(counts, ngrams)]
        while len(higher_order := levels[-1][levels[-1].index >= _LEADING_BITS[2]]):
            levels.append(
                higher_order.groupby(
                    _drop_oldest_byte(higher_order.index.to_numpy())
                ).sum()
            )
        ngram_counts = pd.concat(levels).groupby(level=0).sum()
        ngrams = ngram_counts.index.to_numpy()
        contexts, nodes = np.unique(ngrams >> 8, return_inverse=True)

        # Each lookup array ends with a sentinel, so unseen keys (index -1) resolve to 0.
        self._grams = ngram_counts.index
        self._contexts = pd.Index(contexts)
        self._counts = np.append(ngram_counts.to_numpy(), 0)
        suffix_counts = self._counts[self._grams.get_indexer(_drop_oldest_byte(ngrams))]
        self._kinds = np.append(np.bincount(nodes), 0)
        self._totals = np.append(np.bincount(nodes, ngram_counts.to_numpy()), 0)
        self._ruled_out = np.append(np.bincount(nodes, suffix_counts), 0)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        prev_nodes = np.full(len(ngrams), -1)
        while len(pending):
            nodes = self._contexts.get_indexer(ngrams >> 8)
            counts = self._counts[self._grams.get_indexer(ngrams)]
            num_symbols = self._kinds[nodes] - self._kinds[prev_nodes]
            escape_counts = np.where(self._kinds[nodes] < 256, num_symbols, 0)
            totals = self._totals[nodes] - self._ruled_out[prev_nodes] + escape_counts
            has_symbols = num_symbols > 0
            frequencies = np.where(counts > 0, counts, escape_counts)
            bits[pending[has_symbols]] += np.log2(
                totals[has_symbols] / frequencies[has_symbols]
            )

            unseen = (counts == 0) & (ngrams >> 8 == 1)
            bits[pending[unseen]] += np.log2(256 - self._kinds[nodes[unseen]])
            escaped = (counts == 0) & ~unseen
            pending = pending[escaped]
            ngrams = _drop_oldest_byte(ngrams[escaped])
            prev_nodes = nodes[escaped]
        return bits


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with one context tree per language and contexts up to `order` bytes."""

    trees: dict[str, ContextTree]
    order: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        key: str = "doc_id",
        text: str = "text",
        language: str = "lang",
        order: int = 3,
        rows_per_language: int = 2000,
        bytes_per_language: int = 4 << 20,
    ) -> "LanguageIdentifier":
        """Fit n-gram counts on a sample of whole texts, capped by rows and bytes per language.

        Rows with a null id or language are ignored.
        """
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"order must lie between 0 and {MAX_ORDER}")
        sample = sample_by_label(
            docs,
            docs,
            language,
            rows_per_label=rows_per_language,
            bytes_per_label=bytes_per_language,
            key=key,
            text=text,
        )

        def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches, "text"):
                for label in block["label"].unique():
                    texts = block["text"].filter(pc.equal(block["label"], label))
                    for ngrams, _ in iter_longest_ngrams(texts, order):
                        unique_ngrams, counts = np.unique(ngrams, return_counts=True)
                        labels = pa.repeat(label, len(unique_ngrams))
                        yield pa.record_batch(
                            {"label": labels, "gram": unique_ngrams, "n": counts}
                        )

        texts = sample.select(col("label").cast("string"), "text")
        counts = texts.mapInArrow(count_ngrams, "label string, gram long, n long")
        counts = (
            counts.groupBy("label", "gram")
            .agg(F.sum("n").alias("n"))
            .toArrow()
            .to_pandas()
        )
        trees = {
            label: ContextTree(rows["gram"].to_numpy(), rows["n"].to_numpy())
            for label, rows in counts.groupby("label")
        }
        return cls(trees, order)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageIdentifier":
        """Load a model written to `folder` by `save`."""
        arrays = load_arrays(spark, folder, cls)
        languages = arrays["languages"].tolist()
        trees = {name: ContextTree(*arrays[f"observed/{name}"]) for name in languages}
        return cls(trees, int(arrays["order"]))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the counts to a new folder so later runs can score with the same model."""
        arrays = {
            f"observed/{name}": tree.observed for name, tree in self.trees.items()
        }
        arrays |= {"languages": list(self.trees), "order": self.order}
        save_arrays(spark, folder, type(self), arrays)

    def identify(
        self, docs: DataFrame, *, text: str = "text", keep: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the `keep` columns (default: all) with `lang_pred`, `score` and `code_bits`.

        `code_bits` is the code length of the whole text under the predicted language, and `score`
        is that language's probability under a uniform prior. Ties go to the first language. Texts
        that are null or have no letters get `und`, score 0 and null bits, as do all texts if the
        model has no languages. Rows are scored independently, and the output columns overwrite
        input columns with the same names.
        """
        result_schema = "lang_pred string, score double, code_bits double"
        return map_texts(docs, text, self._identify, result_schema, keep)

    def keep_recognised(
        self,
        docs: DataFrame,
        *,
        text: str = "text",
        languages: Sequence[str] | None = None,
        min_score: float = 0.65,
        max_bits_per_byte: float = 8.0,
    ) -> DataFrame:
        """Filter `docs` to rows in one of `languages` (default: any trained language).

        A row is dropped if its text is `und`, scores below `min_score` or exceeds
        `max_bits_per_byte`. A limit of 8 rejects text that no language model can compress, such as
        an unknown script. If the model has no languages and `languages` is None, every text that
        contains a letter passes.
        """
        allowed_languages = list(self.trees if languages is None else languages)
        flag_col = make_unique_column_name(docs, "recognised")

        def is_recognised(texts: pa.StringArray) -> list[np.ndarray]:
            if not self.trees and languages is None:
                return [_has_letter(texts)]
            predictions, scores, bits = self._identify(texts)
            max_bits = max_bits_per_byte * pc.binary_length(texts).to_numpy()
            within_limit = bits.filled(np.inf) <= max_bits
            return [
                np.isin(predictions, allowed_languages)
                & (scores >= min_score)
                & within_limit
            ]

        return (
            map_texts(docs, text, is_recognised, f"{flag_col} boolean")
            .where(flag_col)
            .drop(flag_col)
        )

    def code_lengths(self, texts: pa.StringArray) -> np.ndarray:
        """Return code lengths in bits, with one row per text and one column per language."""
        bits = np.zeros((len(texts), len(self.trees)))
        for ngrams, offsets in iter_longest_ngrams(texts, self.order):
            inverse, unique_ngrams = pd.factorize(ngrams, size_hint=1 << 16)
            for i, tree in enumerate(self.trees.values()):
                bits[:, i] += sum_segments(
                    tree.code_lengths(unique_ngrams)[inverse], offsets
                )
        return bits

    def _identify(
        self, texts: pa.StringArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        min_bits = np.ma.masked_all(len(texts))
        valid_idx = np.flatnonzero(_has_letter(texts))
        if self.trees:
            bits = self.code_lengths(texts)[valid_idx]
            predictions[valid_idx] = np.array(list(self.trees), object)[
                bits.argmin(axis=1)
            ]
            min_bits[valid_idx] = bits.min(axis=1)
            scores[valid_idx] = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(
                axis=1
            )
        return predictions, scores, min_bits


def iter_longest_ngrams(
    texts: pa.StringArray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield one n-gram per byte, with up to `order` bytes of context from the same text.

    N-grams are yielded in bounded-size chunks, each with the offsets of all texts within the chunk.
    """
    data, offsets = get_byte_buffers(texts)
    padded = np.concatenate([np.zeros(order, np.uint8), data])
    for start in range(0, len(data), BLOCK_BYTES):
        size = min(BLOCK_BYTES, len(data) - start)
        ngrams = np.ones(size, np.int64)
        for pos in range(start, start + order + 1):
            ngrams <<= 8
            ngrams |= padded[pos : pos + size]
        for length in range(1, order + 1):
            prefix_idx = offsets[:-1][np.diff(offsets) >= length] + length - 1 - start
            prefix_idx = prefix_idx[(prefix_idx >= 0) & (prefix_idx < size)]
            ngrams[prefix_idx] = (
                ngrams[prefix_idx] % _LEADING_BITS[length] + _LEADING_BITS[length]
            )
        yield ngrams, np.clip(offsets - start, 0, size)


def _has_letter(texts: pa.StringArray) -> np.ndarray:
    return np.asarray(pc.match_substring_regex(texts, r"\p{L}"))


def _drop_oldest_byte(ngrams: np.ndarray) -> np.ndarray:
    """Return the n-grams with their oldest byte removed."""
    leading_bit = _LEADING_BITS[
        np.searchsorted(_LEADING_BITS, ngrams, side="right") - 2
    ]
    return ngrams % leading_bit + leading_bit
