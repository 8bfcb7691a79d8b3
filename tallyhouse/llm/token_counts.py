"""Cached token counting, so that a tokenizer encodes each distinct text only once across runs.

The cache is a Parquet table of counts keyed by the digests of the tokenizer version and the
normalised text. A run joins its digests to the table, encodes the distinct cache misses, appends
their counts, and then reads every count from the table.
"""

import hashlib
import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    xxhash64,
)

from tallyhouse.llm.bloom import BloomFilter
from tallyhouse.llm.bpe import BytePairCodec, UnsupportedTokenizer
from tallyhouse.llm.frames import (
    HotKeys,
    blocks,
    column,
    map_texts,
    sha256,
    text_or_empty,
)
from tallyhouse.sources.files import Files, staged

_CACHE_ENTRY_SCHEMA = "content binary, n_tokens long"


@dataclass(frozen=True)
class TokenCounter:
    """Counts the tokens of a block of texts. `version` changes whenever the counts could change."""

    version: str
    count: Callable[[pa.StringArray], Iterable[int]]

    @classmethod
    def load(cls, path: str) -> "TokenCounter":
        """Load a `sentencepiece` `.model` file or `tokenizers` JSON file from the submitting machine.

        Counts match the corresponding library without added special tokens, truncation or padding.
        """
        model_bytes = Path(path).read_bytes()
        if Path(path).suffix == ".model":
            library = sentencepiece
            count_tokens = _build_sentencepiece_counter(model_bytes)
        else:
            library = tokenizers
            count_tokens = _build_tokenizers_counter(model_bytes)
        version_bytes = (
            f"{library.__name__} {library.__version__}\n".encode() + model_bytes
        )
        return cls(hashlib.sha256(version_bytes).hexdigest(), count_tokens)


@dataclass(frozen=True)
class TokenCountCache:
    """Caches the results of `counter` in the table at `folder`, which multiple tokenizers can share.

    The table is append-only and duplicate entries are harmless, so a run that fails at any point
    is safe to retry. `normalise` is applied to each text before it is hashed and counted.
    """

    folder: str
    counter: TokenCounter
    normalise: Callable[[Column], Column] = lambda text: text
    bits_per_key: int = 16

    def entries(self, spark: SparkSession) -> DataFrame:
        """Read this tokenizer's cache entries: the `content` digest and `n_tokens`."""
        Files(spark, self._path).make_folder(self._path)
        return spark.read.schema(_CACHE_ENTRY_SCHEMA).parquet(self._path)

    def count(
        self, docs: DataFrame, *, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return `key`, `n_bytes`, `n_tokens` and the cache-hit flag `cached` for each row of `docs`.

        `n_bytes` is the UTF-8 size of the normalised text. A null text counts as empty. Null keys,
        duplicate keys and duplicate rows are counted normally. Other columns are ignored.
        """
        spark = docs.sparkSession
        normalised_text = coalesce(self.normalise(text_or_empty(text)), lit(""))
        texts = docs.select(column(key).alias("id"), normalised_text.alias("text"))
        texts = texts.withColumn("content", sha256(col("text")))
        row_id = monotonically_increasing_id()
        n_bytes = octet_length("text").cast("long")
        doc_digests = staged(
            texts.select(row_id.alias("row"), "id", "content", n_bytes.alias("n_bytes"))
        )

        cached_digests = (
            self.entries(spark).select("content", lit(True).alias("cached")).distinct()
        )
        digest_stats = (
            doc_digests.groupBy("content")
            .count()
            .join(cached_digests, "content", "left")
        )
        digest_stats = staged(digest_stats.fillna(False, ["cached"]))
        if not digest_stats.filter("not cached").isEmpty():
            self._encode_misses(texts, digest_stats).write.mode("append").parquet(
                self._path
            )

        token_counts = (
            self.entries(spark)
            .groupBy("content")
            .agg(F.min("n_tokens").alias("n_tokens"))
        )
        token_counts = digest_stats.drop("count").join(token_counts, "content")
        joined = HotKeys(digest_stats, "content").join(doc_digests, token_counts, "row")
        return joined.select(col("id").alias(key), "n_bytes", "n_tokens", "cached")

    @property
    def _path(self) -> str:
        return f"{self.folder.rstrip('/')}/tokenizer={self.counter.version}"

    def _encode_misses(self, texts: DataFrame, digest_stats: DataFrame) -> DataFrame:
        """Return one new cache entry for each distinct uncached text.

        Two Bloom filters avoid shuffling most texts. A text absent from the cache-miss filter is
        dropped map-side. A text absent from the filter of cached or duplicated texts is a unique
        miss and is encoded map-side. Only the remaining texts are shuffled for an exact join.
        """
        misses = digest_stats.filter("not cached").select("content")
        miss_filter = BloomFilter.build(misses, self.bits_per_key)
        cached_or_duplicated = digest_stats.filter("cached or count > 1").select(
            "content"
        )
        defer_filter = BloomFilter.build(cached_or_duplicated, self.bits_per_key)
        count_tokens = self.counter.count

        def encode_unique(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            candidates = (
                batch.filter(miss_filter.probe(batch["hash"].to_numpy()))
                for batch in batches
            )
            for block in blocks(candidates, "text"):
                is_deferred = defer_filter.probe(block["hash"].to_numpy())
                counts = np.zeros(len(block), np.int64)
                counts[~is_deferred] = count_tokens(block["text"].filter(~is_deferred))
                deferred_texts = block["text"].take(
                    pa.array(np.arange(len(block)), mask=~is_deferred)
                )
                columns = [
                    block["content"],
                    pa.array(counts, mask=is_deferred),
                    deferred_texts,
                ]
                yield pa.record_batch(columns, ["content", "early", "text"])

        hashed = texts.select("content", xxhash64("content").alias("hash"), "text")
        partially_counted = hashed.mapInArrow(
            encode_unique, "content binary, early long, text string"
        )
        distinct_misses = partially_counted.dropDuplicates(["content"]).join(
            misses, "content", "semi"
        )
        counted = map_texts(
            distinct_misses, "text", lambda block: [count_tokens(block)], "late long"
        )
        return counted.select("content", coalesce("early", "late").alias("n_tokens"))


def _build_sentencepiece_counter(
    model_bytes: bytes,
) -> Callable[[pa.StringArray], Iterable[int]]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
    return lambda texts: [len(processor.encode(text)) for text in texts.to_pylist()]


def _build_tokenizers_counter(
    model_bytes: bytes,
) -> Callable[[pa.StringArray], Iterable[int]]:
    """Build a token counter. Plain byte-level BPE uses `BytePairCodec`, which gives the same ids faster."""
    try:
        codec = BytePairCodec(json.loads(model_bytes))
    except UnsupportedTokenizer:
        tokenizer = tokenizers.Tokenizer.from_buffer(model_bytes)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [
            len(tokenizer.encode(text, add_special_tokens=False))
            for text in texts.to_pylist()
        ]
    return lambda texts: np.diff(codec.ids_of(texts)[1])
