"""A blocked Bloom filter, built by a Spark aggregation and probed inside tasks."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, lit, pmod, transform, xxhash64

from tallyhouse.llm.arrays import to_list_array, lengths_to_offsets

# A block is one cache line of eight 64-bit words. A key sets one bit in each word of its block.
WORDS_PER_BLOCK = 8
BLOCK_BITS = 64 * WORDS_PER_BLOCK
MAX_BYTES = 64 << 20


@dataclass(frozen=True)
class BloomFilter:
    """An approximate membership filter with no false negatives and a low false positive rate.

    Keys are hashed with Spark's `xxhash64`, so probe keys must have the same type as inserted keys.
    """

    blocks: np.ndarray

    @classmethod
    def build(
        cls,
        keys: DataFrame,
        bits_per_key: int = 16,
        max_bytes: int = MAX_BYTES,
        hashed: bool = False,
        rows: int | None = None,
    ) -> "BloomFilter":
        """Build a filter from the single-column DataFrame `keys`.

        The size is capped at `max_bytes` to limit the data collected and broadcast. The false
        positive rate is about 0.1% at 16 bits per key and rises once the cap is reached.
        Set `hashed` to insert precomputed 64-bit hashes unchanged, and look them up with `probe`.
        Pass the row count as `rows` to avoid evaluating `keys` twice.
        """
        rows = keys.count() if rows is None else rows
        target_blocks = min(rows * bits_per_key, 8 * max_bytes) // BLOCK_BITS
        # An odd block count makes the block index depend on all bits of the hash.
        num_blocks = max(target_blocks - 1, 0) | 1
        hashes = (keys if hashed else keys.toDF("key").select(xxhash64("key"))).toDF(
            "hash"
        )
        word_aggs = (
            expr(f"bit_or(shiftleft(1L, int(hash >> {6 * i} & 63)))")
            for i in range(WORDS_PER_BLOCK)
        )
        block_indices, *word_columns = (
            hashes.groupBy(pmod("hash", lit(num_blocks)))
            .agg(*word_aggs)
            .toArrow()
            .columns
        )
        blocks = np.zeros((num_blocks, WORDS_PER_BLOCK), np.int64)
        blocks[block_indices.to_numpy()] = np.column_stack(word_columns)
        return cls(blocks)

    def probe(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that may be in the filter."""
        matches = np.ones(len(hashes), np.int64)
        for i, words in enumerate(
            self.blocks.take(hashes % len(self.blocks), axis=0).T
        ):
            matches &= words >> (hashes >> 6 * i & 63)
        return matches.astype(bool)

    def may_hold(self, key: Column) -> Column:
        """Test whether `key` may be in the filter. Only its hash leaves the JVM."""

        @arrow_udf("boolean")
        def probe(hashes: pa.Array) -> pa.Array:
            return pa.array(self.probe(hashes.to_numpy()))

        return probe(xxhash64(key))

    def places_of_members(self, keys: Column) -> Column:
        """Return the zero-based indices of possible members in a non-null array of keys."""

        @arrow_udf("array<int>")
        def probe(hashes: pa.Array) -> pa.Array:
            offsets = lengths_to_offsets(hashes.value_lengths().to_numpy())
            hits = np.flatnonzero(self.probe(hashes.flatten().to_numpy()))
            hit_offsets = np.searchsorted(hits, offsets)
            indices = hits - np.repeat(offsets[:-1], np.diff(hit_offsets))
            return to_list_array(indices.astype(np.int32), hit_offsets)

        return probe(transform(keys, lambda key: xxhash64(key)))
