"""Flat array utilities for texts and words. Segment `i` spans `offsets[i]:offsets[i + 1]`."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the given ranges into a single index array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all `columns`."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [values[1:] != values[:-1] for values in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    dtype = np.result_type(values.dtype, np.int64)
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    is_nonempty = np.diff(offsets) > 0
    totals[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=dtype
    )
    return totals


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array with one value per segment. Offsets are in bytes."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def get_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of an Arrow string or binary array, along with its offsets."""
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash per row across unsigned integer columns."""
    state = np.uint64(0)
    for values in columns:
        # Constants from the SplitMix64 generator.
        state = (state ^ values) + np.uint64(0x9E3779B97F4A7C15)
        for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            state ^= state >> np.uint64(shift)
            state *= np.uint64(multiplier)
        state ^= state >> np.uint64(31)
    return state


def encode_row_keys(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Encode columns of small non-negative integers as one collision-free integer key per row."""
    row_keys = columns[0].astype(np.int64)
    for values in columns[1:]:
        base = int(values.max(initial=0)) + 1
        if (int(row_keys.max(initial=0)) + 1) * base >= 2**63:
            row_keys = pd.factorize(row_keys)[0]
        row_keys = row_keys * base + values
    return row_keys


def hash_ends(keys: pa.BinaryArray) -> np.ndarray:
    """Compute a fast 64-bit hash of each key from its length and its first and last 8 bytes."""
    data, offsets = get_byte_buffers(keys)
    starts, lengths = offsets[:-1], np.diff(offsets)
    uint64_view = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))
    masks = np.array([256**size - 1 for size in range(9)], np.uint64).take(
        lengths, mode="clip"
    )
    prefix, suffix = (
        uint64_view[pos] & masks
        for pos in (starts, np.maximum(offsets[1:] - 8, starts))
    )
    return hash_rows([prefix, suffix + lengths.view(np.uint64)])


def hash_whole(keys: pa.BinaryArray) -> np.ndarray:
    """Compute a 64-bit hash of each key. Unlike `hash_ends`, this uses every byte."""
    hashes, (data, offsets) = hash_ends(keys), get_byte_buffers(keys)
    long_indices = np.flatnonzero(np.diff(offsets) > 16)
    if not len(long_indices):
        return hashes
    starts = offsets[long_indices]
    chunk_counts = (offsets[long_indices + 1] - offsets[long_indices] - 9) // 8
    chunk_offsets = 8 * concat_ranges(np.ones_like(chunk_counts), chunk_counts)
    uint64_view = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))
    chunk_hashes = hash_rows(
        [
            uint64_view[np.repeat(starts, chunk_counts) + chunk_offsets],
            chunk_offsets.view(np.uint64),
        ]
    )
    hashes[long_indices] += sum_segments(
        chunk_hashes.view(np.int64), lengths_to_offsets(chunk_counts)
    ).view(np.uint64)
    return hashes


class ByteStringIndex:
    """Hash index over distinct byte strings, for vectorized lookups without Python objects.

    Hash matches are verified against the key bytes, so collisions do not affect results.
    """

    def __init__(self, keys: pa.BinaryArray):
        self.keys = keys
        hashes = pd.Index(hash_ends(keys))
        is_collision = hashes.duplicated()
        self._hashes = hashes[~is_collision]
        self._firsts = np.append(np.flatnonzero(~is_collision), -1).astype(np.int32)
        self._twins = pa.array(np.flatnonzero(is_collision))

    def find(self, keys: pa.BinaryArray) -> np.ndarray:
        """Return the index of each key in `self.keys`, or -1 if it is not found."""
        indices = self._firsts[self._hashes.get_indexer(hash_ends(keys))]
        candidates = self.keys.take(pa.array(indices, mask=indices < 0))
        mismatches = pc.indices_nonzero(pc.not_equal(candidates, keys)).to_numpy()
        collision_indices = pc.index_in(
            keys.take(mismatches), self.keys.take(self._twins)
        )
        indices[mismatches] = (
            self._twins.take(collision_indices).fill_null(-1).to_numpy()
        )
        return indices


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts, stored as indices into a vocabulary.

    Words are delimited by ASCII whitespace: space, and tab through carriage return.
    """

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.BinaryArray

    @classmethod
    def split(cls, texts: pa.StringArray, lower: bool = False) -> "Words":
        """Split `texts` into words, optionally lowercasing ASCII letters."""
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
        encoded = tokens.values.view(pa.binary()).dictionary_encode()
        ids = encoded.indices.to_numpy()
        is_word = ids != encoded.dictionary.index(b"").as_py()
        offsets = lengths_to_offsets(sum_segments(is_word, tokens.offsets.to_numpy()))
        return cls(ids[is_word], offsets, encoded.dictionary)

    def spellings(self) -> np.ndarray:
        """Return the vocabulary as Python byte strings."""
        return self.vocabulary.to_numpy(zero_copy_only=False)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word in the vocabulary."""
        return np.fromiter(map(xxhash.xxh3_64_intdigest, self.spellings()), np.uint64)

    def windows(self, width: int) -> "Windows":
        """Return all n-grams of `width` words. A shorter non-empty text yields one padded n-gram."""
        word_counts = np.diff(self.offsets)
        ngram_counts = np.maximum(word_counts - width + 1, word_counts > 0)
        starts = concat_ranges(self.offsets[:-1], ngram_counts)
        offsets = lengths_to_offsets(ngram_counts)
        columns = [self.ids.take(starts + pos, mode="clip") for pos in range(width)]
        for pos, ids in enumerate(columns):
            ids[offsets[:-1][(word_counts > 0) & (word_counts <= pos)]] = len(
                self.vocabulary
            )
        return Windows(columns, starts, offsets)


class Windows(NamedTuple):
    """Word n-grams: one word ID column per position, n-gram start indices and per-text offsets."""

    columns: list[np.ndarray]
    starts: np.ndarray
    offsets: np.ndarray
