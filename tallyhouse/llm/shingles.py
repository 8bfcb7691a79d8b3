"""Word shingle sets, intersection sizes and MinHash signatures for a batch of texts."""

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    Words,
    hash_rows,
    encode_row_keys,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    sum_segments,
)

_EMPTY_BIN = np.iinfo(np.uint64).max


class ShingleSets:
    """The distinct `width`-word shingles of each text, after ASCII lowercasing.

    A text with fewer than `width` words has a single shingle of all its words, and a text without
    words has none. Set and intersection sizes are exact, as they use the words, not their hashes.
    """

    def __init__(self, texts: pa.StringArray, width: int):
        self._words = Words.split(texts, lower=True)
        windows = self._words.windows(width)
        shingles = encode_row_keys(windows.columns)
        if (int(shingles.max(initial=0)) + 1) * len(texts) >= 2**63:
            shingles = np.unique(shingles, return_inverse=True)[1]
        # Each entry packs a text index and a shingle id into a single integer.
        self._base = int(shingles.max(initial=0)) + 1
        self._runs, self._run_entries = (
            windows,
            get_parent_indices(windows.offsets) * self._base + shingles,
        )
        entries = np.sort(self._run_entries)
        is_first_occurrence = np.diff(entries, prepend=-1) > 0
        self._entries = entries[is_first_occurrence]
        self.sizes = sum_segments(is_first_occurrence, windows.offsets)
        self.offsets = lengths_to_offsets(self.sizes)

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the intersection size for each pair of text indices."""
        sizes = self.sizes[left]
        key_shifts = np.repeat((right.astype(np.int64) - left) * self._base, sizes)
        probe_keys = (
            self._entries[concat_ranges(self.offsets[left], sizes)] + key_shifts
        )
        found_keys = self._entries.take(
            np.searchsorted(self._entries, probe_keys), mode="clip"
        )
        return sum_segments(found_keys == probe_keys, lengths_to_offsets(sizes))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each shingle in each set, stable across batches."""
        return self._run_hashes()[np.unique(self._run_entries, return_index=True)[1]]

    def signatures(self, n_bins: int) -> np.ndarray:
        """Compute one-permutation MinHash: hash each shingle once and keep the minimum per bin.

        The probability that two sets match in a bin equals their Jaccard similarity.
        """
        hashes = self._run_hashes()
        bin_indices = get_parent_indices(self._runs.offsets) * n_bins + (
            (hashes >> 32) * n_bins >> 32
        ).astype(np.int64)
        min_hashes = np.full((len(self.sizes), n_bins), _EMPTY_BIN)
        np.minimum.at(min_hashes.reshape(-1), bin_indices, hashes)
        return _densify_signatures(min_hashes)

    def _run_hashes(self) -> np.ndarray:
        word_hashes = np.append(self._words.hashes(), np.uint64(0))
        return hash_rows(word_hashes[ids] for ids in self._runs.columns)


def compute_lsh_buckets(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return an LSH bucket per signature and band by hashing the band's index and bins."""
    by_band = signatures.reshape(len(signatures), n_bands, -1)
    band_indices = np.arange(n_bands, dtype=np.uint64)
    return hash_rows([band_indices, *np.moveaxis(by_band, 2, 0)]).view(np.int64)


def compute_parity_sketches(
    hashes: np.ndarray, offsets: np.ndarray, n_words: int
) -> np.ndarray:
    """Build a sketch of `n_words` 64-bit words per set, in which each shingle flips one bit.

    Shared shingles flip the same bits, so the Hamming distance between two sketches is a lower
    bound on the size of the sets' symmetric difference.
    """
    n_bits = 64 * n_words
    bit_indices = get_parent_indices(offsets) * n_bits + (
        hashes % np.uint64(n_bits)
    ).astype(np.int64)
    sketches = np.zeros((len(offsets) - 1) * n_words, np.int64)
    np.bitwise_xor.at(sketches, bit_indices >> 6, 1 << (bit_indices & 63))
    return sketches.reshape(-1, n_words)


def _densify_signatures(signatures: np.ndarray) -> np.ndarray:
    """Apply optimal densification: fill each empty bin from the first non-empty bin it probes.

    The random probe orders are the same for all sets and independent between bins.
    """
    bins = np.arange(signatures.shape[1], dtype=np.uint64)
    probe_orders = np.argsort(hash_rows([bins[:, None], bins]), axis=1)
    is_filled = signatures != _EMPTY_BIN
    rows, empty_bins = np.nonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
    for probes in probe_orders.T:
        source_bins = probes[empty_bins]
        found = is_filled[rows, source_bins]
        signatures[rows[found], empty_bins[found]] = signatures[
            rows[found], source_bins[found]
        ]
        rows = rows[~found]
        empty_bins = empty_bins[~found]
    return signatures
