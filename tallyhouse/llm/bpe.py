"""Byte-level BPE encoding and decoding of whole texts, split at guaranteed token boundaries.

Adjacent bytes that never occur as a pair in any vocabulary token cannot be merged, so the text can
be split between them. Combined with the pre-tokenizer's boundaries, this yields short, independent
fragments. Each block's distinct fragments are encoded once with vectorised merges, and their tokens
are then concatenated in the original text order.
"""

import heapq
import json
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.arrays import (
    to_binary_array,
    to_list_array,
    get_byte_buffers,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    sum_segments,
)
from tallyhouse.llm.frames import map_texts

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
# Suffixes that the pre-tokenizer keeps attached to a preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Longer fragments would need too many vectorised rounds, so each is merged separately with a heap.
_LONG_FRAGMENT_THRESHOLD = 64


class UnsupportedTokenizer(ValueError):
    """Raised when a tokenizer file does not describe plain byte-level BPE."""


class BytePairCodec:
    """A BPE codec that loads a `tokenizers` JSON file and matches that library's ids and text.

    It adds no special tokens and neither truncates nor pads. Added tokens that occur in a text are
    encoded as their own ids. Null text is treated as empty and yields no tokens. Rows are processed
    independently, and output columns replace input columns of the same name.
    """

    def __init__(self, description: dict):
        _check_supported(description)
        model = description["model"]
        added_tokens = description["added_tokens"]
        vocab = model["vocab"]
        alphabet = _build_byte_alphabet()
        if not vocab.keys() >= set(alphabet):
            raise UnsupportedTokenizer("some bytes have no token")
        self._byte_ids = np.array(
            [vocab[character] for character in alphabet], np.int32
        )
        self._added = {token["content"].encode(): token["id"] for token in added_tokens}

        # The last entry is an empty placeholder for all unknown ids.
        self._base = max([*vocab.values(), *self._added.values()]) + 1
        token_bytes = [b""] * (self._base + 1)
        byte_decoder = {ord(character): byte for byte, character in enumerate(alphabet)}
        for token, token_id in vocab.items():
            if token.encode() not in self._added:
                token_bytes[token_id] = token.translate(byte_decoder).encode("latin-1")
        self._joinable = _build_byte_pair_mask(pa.array(token_bytes))
        for content, token_id in self._added.items():
            token_bytes[token_id] = content
        self._spellings = pa.array(token_bytes)

        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        merges = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int64
        ).reshape(-1, 3)
        self._pairs = pd.Index(merges[:, 0] * self._base + merges[:, 1])
        self._results = merges[:, 2].astype(np.int32)
        rank_by_token = np.full(self._base, -1)
        rank_by_token[self._results] = np.arange(len(merges))
        in_order = rank_by_token[merges[:, :2]].max(axis=1) < np.arange(len(merges))
        if not (self._pairs.is_unique and in_order.all()):
            raise UnsupportedTokenizer(
                "a merge repeats, or precedes one that makes its parts"
            )

    @classmethod
    def load(cls, path: str) -> "BytePairCodec":
        """Load a tokenizer file on the driver, which ships the lookup tables to the tasks."""
        return cls(json.loads(Path(path).read_bytes()))

    def encode(
        self, docs: DataFrame, *, text: str = "text", keep: Sequence[str] | None = None
    ) -> DataFrame:
        """Tokenize `docs` and return the `keep` columns (default: all) plus a `token_ids` array."""

        def encode(texts: pa.StringArray) -> list[pa.Array]:
            return [to_list_array(*self.ids_of(texts))]

        return map_texts(docs, text, encode, "token_ids array<int>", keep)

    def decode(self, token_ids: Column) -> Column:
        """Decode arrays of token ids to text, skipping null and unknown ids.

        Null arrays decode to empty strings. Invalid UTF-8 is replaced with U+FFFD.
        """

        @arrow_udf("string")
        def decode(id_lists: pa.Array) -> pa.Array:
            offsets = lengths_to_offsets(
                id_lists.value_lengths().fill_null(0).to_numpy()
            )
            return self.texts_of(id_lists.flatten().fill_null(-1).to_numpy(), offsets)

        return decode(token_ids.cast("array<long>"))

    def round_trip(
        self, docs: DataFrame, *, text: str = "text", keep: Sequence[str] | None = None
    ) -> DataFrame:
        """Encode and decode in one pass, adding `n_tokens`, `tokens` and `decoded` to `keep`.

        `tokens` packs the ids as little-endian uint32, the layout that a trainer memory-maps.
        """

        def encode_and_decode(texts: pa.StringArray) -> list:
            ids, offsets = self.ids_of(texts)
            packed = to_binary_array(ids.astype("<u4"), 4 * offsets)
            return [np.diff(offsets), packed, self.texts_of(ids, offsets)]

        result_ddl = "n_tokens long, tokens binary, decoded string"
        return map_texts(docs, text, encode_and_decode, result_ddl, keep)

    def ids_of(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Encode a block of texts and return the flattened token ids and per-text offsets."""
        data, offsets = get_byte_buffers(texts)
        fragment_offsets = np.flatnonzero(self._cuts(data, offsets))
        fragments = to_binary_array(data, fragment_offsets).dictionary_encode()
        tokens, token_offsets = self._encode_fragments(fragments.dictionary)
        dictionary_indices = fragments.indices.to_numpy()
        lengths = np.diff(token_offsets)[dictionary_indices]
        ids = tokens[concat_ranges(token_offsets[dictionary_indices], lengths)]
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(fragment_offsets, offsets)],
        )

    def texts_of(self, ids: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
        """Decode flattened token `ids` into texts delimited by `offsets`."""
        lookup_ids = np.where((ids >= 0) & (ids < self._base), ids, self._base)
        data, token_offsets = get_byte_buffers(self._spellings.take(lookup_ids))
        text_bytes = to_binary_array(data, token_offsets[offsets])
        try:
            return text_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in text_bytes.to_pylist()]
            )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that start a fragment, plus a trailing True for the end."""
        added_spans = np.array(
            list(_find_all(self._added, data, offsets)), np.int64
        ).reshape(-1, 2)
        text_boundaries = np.zeros(len(data) + 1, bool)
        text_boundaries[offsets] = text_boundaries[added_spans] = True
        boundaries = _find_pretoken_boundaries(data, text_boundaries)
        boundaries[1:-1] |= ~self._joinable.take(_encode_byte_pairs(data))
        boundaries[
            concat_ranges(
                added_spans[:, 0] + 1, added_spans[:, 1] - added_spans[:, 0] - 1
            )
        ] = False
        return boundaries

    def _encode_fragments(
        self, fragments: pa.BinaryArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode fragments and return the flattened token ids and per-fragment offsets."""
        data, offsets = get_byte_buffers(fragments)
        # Each token id is stored at its first byte, and -1 marks the bytes merged into it.
        symbols = self._byte_ids[data]
        lengths = np.diff(offsets)
        for content, token_id in self._added.items():
            if (index := fragments.index(content).as_py()) >= 0:
                symbols[offsets[index] : offsets[index + 1]] = -1
                symbols[offsets[index]], lengths[index] = token_id, 0
        for index in np.flatnonzero(lengths > _LONG_FRAGMENT_THRESHOLD):
            self._merge_from_heap(symbols[offsets[index] : offsets[index + 1]])
        is_short = (lengths > 1) & (lengths <= _LONG_FRAGMENT_THRESHOLD)
        self._merge_in_step(symbols, offsets[:-1][is_short], lengths[is_short])
        return symbols[symbols >= 0], lengths_to_offsets(
            sum_segments(symbols >= 0, offsets)
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or the total number of merges if it has no merge rule."""
        ranks = self._pairs.get_indexer(left.astype(np.int64) * self._base + right)
        return np.where(ranks < 0, len(self._pairs), ranks).astype(np.int32)

    def _merge_in_step(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply each fragment's lowest-rank merge in vectorised rounds until no merges remain."""
        no_merge = len(self._pairs)
        positions = concat_ranges(starts, lengths).astype(np.int32)
        ranks = self._ranks(
            symbols[positions], symbols.take(positions + 1, mode="clip")
        )
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = no_merge
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            target_ranks = np.repeat(min_ranks, lengths)
            is_active = target_ranks < no_merge
            selected = _select_non_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == target_ranks))
            )
            symbols[positions[selected]], symbols[positions[selected + 1]] = (
                self._results[ranks[selected]],
                -1,
            )

            # Only the pairs on either side of a new token need their ranks recomputed.
            ranks[selected] = ranks[selected - 1] = -1
            is_active[selected + 1] = False
            lengths = np.add.reduceat(is_active, offsets[:-1], dtype=np.int32)[
                min_ranks < no_merge
            ]
            positions = positions[is_active]
            ranks = ranks[is_active]
            stale = np.flatnonzero(ranks < 0)
            next_positions = positions.take(stale + 1, mode="clip")
            ranks[stale] = self._ranks(
                symbols[positions[stale]], symbols[next_positions]
            )

    def _merge_from_heap(self, symbols: np.ndarray) -> None:
        """Merge one fragment in O(n log n), lowest rank first, breaking ties left to right."""
        tokens = [*symbols.tolist(), -1]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(tokens)))

        def get_rank(pos: int) -> int | None:
            if tokens[pos] < 0 or tokens[next_pos[pos]] < 0:
                return None
            pair = tokens[pos] * self._base + tokens[next_pos[pos]]
            return self._pairs.get_loc(pair) if pair in self._pairs else None

        initial_ranks = self._ranks(symbols[:-1], symbols[1:]).tolist()
        heap = sorted(
            (r, pos) for pos, r in enumerate(initial_ranks) if r < len(self._pairs)
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) != rank:
                continue
            tokens[pos], tokens[next_pos[pos]] = int(self._results[rank]), -1
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for neighbour in (prev_pos[pos], pos):
                if (rank := get_rank(neighbour)) is not None:
                    heapq.heappush(heap, (rank, neighbour))
        symbols[:] = tokens[:-1]


def _check_supported(description: dict) -> None:
    model = description["model"]
    pre_tokenizer = description.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or description.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in description["added_tokens"]
            for option in token_options
        )
    ):
        raise UnsupportedTokenizer(
            "only plain byte-level BPE without a normaliser is supported"
        )


def _build_byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, else the next code point from U+0100."""
    invisible = [
        byte
        for byte in range(256)
        if chr(byte).isspace() or not chr(byte).isprintable()
    ]
    return [
        chr(256 + invisible.index(byte) if byte in invisible else byte)
        for byte in range(256)
    ]


def _encode_byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _build_byte_pair_mask(tokens: pa.BinaryArray) -> np.ndarray:
    """Return a mask over all 65,536 byte pairs, marking those that occur within any token."""
    data, offsets = get_byte_buffers(tokens)
    return (
        np.bincount(
            _encode_byte_pairs(data)[np.diff(get_parent_indices(offsets)) == 0],
            minlength=1 << 16,
        )
        > 0
    )


def _find_all(
    strings: Iterable[bytes], data: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield the spans of the leftmost-longest matches of `strings` within each text."""
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(strings, key=len, reverse=True)))
    )
    if pattern.pattern and pattern.search(data):
        for start, end in pairwise(offsets):
            yield from (match.span() for match in pattern.finditer(data, start, end))


def _find_pretoken_boundaries(
    data: np.ndarray, text_boundaries: np.ndarray
) -> np.ndarray:
    """Return a mask of byte-level pre-token starts in texts delimited by `text_boundaries`.

    A pre-token is a contraction, or a run of letters, numbers, whitespace or other characters. The
    last character of a whitespace run is split off, and joins the next run if it is a plain space.
    """
    classes = _classify_characters(data)
    boundaries = text_boundaries.copy()
    boundaries[1:-1] |= classes[1:] != classes[:-1]

    is_space = classes == _SPACE
    last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~text_boundaries[1:-1])
    boundaries[last_spaces[data[last_spaces] == ord(" ")] + 1] = False
    while (is_continuation := data[last_spaces] >> 6 == 2).any():
        last_spaces -= is_continuation
    boundaries[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & boundaries[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~text_boundaries[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        boundaries[matches + 1], boundaries[matches + 1 + len(suffix)] = False, True
    return boundaries


def _classify_characters(data: np.ndarray) -> np.ndarray:
    """Label each byte of UTF-8 text with the class of the character it belongs to."""
    ascii_classes = np.array(
        [_get_character_class(chr(code)) for code in range(128)], np.uint8
    )
    classes = ascii_classes.take(data, mode="clip")
    non_ascii = np.flatnonzero(data >= 128)
    starts = np.flatnonzero(
        (data[non_ascii] >= 0xC0) | (np.diff(non_ascii, prepend=-2) > 1)
    )
    offsets = np.append(starts, len(non_ascii))
    characters = to_binary_array(data[non_ascii], offsets).dictionary_encode()
    char_classes = [
        _get_character_class(c.decode(errors="replace")[0])
        for c in characters.dictionary.to_pylist()
    ]
    classes[non_ascii] = np.array(char_classes, np.uint8)[characters.indices].repeat(
        np.diff(offsets)
    )
    return classes


def _get_character_class(character: str) -> int:
    """Classify a character with `ByteLevel`, whose Unicode version may differ from Python's."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    samples = ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!"))
    return next(
        (kind for kind, sample in samples if len(split(sample + character)) == 1),
        _SPACE,
    )


def _select_non_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, from the first, so no pairs overlap."""
    is_consecutive = np.diff(positions, prepend=-2) == 1
    if not is_consecutive.any():
        return positions
    return positions[
        (positions - np.maximum.accumulate(np.where(is_consecutive, 0, positions))) % 2
        == 0
    ]
