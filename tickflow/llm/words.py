"""Split batches of texts into words on ASCII whitespace, and hash the words."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from tickflow.llm.arrays import Ragged, lengths_to_offsets, splitmix64

# Hashing is vectorised, eight bytes per step, for words up to this length. Longer words are rare and hashed individually.
SHORT_WORD_BYTES = 48
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def find_word_spans(texts: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a mask of the bytes that belong to words, and the start and end byte offsets of each word."""
    data = texts.values
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    is_continuation[texts.offsets] = False
    return (
        is_word_byte,
        np.flatnonzero(is_word_byte & ~is_continuation[:-1]),
        np.flatnonzero(is_word_byte & ~is_continuation[1:]) + 1,
    )


def hash_lowercase_words(column: pa.Array | pa.ChunkedArray) -> Ragged:
    """Return one row per text with a 64-bit hash of each ASCII-lowercased word, without extracting the words first."""
    texts = Ragged.of_bytes(column)
    _, starts, ends = find_word_spans(texts)
    data = texts.values.tobytes().lower() + bytes(8)
    lengths = ends - starts
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def update_hashes(
        hashes: np.ndarray, positions: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        return splitmix64(
            hashes
            ^ uint64_view[positions] & LOW_BYTE_MASKS.take(remaining_bytes, mode="clip")
        )

    seeds = splitmix64(np.arange(SHORT_WORD_BYTES + 1, dtype=np.uint64))
    hashes, pending = update_hashes(
        seeds.take(lengths, mode="clip"), starts, lengths
    ), np.flatnonzero(lengths > 8)
    for offset in range(8, SHORT_WORD_BYTES, 8):
        hashes[pending] = update_hashes(
            hashes[pending], starts[pending] + offset, lengths[pending] - offset
        )
        pending = pending[lengths[pending] > offset + 8]
    hashes[pending] = [
        xxhash.xxh3_64_intdigest(data[start:end])
        for start, end in zip(starts[pending], ends[pending])
    ]
    return Ragged(hashes, np.searchsorted(starts, texts.offsets))


class Words(NamedTuple):
    """Texts split into words. ``spaced`` rows hold a word plus one space. Text ``i`` starts at word ``offsets[i]``."""

    spaced: Ragged
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray, lower: bool = False) -> "Words":
        """Split texts into words. ``lower`` lowercases ASCII letters only."""
        texts = Ragged.of_bytes(column)
        is_word_byte, starts, ends = find_word_spans(texts)
        word_bytes = texts.values[is_word_byte]
        if lower:
            word_bytes = np.frombuffer(word_bytes.tobytes().lower(), np.uint8)
        byte_offsets = lengths_to_offsets(ends - starts + 1)
        is_non_space = np.ones(byte_offsets[-1], bool)
        is_non_space[byte_offsets[1:] - 1] = False
        spaced = np.full(byte_offsets[-1], 0x20, np.uint8)
        spaced[is_non_space] = word_bytes
        return cls(Ragged(spaced, byte_offsets), np.searchsorted(starts, texts.offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> Ragged:
        """Return one row per text with the 64-bit hash of each word."""
        encoded = self.spaced.to_binary().dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )
        return Ragged(word_hashes[encoded.indices.to_numpy()], self.offsets)

    def phrases(self, starts: np.ndarray, ends: np.ndarray):
        """Yield the bytes of the words in each ``[start, end)`` range, joined by single spaces."""
        data = self.spaced.values.tobytes()
        byte_offsets = self.spaced.offsets
        byte_ends = np.maximum(byte_offsets[ends] - 1, byte_offsets[starts])
        return (
            data[start:end]
            for start, end in zip(byte_offsets[starts].tolist(), byte_ends.tolist())
        )
