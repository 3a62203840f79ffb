"""Vectorised encoding of integer lists as compact binary columns.

Varints use LEB128: each byte holds seven bits of a value, least significant first, and its high bit is the continuation
flag. There is no per-list loop, so a million single-value lists cost about as much as one list of a million values.
"""

import numpy as np
import pyarrow as pa

from tickflow.llm.arrays import Ragged, lengths_to_offsets

# Placeholder for a value that does not fit in two bytes.
WIDE_SENTINEL = 0xFFFF


def pack(lists: Ragged) -> pa.Array:
    """Encode each list of unsigned 64-bit integers as a byte string of varints."""
    values = lists.values.astype(np.uint64)
    widths = np.ones(len(lists.values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << bits
    byte_offsets = lengths_to_offsets(widths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        data[positions] = values.astype(np.uint8) | 0x80
        remaining = np.flatnonzero(values > 0x7F)
        values = values[remaining] >> 7
        positions = positions[remaining] + 1
    data[byte_offsets[1:] - 1] &= 0x7F
    return Ragged(data, byte_offsets[lists.offsets]).to_binary()


def unpack(column: pa.Array | pa.ChunkedArray) -> Ragged:
    data, offsets = Ragged.of_bytes(column)
    ends = np.flatnonzero(data < 0x80)
    values = data[ends].astype(np.uint64)
    widths = np.diff(ends, prepend=-1)
    remaining = np.arange(len(values))
    for offset_from_end in range(1, widths.max(initial=1)):
        remaining = remaining[widths[remaining] > offset_from_end]
        values[remaining] = (
            values[remaining] << 7 | data[ends[remaining] - offset_from_end] & 0x7F
        )
    return Ragged(values, ends.searchsorted(offsets))


def pack_sorted(lists: Ragged) -> pa.Array:
    """Like :func:`pack`, but with delta encoding, which is compact when each list is in ascending order."""
    deltas = np.diff(lists.values, prepend=np.uint64(0))
    starts = lists.offsets[:-1][lists.lengths > 0]
    deltas[starts] = lists.values[starts]
    return pack(Ragged(deltas, lists.offsets))


def unpack_sorted(column: pa.Array | pa.ChunkedArray) -> Ragged:
    deltas = unpack(column)
    # Overflow is safe: the prefix sum and the subtraction that resets it for each list both wrap modulo 2**64.
    prefix_sums = np.append(np.uint64(0), deltas.values.cumsum())
    return Ragged(
        prefix_sums[1:] - prefix_sums[deltas.offsets[:-1]].repeat(deltas.lengths),
        deltas.offsets,
    )


def pack_split(lists: Ragged) -> tuple[pa.Array, pa.Array]:
    """Encode as a uint16 column plus a uint64 column for wide values. Less compact than :func:`pack`, but faster."""
    narrow = lists.values.astype("<u2")
    wide_indices = np.flatnonzero(lists.values >= WIDE_SENTINEL)
    narrow[wide_indices] = WIDE_SENTINEL
    wide = Ragged(
        lists.values[wide_indices].astype("<u8"),
        wide_indices.searchsorted(lists.offsets),
    )
    return Ragged(narrow, lists.offsets).to_binary(), wide.to_binary()


def unpack_split(
    narrow: pa.Array | pa.ChunkedArray, wide: pa.Array | pa.ChunkedArray
) -> Ragged:
    data, offsets = Ragged.of_bytes(narrow)
    values = data.view("<u2").astype(np.uint64)
    values[np.flatnonzero(data.view("<u2") == WIDE_SENTINEL)] = Ragged.of_bytes(
        wide
    ).values.view("<u8")
    return Ragged(values, offsets // 2)
