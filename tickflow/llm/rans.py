"""Static range asymmetric numeral systems (rANS; Duda, 2013) with interleaved lanes (Giesen, 2014).

Ids are split into blocks that share a frequency table but are otherwise independent. Within a block, id ``i`` belongs
to lane ``i % NUM_LANES``, and all lanes write to one stream of 32-bit words. The lanes of all input blocks advance in
lockstep, so each step is a few vectorised NumPy operations on thousands of coder states.
"""

import zlib
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tickflow.llm.arrays import lengths_to_offsets

NUM_LANES = 32
IDS_PER_BLOCK = 1024 * NUM_LANES
SCALE_BITS = 20
WORD_BITS = 32
# States stay in [STATE_LOWER_BOUND, STATE_LOWER_BOUND << WORD_BITS). Encoding starts at the lower bound, so decoding
# must end there.
STATE_LOWER_BOUND = 1 << 31


class CorruptDataError(ValueError):
    """Raised when stored ids fail checksum validation."""


class Block(NamedTuple):
    """An encoded block. ``checkpoint`` holds the decoder's initial lane states; ``checksum`` is the ids' CRC-32."""

    n_ids: int
    checkpoint: bytes
    checksum: int
    words: bytes


def build_frequency_table(ids: np.ndarray) -> np.ndarray:
    """Return frequencies indexed by id that sum to ``2 ** SCALE_BITS`` and are positive for every id that occurs."""
    counts = np.bincount(ids)
    free_slots = (1 << SCALE_BITS) - np.count_nonzero(counts)
    if free_slots < 0:
        raise ValueError(f"a table holds at most {1 << SCALE_BITS} distinct ids")
    frequencies = (counts > 0) + counts * free_slots // len(ids)
    frequencies[counts.argmax()] += (1 << SCALE_BITS) - frequencies.sum()
    return frequencies.astype("<u4")


def _used_cell_mask(sizes: Sequence[int]) -> np.ndarray:
    """Return a mask of the cells in the (block, step, lane) grid that hold an id."""
    n_steps = -(-max(sizes) // NUM_LANES)
    return (np.arange(n_steps * NUM_LANES) < np.array(sizes)[:, None]).reshape(
        len(sizes), n_steps, NUM_LANES
    )


def encode_blocks(ids: np.ndarray, table: np.ndarray) -> list[Block]:
    """Encode a non-empty array of ids into blocks. Every id must have a positive frequency in ``table``."""
    chunks = np.split(ids.astype("<u4"), range(IDS_PER_BLOCK, len(ids), IDS_PER_BLOCK))
    used = _used_cell_mask([len(chunk) for chunk in chunks])
    # Unused cells hold a padding id whose frequency spans the whole range, so encoding it leaves the state unchanged.
    frequencies = np.append(table, 1 << SCALE_BITS).astype(np.uint64)
    starts = np.append(lengths_to_offsets(table)[:-1], 0).astype(np.uint64)
    grid = np.full(used.shape, len(table), np.int32)
    grid.reshape(-1)[: len(ids)] = ids

    states = np.full((len(chunks), NUM_LANES), STATE_LOWER_BOUND, np.uint64)
    words = np.empty(used.shape, "<u4")
    emitted = np.empty(used.shape, bool)
    for step in reversed(range(used.shape[1])):
        symbols = grid[:, step].astype(np.intp)
        frequency = frequencies[symbols]
        needs_renorm = states >= frequency << (63 - SCALE_BITS)
        words[:, step], emitted[:, step] = states, needs_renorm
        quotient, remainder = np.divmod(
            np.where(needs_renorm, states >> WORD_BITS, states), frequency
        )
        states = (quotient << SCALE_BITS) + remainder + starts[symbols]
    return [
        Block(
            len(chunk),
            states[i].astype("<u8").tobytes(),
            zlib.crc32(chunk),
            words[i][emitted[i]].tobytes(),
        )
        for i, chunk in enumerate(chunks)
    ]


def decode_blocks(blocks: Sequence[Block], table: np.ndarray) -> np.ndarray:
    """Decode one or more blocks that share ``table`` and concatenate their ids.

    Raises :class:`CorruptDataError` if any block is corrupt.
    """
    used = _used_cell_mask([block.n_ids for block in blocks])
    frequencies = table.astype(np.int64)
    starts = lengths_to_offsets(table)
    slot_to_id = np.repeat(
        np.arange(len(table), dtype=np.min_scalar_type(len(table))), table
    )
    words = np.frombuffer(b"".join(block.words for block in blocks) + bytes(4), "<u4")
    cursors = lengths_to_offsets([len(block.words) // 4 for block in blocks])[:-1]

    states = (
        np.frombuffer(b"".join(block.checkpoint for block in blocks), "<i8")
        .reshape(-1, NUM_LANES)
        .copy()
    )
    flat_states = states.reshape(-1)
    grid = np.empty(used.shape, "<u4")
    for step in range(used.shape[1]):
        slots = states & ((1 << SCALE_BITS) - 1)
        grid[:, step] = symbols = slot_to_id[slots].astype(np.intp)
        np.copyto(
            states,
            frequencies[symbols] * (states >> SCALE_BITS) + slots - starts[symbols],
            where=used[:, step],
        )
        renorm_lanes = np.flatnonzero(flat_states < STATE_LOWER_BOUND)
        read_counts = np.bincount(renorm_lanes // NUM_LANES, minlength=len(blocks))
        cursors += read_counts
        positions = (cursors - read_counts.cumsum()).repeat(read_counts) + np.arange(
            len(renorm_lanes)
        )
        flat_states[renorm_lanes] = (
            flat_states[renorm_lanes] << WORD_BITS
        ) | words.take(positions, mode="clip")

    chunks = [cells.reshape(-1)[: block.n_ids] for cells, block in zip(grid, blocks)]
    for i, (chunk, block) in enumerate(zip(chunks, blocks)):
        if (
            zlib.crc32(chunk) != block.checksum
            or (states[i] != STATE_LOWER_BOUND).any()
        ):
            raise CorruptDataError(f"block {i} of {len(blocks)} is damaged")
    return np.concatenate(chunks)
