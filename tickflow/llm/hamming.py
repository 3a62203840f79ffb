"""Bit mask utilities for splitting 64-bit fingerprints into blocks."""

from collections.abc import Iterable
from itertools import pairwise

FINGERPRINT_BITS = 64


def bits_to_mask(bits: Iterable[int]) -> int:
    """Return the signed 64-bit mask with exactly the given bit positions set."""
    mask = sum(1 << bit for bit in bits)
    return mask - ((mask >> 63) << 64)


def mask_to_bits(mask: int) -> list[int]:
    return [bit for bit in range(FINGERPRINT_BITS) if mask >> bit & 1]


def split_mask(mask: int, num_blocks: int) -> list[int]:
    """Split the set bits of ``mask`` into ``num_blocks`` masks of nearly equal width. Pass -1 to split all 64 bits."""
    bits = mask_to_bits(mask)
    boundaries = [len(bits) * block // num_blocks for block in range(num_blocks + 1)]
    return [bits_to_mask(bits[start:end]) for start, end in pairwise(boundaries)]
