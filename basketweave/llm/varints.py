"""Encode lists of unsigned integers as LEB128 varints, so small values take fewer bytes.

Each byte holds seven bits, lowest first. The top bit is set on every byte but an integer's last.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from basketweave.llm.texts import lengths_to_bounds, from_bytes, text_bytes

BITS = 7
CONTINUATION_BIT = 1 << BITS


def packed(numbers: np.ndarray, bounds: Sequence[int] | np.ndarray) -> pa.BinaryArray:
    """Varint-encode non-negative `numbers`, one binary value per pair of consecutive `bounds`."""
    sizes = np.ones(len(numbers), np.uint8)
    for bits in range(BITS, int(numbers.max(initial=0)).bit_length(), BITS):
        sizes += numbers >= 1 << bits
    starts = lengths_to_bounds(sizes)
    content = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(numbers):
        has_more = numbers >= CONTINUATION_BIT
        content[positions] = numbers.astype(np.uint8) | has_more.view(np.uint8) << BITS
        active = np.flatnonzero(has_more)
        numbers = numbers[active] >> BITS
        positions = positions[active] + 1
    return from_bytes(content, starts[bounds]).cast(pa.binary())


def decode_varints(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode `values` into a flat uint64 array and the offsets that delimit each value."""
    content, byte_bounds = text_bytes(values)
    starts = np.append(0, np.flatnonzero(content < CONTINUATION_BIT) + 1)
    numbers = content[starts[1:] - 1].astype(np.uint64)
    sizes = np.diff(starts)
    for byte in reversed(range(sizes.max(initial=1) - 1)):
        active = np.flatnonzero(sizes > byte + 1)
        numbers[active] = (
            numbers[active] << BITS | content[starts[active] + byte] ^ CONTINUATION_BIT
        )
    return numbers, np.searchsorted(starts, byte_bounds)
