"""Golomb coding of sorted integers with a power-of-two divisor (Rice coding).

The format is one header byte for the remainder bit width, then the remainders of all deltas, then
all quotients in unary. Storing them separately allows vectorized encoding and decoding.
"""

import math

import numpy as np


def encode(values: np.ndarray) -> bytes:
    """Encode a non-empty, ascending array of non-negative integers.

    Uses about log2(mean delta) + 1.5 bits per value.
    """
    deltas = np.diff(values.astype(np.int64), prepend=0)
    width = max(0, round(math.log2(max(1.0, deltas.mean()) * math.log(2))))
    remainders = np.empty((width, len(deltas)), np.uint8)
    for bit in range(width):
        remainders[bit] = (deltas >> bit) & 1
    stop_positions = np.cumsum((deltas >> width) + 1) - 1
    quotients = np.zeros(stop_positions[-1] + 1, np.uint8)
    quotients[stop_positions] = 1
    return (
        bytes([width])
        + np.packbits(np.concatenate([remainders.ravel(), quotients])).tobytes()
    )


def decode(code: bytes, count: int) -> np.ndarray:
    """Decode the output of ``encode`` back into its ``count`` original values."""
    width = code[0]
    bits = np.unpackbits(np.frombuffer(code, np.uint8, offset=1))
    deltas = (np.diff(np.flatnonzero(bits[width * count :]), prepend=-1) - 1) << width
    for bit, plane in enumerate(bits[: width * count].reshape(width, count)):
        deltas |= plane.astype(np.int64) << bit
    return np.cumsum(deltas)
