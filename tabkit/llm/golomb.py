"""Golomb-Rice coding for sorted lists of uniformly distributed integers.

Each delta between consecutive values is divided by a power of two close to the mean delta. The
encoding is one byte for the exponent, then all remainders in binary, then all quotients in unary.
It uses about log2(mean delta) + 1.5 bits per value.
"""

import numpy as np


def encode(values: np.ndarray) -> bytes:
    """Encode a non-empty, ascending array of non-negative 64-bit integers (duplicates allowed)."""
    deltas = np.diff(values, prepend=0)
    width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
    remainders = np.unpackbits(
        deltas.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )[:, :width]
    stop_positions = np.cumsum((deltas >> width) + 1) - 1
    quotients = np.zeros(stop_positions[-1] + 1, np.uint8)
    quotients[stop_positions] = 1
    return (
        bytes([width])
        + np.packbits(np.concatenate([remainders.ravel(), quotients])).tobytes()
    )


def decode(code: bytes, count: int) -> np.ndarray:
    """Decode the `count` integers stored in `code`."""
    width = code[0]
    bits = np.unpackbits(np.frombuffer(code, np.uint8, offset=1))
    remainders = bits[: count * width].reshape(count, width) @ (1 << np.arange(width))
    quotients = np.diff(np.flatnonzero(bits[count * width :]), prepend=-1) - 1
    return np.cumsum(quotients << width | remainders)
