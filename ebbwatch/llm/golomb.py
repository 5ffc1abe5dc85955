"""Golomb-Rice coding (power-of-two divisor) for sorted sets of integers."""

import numpy as np


def encode(values: np.ndarray, low_bits: int) -> bytes:
    """Encode the deltas of ascending values: all remainders first, then all quotients in unary."""
    deltas = np.diff(values, prepend=0)
    bits = np.unpackbits(deltas.astype(">u8").view(np.uint8)).reshape(-1, 64)
    end_offsets = np.cumsum((deltas >> low_bits) + 1)
    quotients = np.zeros(end_offsets.max(initial=0), np.uint8)
    quotients[end_offsets - 1] = 1
    return np.packbits(
        np.concatenate([bits[:, 64 - low_bits :].ravel(), quotients])
    ).tobytes()


def decode(code: bytes, count: int, low_bits: int) -> np.ndarray:
    bits = np.unpackbits(np.frombuffer(code, np.uint8))
    remainders = np.zeros((count, 64), np.uint8)
    remainders[:, 64 - low_bits :] = bits[: count * low_bits].reshape(count, low_bits)
    quotients = np.diff(np.flatnonzero(bits[count * low_bits :]), prepend=-1) - 1
    return np.cumsum(quotients << low_bits | np.packbits(remainders).view(">i8"))


def best_low_bits(universe_size: int, count: int) -> int:
    """Return the Rice parameter for ``count`` values uniformly distributed over ``universe_size``."""
    return max(universe_size // max(count, 1), 1).bit_length() - 1
