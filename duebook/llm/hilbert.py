"""Hilbert curve keys, which preserve locality: consecutive keys are always adjacent in space."""

import numpy as np


def compute_hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert key of each point, using ``bits`` bits per coordinate (at most 63 in total).

    Based on Skilling, "Programming the Hilbert curve" (2004): from the coarsest level down, rotate
    and reflect the lower bits into the frame of their cell, which yields the key's Gray code.
    """
    axes = points.T.astype(np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_bits_mask)
            axes[0] ^= np.where(is_bit_set, low_bits_mask, swap_mask)
            axis ^= swap_mask

    keys = np.zeros(len(points), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = (keys << 1) | ((keys ^ (axis >> level)) & 1)
    return keys
