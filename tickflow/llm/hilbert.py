"""Positions of points along a Hilbert curve of many dimensions."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """A sortable key for every row of `cells`, unsigned integers below 2**bits in each column.

    Points with neighbouring keys lie close to each other.  Follows J. Skilling, "Programming the Hilbert
    curve" (2004), with all rows at once.
    """
    axes = [column.astype(np.uint32) for column in cells.T]
    for bit in range(bits - 1, 0, -1):
        below = np.uint32((1 << bit) - 1)
        for i, axis in enumerate(axes):
            flip = (axis >> np.uint32(bit)) & np.uint32(1) == 1
            swap = np.where(flip, np.uint32(0), (axes[0] ^ axis) & below)
            axes[0] = axes[0] ^ np.where(flip, below, swap)
            if i:
                axes[i] = axis ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros(len(cells), np.uint32)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] >> np.uint32(bit)) & np.uint32(1) == 1, np.uint32((1 << bit) - 1), np.uint32(0))
    planes = np.array([((axis ^ turn) >> np.uint32(bit)) & np.uint32(1) for bit in range(bits - 1, -1, -1) for axis in axes], np.uint8)
    return [row.tobytes() for row in np.packbits(planes.T, axis=1)]
