"""A gear rolling hash over whole texts: each byte's value depends on the 32 bytes up to it."""

from __future__ import annotations

import numpy as np

SPAN = 32
GEAR = np.random.default_rng(2023).integers(0, 1 << 32, 256, np.uint32)


def gear_hashes(text: bytes) -> np.ndarray:
    """The hash that ends at each byte; the first ones cover what there is."""
    hashes = GEAR[np.frombuffer(text, np.uint8)]
    for k in (1, 2, 4, 8, 16):  # each step doubles the bytes covered
        longer = hashes.copy()
        longer[k:] += hashes[:-k] << np.uint32(k)
        hashes = longer
    return hashes


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    after = np.minimum.accumulate(blocks, 1).ravel()
    before = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(before[:n], after[width - 1 : width - 1 + n])
