"""Fast similarity sketches: minimum hashes filled by rounds of hashed bin placement."""

from __future__ import annotations

import numpy as np

from eventlens.llm.textrows import spread


def similarity_sketch(elements: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """A ``size``-coordinate sketch for each set of 64-bit elements.

    In each of the first ``size`` rounds every element of a set falls into one
    hashed bin; in the next ``size`` rounds all elements go to the round's own
    bin, so every coordinate fills. A coordinate keeps its smallest (round,
    hash). A set leaves after the round that fills its last bin: large sets
    need one or two rounds. The share of equal coordinates of two sketches
    estimates the Jaccard similarity with strong concentration. Rows of empty
    sets stay at the largest value.
    """
    sets = len(first) - 1
    top = np.uint64(0xFFFFFFFFFFFFFFFF)
    sketch = np.full(sets * size, top, np.uint64)
    counts = np.diff(first)
    owner = np.repeat(np.arange(sets), counts)
    live = counts > 0
    for turn in range(2 * size):
        if not len(elements):
            break
        salt = np.uint64((turn + 1) * 0xA0761D6478BD642F & 0xFFFFFFFFFFFFFFFF)
        mixed = spread(elements + salt)
        value = (mixed >> np.uint64(16)) | np.uint64(turn << 48)
        column = (mixed & np.uint64(0xFFFF)).astype(np.int64) * size >> 16 if turn < size else turn - size
        np.minimum.at(sketch, owner * size + column, value)
        live[live] = (sketch.reshape(sets, size)[live] == top).any(axis=1)
        stay = live[owner]
        elements, owner = elements[stay], owner[stay]
    return sketch.reshape(sets, size)


def band_keys(sketch: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for each band of ``rows`` coordinates; the band's number is part of it."""
    sets, size = sketch.shape
    parts = sketch.reshape(sets, size // rows, rows)
    keys = np.broadcast_to(np.arange(1, size // rows + 1, dtype=np.uint64), parts.shape[:2]).copy()
    for i in range(rows):
        keys = spread(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, i])
    return keys
