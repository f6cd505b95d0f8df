"""Texts of an Arrow batch as flat byte arrays, and 64-bit hashes of their words and windows.

Everything here runs inside Spark tasks on the rows of one batch. Texts stay
UTF-8 bytes; words are found and hashed for a whole batch at once instead of
one Python string at a time. Equal words always get equal hashes, in every
process and run.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

SEGMENT = 1 << 19  # bytes hashed at a time; bounds the working memory
BASE = 0x9E3779B97F4A7C13
PIECE = 1 << 20  # text bytes of one slice of a batch


def spread(x: np.ndarray) -> np.ndarray:
    """Mix 64-bit values so that every output bit depends on every input bit (splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i up to one segment."""
    up = np.full(SEGMENT + 1, BASE, np.uint64)
    down = np.full(SEGMENT + 1, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


@lru_cache(maxsize=1)
def byte_codes() -> np.ndarray:
    """A fixed random 64-bit code for each byte value."""
    return spread(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def folded_codes() -> np.ndarray:
    """Byte codes under which A-Z equal a-z."""
    codes = byte_codes().copy()
    codes[65:91] = codes[97:123]
    return codes


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry mask of the bytes in the inclusive ranges."""
    mask = np.zeros(256, bool)
    for low, high in ranges:
        mask[low:high + 1] = True
    return mask


WHITESPACE = byte_set((0x20, 0x20), (0x09, 0x0D))
NON_WORD_ASCII = byte_set((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)) & ~byte_set((65, 90))


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string or binary column; null rows are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[ends[0]:ends[-1]], ends - ends[0]


def pieces(batches, column: str, size: int = PIECE):
    """Slices of the batches that hold at most ``size`` bytes of text, or one longer text."""
    for batch in batches:
        sizes = np.diff(flat(batch.column(column))[1])
        group = (np.cumsum(sizes) - sizes) // size
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def words(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = WHITESPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Find the words of every text: (hashes, starts, ends, first).

    ``hashes`` are the case-folded (A-Z) word hashes in text order, ``starts``
    and ``ends`` their byte positions in ``data``; the words of text ``i`` are
    ``first[i]:first[i + 1]``. A word never crosses two texts.
    """
    gap = separator[data]
    edge = np.zeros(len(data) + 1, bool)  # a word starts or ends before this byte
    if len(data):
        edge[1:-1] = gap[1:] != gap[:-1]
        edge[0], edge[-1] = not gap[0], not gap[-1]
    starts_mask = edge[:-1] & ~gap
    ends_mask = edge.copy()
    ends_mask[:-1] &= gap
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[~gap[cuts] & ~gap[cuts - 1]]  # two texts meet inside what looks like one word
    starts_mask[cuts] = True
    ends_mask[cuts] = True
    starts, ends = np.flatnonzero(starts_mask), np.flatnonzero(ends_mask)
    first = np.searchsorted(starts, offsets)
    return spans(data, starts, ends, folded_codes()), starts, ends, first


def spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hash the byte spans [start, end), given in ascending order of start and end."""
    up, down = _powers()
    out = np.zeros(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        base = starts[done]
        upto = max(int(np.searchsorted(ends, base + SEGMENT, "right")), done)
        if upto == done:  # one span longer than a segment
            total, scale = np.uint64(0), np.uint64(1)
            for at in range(base, ends[done], SEGMENT):
                part = codes[data[at:min(at + SEGMENT, ends[done])]]
                with np.errstate(over="ignore"):
                    total += (part * up[:len(part)]).sum(dtype=np.uint64) * scale
                    scale *= up[SEGMENT]
            out[done] = total
            done += 1
            continue
        part = codes[data[base:ends[upto - 1]]]
        part *= up[:len(part)]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part, out=sums[1:])
        a, b = starts[done:upto] - base, ends[done:upto] - base
        out[done:upto] = (sums[b] - sums[a]) * down[a]
        done = upto
    return spread(out)


def byte_windows(data: np.ndarray, size: int) -> np.ndarray:
    """Hash every run of ``size`` consecutive bytes."""
    up, down = _powers()
    codes = byte_codes()
    n = max(len(data) - size + 1, 0)
    out = np.empty(n, np.uint64)
    step = SEGMENT - size + 1
    for base in range(0, n, step):
        part = codes[data[base:base + SEGMENT]]
        part *= up[:len(part)]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part, out=sums[1:])
        out[base:base + step] = (sums[size:] - sums[:-size]) * down[:len(part) - size + 1]
    return spread(out)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    have = 1
    while 2 * have <= width:
        values = np.minimum(values[:-have], values[have:]) if len(values) > have else values[:0]
        have *= 2
    rest = width - have
    return values if not rest else np.minimum(values[:-rest], values[rest:]) if len(values) > rest else values[:0]


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every run of ``size`` consecutive word hashes, across text borders too."""
    n = max(len(hashes) - size + 1, 0)
    out = np.full(n, size, np.uint64)
    factors = np.arange(1, 2 * size, 2, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    for i, factor in enumerate(factors):
        out += hashes[i:i + n] * factor
    return spread(out)


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingles of every text: (sorted hashes, first).

    A text of fewer words has its whole sequence as the one shingle; a text
    without words has none.
    """
    rolled = windows(hashes, size)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a > size:
            one = np.sort(rolled[a:b - size + 1])
            keep = np.empty(len(one), bool)
            keep[0] = True
            np.not_equal(one[1:], one[:-1], out=keep[1:])
            sets.append(one[keep])
        else:
            sets.append(windows(hashes[a:b], b - a) if b > a else hashes[:0])
    counts = np.fromiter(map(len, sets), np.int64, len(sets))
    return (np.concatenate(sets) if sets else hashes[:0]), np.concatenate([[0], np.cumsum(counts)])
