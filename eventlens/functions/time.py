"""Epoch-aligned window bounds on integer time columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tumbling_start(ts: Column | str, size: int) -> Column:
    """Start of the epoch-aligned window [w, w + size) holding ``ts``: floor(ts / size) * size."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(ts / F.lit(size)).cast("bigint") * F.lit(size)


def sliding_starts(ts: Column | str, size: int, slide: int) -> Column:
    """Array of the starts s (multiples of ``slide``) with s <= ts < s + size, ascending."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    last = F.floor(ts / F.lit(slide)).cast("bigint") * F.lit(slide)
    first = F.floor((ts - F.lit(size)) / F.lit(slide)).cast("bigint") * F.lit(slide) + F.lit(slide)
    return F.sequence(first, last, F.lit(slide).cast("bigint"))
