"""A small bit table that tells tasks which keys surely have no partner.

It only saves work: a key it lets through is still joined exactly, so a full
table costs time but never changes a result. Its size is fixed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 23
BITMAP = 32768  # bits of one partial bitmap built by Spark


def presence_table(keys: DataFrame, key: str | Column) -> np.ndarray:
    """The bit table of a bigint key column: one megabyte at most comes to the driver."""
    slot = F.pmod(F.col(key) if isinstance(key, str) else key, F.lit(BITS)) + 1
    parts = (
        keys.select(F.bitmap_bucket_number(slot).alias("part"), F.bitmap_bit_position(slot).alias("bit"))
        .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect()
    )
    table = np.zeros(BITS // 8, np.uint8)
    for part, bits in parts:
        if part is not None:
            at = (part - 1) * BITMAP // 8
            table[at:at + BITMAP // 8] = np.frombuffer(bits, np.uint8)
    return table


def maybe_present(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False where a key is surely not in the table's source."""
    slot = keys.astype(np.int64) % BITS
    return (table[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1
