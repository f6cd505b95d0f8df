"""Ordered per-key scans that stay balanced when one key holds many rows.

A window ``partitionBy(key).orderBy(seq)`` sends all rows of a key to one
task, so a key holding a third of the data would run on one core. Here a
hot key's order column is cut into contiguous blocks (other keys are one
block each) and the window runs per ``(key, block)``. Each block is summarised (its total, maximum, first or last
value), the summaries are scanned per key in block order (a small table: one
row per non-empty key and block), and the carried-in value of all earlier
blocks is joined back on ``(key, block)``. The big side is shuffled once, on
``(key, block)``; the summary branches reuse that shuffle.

Repeated deliveries share ``seq`` and all values, so they sort next to each
other inside a block and are dropped there without a shuffle of their own.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_block"
ROWS_PER_BLOCK = 1 << 22


def block_width(df: DataFrame, order_col: str, rows_per_block: int = ROWS_PER_BLOCK) -> int:
    """Width of an order-column range that holds about ``rows_per_block`` rows.

    Reads only the order column (two quantiles and the count) in one
    aggregation. The outer hundredths are left out, so a few far-off values
    don't stretch the blocks; they get blocks of their own.
    """
    ends, n = df.agg(F.percentile_approx(order_col, [0.01, 0.99]), F.count(F.lit(1))).first()
    if not n or not ends:
        return 1
    blocks = max(1, -(-n // rows_per_block))
    return max(1, (int(ends[1]) - int(ends[0])) // blocks + 1)


@dataclass(frozen=True)
class Step:
    """One scanned column.

    kind is one of:
      ``sum``, ``count``, ``max``, ``min``: inclusive running aggregate of expr;
      ``max_before``, ``min_before``: maximum / minimum of expr over the key's earlier rows only;
      ``first``: expr at the key's first row;
      ``prev``: expr at the key's previous row (null on the first row);
      ``next``: expr at the key's next row (null on the last row);
      ``fold``: expr, any aggregate, over the rows so far; ``merge`` joins the
      values of an earlier and a later stretch of rows.
    """

    name: str
    kind: str
    expr: Column
    merge: Callable[[Column, Column], Column] = operator.add


WIDTH_CONF = "eventlens.scan.blockWidth.{column}"
HOT = "_hot"


def hot_keys(df: DataFrame, keys: list[str], hot_rows: int, seed: int = 17) -> DataFrame:
    """Keys likely to hold more than about ``hot_rows`` rows, found from a sample.

    The sample keeps roughly 256 rows of a key of ``hot_rows`` rows; keys
    reaching half that in the sample are flagged. At most 2 * rows /
    ``hot_rows`` keys can be flagged, which bounds the broadcast table.
    Flagging only changes how a key is split into blocks, never a result.
    """
    fraction = min(1.0, 256.0 / max(1, hot_rows))
    sample = df.select(*keys)
    if fraction < 1.0:
        sample = sample.sample(fraction=fraction, seed=seed)
    threshold = max(1.0, hot_rows * fraction / 2)
    counts = sample.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return counts.filter(F.col("_n") >= threshold).select(*keys, F.lit(True).alias(HOT))


def with_blocks(df: DataFrame, order: list[str], width: int | None = None,
                rows_per_block: int = ROWS_PER_BLOCK, keys: list[str] | None = None,
                hot_rows: int | None = None) -> DataFrame:
    """Add the block number of each row (contiguous ranges of the first order column).

    The width is, in this order: the ``width`` argument, the session setting
    ``eventlens.scan.blockWidth.<column>`` (so production jobs with a known
    density of their order column skip the statistics pass), or computed
    from two quantiles of the column and its count.

    With ``keys``, only hot keys (see ``hot_keys``; ``hot_rows`` defaults to
    ``rows_per_block``) are cut into blocks; every other key is one block and
    needs no carried values. The ``_hot`` column marks the rows of hot keys.
    """
    if width is None:
        configured = df.sparkSession.conf.get(WIDTH_CONF.format(column=order[0]), None)
        width = int(configured) if configured else block_width(df, order[0], rows_per_block)
    block = block_of(order[0], width)
    if not keys:
        return df.withColumn(BLOCK, block).withColumn(HOT, F.lit(True))
    hot = hot_keys(df, keys, hot_rows or rows_per_block)
    flagged = df.join(F.broadcast(hot), on=keys, how="left")
    is_hot = F.coalesce(F.col(HOT), F.lit(False))
    split = F.when(is_hot, block).otherwise(F.lit(0).cast("bigint"))
    return flagged.withColumn(BLOCK, split).withColumn(HOT, is_hot).select(*df.columns, BLOCK, HOT)


def block_of(col: str, width: int) -> Column:
    """floor(col / width) in exact integer arithmetic; never null.

    Being non-null keeps Spark from inferring an ``isnotnull`` filter on one
    branch of the scan only, so the summary branch reuses the main shuffle.
    """
    x = f"CAST(`{col}` AS BIGINT)"
    return F.expr(f"coalesce(({x} - pmod({x}, {int(width)}L)) div {int(width)}L, 0L)")


def block_window(keys: list[str], order: list[str]):
    return Window.partitionBy(*keys, BLOCK).orderBy(*order)


def drop_repeats(df: DataFrame, keys: list[str], order: list[str], id_col: str = "seq") -> DataFrame:
    """Keep one row per ``id_col`` inside each block (copies are adjacent in the order)."""
    w = block_window(keys, order)
    prev = F.lag(F.col(id_col)).over(w)
    return df.withColumn("_prev_id", prev).filter(
        F.col("_prev_id").isNull() | (F.col("_prev_id") != F.col(id_col))).drop("_prev_id")


def scan(df: DataFrame, keys: list[str], order: list[str], steps: list[Step], *,
         width: int | None = None, rows_per_block: int = ROWS_PER_BLOCK,
         dedupe_on: str | None = "seq", blocked: bool = False, keep_block: bool = False,
         hot_rows: int | None = None) -> DataFrame:
    """Add one column per step, computed over each key's rows in ``order``.

    ``keys`` must be non-null columns: rows with a null key are left out
    (callers handle them on their own). ``order`` must be a total order
    within a key, ending in a unique id such as ``seq``; its first column
    must be numeric and decides the blocks. With ``blocked=True`` the input already carries block numbers
    (from an earlier scan with ``keep_block=True``), so a chain of scans shares
    one shuffle.
    """
    if not blocked:
        for k in keys:
            df = df.filter(F.col(k).isNotNull())
    d = df if blocked else with_blocks(df, order, width, rows_per_block, keys, hot_rows)
    input_cols = list(d.columns)
    if dedupe_on:
        d = drop_repeats(d, keys, order, dedupe_on)
    w = block_window(keys, order)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ord_struct = F.struct(*[F.col(c) for c in order])

    local = {"_lrn": F.row_number().over(w), "_llast": F.lead(F.lit(1)).over(w).isNull()}
    summary = []
    for s in steps:
        if s.kind == "sum":
            local[f"_l_{s.name}"] = F.sum(s.expr).over(run)
            summary.append(F.sum(s.expr).alias(f"_s_{s.name}"))
        elif s.kind == "fold":
            local[f"_l_{s.name}"] = s.expr.over(run)
            summary.append(s.expr.alias(f"_s_{s.name}"))
        elif s.kind == "count":
            local[f"_l_{s.name}"] = F.count(s.expr).over(run)
            summary.append(F.count(s.expr).alias(f"_s_{s.name}"))
        elif s.kind == "max":
            local[f"_l_{s.name}"] = F.max(s.expr).over(run)
            summary.append(F.max(s.expr).alias(f"_s_{s.name}"))
        elif s.kind == "max_before":
            local[f"_l_{s.name}"] = F.max(s.expr).over(w.rowsBetween(Window.unboundedPreceding, -1))
            summary.append(F.max(s.expr).alias(f"_s_{s.name}"))
        elif s.kind == "min":
            local[f"_l_{s.name}"] = F.min(s.expr).over(run)
            summary.append(F.min(s.expr).alias(f"_s_{s.name}"))
        elif s.kind == "min_before":
            local[f"_l_{s.name}"] = F.min(s.expr).over(w.rowsBetween(Window.unboundedPreceding, -1))
            summary.append(F.min(s.expr).alias(f"_s_{s.name}"))
        elif s.kind == "first":
            local[f"_l_{s.name}"] = F.first(s.expr).over(run)
            summary.append(F.min_by(s.expr, ord_struct).alias(f"_s_{s.name}"))
        elif s.kind == "prev":
            local[f"_l_{s.name}"] = F.lag(s.expr).over(w)
            summary.append(F.max_by(s.expr, ord_struct).alias(f"_s_{s.name}"))
        elif s.kind == "next":
            local[f"_l_{s.name}"] = F.lead(s.expr).over(w)
            summary.append(F.min_by(s.expr, ord_struct).alias(f"_s_{s.name}"))
        else:
            raise ValueError(f"unknown scan step kind: {s.kind}")
    d = d.withColumns(local)

    # Referencing every input column keeps the summary branch's scan identical
    # to the main branch's, so Spark reuses one shuffle for both.
    summary.append(F.max(F.hash(*[F.col(c) for c in input_cols])).alias("_s_same_input"))
    summ = d.filter(F.col(HOT)).groupBy(*keys, BLOCK).agg(*summary)
    # An always-true filter on that column keeps it from being pruned away.
    same = F.col("_s_same_input")
    summ = summ.filter(same.isNull() | same.isNotNull())
    wb = Window.partitionBy(*keys).orderBy(BLOCK)
    prior = wb.rowsBetween(Window.unboundedPreceding, -1)
    carried = {"_c_blocks_before": F.count(F.lit(1)).over(prior)}
    for s in steps:
        col = F.col(f"_s_{s.name}")
        if s.kind in ("sum", "count"):
            carried[f"_c_{s.name}"] = F.sum(col).over(prior)
        elif s.kind == "fold":
            earlier = F.collect_list(col).over(prior)
            carried[f"_c_{s.name}"] = F.reduce(F.slice(earlier, F.lit(2), F.size(earlier)), F.get(earlier, F.lit(0)), s.merge)
        elif s.kind in ("max", "max_before"):
            carried[f"_c_{s.name}"] = F.max(col).over(prior)
        elif s.kind in ("min", "min_before"):
            carried[f"_c_{s.name}"] = F.min(col).over(prior)
        elif s.kind == "first":
            carried[f"_c_{s.name}"] = F.first(col).over(prior)
        elif s.kind == "prev":
            carried[f"_c_{s.name}"] = F.lag(col).over(wb)
        elif s.kind == "next":
            carried[f"_c_{s.name}"] = F.lead(col).over(wb)
    carry = summ.select(*keys, BLOCK, *[v.alias(k) for k, v in carried.items()])

    # Only hot keys have earlier blocks; the carry table is small and the
    # other keys' rows keep their local values.
    d = d.join(carry, on=[*keys, BLOCK], how="left")
    out = {}
    for s in steps:
        lc, cc = F.col(f"_l_{s.name}"), F.col(f"_c_{s.name}")
        if s.kind in ("sum", "fold"):
            out[s.name] = F.when(cc.isNull(), lc).when(lc.isNull(), cc).otherwise(s.merge(cc, lc))
        elif s.kind == "count":
            out[s.name] = F.coalesce(cc, F.lit(0)) + lc
        elif s.kind in ("max", "max_before"):
            out[s.name] = F.greatest(cc, lc)
        elif s.kind in ("min", "min_before"):
            out[s.name] = F.least(cc, lc)
        elif s.kind == "first":
            out[s.name] = F.when(F.col("_c_blocks_before") > 0, cc).otherwise(lc)
        elif s.kind == "prev":
            out[s.name] = F.when(F.col("_lrn") == 1, cc).otherwise(lc)
        elif s.kind == "next":
            out[s.name] = F.when(F.col("_llast"), cc).otherwise(lc)
    hot = F.col(HOT)
    d = d.withColumns({name: F.when(hot, value).otherwise(F.col(f"_l_{name}")) for name, value in out.items()})
    internal = [c for c in d.columns if c.startswith("_l_") or c.startswith("_c_")] + ["_lrn", "_llast"]
    if not keep_block:
        internal += [BLOCK, HOT]
    return d.drop(*internal)


def positions(df: DataFrame, keys: list[str], order: list[str], name: str = "pos", **kw) -> DataFrame:
    """1-based position of each row among its key's rows in ``order``."""
    return scan(df, keys, order, [Step(name, "count", F.lit(1))], **kw)
