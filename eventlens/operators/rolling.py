"""Rolling keyed aggregates in arrival order: one output row per input row.

Every function keeps the input rows (one per record, copies dropped) and
adds the key's value "so far" in ``order``. They run on the blocked scan of
``eventlens.operators.scan``, so a hot key is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.scan import (BLOCK, HOT, ROWS_PER_BLOCK, Step, block_window, drop_repeats,
                                      scan, with_blocks)


def running_sum(df: DataFrame, keys: list[str], value: str, order: list[str], name: str = "running_sum",
                **kw) -> DataFrame:
    """Sum of ``value`` over the key's rows up to and including each row, as bigint."""
    return scan(df, keys, order, [Step(name, "sum", F.col(value).cast("bigint"))], **kw)


def running_avg(df: DataFrame, keys: list[str], value: str, order: list[str], name: str = "running_avg",
                **kw) -> DataFrame:
    """Mean of ``value`` so far, from a running (sum, count) pair, as double."""
    d = scan(df, keys, order, [Step("_sum", "sum", F.col(value).cast("bigint")),
                               Step("_cnt", "count", F.col(value))], **kw)
    return d.withColumn(name, F.col("_sum").cast("double") / F.col("_cnt")).drop("_sum", "_cnt")


def rolling_max(df: DataFrame, keys: list[str], value: str, order: list[str], keep_first: list[str],
                **kw) -> DataFrame:
    """Running maximum of ``value``; the ``keep_first`` columns take the key's first row's values."""
    steps = [Step(f"_max_{value}", "max", F.col(value))]
    steps += [Step(f"_first_{c}", "first", F.col(c)) for c in keep_first]
    d = scan(df, keys, order, steps, **kw)
    d = d.withColumn(value, F.col(f"_max_{value}")).drop(f"_max_{value}")
    for c in keep_first:
        d = d.withColumn(c, F.col(f"_first_{c}")).drop(f"_first_{c}")
    return d


def rolling_max_by(df: DataFrame, keys: list[str], value: str, order: list[str], carry: list[str],
                   first: bool = True, tie_col: str = "seq", prefix: str = "max_", **kw) -> DataFrame:
    """The whole row holding the largest ``value`` so far, as ``prefix + column`` columns.

    On ties ``first=True`` keeps the earliest such row (smallest ``tie_col``),
    ``first=False`` the latest.
    """
    tie = -F.col(tie_col) if first else F.col(tie_col)
    best = F.struct(F.col(value).alias("v"), tie.alias("t"), *[F.col(c).alias(c) for c in carry])
    d = scan(df, keys, order, [Step("_best", "max", best)], **kw)
    cols = {prefix + value: F.col("_best.v")}
    cols.update({prefix + c: F.col(f"_best.{c}") for c in carry})
    return d.withColumns(cols).drop("_best")


def rolling_reduce(df: DataFrame, keys: list[str], value: str, order: list[str], keep_first: list[str],
                   name: str = "vc_sum", **kw) -> DataFrame:
    """Left fold per key keeping the first row's ``keep_first`` fields and summing ``value``."""
    steps = [Step(name, "sum", F.col(value).cast("bigint"))]
    steps += [Step(f"_first_{c}", "first", F.col(c)) for c in keep_first]
    d = scan(df, keys, order, steps, **kw)
    for c in keep_first:
        d = d.withColumn(c, F.col(f"_first_{c}")).drop(f"_first_{c}")
    return d


def rolling_fold(df: DataFrame, keys: list[str], order: list[str],
                 folds: dict[str, tuple[Column, Callable[[Column, Column], Column]]], **kw) -> DataFrame:
    """Add a column per fold: the caller's aggregate over the key's rows so far.

    Each fold is (aggregate, merge), like ``(F.bit_or("flags"), lambda a, b:
    a.bitwiseOR(b))``. ``merge`` joins the values of an earlier and a later
    stretch of rows, so a hot key's blocks are folded apart. Nulls are left
    out of a merge.
    """
    return scan(df, keys, order, [Step(name, "fold", rows, merge) for name, (rows, merge) in folds.items()], **kw)


def previous_value(df: DataFrame, keys: list[str], value: str, order: list[str], name: str = "prev",
                   **kw) -> DataFrame:
    """The key's previous row's ``value`` (null on the key's first row)."""
    return scan(df, keys, order, [Step(name, "prev", F.col(value))], **kw)


def jump_alerts(df: DataFrame, keys: list[str], value: str, order: list[str], limit: int = 10,
                prev_name: str = "prev_vc", **kw) -> DataFrame:
    """Rows whose ``value`` differs from the key's previous row by strictly more than ``limit``."""
    d = previous_value(df, keys, value, order, prev_name, **kw)
    return d.filter(F.abs(F.col(value).cast("bigint") - F.col(prev_name)) > F.lit(limit))


def _k_largest_so_far(df: DataFrame, w, x: Column, k: int, prefix: str) -> DataFrame:
    """Columns prefix1..prefixk: the r-th largest of x over rows so far in window ``w``.

    Uses m1 = running max of x and m(r+1) = running max of least(x, previous
    row's m(r)), which is linear in the rows (k passes over one sort).
    """
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = df.withColumn(f"{prefix}1", F.max(x).over(run))
    for r in range(2, k + 1):
        before = F.lag(F.col(f"{prefix}{r - 1}")).over(w)
        df = df.withColumn(f"_cand{r}", F.when(before.isNotNull() & x.isNotNull(), F.least(x, before)))
        df = df.withColumn(f"{prefix}{r}", F.max(F.col(f"_cand{r}")).over(run)).drop(f"_cand{r}")
    return df


def _as_array(prefix: str, k: int) -> Column:
    return F.filter(F.array(*[F.col(f"{prefix}{r}") for r in range(1, k + 1)]), lambda v: v.isNotNull())


def running_top_k(df: DataFrame, keys: list[str], value: str, order: list[str], k: int = 3,
                  name: str = "top", width: int | None = None, rows_per_block: int = ROWS_PER_BLOCK,
                  dedupe_on: str | None = "seq", hot_rows: int | None = None) -> DataFrame:
    """The k largest ``value`` so far per key after each row, descending, duplicates kept.

    Inside a block the k-pass running maximum gives the block-local top k.
    The top k of all earlier blocks is computed the same way over the small
    table of per-block top-k values and merged in (at most 2k values per row).
    """
    for key in keys:
        df = df.filter(F.col(key).isNotNull())
    d = with_blocks(df, order, width, rows_per_block, keys, hot_rows)
    if dedupe_on:
        d = drop_repeats(d, keys, order, dedupe_on)
    w = block_window(keys, order)
    d = _k_largest_so_far(d, w, F.col(value), k, "_m")
    d = d.withColumn("_local_top", _as_array("_m", k)).drop(*[f"_m{r}" for r in range(1, k + 1)])

    ord_struct = F.struct(*[F.col(c) for c in order])
    block_top = d.filter(F.col(HOT)).groupBy(*keys, BLOCK).agg(
        F.max_by("_local_top", ord_struct).alias("_block_top"))
    flat = block_top.select(*keys, BLOCK, F.posexplode("_block_top").alias("_i", "_v"))
    wf = Window.partitionBy(*keys).orderBy(BLOCK, "_i")
    flat = _k_largest_so_far(flat, wf, F.col("_v"), k, "_b")
    through = flat.groupBy(*keys, BLOCK).agg(F.max_by(_as_array("_b", k), F.col("_i")).alias("_through"))
    carry = through.select(*keys, BLOCK, F.lag("_through").over(Window.partitionBy(*keys).orderBy(BLOCK))
                           .alias("_carry_top"))

    d = d.join(carry, on=[*keys, BLOCK], how="left")
    merged = F.slice(F.sort_array(F.concat(F.coalesce(F.col("_carry_top"), F.filter("_local_top", lambda v: F.lit(False))),
                                           F.col("_local_top")), asc=False), 1, k)
    top = F.when(F.col(HOT), merged).otherwise(F.col("_local_top"))
    return d.withColumn(name, top).drop("_local_top", "_carry_top", BLOCK, HOT)


def final_per_key(df: DataFrame, keys: list[str], order_col: str, cols: list[str]) -> DataFrame:
    """The last row per key in ``order_col`` order: the final value of a rolling aggregate.

    ``max_by`` is a partial aggregate, so a hot key is reduced inside each
    task before the shuffle.
    """
    last = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order_col)).alias("_last"))
    return last.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in cols])
