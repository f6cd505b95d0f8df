"""Consuming two-sided matching by key, in arrival order.

Per key, rows of both sides are taken in order. Each side holds at most one
waiting row. An arriving row matches the other side's waiting row (and both
leave), or else becomes its side's waiting row, replacing an earlier one.

Seen as a sequence of sides per key, this pairs rows inside each maximal
alternating run (P R P R ...) as (1st, 2nd), (3rd, 4th), ...: a run starts
where a row has the same side as the row before it, which replaced (or
follows) the earlier waiting row. An odd run leaves its last row waiting.
So the whole operator is two blocked scans on (key, block) and needs no
per-key state machine; a key with very many rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.scan import Step, scan


def align(events: DataFrame, key: str, order: list[str], side_col: str = "side",
          dedupe_on: str | None = None, with_partner: bool = True, **kw) -> DataFrame:
    """Add, per row, whether it is matched, its partner (the next row) and whether it was replaced.

    Adds: ``pairs_next`` (this row and the next row form a match),
    ``in_match`` (row belongs to a match), ``replaced`` (an unmatched row
    displaced by a newer row of its side) and ``partner`` (the next row's
    columns as a struct, for rows with ``pairs_next``; left out when
    ``with_partner`` is false). ``dedupe_on`` names a column identifying a
    record; repeated deliveries are dropped first.
    """
    payload = F.struct(*[F.col(c) for c in events.columns if c != dedupe_on])
    steps = [Step("_pos", "count", F.lit(1)), Step("_prev_side", "prev", F.col(side_col)),
             Step("_next_side", "next", F.col(side_col))]
    if with_partner:
        steps.append(Step("partner", "next", payload))
    d = scan(events, [key], order, steps, keep_block=True, dedupe_on=dedupe_on, **kw)
    run_start = F.col("_prev_side").isNull() | (F.col("_prev_side") == F.col(side_col))
    d = d.withColumn("_run_start", F.when(run_start, F.col("_pos"))).drop("_prev_side")
    d = scan(d, [key], order, [Step("_run_from", "max", F.col("_run_start"))], blocked=True, dedupe_on=None)
    first_of_pair = (F.col("_pos") - F.col("_run_from")) % 2 == 0
    differs_next = F.col("_next_side").isNotNull() & (F.col("_next_side") != F.col(side_col))
    return (d.withColumn("pairs_next", first_of_pair & differs_next)
            .withColumn("in_match", ~first_of_pair | differs_next)
            .withColumn("replaced", first_of_pair & ~differs_next & F.col("_next_side").isNotNull())
            .drop("_pos", "_next_side", "_run_start", "_run_from"))
