"""Event-pattern matching per key as DataFrame operators.

Rows of a key are ordered by (time, id). Stage conditions are boolean
Columns, treated as false when null. Every match is reported, overlapping
ones included. A match is one row with the key, the ids of its rows in
order (``seqs``), and its first and last time.

Building blocks, all distributed:

* adjacency (strict contiguity) uses the blocked scan's next-row value;
* "the first later B" uses a reversed blocked scan (minimum over later rows);
* runs of n consecutive A rows group each A row into the n starts it can
  belong to, by its ordinal among the key's A rows, so groups hold n rows;
* pairs within a time limit L join on (key, time bucket of width L), each
  left row looking at its own and the next bucket; the work is proportional
  to the number of pairs the pattern must report anyway.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators.scan import Step, scan


def holds(cond: Column) -> Column:
    """A stage condition with null read as false."""
    return F.coalesce(cond, F.lit(False))


def _row(ts: str, id_col: str, extra: list[str]) -> Column:
    return F.struct(F.col(ts).alias("ts"), F.col(id_col).alias("seq"), *[F.col(c) for c in extra])


def with_next(df: DataFrame, keys: list[str], ts: str, id_col: str, carry: list[str], name: str = "nxt",
              **kw) -> DataFrame:
    """Each row with the key's next row (struct of ts, seq and ``carry``) in (ts, id) order."""
    return scan(df, keys, [ts, id_col], [Step(name, "next", _row(ts, id_col, carry))], dedupe_on=id_col, **kw)


def with_first_later(df: DataFrame, keys: list[str], ts: str, id_col: str, cond: Column, carry: list[str],
                     name: str = "later", **kw) -> DataFrame:
    """Each row with the first row strictly after it (in (ts, id) order) that satisfies ``cond``.

    A scan over the reversed order: the minimum (ts, id) among qualifying
    rows after each row (null when there is none).
    """
    d = df.withColumn("_rts", -F.col(ts)).withColumn("_rid", -F.col(id_col))
    step = Step(name, "min_before", F.when(holds(cond), _row(ts, id_col, carry)))
    d = scan(d, keys, ["_rts", "_rid"], [step], dedupe_on="_rid", **kw)
    return d.drop("_rts", "_rid")


def with_ordinal(df: DataFrame, keys: list[str], ts: str, id_col: str, name: str = "ord", **kw) -> DataFrame:
    """1-based position of each row among its key's rows in (ts, id) order."""
    return scan(df, keys, [ts, id_col], [Step(name, "count", F.lit(1))], dedupe_on=id_col, **kw)


def _match(keys: list[str], seqs: Column, first_ts: Column, last_ts: Column) -> list[Column]:
    return [*[F.col(k) for k in keys], seqs.alias("seqs"), first_ts.alias("first_ts"), last_ts.alias("last_ts")]


def runs(a_rows: DataFrame, keys: list[str], ts: str, id_col: str, min_len: int, max_len: int,
         **kw) -> DataFrame:
    """Every run of ``min_len``..``max_len`` consecutive rows of ``a_rows`` per key.

    Consecutive means adjacent in the key's (ts, id) order of ``a_rows``
    alone, so other rows in between do not matter. Output: keys, seqs,
    first_ts, last_ts and ``last`` (struct of the run's last row).
    """
    d = with_ordinal(a_rows, keys, ts, id_col, "_ord", **kw)
    member = F.struct(F.col("_ord").alias("o"), F.col(ts).alias("ts"), F.col(id_col).alias("seq"),
                      F.struct(*[F.col(c) for c in a_rows.columns]).alias("row"))
    d = d.withColumn("_start", F.explode(F.sequence(F.col("_ord") - F.lit(max_len - 1), F.col("_ord"))))
    d = d.filter(F.col("_start") >= 1)
    groups = d.groupBy(*keys, "_start").agg(F.sort_array(F.collect_list(member)).alias("_m"))
    groups = groups.withColumn("_k", F.explode(F.sequence(F.lit(min_len), F.size("_m"))))
    # sequence(n, size) counts down when size < n, so keep only lengths that fit.
    groups = groups.filter((F.col("_k") >= min_len) & (F.col("_k") <= F.size("_m")))
    part = F.slice("_m", 1, F.col("_k"))
    return groups.select(*_match(keys, F.transform(part, lambda x: x["seq"]), part[0]["ts"],
                                 F.element_at(part, -1)["ts"]),
                         F.element_at(part, -1)["row"].alias("last"))


def pairs_within(left: DataFrame, right: DataFrame, keys: list[str], ts: str, id_col: str, limit: int,
                 lp: str = "a_", rp: str = "b_", anchor_ts: str | None = None,
                 after: tuple[str, str] | None = None) -> DataFrame:
    """Pairs of a left row and a later right row of the same key, right.ts - anchor < ``limit``.

    ``anchor_ts`` names the left column the limit is measured from and
    ``after`` the left (time, id) columns the right row must follow; both
    default to the left row's own ``ts`` / ``id_col``. Output columns are
    prefixed with ``lp`` / ``rp``; keys keep their names.
    """
    anchor = anchor_ts or ts
    after_ts, after_id = after or (ts, id_col)
    lcols = [F.col(c).alias(lp + c) for c in left.columns if c not in keys] + [F.col(k) for k in keys]
    rcols = [F.col(c).alias(rp + c) for c in right.columns if c not in keys] + [F.col(k) for k in keys]
    bucket = F.floor(F.col(anchor) / F.lit(limit)).cast("bigint")
    lb = left.select(*lcols, F.explode(F.array(bucket, bucket + 1)).alias("_bk"))
    rb = right.select(*rcols, F.floor(F.col(ts) / F.lit(limit)).cast("bigint").alias("_bk"))
    lt, li, rt, ri = F.col(lp + after_ts), F.col(lp + after_id), F.col(rp + ts), F.col(rp + id_col)
    follows = (rt > lt) | ((rt == lt) & (ri > li))
    joined = lb.join(rb, on=[*keys, "_bk"], how="inner")
    return joined.filter(follows & (rt - F.col(lp + anchor) < F.lit(limit))).drop("_bk")


def runs_within(a_rows: DataFrame, keys: list[str], ts: str, id_col: str, limit: int, min_len: int = 1
                ) -> DataFrame:
    """Every run of >= ``min_len`` consecutive A rows (in the A-only order) spanning less than ``limit``.

    The members of the runs that start at a row are all A rows after it
    within the limit, which are consecutive in the A-only order; each prefix
    is one run. Output: keys, seqs, first_ts, last_ts.
    """
    pairs = pairs_within(a_rows, a_rows, keys, ts, id_col, limit)

    def member(prefix: str) -> Column:
        return F.struct(F.col(prefix + ts).alias("ts"), F.col(prefix + id_col).alias("seq"))

    later = pairs.groupBy(*keys, "a_" + id_col, "a_" + ts).agg(F.collect_list(member("b_")).alias("_later"))
    starts = a_rows.select(*keys, F.col(id_col).alias("a_" + id_col), F.col(ts).alias("a_" + ts))
    d = starts.join(later, on=[*keys, "a_" + id_col, "a_" + ts], how="left")
    m = F.concat(F.array(member("a_")), F.sort_array(F.coalesce("_later", F.array().cast(
        "array<struct<ts:bigint,seq:bigint>>"))))
    d = d.withColumn("_m", m).withColumn("_k", F.explode(F.sequence(F.lit(min_len), F.size("_m"))))
    d = d.filter((F.col("_k") >= min_len) & (F.col("_k") <= F.size("_m")))
    part = F.slice("_m", 1, F.col("_k"))
    return d.select(*_match(keys, F.transform(part, lambda x: x["seq"]), part[0]["ts"],
                            F.element_at(part, -1)["ts"]))


def next_pairs(df: DataFrame, keys: list[str], ts: str, id_col: str, is_a: Column, is_b: Column,
               carry: list[str], **kw) -> DataFrame:
    """A rows whose very next row of the key satisfies B: the row plus ``nxt`` (the B row)."""
    d = with_next(df.withColumn("_is_b", holds(is_b)), keys, ts, id_col, ["_is_b", *carry], **kw)
    return d.filter(holds(is_a) & F.col("nxt._is_b"))


def not_next(df: DataFrame, keys: list[str], ts: str, id_col: str, is_a: Column, is_b: Column,
             **kw) -> DataFrame:
    """A rows that have a next row and whose next row does not satisfy B."""
    d = with_next(df.withColumn("_is_b", holds(is_b)), keys, ts, id_col, ["_is_b"], **kw)
    return d.filter(holds(is_a) & F.col("nxt").isNotNull() & ~F.col("nxt._is_b"))


def followed_by(df: DataFrame, keys: list[str], ts: str, id_col: str, is_a: Column, is_b: Column,
                carry: list[str], **kw) -> DataFrame:
    """Each A row with ``later``, the first B row after it (null when there is none)."""
    d = with_first_later(df, keys, ts, id_col, is_b, carry, "later", **kw)
    return d.filter(holds(is_a))


def burst_runs(df: DataFrame, keys: list[str], ts: str, id_col: str, is_a: Column, limit: int,
               min_len: int = 2, **kw) -> DataFrame:
    """Every contiguous run (in the key's full order) of >= ``min_len`` A rows spanning less than ``limit``.

    Contiguous runs of A rows are islands of the full order; each pair
    (first, last) inside one island within the limit is one run. Output:
    keys, first_seq, last_seq, first_ts, last_ts, fails.
    """
    d = df.select(*keys, ts, id_col, holds(is_a).alias("_a"))
    d = scan(d, keys, [ts, id_col], [Step("_pos", "count", F.lit(1)), Step("_prev_a", "prev", F.col("_a"))],
             dedupe_on=id_col, keep_block=True, **kw)
    opens = F.col("_a") & ~F.coalesce(F.col("_prev_a"), F.lit(False))
    d = d.withColumn("_open", F.when(opens, F.col("_pos"))).drop("_prev_a")
    d = scan(d, keys, [ts, id_col], [Step("_island", "max", F.col("_open"))], blocked=True, dedupe_on=None)
    fails = d.filter("_a").select(*keys, "_island", "_pos", ts, id_col)
    pairs = pairs_within(fails, fails, [*keys, "_island"], ts, id_col, limit)
    n = F.col("b__pos") - F.col("a__pos") + 1
    return pairs.filter(n >= min_len).select(
        *keys, F.col("a_" + id_col).alias("first_seq"), F.col("b_" + id_col).alias("last_seq"),
        F.col("a_" + ts).alias("first_ts"), F.col("b_" + ts).alias("last_ts"), n.cast("int").alias("fails"))


def repeated_sequence(df: DataFrame, keys: list[str], ts: str, id_col: str, value: str, stages: list, times: int,
                      **kw) -> DataFrame:
    """Every match of ``times`` groups of neighbouring rows whose ``value`` equals ``stages`` in turn.

    The first group may start anywhere. Each next one must start at the first
    row after the group before it that equals the first stage. A null equals no
    stage. Output: keys, seqs, first_ts, last_ts.

    Each group knows where its successor would have to start, so chains of
    groups are joined to chains twice as long: the number of joins grows with
    the logarithm of ``times``, and a join key has one row on either side.
    """
    if not stages or times < 1:
        raise ValueError("at least one stage and one repeat are needed")
    size = len(stages)
    starts = F.when(F.col(value) == stages[0], F.col("_pos"))
    rows = with_ordinal(df.select(*keys, ts, id_col, value), keys, ts, id_col, "_pos", **kw)
    # The next place of a first stage, seen from each row.
    rows = with_first_later(rows, keys, ts, id_col, starts.isNotNull(), ["_pos"], "_later", **kw)
    fits = F.array(*(F.when(F.col(value) == stage, F.lit(i)) for i, stage in enumerate(stages)))
    member = rows.select(
        *keys, F.explode(F.filter(fits, lambda i: i.isNotNull())).alias("_i"), "_pos",
        F.struct("_pos", F.col(ts).alias("ts"), F.col(id_col).alias("seq"), F.col("_later._pos").alias("next")).alias("_row"))
    groups = member.groupBy(*keys, (F.col("_pos") - F.col("_i")).alias("_start")).agg(F.sort_array(F.collect_list("_row")).alias("_rows"))
    groups = groups.filter(F.size("_rows") == size)  # one row for each stage at most
    last = F.element_at("_rows", -1)
    chain = groups.select(
        *keys, "_start", F.transform("_rows", lambda row: row["seq"]).alias("seqs"), F.get("_rows", F.lit(0))["ts"].alias("first_ts"),
        last["ts"].alias("last_ts"), last["next"].alias("_next"))

    def append(front: DataFrame, back: DataFrame) -> DataFrame:
        back = back.select(*keys, F.col("_start").alias("_next"), F.col("seqs").alias("_seqs"), F.col("last_ts").alias("_last"), F.col("_next").alias("_then"))
        return front.join(back, [*keys, "_next"]).select(
            *keys, "_start", F.concat("seqs", "_seqs").alias("seqs"), "first_ts", F.col("_last").alias("last_ts"), F.col("_then").alias("_next"))

    found = None
    while times:
        if times % 2:
            found = chain if found is None else append(found, chain)
        times //= 2
        if times:
            chain = append(chain, chain)
    return found.select(*keys, "seqs", "first_ts", "last_ts")
