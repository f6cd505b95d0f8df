"""Row-level transforms, routing and partitioning.

These are projections and filters Catalyst fuses into one stage, plus the
explicit partitioning controls (keyed, seeded-random, even) a job can ask for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.session import ship_package


def keep_listed(df: DataFrame, col: str, values: list) -> DataFrame:
    """Rows whose ``col`` equals one of ``values`` exactly; repeats in the list do not repeat rows.

    The list becomes an ``IN`` filter that reaches the Parquet scan.
    """
    return df.filter(F.col(col).isin(list(dict.fromkeys(v for v in values if v is not None))))


def parity_key(df: DataFrame, value: str, name: str = "parity", partitions: int | None = None) -> DataFrame:
    """Attach 'even' / 'odd' (null for a null value) as a key column.

    With ``partitions``, rows are hash-partitioned by the key so that each
    key's rows sit in one partition (only useful when nothing downstream
    shuffles again).
    """
    v = F.col(value)
    d = df.withColumn(name, F.when(v.isNull(), F.lit(None))
                      .when(v % 2 == 0, F.lit("even")).otherwise(F.lit("odd")))
    return d.repartition(partitions, name) if partitions else d


def shuffle_by_seed(df: DataFrame, partitions: int, seed: int, id_col: str = "seq") -> DataFrame:
    """Spread rows over ``partitions`` by a seeded hash of ``id_col``.

    Placement depends only on the row's id and the seed, so a retried task
    sends every row to the same partition again.
    """
    return df.repartition(partitions, F.xxhash64(F.col(id_col), F.lit(seed)))


def rebalance(df: DataFrame, partitions: int, narrow: bool = False) -> DataFrame:
    """Spread rows evenly over ``partitions`` (round robin).

    ``narrow=True`` merges existing partitions without a shuffle instead; that
    keeps balance when the input partitions are even and their number is a
    multiple of ``partitions``.
    """
    return df.coalesce(partitions) if narrow else df.repartition(partitions)


def route_by_tag(df: DataFrame, tags: list[str], path: str, tag_col: str = "tag") -> dict[str, DataFrame]:
    """One DataFrame per tag value: ``df`` runs once, into a new folder ``path`` with a part for each tag."""
    df.write.partitionBy(tag_col).parquet(path)
    written = df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)
    return {t: written.filter(F.col(tag_col) == F.lit(t)) for t in tags}


def tag_rows(df: DataFrame, tag: str, tag_col: str = "origin") -> DataFrame:
    return df.withColumn(tag_col, F.lit(tag))


def union_all(*frames: DataFrame) -> DataFrame:
    """Concatenate same-typed inputs by column name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def connect(left: DataFrame, right: DataFrame, left_map: dict[str, Column], right_map: dict[str, Column],
            side_col: str = "side", sides: tuple[str, str] = ("left", "right")) -> DataFrame:
    """Bring two differently typed inputs to one type, each by its own column mapping."""
    a = left.select(F.lit(sides[0]).alias(side_col), *[c.alias(n) for n, c in left_map.items()])
    b = right.select(F.lit(sides[1]).alias(side_col), *[c.alias(n) for n, c in right_map.items()])
    return a.unionByName(b)


def flat_map_with_setup(df: DataFrame, setup, process, teardown, schema: str) -> DataFrame:
    """Run a user row function with per-task setup and teardown (``mapInPandas``).

    ``setup()`` returns a context built once per task, ``process(ctx, pdf)``
    maps a pandas batch to zero or more output rows, and ``teardown(ctx)``
    runs when the task ends, also after a failure.
    """
    ship_package(df.sparkSession)

    def run(batches):
        ctx = setup()
        try:
            for pdf in batches:
                yield process(ctx, pdf)
        finally:
            teardown(ctx)

    return df.mapInPandas(run, schema)


def process_per_key(df: DataFrame, keys: list[str], func, schema: str) -> DataFrame:
    """Run a user pandas function over all rows of each key (``applyInPandas``).

    Use it only when a key's rows are bounded; order-aware logic that can be
    written with columns belongs in the blocked scan instead.
    """
    ship_package(df.sparkSession)
    return df.groupBy(*keys).applyInPandas(func, schema)
