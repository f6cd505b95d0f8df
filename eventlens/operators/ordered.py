"""Folds and aggregates over a key's rows in order, by rules that the caller writes in Python.

Rows are sorted by Spark and pass through each task as a stream: a task holds
one state, never a key's rows. Repeated deliveries sort next to each other and
count once.
"""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventlens.operators.scan import BLOCK, HOT, ROWS_PER_BLOCK, with_blocks
from eventlens.session import ship_package, work_dir

ROWS_OUT = 10_000  # rows of one Arrow batch of results


@dataclass(frozen=True)
class Fold:
    """How a key's state begins with its first record, and how each later one changes it.

    ``state`` is the schema of the state. Records have the input's columns as
    attributes; states are tuples.
    """

    state: str
    start: Callable[[tuple], tuple]
    step: Callable[[tuple, tuple], tuple]


@dataclass(frozen=True)
class Aggregate:
    """An aggregate over neighbouring records in order.

    ``start`` and ``add`` build a state record by record, ``merge`` joins the
    states of two neighbouring stretches, and ``finish`` turns a state into a
    result. ``state`` and ``result`` are their schemas.
    """

    state: str
    result: str
    start: Callable[[tuple], tuple]
    add: Callable[[tuple, tuple], tuple]
    merge: Callable[[tuple, tuple], tuple]
    finish: Callable[[tuple], tuple]


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _run(df: DataFrame, solve: Callable[[Iterator[tuple]], Iterator[tuple]], schema: StructType) -> DataFrame:
    """Send the rows of each partition through ``solve`` as tuples."""
    arrow = to_arrow_schema(schema)

    def run(batches):
        for some in batched(solve(_rows(batches)), ROWS_OUT):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), arrow)], schema=arrow)

    return df.mapInArrow(run, schema)


def _fields(df: DataFrame, names: list[str]) -> list:
    return [df.schema[name] for name in names]


def fold_rows(df: DataFrame, keys: list[str], order: list[str], fold: Fold, *, width: int | None = None,
              rows_per_block: int = ROWS_PER_BLOCK, hot_rows: int | None = None) -> DataFrame:
    """The state after each record, per key in ``order``: keys, order columns and the state's columns.

    ``order`` must end in a unique id; rows with a null key are left out. Such a
    fold can't be split, so a hot key's blocks are folded one after the other.
    Each is a job of its own that begins with the state where the last one
    ended, and is written before the next one starts. All other keys are done
    in the first job.
    """
    spark = df.sparkSession
    ship_package(spark)
    df = df.dropna(subset=keys)
    blocked = with_blocks(df, order, width, rows_per_block, keys, hot_rows)
    turns = blocked.filter(HOT).select(*keys, BLOCK).distinct().withColumn(
        "_turn", F.row_number().over(Window.partitionBy(*keys).orderBy(BLOCK)))
    last = turns.agg(F.max("_turn")).first()[0] or 1

    names, n_keys, n_order = df.columns, len(keys), len(order)
    schema = StructType([*_fields(df, keys), *_fields(df, order), *StructType.fromDDL(fold.state)])
    record_of = namedtuple("Record", names, rename=True)

    def solve(rows):
        key = place = state = None
        for row in rows:
            now, at, record = row[:n_keys], row[n_keys:n_keys + n_order], record_of(*row[n_keys + n_order:-1])
            if now != key:
                state = tuple(row[-1].values()) if row[-1] else None
            elif at == place:
                continue
            key, place = now, at
            state = fold.step(state, record) if state is not None else fold.start(record)
            yield *now, *at, *state

    def folded(rows: DataFrame, carried) -> DataFrame:
        ordered = rows.repartition(*keys).sortWithinPartitions(*keys, *order)
        copies = [F.col(c).alias(f"_{i}") for i, c in enumerate([*keys, *order])]
        return _run(ordered.select(*copies, *names, carried.alias("_carried")), solve, schema)

    nothing = F.lit(None).cast(StructType.fromDDL(fold.state))
    if last == 1:
        return folded(df, nothing)

    folder = work_dir(spark, "fold")
    # One row for each block of a hot key: far fewer than the rows of one block.
    turned = blocked.join(F.broadcast(turns), [*keys, BLOCK], "left").withColumn("_turn", F.coalesce("_turn", F.lit(1)))
    turned.select(*names, "_turn").write.partitionBy("_turn").parquet(f"{folder}/rows")
    ends = None
    for turn in range(1, last + 1):
        rows = spark.read.schema(df.schema).parquet(f"{folder}/rows/_turn={turn}")
        if ends is None:
            out = folded(rows, nothing)
        else:
            out = folded(rows.join(F.broadcast(ends), keys), F.col("_end"))
        out.write.parquet(f"{folder}/states/{turn}")
        more = turns.filter(F.col("_turn") == turn + 1).select(*keys)
        states = F.struct(*StructType.fromDDL(fold.state).names)
        done = spark.read.schema(schema).parquet(f"{folder}/states/{turn}").join(F.broadcast(more), keys, "left_semi")
        ends = done.groupBy(*keys).agg(F.max_by(states, F.struct(*order)).alias("_end"))
    return spark.read.schema(schema).parquet(*(f"{folder}/states/{turn}" for turn in range(1, last + 1)))


def aggregate_in_order(df: DataFrame, keys: list[str], order: list[str], aggregate: Aggregate) -> DataFrame:
    """One row per key: the keys and the aggregate's result over its records in ``order``.

    Rows are cut into ranges of key and order, so a hot key is spread over many
    tasks. Each task builds one state for a key; only states are shuffled
    again, and merged from first to last. ``order`` must end in a unique id.
    """
    ship_package(df.sparkSession)
    names, n_keys, n_order = df.columns, len(keys), len(order)
    record_of = namedtuple("Record", names, rename=True)
    state_fields = list(StructType.fromDDL(aggregate.state))

    def build(rows):
        key = place = state = first = None
        for row in rows:
            now, at, record = row[:n_keys], row[n_keys:n_keys + n_order], record_of(*row[n_keys + n_order:])
            if state is None or now != key:
                if state is not None:
                    yield *key, *first, *state
                key, first, state = now, at, aggregate.start(record)
            elif at != place:
                state = aggregate.add(state, record)
            place = at
        if state is not None:
            yield *key, *first, *state

    def join(rows):
        key = state = None
        for row in rows:
            now, part = row[:n_keys], row[n_keys + n_order:]
            if state is None or now != key:
                if state is not None:
                    yield *key, *aggregate.finish(state)
                key, state = now, part
            else:
                state = aggregate.merge(state, part)
        if state is not None:
            yield *key, *aggregate.finish(state)

    places = [*keys, *order]
    ranges = df.repartitionByRange(*places).sortWithinPartitions(*places)
    # Places come first, under names that no record column or state has.
    marks = [f"_{i}" for i in range(len(places))]
    fields = [*_fields(df, places), *state_fields]
    partial = _run(
        ranges.select(*(F.col(c).alias(m) for c, m in zip(places, marks)), *names), build,
        StructType([*(type(f)(m, f.dataType) for f, m in zip(fields, marks)), *state_fields]))
    merged = partial.repartition(*marks[:n_keys]).sortWithinPartitions(*marks)
    return _run(merged, join, StructType([*_fields(df, keys), *StructType.fromDDL(aggregate.result)]))
