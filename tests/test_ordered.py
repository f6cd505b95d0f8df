"""Folds, aggregates and sequences by a caller's rules against plain loops, on rows made up for these tests."""

import random

import pytest
from pyspark.sql import functions as F

from eventlens.operators.ordered import Aggregate, Fold, aggregate_in_order, fold_rows
from eventlens.operators.patterns import repeated_sequence

SCHEMA = "seq bigint, key string, v int, x string"


@pytest.fixture(scope="module")
def rows():
    random.seed(12)
    rows = [(seq, random.choice(["a", "a", "a", "b", "c", None]), random.choice([None, *range(9)]), "") for seq in range(400)]
    return rows + rows[50:60]


@pytest.mark.parametrize("blocks", [{}, {"width": 40, "hot_rows": 60}])
def test_a_fold_that_cannot_be_merged(spark, rows, blocks):
    # Each step depends on the whole state before it, so blocks have to be folded one after the other.
    fold = Fold("code bigint, first int", lambda r: (r.seq, r.v), lambda s, r: ((s[0] * 31 + (r.v or 0)) % 1_000_003, s[1]))
    expected, states = [], {}
    for seq, key, v, _ in sorted(set(rows), key=lambda row: row[0]):
        if key is not None:
            states[key] = ((states[key][0] * 31 + (v or 0)) % 1_000_003, states[key][1]) if key in states else (seq, v)
            expected.append((key, seq, *states[key]))
    found = fold_rows(spark.createDataFrame(rows, SCHEMA).repartition(5), ["key"], ["seq"], fold, **blocks)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert fold_rows(spark.createDataFrame([], SCHEMA), ["key"], ["seq"], fold, **blocks).count() == 0


def test_an_aggregate_does_not_depend_on_its_parts(spark, rows):
    text = Aggregate("t string", "t string, n int", lambda r: (str(r.v),), lambda s, r: (s[0] + str(r.v),),
                     lambda a, b: (a[0] + b[0],), lambda s: (s[0], len(s[0])))
    table = spark.createDataFrame(rows, SCHEMA).repartition(7)
    found = {r.key: r.t for r in aggregate_in_order(table, ["key"], ["seq"], text).collect()}
    once = sorted(set(rows), key=lambda row: row[0])
    assert found == {key: "".join(str(v) for _, k, v, _ in once if k == key) for key in {row[1] for row in rows}}


@pytest.mark.parametrize("stages,times", [("F", 3), ("FS", 2), ("FFS", 1), ("FSF", 5)])
def test_sequences_equal_a_plain_search(spark, stages, times):
    random.seed(len(stages) * times)
    rows = [(seq, random.choice([1, 1, 1, 2]), random.choice(["F", "F", "S", "S", None]), seq // 3) for seq in range(300)]
    expected = []
    for user in (1, 2):
        own = [(seq, kind, ts) for seq, u, kind, ts in rows if u == user]
        for start in range(len(own)):
            at, found = start, []
            for _ in range(times):
                part = own[at:at + len(stages)] if at is not None else []
                if [kind for _, kind, _ in part] != list(stages):
                    break
                found += part
                at = next((i for i in range(at + len(stages), len(own)) if own[i][1] == stages[0]), None)
            if len(found) == times * len(stages):
                expected.append((user, [seq for seq, _, _ in found], found[0][2], found[-1][2]))
    table = spark.createDataFrame(rows, "seq bigint, user bigint, kind string, ts bigint")
    got = repeated_sequence(table, ["user"], "ts", "seq", "kind", list(stages), times, rows_per_block=25)
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert repeated_sequence(table.where(F.lit(False)), ["user"], "ts", "seq", "kind", list(stages), times).count() == 0
