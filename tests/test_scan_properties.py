"""The blocked scan against a plain sequential computation on random inputs."""

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlens.operators.scan import Step, scan

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), st.integers(-50, 50) | st.none()),
    min_size=1, max_size=60)


def expected(rows):
    """rows: (seq, key, v) unique by seq. Per key in seq order: running values."""
    by_key = defaultdict(list)
    for seq, key, v in sorted(rows):
        by_key[key].append((seq, v))
    out = {}
    for key, items in by_key.items():
        total, cnt, mx, first = None, 0, None, items[0][1]
        for i, (seq, v) in enumerate(items):
            before = [x for _, x in items[:i] if x is not None]
            if v is not None:
                total = v if total is None else total + v
                cnt += 1
                mx = v if mx is None else max(mx, v)
            out[seq] = (total, cnt, mx, first, items[i - 1][1] if i else None,
                        items[i + 1][1] if i + 1 < len(items) else None, max(before) if before else None)
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, width=st.integers(1, 7), copies=st.lists(st.integers(0, 59), max_size=5),
       hot_rows=st.integers(1, 12))
def test_scan_matches_sequential(spark, rows, width, copies, hot_rows):
    data = [(i * 3 + 1, k, v) for i, (k, v) in enumerate(rows)]
    # Repeated deliveries: identical rows sharing a seq.
    data += [data[c] for c in copies if c < len(data)]
    df = spark.createDataFrame(data, "seq bigint, key string, v int")
    steps = [Step("s", "sum", F.col("v").cast("bigint")), Step("c", "count", F.col("v")), Step("m", "max", F.col("v")),
             Step("f", "first", F.col("v")), Step("p", "prev", F.col("v")), Step("n", "next", F.col("v")),
             Step("mb", "max_before", F.col("v"))]
    # Keys with at least about hot_rows / 2 rows are cut into blocks, the others stay whole.
    out = scan(df, ["key"], ["seq"], steps, width=width, hot_rows=hot_rows)
    got = {r.seq: (r.s, r.c, r.m, r.f, r.p, r.n, r.mb) for r in out.collect()}
    assert got == expected(list({d[0]: d for d in data}.values()))


def test_block_width_from_session_setting(spark):
    from eventlens.operators.scan import BLOCK, with_blocks
    df = spark.createDataFrame([(i, "k") for i in range(0, 100, 7)], "seq bigint, key string")
    spark.conf.set("eventlens.scan.blockWidth.seq", "10")
    try:
        blocks = [r[BLOCK] for r in with_blocks(df, ["seq"]).orderBy("seq").collect()]
    finally:
        spark.conf.unset("eventlens.scan.blockWidth.seq")
    assert blocks == [s // 10 for s in range(0, 100, 7)]


def test_hot_key_is_cut_into_blocks(spark):
    from eventlens.operators.scan import BLOCK, with_blocks
    # Made-up readings: key "hot" holds a third of 30,000 rows, 2,000 other keys share the rest.
    rows = [(i, "hot" if i % 3 == 0 else f"k{i % 2000}", i % 7) for i in range(30_000)]
    df = spark.createDataFrame(rows, "seq bigint, key string, v int")
    blocks = with_blocks(df, ["seq"], rows_per_block=1000, keys=["key"])
    per_key = {r.key: r.n for r in blocks.groupBy("key").agg(F.countDistinct(BLOCK).alias("n")).collect()}
    assert per_key["hot"] >= 20
    assert max(n for k, n in per_key.items() if k != "hot") == 1
    summed = scan(df, ["key"], ["seq"], [Step("s", "sum", F.col("v").cast("bigint"))], rows_per_block=1000)
    got = {r.seq: r.s for r in summed.filter("key = 'hot'").collect()}
    running, want = 0, {}
    for seq, key, v in rows:
        if key == "hot":
            running += v
            want[seq] = running
    assert got == want


def test_caller_fold_over_blocks(spark):
    from eventlens.operators.rolling import rolling_fold
    # Made-up readings of one hot key and a small one, some without a value.
    rows = [(i, "hot" if i % 9 else "small", None if i % 5 == 0 else i * 37 % 101) for i in range(300)]
    df = spark.createDataFrame(rows, "seq bigint, key string, v int")
    folds = {"x": (F.bit_xor("v"), lambda a, b: a.bitwiseXOR(b))}
    got = {r.seq: r.x for r in rolling_fold(df, ["key"], ["seq"], folds, width=20, hot_rows=40).collect()}
    so_far, want = {}, {}
    for seq, key, v in rows:
        if v is not None:
            so_far[key] = so_far.get(key, 0) ^ v
        want[seq] = so_far.get(key)
    assert got == want


def test_far_off_time_leaves_blocks_even(spark):
    from eventlens.operators.scan import BLOCK, with_blocks
    # Made-up readings: one clock was reset to 0.
    rows = [(1_770_000_000 + i, "hot") for i in range(20_000)] + [(0, "hot")]
    df = spark.createDataFrame(rows, "ts bigint, key string")
    sizes = [r["count"] for r in with_blocks(df, ["ts"], rows_per_block=1000, keys=["key"]).groupBy(BLOCK).count().collect()]
    assert len(sizes) >= 20 and max(sizes) <= 1100
