"""Streaming versions of the count and alert jobs.

Each ``start_*`` function reads a folder of Parquet files of one log as a
stream, keeps its progress and state in ``checkpoint`` and returns the
running query; stopping and starting it again with the same checkpoint
resumes without loss or double counting. The ``read_*`` functions give the
current result.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventlens.sources.logs import read_log_stream
from eventlens.plans.text import split_words
from eventlens.session import ship_package
from eventlens.streaming.common import drop_repeats, read_totals, read_upserted, start, upsert_batches

CLICK_KEYS = ["province", "ad_id"]


def start_ad_clicks(spark: SparkSession, source: str, checkpoint: str, result: str, horizon: str = "0 seconds",
                    available_now: bool = True, max_files_per_trigger: int | None = None):
    """Keep click counts per (province, ad_id) up to date; changed counts are upserted per batch."""
    clicks = read_log_stream(spark, source, "ad_click_log", max_files_per_trigger).select("seq", *CLICK_KEYS)
    counts = drop_repeats(clicks, horizon=horizon).groupBy(*CLICK_KEYS).agg(F.count(F.lit(1)).alias("clicks"))
    writer = counts.writeStream.outputMode("update").foreachBatch(upsert_batches(result))
    return start(writer, checkpoint, available_now)


def read_ad_clicks(spark: SparkSession, result: str) -> DataFrame:
    return read_upserted(spark, result, CLICK_KEYS).select(*CLICK_KEYS, "clicks")


def start_page_views(spark: SparkSession, source: str, checkpoint: str, result: str, horizon: str = "0 seconds",
                     available_now: bool = True, max_files_per_trigger: int | None = None):
    """Keep the running page-view total; the updated total is written after each batch."""
    rows = read_log_stream(spark, source, "user_behavior", max_files_per_trigger).select("seq", "behavior")
    views = drop_repeats(rows, horizon=horizon).filter(F.col("behavior") == "pv")
    total = views.agg(F.count(F.lit(1)).alias("page_views"))
    return start(total.writeStream.outputMode("update").foreachBatch(upsert_batches(result)), checkpoint,
                 available_now)


def start_unique_visitors(spark: SparkSession, source: str, checkpoint: str, result: str,
                          available_now: bool = True, max_files_per_trigger: int | None = None):
    """Keep the exact count of distinct page-viewing users; seen users are never expired."""
    rows = read_log_stream(spark, source, "user_behavior", max_files_per_trigger).select(
        "user_id", "behavior")
    users = rows.filter((F.col("behavior") == "pv") & F.col("user_id").isNotNull()).dropDuplicates(["user_id"])
    total = users.agg(F.count(F.lit(1)).alias("unique_visitors"))
    return start(total.writeStream.outputMode("update").foreachBatch(upsert_batches(result)), checkpoint,
                 available_now)


def read_total(spark: SparkSession, result: str) -> DataFrame:
    return read_totals(spark, result)


JUMP_SCHEMA = "seq bigint, id string, ts bigint, vc int, prev_vc int"
JUMP_STATE = "last_seq bigint, last_vc int"


def _jump_alerts(limit: int):
    def step(key, batches, state: GroupState):
        last_seq, last_vc = state.get if state.exists else (None, None)
        pdf = pd.concat(list(batches), ignore_index=True)
        pdf = pdf.drop_duplicates("seq").sort_values("seq")
        if last_seq is not None:
            pdf = pdf[pdf["seq"] > last_seq]
        if pdf.empty:
            yield pd.DataFrame({c: [] for c in ["seq", "id", "ts", "vc", "prev_vc"]}).astype(
                {"seq": "int64", "id": object, "ts": "int64", "vc": "int32", "prev_vc": "int32"})
            return
        vc = pdf["vc"].astype("int64")
        prev = vc.shift(1)
        if last_vc is not None:
            prev.iloc[0] = last_vc
        alert = (vc - prev).abs() > limit
        out = pdf.assign(prev_vc=prev)[alert.fillna(False)]
        state.update((int(pdf["seq"].iloc[-1]), int(vc.iloc[-1])))
        yield out[["seq", "id", "ts", "vc", "prev_vc"]].astype({"vc": "int32", "prev_vc": "int32"})

    return step


def start_jump_alerts(spark: SparkSession, source: str, checkpoint: str, result: str, limit: int = 10,
                      available_now: bool = True, max_files_per_trigger: int | None = None):
    """Raise level-jump alerts per gauge; the last level per gauge lives in checkpointed state.

    Within a batch a gauge's readings are taken in seq order; a reading whose
    seq is not beyond the last one handled for its gauge is a repeat and is
    ignored. Alerts are appended to ``result``.
    """
    ship_package(spark)
    rows = read_log_stream(spark, source, "sensor_log", max_files_per_trigger).select("seq", "id", "ts", "vc")
    rows = rows.filter(F.col("vc").isNotNull())
    alerts = rows.groupBy("id").applyInPandasWithState(
        _jump_alerts(limit), JUMP_SCHEMA, JUMP_STATE, "append", GroupStateTimeout.NoTimeout)
    writer = alerts.writeStream.outputMode("append").format("parquet").option("path", result)
    return start(writer, checkpoint, available_now)


def read_appended(spark: SparkSession, result: str, schema: str) -> DataFrame:
    """Rows appended by a file sink (only committed files are read)."""
    return spark.read.schema(schema).parquet(result)


RUNNING_WORDS_SCHEMA = "seq bigint, pos int, word string, running_count bigint"
RUNNING_WORDS_STATE = "count bigint, last_seq bigint, last_pos int"


def _running_words(key, batches, state: GroupState):
    count, last_seq, last_pos = state.get if state.exists else (0, None, None)
    pdf = pd.concat(list(batches), ignore_index=True).drop_duplicates(["seq", "pos"]).sort_values(["seq", "pos"])
    if last_seq is not None:
        after = (pdf["seq"] > last_seq) | ((pdf["seq"] == last_seq) & (pdf["pos"] > last_pos))
        pdf = pdf[after]
    if pdf.empty:
        yield pd.DataFrame({"seq": pd.Series([], dtype="int64"), "pos": pd.Series([], dtype="int32"),
                            "word": pd.Series([], dtype=object), "running_count": pd.Series([], dtype="int64")})
        return
    pdf = pdf.assign(running_count=count + pd.RangeIndex(1, len(pdf) + 1).to_numpy())
    state.update((int(pdf["running_count"].iloc[-1]), int(pdf["seq"].iloc[-1]), int(pdf["pos"].iloc[-1])))
    yield pdf[["seq", "pos", "word", "running_count"]]


def start_running_words(spark: SparkSession, source: str, checkpoint: str, result: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None):
    """Running count of every word occurrence from ``word_lines`` read as a stream.

    The count so far and the last occurrence handled live in per-word state,
    so a restart resumes without recounting lines; occurrences at or before
    the last handled one are repeats and ignored.
    """
    ship_package(spark)
    lines = read_log_stream(spark, source, "word_lines", max_files_per_trigger).select("seq", "line")
    occ = split_words(lines)
    counted = occ.groupBy("word").applyInPandasWithState(
        _running_words, RUNNING_WORDS_SCHEMA, RUNNING_WORDS_STATE, "append", GroupStateTimeout.NoTimeout)
    writer = counted.writeStream.outputMode("append").format("parquet").option("path", result)
    return start(writer, checkpoint, available_now)


def start_window_counts(spark: SparkSession, source: str, checkpoint: str, result: str, size: str = "5 seconds",
                        delay: str = "2 seconds", available_now: bool = True,
                        max_files_per_trigger: int | None = None):
    """Readings per gauge and event-time window with Spark's own watermark, appended once closed.

    Spark advances the watermark between micro-batches, so lateness is judged
    at batch granularity; ``streaming.keyed.start_windows``
    judges it per row. Repeated deliveries of a reading count once.
    """
    rows = read_log_stream(spark, source, "sensor_log", max_files_per_trigger).select("seq", "id", "ts")
    timed = rows.withColumn("event_time", F.timestamp_seconds("ts")).withWatermark("event_time", delay)
    counts = (timed.dropDuplicatesWithinWatermark(["seq"])
              .groupBy("id", F.window("event_time", size).alias("w")).agg(F.count(F.lit(1)).alias("readings"))
              .select("id", F.unix_seconds(F.col("w.start")).alias("window_start"),
                      F.unix_seconds(F.col("w.end")).alias("window_end"), "readings"))
    writer = counts.writeStream.outputMode("append").format("parquet").option("path", result)
    return start(writer, checkpoint, available_now)


WINDOW_COUNTS_SCHEMA = "id string, window_start bigint, window_end bigint, readings bigint"


ROLLING_SCHEMA = ("seq bigint, id string, first_ts bigint, running_sum bigint, running_avg double, max_vc int, "
                  "max_seq bigint, max_ts bigint, top array<int>")
ROLLING_STATE = ("last_seq bigint, n bigint, total bigint, first_ts bigint, max_vc int, max_seq bigint, "
                 "max_ts bigint, top array<int>")


def _rolling(k: int):
    def step(key, batches, state: GroupState):
        pdf = pd.concat(list(batches), ignore_index=True).drop_duplicates("seq").sort_values("seq")
        if state.exists:
            last_seq, n, total, first_ts, max_vc, max_seq, max_ts, top = state.get
            top = list(top)
            pdf = pdf[pdf["seq"] > last_seq]
        else:
            n, total, first_ts, max_vc, max_seq, max_ts, top = 0, 0, None, None, None, None, []
        rows = []
        for seq, ts, vc in zip(pdf["seq"].tolist(), pdf["ts"].tolist(), pdf["vc"].tolist()):
            n += 1
            total += vc
            if first_ts is None:
                first_ts = ts
            if max_vc is None or vc > max_vc:
                max_vc, max_seq, max_ts = vc, seq, ts
            top = sorted(top + [vc], reverse=True)[:k]
            rows.append((seq, key[0], first_ts, total, total / n, max_vc, max_seq, max_ts, list(top)))
        if rows:
            state.update((rows[-1][0], n, total, first_ts, max_vc, max_seq, max_ts, top))
        cols = ["seq", "id", "first_ts", "running_sum", "running_avg", "max_vc", "max_seq", "max_ts", "top"]
        out = pd.DataFrame(rows, columns=cols)
        yield out.astype({"seq": "int64", "first_ts": "int64", "running_sum": "int64", "running_avg": "float64",
                          "max_vc": "int32", "max_seq": "int64", "max_ts": "int64"})

    return step


def start_rolling(spark: SparkSession, source: str, checkpoint: str, result: str, k: int = 3,
                  available_now: bool = True, max_files_per_trigger: int | None = None):
    """Per-gauge rolling values after every reading, kept in checkpointed state across batches.

    One row per reading with a level: the gauge's first ts, running sum and
    mean, the reading holding the maximum so far (earliest on ties) and the
    k highest levels. State per gauge is a fixed handful of values plus k
    levels; readings at or before the last handled seq are repeats.
    """
    ship_package(spark)
    rows = read_log_stream(spark, source, "sensor_log", max_files_per_trigger).select("seq", "id", "ts", "vc")
    out = rows.filter(F.col("vc").isNotNull()).groupBy("id").applyInPandasWithState(
        _rolling(k), ROLLING_SCHEMA, ROLLING_STATE, "append", GroupStateTimeout.NoTimeout)
    return start(out.writeStream.outputMode("append").format("parquet").option("path", result), checkpoint,
                 available_now)


SESSION_SCHEMA = "id string, session_start bigint, session_end bigint, readings bigint, vc_sum bigint"


def start_sessions(spark: SparkSession, source: str, checkpoint: str, result: str, gap: str = "5 seconds",
                   delay: str = "2 seconds", available_now: bool = True,
                   max_files_per_trigger: int | None = None):
    """Event-time sessions per gauge with Spark's ``session_window``, appended once the watermark closes them.

    Readings at most ``gap`` apart share a session; a reading behind the
    watermark (``delay`` below the newest event time, advanced per
    micro-batch) is dropped. Repeated deliveries count once.
    """
    rows = read_log_stream(spark, source, "sensor_log", max_files_per_trigger).select("seq", "id", "ts", "vc")
    timed = rows.withColumn("event_time", F.timestamp_seconds("ts")).withWatermark("event_time", delay)
    sessions = (timed.dropDuplicatesWithinWatermark(["seq"])
                .groupBy("id", F.session_window("event_time", gap).alias("s"))
                .agg(F.count(F.lit(1)).alias("readings"), F.sum(F.col("vc").cast("bigint")).alias("vc_sum"))
                .select("id", F.unix_seconds(F.col("s.start")).alias("session_start"),
                        F.unix_seconds(F.col("s.end")).alias("session_end"), "readings", "vc_sum"))
    writer = sessions.writeStream.outputMode("append").format("parquet").option("path", result)
    return start(writer, checkpoint, available_now)


COUNT_WINDOW_SCHEMA = "kind string, id string, first_seq bigint, last_seq bigint, readings bigint, vc_sum bigint"
COUNT_WINDOW_STATE = "last_seq bigint, n bigint, recent_seq array<bigint>, recent_vc array<int>"


def _count_windows(size: int, slide: int, tumble: int):
    def step(key, batches, state: GroupState):
        pdf = pd.concat(list(batches), ignore_index=True).drop_duplicates("seq").sort_values("seq")
        if state.exists:
            last_seq, n, recent_seq, recent_vc = state.get
            recent = list(zip(recent_seq, recent_vc))
            pdf = pdf[pdf["seq"] > last_seq]
        else:
            n, recent = 0, []
        keep = max(size, tumble)
        out = []
        for seq, vc in zip(pdf["seq"].tolist(), pdf["vc"].tolist()):
            n += 1
            vc = None if pd.isna(vc) else int(vc)
            recent = (recent + [(seq, vc)])[-keep:]
            if n % slide == 0:
                win = recent[-size:]
                vals = [v for _, v in win if v is not None]
                out.append(("sliding", key[0], win[0][0], seq, len(win), sum(vals) if vals else None))
            if n % tumble == 0:
                win = recent[-tumble:]
                vals = [v for _, v in win if v is not None]
                out.append(("tumbling", key[0], win[0][0], seq, tumble, sum(vals) if vals else None))
        if len(pdf):
            state.update((int(pdf["seq"].iloc[-1]), n, [s for s, _ in recent], [v for _, v in recent]))
        cols = ["kind", "id", "first_seq", "last_seq", "readings", "vc_sum"]
        columns = list(zip(*out)) if out else [[] for _ in cols]
        # Nullable integer arrays keep 64-bit ids exact (a float column would round them).
        yield pd.DataFrame({
            c: pd.array(list(v), dtype=object if c in ("kind", "id") else "Int64") for c, v in zip(cols, columns)})

    return step


def start_count_windows(spark: SparkSession, source: str, checkpoint: str, result: str, size: int = 5,
                        slide: int = 2, tumble: int = 5, available_now: bool = True,
                        max_files_per_trigger: int | None = None):
    """Count windows per gauge from a stream: every ``tumble`` readings, and every ``slide``-th over the last ``size``.

    State per gauge is the reading count and the last max(size, tumble)
    readings, so it stays fixed; rows are tagged 'tumbling' or 'sliding'.
    """
    ship_package(spark)
    rows = read_log_stream(spark, source, "sensor_log", max_files_per_trigger).select("seq", "id", "vc")
    out = rows.groupBy("id").applyInPandasWithState(
        _count_windows(size, slide, tumble), COUNT_WINDOW_SCHEMA, COUNT_WINDOW_STATE, "append",
        GroupStateTimeout.NoTimeout)
    return start(out.writeStream.outputMode("append").format("parquet").option("path", result), checkpoint,
                 available_now)


def live_arrival_windows(df: DataFrame, keys: list[str], size: str, slide: str | None, aggs: list,
                         retention: str = "30 seconds", seq_col: str = "seq") -> DataFrame:
    """Windows of the receiving clock: each row is stamped with the time its micro-batch is processed.

    All rows of one micro-batch share that time, so windows advance with the
    batches; run it in update mode to see windows change as rows arrive. The
    watermark on the receiving clock lets finished windows leave the state,
    and a repeated delivery arriving within ``retention`` of the first one
    counts once (a later repeat would count again).
    """
    stamped = (df.withColumn("_received", F.current_timestamp()).withWatermark("_received", retention)
               .dropDuplicatesWithinWatermark([seq_col]))
    win = F.window("_received", size, slide) if slide else F.window("_received", size)
    grouped = stamped.groupBy(*keys, win.alias("w")).agg(*aggs)
    measures = [c for c in grouped.columns if c not in (*keys, "w")]
    return grouped.select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          *measures)


def start_live_line_counts(spark: SparkSession, source: str, checkpoint: str, result: str,
                           available_now: bool = True, max_files_per_trigger: int | None = None):
    """Identical text lines per 5-second window of the receiving clock, updated after each batch."""
    lines = read_log_stream(spark, source, "word_lines", max_files_per_trigger).select("seq", "line")
    counts = live_arrival_windows(lines, ["line"], "5 seconds", None,
                                  [F.count(F.lit(1)).alias("lines")])
    writer = counts.writeStream.outputMode("update").foreachBatch(upsert_batches(result))
    return start(writer, checkpoint, available_now)


def start_live_sensor_windows(spark: SparkSession, source: str, checkpoint: str, result: str,
                              available_now: bool = True, max_files_per_trigger: int | None = None):
    """Readings and level sums per gauge in 5-second windows sliding every 2 s of the receiving clock."""
    rows = read_log_stream(spark, source, "sensor_log", max_files_per_trigger).select("seq", "id", "vc")
    counts = live_arrival_windows(rows, ["id"], "5 seconds", "2 seconds",
                                  [F.count(F.lit(1)).alias("readings"),
                                   F.sum(F.col("vc").cast("bigint")).alias("vc_sum")])
    writer = counts.writeStream.outputMode("update").foreachBatch(upsert_batches(result))
    return start(writer, checkpoint, available_now)
