"""Landing-zone jobs over ``landing_lines``: raw comma-separated records by source."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.sources import delimited
from eventlens.sources.logs import records

_LINES = "(SELECT DISTINCT seq, source, line FROM landing_lines)"
_FIELDS = f"""
(SELECT seq, source, line,
        CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
             ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
 FROM {_LINES} l)
"""


def _num(expr: str, typ: str) -> str:
    return f"(regexp_full_match({expr}, '[+-]?[0-9]+') AND TRY_CAST({expr} AS {typ}) IS NOT NULL)"


def _reason_sql() -> str:
    cases = []
    for source, layout in delimited.LAYOUTS.items():
        nums = [_num(f"f[{i + 1}]", "INTEGER" if t == "int" else "BIGINT")
                for i, (_, t) in enumerate(layout) if t != "string"]
        cases.append(f"WHEN source = '{source}' THEN CASE WHEN len(f) < {len(layout)} THEN 'short' "
                     f"WHEN NOT ({' AND '.join(nums)}) THEN 'bad_number' END")
    return "CASE " + " ".join(cases) + " ELSE 'unknown_source' END"


INGEST_DELIMITED_SQL = f"""
SELECT seq, source, reason IS NULL AS ok, reason FROM (SELECT seq, source, {_reason_sql()} AS reason FROM {_FIELDS} x) y
"""

PROCESS_ROWS_SQL = f"""
SELECT seq, CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS item_id, CAST(f[3] AS INTEGER) AS category_id,
       CAST(f[5] AS BIGINT) AS ts
FROM (SELECT *, {_reason_sql()} AS reason FROM {_FIELDS} x) y
WHERE source = 'behavior' AND reason IS NULL AND f[4] = 'pv'
"""

UNION_ALL_SQL = f"""
SELECT 'log' AS origin, seq, id, ts, vc FROM (SELECT DISTINCT seq, id, ts, vc FROM sensor_log) s
UNION ALL
SELECT 'landing' AS origin, seq, f[1] AS id, CAST(f[2] AS BIGINT) AS ts, CAST(f[3] AS INTEGER) AS vc
FROM (SELECT *, {_reason_sql()} AS reason FROM {_FIELDS} x) y
WHERE source = 'sensor' AND reason IS NULL
"""


def classified_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per landed line with its fields and parse outcome."""
    return delimited.classify(records(spark, base_dir, "landing_lines"))


def ingest_delimited(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse outcome per landed line: seq, source, ok and reason ('short', 'bad_number' or null)."""
    return classified_lines(spark, base_dir).select("seq", "source", "ok", "reason")


def write_ingested(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Write one typed table per source and a quarantine table; reruns overwrite.

    Returns the written paths by table name. The classified lines are
    checkpointed once so every output reads the same parse.
    """
    parsed = classified_lines(spark, base_dir).checkpoint(eager=True)
    paths = {}
    for source in delimited.LAYOUTS:
        path = os.path.join(out_dir, source)
        delimited.typed(parsed, source).write.mode("overwrite").parquet(path)
        paths[source] = path
    path = os.path.join(out_dir, "quarantine")
    delimited.quarantine(parsed).write.mode("overwrite").parquet(path)
    paths["quarantine"] = path
    return paths


def process_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """In one pass: parse behaviour lines, keep page views, project typed fields."""
    lines = records(spark, base_dir, "landing_lines").filter(F.col("source") == "behavior")
    rows = delimited.typed(delimited.classify(lines), "behavior")
    return rows.filter(F.col("behavior") == "pv").select("seq", "user_id", "item_id", "category_id", "ts")


def union_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gauge readings from the typed log and from parsed landing lines, duplicates kept."""
    log = records(spark, base_dir, "sensor_log", "id", "ts", "vc").withColumn("origin", F.lit("log"))
    lines = records(spark, base_dir, "landing_lines").filter(F.col("source") == "sensor")
    landed = delimited.typed(delimited.classify(lines), "sensor").withColumn("origin", F.lit("landing"))
    cols = ["origin", "seq", "id", "ts", "vc"]
    return log.select(*cols).unionByName(landed.select(*cols))
