"""Delivery jobs: gauge readings written to labelled folders, stores, topics and user writers.

Each job returns what the target receives (or, for file targets, what
reading the target back gives), so it can be checked without the target.
Files go under a fresh folder inside the session's checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import local_path, work_dir
from eventlens.sinks import keyvalue, tables, topic, writer
from eventlens.sources.logs import records

FIELDS = ["id", "ts", "vc"]
HASH_NAME = "gauge_latest"
INDEX_NAME = "gauge_readings"

_R = "(SELECT DISTINCT seq, id, ts, vc FROM sensor_log)"
_JSON = ("CASE WHEN vc IS NULL THEN json_object('id', id, 'ts', ts) "
         "ELSE json_object('id', id, 'ts', ts, 'vc', vc) END")

SINK_LABELLED_SQL = f"""
SELECT label, seq, id, ts, vc FROM {_R} r, (SELECT unnest(['keyed', 'rebalanced']) AS label) l
"""

SINK_TOPIC_JSON_SQL = f"SELECT {_JSON} AS value FROM {_R} r"

SINK_KV_SET_SQL = f"SELECT id AS key, {_JSON} AS value FROM {_R} r QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1"

SINK_KV_HASH_SQL = f"""
SELECT 'gauge_latest' AS hash, id AS field, {_JSON} AS value FROM {_R} r
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
"""

SINK_SEARCH_INDEX_SQL = f"""
SELECT 'gauge_readings' AS index, id || '-' || CAST(ts AS VARCHAR) AS doc_id, {_JSON} AS source FROM {_R} r
QUALIFY row_number() OVER (PARTITION BY id, ts ORDER BY seq DESC) = 1
"""

SINK_CUSTOM_SQL = f"SELECT seq, id, ts, vc FROM {_R} r"


def readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return records(spark, base_dir, "sensor_log", "id", "ts", "vc")


def sink_labelled(spark: SparkSession, base_dir: str, labels: tuple[str, ...] = ("keyed", "rebalanced"),
                  path: str | None = None) -> DataFrame:
    """Write every reading once under each label into one label-partitioned folder; read it back."""
    path = path or work_dir(spark, "labelled")
    rows = readings(spark, base_dir)
    for label in labels:
        out = rows.repartition("id") if label == "keyed" else rows.hint("rebalance")
        tables.write_labelled(out, path, label)
    return tables.read_labelled(spark, path).select("label", "seq", "id", "ts", "vc")


def sink_topic_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """The message values published for each reading: JSON {id, ts, vc}, no key."""
    return topic.json_messages(readings(spark, base_dir), FIELDS)


def sink_kv_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """(key, value) rows for SET: the latest reading of each gauge as JSON."""
    return keyvalue.kv_set_rows(readings(spark, base_dir), "id", FIELDS)


def sink_kv_hash(spark: SparkSession, base_dir: str, hash_name: str = HASH_NAME) -> DataFrame:
    """(hash, field, value) rows for HSET: the latest reading of each gauge in one named hash."""
    return keyvalue.kv_hash_rows(readings(spark, base_dir), hash_name, "id", FIELDS)


def sink_search_index(spark: SparkSession, base_dir: str, index: str = INDEX_NAME) -> DataFrame:
    """(index, doc_id, source) documents: one per gauge and second, the latest arrival winning."""
    doc_id = F.concat(F.col("id"), F.lit("-"), F.col("ts").cast("string"))
    return keyvalue.search_documents(readings(spark, base_dir), index, doc_id, FIELDS)


def sink_custom(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Write readings through a per-task JSON-lines writer, then read all files back.

    The writer uses plain file I/O, so on a cluster ``folder`` must be a
    path every executor sees under the same name.
    """
    folder = folder or local_path(work_dir(spark, "custom-writer"))
    writer.write_each(readings(spark, base_dir), lambda: writer.JsonLinesWriter(folder))
    return spark.read.schema("seq bigint, id string, ts bigint, vc int").json(os.path.join(folder, "*.jsonl"))
