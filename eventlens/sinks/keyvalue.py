"""Latest-state delivery to key-value stores and search indexes.

The payload is computed in Spark: the latest record per key (largest
``seq``) as JSON, so writing the rows in any order, or twice, leaves the
store in the same state. Delivery goes through a client the caller
supplies, one client per partition; retries only rewrite the same values.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.session import ship_package


def latest_json(df: DataFrame, key: Column, fields: list[str], order_col: str = "seq") -> DataFrame:
    """(key, value): the JSON object of ``fields`` from the row with the largest ``order_col`` per key.

    ``to_json`` leaves null fields out. The per-key maximum is a partial
    aggregate, so a hot key is combined inside each task before the shuffle.
    """
    rec = F.struct(*[F.col(c) for c in fields])
    latest = df.groupBy(key.alias("key")).agg(F.max_by(rec, F.col(order_col)).alias("_rec"))
    return latest.select("key", F.to_json("_rec").alias("value"))


def kv_set_rows(df: DataFrame, key_col: str, fields: list[str], order_col: str = "seq") -> DataFrame:
    """Rows for ``SET key value`` (last record per key wins)."""
    return latest_json(df, F.col(key_col), fields, order_col)


def kv_hash_rows(df: DataFrame, hash_name: str, field_col: str, fields: list[str],
                 order_col: str = "seq") -> DataFrame:
    """Rows for ``HSET hash field value`` under one named hash."""
    d = latest_json(df, F.col(field_col), fields, order_col)
    return d.select(F.lit(hash_name).alias("hash"), F.col("key").alias("field"), "value")


def search_documents(df: DataFrame, index: str, doc_id: Column, fields: list[str],
                     order_col: str = "seq") -> DataFrame:
    """Rows (index, doc_id, source): the latest record per document id as a JSON document."""
    d = latest_json(df, doc_id, fields, order_col)
    return d.select(F.lit(index).alias("index"), F.col("key").alias("doc_id"), F.col("value").alias("source"))


def _chunks(rows: Iterable, size: int):
    chunk = []
    for r in rows:
        chunk.append(r)
        if len(chunk) >= size:
            yield chunk
            chunk = []
    if chunk:
        yield chunk


def deliver(df: DataFrame, client_factory: Callable[[], object], write: Callable[[object, list], None],
            batch_size: int = 500) -> None:
    """Send rows to an external store in batches, one client per partition.

    ``client_factory`` builds the client inside the task (connection details
    come from the caller); ``write(client, rows)`` sends one batch. A client
    with a ``close`` method is closed even when a batch fails.
    """
    ship_package(df.sparkSession)
    def run(rows):
        client = client_factory()
        try:
            for chunk in _chunks(rows, batch_size):
                write(client, chunk)
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    df.foreachPartition(run)


def set_keys(client, rows) -> None:
    """Batch writer for ``kv_set_rows`` with a client offering ``set(key, value)``."""
    for r in rows:
        client.set(r["key"], r["value"])


def set_hash_fields(client, rows) -> None:
    """Batch writer for ``kv_hash_rows`` with a client offering ``hset(hash, field, value)``."""
    for r in rows:
        client.hset(r["hash"], r["field"], r["value"])


def bulk_index(client, rows) -> None:
    """Batch writer for ``search_documents`` with a client offering ``bulk(actions)``.

    Each action indexes one document by id, so a rerun overwrites rather than duplicates.
    """
    client.bulk([{"index": r["index"], "id": r["doc_id"], "source": r["source"]} for r in rows])
