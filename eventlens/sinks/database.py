"""Appending rows to a relational table through JDBC.

Rows are inserted in batches of a configurable size; the connection URL and
credentials come from the caller. There is no upsert: a retried task may
insert its rows twice, so targets that must stay exact need a unique key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_rows(df: DataFrame, url: str, table: str, user: str | None = None, password: str | None = None,
                batch_size: int = 1000, driver: str | None = None, column_types: str | None = None) -> None:
    """Append ``df`` to ``table`` with batched inserts."""
    w = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    if user is not None:
        w = w.option("user", user)
    if password is not None:
        w = w.option("password", password)
    if driver:
        w = w.option("driver", driver)
    if column_types:
        w = w.option("createTableColumnTypes", column_types)
    w.mode("append").save()


def append_stream(df: DataFrame, checkpoint: str, **jdbc) -> object:
    """Append each micro-batch of a stream through ``append_rows``."""
    return (df.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda batch, _id: append_rows(batch, **jdbc)).start())
