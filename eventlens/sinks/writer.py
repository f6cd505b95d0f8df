"""User-supplied row writers: open once per task, write each row, close.

A writer has ``open(partition_id, epoch_id) -> bool``, ``process(row)`` and
``close(error)``, the protocol of Structured Streaming's ``foreach`` sink, so
the same object serves batch jobs and each micro-batch of a stream.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable

from pyspark import TaskContext
from pyspark.sql import DataFrame

from eventlens.session import ship_package


def write_each(df: DataFrame, make_writer: Callable[[], object], epoch_id: int = 0) -> None:
    """Run a writer over a batch DataFrame: one open and one close per task."""
    ship_package(df.sparkSession)
    def run(rows):
        writer = make_writer()
        ctx = TaskContext.get()
        error = None
        try:
            if writer.open(ctx.partitionId() if ctx else 0, epoch_id):
                for row in rows:
                    writer.process(row)
        except Exception as exc:
            error = exc
            raise
        finally:
            writer.close(error)

    df.foreachPartition(run)


def write_each_stream(df: DataFrame, make_writer: Callable[[], object], checkpoint: str):
    """Run a writer over every micro-batch of a stream (``writeStream.foreach``)."""
    ship_package(df.sparkSession)
    return df.writeStream.option("checkpointLocation", checkpoint).foreach(make_writer()).start()


class JsonLinesWriter:
    """Writes each task's rows as JSON lines into one file of a shared folder.

    Rows go to a hidden file that is renamed into place when the task ends
    cleanly, and removed when it fails, so a retried task leaves one copy.
    """

    def __init__(self, folder: str):
        self.folder = folder
        self._file = None
        self._tmp = None
        self._final = None

    def open(self, partition_id: int, epoch_id: int) -> bool:
        os.makedirs(self.folder, exist_ok=True)
        name = f"part-{epoch_id:06d}-{partition_id:05d}.jsonl"
        self._final = os.path.join(self.folder, name)
        self._tmp = os.path.join(self.folder, f".{name}.{uuid.uuid4().hex}.tmp")
        self._file = open(self._tmp, "w", encoding="utf-8")
        return True

    def process(self, row) -> None:
        self._file.write(json.dumps(row.asDict(), ensure_ascii=False, default=str) + "\n")

    def close(self, error) -> None:
        if self._file is None:
            return
        self._file.close()
        if error is None:
            os.replace(self._tmp, self._final)
        else:
            os.remove(self._tmp)
