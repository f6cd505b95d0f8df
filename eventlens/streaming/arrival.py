"""The shared clock of a log: every record with the largest event time that arrived before it (``before``).

Whether a record is late depends on all records before it, of any key. This job
writes that time beside each record once, in arrival order, and any number of
keyed jobs (``streaming.keyed``) read the result as their stream. Each
micro-batch becomes one folder, renamed into place when it is complete, so a
batch that is run again after a failure changes nothing. Its records also tell
the clock at its end (``after``), so a job that gets the whole folder need not
wait for a later one to know how far time has come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlens.operators.scan import Step, scan
from eventlens.sources.logs import LOG_SCHEMAS, read_log_stream
from eventlens.streaming.common import start

ADDED = "before bigint, after bigint"  # the added columns; before is the smallest number for the first record
NOTHING = -(2 ** 62)


def _folder(batch_id: int) -> str:
    return f"batch-{batch_id:012d}"


def add_clock(batch: DataFrame, last_seq: int, latest: int) -> DataFrame:
    """Records after ``last_seq`` with the largest ``ts`` of those before and of the whole batch, ``latest`` at least."""
    records = batch.filter(F.col("seq") > last_seq)
    after = F.greatest(F.lit(records.agg(F.max("ts")).first()[0]).cast("bigint"), F.lit(latest))
    new = scan(records, [], ["seq"], [Step("before", "max_before", F.col("ts"))])
    heartbeats = batch.filter(F.col("seq").isNull()).withColumn("before", F.lit(latest))
    return new.withColumn("before", F.greatest("before", F.lit(latest))).unionByName(heartbeats).withColumn("after", after)


def start_clock(spark: SparkSession, source: str, log: str, checkpoint: str, clocked: str,
                available_now: bool = True, max_files_per_trigger: int | None = None):
    """Copy ``log``, read as a stream in seq order, to ``clocked`` with ``before`` and ``after`` in every record.

    Repeated deliveries are left out. A batch takes up the clock from the
    folder of the batch before it.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    root = hadoop.Path(clocked)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def write(batch: DataFrame, batch_id: int) -> None:
        done = hadoop.Path(root, _folder(batch_id))
        if files.exists(done):
            return
        last = (NOTHING, NOTHING)
        for earlier in range(batch_id - 1, -1, -1):  # the folder before, or further back past empty ones
            rows = spark.read.parquet(f"{clocked}/{_folder(earlier)}")
            found = rows.agg(F.max("seq"), F.max(F.greatest("before", "ts"))).first()
            last = tuple(value if value is not None else known for value, known in zip(found, last))
            if found[0] is not None:
                break
        unfinished = f"{clocked}/_{_folder(batch_id)}"
        add_clock(batch, *last).write.mode("overwrite").parquet(unfinished)
        if not files.rename(hadoop.Path(unfinished), done):
            raise OSError(f"could not move {unfinished} into place")

    rows = read_log_stream(spark, source, log, max_files_per_trigger)
    return start(rows.writeStream.foreachBatch(write), checkpoint, available_now)


def start_heartbeats(spark: SparkSession, source: str, log: str, checkpoint: str, every: str = "1 second",
                     landing: str = "0 seconds"):
    """Tell the time in ``source`` while no record comes: rows that have nothing but ``arrival_ts``.

    They pass through the log behind the records already there, so time never
    runs ahead of a backlog. ``landing`` is how long a record may take from its
    arrival until its file is in the folder.
    """
    columns = [
        (F.current_timestamp() - F.expr(f"interval {landing}") if field.name == "arrival_ts" else F.lit(None).cast(field.dataType)).alias(field.name)
        for field in StructType.fromDDL(LOG_SCHEMAS[log])]

    def write(batch: DataFrame, _: int) -> None:
        batch.limit(1).select(*columns).write.mode("append").parquet(source)

    ticks = spark.readStream.format("rate").load()
    return ticks.writeStream.foreachBatch(write).trigger(processingTime=every).option("checkpointLocation", checkpoint).start()


def read_clocked(spark: SparkSession, clocked: str, log: str) -> DataFrame:
    """The records of ``start_clock`` as a stream. A batch takes whole folders, so records stay in order."""
    return spark.readStream.schema(f"{LOG_SCHEMAS[log]}, {ADDED}").parquet(f"{clocked}/batch-*")
