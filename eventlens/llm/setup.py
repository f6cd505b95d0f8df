"""What every text operator needs from the session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.session import ensure_checkpoint_dir, ship_package

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def prepare(spark: SparkSession) -> None:
    """Ship the package, name a checkpoint folder, and keep Arrow batches of texts small.

    Texts are long rows: a batch of Spark's default size can take hundreds of
    megabytes in a task. A size that the session sets itself stays.
    """
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    if spark.conf.get(BATCH_ROWS, None) is None:
        spark.conf.set(BATCH_ROWS, "500")


def settle(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and delete the shuffle files that made it: nothing reads them again."""
    conf = df.sparkSession.conf
    before = conf.get(CLEAN_UP)
    conf.set(CLEAN_UP, "true")  # read when the next DataFrame is made
    try:
        return df.select("*").checkpoint()
    finally:
        conf.set(CLEAN_UP, before)
