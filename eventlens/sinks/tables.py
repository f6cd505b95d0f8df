"""Result tables and labelled outputs written as Parquet folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def save_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a result table, replacing an earlier run's table at ``path``."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_labelled(df: DataFrame, path: str, label: str, label_col: str = "label") -> None:
    """Write ``df`` under ``label`` into a folder partitioned by label.

    Only the partition of this label is replaced (dynamic partition
    overwrite), so outputs with other labels stay side by side.
    """
    (df.withColumn(label_col, F.lit(label)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(label_col).parquet(path))


def read_labelled(spark: SparkSession, path: str, label_col: str = "label") -> DataFrame:
    """Read a labelled folder back; labels are the partition folders' names, always as strings."""
    fields = [f"`{f.name}` {'string' if f.name == label_col else f.dataType.simpleString()}" for f in spark.read.parquet(path).schema]
    return spark.read.schema(", ".join(fields)).parquet(path)


def preview_stream(df: DataFrame, label: str | None = None, rows: int = 20):
    """Start a console preview of a streaming DataFrame (optionally tagged with a label)."""
    if label is not None:
        df = df.withColumn("label", F.lit(label))
    return df.writeStream.format("console").option("numRows", rows).option("truncate", "false").start()
