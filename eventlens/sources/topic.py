"""Message-broker input: string values from one topic as a stream.

Uses Spark's Kafka source (the connector must be on the classpath). Progress
lives in the query's checkpoint; with no stored progress the query starts at
the latest offset, so messages published before the first start are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic(spark: SparkSession, topic: str, servers: str, starting: str = "latest",
               options: dict | None = None) -> DataFrame:
    """Stream of ``value`` strings (UTF-8) from ``topic``."""
    r = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("subscribe", topic).option("startingOffsets", starting))
    for k, v in (options or {}).items():
        r = r.option(k, v)
    return r.load().select(F.col("value").cast("string").alias("value"))
