"""Message-broker delivery: JSON values published to a topic without a key.

Publishing is at-least-once: a retried batch may publish a message twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def json_messages(df: DataFrame, fields: list[str]) -> DataFrame:
    """One message value per row: the JSON object of ``fields`` (null fields left out)."""
    return df.select(F.to_json(F.struct(*[F.col(c) for c in fields])).alias("value"))


def publish(messages: DataFrame, topic: str, servers: str, options: dict | None = None) -> None:
    """Publish a batch of ``value`` rows to ``topic`` through Spark's Kafka sink.

    Needs the Spark Kafka connector on the classpath.
    """
    w = messages.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    w.save()


def publish_stream(messages: DataFrame, topic: str, servers: str, checkpoint: str):
    """Continuously publish a streaming ``value`` column to ``topic``."""
    return (messages.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("topic", topic).option("checkpointLocation", checkpoint).start())
