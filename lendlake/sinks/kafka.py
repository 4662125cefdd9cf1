"""Kafka sink: publish encoded messages keyless to a topic.

Needs the ``spark-sql-kafka-0-10`` connector on the classpath.  Spark's
Kafka sink is at-least-once: a retried task may send a message twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def publish(df: DataFrame, servers: str, topic: str, value_col: str = "value") -> None:
    """Send each row's ``value_col`` text as one keyless UTF-8 message."""
    (df.select(F.col(value_col).cast("binary").alias("value"))
     .write.format("kafka")
     .option("kafka.bootstrap.servers", servers)
     .option("topic", topic)
     .save())
