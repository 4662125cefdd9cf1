"""Kafka topic sources, batch and streaming.

The Kafka connector is not bundled with Spark; it must be on the classpath
(``spark.jars.packages`` with ``spark-sql-kafka-0-10``).  Both readers return
frames with Spark's Kafka columns (key, value, topic, partition, offset,
timestamp, timestampType), the same shape as the ``loan_topic`` table, so
every topic job accepts either.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession


def offsets_json(topic: str, offsets: dict[int, int]) -> str:
    """Kafka offset specification: ``{"topic": {"0": 42, ...}}``."""
    return json.dumps({topic: {str(p): int(o) for p, o in sorted(offsets.items())}})


def read_kafka_batch(spark: SparkSession, servers: str, topic: str,
                     starting: str = "earliest", ending: str = "latest",
                     min_partitions: int | None = None) -> DataFrame:
    """Read a topic once, from ``starting`` to ``ending`` offsets of every partition."""
    reader = (spark.read.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting)
              .option("endingOffsets", ending))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load()


def read_kafka_stream(spark: SparkSession, servers: str, topic: str,
                      starting: str = "earliest",
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a topic as a stream; progress lives in the query's checkpoint."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting)
              .option("failOnDataLoss", "false"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()
