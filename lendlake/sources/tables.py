"""Readers for the lending tables stored as Parquet, one folder or file per table.

Readers return lazy DataFrames, so the caller's column selection and filters
reach the Parquet scan (``ReadSchema`` / ``PushedFilters`` in the plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` (``<tables_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "loan_applications")


def read_topic(spark: SparkSession, tables_dir: str, partitions: int | None = None) -> DataFrame:
    """Loan-message topic records: key, value, topic, partition, offset, timestamp, timestampType.

    ``partitions`` spreads the records over that many tasks, for files that give too
    few splits; it shuffles the payloads, so it is off unless asked for.
    """
    records = read_table(spark, tables_dir, "loan_topic")
    return records.repartition(partitions) if partitions else records


def read_call_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "call_batch")


def read_call_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "call_table")


def read_client_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "client_links")


def read_jdbc_table(spark: SparkSession, url: str, table: str, column: str, lower_bound, upper_bound,
                    num_partitions: int, properties: dict | None = None) -> DataFrame:
    """A database table read in ``num_partitions`` parallel range queries on ``column``.

    ``column`` must be numeric, date or timestamp (a string key such as
    call_id cannot split the read); the bounds only set the stride, and rows
    outside them still go to the first or last partition.  For a snapshot,
    pass a source that gives a consistent view (a database snapshot or a
    read-only replica): each partition is a separate query.
    """
    return spark.read.jdbc(url, table, column=column, lowerBound=lower_bound, upperBound=upper_bound,
                           numPartitions=num_partitions, properties=properties or {})
