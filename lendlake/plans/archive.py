"""An archive of the topic's raw records, which the topic itself keeps for hours only.

Layout under ``archive_dir``::

    data/run=<id>/archive_date=<UTC date>/   records written by one run, bytes unchanged
    _commits/                                one JSON record per successful run: run id and
                                             the last archived offset of every partition

A run adds the records past the last archived offsets.  They become visible through
its commit record, so a failed run leaves nothing behind and its retry archives the same
records.  ``flatten_loan_messages(read_archive(...))`` flattens the whole history again.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.plans.commits import append_commit, read_commits
from lendlake.sinks.files import write_parquet

_RECORD = ("topic string, partition int, offset bigint, timestamp timestamp, timestampType int, "
           "key binary, value binary")
_COLUMNS = ("topic", "partition", "offset", "timestamp", "timestampType", "key", "value")
_COMMIT = "run string, committed_at double, offsets array<struct<topic:string, partition:int, end_offset:bigint>>"
_DAY_SECONDS = 86_400


def _commits(spark: SparkSession, archive_dir: str) -> DataFrame:
    return read_commits(spark, f"{archive_dir}/_commits", _COMMIT)


def archive_topic(spark: SparkSession, records: DataFrame, archive_dir: str, fail_before_commit: bool = False) -> list[dict]:
    """Add to the archive what ``records``, all that the topic still holds, has past the last archived offsets.

    Returns one entry per topic partition whose earliest offset lies beyond the
    next one to archive: topic, partition, next_offset and earliest_offset.  The
    topic may have dropped records in between, unless it skips offsets.

    Without new records nothing is written.  Records that arrive during the run are
    left to the next one.  ``fail_before_commit`` stops after writing data, as a
    crashed run would.
    """
    archive_dir = archive_dir.rstrip("/")
    # One row per topic partition in both tables.
    archived = {(r.topic, r.partition): r.end for r in _commits(spark, archive_dir).select(F.inline("offsets"))
                .groupBy("topic", "partition").agg(F.max("end_offset").alias("end")).collect()}
    held = {(r.topic, r.partition): (r.earliest, r.latest) for r in records.groupBy("topic", "partition")
            .agg(F.min("offset").alias("earliest"), F.max("offset").alias("latest")).collect()}
    missed = [{"topic": t, "partition": p, "next_offset": archived[t, p] + 1, "earliest_offset": earliest}
              for (t, p), (earliest, _) in sorted(held.items()) if (t, p) in archived and earliest > archived[t, p] + 1]
    new = {at: (archived.get(at, earliest - 1) + 1, latest) for at, (earliest, latest) in held.items()
           if latest > archived.get(at, earliest - 1)}
    if not new:
        return missed

    run = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    # Plain comparisons, so they reach the file scan.
    wanted = reduce(lambda a, b: a | b, [(F.col("topic") == t) & (F.col("partition") == p) & F.col("offset").between(*span)
                                         for (t, p), span in new.items()])
    day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / _DAY_SECONDS).cast("int"))
    write_parquet(records.where(wanted).select(*_COLUMNS, day.alias("archive_date")), f"{archive_dir}/data/run={run}",
                  partition_by=["archive_date"])
    if fail_before_commit:
        raise RuntimeError(f"run {run} stopped before its commit")
    ends = [(t, p, latest) for (t, p), (_, latest) in new.items()]
    append_commit(spark, f"{archive_dir}/_commits", (run, time.time(), ends), _COMMIT)
    return missed


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Every archived record once, with the topic's columns and archive_date, the UTC date of its timestamp."""
    archive_dir = archive_dir.rstrip("/")
    runs = _commits(spark, archive_dir).select("run")
    if runs.isEmpty():
        return spark.createDataFrame([], f"{_RECORD}, archive_date date")
    # One row per run: the join prunes the folders of runs that failed.
    return (spark.read.schema(f"{_RECORD}, run string, archive_date date").parquet(f"{archive_dir}/data")
            .join(F.broadcast(runs), "run", "left_semi").select(*_COLUMNS, "archive_date"))
