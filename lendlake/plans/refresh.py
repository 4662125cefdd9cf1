"""The nightly refresh: the calls table and all dashboard tables, published together.

Layout under ``output_dir``::

    data/run=<id>/<table>/   Parquet tables that one run built
    quarantine/run=<id>/     call rows that the run's merge rejected, with reasons
    _commits/                one JSON record per complete run: run id, the version of the
                             calls table that belongs to it, and the row count of every table

Readers take every table from the latest record, so they never see tables of
two runs together, and a run that fails changes nothing for them.  The calls
table stays where it is: a run merges its batch there, rewriting only the days
that the batch touches, and its record names the version that this made.
The merge comes last, after all other tables are written.  Single writer assumed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lendlake.operators import applications as apps_ops, messages, topic_reports
from lendlake.plans.calls_table import read_calls_table, upsert_call_batch
from lendlake.plans.commits import append_commit, read_commits
from lendlake.sinks.files import staged, write_parquet

CALLS = "calls_upsert"
_FROM_APPLICATIONS = {
    "daily_region_summary": apps_ops.daily_region_summary,
    "applications_by_date_region": apps_ops.applications_by_date_region,
    "approval_rate_by_region": apps_ops.approval_rate_by_region,
    "risk_level_distribution": apps_ops.risk_level_distribution,
}
_FROM_MESSAGES = {
    "flatten_loan_messages": messages.flatten_loan_messages,
    "loan_amount_histogram": topic_reports.loan_amount_histogram,
    "document_verification_status": topic_reports.document_verification_status,
    "credit_score_by_amount": topic_reports.credit_score_by_amount,
}
_COMMIT = ("run string, committed_at double, calls_path string, calls_version string, "
           "tables array<struct<table_name: string, n_rows: bigint>>")


def run_refresh(spark: SparkSession, call_batch: DataFrame, applications: DataFrame, records: DataFrame,
                calls_path: str, output_dir: str) -> str:
    """Build all tables from the night's inputs and publish them in one commit; returns the run's id.

    ``call_batch`` (every field text) is merged into the calls table at
    ``calls_path``, created if absent.  ``records`` are the topic's records;
    their payloads are parsed once for the four tables made of them.  Bad
    values and unreadable messages never fail a run.  The same inputs again
    publish the same tables, so a failed run is simply repeated.
    """
    output_dir = output_dir.rstrip("/")
    run = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    parsed = staged(messages.parse_records(records), "refresh_messages")
    built = ({name: build(applications) for name, build in _FROM_APPLICATIONS.items()}
             | {name: build(parsed) for name, build in _FROM_MESSAGES.items()})
    for name, table in built.items():
        write_parquet(table, _folder(output_dir, run, name))
    n_rows = {name: spark.read.schema(table.schema).parquet(_folder(output_dir, run, name)).count()
              for name, table in built.items()}

    version = upsert_call_batch(spark, call_batch, calls_path, f"{output_dir}/quarantine/run={run}")
    n_rows[CALLS] = read_calls_table(spark, calls_path, version).count()
    append_commit(spark, f"{output_dir}/_commits", (run, time.time(), calls_path, version, list(n_rows.items())), _COMMIT)
    return run


def _folder(output_dir: str, run: str, name: str) -> str:
    return f"{output_dir}/data/run={run}/{name}"


def _latest(spark: SparkSession, output_dir: str) -> Row:
    last = read_commits(spark, f"{output_dir.rstrip('/')}/_commits", _COMMIT).orderBy(F.col("run").desc()).first()
    if last is None:
        raise FileNotFoundError(f"no complete refresh at {output_dir}")
    return last


def published_tables(spark: SparkSession, output_dir: str) -> DataFrame:
    """The tables of the last complete run: table_name and n_rows, one row per table."""
    return spark.createDataFrame(_latest(spark, output_dir).tables, "table_name string, n_rows bigint")


def read_published(spark: SparkSession, output_dir: str) -> dict[str, DataFrame]:
    """Every table by name, all as the last complete run made them."""
    last = _latest(spark, output_dir)
    return {t.table_name: read_calls_table(spark, last.calls_path, last.calls_version) if t.table_name == CALLS
            else spark.read.parquet(_folder(output_dir.rstrip("/"), last.run, t.table_name)) for t in last.tables}


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """The call rows that the last complete run rejected, with their reasons."""
    return spark.read.parquet(f"{output_dir.rstrip('/')}/quarantine/run={_latest(spark, output_dir).run}")
