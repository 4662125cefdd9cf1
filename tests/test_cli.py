"""The command line, run in-process on the test session."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lendlake.__main__ import main
from lendlake.operators import applications, messages
from lendlake.plans import calls_table
from lendlake.schemas import APPLICATION_COLUMNS, CALL_COLUMNS
from lendlake.sinks.files import write_csv
from lendlake.sources.tables import read_applications, read_call_batch, read_call_table, read_topic


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/odd"


def test_daily_summary_and_report(spark, tables, scratch):
    apps = read_applications(spark, tables)
    write_csv(apps.select(*APPLICATION_COLUMNS), scratch + "/apps_csv")
    assert main(["daily-summary", scratch + "/apps_csv", scratch + "/daily"], spark) == 0
    assert _same(spark.read.parquet(scratch + "/daily"), applications.daily_region_summary(apps))
    assert main(["report", "approval_rate_by_region", tables, scratch + "/by_region"], spark) == 0
    assert _same(spark.read.parquet(scratch + "/by_region"), applications.approval_rate_by_region(apps))
    with pytest.raises(SystemExit):
        main(["report", "read_topic", tables, scratch + "/x"], spark)


def test_flatten_batch_and_stream(spark, tables, scratch):
    records = read_topic(spark, tables).where(F.col("value").isNotNull())
    records.select(F.col("value").cast("string").alias("value")).write.text(scratch + "/lines")
    expected = messages.flatten_loan_messages(records)
    assert main(["flatten", scratch + "/lines", scratch + "/flat"], spark) == 0
    assert _same(spark.read.parquet(scratch + "/flat"), expected)
    args = ["stream-flatten", scratch + "/stream_out", scratch + "/ckpt", "--json-dir", scratch + "/lines", "--once"]
    assert main(args, spark) == 0 and main(args, spark) == 0
    assert _same(spark.read.parquet(scratch + "/stream_out"), expected)


def test_call_table_commands(spark, tables, scratch):
    write_csv(read_call_batch(spark, tables).select(*CALL_COLUMNS), scratch + "/batch_csv")
    table = scratch + "/calls"
    calls_table.create_calls_table(spark, table, read_call_table(spark, tables))
    assert main(["import-calls", scratch + "/batch_csv", table, scratch + "/q"], spark) == 0
    imported = calls_table.read_calls_table(spark, table).cache()
    assert imported.count() > read_call_table(spark, tables).count()
    assert main(["snapshot-calls", table, scratch + "/snap"], spark) == 0
    assert _same(spark.read.parquet(scratch + "/snap"), imported)
    assert main(["upsert-calls", scratch + "/batch_csv", table, scratch + "/q2"], spark) == 0
    assert calls_table.read_calls_table(spark, table).select("call_id").distinct().count() >= imported.count()
