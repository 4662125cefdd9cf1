"""Physical plans: shuffles, column pruning, no Python, and each payload parsed once."""

from __future__ import annotations

import re

import pytest

from lendlake.operators import applications, calls, messages, topic_reports
from lendlake.plans import from_tables as q
from lendlake.sources.tables import read_applications, read_call_table, read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def _exchanges(plan: str) -> int:
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|SinglePartition|RoundRobin)", plan))


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


def test_daily_summary_one_shuffle_and_pruned_scan(spark, tables):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(applications.daily_region_summary(read_applications(spark, tables)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert _exchanges(plan) == 1
    assert "partial_count" in plan or "partial_sum" in plan
    scanned = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    assert sorted(f.split("#")[0] for f in scanned.split(",")) == sorted(
        ["application_id", "event_time", "region_code", "requested_amount", "approved_amount"])


def test_flatten_has_no_shuffle(spark, tables):
    records = read_table(spark, tables, "loan_topic")
    assert _exchanges(_plan(messages.flatten_loan_messages(records))) == 0


@pytest.mark.parametrize("report", [
    messages.approved_with_open_documents, messages.missing_verified_passport, messages.flatten_loan_messages,
    topic_reports.late_messages, topic_reports.loan_amount_histogram,
])
def test_payload_parsed_once(spark, tables, report):
    plan = _optimized(report(read_table(spark, tables, "loan_topic")))
    assert plan.count("from_json") == 1 and "json_object_keys" not in plan, plan


def test_percentiles_reuse_the_counts_of_one_parse(spark, tables):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(topic_reports.message_arrival_delay(read_table(spark, tables, "loan_topic")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("from_json") == 1 and "ReusedExchange" in plan


def test_parse_errors_parse_once(spark, tables):
    plan = _optimized(messages.messages_parse_errors(read_table(spark, tables, "loan_topic")))
    assert plan.count("parseJson") == 1 and "from_json" not in plan


def test_hot_client_sequences_use_buckets(spark, tables):
    plan = _plan(calls.call_gaps_per_client(read_call_table(spark, tables)))
    # Raw calls are windowed per (client, bucket); a window per client alone runs over one
    # aggregated row per bucket.
    windows = re.findall(r"Window \[.*?\], \[([^\]]*)\]", plan)
    assert any("client_id" in w and "_bucket" in w for w in windows)


def test_no_python_in_any_report(spark, tables):
    names = [n for n in dir(q) if not n.startswith("_") and callable(getattr(q, n))]
    skip = {"new_run_dir", "read_written_csv", "read_applications", "read_call_batch", "read_call_table",
            "read_topic", "table_path", "DataFrame", "SparkSession"}
    checked = 0
    for name in names:
        if name in skip or name.startswith("stream_") or name in ("late_message_report",):
            continue
        fn = getattr(q, name)
        if getattr(fn, "__module__", "") != q.__name__:
            continue
        plan = _plan(fn(spark, tables))
        assert "EvalPython" not in plan and "InPandas" not in plan, name
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
        checked += 1
    assert checked > 60


def test_canonical_summary_keeps_one_shuffle(spark, tables):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(applications.daily_region_summary_canonical(read_applications(spark, tables)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert _exchanges(plan) == 1
