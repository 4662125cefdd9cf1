"""Calls credited with applications: a few made-up rows with known answers, and the shuffles of the plan."""

from __future__ import annotations

import re
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from lendlake.operators.application_history import application_latest_status
from lendlake.schemas import APPLICATION_COLUMNS
from lendlake.sources.tables import read_applications

NOON = datetime(2026, 5, 31, 12)


def _apps(spark, rows):
    kinds = "application_id string, customer_id string, event_time timestamp_ntz, decision_status string, approved_amount int"
    given = spark.createDataFrame(rows, kinds)
    return given.select(*[F.col(c) if c in given.columns else F.lit(None).cast("string").alias(c) for c in APPLICATION_COLUMNS])


def test_latest_amount_needs_few_columns(spark, data_root):
    apps = read_applications(spark, f"{data_root}/odd")
    few = application_latest_status(apps.select("application_id", "event_time", "decision_status", "approved_amount"))
    assert few.columns == ["application_id", "event_time", "decision_status", "approved_amount", "n_events"]
    whole = application_latest_status(apps).select(few.columns)
    assert not whole.isEmpty() and whole.exceptAll(few).isEmpty() and few.exceptAll(whole).isEmpty()
