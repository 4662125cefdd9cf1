"""What a customer had been granted before each application: made-up rows with known answers, and the plan's shuffles."""

from __future__ import annotations

import re
from datetime import datetime, timedelta

from lendlake.operators.application_history import customer_exposure_at_application
from lendlake.sources.tables import read_applications

NOON = datetime(2026, 5, 1, 12)


def test_exposure_of_odd_rows(spark):
    at = lambda minutes: NOON + timedelta(minutes=minutes)
    apps = spark.createDataFrame([
        ("u", "p1", at(0), "approved", 10), ("u", "p1", at(0), "approved", 10), ("u", "p1", at(0), "approved", 20),
        ("u", "p1", at(1), "approved", 1000),  # later approvals change nothing
        ("u", "p2", at(0), "pending", None), ("u", "p2", at(90), "approved", 40),  # granted after it was filed
        ("u", "p3", at(30), "approved", None), ("u", "p3", at(60), "Approved", 1000),  # never granted
        ("u", "p4", at(90), "approved", 0),  # not after the grant of p2, but at its time
        ("u", "p5", at(3000), "rejected", 1000), ("v", "p5", at(3000), "approved", 80), ("v", "p1", at(-3000), "pending", None),
        (None, "p6", at(0), "approved", 1000), ("u", None, at(0), "approved", 1000), ("u", "p7", None, "approved", 1000),
    ], "customer_id string, application_id string, event_time timestamp_ntz, decision_status string, approved_amount int")
    assert {tuple(r) for r in customer_exposure_at_application(apps).collect()} == {
        ("u", "p1", at(0), 0, 0), ("u", "p2", at(0), 0, 0), ("u", "p3", at(30), 1, 20), ("u", "p4", at(90), 1, 20),
        ("u", "p5", at(3000), 3, 60), ("v", "p5", at(3000), 0, 0), ("v", "p1", at(-3000), 0, 0)}
    assert customer_exposure_at_application(apps.limit(0)).count() == 0


def test_applications_are_grouped_once(spark, data_root):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = customer_exposure_at_application(read_applications(spark, f"{data_root}/sf0.001"))
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(re.findall(r"- Exchange hashpartitioning\(customer_id#\d+, application_id#\d+", plan)) == 1
