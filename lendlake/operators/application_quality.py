"""Data-quality checks on application rows: domains, decisions, reporting period."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.measures import decision_fields
from lendlake.schemas import (
    APPLICATION_COLUMNS, CHANNELS, CREDIT_SCORE_MAX, CREDIT_SCORE_MIN, DECISIONS,
    PRODUCT_TYPES, REGIONS, RISK_LEVELS, TERMS_MONTHS,
)


def _invalid_rules() -> dict[str, F.Column | None]:
    """Per column, a predicate that is true for a non-null value outside its domain."""
    c = F.col
    return {
        "application_id": ~c("application_id").rlike(r"^app_[0-9]{8}_[0-9]{4,}\z"),
        "event_time": None,
        "customer_id": ~c("customer_id").rlike(r"^cust_[0-9]{9}\z"),
        "region_code": ~c("region_code").isin(*REGIONS),
        "product_type": ~c("product_type").isin(*PRODUCT_TYPES),
        "requested_amount": c("requested_amount") <= 0,
        "term_months": ~c("term_months").isin(*TERMS_MONTHS),
        "credit_score": ~c("credit_score").between(CREDIT_SCORE_MIN, CREDIT_SCORE_MAX),
        "risk_level": ~c("risk_level").isin(*RISK_LEVELS),
        "decision_status": ~c("decision_status").isin(*DECISIONS),
        "approved_amount": c("requested_amount").isNull()
        | ~c("approved_amount").between(F.lit(0), c("requested_amount")),
        "channel": ~c("channel").isin(*CHANNELS),
        "employee_review_flag": None,
        "processing_time_sec": c("processing_time_sec") < 0,
    }


def applications_quality_report(apps: DataFrame) -> DataFrame:
    """Per column: row count, nulls and non-null values outside the documented domain.

    One pass: a single global aggregate with two counters per column, then
    an unpivot to 14 rows.
    """
    rules = _invalid_rules()
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for name in APPLICATION_COLUMNS:
        aggs.append(F.count_if(F.col(name).isNull()).alias(f"null__{name}"))
        rule = rules[name]
        invalid = F.count_if(F.col(name).isNotNull() & rule) if rule is not None else F.lit(0).cast("bigint")
        aggs.append(invalid.alias(f"bad__{name}"))
    totals = apps.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(f"null__{name}").alias("n_null"),
                 F.col(f"bad__{name}").alias("n_invalid"))
        for name in APPLICATION_COLUMNS])
    return (totals.select("n_rows", F.explode(rows).alias("r"))
            .select("r.column_name", "n_rows", "r.n_null", "r.n_invalid"))


def applications_decision_check(apps: DataFrame) -> DataFrame:
    """Rows whose approved amount or review flag disagrees with the decision.

    Expected: approved_amount equals the request when approved, else 0; the
    review flag is true exactly for manual_review.  Nulls compare null-safely;
    rows without a decision are not checked.
    """
    expected_amount, expected_flag = decision_fields()
    checked = apps.where(F.col("decision_status").isNotNull()).select(
        "application_id", "event_time", "decision_status", "requested_amount",
        "approved_amount", "employee_review_flag",
        expected_amount.alias("expected_approved_amount"),
        expected_flag.alias("expected_review_flag"))
    return checked.where(
        ~F.col("approved_amount").eqNullSafe(F.col("expected_approved_amount"))
        | ~F.col("employee_review_flag").eqNullSafe(F.col("expected_review_flag")))


APPLICATIONS_DECISION_CHECK_SQL = """
SELECT * FROM (
  SELECT application_id, event_time, decision_status, requested_amount, approved_amount,
         employee_review_flag,
         CAST(CASE WHEN decision_status = 'approved' THEN requested_amount ELSE 0 END AS INTEGER)
           AS expected_approved_amount,
         decision_status = 'manual_review' AS expected_review_flag
  FROM loan_applications WHERE decision_status IS NOT NULL)
WHERE approved_amount IS DISTINCT FROM expected_approved_amount
   OR employee_review_flag IS DISTINCT FROM expected_review_flag
"""


def applications_out_of_period(apps: DataFrame, month_start: dt.date = dt.date(2026, 5, 1)) -> DataFrame:
    """Rows outside the reporting month [month_start, next month start) or without a time."""
    start = dt.datetime(month_start.year, month_start.month, 1)
    end = dt.datetime(start.year + (start.month == 12), start.month % 12 + 1, 1)
    t = F.col("event_time")
    lo = F.lit(start.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    hi = F.lit(end.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    reason = (F.when(t.isNull(), "missing_time").when(t < lo, "before_period")
              .when(t >= hi, "after_period"))
    return (apps.select("application_id", "event_time", "customer_id", "decision_status",
                        reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


APPLICATIONS_OUT_OF_PERIOD_SQL = """
SELECT * FROM (
  SELECT application_id, event_time, customer_id, decision_status,
         CASE WHEN event_time IS NULL THEN 'missing_time'
              WHEN event_time < TIMESTAMP '2026-05-01 00:00:00' THEN 'before_period'
              WHEN event_time >= TIMESTAMP '2026-06-01 00:00:00' THEN 'after_period' END AS reason
  FROM loan_applications)
WHERE reason IS NOT NULL
"""


def sample_applications_by_region(apps: DataFrame, fraction: float = 0.01, seed: int = 20260501) -> DataFrame:
    """Stratified Bernoulli sample: every row kept independently with probability ``fraction``.

    Independent per-row draws give each region (null included) its own
    binomial sample of about ``fraction`` of its rows, with no need to know
    the strata in advance and no shuffle.  A row's draw is a hash of the seed,
    its file and its place there, so the same seed over the same files gives
    the same sample however they are split.  ``apps`` must be read from files.
    """
    place = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    return apps.where(F.pmod(place, F.lit(1 << 30)) < int(fraction * (1 << 30))).select(*APPLICATION_COLUMNS)


_QUALITY_INVALID_SQL = {
    "application_id": "NOT regexp_full_match(application_id, 'app_[0-9]{8}_[0-9]{4,}')",
    "event_time": None,
    "customer_id": "NOT regexp_full_match(customer_id, 'cust_[0-9]{9}')",
    "region_code": "region_code NOT IN ('DE-NW', 'DE-BY', 'DE-BW', 'DE-HE', 'DE-SN')",
    "product_type": "product_type NOT IN ('cash_loan', 'mortgage', 'credit_card', 'auto_loan')",
    "requested_amount": "requested_amount <= 0",
    "term_months": "term_months NOT IN (12, 24, 36, 48, 60)",
    "credit_score": "credit_score NOT BETWEEN 300 AND 850",
    "risk_level": "risk_level NOT IN ('low', 'medium', 'high')",
    "decision_status": "decision_status NOT IN ('approved', 'rejected', 'manual_review', 'pending')",
    "approved_amount": "(requested_amount IS NULL OR approved_amount NOT BETWEEN 0 AND requested_amount)",
    "channel": "channel NOT IN ('mobile', 'web', 'branch', 'call_center')",
    "employee_review_flag": None,
    "processing_time_sec": "processing_time_sec < 0",
}

APPLICATIONS_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    + (f"COUNT(*) FILTER (WHERE {c} IS NOT NULL AND {rule})" if rule else "CAST(0 AS BIGINT)")
    + " AS n_invalid FROM loan_applications"
    for c, rule in _QUALITY_INVALID_SQL.items())
