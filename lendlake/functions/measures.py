"""Measures shared by the application summaries and dashboards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendlake.schemas import CREDIT_SCORE_MAX, CREDIT_SCORE_MIN


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Unrounded true division; null when either side is null or the denominator is 0."""
    den = _col(denominator)
    return F.when(den != 0, F.try_divide(_col(numerator).cast("double"), den.cast("double")))


def application_measures() -> list[Column]:
    """Counts and money totals of the daily application summary.

    total_applications counts non-null application_id; the sums skip nulls and
    are null when every amount is null.  approval_rate is money-weighted:
    approved money over requested money.
    """
    requested = F.sum(F.col("requested_amount").cast("bigint"))
    approved = F.sum(F.col("approved_amount").cast("bigint"))
    return [
        F.count("application_id").alias("total_applications"),
        requested.alias("total_requested"),
        approved.alias("total_approved"),
        ratio(approved, requested).alias("approval_rate"),
    ]


def score_band(score: str | Column = "credit_score", width: int = 50) -> Column:
    """Start of the credit-score band (floor to ``width``); null outside 300..850."""
    s = _col(score)
    in_range = s.between(CREDIT_SCORE_MIN, CREDIT_SCORE_MAX)
    return F.when(in_range, (F.floor(s / width) * width).cast("int"))


def amount_bin(amount: str | Column, width: int = 5000) -> Column:
    """Start of the [start, start + width) bin of an amount; floors negatives too."""
    return (F.floor(_col(amount) / width) * width).cast("bigint")


def decision_fields(decision: str | Column = "decision_status",
                    requested: str | Column = "requested_amount") -> tuple[Column, Column]:
    """(approved_amount, employee_review_flag) that a decision implies.

    The approved amount is the full request when the decision is approved,
    else 0; the review flag is true exactly for manual_review.
    """
    d, r = _col(decision), _col(requested)
    return F.when(d == "approved", r).otherwise(F.lit(0)).cast("int"), d == "manual_review"
