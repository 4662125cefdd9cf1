"""Reports over loan messages: dashboard tables, arrival delays and daily volumes.

Message-level reports count each record once, before documents are
expanded (a loan with three documents is one loan); redeliveries count
again.  Document-level reports run on the flat rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.measures import amount_bin, ratio
from lendlake.functions.timefmt import message_date, parse_message_time
from lendlake.operators.messages import flatten_loan_messages, parse_records
from lendlake.operators.value_summary import value_summary


def _loans(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per record with amount, score, region, decision and submission text."""
    return parse_records(records, keep=keep).select(
        *keep,
        F.col("msg.application_id").alias("application_id"),
        F.col("msg.loan.amount").alias("amount"),
        F.col("msg.scoring.score").alias("score"),
        F.col("msg.customer.region").alias("region_code"),
        F.col("msg.decision_status").alias("decision_status"),
        F.col("msg.submitted_at").alias("submitted_at"))


def loan_amount_histogram(records: DataFrame, width: int = 5000) -> DataFrame:
    """Loans per amount bin [bin_start, bin_start + width); null amounts left out."""
    start = amount_bin("amount", width)
    return (_loans(records).where(F.col("amount").isNotNull())
            .groupBy(start.alias("bin_start"))
            .agg(F.count(F.lit(1)).alias("n_loans"))
            .select("bin_start", (F.col("bin_start") + width).alias("bin_end"), "n_loans"))


def credit_score_by_amount(records: DataFrame, width: int = 5000) -> DataFrame:
    """Credit-score count, mean, min and max per amount bin, one observation per loan."""
    return (_loans(records).where(F.col("amount").isNotNull())
            .groupBy(amount_bin("amount", width).alias("bin_start"))
            .agg(F.count(F.lit(1)).alias("n_loans"),
                 F.avg("score").alias("avg_score"),
                 F.min("score").alias("min_score"),
                 F.max("score").alias("max_score")))


def credit_score_amount_trend(records: DataFrame) -> DataFrame:
    """Least-squares line score = intercept + slope * amount and the Pearson correlation.

    Over loans with both values.  Built from population moments so that a
    constant variable gives null rather than a division error; slope and
    intercept come from ``regr_slope``/``regr_intercept``, which are null
    when amount has no variance.  One global aggregate (partial + final).
    """
    obs = _loans(records).where(F.col("amount").isNotNull() & F.col("score").isNotNull())
    x = F.col("amount").cast("double")
    y = F.col("score").cast("double")
    return obs.agg(
        F.count(F.lit(1)).alias("n_loans"),
        ratio(F.covar_pop(y, x), F.stddev_pop(x) * F.stddev_pop(y)).alias("correlation"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"))


def document_verification_status(records: DataFrame) -> DataFrame:
    """Documents per type and status with each status's share within its type."""
    flat = flatten_loan_messages(records)
    docs = flat.where(F.col("document_type").isNotNull() | F.col("document_status").isNotNull())
    return (docs.groupBy("document_type", "document_status")
            .agg(F.count(F.lit(1)).alias("n_documents"))
            .withColumn("share", ratio(F.col("n_documents"),
                                       F.sum("n_documents").over(Window.partitionBy("document_type")))))


def _delays(records: DataFrame) -> DataFrame:
    loans = _loans(records, keep=("partition", "offset", "timestamp"))
    submitted = parse_message_time(F.col("submitted_at"))
    return (loans.withColumn("_submitted", submitted)
            .where(F.col("_submitted").isNotNull())
            .withColumn("delay_sec", F.unix_seconds("timestamp") - F.unix_seconds("_submitted")))


def message_arrival_delay(records: DataFrame) -> DataFrame:
    """Exact delay percentiles (submission to arrival on the topic) per region."""
    found = value_summary(_delays(records), "region_code", "delay_sec", {"p50_sec": 0.5, "p90_sec": 0.9, "p99_sec": 0.99})
    return found.select("region_code", F.col("n_rows").alias("n_records"), "p50_sec", "p90_sec", "p99_sec",
                        F.col("highest").alias("max_sec"))


def late_messages(records: DataFrame, threshold_sec: int = 3600) -> DataFrame:
    """Records that reached the topic more than ``threshold_sec`` after submission.

    A stateless filter, so the same function runs on a stream.
    """
    exact = F.unix_micros("timestamp") - F.unix_micros("_submitted")
    return (_delays(records).where(exact > threshold_sec * 1_000_000)
            .select("partition", "offset", "application_id", "submitted_at", "timestamp", "delay_sec"))


def messages_by_day_region(records: DataFrame) -> DataFrame:
    """Messages, requested volume and approvals per UTC submission day and region."""
    return (_loans(records)
            .groupBy(message_date(F.col("submitted_at")).alias("date"), F.col("region_code"))
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.sum(F.col("amount").cast("bigint")).alias("total_amount"),
                 F.count_if(F.col("decision_status") == "approved").alias("n_approved")))
