"""Summaries of loan applications by day, region, product, channel and band.

Every function takes the application rows (the 14 columns of
``loan_applications``) and returns a lazy DataFrame.  Grouping values are
taken exactly as given: case, spaces and spelling matter, and a null forms
its own group.  Every row counts, repeated rows and repeated ids included.

Each aggregation is a single hash aggregate with map-side partial
aggregation, so a hot group (one region, one broker account) is combined
on the executors before the shuffle.  Shares are computed over the already
aggregated rows, whose number is bounded by the distinct group values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.measures import application_measures, ratio, score_band
from lendlake.operators.value_summary import value_summary


def _share_over(n: str, *partition: str):
    """n divided by the total of n over the partition (of aggregated rows)."""
    return ratio(F.col(n), F.sum(n).over(Window.partitionBy(*partition)))


# ---------------------------------------------------------------- daily summary

def daily_region_summary(apps: DataFrame) -> DataFrame:
    """Applications, requested and approved money per calendar day and region.

    approval_rate is approved money over requested money (not a share of
    applications), unrounded, null when nothing was requested.  Plan: scan of
    five columns, partial aggregate, one exchange on (date, region), final
    aggregate.
    """
    return (apps.groupBy(F.to_date("event_time").alias("date"), F.col("region_code"))
            .agg(*application_measures()))


DAILY_REGION_SUMMARY_SQL = """
SELECT CAST(event_time AS DATE) AS date, region_code,
       COUNT(application_id) AS total_applications,
       CAST(SUM(requested_amount) AS BIGINT) AS total_requested,
       CAST(SUM(approved_amount) AS BIGINT) AS total_approved,
       CASE WHEN SUM(requested_amount) = 0 THEN NULL
            ELSE CAST(SUM(approved_amount) AS DOUBLE) / CAST(SUM(requested_amount) AS DOUBLE) END
         AS approval_rate
FROM loan_applications
GROUP BY 1, 2
"""


def applications_by_date_region(apps: DataFrame) -> DataFrame:
    """Applications (non-null ids) per day and region; days without rows are absent."""
    return (apps.groupBy(F.to_date("event_time").alias("date"), F.col("region_code"))
            .agg(F.count("application_id").alias("total_applications")))


APPLICATIONS_BY_DATE_REGION_SQL = """
SELECT CAST(event_time AS DATE) AS date, region_code, COUNT(application_id) AS total_applications
FROM loan_applications GROUP BY 1, 2
"""


def approval_rate_by_region(apps: DataFrame) -> DataFrame:
    """Money-weighted approval rate per region over the whole period (a ratio of sums)."""
    return apps.groupBy("region_code").agg(*application_measures())


APPROVAL_RATE_BY_REGION_SQL = """
SELECT region_code, COUNT(application_id) AS total_applications,
       CAST(SUM(requested_amount) AS BIGINT) AS total_requested,
       CAST(SUM(approved_amount) AS BIGINT) AS total_approved,
       CASE WHEN SUM(requested_amount) = 0 THEN NULL
            ELSE CAST(SUM(approved_amount) AS DOUBLE) / CAST(SUM(requested_amount) AS DOUBLE) END
         AS approval_rate
FROM loan_applications GROUP BY 1
"""


def monthly_region_summary(apps: DataFrame) -> DataFrame:
    """The daily measures per calendar month (first day of the month) and region."""
    month = F.trunc(F.to_date("event_time"), "month").alias("month")
    return apps.groupBy(month, F.col("region_code")).agg(*application_measures())


MONTHLY_REGION_SUMMARY_SQL = """
SELECT CAST(date_trunc('month', event_time) AS DATE) AS month, region_code,
       COUNT(application_id) AS total_applications,
       CAST(SUM(requested_amount) AS BIGINT) AS total_requested,
       CAST(SUM(approved_amount) AS BIGINT) AS total_approved,
       CASE WHEN SUM(requested_amount) = 0 THEN NULL
            ELSE CAST(SUM(approved_amount) AS DOUBLE) / CAST(SUM(requested_amount) AS DOUBLE) END
         AS approval_rate
FROM loan_applications GROUP BY 1, 2
"""

_ROLLUP_LEVELS = {0: "detail", 1: "date_region", 3: "date", 7: "all"}


def daily_summary_rollup(apps: DataFrame) -> DataFrame:
    """Daily measures per (date, region, product) with subtotals.

    Levels: detail (date, region, product), date_region, date and all.  One
    ROLLUP aggregate: Spark expands each row once per level before the
    partial aggregate, so the shuffle carries at most four partial rows per
    group and task.  Columns not grouped at a level are null; a null group
    value is told apart from a subtotal by the grouping id.
    """
    gid = F.col("_gid")
    level = F.when(gid == 0, _ROLLUP_LEVELS[0])
    for g in (1, 3, 7):
        level = level.when(gid == g, _ROLLUP_LEVELS[g])
    return (apps.withColumn("date", F.to_date("event_time"))
            .rollup("date", "region_code", "product_type")
            .agg(*application_measures(), F.grouping_id().alias("_gid"))
            .select(level.alias("level"), "date", "region_code", "product_type",
                    "total_applications", "total_requested", "total_approved", "approval_rate"))


DAILY_SUMMARY_ROLLUP_SQL = """
SELECT CASE GROUPING_ID(date, region_code, product_type)
         WHEN 0 THEN 'detail' WHEN 1 THEN 'date_region' WHEN 3 THEN 'date' ELSE 'all' END AS level,
       date, region_code, product_type,
       COUNT(application_id) AS total_applications,
       CAST(SUM(requested_amount) AS BIGINT) AS total_requested,
       CAST(SUM(approved_amount) AS BIGINT) AS total_approved,
       CASE WHEN SUM(requested_amount) = 0 THEN NULL
            ELSE CAST(SUM(approved_amount) AS DOUBLE) / CAST(SUM(requested_amount) AS DOUBLE) END
         AS approval_rate
FROM (SELECT *, CAST(event_time AS DATE) AS date FROM loan_applications)
GROUP BY ROLLUP (date, region_code, product_type)
"""


# ---------------------------------------------------------------- approval views

def approval_rate_by_channel(apps: DataFrame) -> DataFrame:
    """Volumes, money-weighted approval rate and share of decided rows approved per channel."""
    requested = F.sum(F.col("requested_amount").cast("bigint"))
    approved = F.sum(F.col("approved_amount").cast("bigint"))
    n_approved = F.count_if(F.col("decision_status") == "approved")
    n_decided = F.count("decision_status")
    return (apps.groupBy("channel")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 requested.alias("total_requested"),
                 approved.alias("total_approved"),
                 ratio(approved, requested).alias("approval_rate"),
                 n_approved.alias("n_approved"),
                 n_decided.alias("n_decided"),
                 ratio(n_approved, n_decided).alias("approved_share")))


APPROVAL_RATE_BY_CHANNEL_SQL = """
SELECT channel, COUNT(*) AS n_rows,
       CAST(SUM(requested_amount) AS BIGINT) AS total_requested,
       CAST(SUM(approved_amount) AS BIGINT) AS total_approved,
       CASE WHEN SUM(requested_amount) = 0 THEN NULL
            ELSE CAST(SUM(approved_amount) AS DOUBLE) / CAST(SUM(requested_amount) AS DOUBLE) END
         AS approval_rate,
       COUNT(*) FILTER (WHERE decision_status = 'approved') AS n_approved,
       COUNT(decision_status) AS n_decided,
       CASE WHEN COUNT(decision_status) = 0 THEN NULL
            ELSE COUNT(*) FILTER (WHERE decision_status = 'approved') / COUNT(decision_status) END
         AS approved_share
FROM loan_applications GROUP BY 1
"""


def approval_rate_by_product_term(apps: DataFrame) -> DataFrame:
    """Money-weighted approval rate and request volume per product and term."""
    requested = F.sum(F.col("requested_amount").cast("bigint"))
    approved = F.sum(F.col("approved_amount").cast("bigint"))
    return (apps.groupBy("product_type", "term_months")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 requested.alias("total_requested"),
                 approved.alias("total_approved"),
                 ratio(approved, requested).alias("approval_rate"),
                 F.avg("requested_amount").alias("avg_requested")))


APPROVAL_RATE_BY_PRODUCT_TERM_SQL = """
SELECT product_type, term_months, COUNT(*) AS n_rows,
       CAST(SUM(requested_amount) AS BIGINT) AS total_requested,
       CAST(SUM(approved_amount) AS BIGINT) AS total_approved,
       CASE WHEN SUM(requested_amount) = 0 THEN NULL
            ELSE CAST(SUM(approved_amount) AS DOUBLE) / CAST(SUM(requested_amount) AS DOUBLE) END
         AS approval_rate,
       AVG(requested_amount) AS avg_requested
FROM loan_applications GROUP BY 1, 2
"""


def decision_mix_by_region(apps: DataFrame) -> DataFrame:
    """Share of each decision status among a region's rows."""
    return (apps.groupBy("region_code", "decision_status")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .withColumn("share", _share_over("n_rows", "region_code")))


DECISION_MIX_BY_REGION_SQL = """
SELECT region_code, decision_status, COUNT(*) AS n_rows,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY region_code) AS share
FROM loan_applications GROUP BY 1, 2
"""


def credit_score_band_approval(apps: DataFrame) -> DataFrame:
    """Approved share of decided rows per 50-point credit-score band (null band outside 300..850)."""
    n_approved = F.count_if(F.col("decision_status") == "approved")
    n_decided = F.count("decision_status")
    return (apps.groupBy(score_band("credit_score").alias("band_start"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 n_decided.alias("n_decided"),
                 n_approved.alias("n_approved"),
                 ratio(n_approved, n_decided).alias("approved_share")))


_BAND_SQL = ("CASE WHEN credit_score BETWEEN 300 AND 850 "
             "THEN CAST(FLOOR(credit_score / 50) * 50 AS INTEGER) END")

CREDIT_SCORE_BAND_APPROVAL_SQL = f"""
SELECT {_BAND_SQL} AS band_start, COUNT(*) AS n_rows,
       COUNT(decision_status) AS n_decided,
       COUNT(*) FILTER (WHERE decision_status = 'approved') AS n_approved,
       CASE WHEN COUNT(decision_status) = 0 THEN NULL
            ELSE COUNT(*) FILTER (WHERE decision_status = 'approved') / COUNT(decision_status) END
         AS approved_share
FROM loan_applications GROUP BY 1
"""


def risk_level_by_score_band(apps: DataFrame) -> DataFrame:
    """Cross-tabulation of stated risk level against credit-score band, with in-band shares."""
    return (apps.groupBy(score_band("credit_score").alias("band_start"), F.col("risk_level"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .withColumn("share", _share_over("n_rows", "band_start")))


RISK_LEVEL_BY_SCORE_BAND_SQL = f"""
SELECT {_BAND_SQL} AS band_start, risk_level, COUNT(*) AS n_rows,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY {_BAND_SQL}) AS share
FROM loan_applications GROUP BY 1, 2
"""


def risk_level_distribution(apps: DataFrame) -> DataFrame:
    """Rows per risk level and their share of the table (shares add up to 1)."""
    return (apps.groupBy("risk_level")
            .agg(F.count(F.lit(1)).alias("n_applications"))
            .withColumn("share", _share_over("n_applications")))


RISK_LEVEL_DISTRIBUTION_SQL = """
SELECT risk_level, COUNT(*) AS n_applications, COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM loan_applications GROUP BY 1
"""


# ---------------------------------------------------------------- time profiles

def processing_time_by_channel(apps: DataFrame) -> DataFrame:
    """Exact processing-time statistics per channel: count, mean, median, p90, max."""
    found = value_summary(apps, "channel", "processing_time_sec", {"median_sec": 0.5, "p90_sec": 0.9})
    return found.select("channel", F.col("n_values").alias("n_timed"), ratio("total", "n_values").alias("avg_sec"),
                        "median_sec", "p90_sec", F.col("highest").alias("max_sec"))


PROCESSING_TIME_BY_CHANNEL_SQL = """
SELECT channel, COUNT(processing_time_sec) AS n_timed, AVG(processing_time_sec) AS avg_sec,
       quantile_cont(processing_time_sec, 0.5) AS median_sec,
       quantile_cont(processing_time_sec, 0.9) AS p90_sec,
       MAX(processing_time_sec) AS max_sec
FROM loan_applications GROUP BY 1
"""


def hourly_application_profile(apps: DataFrame) -> DataFrame:
    """Rows per hour of day over the whole period and each hour's share of timed rows."""
    return (apps.where(F.col("event_time").isNotNull())
            .groupBy(F.hour("event_time").alias("hour_of_day"))
            .agg(F.count("application_id").alias("n_applications"),
                 F.count(F.lit(1)).alias("n_rows"))
            .withColumn("share", _share_over("n_rows")))


HOURLY_APPLICATION_PROFILE_SQL = """
SELECT CAST(EXTRACT(hour FROM event_time) AS INTEGER) AS hour_of_day,
       COUNT(application_id) AS n_applications, COUNT(*) AS n_rows,
       COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM loan_applications WHERE event_time IS NOT NULL GROUP BY 1
"""


# ---------------------------------------------------------------- customers

def distinct_customers_by_region_day(apps: DataFrame) -> DataFrame:
    """Exact distinct customers and rows per day and region.

    Spark plans the distinct count as two aggregates: first on
    (date, region, customer), then on (date, region), so a hot customer is
    collapsed to one row per group before the second shuffle.
    """
    return (apps.groupBy(F.to_date("event_time").alias("date"), F.col("region_code"))
            .agg(F.countDistinct("customer_id").alias("n_customers"),
                 F.count(F.lit(1)).alias("n_rows")))


DISTINCT_CUSTOMERS_BY_REGION_DAY_SQL = """
SELECT CAST(event_time AS DATE) AS date, region_code,
       COUNT(DISTINCT customer_id) AS n_customers, COUNT(*) AS n_rows
FROM loan_applications GROUP BY 1, 2
"""


def repeat_applicants(apps: DataFrame) -> DataFrame:
    """Customers with two or more distinct applications, with first and last event times."""
    rows = apps.where(F.col("customer_id").isNotNull() & F.col("application_id").isNotNull())
    return (rows.groupBy("customer_id")
            .agg(F.countDistinct("application_id").alias("n_applications"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.min("event_time").alias("first_event"),
                 F.max("event_time").alias("last_event"))
            .where(F.col("n_applications") >= 2))


REPEAT_APPLICANTS_SQL = """
SELECT customer_id, COUNT(DISTINCT application_id) AS n_applications, COUNT(*) AS n_rows,
       MIN(event_time) AS first_event, MAX(event_time) AS last_event
FROM loan_applications
WHERE customer_id IS NOT NULL AND application_id IS NOT NULL
GROUP BY 1 HAVING COUNT(DISTINCT application_id) >= 2
"""


def top_customers_by_applications(apps: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customers with the most distinct applications, ranked 1..k.

    Ties go to the smaller customer_id (code-point order).  The limit is the
    report itself: Spark keeps a top-k per task and merges k rows per task.
    """
    per_customer = (apps.where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.countDistinct("application_id").alias("n_applications"),
                         F.sum(F.col("requested_amount").cast("bigint")).alias("total_requested")))
    order = [F.col("n_applications").desc(), F.col("customer_id").asc()]
    top = per_customer.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "customer_id", "n_applications", "total_requested")


TOP_CUSTOMERS_BY_APPLICATIONS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY n_applications DESC, customer_id) AS INTEGER) AS rank,
       customer_id, n_applications, total_requested
FROM (SELECT customer_id, COUNT(DISTINCT application_id) AS n_applications,
             CAST(SUM(requested_amount) AS BIGINT) AS total_requested
      FROM loan_applications WHERE customer_id IS NOT NULL GROUP BY 1)
ORDER BY n_applications DESC, customer_id LIMIT 20
"""


# ---------------------------------------------------------------- canonical regions

def daily_region_summary_canonical(apps: DataFrame) -> DataFrame:
    """The daily summary with regions folded to their canonical codes.

    Spellings of one region (case, padding, a missing dash, look-alike
    letters, state names) count together under its code; rows whose region
    names none of the five regions form the null region.  Same measures as
    ``daily_region_summary``; the canonical code is a column expression, so
    the plan is still one partial aggregate, one shuffle and one final
    aggregate.
    """
    from lendlake.functions.regions import canonical_region
    return (apps.groupBy(F.to_date("event_time").alias("date"),
                         canonical_region("region_code").alias("region_code"))
            .agg(*application_measures()))


def _daily_region_summary_canonical_sql() -> str:
    from lendlake.functions.regions import canonical_region_sql
    return f"""
SELECT CAST(event_time AS DATE) AS date, {canonical_region_sql("region_code")} AS region_code,
       COUNT(application_id) AS total_applications,
       CAST(SUM(requested_amount) AS BIGINT) AS total_requested,
       CAST(SUM(approved_amount) AS BIGINT) AS total_approved,
       CASE WHEN SUM(requested_amount) = 0 THEN NULL
            ELSE CAST(SUM(approved_amount) AS DOUBLE) / CAST(SUM(requested_amount) AS DOUBLE) END
         AS approval_rate
FROM loan_applications
GROUP BY 1, 2
"""


DAILY_REGION_SUMMARY_CANONICAL_SQL = _daily_region_summary_canonical_sql()
