"""Application state over time: latest status, backlog, duplicates and running series.

Per-application and per-customer work is done with aggregates (``max`` of a
struct ordered by the tie-break rule) rather than windows over raw rows, so
a hot key is combined map-side and never has to fit in one task.  Windows
run only over already-aggregated rows: one row per (region, date), whose
number is bounded by regions times days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.measures import ratio
from lendlake.functions.timefmt import ntz_epoch_micros as ntz_micros, ntz_epoch_seconds as ntz_seconds
from lendlake.operators.applications import daily_region_summary
from lendlake.operators.value_summary import value_summary
from lendlake.schemas import APPLICATION_COLUMNS

# Tie-break order for "the latest row of an application": greatest event_time,
# then decision_status, then approved_amount, then the other columns in table
# order.  Struct comparison puts nulls lowest and compares text by code point.
_LATEST_ORDER = ("event_time", "decision_status", "approved_amount") + tuple(
    c for c in APPLICATION_COLUMNS
    if c not in ("application_id", "event_time", "decision_status", "approved_amount"))


def _latest_struct(columns: list[str] | tuple[str, ...] = _LATEST_ORDER) -> F.Column:
    return F.max(F.struct(*[F.col(c) for c in _LATEST_ORDER if c in columns]))


def application_latest_status(apps: DataFrame) -> DataFrame:
    """Each application's most recent event row plus its number of events (n_events).

    ``apps`` may leave out columns from the end of the tie-break order; the others come out the same.
    """
    latest = (apps.where(F.col("application_id").isNotNull())
              .groupBy("application_id")
              .agg(_latest_struct(apps.columns).alias("_row"), F.count(F.lit(1)).alias("n_events")))
    cols = [F.col("application_id")] + [F.col(f"_row.{c}").alias(c) for c in APPLICATION_COLUMNS[1:] if c in apps.columns]
    return latest.select(*cols, "n_events")


APPLICATION_LATEST_STATUS_SQL = """
SELECT application_id, event_time, customer_id, region_code, product_type, requested_amount,
       term_months, credit_score, risk_level, decision_status, approved_amount, channel,
       employee_review_flag, processing_time_sec, n_events
FROM (SELECT *, COUNT(*) OVER (PARTITION BY application_id) AS n_events,
             ROW_NUMBER() OVER (PARTITION BY application_id ORDER BY
               event_time DESC NULLS LAST, decision_status DESC NULLS LAST,
               approved_amount DESC NULLS LAST, customer_id DESC NULLS LAST,
               region_code DESC NULLS LAST, product_type DESC NULLS LAST,
               requested_amount DESC NULLS LAST, term_months DESC NULLS LAST,
               credit_score DESC NULLS LAST, risk_level DESC NULLS LAST, channel DESC NULLS LAST,
               employee_review_flag DESC NULLS LAST, processing_time_sec DESC NULLS LAST) AS rn
      FROM loan_applications WHERE application_id IS NOT NULL)
WHERE rn = 1
"""


def review_backlog_by_day(apps: DataFrame) -> DataFrame:
    """Applications in manual_review or pending at the end of each day.

    An application's state at the end of day D is its latest row on or
    before D.  Instead of materializing every (application, day) pair, each
    application contributes +1 on the day it enters an open state and -1 on
    the day its next state change takes effect; a running sum of the per-day
    deltas over the calendar gives the backlog.  Windows over rows are per
    application (a handful of rows each); the calendar is one row per day.
    """
    rows = apps.where(F.col("application_id").isNotNull() & F.col("event_time").isNotNull())
    day_state = (rows.groupBy("application_id", F.to_date("event_time").alias("date"))
                 .agg(_latest_struct().alias("_row"))
                 .select("application_id", "date", F.col("_row.decision_status").alias("status")))
    by_app = Window.partitionBy("application_id").orderBy("date")
    spans = day_state.withColumn("until", F.lead("date").over(by_app))
    deltas = spans.select(
        F.explode(F.array(
            F.struct(F.col("date").alias("date"), F.col("status"), F.lit(1).alias("d")),
            F.struct(F.col("until").alias("date"), F.col("status"), F.lit(-1).alias("d")),
        )).alias("e")).select("e.*").where(F.col("date").isNotNull())
    per_day = (deltas.groupBy("date")
               .agg(F.sum(F.when(F.col("status") == "manual_review", F.col("d")).otherwise(0))
                    .alias("d_review"),
                    F.sum(F.when(F.col("status") == "pending", F.col("d")).otherwise(0))
                    .alias("d_pending")))
    bounds = rows.agg(F.to_date(F.min("event_time")).alias("lo"), F.to_date(F.max("event_time")).alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (calendar.join(per_day, "date", "left")
            .select("date",
                    F.sum(F.coalesce("d_review", F.lit(0))).over(running).cast("bigint")
                    .alias("n_manual_review"),
                    F.sum(F.coalesce("d_pending", F.lit(0))).over(running).cast("bigint")
                    .alias("n_pending")))


_LATEST_ORDER_SQL = """
event_time DESC NULLS LAST, decision_status DESC NULLS LAST,
approved_amount DESC NULLS LAST, customer_id DESC NULLS LAST,
region_code DESC NULLS LAST, product_type DESC NULLS LAST,
requested_amount DESC NULLS LAST, term_months DESC NULLS LAST,
credit_score DESC NULLS LAST, risk_level DESC NULLS LAST, channel DESC NULLS LAST,
employee_review_flag DESC NULLS LAST, processing_time_sec DESC NULLS LAST"""

# The state of every application at the end of every day, taken literally: all
# (day, row) pairs with the row on or before the day, ranked per day and application.
REVIEW_BACKLOG_BY_DAY_SQL = f"""
WITH r AS (SELECT * FROM loan_applications WHERE application_id IS NOT NULL AND event_time IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(CAST(MIN(event_time) AS DATE), CAST(MAX(event_time) AS DATE),
                                            INTERVAL 1 DAY)) AS DATE) AS date FROM r),
state AS (SELECT d.date, r.decision_status,
                 ROW_NUMBER() OVER (PARTITION BY d.date, r.application_id ORDER BY {_LATEST_ORDER_SQL}) AS rn
          FROM days d JOIN r ON CAST(r.event_time AS DATE) <= d.date)
SELECT days.date,
       COUNT(*) FILTER (WHERE s.rn = 1 AND s.decision_status = 'manual_review') AS n_manual_review,
       COUNT(*) FILTER (WHERE s.rn = 1 AND s.decision_status = 'pending') AS n_pending
FROM days LEFT JOIN state s ON s.date = days.date
GROUP BY days.date
"""


def applications_exact_duplicates(apps: DataFrame) -> DataFrame:
    """Sets of two or more rows equal in all 14 columns (null equals null), with their size."""
    return (apps.groupBy(*APPLICATION_COLUMNS)
            .agg(F.count(F.lit(1)).alias("n_copies"))
            .where(F.col("n_copies") >= 2))


APPLICATIONS_EXACT_DUPLICATES_SQL = f"""
SELECT {", ".join(APPLICATION_COLUMNS)}, COUNT(*) AS n_copies
FROM loan_applications GROUP BY ALL HAVING COUNT(*) >= 2
"""


def applications_dedup(apps: DataFrame) -> DataFrame:
    """Each distinct application row once; rows differing anywhere are all kept."""
    return apps.select(*APPLICATION_COLUMNS).distinct()


APPLICATIONS_DEDUP_SQL = f"SELECT DISTINCT {', '.join(APPLICATION_COLUMNS)} FROM loan_applications"


# ---------------------------------------------------------------- per region and day

def _region_days(apps: DataFrame, *aggs: F.Column) -> DataFrame:
    return (apps.where(F.col("event_time").isNotNull())
            .groupBy("region_code", F.to_date("event_time").alias("date"))
            .agg(*aggs))


def cumulative_approved_by_region(apps: DataFrame) -> DataFrame:
    """Approved money per region and day, with the region's running total to that day."""
    days = _region_days(apps, F.coalesce(F.sum(F.col("approved_amount").cast("bigint")), F.lit(0))
                        .alias("day_approved"))
    running = (Window.partitionBy("region_code").orderBy("date")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return days.withColumn("cumulative_approved", F.sum("day_approved").over(running))


CUMULATIVE_APPROVED_BY_REGION_SQL = """
SELECT region_code, date, day_approved,
       CAST(SUM(day_approved) OVER (PARTITION BY region_code ORDER BY date) AS BIGINT)
         AS cumulative_approved
FROM (SELECT region_code, CAST(event_time AS DATE) AS date,
             CAST(COALESCE(SUM(approved_amount), 0) AS BIGINT) AS day_approved
      FROM loan_applications WHERE event_time IS NOT NULL GROUP BY 1, 2)
"""


def daily_change_by_region(apps: DataFrame) -> DataFrame:
    """Applications per region and day and the change from the region's previous day present."""
    days = _region_days(apps, F.count("application_id").alias("n_applications"))
    w = Window.partitionBy("region_code").orderBy("date")
    return (days.withColumn("prev_date", F.lag("date").over(w))
            .withColumn("prev_applications", F.lag("n_applications").over(w))
            .withColumn("change", F.col("n_applications") - F.col("prev_applications")))


DAILY_CHANGE_BY_REGION_SQL = """
SELECT region_code, date, n_applications,
       LAG(date) OVER w AS prev_date, LAG(n_applications) OVER w AS prev_applications,
       n_applications - LAG(n_applications) OVER w AS change
FROM (SELECT region_code, CAST(event_time AS DATE) AS date, COUNT(application_id) AS n_applications
      FROM loan_applications WHERE event_time IS NOT NULL GROUP BY 1, 2)
WINDOW w AS (PARTITION BY region_code ORDER BY date)
"""


def rolling_7day_applications(apps: DataFrame) -> DataFrame:
    """Trailing seven-day application counts per region for every calendar day.

    Each region gets every date from its first to its last event date, days
    without applications included (n_day 0).  The calendar is built from the
    per-region bounds, one row per region and day.
    """
    days = _region_days(apps, F.count("application_id").alias("n_day"))
    bounds = days.groupBy("region_code").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    calendar = bounds.select("region_code", F.explode(F.sequence("lo", "hi")).alias("date"))
    # Null-safe join: the null region is a region of its own.
    dense = calendar.alias("c").join(
        days.alias("d"),
        (F.col("c.date") == F.col("d.date")) & F.col("c.region_code").eqNullSafe(F.col("d.region_code")),
        "left").select(F.col("c.region_code").alias("region_code"), F.col("c.date").alias("date"),
                       F.coalesce(F.col("d.n_day"), F.lit(0)).cast("bigint").alias("n_day"))
    week = Window.partitionBy("region_code").orderBy("date").rowsBetween(-6, Window.currentRow)
    return dense.withColumn("n_7day", F.sum("n_day").over(week))


ROLLING_7DAY_APPLICATIONS_SQL = """
WITH days AS (
  SELECT region_code, CAST(event_time AS DATE) AS date, COUNT(application_id) AS n_day
  FROM loan_applications WHERE event_time IS NOT NULL GROUP BY 1, 2),
bounds AS (SELECT region_code, MIN(date) AS lo, MAX(date) AS hi FROM days GROUP BY 1),
cal AS (SELECT region_code, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date
        FROM bounds),
dense AS (SELECT c.region_code, c.date, COALESCE(d.n_day, 0) AS n_day
          FROM cal c LEFT JOIN days d
            ON c.date = d.date AND c.region_code IS NOT DISTINCT FROM d.region_code)
SELECT region_code, date, n_day,
       CAST(SUM(n_day) OVER (PARTITION BY region_code ORDER BY date
                             ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS n_7day
FROM dense
"""


def region_rank_by_day(apps: DataFrame) -> DataFrame:
    """Regions ranked within each day by money-weighted approval rate (ties share a rank)."""
    daily = (daily_region_summary(apps)
             .where(F.col("date").isNotNull() & F.col("region_code").isNotNull()
                    & F.col("approval_rate").isNotNull()))
    w = Window.partitionBy("date").orderBy(F.col("approval_rate").desc())
    return daily.select("date", "region_code", "approval_rate", F.rank().over(w).cast("int").alias("rank"))


REGION_RANK_BY_DAY_SQL = """
SELECT date, region_code, approval_rate,
       CAST(RANK() OVER (PARTITION BY date ORDER BY approval_rate DESC) AS INTEGER) AS rank
FROM (SELECT CAST(event_time AS DATE) AS date, region_code,
             CASE WHEN SUM(requested_amount) = 0 THEN NULL
                  ELSE CAST(SUM(approved_amount) AS DOUBLE) / CAST(SUM(requested_amount) AS DOUBLE) END
               AS approval_rate
      FROM loan_applications GROUP BY 1, 2)
WHERE date IS NOT NULL AND region_code IS NOT NULL AND approval_rate IS NOT NULL
"""


# ---------------------------------------------------------------- decision latency

def decision_latency_by_channel(apps: DataFrame) -> DataFrame:
    """Time from an application's first event to its first decision, per channel.

    Over rows with non-null application_id and event_time.  Per application:
    its first event (least event_time) and its channel there (ties to the
    least channel, null lowest); decided_at, the least event_time of its rows
    whose decision_status is approved or rejected (null when never decided);
    latency_sec = decided_at - first event in whole seconds.  Per channel:
    n_applications, n_decided, decided_share, the mean and maximum of
    latency_sec over decided applications, and over those decided later than
    their first event (latency_sec > 0, typically after a manual review or a
    pending state) their number n_decided_later and the exact median and 90th
    percentile (linear interpolation) of latency_sec.  Per-application values are one aggregate on
    application_id (map-side combined), so repeated events never meet in one task.
    """
    rows = apps.where(F.col("application_id").isNotNull() & F.col("event_time").isNotNull())
    decided = F.col("decision_status").isin("approved", "rejected")
    per_app = (rows.groupBy("application_id")
               .agg(F.min(F.struct("event_time", "channel")).alias("_first"),
                    F.min(F.when(decided, F.col("event_time"))).alias("decided_at"))
               .select(F.col("_first.channel").alias("channel"),
                       (ntz_seconds("decided_at") - ntz_seconds(F.col("_first.event_time")))
                       .alias("latency_sec")))
    found = value_summary(per_app, "channel", "latency_sec", {"median_later_sec": 0.5, "p90_later_sec": 0.9},
                          ranked=F.col("latency_sec") > 0)
    return found.select("channel", F.col("n_rows").alias("n_applications"), F.col("n_values").alias("n_decided"),
                        (F.col("n_values") / F.col("n_rows")).alias("decided_share"), ratio("total", "n_values").alias("avg_latency_sec"),
                        F.col("highest").alias("max_latency_sec"), F.col("n_ranked").alias("n_decided_later"),
                        "median_later_sec", "p90_later_sec")


DECISION_LATENCY_BY_CHANNEL_SQL = """
WITH r AS (SELECT * FROM loan_applications WHERE application_id IS NOT NULL AND event_time IS NOT NULL),
firsts AS (SELECT application_id, event_time AS first_event, channel
           FROM (SELECT application_id, event_time, channel,
                        ROW_NUMBER() OVER (PARTITION BY application_id
                                           ORDER BY event_time, channel NULLS FIRST) AS rn FROM r)
           WHERE rn = 1),
decided AS (SELECT application_id, MIN(event_time) AS decided_at FROM r
            WHERE decision_status IN ('approved', 'rejected') GROUP BY 1),
per_app AS (SELECT f.channel, CAST(epoch(d.decided_at) - epoch(f.first_event) AS BIGINT) AS latency_sec
            FROM firsts f LEFT JOIN decided d USING (application_id))
SELECT channel, COUNT(*) AS n_applications, COUNT(latency_sec) AS n_decided,
       COUNT(latency_sec) / COUNT(*) AS decided_share,
       AVG(latency_sec) AS avg_latency_sec, MAX(latency_sec) AS max_latency_sec,
       COUNT(latency_sec) FILTER (WHERE latency_sec > 0) AS n_decided_later,
       quantile_cont(latency_sec, 0.5) FILTER (WHERE latency_sec > 0) AS median_later_sec,
       quantile_cont(latency_sec, 0.9) FILTER (WHERE latency_sec > 0) AS p90_later_sec
FROM per_app GROUP BY 1
"""


def application_status_history(apps: DataFrame) -> DataFrame:
    """Each application's decision status as unbroken periods: valid_from, valid_to (null for the last), status.

    Of several rows at one time the greatest status counts.  An event that
    repeats the current status starts no period, and null is a status of its own.
    Rows without an application_id or event_time are left out.
    """
    states = (apps.where("application_id is not null and event_time is not null")
              .groupBy("application_id", "event_time").agg(F.max("decision_status").alias("decision_status")))
    order = Window.partitionBy("application_id").orderBy("event_time")
    before = F.lag(F.struct("decision_status")).over(order)
    changes = (states.withColumn("_before", before)
               .where(F.col("_before").isNull() | ~F.col("_before.decision_status").eqNullSafe(F.col("decision_status"))))
    return changes.select("application_id", F.col("event_time").alias("valid_from"),
                          F.lead("event_time").over(order).alias("valid_to"), "decision_status")


APPLICATION_STATUS_HISTORY_SQL = """
WITH states AS (
  SELECT application_id, event_time, MAX(decision_status) AS decision_status FROM loan_applications
  WHERE application_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL),
marked AS (
  SELECT *, ROW_NUMBER() OVER w AS n, LAG(decision_status) OVER w AS before FROM states
  WINDOW w AS (PARTITION BY application_id ORDER BY event_time))
SELECT application_id, event_time AS valid_from,
       LEAD(event_time) OVER (PARTITION BY application_id ORDER BY event_time) AS valid_to, decision_status
FROM marked WHERE n = 1 OR decision_status IS DISTINCT FROM before
"""


def customer_exposure_at_application(apps: DataFrame) -> DataFrame:
    """How many applications, and how much money, a customer had been granted before filing each application.

    An application is filed at its first event and granted at its first approval
    with an amount (the greatest one at that time).  Only grants strictly before
    the filing count.  Rows without customer, application or time are left out.

    A customer's events are cut into hours.  Totals of earlier hours come from one
    row per hour, so a customer with very many applications is spread over tasks.
    """
    granted = (F.col("decision_status") == "approved") & F.col("approved_amount").isNotNull()
    each = (apps.where("customer_id is not null and application_id is not null and event_time is not null")
            .groupBy("customer_id", "application_id")
            .agg(F.min("event_time").alias("filed_at"),
                 F.min(F.when(granted, F.struct("event_time", (-F.col("approved_amount").cast("bigint")).alias("owed")))).alias("grant")))
    event = lambda app, filed_at, at, amount: F.struct(
        app.alias("application_id"), filed_at.alias("filed_at"), ntz_seconds(at).alias("at"), amount.alias("amount"))
    nothing, amount = F.lit(None), -F.col("grant.owed")
    # An application granted when it is filed is one event, one granted later two.
    at_once = F.col("grant.event_time") == F.col("filed_at")
    both = F.array(event(F.col("application_id"), F.col("filed_at"), F.col("filed_at"), F.when(at_once, amount)),
                   F.when(~at_once, event(nothing.cast("string"), nothing.cast("timestamp_ntz"), F.col("grant.event_time"), amount)))
    events = (each.select("customer_id", F.explode(F.array_compact(both)).alias("event")).select("customer_id", "event.*")
              .withColumn("hour", F.floor(F.col("at") / 3600)))
    earlier = Window.partitionBy("customer_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (events.groupBy("customer_id", "hour").agg(F.count("amount").alias("n"), F.sum("amount").alias("amount"))
             .select("customer_id", "hour", F.sum("n").over(earlier).alias("hours_n"), F.sum("amount").over(earlier).alias("hours_amount"))
             .where("hours_n > 0"))
    within = Window.partitionBy("customer_id", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    total = lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    return (events.withColumns({"_n": F.count("amount").over(within), "_amount": F.sum("amount").over(within)})
            .where("application_id is not null").join(hours, ["customer_id", "hour"], "left")
            .select("customer_id", "application_id", "filed_at", total("_n", "hours_n").alias("n_prior_approvals"),
                    total("_amount", "hours_amount").alias("prior_approved")))


CUSTOMER_EXPOSURE_AT_APPLICATION_SQL = """
WITH usable AS (
  SELECT * FROM loan_applications
  WHERE customer_id IS NOT NULL AND application_id IS NOT NULL AND event_time IS NOT NULL),
filed AS (SELECT customer_id, application_id, MIN(event_time) AS filed_at FROM usable GROUP BY ALL),
grants AS (
  SELECT customer_id, application_id, event_time AS granted_at, MAX(approved_amount) AS amount FROM usable
  WHERE decision_status = 'approved' AND approved_amount IS NOT NULL
  GROUP BY customer_id, application_id, event_time
  QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id, application_id ORDER BY event_time) = 1)
SELECT f.customer_id, f.application_id, f.filed_at, COUNT(g.amount) AS n_prior_approvals,
       COALESCE(SUM(g.amount), 0) AS prior_approved
FROM filed f LEFT JOIN grants g ON g.customer_id = f.customer_id AND g.granted_at < f.filed_at
GROUP BY ALL
"""


def time_to_decision(apps: DataFrame) -> DataFrame:
    """The share of each channel's applications still open after each waiting time at which some were decided.

    An application waits from its first event, in the channel it has there, to its first
    approval or rejection.  One without a decision counts as waiting until the latest
    event of any application.  Where n_decided of n_waiting are decided at wait_sec,
    share_open falls by that part (a product-limit estimate).  Rows without an
    application or event time are left out.

    Waits are cut into hours, so that totals and products run over one row per hour,
    then within the hour.
    """
    rows = apps.where("application_id is not null and event_time is not null")
    first = F.max(F.struct((-ntz_micros("event_time")).alias("at"), "channel"))
    decided = F.when(F.col("decision_status").isin("approved", "rejected"), ntz_micros("event_time"))
    each = rows.groupBy("application_id").agg(first.alias("first"), F.min(decided).alias("decided_at"))
    latest = rows.agg(F.max(ntz_micros("event_time"))).scalar()
    waits = each.select("first.channel", F.col("decided_at").isNotNull().cast("int").alias("decided"),
                        F.floor((F.coalesce("decided_at", latest) + F.col("first.at")) / 1_000_000).alias("wait_sec"))
    at = (waits.groupBy("channel", "wait_sec").agg(F.count(F.lit(1)).alias("n"), F.sum("decided").alias("n_decided"))
          .withColumn("hour", F.floor(F.col("wait_sec") / 3600)))

    hour = Window.partitionBy("channel", "hour")
    longer = hour.orderBy(F.desc("wait_sec")).rowsBetween(Window.unboundedPreceding, 0)
    hours = Window.partitionBy("of").orderBy("in")
    n_later = (at.groupBy(F.col("channel").alias("of"), F.col("hour").alias("in")).agg(F.sum("n").alias("n"))
               .select("of", "in", F.coalesce(F.sum("n").over(Window.partitionBy("of").orderBy(F.desc("in")).rowsBetween(
                   Window.unboundedPreceding, -1)), F.lit(0)).alias("n_later")))
    same = F.col("channel").eqNullSafe(F.col("of")) & (F.col("hour") == F.col("in"))
    stays = 1 - F.col("n_decided") / F.col("n_waiting")
    waiting = (at.withColumn("n_waiting", F.sum("n").over(longer)).join(n_later, same).drop("of", "in")
               .withColumn("n_waiting", F.col("n_waiting") + F.col("n_later")).where("n_decided > 0"))
    before = (waiting.groupBy(F.col("channel").alias("of"), F.col("hour").alias("in")).agg(F.product(stays).alias("stays"))
              .select("of", "in", F.coalesce(F.product("stays").over(hours.rowsBetween(Window.unboundedPreceding, -1)), F.lit(1.0)).alias("open")))
    so_far = F.product(stays).over(hour.orderBy("wait_sec").rowsBetween(Window.unboundedPreceding, 0))
    return waiting.withColumn("share", so_far).join(before, same).select(
        "channel", "wait_sec", "n_waiting", "n_decided", (F.col("share") * F.col("open")).alias("share_open"))


TIME_TO_DECISION_SQL = """
WITH usable AS (SELECT * FROM loan_applications WHERE application_id IS NOT NULL AND event_time IS NOT NULL),
filed AS (
  SELECT application_id, event_time AS filed_at, MAX(channel) AS channel FROM usable GROUP BY application_id, event_time
  QUALIFY ROW_NUMBER() OVER (PARTITION BY application_id ORDER BY event_time) = 1),
decided AS (SELECT application_id, MIN(event_time) AS decided_at FROM usable
            WHERE decision_status IN ('approved', 'rejected') GROUP BY 1),
waits AS (
  SELECT channel, decided_at IS NOT NULL AS decided,
         (epoch_us(COALESCE(decided_at, (SELECT MAX(event_time) FROM usable))) - epoch_us(filed_at)) // 1000000 AS wait_sec
  FROM filed LEFT JOIN decided USING (application_id)),
at_wait AS (SELECT channel, wait_sec, COUNT(*) AS n, COUNT(*) FILTER (WHERE decided) AS n_decided FROM waits GROUP BY ALL),
open AS (SELECT *, CAST(SUM(n) OVER (PARTITION BY channel ORDER BY wait_sec DESC) AS BIGINT) AS n_waiting FROM at_wait)
SELECT channel, wait_sec, n_waiting, n_decided,
       PRODUCT(1 - n_decided / n_waiting) OVER (PARTITION BY channel ORDER BY wait_sec) AS share_open
FROM open WHERE n_decided > 0
"""
