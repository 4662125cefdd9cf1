"""Reports over the keyed calls table.

Per-client results use aggregates (``max`` of a struct) where one row per
client is wanted.  Where every call needs its neighbour in the client's
sequence (previous call, next call), the sequence is cut into one-minute
buckets: the window runs per (client, minute), and each bucket receives one sentinel
row carrying the boundary value of the neighbouring non-empty bucket.  A
switchboard number that makes a large share of all calls is therefore
spread over many window partitions instead of one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.measures import ratio
from lendlake.functions.timefmt import ntz_epoch_micros, ntz_epoch_seconds
from lendlake.operators.value_summary import value_summary

CALLBACK_WINDOW_SEC = 48 * 3600


def calls_by_campaign_status(calls: DataFrame) -> DataFrame:
    """Calls per campaign and outcome, mean duration and share within the campaign."""
    return (calls.groupBy("campaign_type", "call_status")
            .agg(F.count(F.lit(1)).alias("n_calls"), F.avg("duration_sec").alias("avg_duration_sec"))
            .withColumn("share", ratio(F.col("n_calls"),
                                       F.sum("n_calls").over(Window.partitionBy("campaign_type")))))


CALLS_BY_CAMPAIGN_STATUS_SQL = """
SELECT campaign_type, call_status, COUNT(*) AS n_calls, AVG(duration_sec) AS avg_duration_sec,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY campaign_type) AS share
FROM call_table GROUP BY 1, 2
"""


def call_response_rate_by_region_campaign(calls: DataFrame) -> DataFrame:
    """Answer rate and interest rate (interested responses per answered call)."""
    n_answered = F.count_if(F.col("call_status") == "answered")
    n_interested = F.count_if(F.col("client_response").isin("interested", "interested_urg"))
    return (calls.groupBy("region_code", "campaign_type")
            .agg(F.count(F.lit(1)).alias("n_calls"), n_answered.alias("n_answered"),
                 n_interested.alias("n_interested"))
            .withColumn("answer_rate", ratio("n_answered", "n_calls"))
            .withColumn("interest_rate", ratio("n_interested", "n_answered")))


CALL_RESPONSE_RATE_BY_REGION_CAMPAIGN_SQL = """
SELECT region_code, campaign_type, COUNT(*) AS n_calls,
       COUNT(*) FILTER (WHERE call_status = 'answered') AS n_answered,
       COUNT(*) FILTER (WHERE client_response IN ('interested', 'interested_urg')) AS n_interested,
       COUNT(*) FILTER (WHERE call_status = 'answered') / COUNT(*) AS answer_rate,
       CASE WHEN COUNT(*) FILTER (WHERE call_status = 'answered') = 0 THEN NULL
            ELSE COUNT(*) FILTER (WHERE client_response IN ('interested', 'interested_urg'))
                 / COUNT(*) FILTER (WHERE call_status = 'answered') END AS interest_rate
FROM call_table GROUP BY 1, 2
"""


def call_duration_by_status(calls: DataFrame) -> DataFrame:
    """Exact duration statistics per call status (median by linear interpolation)."""
    found = value_summary(calls, "call_status", "duration_sec", {"median_sec": 0.5})
    return found.select("call_status", F.col("n_rows").alias("n_calls"), F.col("lowest").alias("min_sec"),
                        F.col("highest").alias("max_sec"), ratio("total", "n_values").alias("avg_sec"), "median_sec")


CALL_DURATION_BY_STATUS_SQL = """
SELECT call_status, COUNT(*) AS n_calls, MIN(duration_sec) AS min_sec, MAX(duration_sec) AS max_sec,
       AVG(duration_sec) AS avg_sec, quantile_cont(duration_sec, 0.5) AS median_sec
FROM call_table GROUP BY 1
"""


def call_volume_by_hour(calls: DataFrame) -> DataFrame:
    """Calls and answered calls per calendar day and hour."""
    return (calls.where(F.col("call_time").isNotNull())
            .groupBy(F.to_date("call_time").alias("date"), F.hour("call_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_calls"),
                 F.count_if(F.col("call_status") == "answered").alias("n_answered")))


CALL_VOLUME_BY_HOUR_SQL = """
SELECT CAST(call_time AS DATE) AS date, CAST(EXTRACT(hour FROM call_time) AS INTEGER) AS hour,
       COUNT(*) AS n_calls, COUNT(*) FILTER (WHERE call_status = 'answered') AS n_answered
FROM call_table WHERE call_time IS NOT NULL GROUP BY 1, 2
"""

_LATEST_CALL_FIELDS = ("call_time", "call_id", "campaign_type", "call_status", "client_response",
                       "region_code", "follow_up_required")


def _latest_calls(calls: DataFrame) -> DataFrame:
    """Per client: call count and the latest call (greatest time, nulls lowest, then call_id)."""
    return (calls.where(F.col("client_id").isNotNull())
            .groupBy("client_id")
            .agg(F.count(F.lit(1)).alias("n_calls"),
                 F.max(F.struct(*_LATEST_CALL_FIELDS)).alias("latest")))


def latest_call_per_client(calls: DataFrame) -> DataFrame:
    """Each client's call count and most recent call."""
    return _latest_calls(calls).select(
        "client_id", "n_calls", "latest.call_id", "latest.call_time", "latest.campaign_type",
        "latest.call_status", "latest.client_response")


LATEST_CALL_PER_CLIENT_SQL = """
SELECT client_id, n_calls, call_id, call_time, campaign_type, call_status, client_response
FROM (SELECT *, COUNT(*) OVER (PARTITION BY client_id) AS n_calls,
             ROW_NUMBER() OVER (PARTITION BY client_id
                                ORDER BY call_time DESC NULLS LAST, call_id DESC) AS rn
      FROM call_table WHERE client_id IS NOT NULL)
WHERE rn = 1
"""


def follow_up_queue(calls: DataFrame) -> DataFrame:
    """Clients whose most recent call requires a follow-up."""
    return (_latest_calls(calls).where(F.col("latest.follow_up_required"))
            .select("client_id", "latest.call_id", "latest.call_time", "latest.region_code",
                    "latest.campaign_type", "latest.client_response"))


FOLLOW_UP_QUEUE_SQL = """
SELECT client_id, call_id, call_time, region_code, campaign_type, client_response
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY client_id
                                   ORDER BY call_time DESC NULLS LAST, call_id DESC) AS rn
      FROM call_table WHERE client_id IS NOT NULL)
WHERE rn = 1 AND follow_up_required
"""


def client_contact_frequency(calls: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most-called clients ranked 1..k (ties to the smaller client_id)."""
    per_client = (calls.where(F.col("client_id").isNotNull())
                  .groupBy("client_id")
                  .agg(F.count(F.lit(1)).alias("n_calls"),
                       F.count_if(F.col("call_status") == "answered").alias("n_answered")))
    order = [F.col("n_calls").desc(), F.col("client_id").asc()]
    top = per_client.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "client_id", "n_calls", "n_answered")


CLIENT_CONTACT_FREQUENCY_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY n_calls DESC, client_id) AS INTEGER) AS rank,
       client_id, n_calls, n_answered
FROM (SELECT client_id, COUNT(*) AS n_calls,
             COUNT(*) FILTER (WHERE call_status = 'answered') AS n_answered
      FROM call_table WHERE client_id IS NOT NULL GROUP BY 1)
ORDER BY n_calls DESC, client_id LIMIT 50
"""


# ---------------------------------------------------------------- call sequences

def _timed_calls(calls: DataFrame) -> DataFrame:
    return (calls.where(F.col("client_id").isNotNull() & F.col("call_time").isNotNull())
            .withColumn("_bucket", F.floor(ntz_epoch_seconds("call_time") / 60)))


def _bucket_neighbours(timed: DataFrame) -> DataFrame:
    """Per (client, bucket): first and last call and the neighbouring non-empty buckets."""
    w = Window.partitionBy("client_id").orderBy("_bucket")
    return (timed.groupBy("client_id", "_bucket")
            .agg(F.max(F.struct("call_time", "call_id")).alias("_last"),
                 F.min("call_time").alias("_first"))
            .withColumn("_next_bucket", F.lead("_bucket").over(w))
            .withColumn("_prev_bucket", F.lag("_bucket").over(w)))


def call_gaps_per_client(calls: DataFrame) -> DataFrame:
    """For every call, the client's previous call (by time, then call_id) and the gap in seconds."""
    timed = _timed_calls(calls).select("client_id", "call_id", "call_time", "_bucket",
                                       F.lit(False).alias("_sentinel"))
    buckets = _bucket_neighbours(timed)
    # The last call of each bucket, placed in the next non-empty bucket as its predecessor.
    sentinels = (buckets.where(F.col("_next_bucket").isNotNull())
                 .select("client_id", F.col("_last.call_id").alias("call_id"),
                         F.col("_last.call_time").alias("call_time"),
                         F.col("_next_bucket").alias("_bucket"), F.lit(True).alias("_sentinel")))
    w = Window.partitionBy("client_id", "_bucket").orderBy("call_time", "call_id")
    seq = timed.unionByName(sentinels)
    prev = F.lag(F.struct("call_id", "call_time")).over(w)
    return (seq.withColumn("_prev", prev).where(~F.col("_sentinel"))
            .select("call_id", "client_id", "call_time",
                    F.col("_prev.call_id").alias("prev_call_id"),
                    (ntz_epoch_seconds("call_time") - ntz_epoch_seconds(F.col("_prev.call_time")))
                    .alias("gap_sec")))


CALL_GAPS_PER_CLIENT_SQL = """
SELECT call_id, client_id, call_time,
       LAG(call_id) OVER w AS prev_call_id,
       CAST(epoch(call_time) - epoch(LAG(call_time) OVER w) AS BIGINT) AS gap_sec
FROM call_table WHERE client_id IS NOT NULL AND call_time IS NOT NULL
WINDOW w AS (PARTITION BY client_id ORDER BY call_time, call_id)
"""


def callback_kept(calls: DataFrame, within_sec: int = CALLBACK_WINDOW_SEC) -> DataFrame:
    """For each call-back request, the client's next later call and whether it came within 48 hours."""
    timed = _timed_calls(calls).select("client_id", "call_id", "call_time", "client_response",
                                       "_bucket", F.lit(False).alias("_sentinel"))
    buckets = _bucket_neighbours(timed)
    # The first call of each bucket, placed in the previous non-empty bucket as a later call.
    sentinels = (buckets.where(F.col("_prev_bucket").isNotNull())
                 .select("client_id", F.lit(None).cast("string").alias("call_id"),
                         F.col("_first").alias("call_time"),
                         F.lit(None).cast("string").alias("client_response"),
                         F.col("_prev_bucket").alias("_bucket"), F.lit(True).alias("_sentinel")))
    # Rows strictly later than the current one: ordered by time descending, they are the rows
    # from the start of the partition up to one microsecond before the current time.  This
    # growing frame is evaluated in one pass; a frame reaching to the unbounded end would be
    # recomputed for every row.
    later = (Window.partitionBy("client_id", "_bucket").orderBy(ntz_epoch_micros("call_time").desc())
             .rangeBetween(Window.unboundedPreceding, -1))
    seq = timed.unionByName(sentinels).withColumn("next_call_time", F.min("call_time").over(later))
    gap = ntz_epoch_seconds("next_call_time") - ntz_epoch_seconds("call_time")
    return (seq.where(~F.col("_sentinel") & (F.col("client_response") == "call_back_later"))
            .select("call_id", "client_id", "call_time", "next_call_time",
                    F.coalesce(gap <= within_sec, F.lit(False)).alias("kept")))


def contact_sessions(calls: DataFrame, gap_sec: int = 1800) -> DataFrame:
    """Each client's calls grouped into sessions, which end where no call follows within ``gap_sec``.

    Calls are first joined within each hour, then those parts across hours: a client
    has at most a few parts an hour, so one with very many calls is spread over tasks.
    Calls without a client or time are left out.
    """
    def joined(parts: DataFrame, *within: str) -> DataFrame:
        order = Window.partitionBy("client_id", *within).orderBy("session_start")
        pause = ntz_epoch_micros("session_start") - F.lag(ntz_epoch_micros("session_end")).over(order)
        begins = F.coalesce(pause >= gap_sec * 1_000_000, F.lit(True)).cast("int")
        return (parts.withColumn("_begins", begins).withColumn("_session", F.sum("_begins").over(order))
                .groupBy("client_id", *within, "_session")
                .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                     F.sum("n_calls").alias("n_calls"), F.max("answered").alias("answered")).drop("_session"))

    answered = F.coalesce(F.col("call_status") == "answered", F.lit(False))
    moments = (calls.where(F.col("client_id").isNotNull() & F.col("call_time").isNotNull())
               .groupBy("client_id", F.col("call_time").alias("session_start"))
               .agg(F.count(F.lit(1)).alias("n_calls"), F.max(answered).alias("answered"))
               .withColumn("session_end", F.col("session_start"))
               .withColumn("_hour", F.floor(ntz_epoch_seconds("session_start") / 3600)))
    return joined(joined(moments, "_hour").drop("_hour")).select("client_id", "session_start", "session_end", "n_calls", "answered")


CONTACT_SESSIONS_SQL = """
WITH marked AS (
  SELECT *, COALESCE(epoch_us(call_time) - epoch_us(LAG(call_time) OVER w) >= 1800000000, TRUE) AS begins
  FROM call_table WHERE client_id IS NOT NULL AND call_time IS NOT NULL
  WINDOW w AS (PARTITION BY client_id ORDER BY call_time)),
numbered AS (
  SELECT *, SUM(begins::INT) OVER (PARTITION BY client_id ORDER BY call_time ROWS UNBOUNDED PRECEDING) AS session FROM marked)
SELECT client_id, MIN(call_time) AS session_start, MAX(call_time) AS session_end, COUNT(*) AS n_calls,
       COALESCE(BOOL_OR(call_status = 'answered'), FALSE) AS answered
FROM numbered GROUP BY client_id, session
"""


CALLBACK_KEPT_SQL = """
SELECT r.call_id, r.client_id, r.call_time, n.next_call_time,
       COALESCE(epoch(n.next_call_time) - epoch(r.call_time) <= 172800, FALSE) AS kept
FROM call_table r
LEFT JOIN LATERAL (SELECT MIN(c.call_time) AS next_call_time FROM call_table c
                   WHERE c.client_id = r.client_id AND c.call_time > r.call_time) n ON TRUE
WHERE r.client_response = 'call_back_later' AND r.client_id IS NOT NULL AND r.call_time IS NOT NULL
"""
