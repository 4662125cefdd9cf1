"""Approximate aggregates for dashboards at large scale.

Sketches keep per-group state bounded whatever the data size: theta
sketches for distinct counts and Greenwald-Khanna summaries for quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A theta sketch keeps 2^14 hashes: exact up to there, and within 5% far beyond.
SKETCH_LOG_SIZE = 14
# Greenwald-Khanna accuracy: rank error at most n / accuracy (here 0.01% of n).
QUANTILE_ACCURACY = 10000


def approx_distinct_customers_by_day(apps: DataFrame, log_size: int = SKETCH_LOG_SIZE) -> DataFrame:
    """Estimated distinct customers per calendar date, in one pass with a bounded sketch per date."""
    return (apps.groupBy(F.to_date("event_time").alias("date"))
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg("customer_id", log_size)).alias("approx_customers"),
                 F.count(F.lit(1)).alias("n_rows")))


def approx_processing_time_quantiles(apps: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles and tail percentiles of processing time per channel.

    Each returned value is an observed value whose rank is within n/accuracy
    of the exact rank.
    """
    t = F.col("processing_time_sec")
    q = F.percentile_approx(t, [0.25, 0.5, 0.9, 0.99], accuracy)
    return (apps.groupBy("channel")
            .agg(F.count(t).alias("n_timed"), q.alias("_q"))
            .select("channel", "n_timed",
                    *[F.col("_q")[i].cast("int").alias(name)
                      for i, name in enumerate(("p25_sec", "p50_sec", "p90_sec", "p99_sec"))]))
