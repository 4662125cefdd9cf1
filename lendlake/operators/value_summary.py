"""Exact percentiles and other statistics of whole numbers per group, however large a group is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Values that differ only in this many low bits form a range, which is ordered in one task.
RANGE_BITS = 16


def value_summary(rows: DataFrame, key: str, value: str, points: dict[str, float], ranked: Column | None = None) -> DataFrame:
    """Statistics of the whole numbers in column ``value`` of ``rows``, one row per ``key`` (null is a key).

    Returns the key; n_rows; n_values, total, lowest and highest of the non-null values;
    n_ranked, the values for which ``ranked`` holds (all by default); and for each of
    ``points`` a column with that percentile of the ranked values, between 0 and 1.
    Percentile p of n sorted values v[0..n-1] is v[k] + (p(n-1) - k)(v[k+1] - v[k]) with
    k = floor(p(n-1)).  Without values the statistics are null.

    Rows are first counted per value, which combines equal ones before they are shuffled.
    Ranks are running totals: over the ranges of a group, then over the values of
    each range.  A task orders the values of one range at most.
    """
    counts = (rows.groupBy(F.col(key).alias("_key"), F.col(value).alias(value)).agg(F.count(F.lit(1)).alias("_rows"))
              .withColumn("_range", F.shiftright(F.col(value).cast("bigint"), RANGE_BITS))
              .withColumn("_ranked", F.when(F.col(value).isNotNull() & (F.lit(True) if ranked is None else ranked), F.col("_rows")).otherwise(0)))
    group = Window.partitionBy("_of")
    below = group.orderBy("_in").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (counts.groupBy(F.col("_key").alias("_of"), F.col("_range").alias("_in")).agg(F.sum("_ranked").alias("_n"))
              .select("_of", "_in", F.coalesce(F.sum("_n").over(below), F.lit(0)).alias("_before"), F.sum("_n").over(group).alias("_all")))
    within = Window.partitionBy("_key", "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    placed = (counts.withColumn("_through", F.sum("_ranked").over(within))
              .join(ranges, F.col("_key").eqNullSafe(F.col("_of")) & F.col("_range").eqNullSafe(F.col("_in")))
              .withColumn("_through", F.when(F.col("_ranked") > 0, F.col("_before") + F.col("_through"))))

    columns, neighbours = [], []
    for name, p in points.items():
        place = F.lit(p) * (F.col("_all") - 1)
        at = lambda rank: F.min(F.when(F.col("_through") > rank, F.col(value)))
        neighbours += [at(F.floor(place)).alias(f"_{name}_low"), at(F.floor(place) + 1).alias(f"_{name}_high")]
        low, high = F.col(f"_{name}_low"), F.coalesce(f"_{name}_high", f"_{name}_low")
        columns.append((low + (place - F.floor(place)) * (high - low)).alias(name))
    summed = placed.groupBy("_key").agg(
        F.sum("_rows").alias("n_rows"), F.coalesce(F.sum(F.when(F.col(value).isNotNull(), F.col("_rows"))), F.lit(0)).alias("n_values"),
        F.sum(F.col(value).cast("bigint") * F.col("_rows")).alias("total"), F.min(value).alias("lowest"), F.max(value).alias("highest"),
        F.max("_all").alias("_all"), *neighbours)
    return summed.select(F.col("_key").alias(key), "n_rows", "n_values", "total", "lowest", "highest", F.col("_all").alias("n_ranked"), *columns)
