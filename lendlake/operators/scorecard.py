"""One scorecard per day and region across applications, call batches and loan messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.timefmt import is_csv_time, parse_csv_time
from lendlake.operators.applications import daily_region_summary
from lendlake.operators.topic_reports import messages_by_day_region

_KEYS = ["date", "region_code"]


def region_daily_scorecard(apps: DataFrame, call_batch: DataFrame, records: DataFrame) -> DataFrame:
    """Applications, approval rate, calls, answered calls and messages per (date, region).

    Each source is aggregated to one row per key first, so the two full
    outer joins shuffle only aggregated rows (days times regions).  Calls
    without a region have rows of their own; the other sources leave theirs out.
    """
    a = (daily_region_summary(apps)
         .where(F.col("date").isNotNull() & F.col("region_code").isNotNull())
         .select(*_KEYS, F.col("total_applications").alias("n_applications"), "approval_rate"))
    c = (call_batch.where(is_csv_time("call_time"))
         .groupBy(F.to_date(parse_csv_time("call_time")).alias("date"), F.col("region_code"))
         .agg(F.count(F.lit(1)).alias("n_calls"),
              F.count_if(F.col("call_status") == "answered").alias("n_answered")))
    m = (messages_by_day_region(records)
         .where(F.col("date").isNotNull() & F.col("region_code").isNotNull())
         .select(*_KEYS, F.col("n_records").alias("n_messages")))
    joined = a.join(c, _KEYS, "full_outer").join(m, _KEYS, "full_outer")
    return joined.select(*_KEYS,
                         F.coalesce("n_applications", F.lit(0)).alias("n_applications"),
                         "approval_rate",
                         F.coalesce("n_calls", F.lit(0)).alias("n_calls"),
                         F.coalesce("n_answered", F.lit(0)).alias("n_answered"),
                         F.coalesce("n_messages", F.lit(0)).alias("n_messages"))


def region_code_spellings(apps: DataFrame, call_batch: DataFrame, call_table: DataFrame,
                          records: DataFrame) -> DataFrame:
    """Every region value as written in each source, its row count and its canonical code.

    Sources: loan_applications, call_batch, call_table and loan_topic (the
    message's customer.region, one per record).  Values are counted per
    source first (a map-side partial aggregate), so the canonical code is
    computed once per distinct spelling.  canonical_region is null for a
    value that names none of the five regions (null, blank, other text).
    """
    from lendlake.functions.regions import canonical_region
    from lendlake.operators.messages import parse_records

    sources = [
        apps.select(F.lit("loan_applications").alias("source"), F.col("region_code").alias("raw_region")),
        call_batch.select(F.lit("call_batch").alias("source"), F.col("region_code").alias("raw_region")),
        call_table.select(F.lit("call_table").alias("source"), F.col("region_code").alias("raw_region")),
        parse_records(records).select(F.lit("loan_topic").alias("source"),
                                      F.col("msg.customer.region").alias("raw_region")),
    ]
    values = sources[0]
    for s in sources[1:]:
        values = values.unionByName(s)
    return (values.groupBy("source", "raw_region").agg(F.count(F.lit(1)).alias("n_rows"))
            .select("source", "raw_region", canonical_region("raw_region").alias("canonical_region"), "n_rows"))
