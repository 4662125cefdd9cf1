"""Per-client call sequences with one hot client, against a sorted scan in plain Python.

Made-up calls for the test: one client holds a third of all rows, packed
into two hours, so many calls share a one-minute bucket and equal times occur.
"""

from __future__ import annotations

import bisect
from collections import defaultdict

from pyspark.sql import functions as F

from lendlake.operators import calls as c
from tests.helpers import diff, same_rows


def _calls(spark, n=30000):
    return spark.range(n).select(
        F.format_string("call_%06d", "id").alias("call_id"),
        (F.lit("2026-05-01 09:00:00").cast("timestamp_ntz")
         + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0),
                              (F.col("id") * 7919 % 7200).cast("decimal(8,0)"))).alias("call_time"),
        F.when(F.col("id") % 3 == 0, F.lit("client_hot"))
        .otherwise(F.format_string("client_%d", F.col("id") % 500)).alias("client_id"),
        F.lit("DE-NW").alias("region_code"), F.lit("loan_refinance").alias("campaign_type"),
        F.lit("answered").alias("call_status"),
        F.when(F.col("id") % 5 == 0, F.lit("call_back_later")).alias("client_response"),
        F.lit(30).cast("bigint").alias("duration_sec"), F.lit(False).alias("follow_up_required"))


def test_gaps_and_callbacks_with_a_hot_client(spark):
    calls = _calls(spark).cache()
    rows = calls.select("call_id", "client_id", "call_time", "client_response").collect()
    by_client = defaultdict(list)
    for r in rows:
        by_client[r["client_id"]].append((r["call_time"], r["call_id"]))
    gaps, kept = [], []
    for client, seq in by_client.items():
        seq.sort()
        times = [t for t, _ in seq]
        for i, (t, cid) in enumerate(seq):
            prev = seq[i - 1] if i else None
            gaps.append((cid, client, t, prev[1] if prev else None,
                         int((t - prev[0]).total_seconds()) if prev else None))
    responses = {r["call_id"]: r["client_response"] for r in rows}
    for client, seq in by_client.items():
        times = sorted(t for t, _ in seq)
        for t, cid in seq:
            if responses[cid] == "call_back_later":
                j = bisect.bisect_right(times, t)
                nxt = times[j] if j < len(times) else None
                kept.append((cid, client, t, nxt, nxt is not None and (nxt - t).total_seconds() <= 172800))
    got = [tuple(r) for r in c.call_gaps_per_client(calls).collect()]
    assert same_rows(got, gaps), diff(got, gaps)
    got = [tuple(r) for r in c.callback_kept(calls).collect()]
    assert same_rows(got, kept), diff(got, kept)
