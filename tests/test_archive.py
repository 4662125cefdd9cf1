"""The archive of topic records across growing, shrinking and failed runs."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from lendlake.operators.messages import flatten_loan_messages
from lendlake.plans.archive import archive_topic, read_archive
from lendlake.sources.tables import read_topic


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_archive_keeps_what_the_topic_drops(spark, data_root, scratch, tables):
    records = read_topic(spark, f"{data_root}/{tables}")
    middle = records.agg(F.percentile_approx("offset", 0.5)).first()[0]
    early, late = records.where(F.col("offset") <= middle), records.where(F.col("offset") > middle)
    assert read_archive(spark, scratch).isEmpty()
    assert archive_topic(spark, early, scratch) == []
    with pytest.raises(RuntimeError):
        archive_topic(spark, records, scratch, fail_before_commit=True)
    archived = read_archive(spark, scratch)
    assert _same(archived.select(*early.columns), early)
    archive_topic(spark, late, scratch)
    archive_topic(spark, records, scratch)
    archived = read_archive(spark, scratch)
    assert _same(archived.select(*records.columns), records)
    assert _same(flatten_loan_messages(archived), flatten_loan_messages(records))


def test_dropped_records_are_reported_and_dates_are_utc(spark, scratch):
    """The payloads are made up for the test."""
    def topic(*offsets):
        rows = [("loans", 0, o, 0, None, bytearray(b"{" if o % 2 else b"")) for o in offsets]
        return (spark.createDataFrame(rows, "topic string, partition int, offset long, timestampType int, key binary, value binary")
                .withColumn("timestamp", F.timestamp_seconds(F.lit(86_400 * 3 - 1) + F.col("offset"))))

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert archive_topic(spark, topic(0, 1, 2), scratch) == []
        assert archive_topic(spark, topic(1, 2), scratch) == []
        assert archive_topic(spark, topic(5, 6), scratch) == [
            {"topic": "loans", "partition": 0, "next_offset": 3, "earliest_offset": 5}]
        found = {r.offset: (r.archive_date, bytes(r.value)) for r in read_archive(spark, scratch).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == {o: (date(1970, 1, 3 if o == 0 else 4), b"{" if o % 2 else b"") for o in (0, 1, 2, 5, 6)}
