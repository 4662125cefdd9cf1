"""Cases at the edge of the jobs' rules: table folders, fractions of a second, missing regions, file splits."""

from __future__ import annotations

from pyspark.sql import functions as F

from lendlake.functions.timefmt import is_csv_time
from lendlake.operators.application_quality import sample_applications_by_region
from lendlake.operators.approximate import approx_distinct_customers_by_day
from lendlake.operators.calls import call_gaps_per_client
from lendlake.operators.topic_reports import late_messages
from lendlake.plans import from_tables, jobs
from lendlake.schemas import APPLICATION_COLUMNS, APPLICATIONS_SCHEMA
from lendlake.sinks.files import write_csv
from lendlake.sources.tables import read_applications, read_call_batch, read_topic
from lendlake.streaming.jobs import applications_stream, start_daily_region_summary


def test_late_messages_from_a_folder_of_files(spark, sf001, scratch):
    topic = read_topic(spark, sf001)
    topic.repartition(3).write.parquet(f"{scratch}/loan_topic.parquet")
    keys = lambda df: sorted(map(tuple, df.select("partition", "offset", "delay_sec").collect()))
    assert keys(from_tables.late_message_report(spark, scratch)) == keys(late_messages(topic)) != []


def test_late_by_half_a_second(spark):
    rows = spark.sql("""SELECT 0 AS partition, id AS offset,
        CAST('{"application_id":"a","submitted_at":"2026-05-01T10:00:00Z"}' AS BINARY) AS value,
        timestamp_millis(1777633200000 + id) AS timestamp FROM VALUES (0), (500) AS t(id)""")
    assert [r.offset for r in late_messages(rows).collect()] == [500]


def test_scorecard_keeps_calls_without_region(spark, odd):
    card = from_tables.region_daily_scorecard(spark, odd)
    calls = read_call_batch(spark, odd).where(is_csv_time("call_time"))
    assert card.agg(F.sum("n_calls")).first()[0] == calls.count()
    assert card.where("region_code is null").agg(F.sum("n_calls")).first()[0] == calls.where("region_code is null").count() > 0


def test_sample_does_not_depend_on_splits(spark, data_root):
    draw = lambda: sorted(map(str, sample_applications_by_region(read_applications(spark, f"{data_root}/sf0.1")).collect()))
    whole = draw()
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        assert draw() == whole != []
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_distinct_customers_small_large_and_absent(spark):
    rows = spark.sql("""SELECT timestamp'2026-05-01' AS event_time, CAST(id % 3000 AS STRING) AS customer_id FROM range(9000)
        UNION ALL SELECT timestamp'2026-05-02', CAST(id AS STRING) FROM range(60000)
        UNION ALL SELECT null, null""")
    found = {str(r.date): (r.approx_customers, r.n_rows) for r in approx_distinct_customers_by_day(rows).collect()}
    assert found["2026-05-01"] == (3000, 9000) and found["None"] == (0, 1)
    assert abs(found["2026-05-02"][0] - 60000) < 3000


def test_a_file_is_published_whole_or_not_at_all(spark, scratch):
    sent = []
    for name, text in (("good", '{"a": 1}\n{"a": 1}\n'), ("bad", '{"a": 1}\n\n[2]\n')):
        with open(f"{scratch}/{name}", "w") as file:
            file.write(text)
        bad = jobs.publish_messages_file(spark, f"{scratch}/{name}", lambda df: sent.extend(r.value for r in df.collect()))
        assert [r.value for r in bad.collect()] == ([] if name == "good" else ["", "[2]"])
    assert sent == ['{"a": 1}', '{"a": 1}']


def test_clock_change_outside_utc(spark):
    # 02:30 does not exist in Berlin on 29 March 2026; zone-less times keep it all the same.
    calls = spark.sql("""SELECT 'a' AS client_id, 'c' || i AS call_id, t AS call_time, 'call_back_later' AS client_response
        FROM VALUES (1, TIMESTAMP_NTZ'2026-03-29 02:30:10'), (2, TIMESTAMP_NTZ'2026-03-29 03:30:05') AS v(i, t)""")
    app = spark.createDataFrame([(None,) * len(APPLICATION_COLUMNS)], APPLICATIONS_SCHEMA).withColumn(
        "event_time", F.expr("TIMESTAMP_NTZ'2026-03-29 02:30:00'"))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        gaps = {r.call_id: (r.prev_call_id, r.gap_sec) for r in call_gaps_per_client(calls).collect()}
        message = jobs.encode_loan_messages(app).first().value
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert gaps == {"c1": (None, None), "c2": ("c1", 3595)}
    assert '"submitted_at":"2026-03-29T02:30:00Z"' in message


def test_streamed_csv_keeps_quoted_text(spark, odd, scratch):
    apps = read_applications(spark, odd).limit(5).withColumn("region_code", F.lit('DE "NW", x'))
    write_csv(apps.select(*APPLICATION_COLUMNS), scratch + "/landing")
    source = applications_stream(spark, scratch + "/landing")
    start_daily_region_summary(source, scratch + "/out", scratch + "/checkpoint").awaitTermination()
    regions = spark.read.parquet(scratch + "/out").select("region_code").distinct().collect()
    assert [r.region_code for r in regions] == ['DE "NW", x']
