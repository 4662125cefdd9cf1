"""Jobs that write, stream, sample, estimate or learn: round trips, restarts and bounds."""

from __future__ import annotations

import json
import math
import os
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from lendlake.operators import approximate, application_quality, models
from lendlake.operators import messages as m
from lendlake.plans import calls_table, jobs
from lendlake.schemas import APPLICATION_COLUMNS, APPLICATIONS_SCHEMA, CALL_BATCH_SCHEMA, CALL_COLUMNS
from lendlake.sinks.files import UnsafeOutputError, write_csv
from lendlake.sources.files import HeaderMismatchError, read_csv_inferred
from lendlake.sources.tables import read_applications, read_call_batch, read_call_table, read_topic
from lendlake.streaming import jobs as stream_jobs
from tests.helpers import rows_of, same_rows


def _same_df(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


# ---------------------------------------------------------------- exports and loads

def test_loan_message_encoding_round_trip(spark, sf, scratch):
    apps = read_applications(spark, sf)
    out = scratch + "/messages"
    jobs.export_loan_messages(apps, out)
    lines = spark.read.text(out)
    assert lines.count() == apps.count()
    encoded = [json.loads(r["value"]) for r in lines.collect()]
    assert all(set(e) == {"application_id", "customer", "loan", "scoring", "documents", "decision_status",
                          "submitted_at"} and e["documents"] is None for e in encoded)
    expected = Counter()
    for r in apps.collect():
        t = r["event_time"]
        expected[(r["application_id"], r["customer_id"], r["region_code"], r["requested_amount"], r["term_months"],
                  r["credit_score"], r["risk_level"], None, None, r["decision_status"],
                  t.strftime("%Y-%m-%dT%H:%M:%SZ") if t else None)] += 1
    flat = Counter(tuple(r) for r in m.flatten_text_lines(lines).collect())
    assert flat == expected


def test_partitioned_export_replaces_only_present_dates(spark, data_root, scratch):
    apps = read_applications(spark, f"{data_root}/odd")
    out = scratch + "/by_date"
    jobs.export_applications_partitioned(apps, out)
    assert _same_df(spark.read.parquet(out).select(*APPLICATION_COLUMNS), apps.select(*APPLICATION_COLUMNS))
    day = apps.where(F.col("event_time").isNotNull()).select(F.min(F.to_date("event_time"))).first()[0]
    one_day = apps.where(F.to_date("event_time") == F.lit(day)).limit(3)
    jobs.export_applications_partitioned(one_day, out)
    back = spark.read.parquet(out)
    assert _same_df(back.where(F.col("event_date") == F.lit(day)).select(*APPLICATION_COLUMNS), one_day)
    others = apps.where(F.to_date("event_time").isNull() | (F.to_date("event_time") != F.lit(day)))
    assert _same_df(back.where(F.col("event_date").isNull() | (F.col("event_date") != F.lit(day)))
                    .select(*APPLICATION_COLUMNS), others.select(*APPLICATION_COLUMNS))


def test_csv_round_trip_keeps_text(spark, scratch):
    # Made-up raw call lines for the test: padding, quotes, commas, line breaks, empty and blank fields.
    rows = [("c1", " 2026-05-01 10:00:00", "client_1", " DE-NW ", "a,b", 'say "hi"', "line\nbreak", " 45", "TRUE"),
            ("c2", "", None, "   ", "", "x", "", "", "")]
    batch = spark.createDataFrame(rows, CALL_BATCH_SCHEMA)
    write_csv(batch, scratch + "/calls_csv")
    back = jobs.read_csv_text(spark, scratch + "/calls_csv", CALL_COLUMNS)
    expected = [tuple(None if v == "" else v for v in r) for r in rows]
    assert same_rows(rows_of(back), expected)


def test_inferred_read_of_quoted_text(spark, scratch):
    rows = [(1, 'says "no", then leaves', 2.5), (2, " spaced ", 3.0)]
    write_csv(spark.createDataFrame(rows, "n int, note string, amount double"), scratch + "/csv")
    found = read_csv_inferred(spark, scratch + "/csv")
    assert found.dtypes == [("n", "int"), ("note", "string"), ("amount", "double")]
    assert sorted(map(tuple, found.collect())) == rows


def test_typed_load_rejects_header_and_flags_misfits(spark, scratch):
    bad_header = scratch + "/bad_header"
    os.makedirs(bad_header)
    with open(bad_header + "/part.csv", "w") as f:
        f.write(",".join(reversed(APPLICATION_COLUMNS)) + "\n")
    with pytest.raises(HeaderMismatchError):
        jobs.load_applications_csv(spark, bad_header)

    # Made-up application lines for the test, with values that do not fit their columns.
    folder = scratch + "/apps_csv"
    os.makedirs(folder)
    lines = [",".join(APPLICATION_COLUMNS),
             "app_1,2026-05-01 10:00:00,cust_1,DE-NW,cash_loan,1000,12,700,low,approved,1000,web,false,30",
             "app_2,2026-02-30 10:00:00,cust_2,DE-BY,mortgage,12.5,x,700,low,pending,0,web,yes,-4",
             "app_3,,,,,,,,,,,,,",
             "app_4,2026-05-01 10:00:00,cust_4,DE-SN,auto_loan, 2000 ,60,99999999999,high,rejected,0,branch,TRUE,7"]
    with open(folder + "/part.csv", "w") as f:
        f.write("\n".join(lines) + "\n")
    loaded = {r["application_id"]: r for r in jobs.load_applications_csv(spark, folder).collect()}
    assert loaded["app_1"]["bad_fields"] == [] and loaded["app_1"]["requested_amount"] == 1000
    assert loaded["app_2"]["bad_fields"] == ["event_time", "requested_amount", "term_months",
                                             "employee_review_flag"]
    assert loaded["app_2"]["event_time"] is None and loaded["app_2"]["processing_time_sec"] == -4
    assert loaded["app_3"]["bad_fields"] == [] and loaded["app_3"]["customer_id"] is None
    assert loaded["app_4"]["bad_fields"] == ["credit_score"] and loaded["app_4"]["requested_amount"] == 2000
    assert loaded["app_4"]["employee_review_flag"] is True


def test_flatten_job_refuses_output_inside_input(spark, data_root, scratch):
    topic = f"{data_root}/sf0.001/loan_topic.parquet"
    with pytest.raises(UnsafeOutputError):
        jobs.run_flatten_loan_messages(spark, topic + "/out", records=read_topic(spark, f"{data_root}/sf0.001"),
                                       input_paths=(topic,))


def test_flatten_job_from_json_lines(spark, data_root, scratch):
    records = read_topic(spark, f"{data_root}/odd")
    text = records.where(F.col("value").isNotNull()).select(F.col("value").cast("string").alias("value"))
    text.write.text(scratch + "/lines")
    out = jobs.run_flatten_loan_messages(spark, scratch + "/flat", input_path=scratch + "/lines")
    assert _same_df(out, m.flatten_loan_messages(records.where(F.col("value").isNotNull())))


# ---------------------------------------------------------------- keyed calls table

def test_import_is_idempotent_and_quarantines(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    path, quarantine = scratch + "/calls", scratch + "/quarantine"
    calls_table.create_calls_table(spark, path, read_call_table(spark, tables))
    batch = read_call_batch(spark, tables)
    calls_table.import_call_batch(spark, batch, path, quarantine)
    first = calls_table.read_calls_table(spark, path).cache()
    assert first.select("call_id").distinct().count() == first.count()
    calls_table.import_call_batch(spark, batch, path, quarantine)
    assert _same_df(calls_table.read_calls_table(spark, path), first)
    assert not os.path.exists(path + "/_staging") or not os.listdir(path + "/_staging")
    accepted = first.count() - read_call_table(spark, tables).count()
    rejected = spark.read.parquet(quarantine).count()
    assert accepted > 0 and rejected > 0
    # The first run judged every batch row; the second rejected all of them (keys now in the table).
    assert rejected == 2 * batch.count() - accepted


def test_import_reads_only_the_days_of_its_batch(spark, scratch, monkeypatch):
    # Made-up calls of three days.
    row = lambda call: (call, "2026-05-01 10:00:00", *[None] * 7)
    batch = lambda *calls: spark.createDataFrame([row(c) for c in calls], CALL_BATCH_SCHEMA)
    path, read, days = scratch + "/calls", calls_table._read_parts, []
    calls_table.import_call_batch(spark, batch("call_20260501_1", "call_20260502_1", "call_20260503_1"), path, scratch + "/q1")
    monkeypatch.setattr(calls_table, "_read_parts", lambda s, p, parts: (days.extend(x.day for x in parts), read(s, p, parts))[1])
    done = calls_table.import_call_batch(spark, batch("call_20260502_1", "call_20260502_2", "call_20260504_1"), path, scratch + "/q2")
    assert days == ["20260502"] and (done["rows_written"], done["rows_quarantined"]) == (2, 1)
    assert calls_table.read_calls_table(spark, path).count() == 5


def test_upsert_is_idempotent_and_atomic(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    path = scratch + "/calls"
    calls_table.create_calls_table(spark, path, read_call_table(spark, tables))
    batch = read_call_batch(spark, tables)
    calls_table.upsert_call_batch(spark, batch, path, scratch + "/q1")
    once = calls_table.read_calls_table(spark, path).cache()
    calls_table.upsert_call_batch(spark, batch, path, scratch + "/q2")
    assert _same_df(calls_table.read_calls_table(spark, path), once)
    reasons = {r["reasons"] for r in spark.read.parquet(scratch + "/q1").select("reasons").distinct().collect()}
    assert reasons <= {"null_key", "bad_value", "conflicting_versions"} and "bad_value" in reasons


def test_failed_changes_leave_the_calls_table_as_it_was(spark, data_root, scratch, monkeypatch):
    tables, path = f"{data_root}/odd", scratch + "/calls"
    calls_table.create_calls_table(spark, path, read_call_table(spark, tables))
    batch = read_call_batch(spark, tables)

    def crash(*args):
        raise RuntimeError("stopped before the commit")

    for change in (calls_table.import_call_batch, calls_table.upsert_call_batch):
        with monkeypatch.context() as patch:
            patch.setattr(calls_table, "_commit", crash)
            with pytest.raises(RuntimeError):
                change(spark, batch, path, scratch + "/q")
        assert _same_df(calls_table.read_calls_table(spark, path), read_call_table(spark, tables))
    assert calls_table.calls_table_history(spark, path).count() == 1


def test_merge_quarantines_each_row_once_and_rewrites_only_touched_days(spark, scratch):
    # Made-up calls: one id with two versions and an unusable row, one replaced, one new without a day in its id.
    row = lambda i, client, duration="5": (i, "2026-05-01 10:00:00", client, None, None, None, None, duration, None)
    schema = ", ".join(f"{c} string" for c in CALL_COLUMNS)
    path = scratch + "/calls"
    first = [row("call_20260501_1", "a"), row("call_20260502_1", "a"), row("call_20260503_1", "a")]
    calls_table.import_call_batch(spark, spark.createDataFrame(first, schema), path, scratch + "/q0")
    batch = [row("call_20260501_1", "b"), row("call_20260501_1", "c"), row("call_20260501_1", "d", "x"),
             row("call_20260502_1", "b"), row("call_20260502_1", "b"), row("7", "e")]
    before = set(calls_table.read_calls_table(spark, path).inputFiles())
    calls_table.upsert_call_batch(spark, spark.createDataFrame(batch, schema), path, scratch + "/q")
    table = calls_table.read_calls_table(spark, path)
    assert {r.call_id: r.client_id for r in table.collect()} == {
        "call_20260501_1": "a", "call_20260502_1": "b", "call_20260503_1": "a", "7": "e"}
    kept = {f.split("day=")[1].split("/")[0] for f in before & set(table.inputFiles())}
    assert kept == {"20260501", "20260503"}
    rejected = Counter((r.client_id, r.reasons) for r in spark.read.parquet(scratch + "/q").collect())
    assert rejected == {("b", "conflicting_versions"): 1, ("c", "conflicting_versions"): 1, ("d", "bad_value"): 1}
    assert calls_table.calls_table_history(spark, path).collect()[-1].rows_quarantined == 3


def test_snapshot_is_a_copy(spark, sf, scratch):
    table = read_call_table(spark, sf)
    calls_table.snapshot_calls_table(spark, table, scratch + "/snap")
    assert _same_df(spark.read.parquet(scratch + "/snap"), table.select(*CALL_COLUMNS))


# ---------------------------------------------------------------- topic: incremental and streams


def test_changes_turn_the_old_calls_table_into_the_new(spark, data_root, scratch):
    tables, path = f"{data_root}/odd", scratch + "/calls"
    before = read_call_table(spark, tables).select(*CALL_COLUMNS)
    calls_table.create_calls_table(spark, path, before)
    calls_table.upsert_call_batch(spark, read_call_batch(spark, tables), path, scratch + "/q")
    after = calls_table.read_calls_table(spark, path)
    for old, new in ((before, after), (after, before)):
        changes = calls_table.calls_changes(old, new).cache()
        applied = (old.join(changes, "call_id", "left_anti")
                   .unionByName(changes.where("change <> 'deleted'").select(*CALL_COLUMNS)))
        assert _same_df(applied, new) and not changes.isEmpty()
        assert changes.where("(change = 'updated') <> coalesce(size(changed_columns) > 0, false)").isEmpty()
    assert calls_table.calls_changes(after, after).isEmpty()


def _land(records, folder, part):
    records.write.mode("append").parquet(f"{folder}/part{part}")


def test_stream_flatten_restarts_without_loss_or_repeats(spark, data_root, scratch):
    records = read_topic(spark, f"{data_root}/odd").cache()
    landing, out, ckpt = scratch + "/landing", scratch + "/flat", scratch + "/ckpt"
    waves = [records.where(F.pmod(F.col("offset"), F.lit(3)) == k) for k in range(3)]
    for k, wave in enumerate(waves):
        _land(wave, landing, k)
        source = stream_jobs.topic_stream_from_files(spark, landing + "/*")
        stream_jobs.start_flatten_to_parquet(source, out, ckpt).awaitTermination()
    source = stream_jobs.topic_stream_from_files(spark, landing + "/*")
    stream_jobs.start_flatten_to_parquet(source, out, ckpt).awaitTermination()
    assert _same_df(spark.read.parquet(out), m.flatten_loan_messages(records))


def test_stream_document_counts_and_late_messages(spark, data_root, scratch):
    from lendlake.operators import topic_reports
    records = read_topic(spark, f"{data_root}/odd").cache()
    landing = scratch + "/landing"
    for k in range(2):
        _land(records.where(F.pmod(F.col("offset"), F.lit(2)) == k), landing, k)
        source = stream_jobs.topic_stream_from_files(spark, landing + "/*")
        stream_jobs.start_document_status_counts(source, scratch + "/counts", scratch + "/c1").awaitTermination()
        source = stream_jobs.topic_stream_from_files(spark, landing + "/*")
        stream_jobs.start_late_message_report(source, scratch + "/late", scratch + "/c2").awaitTermination()
    expected = topic_reports.document_verification_status(records).drop("share")
    assert _same_df(spark.read.parquet(scratch + "/counts"), expected)
    assert _same_df(spark.read.parquet(scratch + "/late"), topic_reports.late_messages(records))


def test_stream_hourly_volume_counts_only_on_time_records(spark, data_root, scratch):
    records = read_topic(spark, f"{data_root}/sf0.001")
    source = stream_jobs.topic_stream_from_files(spark, f"{data_root}/sf0.001", file_glob="loan_topic.parquet")
    stream_jobs.start_hourly_loan_volume(source, scratch + "/hourly", scratch + "/ckpt").awaitTermination()
    hourly = stream_jobs.read_hourly_loan_volume(spark, scratch + "/hourly")
    streamed = {r["hour_start"]: r["n_messages"] for r in hourly.collect()}
    batch = (m.parse_records(records)
             .select(F.date_trunc("hour", F.to_timestamp(F.col("msg.submitted_at"), "yyyy-MM-dd'T'HH:mm:ssX"))
                     .alias("h"))
             .where(F.col("h").isNotNull()).groupBy("h").count().collect())
    per_hour = {r["h"]: r["count"] for r in batch}
    # All records arrive at once, before the watermark moves: every hour appears, the last ones too.
    assert streamed == per_hour


def test_publish_sends_nothing_when_a_line_is_rejected(spark, data_root, monkeypatch):
    sent = []
    monkeypatch.setattr(jobs, "publish", lambda df, servers, topic: sent.append(df.count()))
    records = read_topic(spark, f"{data_root}/odd")
    rejected = jobs.publish_loan_messages(records, "broker:9092", "loan_applications")
    invalid = m.loan_message_validate(records).where(~F.col("is_valid")).count()
    assert rejected.count() == invalid > 0 and sent == []
    valid = records.join(m.loan_message_validate(records).where("is_valid"), ["partition", "offset"], "left_semi")
    assert jobs.publish_loan_messages(valid, "broker:9092", "loan_applications").isEmpty()
    assert sent == [valid.count()]


# ---------------------------------------------------------------- sampling, sketches, models

def test_sample_bounds_and_subset(spark, data_root):
    apps = read_applications(spark, f"{data_root}/sf0.1")
    sample = application_quality.sample_applications_by_region(apps)
    sizes = Counter(r["region_code"] for r in apps.select("region_code").collect())
    got = Counter(r["region_code"] for r in sample.select("region_code").collect())
    for region, n in sizes.items():
        assert abs(got[region] - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1e-9, region
    assert sample.exceptAll(apps).isEmpty()
    assert _same_df(sample, application_quality.sample_applications_by_region(apps))


def test_approx_distinct_customers_within_bounds(spark, sf):
    apps = read_applications(spark, sf)
    est = {r["date"]: (r["approx_customers"], r["n_rows"])
           for r in approximate.approx_distinct_customers_by_day(apps).collect()}
    exact = apps.groupBy(F.to_date("event_time").alias("date")).agg(
        F.countDistinct("customer_id").alias("n"), F.count(F.lit(1)).alias("rows")).collect()
    assert len(est) == len(exact)
    for r in exact:
        approx, rows = est[r["date"]]
        assert rows == r["rows"]
        assert approx == r["n"] if r["n"] < 100 else abs(approx - r["n"]) <= 0.05 * r["n"]


def test_approx_quantiles_rank_error(spark, sf):
    apps = read_applications(spark, sf)
    values = {}
    for r in apps.where(F.col("processing_time_sec").isNotNull()).select("channel", "processing_time_sec").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in approximate.approx_processing_time_quantiles(apps).collect():
        v = sorted(values[r["channel"]])
        n = len(v)
        assert r["n_timed"] == n
        for p, name in ((0.25, "p25_sec"), (0.5, "p50_sec"), (0.9, "p90_sec"), (0.99, "p99_sec")):
            q = r[name]
            lo = sum(1 for x in v if x < q)
            hi = sum(1 for x in v if x <= q)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n, (r["channel"], name)


def test_approval_classifier_held_out_auc_and_saved_model(spark, sf, scratch):
    from pyspark.ml import PipelineModel
    apps = read_applications(spark, sf)
    rows = models.approval_training_rows(apps)
    train, test = rows.randomSplit([0.7, 0.3], seed=11)
    model = models.fit_approval_classifier(train)
    assert models.area_under_roc(models.score_approval(model, test)) >= 0.70
    scored = models.approval_classifier(apps, scratch + "/model")
    assert scored.count() == rows.count()
    assert scored.where((F.col("p_approved") < 0) | (F.col("p_approved") > 1)).isEmpty()
    reloaded = models.score_approval(PipelineModel.load(scratch + "/model"), rows)
    assert _same_df(reloaded, scored)


def test_segments_and_answer_model_cover_all_rows(spark, sf):
    apps = read_applications(spark, sf)
    segments = models.applicant_segments(apps)
    assert segments.agg(F.sum("n_applications")).first()[0] == apps.count()
    calls = read_call_table(spark, sf)
    schedule = models.call_answer_model(calls)
    timed = calls.where(F.col("call_status").isNotNull() & F.col("call_time").isNotNull()).count()
    assert schedule.agg(F.sum("n_calls")).first()[0] == timed
    assert schedule.where((F.col("p_answered") < 0) | (F.col("p_answered") > 1)).isEmpty()


def test_stream_daily_summary_equals_batch(spark, sf, scratch):
    from lendlake.operators.applications import daily_region_summary
    apps = read_applications(spark, sf)
    landing, out, ckpt = scratch + "/landing", scratch + "/out", scratch + "/ckpt"
    for k in range(2):
        write_csv(apps.where(F.pmod(F.xxhash64(*APPLICATION_COLUMNS), F.lit(2)) == k), landing, mode="append")
        source = stream_jobs.applications_stream(spark, landing, fmt="csv")
        stream_jobs.start_daily_region_summary(source, out, ckpt).awaitTermination()
    assert _same_df(spark.read.parquet(out), daily_region_summary(apps))
    assert spark.read.schema(APPLICATIONS_SCHEMA).option("header", True).csv(landing).count() == apps.count()


def test_flat_by_submission_date_round_trip_and_pruning(spark, data_root, scratch):
    from lendlake.functions.timefmt import message_date
    records = read_topic(spark, f"{data_root}/odd")
    out = scratch + "/flat_by_day"
    jobs.export_flat_by_submission_date(records, out)
    back = spark.read.parquet(out)
    expected = m.flatten_loan_messages(records).withColumn("submitted_date", message_date(F.col("submitted_at")))
    assert _same_df(back.select(*expected.columns), expected)
    day = back.where(F.col("submitted_date").isNotNull()).select(F.min("submitted_date")).first()[0]
    one_day = back.where(F.col("submitted_date") == F.lit(day))
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(submitted_date" in plan
    assert _same_df(one_day.select(*expected.columns), expected.where(F.col("submitted_date") == F.lit(day)))


def test_calls_table_history_records_each_change(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    path, quarantine = scratch + "/calls", scratch + "/q"
    initial = read_call_table(spark, tables)
    calls_table.create_calls_table(spark, path, initial)
    batch = read_call_batch(spark, tables)
    loaded = calls_table.import_call_batch(spark, batch, path, quarantine)
    after_import = calls_table.read_calls_table(spark, path).count()
    calls_table.upsert_call_batch(spark, batch, path, quarantine)
    history = calls_table.calls_table_history(spark, path).collect()
    assert [h["operation"] for h in history] == ["create", "import", "upsert"]
    assert history[0]["rows_written"] == initial.count()
    assert history[1]["rows_written"] == loaded["rows_written"] == after_import - initial.count()
    assert history[1]["rows_written"] + history[1]["rows_quarantined"] == batch.count()
    assert history[2]["rows_written"] == calls_table.read_calls_table(spark, path).count()
    assert len({h["version"] for h in history}) == 3
    assert spark.read.parquet(quarantine).count() == history[1]["rows_quarantined"] + history[2]["rows_quarantined"]


def test_quarantine_report_counts_each_reason(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    path, quarantine = scratch + "/calls", scratch + "/q"
    calls_table.create_calls_table(spark, path, read_call_table(spark, tables))
    batch = read_call_batch(spark, tables)
    calls_table.import_call_batch(spark, batch, path, quarantine)
    rows = spark.read.parquet(quarantine).collect()
    expected = Counter(reason for r in rows for reason in r["reasons"].split(","))
    report = {r["reason"]: r["n_rows"] for r in calls_table.quarantine_report(spark, quarantine).collect()}
    assert report == dict(expected)
    assert set(report) <= {"null_key", "duplicate_in_batch", "exists_in_table", "bad_call_time",
                           "bad_duration_sec", "bad_follow_up_required"}
