"""Jobs over a folder of lending tables: one function per report, each ``(spark, tables_dir)``.

``tables_dir`` holds ``loan_applications``, ``loan_topic``, ``call_batch``,
``call_table`` and ``client_links`` as Parquet.  Each function returns a lazy DataFrame with
the report's columns.  Jobs whose work includes writing (exports,
quarantines, table loads, streams) write under a fresh run folder in the
session's shared working folder (``spark.checkpoint.dir``) and return what
they wrote, read back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from lendlake.operators import (
    application_history as history, application_quality as quality, applications as apps_ops,
    approximate, attribution, call_loading, calls as calls_ops, identities, message_shapes,
    messages as msg_ops, models, scorecard, topic_reports,
)
from lendlake.plans import calls_table, incremental, jobs, refresh
from lendlake.schemas import CALL_BATCH_SCHEMA
from lendlake.session import new_run_dir
from lendlake.sinks.files import read_written_csv
from lendlake.sources.tables import (
    read_applications, read_call_batch, read_call_table, read_client_links, read_topic, table_path,
)
from lendlake.streaming import jobs as stream_jobs


# ---------------------------------------------------------------- applications

def daily_region_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily regional summary, overwritten to a Parquet folder and read back."""
    out = new_run_dir(spark, "daily_region_summary")
    result = apps_ops.daily_region_summary(read_applications(spark, tables_dir))
    result.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def daily_region_summary_canonical(spark, tables_dir):
    return apps_ops.daily_region_summary_canonical(read_applications(spark, tables_dir))


def applications_by_date_region(spark, tables_dir):
    return apps_ops.applications_by_date_region(read_applications(spark, tables_dir))


def approval_rate_by_region(spark, tables_dir):
    return apps_ops.approval_rate_by_region(read_applications(spark, tables_dir))


def risk_level_distribution(spark, tables_dir):
    return apps_ops.risk_level_distribution(read_applications(spark, tables_dir))


def daily_summary_rollup(spark, tables_dir):
    return apps_ops.daily_summary_rollup(read_applications(spark, tables_dir))


def monthly_region_summary(spark, tables_dir):
    return apps_ops.monthly_region_summary(read_applications(spark, tables_dir))


def approval_rate_by_channel(spark, tables_dir):
    return apps_ops.approval_rate_by_channel(read_applications(spark, tables_dir))


def approval_rate_by_product_term(spark, tables_dir):
    return apps_ops.approval_rate_by_product_term(read_applications(spark, tables_dir))


def decision_mix_by_region(spark, tables_dir):
    return apps_ops.decision_mix_by_region(read_applications(spark, tables_dir))


def credit_score_band_approval(spark, tables_dir):
    return apps_ops.credit_score_band_approval(read_applications(spark, tables_dir))


def risk_level_by_score_band(spark, tables_dir):
    return apps_ops.risk_level_by_score_band(read_applications(spark, tables_dir))


def processing_time_by_channel(spark, tables_dir):
    return apps_ops.processing_time_by_channel(read_applications(spark, tables_dir))


def hourly_application_profile(spark, tables_dir):
    return apps_ops.hourly_application_profile(read_applications(spark, tables_dir))


def distinct_customers_by_region_day(spark, tables_dir):
    return apps_ops.distinct_customers_by_region_day(read_applications(spark, tables_dir))


def repeat_applicants(spark, tables_dir):
    return apps_ops.repeat_applicants(read_applications(spark, tables_dir))


def top_customers_by_applications(spark, tables_dir):
    return apps_ops.top_customers_by_applications(read_applications(spark, tables_dir))


def application_latest_status(spark, tables_dir):
    return history.application_latest_status(read_applications(spark, tables_dir))


def time_to_decision(spark, tables_dir):
    return history.time_to_decision(read_applications(spark, tables_dir))


def review_backlog_by_day(spark, tables_dir):
    return history.review_backlog_by_day(read_applications(spark, tables_dir))


def decision_latency_by_channel(spark, tables_dir):
    return history.decision_latency_by_channel(read_applications(spark, tables_dir))


def application_status_history(spark, tables_dir):
    return history.application_status_history(read_applications(spark, tables_dir))


def customer_exposure_at_application(spark, tables_dir):
    return history.customer_exposure_at_application(read_applications(spark, tables_dir))


def applications_exact_duplicates(spark, tables_dir):
    return history.applications_exact_duplicates(read_applications(spark, tables_dir))


def applications_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct application rows, written to Parquet and read back."""
    out = new_run_dir(spark, "applications_dedup")
    jobs.write_deduplicated_applications(read_applications(spark, tables_dir), out)
    return spark.read.parquet(out)


def cumulative_approved_by_region(spark, tables_dir):
    return history.cumulative_approved_by_region(read_applications(spark, tables_dir))


def daily_change_by_region(spark, tables_dir):
    return history.daily_change_by_region(read_applications(spark, tables_dir))


def rolling_7day_applications(spark, tables_dir):
    return history.rolling_7day_applications(read_applications(spark, tables_dir))


def region_rank_by_day(spark, tables_dir):
    return history.region_rank_by_day(read_applications(spark, tables_dir))


def applications_out_of_period(spark, tables_dir):
    return quality.applications_out_of_period(read_applications(spark, tables_dir))


def applications_quality_report(spark, tables_dir):
    return quality.applications_quality_report(read_applications(spark, tables_dir))


def applications_decision_check(spark, tables_dir):
    return quality.applications_decision_check(read_applications(spark, tables_dir))


def sample_applications_by_region(spark, tables_dir):
    return quality.sample_applications_by_region(read_applications(spark, tables_dir))


def applications_to_loan_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applications encoded as loan messages, written as JSON lines; returns id and value."""
    out = new_run_dir(spark, "applications_to_loan_messages")
    encoded = jobs.encode_loan_messages(read_applications(spark, tables_dir))
    encoded.write.mode("overwrite").parquet(out + "/_encoded")
    encoded = spark.read.parquet(out + "/_encoded")
    jobs.write_json_lines(encoded, out + "/messages")
    return encoded


def applications_partitioned_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows written partitioned by event date (only the present dates replaced), read back."""
    out = new_run_dir(spark, "applications_partitioned_export")
    jobs.export_applications_partitioned(read_applications(spark, tables_dir), out)
    return spark.read.parquet(out)


def approx_distinct_customers_by_day(spark, tables_dir):
    return approximate.approx_distinct_customers_by_day(read_applications(spark, tables_dir))


def approx_processing_time_quantiles(spark, tables_dir):
    return approximate.approx_processing_time_quantiles(read_applications(spark, tables_dir))


def approval_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approval probabilities for every decided application; the fitted model is saved."""
    model_dir = new_run_dir(spark, "approval_classifier") + "/model"
    return models.approval_classifier(read_applications(spark, tables_dir), model_dir)


def applicant_segments(spark, tables_dir):
    return models.applicant_segments(read_applications(spark, tables_dir))


def stream_daily_region_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily summary maintained by a stream over the application table's files."""
    run = new_run_dir(spark, "stream_daily_region_summary")
    source = stream_jobs.applications_stream(spark, tables_dir, fmt="parquet",
                                             file_glob="loan_applications.parquet")
    query = stream_jobs.start_daily_region_summary(source, run + "/out", run + "/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(run + "/out")


# ---------------------------------------------------------------- calls table

def calls_by_campaign_status(spark, tables_dir):
    return calls_ops.calls_by_campaign_status(read_call_table(spark, tables_dir))


def call_response_rate_by_region_campaign(spark, tables_dir):
    return calls_ops.call_response_rate_by_region_campaign(read_call_table(spark, tables_dir))


def call_duration_by_status(spark, tables_dir):
    return calls_ops.call_duration_by_status(read_call_table(spark, tables_dir))


def call_volume_by_hour(spark, tables_dir):
    return calls_ops.call_volume_by_hour(read_call_table(spark, tables_dir))


def latest_call_per_client(spark, tables_dir):
    return calls_ops.latest_call_per_client(read_call_table(spark, tables_dir))


def follow_up_queue(spark, tables_dir):
    return calls_ops.follow_up_queue(read_call_table(spark, tables_dir))


def client_contact_frequency(spark, tables_dir):
    return calls_ops.client_contact_frequency(read_call_table(spark, tables_dir))


def call_gaps_per_client(spark, tables_dir):
    return calls_ops.call_gaps_per_client(read_call_table(spark, tables_dir))


def contact_sessions(spark, tables_dir):
    return calls_ops.contact_sessions(read_call_table(spark, tables_dir))


def callback_kept(spark, tables_dir):
    return calls_ops.callback_kept(read_call_table(spark, tables_dir))


def call_answer_model(spark, tables_dir):
    return models.call_answer_model(read_call_table(spark, tables_dir))


def calls_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calls table written as headed CSV, read back as text."""
    out = new_run_dir(spark, "calls_csv_export")
    jobs.export_calls_csv(read_call_table(spark, tables_dir), out)
    return read_written_csv(spark, out, CALL_BATCH_SCHEMA)


def calls_snapshot_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A one-time Parquet snapshot of the calls table, read back."""
    out = new_run_dir(spark, "calls_snapshot_export")
    calls_table.snapshot_calls_table(spark, read_call_table(spark, tables_dir), out)
    return spark.read.parquet(out)


def calls_table_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History of a calls table created from call_table, then loaded and merged with call_batch."""
    run, path = _loaded_table(spark, tables_dir, "calls_table_history")
    batch = read_call_batch(spark, tables_dir)
    calls_table.import_call_batch(spark, batch, path, run + "/quarantine")
    calls_table.upsert_call_batch(spark, batch, path, run + "/quarantine")
    return calls_table.calls_table_history(spark, path)


def calls_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What merging call_batch changes in the calls table, written to its own folder and read back."""
    run, path = _loaded_table(spark, tables_dir, "calls_change_feed")
    before = calls_table.read_calls_table(spark, path)
    calls_table.upsert_call_batch(spark, read_call_batch(spark, tables_dir), path, run + "/quarantine")
    calls_table.write_changes(before, calls_table.read_calls_table(spark, path), run + "/changes")
    return spark.read.parquet(run + "/changes")


def calls_quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejections per reason after loading, then merging, call_batch into a table made from call_table."""
    run, path = _loaded_table(spark, tables_dir, "calls_quarantine_report")
    batch = read_call_batch(spark, tables_dir)
    calls_table.import_call_batch(spark, batch, path, run + "/quarantine")
    calls_table.upsert_call_batch(spark, batch, path, run + "/quarantine")
    return calls_table.quarantine_report(spark, run + "/quarantine")


# ---------------------------------------------------------------- call batch

def calls_batch_typed(spark, tables_dir):
    return call_loading.calls_batch_typed(read_call_batch(spark, tables_dir))


def calls_type_check(spark, tables_dir):
    return call_loading.calls_type_check(read_call_batch(spark, tables_dir))


def calls_key_check(spark, tables_dir):
    return call_loading.calls_key_check(read_call_batch(spark, tables_dir), read_call_table(spark, tables_dir))


def calls_exact_duplicates(spark, tables_dir):
    return call_loading.calls_exact_duplicates(read_call_batch(spark, tables_dir))


def campaign_daily_funnel(spark, tables_dir):
    return call_loading.campaign_daily_funnel(read_call_batch(spark, tables_dir))


def approx_frequent_clients(spark, tables_dir):
    return call_loading.approx_frequent_clients(read_call_batch(spark, tables_dir))


def _loaded_table(spark: SparkSession, tables_dir: str, job: str) -> tuple[str, str]:
    run = new_run_dir(spark, job)
    path = run + "/calls"
    calls_table.create_calls_table(spark, path, read_call_table(spark, tables_dir))
    return run, path


def calls_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calls table after loading the batch (clean rows with new keys only)."""
    run, path = _loaded_table(spark, tables_dir, "calls_import")
    calls_table.import_call_batch(spark, read_call_batch(spark, tables_dir), path, run + "/quarantine")
    return calls_table.read_calls_table(spark, path)


def calls_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calls table after merging the batch (replace or insert, conflicts left alone)."""
    run, path = _loaded_table(spark, tables_dir, "calls_upsert")
    calls_table.upsert_call_batch(spark, read_call_batch(spark, tables_dir), path, run + "/quarantine")
    return calls_table.read_calls_table(spark, path)


# ---------------------------------------------------------------- loan topic

def flatten_loan_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat table (one row per document), overwritten to Parquet and read back."""
    out = new_run_dir(spark, "flatten_loan_messages")
    return jobs.run_flatten_loan_messages(spark, out, records=read_topic(spark, tables_dir),
                                          input_paths=(table_path(tables_dir, "loan_topic"),))


def flatten_loan_messages_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "flatten_loan_messages_dedup")
    msg_ops.flatten_loan_messages_dedup(read_topic(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def kafka_payload_decode(spark, tables_dir):
    return msg_ops.kafka_payload_decode(read_topic(spark, tables_dir))


def loan_message_validate(spark, tables_dir):
    return msg_ops.loan_message_validate(read_topic(spark, tables_dir))


def publish_loan_messages(spark: SparkSession, tables_dir: str, servers: str = "localhost:9092",
                          topic: str = "loan_applications") -> DataFrame:
    """Rejected lines; the topic is published to only when there are none."""
    return jobs.publish_loan_messages(read_topic(spark, tables_dir), servers, topic)


def messages_parse_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined records, written to their own folder and read back."""
    out = new_run_dir(spark, "messages_parse_errors")
    jobs.quarantine_records(msg_ops.messages_parse_errors(read_topic(spark, tables_dir)), out)
    return spark.read.parquet(out)


def message_redeliveries(spark, tables_dir):
    return msg_ops.message_redeliveries(read_topic(spark, tables_dir))


def message_field_profile(spark, tables_dir):
    return message_shapes.message_field_profile(read_topic(spark, tables_dir))


def document_sets(spark, tables_dir):
    return message_shapes.document_sets(read_topic(spark, tables_dir))


def documents_per_message(spark, tables_dir):
    return msg_ops.documents_per_message(read_topic(spark, tables_dir))


def approved_with_open_documents(spark, tables_dir):
    return msg_ops.approved_with_open_documents(read_topic(spark, tables_dir))


def missing_verified_passport(spark, tables_dir):
    return msg_ops.missing_verified_passport(read_topic(spark, tables_dir))


def topic_partition_offsets(spark, tables_dir):
    return msg_ops.topic_partition_offsets(read_topic(spark, tables_dir))


def repeated_application_ids(spark, tables_dir):
    return msg_ops.repeated_application_ids(read_topic(spark, tables_dir))


def loan_amount_histogram(spark, tables_dir):
    return topic_reports.loan_amount_histogram(read_topic(spark, tables_dir))


def credit_score_by_amount(spark, tables_dir):
    return topic_reports.credit_score_by_amount(read_topic(spark, tables_dir))


def credit_score_amount_trend(spark, tables_dir):
    return topic_reports.credit_score_amount_trend(read_topic(spark, tables_dir))


def document_verification_status(spark, tables_dir):
    return topic_reports.document_verification_status(read_topic(spark, tables_dir))


def message_arrival_delay(spark, tables_dir):
    return topic_reports.message_arrival_delay(read_topic(spark, tables_dir))


def messages_by_day_region(spark, tables_dir):
    return topic_reports.messages_by_day_region(read_topic(spark, tables_dir))


def flat_messages_by_submission_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat table written partitioned by UTC submission date, read back."""
    out = new_run_dir(spark, "flat_messages_by_submission_date")
    jobs.export_flat_by_submission_date(read_topic(spark, tables_dir), out)
    return spark.read.parquet(out)


def late_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late records written to their own folder by a stream over the topic, read back."""
    run = new_run_dir(spark, "late_message_report")
    source = _topic_stream(spark, tables_dir)
    stream_jobs.start_late_message_report(source, run + "/late", run + "/checkpoint").awaitTermination()
    return spark.read.parquet(run + "/late")


def flatten_topic_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Output of scheduled incremental runs (a first run, then one that finds nothing new)."""
    out = new_run_dir(spark, "flatten_topic_incremental")
    records = read_topic(spark, tables_dir)
    incremental.run_incremental_flatten(spark, records, out)
    incremental.run_incremental_flatten(spark, records, out)
    return incremental.read_incremental_output(spark, out)


def flatten_topic_rewind(spark: SparkSession, tables_dir: str,
                         moment: datetime = datetime(2026, 5, 15, tzinfo=timezone.utc)) -> DataFrame:
    """The flat rows made again by rewinding the incremental flatten to ``moment``, with their positions."""
    out = new_run_dir(spark, "flatten_topic_rewind")
    records = read_topic(spark, tables_dir)
    incremental.run_incremental_flatten(spark, records, out)
    rewound = incremental.rewind_flatten(spark, records, out, moment)
    return incremental.read_run(spark, out, rewound["run"])


def stream_flatten_to_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat rows appended by a checkpointed stream over the topic, read back."""
    run = new_run_dir(spark, "stream_flatten_to_parquet")
    source = _topic_stream(spark, tables_dir)
    stream_jobs.start_flatten_to_parquet(source, run + "/flat", run + "/checkpoint").awaitTermination()
    return spark.read.parquet(run + "/flat")


def stream_document_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_document_status_counts")
    source = _topic_stream(spark, tables_dir)
    stream_jobs.start_document_status_counts(source, run + "/counts", run + "/checkpoint").awaitTermination()
    return spark.read.parquet(run + "/counts")


def stream_hourly_loan_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_hourly_loan_volume")
    source = _topic_stream(spark, tables_dir)
    stream_jobs.start_hourly_loan_volume(source, run + "/hourly", run + "/checkpoint").awaitTermination()
    return stream_jobs.read_hourly_loan_volume(spark, run + "/hourly")


def _topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic table in ``tables_dir``, one file or a folder of files, read as a stream of records."""
    # As a pattern the path may name a file, which a stream's plain path may not.
    return stream_jobs.topic_stream_from_files(spark, f"{tables_dir.rstrip('/')}/loan_topic.{{parquet}}")


# ---------------------------------------------------------------- across sources

def nightly_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tables that one refresh published over all inputs, with their row counts."""
    run, path = _loaded_table(spark, tables_dir, "nightly_refresh")
    refresh.run_refresh(spark, read_call_batch(spark, tables_dir), read_applications(spark, tables_dir),
                        read_topic(spark, tables_dir), path, run + "/published")
    return refresh.published_tables(spark, run + "/published")


def call_to_application_conversion(spark, tables_dir):
    return attribution.call_to_application_conversion(
        read_call_table(spark, tables_dir), read_client_links(spark, tables_dir), read_applications(spark, tables_dir))


def campaign_lift(spark, tables_dir):
    return attribution.campaign_lift(
        read_call_table(spark, tables_dir), read_client_links(spark, tables_dir), read_applications(spark, tables_dir))


def customer_identities(spark, tables_dir):
    return identities.customer_identities(read_client_links(spark, tables_dir))


def customer_profiles(spark, tables_dir):
    return identities.customer_profiles(
        read_client_links(spark, tables_dir), read_call_table(spark, tables_dir), read_applications(spark, tables_dir))


def region_daily_scorecard(spark, tables_dir):
    return scorecard.region_daily_scorecard(read_applications(spark, tables_dir), read_call_batch(spark, tables_dir),
                     read_topic(spark, tables_dir))


def region_code_spellings(spark, tables_dir):
    return scorecard.region_code_spellings(read_applications(spark, tables_dir), read_call_batch(spark, tables_dir),
                                           read_call_table(spark, tables_dir), read_topic(spark, tables_dir))
