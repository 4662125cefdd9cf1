"""Structured Streaming jobs over the loan topic and application landing files.

The transforms are the batch ones (flatten, document counts, daily summary,
late-message filter), applied to a streaming frame.  Progress and aggregate
state live in each query's checkpoint folder, so a stopped query resumes
where it left off: nothing is lost and nothing is counted twice.  One
checkpoint per output; never write batch output into a streaming sink's folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendlake.functions.timefmt import parse_message_time
from lendlake.operators.applications import daily_region_summary
from lendlake.operators.messages import flatten_loan_messages, parse_records
from lendlake.operators.topic_reports import late_messages
from lendlake.schemas import APPLICATIONS_SCHEMA, TOPIC_SCHEMA
from lendlake.sources.files import CSV_OPTIONS


# ---------------------------------------------------------------- sources

def topic_stream_from_files(spark: SparkSession, folder: str, file_glob: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic records landed as Parquet files with Kafka columns, read as a stream.

    Files are picked up in arrival order; each record is processed once per
    checkpoint.  Use ``lendlake.sources.kafka.read_kafka_stream`` for a live
    topic: both give the same columns.
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def json_lines_stream(spark: SparkSession, folder: str) -> DataFrame:
    """JSON-lines files landing in ``folder`` as a stream of topic-shaped records."""
    lines = spark.readStream.text(folder)
    return lines.select(F.col("value").cast("binary").alias("value"),
                        F.lit(None).cast("int").alias("partition"),
                        F.lit(None).cast("bigint").alias("offset"),
                        F.lit(None).cast("timestamp").alias("timestamp"))


def applications_stream(spark: SparkSession, folder: str, fmt: str = "csv",
                        file_glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Application files arriving in a landing folder (headed CSV by default), as a stream.

    ``file_glob`` restricts the files picked up (for example ``*.csv``).
    """
    reader = spark.readStream.schema(APPLICATIONS_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "csv":
        return reader.options(**CSV_OPTIONS).csv(folder)
    return reader.format(fmt).load(folder)


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


# ---------------------------------------------------------------- queries

def start_flatten_to_parquet(records: DataFrame, output_dir: str, checkpoint_dir: str,
                             available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Flatten arriving records and append each micro-batch to Parquet.

    The file sink logs committed batches next to the data, so a restart
    neither drops nor repeats records.  No watermark: late records are
    appended like any other and redeliveries contribute again.
    """
    writer = (flatten_loan_messages(records).writeStream.format("parquet")
              .option("path", output_dir).option("checkpointLocation", checkpoint_dir)
              .outputMode("append"))
    return _trigger(writer, available_now, interval).start()


def _publish_full_table(output_dir: str):
    def publish(batch: DataFrame, epoch_id: int) -> None:
        # The complete result table of this micro-batch replaces the published one;
        # a replayed epoch writes the same table again.
        batch.write.mode("overwrite").parquet(output_dir)
    return publish


def document_status_counts(records: DataFrame) -> DataFrame:
    """Documents per type and status over flat rows with at least one document column."""
    flat = flatten_loan_messages(records)
    return (flat.where(F.col("document_type").isNotNull() | F.col("document_status").isNotNull())
            .groupBy("document_type", "document_status")
            .agg(F.count(F.lit(1)).alias("n_documents")))


def start_document_status_counts(records: DataFrame, output_dir: str, checkpoint_dir: str,
                                 available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Running document counts; the full current table is published after each micro-batch."""
    writer = (document_status_counts(records).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_publish_full_table(output_dir)))
    return _trigger(writer, available_now, interval).start()


def start_daily_region_summary(apps: DataFrame, output_dir: str, checkpoint_dir: str,
                               available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Daily regional summary kept in checkpointed state; late rows update their day's row."""
    writer = (daily_region_summary(apps).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_publish_full_table(output_dir)))
    return _trigger(writer, available_now, interval).start()


def hourly_loan_volume(records: DataFrame, watermark: str = "2 hours") -> DataFrame:
    """Messages and loan amounts per hour of submission; records later than the watermark are dropped.

    Event time is submitted_at read as UTC; records without a valid
    submission time cannot be placed in an hour and are left out.
    """
    loans = parse_records(records).select(
        parse_message_time(F.col("msg.submitted_at")).alias("submitted"),
        F.col("msg.loan.amount").alias("amount"))
    return (loans.where(F.col("submitted").isNotNull())
            .withWatermark("submitted", watermark)
            .groupBy(F.window("submitted", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("n_messages"),
                 F.sum(F.col("amount").cast("bigint")).alias("total_amount"))
            .select(F.col("w.start").alias("hour_start"), F.col("w.end").alias("hour_end"),
                    "n_messages", "total_amount"))


def start_hourly_loan_volume(records: DataFrame, output_dir: str, checkpoint_dir: str,
                             watermark: str = "2 hours", available_now: bool = True,
                             interval: str | None = None) -> StreamingQuery:
    """Keep each hour's totals up to date, hours still open included; read them with ``read_hourly_loan_volume``.

    Every micro-batch writes the hours it changed to its own folder, which a
    replay of that batch writes again.
    """
    def publish(changed: DataFrame, epoch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{output_dir.rstrip('/')}/epoch={epoch_id}")

    writer = (hourly_loan_volume(records, watermark).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir).foreachBatch(publish))
    return _trigger(writer, available_now, interval).start()


def read_hourly_loan_volume(spark: SparkSession, output_dir: str) -> DataFrame:
    """The latest totals of every hour: hour_start, hour_end, n_messages, total_amount."""
    latest = F.max(F.struct("epoch", "n_messages", "total_amount")).alias("latest")
    return (spark.read.parquet(output_dir).groupBy("hour_start", "hour_end").agg(latest)
            .select("hour_start", "hour_end", "latest.n_messages", "latest.total_amount"))


def start_late_message_report(records: DataFrame, output_dir: str, checkpoint_dir: str,
                              threshold_sec: int = 3600, available_now: bool = True,
                              interval: str | None = None) -> StreamingQuery:
    """Write records that arrived more than ``threshold_sec`` after submission to their own folder."""
    writer = (late_messages(records, threshold_sec).writeStream.format("parquet")
              .option("path", output_dir).option("checkpointLocation", checkpoint_dir)
              .outputMode("append"))
    return _trigger(writer, available_now, interval).start()
