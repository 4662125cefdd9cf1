"""File-to-file batch jobs: read at one edge, transform, write at the other.

Each job takes explicit input and output locations.  Outputs are refused
when they equal or lie inside an input, since overwriting a folder that is
being read destroys the input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.convert import convert_text_columns
from lendlake.functions.payload import decode_utf8, is_json_object
from lendlake.functions.timefmt import message_date
from lendlake.operators.applications import daily_region_summary
from lendlake.operators.messages import flatten_loan_messages, flatten_text_lines, rejected_lines
from lendlake.schemas import APPLICATION_COLUMNS, APPLICATIONS_SCHEMA, CALL_COLUMNS, MESSAGE_SCHEMA
from lendlake.sinks.files import (
    check_output_path, write_csv, write_json_lines, write_parquet,
    write_parquet_replacing_partitions,
)
from lendlake.sinks.kafka import publish
from lendlake.sources.files import read_csv_inferred, read_csv_text, read_csv_typed, read_text_lines
from lendlake.sources.kafka import read_kafka_batch


# ---------------------------------------------------------------- daily summary job

def run_daily_region_summary(spark: SparkSession, input_csv: str, output_dir: str,
                             infer_schema: bool = False) -> DataFrame:
    """Read the headed application CSV, summarize per day and region, overwrite Parquet.

    By default the CSV is read with the declared schema (no inference pass
    over the data); ``infer_schema=True`` infers types instead.
    """
    check_output_path(output_dir, [input_csv])
    apps = (read_csv_inferred(spark, input_csv) if infer_schema
            else read_csv_typed(spark, input_csv, APPLICATIONS_SCHEMA))
    result = daily_region_summary(apps)
    write_parquet(result, output_dir)
    return spark.read.parquet(output_dir)


# ---------------------------------------------------------------- flatten job

def run_flatten_loan_messages(spark: SparkSession, output_dir: str, *,
                              records: DataFrame | None = None, input_path: str | None = None,
                              kafka_servers: str | None = None, topic: str | None = None,
                              input_paths: tuple[str, ...] = ()) -> DataFrame:
    """Flatten loan messages from a topic (read once, earliest to latest) or a JSON-lines file.

    Exactly one source: ``records`` (a frame with Kafka columns),
    ``input_path`` (JSON lines) or ``kafka_servers`` + ``topic``.  The
    output folder is overwritten with Parquet.
    """
    sources = [records is not None, input_path is not None, kafka_servers is not None]
    if sum(sources) != 1:
        raise ValueError("give exactly one source: records, input_path or kafka_servers/topic")
    check_output_path(output_dir, list(input_paths) + ([input_path] if input_path else []))
    if input_path is not None:
        flat = flatten_text_lines(read_text_lines(spark, input_path))
    else:
        if kafka_servers is not None:
            records = read_kafka_batch(spark, kafka_servers, topic)
        flat = flatten_loan_messages(records)
    write_parquet(flat, output_dir)
    return spark.read.parquet(output_dir)


# ---------------------------------------------------------------- exports

def export_flat_by_submission_date(records: DataFrame, output_dir: str) -> DataFrame:
    """Write the flat table partitioned by UTC submission date, replacing only the dates written.

    Rows carry ``submitted_date``, the calendar date of submitted_at when it
    is exactly yyyy-MM-ddTHH:mm:ssZ and valid (null otherwise, in the
    null-date partition).  Dashboards that show a few days then read only
    those folders (partition pruning).
    """
    flat = flatten_loan_messages(records)
    dated = flat.withColumn("submitted_date", message_date(F.col("submitted_at")))
    write_parquet_replacing_partitions(dated, output_dir, ["submitted_date"])
    return dated



def encode_loan_messages(apps: DataFrame) -> DataFrame:
    """Application rows as nested loan messages (JSON text), one per row, nulls written as null."""
    documents = F.lit(None).cast(MESSAGE_SCHEMA["documents"].dataType)
    message = F.struct(
        F.col("application_id").alias("application_id"),
        F.struct(F.col("customer_id").alias("customer_id"), F.col("region_code").alias("region"))
        .alias("customer"),
        F.struct(F.col("requested_amount").alias("amount"), F.col("term_months").alias("term_months"))
        .alias("loan"),
        F.struct(F.col("credit_score").alias("score"), F.col("risk_level").alias("risk_level"))
        .alias("scoring"),
        documents.alias("documents"),
        F.col("decision_status").alias("decision_status"),
        # Cut from the text form: date_format would read a zone-less time in the session's zone.
        F.concat(F.translate(F.substring(F.col("event_time").cast("string"), 1, 19), " ", "T"), F.lit("Z"))
        .alias("submitted_at"))
    return apps.select("application_id", F.to_json(message, {"ignoreNullFields": "false"}).alias("value"))


def export_loan_messages(apps: DataFrame, output_dir: str) -> None:
    """Write applications as loan messages, one JSON object per line."""
    write_json_lines(encode_loan_messages(apps), output_dir)


def export_applications_partitioned(apps: DataFrame, output_dir: str) -> DataFrame:
    """Write rows partitioned by event_date, replacing only the dates present in ``apps``.

    Rows with a null event_time go to the null-date partition.
    """
    with_date = apps.select(*APPLICATION_COLUMNS, F.to_date("event_time").alias("event_date"))
    write_parquet_replacing_partitions(with_date, output_dir, ["event_date"])
    return with_date


APPLICATIONS_PARTITIONED_EXPORT_SQL = """
SELECT *, CAST(event_time AS DATE) AS event_date FROM loan_applications
"""


def export_calls_csv(calls: DataFrame, output_dir: str) -> None:
    """Write the calls table as headed CSV in the source file's conventions."""
    write_csv(calls.select(*CALL_COLUMNS), output_dir)


CALLS_CSV_EXPORT_SQL = """
SELECT call_id, strftime(call_time, '%Y-%m-%d %H:%M:%S') AS call_time, client_id, region_code,
       campaign_type, call_status, client_response, CAST(duration_sec AS VARCHAR) AS duration_sec,
       CAST(follow_up_required AS VARCHAR) AS follow_up_required
FROM call_table
"""


def write_deduplicated_applications(apps: DataFrame, output_dir: str) -> None:
    """Write each distinct application row once as Parquet."""
    write_parquet(apps.select(*APPLICATION_COLUMNS).distinct(), output_dir)


# ---------------------------------------------------------------- publish

def publish_loan_messages(lines: DataFrame, servers: str, topic: str) -> DataFrame:
    """Validate every line, then publish all of them keyless only if none is rejected.

    ``lines`` has Kafka-shaped columns (value bytes, partition, offset) or a
    text ``value`` column with positions.  Returns the rejected lines; when
    it is non-empty nothing was sent.  Validation is a full distributed pass
    and only its emptiness reaches the driver.
    """
    rejected = rejected_lines(lines)
    if rejected.isEmpty():
        publish(lines.select(decode_utf8("value").alias("value")), servers, topic)
    return rejected


def publish_messages_file(spark: SparkSession, path: str, send: Callable[[DataFrame], None]) -> DataFrame:
    """Send each line of the JSON-lines file at ``path`` as one message, only if every line is a JSON object.

    ``send`` takes the messages (text column ``value``), for instance
    ``lambda df: publish(df, servers, topic)``.  Returns the bad lines, blank
    ones included; when there are any, nothing was sent.
    """
    lines = read_text_lines(spark, path)
    bad = lines.where(~is_json_object("value"))
    if bad.isEmpty():
        send(lines)
    return bad


def quarantine_records(bad: DataFrame, folder: str) -> None:
    """Append quarantined records (with their reasons) to their own Parquet folder."""
    bad.write.mode("append").parquet(folder)


__all__ = [
    "run_daily_region_summary", "run_flatten_loan_messages", "encode_loan_messages",
    "export_loan_messages", "export_applications_partitioned", "export_calls_csv",
    "write_deduplicated_applications", "publish_loan_messages", "publish_messages_file", "quarantine_records",
    "read_csv_typed", "load_applications_csv", "value_misfits",
]


# ---------------------------------------------------------------- typed application load

def load_applications_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load headed application CSV files with the declared 14-column schema.

    Every file's header must name the declared columns in order; a file
    whose header differs fails the load (``HeaderMismatchError`` for the
    first file, a job failure for any other).  Fields are read as text and
    converted by the declared types: event_time as yyyy-MM-dd HH:mm:ss, the
    whole-number columns (trimmed) as an optional sign and digits within 32
    bits, employee_review_flag (trimmed) as true or false in any case; blank
    values are null and text columns are kept as read.  A value that does
    not fit becomes null and its column name is listed in ``bad_fields``
    (empty when the row fits).  Nothing is dropped: one row per data line.
    """
    # Application fields hold no line breaks, so files are read in byte-range splits (in parallel)
    # rather than whole; a line broken inside quotes would come out as misfit rows.
    text = read_csv_text(spark, path, APPLICATION_COLUMNS, multi_line=False)
    types = {f.name: f.dataType.simpleString() for f in APPLICATIONS_SCHEMA.fields}
    converted = convert_text_columns(text, types, blank_text=False)
    checked = [c for c, t in types.items() if t != "string"]
    bad = F.array_compact(F.array(*[F.when(F.col(f"_bad_{c}"), F.lit(c)) for c in checked]))
    return converted.select(*APPLICATION_COLUMNS, bad.alias("bad_fields"))


def value_misfits(loaded: DataFrame) -> DataFrame:
    """One row per (application, column) whose text did not fit its declared type."""
    return (loaded.where(F.size("bad_fields") > 0)
            .select("application_id", "event_time", F.explode("bad_fields").alias("column_name")))
