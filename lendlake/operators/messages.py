"""Loan messages from the topic: decoding, validation, flattening and message-level views.

Input is a frame of topic records with Spark's Kafka columns (``value``
bytes plus ``partition``, ``offset``, ``timestamp``).  The same functions
serve a bounded read, a streaming read and the ``loan_topic`` table.

Parsing is one ``from_json`` per record against a fixed schema, which also
tells whether the payload is exactly one JSON object; nothing leaves the
JVM.  Records are never dropped by the flatten and never deduplicated on
``application_id`` (it is not a key).  Flattening is a narrow transform: no
shuffle, so it scales with the number of input partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.payload import (
    decode_utf8, is_json_object, keep_last_of_repeated_names, parse_message, parse_object, rows_with, with_computed_once,
)
from lendlake.schemas import FLAT_COLUMNS, MESSAGE_FIELDS


def decode_payloads(records: DataFrame) -> DataFrame:
    """Record position and time plus the value decoded as UTF-8 (U+FFFD for bad bytes)."""
    return records.select("partition", "offset", "timestamp", decode_utf8("value").alias("value"))


def parse_records(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per record: the ``keep`` columns and the parsed message struct ``msg``.

    ``msg`` is null for a null or malformed value or one that is not a
    single JSON object.  Records that have a ``msg`` were parsed before and are
    not parsed again, so several reports can share one parse.
    """
    if "msg" in records.columns:
        return records.select(*keep, "msg")
    keep_last_of_repeated_names(records)
    return with_computed_once(records, keep, parse_message(decode_utf8("value")), "msg")


def _flat_columns(msg: str = "msg", doc: str = "doc") -> list[Column]:
    m = F.col(msg)
    d = F.col(doc)
    return [
        m["application_id"].alias("application_id"),
        m["customer"]["customer_id"].alias("customer_id"),
        m["customer"]["region"].alias("region_code"),
        m["loan"]["amount"].alias("loan_amount"),
        m["loan"]["term_months"].alias("term_months"),
        m["scoring"]["score"].alias("credit_score"),
        m["scoring"]["risk_level"].alias("risk_level"),
        d["type"].alias("document_type"),
        d["status"].alias("document_status"),
        m["decision_status"].alias("decision_status"),
        m["submitted_at"].alias("submitted_at"),
    ]


def flatten_parsed(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parsed messages to one row per document (one null-document row when there are none)."""
    exploded = parsed.select(*keep, "msg", F.explode_outer("msg.documents").alias("doc"))
    return exploded.select(*keep, *_flat_columns())


def flatten_loan_messages(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Topic records to the flat table: one row per document, 11 columns after those in ``keep``.

    Every record yields at least one row; a malformed record yields one
    all-null row.  Equal documents of a message give equal rows.
    """
    return flatten_parsed(parse_records(records, keep), keep)


def flatten_text_lines(lines: DataFrame) -> DataFrame:
    """Flatten a JSON-lines file read with ``spark.read.text`` (column ``value``)."""
    keep_last_of_repeated_names(lines)
    parsed = lines.select(parse_message(F.col("value")).alias("msg"))
    return flatten_parsed(parsed)


def kafka_payload_decode(records: DataFrame) -> DataFrame:
    """Partition, offset, timestamp and the decoded value of every record; key and metadata dropped."""
    return decode_payloads(records)


def loan_message_validate(records: DataFrame) -> DataFrame:
    """is_valid: the value is non-null and exactly one well-formed JSON object."""
    text = decode_utf8("value")
    return records.select("partition", "offset",
                          (F.col("value").isNotNull() & is_json_object(text)).alias("is_valid"))


def rejected_lines(records: DataFrame) -> DataFrame:
    """Records that are not one JSON object, with their decoded value."""
    text = decode_utf8("value")
    return (records.where(~(F.col("value").isNotNull() & is_json_object(text)))
            .select("partition", "offset", text.alias("value")))


# ---------------------------------------------------------------- parse errors

_OBJECT_FIELDS = ("customer", "loan", "scoring")
_TEXT_PATHS = {"application_id": "$.application_id", "decision_status": "$.decision_status",
               "submitted_at": "$.submitted_at", "customer_id": "$.customer.customer_id",
               "region": "$.customer.region", "risk_level": "$.scoring.risk_level"}
_INT_PATHS = {"amount": "$.loan.amount", "term_months": "$.loan.term_months", "score": "$.scoring.score"}


def _vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_null_or(t: Column, ok: Column) -> Column:
    """A type name ``t`` of a field: absent (null), JSON null (VOID) or satisfying ``ok``."""
    return t.isNull() | (t == "VOID") | ok


def _text_type_ok(t: Column) -> Column:
    return _is_null_or(t, (t == "STRING") | (t == "BIGINT") | (t == "DOUBLE") | t.startswith("DECIMAL"))


def _object_type_ok(t: Column) -> Column:
    return _is_null_or(t, t.startswith("OBJECT"))


def _int32_ok(t: Column, n: Column) -> Column:
    whole = (t == "BIGINT") & n.between(-2147483648, 2147483647)
    return _is_null_or(t, F.coalesce(whole, F.lit(False)))


def _field_types(staged: DataFrame, keep: list[str]) -> DataFrame:
    """The JSON type name of every message field of ``_v``, one column each (``_t_<field>``).

    Computed once per record in their own projection, so each check below
    reads a column instead of navigating the value again.
    """
    v = F.col("_v")

    def sub(path: str) -> Column:
        return F.try_variant_get(v, path, "variant")

    items = F.try_variant_get(v, "$.documents", "array<variant>")
    items_ok = F.forall(items, lambda e: _object_type_ok(_vtype(e))
                        & _text_type_ok(_vtype(F.try_variant_get(e, "$.type", "variant")))
                        & _text_type_ok(_vtype(F.try_variant_get(e, "$.status", "variant"))))
    return staged.select(
        *keep,
        *[_vtype(sub(f"$.{f}")).alias(f"_t_{f}") for f in _OBJECT_FIELDS],
        *[_vtype(sub(p)).alias(f"_t_{n}") for n, p in _TEXT_PATHS.items()],
        *[_vtype(sub(p)).alias(f"_t_{n}") for n, p in _INT_PATHS.items()],
        *[F.try_variant_get(v, p, "bigint").alias(f"_n_{n}") for n, p in _INT_PATHS.items()],
        _vtype(sub("$.documents")).alias("_t_documents"),
        F.coalesce(items_ok, F.lit(True)).alias("_items_ok"))


def _types_ok() -> Column:
    """True when every present, non-null field has a JSON type the message schema takes."""
    ok = F.lit(True)
    for f in _OBJECT_FIELDS:
        ok = ok & _object_type_ok(F.col(f"_t_{f}"))
    for n in _TEXT_PATHS:
        ok = ok & _text_type_ok(F.col(f"_t_{n}"))
    for n in _INT_PATHS:
        ok = ok & _int32_ok(F.col(f"_t_{n}"), F.col(f"_n_{n}"))
    docs = F.col("_t_documents")
    ok = ok & _is_null_or(docs, docs.startswith("ARRAY") & F.col("_items_ok"))
    return F.coalesce(ok, F.lit(False))


def messages_parse_errors(records: DataFrame) -> DataFrame:
    """Records with a problem and the first reason that applies.

    null_value, not_object, missing_field (a top-level field absent under its
    exact name), type_mismatch (a present non-null field of the wrong JSON
    type).  JSON null is allowed anywhere and unknown fields are no problem.
    The payload is decoded and parsed once per record, and each field's JSON
    type is read once; the checks combine those columns.  Of a repeated field
    the last value is judged.
    """
    keep_last_of_repeated_names(records)
    position = ["partition", "offset", "timestamp"]
    decoded = records.select(*position, F.col("value").isNull().alias("_null"), decode_utf8("value").alias("value"))
    parsed = with_computed_once(decoded, [*position, "value", "_null"], parse_object("value"), "_v")
    typed = _field_types(parsed, [*position, "value", "_null", F.col("_v").isNotNull().alias("_object")])
    missing = F.lit(False)
    for f in MESSAGE_FIELDS:
        missing = missing | F.col(f"_t_{f}").isNull()
    reason = (F.when(F.col("_null"), "null_value")
              .when(~F.col("_object"), "not_object")
              .when(missing, "missing_field")
              .when(~_types_ok(), "type_mismatch"))
    return (rows_with(typed, [*position, "value"], reason, "reason")
            .select(*position, "reason", "value"))


# ---------------------------------------------------------------- message-level views

def documents_per_message(records: DataFrame) -> DataFrame:
    """How many records carry 0, 1, 2, ... documents (null elements included)."""
    n = F.coalesce(F.array_size("msg.documents"), F.lit(0)).cast("int")
    return (parse_records(records).groupBy(n.alias("n_documents"))
            .agg(F.count(F.lit(1)).alias("n_records")))


def _not_verified(d: Column) -> Column:
    return d.isNull() | ~F.coalesce(d["status"] == "verified", F.lit(False))


def approved_with_open_documents(records: DataFrame) -> DataFrame:
    """Approved messages with at least one document not verified (null elements count)."""
    parsed = parse_records(records, keep=("partition", "offset"))
    docs = F.col("msg.documents")
    n_unverified = F.array_size(F.filter(docs, _not_verified))
    return (parsed.where((F.col("msg.decision_status") == "approved")
                         & (F.coalesce(n_unverified, F.lit(0)) > 0))
            .select("partition", "offset", F.col("msg.application_id").alias("application_id"),
                    F.array_size(docs).cast("int").alias("n_documents"),
                    n_unverified.cast("int").alias("n_unverified")))


_LEAF_FIELDS = ("application_id", "customer.customer_id", "customer.region", "loan.amount",
                "loan.term_months", "scoring.score", "scoring.risk_level", "documents",
                "decision_status", "submitted_at")


def missing_verified_passport(records: DataFrame) -> DataFrame:
    """Readable messages with no verified passport among their documents."""
    parsed = parse_records(records, keep=("partition", "offset"))
    docs = F.col("msg.documents")
    # Readable: some leaf field parsed (a struct given a wrong JSON type parses to a struct of nulls).
    readable = F.lit(False)
    for f in _LEAF_FIELDS:
        readable = readable | F.col(f"msg.{f}").isNotNull()
    has_verified = F.coalesce(F.exists(docs, lambda d: (d["type"] == "passport")
                                       & (d["status"] == "verified")), F.lit(False))
    has_passport = F.coalesce(F.exists(docs, lambda d: d["type"] == "passport"), F.lit(False))
    return (parsed.where(F.coalesce(readable, F.lit(False)) & ~has_verified)
            .select("partition", "offset", F.col("msg.application_id").alias("application_id"),
                    F.col("msg.decision_status").alias("decision_status"),
                    has_passport.alias("has_passport")))


def flatten_loan_messages_dedup(records: DataFrame) -> DataFrame:
    """Flatten after dropping redelivered copies, keeping each payload's first delivery.

    Copies are records with identical value bytes; the kept one has the
    least (timestamp, partition, offset).  One aggregate on the value picks it
    (no join back: copies share their payload), so the shuffle carries one
    partial row per distinct payload and task.  Null values are kept, each
    on its own.
    """
    firsts = (records.where(F.col("value").isNotNull())
              .groupBy("value")
              .agg(F.min(F.struct("timestamp", "partition", "offset")).alias("first"))
              .select(F.col("first.partition").alias("partition"),
                      F.col("first.offset").alias("offset"), "value"))
    nulls = records.where(F.col("value").isNull()).select("partition", "offset", "value")
    kept = firsts.unionByName(nulls)
    return flatten_parsed(parse_records(kept, keep=("partition", "offset")),
                          keep=("partition", "offset"))


def message_redeliveries(records: DataFrame) -> DataFrame:
    """Payloads delivered at two or more positions, with first and last delivery time."""
    return (records.where(F.col("value").isNotNull())
            .groupBy("value")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.min("timestamp").alias("first_timestamp"),
                 F.max("timestamp").alias("last_timestamp"))
            .where(F.col("n_records") >= 2)
            .select(decode_utf8("value").alias("value"), "n_records",
                    "first_timestamp", "last_timestamp"))


def repeated_application_ids(records: DataFrame) -> DataFrame:
    """Application ids carried by two or more distinct payloads (so not keys).

    Distinct payloads are counted by their SHA-256 digest: 32 bytes per
    record go through the shuffle of the distinct count instead of the whole
    payload, and two different payloads sharing a digest is not a practical
    possibility.
    """
    parsed = parse_records(records, keep=(F.sha2(F.col("value"), 256).alias("digest"),))
    return (parsed.where(F.col("msg.application_id").isNotNull())
            .groupBy(F.col("msg.application_id").alias("application_id"))
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.countDistinct("digest").alias("n_payloads"))
            .where(F.col("n_payloads") >= 2))


def topic_partition_offsets(records: DataFrame) -> DataFrame:
    """Per partition: records, offset range, offsets missing in between, time range."""
    return (records.groupBy("partition")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.min("offset").alias("min_offset"),
                 F.max("offset").alias("max_offset"),
                 F.min("timestamp").alias("first_timestamp"),
                 F.max("timestamp").alias("last_timestamp"))
            .select("partition", "n_records", "min_offset", "max_offset",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_records"))
                    .alias("n_missing"),
                    "first_timestamp", "last_timestamp"))


TOPIC_PARTITION_OFFSETS_SQL = """
SELECT "partition", COUNT(*) AS n_records, MIN("offset") AS min_offset, MAX("offset") AS max_offset,
       MAX("offset") - MIN("offset") + 1 - COUNT(*) AS n_missing,
       MIN("timestamp") AS first_timestamp, MAX("timestamp") AS last_timestamp
FROM loan_topic GROUP BY 1
"""

__all__ = [
    "FLAT_COLUMNS", "decode_payloads", "parse_records", "flatten_parsed", "flatten_loan_messages",
    "flatten_text_lines", "kafka_payload_decode", "loan_message_validate", "rejected_lines",
    "messages_parse_errors", "documents_per_message", "approved_with_open_documents",
    "missing_verified_passport", "flatten_loan_messages_dedup", "message_redeliveries",
    "repeated_application_ids", "topic_partition_offsets",
]
