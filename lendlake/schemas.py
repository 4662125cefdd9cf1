"""Schemas and value domains of the lending data.

Four inputs feed the jobs:

* ``loan_applications`` -- application events as read from the headed CSV.
* ``loan_topic`` -- records of the loan-message topic, shaped as a Kafka
  source returns them (``key``, ``value`` bytes, ``partition``, ``offset``...).
* ``call_batch`` -- a raw batch of call records, every field still text.
* ``call_table`` -- the keyed calls table (primary key ``call_id``).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Regions, decisions and other documented enumerations of the source systems.
REGIONS = ("DE-NW", "DE-BY", "DE-BW", "DE-HE", "DE-SN")
PRODUCT_TYPES = ("cash_loan", "mortgage", "credit_card", "auto_loan")
TERMS_MONTHS = (12, 24, 36, 48, 60)
RISK_LEVELS = ("low", "medium", "high")
DECISIONS = ("approved", "rejected", "manual_review", "pending")
CHANNELS = ("mobile", "web", "branch", "call_center")
CAMPAIGNS = ("credit_card_offer", "loan_refinance", "insurance_cross_sell")
CALL_STATUSES = ("answered", "no_answer", "voicemail", "busy")
CLIENT_RESPONSES = ("interested", "not_interested", "call_back_later", "interested_urg")
DOCUMENT_TYPES = ("passport", "income_statement", "employment_proof", "property_deed")
DOCUMENT_STATUSES = ("verified", "pending", "rejected")

# Credit scores run from 300 to 850; duration_sec is an unsigned 32-bit value.
CREDIT_SCORE_MIN = 300
CREDIT_SCORE_MAX = 850
UINT32_MAX = 4294967295

APPLICATION_COLUMNS = (
    "application_id", "event_time", "customer_id", "region_code", "product_type",
    "requested_amount", "term_months", "credit_score", "risk_level", "decision_status",
    "approved_amount", "channel", "employee_review_flag", "processing_time_sec",
)

APPLICATIONS_SCHEMA = T.StructType([
    T.StructField("application_id", T.StringType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("region_code", T.StringType()),
    T.StructField("product_type", T.StringType()),
    T.StructField("requested_amount", T.IntegerType()),
    T.StructField("term_months", T.IntegerType()),
    T.StructField("credit_score", T.IntegerType()),
    T.StructField("risk_level", T.StringType()),
    T.StructField("decision_status", T.StringType()),
    T.StructField("approved_amount", T.IntegerType()),
    T.StructField("channel", T.StringType()),
    T.StructField("employee_review_flag", T.BooleanType()),
    T.StructField("processing_time_sec", T.IntegerType()),
])

CALL_COLUMNS = (
    "call_id", "call_time", "client_id", "region_code", "campaign_type",
    "call_status", "client_response", "duration_sec", "follow_up_required",
)

CALL_TABLE_SCHEMA = T.StructType([
    T.StructField("call_id", T.StringType(), nullable=False),
    T.StructField("call_time", T.TimestampNTZType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("region_code", T.StringType()),
    T.StructField("campaign_type", T.StringType()),
    T.StructField("call_status", T.StringType()),
    T.StructField("client_response", T.StringType()),
    T.StructField("duration_sec", T.LongType()),
    T.StructField("follow_up_required", T.BooleanType()),
])

CALL_BATCH_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in CALL_COLUMNS])

TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

DOCUMENT_SCHEMA = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("status", T.StringType()),
])

# The nested loan message as carried by the topic.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("application_id", T.StringType()),
    T.StructField("customer", T.StructType([
        T.StructField("customer_id", T.StringType()),
        T.StructField("region", T.StringType()),
    ])),
    T.StructField("loan", T.StructType([
        T.StructField("amount", T.IntegerType()),
        T.StructField("term_months", T.IntegerType()),
    ])),
    T.StructField("scoring", T.StructType([
        T.StructField("score", T.IntegerType()),
        T.StructField("risk_level", T.StringType()),
    ])),
    T.StructField("documents", T.ArrayType(DOCUMENT_SCHEMA)),
    T.StructField("decision_status", T.StringType()),
    T.StructField("submitted_at", T.StringType()),
])

MESSAGE_FIELDS = tuple(f.name for f in MESSAGE_SCHEMA.fields)

FLAT_COLUMNS = (
    "application_id", "customer_id", "region_code", "loan_amount", "term_months",
    "credit_score", "risk_level", "document_type", "document_status", "decision_status",
    "submitted_at",
)

FLAT_SCHEMA = T.StructType([
    T.StructField("application_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("region_code", T.StringType()),
    T.StructField("loan_amount", T.IntegerType()),
    T.StructField("term_months", T.IntegerType()),
    T.StructField("credit_score", T.IntegerType()),
    T.StructField("risk_level", T.StringType()),
    T.StructField("document_type", T.StringType()),
    T.StructField("document_status", T.StringType()),
    T.StructField("decision_status", T.StringType()),
    T.StructField("submitted_at", T.StringType()),
])

DAILY_SUMMARY_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("region_code", T.StringType()),
    T.StructField("total_applications", T.LongType()),
    T.StructField("total_requested", T.LongType()),
    T.StructField("total_approved", T.LongType()),
    T.StructField("approval_rate", T.DoubleType()),
])
