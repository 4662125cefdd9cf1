"""Strict date-time parsing that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
MESSAGE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_csv_time(text: str | Column) -> Column:
    """True when text is a valid calendar date-time written exactly yyyy-MM-dd HH:mm:ss.

    The text is read as a UTC instant so that validity never depends on the
    session zone (a local daylight-saving gap is still a valid wall time).
    """
    t = _col(text)
    parsed = F.try_to_timestamp(F.concat(t, F.lit("Z")), F.lit(CSV_TIME_FORMAT + "X"))
    return parsed.isNotNull() & t.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z")


def parse_csv_time(text: str | Column) -> Column:
    """yyyy-MM-dd HH:mm:ss text to a zone-less timestamp; null when invalid."""
    t = _col(text)
    return F.to_timestamp_ntz(F.when(is_csv_time(t), t), F.lit(CSV_TIME_FORMAT))


def parse_message_time(text: str | Column) -> Column:
    """yyyy-MM-ddTHH:mm:ssZ text to a UTC instant; null unless exactly that form and valid."""
    t = _col(text)
    parsed = F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
    return F.when(t.rlike(MESSAGE_TIME_PATTERN), parsed)


def message_date(text: str | Column) -> Column:
    """Calendar date (UTC) of a valid yyyy-MM-ddTHH:mm:ssZ text, else null."""
    t = _col(text)
    return F.when(parse_message_time(t).isNotNull(), F.to_date(F.substring(t, 1, 10)))


def ntz_epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-less timestamp.

    Built from its date and clock fields: Spark's own differences of
    timestamps go through the session zone, where clock changes move them.
    """
    t = _col(ts)
    minutes = F.unix_date(F.to_date(t)).cast("bigint") * 1440 + F.hour(t) * 60 + F.minute(t)
    return minutes * 60_000_000 + (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("bigint")


def ntz_epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a zone-less timestamp."""
    return F.floor(ntz_epoch_micros(ts) / 1_000_000).cast("bigint")
