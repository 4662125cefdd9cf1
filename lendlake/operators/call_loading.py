"""Checks and conversions for raw call batches before they reach the keyed table.

A raw batch has the nine call columns as text.  The table's primary key is
``call_id``: never null, never repeated.  All checks are set-based over the
whole batch (aggregates and one join with the table's keys), so a batch is
judged completely before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.convert import (
    CHECKED_CALL_FIELDS, blank_to_null, call_bad_count, convert_call_batch, strip_space,
)
from lendlake.functions.timefmt import is_csv_time, parse_csv_time
from lendlake.schemas import CALL_COLUMNS


def calls_batch_typed(batch: DataFrame) -> DataFrame:
    """Every batch row converted to the table's types; failures become null, n_bad counts them."""
    return convert_call_batch(batch).select(*CALL_COLUMNS, call_bad_count().alias("n_bad"))


def calls_type_check(batch: DataFrame) -> DataFrame:
    """One row per batch row and field that cannot be stored in its declared type."""
    failures = F.array_compact(F.array(*[
        F.when(F.col(f"_bad_{f}"), F.struct(F.lit(f).alias("field"), F.col(f"_raw_{f}").alias("value")))
        for f in CHECKED_CALL_FIELDS]))
    return (convert_call_batch(batch, keep_raw=True)
            .select(F.col("_raw_call_id").alias("call_id"), F.explode(failures).alias("c"))
            .select("call_id", "c.field", "c.value"))


def _batch_keys(batch: DataFrame) -> DataFrame:
    return (batch.groupBy(blank_to_null("call_id").alias("call_id"))
            .agg(F.count(F.lit(1)).alias("n_batch_rows")))


def _table_keys(table: DataFrame) -> DataFrame:
    return table.select("call_id", F.lit(True).alias("in_table"))


def calls_key_check(batch: DataFrame, table: DataFrame) -> DataFrame:
    """Batch call ids that would break the primary key: null, repeated, or already loaded.

    The batch's keys are aggregated first (one row per id), then left-joined
    with the table's key column only, so the join shuffles one row per
    distinct batch id and one per table key.
    """
    keys = _batch_keys(batch).join(_table_keys(table), "call_id", "left")
    in_table = F.coalesce(F.col("in_table"), F.lit(False)) & F.col("call_id").isNotNull()
    return (keys.select("call_id", "n_batch_rows", in_table.alias("in_table"))
            .where(F.col("call_id").isNull() | (F.col("n_batch_rows") > 1) | F.col("in_table")))


def unusable_keys(typed: DataFrame, table: DataFrame) -> DataFrame:
    """Call ids of a converted batch that occur on several of its rows or in ``table``: call_id, n_batch_rows, in_table."""
    counts = (typed.where(F.col("call_id").isNotNull())
              .groupBy("call_id").agg(F.count(F.lit(1)).alias("n_batch_rows")))
    return counts.join(_table_keys(table), "call_id", "left").where("n_batch_rows > 1 or in_table")


def classify_converted(typed: DataFrame, unusable: DataFrame) -> DataFrame:
    """Converted batch rows with the list of reasons each would be rejected for (empty: accepted).

    ``typed`` comes from ``convert_call_batch``, ``unusable`` from ``unusable_keys``.
    Adaptive execution splits the rows of an id that is repeated very often.
    """
    # Rows without a key skip the join: in a shuffle they would all hash to one task.
    keyed = typed.where(F.col("call_id").isNotNull()).join(unusable, "call_id", "left")
    keyless = typed.where(F.col("call_id").isNull())
    judged = keyed.unionByName(keyless, allowMissingColumns=True)
    reasons = F.array_compact(F.array(
        F.when(F.col("call_id").isNull(), F.lit("null_key")),
        F.when(F.col("n_batch_rows") > 1, F.lit("duplicate_in_batch")),
        F.when(F.col("in_table"), F.lit("exists_in_table")),
        *[F.when(F.col(f"_bad_{f}"), F.lit(f"bad_{f}")) for f in CHECKED_CALL_FIELDS]))
    return judged.select(*CALL_COLUMNS, reasons.alias("reasons"))


def calls_exact_duplicates(batch: DataFrame) -> DataFrame:
    """Raw batch rows occurring two or more times with all nine fields equal (null equals null)."""
    return (batch.groupBy(*CALL_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))
            .where(F.col("n_copies") >= 2))


CALLS_EXACT_DUPLICATES_SQL = f"""
SELECT {", ".join(CALL_COLUMNS)}, COUNT(*) AS n_copies
FROM call_batch GROUP BY ALL HAVING COUNT(*) >= 2
"""


def campaign_daily_funnel(batch: DataFrame) -> DataFrame:
    """Daily funnel per campaign over batch rows with a valid call_time."""
    response = blank_to_null("client_response")
    follow = F.lower(strip_space("follow_up_required"))
    return (batch.where(is_csv_time("call_time"))
            .groupBy(F.to_date(parse_csv_time("call_time")).alias("date"), F.col("campaign_type"))
            .agg(F.count(F.lit(1)).alias("n_calls"),
                 F.count_if(F.col("call_status") == "answered").alias("n_answered"),
                 F.count_if(response.isNotNull()).alias("n_responded"),
                 F.count_if(F.col("client_response").isin("interested", "interested_urg"))
                 .alias("n_interested"),
                 F.count_if(follow == "true").alias("n_follow_up")))


def approx_frequent_clients(batch: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Clients with at least ``min_share`` of all batch calls (non-null client_id).

    Counts are exact: a partial aggregate per task, one shuffle on client_id,
    and the total as a scalar subquery, so no client list passes through the
    driver and no table is joined to a single total row.
    """
    rows = batch.where(F.col("client_id").isNotNull())
    total = rows.select(F.count(F.lit(1))).scalar()
    return (rows.groupBy("client_id").agg(F.count(F.lit(1)).alias("approx_calls"))
            .where(F.col("approx_calls") >= F.lit(min_share) * total))


APPROX_FREQUENT_CLIENTS_SQL = """
SELECT client_id, COUNT(*) AS approx_calls FROM call_batch WHERE client_id IS NOT NULL
GROUP BY 1 HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM call_batch WHERE client_id IS NOT NULL)
"""


# ---------------------------------------------------------------- reference SQL
#
# The conversion rules above written as DuckDB SQL over the raw batch.  White
# space is the ASCII set [ \t\n\x0B\f\r], as in the Spark expressions.

_WS = r"[ \t\n\x0B\f\r]"
_TIME_RE = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"


def _sql_blank(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{_WS}*') THEN NULL ELSE {c} END"


def _sql_strip(c: str) -> str:
    return f"regexp_replace({_sql_blank(c)}, '^{_WS}+|{_WS}+$', '', 'g')"


def _sql_is_time(c: str) -> str:
    return (f"COALESCE(regexp_full_match({c}, '{_TIME_RE}') "
            f"AND try_strptime({c}, '%Y-%m-%d %H:%M:%S') IS NOT NULL, FALSE)")


_SQL_OK = {
    "call_time": f"({_sql_blank('call_time')} IS NULL OR {_sql_is_time(_sql_blank('call_time'))})",
    "duration_sec": (f"({_sql_blank('duration_sec')} IS NULL OR COALESCE("
                     f"regexp_full_match({_sql_strip('duration_sec')}, '[0-9]+') AND "
                     f"TRY_CAST({_sql_strip('duration_sec')} AS DECIMAL(38,0)) <= 4294967295, FALSE))"),
    "follow_up_required": (f"({_sql_blank('follow_up_required')} IS NULL OR "
                           f"lower({_sql_strip('follow_up_required')}) IN ('true', 'false'))"),
}

SQL_TYPED_CALL_COLUMNS = ", ".join([
    f"{_sql_blank('call_id')} AS call_id",
    f"CASE WHEN {_sql_blank('call_time')} IS NOT NULL AND {_SQL_OK['call_time']} "
    f"THEN strptime(call_time, '%Y-%m-%d %H:%M:%S') END AS call_time",
    *[f"{_sql_blank(c)} AS {c}" for c in ("client_id", "region_code", "campaign_type", "call_status",
                                          "client_response")],
    f"CASE WHEN {_sql_blank('duration_sec')} IS NOT NULL AND {_SQL_OK['duration_sec']} "
    f"THEN CAST({_sql_strip('duration_sec')} AS BIGINT) END AS duration_sec",
    f"CASE lower({_sql_strip('follow_up_required')}) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END "
    f"AS follow_up_required",
])

SQL_CALL_FIELDS_OK = " AND ".join(_SQL_OK[f] for f in CHECKED_CALL_FIELDS)

CALLS_BATCH_TYPED_SQL = f"""
SELECT {SQL_TYPED_CALL_COLUMNS},
       CAST({" + ".join(f"CASE WHEN {_SQL_OK[f]} THEN 0 ELSE 1 END" for f in CHECKED_CALL_FIELDS)} AS INTEGER)
         AS n_bad
FROM call_batch
"""

CALLS_TYPE_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT call_id, '{f}' AS field, {f} AS value FROM call_batch WHERE NOT {_SQL_OK[f]}"
    for f in CHECKED_CALL_FIELDS)

CALLS_KEY_CHECK_SQL = f"""
WITH k AS (SELECT {_sql_blank('call_id')} AS call_id, COUNT(*) AS n_batch_rows FROM call_batch GROUP BY 1)
SELECT k.call_id, k.n_batch_rows, (k.call_id IS NOT NULL AND t.call_id IS NOT NULL) AS in_table
FROM k LEFT JOIN (SELECT call_id FROM call_table) t ON k.call_id = t.call_id
WHERE k.call_id IS NULL OR k.n_batch_rows > 1 OR t.call_id IS NOT NULL
"""

CAMPAIGN_DAILY_FUNNEL_SQL = f"""
SELECT CAST(strptime(call_time, '%Y-%m-%d %H:%M:%S') AS DATE) AS date, campaign_type,
       COUNT(*) AS n_calls,
       COUNT(*) FILTER (WHERE call_status = 'answered') AS n_answered,
       COUNT(*) FILTER (WHERE {_sql_blank('client_response')} IS NOT NULL) AS n_responded,
       COUNT(*) FILTER (WHERE client_response IN ('interested', 'interested_urg')) AS n_interested,
       COUNT(*) FILTER (WHERE lower({_sql_strip('follow_up_required')}) = 'true') AS n_follow_up
FROM call_batch WHERE {_sql_is_time('call_time')}
GROUP BY 1, 2
"""
