"""The keyed calls table: create, load a batch, merge a batch, snapshot.

Layout of a table at ``path``::

    path/_data/write=<id>/day=<day>/   Parquet rows of one write, by the day in their call_id
    path/_commits/                     one JSON record per change: the (write, day) folders that
                                       make up the table after it, the operation and its row counts

Data is visible only through a commit record, so a change that fails before
its commit leaves the table as it was.  Loading a batch adds folders; merging
one rewrites only the days that the batch touches (an id never changes its
day).  The commit records are the table's history.  Single writer assumed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.convert import call_usable, convert_call_batch
from lendlake.operators.call_loading import SQL_CALL_FIELDS_OK, SQL_TYPED_CALL_COLUMNS, classify_converted, unusable_keys
from lendlake.plans.commits import append_commit, read_commits
from lendlake.schemas import CALL_COLUMNS, CALL_TABLE_SCHEMA
from lendlake.sinks.files import write_parquet
from lendlake.sources.files import read_csv_text


def _commits(path: str) -> str:
    return f"{path.rstrip('/')}/_commits"


def _write_dir(path: str, write: str) -> str:
    return f"{path.rstrip('/')}/_data/write={write}"


def _remove_staging(spark: SparkSession, staged: str) -> None:
    """Delete a staging folder that this run created (on whatever file system holds the table)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(staged)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


_COMMIT_SCHEMA = ("seq long, version string, committed_at double, operation string, "
                  "rows_written long, rows_quarantined long, "
                  "parts array<struct<write: string, day: string, n_rows: long>>")


def _last_commit(spark: SparkSession, path: str) -> Row | None:
    """The latest commit record, or None when the table does not exist."""
    return read_commits(spark, _commits(path), _COMMIT_SCHEMA).orderBy(F.col("seq").desc()).first()


def _commit(spark: SparkSession, path: str, operation: str, parts: list[Row],
            rows_written: int, rows_quarantined: int | None = None) -> str:
    version = uuid.uuid4().hex
    append_commit(spark, _commits(path), (time.time_ns(), version, time.time(), operation, rows_written,
                                          rows_quarantined, parts), _COMMIT_SCHEMA)
    return version


def _call_day() -> Column:
    """The day written in a call_id (``call_20260501_17``), or ``other`` for an id without a valid one."""
    digits = F.regexp_extract("call_id", r"^call_([0-9]{8})_", 1)
    return F.when(F.try_to_timestamp(digits, F.lit("yyyyMMdd")).isNotNull(), digits).otherwise("other")


def _write_by_day(spark: SparkSession, rows: DataFrame, path: str) -> list[Row]:
    """Write rows as a new, not yet visible set of day folders; one entry per folder written.

    Rows are gathered by day, so a day makes few files; adaptive execution
    splits a day that is too large for one task.
    """
    write = uuid.uuid4().hex
    target = _write_dir(path, write)
    by_day = rows.select(*CALL_COLUMNS, _call_day().alias("day")).hint("rebalance", F.col("day"))
    by_day.write.partitionBy("day").parquet(target)
    written = spark.read.schema("call_id string, day string").parquet(target)
    return (written.groupBy("day").agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(write).alias("write"), "day", "n_rows").collect())


def _read_parts(spark: SparkSession, path: str, parts: list[Row]) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], CALL_TABLE_SCHEMA)
    return spark.read.schema(CALL_TABLE_SCHEMA).parquet(*[f"{_write_dir(path, p.write)}/day={p.day}" for p in parts])


def _n_rows(parts: list[Row]) -> int:
    return sum(p.n_rows for p in parts)


def calls_table_history(spark: SparkSession, path: str) -> DataFrame:
    """Every recorded change of the table, oldest first.

    Columns: seq (order of the changes), committed_at, operation (create,
    import or upsert), version (current after the change), rows_written
    (rows of the table after a create or merge, or rows added by an import)
    and rows_quarantined (batch rows rejected by the change).
    """
    log = spark.read.schema(_COMMIT_SCHEMA).json(_commits(path))
    return (log.select("seq", F.timestamp_seconds("committed_at").alias("committed_at"), "operation",
                       "version", "rows_written", "rows_quarantined")
            .orderBy("seq"))


def read_calls_table(spark: SparkSession, path: str, version: str | None = None) -> DataFrame:
    """The calls table as one of its changes left it, the latest unless ``version`` names another."""
    if version is None:
        found = _last_commit(spark, path)
    else:
        found = read_commits(spark, _commits(path), _COMMIT_SCHEMA).where(F.col("version") == version).first()
    if found is None:
        raise FileNotFoundError(f"no calls table at {path}" if version is None else f"no version {version} at {path}")
    return _read_parts(spark, path, found.parts)


def create_calls_table(spark: SparkSession, path: str, initial: DataFrame | None = None) -> bool:
    """Create the table (optionally with initial typed rows) if absent; True when created."""
    if _last_commit(spark, path) is not None:
        return False
    parts = _write_by_day(spark, initial, path) if initial is not None else []
    _commit(spark, path, "create", parts, _n_rows(parts))
    return True


def import_call_batch(spark: SparkSession, batch: DataFrame, path: str, quarantine: str) -> dict:
    """Load a raw batch (all fields text) into the table, accepting only clean, new keys.

    A row is accepted when its call_id is non-null, occurs once in the
    batch, is absent from the table and every field converts.  The whole
    batch is judged before the table is touched; rejected rows go
    to ``quarantine`` with their reasons.  Re-running the same batch adds
    nothing, because its keys are then in the table.
    """
    create_calls_table(spark, path)
    current = _last_commit(spark, path).parts
    staged = f"{path.rstrip('/')}/_staging/{uuid.uuid4().hex}"
    # The raw batch is read and converted once.  Its ids name the days of the table to compare with.
    write_parquet(convert_call_batch(batch), staged + "/converted")
    typed = spark.read.parquet(staged + "/converted")
    days = {r.day for r in typed.where("call_id is not null").select(_call_day().alias("day")).distinct().collect()}
    table = _read_parts(spark, path, [p for p in current if p.day in days])
    write_parquet(unusable_keys(typed, table), staged + "/unusable")
    judged = classify_converted(typed, spark.read.parquet(staged + "/unusable"))
    rejected = judged.where(F.size("reasons") > 0)
    rejected.withColumn("reasons", F.array_join("reasons", ",")).write.mode("append").parquet(quarantine)
    added = _write_by_day(spark, judged.where(F.size("reasons") == 0), path)
    n_rejected = typed.count() - _n_rows(added)
    version = _commit(spark, path, "import", current + added, _n_rows(added), n_rejected)
    _remove_staging(spark, staged)
    return {"version": version, "rows_written": _n_rows(added), "rows_quarantined": n_rejected}


def import_call_csv(spark: SparkSession, csv_path: str, path: str, quarantine: str,
                    multi_line: bool = True) -> dict:
    """Load a headed call CSV (every field read as text) into the table at ``path``.

    The header must name the nine call columns in order.  Quoted fields may
    hold commas, doubled quotes and line breaks; text is kept exactly,
    spaces included.  Because of the line breaks each file is read by one
    task, so a large batch should arrive as many files; where no field holds
    a line break, ``multi_line=False`` lets Spark split the files.  See
    ``import_call_batch`` for the checks.
    """
    batch = read_csv_text(spark, csv_path, CALL_COLUMNS, multi_line=multi_line)
    return import_call_batch(spark, batch, path, quarantine)


def upsert_call_batch(spark: SparkSession, batch: DataFrame, path: str, quarantine: str) -> str:
    """Merge a raw batch into the table: replace existing calls, add new ones, in one commit.

    A row is usable when its call_id is non-null and every field converts.
    A call_id whose usable rows are all identical gets that row as its new
    version; one whose usable rows differ is left as it was and quarantined
    as a conflict.  Unusable rows are quarantined and change nothing.  Only
    the days of the replaced and added ids are rewritten, and a re-run with
    the same batch yields the same table.
    """
    create_calls_table(spark, path)
    current = _last_commit(spark, path).parts
    staged = f"{path.rstrip('/')}/_staging/{uuid.uuid4().hex}"
    usable = F.col("call_id").isNotNull() & F.col("_usable")
    write_parquet(convert_call_batch(batch).select(*CALL_COLUMNS, call_usable().alias("_usable")), staged + "/typed")
    typed = spark.read.parquet(staged + "/typed")
    # Equal rows first, then the different versions of each id.
    write_parquet(typed.where(usable).groupBy(*CALL_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
                  .groupBy("call_id").agg(F.count(F.lit(1)).alias("n_versions"), F.sum("n").alias("n_rows")),
                  staged + "/ids")
    ids = spark.read.parquet(staged + "/ids")
    merged_ids, conflicts = ids.where("n_versions = 1"), ids.where("n_versions > 1")

    days = {r.day for r in merged_ids.select(_call_day().alias("day")).distinct().collect()}
    touched = [p for p in current if p.day in days]
    new_rows = typed.where(usable).join(merged_ids, "call_id", "left_semi").select(*CALL_COLUMNS).distinct()
    kept_rows = _read_parts(spark, path, touched).join(merged_ids, "call_id", "left_anti")
    rewritten = _write_by_day(spark, kept_rows.unionByName(new_rows), path)

    bad = typed.where(~usable).withColumn(
        "reasons", F.when(F.col("call_id").isNull(), "null_key").otherwise("bad_value"))
    conflicting = (typed.where(usable).join(conflicts, "call_id", "left_semi")
                   .withColumn("reasons", F.lit("conflicting_versions")))
    bad.unionByName(conflicting).select(*CALL_COLUMNS, "reasons").write.mode("append").parquet(quarantine)
    n_rejected = typed.where(~usable).count() + (conflicts.agg(F.sum("n_rows")).first()[0] or 0)

    parts = [p for p in current if p.day not in days] + rewritten
    version = _commit(spark, path, "upsert", parts, _n_rows(parts), n_rejected)
    _remove_staging(spark, staged)
    return version


def snapshot_calls_table(spark: SparkSession, table: DataFrame, target: str) -> None:
    """Copy the whole table once to ``target`` as Parquet (no change capture afterwards).

    The table is read once by a single job, so the copy reflects one
    consistent view of the files listed when the job was planned.
    """
    write_parquet(table.select(*CALL_COLUMNS), target)


def calls_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The differences between two snapshots of the calls table, one row per changed call_id.

    ``change`` is inserted, deleted or updated; ``changed_columns`` names the
    differing columns of an update in table order (null equals null).  The
    other columns hold the call as in ``after``, or as it was when deleted.
    """
    values = CALL_COLUMNS[1:]
    old = before.select("call_id", F.struct(*values).alias("old"))
    new = after.select("call_id", F.struct(*values).alias("new"))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in values]))
    change = F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted").otherwise("updated")
    call = F.coalesce("new", "old")
    return (old.join(new, "call_id", "full").where(~F.col("old").eqNullSafe(F.col("new")))
            .select("call_id", change.alias("change"),
                    F.when(change == "updated", differing).alias("changed_columns"),
                    *[call[c].alias(c) for c in values]))


def write_changes(before: DataFrame, after: DataFrame, target: str) -> None:
    """Write the differences between two snapshots to ``target`` for downstream copies."""
    write_parquet(calls_changes(before, after), target)


# Reference SQL (DuckDB) for the table after an import, a merge and a snapshot.

CALLS_IMPORT_SQL = f"""
WITH typed AS (SELECT {SQL_TYPED_CALL_COLUMNS}, {SQL_CALL_FIELDS_OK} AS ok FROM call_batch),
keys AS (SELECT call_id, COUNT(*) AS n FROM typed WHERE call_id IS NOT NULL GROUP BY 1)
SELECT * FROM call_table
UNION ALL
SELECT {", ".join(f"t.{c}" for c in CALL_COLUMNS)}
FROM typed t JOIN keys k ON t.call_id = k.call_id
WHERE k.n = 1 AND t.ok AND t.call_id NOT IN (SELECT call_id FROM call_table)
"""

CALLS_UPSERT_SQL = f"""
WITH usable AS (SELECT DISTINCT * EXCLUDE (ok)
                FROM (SELECT {SQL_TYPED_CALL_COLUMNS}, {SQL_CALL_FIELDS_OK} AS ok FROM call_batch)
                WHERE call_id IS NOT NULL AND ok),
new_rows AS (SELECT * FROM usable
             WHERE call_id IN (SELECT call_id FROM usable GROUP BY 1 HAVING COUNT(*) = 1))
SELECT * FROM call_table WHERE call_id NOT IN (SELECT call_id FROM new_rows)
UNION ALL
SELECT * FROM new_rows
"""

CALLS_SNAPSHOT_EXPORT_SQL = "SELECT * FROM call_table"


def quarantine_report(spark: SparkSession, quarantine: str) -> DataFrame:
    """Rejected batch rows per reason, from a quarantine written by imports and merges.

    An import records every reason of a row (comma-separated: null_key,
    duplicate_in_batch, exists_in_table, bad_<field>); a merge records one
    (null_key, bad_value, conflicting_versions).  Columns: reason, n_rows
    (rows carrying it) and n_call_ids (distinct non-null call ids among them).
    """
    rows = spark.read.parquet(quarantine)
    return (rows.select("call_id", F.explode(F.split("reasons", ",")).alias("reason"))
            .groupBy("reason")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("call_id").alias("n_call_ids")))
