"""File sinks: Parquet (whole or by partition), headed CSV and JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.session import new_run_dir

CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


class UnsafeOutputError(ValueError):
    """The output folder equals or lies inside an input of the same job."""


def _norm(path: str) -> str:
    p = path.rstrip("/")
    for prefix in ("file://", "file:"):
        if p.startswith(prefix):
            p = p[len(prefix):]
    return p


def check_output_path(output: str, inputs: list[str] | tuple[str, ...]) -> None:
    """Refuse an output that equals or lies inside an input.

    Overwriting a folder that is being read deletes the input before it is
    read, so such a job would lose its data and then fail.
    """
    out = _norm(output)
    if not out:
        raise UnsafeOutputError("an explicit output path is required")
    for src in inputs:
        s = _norm(src)
        if out == s or out.startswith(s + "/") or s.startswith(out + "/"):
            raise UnsafeOutputError(f"output {output!r} overlaps input {src!r}")


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None) -> None:
    """Write Parquet; ``overwrite`` replaces the whole folder."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_parquet_replacing_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write Parquet partitioned by ``partition_by``, replacing only the partitions present.

    Dynamic partition overwrite: partitions of ``path`` that the input does
    not touch are kept.  A null partition value goes to Spark's default
    partition folder (``__HIVE_DEFAULT_PARTITION__``).  Rows are gathered by
    partition value first, so each partition gets few files; adaptive
    execution splits a value that is too large for one task.
    """
    (df.hint("rebalance", *[F.col(c) for c in partition_by]).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by)
     .parquet(path))


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Headed, comma-separated CSV in the source files' text conventions.

    Times as yyyy-MM-dd HH:mm:ss, booleans lower-case, null as an empty field.
    Fields holding commas, quotes or line breaks are quoted, with quotes
    doubled inside them.  Leading and trailing spaces are kept as they are.
    """
    (df.write.mode(mode)
     .option("header", True)
     .option("sep", ",")
     .option("quote", '"')
     .option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", CSV_TIME_FORMAT)
     .option("timestampFormat", CSV_TIME_FORMAT)
     .option("nullValue", "")
     .csv(path))


def read_written_csv(spark, path: str, schema) -> DataFrame:
    """Read a folder written by ``write_csv`` back with the same conventions."""
    return (spark.read.schema(schema)
            .option("header", True).option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("multiLine", True)
            .csv(path))


def write_json_lines(df: DataFrame, path: str, column: str = "value", mode: str = "overwrite") -> None:
    """Write the already-encoded JSON text of ``column`` one object per line."""
    df.select(column).write.mode(mode).text(path)


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back, so that later steps don't compute it again."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
