"""File sources: headed CSV (inferred, declared or all-text) and JSON-lines text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


#: How the source files write CSV: quotes doubled inside quoted fields, spaces kept.  With
#: ``enforceSchema`` off, the task that reads a file fails when its header differs from the schema.
CSV_OPTIONS = {
    "header": True, "quote": '"', "escape": '"', "enforceSchema": False,
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss", "mode": "PERMISSIVE",
}


class HeaderMismatchError(ValueError):
    """A CSV header does not name the declared columns in the declared order."""


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Headed CSV with inferred types (an extra pass over the input to infer), in the source files' text conventions."""
    return spark.read.options(**CSV_OPTIONS).csv(path, inferSchema=True)


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Column names from the header line of a headed CSV (reads one line)."""
    first = spark.read.option("header", False).csv(path).limit(1).collect()
    return [c for c in first[0]] if first else []


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType,
                   sep: str = ",", check_header: bool = True, multi_line: bool = False) -> DataFrame:
    """Headed CSV read with a declared schema.

    The header must name the declared columns in order.  The first file's
    header is checked on the driver, so a wrong file fails before any data is
    read (``HeaderMismatchError``); with ``enforceSchema`` off, Spark checks
    the header of every other file in the task that reads it and fails the
    job on a mismatch.  Values that do not fit their type become null
    (permissive mode); use a text read plus explicit checks where such values
    must be reported.  Quoted fields use doubled quotes inside; spaces around
    values are kept.  ``multi_line`` allows line breaks inside quoted fields,
    at the cost of reading each file in one task.
    """
    if check_header:
        header = read_csv_header(spark, path)
        expected = [f.name for f in schema.fields]
        if header and header != expected:
            raise HeaderMismatchError(f"header {header} does not match {expected}")
    return spark.read.schema(schema).options(**CSV_OPTIONS, sep=sep, multiLine=multi_line).csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: tuple[str, ...],
                  sep: str = ",", multi_line: bool = True) -> DataFrame:
    """Headed CSV with every declared column read as text; the header must match."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return read_csv_typed(spark, path, schema, sep=sep, multi_line=multi_line)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Each line of a text or JSON-lines file as one string row ``value``."""
    return spark.read.text(path)
