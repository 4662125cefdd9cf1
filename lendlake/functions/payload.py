"""Column functions for topic payloads: decoding, JSON validity and parsing.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation with no Python in the data path.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyspark.sql.types import ArrayType, StringType, StructField, StructType, VariantType

from lendlake.schemas import DOCUMENT_SCHEMA, MESSAGE_SCHEMA

# Strict JSON: no single quotes and no NaN/Infinity.  Leading zeros, comments,
# unquoted names and unquoted control characters are already off by default.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Documents are read one by one, so that one that is no object does not empty the whole list.
_READ_FIELDS = [StructField(f.name, ArrayType(VariantType())) if f.name == "documents" else f
                for f in MESSAGE_SCHEMA.fields]
_END = StructField("_end", StringType())

# JSON white space is space, tab, line feed and carriage return.
_OBJECT_START = r"^[ \t\n\r]*\{"


def keep_last_of_repeated_names(df: DataFrame) -> None:
    """Let the session of ``df`` read objects that repeat a field name; the last value counts.

    Without this setting Spark refuses such an object where its shape is not declared.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(value: str | Column) -> Column:
    """Bytes to text as UTF-8; invalid byte sequences become U+FFFD, null stays null."""
    return F.make_valid_utf8(_col(value).cast("string"))


def _with_end(text: Column) -> tuple[Column, Column]:
    """``[text, {"_end": mark}]`` and the mark, a hash of the text.

    Spark's JSON readers stop after the first value, so they accept text behind it.  Read
    as this array, a text is one value exactly when there are two elements and the
    second has the mark.
    """
    mark = F.xxhash64(text).cast("string")
    return F.concat(F.lit("["), text, F.lit(',{"_end":"'), mark, F.lit('"}]')), mark


def _only_object(text: Column, fields: list[StructField], use: Callable[[Column], Column]) -> Column:
    """``use`` of ``text`` read as one JSON object with ``fields``, in a single parse; null when it is none."""
    wrapped, mark = _with_end(text)
    elements = F.from_json(wrapped, ArrayType(StructType([*fields, _END])), STRICT_JSON)
    single = lambda e: (F.array_size(e) == 2) & (F.get(e, F.lit(1))["_end"] == mark) & F.get(e, F.lit(0)).isNotNull()
    # The array of one keeps the parse from being repeated where it is used.
    used = F.transform(F.array(elements), lambda e: F.when(single(e), use(F.get(e, F.lit(0)))))
    return F.when(text.rlike(_OBJECT_START), used[0])


def is_json_object(text: str | Column) -> Column:
    """True when ``text`` is exactly one well-formed JSON object.

    Surrounding JSON white space is allowed; null, blank, scalars, arrays,
    truncated text and trailing text after the object are not.
    """
    return F.coalesce(_only_object(_col(text), [], lambda _: F.lit(True)), F.lit(False))


def parse_message(text: str | Column) -> Column:
    """Parse a loan message into ``MESSAGE_SCHEMA``; null unless it is one JSON object.

    Inside a valid object a missing or wrongly typed field is null without
    touching its siblings (a document that is no object included), integers must be whole and fit 32 bits, and a
    string field holding a number keeps the number's text.  Of a repeated field the last
    value that fits counts; documents that repeat one need ``keep_last_of_repeated_names``.
    """
    def typed(m: Column) -> Column:
        fields = {f.name: m[f.name] for f in MESSAGE_SCHEMA.fields}
        fields["documents"] = F.transform(m["documents"], _document)
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    return _only_object(_col(text), _READ_FIELDS, typed)


def parse_object(text: str | Column) -> Column:
    """``text`` as a variant with all its fields; null unless it is one JSON object.

    Objects that repeat a field name need ``keep_last_of_repeated_names``.
    """
    t = _col(text)
    wrapped, mark = _with_end(t)
    elements = F.try_variant_get(F.try_parse_json(wrapped), "$", "array<variant>")
    single = lambda e: (F.array_size(e) == 2) & (F.try_variant_get(F.get(e, F.lit(1)), "$._end", "string") == mark)
    return F.when(t.rlike(_OBJECT_START), F.transform(F.array(elements), lambda e: F.when(single(e), F.get(e, F.lit(0))))[0])


def _document(element: Column) -> Column:
    """One element of ``documents``: null stays null, and anything else that is no object has null fields."""
    fields = [F.try_variant_get(element, f"$.{f.name}", "string").alias(f.name) for f in DOCUMENT_SCHEMA.fields]
    return F.when(~F.is_variant_null(element), F.struct(*fields))


def with_computed_once(df: DataFrame, keep: tuple[str, ...] | list, value: Column, name: str) -> DataFrame:
    """``keep`` plus ``value`` as column ``name``, computed once per row.

    The value is produced by a generator (exploding a one-element array).
    Spark pushes a filter below a plain projection by substituting the
    projected expression into the filter, which would parse every payload
    again inside the filter; a filter on a generator's output stays above
    it, so a filter on ``name`` reads the computed column.
    """
    return df.select(*keep, F.explode(F.array(value)).alias(name))


def rows_with(df: DataFrame, keep: list, optional: Column, name: str) -> DataFrame:
    """``keep`` plus ``optional`` as column ``name``, only for rows where ``optional`` is not null.

    Drops rows through a generator instead of a filter (see
    ``with_computed_once``), so the expressions behind ``optional`` are not
    evaluated a second time below the projection.
    """
    return df.select(*keep, F.explode(F.array_compact(F.array(optional))).alias(name))
