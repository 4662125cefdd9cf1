"""What loan messages hold: every field at any depth, and documents that come together."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from lendlake.functions.payload import decode_utf8, keep_last_of_repeated_names, parse_object, with_computed_once
from lendlake.operators.messages import parse_records
from lendlake.schemas import MESSAGE_SCHEMA
from lendlake.sinks.files import staged

#: Levels of nesting that are read in one go; deeper messages go on by themselves.
LEVELS = 4

#: JSON types by the name of a variant's type up to its contents; all other names are of numbers.
_JSON_TYPES = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}


def field_paths(kind: DataType, path: str = "") -> Iterator[str]:
    """The paths of all fields, objects, arrays and elements in a schema."""
    if path:
        yield path
    if isinstance(kind, StructType):
        for field in kind.fields:
            yield from field_paths(field.dataType, f"{path}.{field.name}" if path else field.name)
    elif isinstance(kind, ArrayType):
        yield from field_paths(kind.elementType, f"{path}[]")


def _json_type(value: Column) -> Column:
    # Looked up rather than compared name by name, as each comparison would read the value again.
    names = F.create_map(*[F.lit(x) for pair in _JSON_TYPES.items() for x in pair])
    return F.coalesce(F.try_element_at(names, F.substring_index(F.schema_of_variant(value), "<", 1)), F.lit("number"))


def _inside(node: Column) -> Column:
    """The fields or elements of ``node`` (path, json_type, value), as such nodes."""
    def at(path: Column, value: Column) -> Column:
        return F.struct(path.alias("path"), _json_type(value).alias("json_type"), value.alias("value"))

    field = lambda e: at(F.when(node["path"].isNull(), e["key"]).otherwise(F.concat(node["path"], F.lit("."), e["key"])), e["value"])
    fields = F.transform(F.map_entries(F.try_variant_get(node["value"], "$", "map<string,variant>")), field)
    elements = F.transform(F.try_variant_get(node["value"], "$", "array<variant>"), lambda e: at(F.concat(node["path"], F.lit("[]")), e))
    return F.when(node["json_type"] == "object", fields).otherwise(elements)


def message_field_profile(records: DataFrame) -> DataFrame:
    """Every path and JSON type that occur together in the payloads, with the number of records that have them.

    A path joins field names by dots and has ``[]`` for the elements of an array.  Payloads
    that are not one JSON object are left out.  Of a repeated field the last value
    counts.  is_known tells whether the flatten reads the path.

    Each record is walked level by level within its row, so only counts are shuffled.
    """
    keep_last_of_repeated_names(records)
    parsed = with_computed_once(records, [], parse_object(decode_utf8("value")), "value").where("value is not null")
    top = F.struct(F.lit(None).cast("string").alias("path"), F.lit("object").alias("json_type"), "value")
    none = F.array().cast("array<string>")
    rows, done = parsed.select(F.array(top).alias("nodes"), none.alias("found")), None
    while True:
        for _ in range(LEVELS):
            rows = with_computed_once(rows, ["found"], F.flatten(F.transform("nodes", _inside)), "inside")
            # As text, which array_union looks up by hash; structs it compares pair by pair.
            seen = F.transform("inside", lambda n: F.concat(n["json_type"], F.lit(" "), n["path"]))
            rows = rows.select(F.filter("inside", lambda n: n["json_type"].isin("object", "array")).alias("nodes"),
                               F.array_union("found", seen).alias("found"))
        rows = staged(rows, "message_fields")
        ended = rows.where(F.size("nodes") == 0).select("found")
        done = ended if done is None else done.unionByName(ended)
        rows = rows.where(F.size("nodes") > 0)
        if rows.isEmpty():
            break
    counts = done.select(F.explode("found").alias("of")).groupBy("of").agg(F.count(F.lit(1)).alias("n_records"))
    path = F.substr("of", F.instr("of", " ") + 1)
    return counts.select(path.alias("path"), F.substring_index("of", " ", 1).alias("json_type"), "n_records",
                         path.isin(list(field_paths(MESSAGE_SCHEMA))).alias("is_known"))


def document_sets(records: DataFrame, least_records: int = 10, least_per_mille: int = 1) -> DataFrame:
    """Sets of two or more documents, each written type=status, that often occur together in a message.

    A set is listed when at least ``least_records`` messages hold all of it, and at least
    ``least_per_mille`` of a thousand messages with a typed document.  share is over those
    messages.  Equal documents of a message count once, redeliveries count again.
    """
    text = F.transform("msg.documents", lambda d: F.concat(d["type"], F.lit("="), d["status"]))
    items = staged(parse_records(records).select(F.array_sort(F.array_distinct(F.array_compact(text))).alias("items"))
                   .where(F.size("items") > 0), "document_sets")
    total = items.count()
    least = max(least_records, -(-total * least_per_mille // 1000))
    # Half a message below the limit, so that rounding cannot move it.
    found = FPGrowth(itemsCol="items", minSupport=min((least - 0.5) / max(total, 1), 1.0)).fit(items).freqItemsets
    return found.where((F.size("items") > 1) & (F.col("freq") >= least)).select(
        F.array_sort("items").alias("items"), F.col("freq").alias("n_records"), (F.col("freq") / total).alias("share"))
