"""Field profiles and document sets against plain Python over the whole topic and made-up payloads."""

from __future__ import annotations

import json
from collections import Counter
from itertools import combinations

import pytest

from pyspark.sql import functions as F

from lendlake.operators.message_shapes import _json_type, document_sets, field_paths, message_field_profile
from lendlake.schemas import MESSAGE_SCHEMA
from lendlake.sources.tables import read_topic
from tests import message_model as mm
from tests.test_messages import EDGE_VALUES

# Made-up payloads: names with dots, repeated names, deep nesting, empty containers.
SHAPES = [
    b'{"a.b": 1, "a": {"b": "x"}, "": null, " a": [[], [1, [true, {"deep": [[[{"er": 1.5}]]]}]]]}',
    b'{"x": 1, "x": {"y": null}}',
    b'{"documents": {"[]": []}, "documents[]": 2}',
]


def _profile(values):
    counts = Counter()
    for value in values:
        message = mm.parse_object(mm.decode(value))
        if message is None:
            continue
        found, nodes = set(), [(None, message)]
        while nodes:
            path, node = nodes.pop()
            if isinstance(node, dict):
                inside = [(k if path is None else f"{path}.{k}", v) for k, v in node.items()]
            else:
                inside = [(f"{path}[]", v) for v in node]
            for at, v in inside:
                kind = ("object" if isinstance(v, dict) else "array" if isinstance(v, list) else "null" if v is None
                        else "boolean" if isinstance(v, bool) else "number" if isinstance(v, mm.Num) else "string")
                found.add((at, kind))
                if kind in ("object", "array"):
                    nodes.append((at, v))
        counts.update(found)
    known = set(field_paths(MESSAGE_SCHEMA))
    return {(path, kind, n, path in known) for (path, kind), n in counts.items()}


def test_known_paths():
    assert {"loan.amount", "documents", "documents[]", "documents[].type"} <= set(field_paths(MESSAGE_SCHEMA))
    assert len(list(field_paths(MESSAGE_SCHEMA))) == 16


def test_field_profile_of_made_up_payloads(spark):
    values = SHAPES + EDGE_VALUES
    records = spark.createDataFrame([(v,) for v in values], "value binary")
    assert {tuple(r) for r in message_field_profile(records).collect()} == _profile(values)


def test_type_of_a_value_is_read_once(spark):
    assert str(_json_type(F.col("value"))).count("schema_of_variant") == 1


def test_field_profile_of_all_kinds_of_values(spark):
    # Made-up payloads: every type, a name with a space, a redelivery and a missing payload.
    values = [b'{"a b": [1, 1.5, 1e300, 12345678901234567890123, -0, "OBJECT", "", true, null, {}, []]}'] * 2 + [None, b"", b"{}"]
    records = spark.createDataFrame([(v,) for v in values], "value binary")
    found = {tuple(r) for r in message_field_profile(records).collect()}
    kinds = {"number", "string", "boolean", "null", "object", "array"}
    assert found == {("a b", "array", 2, False)} | {("a b[]", kind, 2, False) for kind in kinds}
    assert message_field_profile(records.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_and_sets_of_the_topic(spark, data_root, folder):
    records = read_topic(spark, f"{data_root}/{folder}")
    values = [r.value for r in records.select("value").collect()]
    assert {tuple(r) for r in message_field_profile(records).collect()} == _profile(values)

    supports, total = Counter(), 0
    for value in values:
        documents = (mm.message(value) or {}).get("documents") or []
        items = sorted({f"{d[0]}={d[1]}" for d in documents if d and None not in d})
        total += bool(items)
        supports.update(s for size in range(2, len(items) + 1) for s in combinations(items, size))
    expected = {(s, n, n / total) for s, n in supports.items() if n >= 10 and n * 1000 >= total}
    found = document_sets(records).collect()
    assert {(tuple(r["items"]), r.n_records, r.share) for r in found} == expected and len(found) == len(expected)


def test_sets_of_few_messages(spark):
    payload = json.dumps({"documents": [{"type": "a", "status": "b"}, {"type": "c", "status": "d"}, {"type": "e"}]}).encode()
    records = spark.createDataFrame([(payload,)] * 9, "value binary")
    assert document_sets(records).count() == 0
    assert document_sets(records.limit(0)).count() == 0
    assert [tuple(r) for r in document_sets(records, least_records=9).collect()] == [(["a=b", "c=d"], 9, 1.0)]
