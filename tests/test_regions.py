"""Region spellings: the canonical code rule, and the report against a count in plain Python."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from lendlake.functions.regions import canonical_region
from lendlake.operators.scorecard import region_code_spellings
from lendlake.sources.tables import read_applications, read_call_batch, read_call_table, read_topic
from tests import message_model as mm
from tests.helpers import diff, same_rows

CASES = [
    ("DE-NW", "DE-NW"), (" de-by ", "DE-BY"), ("DEHE", "DE-HE"), ("de-bw\t", "DE-BW"),
    ("DE-ΒΥ", "DE-BY"), ("ДE-SN", None), ("Bayern", "DE-BY"), ("SACHSEN", "DE-SN"),
    ("Baden-Württemberg", "DE-BW"), ("Nordrhein-Westfalen", "DE-NW"), ("hesse", "DE-HE"),
    ("DE-XX", None), ("7", None), ("", None), ("   ", None), (None, None), ("DE--NW", None),
]


def test_canonical_region_rule(spark):
    df = spark.createDataFrame([(raw,) for raw, _ in CASES], "raw string")
    got = [r[0] for r in df.select(canonical_region("raw")).collect()]
    assert got == [code for _, code in CASES]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_region_code_spellings_counts(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    apps, batch = read_applications(spark, tables), read_call_batch(spark, tables)
    table, records = read_call_table(spark, tables), read_topic(spark, tables)
    counts = Counter()
    for source, df in (("loan_applications", apps), ("call_batch", batch), ("call_table", table)):
        for r in df.select("region_code").collect():
            counts[(source, r[0])] += 1
    for r in records.select("value").collect():
        msg = mm.message(r[0])
        counts[("loan_topic", msg["region"] if msg else None)] += 1
    result = region_code_spellings(apps, batch, table, records)
    got = [(r["source"], r["raw_region"], r["n_rows"]) for r in result.collect()]
    expected = [k + (n,) for k, n in counts.items()]
    assert same_rows(got, expected), diff(got, expected)
    mapped = result.where(F.col("canonical_region").isNotNull())
    assert mapped.where(~F.col("canonical_region").isin("DE-NW", "DE-BY", "DE-BW", "DE-HE", "DE-SN")).isEmpty()
