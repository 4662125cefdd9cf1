"""The nightly refresh: nine tables published together, and kept when a later run fails."""

import pytest
from pyspark.sql import functions as F

from lendlake.__main__ import main
from lendlake.plans import calls_table, from_tables, refresh
from lendlake.sources.tables import read_applications, read_call_batch, read_call_table, read_topic


def _same(a, b):
    return a.columns == b.columns and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _inputs(spark, tables):
    return read_call_batch(spark, tables), read_applications(spark, tables), read_topic(spark, tables)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_table_equals_its_report(spark, data_root, scratch, folder):
    tables = f"{data_root}/{folder}"
    calls, out = scratch + "/calls", scratch + "/published"
    calls_table.create_calls_table(spark, calls, read_call_table(spark, tables))
    refresh.run_refresh(spark, *_inputs(spark, tables), calls, out)
    first = refresh.published_tables(spark, out).collect()
    refresh.run_refresh(spark, *_inputs(spark, tables), calls, out)
    assert refresh.published_tables(spark, out).collect() == first
    published = refresh.read_published(spark, out)
    assert len(published) == 9
    for name, table in published.items():
        assert _same(table, getattr(from_tables, name)(spark, tables)), name
    assert {r.table_name: r.n_rows for r in first} == {name: table.count() for name, table in published.items()}
    rejected = refresh.read_quarantine(spark, out)
    assert not rejected.isEmpty() and rejected.where("reasons is null").isEmpty()


def test_a_failed_run_changes_nothing(spark, data_root, scratch, monkeypatch):
    batch, apps, records = _inputs(spark, f"{data_root}/sf0.001")
    calls, out = scratch + "/calls", scratch + "/published"
    with pytest.raises(FileNotFoundError):
        refresh.published_tables(spark, out)
    refresh.run_refresh(spark, batch.limit(0), apps.limit(0), records.limit(0), calls, out)
    empty = {r.table_name: r.n_rows for r in refresh.published_tables(spark, out).collect()}
    assert len(empty) == 9 and set(empty.values()) == {0}

    broken = apps.withColumn("risk_level", F.raise_error(F.lit("unreadable")).cast("string"))
    with pytest.raises(Exception, match="unreadable"):
        refresh.run_refresh(spark, batch, broken, records, calls, out)
    assert calls_table.read_calls_table(spark, calls).isEmpty()

    def lost(*_):
        raise OSError("storage is gone")
    with monkeypatch.context() as patched:
        patched.setattr(refresh, "append_commit", lost)
        with pytest.raises(OSError):
            refresh.run_refresh(spark, batch, apps, records, calls, out)
    assert not calls_table.read_calls_table(spark, calls).isEmpty()
    assert all(table.isEmpty() for table in refresh.read_published(spark, out).values())

    refresh.run_refresh(spark, batch, apps, records, calls, out)
    assert not any(table.isEmpty() for table in refresh.read_published(spark, out).values())


def test_command(spark, data_root, scratch):
    assert main(["refresh", f"{data_root}/sf0.001", scratch + "/calls", scratch + "/published"], spark=spark) == 0
    assert refresh.published_tables(spark, scratch + "/published").count() == 9
