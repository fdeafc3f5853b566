"""Versioned tables: only touched buckets are written, and an unfinished change leaves the table readable."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlight.sources.catalog import demo_borrowers, redeliver
from ledgerlight.sources.versioned import VersionedTable


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture
def table(spark, tmp_path):
    stored = VersionedTable(spark, str(tmp_path / "store" / "lines"))
    assert not stored.exists()
    data = [(f"B{i % 40}" if i % 41 else None, i) for i in range(200)] + [("B1", 1)] * 2
    stored.create(spark.createDataFrame(data, "borrower_id string, v int"), buckets=16)
    return stored


def test_replacing_borrowers(spark, table):
    before, files = rows(table.read()), set(table.read().inputFiles())
    named = spark.createDataFrame([("B1",), ("B2",), ("new",)], "borrower_id string")
    delivered = spark.createDataFrame([("B1", -1), ("B1", -1), ("new", -2), ("B3", -3)], "borrower_id string, v int")
    for _ in range(2):  # the second time changes nothing
        table.replace(named, delivered)
        want = [r for r in before if r[0] not in ("B1", "B2")] + [("B1", -1), ("B1", -1), ("new", -2)]
        assert rows(table.read()) == sorted(want, key=repr)
    assert len(files & set(table.read().inputFiles())) >= 13  # three borrowers touch at most three of sixteen buckets


def test_unfinished_change(spark, table):
    before = rows(table.read())

    def fail(stored):
        return stored.withColumn("v", F.expr("cast(raise_error('made up for the test') as int)"))

    with pytest.raises(Exception, match="made up"):
        table.update(spark.createDataFrame([("B1",)], "borrower_id string"), fail)
    assert rows(table.read()) == before


def test_redelivery_of_all_rows_of_a_table(spark, table):
    root = table.path.rsplit("/", 1)[0]
    named = table.read().select("borrower_id").distinct()
    none = table.read().limit(0)
    counts = redeliver(spark, root, named, {"lines": none}).collect()
    assert all(r.rows_after == (0 if r.borrower_id else r.rows_before) for r in counts)
    assert {r.borrower_id for r in table.read().collect()} == {None} and len(counts) == 41
    assert all(r.rows_before == r.rows_after for r in redeliver(spark, root, named, {"lines": none}).collect())


def test_demo_borrowers(spark):
    borrowers = spark.createDataFrame([(f"B{i}", flag) for i, flag in enumerate([1, 0, None, 0, 1, 0, 0])],
                                      "borrower_id string, default_flag int")
    alerts = spark.createDataFrame([("B1", "b"), ("B1", "a"), ("B1", "b"), ("B4", "b"), ("B1", "c"), ("B5", "d")],
                                   "borrower_id string, alert_type string")
    got = [tuple(r) for r in demo_borrowers(borrowers, alerts, 6).orderBy("position").collect()]
    assert got == [(1, "B3", None), (2, "B1", "a"), (3, "B4", "b"), (4, "B5", "d"), (5, "B0", None), (6, "B2", None)]
    assert [r.borrower_id for r in demo_borrowers(borrowers, alerts, 2).collect()] == ["B3", "B1"]
    assert demo_borrowers(borrowers.limit(0), alerts.limit(0), 5).count() == 0
