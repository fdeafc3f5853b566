"""Storage helpers: CSV and Parquet round trips, schema alignment, catalogue queries, strict JSON."""

from __future__ import annotations

import json
import tempfile

from pyspark.sql import functions as F

from ledgerlight.functions.columns import annuity_present_value, band, sigmoid
from ledgerlight.sources import storage
from ledgerlight.sources.tables import RAW_TABLES, read_declared
from tests.conftest import data_folder


def test_csv_round_trip_keeps_every_row(spark):
    folder = data_folder("odd")
    out = tempfile.mkdtemp(prefix="csv-test-")
    tables = {name: read_declared(spark, folder, name) for name in ("borrowers", "invoices", "repayments")}
    flags = {name: df.select(*[F.col(f.name).cast("int").alias(f.name) if f.dataType.typeName() == "boolean"
                               else F.col(f.name) for f in df.schema.fields]) for name, df in tables.items()}
    counts = storage.write_raw_csv(flags, out)
    back = storage.read_raw_csv(spark, out, list(flags))
    for name, df in flags.items():
        assert counts[name] == df.count() == back[name].count()
        assert back[name].exceptAll(df.select(*back[name].columns)).count() == 0


def test_tables_created_aligned_written_and_counted(spark):
    root = tempfile.mkdtemp(prefix="store-test-")
    made = storage.create_tables(spark, root)
    assert set(made) == set(RAW_TABLES) | set(storage.RESULT_TABLES)
    assert storage.create_tables(spark, root) == []
    raw = spark.createDataFrame([("B1", "x", "1", "extra")], "borrower_id string, business_name string, "
                                                               "inventory_tracked string, junk string")
    assert storage.write_table(raw, root, "borrowers") == 1
    stored = storage.read_stored(spark, root, "borrowers", "B1").first()
    assert stored.inventory_tracked is True and stored.region is None
    assert "junk" not in storage.read_stored(spark, root, "borrowers").columns
    counts = {r.table_name: r.rows for r in storage.row_counts(spark, root).collect()}
    assert counts["borrowers"] == 1 and counts["transactions"] == 0


def test_strict_json_has_no_non_finite_numbers(spark):
    df = spark.createDataFrame([("B1", float("inf"), float("nan"), 1.5)], "borrower_id string, a double, b double, "
                                                                          "c double")
    doc = json.loads(storage.strict_json(df).first().json)
    assert doc == {"a": None, "b": None, "c": 1.5}


def test_scalar_helpers(spark):
    row = spark.range(1).select(sigmoid(F.lit(0.0)).alias("s"), annuity_present_value(F.lit(100.0), F.lit(0.12),
                                F.lit(12)).alias("pv"), band(F.lit(0.2), 0.15, 0.35).alias("b")).first()
    assert row.s == 0.5 and abs(row.pv - 1125.5077) < 1e-3 and row.b == "Medium"
