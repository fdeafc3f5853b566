"""Jobs store what they return: tables, reports, fitted parameters and models' held-out scores."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from ledgerlight.plans import catalog, core, models, scores
from ledgerlight.sources.catalog import replace_borrower_rows
from tests.conftest import data_folder


@pytest.fixture
def small():
    return data_folder("sf0.001")


@pytest.mark.parametrize("job", [core.run_feature_table, catalog.run_borrower_forecasts, catalog.run_forecast_json_export])
def test_result_is_a_stored_table(spark, small, tmp_path, job):
    result = job(spark, small, out_path=str(tmp_path / "out"))
    assert result.count() > 0
    assert all("/out/" in file for file in result.inputFiles())
    assert job(spark, small).inputFiles()


def test_report_of_one_borrower(spark, small, tmp_path):
    path = str(tmp_path / "reports")
    row = catalog.run_forecast_json_export(spark, small, path).orderBy("borrower_id").first()
    assert catalog.read_report(spark, path, row.borrower_id) == json.loads(row.json)
    assert catalog.read_report(spark, path, "nobody", default={}) == {}


def test_metrics_report(spark, small, tmp_path):
    path = str(tmp_path / "metrics")
    metrics = scores.run_evaluate_models(spark, small, path)
    stored = {r["model_name"]: r for r in map(json.loads, (r.value for r in spark.read.text(path).collect()))}
    assert stored.keys() == {r.model_name for r in metrics.collect()}
    assert all(set(r) == set(metrics.columns) for r in stored.values())


def test_merging_lines_again_changes_nothing(spark, small, tmp_path):
    path = str(tmp_path / "current")
    first = core.run_upsert_transactions(spark, small, path).collect()
    assert len({r.txn_id for r in first}) == len(first)
    again = core.run_upsert_transactions(spark, small, path).collect()
    assert sorted(map(repr, first)) == sorted(map(repr, again))


def test_borrower_without_new_rows_is_emptied(spark):
    stored = spark.createDataFrame([("A", 1), ("B", 2), ("C", 3)], "borrower_id string, v int")
    delivery = stored.where("v = 1").withColumn("v", F.lit(9))
    named = spark.createDataFrame([("A",), ("B",), (None,)], "borrower_id string")
    assert sorted(map(tuple, replace_borrower_rows(stored, delivery, named).collect())) == [("A", 9), ("C", 3)]
    assert sorted(map(tuple, replace_borrower_rows(stored, delivery).collect())) == [("A", 9), ("B", 2), ("C", 3)]


def test_jobs_share_a_given_bundle(spark, small):
    bundle = models.ModelBundle(spark, small)
    assert set(models.run_stratified_split(spark, small, bundle).columns) == {"borrower_id", "default_flag", "split"}
    assert models.run_class_weights(spark, small, bundle).count() == 2
    assert models.run_fit_preprocessor(spark, small, bundle).inputFiles()
