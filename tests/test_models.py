"""Model jobs: laws of the split, training report, attributions and stress on the small tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlight.plans import models
from tests.conftest import data_folder


def test_training_and_stress_laws(spark):
    folder = data_folder("sf0.001")
    report = {r.model_name: r for r in models.run_train_default_models(spark, folder).collect()}
    labelled = spark.read.parquet(f"{folder}/borrowers.parquet").where("default_flag IS NOT NULL").count()
    assert set(report) == {"logistic", "random_forest", "gbt"}
    for r in report.values():
        assert r.train_rows + r.test_rows == labelled
        assert r.roc_auc is None or 0.0 <= r.roc_auc <= 1.0
    stress = models.run_stress_test_scenarios(spark, folder)
    baseline = stress.where("scenario_id = 'SCN-001'")
    assert baseline.count() > 0 and baseline.where(F.col("pd_change") != 0).count() == 0
    linear = models.run_linear_attribution(spark, folder)
    coefs = models.run_train_logistic(spark, folder)
    intercept = coefs.where("feature = '(intercept)'").first().coefficient
    wx = linear.join(coefs, "feature").groupBy("borrower_id").agg(F.sum(F.col("value") * F.col("coefficient")).alias("wx"))
    lhs = linear.groupBy("borrower_id").agg((F.sum("contribution") + F.first("base_value")).alias("lhs"))
    worst = lhs.join(wx, "borrower_id").select(F.max(F.abs(F.col("lhs") - F.col("wx") - F.lit(intercept)))).first()[0]
    assert worst < 1e-9
