"""The end-to-end demo run: typed tables, features, training, evaluation,
explanation, fairness with mitigation and liquidity forecasts, each written
as an artefact under one output folder.  Returns the artefact manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.plans import catalog, core, models, scores
from ledgerlight.session import scratch_path


def run_demo_setup(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    out = (out_root or scratch_path(spark, "demo")).rstrip("/")
    bundle = models.ModelBundle(spark, root)
    steps = {
        "typed_tables": lambda: catalog.run_load_raw_tables(spark, root, f"{out}/tables"),
        "features": lambda: core.run_feature_table(spark, root),
        "training_report": lambda: models.run_train_default_models(spark, root, bundle=bundle),
        "logistic_coefficients": lambda: models.run_train_logistic(spark, root, bundle=bundle),
        "evaluation_metrics": lambda: scores.run_evaluate_models(spark, root),
        "global_importance": lambda: models.run_global_importance(spark, root, bundle=bundle),
        "fairness_report": lambda: scores.run_baseline_vs_mitigated(spark, root),
        "fairness_groups": lambda: scores.run_fairness_comparison_table(spark, root),
        "forecasts": lambda: catalog.run_borrower_forecasts(spark, root),
    }
    manifest = []
    for name, build in steps.items():
        path = f"{out}/{name}"
        build().write.mode("overwrite").parquet(path)
        manifest.append((name, path, spark.read.parquet(path).count()))
    catalog.run_forecast_json_export(spark, root, f"{out}/forecast_reports")
    manifest.append(("forecast_reports", f"{out}/forecast_reports", spark.read.parquet(f"{out}/forecast_reports").count()))
    return spark.createDataFrame(manifest, "artefact string, path string, rows bigint")
