"""Jobs over deployed-model scores: quality, calibration, serving model,
segments, fairness audits and rule-based stress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.functions.columns import finite_or_null
from ledgerlight.operators import scoring, stress
from ledgerlight.operators.ledger import borrower_bands
from ledgerlight.plans.core import feature_rows
from ledgerlight.session import cut_lineage, scratch_path
from ledgerlight.sources.tables import TableSet


def evaluation(t: TableSet) -> DataFrame:
    return scoring.evaluate_models(t.score_log, t.borrowers)


def serving_model(t: TableSet) -> DataFrame:
    return scoring.select_serving_model(evaluation(t))


def segments(t: TableSet) -> DataFrame:
    return scoring.risk_segments(t.score_log, t.borrowers, serving_model(t))


def closed_form(t: TableSet) -> DataFrame:
    return scoring.closed_form_stress(t.score_log, feature_rows(t), t.stress_scenarios)


def run_evaluate_models(spark: SparkSession, root: str, report_path: str | None = None) -> DataFrame:
    """Quality of each deployed model, also written as a JSON report in which non-finite values are null."""
    metrics = cut_lineage(evaluation(TableSet(spark, root)))
    report = metrics.select(*[finite_or_null(c).alias(c) if kind == "double" else c for c, kind in metrics.dtypes])
    report.write.option("ignoreNullFields", False).json(report_path or scratch_path(spark, "model-metrics"))
    return metrics


def run_calibration_table(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return scoring.calibration_table(t.score_log, t.borrowers)


def run_select_serving_model(spark: SparkSession, root: str) -> DataFrame:
    return serving_model(TableSet(spark, root))


def run_risk_segments(spark: SparkSession, root: str) -> DataFrame:
    return segments(TableSet(spark, root))


def run_fairness_audit(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return scoring.fairness_audit(t.score_log, t.borrowers)


def run_fairness_intersections(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return scoring.fairness_intersections(t.score_log, t.borrowers, borrower_bands(t.borrowers, t.transactions))


def run_fairness_flags(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    rates = scoring.group_rates(scoring.labelled_scores(t.score_log, t.borrowers), t.borrowers)
    return scoring.fairness_flags(rates)


def run_group_roc_curve(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return scoring.group_roc_curve(t.score_log, t.borrowers)


def run_closed_form_stress(spark: SparkSession, root: str) -> DataFrame:
    return closed_form(TableSet(spark, root))


def run_scenario_migration_matrix(spark: SparkSession, root: str) -> DataFrame:
    return scoring.scenario_migration_matrix(closed_form(TableSet(spark, root)))


def run_apply_shocks(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return stress.apply_shocks(feature_rows(t), t.stress_scenarios)


def mitigated_decisions(t: TableSet, attribute: str = "owner_gender") -> DataFrame:
    from ledgerlight.operators import mitigation

    scored = scoring.labelled_scores(t.score_log, t.borrowers, attributes=[attribute])
    rules = mitigation.equalized_odds_thresholds(scored, attribute)
    return mitigation.apply_mitigated_decision(scored, rules, attribute)


def run_equalized_odds_mitigation(spark: SparkSession, root: str, attribute: str = "owner_gender") -> DataFrame:
    """Per model and borrower: baseline and equalized-odds post-processed decisions."""
    t = TableSet(spark, root)
    return mitigated_decisions(t, attribute).select(
        "model_name", "borrower_id", F.lit(attribute).alias("attribute"),
        F.col(attribute).cast("string").alias("group_value"), "pd", "y", "pred", "mitigated_pred")


def run_baseline_vs_mitigated(spark: SparkSession, root: str, attribute: str = "owner_gender") -> DataFrame:
    from ledgerlight.operators import mitigation

    t = TableSet(spark, root)
    return mitigation.compare_baseline_mitigated(mitigated_decisions(t, attribute), t.borrowers, attribute)


def run_fairness_comparison_table(spark: SparkSession, root: str, attribute: str = "owner_gender") -> DataFrame:
    from ledgerlight.operators import mitigation

    t = TableSet(spark, root)
    return mitigation.fairness_comparison_table(mitigated_decisions(t, attribute), t.borrowers, attribute)


def run_mitigation_by_enterprise_size(spark: SparkSession, root: str) -> DataFrame:
    """Threshold mitigation with enterprise_size as the protected attribute, against the baseline."""
    return run_baseline_vs_mitigated(spark, root, "enterprise_size")
