"""Jobs that look at past dates with only what was known then: training data, portfolio scores, validation, drift."""

from __future__ import annotations

from collections.abc import Sequence
import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlight import config as C
from ledgerlight.functions.columns import risk_segment, segment_order
from ledgerlight.operators import cashflow, features, forecast, loans, modeling, point_in_time, scoring
from ledgerlight.operators.transactions import prepared_transactions
from ledgerlight.plans.core import feature_lines
from ledgerlight.plans.models import MODEL_NAMES, ModelBundle, SavedModel
from ledgerlight.session import cut_lineage, scratch_path, written
from ledgerlight.sources.tables import TableSet

RESCORED = tuple(dt.date(2024, month, day) for month, day in ((7, 31), (8, 31), (9, 30), (10, 31), (11, 30), (12, 31)))
BACKTESTED = tuple(dt.date(2024, month, day) for month, day in ((4, 30), (5, 31), (6, 30), (7, 31), (8, 31), (9, 30)))


def application_rows(t: TableSet, lines: DataFrame | None = None) -> DataFrame:
    """Features of every borrower with a known outcome as they stood on its application date.

    ``lines`` are the stored ``feature_lines`` with ``ingested_at``, if at hand.
    """
    modeling.assert_no_leakage(C.FEATURE_COLUMNS)
    judged = t.borrowers.where(F.col(modeling.LABEL).isNotNull())
    lines = written(point_in_time.known_lines(feature_lines(t, "ingested_at") if lines is None else lines, judged), "known-lines")
    book, due = point_in_time.known_loans(t.loans, t.repayments, judged)
    rows = features.feature_table(judged, lines, cashflow.monthly_cashflow(lines), loans.loan_summary(judged, book, due))
    return judged.select("borrower_id", "application_date", F.col(modeling.LABEL).cast("int")).join(rows, "borrower_id")


def run_application_training_set(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """The training table of the default models without knowledge of the future."""
    return written(application_rows(TableSet(spark, root)), "application-training-set", out_path)


def rows_as_of(t: TableSet, month_ends: Sequence[dt.date], lines: DataFrame | None = None) -> DataFrame:
    """The feature table of all borrowers as of each month end; ``lines`` are the stored ``feature_lines``, if at hand."""
    return features.feature_history(t.borrowers, feature_lines(t) if lines is None else lines,
                                    loans.loan_history(t.borrowers, t.loans, t.repayments, month_ends), month_ends)


def run_monthly_rescoring(spark: SparkSession, root: str, month_ends: Sequence[dt.date] = RESCORED,
                          model_path: str | None = None, history: str | None = None) -> DataFrame:
    """Score the portfolio at each month end with one saved model and show whose risk rises.

    ``model_path`` names a folder written by ``ModelBundle.save``; without it
    the logistic model is trained and saved first.  The scores go to the table
    ``history``, where scoring a month again replaces that month only.  Returns
    the whole history with each score's predecessor.
    """
    t = TableSet(spark, root)
    bundle = ModelBundle(spark, root)
    saved = SavedModel.load(spark, model_path or bundle.save("logistic"))
    rows = rows_as_of(t, month_ends, bundle.lines).join(t.borrowers.select("borrower_id", *C.CATEGORICAL_INPUTS), "borrower_id")
    history = history or scratch_path(spark, "score-history")
    (saved.scores(rows, ["borrower_id", "as_of"]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("as_of").parquet(history))
    scores = spark.read.schema("borrower_id string, pd double, as_of date").parquet(history)
    before = F.lag("pd").over(Window.partitionBy("borrower_id").orderBy("as_of"))
    worse = segment_order(risk_segment("pd")) > segment_order(risk_segment("previous_pd"))
    return scores.withColumn("previous_pd", before).select(
        "borrower_id", "as_of", "pd", "previous_pd", risk_segment("pd").alias("risk_segment"),
        (F.col("previous_pd").isNotNull() & worse).alias("worsened"))


def run_out_of_time_validation(spark: SparkSession, root: str, test_from: str = "2024-06-01") -> DataFrame:
    """Quality of the default models on later applications than those they learnt from."""
    t = TableSet(spark, root)
    rows = cut_lineage(application_rows(t).join(t.borrowers.select("borrower_id", *C.CATEGORICAL_INPUTS), "borrower_id")
                       .withColumn("later", F.col("application_date") >= F.lit(test_from).cast("date")))
    counts = {(r.later, r[modeling.LABEL]): r["count"] for r in rows.groupBy("later", modeling.LABEL).count().collect()}
    train_rows, test_rows = (sum(n for (later, _), n in counts.items() if later == side) for side in (False, True))
    summary = spark.createDataFrame([(name, train_rows, test_rows, counts.get((True, 1), 0)) for name in MODEL_NAMES],
                                    "model_name string, train_rows long, test_rows long, test_positives long")
    if len(counts) < 4:  # some class is missing on one side
        return summary.select("*", *[F.lit(None).cast("double").alias(c) for c in ("roc_auc", "brier", "ks")])

    earlier = rows.where("not later")
    prep = modeling.Preprocessor.from_params(modeling.fit_preprocessor(earlier))
    matrix = modeling.with_vector(modeling.design_matrix(rows, prep, keep=("borrower_id", modeling.LABEL, "later")), prep)
    weight = F.lit(train_rows) / (2 * F.when(F.col(modeling.LABEL) == 1, counts[False, 1]).otherwise(counts[False, 0]))
    training = cut_lineage(matrix.where("not later").withColumn("weight", weight)
                           .withColumn("label", F.col(modeling.LABEL).cast("double")))
    fits = {"logistic": modeling.fit_logistic, "random_forest": modeling.fit_random_forest, "gbt": modeling.fit_gbt}
    scored = cut_lineage(reduce(DataFrame.unionByName, [
        modeling.probability_of_default(fits[name](training), matrix.where("later")).select(
            F.lit(name).alias("model_name"), "pd", F.col(modeling.LABEL).alias("y")) for name in MODEL_NAMES]))
    brier = scored.groupBy("model_name").agg(F.avg(F.pow(F.col("pd") - F.col("y"), 2)).alias("brier"))
    quality = scoring.ranking_metrics(scored, ["model_name"]).join(brier, "model_name")
    return summary.join(quality.select("model_name", "roc_auc", "brier", "ks"), "model_name")


def run_input_drift(spark: SparkSession, root: str, month_ends: Sequence[dt.date] = RESCORED) -> DataFrame:
    """How far each model input has moved, at each month end, from what lenders saw at application."""
    t = TableSet(spark, root)
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("pd")) for c in C.FEATURE_COLUMNS]))
    dates = F.explode(F.array(*[F.lit(d) for d in month_ends]))
    lines = feature_lines(t, "ingested_at")
    baseline = application_rows(t, lines).select(pairs.alias("p")).groupBy("p.feature", "p.pd").agg(F.count("*").alias("n"))
    current = rows_as_of(t, month_ends, lines).select("as_of", pairs.alias("p")).groupBy("as_of", "p.feature", "p.pd").agg(
        F.count("*").alias("n"))
    none = F.lit(0).cast("long")
    both = cut_lineage(current.select("as_of", "feature", "pd", none.alias("before"), F.col("n").alias("now")).unionByName(
        baseline.select(dates.alias("as_of"), "feature", "pd", F.col("n").alias("before"), none.alias("now"))))
    means = both.groupBy("as_of", "feature").agg(
        (F.sum(F.col("pd") * F.col("before")) / F.nullif(F.sum("before"), none)).alias("baseline_mean"),
        (F.sum(F.col("pd") * F.col("now")) / F.nullif(F.sum("now"), none)).alias("current_mean"))
    return means.join(scoring.distribution_gap(both, ["as_of", "feature"], "pd", "before", "now"), ["as_of", "feature"])


def run_forecast_backtest(spark: SparkSession, root: str, month_ends: Sequence[dt.date] = BACKTESTED) -> DataFrame:
    """Liquidity forecasts of past month ends against what followed."""
    t = TableSet(spark, root)
    lines = prepared_transactions(t.transactions, extra=("ingested_at",)).join(
        t.borrowers.select("borrower_id"), "borrower_id", "left_semi")
    return forecast.forecast_backtest(lines, month_ends)
