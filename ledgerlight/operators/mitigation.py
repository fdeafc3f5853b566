"""Equalized-odds post-processing of scores (Hardt, Price and Srebro, 2016).

Per model and group of a protected attribute: the ROC points of the group's
score thresholds (a score histogram, one row per distinct score) and their
upper convex hull; on a 1001-point false-positive-rate grid the common
operating point is the lowest hull TPR over groups, and the grid point with
the best balanced accuracy is chosen (plain accuracy would favour predicting
that nobody defaults, since few do).  Each group reaches that point by mixing
two adjacent hull thresholds and, where its hull lies above, by ignoring the
score with some probability and predicting 1 with probability x.  The random
draws are hashes of (seed, borrower, model), so decisions are reproducible.

The hull step runs per group in ``applyInPandas`` on the histogram only
(scores rounded to ``precision`` decimals, so at most 10^precision + 1 rows
per group whatever the number of borrowers).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlight.functions.columns import stable_uniform
from ledgerlight.operators.scoring import group_rates, with_gaps

GRID = 1001
PRECISION = 4             # decimals of scores, both when thresholds are chosen and when they are applied


def _hull_on_grid(pdf: pd.DataFrame) -> pd.DataFrame:
    """Upper ROC hull of one group evaluated on the FPR grid, with the bracketing thresholds."""
    pdf = pdf.sort_values("pd", ascending=False)
    pos, neg = pdf["pos"].to_numpy(float), pdf["neg"].to_numpy(float)
    p_tot, n_tot = pos.sum(), neg.sum()
    tpr = np.concatenate([[0.0], np.cumsum(pos) / p_tot if p_tot > 0 else np.zeros(len(pos))])
    fpr = np.concatenate([[0.0], np.cumsum(neg) / n_tot if n_tot > 0 else np.zeros(len(neg))])
    thr = np.concatenate([[np.inf], pdf["pd"].to_numpy(float)])
    pts = sorted(zip(fpr, tpr, thr), key=lambda r: (r[0], -r[1]))
    hull: list[tuple[float, float, float]] = []
    for p in pts:
        while len(hull) >= 2:
            (x1, y1, _), (x2, y2, _) = hull[-2], hull[-1]
            if (x2 - x1) * (p[1] - y1) - (y2 - y1) * (p[0] - x1) >= 0:
                hull.pop()
            else:
                break
        if hull and hull[-1][0] == p[0]:
            continue
        hull.append(p)
    if hull[-1][0] < 1.0:
        hull.append((1.0, 1.0, float(pdf["pd"].min())))
    hx = np.array([h[0] for h in hull])
    hy = np.array([h[1] for h in hull])
    ht = np.array([h[2] for h in hull])
    grid = np.linspace(0.0, 1.0, GRID)
    right = np.clip(np.searchsorted(hx, grid, side="left"), 1, len(hx) - 1)
    left = right - 1
    span = hx[right] - hx[left]
    mix = np.where(span > 0, (grid - hx[left]) / np.where(span > 0, span, 1.0), 0.0)
    y = hy[left] + mix * (hy[right] - hy[left])
    exact = np.isin(grid, hx)
    return pd.DataFrame({
        "model_name": pdf["model_name"].iloc[0], "group_value": pdf["group_value"].iloc[0],
        "grid_index": np.arange(GRID), "x": grid, "hull_tpr": y,
        "t_low": np.where(exact, ht[np.searchsorted(hx, grid).clip(0, len(hx) - 1)], ht[left]),
        "t_high": np.where(exact, ht[np.searchsorted(hx, grid).clip(0, len(hx) - 1)], ht[right]),
        "p_high": np.where(exact, 0.0, mix), "pos_total": p_tot, "neg_total": n_tot})


def equalized_odds_thresholds(scored: DataFrame, attribute: str, precision: int = PRECISION,
                              objective: str = "balanced") -> DataFrame:
    """Per (model, group): chosen grid point x, target TPR and the randomised threshold rule.

    ``objective`` is the accuracy to maximise: ``balanced`` or ``plain``.
    """
    rows = scored.where(F.col(attribute).isNotNull()).select(
        "model_name", F.col(attribute).cast("string").alias("group_value"),
        F.round("pd", precision).alias("pd"), "y")
    hist = rows.groupBy("model_name", "group_value", "pd").agg(
        F.sum("y").cast("double").alias("pos"), F.sum(1 - F.col("y")).cast("double").alias("neg"))
    schema = ("model_name string, group_value string, grid_index int, x double, hull_tpr double, t_low double, "
              "t_high double, p_high double, pos_total double, neg_total double")
    curves = hist.groupBy("model_name", "group_value").applyInPandas(_hull_on_grid, schema)
    per_x = curves.groupBy("model_name", "grid_index", "x").agg(
        F.min("hull_tpr").alias("y"), F.sum("pos_total").alias("P"), F.sum("neg_total").alias("N"))
    accuracy = {"balanced": (F.col("y") + 1 - F.col("x")) / 2,
                "plain": (F.col("P") * F.col("y") + F.col("N") * (1 - F.col("x"))) / (F.col("P") + F.col("N"))}[objective]
    best = (per_x.withColumn("accuracy", accuracy)
            .withColumn("_r", F.row_number().over(Window.partitionBy("model_name").orderBy(
                F.col("accuracy").desc(), F.col("grid_index").asc())))
            .where("_r = 1").select("model_name", "grid_index", F.col("y").alias("target_tpr"), "accuracy"))
    chosen = curves.join(best, ["model_name", "grid_index"])
    p_ignore = F.when(F.col("hull_tpr") - F.col("x") > 0,
                      (F.col("hull_tpr") - F.col("target_tpr")) / (F.col("hull_tpr") - F.col("x"))).otherwise(0.0)
    return chosen.select("model_name", "group_value", "x", "target_tpr", "hull_tpr", "t_low", "t_high", "p_high",
                         F.greatest(F.lit(0.0), F.least(F.lit(1.0), p_ignore)).alias("p_ignore"), "accuracy")


def apply_mitigated_decision(scored: DataFrame, rules: DataFrame, attribute: str, seed: int = 42,
                             precision: int = PRECISION) -> DataFrame:
    """Per row: baseline decision and the post-processed decision (rows without a group keep the baseline)."""
    r = rules.select("model_name", F.col("group_value").alias("_g"), "x", "t_low", "t_high", "p_high", "p_ignore")
    joined = scored.withColumn("_g", F.col(attribute).cast("string")).join(F.broadcast(r), ["model_name", "_g"], "left")
    u_ignore = stable_uniform(seed, "borrower_id", "model_name", F.lit("ignore"))
    u_pick = stable_uniform(seed, "borrower_id", "model_name", F.lit("pick"))
    threshold = F.when(u_pick < F.col("p_high"), F.col("t_high")).otherwise(F.col("t_low"))
    decided = (F.when(F.col("x").isNull(), F.col("pred"))
               .when(u_ignore < F.col("p_ignore"), (u_pick < F.col("x")).cast("int"))
               .otherwise((F.round("pd", precision) >= threshold).cast("int")))
    return joined.withColumn("mitigated_pred", decided.cast("int")).drop("_g", "x", "t_low", "t_high", "p_high",
                                                                         "p_ignore")


def compare_baseline_mitigated(decisions: DataFrame, borrowers: DataFrame, attribute: str) -> DataFrame:
    """Gaps of baseline and mitigated decisions per model: metric, baseline, mitigated, change."""
    base = with_gaps(group_rates(decisions, borrowers, [attribute], "pred"))
    mit = with_gaps(group_rates(decisions, borrowers, [attribute], "mitigated_pred"))
    metrics = ("equal_opportunity_gap", "predictive_equality_gap", "demographic_parity_gap", "equalized_odds_gap")

    def long(df: DataFrame, name: str) -> DataFrame:
        arr = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("v")) for m in metrics])
        return (df.select("model_name", "attribute", F.explode(arr).alias("e")).select(
            "model_name", "attribute", "e.metric", F.col("e.v").alias(name)).distinct())

    out = long(base, "baseline").join(long(mit, "mitigated"), ["model_name", "attribute", "metric"])
    return out.withColumn("change", F.col("mitigated") - F.col("baseline"))


def fairness_comparison_table(decisions: DataFrame, borrowers: DataFrame, attribute: str) -> DataFrame:
    """Per group: baseline and mitigated TPR and FPR in percent with one decimal."""
    keys = ["model_name", "attribute", "group_value"]
    base = group_rates(decisions, borrowers, [attribute], "pred").select(
        *keys, "n", F.round(F.col("tpr") * 100, 1).alias("baseline_tpr_pct"),
        F.round(F.col("fpr") * 100, 1).alias("baseline_fpr_pct"))
    mit = group_rates(decisions, borrowers, [attribute], "mitigated_pred").select(
        *keys, F.round(F.col("tpr") * 100, 1).alias("mitigated_tpr_pct"),
        F.round(F.col("fpr") * 100, 1).alias("mitigated_fpr_pct"))
    return base.join(mit, keys)
