"""Deployed-model scores: current score, quality, calibration, serving model,
risk segments, fairness audits and rule-based stress.

Ranking metrics (ROC-AUC, average precision, KS, ROC curves) are computed
from a score histogram (one row per distinct score) with distributed prefix
sums, so no task ever sorts all scored rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlight import config as C
from ledgerlight.functions.columns import (
    closed_form_segment, decision_guidance, risk_band, risk_segment, segment_order,
)
from ledgerlight.functions.ordered import running_totals


def current_scores(score_log: DataFrame) -> DataFrame:
    """Per (borrower, model): the non-null score with the latest scored_at (ties: largest score_id)."""
    rows = score_log.where(F.col("pd").isNotNull())
    pick = F.max_by(F.struct("pd", "score_id", "model_version", "scored_at"), F.struct("scored_at", "score_id"))
    return (rows.groupBy("borrower_id", "model_name").agg(pick.alias("_s"))
            .select("borrower_id", "model_name", F.col("_s.pd").cast("double").alias("pd"),
                    F.col("_s.score_id").alias("score_id"), F.col("_s.model_version").alias("model_version"),
                    F.col("_s.scored_at").alias("scored_at")))


def labelled_scores(score_log: DataFrame, borrowers: DataFrame, threshold: float = C.DECISION_THRESHOLD,
                    attributes: Sequence[str] = ()) -> DataFrame:
    """Current scores of borrowers with an observed outcome: model_name, borrower_id, pd, y, pred (+ attributes)."""
    b = borrowers.select("borrower_id", "default_flag", *attributes).where(F.col("default_flag").isNotNull())
    return (current_scores(score_log).join(b, "borrower_id")
            .select("model_name", "borrower_id", "pd", F.col("default_flag").cast("int").alias("y"),
                    (F.col("pd") >= threshold).cast("int").alias("pred"), *attributes))


def _rank_curve(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Score histogram with class counts below each distinct score and class totals per group."""
    hist = scored.groupBy(*group_cols, "pd").agg(
        F.sum("y").cast("double").alias("pos"), F.sum(1 - F.col("y")).cast("double").alias("neg"))
    curve = running_totals(hist, group_cols, [F.col("pd").asc()],
                           {"pos_below": "pos", "neg_below": "neg"}, inclusive=False)
    totals = hist.groupBy(*group_cols).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return curve.join(totals, list(group_cols))


def ranking_metrics(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """ROC-AUC (ties half), average precision and KS per group."""
    curve = _rank_curve(scored, group_cols)
    tp = F.col("P") - F.col("pos_below")
    fp = F.col("N") - F.col("neg_below")
    cdf_gap = F.abs((F.col("pos_below") + F.col("pos")) / F.col("P") - (F.col("neg_below") + F.col("neg")) / F.col("N"))
    agg = curve.groupBy(*group_cols).agg(
        F.first("P").alias("P"), F.first("N").alias("N"),
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2)).alias("_auc_num"),
        F.sum(F.col("pos") * tp / (tp + fp)).alias("_ap_num"),
        F.max(F.when((F.col("P") > 0) & (F.col("N") > 0), cdf_gap)).alias("_ks"),
    )
    both = (F.col("P") > 0) & (F.col("N") > 0)
    return agg.select(
        *group_cols,
        F.when(both, F.col("_auc_num") / (F.col("P") * F.col("N"))).alias("roc_auc"),
        F.when(F.col("P") > 0, F.col("_ap_num") / F.col("P")).alias("pr_auc"),
        F.when(both, F.col("_ks")).otherwise(F.lit(0.0)).alias("ks"),
    )


def _rate(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den).otherwise(F.lit(0.0))


def distribution_gap(counts: DataFrame, group_cols: Sequence[str], value: str, first: str, second: str) -> DataFrame:
    """Largest difference (ks) between the shares of two sets of rows at or below any value, per group.

    ``first`` and ``second`` count each set's rows with a value; ks is null if a set is empty.
    """
    steps = counts.groupBy(*group_cols, value).agg(F.sum(first).alias("a"), F.sum(second).alias("b"))
    totals = steps.groupBy(*group_cols).agg(F.sum("a").alias("all_a"), F.sum("b").alias("all_b"))
    gap = F.abs(F.try_divide("below_a", "all_a") - F.try_divide("below_b", "all_b"))
    return (running_totals(steps, group_cols, [F.col(value).asc()], {"below_a": "a", "below_b": "b"})
            .join(totals, list(group_cols)).groupBy(*group_cols).agg(F.max(gap).alias("ks")))


def evaluate_models(score_log: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Per deployed model: confusion counts at 0.5, precision/recall/F1, ROC-AUC, AP, Brier, KS."""
    scored = labelled_scores(score_log, borrowers)
    y, p = F.col("y"), F.col("pred")
    counts = scored.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum("y").cast("bigint").alias("positives"),
        F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.avg(F.pow(F.col("pd") - y, 2)).alias("brier"),
    )
    precision = _rate(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _rate(F.col("tp"), F.col("tp") + F.col("fn"))
    out = counts.join(ranking_metrics(scored, ["model_name"]), "model_name", "left")
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    return (out.withColumn("precision", precision).withColumn("recall", recall).withColumn("f1", f1)
            .select("model_name", F.col("n").cast("bigint").alias("n"), "positives",
                    *[F.col(c).cast("bigint").alias(c) for c in ("tn", "fp", "fn", "tp")],
                    "precision", "recall", "f1", "roc_auc", "pr_auc", "brier", "ks"))


def calibration_table(score_log: DataFrame, borrowers: DataFrame, bins: int = 10) -> DataFrame:
    """Per model and score decile: rows, mean PD, observed default rate and their gap."""
    scored = labelled_scores(score_log, borrowers)
    b = F.least(F.floor(F.col("pd") * bins), F.lit(bins - 1)).cast("int")
    return (scored.groupBy("model_name", b.alias("bin"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("pd").alias("mean_pd"),
                 F.avg(F.col("y").cast("double")).alias("observed_rate"))
            .withColumn("gap", F.col("mean_pd") - F.col("observed_rate")))


def select_serving_model(evaluation: DataFrame) -> DataFrame:
    """The model with the best ROC-AUC (ties: alphabetically first)."""
    ranked = evaluation.where(F.col("roc_auc").isNotNull()).select("model_name", "roc_auc")
    return ranked.orderBy(F.col("roc_auc").desc(), F.col("model_name").asc()).limit(1)


def risk_segments(score_log: DataFrame, borrowers: DataFrame, serving: DataFrame) -> DataFrame:
    """Risk segment and guidance for every borrower from the serving model's current PD."""
    cur = current_scores(score_log).join(borrowers.select("borrower_id"), "borrower_id")
    chosen = cur.join(F.broadcast(serving.select("model_name")), "model_name")
    seg = risk_segment("pd")
    return chosen.select("borrower_id", "model_name", "pd", seg.alias("risk_segment"),
                         decision_guidance(seg, F.col("pd")).alias("guidance"))


def _stack_attributes(df: DataFrame, attributes: Sequence[str], name: str = "attribute") -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(a).alias("_a"), F.col(a).cast("string").alias("_v")) for a in attributes])
    keep = [c for c in df.columns if c not in attributes]
    return (df.select(*keep, F.explode(pairs).alias("_p"))
            .select(*keep, F.col("_p._a").alias(name), F.col("_p._v").alias("group_value"))
            .where(F.col("group_value").isNotNull()))


def _group_rates(stacked: DataFrame, keys: Sequence[str]) -> DataFrame:
    y, p = F.col("y"), F.col("pred")
    agg = stacked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum("y").alias("positives"),
        F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 0) & (p == 0)).alias("tn"))
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return agg.select(
        *keys, F.col("n").cast("bigint").alias("n"), F.col("positives").cast("bigint").alias("positives"),
        _rate(tp, tp + fn).alias("tpr"), _rate(fp, fp + tn).alias("fpr"), _rate(fn, tp + fn).alias("fnr"),
        _rate(tp, tp + fp).alias("precision"), _rate(tp + fp, F.col("n")).alias("selection_rate"))


def group_rates(decisions: DataFrame, borrowers: DataFrame, attributes: Sequence[str] = C.AUDIT_ATTRIBUTES,
                decision_col: str = "pred") -> DataFrame:
    """Per (model, attribute, group): n, positives, tpr, fpr, fnr, precision, selection rate."""
    attrs = borrowers.select("borrower_id", *attributes)
    d = decisions.select("model_name", "borrower_id", "y", F.col(decision_col).alias("pred")).join(attrs, "borrower_id")
    return _group_rates(_stack_attributes(d, attributes), ["model_name", "attribute", "group_value"])


def with_gaps(rates: DataFrame, keys: Sequence[str] = ("model_name", "attribute")) -> DataFrame:
    w = Window.partitionBy(*keys)

    def gap(c: str) -> Column:
        return F.max(c).over(w) - F.min(c).over(w)

    return (rates.withColumn("equal_opportunity_gap", gap("tpr"))
            .withColumn("predictive_equality_gap", gap("fpr"))
            .withColumn("demographic_parity_gap", gap("selection_rate"))
            .withColumn("equalized_odds_gap", F.greatest("equal_opportunity_gap", "predictive_equality_gap")))


def fairness_audit(score_log: DataFrame, borrowers: DataFrame,
                   attributes: Sequence[str] = C.AUDIT_ATTRIBUTES) -> DataFrame:
    """Error and selection rates of current decisions per group, with between-group gaps."""
    scored = labelled_scores(score_log, borrowers)
    rates = with_gaps(group_rates(scored, borrowers, attributes))
    return rates.select("model_name", "attribute", "group_value", "n", "tpr", "fpr", "fnr", "precision",
                        "selection_rate", "equal_opportunity_gap", "predictive_equality_gap",
                        "demographic_parity_gap", "equalized_odds_gap")


def fairness_intersections(score_log: DataFrame, borrowers: DataFrame, bands: DataFrame) -> DataFrame:
    """Rates for enterprise_size x region and sector x digital_adoption_level groups."""
    scored = labelled_scores(score_log, borrowers)
    attrs = borrowers.select("borrower_id", "enterprise_size", "region", "sector").join(
        bands.select("borrower_id", "digital_adoption_level"), "borrower_id", "left")
    d = scored.select("model_name", "borrower_id", "y", "pred").join(attrs, "borrower_id")
    pairs = (("enterprise_size", "region"), ("sector", "digital_adoption_level"))
    combos = F.array(*[F.struct(F.lit(f"{a}|{b}").alias("_i"),
                                F.when(F.col(a).isNotNull() & F.col(b).isNotNull(),
                                       F.concat_ws("|", F.col(a), F.col(b))).alias("_v")) for a, b in pairs])
    stacked = (d.select("model_name", "y", "pred", F.explode(combos).alias("_p"))
               .select("model_name", "y", "pred", F.col("_p._i").alias("intersection"),
                       F.col("_p._v").alias("group_value")).where(F.col("group_value").isNotNull()))
    rates = _group_rates(stacked, ["model_name", "intersection", "group_value"])
    return rates.select("model_name", "intersection", "group_value", "n", "tpr", "fpr", "selection_rate")


def fairness_flags(rates: DataFrame) -> DataFrame:
    """Disparities above 0.10 among groups large enough to judge (n >= 30, >= 5 positives)."""
    reliable = (F.col("n") >= C.FAIRNESS_MIN_GROUP) & (F.col("positives") >= C.FAIRNESS_MIN_POSITIVES)
    metrics = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in
                        ("tpr", "fpr", "selection_rate")])
    long = rates.select("model_name", "attribute", reliable.alias("reliable"), F.explode(metrics).alias("_m"))
    agg = long.groupBy("model_name", "attribute", F.col("_m.metric").alias("metric")).agg(
        F.count_if("reliable").alias("reliable_groups"),
        (F.max(F.when(F.col("reliable"), F.col("_m.value"))) - F.min(F.when(F.col("reliable"), F.col("_m.value"))))
        .alias("_gap"))
    gap = F.when(F.col("reliable_groups") >= 2, F.col("_gap"))
    return agg.select("model_name", "attribute", "metric", F.col("reliable_groups").cast("bigint"),
                      gap.alias("gap"), F.coalesce(gap > C.FAIRNESS_DISPARITY_FLAG, F.lit(False)).alias("flagged"))


def group_roc_curve(score_log: DataFrame, borrowers: DataFrame,
                    attributes: Sequence[str] = C.AUDIT_ATTRIBUTES) -> DataFrame:
    """ROC points (tpr, fpr) per model, attribute, group and distinct score threshold."""
    scored = labelled_scores(score_log, borrowers, attributes=attributes)
    stacked = _stack_attributes(scored.select("model_name", "pd", "y", *attributes), attributes)
    keys = ["model_name", "attribute", "group_value"]
    curve = _rank_curve(stacked, keys)
    tpr = F.when(F.col("P") > 0, (F.col("P") - F.col("pos_below")) / F.col("P")).otherwise(0.0)
    fpr = F.when(F.col("N") > 0, (F.col("N") - F.col("neg_below")) / F.col("N")).otherwise(0.0)
    return curve.select(*keys, F.col("pd").alias("threshold"), tpr.alias("tpr"), fpr.alias("fpr"))


def scenario_shocks(scenarios: DataFrame) -> DataFrame:
    """Scenario percentages as fractions: s (sales), c (input cost), i (interest), o (opex; null = 0)."""
    return scenarios.select(
        "scenario_id", (F.col("sales_decline_pct") / 100).alias("s"), (F.col("input_cost_increase_pct") / 100).alias("c"),
        (F.col("interest_increase_pct_points") / 100).alias("i"),
        (F.coalesce(F.col("opex_increase_pct"), F.lit(0.0)) / 100).alias("o"))


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast a side only when its size is checked to be small; otherwise leave the join to the planner."""
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def closed_form_stress(score_log: DataFrame, features: DataFrame, scenarios: DataFrame,
                       model_name: str = "lightgbm") -> DataFrame:
    """Rule-based stressed PD for every borrower and scenario, with a revenue impact estimate."""
    base = (current_scores(score_log).where(F.col("model_name") == model_name)
            .join(features.select("borrower_id", F.col("avg_monthly_inflow").alias("revenue")), "borrower_id"))
    shocks = bounded_broadcast(scenario_shocks(scenarios), 100_000)
    w = C.CLOSED_FORM_WEIGHTS
    stressed = F.least(F.col("pd") + w["sales"] * F.abs(F.col("s")) + w["cost"] * F.col("c")
                       + w["interest"] * F.col("i") + w["opex"] * F.col("o"), F.lit(C.CLOSED_FORM_PD_CAP))
    impact = -F.abs(F.col("s") * F.col("revenue") + F.col("c") * C.CLOSED_FORM_COST_REVENUE_SHARE * F.col("revenue"))
    # One row per borrower and scenario is the result itself; the scenario side is size-checked and broadcast.
    return (base.crossJoin(shocks)
            .select("borrower_id", "scenario_id", F.col("pd").alias("base_pd"), stressed.alias("stressed_pd"),
                    (stressed - F.col("pd")).alias("pd_change"),
                    closed_form_segment("pd").alias("base_segment"),
                    closed_form_segment(stressed).alias("stressed_segment"),
                    impact.alias("net_cash_flow_impact")))


def scenario_migration_matrix(stress: DataFrame) -> DataFrame:
    """Borrowers moving between segments per scenario."""
    return (stress.groupBy("scenario_id", "base_segment", "stressed_segment")
            .agg(F.count(F.lit(1)).cast("bigint").alias("borrowers")))


def worse_under_stress(stress: DataFrame) -> DataFrame:
    """Borrowers with at least one scenario whose stressed segment is worse than the base one."""
    worse = segment_order("stressed_segment") > segment_order("base_segment")
    return stress.groupBy("borrower_id").agg(F.max(worse.cast("int")).alias("_w")).where("_w = 1").select("borrower_id")


def persisted_predictions(score_log: DataFrame, borrowers: DataFrame, evidence: DataFrame) -> DataFrame:
    """The model_predictions table: current PD per model with band, evidence score and JSON details."""
    cur = current_scores(score_log).join(borrowers.select("borrower_id"), "borrower_id")
    details = F.to_json(F.struct(F.col("model_version"),
                                 F.date_format("scored_at", "yyyy-MM-dd'T'HH:mm:ss").alias("scored_at")))
    return (cur.join(evidence.select("borrower_id", F.col("score").alias("evidence_score")), "borrower_id", "left")
            .select("borrower_id", "model_name", F.lit("baseline").alias("scenario"), "pd",
                    risk_band("pd").alias("risk_segment"), "evidence_score", details.alias("details_json")))


# Equivalent DuckDB SQL for the score, fairness and rule-based stress jobs.
_CURRENT_CTE = """
cur AS (
  SELECT borrower_id, model_name, CAST(pd AS DOUBLE) AS pd, score_id, model_version, scored_at
  FROM (SELECT *, row_number() OVER (PARTITION BY borrower_id, model_name ORDER BY scored_at DESC, score_id DESC) AS r
        FROM score_log WHERE pd IS NOT NULL) t WHERE r = 1),
lab AS (
  SELECT c.model_name, c.borrower_id, c.pd, CAST(b.default_flag AS INTEGER) AS y,
    CASE WHEN c.pd >= 0.5 THEN 1 ELSE 0 END AS pred, b.enterprise_size, b.sector, b.region, b.owner_gender
  FROM cur c JOIN borrowers b ON b.borrower_id = c.borrower_id WHERE b.default_flag IS NOT NULL)"""


def _rate_sql(num: str, den: str) -> str:
    return f"CASE WHEN ({den}) > 0 THEN CAST({num} AS DOUBLE) / ({den}) ELSE 0.0 END"


def _segment_sql(x: str, low: float, medium: float) -> str:
    return f"CASE WHEN {x} < {low} THEN 'Low Risk' WHEN {x} < {medium} THEN 'Medium Risk' ELSE 'High Risk' END"


EVALUATE_MODELS_SQL = "WITH " + _CURRENT_CTE + f""",
h AS (SELECT model_name, pd, CAST(sum(y) AS DOUBLE) AS pos, CAST(sum(1 - y) AS DOUBLE) AS neg FROM lab GROUP BY 1, 2),
c AS (
  SELECT h.*, coalesce(sum(pos) OVER w, 0) AS pb, coalesce(sum(neg) OVER w, 0) AS nb,
    sum(pos) OVER t AS tot_pos, sum(neg) OVER t AS tot_neg
  FROM h WINDOW w AS (PARTITION BY model_name ORDER BY pd ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                t AS (PARTITION BY model_name)),
rk AS (
  SELECT model_name, max(tot_pos) AS tot_pos, max(tot_neg) AS tot_neg, sum(pos * (nb + neg / 2)) AS auc_num,
    sum(pos * (tot_pos - pb) / ((tot_pos - pb) + (tot_neg - nb))) AS ap_num,
    max(CASE WHEN tot_pos > 0 AND tot_neg > 0 THEN abs((pb + pos) / tot_pos - (nb + neg) / tot_neg) END) AS ks_max
  FROM c GROUP BY 1),
cnt AS (
  SELECT model_name, count(*) AS n, sum(y) AS positives,
    count(*) FILTER (WHERE y = 0 AND pred = 0) AS tn, count(*) FILTER (WHERE y = 0 AND pred = 1) AS fp,
    count(*) FILTER (WHERE y = 1 AND pred = 0) AS fn, count(*) FILTER (WHERE y = 1 AND pred = 1) AS tp,
    avg((pd - y) * (pd - y)) AS brier
  FROM lab GROUP BY 1),
m AS (
  SELECT cnt.*, {_rate_sql('tp', 'tp + fp')} AS prec, {_rate_sql('tp', 'tp + fn')} AS rec,
    rk.tot_pos, rk.tot_neg, rk.auc_num, rk.ap_num, rk.ks_max
  FROM cnt LEFT JOIN rk ON rk.model_name = cnt.model_name)
SELECT model_name, CAST(n AS BIGINT) AS n, CAST(positives AS BIGINT) AS positives, CAST(tn AS BIGINT) AS tn,
  CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn, CAST(tp AS BIGINT) AS tp, prec AS "precision",
  rec AS recall, CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0.0 END AS f1,
  CASE WHEN tot_pos > 0 AND tot_neg > 0 THEN auc_num / (tot_pos * tot_neg) END AS roc_auc,
  CASE WHEN tot_pos > 0 THEN ap_num / tot_pos END AS pr_auc, brier,
  CASE WHEN tot_pos > 0 AND tot_neg > 0 THEN ks_max ELSE 0.0 END AS ks
FROM m
"""

CALIBRATION_TABLE_SQL = "WITH " + _CURRENT_CTE + """
SELECT model_name, CAST(least(floor(pd * 10), 9) AS INTEGER) AS bin, count(*) AS n, avg(pd) AS mean_pd,
  avg(CAST(y AS DOUBLE)) AS observed_rate, avg(pd) - avg(CAST(y AS DOUBLE)) AS gap
FROM lab GROUP BY 1, 2
"""

SELECT_SERVING_MODEL_SQL = ("SELECT model_name, roc_auc FROM (" + EVALUATE_MODELS_SQL +
                            ") e WHERE roc_auc IS NOT NULL ORDER BY roc_auc DESC, model_name LIMIT 1")

RISK_SEGMENTS_SQL = "WITH " + _CURRENT_CTE + ", s AS (" + SELECT_SERVING_MODEL_SQL + f""")
SELECT c.borrower_id, c.model_name, c.pd, {_segment_sql('c.pd', 0.15, 0.35)} AS risk_segment,
  CASE WHEN c.pd < 0.15 THEN 'Continue Monitoring'
       WHEN c.pd < 0.35 AND c.pd > 0.25 THEN 'Additional Evidence Required'
       WHEN c.pd < 0.35 THEN 'Continue Monitoring' ELSE 'Manual Review Recommended' END AS guidance
FROM cur c JOIN s ON s.model_name = c.model_name
WHERE c.borrower_id IN (SELECT borrower_id FROM borrowers)
"""


def _group_rates_sql(stacked: str, keys: str) -> str:
    return f"""
g AS (
  SELECT {keys}, count(*) AS n, sum(y) AS positives,
    count(*) FILTER (WHERE y = 1 AND pred = 1) AS tp, count(*) FILTER (WHERE y = 0 AND pred = 1) AS fp,
    count(*) FILTER (WHERE y = 1 AND pred = 0) AS fn, count(*) FILTER (WHERE y = 0 AND pred = 0) AS tn
  FROM {stacked} GROUP BY {keys}),
r AS (
  SELECT {keys}, CAST(n AS BIGINT) AS n, CAST(positives AS BIGINT) AS positives,
    {_rate_sql('tp', 'tp + fn')} AS tpr, {_rate_sql('fp', 'fp + tn')} AS fpr, {_rate_sql('fn', 'tp + fn')} AS fnr,
    {_rate_sql('tp', 'tp + fp')} AS prec, {_rate_sql('tp + fp', 'n')} AS selection_rate
  FROM g)"""


_STACKED_ATTRIBUTES = """
st AS (
  SELECT * FROM (
    SELECT model_name, y, pred, 'enterprise_size' AS attribute, CAST(enterprise_size AS VARCHAR) AS group_value FROM lab
    UNION ALL SELECT model_name, y, pred, 'sector', CAST(sector AS VARCHAR) FROM lab
    UNION ALL SELECT model_name, y, pred, 'region', CAST(region AS VARCHAR) FROM lab
    UNION ALL SELECT model_name, y, pred, 'owner_gender', CAST(owner_gender AS VARCHAR) FROM lab) u
  WHERE group_value IS NOT NULL)"""

FAIRNESS_AUDIT_SQL = "WITH " + _CURRENT_CTE + ", " + _STACKED_ATTRIBUTES + ", " + \
    _group_rates_sql("st", "model_name, attribute, group_value") + """
SELECT model_name, attribute, group_value, n, tpr, fpr, fnr, prec AS "precision", selection_rate,
  max(tpr) OVER w - min(tpr) OVER w AS equal_opportunity_gap,
  max(fpr) OVER w - min(fpr) OVER w AS predictive_equality_gap,
  max(selection_rate) OVER w - min(selection_rate) OVER w AS demographic_parity_gap,
  greatest(max(tpr) OVER w - min(tpr) OVER w, max(fpr) OVER w - min(fpr) OVER w) AS equalized_odds_gap
FROM r WINDOW w AS (PARTITION BY model_name, attribute)
"""

FAIRNESS_FLAGS_SQL = "WITH " + _CURRENT_CTE + ", " + _STACKED_ATTRIBUTES + ", " + \
    _group_rates_sql("st", "model_name, attribute, group_value") + """,
l AS (
  SELECT model_name, attribute, n >= 30 AND positives >= 5 AS ok, 'tpr' AS metric, tpr AS v FROM r
  UNION ALL SELECT model_name, attribute, n >= 30 AND positives >= 5, 'fpr', fpr FROM r
  UNION ALL SELECT model_name, attribute, n >= 30 AND positives >= 5, 'selection_rate', selection_rate FROM r),
a AS (
  SELECT model_name, attribute, metric, count(*) FILTER (WHERE ok) AS reliable_groups,
    max(v) FILTER (WHERE ok) - min(v) FILTER (WHERE ok) AS spread
  FROM l GROUP BY 1, 2, 3)
SELECT model_name, attribute, metric, CAST(reliable_groups AS BIGINT) AS reliable_groups,
  CASE WHEN reliable_groups >= 2 THEN spread END AS gap,
  coalesce(CASE WHEN reliable_groups >= 2 THEN spread END > 0.10, false) AS flagged
FROM a
"""

GROUP_ROC_CURVE_SQL = "WITH " + _CURRENT_CTE + """,
st AS (
  SELECT * FROM (
    SELECT model_name, pd, y, 'enterprise_size' AS attribute, CAST(enterprise_size AS VARCHAR) AS group_value FROM lab
    UNION ALL SELECT model_name, pd, y, 'sector', CAST(sector AS VARCHAR) FROM lab
    UNION ALL SELECT model_name, pd, y, 'region', CAST(region AS VARCHAR) FROM lab
    UNION ALL SELECT model_name, pd, y, 'owner_gender', CAST(owner_gender AS VARCHAR) FROM lab) u
  WHERE group_value IS NOT NULL),
h AS (SELECT model_name, attribute, group_value, pd, CAST(sum(y) AS DOUBLE) AS pos, CAST(sum(1 - y) AS DOUBLE) AS neg
      FROM st GROUP BY 1, 2, 3, 4),
c AS (
  SELECT h.*, coalesce(sum(pos) OVER w, 0) AS pb, coalesce(sum(neg) OVER w, 0) AS nb,
    sum(pos) OVER t AS tot_pos, sum(neg) OVER t AS tot_neg
  FROM h WINDOW w AS (PARTITION BY model_name, attribute, group_value ORDER BY pd
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                t AS (PARTITION BY model_name, attribute, group_value))
SELECT model_name, attribute, group_value, pd AS threshold,
  CASE WHEN tot_pos > 0 THEN (tot_pos - pb) / tot_pos ELSE 0.0 END AS tpr,
  CASE WHEN tot_neg > 0 THEN (tot_neg - nb) / tot_neg ELSE 0.0 END AS fpr
FROM c
"""


def _closed_form_sql() -> str:
    from ledgerlight.operators.features import FEATURE_TABLE_SQL

    return "WITH " + _CURRENT_CTE + ", f AS (" + FEATURE_TABLE_SQL + """),
base AS (SELECT c.borrower_id, c.pd, f.avg_monthly_inflow AS revenue FROM cur c
         JOIN f ON f.borrower_id = c.borrower_id WHERE c.model_name = 'lightgbm'),
sc AS (SELECT scenario_id, sales_decline_pct / 100 AS s, input_cost_increase_pct / 100 AS c,
              interest_increase_pct_points / 100 AS i, coalesce(opex_increase_pct, 0.0) / 100 AS o
       FROM stress_scenarios),
x AS (SELECT base.*, sc.*, least(pd + 0.6 * abs(s) + 0.3 * c + 0.8 * i + 0.2 * o, 0.99) AS sp
      FROM base CROSS JOIN sc)
SELECT borrower_id, scenario_id, pd AS base_pd, sp AS stressed_pd, sp - pd AS pd_change,
  """ + _segment_sql("pd", 0.2, 0.4) + " AS base_segment, " + _segment_sql("sp", 0.2, 0.4) + """ AS stressed_segment,
  -abs(s * revenue + c * 0.4 * revenue) AS net_cash_flow_impact
FROM x
"""


CLOSED_FORM_STRESS_SQL = _closed_form_sql()
SCENARIO_MIGRATION_MATRIX_SQL = ("SELECT scenario_id, base_segment, stressed_segment, count(*) AS borrowers FROM ("
                                 + CLOSED_FORM_STRESS_SQL + ") x GROUP BY 1, 2, 3")


def _intersections_sql() -> str:
    from ledgerlight.operators.ledger import BORROWER_BANDS_SQL

    return "WITH " + _CURRENT_CTE + ", bands AS (" + BORROWER_BANDS_SQL + """),
x AS (SELECT lab.*, bands.digital_adoption_level FROM lab LEFT JOIN bands ON bands.borrower_id = lab.borrower_id),
st AS (
  SELECT model_name, y, pred, 'enterprise_size|region' AS intersection, enterprise_size || '|' || region AS group_value
  FROM x WHERE enterprise_size IS NOT NULL AND region IS NOT NULL
  UNION ALL
  SELECT model_name, y, pred, 'sector|digital_adoption_level', sector || '|' || digital_adoption_level
  FROM x WHERE sector IS NOT NULL AND digital_adoption_level IS NOT NULL), """ + \
        _group_rates_sql("st", "model_name, intersection, group_value") + """
SELECT model_name, intersection, group_value, n, tpr, fpr, selection_rate FROM r
"""


FAIRNESS_INTERSECTIONS_SQL = _intersections_sql()


def _proxy_sql() -> str:
    from ledgerlight.operators.features import FEATURE_TABLE_SQL

    feats = " UNION ALL ".join(
        f"SELECT borrower_id, '{c}' AS feature, CAST({c} AS DOUBLE) AS x FROM f" for c in C.FEATURE_COLUMNS)
    attrs = " UNION ALL ".join(
        f"SELECT borrower_id, '{a}' AS attribute, CAST({a} AS VARCHAR) AS v FROM borrowers WHERE {a} IS NOT NULL"
        for a in C.CATEGORICAL_INPUTS)
    return "WITH f AS (" + FEATURE_TABLE_SQL + f"""),
fl AS ({feats}),
al AS ({attrs}),
lv AS (SELECT DISTINCT attribute, v AS level FROM al),
g AS (
  SELECT fl.feature, al.attribute, lv.level, fl.x, CASE WHEN al.v = lv.level THEN 1.0 ELSE 0.0 END AS ind
  FROM fl JOIN al ON al.borrower_id = fl.borrower_id JOIN lv ON lv.attribute = al.attribute),
a AS (SELECT feature, attribute, level, corr(x, ind) AS r, stddev_pop(x) AS sx, stddev_pop(ind) AS si
      FROM g GROUP BY 1, 2, 3)
SELECT feature, attribute, level, CASE WHEN sx > 0 AND si > 0 THEN r END AS correlation,
  coalesce(abs(CASE WHEN sx > 0 AND si > 0 THEN r END) > 0.30, false) AS is_proxy
FROM a
"""


PROXY_CORRELATION_SQL = _proxy_sql()


def _persisted_predictions_sql() -> str:
    from ledgerlight.operators.findings import EVIDENCE_SCORE_SQL

    return "WITH RECURSIVE " + _CURRENT_CTE + ", ev AS (" + EVIDENCE_SCORE_SQL + """)
SELECT c.borrower_id, c.model_name, 'baseline' AS scenario, c.pd,
  CASE WHEN c.pd <= 0.15 THEN 'Low' WHEN c.pd <= 0.35 THEN 'Medium' ELSE 'High' END AS risk_segment,
  ev.score AS evidence_score,
  '{"model_version":' || to_json(c.model_version) || ',"scored_at":'
    || to_json(strftime(c.scored_at, '%Y-%m-%dT%H:%M:%S')) || '}' AS details_json
FROM cur c JOIN (SELECT DISTINCT borrower_id FROM borrowers) b ON b.borrower_id = c.borrower_id
  LEFT JOIN ev ON ev.borrower_id = c.borrower_id
"""


# Equivalent DuckDB SQL for the persisted model_predictions table.
PERSIST_MODEL_PREDICTIONS_SQL = _persisted_predictions_sql()
