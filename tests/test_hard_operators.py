"""Brute-force and law checks for the operators with non-trivial algorithms."""

from __future__ import annotations

import itertools
import os
import random
import tempfile

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from ledgerlight.functions.ordered import running_totals, top_n_per_group
from ledgerlight.operators.matching import greedy_one_to_one
from ledgerlight.operators.scoring import ranking_metrics


def test_greedy_assignment_equals_sequential_greedy(spark):
    rng = random.Random(7)
    rows = []
    for inv, txn in itertools.product(range(12), range(10)):
        if rng.random() < 0.35:
            rows.append((f"I{inv:02d}", f"T{txn:02d}", float(rng.randint(0, 5)), rng.randint(0, 3)))
    # two invoices competing for the same line with equal gaps
    rows += [("I90", "T90", 1.0, 0), ("I91", "T90", 1.0, 0)]
    df = spark.createDataFrame(rows, "invoice_id string, txn_id string, gap double, d int")
    order = [F.col("gap"), F.col("d"), F.col("invoice_id"), F.col("txn_id")]
    got = {(r.invoice_id, r.txn_id) for r in greedy_one_to_one(df, "invoice_id", "txn_id", order).collect()}
    used_i, used_t, want = set(), set(), set()
    for inv, txn, gap, d in sorted(rows, key=lambda r: (r[2], r[3], r[0], r[1])):
        if inv not in used_i and txn not in used_t:
            used_i.add(inv)
            used_t.add(txn)
            want.add((inv, txn))
    assert got == want
    assert ("I90", "T90") in got and all(p[0] != "I91" for p in got)


def _brute_metrics(pdf: pd.DataFrame):
    pos = pdf[pdf.y == 1].pd.to_numpy()
    neg = pdf[pdf.y == 0].pd.to_numpy()
    if len(pos) == 0 or len(neg) == 0:
        return None, 0.0
    auc = np.mean([(p > n) + 0.5 * (p == n) for p in pos for n in neg])
    thresholds = np.unique(pdf.pd.to_numpy())
    ks = max(abs((pos <= t).mean() - (neg <= t).mean()) for t in thresholds)
    return auc, ks


def test_ranking_metrics_match_brute_force(spark):
    rng = np.random.default_rng(3)
    frames = []
    for model in ("a", "b"):
        pdv = np.round(rng.random(300), 2)  # rounded so that ties occur
        y = (rng.random(300) < pdv * 0.6).astype(int)
        frames.append(pd.DataFrame({"model_name": model, "pd": pdv, "y": y}))
    frames.append(pd.DataFrame({"model_name": "one_class", "pd": [0.1, 0.2], "y": [0, 0]}))
    pdf = pd.concat(frames)
    got = {r.model_name: r for r in ranking_metrics(spark.createDataFrame(pdf), ["model_name"]).collect()}
    for model, part in pdf.groupby("model_name"):
        auc, ks = _brute_metrics(part)
        if auc is None:
            assert got[model].roc_auc is None and got[model].ks == 0.0
        else:
            assert abs(got[model].roc_auc - auc) < 1e-12
            assert abs(got[model].ks - ks) < 1e-12
            flipped = spark.createDataFrame(part.assign(pd=1 - part.pd))
            other = ranking_metrics(flipped, ["model_name"]).first().roc_auc
            assert abs(other + auc - 1) < 1e-9


def test_running_totals_split_hot_group(spark):
    rng = np.random.default_rng(5)
    groups = np.where(rng.random(2000) < 0.6, "hot", rng.choice(["g1", "g2", "g3"], 2000))
    pdf = pd.DataFrame({"g": groups, "k": np.arange(2000), "v": rng.integers(-5, 6, 2000)})
    out = running_totals(spark.createDataFrame(pdf), ["g"], [F.col("k").asc()], {"cum": "v"},
                         partitions=6).toPandas().sort_values("k")
    want = pdf.sort_values("k").groupby("g").v.cumsum()
    assert (out.cum.to_numpy() == want.to_numpy()).all()


def test_top_n_per_group_is_exact(spark):
    pdf = pd.DataFrame({"g": ["a"] * 500 + ["b"] * 3, "v": list(range(500)) + [1, 2, 3]})
    df = spark.createDataFrame(pdf)
    top = top_n_per_group(df, ["g"], [F.col("v").desc()], 5, "position", F.col("v"), salt_buckets=8)
    rows = sorted((r.g, r.position, r.v) for r in top.collect())
    assert rows[:5] == [("a", i + 1, 499 - i) for i in range(5)]
    assert [r[2] for r in rows[5:]] == [3, 2, 1]


def test_tree_attribution_adds_up_to_margin(spark):
    from pyspark.ml.functions import vector_to_array

    from ledgerlight.operators.attribution import _load_trees, tree_shap
    from ledgerlight.operators.modeling import fit_gbt, fit_random_forest

    rng = np.random.default_rng(11)
    x = rng.normal(size=(300, 4))
    y = ((x[:, 0] + 0.5 * x[:, 1] * x[:, 2] + rng.normal(scale=0.3, size=300)) > 0).astype(float)
    pdf = pd.DataFrame({"borrower_id": [f"B{i}" for i in range(300)], "label": y, "weight": 1.0,
                        **{f"f{j}": x[:, j] for j in range(4)}})
    from pyspark.ml.feature import VectorAssembler

    data = VectorAssembler(inputCols=[f"f{j}" for j in range(4)], outputCol="features").transform(
        spark.createDataFrame(pdf))
    folder = tempfile.mkdtemp(prefix="tree-test-")
    for kind, model in (("gbt", fit_gbt(data, rounds=8, depth=3)), ("random_forest", fit_random_forest(data, trees=6, depth=4))):
        path = os.path.join(folder, kind)
        model.write().overwrite().save(path)
        trees = _load_trees(spark, path, kind)
        scale = 1.0 if kind == "gbt" else 1.0 / len(trees)
        contrib = tree_shap(data, trees, [f"f{j}" for j in range(4)], scale)
        total = contrib.groupBy("borrower_id").agg((F.sum("contribution") + F.first("base_value")).alias("t"))
        raw = "rawPrediction" if kind == "gbt" else "probability"
        margin = model.transform(data).select("borrower_id", vector_to_array(raw)[1].alias("m"))
        worst = total.join(margin, "borrower_id").select(F.max(F.abs(F.col("t") - F.col("m")))).first()[0]
        assert worst < 1e-9


def test_ratio_band_keeps_every_pair_within_tolerance(spark):
    from ledgerlight.functions.columns import pct_gap, ratio_band, ratio_band_neighbours

    rng = np.random.default_rng(17)
    base = rng.lognormal(8, 2, 400)
    values = np.concatenate([base, base * (1 + rng.uniform(-0.06, 0.06, 400)), [0.0, 0.0, -5.0, -5.2, 1000.0, 1050.0]])
    df = spark.createDataFrame(pd.DataFrame({"k": np.arange(len(values)), "v": values}))
    for tol in (0.01, 0.05, 0.30):
        a = df.select(F.col("k").alias("ka"), F.col("v").alias("va"), F.explode(ratio_band_neighbours("v", tol)).alias("b"))
        b = df.select(F.col("k").alias("kb"), F.col("v").alias("vb"), ratio_band("v", tol).alias("b"))
        banded = a.join(b, "b").where(pct_gap("va", "vb") <= tol).select("ka", "kb").distinct().count()
        brute = (df.alias("x").crossJoin(df.alias("y"))
                 .where(pct_gap(F.col("x.v"), F.col("y.v")) <= tol).count())
        assert banded == brute
