"""Path-dependent Shapley attribution of tree ensembles (TreeSHAP, Lundberg et al. 2018).

For one leaf with value v and unique path features U (d = |U|), let z_j be
the product of cover fractions of the splits on feature j along the path and
o_j(x) = 1 when x satisfies all of them.  The leaf's expected value with the
features S known is v * prod_{j in S} o_j * prod_{j not in S} z_j, so feature
i receives

    v * (o_i - z_i) * sum_k  k! (d - k - 1)! / d!  *  c_k,

where c_k is the t^k coefficient of prod_{j in U, j != i} (z_j + o_j t).
Summed over leaves and trees this is exactly the path-dependent TreeSHAP
value.  The computation is vectorised over a batch of rows with NumPy inside
``mapInPandas``; the trees (bounded by number of trees x 2^(depth+1) nodes)
are read from the saved model and shipped with the task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _load_trees(spark, path: str, kind: str) -> list[dict]:
    """Trees of a saved Spark ML ensemble as leaf path lists: [(value, [(feature, threshold, go_left, frac)])]."""
    rows = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()
    weights_rows = spark.read.parquet(f"{path}/treesMetadata").collect()
    weights = {r[0]: float(r[2]) for r in weights_rows}
    by_tree: dict[int, dict[int, object]] = {}
    for r in rows:
        by_tree.setdefault(r["treeID"], {})[r["id"]] = r
    trees = []
    for tid, nodes in sorted(by_tree.items()):
        def cover(n) -> float:
            stats = n["impurityStats"] or []
            return float(stats[0]) if kind == "gbt" else float(sum(stats))

        def value(n) -> float:
            if kind == "gbt":
                return float(n["prediction"])
            stats = n["impurityStats"] or [0.0, 0.0]
            total = float(sum(stats))
            return float(stats[1]) / total if total > 0 and len(stats) > 1 else 0.0

        leaves = []
        stack = [(0, [])]
        while stack:
            nid, path = stack.pop()
            n = nodes[nid]
            if n["leftChild"] < 0:
                leaves.append((value(n), path))
                continue
            feat = int(n["split"]["featureIndex"])
            thr = float(n["split"]["leftCategoriesOrThreshold"][0])
            parent = cover(n) or 1.0
            left, right = nodes[n["leftChild"]], nodes[n["rightChild"]]
            stack.append((n["leftChild"], path + [(feat, thr, True, cover(left) / parent)]))
            stack.append((n["rightChild"], path + [(feat, thr, False, cover(right) / parent)]))
        trees.append({"weight": weights.get(tid, 1.0), "leaves": leaves})
    return trees


def _shap_batch(x: np.ndarray, trees: list[dict], scale: float, n_features: int) -> tuple[np.ndarray, float]:
    """Contributions (rows x features) and the expected value for one batch."""
    phi = np.zeros((x.shape[0], n_features))
    base = 0.0
    for tree in trees:
        w = tree["weight"] * scale
        for v, path in tree["leaves"]:
            feats: dict[int, list] = {}
            for feat, thr, go_left, frac in path:
                entry = feats.setdefault(feat, [1.0, np.ones(x.shape[0], dtype=bool)])
                entry[0] *= frac
                entry[1] = entry[1] & ((x[:, feat] <= thr) if go_left else (x[:, feat] > thr))
            uniq = list(feats)
            d = len(uniq)
            z = np.array([feats[f][0] for f in uniq])
            base += w * v * float(np.prod(z)) if d else w * v
            if d == 0:
                continue
            o = np.stack([feats[f][1].astype(float) for f in uniq], axis=1)
            coef = np.array([math.factorial(k) * math.factorial(d - k - 1) / math.factorial(d) for k in range(d)])
            for i in range(d):
                c = [np.ones(x.shape[0])]
                for j in range(d):
                    if j == i:
                        continue
                    nxt = [c[0] * z[j]]
                    for k in range(1, len(c)):
                        nxt.append(c[k] * z[j] + c[k - 1] * o[:, j])
                    nxt.append(c[-1] * o[:, j])
                    c = nxt
                total = sum(coef[k] * c[k] for k in range(d))
                phi[:, uniq[i]] += w * v * (o[:, i] - z[i]) * total
    return phi, base


def tree_shap(matrix: DataFrame, trees: list[dict], feature_names: list[str], scale: float = 1.0) -> DataFrame:
    """Long (borrower_id, feature, value, contribution, base_value) from a ``features`` vector column."""
    names = list(feature_names)
    n_features = len(names)
    source = matrix.select("borrower_id", vector_to_array(F.col("features")).alias("x"))

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.vstack(pdf["x"].to_numpy())
            phi, base = _shap_batch(x, trees, scale, n_features)
            ids = np.repeat(pdf["borrower_id"].to_numpy(), n_features)
            yield pd.DataFrame({"borrower_id": ids, "feature": np.tile(np.array(names, dtype=object), len(pdf)),
                                "value": x.reshape(-1), "contribution": phi.reshape(-1), "base_value": base})

    schema = "borrower_id string, feature string, value double, contribution double, base_value double"
    return source.mapInPandas(compute, schema)


def tree_contributions(bundle, name: str) -> DataFrame:
    """Tree attribution of a trained ensemble of a ``ModelBundle`` for every borrower."""
    from ledgerlight.operators.modeling import with_vector

    path = f"{bundle.save(name)}/{name}"
    kind = "gbt" if name == "gbt" else "random_forest"
    trees = _load_trees(bundle.spark, path, kind)
    scale = 1.0 if kind == "gbt" else 1.0 / max(len(trees), 1)
    matrix = with_vector(bundle.matrix, bundle.prep)
    return tree_shap(matrix, trees, bundle.prep.feature_names, scale)


def tree_margin(bundle, name: str) -> DataFrame:
    """The ensemble margin the attributions add up to: raw score for boosting, class-1 probability for forests."""
    from ledgerlight.operators.modeling import with_vector

    model = bundle.model(name)
    scored = model.transform(with_vector(bundle.matrix, bundle.prep))
    if name == "gbt":
        margin = vector_to_array(F.col("rawPrediction"))[1]
    else:
        margin = vector_to_array(F.col("probability"))[1]
    return scored.select("borrower_id", margin.alias("margin"))
