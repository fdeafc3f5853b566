"""Default-model preparation, training and scoring.

* ``stratified_split``: per class, borrowers ordered by md5(seed|id); the first
  ceil(test_size * n) are test.  The rank is a distributed running count, so
  a class is never sorted in one task.
* ``fit_preprocessor``: exact 1%/99% quantiles (linear interpolation) from
  distributed order statistics, median of clipped values, mean and population
  std after median imputation; mode and sorted categories for text inputs.
  The fitted parameters are a small table (one row per input column).
* ``design_matrix``: the fitted parameters applied as column expressions.
* Models are Spark ML estimators with balanced class weights.  The logistic
  model uses regParam = 1 / (C * sum of weights) without standardisation,
  which makes Spark's averaged objective equal to
  0.5 * |w|^2 + C * sum(weight * log-loss).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlight import config as C
from ledgerlight.functions.ordered import running_total, running_totals

LABEL = "default_flag"


def assert_no_leakage(columns: Sequence[str]) -> None:
    """Reject target, identifier, scenario and outcome-prefixed columns as model inputs."""
    bad = [c for c in columns if c in C.LEAKAGE_COLUMNS or c.startswith(C.LEAKAGE_PREFIXES)]
    if bad:
        raise ValueError(f"columns not allowed as model inputs: {bad}")


def model_rows(features: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Feature table joined to the borrower attributes and label."""
    return features.join(borrowers.select("borrower_id", *C.CATEGORICAL_INPUTS, LABEL), "borrower_id")


def _md5_key(seed: int) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}|"), F.col("borrower_id")))


def stratified_split(borrowers: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded borrower-level split keeping each class's share: borrower_id, default_flag, split.

    ``class_position`` numbers the rows of each class and part from 0.
    """
    labelled = borrowers.where(F.col(LABEL).isNotNull()).select(
        "borrower_id", F.col(LABEL).cast("int").alias(LABEL), _md5_key(seed).alias("_key"))
    ranked = running_total(labelled.withColumn("_one", F.lit(1).cast("bigint")), [LABEL],
                           [F.col("_key").asc(), F.col("borrower_id").asc()], "_one", "_rank")
    sizes = labelled.groupBy(LABEL).agg(F.count(F.lit(1)).alias("_n"))
    test_n = F.ceil(F.lit(str(test_size)).cast("decimal(20,10)") * F.col("_n"))
    return (ranked.join(sizes, LABEL)
            .select("borrower_id", F.col(LABEL).cast("int").alias(LABEL),
                    F.when(F.col("_rank") <= test_n, F.lit("test")).otherwise(F.lit("train")).alias("split"),
                    (F.col("_rank") - 1 - F.when(F.col("_rank") <= test_n, 0).otherwise(test_n)).cast("bigint")
                    .alias("class_position")))


def class_weights(split: DataFrame) -> DataFrame:
    """Balanced weights on the train rows: total / (2 * class rows)."""
    train = split.where(F.col("split") == "train")
    counts = train.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n_class"))
    total = train.count()
    return counts.select(
        F.col(LABEL).cast("int").alias(LABEL), F.col("n_class").cast("bigint"),
        (F.lit(total) / (2 * F.col("n_class"))).cast("double").alias("weight"))


def _order_statistics(long: DataFrame, qs: Sequence[float]) -> DataFrame:
    """Exact linear-interpolated quantiles per input column of (input_column, value) rows (nulls dropped)."""
    vals = long.where(F.col("value").isNotNull())
    ranked = running_totals(vals.withColumn("_one", F.lit(1).cast("bigint")), ["input_column"],
                            [F.col("value").asc(), F.col("_tie").asc()], {"_rank": "_one"})
    sizes = vals.groupBy("input_column").agg(F.count(F.lit(1)).alias("_n"))
    wanted = []
    for q in qs:
        h = (F.col("_n") - 1) * q
        wanted.append(F.struct(F.lit(q).alias("q"), F.floor(h).alias("lo"), F.ceil(h).alias("hi"),
                               (h - F.floor(h)).alias("frac")))
    targets = sizes.select("input_column", F.explode(F.array(*wanted)).alias("t")).select(
        "input_column", "t.q", "t.lo", "t.hi", "t.frac")
    pos = F.col("_rank") - 1
    picked = ranked.select("input_column", pos.alias("pos"), "value")
    lo = picked.withColumnRenamed("pos", "lo").withColumnRenamed("value", "v_lo")
    hi = picked.withColumnRenamed("pos", "hi").withColumnRenamed("value", "v_hi")
    return (targets.join(lo, ["input_column", "lo"]).join(hi, ["input_column", "hi"])
            .select("input_column", "q", "v_lo", "v_hi", "frac"))


def _stack_numeric(rows: DataFrame, numeric: Sequence[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("input_column"), F.col(c).cast("double").alias("value"))
                      for c in numeric])
    return rows.select(F.col("borrower_id").alias("_tie"), F.explode(pairs).alias("p")).select(
        "_tie", "p.input_column", "p.value")


def fit_preprocessor(train_rows: DataFrame, numeric: Sequence[str] = C.FEATURE_COLUMNS,
                     categorical: Sequence[str] = C.CATEGORICAL_INPUTS) -> DataFrame:
    """Fitted parameters, one row per input column (numeric: q01, q99, median, mean, std; text: mode, categories)."""
    assert_no_leakage([*numeric, *categorical])
    missing = [c for c in [*numeric, *categorical] if c not in train_rows.columns]
    if missing:
        raise ValueError(f"declared inputs absent from the data: {missing}")
    long = _stack_numeric(train_rows, numeric)
    stats = _order_statistics(long, (0.01, 0.99, 0.5))

    def pick(qv: float, col: str) -> Column:
        return F.max(F.when(F.col("q") == qv, F.col(col)))

    q = stats.groupBy("input_column").agg(*[pick(qv, c).alias(f"{name}_{c}") for qv, name in
                                            ((0.01, "q01"), (0.99, "q99"), (0.5, "q50"))
                                            for c in ("v_lo", "v_hi", "frac")])

    def interp(v_lo: Column, v_hi: Column, f: Column) -> Column:
        return v_lo + f * (v_hi - v_lo)

    def clip(v: Column) -> Column:
        return F.greatest(F.col("q01"), F.least(F.col("q99"), v))

    bounds = q.select("input_column",
                      interp(F.col("q01_v_lo"), F.col("q01_v_hi"), F.col("q01_frac")).alias("q01"),
                      interp(F.col("q99_v_lo"), F.col("q99_v_hi"), F.col("q99_frac")).alias("q99"),
                      "q50_v_lo", "q50_v_hi", "q50_frac")
    bounds = bounds.withColumn("median", interp(clip(F.col("q50_v_lo")), clip(F.col("q50_v_hi")), F.col("q50_frac")))
    all_cols = F.broadcast(bounds.select("input_column", "q01", "q99", "median"))
    filled = long.join(all_cols, "input_column").select(
        "input_column", F.coalesce(clip(F.col("value")), F.col("median")).alias("x"))
    moments = filled.groupBy("input_column").agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("_std"))
    spark = train_rows.sparkSession

    def inputs(names: Sequence[str]) -> DataFrame:  # one row each, also for those without any value
        return spark.createDataFrame([(n,) for n in names], "input_column string")

    numeric_params = inputs(numeric).join(bounds.join(moments, "input_column"), "input_column", "left").select(
        "input_column", F.lit("numeric").alias("kind"), "q01", "q99", "median", "mean",
        F.when(F.col("_std") == 0, F.lit(1.0)).otherwise(F.col("_std")).alias("std"),
        F.lit(None).cast("string").alias("mode"), F.lit(None).cast("array<string>").alias("categories"))
    parts = [numeric_params]
    if categorical:
        pairs = F.array(*[F.struct(F.lit(c).alias("input_column"), F.col(c).cast("string").alias("value"))
                          for c in categorical])
        cats = train_rows.select(F.explode(pairs).alias("p")).select("p.input_column", "p.value").where(
            F.col("value").isNotNull())
        counts = cats.groupBy("input_column", "value").agg(F.count(F.lit(1)).alias("n"))
        cat_params = counts.groupBy("input_column").agg(
            F.min_by("value", F.struct((-F.col("n")).alias("k"), F.col("value"))).alias("mode"),
            F.array_sort(F.collect_list("value")).alias("categories"))
        parts.append(inputs(categorical).join(cat_params, "input_column", "left").select(
            "input_column", F.lit("categorical").alias("kind"),
            *[F.lit(None).cast("double").alias(c) for c in ("q01", "q99", "median", "mean", "std")],
            "mode", F.coalesce("categories", F.array().cast("array<string>")).alias("categories")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass(frozen=True)
class Preprocessor:
    """Fitted parameters held by the calling process (one small row per input column)."""

    numeric: tuple[tuple[str, float, float, float, float, float], ...]
    categorical: tuple[tuple[str, str, tuple[str, ...]], ...]

    @staticmethod
    def from_params(params: DataFrame, numeric: Sequence[str] = C.FEATURE_COLUMNS,
                    categorical: Sequence[str] = C.CATEGORICAL_INPUTS) -> "Preprocessor":
        rows = {r["input_column"]: r for r in params.collect()}
        # An input without any training value tells nothing and is 0 for every row.
        num = tuple((c, *((rows[c][p] for p in ("q01", "q99", "median", "mean", "std")) if rows[c]["std"] is not None
                          else (0.0, 0.0, 0.0, 0.0, 1.0))) for c in numeric if c in rows)
        cat = tuple((c, rows[c]["mode"], tuple(rows[c]["categories"] or ())) for c in categorical if c in rows)
        return Preprocessor(num, cat)

    @property
    def feature_names(self) -> list[str]:
        return [n[0] for n in self.numeric] + [f"{c}_{v}" for c, _, cats in self.categorical for v in cats]

    def columns(self, source: DataFrame | None = None) -> list[Column]:
        """Model-matrix columns as expressions over a row with the raw inputs."""
        out = []
        for c, lo, hi, med, mean, std in self.numeric:
            x = F.greatest(F.lit(lo), F.least(F.lit(hi), F.col(c).cast("double")))
            out.append(((F.coalesce(x, F.lit(med)) - F.lit(mean)) / F.lit(std)).alias(c))
        for c, mode, cats in self.categorical:
            v = F.coalesce(F.col(c).cast("string"), F.lit(mode))
            out.extend([F.when(v == F.lit(cat), 1.0).otherwise(0.0).alias(f"{c}_{cat}") for cat in cats])
        return out


def design_matrix(rows: DataFrame, prep: Preprocessor, keep: Sequence[str] = ("borrower_id",)) -> DataFrame:
    """Wide model matrix: kept columns plus one column per model feature."""
    return rows.select(*keep, *prep.columns())


def long_matrix(matrix: DataFrame, prep: Preprocessor) -> DataFrame:
    """Long form (borrower_id, feature, value) of a wide model matrix."""
    pairs = F.array(*[F.struct(F.lit(n).alias("feature"), F.col(f"`{n}`").alias("value")) for n in prep.feature_names])
    return matrix.select("borrower_id", F.explode(pairs).alias("p")).select("borrower_id", "p.feature", "p.value")


def with_vector(matrix: DataFrame, prep: Preprocessor) -> DataFrame:
    safe = [f"`{n}`" for n in prep.feature_names]
    renamed = matrix.select("*", *[F.col(s).alias(f"_f{i}") for i, s in enumerate(safe)])
    assembler = VectorAssembler(inputCols=[f"_f{i}" for i in range(len(safe))], outputCol="features")
    return assembler.transform(renamed).drop(*[f"_f{i}" for i in range(len(safe))])


def weighted_training_rows(matrix: DataFrame, split: DataFrame, weights: DataFrame, prep: Preprocessor) -> DataFrame:
    train = split.where(F.col("split") == "train").select("borrower_id")
    rows = matrix.join(train, "borrower_id").join(F.broadcast(weights.select(LABEL, "weight")), LABEL)
    return with_vector(rows, prep).withColumn("label", F.col(LABEL).cast("double"))


def fit_logistic(train: DataFrame, c: float = 1.0):
    total = train.agg(F.sum("weight")).first()[0]
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                            regParam=1.0 / (c * total), elasticNetParam=0.0, standardization=False,
                            fitIntercept=True, maxIter=1000, tol=1e-12, family="binomial")
    return lr.fit(train)


def fit_random_forest(train: DataFrame, trees: int = 100, seed: int = 42, depth: int = 6):
    rf = RandomForestClassifier(featuresCol="features", labelCol="label", weightCol="weight", numTrees=trees,
                                maxDepth=depth, featureSubsetStrategy="sqrt", bootstrap=True, seed=seed)
    return rf.fit(train)


def fit_gbt(train: DataFrame, rounds: int = 100, rate: float = 0.1, depth: int = 5, seed: int = 42):
    gbt = GBTClassifier(featuresCol="features", labelCol="label", weightCol="weight", maxIter=rounds,
                        stepSize=rate, maxDepth=depth, lossType="logistic", seed=seed)
    return gbt.fit(train)


def probability_of_default(model, rows: DataFrame) -> DataFrame:
    """Model probability of class 1 for rows carrying a ``features`` vector."""
    scored = model.transform(rows)
    return scored.withColumn("pd", vector_to_array(F.col("probability"))[1]).drop(
        "features", "rawPrediction", "probability", "prediction")


def logistic_coefficients(model, prep: Preprocessor, spark) -> DataFrame:
    coefs = [float(v) for v in model.coefficients.toArray()]
    rows = list(zip(prep.feature_names, coefs)) + [("(intercept)", float(model.intercept))]
    return spark.createDataFrame(rows, "feature string, coefficient double")


# Equivalent DuckDB SQL for the seeded split and the balanced class weights (seed 42, test share 0.2).
STRATIFIED_SPLIT_SQL = """
WITH l AS (SELECT borrower_id, CAST(default_flag AS INTEGER) AS default_flag, md5('42|' || borrower_id) AS k
           FROM borrowers WHERE default_flag IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY default_flag ORDER BY k, borrower_id) AS rk,
             count(*) OVER (PARTITION BY default_flag) AS cnt FROM l)
SELECT borrower_id, default_flag, CASE WHEN rk <= ceil(0.2 * cnt) THEN 'test' ELSE 'train' END AS split FROM r
"""

CLASS_WEIGHTS_SQL = "WITH s AS (" + STRATIFIED_SPLIT_SQL + """), t AS (SELECT * FROM s WHERE split = 'train')
SELECT default_flag, count(*) AS n_class, CAST((SELECT count(*) FROM t) AS DOUBLE) / (2 * count(*)) AS weight
FROM t GROUP BY default_flag
"""


def infer_feature_types(df: DataFrame, feature_columns: Sequence[str]) -> tuple[list[str], list[str]]:
    """Split candidate inputs into numeric/boolean and categorical ones from the schema; identifiers are dropped."""
    from pyspark.sql import types as T

    numeric, categorical = [], []
    fields = {f.name: f.dataType for f in df.schema.fields}
    for c in feature_columns:
        if "id" in c.lower().split("_") or c == LABEL:
            continue
        dtype = fields[c]
        if isinstance(dtype, (T.NumericType, T.BooleanType)):
            numeric.append(c)
        else:
            categorical.append(c)
    return numeric, categorical
