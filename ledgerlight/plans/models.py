"""Model jobs: split, preprocessing, training, evaluation, scoring, attribution
and model-based stress over the raw tables of one folder.

``ModelBundle`` holds one run's split, preprocessor and models, fits each when
it is asked for, and saves the fitted artefacts under the shared folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.ml import Model
from pyspark.ml.classification import GBTClassificationModel, LogisticRegressionModel, RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight import config as C
from ledgerlight.operators import modeling, scoring, stress
from ledgerlight.plans.core import feature_lines, feature_rows
from ledgerlight.session import cut_lineage, scratch_path, written
from ledgerlight.sources.tables import TableSet

MODEL_NAMES = ("logistic", "random_forest", "gbt")


class ModelBundle:
    """Split, fitted preprocessing and the three default models for one folder."""

    def __init__(self, spark: SparkSession, root: str, test_size: float = 0.2, seed: int = 42):
        self.spark = spark
        self.t = TableSet(spark, root)
        self.test_size = test_size
        self.seed = seed
        self.fitted: dict = {}

    @cached_property
    def lines(self) -> DataFrame:
        return feature_lines(self.t)

    @cached_property
    def rows(self) -> DataFrame:
        return cut_lineage(modeling.model_rows(feature_rows(self.t, lines=self.lines), self.t.borrowers))

    @cached_property
    def split(self) -> DataFrame:
        return cut_lineage(modeling.stratified_split(self.t.borrowers, self.test_size, self.seed))

    @cached_property
    def weights(self) -> DataFrame:
        return cut_lineage(modeling.class_weights(self.split))

    @cached_property
    def train_rows(self) -> DataFrame:
        return self.rows.join(self.split.where(F.col("split") == "train").select("borrower_id"), "borrower_id")

    @cached_property
    def params(self) -> DataFrame:
        return cut_lineage(modeling.fit_preprocessor(self.train_rows))

    @cached_property
    def prep(self) -> modeling.Preprocessor:
        return modeling.Preprocessor.from_params(self.params)

    @cached_property
    def matrix(self) -> DataFrame:
        """Model matrix of every borrower of the feature table (label may be null)."""
        return cut_lineage(modeling.design_matrix(self.rows, self.prep, keep=("borrower_id", modeling.LABEL)))

    @cached_property
    def training(self) -> DataFrame:
        return cut_lineage(modeling.weighted_training_rows(self.matrix, self.split, self.weights, self.prep))

    @cached_property
    def test(self) -> DataFrame:
        test_ids = self.split.where(F.col("split") == "test").select("borrower_id")
        return modeling.with_vector(self.matrix.join(test_ids, "borrower_id"), self.prep)

    def fit(self, *names: str) -> None:
        """Fit the named models that are not fitted yet, as concurrent jobs on the same training rows."""
        from concurrent.futures import ThreadPoolExecutor

        fits = {"logistic": lambda: modeling.fit_logistic(self.training),
                "random_forest": lambda: modeling.fit_random_forest(self.training, seed=self.seed),
                "gbt": lambda: modeling.fit_gbt(self.training, seed=self.seed)}
        missing = [n for n in names if n not in self.fitted]
        if missing:
            self.training
            with ThreadPoolExecutor(max_workers=len(missing)) as pool:
                self.fitted.update(zip(missing, pool.map(lambda n: fits[n](), missing)))

    def model(self, name: str):
        self.fit(name)
        return self.fitted[name]

    def save(self, *names: str) -> str:
        """Write preprocessor parameters, feature names and the named models to a new shared folder; returns it."""
        self.fit(*names)
        path = scratch_path(self.spark, "default-models")
        self.params.write.parquet(f"{path}/preprocessor")
        self.spark.createDataFrame([(i, n) for i, n in enumerate(self.prep.feature_names)],
                                   "position int, feature string").write.parquet(f"{path}/features")
        for name in names:
            self.fitted[name].write().save(f"{path}/{name}")
        return path

    def scores(self, name: str, rows: DataFrame | None = None) -> DataFrame:
        """Probability of default of a trained model for a vectorised matrix (default: every borrower)."""
        source = rows if rows is not None else modeling.with_vector(self.matrix, self.prep)
        return modeling.probability_of_default(self.model(name), source)

    def held_out_scores(self, name: str) -> DataFrame:
        return self.scores(name, self.test).select("borrower_id", F.lit(name).alias("model_name"), "pd",
                                                   F.col(modeling.LABEL).cast("int").alias("y"))

    def test_auc(self, name: str) -> DataFrame:
        return scoring.ranking_metrics(self.held_out_scores(name), ["model_name"])


def run_stratified_split(spark: SparkSession, root: str, bundle: ModelBundle | None = None) -> DataFrame:
    return (bundle or ModelBundle(spark, root)).split.select("borrower_id", modeling.LABEL, "split")


def run_class_weights(spark: SparkSession, root: str, bundle: ModelBundle | None = None) -> DataFrame:
    return (bundle or ModelBundle(spark, root)).weights


def run_fit_preprocessor(spark: SparkSession, root: str, bundle: ModelBundle | None = None) -> DataFrame:
    """Fitted preprocessing parameters, stored for reuse."""
    return written((bundle or ModelBundle(spark, root)).params, "preprocessor")


def run_transform_features(spark: SparkSession, root: str, bundle: ModelBundle | None = None) -> DataFrame:
    b = bundle or ModelBundle(spark, root)
    return modeling.long_matrix(b.matrix, b.prep)


def run_train_logistic(spark: SparkSession, root: str, bundle: ModelBundle | None = None) -> DataFrame:
    b = bundle or ModelBundle(spark, root)
    b.save("logistic")
    return modeling.logistic_coefficients(b.model("logistic"), b.prep, spark)


def run_train_random_forest(spark: SparkSession, root: str, bundle: ModelBundle | None = None) -> DataFrame:
    b = bundle or ModelBundle(spark, root)
    b.save("random_forest")
    return b.test_auc("random_forest").select("model_name", F.lit(100).cast("int").alias("n_trees"),
                                              F.col("roc_auc").alias("test_auc"))


def run_train_gbt(spark: SparkSession, root: str, bundle: ModelBundle | None = None) -> DataFrame:
    b = bundle or ModelBundle(spark, root)
    b.save("gbt")
    return b.test_auc("gbt").select("model_name", F.lit(100).cast("int").alias("rounds"),
                                    F.col("roc_auc").alias("test_auc"))


def run_train_default_models(spark: SparkSession, root: str, bundle: ModelBundle | None = None) -> DataFrame:
    """Fit and save the three models with their held-out scores; report each model's held-out quality."""
    b = bundle or ModelBundle(spark, root)
    path = b.save(*MODEL_NAMES)
    counts = b.split.agg(F.count_if(F.col("split") == "train").alias("train_rows"),
                         F.count_if(F.col("split") == "test").alias("test_rows"),
                         F.count_if((F.col("split") == "test") & (F.col(modeling.LABEL) == 1)).alias("test_positives"))
    totals = counts.first()
    held_out = reduce(DataFrame.unionByName, [b.held_out_scores(name) for name in MODEL_NAMES])
    held_out = written(held_out, "held-out-scores", f"{path}/held_out_scores")
    return scoring.ranking_metrics(held_out, ["model_name"]).select(
        "model_name", F.lit(totals["train_rows"]).cast("bigint").alias("train_rows"),
        F.lit(totals["test_rows"]).cast("bigint").alias("test_rows"),
        F.lit(totals["test_positives"]).cast("bigint").alias("test_positives"), "roc_auc")


def run_cross_validation(spark: SparkSession, root: str, folds: int = 5, bundle: ModelBundle | None = None) -> DataFrame:
    """Five stratified folds of the train split; preprocessing and logistic model refitted per fold."""
    b = bundle or ModelBundle(spark, root)
    train = b.split.where(F.col("split") == "train").select(
        "borrower_id", (F.col("class_position") % folds).cast("int").alias("fold"))
    train = cut_lineage(train)
    rows = b.rows.join(train, "borrower_id")

    def one_fold(f: int) -> DataFrame:
        fit_rows = rows.where(F.col("fold") != f)
        prep = modeling.Preprocessor.from_params(modeling.fit_preprocessor(fit_rows))
        matrix = modeling.design_matrix(rows, prep, keep=("borrower_id", modeling.LABEL, "fold"))
        counts = fit_rows.groupBy(modeling.LABEL).agg(F.count(F.lit(1)).alias("n_class"))
        total = fit_rows.count()
        weights = counts.select(modeling.LABEL, (F.lit(total) / (2 * F.col("n_class"))).alias("weight"))
        fit = modeling.with_vector(matrix.where(F.col("fold") != f).join(F.broadcast(weights), modeling.LABEL), prep)
        model = modeling.fit_logistic(fit.withColumn("label", F.col(modeling.LABEL).cast("double")))
        held = modeling.with_vector(matrix.where(F.col("fold") == f), prep)
        scored = modeling.probability_of_default(model, held).select(
            F.lit(f).alias("fold"), "pd", F.col(modeling.LABEL).cast("int").alias("y"))
        auc = scoring.ranking_metrics(scored, ["fold"]).select("fold", F.col("roc_auc").alias("auc"))
        stats = scored.groupBy("fold").agg(F.count(F.lit(1)).alias("rows"), F.sum("y").alias("positives"))
        return cut_lineage(stats.join(auc, "fold"))

    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=folds) as pool:
        results = list(pool.map(one_fold, range(folds)))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select(F.col("fold").cast("int"), F.col("rows").cast("bigint"), F.col("positives").cast("bigint"),
                      "auc")


def run_score_pd(spark: SparkSession, root: str, model_name: str = "logistic", bundle: ModelBundle | None = None) -> DataFrame:
    b = bundle or ModelBundle(spark, root)
    return b.scores(model_name).select("borrower_id", F.lit(model_name).alias("model_name"), "pd")


def linear_contributions(b: ModelBundle) -> DataFrame:
    """Per borrower and feature: value, w_j * (x_j - train mean of x_j), and the base value."""
    model = b.model("logistic")
    names = b.prep.feature_names
    coefs = [float(v) for v in model.coefficients.toArray()]
    long = modeling.long_matrix(b.matrix, b.prep)
    train_ids = b.split.where(F.col("split") == "train").select("borrower_id")
    means = long.join(train_ids, "borrower_id").groupBy("feature").agg(F.avg("value").alias("m"))
    w = b.spark.createDataFrame(list(zip(names, coefs)), "feature string, w double")
    params = cut_lineage(w.join(means, "feature"))
    base = params.agg((F.lit(float(model.intercept)) + F.sum(F.col("w") * F.col("m"))).alias("b")).first()["b"]
    return (long.join(F.broadcast(params), "feature")
            .select("borrower_id", "feature", "value", (F.col("w") * (F.col("value") - F.col("m"))).alias("contribution"),
                    F.lit(base).cast("double").alias("base_value")))


def run_linear_attribution(spark: SparkSession, root: str, bundle: ModelBundle | None = None) -> DataFrame:
    return linear_contributions(bundle or ModelBundle(spark, root))


def _contributions(b: ModelBundle, name: str) -> DataFrame:
    if name == "logistic":
        return linear_contributions(b)
    from ledgerlight.operators.attribution import tree_contributions

    return tree_contributions(b, name)


def run_global_importance(spark: SparkSession, root: str, bundle: ModelBundle | None = None) -> DataFrame:
    """Mean absolute contribution per model input over the training rows, ranked within each model and stored."""
    from pyspark.sql import Window

    b = bundle or ModelBundle(spark, root)
    train_ids = b.split.where(F.col("split") == "train").select("borrower_id")
    parts = []
    for name in MODEL_NAMES:
        contrib = _contributions(b, name).join(train_ids, "borrower_id")
        parts.append(contrib.groupBy("feature").agg(F.avg(F.abs("contribution")).alias("mean_abs_contribution"))
                     .withColumn("model_name", F.lit(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    rank = F.row_number().over(Window.partitionBy("model_name").orderBy(F.col("mean_abs_contribution").desc(),
                                                                        F.col("feature").asc()))
    return written(out.select("model_name", "feature", "mean_abs_contribution", rank.cast("int").alias("rank")),
                   "importance")


def serving_trained_model(b: ModelBundle) -> str:
    """The model with the largest held-out ROC-AUC, ties to the first name."""
    b.fit(*MODEL_NAMES)
    held_out = reduce(DataFrame.unionByName, [b.held_out_scores(name) for name in MODEL_NAMES])
    quality = scoring.ranking_metrics(held_out, ["model_name"])
    return quality.orderBy(F.col("roc_auc").desc_nulls_last(), "model_name").first()["model_name"]


def run_local_explanations(spark: SparkSession, root: str, bundle: ModelBundle | None = None) -> DataFrame:
    """Up to three risk drivers and three mitigators per borrower from the serving model."""
    from pyspark.sql import Window

    b = bundle or ModelBundle(spark, root)
    contrib = _contributions(b, serving_trained_model(b)).where(F.col("contribution") != 0)
    polarity = F.when(F.col("contribution") > 0, F.lit("Risk Driver")).otherwise(F.lit("Risk Mitigator"))
    ranked = contrib.withColumn("polarity", polarity).withColumn("position", F.row_number().over(
        Window.partitionBy("borrower_id", "polarity").orderBy(F.abs("contribution").desc(), F.col("feature").asc())))
    verb = F.when(F.col("polarity") == "Risk Driver", F.lit("Increased")).otherwise(F.lit("Decreased"))
    text = F.concat(verb, F.lit(" risk due to "), F.col("feature"), F.lit(" (value: "),
                    F.format_string("%.2f", F.col("value")), F.lit(")"))
    return ranked.where(F.col("position") <= 3).select(
        "borrower_id", "polarity", F.col("position").cast("int"), "feature", "contribution",
        text.alias("reason_text"), "base_value")


def run_top_drivers(spark: SparkSession, root: str, n: int = 5, bundle: ModelBundle | None = None) -> DataFrame:
    from pyspark.sql import Window

    b = bundle or ModelBundle(spark, root)
    contrib = _contributions(b, serving_trained_model(b)).where(F.col("contribution") != 0)
    ranked = contrib.withColumn("rank", F.row_number().over(
        Window.partitionBy("borrower_id").orderBy(F.abs("contribution").desc(), F.col("feature").asc())))
    return ranked.where(F.col("rank") <= n).select(
        "borrower_id", F.col("rank").cast("int"), "feature", "contribution",
        F.when(F.col("contribution") > 0, "Risk Driver").otherwise("Risk Mitigator").alias("direction"))


def run_stress_test_scenarios(spark: SparkSession, root: str, bundle: ModelBundle | None = None) -> DataFrame:
    """Serving-model PD of every borrower on original and shocked features under every scenario."""
    from ledgerlight.functions.columns import risk_segment

    b = bundle or ModelBundle(spark, root)
    name = serving_trained_model(b)
    # Base and shocked rows come from the same materialised feature table, so the all-zero scenario
    # reproduces the base PD exactly.
    attrs = b.rows.select("borrower_id", *C.CATEGORICAL_INPUTS)
    base = b.scores(name).select("borrower_id", F.col("pd").alias("base_pd"))
    shocked = stress.shocked_features(b.rows, b.t.stress_scenarios).join(attrs, "borrower_id")
    matrix = modeling.with_vector(modeling.design_matrix(shocked, b.prep, keep=("borrower_id", "scenario_id")), b.prep)
    stressed = b.scores(name, matrix).select("borrower_id", "scenario_id", F.col("pd").alias("stressed_pd"))
    out = stressed.join(base, "borrower_id")
    return out.select("borrower_id", "scenario_id", "base_pd", "stressed_pd",
                      (F.col("stressed_pd") - F.col("base_pd")).alias("pd_change"),
                      risk_segment("base_pd").alias("base_segment"), risk_segment("stressed_pd").alias("stressed_segment"),
                      F.concat_ws(" -> ", risk_segment("base_pd"), risk_segment("stressed_pd")).alias("risk_migration"))


def run_proxy_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of each feature with each attribute level; proxies above 0.30."""
    t = TableSet(spark, root)
    features = cut_lineage(feature_rows(t))
    rows = features.join(t.borrowers.select("borrower_id", *C.CATEGORICAL_INPUTS), "borrower_id")
    attrs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("v"))
                      for a in C.CATEGORICAL_INPUTS])
    feats = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x"))
                      for c in C.FEATURE_COLUMNS])
    per_attr = rows.select("borrower_id", F.explode(attrs).alias("a"), feats.alias("fs")).where(F.col("a.v").isNotNull())
    levels = per_attr.select("a.attribute", F.col("a.v").alias("level")).distinct()
    long = per_attr.select("borrower_id", "a.attribute", F.col("a.v").alias("v"), F.explode("fs").alias("f")).select(
        "borrower_id", "attribute", "v", "f.feature", "f.x")
    grid = long.join(F.broadcast(levels), "attribute")
    ind = F.when(F.col("v") == F.col("level"), 1.0).otherwise(0.0)
    agg = grid.groupBy("feature", "attribute", "level").agg(
        F.covar_pop("x", ind).alias("_cov"), F.stddev_pop("x").alias("_sx"), F.stddev_pop(ind).alias("_si"))
    corr = F.when((F.col("_sx") > 0) & (F.col("_si") > 0), F.col("_cov") / (F.col("_sx") * F.col("_si")))
    return agg.select("feature", "attribute", "level", corr.alias("correlation"),
                      F.coalesce(F.abs(corr) > C.PROXY_CORRELATION_FLAG, F.lit(False)).alias("is_proxy"))


def run_tree_attribution(spark: SparkSession, root: str, bundle: ModelBundle | None = None) -> DataFrame:
    """Path-dependent Shapley contributions of both tree ensembles for every borrower."""
    from ledgerlight.operators.attribution import tree_contributions

    b = bundle or ModelBundle(spark, root)
    parts = [tree_contributions(b, name).withColumn("model_name", F.lit(name)) for name in ("random_forest", "gbt")]
    out = parts[0].unionByName(parts[1])
    return out.select("model_name", "borrower_id", "feature", "value", "contribution", "base_value")


@dataclass(frozen=True)
class SavedModel:
    """A default model and its preprocessing, as ``ModelBundle.save`` stored them."""

    prep: modeling.Preprocessor
    model: Model

    @staticmethod
    def load(spark: SparkSession, path: str, name: str = "logistic") -> SavedModel:
        kinds = {"logistic": LogisticRegressionModel, "random_forest": RandomForestClassificationModel,
                 "gbt": GBTClassificationModel}
        return SavedModel(modeling.Preprocessor.from_params(spark.read.parquet(f"{path}/preprocessor")),
                          kinds[name].load(f"{path}/{name}"))

    def scores(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Probability of default (pd) of rows with the 24 features and the borrower's categories."""
        matrix = modeling.with_vector(modeling.design_matrix(rows, self.prep, keep=keep), self.prep)
        return modeling.probability_of_default(self.model, matrix).select(*keep, "pd")
