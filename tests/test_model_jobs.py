"""Split numbering, mitigation that keeps finding defaults, and models fitted only on request."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlight.operators.modeling import Preprocessor, design_matrix, fit_preprocessor, stratified_split
from ledgerlight.plans import scores
from ledgerlight.plans.models import ModelBundle
from tests.conftest import data_folder


def test_folds_hold_equal_shares_of_each_class(spark):
    borrowers = spark.read.parquet(f"{data_folder('sf0.01')}/borrowers.parquet")
    train = stratified_split(borrowers).where("split = 'train'")
    for part in train.groupBy("default_flag").agg(F.sort_array(F.collect_list("class_position")).alias("p")).collect():
        assert part.p == list(range(len(part.p)))


def test_mitigation_narrows_gaps_and_still_finds_defaults(spark):
    folder = data_folder("sf0.1")
    rows = scores.run_fairness_comparison_table(spark, folder).where("n >= 100").collect()  # smaller groups are noise
    assert rows and min(r.mitigated_tpr_pct for r in rows) > 0

    def gaps(column):
        rates = {}
        for r in rows:
            rates.setdefault(r.model_name, []).append(r[column])
        return sum(max(v) - min(v) for v in rates.values())

    assert gaps("mitigated_tpr_pct") < gaps("baseline_tpr_pct") and gaps("mitigated_fpr_pct") < gaps("baseline_fpr_pct")


def test_only_the_requested_model_is_fitted(spark):
    bundle = ModelBundle(spark, data_folder("sf0.001"))
    bundle.model("logistic")
    assert list(bundle.fitted) == ["logistic"]


def test_input_without_any_value_keeps_its_row(spark):
    rows = spark.createDataFrame([(f"B{i}", float(i), None, None, "x") for i in range(9)],
                                 "borrower_id string, a double, b double, c string, d string")
    params = fit_preprocessor(rows, ["a", "b"], ["c", "d"])
    got = {r.input_column: r for r in params.collect()}
    assert got.keys() == {"a", "b", "c", "d"} and got["b"].mean is None and got["c"].categories == [] and got["d"].mode == "x"
    prep = Preprocessor.from_params(params, ["a", "b"], ["c", "d"])
    assert {r.b for r in design_matrix(rows, prep).collect()} == {0.0} and prep.feature_names == ["a", "b", "d_x"]
