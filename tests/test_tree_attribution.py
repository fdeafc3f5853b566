"""Contributions of the tree ensembles add up to what the ensemble predicts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlight.operators.attribution import tree_contributions, tree_margin
from ledgerlight.plans.models import ModelBundle
from tests.conftest import data_folder


@pytest.fixture(scope="module")
def bundle(spark):
    return ModelBundle(spark, data_folder("sf0.001"))


@pytest.mark.parametrize("name", ["random_forest", "gbt"])
def test_contributions_add_up(bundle, name):
    total = tree_contributions(bundle, name).groupBy("borrower_id").agg(
        (F.sum("contribution") + F.first("base_value")).alias("total"))
    rows = total.join(tree_margin(bundle, name), "borrower_id").collect()
    assert len(rows) == bundle.matrix.count() > 0
    for r in rows:
        assert r.total == pytest.approx(r.margin, abs=1e-6)
