"""Forecast, shock and split jobs against their equivalent DuckDB SQL."""

from __future__ import annotations

import pytest

from ledgerlight.operators import forecast, modeling, stress
from ledgerlight.plans import catalog, models, scores
from tests.compare import assert_matches_sql
from tests.conftest import duck_for

CASES = [
    (catalog.run_borrower_forecasts, forecast.BORROWER_FORECASTS_SQL, ["borrower_id", "horizon_days"]),
    (catalog.run_forecast_pivot, forecast.FORECAST_PIVOT_SQL, ["borrower_id"]),
    (scores.run_apply_shocks, stress.APPLY_SHOCKS_SQL, ["borrower_id", "scenario_id", "feature"]),
    (models.run_stratified_split, modeling.STRATIFIED_SPLIT_SQL, ["borrower_id"]),
    (models.run_class_weights, modeling.CLASS_WEIGHTS_SQL, ["default_flag"]),
]


@pytest.mark.parametrize("job, sql, key", CASES, ids=[c[1][:0] + c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql, key):
    assert_matches_sql(job(spark, folder), duck_for(folder), sql, key, rel=1e-9, abs_tol=1e-9)


def test_intersections_and_proxies_match_equivalent_sql(spark, folder):
    from ledgerlight.operators import scoring

    con = duck_for(folder)
    assert_matches_sql(scores.run_fairness_intersections(spark, folder), con, scoring.FAIRNESS_INTERSECTIONS_SQL,
                       ["model_name", "intersection", "group_value"])
    assert_matches_sql(models.run_proxy_correlation(spark, folder), con, scoring.PROXY_CORRELATION_SQL,
                       ["feature", "attribute", "level"], rel=1e-7, abs_tol=1e-9)
