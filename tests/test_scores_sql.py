"""Score, fairness and rule-based stress jobs against their equivalent DuckDB SQL."""

from __future__ import annotations

import pytest

from ledgerlight.operators import scoring
from ledgerlight.plans import scores
from tests.compare import assert_matches_sql
from tests.conftest import duck_for

CASES = [
    ("evaluate_models", ["model_name"]),
    ("calibration_table", ["model_name", "bin"]),
    ("select_serving_model", ["model_name"]),
    ("risk_segments", ["borrower_id"]),
    ("fairness_audit", ["model_name", "attribute", "group_value"]),
    ("fairness_flags", ["model_name", "attribute", "metric"]),
    ("group_roc_curve", ["model_name", "attribute", "group_value", "threshold"]),
    ("closed_form_stress", ["borrower_id", "scenario_id"]),
    ("scenario_migration_matrix", ["scenario_id", "base_segment", "stressed_segment"]),
]


@pytest.mark.parametrize("name, key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, key):
    sql = getattr(scoring, f"{name.upper()}_SQL")
    assert_matches_sql(getattr(scores, f"run_{name}")(spark, folder), duck_for(folder), sql, key,
                       rel=1e-9, abs_tol=1e-12)
