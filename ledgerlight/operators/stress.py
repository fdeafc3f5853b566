"""Feature-level stress: shock every borrower's feature row under every scenario.

The shock rules match feature names by substring (case-insensitive):
revenue/sales/inflow take the sales factor, expense/cost/outflow the cost
and opex factor, interest/debt_service the interest factor; a name matching
several rules takes each factor.  The factor of each feature is decided from
its name when the plan is built, so the job is a single projection over
borrowers x scenarios.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlight import config as C
from ledgerlight.operators.scoring import bounded_broadcast, scenario_shocks

SALES_WORDS = ("revenue", "sales", "inflow")
COST_WORDS = ("expense", "cost", "outflow")
INTEREST_WORDS = ("interest", "debt_service")


def shock_factor(feature: str) -> Column:
    """Multiplicative factor of a feature under the scenario columns s, c, i, o."""
    name = feature.lower()
    factor = F.lit(1.0)
    if any(w in name for w in SALES_WORDS):
        factor = factor * (1 + F.col("s"))
    if any(w in name for w in COST_WORDS):
        factor = factor * (1 + F.col("c") + F.col("o"))
    if any(w in name for w in INTEREST_WORDS):
        factor = factor * (1 + F.col("i"))
    return factor


def shocked_features(features: DataFrame, scenarios: DataFrame,
                     columns: Sequence[str] = C.FEATURE_COLUMNS) -> DataFrame:
    """Wide shocked rows: borrower_id, scenario_id and every feature column shocked."""
    shocks = bounded_broadcast(scenario_shocks(scenarios), 100_000)
    return features.crossJoin(shocks).select(
        "borrower_id", "scenario_id",
        *[(F.col(c).cast("double") * shock_factor(c)).alias(c) for c in columns])


def apply_shocks(features: DataFrame, scenarios: DataFrame,
                 columns: Sequence[str] = C.FEATURE_COLUMNS) -> DataFrame:
    """Long form: one row per (borrower, scenario, feature) with base and shocked value."""
    shocks = bounded_broadcast(scenario_shocks(scenarios), 100_000)
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("base_value"),
                               (F.col(c).cast("double") * shock_factor(c)).alias("shocked_value"))
                      for c in columns])
    return (features.crossJoin(shocks).select("borrower_id", "scenario_id", F.explode(pairs).alias("_f"))
            .select("borrower_id", "scenario_id", "_f.feature", "_f.base_value", "_f.shocked_value"))


def _factor_sql(feature: str) -> str:
    name = feature.lower()
    factor = "1.0"
    if any(w in name for w in SALES_WORDS):
        factor = f"({factor} * (1 + sc.s))"
    if any(w in name for w in COST_WORDS):
        factor = f"({factor} * (1 + sc.c + sc.o))"
    if any(w in name for w in INTEREST_WORDS):
        factor = f"({factor} * (1 + sc.i))"
    return factor


def _apply_shocks_sql() -> str:
    from ledgerlight.operators.features import FEATURE_TABLE_SQL

    rows = ", ".join(f"('{c}', CAST(f.{c} AS DOUBLE), CAST(f.{c} AS DOUBLE) * {_factor_sql(c)})"
                     for c in C.FEATURE_COLUMNS)
    return "WITH f AS (" + FEATURE_TABLE_SQL + """),
sc AS (SELECT scenario_id, sales_decline_pct / 100 AS s, input_cost_increase_pct / 100 AS c,
              interest_increase_pct_points / 100 AS i, coalesce(opex_increase_pct, 0.0) / 100 AS o
       FROM stress_scenarios)
SELECT f.borrower_id, sc.scenario_id, u.feature, u.base_value, u.shocked_value
FROM f CROSS JOIN sc CROSS JOIN LATERAL (VALUES """ + rows + """) u(feature, base_value, shocked_value)
"""


# Equivalent DuckDB SQL for the feature shocks.
APPLY_SHOCKS_SQL = _apply_shocks_sql()
