"""Cash-flow jobs against their equivalent DuckDB SQL on small and odd tables."""

from __future__ import annotations

import pytest

from ledgerlight.operators import cashflow, transactions
from ledgerlight.plans import core
from tests.compare import assert_matches_sql
from tests.conftest import duck_for


@pytest.mark.parametrize("job, sql, key", [
    (core.run_prepared_transactions, transactions.PREPARED_TRANSACTIONS_SQL, ["txn_id"]),
    (core.run_monthly_cashflow, cashflow.MONTHLY_CASHFLOW_SQL, ["borrower_id", "month"]),
    (core.run_daily_cashflow, cashflow.DAILY_CASHFLOW_SQL, ["borrower_id", "day"]),
    (core.run_growth_and_volatility, cashflow.GROWTH_AND_VOLATILITY_SQL, ["borrower_id"]),
    (core.run_inflow_spike, cashflow.INFLOW_SPIKE_SQL, ["borrower_id", "month"]),
    (core.run_late_arrivals, cashflow.LATE_ARRIVALS_SQL, ["borrower_id", "month"]),
    (core.run_upsert_transactions, transactions.LATEST_VERSIONS_SQL, ["txn_id"]),
])
def test_matches_reference_sql(spark, folder, job, sql, key):
    n = assert_matches_sql(job(spark, folder), duck_for(folder), sql, key)
    assert n > 0


def test_daily_totals_equal_line_totals(spark, folder):
    from pyspark.sql import functions as F

    daily = core.run_daily_cashflow(spark, folder)
    lines = core.run_prepared_transactions(spark, folder)
    by_day = daily.groupBy("borrower_id").agg(F.sum("inflow").alias("i"), F.sum("outflow").alias("o"))
    by_line = lines.groupBy("borrower_id").agg(
        F.sum(F.when(F.col("direction") == "inflow", F.col("amount").cast("decimal(18,2)")).otherwise(0)).alias("i"),
        F.sum(F.when(F.col("direction") == "outflow", F.col("amount").cast("decimal(18,2)")).otherwise(0)).alias("o"))
    diff = by_day.join(by_line, "borrower_id", "full").where((by_day.i != by_line.i) | (by_day.o != by_line.o))
    assert diff.count() == 0


def test_distinct_parties_need_no_sketch_per_group(spark):
    rows = [(f"B{b}", ("inflow", "outflow")[c % 2], f"C{c}") for b in range(5) for c in range(20 * b + 2)] * 2
    lines = spark.createDataFrame([*rows, ("B0", "inflow", None)], "borrower_id string, direction string, counterparty_id string")
    found = cashflow.approx_distinct_counterparties(lines)
    assert all(abs(r.approx_distinct - (10 * int(r.borrower_id[1]) + 1)) <= 2 for r in found.collect()) and found.count() == 10
    plan = found._jdf.queryExecution().sparkPlan().toString().splitlines()
    sketches = [step for step in plan if "approx_count_distinct" in step]
    assert sketches and all("SortAggregate" in step for step in sketches)
