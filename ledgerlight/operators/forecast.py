"""Liquidity forecasts from daily and monthly cash flow.

The exponentially weighted mean with alpha = 2/31 (start value = first day)
has a closed form: at the last day L of a dense daily series starting at F,
the weight of day d is alpha * (1 - alpha)^(L - d) for d > F and
(1 - alpha)^(L - F) for d = F.  Empty days contribute zero, so the EMA is a
plain grouped sum over the days that have flows - no recursion, no dense
calendar and no ordering inside a group.
"""

from __future__ import annotations

from collections.abc import Sequence
import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight import config as C
from ledgerlight.functions.columns import finite_or_null, money, upper_trim, zero_money
from ledgerlight.session import cut_lineage


def ema_levels(prepared: DataFrame, alpha: float = C.EMA_ALPHA) -> DataFrame:
    """Per borrower: EMA of daily inflow and outflow at its last day, and the SUCCESS balance."""
    amt = money("amount")
    inflow = F.when(F.col("direction") == "inflow", amt).otherwise(zero_money())
    outflow = F.when(F.col("direction") == "outflow", amt).otherwise(zero_money())
    ok = upper_trim("status") == "SUCCESS"
    daily = prepared.groupBy("borrower_id", F.col("txn_date").alias("day")).agg(
        F.sum(inflow).cast("double").alias("inflow"), F.sum(outflow).cast("double").alias("outflow"),
        F.sum(F.when(ok, inflow - outflow).otherwise(zero_money())).alias("balance_part"))
    return _levels(daily, ["borrower_id"], alpha)


def _levels(daily: DataFrame, keys: list[str], alpha: float) -> DataFrame:
    spans = daily.groupBy(*keys).agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    staged = daily.join(spans, keys)
    lag = F.datediff(F.col("_last"), F.col("day")).cast("double")
    decay = F.pow(F.lit(1.0 - alpha), lag)
    weight = F.when(F.col("day") == F.col("_first"), decay).otherwise(alpha * decay)
    return staged.groupBy(*keys).agg(
        F.sum(weight * F.col("inflow")).alias("ema_inflow"), F.sum(weight * F.col("outflow")).alias("ema_outflow"),
        F.sum("balance_part").cast("double").alias("balance"))


def borrower_forecasts(prepared: DataFrame, loans: DataFrame) -> DataFrame:
    """Per borrower and horizon (30/60/90 days): expected flows, balance, coverage and pressure band."""
    levels = ema_levels(prepared).join(loans.select("borrower_id", "monthly_emi"), "borrower_id", "left")
    horizons = F.explode(F.array(*[F.lit(h) for h in C.FORECAST_HORIZONS]))
    staged = levels.select("*", horizons.alias("horizon_days"))
    d = F.col("horizon_days").cast("double")
    inflow = F.col("ema_inflow") * d
    outflow = F.col("ema_outflow") * d
    net = inflow - outflow
    balance = F.col("balance") + net
    period_debt = F.coalesce(F.col("monthly_emi"), F.lit(0.0)) / 30.0 * d
    dscr = (F.when(period_debt > 0, inflow / (outflow + period_debt))
            .when(inflow > 0, F.lit(float("inf"))).otherwise(F.lit(0.0)))
    pressure = (F.when(balance < period_debt, F.lit("High"))
                .when(balance < 1.5 * period_debt, F.lit("Medium")).otherwise(F.lit("Low")))
    return staged.select("borrower_id", F.col("horizon_days").cast("int"), inflow.alias("expected_inflow"),
                         outflow.alias("expected_outflow"), net.alias("expected_net_cash_flow"),
                         balance.alias("projected_cash_balance"), dscr.alias("debt_service_capacity_dscr"),
                         pressure.alias("liquidity_pressure"))


def forecast_backtest(prepared: DataFrame, month_ends: Sequence[dt.date], alpha: float = C.EMA_ALPHA) -> DataFrame:
    """Forecasts as they would have been made at each month end, next to the flows that followed.

    ``prepared`` holds each line's first ``ingested_at``: a forecast uses the
    lines that had happened and arrived by its date.  Daily sums by day of
    arrival serve all dates and horizons.
    """
    daily = cut_lineage(prepared.groupBy("borrower_id", F.col("txn_date").alias("day"), F.to_date("ingested_at").alias("arrived")).agg(
        *[F.sum(F.when(F.col("direction") == d, money("amount")).otherwise(zero_money())).alias(d) for d in ("inflow", "outflow")]))
    known = F.filter(F.array(*[F.lit(d) for d in month_ends]), lambda d: (d >= F.col("day")) & (d >= F.col("arrived")))
    keys = ["borrower_id", "as_of"]
    series = daily.withColumn("as_of", F.explode(known)).groupBy(*keys, "day").agg(
        F.sum("inflow").cast("double").alias("inflow"), F.sum("outflow").cast("double").alias("outflow"),
        F.lit(0).alias("balance_part"))
    spans = F.array(*[F.struct(F.lit(d).alias("as_of"), F.lit(h).alias("horizon_days"))
                      for d in month_ends for h in C.FORECAST_HORIZONS])
    follows = F.filter(spans, lambda s: (F.col("day") > s["as_of"]) & (F.col("day") <= F.date_add(s["as_of"], s["horizon_days"])))
    actual = (daily.select("borrower_id", "inflow", "outflow", F.explode(follows).alias("s"))
              .groupBy("borrower_id", "s.as_of", "s.horizon_days")
              .agg(F.sum("inflow").cast("double").alias("actual_inflow"), F.sum("outflow").cast("double").alias("actual_outflow")))
    made = _levels(series, keys, alpha).withColumn("horizon_days", F.explode(F.array(*[F.lit(h) for h in C.FORECAST_HORIZONS])))
    sums = {c: F.coalesce(F.col(c), F.lit(0.0)) for c in ("actual_inflow", "actual_outflow")}
    expected = {d: F.col(f"ema_{d}") * F.col("horizon_days") for d in ("inflow", "outflow")}
    return made.join(actual, [*keys, "horizon_days"], "left").select(
        *keys, "horizon_days", expected["inflow"].alias("expected_inflow"), sums["actual_inflow"].alias("actual_inflow"),
        expected["outflow"].alias("expected_outflow"), sums["actual_outflow"].alias("actual_outflow"),
        (expected["inflow"] - expected["outflow"] - (sums["actual_inflow"] - sums["actual_outflow"])).alias("net_error"))


def forecast_pivot(forecasts: DataFrame) -> DataFrame:
    """One row per borrower: inflow, outflow and balance at 30, 60 and 90 days."""
    h = C.FORECAST_HORIZONS
    wide = forecasts.groupBy("borrower_id").pivot("horizon_days", list(h)).agg(
        F.first("expected_inflow").alias("inflow"), F.first("expected_outflow").alias("outflow"),
        F.first("projected_cash_balance").alias("balance"))
    cols = [F.col(f"{d}_{m}").alias(f"{m}_{d}") for m in ("inflow", "outflow", "balance") for d in h]
    return wide.select("borrower_id", *cols)


def forecasts_by_horizon(forecasts: DataFrame) -> DataFrame:
    """One row per borrower with its forecasts in the columns '30d', '60d', '90d'; non-finite numbers become null."""
    fields = ("expected_inflow", "expected_outflow", "expected_net_cash_flow", "projected_cash_balance",
              "debt_service_capacity_dscr")
    per_h = forecasts.select("borrower_id", "horizon_days", F.struct(
        *[finite_or_null(c).alias(c) for c in fields], F.col("liquidity_pressure")).alias("v"))
    grouped = per_h.groupBy("borrower_id").agg(
        F.map_from_entries(F.collect_list(F.struct(F.concat(F.col("horizon_days").cast("string"), F.lit("d")),
                                                   F.col("v")))).alias("h"))
    return grouped.select("borrower_id", *[F.col("h")[f"{d}d"].alias(f"{d}d") for d in C.FORECAST_HORIZONS])


def forecast_json(forecasts: DataFrame) -> DataFrame:
    """One strict-JSON report per borrower keyed '30d', '60d', '90d'."""
    return forecasts_by_horizon(forecasts).select(
        "borrower_id", F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("json"))


def damped_forecast(monthly: DataFrame, loans: DataFrame, window_months: int = 12, min_months: int = 6,
                    damping: float = 0.9) -> DataFrame:
    """Monthly-trend forecast on the last 12 months (at least 6), trend damped by 0.9 per month ahead.

    Level = mean of the window, trend = least-squares slope per month; month k
    ahead adds trend * (phi + ... + phi^k).  Coverage = projected inflow over
    projected outflow plus instalments; pressure Low >= 1.5, High < 0.75.
    """
    from pyspark.sql import Window

    latest = Window.partitionBy("borrower_id").orderBy(F.col("month").desc())
    x = F.year("month") * 12 + F.month("month")
    recent = (monthly.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") <= window_months)
              .select("borrower_id", x.cast("double").alias("x"), F.col("inflow").cast("double").alias("i"),
                      F.col("outflow").cast("double").alias("o")))
    fit = recent.groupBy("borrower_id").agg(
        F.count(F.lit(1)).alias("months_used"), F.avg("i").alias("level_in"), F.avg("o").alias("level_out"),
        F.coalesce(F.regr_slope("i", "x"), F.lit(0.0)).alias("trend_in"),
        F.coalesce(F.regr_slope("o", "x"), F.lit(0.0)).alias("trend_out"),
        (F.max("x") - F.avg("x")).alias("_ahead0")).where(F.col("months_used") >= min_months)
    rows = fit.join(loans.select("borrower_id", "monthly_emi"), "borrower_id", "left").select(
        "*", F.explode(F.array(*[F.lit(k) for k in (1, 2, 3)])).alias("months_ahead"))
    k = F.col("months_ahead")

    def path(level: str, trend: str) -> F.Column:
        # sum over steps j = 1..k of (level + trend * (offset of last month + damped steps up to j))
        total = F.lit(0.0)
        for j in (1, 2, 3):
            damped = sum(damping ** s for s in range(1, j + 1))
            step = F.col(level) + F.col(trend) * (F.col("_ahead0") + damped)
            total = total + F.when(k >= j, step).otherwise(F.lit(0.0))
        return total

    inflow, outflow = path("level_in", "trend_in"), path("level_out", "trend_out")
    debt = F.coalesce(F.col("monthly_emi"), F.lit(0.0)) * k
    coverage = F.when(outflow + debt > 0, inflow / (outflow + debt))
    pressure = (F.when(coverage.isNull(), F.lit("Low")).when(coverage >= 1.5, F.lit("Low"))
                .when(coverage < 0.75, F.lit("High")).otherwise(F.lit("Medium")))
    return rows.select("borrower_id", (k * 30).cast("int").alias("horizon_days"), "months_used",
                       inflow.alias("expected_inflow"), outflow.alias("expected_outflow"),
                       (inflow - outflow).alias("expected_net_cash_flow"), coverage.alias("coverage_ratio"),
                       pressure.alias("liquidity_pressure"))


def _forecast_sql() -> str:
    from ledgerlight.operators.loans import LOAN_SUMMARY_SQL
    from ledgerlight.operators.transactions import PREPARED_CTE_SQL

    alpha, keep = C.EMA_ALPHA, 1.0 - C.EMA_ALPHA
    horizons = ", ".join(f"({h})" for h in C.FORECAST_HORIZONS)
    return "WITH " + PREPARED_CTE_SQL + ", ls AS (" + LOAN_SUMMARY_SQL + f"""),
d AS (
  SELECT borrower_id, txn_date AS day,
    CAST(sum(CASE WHEN direction = 'inflow' THEN CAST(amount AS DECIMAL(18,2)) ELSE 0 END) AS DOUBLE) AS i,
    CAST(sum(CASE WHEN direction = 'outflow' THEN CAST(amount AS DECIMAL(18,2)) ELSE 0 END) AS DOUBLE) AS o,
    sum(CASE WHEN upper(trim(status)) = 'SUCCESS' THEN
          (CASE WHEN direction = 'inflow' THEN CAST(amount AS DECIMAL(18,2)) ELSE 0 END)
          - (CASE WHEN direction = 'outflow' THEN CAST(amount AS DECIMAL(18,2)) ELSE 0 END) ELSE 0 END) AS bal
  FROM prepared GROUP BY 1, 2),
sp AS (SELECT borrower_id, min(day) AS f, max(day) AS l FROM d GROUP BY 1),
w AS (
  SELECT d.*, CASE WHEN d.day = sp.f THEN pow(CAST({keep!r} AS DOUBLE), CAST(sp.l - d.day AS DOUBLE))
                   ELSE CAST({alpha!r} AS DOUBLE) * pow(CAST({keep!r} AS DOUBLE), CAST(sp.l - d.day AS DOUBLE)) END AS wt
  FROM d JOIN sp ON sp.borrower_id = d.borrower_id),
e AS (SELECT borrower_id, sum(wt * i) AS ei, sum(wt * o) AS eo, CAST(sum(bal) AS DOUBLE) AS balance FROM w GROUP BY 1),
x AS (
  SELECT e.borrower_id, h.hz, e.ei * h.hz AS inflow, e.eo * h.hz AS outflow,
    e.balance + (e.ei * h.hz - e.eo * h.hz) AS bal, coalesce(ls.monthly_emi, 0.0) / 30.0 * h.hz AS debt
  FROM e CROSS JOIN (VALUES {horizons}) h(hz) LEFT JOIN ls ON ls.borrower_id = e.borrower_id)
SELECT borrower_id, CAST(hz AS INTEGER) AS horizon_days, inflow AS expected_inflow, outflow AS expected_outflow,
  inflow - outflow AS expected_net_cash_flow, bal AS projected_cash_balance,
  CASE WHEN debt > 0 THEN inflow / (outflow + debt) WHEN inflow > 0 THEN CAST('inf' AS DOUBLE) ELSE 0.0 END
    AS debt_service_capacity_dscr,
  CASE WHEN bal < debt THEN 'High' WHEN bal < 1.5 * debt THEN 'Medium' ELSE 'Low' END AS liquidity_pressure
FROM x
"""


# Equivalent DuckDB SQL for the liquidity forecast and its wide form.
BORROWER_FORECASTS_SQL = _forecast_sql()
FORECAST_PIVOT_SQL = "SELECT borrower_id, " + ", ".join(
    f"max(CASE WHEN horizon_days = {h} THEN {src} END) AS {name}_{h}"
    for name, src in (("inflow", "expected_inflow"), ("outflow", "expected_outflow"),
                      ("balance", "projected_cash_balance"))
    for h in C.FORECAST_HORIZONS) + " FROM (" + BORROWER_FORECASTS_SQL + ") f GROUP BY borrower_id"
