"""Monthly and daily cash-flow tables and statistics built on them.

Aggregation happens on (borrower, month) or (borrower, day) with partial
aggregation before the shuffle, so a borrower holding a large share of the
lines costs one pre-aggregated row per task and period.  Calendars are
densified from the aggregated table (first..last period per borrower), never
from the raw lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlight import config as C
from ledgerlight.functions.columns import MONEY, money, zero_money

FLOW_COLUMNS = ("inflow", "outflow", "input_cost", "opex", "debt_service", "other_outflow")


def _flows(prepared: DataFrame, *extra: Column) -> DataFrame:
    amt = money("amount")
    zero = zero_money()
    inflow = F.when(F.col("direction") == "inflow", amt).otherwise(zero)
    outflow = F.when(F.col("direction") == "outflow", amt).otherwise(zero)
    cat = F.col("category")
    input_cost = F.when(cat.isin(*C.INPUT_COST_CATEGORIES), outflow).otherwise(zero)
    opex = F.when(cat.isin(*C.OPEX_CATEGORIES), outflow).otherwise(zero)
    debt = F.when(cat.isin(*C.DEBT_SERVICE_CATEGORIES), outflow).otherwise(zero)
    other = F.greatest(outflow - input_cost - opex - debt, zero)
    return prepared.select(
        "borrower_id", "txn_date",
        inflow.alias("inflow"), outflow.alias("outflow"), input_cost.alias("input_cost"),
        opex.alias("opex"), debt.alias("debt_service"), other.alias("other_outflow"), *extra,
    )


def _densify(agg: DataFrame, period: str, step: str, value_cols: tuple[str, ...],
             keys: tuple[str, ...] = ("borrower_id",)) -> DataFrame:
    """Add the periods without any line between a group's first and last one, with zeros.

    Each row spreads over the empty periods up to the next row, so the groups
    are dealt out and sorted once and joined with nothing.
    """
    one = F.expr(f"interval 1 {step}")
    following = F.lead(period).over(Window.partitionBy(*keys).orderBy(period))
    spread = (agg.withColumn("_until", F.coalesce((following - one).cast("date"), F.col(period)))
              .withColumn("_each", F.explode(F.sequence(F.col(period), F.col("_until"), one))))
    return spread.select(*keys, F.col("_each").alias(period), *[
        F.when(F.col("_each") == F.col(period), F.coalesce(F.col(c), zero_money())).otherwise(zero_money()).cast(MONEY).alias(c)
        for c in value_cols])


def monthly_cashflow(prepared: DataFrame) -> DataFrame:
    """Per borrower and month (first to last active month, gaps zero): inflow, outflow, split, net."""
    flows = _flows(prepared).withColumn("month", F.trunc("txn_date", "MM"))
    return _by_month(flows, ("borrower_id",))


def _by_month(flows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    agg = flows.groupBy(*keys, "month").agg(*[F.sum(c).alias(c) for c in FLOW_COLUMNS])
    dense = _densify(agg, "month", "month", FLOW_COLUMNS, keys)
    return dense.select(
        *keys, "month", "inflow", "outflow",
        (F.col("inflow") - F.col("outflow")).cast(MONEY).alias("net_cashflow"),
        "input_cost", "opex", "debt_service", "other_outflow",
    )


def month_sums(prepared: DataFrame) -> DataFrame:
    """Sums per borrower and month: the flows, the number of lines and their amounts.

    Monthly tables and line counts up to any month end follow from these sums
    without another pass over the lines.
    """
    flows = _flows(prepared, F.trunc("txn_date", "MM").alias("month"), money("amount").alias("amount"))
    return flows.groupBy("borrower_id", "month").agg(
        *[F.sum(c).alias(c) for c in (*FLOW_COLUMNS, "amount")], F.count("*").alias("lines"))


def monthly_cashflow_as_of(dated: DataFrame) -> DataFrame:
    """``monthly_cashflow`` per as_of date, from sums that carry the dates they count for."""
    return _by_month(dated, ("borrower_id", "as_of"))


def daily_cashflow(prepared: DataFrame) -> DataFrame:
    """Per borrower and day (first to last txn_date, empty days zero): inflow, outflow, net."""
    flows = _flows(prepared).withColumnRenamed("txn_date", "day")
    agg = flows.groupBy("borrower_id", "day").agg(F.sum("inflow").alias("inflow"), F.sum("outflow").alias("outflow"))
    dense = _densify(agg, "day", "day", ("inflow", "outflow"))
    return dense.select("borrower_id", "day", "inflow", "outflow",
                        (F.col("inflow") - F.col("outflow")).cast(MONEY).alias("net_cash_flow"))


def growth_and_volatility(monthly: DataFrame) -> DataFrame:
    """Inflow growth (mean of last third vs first third of months) and population CV of monthly inflow."""
    per = Window.partitionBy("borrower_id")
    x = F.col("inflow").cast("double")
    staged = (monthly.select("borrower_id", "month", x.alias("x"))
              .withColumn("_n", F.count(F.lit(1)).over(per))
              .withColumn("_idx", F.months_between("month", F.min("month").over(per)).cast("int")))
    k = F.greatest(F.lit(1), F.floor(F.col("_n") / 3))
    stats = staged.groupBy("borrower_id").agg(
        F.count(F.lit(1)).alias("months"),
        F.avg(F.when(F.col("_idx") < k, F.col("x"))).alias("_first"),
        F.avg(F.when(F.col("_idx") >= F.col("_n") - k, F.col("x"))).alias("_last"),
        F.stddev_pop("x").alias("_std"),
        F.avg("x").alias("_mean"),
    )
    growth = F.when((F.col("months") < 3) | (F.col("_first") == 0), F.lit(0.0)).otherwise(
        (F.col("_last") - F.col("_first")) / F.abs(F.col("_first")))
    cv = F.when((F.col("months") < 2) | (F.col("_mean") == 0), F.lit(0.0)).otherwise(
        F.col("_std") / F.abs(F.col("_mean")))
    return stats.select("borrower_id", F.col("months").cast("bigint").alias("months"),
                        growth.alias("growth_rate"), cv.alias("inflow_cv"))


def late_arrivals(transactions: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per borrower and month: lines, lines arriving more than ``late_after_days`` late, worst lag."""
    from ledgerlight.operators.transactions import first_arrivals

    cols = ("txn_id", "borrower_id", "txn_date", "ingested_at")
    lines = first_arrivals(transactions.select(*cols), cols).where(F.col("txn_date").isNotNull())
    lag = F.datediff(F.to_date("ingested_at"), F.col("txn_date"))
    return (lines.withColumn("lag_days", lag).withColumn("month", F.trunc("txn_date", "MM"))
            .groupBy("borrower_id", "month")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("lag_days") > late_after_days).alias("late_lines"),
                 F.max("lag_days").cast("int").alias("max_lag_days")))


def approx_distinct_counterparties(prepared: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct counterparties per borrower and direction.

    A sketch takes some 10 KB, so a task must not hold one for each of its
    groups.  Each party counts once, the parties of a group come together, and
    a text among the aggregates (``least``) makes Spark sort the groups and
    keep one sketch at a time.
    """
    keys = ["borrower_id", "direction"]
    parties = (prepared.where(F.col("counterparty_id").isNotNull() & F.col("direction").isin("inflow", "outflow"))
               .select(*keys, "counterparty_id").distinct())
    return (parties.repartition(*keys).groupBy(*keys)
            .agg(F.approx_count_distinct("counterparty_id", rsd).cast("bigint").alias("approx_distinct"),
                 F.min("counterparty_id").alias("least"))
            .where(F.col("least").isNotNull()).drop("least"))


def approx_amount_quantiles(prepared: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of line amounts per borrower and direction (rank error <= n / accuracy)."""
    lines = prepared.where(F.col("direction").isin("inflow", "outflow"))
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    agg = lines.groupBy("borrower_id", "direction").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("borrower_id", "direction", F.col("n").cast("bigint").alias("n"),
                      F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def inflow_spike(monthly: DataFrame, z_limit: float = C.SPIKE_Z) -> DataFrame:
    """Months whose inflow exceeds the borrower's earlier months by more than ``z_limit`` sample deviations."""
    earlier = Window.partitionBy("borrower_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    x = F.col("inflow").cast("double")
    staged = monthly.select(
        "borrower_id", "month", "inflow",
        F.count(x).over(earlier).alias("_prior_n"),
        F.avg(x).over(earlier).alias("prior_mean"),
        F.stddev_samp(x).over(earlier).alias("prior_std"),
    )
    z = (F.col("inflow").cast("double") - F.col("prior_mean")) / F.col("prior_std")
    return (staged.where((F.col("_prior_n") >= 3) & (F.col("prior_std") > 0))
            .withColumn("z_score", z).where(F.col("z_score") > z_limit)
            .select("borrower_id", "month", "inflow", "prior_mean", "prior_std", "z_score"))


# Equivalent DuckDB SQL for the monthly and daily cash-flow tables.
def _monthly_sql() -> str:
    from ledgerlight.operators.transactions import PREPARED_CTE_SQL

    def inlist(values):
        return ", ".join(f"'{v}'" for v in values)

    return "WITH " + PREPARED_CTE_SQL + f""",
flows AS (
  SELECT borrower_id, CAST(date_trunc('month', txn_date) AS DATE) AS month,
    CASE WHEN direction = 'inflow' THEN CAST(amount AS DECIMAL(18,2)) ELSE 0 END AS inflow,
    CASE WHEN direction = 'outflow' THEN CAST(amount AS DECIMAL(18,2)) ELSE 0 END AS outflow,
    CASE WHEN direction = 'outflow' AND category IN ({inlist(C.INPUT_COST_CATEGORIES)})
         THEN CAST(amount AS DECIMAL(18,2)) ELSE 0 END AS input_cost,
    CASE WHEN direction = 'outflow' AND category IN ({inlist(C.OPEX_CATEGORIES)})
         THEN CAST(amount AS DECIMAL(18,2)) ELSE 0 END AS opex,
    CASE WHEN direction = 'outflow' AND category IN ({inlist(C.DEBT_SERVICE_CATEGORIES)})
         THEN CAST(amount AS DECIMAL(18,2)) ELSE 0 END AS debt_service
  FROM prepared),
agg AS (
  SELECT borrower_id, month, sum(inflow) AS inflow, sum(outflow) AS outflow, sum(input_cost) AS input_cost,
         sum(opex) AS opex, sum(debt_service) AS debt_service,
         sum(greatest(outflow - input_cost - opex - debt_service, 0)) AS other_outflow
  FROM flows GROUP BY borrower_id, month),
spans AS (SELECT borrower_id, min(month) AS f, max(month) AS l FROM agg GROUP BY borrower_id),
cal AS (
  SELECT borrower_id, CAST(unnest(generate_series(f, l, INTERVAL 1 MONTH)) AS DATE) AS month FROM spans)
SELECT c.borrower_id, c.month,
  CAST(coalesce(a.inflow, 0) AS DECIMAL(18,2)) AS inflow,
  CAST(coalesce(a.outflow, 0) AS DECIMAL(18,2)) AS outflow,
  CAST(coalesce(a.inflow, 0) - coalesce(a.outflow, 0) AS DECIMAL(18,2)) AS net_cashflow,
  CAST(coalesce(a.input_cost, 0) AS DECIMAL(18,2)) AS input_cost,
  CAST(coalesce(a.opex, 0) AS DECIMAL(18,2)) AS opex,
  CAST(coalesce(a.debt_service, 0) AS DECIMAL(18,2)) AS debt_service,
  CAST(coalesce(a.other_outflow, 0) AS DECIMAL(18,2)) AS other_outflow
FROM cal c LEFT JOIN agg a ON a.borrower_id = c.borrower_id AND a.month = c.month
"""


MONTHLY_CASHFLOW_SQL = _monthly_sql()


def _daily_sql() -> str:
    from ledgerlight.operators.transactions import PREPARED_CTE_SQL

    return "WITH " + PREPARED_CTE_SQL + """,
agg AS (
  SELECT borrower_id, txn_date AS day,
    sum(CASE WHEN direction = 'inflow' THEN CAST(amount AS DECIMAL(18,2)) ELSE 0 END) AS inflow,
    sum(CASE WHEN direction = 'outflow' THEN CAST(amount AS DECIMAL(18,2)) ELSE 0 END) AS outflow
  FROM prepared GROUP BY borrower_id, txn_date),
spans AS (SELECT borrower_id, min(day) AS f, max(day) AS l FROM agg GROUP BY borrower_id),
cal AS (SELECT borrower_id, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS day FROM spans)
SELECT c.borrower_id, c.day,
  CAST(coalesce(a.inflow, 0) AS DECIMAL(18,2)) AS inflow,
  CAST(coalesce(a.outflow, 0) AS DECIMAL(18,2)) AS outflow,
  CAST(coalesce(a.inflow, 0) - coalesce(a.outflow, 0) AS DECIMAL(18,2)) AS net_cash_flow
FROM cal c LEFT JOIN agg a ON a.borrower_id = c.borrower_id AND a.day = c.day
"""


DAILY_CASHFLOW_SQL = _daily_sql()

GROWTH_AND_VOLATILITY_SQL = "WITH monthly AS (" + MONTHLY_CASHFLOW_SQL.replace("WITH ", "WITH ", 1) + """),
m AS (
  SELECT borrower_id, CAST(inflow AS DOUBLE) AS x,
    row_number() OVER (PARTITION BY borrower_id ORDER BY month) - 1 AS idx,
    count(*) OVER (PARTITION BY borrower_id) AS n
  FROM monthly),
s AS (
  SELECT borrower_id, count(*) AS months,
    avg(CASE WHEN idx < greatest(1, n // 3) THEN x END) AS first_mean,
    avg(CASE WHEN idx >= n - greatest(1, n // 3) THEN x END) AS last_mean,
    stddev_pop(x) AS sd, avg(x) AS mean
  FROM m GROUP BY borrower_id)
SELECT borrower_id, CAST(months AS BIGINT) AS months,
  CASE WHEN months < 3 OR first_mean = 0 THEN 0.0 ELSE (last_mean - first_mean) / abs(first_mean) END AS growth_rate,
  CASE WHEN months < 2 OR mean = 0 THEN 0.0 ELSE sd / abs(mean) END AS inflow_cv
FROM s
"""

INFLOW_SPIKE_SQL = "WITH monthly AS (" + MONTHLY_CASHFLOW_SQL + """),
w AS (
  SELECT borrower_id, month, inflow,
    count(*) OVER prior AS prior_n,
    avg(CAST(inflow AS DOUBLE)) OVER prior AS prior_mean,
    stddev_samp(CAST(inflow AS DOUBLE)) OVER prior AS prior_std
  FROM monthly
  WINDOW prior AS (PARTITION BY borrower_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT borrower_id, month, inflow, prior_mean, prior_std,
  (CAST(inflow AS DOUBLE) - prior_mean) / prior_std AS z_score
FROM w WHERE prior_n >= 3 AND prior_std > 0 AND (CAST(inflow AS DOUBLE) - prior_mean) / prior_std > 2.5
"""

LATE_ARRIVALS_SQL = """
WITH f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at) AS rn FROM transactions) t
  WHERE rn = 1 AND txn_date IS NOT NULL)
SELECT borrower_id, CAST(date_trunc('month', txn_date) AS DATE) AS month, count(*) AS lines,
  count(*) FILTER (WHERE CAST(ingested_at AS DATE) - CAST(txn_date AS DATE) > 2) AS late_lines,
  CAST(max(CAST(ingested_at AS DATE) - CAST(txn_date AS DATE)) AS INTEGER) AS max_lag_days
FROM f GROUP BY 1, 2
"""
