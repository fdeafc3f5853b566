"""Ordered ledger jobs: running balance, running stock, statement numbering,
plus per-line tags (observation windows) and borrower bands.

Running sums use ``running_total`` (range-partitioned prefix sums), so a
merchant holding a large share of all lines is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.functions.columns import MONEY, money, normalized_direction, upper_trim, zero_money
from ledgerlight.functions.ordered import running_total
from ledgerlight.operators.transactions import latest_versions


def running_balance(transactions: DataFrame, opening: float = 0.0) -> DataFrame:
    """Position after each line: opening + signed amounts of SUCCESS lines so far (date, hour nulls first, id)."""
    cols = ("txn_id", "borrower_id", "txn_date", "txn_hour", "amount", "direction", "status", "ingested_at")
    lines = latest_versions(transactions.select(*cols), cols)
    lines = lines.where(F.col("txn_date").isNotNull() & F.col("amount").isNotNull())
    d = normalized_direction("direction")
    amt = F.abs(money("amount"))
    delta = (F.when(F.coalesce(upper_trim("status"), F.lit("")) != "SUCCESS", zero_money())
             .when(d == "inflow", amt).when(d == "outflow", -amt).otherwise(zero_money()))
    staged = lines.select("txn_id", "borrower_id", "txn_date", "txn_hour",
                          F.coalesce(delta, zero_money()).cast(MONEY).alias("delta"))
    order = [F.col("txn_date").asc(), F.col("txn_hour").asc_nulls_first(), F.col("txn_id").asc()]
    out = running_total(staged, ["borrower_id"], order, "delta", "_cum")
    return out.select("txn_id", "borrower_id", "txn_date", "delta",
                      (F.lit(opening).cast(MONEY) + F.col("_cum")).cast(MONEY).alias("balance_after"))


def running_stock(inventory: DataFrame) -> DataFrame:
    """Stock on hand after each movement per borrower and item (may go negative)."""
    moves = (inventory.select("inventory_id", "borrower_id", "movement_date", "item", "movement_type", "quantity")
             .dropDuplicates(["inventory_id"]).where(F.col("quantity").isNotNull()))
    kind = upper_trim("movement_type")
    q = F.col("quantity").cast("double")
    delta = F.when(kind == "PURCHASE_IN", q).when(kind.isin("SALE_OUT", "ADJUSTMENT_OUT"), -q).otherwise(F.lit(0.0))
    staged = moves.select("inventory_id", "borrower_id", F.lower(F.trim("item")).alias("item_key"),
                          "movement_date", delta.alias("delta"))
    order = [F.col("movement_date").asc(), F.col("inventory_id").asc()]
    out = running_total(staged, ["borrower_id", "item_key"], order, "delta", "stock_after")
    return out.select("inventory_id", "borrower_id", "item_key", "movement_date", "delta", "stock_after")


def statement_line_numbers(transactions: DataFrame) -> DataFrame:
    """Sequence per (borrower, channel) in time order and a readable id like BNK-<borrower>-000042."""
    cols = ("txn_id", "borrower_id", "channel", "txn_date", "txn_hour", "ingested_at")
    lines = latest_versions(transactions.select(*cols), cols).where(F.col("txn_date").isNotNull())
    staged = lines.select("txn_id", "borrower_id", upper_trim("channel").alias("channel_key"),
                          "txn_date", "txn_hour", F.lit(1).cast("bigint").alias("one"))
    order = [F.col("txn_date").asc(), F.col("txn_hour").asc_nulls_first(), F.col("txn_id").asc()]
    out = running_total(staged, ["borrower_id", "channel_key"], order, "one", "_count")
    seq = (F.col("_count") - 1).cast("bigint")
    digits = seq.cast("string")
    padded = F.when(F.length(digits) >= 6, digits).otherwise(F.lpad(digits, 6, "0"))
    prefix = (F.when(F.col("channel_key") == "BANK", F.lit("BNK"))
              .when(F.col("channel_key") == "UPI", F.lit("UPI")).otherwise(F.col("channel_key")))
    return out.select("txn_id", "borrower_id", "channel_key", seq.alias("seq"),
                      F.concat_ws("-", prefix, F.col("borrower_id"), padded).alias("statement_id"))


def borrower_bands(borrowers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Credit-history band and digital-adoption level (UPI share of a borrower's lines)."""
    cols = ("txn_id", "borrower_id", "channel", "ingested_at")
    lines = latest_versions(transactions.select(*cols), cols)
    shares = lines.groupBy("borrower_id").agg(
        (F.count_if(upper_trim("channel") == "UPI") / F.count(F.lit(1))).alias("upi_share"))
    months = F.col("credit_history_months")
    band = F.when(months < 12, "Thin").when(months < 36, "Moderate").otherwise("Deep")
    share = F.coalesce(F.col("upi_share"), F.lit(0.0)).cast("double")
    level = F.when(share < 0.25, "Low").when(share < 0.5, "Medium").otherwise("High")
    return (borrowers.select("borrower_id", "credit_history_months").join(shares, "borrower_id", "left")
            .select("borrower_id", band.alias("credit_history_band"), share.alias("upi_share"),
                    level.alias("digital_adoption_level")))


def observation_split(prepared: DataFrame, borrowers: DataFrame, observation_months: int = 18,
                      outcome_months: int = 6) -> DataFrame:
    """Tag each line: observation (18 months before application), outcome (6 months from it), or outside."""
    a = F.col("application_date")
    d = F.col("txn_date")
    window = (F.when((d >= F.add_months(a, -observation_months)) & (d < a), F.lit("observation"))
              .when((d >= a) & (d < F.add_months(a, outcome_months)), F.lit("outcome"))
              .otherwise(F.lit("outside")))
    return (prepared.join(borrowers.select("borrower_id", "application_date"), "borrower_id")
            .select("txn_id", "borrower_id", "txn_date", window.alias("window")))


def net_gst_payable(gst_records: DataFrame) -> DataFrame:
    """Per borrower and filing month: output tax minus input tax credit, floored at zero."""
    filings = gst_records.select("gst_record_id", "borrower_id", "filing_period", "direction", "tax_amount")
    filings = filings.dropDuplicates(["gst_record_id"])
    d = upper_trim("direction")
    tax = money("tax_amount")
    agg = (filings.groupBy("borrower_id", F.trim("filing_period").alias("filing_period"))
           .agg(F.sum(F.when(d == "OUTWARD", tax).otherwise(zero_money())).alias("output_tax"),
                F.sum(F.when(d == "INWARD", tax).otherwise(zero_money())).alias("input_tax")))
    return agg.select("borrower_id", "filing_period", F.col("output_tax").cast(MONEY).alias("output_tax"),
                      F.col("input_tax").cast(MONEY).alias("input_tax"),
                      F.greatest(F.col("output_tax") - F.col("input_tax"), zero_money()).cast(MONEY)
                      .alias("net_payable"))


# Equivalent DuckDB SQL for the net tax payable per filing month.
NET_GST_PAYABLE_SQL = """
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY gst_record_id ORDER BY gst_record_id) AS rn
                          FROM gst_records) t WHERE rn = 1),
a AS (SELECT borrower_id, trim(filing_period) AS filing_period,
             sum(CASE WHEN upper(trim(direction)) = 'OUTWARD' THEN CAST(tax_amount AS DECIMAL(18,2)) ELSE 0 END) AS o,
             sum(CASE WHEN upper(trim(direction)) = 'INWARD' THEN CAST(tax_amount AS DECIMAL(18,2)) ELSE 0 END) AS i
      FROM f GROUP BY 1, 2)
SELECT borrower_id, filing_period, CAST(o AS DECIMAL(18,2)) AS output_tax, CAST(i AS DECIMAL(18,2)) AS input_tax,
       CAST(greatest(o - i, 0) AS DECIMAL(18,2)) AS net_payable
FROM a
"""

# Equivalent DuckDB SQL for the ordered ledger jobs and per-line tags.
_LATEST_LINES = """
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) AS rn
                 FROM transactions) t WHERE rn = 1)"""

_DIRECTION = """CASE WHEN lower(trim(direction)) IN ('credit', 'cr', 'in', 'inflow') THEN 'inflow'
         WHEN lower(trim(direction)) IN ('debit', 'dr', 'out', 'outflow') THEN 'outflow'
         ELSE lower(trim(direction)) END"""

RUNNING_BALANCE_SQL = "WITH " + _LATEST_LINES + f""",
d AS (
  SELECT txn_id, borrower_id, txn_date, txn_hour,
    CAST(CASE WHEN coalesce(upper(trim(status)), '') <> 'SUCCESS' THEN 0
              WHEN {_DIRECTION} = 'inflow' THEN abs(CAST(amount AS DECIMAL(18,2)))
              WHEN {_DIRECTION} = 'outflow' THEN -abs(CAST(amount AS DECIMAL(18,2)))
              ELSE 0 END AS DECIMAL(18,2)) AS delta
  FROM latest WHERE txn_date IS NOT NULL AND amount IS NOT NULL)
SELECT txn_id, borrower_id, CAST(txn_date AS DATE) AS txn_date, delta,
  CAST(sum(delta) OVER (PARTITION BY borrower_id ORDER BY txn_date, txn_hour NULLS FIRST, txn_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS balance_after
FROM d
"""

RUNNING_STOCK_SQL = """
WITH m AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY inventory_id ORDER BY inventory_id) AS rn FROM inventory) t
  WHERE rn = 1 AND quantity IS NOT NULL),
d AS (
  SELECT inventory_id, borrower_id, lower(trim(item)) AS item_key, movement_date,
    CASE WHEN upper(trim(movement_type)) = 'PURCHASE_IN' THEN quantity
         WHEN upper(trim(movement_type)) IN ('SALE_OUT', 'ADJUSTMENT_OUT') THEN -quantity ELSE 0.0 END AS delta
  FROM m)
SELECT inventory_id, borrower_id, item_key, movement_date, CAST(delta AS DOUBLE) AS delta,
  CAST(sum(delta) OVER (PARTITION BY borrower_id, item_key ORDER BY movement_date, inventory_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS stock_after
FROM d
"""

STATEMENT_LINE_NUMBERS_SQL = "WITH " + _LATEST_LINES + """,
s AS (
  SELECT txn_id, borrower_id, upper(trim(channel)) AS channel_key,
    CAST(row_number() OVER (PARTITION BY borrower_id, upper(trim(channel))
                            ORDER BY txn_date, txn_hour NULLS FIRST, txn_id) - 1 AS BIGINT) AS seq
  FROM latest WHERE txn_date IS NOT NULL)
SELECT txn_id, borrower_id, channel_key, seq,
  (CASE WHEN channel_key = 'BANK' THEN 'BNK' WHEN channel_key = 'UPI' THEN 'UPI' ELSE channel_key END)
  || '-' || borrower_id || '-'
  || CASE WHEN length(CAST(seq AS VARCHAR)) >= 6 THEN CAST(seq AS VARCHAR) ELSE lpad(CAST(seq AS VARCHAR), 6, '0') END
  AS statement_id
FROM s
"""

BORROWER_BANDS_SQL = "WITH " + _LATEST_LINES + """,
s AS (SELECT borrower_id, count(*) FILTER (WHERE upper(trim(channel)) = 'UPI') / count(*) AS upi FROM latest
      GROUP BY borrower_id)
SELECT b.borrower_id,
  CASE WHEN b.credit_history_months < 12 THEN 'Thin' WHEN b.credit_history_months < 36 THEN 'Moderate'
       ELSE 'Deep' END AS credit_history_band,
  CAST(coalesce(s.upi, 0) AS DOUBLE) AS upi_share,
  CASE WHEN coalesce(s.upi, 0) < 0.25 THEN 'Low' WHEN coalesce(s.upi, 0) < 0.5 THEN 'Medium' ELSE 'High' END
    AS digital_adoption_level
FROM borrowers b LEFT JOIN s ON s.borrower_id = b.borrower_id
"""


def _observation_split_sql() -> str:
    from ledgerlight.operators.transactions import PREPARED_CTE_SQL

    return "WITH " + PREPARED_CTE_SQL + """
SELECT p.txn_id, p.borrower_id, p.txn_date,
  CASE WHEN p.txn_date >= b.application_date - INTERVAL 18 MONTH AND p.txn_date < b.application_date THEN 'observation'
       WHEN p.txn_date >= b.application_date AND p.txn_date < b.application_date + INTERVAL 6 MONTH THEN 'outcome'
       ELSE 'outside' END AS "window"
FROM prepared p JOIN borrowers b ON b.borrower_id = p.borrower_id
"""


OBSERVATION_SPLIT_SQL = _observation_split_sql()
