"""What customers still owe, after their payments are applied to their oldest invoices first."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.functions.columns import MONEY, money, upper_trim, zero_money
from ledgerlight.functions.ordered import running_total
from ledgerlight.operators.transactions import PREPARED_CTE_SQL

# Unpaid sums by days past due: column and the last day that it holds.
AGE_BANDS = (("not_due", 0), ("due_1_30", 30), ("due_31_60", 60), ("due_61_90", 90), ("due_over_90", None))


def receivables_ageing(invoices: DataFrame, prepared: DataFrame, as_of: dt.date | str = "2024-12-31",
                       payment_terms_days: int = 30) -> DataFrame:
    """Per borrower and customer: invoiced, received, unpaid by days past due, and money not applied to any invoice.

    An invoice is unpaid as far as the running total of the customer's
    invoices, in order of date and id, exceeds all it has paid.  The running
    total is distributed, so one customer may hold most invoices.
    """
    cut = F.lit(as_of).cast("date")
    key = ["borrower_id", "counterparty_id"]
    owed = (invoices.where((F.col("invoice_type") == "sales") & F.col("counterparty_id").isNotNull()
                           & (F.col("total_amount") > 0) & (F.col("invoice_date") <= cut))
            .select(*key, "invoice_id", "invoice_date", money("total_amount").alias("total"),
                    F.coalesce("due_date", F.date_add("invoice_date", payment_terms_days)).alias("due_date")))
    paid = (prepared.where((F.col("direction") == "inflow") & (F.coalesce(upper_trim("status"), F.lit("")) != "BOUNCED")
                           & (F.col("txn_date") <= cut))
            .groupBy(*key).agg(F.sum(money("amount")).alias("received")))
    ordered = running_total(owed, key, [F.col("invoice_date"), F.col("invoice_id")], "total", "so_far")
    received = F.coalesce("received", zero_money())
    unpaid = F.least(F.col("total"), F.greatest(F.col("so_far") - received, zero_money()))
    days = F.datediff(cut, F.col("due_date"))
    sums, after = [], None
    for name, last in AGE_BANDS:
        within = F.lit(True) if last is None else days <= last
        within = within if after is None else within & (days > after)
        sums.append(F.sum(F.when(within, unpaid).otherwise(zero_money())).cast(MONEY).alias(name))
        after = last
    aged = (ordered.join(paid, key, "left").groupBy(*key)
            .agg(F.sum("total").cast(MONEY).alias("invoiced"), F.max(received).cast(MONEY).alias("received"), *sums))
    return aged.select("*", F.greatest(F.col("received") - F.col("invoiced"), zero_money()).cast(MONEY).alias("unapplied"))


# Equivalent DuckDB SQL at the default date.
RECEIVABLES_AGEING_SQL = "WITH " + PREPARED_CTE_SQL + """,
i AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY invoice_id) AS copy FROM invoices) t
  WHERE copy = 1 AND borrower_id IN (SELECT borrower_id FROM borrowers) AND counterparty_id IS NOT NULL
    AND lower(trim(invoice_type)) IN ('sale', 'sales') AND total_amount > 0 AND invoice_date <= DATE '2024-12-31'),
o AS (
  SELECT borrower_id, counterparty_id, CAST(total_amount AS DECIMAL(18,2)) AS total,
    DATE '2024-12-31' - coalesce(due_date, invoice_date + 30) AS days,
    sum(CAST(total_amount AS DECIMAL(18,2))) OVER (PARTITION BY borrower_id, counterparty_id
                                                   ORDER BY invoice_date, invoice_id) AS so_far
  FROM i),
r AS (
  SELECT borrower_id, counterparty_id, sum(CAST(amount AS DECIMAL(18,2))) AS received FROM prepared
  WHERE direction = 'inflow' AND coalesce(upper(trim(status)), '') <> 'BOUNCED' AND txn_date <= DATE '2024-12-31'
  GROUP BY borrower_id, counterparty_id),
u AS (
  SELECT o.*, coalesce(received, 0) AS received, least(total, greatest(so_far - coalesce(received, 0), 0)) AS unpaid
  FROM o LEFT JOIN r USING (borrower_id, counterparty_id))
SELECT borrower_id, counterparty_id, sum(total) AS invoiced, max(received) AS received,
  coalesce(sum(unpaid) FILTER (WHERE days <= 0), 0) AS not_due,
  coalesce(sum(unpaid) FILTER (WHERE days BETWEEN 1 AND 30), 0) AS due_1_30,
  coalesce(sum(unpaid) FILTER (WHERE days BETWEEN 31 AND 60), 0) AS due_31_60,
  coalesce(sum(unpaid) FILTER (WHERE days BETWEEN 61 AND 90), 0) AS due_61_90,
  coalesce(sum(unpaid) FILTER (WHERE days > 90), 0) AS due_over_90,
  greatest(max(received) - sum(total), 0) AS unapplied
FROM u GROUP BY borrower_id, counterparty_id
"""
