"""Statement-line versions and the normalised transaction table.

Statement lines may be delivered twice or re-sent later with a final status
under the same ``txn_id``.  ``latest_versions`` is the current table (last
arrival wins); ``first_arrivals`` keeps the first delivery.  Both deal the
lines out by ``txn_id`` and then keep one of each.
"""

from __future__ import annotations

from collections.abc import Callable
import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.functions.columns import normalized_direction
from ledgerlight.functions.ordered import one_per_key

TRANSACTION_COLUMNS = (
    "txn_id", "borrower_id", "channel", "txn_date", "txn_hour", "amount", "direction", "txn_type",
    "payment_mode", "counterparty_id", "counterparty_name", "reference", "status", "ingested_at",
)


def _pick_version(lines: DataFrame, columns: tuple[str, ...] | list[str], latest: bool,
                  single: Callable[..., DataFrame] = one_per_key) -> DataFrame:
    cols = [c for c in columns if c != "txn_id"]
    arrival = F.col("ingested_at")
    picked = single(lines.select("txn_id", *dict.fromkeys([*cols, "ingested_at"])), "txn_id",
                    arrival.desc_nulls_last() if latest else arrival.asc_nulls_last())
    # Of an id whose lines all lack their arrival time no version can be chosen.
    return picked.select("txn_id", *[F.when(arrival.isNotNull(), F.col(c)).alias(c) for c in cols])


def latest_versions(lines: DataFrame, columns: tuple[str, ...] | list[str] = TRANSACTION_COLUMNS) -> DataFrame:
    """One row per txn_id: the row with the latest ingested_at (idempotent merge result)."""
    return _pick_version(lines, columns, latest=True)


def first_arrivals(lines: DataFrame, columns: tuple[str, ...] | list[str] = TRANSACTION_COLUMNS,
                   single: Callable[..., DataFrame] = one_per_key) -> DataFrame:
    """One row per txn_id: the row with the earliest ingested_at."""
    return _pick_version(lines, columns, latest=False, single=single)


def merge_latest(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch into the current table: new ids inserted, re-sent ids replaced by the later arrival."""
    cols = current.columns
    return latest_versions(current.unionByName(batch.select(*cols)), cols)


def prepared_transactions(transactions: DataFrame, as_of: dt.date | str | None = None,
                          extra: tuple[str, ...] = (), single: Callable[..., DataFrame] = one_per_key) -> DataFrame:
    """Normalised lines for cash-flow work.

    First arrival per txn_id, null dates/amounts dropped, absolute amounts,
    inflow/outflow direction, lower-case category (not trimmed), optional
    ``txn_date <= as_of`` cut.  Status is kept as given.  ``single`` drops the
    repeated lines; where the result is stored, ``one_per_rare_key`` moves less.
    """
    needed = tuple(dict.fromkeys(("txn_id", "borrower_id", "txn_date", "txn_hour", "amount", "direction", "txn_type",
                                  "counterparty_id", "status", *extra)))
    first = first_arrivals(transactions, needed, single)
    out = first.where(F.col("txn_date").isNotNull() & F.col("amount").isNotNull())
    if as_of is not None:
        out = out.where(F.col("txn_date") <= F.lit(as_of).cast("date"))
    return out.select(
        "txn_id", "borrower_id", F.col("txn_date").cast("date").alias("txn_date"),
        F.abs(F.col("amount").cast("double")).alias("amount"),
        normalized_direction("direction").alias("direction"),
        F.lower(F.col("txn_type")).alias("category"),
        "counterparty_id", "status", "txn_hour", *extra,
    )


PREPARED_COLUMNS = ("txn_id", "borrower_id", "txn_date", "amount", "direction", "category",
                    "counterparty_id", "status")


def prepared_transactions_table(transactions: DataFrame, as_of=None) -> DataFrame:
    """The published column set of the prepared table."""
    return prepared_transactions(transactions, as_of).select(*PREPARED_COLUMNS)


# Equivalent DuckDB SQL for the prepared table; other equivalent queries build on this CTE.
PREPARED_CTE_SQL = """
first_arrival AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at) AS rn FROM transactions) t
  WHERE rn = 1),
prepared AS (
  SELECT txn_id, borrower_id, CAST(txn_date AS DATE) AS txn_date, abs(amount) AS amount,
    CASE WHEN lower(trim(direction)) IN ('credit', 'cr', 'in', 'inflow') THEN 'inflow'
         WHEN lower(trim(direction)) IN ('debit', 'dr', 'out', 'outflow') THEN 'outflow'
         ELSE lower(trim(direction)) END AS direction,
    lower(txn_type) AS category, counterparty_id, status, txn_hour
  FROM first_arrival WHERE txn_date IS NOT NULL AND amount IS NOT NULL)
"""

PREPARED_TRANSACTIONS_SQL = "WITH " + PREPARED_CTE_SQL + """
SELECT txn_id, borrower_id, txn_date, amount, direction, category, counterparty_id, status FROM prepared
"""

LATEST_VERSIONS_SQL = """
SELECT txn_id, borrower_id, channel, txn_date, txn_hour, amount, direction, txn_type, payment_mode,
       counterparty_id, counterparty_name, reference, status, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) AS rn FROM transactions) t
WHERE rn = 1
"""
