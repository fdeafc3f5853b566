"""Cash-flow, ledger, loan and feature jobs over the raw tables of one folder.

Each ``run_*`` function takes a session and the folder holding the raw
Parquet tables, and returns the job's result as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.functions.ordered import one_per_rare_key
from ledgerlight.operators import cashflow, features, ledger, loans
from ledgerlight.operators.transactions import prepared_transactions, prepared_transactions_table
from ledgerlight.session import scratch_path, written
from ledgerlight.sources.tables import TableSet
from ledgerlight.streaming.ingest import merge_transactions


def prepared(t: TableSet, as_of=None) -> DataFrame:
    return prepared_transactions(t.transactions, as_of)


def feature_lines(t: TableSet, *extra: str) -> DataFrame:
    """What the features need of the prepared lines, stored because they read it several times."""
    return written(prepared_transactions(t.transactions, extra=extra, single=one_per_rare_key).select(
        "borrower_id", "txn_date", "amount", "direction", "category", "counterparty_id", *extra), "feature-lines")


def monthly(t: TableSet, as_of=None) -> DataFrame:
    return cashflow.monthly_cashflow(prepared(t, as_of))


def loan_position(t: TableSet, as_of=None) -> DataFrame:
    return loans.loan_summary(t.borrowers, t.loans, t.repayments, as_of)


def feature_rows(t: TableSet, as_of=None, lines: DataFrame | None = None) -> DataFrame:
    """The feature table; ``lines`` are the prepared lines up to ``as_of``, if at hand."""
    p = prepared(t, as_of) if lines is None else lines
    return features.feature_table(t.borrowers, p, cashflow.monthly_cashflow(p), loan_position(t, as_of))


def run_prepared_transactions(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return prepared_transactions_table(TableSet(spark, root).transactions, as_of)


def run_monthly_cashflow(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return monthly(TableSet(spark, root), as_of)


def run_daily_cashflow(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return cashflow.daily_cashflow(prepared(TableSet(spark, root), as_of))


def run_loan_summary(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return loan_position(TableSet(spark, root), as_of)


def run_feature_table(spark: SparkSession, root: str, as_of=None, out_path: str | None = None) -> DataFrame:
    """The model feature table, stored for the model jobs."""
    return written(feature_rows(TableSet(spark, root), as_of), "feature-table", out_path)


def run_feature_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Feature catalogue with, per feature, how many borrowers have a non-zero value."""
    table = feature_rows(TableSet(spark, root))
    from ledgerlight import config as C

    coverage = table.select(*[F.count_if(F.col(c) != 0).alias(c) for c in C.FEATURE_COLUMNS])
    long = coverage.select(F.explode(F.map_from_arrays(
        F.array(*[F.lit(c) for c in C.FEATURE_COLUMNS]),
        F.array(*[F.col(c).cast("bigint") for c in C.FEATURE_COLUMNS]))).alias("feature", "borrowers_nonzero"))
    return features.feature_metadata(spark).join(long, "feature", "left").orderBy("position")


def run_growth_and_volatility(spark: SparkSession, root: str) -> DataFrame:
    return cashflow.growth_and_volatility(monthly(TableSet(spark, root)))


def run_late_arrivals(spark: SparkSession, root: str, late_after_days: int = 2) -> DataFrame:
    return cashflow.late_arrivals(TableSet(spark, root).transactions, late_after_days)


def run_approx_distinct_counterparties(spark: SparkSession, root: str) -> DataFrame:
    return cashflow.approx_distinct_counterparties(prepared(TableSet(spark, root)))


def run_approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return cashflow.approx_amount_quantiles(prepared(TableSet(spark, root)))


def run_running_balance(spark: SparkSession, root: str, opening: float = 0.0) -> DataFrame:
    return ledger.running_balance(TableSet(spark, root).transactions, opening)


def run_running_stock(spark: SparkSession, root: str) -> DataFrame:
    return ledger.running_stock(TableSet(spark, root).inventory)


def run_statement_line_numbers(spark: SparkSession, root: str) -> DataFrame:
    return ledger.statement_line_numbers(TableSet(spark, root).transactions)


def run_borrower_bands(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return ledger.borrower_bands(t.borrowers, t.transactions)


def run_observation_split(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return ledger.observation_split(prepared(t), t.borrowers)


def run_net_gst_payable(spark: SparkSession, root: str) -> DataFrame:
    return ledger.net_gst_payable(TableSet(spark, root).gst_records)


def run_emi_schedule(spark: SparkSession, root: str, horizon: str = "2024-12-31") -> DataFrame:
    return loans.emi_schedule(TableSet(spark, root).loans, horizon)


def run_default_label(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return loans.default_label(t.borrowers, t.loans, t.repayments)


def run_repayment_vintages(spark: SparkSession, root: str, as_of: str = "2024-12-31") -> DataFrame:
    """Default curves by the quarter in which loans were disbursed."""
    t = TableSet(spark, root)
    return loans.repayment_vintages(t.loans, t.repayments, as_of)


def run_inflow_spike(spark: SparkSession, root: str) -> DataFrame:
    return cashflow.inflow_spike(monthly(TableSet(spark, root)))


def run_upsert_transactions(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge all statement lines into the stored current table (latest arrival per txn_id).

    Without ``table`` a new one is started.  Merging the same lines again changes nothing.
    """
    lines = TableSet(spark, root).transactions.withColumn("ingested_at", F.col("ingested_at").cast("timestamp"))
    return merge_transactions(spark, table or scratch_path(spark, "current-transactions"), lines)
