"""Loan book jobs: debt position, instalment schedule, default outcome."""

from __future__ import annotations

from collections.abc import Sequence
import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlight.functions.columns import money, upper_trim


def loan_summary(borrowers: DataFrame, loans: DataFrame, repayments: DataFrame,
                 as_of: dt.date | str | None = None) -> DataFrame:
    """Per borrower: EMI of loans still outstanding, outstanding principal, missed instalments, worst DPD."""
    reps = repayments.select("repayment_id", "loan_id", "due_date", "paid_amount", "days_past_due", "status")
    book = loans.select("loan_id", "borrower_id", "disbursal_date", "principal", "emi")
    if as_of is not None:
        # Repeated rows of one id are identical copies, so the cut can run before the dedupe and reach the scan.
        cut = F.lit(as_of).cast("date")
        reps = reps.where(F.col("due_date") <= cut)
        book = book.where(F.col("disbursal_date") <= cut)
    return _positions(borrowers.select("borrower_id").distinct(), book.dropDuplicates(["loan_id"]),
                      reps.dropDuplicates(["repayment_id"]))


def loan_history(borrowers: DataFrame, loans: DataFrame, repayments: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """``loan_summary`` as of each of several dates, with the column as_of."""
    every = F.array(*[F.lit(d) for d in dates])
    reps = (repayments.select("repayment_id", "loan_id", "due_date", "paid_amount", "days_past_due", "status")
            .dropDuplicates(["repayment_id"])
            .withColumn("as_of", F.explode(F.filter(every, lambda d: d >= F.col("due_date")))))
    book = (loans.select("loan_id", "borrower_id", "disbursal_date", "principal", "emi").dropDuplicates(["loan_id"])
            .withColumn("as_of", F.explode(F.filter(every, lambda d: d >= F.col("disbursal_date")))))
    ids = borrowers.select("borrower_id").distinct().withColumn("as_of", F.explode(every))
    return _positions(ids, book, reps, ["as_of"])


def _positions(ids: DataFrame, book: DataFrame, reps: DataFrame, dates: Sequence[str] = ()) -> DataFrame:
    keys = ["borrower_id", *dates]
    per_loan_reps = reps.groupBy("loan_id", *dates).agg(
        F.sum(money("paid_amount")).alias("paid"),
        F.count_if(upper_trim("status") == "MISSED").alias("missed"),
        F.max(F.coalesce(F.col("days_past_due"), F.lit(0.0))).alias("max_dpd"),
    )
    per_loan = book.join(per_loan_reps, ["loan_id", *dates], "left").select(
        *keys, F.col("emi").cast("double").alias("emi"),
        F.greatest(money("principal") - F.coalesce(F.col("paid"), F.lit(0)), F.lit(0)).alias("outstanding"),
        F.coalesce(F.col("missed"), F.lit(0)).alias("missed"),
        F.coalesce(F.col("max_dpd"), F.lit(0.0)).alias("max_dpd"),
    )
    per_borrower = per_loan.groupBy(*keys).agg(
        F.sum(F.when(F.col("outstanding") > 0, F.col("emi")).otherwise(F.lit(0.0))).alias("monthly_emi"),
        F.sum("outstanding").alias("outstanding_balance"),
        F.sum("missed").alias("missed_payments"),
        F.max("max_dpd").alias("max_dpd"),
    )
    return ids.join(per_borrower, keys, "left").select(
        *keys,
        F.coalesce(F.col("monthly_emi"), F.lit(0.0)).cast("double").alias("monthly_emi"),
        F.coalesce(F.col("outstanding_balance").cast("double"), F.lit(0.0)).alias("outstanding_balance"),
        F.coalesce(F.col("missed_payments"), F.lit(0)).cast("bigint").alias("missed_payments"),
        F.coalesce(F.col("max_dpd"), F.lit(0.0)).cast("double").alias("max_dpd"),
    )


def emi_schedule(loans: DataFrame, horizon: dt.date | str = "2024-12-31") -> DataFrame:
    """Instalment k = 1..tenure due k calendar months after disbursal (month-end clamped), up to ``horizon``."""
    book = loans.select("loan_id", "borrower_id", "disbursal_date", "tenure_months", "emi").dropDuplicates(["loan_id"])
    book = book.where(F.col("tenure_months") > 0)
    expanded = book.select("loan_id", "borrower_id", "disbursal_date", "emi",
                           F.explode(F.sequence(F.lit(1), F.col("tenure_months"))).alias("instalment_no"))
    due = F.add_months(F.col("disbursal_date"), F.col("instalment_no"))
    return (expanded.withColumn("due_date", due)
            .where(F.col("due_date") <= F.lit(horizon).cast("date"))
            .select("loan_id", "borrower_id", F.col("instalment_no").cast("int").alias("instalment_no"),
                    "due_date", F.col("emi").cast("double").alias("emi")))


def default_label(borrowers: DataFrame, loans: DataFrame, repayments: DataFrame,
                  outcome_months: int = 6, min_run: int = 2) -> DataFrame:
    """Longest run of consecutive missed instalments on the application loan in the outcome window.

    The window (application_date, application_date + 6 months] is contiguous in
    due-date order, so runs are found among in-window instalments with the
    gaps-and-islands trick (row number minus row number among misses).
    """
    apps = (loans.where(F.col("is_application_loan").cast("int") == 1)
            .select("loan_id", "borrower_id").dropDuplicates(["loan_id"]))
    starts = borrowers.select("borrower_id", "application_date")
    reps = (repayments.select("repayment_id", "loan_id", "due_date", "status").dropDuplicates(["repayment_id"])
            .join(apps, "loan_id").join(starts, "borrower_id"))
    window_rows = reps.where((F.col("due_date") > F.col("application_date"))
                             & (F.col("due_date") <= F.add_months("application_date", outcome_months)))
    order = [F.col("due_date"), F.col("repayment_id")]
    all_rank = F.row_number().over(Window.partitionBy("loan_id").orderBy(*order))
    staged = window_rows.withColumn("_rn", all_rank).withColumn("_missed", upper_trim("status") == "MISSED")
    misses = staged.where("_missed").withColumn(
        "_island", F.col("_rn") - F.row_number().over(Window.partitionBy("loan_id").orderBy(*order)))
    runs = misses.groupBy("borrower_id", "loan_id", "_island").agg(F.count(F.lit(1)).alias("_len"))
    longest = runs.groupBy("borrower_id").agg(F.max("_len").alias("_longest"))
    out = borrowers.select("borrower_id").distinct().join(longest, "borrower_id", "left")
    run = F.coalesce(F.col("_longest"), F.lit(0)).cast("int")
    return out.select("borrower_id", run.alias("longest_missed_run"),
                      F.when(run >= min_run, 1).otherwise(0).cast("int").alias("default_label"))


def repayment_vintages(loans: DataFrame, repayments: DataFrame, as_of: dt.date | str = "2024-12-31") -> DataFrame:
    """Share of each quarter's loans that had defaulted by each month on book.

    A loan defaults with the second of two adjacent missed instalments.  Loans
    count for a month only once they are that old at ``as_of``.
    """
    cut = F.lit(as_of).cast("date")

    def months(start: str, end: Column | str) -> Column:
        end = F.col(end) if isinstance(end, str) else end
        return 12 * (F.year(end) - F.year(start)) + F.month(end) - F.month(start)

    book = (loans.select("loan_id", "disbursal_date").where(F.col("disbursal_date") <= cut).dropDuplicates(["loan_id"]))
    missed = upper_trim("status") == "MISSED"
    by_due = Window.partitionBy("loan_id").orderBy("due_date", "repayment_id")
    second = (repayments.select("repayment_id", "loan_id", "due_date", "status").where(F.col("due_date") <= cut)
              .dropDuplicates(["repayment_id"]).withColumn("_again", missed & F.lag(missed).over(by_due))
              .where("_again").groupBy("loan_id").agg(F.min("due_date").alias("defaulted_on")))
    # Loans of one quarter, age and default month are counted before any month on book is spelt out.
    counted = (book.join(second, "loan_id", "left")
               .groupBy(F.trunc("disbursal_date", "quarter").alias("cohort"), months("disbursal_date", cut).alias("age"),
                        months("disbursal_date", "defaulted_on").alias("default_month")).agg(F.count("*").alias("n"))
               .where("age > 0").withColumn("months_on_book", F.explode(F.sequence(F.lit(1), F.col("age")))))
    defaulted = F.coalesce(F.sum(F.when(F.col("default_month") <= F.col("months_on_book"), F.col("n"))), F.lit(0))
    return counted.groupBy("cohort", "months_on_book").agg(
        F.sum("n").alias("loans"), defaulted.alias("defaulted"), (defaulted / F.sum("n")).alias("default_share"))


REPAYMENT_VINTAGES_SQL = """
WITH r AS (SELECT DISTINCT repayment_id, loan_id, due_date, upper(trim(status)) = 'MISSED' AS missed FROM repayments
           WHERE due_date <= DATE '2024-12-31'),
p AS (SELECT loan_id, due_date, missed AND lag(missed) OVER (PARTITION BY loan_id ORDER BY due_date, repayment_id) AS again FROM r),
d AS (SELECT loan_id, min(due_date) AS defaulted_on FROM p WHERE again GROUP BY loan_id),
l AS (SELECT loan_id, min(disbursal_date) AS disbursal_date FROM loans WHERE disbursal_date <= DATE '2024-12-31' GROUP BY loan_id),
b AS (SELECT CAST(date_trunc('quarter', disbursal_date) AS DATE) AS cohort,
             date_diff('month', disbursal_date, DATE '2024-12-31') AS age,
             date_diff('month', disbursal_date, defaulted_on) AS default_month
      FROM l LEFT JOIN d USING (loan_id)),
k AS (SELECT *, unnest(generate_series(1, age)) AS months_on_book FROM b WHERE age > 0)
SELECT cohort, CAST(months_on_book AS INTEGER) AS months_on_book, count(*) AS loans,
       count(*) FILTER (WHERE default_month <= months_on_book) AS defaulted,
       count(*) FILTER (WHERE default_month <= months_on_book) / count(*) AS default_share
FROM k GROUP BY cohort, months_on_book
"""

# Equivalent DuckDB SQL for the loan position and the instalment schedule.
LOAN_SUMMARY_SQL = """
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY repayment_id ORDER BY repayment_id) AS rn
                          FROM repayments) t WHERE rn = 1),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY loan_id) AS rn FROM loans) t
      WHERE rn = 1),
pl AS (SELECT loan_id, sum(CAST(paid_amount AS DECIMAL(18,2))) AS paid,
              count(*) FILTER (WHERE upper(trim(status)) = 'MISSED') AS missed,
              max(coalesce(days_past_due, 0)) AS max_dpd
       FROM r GROUP BY loan_id),
x AS (SELECT l.borrower_id, l.emi,
             greatest(CAST(l.principal AS DECIMAL(18,2)) - coalesce(pl.paid, 0), 0) AS outstanding,
             coalesce(pl.missed, 0) AS missed, coalesce(pl.max_dpd, 0) AS max_dpd
      FROM l LEFT JOIN pl ON pl.loan_id = l.loan_id),
b AS (SELECT borrower_id, sum(CASE WHEN outstanding > 0 THEN emi ELSE 0 END) AS monthly_emi,
             sum(outstanding) AS outstanding_balance, sum(missed) AS missed_payments, max(max_dpd) AS max_dpd
      FROM x GROUP BY borrower_id)
SELECT d.borrower_id, CAST(coalesce(b.monthly_emi, 0) AS DOUBLE) AS monthly_emi,
       CAST(coalesce(b.outstanding_balance, 0) AS DOUBLE) AS outstanding_balance,
       CAST(coalesce(b.missed_payments, 0) AS BIGINT) AS missed_payments,
       CAST(coalesce(b.max_dpd, 0) AS DOUBLE) AS max_dpd
FROM (SELECT DISTINCT borrower_id FROM borrowers) d LEFT JOIN b ON b.borrower_id = d.borrower_id
"""

EMI_SCHEDULE_SQL = """
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY loan_id) AS rn FROM loans) t
           WHERE rn = 1 AND tenure_months > 0),
e AS (SELECT loan_id, borrower_id, emi, disbursal_date, CAST(unnest(generate_series(1, tenure_months)) AS INTEGER) AS k
      FROM l),
d AS (SELECT loan_id, borrower_id, k, CAST(disbursal_date + to_months(k) AS DATE) AS due_date, emi FROM e)
SELECT loan_id, borrower_id, k AS instalment_no, due_date, CAST(emi AS DOUBLE) AS emi
FROM d WHERE due_date <= DATE '2024-12-31'
"""

DEFAULT_LABEL_SQL = """
WITH apps AS (SELECT DISTINCT loan_id, borrower_id FROM loans WHERE is_application_loan = 1),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY repayment_id ORDER BY repayment_id) AS rn
                     FROM repayments) t WHERE rn = 1),
w AS (
  SELECT r.repayment_id, r.loan_id, a.borrower_id, r.due_date, upper(trim(r.status)) = 'MISSED' AS missed
  FROM r JOIN apps a ON a.loan_id = r.loan_id JOIN borrowers b ON b.borrower_id = a.borrower_id
  WHERE r.due_date > b.application_date AND r.due_date <= b.application_date + INTERVAL 6 MONTH),
g AS (
  SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY due_date, repayment_id)
            - row_number() OVER (PARTITION BY loan_id, missed ORDER BY due_date, repayment_id) AS island
  FROM w),
runs AS (SELECT borrower_id, loan_id, island, count(*) AS len FROM g WHERE missed GROUP BY 1, 2, 3),
lg AS (SELECT borrower_id, max(len) AS m FROM runs GROUP BY 1)
SELECT b.borrower_id, CAST(coalesce(lg.m, 0) AS INTEGER) AS longest_missed_run,
  CAST(CASE WHEN coalesce(lg.m, 0) >= 2 THEN 1 ELSE 0 END AS INTEGER) AS default_label
FROM (SELECT DISTINCT borrower_id FROM borrowers) b LEFT JOIN lg ON lg.borrower_id = b.borrower_id
"""
