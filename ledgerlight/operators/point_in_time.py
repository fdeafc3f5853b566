"""What a lender could know about a borrower on its application date.

Every record is cut at its own borrower's date, both by when it happened and by
when it became known, so features built from the rest hold nothing of the
future.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def known_lines(prepared: DataFrame, borrowers: DataFrame, observation_months: int = 18) -> DataFrame:
    """Statement lines (with their first ``ingested_at``) of the months before the application that had arrived by then."""
    applied = F.col("application_date")
    return (prepared.join(borrowers.select("borrower_id", "application_date"), "borrower_id")
            .where((F.col("txn_date") >= F.add_months(applied, -observation_months)) & (F.col("txn_date") < applied)
                   & (F.to_date("ingested_at") < applied))
            .drop("application_date", "ingested_at"))


def known_loans(loans: DataFrame, repayments: DataFrame, borrowers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Loans disbursed before the application and their instalments due before it, without those paid only later."""
    applied = F.col("application_date")
    book = (loans.dropDuplicates(["loan_id"]).join(borrowers.select("borrower_id", "application_date"), "borrower_id")
            .where(F.col("disbursal_date") < applied))
    due = (repayments.join(book.select("loan_id", "application_date"), "loan_id")
           .where((F.col("due_date") < applied) & (F.col("paid_date").isNull() | (F.col("paid_date") < applied))))
    return book.drop("application_date"), due.drop("application_date")
