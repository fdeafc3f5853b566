"""Spark jobs for small-business cash-flow and credit-risk analytics.

Every operator is a lazy DataFrame -> DataFrame function that runs for all
borrowers in one Spark job.  ``ledgerlight.plans`` wires the operators to the
ten raw tables (borrowers, transactions, invoices, gst_records, inventory,
borrower_vendors, loans, repayments, score_log, stress_scenarios).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
