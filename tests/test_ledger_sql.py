"""Loan, schedule and tax jobs against their equivalent DuckDB SQL on small and odd tables."""

from __future__ import annotations

import pytest

from ledgerlight.operators import ledger, loans
from ledgerlight.plans import core
from tests.compare import assert_matches_sql
from tests.conftest import duck_for


@pytest.mark.parametrize("job, sql, key", [
    (core.run_loan_summary, loans.LOAN_SUMMARY_SQL, ["borrower_id"]),
    (core.run_emi_schedule, loans.EMI_SCHEDULE_SQL, ["loan_id", "instalment_no"]),
    (core.run_net_gst_payable, ledger.NET_GST_PAYABLE_SQL, ["borrower_id", "filing_period"]),
])
def test_matches_reference_sql(spark, folder, job, sql, key):
    assert assert_matches_sql(job(spark, folder), duck_for(folder), sql, key) > 0


@pytest.mark.parametrize("name, key", [
    ("running_balance", ["txn_id"]),
    ("running_stock", ["inventory_id"]),
    ("statement_line_numbers", ["txn_id"]),
    ("borrower_bands", ["borrower_id"]),
    ("observation_split", ["txn_id"]),
    ("default_label", ["borrower_id"]),
])
def test_ledger_jobs_match_equivalent_sql(spark, folder, name, key):
    sql = getattr(ledger, f"{name.upper()}_SQL", None) or getattr(loans, f"{name.upper()}_SQL")
    job = getattr(core, f"run_{name}")
    assert assert_matches_sql(job(spark, folder), duck_for(folder), sql, key) > 0


@pytest.mark.parametrize("name, key", [("list_borrowers", ["position"]), ("dataset_summary", ["table_name", "metric"])])
def test_catalogue_jobs_match_equivalent_sql(spark, folder, name, key):
    from ledgerlight.plans import catalog as plans_catalog
    from ledgerlight.sources import catalog

    sql = getattr(catalog, f"{name.upper()}_SQL")
    assert assert_matches_sql(getattr(plans_catalog, f"run_{name}")(spark, folder), duck_for(folder), sql, key) > 0
