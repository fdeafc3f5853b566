"""Receivables and repayment vintages against SQL, on clean and on odd tables."""

from __future__ import annotations

from ledgerlight.operators.loans import REPAYMENT_VINTAGES_SQL
from ledgerlight.operators.receivables import AGE_BANDS, RECEIVABLES_AGEING_SQL
from ledgerlight.plans import core, evidence
from tests.compare import assert_matches_sql
from tests.conftest import duck_for


def test_receivables_ageing(spark, folder):
    result = evidence.run_receivables_ageing(spark, folder)
    assert assert_matches_sql(result, duck_for(folder), RECEIVABLES_AGEING_SQL, ["borrower_id", "counterparty_id"]) > 0
    for r in result.collect():  # every rupee is either applied to an invoice or not
        assert r.invoiced + r.unapplied == r.received + sum(r[name] for name, _ in AGE_BANDS)


def test_repayment_vintages(spark, folder):
    result = core.run_repayment_vintages(spark, folder)
    assert assert_matches_sql(result, duck_for(folder), REPAYMENT_VINTAGES_SQL, ["cohort", "months_on_book"]) > 0
