"""Evidence jobs against their equivalent DuckDB SQL on small and odd tables."""

from __future__ import annotations

import pytest

from ledgerlight.operators import findings, matching
from ledgerlight.plans import evidence
from tests.compare import assert_matches_sql
from tests.conftest import duck_for
from tests.conftest import data_folder

CASES = [
    ("related_parties", findings.RELATED_PARTIES_SQL, ["borrower_id", "vendor_id"]),
    ("duplicate_invoices", findings.DUPLICATE_INVOICES_SQL, ["invoice_id_a", "invoice_id_b"]),
    ("round_trip_transfers", findings.ROUND_TRIP_TRANSFERS_SQL, ["out_txn_id", "in_txn_id"]),
    ("pre_application_signals", findings.PRE_APPLICATION_SIGNALS_SQL, ["txn_id"]),
    ("gst_revenue_mismatch", findings.GST_REVENUE_MISMATCH_SQL, ["borrower_id", "month"]),
    ("inventory_shortfall", findings.INVENTORY_SHORTFALL_SQL, ["invoice_id"]),
    ("vendor_identity_mismatch", findings.VENDOR_IDENTITY_MISMATCH_SQL, ["invoice_id"]),
    ("gst_match", matching.GST_MATCH_SQL, ["invoice_id"]),
]


@pytest.mark.parametrize("name, sql, key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, sql, key):
    job = getattr(evidence, f"run_{name}")
    assert_matches_sql(job(spark, folder), duck_for(folder), sql, key)


@pytest.mark.parametrize("name", ["bank_match", "inventory_match"])
def test_rule_matchers_match_sequential_greedy_sql(spark, folder, name):
    sql = getattr(matching, f"{name.upper()}_SQL")
    assert_matches_sql(getattr(evidence, f"run_{name}")(spark, folder), duck_for(folder), sql, ["invoice_id"])


DEPENDENTS = [
    ("provenance_edges", ["edge_id"]),
    ("stage_summary", ["borrower_id", "stage", "match_status"]),
    ("evidence_checks_summary", ["borrower_id"]),
    ("problem_first_invoices", ["borrower_id", "position"]),
    ("revenue_claim", ["claim_id"]),
    ("unsettled_invoices", ["invoice_id"]),
]


@pytest.mark.parametrize("name, key", [("evidence_score", ["borrower_id"]),
                                       ("evidence_alerts", ["borrower_id", "alert_type", "related_ids"])])
def test_evidence_rollups_match_equivalent_sql(spark, folder, name, key):
    sql = getattr(findings, f"{name.upper()}_SQL")
    assert_matches_sql(getattr(evidence, f"run_{name}")(spark, folder), duck_for(folder), sql, key)


def test_review_and_predictions_match_equivalent_sql(spark, folder):
    from ledgerlight.operators import scoring

    con = duck_for(folder)
    assert_matches_sql(evidence.run_manual_review(spark, folder), con, evidence.MANUAL_REVIEW_SQL, ["borrower_id"])
    assert_matches_sql(evidence.run_persist_model_predictions(spark, folder), con,
                       scoring.PERSIST_MODEL_PREDICTIONS_SQL, ["borrower_id", "model_name"])


def test_provenance_graph_is_consistent(spark):
    from pyspark.sql import functions as F

    from tests.conftest import data_folder

    folder = data_folder("sf0.001")
    graph = evidence.run_provenance_graph(spark, folder)
    nodes = graph.where("element = 'node'").select("borrower_id", "id")
    edges = graph.where("element = 'edge'")
    dangling = (edges.select("borrower_id", F.col("source").alias("id"))
                .union(edges.select("borrower_id", F.col("target").alias("id")))
                .join(nodes, ["borrower_id", "id"], "left_anti"))
    assert dangling.count() == 0
    selected = {r.borrower_id: r["n"] for r in evidence.run_problem_first_invoices(spark, folder)
                .groupBy("borrower_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    shown = {r.borrower_id: r["n"] for r in graph.where("element = 'node' AND node_type = 'invoice'")
             .groupBy("borrower_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert selected == shown
    assert graph.where("element = 'note'").count() == len(selected)
    assert graph.where("element = 'stage'").count() > 0


def test_checks_share_the_stored_lines(spark):
    found = evidence.Evidence(spark, data_folder("sf0.001"))
    for table in (found.spikes, found.signals, found.round_trips):
        assert not any("transactions.parquet" in file for file in table.inputFiles())
