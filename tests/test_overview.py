"""Explanations against plain Python, the graph's evidence records, and an overview that repeats other jobs' values."""

from __future__ import annotations

import json

import pytest

from ledgerlight.plans import evidence, models, scores
from tests.conftest import data_folder


@pytest.fixture(scope="module")
def bundle(spark):
    return models.ModelBundle(spark, data_folder("sf0.001"))


def test_explanations(spark, bundle):
    auc = {name: bundle.test_auc(name).first()["roc_auc"] for name in models.MODEL_NAMES}
    serving = models.serving_trained_model(bundle)
    assert serving == min(auc, key=lambda name: (-auc[name], name))

    parts = {}
    for r in models._contributions(bundle, serving).collect():
        if r.contribution:
            parts.setdefault(r.borrower_id, []).append(r)
    reasons, drivers = set(), set()
    for borrower, rows in parts.items():
        rows.sort(key=lambda r: (-abs(r.contribution), r.feature))
        drivers |= {(borrower, i, r.feature, "Risk Driver" if r.contribution > 0 else "Risk Mitigator") for i, r in enumerate(rows[:5], 1)}
        for sign, polarity, verb in ((1, "Risk Driver", "Increased"), (-1, "Risk Mitigator", "Decreased")):
            own = [r for r in rows if r.contribution * sign > 0][:3]
            reasons |= {(borrower, polarity, i, f"{verb} risk due to {r.feature} (value: ") for i, r in enumerate(own, 1)}
    args = (spark, bundle.t.root)
    assert drivers == {(r.borrower_id, r.rank, r.feature, r.direction) for r in models.run_top_drivers(*args, bundle=bundle).collect()}
    got = models.run_local_explanations(*args, bundle=bundle).collect()
    assert reasons == {(r.borrower_id, r.polarity, r.position, r.reason_text[:r.reason_text.index("(value: ") + 8]) for r in got}


def test_graph_nodes_carry_their_record(spark):
    folder = data_folder("sf0.001")
    e = evidence.Evidence(spark, folder)
    chosen = [r.invoice_id for r in e.bank.where("evidence_id is not null").orderBy("invoice_id").limit(3).collect()]
    graph = evidence.run_provenance_graph(spark, folder, invoice_ids=chosen).collect()
    assert {r.id for r in graph if r.node_type == "invoice"} == {f"invoice:{i}" for i in chosen}
    keys = {"bank_transaction": "txn_id", "gst_record": "gst_record_id", "inventory_movement": "inventory_id"}
    found = [r for r in graph if r.node_type in keys]
    assert sum(r.node_type == "bank_transaction" for r in found) == 3
    for r in found:
        assert json.loads(r.attributes)[keys[r.node_type]] == r.id.split(":", 1)[1]
