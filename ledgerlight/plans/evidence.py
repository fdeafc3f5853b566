"""Evidence and provenance jobs over the raw tables of one folder."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.functions.ordered import one_per_rare_key
from ledgerlight.operators import cashflow, findings, matching, provenance, receivables, scoring
from ledgerlight.operators.transactions import prepared_transactions
from ledgerlight.plans.core import feature_rows, prepared
from ledgerlight.session import cut_lineage, written
from ledgerlight.sources.catalog import demo_borrowers
from ledgerlight.sources.tables import TableSet


class Evidence:
    """Shared intermediate results of the evidence jobs for one folder (each built once, lazily)."""

    def __init__(self, spark: SparkSession, root: str):
        self.t = TableSet(spark, root)

    @cached_property
    def lines(self) -> DataFrame:
        """Prepared statement lines, stored because most checks read them, some twice."""
        return written(prepared_transactions(self.t.transactions, extra=("reference",), single=one_per_rare_key),
                       "prepared-lines")

    @cached_property
    def single_invoices(self) -> DataFrame:
        """Every invoice once, stored because the search for duplicates alone reads it four times."""
        known = self.t.borrowers.select("borrower_id").distinct().withColumn("known", F.lit(True))
        single = matching.single_invoices(self.t.invoices)
        return written(single.join(known, "borrower_id", "left").select(*single.columns, "known"), "single-invoices")

    @cached_property
    def invoices(self) -> DataFrame:
        """The invoices as ``matching.prepared_invoices`` has them."""
        return self.single_invoices.where(F.col("known") & F.col("invoice_date").isNotNull()).drop("known")

    @cached_property
    def bank(self) -> DataFrame:
        return written(matching.bank_match(self.invoices, self.t.transactions, self.lines), "bank-match")

    @cached_property
    def gst(self) -> DataFrame:
        return written(matching.gst_match(self.invoices, self.t.gst_records), "gst-match")

    @cached_property
    def stock(self) -> DataFrame:
        return written(matching.inventory_match(self.invoices, self.t.inventory), "inventory-match")

    @cached_property
    def related(self) -> DataFrame:
        return findings.related_parties(self.t.borrower_vendors)

    @cached_property
    def duplicates(self) -> DataFrame:
        return findings.duplicate_invoices(self.single_invoices)

    @cached_property
    def unsettled(self) -> DataFrame:
        return findings.unsettled_invoices(self.invoices, self.bank)

    @cached_property
    def gst_gaps(self) -> DataFrame:
        return findings.gst_revenue_mismatch(self.invoices, self.t.gst_records)

    @cached_property
    def vendor_flags(self) -> DataFrame:
        return findings.vendor_identity_mismatch(self.invoices, self.t.borrower_vendors)

    @cached_property
    def shortfalls(self) -> DataFrame:
        return findings.inventory_shortfall(self.invoices, self.t.inventory)

    @cached_property
    def spikes(self) -> DataFrame:
        return cashflow.inflow_spike(cashflow.monthly_cashflow(self.lines))

    @cached_property
    def signals(self) -> DataFrame:
        return findings.pre_application_signals(self.lines, self.t.borrowers)

    @cached_property
    def round_trips(self) -> DataFrame:
        return findings.round_trip_transfers(self.lines)

    def alerts(self) -> DataFrame:
        return findings.evidence_alerts(self.t.borrowers, self.duplicates, self.unsettled, self.gst_gaps, self.vendor_flags,
                                        self.shortfalls, self.spikes, self.signals, self.round_trips)

    @cached_property
    def score(self) -> DataFrame:
        return findings.evidence_score(self.t.borrowers, self.invoices, self.bank, self.gst, self.stock,
                                       self.vendor_flags, self.related, self.t.borrower_vendors, self.duplicates,
                                       self.spikes, self.round_trips)

    @cached_property
    def vendor_links(self) -> DataFrame:
        return provenance.vendor_edges(self.invoices, self.t.borrower_vendors, self.related)

    def with_matches(self) -> "Evidence":
        """Compute the three independent matchers concurrently (each is materialised once)."""
        from concurrent.futures import ThreadPoolExecutor

        self.invoices
        with ThreadPoolExecutor(max_workers=3) as pool:
            for future in [pool.submit(getattr, self, name) for name in ("bank", "gst", "stock")]:
                future.result()
        return self

    def edges(self, keep_invoice_id: bool = False) -> DataFrame:
        return provenance.provenance_edges(self.bank, self.gst, self.stock, self.vendor_links, keep_invoice_id)

    def stages(self, period: str = "all") -> DataFrame:
        return provenance.stage_summary(self.edges(keep_invoice_id=True), self.invoices, period)


def run_bank_match(spark: SparkSession, root: str) -> DataFrame:
    return Evidence(spark, root).bank


def run_gst_match(spark: SparkSession, root: str) -> DataFrame:
    return Evidence(spark, root).gst


def run_inventory_match(spark: SparkSession, root: str) -> DataFrame:
    return Evidence(spark, root).stock


def run_related_parties(spark: SparkSession, root: str) -> DataFrame:
    return Evidence(spark, root).related


def run_duplicate_invoices(spark: SparkSession, root: str) -> DataFrame:
    return Evidence(spark, root).duplicates


def run_unsettled_invoices(spark: SparkSession, root: str, as_of: str = "2024-12-31") -> DataFrame:
    e = Evidence(spark, root)
    return findings.unsettled_invoices(e.invoices, e.bank, as_of)


def run_gst_revenue_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return Evidence(spark, root).gst_gaps


def run_vendor_identity_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return Evidence(spark, root).vendor_flags


def run_inventory_shortfall(spark: SparkSession, root: str) -> DataFrame:
    return Evidence(spark, root).shortfalls


def run_pre_application_signals(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return findings.pre_application_signals(prepared(t), t.borrowers)


def run_round_trip_transfers(spark: SparkSession, root: str) -> DataFrame:
    return Evidence(spark, root).round_trips


def run_evidence_score(spark: SparkSession, root: str) -> DataFrame:
    return Evidence(spark, root).with_matches().score


def run_evidence_alerts(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """All evidence findings as alerts, stored as a table."""
    return written(Evidence(spark, root).alerts(), "evidence-alerts", out_path)


def run_demo_borrowers(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """One clean borrower and one for each kind of alert."""
    e = Evidence(spark, root)
    kinds = e.alerts().select("alert_type", "borrower_id").distinct()
    return demo_borrowers(e.t.borrowers, cut_lineage(kinds), n)


def run_receivables_ageing(spark: SparkSession, root: str, as_of: str = "2024-12-31") -> DataFrame:
    """What each customer owes each borrower, by days past due."""
    e = Evidence(spark, root)
    return receivables.receivables_ageing(e.invoices, prepared(e.t), as_of)


def run_provenance_edges(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """The edge table, stored for the graph and the dashboard."""
    return written(Evidence(spark, root).with_matches().edges(), "provenance-edges", out_path)


def run_revenue_claim(spark: SparkSession, root: str, period: str = "all") -> DataFrame:
    e = Evidence(spark, root)
    return provenance.revenue_claim(e.invoices, e.bank, e.gst, period)


def run_stage_summary(spark: SparkSession, root: str, period: str = "all") -> DataFrame:
    return Evidence(spark, root).with_matches().stages(period)


def run_problem_first_invoices(spark: SparkSession, root: str, n: int = 25, period: str = "all") -> DataFrame:
    e = Evidence(spark, root).with_matches()
    return provenance.problem_first_invoices(e.invoices, e.edges(), n, period)


def run_evidence_checks_summary(spark: SparkSession, root: str) -> DataFrame:
    return provenance.evidence_checks_summary(Evidence(spark, root).with_matches().stages())


def run_provenance_graph(spark: SparkSession, root: str, period: str = "all", n: int = 25,
                         invoice_ids: Sequence[str] | None = None) -> DataFrame:
    """Revenue-claim graphs over the given invoices, or else each borrower's ``n`` invoices to look at first."""
    e = Evidence(spark, root).with_matches()
    edges = e.edges()
    claims = provenance.revenue_claim(e.invoices, e.bank, e.gst, period)
    candidates = e.invoices if invoice_ids is None else e.invoices.where(F.col("invoice_id").isin(*invoice_ids))
    selection = cut_lineage(provenance.problem_first_invoices(
        candidates, edges, n if invoice_ids is None else len(invoice_ids), period))
    shown = edges.join(selection.select(F.concat(F.lit("invoice:"), "invoice_id").alias("source_id")), "source_id", "left_semi")
    records = provenance.evidence_records(shown, e.t.transactions, e.t.gst_records, e.t.inventory, e.t.borrower_vendors)
    return provenance.provenance_graph(claims, selection, edges, e.invoices, e.t.borrowers, e.stages(period), records)


def run_manual_review(spark: SparkSession, root: str) -> DataFrame:
    """Borrowers needing review: high PD, weak evidence, or a worse segment under rule-based stress."""
    return manual_review(Evidence(spark, root).with_matches())


def manual_review(e: Evidence) -> DataFrame:
    from ledgerlight.plans.scores import segments

    seg = segments(e.t)
    stress = scoring.closed_form_stress(e.t.score_log, feature_rows(e.t, lines=e.lines), e.t.stress_scenarios)
    worse = scoring.worse_under_stress(stress).withColumn("stress_migration", F.lit(True))
    out = (seg.join(e.score.select("borrower_id", "score"), "borrower_id", "left")
           .join(worse, "borrower_id", "left")
           .select("borrower_id", (F.col("pd") >= 0.35).alias("high_pd"),
                   F.coalesce(F.col("score") < 0.60, F.lit(False)).alias("weak_evidence"),
                   F.coalesce(F.col("stress_migration"), F.lit(False)).alias("stress_migration")))
    return out.withColumn("review", F.col("high_pd") | F.col("weak_evidence") | F.col("stress_migration"))


def run_persist_model_predictions(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """The model_predictions table, stored whole."""
    e = Evidence(spark, root).with_matches()
    table = scoring.persisted_predictions(e.t.score_log, e.t.borrowers, e.score)
    return written(table, "model-predictions", out_path)


def _manual_review_sql() -> str:
    from ledgerlight.operators.findings import EVIDENCE_SCORE_SQL
    from ledgerlight.operators.scoring import CLOSED_FORM_STRESS_SQL, RISK_SEGMENTS_SQL

    order = "CASE WHEN {s} LIKE 'Low%' THEN 0 WHEN {s} LIKE 'Medium%' THEN 1 WHEN {s} LIKE 'High%' THEN 2 END"
    return ("WITH RECURSIVE seg AS (" + RISK_SEGMENTS_SQL + "), ev AS (" + EVIDENCE_SCORE_SQL + "), cf AS ("
            + CLOSED_FORM_STRESS_SQL + f"""),
w AS (SELECT DISTINCT borrower_id FROM cf
      WHERE {order.format(s='stressed_segment')} > {order.format(s='base_segment')}),
x AS (
  SELECT seg.borrower_id, seg.pd >= 0.35 AS high_pd, coalesce(ev.score < 0.60, false) AS weak_evidence,
    w.borrower_id IS NOT NULL AS stress_migration
  FROM seg LEFT JOIN ev ON ev.borrower_id = seg.borrower_id LEFT JOIN w ON w.borrower_id = seg.borrower_id)
SELECT *, high_pd OR weak_evidence OR stress_migration AS review FROM x
""")


# Equivalent DuckDB SQL for the manual-review list.
MANUAL_REVIEW_SQL = _manual_review_sql()
