"""Steps that many jobs share: they must not copy or join more rows than they need."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlight.functions.columns import ratio_band, ratio_band_neighbours
from ledgerlight.functions.ordered import one_per_key, one_per_rare_key
from ledgerlight.operators import cashflow, findings, matching
from ledgerlight.operators.transactions import first_arrivals, latest_versions
from ledgerlight.plans.evidence import Evidence
from tests.conftest import data_folder

LINES = "txn_id string, borrower_id string, txn_date date, amount double, direction string, category string, counterparty_id string, status string"


def lines_of(spark, rows):
    return spark.createDataFrame([(f"t{i}", "b", dt.date.fromisoformat(day), amount, direction, "sales", party, "SUCCESS")
                                  for i, (day, amount, direction, party) in enumerate(rows)], LINES)


def test_empty_periods_are_filled_without_a_join(spark):
    lines = lines_of(spark, [("2024-01-30", 5.0, "inflow", "p"), ("2024-04-02", 2.0, "outflow", "p")])
    table = cashflow.monthly_cashflow(lines)
    assert [(r.month.month, r.net_cashflow) for r in table.orderBy("month").collect()] == [
        (1, Decimal(5)), (2, Decimal(0)), (3, Decimal(0)), (4, Decimal(-2))]
    assert cashflow.daily_cashflow(lines).count() == 64
    assert "Join" not in table._jdf.queryExecution().executedPlan().toString()


def test_close_values_share_one_of_at_most_two_bands(spark):
    values = spark.range(1, 3000).select((F.col("id") * 0.37).alias("a"))
    pairs = values.select("a", F.explode(F.array(*[F.col("a") * f for f in (0.98, 0.99, 1.0, 1.01, 1 / 0.98)])).alias("b"))
    bands = ratio_band_neighbours("a", 0.02)
    assert pairs.where(~F.array_contains(bands, ratio_band("b", 0.02))).isEmpty()
    assert values.agg(F.avg(F.size(bands))).first()[0] < 1.6 and values.agg(F.max(F.size(bands))).first()[0] == 2


def test_round_trips_at_the_edges_of_the_window(spark):
    rows = [(str(dt.date(2024, 1, 1) + dt.timedelta(days=day)), 100.0 + day, "outflow", f"p{day}") for day in range(60)]
    back = [(str(dt.date.fromisoformat(day) + dt.timedelta(days=after)), amount, "inflow", party)
            for day, amount, _, party in rows for after in (-1, 0, 14, 15)]
    found = findings.round_trip_transfers(lines_of(spark, rows + back))
    assert {(r.days_apart, r["count"]) for r in found.groupBy("days_apart").count().collect()} == {(0, 60), (14, 60)}


def test_matches_are_stored_as_tables(spark):
    assert Evidence(spark, data_folder("sf0.001")).gst.inputFiles()


def test_repeated_rows_are_dealt_out_before_they_are_sorted(spark):
    """Sorting whole input files to find repeated rows would spill to disk."""
    lines = spark.createDataFrame([("t1", "b", 2), ("t1", "a", 1), ("t2", "c", 3), (None, "d", 4)],
                                  "txn_id string, status string, ingested_at int")
    first = first_arrivals(lines, ("txn_id", "status"))
    assert {tuple(r) for r in first.collect()} == {("t1", "a"), ("t2", "c"), (None, "d")}
    assert {tuple(r) for r in latest_versions(lines, ("txn_id", "status")).collect()} == {("t1", "b"), ("t2", "c"), (None, "d")}
    for found in (first_arrivals(lines, ("txn_id", "status")), one_per_key(lines, "txn_id")):
        steps = found._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning")
        assert len(steps) == 2 and "Sort" in steps[0] and "Sort" not in steps[1]


def test_only_repeated_rows_are_moved(spark):
    """Ids of records seldom repeat, so most rows stay where they are; with many repeats all are dealt out."""
    rows = [("t1", "b", 2), ("t1", "a", 1), ("t2", "c", 3), ("t3", "e", None), (None, "d", 4), (None, "f", 5)]
    lines = spark.createDataFrame(rows, "txn_id string, status string, ingested_at int")
    want = {("t1", "a", 1), ("t2", "c", 3), ("t3", "e", None), (None, "d", 4)}
    few, many = (one_per_rare_key(lines, "txn_id", F.col("ingested_at"), most=most) for most in (2, 1))
    assert {tuple(r) for r in few.collect()} == {tuple(r) for r in many.collect()} == want
    assert [df._jdf.queryExecution().sparkPlan().toString().count("LeftAnti") for df in (few, many)] == [1, 0]


def test_payments_without_reference(spark):
    """Blank references quote an invoice only if its number is blank as well."""
    day = dt.date(2024, 3, 1)
    columns = ("invoice_id string, borrower_id string, invoice_type string, invoice_number string, counterparty_id string,"
               "invoice_date date, total_amount double")
    invoices = [("i1", "b", "sales", "N1", "p", day, 100.0), ("i2", "b", "sales", "N2", "p", day, 500.0)]
    lines = spark.createDataFrame(
        [("t1", "b", day + dt.timedelta(90), 100.0, "inflow", "p", "OK", ""), ("t2", "b", day, 500.0, "inflow", "q", "OK", "N2"),
         ("t3", "b", day + dt.timedelta(91), 100.0, "inflow", "p", "OK", "")],
        "txn_id string, borrower_id string, txn_date date, amount double, direction string, counterparty_id string,"
        "status string, reference string")

    def found(rows):
        return {(r.invoice_id, r.evidence_id, r.match_method) for r in
                matching.bank_match(spark.createDataFrame(rows, columns), lines, lines).collect()}

    assert found(invoices) == {("i1", "t1", "rule_based"), ("i2", "t2", "direct_reference")}
    blank = ("i3", "b", "sales", "", None, day, 100.0)
    assert ("i3", "t1", "direct_reference") in found([*invoices, blank])


def test_filings_are_matched_where_the_join_puts_them(spark):
    """Beside the removal of repeated filings, invoices and filings are moved once each."""
    day = dt.date(2024, 3, 1)
    invoices = spark.createDataFrame(
        [("i1", "b", "sales", "N1", day, 100.0), ("i2", "b", "sales", "N1", day, 103.0), ("i3", "b", "purchase", "N1", day, 9.0)],
        "invoice_id string, borrower_id string, invoice_type string, invoice_number string, invoice_date date, amount double")
    filings = spark.createDataFrame(
        [(g, "b", "N1", value, "outward", "2024-04-01", "2024-03") for g, value in (("g1", 103.0), ("g2", 100.0), ("g3", 100.0))],
        "gst_record_id string, borrower_id string, invoice_number string, taxable_value double, direction string,"
        "filing_date string, filing_period string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = matching.gst_match(invoices, filings)
        assert {(r.invoice_id, r.evidence_id, r.match_status) for r in found.collect()} == {
            ("i1", "g2", "reconciled"), ("i2", "g1", "reconciled"), ("i3", None, "unmatched")}
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert plan.split("== Initial Plan ==")[-1].count("Exchange hashpartitioning") == 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
