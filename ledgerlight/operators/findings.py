"""Evidence findings: related parties, duplicate and unsettled invoices, tax and
stock gaps, vendor identity, pre-application signals, round trips; the
weighted evidence score and the alert table that collects them.

Pair searches (near-duplicate invoices, round trips) join on an equi key plus
a time bucket, with one side exploded to its neighbouring buckets, so only
rows close in time meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight import config as C
from ledgerlight.functions.columns import (
    MONEY, money, name_tokens, pct_gap, ratio_band, ratio_band_neighbours, token_jaccard,
    upper_trim, zero_money,
)
from ledgerlight.functions.ordered import same_keys
from ledgerlight.operators.matching import gst_filings, stock_movements


def _epoch_day(c: str) -> F.Column:
    return F.datediff(F.col(c), F.lit("1970-01-01").cast("date"))


def related_parties(vendors: DataFrame) -> DataFrame:
    """Distinct (borrower, vendor) pairs flagged as related parties by the borrower's own vendor rows."""
    return (vendors.where(F.col("related_party").cast("int") == 1)
            .select("borrower_id", "vendor_id").distinct())


def duplicate_invoices(single: DataFrame, days: int = C.NEAR_DUPLICATE_DAYS,
                       amount_tol: float = C.NEAR_DUPLICATE_AMOUNT) -> DataFrame:
    """Exact (same trimmed number) and near (same party, amount within 1%, within 7 days) invoice pairs.

    ``single`` are the ``single_invoices``, read several times here; unknown
    borrowers and missing dates are not filtered.
    """
    inv = single.select("invoice_id", "borrower_id", "invoice_type", F.trim("invoice_number").alias("number"),
                        "counterparty_id", "invoice_date", "amount")
    a, b = inv.alias("a"), inv.alias("b")
    exact = (a.join(b, same_keys(("a.borrower_id", "b.borrower_id"), ("a.invoice_type", "b.invoice_type"),
                                 ("a.number", "b.number")) & (F.col("a.invoice_id") < F.col("b.invoice_id")))
             .select(F.col("a.borrower_id").alias("borrower_id"), F.col("a.invoice_id").alias("invoice_id_a"),
                     F.col("b.invoice_id").alias("invoice_id_b"), F.col("a.invoice_type").alias("invoice_type"),
                     F.lit("exact").alias("kind")))
    width = 4 * days
    dated = inv.where(F.col("counterparty_id").isNotNull() & F.col("invoice_date").isNotNull())
    left = (dated.withColumn("bucket", F.explode(F.sequence(F.floor((_epoch_day("invoice_date") - days) / width),
                                                            F.floor((_epoch_day("invoice_date") + days) / width))))
            .withColumn("band", F.explode(ratio_band_neighbours("amount", amount_tol))).alias("a"))
    right = (dated.withColumn("bucket", F.floor(_epoch_day("invoice_date") / width))
             .withColumn("band", ratio_band("amount", amount_tol)).alias("b"))
    near = (left.join(right, same_keys(("a.borrower_id", "b.borrower_id"), ("a.invoice_type", "b.invoice_type"),
                                       ("a.counterparty_id", "b.counterparty_id"), ("a.bucket", "b.bucket"),
                                       ("a.band", "b.band")) & (F.col("a.invoice_id") < F.col("b.invoice_id")))
            .where((F.abs(F.datediff(F.col("a.invoice_date"), F.col("b.invoice_date"))) <= days)
                   & (pct_gap(F.col("a.amount"), F.col("b.amount")) <= amount_tol)
                   & ~F.coalesce(F.col("a.number") == F.col("b.number"), F.lit(False)))
            .select(F.col("a.borrower_id").alias("borrower_id"), F.col("a.invoice_id").alias("invoice_id_a"),
                    F.col("b.invoice_id").alias("invoice_id_b"), F.col("a.invoice_type").alias("invoice_type"),
                    F.lit("near").alias("kind")))
    return exact.unionByName(near)


def unsettled_invoices(invoices: DataFrame, bank: DataFrame, as_of: str = "2024-12-31") -> DataFrame:
    """Sales invoices without a settling line, aged to ``as_of``."""
    end = F.lit(as_of).cast("date")
    open_ids = bank.where((F.col("invoice_type") == "sales") & (F.col("match_status") == "unmatched")).select(
        "invoice_id")
    return (invoices.join(open_ids, "invoice_id").where(F.col("invoice_date") <= end)
            .select("invoice_id", "borrower_id", "invoice_number", "invoice_date", "total_amount",
                    F.datediff(end, F.col("invoice_date")).cast("int").alias("days_outstanding")))


def gst_revenue_mismatch(invoices: DataFrame, gst_records: DataFrame,
                         tolerance: float = C.GST_REVENUE_TOLERANCE) -> DataFrame:
    """Per borrower and month: invoiced sales (prepared invoices) vs sales reported in outward filings."""
    invoiced = (invoices.where(F.col("invoice_type") == "sales")
                .groupBy("borrower_id", F.date_format("invoice_date", "yyyy-MM").alias("month"))
                .agg(F.sum(money("amount")).alias("invoiced")))
    reported = (gst_filings(gst_records).where(F.col("gst_direction") == "OUTWARD")
                .groupBy("borrower_id", F.col("filing_period").alias("month"))
                .agg(F.sum(money("taxable_value")).alias("reported")))
    both = invoiced.join(reported, ["borrower_id", "month"], "full")
    inv = F.coalesce(F.col("invoiced"), zero_money()).cast(MONEY)
    rep = F.coalesce(F.col("reported"), zero_money()).cast(MONEY)
    gap = (rep - inv).cast(MONEY)
    top = F.greatest(inv, rep).cast("double")
    gap_pct = F.when(top > 0, F.abs(gap).cast("double") / top).otherwise(F.lit(0.0))
    status = (F.when((rep == 0) & (inv > 0), F.lit("missing_filing"))
              .when((inv == 0) & (rep > 0), F.lit("unreported_invoices"))
              .when(gap_pct > tolerance, F.lit("mismatch")).otherwise(F.lit("ok")))
    return both.select("borrower_id", "month", inv.alias("invoiced_sales"), rep.alias("reported_sales"),
                       gap.alias("gap"), gap_pct.alias("gap_pct"), status.alias("status"))


def vendor_identity_mismatch(invoices: DataFrame, vendors: DataFrame,
                             min_similarity: float = C.NAME_SIMILARITY_MIN) -> DataFrame:
    """Purchase invoices whose supplier is not on the vendor list or whose name is unlike the listed one."""
    purchases = invoices.where((F.col("invoice_type") == "purchase") & F.col("counterparty_id").isNotNull())
    listed = vendors.select("borrower_id", F.col("vendor_id").alias("counterparty_id"),
                            name_tokens("vendor_name").alias("_vt")).distinct()
    scored = (purchases.select("invoice_id", "borrower_id", "counterparty_id", "counterparty_name",
                               name_tokens("counterparty_name").alias("_it"))
              .join(listed, ["borrower_id", "counterparty_id"], "left")
              .groupBy("invoice_id", "borrower_id", "counterparty_id", "counterparty_name")
              .agg(F.count("_vt").alias("_listed"),
                   F.max(F.when(F.col("_vt").isNotNull(), token_jaccard(F.col("_it"), F.col("_vt")))).alias("_best")))
    reason = (F.when(F.col("_listed") == 0, F.lit("not_in_vendor_list"))
              .when(F.col("_best") < min_similarity, F.lit("name_mismatch")))
    return (scored.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("invoice_id", "borrower_id", "counterparty_id", "counterparty_name", "reason",
                    F.when(F.col("reason") == "name_mismatch", F.col("_best")).cast("double").alias("name_similarity")))


def inventory_shortfall(invoices: DataFrame, inventory: DataFrame,
                        tolerance: float = C.SHORTFALL_TOLERANCE) -> DataFrame:
    """Purchase invoices whose received stock falls more than 10% short of the invoiced quantity."""
    moves_all = inventory.dropDuplicates(["inventory_id"])
    tracked = moves_all.select("borrower_id").distinct()
    received = (stock_movements(inventory).where(F.col("kind") == "PURCHASE_IN")
                .groupBy("borrower_id", F.col("ref").alias("invoice_number")).agg(F.sum("mq").alias("received")))
    purchases = (invoices.where((F.col("invoice_type") == "purchase") & (F.col("quantity") > 0))
                 .join(tracked, "borrower_id", "left_semi"))
    out = purchases.join(received, ["borrower_id", "invoice_number"], "left").select(
        "invoice_id", "borrower_id", "invoice_number", F.col("quantity").alias("ordered_quantity"),
        F.coalesce(F.col("received"), F.lit(0.0)).alias("received_quantity"))
    short = (F.col("ordered_quantity") - F.col("received_quantity")) / F.col("ordered_quantity")
    return out.withColumn("shortfall_pct", short).where(F.col("shortfall_pct") > tolerance)


def pre_application_signals(prepared: DataFrame, borrowers: DataFrame, days: int = C.NEW_PARTY_DAYS) -> DataFrame:
    """Inflows in the 60 days before application from new parties, in round amounts or at odd hours."""
    apps = borrowers.select("borrower_id", "application_date")
    first_seen = (prepared.where(F.col("counterparty_id").isNotNull())
                  .groupBy("borrower_id", "counterparty_id").agg(F.min("txn_date").alias("_first")))
    start = F.date_sub(F.col("application_date"), days)
    lines = (prepared.where(F.col("direction") == "inflow").join(apps, "borrower_id")
             .where((F.col("txn_date") >= start) & (F.col("txn_date") < F.col("application_date")))
             .join(first_seen, ["borrower_id", "counterparty_id"], "left"))
    hour = F.col("txn_hour")
    flags = lines.select(
        "txn_id", "borrower_id", "txn_date", "amount",
        (F.col("counterparty_id").isNotNull() & (F.col("_first") >= start)).alias("new_counterparty"),
        (F.col("amount") % 1000 == 0).alias("round_amount"),
        F.coalesce((hour >= 22) | (hour <= 4), F.lit(False)).alias("odd_hour"))
    return flags.where(F.col("new_counterparty") | F.col("round_amount") | F.col("odd_hour"))


def round_trip_transfers(prepared: DataFrame, days: int = C.ROUND_TRIP_DAYS,
                         amount_tol: float = C.ROUND_TRIP_AMOUNT) -> DataFrame:
    """Outflow to a party returned by the same party within 14 days at nearly the same amount."""
    lines = prepared.where((F.coalesce(upper_trim("status"), F.lit("")) != "BOUNCED")
                           & F.col("counterparty_id").isNotNull())
    # Most parties only pay or only get paid, so most outflows are neither copied nor compared.
    payers = lines.where(F.col("direction") == "inflow").select("borrower_id", "counterparty_id").distinct()
    width = 2 * days  # wide buckets and bands: most outflows need no second copy
    outs = (lines.where(F.col("direction") == "outflow").alias("o")
            .join(payers.alias("p"), same_keys(("o.borrower_id", "p.borrower_id"),
                                               ("o.counterparty_id", "p.counterparty_id")), "left_semi")
            .withColumn("bucket", F.explode(F.sequence(F.floor(_epoch_day("txn_date") / width),
                                                       F.floor((_epoch_day("txn_date") + days) / width))))
            .withColumn("band", F.explode(ratio_band_neighbours("amount", amount_tol))).alias("o"))
    ins = (lines.where(F.col("direction") == "inflow")
           .withColumn("bucket", F.floor(_epoch_day("txn_date") / width))
           .withColumn("band", ratio_band("amount", amount_tol)).alias("i"))
    gap = F.datediff(F.col("i.txn_date"), F.col("o.txn_date"))
    pairs = ins.join(outs, same_keys(("i.borrower_id", "o.borrower_id"), ("i.counterparty_id", "o.counterparty_id"),
                                     ("i.bucket", "o.bucket"), ("i.band", "o.band")))
    return (pairs.where(gap.between(0, days) & (pct_gap(F.col("i.amount"), F.col("o.amount")) <= amount_tol))
            .select(F.col("o.borrower_id").alias("borrower_id"), F.col("o.counterparty_id").alias("counterparty_id"),
                    F.col("o.txn_id").alias("out_txn_id"), F.col("i.txn_id").alias("in_txn_id"),
                    F.col("o.amount").alias("out_amount"), F.col("i.amount").alias("in_amount"),
                    gap.cast("int").alias("days_apart")))


def evidence_score(borrowers: DataFrame, invoices: DataFrame, bank: DataFrame, gst: DataFrame,
                   stock: DataFrame, vendor_flags: DataFrame, related: DataFrame, vendors: DataFrame,
                   duplicates: DataFrame, spikes: DataFrame, round_trips: DataFrame) -> DataFrame:
    """Weighted evidence-integrity score from six signals, renormalised over the evaluable ones."""
    ids = borrowers.select("borrower_id").distinct()

    def share(df: DataFrame, cond: F.Column, name: str, universe: F.Column | None = None) -> DataFrame:
        base = df if universe is None else df.where(universe)
        return base.groupBy("borrower_id").agg((F.count_if(cond) / F.count(F.lit(1))).alias(name))

    bank_s = share(bank, F.col("match_status") == "reconciled", "bank_signal", F.col("invoice_type") == "sales")
    gst_s = share(gst, F.col("match_status") == "reconciled", "gst_signal")
    stock_s = share(stock, F.col("match_status") == "reconciled", "inventory_signal",
                    F.col("match_status") != "insufficient_evidence")
    flagged_ids = vendor_flags.select("invoice_id").distinct().withColumn("_flag", F.lit(True))
    vendor_rows = vendors.select("borrower_id").distinct()
    purchases = (invoices.where((F.col("invoice_type") == "purchase") & F.col("counterparty_id").isNotNull())
                 .join(vendor_rows, "borrower_id", "left_semi")
                 .join(flagged_ids, "invoice_id", "left")
                 .join(related.select("borrower_id", F.col("vendor_id").alias("counterparty_id"),
                                      F.lit(True).alias("_related")), ["borrower_id", "counterparty_id"], "left"))
    vendor_s = share(purchases, F.col("_flag").isNull() & F.col("_related").isNull(), "vendor_signal")
    dup_ids = (duplicates.select(F.explode(F.array("invoice_id_a", "invoice_id_b")).alias("invoice_id")).distinct()
               .withColumn("_dup", F.lit(True)))
    dup_s = (invoices.join(dup_ids, "invoice_id", "left").groupBy("borrower_id")
             .agg((1 - F.count_if(F.col("_dup").isNotNull()) / F.count(F.lit(1))).alias("duplicate_signal")))
    anomalous = spikes.select("borrower_id").union(round_trips.select("borrower_id")).distinct() \
        .withColumn("_anomaly", F.lit(True))
    joined = (ids.join(bank_s, "borrower_id", "left").join(gst_s, "borrower_id", "left")
              .join(vendor_s, "borrower_id", "left").join(stock_s, "borrower_id", "left")
              .join(dup_s, "borrower_id", "left").join(anomalous, "borrower_id", "left")
              .withColumn("anomaly_signal", F.when(F.col("_anomaly"), F.lit(0.0)).otherwise(F.lit(1.0))))
    num = F.lit(0.0)
    den = F.lit(0.0)
    for name, weight in C.EVIDENCE_WEIGHTS:
        num = num + F.coalesce(F.col(name) * weight, F.lit(0.0))
        den = den + F.when(F.col(name).isNotNull(), F.lit(weight)).otherwise(F.lit(0.0))
    score = F.when(den > 0, num / den)
    names = [n for n, _ in C.EVIDENCE_WEIGHTS]
    return joined.select("borrower_id", *[F.col(n).cast("double").alias(n) for n in names], score.alias("score"),
                         (score < C.EVIDENCE_REVIEW_BELOW).alias("needs_review"))


# Category, severity and title shown for each alert type.
ALERT_TYPES = {
    "duplicate_invoice": ("invoice_integrity", "high", "Duplicate invoice"),
    "unsettled_invoice": ("bank_reconciliation", "medium", "Sales invoice without settlement"),
    "gst_revenue_mismatch": ("tax_reconciliation", "medium", "Invoiced sales differ from tax filings"),
    "vendor_identity_mismatch": ("vendor_integrity", "medium", "Supplier not on vendor list or name mismatch"),
    "inventory_shortfall": ("stock_reconciliation", "medium", "Stock received short of invoiced quantity"),
    "inflow_spike": ("cash_flow_anomaly", "high", "Monthly inflow spike"),
    "pre_application_signal": ("cash_flow_anomaly", "medium", "Unusual inflow shortly before application"),
    "round_trip": ("cash_flow_anomaly", "high", "Money sent out and returned"),
}


def _alert(df: DataFrame, alert_type: str, ids: list[F.Column], metric: F.Column) -> DataFrame:
    category, severity, title = ALERT_TYPES[alert_type]
    return df.select("borrower_id", F.lit(alert_type).alias("alert_type"), F.lit(category).alias("category"),
                     F.lit(severity).alias("severity"), F.lit(title).alias("title"),
                     F.array_sort(F.array(*ids)).alias("related_ids"), metric.cast("double").alias("metric_value"))


def evidence_alerts(borrowers: DataFrame, duplicates: DataFrame, unsettled: DataFrame, gst_gaps: DataFrame,
                    vendor_flags: DataFrame, shortfalls: DataFrame, spikes: DataFrame, signals: DataFrame,
                    round_trips: DataFrame) -> DataFrame:
    """Every evidence finding as one alert row with the ids involved and a measuring value."""
    parts = [
        _alert(duplicates, "duplicate_invoice", [F.col("invoice_id_a"), F.col("invoice_id_b")],
               F.when(F.col("kind") == "exact", 1).otherwise(0)),
        _alert(unsettled, "unsettled_invoice", [F.col("invoice_id")], F.col("days_outstanding")),
        _alert(gst_gaps.where(F.col("status") != "ok"), "gst_revenue_mismatch", [F.col("month")], F.col("gap_pct")),
        _alert(vendor_flags, "vendor_identity_mismatch", [F.col("invoice_id")], F.col("name_similarity")),
        _alert(shortfalls, "inventory_shortfall", [F.col("invoice_id")], F.col("shortfall_pct")),
        _alert(spikes, "inflow_spike", [F.date_format("month", "yyyy-MM")], F.col("z_score")),
        _alert(signals, "pre_application_signal", [F.col("txn_id")], F.col("amount")),
        _alert(round_trips, "round_trip", [F.col("out_txn_id"), F.col("in_txn_id")], F.col("days_apart")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.join(borrowers.select("borrower_id"), "borrower_id", "left_semi")


# Equivalent DuckDB SQL for the evidence findings.
def _pct_sql(a: str, b: str) -> str:
    return (f"CASE WHEN greatest(abs({a}), abs({b})) = 0 THEN 0.0 "
            f"ELSE abs({a} - {b}) / greatest(abs({a}), abs({b})) END")


def _findings_sql() -> dict[str, str]:
    from ledgerlight.operators.matching import GST_FILINGS_CTE_SQL, PREPARED_INVOICES_CTE_SQL
    from ledgerlight.operators.transactions import PREPARED_CTE_SQL

    out = {}
    out["related_parties"] = "SELECT DISTINCT borrower_id, vendor_id FROM borrower_vendors WHERE related_party = 1"
    out["duplicate_invoices"] = f"""
WITH i AS (
  SELECT invoice_id, borrower_id,
    CASE WHEN lower(trim(invoice_type)) = 'sale' THEN 'sales' ELSE lower(trim(invoice_type)) END AS invoice_type,
    trim(invoice_number) AS number, counterparty_id, invoice_date, CAST(amount AS DOUBLE) AS amount
  FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY invoice_id) AS rn FROM invoices) t WHERE rn = 1)
SELECT a.borrower_id, a.invoice_id AS invoice_id_a, b.invoice_id AS invoice_id_b, a.invoice_type,
  CASE WHEN a.number = b.number THEN 'exact' ELSE 'near' END AS kind
FROM i a JOIN i b ON a.borrower_id = b.borrower_id AND a.invoice_type = b.invoice_type
  AND a.invoice_id < b.invoice_id
WHERE coalesce(a.number = b.number, false)
   OR (a.counterparty_id IS NOT NULL AND a.counterparty_id = b.counterparty_id
       AND a.invoice_date IS NOT NULL AND b.invoice_date IS NOT NULL
       AND abs(a.invoice_date - b.invoice_date) <= 7 AND {_pct_sql('a.amount', 'b.amount')} <= 0.01)
"""
    out["round_trip_transfers"] = "WITH " + PREPARED_CTE_SQL + f""",
l AS (SELECT * FROM prepared WHERE coalesce(upper(trim(status)), '') <> 'BOUNCED' AND counterparty_id IS NOT NULL)
SELECT o.borrower_id, o.counterparty_id, o.txn_id AS out_txn_id, i.txn_id AS in_txn_id, o.amount AS out_amount,
  i.amount AS in_amount, CAST(i.txn_date - o.txn_date AS INTEGER) AS days_apart
FROM l o JOIN l i ON o.borrower_id = i.borrower_id AND o.counterparty_id = i.counterparty_id
WHERE o.direction = 'outflow' AND i.direction = 'inflow' AND i.txn_date - o.txn_date BETWEEN 0 AND 14
  AND {_pct_sql('i.amount', 'o.amount')} <= 0.05
"""
    out["pre_application_signals"] = "WITH " + PREPARED_CTE_SQL + """,
fs AS (SELECT borrower_id, counterparty_id, min(txn_date) AS f FROM prepared WHERE counterparty_id IS NOT NULL
       GROUP BY 1, 2),
l AS (
  SELECT p.*, CAST(b.application_date - INTERVAL 60 DAY AS DATE) AS start
  FROM prepared p JOIN borrowers b ON b.borrower_id = p.borrower_id
  WHERE p.direction = 'inflow' AND p.txn_date >= b.application_date - INTERVAL 60 DAY
    AND p.txn_date < b.application_date),
f AS (
  SELECT l.txn_id, l.borrower_id, l.txn_date, l.amount,
    coalesce(l.counterparty_id IS NOT NULL AND fs.f >= l.start, false) AS new_counterparty,
    (l.amount % 1000 = 0) AS round_amount,
    coalesce(l.txn_hour >= 22 OR l.txn_hour <= 4, false) AS odd_hour
  FROM l LEFT JOIN fs ON fs.borrower_id = l.borrower_id AND fs.counterparty_id = l.counterparty_id)
SELECT * FROM f WHERE new_counterparty OR round_amount OR odd_hour
"""
    out["gst_revenue_mismatch"] = "WITH " + PREPARED_INVOICES_CTE_SQL + ", " + GST_FILINGS_CTE_SQL + """,
i AS (SELECT borrower_id, strftime(invoice_date, '%Y-%m') AS month, sum(CAST(amount AS DECIMAL(18,2))) AS s
      FROM inv WHERE invoice_type = 'sales' GROUP BY 1, 2),
r AS (SELECT borrower_id, filing_period AS month, sum(CAST(taxable_value AS DECIMAL(18,2))) AS s
      FROM g WHERE gst_direction = 'OUTWARD' GROUP BY 1, 2),
j AS (
  SELECT coalesce(i.borrower_id, r.borrower_id) AS borrower_id, coalesce(i.month, r.month) AS month,
    CAST(coalesce(i.s, 0) AS DECIMAL(18,2)) AS inv, CAST(coalesce(r.s, 0) AS DECIMAL(18,2)) AS rep
  FROM i FULL JOIN r ON i.borrower_id = r.borrower_id AND i.month = r.month),
k AS (
  SELECT *, CASE WHEN greatest(inv, rep) > 0
                 THEN abs(CAST(rep - inv AS DOUBLE)) / CAST(greatest(inv, rep) AS DOUBLE) ELSE 0.0 END AS gap_pct
  FROM j)
SELECT borrower_id, month, inv AS invoiced_sales, rep AS reported_sales, CAST(rep - inv AS DECIMAL(18,2)) AS gap,
  gap_pct,
  CASE WHEN rep = 0 AND inv > 0 THEN 'missing_filing' WHEN inv = 0 AND rep > 0 THEN 'unreported_invoices'
       WHEN gap_pct > 0.05 THEN 'mismatch' ELSE 'ok' END AS status
FROM k
"""
    out["inventory_shortfall"] = "WITH " + PREPARED_INVOICES_CTE_SQL + """,
m AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY inventory_id ORDER BY inventory_id) AS rn
                     FROM inventory) t WHERE rn = 1),
rec AS (SELECT borrower_id, trim(reference) AS ref, sum(quantity) AS q FROM m
        WHERE upper(trim(movement_type)) = 'PURCHASE_IN' AND quantity IS NOT NULL GROUP BY 1, 2),
p AS (
  SELECT inv.invoice_id, inv.borrower_id, inv.invoice_number, inv.quantity AS ordered_quantity,
    CAST(coalesce(rec.q, 0) AS DOUBLE) AS received_quantity
  FROM inv LEFT JOIN rec ON rec.borrower_id = inv.borrower_id AND rec.ref = inv.invoice_number
  WHERE inv.invoice_type = 'purchase' AND inv.quantity > 0 AND inv.borrower_id IN (SELECT borrower_id FROM m))
SELECT *, (ordered_quantity - received_quantity) / ordered_quantity AS shortfall_pct FROM p
WHERE (ordered_quantity - received_quantity) / ordered_quantity > 0.10
"""
    norm = ("trim(regexp_replace(regexp_replace(lower(coalesce({x}, '')), '[^\\p{{L}}\\p{{N}}]', ' ', 'g'), "
            "' +', ' ', 'g'))")
    tokens = ("CASE WHEN {n} = '' THEN CAST([] AS VARCHAR[]) ELSE list_distinct(string_split({n}, ' ')) END")
    it = tokens.format(n=norm.format(x="p.counterparty_name"))
    vt = tokens.format(n=norm.format(x="v.vendor_name"))
    out["vendor_identity_mismatch"] = "WITH " + PREPARED_INVOICES_CTE_SQL + f""",
p AS (SELECT * FROM inv WHERE invoice_type = 'purchase' AND counterparty_id IS NOT NULL),
t AS (
  SELECT p.invoice_id, p.borrower_id, p.counterparty_id, p.counterparty_name, {it} AS a,
    CASE WHEN v.vendor_id IS NOT NULL THEN {vt} END AS b
  FROM p LEFT JOIN borrower_vendors v ON v.borrower_id = p.borrower_id AND v.vendor_id = p.counterparty_id),
s AS (
  SELECT invoice_id, borrower_id, counterparty_id, counterparty_name, count(b) AS listed,
    max(CASE WHEN b IS NULL THEN NULL
             WHEN len(a) = 0 AND len(b) = 0 THEN 1.0 WHEN len(a) = 0 OR len(b) = 0 THEN 0.0
             ELSE len(list_intersect(a, b)) / len(list_distinct(list_concat(a, b))) END) AS best
  FROM t GROUP BY 1, 2, 3, 4)
SELECT invoice_id, borrower_id, counterparty_id, counterparty_name,
  CASE WHEN listed = 0 THEN 'not_in_vendor_list' ELSE 'name_mismatch' END AS reason,
  CAST(CASE WHEN listed = 0 THEN NULL ELSE best END AS DOUBLE) AS name_similarity
FROM s WHERE listed = 0 OR best < 0.5
"""
    return out


FINDINGS_SQL = _findings_sql()
RELATED_PARTIES_SQL = FINDINGS_SQL["related_parties"]
DUPLICATE_INVOICES_SQL = FINDINGS_SQL["duplicate_invoices"]
ROUND_TRIP_TRANSFERS_SQL = FINDINGS_SQL["round_trip_transfers"]
PRE_APPLICATION_SIGNALS_SQL = FINDINGS_SQL["pre_application_signals"]
GST_REVENUE_MISMATCH_SQL = FINDINGS_SQL["gst_revenue_mismatch"]
INVENTORY_SHORTFALL_SQL = FINDINGS_SQL["inventory_shortfall"]
VENDOR_IDENTITY_MISMATCH_SQL = FINDINGS_SQL["vendor_identity_mismatch"]


def _evidence_sql() -> dict[str, str]:
    from ledgerlight.operators.cashflow import INFLOW_SPIKE_SQL
    from ledgerlight.operators.matching import (
        BANK_MATCH_SQL, GST_MATCH_SQL, INVENTORY_MATCH_SQL, PREPARED_INVOICES_CTE_SQL,
    )
    from ledgerlight.operators.provenance import UNSETTLED_INVOICES_SQL

    parts = ("bank AS (" + BANK_MATCH_SQL + "), gst AS (" + GST_MATCH_SQL + "), stock AS (" + INVENTORY_MATCH_SQL
             + "), vf AS (" + VENDOR_IDENTITY_MISMATCH_SQL + "), rel AS (" + RELATED_PARTIES_SQL + "), dup AS ("
             + DUPLICATE_INVOICES_SQL + "), spikes AS (" + INFLOW_SPIKE_SQL + "), rt AS (" + ROUND_TRIP_TRANSFERS_SQL
             + "), " + PREPARED_INVOICES_CTE_SQL)
    num = " + ".join(f"coalesce({n} * {w}, 0.0)" for n, w in C.EVIDENCE_WEIGHTS)
    den = " + ".join(f"CASE WHEN {n} IS NOT NULL THEN {w} ELSE 0.0 END" for n, w in C.EVIDENCE_WEIGHTS)
    score = "WITH RECURSIVE " + parts + f""",
ids AS (SELECT DISTINCT borrower_id FROM borrowers),
bs AS (SELECT borrower_id, count(*) FILTER (WHERE match_status = 'reconciled') / count(*) AS bank_signal
       FROM bank WHERE invoice_type = 'sales' GROUP BY 1),
gs AS (SELECT borrower_id, count(*) FILTER (WHERE match_status = 'reconciled') / count(*) AS gst_signal
       FROM gst GROUP BY 1),
ks AS (SELECT borrower_id, count(*) FILTER (WHERE match_status = 'reconciled') / count(*) AS inventory_signal
       FROM stock WHERE match_status <> 'insufficient_evidence' GROUP BY 1),
vp AS (
  SELECT inv.borrower_id, f.invoice_id IS NOT NULL AS flagged, r.vendor_id IS NOT NULL AS related
  FROM inv LEFT JOIN (SELECT DISTINCT invoice_id FROM vf) f ON f.invoice_id = inv.invoice_id
    LEFT JOIN rel r ON r.borrower_id = inv.borrower_id AND r.vendor_id = inv.counterparty_id
  WHERE inv.invoice_type = 'purchase' AND inv.counterparty_id IS NOT NULL
    AND inv.borrower_id IN (SELECT borrower_id FROM borrower_vendors)),
vs AS (SELECT borrower_id, count(*) FILTER (WHERE NOT flagged AND NOT related) / count(*) AS vendor_signal
       FROM vp GROUP BY 1),
di AS (SELECT invoice_id_a AS invoice_id FROM dup UNION SELECT invoice_id_b FROM dup),
ds AS (SELECT inv.borrower_id, 1 - count(di.invoice_id) / count(*) AS duplicate_signal
       FROM inv LEFT JOIN di ON di.invoice_id = inv.invoice_id GROUP BY 1),
an AS (SELECT borrower_id FROM spikes UNION SELECT borrower_id FROM rt),
j AS (
  SELECT ids.borrower_id, CAST(bs.bank_signal AS DOUBLE) AS bank_signal, CAST(gs.gst_signal AS DOUBLE) AS gst_signal,
    CAST(vs.vendor_signal AS DOUBLE) AS vendor_signal, CAST(ks.inventory_signal AS DOUBLE) AS inventory_signal,
    CAST(ds.duplicate_signal AS DOUBLE) AS duplicate_signal,
    CASE WHEN an.borrower_id IS NOT NULL THEN 0.0 ELSE 1.0 END AS anomaly_signal
  FROM ids LEFT JOIN bs ON bs.borrower_id = ids.borrower_id LEFT JOIN gs ON gs.borrower_id = ids.borrower_id
    LEFT JOIN vs ON vs.borrower_id = ids.borrower_id LEFT JOIN ks ON ks.borrower_id = ids.borrower_id
    LEFT JOIN ds ON ds.borrower_id = ids.borrower_id LEFT JOIN (SELECT DISTINCT borrower_id FROM an) an
    ON an.borrower_id = ids.borrower_id),
sc AS (SELECT *, CASE WHEN ({den}) > 0 THEN (0.0 + {num}) / ({den}) END AS score FROM j)
SELECT borrower_id, bank_signal, gst_signal, vendor_signal, inventory_signal, duplicate_signal, anomaly_signal, score,
  score < {C.EVIDENCE_REVIEW_BELOW} AS needs_review
FROM sc
"""

    def alert(src: str, kind: str, ids: str, metric: str, where: str = "") -> str:
        category, severity, title = ALERT_TYPES[kind]
        return (f"SELECT borrower_id, '{kind}' AS alert_type, '{category}' AS category, '{severity}' AS severity, "
                f"'{title}' AS title, list_sort([{ids}]) AS related_ids, CAST({metric} AS DOUBLE) AS metric_value "
                f"FROM {src} {where}")

    alerts_parts = " UNION ALL ".join([
        alert("dup", "duplicate_invoice", "invoice_id_a, invoice_id_b",
              "CASE WHEN kind = 'exact' THEN 1 ELSE 0 END"),
        alert("uns", "unsettled_invoice", "invoice_id", "days_outstanding"),
        alert("gg", "gst_revenue_mismatch", "month", "gap_pct", "WHERE status <> 'ok'"),
        alert("vf", "vendor_identity_mismatch", "invoice_id", "name_similarity"),
        alert("sf", "inventory_shortfall", "invoice_id", "shortfall_pct"),
        alert("spikes", "inflow_spike", "strftime(month, '%Y-%m')", "z_score"),
        alert("sig", "pre_application_signal", "txn_id", "amount"),
        alert("rt", "round_trip", "out_txn_id, in_txn_id", "days_apart"),
    ])
    alerts = ("WITH RECURSIVE dup AS (" + DUPLICATE_INVOICES_SQL + "), uns AS (" + UNSETTLED_INVOICES_SQL
              + "), gg AS (" + GST_REVENUE_MISMATCH_SQL + "), vf AS (" + VENDOR_IDENTITY_MISMATCH_SQL + "), sf AS ("
              + INVENTORY_SHORTFALL_SQL + "), spikes AS (" + INFLOW_SPIKE_SQL + "), sig AS ("
              + PRE_APPLICATION_SIGNALS_SQL + "), rt AS (" + ROUND_TRIP_TRANSFERS_SQL + "), a AS (" + alerts_parts
              + ") SELECT * FROM a WHERE borrower_id IN (SELECT borrower_id FROM borrowers)")
    return {"evidence_score": score, "evidence_alerts": alerts}


EVIDENCE_SQL = _evidence_sql()
EVIDENCE_SCORE_SQL = EVIDENCE_SQL["evidence_score"]
EVIDENCE_ALERTS_SQL = EVIDENCE_SQL["evidence_alerts"]
