"""Reconciliation of invoices with bank/UPI lines, tax filings and stock movements.

Every matcher returns one row per invoice with the columns of ``MATCH_COLUMNS``.

Rule matching pairs each invoice with at most one unused record.  Candidate
pairs come from an equi-join on (borrower, direction, party or item, time
bucket): the invoice side is exploded to the few buckets its date window
touches, so a busy counterparty never produces all-pairs products.  The
one-to-one assignment is the greedy matching in one global order, computed as
rounds of mutual best pairs (a pair that is first for both its invoice and its
record is taken; both ends leave; repeat until no candidates remain).  With a
strict total order this equals the global greedy result.  Each round is
checkpointed, so lineage stays short and a lost executor recomputes one round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlight import config as C
from ledgerlight.functions.columns import (
    invoice_kind, pct_gap, ratio_band, ratio_band_neighbours, strict_iso_date, upper_trim,
)
from ledgerlight.functions.ordered import first_match, one_per_rare_key, same_keys
from ledgerlight.operators.transactions import prepared_transactions
from ledgerlight.session import cut_lineage, written

MATCH_COLUMNS = ("invoice_id", "borrower_id", "invoice_type", "evidence_id", "match_method", "match_status",
                 "amount_difference", "amount_difference_pct", "date_difference_days", "quantity_difference",
                 "quantity_difference_pct")

DIRECT = "direct_reference"
RULE = "rule_based"


def single_invoices(invoices: DataFrame) -> DataFrame:
    """One row per invoice_id, of any borrower and also without a date; type normalised (sale -> sales)."""
    needed = invoices.select("invoice_id", "borrower_id", invoice_kind("invoice_type").alias("invoice_type"),
                             "invoice_number", "counterparty_id", "counterparty_name", "invoice_date", "due_date",
                             F.col("amount").cast("double").alias("amount"),
                             F.col("total_amount").cast("double").alias("total_amount"), "item",
                             F.col("quantity").cast("double").alias("quantity"))
    return one_per_rare_key(needed, "invoice_id")


def prepared_invoices(invoices: DataFrame, borrowers: DataFrame) -> DataFrame:
    """One row per invoice_id of a known borrower with an invoice date; type normalised (sale -> sales)."""
    single = single_invoices(invoices)
    return (single.where(F.col("invoice_date").isNotNull())
            .join(borrowers.select("borrower_id"), "borrower_id", "left_semi").select(*single.columns))


def greedy_one_to_one(candidates: DataFrame, left: str, right: str, order: Sequence[Column]) -> DataFrame:
    """Greedy one-to-one pairs in the global ``order`` (a strict total order over candidates)."""
    remaining = cut_lineage(candidates)
    taken: list[DataFrame] = []
    while not remaining.isEmpty():
        by_left = Window.partitionBy(left).orderBy(*order)
        by_right = Window.partitionBy(right).orderBy(*order)
        best = (remaining.withColumn("_gl", F.row_number().over(by_left))
                .withColumn("_gr", F.row_number().over(by_right))
                .where((F.col("_gl") == 1) & (F.col("_gr") == 1)).drop("_gl", "_gr"))
        best = cut_lineage(best)
        taken.append(best)
        remaining = (remaining.join(best.select(left), left, "left_anti")
                     .join(best.select(right), right, "left_anti"))
        remaining = cut_lineage(remaining)
    if not taken:
        return candidates.limit(0)
    out = taken[0]
    for part in taken[1:]:
        out = out.unionByName(part)
    return out


def _window_buckets(day: Column, low: int, high: int, width: int) -> Column:
    """Bucket numbers covering [day + low, day + high] for buckets of ``width`` days."""
    epoch = F.datediff(day, F.lit("1970-01-01").cast("date"))
    return F.sequence(F.floor((epoch + low) / width), F.floor((epoch + high) / width))


def _bucket(day: Column, width: int) -> Column:
    return F.floor(F.datediff(day, F.lit("1970-01-01").cast("date")) / width)


def bank_lines(prepared: DataFrame) -> DataFrame:
    """Of the prepared statement lines (with their reference) those that did not bounce."""
    return prepared.where(F.coalesce(upper_trim("status"), F.lit("")) != "BOUNCED").select(
        "txn_id", "borrower_id", "txn_date", "amount", "direction", "counterparty_id",
        F.trim("reference").alias("ref"))


def bank_match(invoices: DataFrame, transactions: DataFrame, prepared: DataFrame | None = None) -> DataFrame:
    """Link each prepared invoice to the bank/UPI line that settles it, then grade the link.

    ``prepared`` are the transactions already prepared, with their reference.
    """
    inv = invoices.withColumn("expect", F.when(F.col("invoice_type") == "sales", "inflow").otherwise("outflow"))
    lines = bank_lines(prepared_transactions(transactions, extra=("reference",)) if prepared is None else prepared)
    # Most lines quote nothing; they only matter if an invoice has a blank number.
    quoting = lines if not invoices.where(F.col("invoice_number") == "").isEmpty() else lines.where(F.col("ref") != "")
    i, t = inv.alias("i"), quoting.alias("t")
    d = F.datediff(F.col("t.txn_date"), F.col("i.invoice_date"))
    gap = F.abs(F.col("t.amount") - F.col("i.total_amount"))

    quoted = first_match(i, t, (("i.borrower_id", "t.borrower_id"), ("i.expect", "t.direction"),
                                ("i.invoice_number", "t.ref")), "i.invoice_id", [gap, F.abs(d), F.col("t.txn_id")])
    quoted = written(quoted.select(
        "i.invoice_id", "i.borrower_id", "i.invoice_type", "i.expect", "i.counterparty_id", "i.invoice_date",
        "i.total_amount", "t.txn_id", F.col("t.amount").alias("line_amount"), "t.txn_date"), "quoted-invoices")
    direct = quoted.where(F.col("txn_id").isNotNull()).withColumn("match_method", F.lit(DIRECT))
    rest_inv = quoted.where(F.col("txn_id").isNull()).drop("txn_id", "line_amount", "txn_date")
    width = C.BANK_DAYS_BEFORE + C.BANK_MAX_DAYS_AFTER + 1  # at most two buckets, so at most two copies, for a window
    tol = C.PARTIAL_MATCH_TOLERANCE
    ri = (rest_inv.where(F.col("counterparty_id").isNotNull())
          .withColumn("bucket", F.explode(_window_buckets(F.col("invoice_date"), -C.BANK_DAYS_BEFORE,
                                                          C.BANK_MAX_DAYS_AFTER, width)))
          .withColumn("band", F.explode(ratio_band_neighbours("total_amount", tol))).alias("i"))
    rl = (lines.where(F.col("counterparty_id").isNotNull())
          .withColumn("bucket", _bucket(F.col("txn_date"), width))
          .withColumn("band", ratio_band("amount", tol)).alias("t"))
    cands = ri.join(rl, same_keys(("i.borrower_id", "t.borrower_id"), ("i.expect", "t.direction"),
                                  ("i.counterparty_id", "t.counterparty_id"), ("i.bucket", "t.bucket"),
                                  ("i.band", "t.band")))
    cands = cands.select(
        F.col("i.invoice_id").alias("invoice_id"), F.col("t.txn_id").alias("txn_id"),
        F.col("t.amount").alias("line_amount"), F.col("t.txn_date").alias("txn_date"),
        gap.alias("_gap"), d.alias("_d"), pct_gap(F.col("t.amount"), F.col("i.total_amount")).alias("_pct"))
    cands = cands.where(F.col("_d").between(-C.BANK_DAYS_BEFORE, C.BANK_MAX_DAYS_AFTER)
                        & (F.col("_pct") <= C.PARTIAL_MATCH_TOLERANCE))
    # The few candidates, not all lines, are checked for lines that quote another invoice.
    cands = cands.join(direct.select("txn_id").distinct(), "txn_id", "left_anti")
    order = [F.col("_gap"), F.abs(F.col("_d")), F.col("invoice_id"), F.col("txn_id")]
    rule = greedy_one_to_one(cands, "invoice_id", "txn_id", order).select(
        "invoice_id", "txn_id", "line_amount", "txn_date", F.lit(RULE).alias("match_method"))

    linked = direct.unionByName(rest_inv.join(rule, "invoice_id", "left"))
    dd = F.datediff(F.col("txn_date"), F.col("invoice_date"))
    pct = pct_gap(F.col("line_amount"), F.col("total_amount"))
    status = (F.when(F.col("txn_id").isNull(), F.lit("unmatched"))
              .when((pct <= C.AMOUNT_TOLERANCE) & dd.between(-C.BANK_DAYS_BEFORE, C.BANK_EXPECTED_DAYS_AFTER),
                    F.lit("reconciled"))
              .when(pct > C.AMOUNT_TOLERANCE, F.lit("amount_mismatch")).otherwise(F.lit("date_mismatch")))
    return linked.select(
        "invoice_id", "borrower_id", "invoice_type", F.col("txn_id").alias("evidence_id"), "match_method",
        status.alias("match_status"), (F.col("line_amount") - F.col("total_amount")).alias("amount_difference"),
        F.when(F.col("txn_id").isNotNull(), pct).alias("amount_difference_pct"), dd.cast("int").alias("date_difference_days"),
        F.lit(None).cast("double").alias("quantity_difference"),
        F.lit(None).cast("double").alias("quantity_difference_pct"))


def gst_filings(gst_records: DataFrame) -> DataFrame:
    """One row per filing with strictly parsed dates and normalised direction."""
    needed = gst_records.select("gst_record_id", "borrower_id", "invoice_number", "taxable_value", "direction",
                                "filing_date", "filing_period")
    return one_per_rare_key(needed, "gst_record_id").select(
        "gst_record_id", "borrower_id", F.trim("invoice_number").alias("number"),
        F.col("taxable_value").cast("double").alias("taxable_value"), upper_trim("direction").alias("gst_direction"),
        strict_iso_date("filing_date").alias("filing_date"), F.trim("filing_period").alias("filing_period"))


def gst_match(invoices: DataFrame, gst_records: DataFrame) -> DataFrame:
    """Link each prepared invoice to its tax filing by number; grade taxable value and filing date."""
    inv = (invoices.withColumn("gst_expect", F.when(F.col("invoice_type") == "sales", "OUTWARD").otherwise("INWARD"))
           .withColumn("number", F.trim("invoice_number")))
    g = gst_filings(gst_records).alias("g")
    tv, amt, filing = F.col("g.taxable_value"), F.col("i.amount"), F.col("g.gst_record_id")
    linked = first_match(inv.alias("i"), g, (("i.borrower_id", "g.borrower_id"), ("i.number", "g.number"),
                                             ("i.gst_expect", "g.gst_direction")), "i.invoice_id", [F.abs(tv - amt), filing])
    pct = pct_gap(tv, amt)
    d = F.datediff(F.col("g.filing_date"), F.col("i.invoice_date"))
    status = (F.when(filing.isNull(), F.lit("unmatched"))
              .when((pct <= C.GST_AMOUNT_TOLERANCE) & d.between(-C.GST_DAYS_BEFORE, C.GST_EXPECTED_DAYS_AFTER),
                    F.lit("reconciled"))
              .when(pct > C.GST_AMOUNT_TOLERANCE, F.lit("amount_mismatch")).otherwise(F.lit("date_mismatch")))
    return linked.select(
        "i.invoice_id", "i.borrower_id", "i.invoice_type", filing.alias("evidence_id"),
        F.when(filing.isNotNull(), DIRECT).alias("match_method"), status.alias("match_status"),
        (tv - amt).alias("amount_difference"), F.when(filing.isNotNull(), pct).alias("amount_difference_pct"),
        d.cast("int").alias("date_difference_days"), F.lit(None).cast("double").alias("quantity_difference"),
        F.lit(None).cast("double").alias("quantity_difference_pct"))


def stock_movements(inventory: DataFrame) -> DataFrame:
    """One row per movement with a quantity; kind, item key and trimmed reference."""
    return (one_per_rare_key(inventory, "inventory_id").where(F.col("quantity").isNotNull())
            .select("inventory_id", "borrower_id", "movement_date", upper_trim("movement_type").alias("kind"),
                    F.lower(F.trim("item")).alias("item_key"), F.col("quantity").cast("double").alias("mq"),
                    F.trim("reference").alias("ref")))


def inventory_match(invoices: DataFrame, inventory: DataFrame) -> DataFrame:
    """Link each prepared invoice to the stock movement that fulfils or receives it; grade the quantity."""
    moves = stock_movements(inventory)
    tracked = moves.select("borrower_id").distinct()
    inv = invoices.withColumn("kind", F.when(F.col("invoice_type") == "sales", "SALE_OUT").otherwise("PURCHASE_IN"))
    qgap = F.abs(F.col("m.mq") - F.col("i.quantity"))
    d = F.datediff(F.col("m.movement_date"), F.col("i.invoice_date"))
    # Without a quantity an invoice is linked with nothing; without a number none is quoted.
    number = F.when(F.col("quantity").isNotNull(), F.col("invoice_number"))
    quoted = first_match(inv.withColumn("number", number).alias("i"), moves.alias("m"),
                         (("i.borrower_id", "m.borrower_id"), ("i.kind", "m.kind"), ("i.number", "m.ref")),
                         "i.invoice_id", [qgap, F.col("m.inventory_id")])
    quoted = written(quoted.select(
        "i.invoice_id", "i.borrower_id", "i.invoice_type", "i.kind", "i.item", "i.invoice_date", "i.quantity",
        "m.inventory_id", "m.mq", "m.movement_date"), "quoted-stock")
    direct = quoted.where(F.col("inventory_id").isNotNull()).withColumn("match_method", F.lit(DIRECT))
    rest_inv = quoted.where(F.col("inventory_id").isNull()).drop("inventory_id", "mq", "movement_date")

    width = 2 * C.INVENTORY_DAYS_WINDOW + 1
    tol = C.PARTIAL_MATCH_TOLERANCE
    ri = (rest_inv.where(F.col("quantity").isNotNull())
          .withColumn("item_key", F.lower(F.trim("item")))
          .withColumn("bucket", F.explode(_window_buckets(F.col("invoice_date"), -C.INVENTORY_DAYS_WINDOW,
                                                          C.INVENTORY_DAYS_WINDOW, width)))
          .withColumn("band", F.explode(ratio_band_neighbours("quantity", tol))).alias("i"))
    rm = (moves.withColumn("bucket", _bucket(F.col("movement_date"), width))
          .withColumn("band", ratio_band("mq", tol)).alias("m"))
    cands = ri.join(rm, same_keys(("i.borrower_id", "m.borrower_id"), ("i.kind", "m.kind"), ("i.item_key", "m.item_key"),
                                  ("i.bucket", "m.bucket"), ("i.band", "m.band")))
    cands = cands.select(F.col("i.invoice_id").alias("invoice_id"), F.col("m.inventory_id").alias("inventory_id"),
                         F.col("m.mq").alias("mq"), F.col("m.movement_date").alias("movement_date"),
                         qgap.alias("_gap"), d.alias("_d"), pct_gap(F.col("m.mq"), F.col("i.quantity")).alias("_pct"))
    cands = cands.where((F.abs(F.col("_d")) <= C.INVENTORY_DAYS_WINDOW) & (F.col("_pct") <= C.PARTIAL_MATCH_TOLERANCE))
    cands = cands.join(direct.select("inventory_id").distinct(), "inventory_id", "left_anti")
    order = [F.col("_gap"), F.abs(F.col("_d")), F.col("invoice_id"), F.col("inventory_id")]
    rule = greedy_one_to_one(cands, "invoice_id", "inventory_id", order).select(
        "invoice_id", "inventory_id", "mq", "movement_date", F.lit(RULE).alias("match_method"))

    tracked = tracked.withColumn("tracked", F.lit(True))
    rest = rest_inv.join(rule, "invoice_id", "left").join(tracked, "borrower_id", "left")
    linked = direct.withColumn("tracked", F.lit(True)).unionByName(rest)
    found = F.col("inventory_id").isNotNull()
    pct = pct_gap(F.col("mq"), F.col("quantity"))
    status = (F.when(F.col("tracked").isNull(), F.lit("insufficient_evidence")).when(~found, F.lit("unmatched"))
              .when(pct <= C.QUANTITY_TOLERANCE, F.lit("reconciled")).otherwise(F.lit("quantity_mismatch")))
    return linked.select(
        "invoice_id", "borrower_id", "invoice_type", F.col("inventory_id").alias("evidence_id"), "match_method",
        status.alias("match_status"), F.lit(None).cast("double").alias("amount_difference"),
        F.lit(None).cast("double").alias("amount_difference_pct"),
        F.datediff(F.col("movement_date"), F.col("invoice_date")).cast("int").alias("date_difference_days"),
        (F.col("mq") - F.col("quantity")).alias("quantity_difference"), F.when(found, pct).alias("quantity_difference_pct"))


# Equivalent DuckDB SQL pieces for the invoice evidence jobs.
PREPARED_INVOICES_CTE_SQL = """
inv AS (
  SELECT invoice_id, borrower_id,
    CASE WHEN lower(trim(invoice_type)) = 'sale' THEN 'sales' ELSE lower(trim(invoice_type)) END AS invoice_type,
    invoice_number, counterparty_id, counterparty_name, invoice_date, CAST(amount AS DOUBLE) AS amount,
    CAST(total_amount AS DOUBLE) AS total_amount, item, CAST(quantity AS DOUBLE) AS quantity
  FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY invoice_id) AS rn FROM invoices) t
  WHERE rn = 1 AND invoice_date IS NOT NULL AND borrower_id IN (SELECT borrower_id FROM borrowers))"""

GST_FILINGS_CTE_SQL = r"""
g AS (
  SELECT gst_record_id, borrower_id, trim(invoice_number) AS number, CAST(taxable_value AS DOUBLE) AS taxable_value,
    upper(trim(direction)) AS gst_direction, trim(filing_period) AS filing_period,
    CASE WHEN regexp_full_match(filing_date, '\d{4}-\d{2}-\d{2}')
         THEN CAST(try_strptime(filing_date, '%Y-%m-%d') AS DATE) END AS filing_date
  FROM (SELECT *, row_number() OVER (PARTITION BY gst_record_id ORDER BY gst_record_id) AS rn FROM gst_records) t
  WHERE rn = 1)"""

GST_MATCH_SQL = "WITH " + PREPARED_INVOICES_CTE_SQL + ", " + GST_FILINGS_CTE_SQL + """,
c AS (
  SELECT inv.invoice_id, g.gst_record_id, g.taxable_value, g.filing_date,
    row_number() OVER (PARTITION BY inv.invoice_id ORDER BY abs(g.taxable_value - inv.amount), g.gst_record_id) AS r
  FROM inv JOIN g ON g.borrower_id = inv.borrower_id AND g.number = trim(inv.invoice_number)
    AND g.gst_direction = CASE WHEN inv.invoice_type = 'sales' THEN 'OUTWARD' ELSE 'INWARD' END),
m AS (
  SELECT inv.*, c.gst_record_id, c.taxable_value, c.filing_date,
    CASE WHEN greatest(abs(c.taxable_value), abs(inv.amount)) = 0 THEN 0.0
         ELSE abs(c.taxable_value - inv.amount) / greatest(abs(c.taxable_value), abs(inv.amount)) END AS pct,
    CAST(c.filing_date - inv.invoice_date AS INTEGER) AS d
  FROM inv LEFT JOIN (SELECT * FROM c WHERE r = 1) c ON c.invoice_id = inv.invoice_id)
SELECT invoice_id, borrower_id, invoice_type, gst_record_id AS evidence_id,
  CASE WHEN gst_record_id IS NOT NULL THEN 'direct_reference' END AS match_method,
  CASE WHEN gst_record_id IS NULL THEN 'unmatched'
       WHEN pct <= 0.05 AND d BETWEEN -5 AND 75 THEN 'reconciled'
       WHEN pct > 0.05 THEN 'amount_mismatch' ELSE 'date_mismatch' END AS match_status,
  CASE WHEN gst_record_id IS NOT NULL THEN taxable_value - amount END AS amount_difference,
  CASE WHEN gst_record_id IS NOT NULL THEN pct END AS amount_difference_pct,
  CASE WHEN gst_record_id IS NOT NULL THEN d END AS date_difference_days,
  CAST(NULL AS DOUBLE) AS quantity_difference, CAST(NULL AS DOUBLE) AS quantity_difference_pct
FROM m
"""


def _greedy_walk_sql(cands: str, left: str, right: str, order: str) -> str:
    """Sequential greedy over ``cands`` in ``order``: a pair is taken when neither end is used yet."""
    return f"""
ord AS (SELECT row_number() OVER (ORDER BY {order}) AS k, {left} AS l, {right} AS r FROM {cands}),
walk(k, used_l, used_r, took) AS (
  SELECT 0, CAST([] AS VARCHAR[]), CAST([] AS VARCHAR[]), false
  UNION ALL
  SELECT o.k,
    CASE WHEN NOT list_contains(w.used_l, o.l) AND NOT list_contains(w.used_r, o.r)
         THEN list_append(w.used_l, o.l) ELSE w.used_l END,
    CASE WHEN NOT list_contains(w.used_l, o.l) AND NOT list_contains(w.used_r, o.r)
         THEN list_append(w.used_r, o.r) ELSE w.used_r END,
    NOT list_contains(w.used_l, o.l) AND NOT list_contains(w.used_r, o.r)
  FROM walk w JOIN ord o ON o.k = w.k + 1),
taken AS (SELECT o.l AS {left}, o.r AS {right} FROM walk w JOIN ord o ON o.k = w.k WHERE w.took)"""


def _bank_match_sql() -> str:
    from ledgerlight.operators.transactions import PREPARED_CTE_SQL

    return "WITH RECURSIVE " + PREPARED_CTE_SQL.replace(
        "lower(txn_type) AS category, counterparty_id, status, txn_hour",
        "lower(txn_type) AS category, counterparty_id, status, txn_hour, trim(reference) AS ref") + ", " + \
        PREPARED_INVOICES_CTE_SQL + """,
i AS (SELECT *, CASE WHEN invoice_type = 'sales' THEN 'inflow' ELSE 'outflow' END AS expect FROM inv),
t AS (SELECT * FROM prepared WHERE coalesce(upper(trim(status)), '') <> 'BOUNCED'),
dc AS (
  SELECT i.invoice_id, t.txn_id, t.amount AS line_amount, t.txn_date,
    row_number() OVER (PARTITION BY i.invoice_id
                       ORDER BY abs(t.amount - i.total_amount), abs(t.txn_date - i.invoice_date), t.txn_id) AS r
  FROM i JOIN t ON t.borrower_id = i.borrower_id AND t.direction = i.expect AND t.ref = i.invoice_number),
direct AS (SELECT invoice_id, txn_id, line_amount, txn_date, 'direct_reference' AS match_method FROM dc WHERE r = 1),
rc AS (
  SELECT i.invoice_id, t.txn_id, t.amount AS line_amount, t.txn_date, abs(t.amount - i.total_amount) AS gap,
    abs(t.txn_date - i.invoice_date) AS absd
  FROM i JOIN t ON t.borrower_id = i.borrower_id AND t.direction = i.expect AND t.counterparty_id = i.counterparty_id
  WHERE i.invoice_id NOT IN (SELECT invoice_id FROM direct) AND t.txn_id NOT IN (SELECT txn_id FROM direct)
    AND t.txn_date - i.invoice_date BETWEEN -5 AND 90
    AND (CASE WHEN greatest(abs(t.amount), abs(i.total_amount)) = 0 THEN 0.0
              ELSE abs(t.amount - i.total_amount) / greatest(abs(t.amount), abs(i.total_amount)) END) <= 0.30),""" + \
        _greedy_walk_sql("rc", "invoice_id", "txn_id", "gap, absd, invoice_id, txn_id") + """,
rule AS (SELECT rc.invoice_id, rc.txn_id, rc.line_amount, rc.txn_date, 'rule_based' AS match_method
         FROM rc JOIN taken USING (invoice_id, txn_id)),
links AS (SELECT * FROM direct UNION ALL SELECT * FROM rule),
m AS (
  SELECT i.invoice_id, i.borrower_id, i.invoice_type, l.txn_id, l.match_method, l.line_amount - i.total_amount AS diff,
    CASE WHEN greatest(abs(l.line_amount), abs(i.total_amount)) = 0 THEN 0.0
         ELSE abs(l.line_amount - i.total_amount) / greatest(abs(l.line_amount), abs(i.total_amount)) END AS pct,
    CAST(l.txn_date - i.invoice_date AS INTEGER) AS d
  FROM i LEFT JOIN links l ON l.invoice_id = i.invoice_id)
SELECT invoice_id, borrower_id, invoice_type, txn_id AS evidence_id, match_method,
  CASE WHEN txn_id IS NULL THEN 'unmatched' WHEN pct <= 0.02 AND d BETWEEN -5 AND 45 THEN 'reconciled'
       WHEN pct > 0.02 THEN 'amount_mismatch' ELSE 'date_mismatch' END AS match_status,
  diff AS amount_difference, CASE WHEN txn_id IS NOT NULL THEN pct END AS amount_difference_pct,
  d AS date_difference_days, CAST(NULL AS DOUBLE) AS quantity_difference, CAST(NULL AS DOUBLE) AS quantity_difference_pct
FROM m
"""


def _inventory_match_sql() -> str:
    return "WITH RECURSIVE " + PREPARED_INVOICES_CTE_SQL + """,
mv AS (
  SELECT inventory_id, borrower_id, movement_date, upper(trim(movement_type)) AS kind, lower(trim(item)) AS item_key,
    CAST(quantity AS DOUBLE) AS mq, trim(reference) AS ref
  FROM (SELECT *, row_number() OVER (PARTITION BY inventory_id ORDER BY inventory_id) AS rn FROM inventory) t
  WHERE rn = 1 AND quantity IS NOT NULL),
i AS (SELECT *, CASE WHEN invoice_type = 'sales' THEN 'SALE_OUT' ELSE 'PURCHASE_IN' END AS kind,
             lower(trim(item)) AS item_key FROM inv),
u AS (SELECT * FROM i WHERE quantity IS NOT NULL AND borrower_id IN (SELECT borrower_id FROM mv)),
dc AS (
  SELECT u.invoice_id, mv.inventory_id, mv.mq, mv.movement_date,
    row_number() OVER (PARTITION BY u.invoice_id ORDER BY abs(mv.mq - u.quantity), mv.inventory_id) AS r
  FROM u JOIN mv ON mv.borrower_id = u.borrower_id AND mv.kind = u.kind AND mv.ref = u.invoice_number),
direct AS (SELECT invoice_id, inventory_id, mq, movement_date, 'direct_reference' AS match_method FROM dc WHERE r = 1),
rc AS (
  SELECT u.invoice_id, mv.inventory_id, mv.mq, mv.movement_date, abs(mv.mq - u.quantity) AS gap,
    abs(mv.movement_date - u.invoice_date) AS absd
  FROM u JOIN mv ON mv.borrower_id = u.borrower_id AND mv.kind = u.kind AND mv.item_key = u.item_key
  WHERE u.invoice_id NOT IN (SELECT invoice_id FROM direct) AND mv.inventory_id NOT IN (SELECT inventory_id FROM direct)
    AND abs(mv.movement_date - u.invoice_date) <= 15
    AND (CASE WHEN greatest(abs(mv.mq), abs(u.quantity)) = 0 THEN 0.0
              ELSE abs(mv.mq - u.quantity) / greatest(abs(mv.mq), abs(u.quantity)) END) <= 0.30),""" + \
        _greedy_walk_sql("rc", "invoice_id", "inventory_id", "gap, absd, invoice_id, inventory_id") + """,
rule AS (SELECT rc.invoice_id, rc.inventory_id, rc.mq, rc.movement_date, 'rule_based' AS match_method
         FROM rc JOIN taken USING (invoice_id, inventory_id)),
links AS (SELECT * FROM direct UNION ALL SELECT * FROM rule),
m AS (
  SELECT i.invoice_id, i.borrower_id, i.invoice_type, l.inventory_id, l.match_method,
    i.borrower_id IN (SELECT borrower_id FROM mv) AS tracked,
    l.mq - i.quantity AS qdiff,
    CASE WHEN greatest(abs(l.mq), abs(i.quantity)) = 0 THEN 0.0
         ELSE abs(l.mq - i.quantity) / greatest(abs(l.mq), abs(i.quantity)) END AS pct,
    CAST(l.movement_date - i.invoice_date AS INTEGER) AS d
  FROM i LEFT JOIN links l ON l.invoice_id = i.invoice_id)
SELECT invoice_id, borrower_id, invoice_type, inventory_id AS evidence_id, match_method,
  CASE WHEN NOT tracked THEN 'insufficient_evidence' WHEN inventory_id IS NULL THEN 'unmatched'
       WHEN pct <= 0.10 THEN 'reconciled' ELSE 'quantity_mismatch' END AS match_status,
  CAST(NULL AS DOUBLE) AS amount_difference, CAST(NULL AS DOUBLE) AS amount_difference_pct,
  d AS date_difference_days, qdiff AS quantity_difference, CASE WHEN inventory_id IS NOT NULL THEN pct END
    AS quantity_difference_pct
FROM m
"""


# Equivalent DuckDB SQL for the rule matchers: the greedy walk states the one-to-one assignment exactly.
BANK_MATCH_SQL = _bank_match_sql()
INVENTORY_MATCH_SQL = _inventory_match_sql()


def invoice_derivations(invoices: DataFrame, payment_terms_days: int = 30) -> DataFrame:
    """Derived invoice fields: due date (invoice date + terms), total (amount + tax), implied unit price."""
    return invoices.select(
        "*", F.date_add(F.col("invoice_date"), payment_terms_days).alias("derived_due_date"),
        (F.col("amount") + F.col("tax_amount")).alias("derived_total_amount"),
        F.when(F.col("quantity") > 0, F.col("amount") / F.col("quantity")).alias("implied_unit_price"))
