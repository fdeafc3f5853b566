"""Catalogue jobs: typed copies of the raw tables, counts, borrower extracts,
borrower-level replacement, and the borrower list.

Stored tables are Parquet folders.  Tables in which borrowers' rows are replaced
are versioned (``ledgerlight.sources.versioned``), so that only the buckets of
those borrowers are written again.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlight.functions.ordered import top_n_per_group
from ledgerlight.session import cut_lineage
from ledgerlight.sources.tables import RAW_TABLES, TableSet, read_declared
from ledgerlight.sources.versioned import VersionedTable

BORROWER_TABLES = ("borrowers", "transactions", "invoices", "gst_records", "inventory", "borrower_vendors",
                   "loans", "repayments", "score_log")


def load_raw_tables(spark: SparkSession, root: str, out_root: str,
                    tables: Iterable[str] = RAW_TABLES) -> DataFrame:
    """Read each raw table under its declared schema, write it whole (replacing), report rows read and written.

    Tables are independent, so their jobs run concurrently.
    """
    def load(name: str) -> tuple[str, int, int]:
        typed = read_declared(spark, root, name)
        rows_read = typed.count()
        path = f"{out_root.rstrip('/')}/{name}"
        typed.write.mode("overwrite").parquet(path)
        return name, rows_read, spark.read.parquet(path).count()

    names = list(tables)
    with ThreadPoolExecutor(max_workers=4) as pool:
        rows = list(pool.map(load, names))
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_written bigint")


def dataset_summary(t: TableSet) -> DataFrame:
    """Rows per stored table, plus the borrowers' observed default rate and labelled count."""
    parts = [t.get(name).agg(F.count(F.lit(1)).cast("double").alias("value"))
             .select(F.lit(name).alias("table_name"), F.lit("rows").alias("metric"), "value") for name in RAW_TABLES]
    labels = t.borrowers.agg(F.avg(F.col("default_flag").cast("double")).alias("rate"),
                             F.count("default_flag").cast("double").alias("labelled"))
    parts.append(labels.select(F.lit("borrowers").alias("table_name"), F.lit("default_rate").alias("metric"),
                               F.col("rate").alias("value")))
    parts.append(labels.select(F.lit("borrowers").alias("table_name"), F.lit("labelled_borrowers").alias("metric"),
                               F.col("labelled").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def borrower_dataset(t: TableSet, borrower_ids: DataFrame) -> dict[str, DataFrame]:
    """Every table restricted to a set of borrowers (semi join), transactions also split by channel."""
    ids = borrower_ids.select("borrower_id").distinct()
    frames = {name: t.get(name).join(ids, "borrower_id", "left_semi") for name in BORROWER_TABLES}
    channel = F.upper(F.trim(F.col("channel")))
    frames["bank_transactions"] = frames["transactions"].where(channel == "BANK")
    frames["upi_transactions"] = frames["transactions"].where(channel == "UPI")
    return frames


def borrower_dataset_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """Count form of a borrower extract: rows and distinct borrowers per table."""
    parts = [frames[name].agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("borrower_id").alias("borrowers"))
             .select(F.lit(name).alias("table_name"), F.col("rows").cast("bigint"), F.col("borrowers").cast("bigint"))
             for name in BORROWER_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def replace_borrower_rows(stored: DataFrame, delivery: DataFrame, borrowers: DataFrame | None = None) -> DataFrame:
    """Stored rows of borrowers that are not redelivered, plus every delivered row (repeats kept).

    ``borrowers`` (column borrower_id) names the redelivered ones; any without
    a delivered row then lose their stored rows.  By default they are those
    that the delivery holds.
    """
    affected = (delivery if borrowers is None else borrowers).select("borrower_id").dropna().distinct()
    kept = stored.join(affected, "borrower_id", "left_anti")
    return kept.unionByName(delivery.select(*stored.columns)).select(*stored.columns)


def bucket_column(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col("borrower_id")), F.lit(buckets)).cast("int")


def write_bucketed(df: DataFrame, path: str, buckets: int = 64) -> None:
    """Store a borrower-keyed table at a new path, partitioned by borrower bucket."""
    df.withColumn("borrower_bucket", bucket_column(buckets)).write.partitionBy("borrower_bucket").parquet(path)


def redeliver(spark: SparkSession, root: str, borrowers: DataFrame, deliveries: dict[str, DataFrame]) -> DataFrame:
    """Replace all that is stored about the named borrowers, in every versioned table ``<root>/<table>``.

    ``deliveries`` holds the new rows per table, possibly none; rows of
    borrowers that are not named are ignored.  Only the buckets of the named
    borrowers are written again.  Returns table_name, borrower_id, rows_before
    and rows_after for every borrower that had rows.
    """
    named = cut_lineage(borrowers.select("borrower_id").dropna().distinct())

    def replace(name: str) -> DataFrame:
        table = VersionedTable(spark, f"{root.rstrip('/')}/{name}")
        before = table.read()
        table.replace(named, deliveries[name])
        one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
        counted = before.select("borrower_id", one.alias("old"), none.alias("new")).unionByName(
            table.read().select("borrower_id", none.alias("old"), one.alias("new")))
        return counted.groupBy("borrower_id").agg(F.sum("old").alias("rows_before"), F.sum("new").alias("rows_after")).where(
            "rows_before > 0").select(F.lit(name).alias("table_name"), "borrower_id", "rows_before", "rows_after")

    with ThreadPoolExecutor(max_workers=4) as pool:
        return reduce(DataFrame.unionByName, pool.map(replace, deliveries))


def list_borrowers(borrowers: DataFrame, n: int = 50) -> DataFrame:
    """First n borrowers by id (binary order) with their profile attributes."""
    top = borrowers.select("borrower_id", "business_name", "enterprise_size", "sector", "region",
                           "application_date").orderBy("borrower_id").limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy("borrower_id")).cast("int")).select(
        "position", "borrower_id", "business_name", "enterprise_size", "sector", "region", "application_date")

# Equivalent DuckDB SQL for the borrower list and the catalogue summary.
LIST_BORROWERS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY borrower_id) AS INTEGER) AS position, borrower_id, business_name,
         enterprise_size, sector, region, application_date
  FROM borrowers) t
WHERE position <= 50
"""

DATASET_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, 'rows' AS metric, CAST(count(*) AS DOUBLE) AS value FROM {name}"
    for name in RAW_TABLES) + """
UNION ALL SELECT 'borrowers', 'default_rate', avg(CAST(default_flag AS DOUBLE)) FROM borrowers
UNION ALL SELECT 'borrowers', 'labelled_borrowers', CAST(count(default_flag) AS DOUBLE) FROM borrowers
"""


def demo_borrowers(borrowers: DataFrame, alerts: DataFrame, n: int = 5) -> DataFrame:
    """Borrowers to show in a demo: position, borrower_id and the alert type (scenario) that it stands for.

    First comes the smallest id without alerts and without default, then for
    each alert type, in alphabetical order, the smallest id not chosen yet,
    then all others by id.  Only the few smallest ids of each kind can be
    chosen, so only those reach the calling process.
    """
    flagged = alerts.select("alert_type", "borrower_id").distinct()
    clean = borrowers.where("default_flag = 0").join(flagged, "borrower_id", "left_anti").agg(F.min("borrower_id")).first()[0]
    chosen = {} if clean is None else {clean: None}
    first = top_n_per_group(flagged, ["alert_type"], [F.col("borrower_id")], n + 1, "place", F.col("borrower_id"))
    for row in sorted(first.collect(), key=lambda r: (r.alert_type, r.place)):
        if row.alert_type not in chosen.values() and row.borrower_id not in chosen:
            chosen[row.borrower_id] = row.alert_type
    for row in borrowers.select("borrower_id").distinct().orderBy("borrower_id").limit(n).collect():
        chosen.setdefault(row.borrower_id)
    rows = [(i, b, s) for i, (b, s) in enumerate(list(chosen.items())[:n], 1)]
    return borrowers.sparkSession.createDataFrame(rows, "position int, borrower_id string, scenario string")
