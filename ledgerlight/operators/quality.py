"""Cleaning and data-quality report of eight raw tables.

Per table, in order: trim every string, parse dates (tax-portal text dates
strictly yyyy-MM-dd), drop orphan rows (borrower null or unknown), drop rows
with a null key date (every date column except repayments.paid_date), keep
one row per primary key (earliest ingested_at for transactions).  Dropped
rows are kept aside with their reason.  Counts are one aggregate per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlight.functions.columns import strict_iso_date
from ledgerlight.sources.tables import DECLARED, PRIMARY_KEYS, TableSet

CLEANED_TABLES = ("borrowers", "transactions", "invoices", "gst_records", "inventory", "borrower_vendors",
                  "loans", "repayments")
AMOUNT_COLUMNS = ("amount", "total_amount", "taxable_value", "principal", "emi", "due_amount")
NOT_KEY_DATES = {("repayments", "paid_date")}


def _date_columns(name: str) -> list[str]:
    return [f.name for f in DECLARED[name] if f.dtype in ("date", "textdate")]


def clean_table(name: str, raw: DataFrame, borrower_ids: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(cleaned rows, rejected rows with reason, per-step drop counts) of one table."""
    trimmed = raw.select(*[F.trim(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType)
                           else F.col(f.name) for f in raw.schema.fields])
    text_dates = [f.name for f in DECLARED[name] if f.dtype == "textdate"]
    for c in text_dates:
        trimmed = trimmed.withColumn(c, strict_iso_date(c))
    key_dates = [c for c in _date_columns(name) if (name, c) not in NOT_KEY_DATES]
    missing_date = F.lit(False)
    for c in key_dates:
        missing_date = missing_date | F.col(c).isNull()
    known = borrower_ids.select("borrower_id").distinct().withColumn("_known", F.lit(True))
    staged = trimmed.join(known, "borrower_id", "left") if name != "borrowers" else trimmed.withColumn(
        "_known", F.col("borrower_id").isNotNull())
    reason = (F.when(F.col("_known").isNull() | F.col("borrower_id").isNull(), F.lit("orphan"))
              .when(missing_date, F.lit("missing_key_date")))
    staged = staged.withColumn("_reason", reason)
    survivors = staged.where(F.col("_reason").isNull())
    pk = PRIMARY_KEYS[name]
    order = [F.col("ingested_at").asc()] if name == "transactions" else [F.lit(1)]
    w = Window.partitionBy(pk).orderBy(*order, *[F.col(c).asc_nulls_first() for c in raw.columns if c != pk])
    ranked = survivors.withColumn("_rank", F.row_number().over(w))
    cleaned = ranked.where(F.col("_rank") == 1).select(*raw.columns)
    duplicates = ranked.where(F.col("_rank") > 1).withColumn("_reason", F.lit("duplicate_primary_key"))
    rejected = (staged.where(F.col("_reason").isNotNull()).select(*raw.columns, "_reason")
                .unionByName(duplicates.select(*raw.columns, "_reason")))
    rejected = rejected.select(F.lit(name).alias("table_name"), F.col("_reason").alias("reason"),
                               F.to_json(F.struct(*raw.columns)).alias("row_json"))
    return cleaned, rejected, staged


def quality_metrics(name: str, raw: DataFrame, cleaned: DataFrame, rejected: DataFrame) -> DataFrame:
    """Long metrics (table_name, metric, column_name, value) of one table."""
    spark = raw.sparkSession
    per_reason = rejected.groupBy("reason").count()
    reasons = {"orphan": "orphan_rows_dropped", "missing_key_date": "rows_missing_key_date_dropped",
               "duplicate_primary_key": "duplicate_primary_keys_dropped"}
    base = spark.createDataFrame([(r, m) for r, m in reasons.items()], "reason string, metric string")
    drops = base.join(per_reason, "reason", "left").select(
        F.lit(name).alias("table_name"), "metric", F.lit(None).cast("string").alias("column_name"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("value"))
    rows_in = raw.agg(F.count(F.lit(1)).alias("value")).select(
        F.lit(name).alias("table_name"), F.lit("rows_in").alias("metric"),
        F.lit(None).cast("string").alias("column_name"), F.col("value").cast("bigint"))
    amount_cols = [c for c in AMOUNT_COLUMNS if c in cleaned.columns]
    counts = cleaned.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c) < 0).alias(f"neg__{c}") for c in amount_cols],
        *[F.count_if(F.col(c).isNull()).alias(f"null__{c}") for c in cleaned.columns])
    entries = [F.struct(F.lit("rows_out").alias("metric"), F.lit(None).cast("string").alias("column_name"),
                        F.col("_rows").cast("bigint").alias("value"))]
    entries += [F.struct(F.lit("negative_amounts").alias("metric"), F.lit(c).alias("column_name"),
                         F.col(f"neg__{c}").cast("bigint").alias("value")) for c in amount_cols]
    entries += [F.struct(F.lit("null_counts").alias("metric"), F.lit(c).alias("column_name"),
                         F.col(f"null__{c}").cast("bigint").alias("value")) for c in cleaned.columns]
    long = counts.select(F.explode(F.array(*entries)).alias("e")).select(
        F.lit(name).alias("table_name"), "e.metric", "e.column_name", "e.value")
    long = long.where((F.col("metric") == "rows_out") | (F.col("value") > 0))
    out = rows_in.unionByName(drops).unionByName(long)
    if name == "invoices":
        repeated = (cleaned.groupBy("borrower_id", "invoice_type", "invoice_number").count()
                    .where(F.col("count") > 1).agg(F.coalesce(F.sum("count"), F.lit(0)).alias("value"))
                    .select(F.lit(name).alias("table_name"), F.lit("repeated_invoice_numbers_kept").alias("metric"),
                            F.lit(None).cast("string").alias("column_name"), F.col("value").cast("bigint")))
        out = out.unionByName(repeated)
    return out


def clean_and_validate(t: TableSet, out_root: str | None = None) -> DataFrame:
    """Quality report of the eight tables; cleaned copies and rejected rows written under ``out_root``."""
    spark: SparkSession = t.spark
    raw_borrowers = t.borrowers.select(F.trim("borrower_id").alias("borrower_id")).where(
        F.col("borrower_id").isNotNull())
    from concurrent.futures import ThreadPoolExecutor

    def one(name: str) -> DataFrame:
        raw = t.get(name).select(*[f.name for f in DECLARED[name] if f.name in t.get(name).columns])
        cleaned, rejected, _ = clean_table(name, raw, raw_borrowers)
        if out_root:
            cleaned.write.mode("overwrite").parquet(f"{out_root.rstrip('/')}/cleaned/{name}")
            rejected.write.mode("overwrite").parquet(f"{out_root.rstrip('/')}/rejected/{name}")
            cleaned = spark.read.parquet(f"{out_root.rstrip('/')}/cleaned/{name}")
            rejected = spark.read.parquet(f"{out_root.rstrip('/')}/rejected/{name}")
        return quality_metrics(name, raw, cleaned, rejected)

    # Tables are independent, so their cleaning jobs run concurrently.
    with ThreadPoolExecutor(max_workers=4) as pool:
        reports = list(pool.map(one, CLEANED_TABLES))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
