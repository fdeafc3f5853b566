"""Catalogue, loading, cleaning and forecast jobs over the raw tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.operators import forecast, quality
from ledgerlight.plans.core import loan_position, monthly, prepared
from ledgerlight.session import scratch_path, written
from ledgerlight.sources import catalog
from ledgerlight.sources.tables import TableSet


def run_load_raw_tables(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Typed copies of the ten raw tables under ``out_root`` (a new shared folder by default)."""
    return catalog.load_raw_tables(spark, root, out_root or scratch_path(spark, "typed-tables"))


def run_clean_and_validate(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Quality report; cleaned tables and rejected rows are written under ``out_root``."""
    return quality.clean_and_validate(TableSet(spark, root), out_root or scratch_path(spark, "cleaned-tables"))


def run_dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    return catalog.dataset_summary(TableSet(spark, root))


def run_list_borrowers(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    return catalog.list_borrowers(TableSet(spark, root).borrowers, n)


def forecasts(t: TableSet, as_of=None) -> DataFrame:
    return forecast.borrower_forecasts(prepared(t, as_of), loan_position(t, as_of))


def run_borrower_forecasts(spark: SparkSession, root: str, as_of=None, out_path: str | None = None) -> DataFrame:
    """Liquidity forecasts of every borrower, stored as a table."""
    return written(forecasts(TableSet(spark, root), as_of), "forecasts", out_path)


def run_forecast_pivot(spark: SparkSession, root: str) -> DataFrame:
    return forecast.forecast_pivot(forecasts(TableSet(spark, root)))


def run_forecast_json_export(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """One strict-JSON forecast report per borrower, stored for reading by borrower."""
    path = out_path or scratch_path(spark, "forecast-reports")
    write_reports(forecast.forecast_json(forecasts(TableSet(spark, root))), path)
    return spark.read.schema("borrower_id string, json string").parquet(path).select("borrower_id", "json")


def write_reports(reports: DataFrame, path: str, buckets: int = 64) -> None:
    """Store (borrower_id, json) reports as Parquet, bucketed by borrower for point reads."""
    catalog.write_bucketed(reports, path, buckets)


def read_report(spark: SparkSession, path: str, borrower_id: str, default=None, buckets: int = 64):
    """One borrower's parsed report, or ``default`` when the report (or the store) is missing."""
    import json

    from pyspark.sql import functions as F

    try:
        stored = spark.read.parquet(path)
    except Exception:
        return default
    key = spark.createDataFrame([(borrower_id,)], "borrower_id string").select(
        catalog.bucket_column(buckets).alias("b")).first()["b"]
    rows = stored.where((F.col("borrower_bucket") == key) & (F.col("borrower_id") == borrower_id)).take(1)
    return json.loads(rows[0]["json"]) if rows else default


def run_damped_forecast(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return forecast.damped_forecast(monthly(t), loan_position(t))
