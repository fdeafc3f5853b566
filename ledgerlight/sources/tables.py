"""Declared schemas of the ten raw tables and their readers.

Raw tables are Parquet files ``<root>/<name>.parquet``.  ``read_table`` keeps
the file's own types (the operators normalise what they use);
``read_declared`` applies the declared schema: a missing table or declared
column is an error, undeclared columns are dropped, optional columns may be
absent (added as null), text dates of the tax portal are parsed strictly and
0/1 flags become booleans.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.functions.columns import strict_iso_date


@dataclass(frozen=True)
class Field:
    name: str
    dtype: str
    optional: bool = False


def _f(spec: str) -> tuple[Field, ...]:
    out = []
    for part in spec.split(","):
        bits = part.split()
        out.append(Field(bits[0], bits[1], len(bits) > 2 and bits[2] == "optional"))
    return tuple(out)


# Declared columns and types of each raw table ("optional" columns may be absent).
DECLARED: dict[str, tuple[Field, ...]] = {
    "borrowers": _f(
        "borrower_id string, business_name string, enterprise_size string, sector string optional, region string,"
        "credit_history_months int, incorporation_year int, inventory_tracked flag, application_date date,"
        "requested_amount double, requested_tenure_months int, requested_interest_rate double,"
        "requested_emi double, owner_gender string optional, default_flag int optional"),
    "transactions": _f(
        "txn_id string, borrower_id string, channel string, txn_date date, txn_hour int optional, amount double,"
        "direction string, txn_type string, payment_mode string, counterparty_id string optional,"
        "counterparty_name string optional, reference string optional, status string, ingested_at timestamp"),
    "invoices": _f(
        "invoice_id string, borrower_id string, invoice_type string, invoice_number string,"
        "counterparty_id string optional, counterparty_name string optional, invoice_date date,"
        "due_date date optional, amount double, tax_amount double, total_amount double, item string,"
        "quantity double optional"),
    "gst_records": _f(
        "gst_record_id string, borrower_id string, invoice_number string, counterparty_name string,"
        "counterparty_gstin string optional, invoice_date textdate, taxable_value double, tax_amount double,"
        "direction string, filing_period string, filing_date textdate optional"),
    "inventory": _f(
        "inventory_id string, borrower_id string, movement_date date, item string, movement_type string,"
        "quantity double optional, unit_cost double, reference string optional"),
    "borrower_vendors": _f(
        "vendor_id string, borrower_id string, vendor_name string, vendor_gstin string optional,"
        "relationship_start_date date, avg_payment_terms_days int optional, is_registered flag,"
        "related_party flag optional"),
    "loans": _f(
        "loan_id string, borrower_id string, lender_type string optional, disbursal_date date, principal double,"
        "annual_interest_rate double, tenure_months int, emi double, is_application_loan flag"),
    "repayments": _f(
        "repayment_id string, loan_id string, borrower_id string, due_date date, paid_date date optional,"
        "due_amount double, paid_amount double, days_past_due double optional, status string"),
    "score_log": _f(
        "score_id string, borrower_id string, model_name string, model_version string, scored_at timestamp,"
        "pd double optional"),
    "stress_scenarios": _f(
        "scenario_id string, scenario_name string, sales_decline_pct double, input_cost_increase_pct double,"
        "interest_increase_pct_points double, opex_increase_pct double optional"),
}

RAW_TABLES = tuple(DECLARED)

# Primary key (first column) of each table.
PRIMARY_KEYS = {name: fields[0].name for name, fields in DECLARED.items()}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The raw table as stored."""
    return spark.read.parquet(table_path(root, name))


def _typed(field: Field, present: bool) -> F.Column:
    if not present:
        base = F.lit(None)
    else:
        base = F.col(field.name)
    if field.dtype == "flag":
        return F.when(base.isNull(), F.lit(None).cast("boolean")).otherwise(base.cast("int") == 1).alias(field.name)
    if field.dtype == "textdate":
        return (strict_iso_date(base.cast("string")) if present else F.lit(None).cast("date")).alias(field.name)
    if field.dtype == "timestamp":
        return base.cast("timestamp").alias(field.name)
    return base.cast(field.dtype).alias(field.name)


def read_declared(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The raw table under its declared schema (errors on missing table or required column)."""
    raw = read_table(spark, root, name)
    present = set(raw.columns)
    missing = [f.name for f in DECLARED[name] if f.name not in present and not f.optional]
    if missing:
        raise ValueError(f"table {name} lacks declared columns {missing}")
    return raw.select(*[_typed(f, f.name in present) for f in DECLARED[name]])


class TableSet:
    """Lazy access to the raw tables of one folder: ``TableSet(spark, root).transactions``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def borrowers(self) -> DataFrame:
        return self.get("borrowers")

    @cached_property
    def transactions(self) -> DataFrame:
        return self.get("transactions")

    @cached_property
    def invoices(self) -> DataFrame:
        return self.get("invoices")

    @cached_property
    def gst_records(self) -> DataFrame:
        return self.get("gst_records")

    @cached_property
    def inventory(self) -> DataFrame:
        return self.get("inventory")

    @cached_property
    def borrower_vendors(self) -> DataFrame:
        return self.get("borrower_vendors")

    @cached_property
    def loans(self) -> DataFrame:
        return self.get("loans")

    @cached_property
    def repayments(self) -> DataFrame:
        return self.get("repayments")

    @cached_property
    def score_log(self) -> DataFrame:
        return self.get("score_log")

    @cached_property
    def stress_scenarios(self) -> DataFrame:
        return self.get("stress_scenarios")
