"""Storage helpers: CSV exchange of the raw tables, the stored-table layout,
schema alignment, replace/append writes, catalogue queries and strict JSON.

Stored tables are Parquet folders under one root (``<root>/<table>``).  All
helpers are distributed writes/reads; counts are Spark aggregates.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ledgerlight.functions.columns import finite_or_null
from ledgerlight.sources.tables import DECLARED, RAW_TABLES, Field

# Result tables stored next to the raw ones, with their declared columns.
RESULT_TABLES: dict[str, tuple[tuple[str, str], ...]] = {
    "evidence_relationships": (
        ("edge_id", "string"), ("borrower_id", "string"), ("source_id", "string"), ("source_type", "string"),
        ("target_id", "string"), ("target_type", "string"), ("relationship_type", "string"),
        ("match_status", "string"), ("amount_difference", "double"), ("amount_difference_pct", "double"),
        ("date_difference_days", "int"), ("quantity_difference", "double"), ("quantity_difference_pct", "double"),
        ("matching_logic", "string"), ("confidence", "double")),
    "evidence_alerts": (
        ("borrower_id", "string"), ("alert_type", "string"), ("category", "string"), ("severity", "string"),
        ("title", "string"), ("related_ids", "array<string>"), ("metric_value", "double")),
    "model_predictions": (
        ("borrower_id", "string"), ("model_name", "string"), ("scenario", "string"), ("pd", "double"),
        ("risk_segment", "string"), ("evidence_score", "double"), ("details_json", "string")),
}

_CSV_TYPES = {"flag": "int", "textdate": "string"}


def _ddl(fields: Iterable[Field]) -> str:
    return ", ".join(f"{f.name} {_CSV_TYPES.get(f.dtype, f.dtype)}" for f in fields)


def read_raw_csv(spark: SparkSession, directory: str, tables: Iterable[str] = RAW_TABLES) -> dict[str, DataFrame]:
    """Read ``<directory>/<table>.csv`` (header, declared schema) for each table; a missing file is an error."""
    out = {}
    for name in tables:
        path = f"{directory.rstrip('/')}/{name}.csv"
        out[name] = (spark.read.option("header", True).option("mode", "PERMISSIVE")
                     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
                     .schema(_ddl(DECLARED[name])).csv(path))
    return out


def write_raw_csv(tables: dict[str, DataFrame], directory: str) -> dict[str, int]:
    """Write each table as a CSV folder ``<directory>/<table>.csv``; returns rows written per table."""
    counts = {}
    for name, df in tables.items():
        path = f"{directory.rstrip('/')}/{name}.csv"
        (df.write.mode("overwrite").option("header", True).option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(path))
        counts[name] = df.sparkSession.read.option("header", True).csv(path).count()
    return counts


_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "double": T.DoubleType(), "date": T.DateType(),
    "timestamp": T.TimestampType(), "boolean": T.BooleanType(), "array<string>": T.ArrayType(T.StringType()),
    "flag": T.BooleanType(), "textdate": T.DateType(),
}


def table_schema(name: str) -> T.StructType:
    """Stored schema of a raw or result table."""
    if name in DECLARED:
        pairs = [(f.name, f.dtype) for f in DECLARED[name]]
    else:
        pairs = list(RESULT_TABLES[name])
    return T.StructType([T.StructField(c, _TYPES[t], True) for c, t in pairs])


def create_tables(spark: SparkSession, root: str, drop_existing: bool = False) -> list[str]:
    """Create every stored table as an empty typed Parquet folder (kept when present unless ``drop_existing``)."""
    made = []
    for name in (*RAW_TABLES, *RESULT_TABLES):
        path = f"{root.rstrip('/')}/{name}"
        if not drop_existing and table_exists(spark, root, name):
            continue
        spark.createDataFrame([], table_schema(name)).write.mode("overwrite").parquet(path)
        made.append(name)
    return made


def align_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Stored columns only: missing ones as null, extras dropped, types cast (bad values become null)."""
    schema = table_schema(name)
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif isinstance(field.dataType, T.BooleanType):
            raw = F.col(field.name).cast("string")
            cols.append(F.when(raw.isin("1", "true", "True"), True).when(raw.isin("0", "false", "False"), False)
                        .alias(field.name))
        else:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def write_table(df: DataFrame, root: str, name: str, replace: bool = True) -> int:
    """Replace or append a stored table after aligning it to its schema; returns rows written."""
    aligned = align_to_schema(df, name)
    path = f"{root.rstrip('/')}/{name}"
    aligned.write.mode("overwrite" if replace else "append").parquet(path)
    return aligned.count()


def read_stored(spark: SparkSession, root: str, name: str, borrower_id: str | None = None) -> DataFrame:
    """A stored table, optionally one borrower's rows (the filter reaches the Parquet scan)."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}")
    return df.where(F.col("borrower_id") == borrower_id) if borrower_id is not None else df


def save_dataset(tables: dict[str, DataFrame], root: str, replace: bool = True) -> DataFrame:
    """Store all tables (bank and UPI lines as one transactions table); returns rows per table."""
    spark = next(iter(tables.values())).sparkSession
    parts = dict(tables)
    if "bank_transactions" in parts or "upi_transactions" in parts:
        lines = [parts.pop(k) for k in ("bank_transactions", "upi_transactions") if k in parts]
        merged = lines[0]
        for other in lines[1:]:
            merged = merged.unionByName(other, allowMissingColumns=True)
        parts["transactions"] = merged
    counts = [(name, write_table(df, root, name, replace)) for name, df in parts.items()]
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    try:
        spark.read.parquet(f"{root.rstrip('/')}/{name}").schema
        return True
    except AnalysisException:
        return False


def list_borrower_ids(spark: SparkSession, root: str) -> DataFrame:
    return read_stored(spark, root, "borrowers").select("borrower_id").distinct().orderBy("borrower_id")


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per stored table (tables that do not exist are left out)."""
    parts = [read_stored(spark, root, name).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table_name"), "rows")
             for name in (*RAW_TABLES, *RESULT_TABLES) if table_exists(spark, root, name)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def strict_json(df: DataFrame, key: str = "borrower_id") -> DataFrame:
    """(key, json) with every other column in one object: NaN/inf become null, dates and times ISO text."""
    fields = []
    for f in df.schema.fields:
        if f.name == key:
            continue
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = finite_or_null(c)
        elif isinstance(f.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
        fields.append(c.alias(f.name))
    return df.select(key, F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("json"))


def read_json_report(spark: SparkSession, path: str, key_value: str, key: str = "borrower_id", default=None):
    """One stored JSON report parsed, or ``default`` when the store or the report is missing."""
    try:
        rows = spark.read.parquet(path).where(F.col(key) == key_value).select("json").take(1)
    except AnalysisException:
        return default
    return json.loads(rows[0]["json"]) if rows else default
