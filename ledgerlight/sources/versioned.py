"""Keyed tables whose buckets are replaced one version at a time.

A table is a folder with ``data`` and ``versions``.  Rows are dealt into
buckets by a hash of their key.  A change writes the affected buckets to a new
folder under ``data`` and then adds one small file to ``versions`` that names
it.  Readers take each bucket from the newest folder named there.  So buckets
that a change does not concern stay as they are, and a change that stops
halfway leaves the table as it was.  Earlier folders are kept; whoever owns the
table may remove those that no reader needs.
"""

from __future__ import annotations

from collections.abc import Callable
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

_VERSIONS = "version long, bucket int, folder string, buckets int, key string, schema string"


class VersionedTable:
    """The versioned table at ``path``; one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def exists(self) -> bool:
        try:
            return bool(self._current())
        except AnalysisException:
            return False

    def create(self, rows: DataFrame, key: str = "borrower_id", buckets: int = 64) -> None:
        """Store the first version.  Rows without a key are kept in a bucket like any others."""
        schema = T.StructType([f for f in rows.schema if f.name != "bucket"]).json()
        self._write(rows, range(buckets), 0, buckets, key, schema)

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """All rows, or those of some buckets."""
        current = self._current()
        schema = T.StructType.fromJson(json.loads(current[0]["schema"]))
        folders = [f"{r['folder']}/bucket={r['bucket']}" for r in current
                   if r["folder"] and (buckets is None or r["bucket"] in buckets)]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def replace(self, keys: DataFrame, rows: DataFrame) -> None:
        """Put ``rows`` in the place of all stored rows with one of the ``keys``; rows with other keys are ignored."""
        name = self._current()[0]["key"]
        self.update(keys, lambda stored: stored.join(keys, name, "left_anti").select(*stored.columns).unionByName(
            rows.join(keys, name, "left_semi").select(*stored.columns)))

    def update(self, keys: DataFrame, change: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the buckets of ``keys`` by what ``change`` makes of their rows."""
        current = self._current()
        name, count, schema = (current[0][c] for c in ("key", "buckets", "schema"))
        # At most one row per bucket reaches the calling process.
        touched = [r["bucket"] for r in keys.select(self._bucket(name, count).alias("bucket")).distinct().collect()]
        if touched:
            self._write(change(self.read(touched)), touched, max(r["version"] for r in current) + 1, count, name, schema)

    @staticmethod
    def _bucket(key: str, buckets: int) -> F.Column:
        return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")

    def _write(self, rows: DataFrame, touched, version: int, buckets: int, key: str, schema: str) -> None:
        folder = f"{self.path}/data/{version}-{uuid.uuid4().hex[:12]}"
        rows.withColumn("bucket", self._bucket(key, buckets)).write.partitionBy("bucket").parquet(folder)
        try:
            filled = {r["bucket"] for r in self.spark.read.parquet(folder).select("bucket").distinct().collect()}
        except AnalysisException:  # no rows, no files
            filled = set()
        named = [(version, b, folder if b in filled else None, buckets, key, schema) for b in touched]
        self.spark.createDataFrame(named, _VERSIONS).coalesce(1).write.mode("append").parquet(f"{self.path}/versions")

    def _current(self) -> list:
        """The newest entry of each bucket."""
        return (self.spark.read.schema(_VERSIONS).parquet(f"{self.path}/versions")
                .groupBy("bucket").agg(F.max_by(F.struct("*"), "version").alias("v")).select("v.*").collect())
