"""Session helpers: shared checkpoint folder, scratch folders, lineage cuts.

Jobs never write to a machine-local folder on a cluster.  Lineage is cut with
reliable checkpoints under the folder the cluster names in
``spark.checkpoint.dir``; only a local-mode session without that setting gets
a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", partitions: int = 8, app: str = "ledgerlight",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Session for command-line runs and tests (AQE on, UI off, UTC)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables."""
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            return configured.rstrip("/")
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="ledgerlight-ckpt-")
        sc.setCheckpointDir(local)
        return (sc.getCheckpointDir() or local).rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/ledgerlight-work/{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, label: str, path: str | None = None) -> DataFrame:
    """The result stored as Parquet and read from there.

    It goes to ``path``, which must not exist yet, or else to a new folder
    under the shared checkpoint root; ``inputFiles()`` of the returned table
    names the files.
    """
    path = path or scratch_path(df.sparkSession, label)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: survives executor loss and truncates the plan."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
