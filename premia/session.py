"""Session settings the jobs rely on.

Timestamps are zone-less, so the session zone is pinned to UTC; ANSI mode stays on so
that bad casts fail loudly unless written as ``try_cast``.  AQE re-plans joins from
runtime sizes and splits skewed partitions, which matters because a single group policy
or journal can hold a large share of all ledger lines.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}
COMPRESSION = "zstd"  # of written tables; a third smaller than Spark's default


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs need to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def local_session(
    cores: int = 8, shuffle_partitions: int = 8, app: str = "premia", checkpoints: str | None = None
) -> SparkSession:
    """A local session for development and tests (no web UI).

    ``checkpoints`` is the folder used for checkpoints when the session names none.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoints and not (spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)):
        spark.sparkContext.setCheckpointDir(checkpoints)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints.

    The context's folder wins, then ``spark.checkpoint.dir``; where neither is set, a
    folder in the warehouse is used, which all machines reach as well.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse}/checkpoints")
    return sc.getCheckpointDir()


def shared_folder(spark: SparkSession) -> str:
    """The folder for results that later sessions look for: ``spark.premia.results.dir``,
    else the shared checkpoint folder.

    Spark gives every session a checkpoint folder of its own; this is the one above it.
    """
    named = spark.conf.get("spark.premia.results.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    return (named or checkpoint_dir(spark).rstrip("/").rpartition("/")[0]).rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    The rows are written to the shared checkpoint folder, so later stages neither
    recompute nor re-plan the subtree, and a lost executor changes nothing in them.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, for frames of many columns that several later steps read.

    The rows are Parquet files, of which each step decodes only the columns it needs.
    """
    folder = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/frames/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(folder, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
