"""Session settings and shared storage locations used by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on.

    Timestamps are parsed and dates are taken in UTC, so the session time zone
    must be UTC whatever the caller configured.  Adaptive execution stays on:
    it coalesces small shuffle partitions, turns joins whose measured side is
    small into broadcast joins at run time, and splits skewed join partitions.
    """
    spark.conf.set("spark.sql.session.timeZone", UTC)
    # Cleaning projections are large expression trees; inferring constraints
    # across the joins above them multiplies those trees without adding any
    # filter the plans need, so constraint propagation is switched off.
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")
    # A notice may repeat a member; the last one counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, creating a default.

    A cluster names its shared folder in ``spark.checkpoint.dir``; it is used as
    is.  Only a local session may do without: it gets a folder below its
    warehouse directory, which on a cluster need not be shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared checkpoint root for one run."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/incident_lakehouse/{name}/{uuid.uuid4().hex}"


#: How stored tables are compressed: tighter than Spark's default, to spare disk and network.
COMPRESSION = "zstd"


def materialize(df, name: str):
    """Write ``df`` once as Parquet below the shared checkpoint folder and read it back.

    Cuts the lineage: every later use reads the stored rows instead of
    recomputing them, and a lost executor cannot change them.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.parquet(path)


def batch_name(spark: SparkSession, batch_id: int) -> str:
    """Name of a micro-batch that no other stream uses.

    Spark keeps a stream's id with its checkpoint, so a replayed batch gets its
    old name, and a stream with a new checkpoint never writes over an older one.
    """
    stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"stream-{stream}-{batch_id:012d}"
