"""Session settings and the shared storage folder for written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for: UTC, adaptive execution with skew handling.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.ansi.enabled": "true",
}


def storage_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir (else the warehouse).

    Written tables (the mart, priorities, candidates, merged stores) go under
    it so that every executor can read them and a lost executor loses nothing.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        # Without a checkpoint folder, use the session's table warehouse.
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh folder under the storage root for one written table."""
    app = spark.sparkContext.applicationId
    return f"{storage_root(spark)}/patchwise/{app}/{name}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write `df` as Parquet to a new location and return it read back.

    Reading the written files cuts the lineage: later jobs scan columnar files
    instead of recomputing, and survive executor loss.
    """
    spark = df.sparkSession
    path = new_location(spark, name)
    if partition_by:
        # Cluster rows by partition value so each value gets few files; AQE splits
        # a heavy value (the latest score day) and merges light ones.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path) if not partition_by else _read_partitioned(spark, path, df)


def _read_partitioned(spark: SparkSession, path: str, df: DataFrame) -> DataFrame:
    # Partition columns come back last; restore the declared order.
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
