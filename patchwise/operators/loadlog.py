"""Load-log rows and contract enforcement for the written tables.

Every accepted load appends one log row (source, version, rows, URL, hash,
time) after its data is written; a refused load appends nothing. Record
syncs also append a sync row with the newest modification time they cover,
which is the mark the next incremental sync starts from.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patchwise.session import storage_root

LOG_SCHEMA = (
    "source string, version string, row_count bigint, url string, sha256 string, loaded_at timestamp_ntz, "
    "sync_mode string, covered_until timestamp_ntz"
)
LOG_COLUMNS = [f.split(" ")[0] for f in LOG_SCHEMA.split(", ")]


def log_rows(df: DataFrame, source: str, version, row_count, loaded_at, sync_mode=None, covered_until=None, sha256=None) -> DataFrame:
    """Rows of the load log from columns of `df`."""
    return df.select(
        F.lit(source).alias("source"),
        version.cast("string").alias("version"),
        row_count.cast("bigint").alias("row_count"),
        F.lit(None).cast("string").alias("url"),
        (sha256 if sha256 is not None else F.lit(None)).cast("string").alias("sha256"),
        loaded_at.cast("timestamp_ntz").alias("loaded_at"),
        (sync_mode if sync_mode is not None else F.lit(None)).cast("string").alias("sync_mode"),
        (covered_until if covered_until is not None else F.lit(None)).cast("timestamp_ntz").alias("covered_until"),
    )


def kev_rows(verdicts: DataFrame) -> DataFrame:
    """One row per accepted catalog version."""
    ok = verdicts.filter("accepted")
    return log_rows(ok, "kev", F.col("catalog_version"), F.col("entries"), F.col("loaded_at"))


def epss_rows(verdicts: DataFrame) -> DataFrame:
    """One row per accepted load, also of those that a later load of the day replaces."""
    return log_rows(verdicts.filter("not refused"), "epss", F.col("score_date"), F.col("row_count"), F.col("loaded_at"))


def nvd_rows(verdicts: DataFrame) -> DataFrame:
    """One row per accepted record batch, plus one sync row with the newest modification time."""
    batches = verdicts.filter("not refused").select("feed", F.col("row_count").alias("n"), F.col("batch_landed_at").alias("t"), F.col("newest").alias("m"))
    per_batch = log_rows(batches, "nvd", F.col("feed"), F.col("n"), F.col("t"))
    sync = batches.agg(F.sum("n").alias("n"), F.max("t").alias("t"), F.max("m").alias("m"))
    sync_row = log_rows(sync, "nvd_sync", F.lit("feeds"), F.col("n"), F.col("t"), F.lit("feeds"), F.col("m"))
    return per_batch.unionByName(sync_row)


def osv_rows(cache: DataFrame) -> DataFrame:
    refreshed = cache.agg(F.count(F.lit(1)).alias("n"), F.max("fetched_at").alias("t"))
    return log_rows(refreshed, "osv", F.lit(None), F.col("n"), F.col("t"))


def deps_rows(packages: DataFrame, reports: DataFrame) -> DataFrame:
    counts = packages.agg(F.count(F.lit(1)).alias("n")).crossJoin(reports.agg(F.max("resolved_at").alias("t")))
    return log_rows(counts, "deps", F.lit(None), F.col("n"), F.col("t"))


def append(rows: DataFrame, run_id: str) -> str:
    """Append log rows to the run's load log under the storage root; returns the log folder.

    Each append is its own subfolder, so appends from concurrent steps never
    share a commit folder.
    """
    path = f"{storage_root(rows.sparkSession)}/patchwise/{run_id}/load_log"
    rows.select(*LOG_COLUMNS).write.mode("errorifexists").parquet(f"{path}/append={uuid.uuid4().hex}")
    return path


class ContractError(ValueError):
    pass


def enforce(df: DataFrame, ddl: str, not_null: list[str], name: str) -> DataFrame:
    """Refuse a table whose columns, types or not-NULL columns break its declared contract."""
    declared = StructType.fromDDL(ddl)
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = [
        f"{f.name}: " + ("missing" if f.name not in actual else f"type {actual[f.name].simpleString()}")
        for f in declared.fields
        if actual.get(f.name) != f.dataType
    ]
    if problems:
        raise ContractError(f"{name}: {'; '.join(problems)}")
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in not_null]).collect()[0]
    bad = [c for c in not_null if nulls[c]]
    if bad:
        raise ContractError(f"{name}: NULL in {', '.join(bad)}")
    return df
