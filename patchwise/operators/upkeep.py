"""Stores that last: records in hash buckets, scores by day, and the three tables of the dependency scan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from patchwise.operators import epss, loadlog, nvd
from patchwise.partstore import Change, PartStore
from patchwise.sources.tables import SCHEMAS

RECORDS, SCORES, LOADS = "records", "scores", "load_log"
#: Every accepted version by the run that judged its feed, and how each run judged its feeds.
VERSIONS, FEEDS = "feed_versions", "feeds"
FEED_SCHEMA = "feed string, accepted boolean, run bigint"
#: Hash buckets of the record store; a change rewrites only those that it touches.
BUCKETS = 64
SCORE_SCHEMA = "score_date date, cve_id string, epss double, percentile double, model_version string, loaded_at timestamp_ntz"


def bucket(buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64("cve_id"), F.lit(buckets))


def upsert_records(store: PartStore, incoming: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Merge incoming versions (one per CVE) into the store; returns the records as stored now.

    Incoming rows that are older than the stored ones change nothing, and buckets without a
    change are neither read nor written.
    """
    touched = [str(row[0]) for row in incoming.select(bucket(buckets)).distinct().collect()]
    merged = nvd.upsert(store.read(RECORDS, incoming.schema, touched), incoming)
    facts = incoming.agg(F.count("*").alias("n"), F.max("last_modified").alias("until"))
    load = loadlog.log_rows(facts, "nvd", F.lit(None), F.col("n"), F.current_timestamp(), covered_until=F.col("until"))
    store.commit({RECORDS: Change(merged, bucket(buckets)), LOADS: Change(load, F.expr("uuid()"))})
    return store.read(RECORDS, incoming.schema)


def record_schema(spark: SparkSession) -> StructType:
    """Columns of the records that `merge_feeds` stores."""
    empty = nvd.prepare_records(spark.createDataFrame([], SCHEMAS["nvd_records"]))
    return empty.withColumn("batch_landed_at", F.col("landed_at")).schema


def stored_records(store: PartStore) -> DataFrame:
    """The records that `merge_feeds` keeps, one row per CVE."""
    return store.read(RECORDS, record_schema(store.spark)).select(*nvd.STORE_COLUMNS, *nvd.NESTED_COLUMNS)


def merge_feeds(store: PartStore, run: int, judged: DataFrame, rows: DataFrame, buckets: int = BUCKETS) -> dict[str, Change]:
    """The changes, yet to be committed, that apply newly judged feeds to the record store.

    `judged` has (feed, accepted), and `rows` the accepted versions as `nvd.accepted_rows`
    gives them. Only buckets that hold CVEs of these feeds are read and written. A feed
    that was judged in an earlier run counts as judged now: where it no longer gives the
    stored version of a CVE, the next best one is looked up in the versions of all runs.
    Repeating a run changes nothing.
    """
    schema = record_schema(store.spark)
    rows = rows.select(*schema.names)
    judged = judged.select("feed", "accepted", F.lit(run).cast("bigint").alias("run"))
    names = judged.select("feed")
    earlier = store.read(FEEDS, FEED_SCHEMA).filter(F.col("run") < run)
    earlier = earlier.groupBy("feed").agg(F.max("run").alias("run"), F.max_by("accepted", "run").alias("accepted")).filter("accepted")
    again = [str(row.run) for row in earlier.join(names, "feed", "left_semi").select("run").distinct().collect()]
    versions_schema = StructType([*schema.fields, StructField("run", LongType())])
    replaced = store.read(VERSIONS, versions_schema, again).join(names, "feed", "left_semi")
    touched = [str(row[0]) for row in rows.select(bucket(buckets)).union(replaced.select(bucket(buckets))).distinct().collect()]

    stored = store.read(RECORDS, schema, touched)
    merged = stored.join(names, "feed", "left_anti").unionByName(rows)
    if again:
        version = F.struct("last_modified", "batch_landed_at")
        now = rows.select("cve_id", "feed", version.alias("now"))
        lost = stored.join(names, "feed", "left_semi").select("cve_id", "feed", version.alias("before")).join(now, ["cve_id", "feed"], "left")
        lost = lost.filter(F.col("now").isNull() | (F.col("now") < F.col("before"))).select("cve_id")
        if not lost.isEmpty():
            others = store.read(VERSIONS, versions_schema).join(earlier.join(names, "feed", "left_anti"), ["feed", "run"], "left_semi")
            merged = merged.unionByName(others.join(lost, "cve_id", "left_semi").drop("run"))
    return {
        RECORDS: Change(nvd.merge_batches(merged), bucket(buckets), gone=touched),
        VERSIONS: Change(rows.withColumn("run", F.lit(run).cast("bigint")), F.col("run")),
        FEEDS: Change(judged, F.col("run")),
    }


def keep_scores_up(
    store: PartStore, accepted: DataFrame, since: dt.date, until: dt.date, keep_days: int, stored_from: dt.date | None = None
) -> DataFrame:
    """Load a day for every month without one, then delete old days; returns what became of each day.

    `accepted` are the rows of accepted loads. An empty store starts with those from `stored_from` on.
    """
    day = F.col("score_date")
    if stored_from is not None and not store.parts(SCORES):
        store.commit({SCORES: Change(accepted.filter(day >= F.lit(stored_from)), day)})
    stored = store.read(SCORES, SCORE_SCHEMA).select("score_date").distinct()
    picked = [row.score_date for row in epss.backfill_plan(accepted.select("score_date").distinct(), stored, since, until).collect()]
    if picked:
        rows = accepted.filter(day.isin(picked))
        loads = rows.groupBy("score_date", "loaded_at").agg(F.count("*").alias("n"))
        loads = loadlog.log_rows(loads, "epss", day, F.col("n"), F.col("loaded_at"))
        store.commit({SCORES: Change(rows, day), LOADS: Change(loads, F.col("version"))})
    # One row per stored day.
    days = epss.retention(store.read(SCORES, SCORE_SCHEMA), keep_days).collect()
    gone = [str(row.score_date) for row in days if not row.kept]
    if gone:
        store.commit({SCORES: Change(gone=gone)})
    actions = [(r.score_date, r.row_count, "loaded" if r.score_date in picked and r.kept else "kept" if r.kept else "removed") for r in days]
    return accepted.sparkSession.createDataFrame(actions, "score_date date, row_count bigint, action string")


def replace_together(store: PartStore, tables: dict[str, DataFrame]) -> None:
    """Replace whole tables by one commit, so that readers never see some of them old and some new."""
    store.commit({name: Change(rows, F.lit("all"), gone=["all"]) for name, rows in tables.items()})
