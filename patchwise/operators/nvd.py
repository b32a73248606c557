"""Vulnerability records: per-batch deduplication, validation, merge and change counts.

A batch is every landed row of one feed. Batches are judged independently:
a batch is refused when its deduplicated rows hold a malformed id or miss a
date or status, and a refused batch changes nothing. Because every accepted
batch merges with a later-or-equal rule on ``last_modified``, the final store
is, per CVE, the accepted row with the greatest ``(last_modified, batch order)``;
no sequential loop over batches is needed, and the result does not depend on
how the batches are split into partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patchwise.functions.times import ntz
from patchwise.functions.nested import first_english, vulnerable_cpes
from patchwise.functions.text import is_cve_id

STORE_COLUMNS = [
    "cve_id",
    "source_identifier",
    "published",
    "last_modified",
    "vuln_status",
    "description_en",
    "metrics",
    "cpes",
    "feed",
]
# Nested fields kept in the store for the unnesting views.
NESTED_COLUMNS = ["cve_tags", "weaknesses", "refs"]


def prepare_records(records: DataFrame) -> DataFrame:
    """Reduce landed records early: first English description, vulnerable CPE list.

    The configuration tree is the widest field; it is replaced here by the
    sorted distinct list of vulnerable product strings.
    """
    return records.select(
        "cve_id",
        "source_identifier",
        "published",
        "last_modified",
        "vuln_status",
        first_english(F.col("descriptions")).alias("description_en"),
        "metrics",
        vulnerable_cpes(F.col("configurations")).alias("cpes"),
        "cve_tags",
        "weaknesses",
        "refs",
        "feed",
        "landed_at",
    )


def _version_order() -> list[Column]:
    """Latest last_modified first (NULL last), then greatest metrics text (NULL last).

    Remaining ties prefer the more complete row (nested fields present), then
    fixed tie-breakers, so that the pick is deterministic.
    """
    return [
        F.col("last_modified").desc_nulls_last(),
        F.col("metrics").desc_nulls_last(),
        F.col("weaknesses").isNull().asc(),
        F.col("refs").isNull().asc(),
        F.col("cve_tags").isNull().asc(),
        F.col("description_en").isNull().asc(),
        F.col("vuln_status").asc_nulls_last(),
        F.col("published").desc_nulls_last(),
        F.col("source_identifier").asc_nulls_last(),
        F.col("description_en").asc_nulls_last(),
        F.col("landed_at").desc_nulls_last(),
    ]


def dedupe_batches(prepared: DataFrame) -> DataFrame:
    """One row per (feed, cve_id): the version with the latest modification time."""
    w = Window.partitionBy("feed", "cve_id").orderBy(*_version_order())
    return prepared.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def validate_batches(deduped: DataFrame) -> DataFrame:
    """Problem counts per deduplicated batch; `refused` when any is above zero.

    A yearly feed (name starting 'nvdcve-') must hold at least one record;
    an API page may be empty.
    """
    return deduped.groupBy("feed").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.coalesce(~is_cve_id(F.col("cve_id")), F.lit(True))).alias("bad_ids"),
        F.count_if(F.col("published").isNull() | F.col("last_modified").isNull()).alias("missing_dates"),
        F.count_if(F.col("vuln_status").isNull()).alias("missing_status"),
    ).withColumn(
        "refused",
        (F.col("bad_ids") > 0)
        | (F.col("missing_dates") > 0)
        | (F.col("missing_status") > 0)
        | ((F.col("row_count") < 1) & F.col("feed").startswith("nvdcve-")),
    )


def batch_order(prepared: DataFrame) -> DataFrame:
    """Apply order of batches: landing time, then feed name."""
    return prepared.groupBy("feed").agg(F.min("landed_at").alias("batch_landed_at"))


def accepted_rows(prepared: DataFrame) -> DataFrame:
    """Deduplicated rows of accepted batches, with the batch landing time.

    Accepted batches are few (one row per feed file or page) and are broadcast: a yearly feed
    holds a large share of all rows, which a join by feed would move to one task.
    """
    deduped = dedupe_batches(prepared)
    accepted = validate_batches(deduped).filter(~F.col("refused")).select("feed").join(batch_order(prepared), "feed")
    return deduped.join(F.broadcast(accepted), "feed")


def judge_batches(prepared: DataFrame) -> DataFrame:
    """Per batch: problem counts and `refused` as `validate_batches` finds them, landing time and newest modification.

    Of the nested fields, only whether they are there counts for the choice of a version, so they are not shuffled.
    """
    there = {c: F.when(F.col(c).isNotNull(), True) for c in NESTED_COLUMNS}
    verdicts = validate_batches(dedupe_batches(prepared.drop("cpes").withColumns(there)))
    facts = prepared.groupBy("feed").agg(F.min("landed_at").alias("batch_landed_at"), F.max("last_modified").alias("newest"))
    return verdicts.join(facts, "feed")


def merge_judged(prepared: DataFrame, verdicts: DataFrame) -> DataFrame:
    """What `merge_batches` makes of the accepted batches, with one choice per CVE among all their rows."""
    accepted = verdicts.filter(~F.col("refused")).select("feed", "batch_landed_at")
    w = Window.partitionBy("cve_id").orderBy(
        F.col("last_modified").desc(), F.col("batch_landed_at").desc(), F.col("feed").desc(), *_version_order()
    )
    return prepared.join(accepted, "feed").withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def merge_batches(accepted: DataFrame) -> DataFrame:
    """Final store: per CVE the accepted row with the greatest (last_modified, batch order)."""
    w = Window.partitionBy("cve_id").orderBy(
        F.col("last_modified").desc(), F.col("batch_landed_at").desc(), F.col("feed").desc()
    )
    return accepted.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def change_counts(accepted: DataFrame) -> DataFrame:
    """Per accepted batch: new CVEs and strictly newer updates against the store just before it."""
    w = (
        Window.partitionBy("cve_id")
        .orderBy("batch_landed_at", "feed")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    marked = accepted.select(
        "feed",
        "batch_landed_at",
        "last_modified",
        F.count(F.lit(1)).over(w).alias("_seen"),
        F.max("last_modified").over(w).alias("_stored"),
    )
    counts = marked.groupBy("feed", "batch_landed_at").agg(
        F.count_if(F.col("_seen") == 0).alias("new"),
        F.count_if((F.col("_seen") > 0) & (F.col("last_modified") > F.col("_stored"))).alias("updated"),
    )
    return counts.select("feed", F.col("batch_landed_at").alias("landed_at"), "new", "updated")


def upsert(store: DataFrame, incoming: DataFrame) -> DataFrame:
    """Insert new CVEs; replace a stored row when the incoming one is later or equal; never delete.

    Only the incoming keys are looked up in the store, so a small change set
    does not reshuffle a large store.
    """
    cols = store.columns
    stored_times = store.select("cve_id", F.col("last_modified").alias("_stored"))
    winners = (
        incoming.filter(F.col("last_modified").isNotNull())
        .join(stored_times, "cve_id", "left")
        .filter(F.col("_stored").isNull() | (F.col("last_modified") >= F.col("_stored")))
        .select(*cols)
    )
    kept = store.join(winners.select("cve_id"), "cve_id", "left_anti")
    return kept.unionByName(winners)


def reduce_incoming(prepared: DataFrame) -> DataFrame:
    """One incoming row per CVE across batches: latest last_modified, greatest metrics,
    then latest landing; rows without last_modified dropped."""
    order = _version_order()
    w = Window.partitionBy("cve_id").orderBy(*order[:2], F.col("landed_at").desc(), *order[2:])
    return (
        prepared.withColumn("_rn", F.row_number().over(w))
        .filter("_rn = 1")
        .drop("_rn")
        .filter(F.col("last_modified").isNotNull())
    )


def sync_window(load_history: DataFrame, now: dt.datetime, force: bool = False, full_after_days: int = 90) -> DataFrame:
    """Full or incremental next sync, and the change window to request.

    The mark is the greatest covered_until of 'nvd_sync' rows. Incremental
    syncs re-read one day before the mark to absorb clock skew.
    """
    mark = load_history.filter(F.col("source") == "nvd_sync").agg(F.max("covered_until").alias("mark"))
    now_lit = ntz(now)
    full = F.lit(force) | F.col("mark").isNull() | (F.col("mark") < now_lit - F.expr(f"INTERVAL {full_after_days} DAYS"))
    return mark.select(
        F.when(full, "full").otherwise("incremental").alias("mode"),
        "mark",
        F.when(~full, F.col("mark") - F.expr("INTERVAL 1 DAY")).alias("window_start"),
        F.when(~full, now_lit).alias("window_end"),
    )
