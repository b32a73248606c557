"""Daily exploit scores: load validation, per-day replacement, retention and backfill.

A load is every landed row sharing ``(score_date, loaded_at)``. Loads are
validated independently with one grouped aggregate; each score day keeps the
rows of its latest accepted load. Per-load summaries have one row per landed
file, so joining them back is a small broadcast-sized join keyed by the day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchwise.functions.text import is_cve_id

LOAD = ["score_date", "loaded_at"]
STORED = ["score_date", "cve_id", "epss", "percentile", "model_version", "loaded_at"]


def neighbours(scores: DataFrame) -> DataFrame:
    """Rows, problems and ids found per load and block of 64 neighbouring ids, or per id that is no number."""
    cve = F.col("cve_id")
    valid = F.coalesce(is_cve_id(cve), F.lit(False))
    # The leading 1 keeps zeros apart: CVE-2016-0100 is 120160100. Ids with too many digits stay text.
    number = F.when(valid & (F.length(cve) <= 22), F.concat(F.lit("1"), F.substring(cve, 5, 4), F.substring(cve, 10, 13)).cast("bigint"))
    rows = scores.select(*LOAD, "epss", "percentile", valid.alias("valid"), number.alias("number"), F.when(number.isNull(), cve).alias("text"))
    return rows.groupBy(*LOAD, F.shiftright("number", 6).alias("block"), "text").agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_or(F.expr("shiftleft(1L, cast(number & 63 as int))")).alias("found"),
        F.count_if(~F.col("valid")).alias("bad_ids"),
        F.count_if(F.col("epss").isNull() | (F.col("epss") < 0) | (F.col("epss") > 1)).alias("bad_scores"),
        F.count_if((F.col("percentile") < 0) | (F.col("percentile") > 1)).alias("bad_percentiles"),
    )


def validate(scores: DataFrame, min_rows: int = 1) -> DataFrame:
    """Problem counts per load; `refused` when any is found or the load is too small.

    Repeats are counted as rows minus distinct ids. Valid ids are numbers, and 64 neighbouring ones
    share a row with a bit for each, so that a load, which names most ids of a year, is shuffled as few rows.
    """
    near = neighbours(scores)
    distinct = F.when(F.col("block").isNotNull(), F.bit_count("found")).otherwise(F.col("text").isNotNull().cast("int"))
    per_load = near.groupBy(*LOAD).agg(
        F.sum("n").alias("row_count"),
        (F.sum("n") - F.sum(distinct)).alias("duplicates"),
        F.sum("bad_ids").alias("bad_ids"),
        F.sum("bad_scores").alias("bad_scores"),
        F.sum("bad_percentiles").alias("bad_percentiles"),
    )
    return per_load.select(
        *LOAD,
        *[F.col(c).cast("bigint").alias(c) for c in ["row_count", "duplicates", "bad_ids", "bad_scores", "bad_percentiles"]],
    ).withColumn(
        "refused",
        (F.col("row_count") < min_rows)
        | (F.col("duplicates") > 0)
        | (F.col("bad_ids") > 0)
        | (F.col("bad_scores") > 0)
        | (F.col("bad_percentiles") > 0),
    )


def chosen_rows(scores: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Each day's rows from its latest accepted load, as judged by `validate`.

    One load per calendar day is chosen, so the broadcast side has a few thousand
    rows after a decade and the scores are not shuffled.
    """
    chosen = verdicts.filter(~F.col("refused")).groupBy("score_date").agg(F.max("loaded_at").alias("loaded_at"))
    return scores.join(F.broadcast(chosen), LOAD, "left_semi").select(*STORED)


def ingest(scores: DataFrame, min_rows: int = 1) -> DataFrame:
    """Stored scores: each day's rows from its latest accepted load."""
    return chosen_rows(scores, validate(scores, min_rows))


def latest(stored: DataFrame) -> DataFrame:
    """Scores of the latest stored day overall; never carried forward per CVE.

    The latest day is looked up first (a single value), so the scan of the scores
    skips the parts of files that hold other days.
    """
    last_day = stored.agg(F.max("score_date")).first()[0]
    if last_day is None:
        return stored.select("cve_id", "score_date", "epss", "percentile").limit(0)
    return stored.filter(F.col("score_date") == F.lit(last_day)).select("cve_id", "score_date", "epss", "percentile")


def replace_day(store: DataFrame, new_rows: DataFrame, day: dt.date) -> DataFrame:
    """The store with one day's rows replaced by a newly accepted load.

    When no accepted load exists for the day, the store is returned unchanged.
    """
    day_lit = F.lit(day).cast("date")
    has_new = new_rows.filter(F.col("score_date") == day_lit).select("score_date").distinct()
    kept = store.join(F.broadcast(has_new), "score_date", "left_anti")
    return kept.unionByName(new_rows.filter(F.col("score_date") == day_lit).select(*STORED))


def retention(stored: DataFrame, keep_days: int = 35) -> DataFrame:
    """Per stored day: rows, and whether it is kept (recent window or first day of its month)."""
    days = stored.groupBy("score_date").agg(F.count(F.lit(1)).alias("row_count"))
    firsts = days.groupBy(F.trunc("score_date", "month").alias("_m")).agg(F.min("score_date").alias("_first"))
    last = days.agg(F.max("score_date").alias("_last"))
    return (
        days.join(F.broadcast(last))
        .withColumn("_m", F.trunc("score_date", "month"))
        .join(F.broadcast(firsts), "_m")
        .select(
            "score_date",
            "row_count",
            (
                (F.col("score_date") >= F.date_sub(F.col("_last"), keep_days))
                | (F.col("score_date") == F.col("_first"))
            ).alias("kept"),
        )
    )


def backfill_plan(
    available_days: DataFrame, stored_days: DataFrame, since: dt.date, until: dt.date
) -> DataFrame:
    """For each month from `since` to `until` without a stored day, the earliest
    available day among its days 1 to 3 (not after `until`); else the month is skipped."""
    spark = available_days.sparkSession
    months = spark.range(1).select(
        F.explode(
            F.sequence(
                F.trunc(F.lit(since).cast("date"), "month"),
                F.trunc(F.lit(until).cast("date"), "month"),
                F.expr("INTERVAL 1 MONTH"),
            )
        ).alias("month")
    )
    stored_months = stored_days.select(F.trunc("score_date", "month").alias("month")).distinct()
    open_months = months.join(stored_months, "month", "left_anti")
    picks = (
        available_days.filter(
            (F.dayofmonth("score_date") <= 3) & (F.col("score_date") <= F.lit(until).cast("date"))
        )
        .groupBy(F.trunc("score_date", "month").alias("month"))
        .agg(F.min("score_date").alias("score_date"))
    )
    return open_months.join(picks, "month").select("month", "score_date")
