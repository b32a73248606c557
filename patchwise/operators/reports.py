"""Reports over the mart, priorities, backtest and load log.

Top-k reports use `orderBy(...).limit(n)`, which Spark runs as a per-partition
top-k followed by a small merge; nothing sorts the whole table into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patchwise.functions.times import ntz
from patchwise.operators.backtest import STRATEGIES


def _round(x, places: int):
    scale = 10**places
    return F.round(x * F.lit(scale)) / F.lit(scale)


REPORT_COLUMNS = ["priority_rank", "cve_id", "vendor", "product", "remediation", "ssvc_decision", "priority_reason"]


def top_priorities(
    priorities_wide: DataFrame,
    n: int = 20,
    vendor: str | None = None,
    product: str | None = None,
    since: dt.datetime | None = None,
) -> DataFrame:
    """First n by global rank, optionally filtered; ranks are not renumbered.
    Vendor and product are case-insensitive substrings ('%' and '_' act as wildcards)."""
    rows = priorities_wide
    if vendor is not None:
        rows = rows.filter(F.col("vendor").ilike(f"%{vendor}%"))
    if product is not None:
        rows = rows.filter(F.col("product").ilike(f"%{product}%"))
    if since is not None:
        rows = rows.filter(F.col("published") >= ntz(since))
    return rows.orderBy("priority_rank").limit(n).select(*REPORT_COLUMNS)


def not_yet_exploited(priorities_wide: DataFrame, n: int = 100) -> DataFrame:
    return priorities_wide.filter(~F.col("in_kev")).orderBy("priority_rank").limit(n).select(*REPORT_COLUMNS)


def recent_kev(mart_wide: DataFrame, kev_clean: DataFrame, days: int = 60) -> DataFrame:
    last = kev_clean.agg(F.max("date_added").alias("_last"))
    return (
        mart_wide.crossJoin(F.broadcast(last))
        .filter(F.col("kev_date_added") >= F.date_sub("_last", days))
        .select(
            "cve_id",
            "vendor",
            "product",
            "kev_date_added",
            "kev_ransomware",
            F.to_date("published").alias("published"),
            "epss_percentile",
            "cvss_score",
            F.coalesce(F.col("epss_percentile") >= 0.9, F.lit(False)).alias("high_percentile"),
        )
        .orderBy(F.col("kev_date_added").desc(), "cve_id")
    )


def cvss_sources(mart_wide: DataFrame, first_year: int = 2018) -> DataFrame:
    p = F.col("cvss3_provider")

    def share(value: str):
        return _round(F.try_divide(F.count_if(p == value), F.count_if(p.isNotNull())), 3)

    return (
        mart_wide.filter(F.year("published") >= first_year)
        .groupBy(F.year("published").cast("int").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("cves"),
            share("nvd").alias("nvd"),
            share("cna").alias("cna"),
            share("other").alias("other"),
            _round(F.try_divide(F.count_if(F.col("cvss3_score").isNull()), F.count(F.lit(1))), 3).alias("none"),
        )
        .orderBy("year")
    )


def coverage_matrix(coverage: DataFrame, budgets) -> DataFrame:
    wide = coverage.groupBy("strategy").pivot("budget", list(budgets)).agg(F.first("coverage"))
    strategies = coverage.sparkSession.createDataFrame([(s,) for s in STRATEGIES], "strategy string")
    present = strategies.join(coverage.select("strategy").distinct(), "strategy", "left_semi")
    out = present.join(wide, "strategy", "left")
    return out.select("strategy", *[F.col(str(b)).cast("double").alias(f"b{b}") for b in budgets])


def period_matrix(by_period: DataFrame, split: dt.date, budget: int = 1000) -> DataFrame:
    before, after = f"before {split.year}", f"from {split.year}"
    rows = by_period.filter(F.col("budget") == budget)
    strategies = by_period.select("strategy").distinct()
    wide = rows.groupBy("strategy").pivot("period", [before, after]).agg(F.first("coverage"))
    return strategies.join(wide, "strategy", "left").select(
        "strategy",
        F.col(f"`{before}`").cast("double").alias(f"before_{split.year}"),
        F.col(f"`{after}`").cast("double").alias(f"from_{split.year}"),
    )


def reach_summary(reach: DataFrame) -> DataFrame:
    counts = reach.groupBy("reach").agg(F.count(F.lit(1)).alias("additions"))
    total = reach.agg(F.count(F.lit(1)).alias("_all"))
    return (
        counts.crossJoin(F.broadcast(total))
        .select("reach", "additions", _round(F.try_divide(F.col("additions"), F.col("_all")), 3).alias("share"))
        .orderBy(F.col("additions").desc(), "reach")
    )


def latest_loads(load_history: DataFrame) -> DataFrame:
    """Latest load per source (ties: greatest version, NULL last).

    A grouped maximum over a struct is combined per task before the shuffle,
    so a source with most of the history does not land in one task.
    """
    latest = load_history.groupBy("source").agg(
        F.max(
            F.struct(
                F.col("loaded_at"),
                F.col("version").isNotNull().alias("has_version"),
                F.col("version"),
                F.col("row_count"),
            )
        ).alias("_l")
    )
    return latest.select(
        "source",
        F.col("_l.version").alias("version"),
        F.col("_l.row_count").alias("row_count"),
        F.date_format("_l.loaded_at", "yyyy-MM-dd HH:mm").alias("loaded"),
    )


def dataset_status(nvd_store: DataFrame, kev_catalog: DataFrame, epss_store: DataFrame, load_history: DataFrame) -> DataFrame:
    nvd = nvd_store.agg(F.count(F.lit(1)).alias("nvd_rows"))
    kev = kev_catalog.agg(F.count(F.lit(1)).alias("kev_rows"), F.max("catalog_version").alias("kev_version"))
    days = epss_store.groupBy("score_date").agg(F.count(F.lit(1)).alias("_n"))
    epss = days.agg(
        F.count(F.lit(1)).alias("epss_days"),
        F.min("score_date").alias("epss_first"),
        F.max("score_date").alias("epss_last"),
        F.max_by("_n", "score_date").alias("epss_latest_rows"),
    )
    log = load_history.agg(
        F.max(F.when(F.col("source") == "nvd_sync", F.col("covered_until"))).alias("sync_mark"),
        F.max("loaded_at").alias("last_load"),
    )
    return nvd.crossJoin(kev).crossJoin(epss).crossJoin(log).select(
        F.col("nvd_rows").cast("bigint"),
        F.col("kev_rows").cast("bigint"),
        "kev_version",
        F.col("epss_days").cast("bigint"),
        "epss_first",
        "epss_last",
        F.col("epss_latest_rows").cast("bigint"),
        "sync_mark",
        "last_load",
    )


def cvss_disagreement(mart_wide: DataFrame) -> DataFrame:
    both = mart_wide.filter(F.col("nvd31_score").isNotNull() & F.col("cna31_score").isNotNull())
    # Scores have one decimal; as doubles, 4.1 - 3.1 is less than 1.
    nvd, cna = F.col("nvd31_score").cast("decimal(3,1)"), F.col("cna31_score").cast("decimal(3,1)")
    n = F.count(F.lit(1))
    return both.agg(
        n.alias("cves"),
        F.try_divide(F.count_if(nvd != cna), n).alias("differ"),
        F.try_divide(F.count_if(F.abs(nvd - cna) >= 1), n).alias("differ_by_1"),
        F.try_divide(F.count_if((nvd >= 7) != (cna >= 7)), n).alias("straddle_7"),
    ).select(F.col("cves").cast("bigint"), "differ", "differ_by_1", "straddle_7")


def derivation_agreement(mart_wide: DataFrame, assessed: DataFrame) -> DataFrame:
    rows = mart_wide.join(assessed.select("cve_id"), "cve_id", "left_semi").select(
        F.col("ssvc_automatable").alias("a_automatable"),
        F.when(F.col("vector_automatable"), "yes").when(~F.col("vector_automatable"), "no").alias("d_automatable"),
        F.col("ssvc_technical_impact").alias("a_technical_impact"),
        F.when(F.col("vector_total_impact"), "total").when(~F.col("vector_total_impact"), "partial").alias(
            "d_technical_impact"
        ),
        F.col("ssvc_exploitation").alias("a_exploitation"),
        F.when(F.col("in_kev"), "active").when(F.col("has_exploit_ref"), "poc").otherwise("none").alias(
            "d_exploitation"
        ),
    )
    inputs = ["automatable", "technical_impact", "exploitation"]
    long = rows.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("input"), F.col(f"a_{i}").alias("a"), F.col(f"d_{i}").alias("d"))
                    for i in inputs
                ]
            )
        ).alias("x")
    ).select("x.*")
    both = F.col("a").isNotNull() & F.col("d").isNotNull()
    agg = long.groupBy("input").agg(
        F.count_if(both).alias("compared"), F.count_if(both & (F.col("a") == F.col("d"))).alias("_same")
    )
    names = mart_wide.sparkSession.createDataFrame([(i,) for i in inputs], "input string")
    return names.join(agg, "input", "left").select(
        "input",
        F.coalesce("compared", F.lit(0)).cast("bigint").alias("compared"),
        F.try_divide(F.col("_same"), F.col("compared")).cast("double").alias("agreement"),
    )


def manifest_value(key: str):
    """The value of a key in the `manifest` column, NULL if it is missing."""
    lines = F.split(F.col("manifest"), "\r\n")
    pairs = F.transform(
        lines,
        lambda ln: F.struct(
            F.substring_index(ln, ":", 1).alias("k"),
            F.when(F.instr(ln, ":") > 0, F.substr(ln, F.instr(ln, ":") + 1)).alias("v"),
        ),
    )
    return F.try_element_at(F.filter(pairs, lambda p: (p["k"] == key) & p["v"].isNotNull()), F.lit(1))["v"]


def feed_integrity(landed_feeds: DataFrame) -> DataFrame:
    """Byte size and SHA-256 of each landed feed's content against its manifest."""
    size = F.octet_length(F.col("content"))
    digest = F.sha2(F.encode(F.col("content"), "UTF-8"), 256)
    staged = landed_feeds.select(
        "feed_name",
        "manifest",
        manifest_value("size").alias("_size"),
        manifest_value("sha256").alias("_sha"),
        size.alias("_actual_size"),
        digest.alias("_actual_sha"),
    )
    size_ok = F.col("_size").try_cast("bigint") == F.col("_actual_size")
    sha_ok = F.lower(F.col("_sha")) == F.col("_actual_sha")
    return staged.select(
        "feed_name",
        F.when(F.col("_size").isNotNull(), F.coalesce(size_ok, F.lit(False))).alias("size_ok"),
        sha_ok.alias("sha_ok"),
        F.when(F.col("manifest").isNull(), "no manifest")
        .when(F.coalesce(size_ok, F.lit(False)) & F.coalesce(sha_ok, F.lit(False)), "ok")
        .otherwise("mismatch")
        .alias("status"),
    )


def changed_feeds(landed_feeds: DataFrame, load_history: DataFrame) -> DataFrame:
    """Landed feeds whose content differs from the latest logged load of that feed."""
    digest = F.upper(F.sha2(F.encode(F.col("content"), "UTF-8"), 256))
    feeds = landed_feeds.select("feed_name", digest.alias("sha256"))
    w = Window.partitionBy("version").orderBy(F.col("loaded_at").desc())
    last = (
        load_history.filter(F.col("source") == "nvd")
        .withColumn("_rn", F.row_number().over(w))
        .filter("_rn = 1")
        .select(F.col("version").alias("feed_name"), F.col("sha256").alias("_logged"))
    )
    joined = feeds.join(last, "feed_name", "left")
    same = F.coalesce(F.upper(F.col("_logged")) == F.col("sha256"), F.lit(False))
    return joined.filter(~same).select("feed_name", "sha256")


def vendor_summary(priorities_wide: DataFrame) -> DataFrame:
    """Per vendor: CVEs, catalogued ones, act/attend decisions, best global rank and top score.

    A few vendors hold a large share of CVEs; the grouped aggregate combines
    partial counts per task before the shuffle, so a hot vendor costs no more
    than its share of rows. The catalog writes supplier names with capitals and
    spaces, product strings in lower case with underscores; both count as one vendor.
    """
    vendor = F.regexp_replace(F.lower(F.trim("vendor")), r"\s+", "_")
    return (
        priorities_wide.groupBy(vendor.alias("vendor"))
        .agg(
            F.count(F.lit(1)).alias("cves"),
            F.count_if("in_kev").alias("in_kev"),
            F.count_if(F.col("ssvc_decision") == "act").alias("act"),
            F.count_if(F.col("ssvc_decision") == "attend").alias("attend"),
            F.min("priority_rank").alias("best_rank"),
            F.max("epss").alias("max_epss"),
        )
        .select(
            "vendor",
            *[F.col(c).cast("bigint").alias(c) for c in ["cves", "in_kev", "act", "attend", "best_rank"]],
            "max_epss",
        )
    )


def epss_movers(stored_scores: DataFrame, n: int = 100) -> DataFrame:
    """The n CVEs whose score rose most from the previous stored day to the latest one.

    Both days are looked up first (two values from the day partitions), so the
    scan reads only those two partitions; the join is on CVE id.
    """
    days = [r[0] for r in stored_scores.select("score_date").distinct().orderBy(F.col("score_date").desc()).limit(2).collect()]
    if len(days) < 2:
        return stored_scores.sparkSession.createDataFrame(
            [], "cve_id string, previous_date date, latest_date date, previous_epss double, latest_epss double, change double"
        )
    latest, previous = days
    now = stored_scores.filter(F.col("score_date") == F.lit(latest)).select("cve_id", F.col("epss").alias("latest_epss"))
    before = stored_scores.filter(F.col("score_date") == F.lit(previous)).select(
        "cve_id", F.col("epss").alias("previous_epss")
    )
    return (
        now.join(before, "cve_id")
        .select(
            "cve_id",
            F.lit(previous).alias("previous_date"),
            F.lit(latest).alias("latest_date"),
            "previous_epss",
            "latest_epss",
            (F.col("latest_epss") - F.col("previous_epss")).alias("change"),
        )
        .orderBy(F.col("change").desc(), F.col("cve_id"))
        .limit(n)
    )
