"""Views of stored vulnerability records and their per-CVE summaries.

Unnesting views (scores, assessments, weaknesses, links) explode the nested
fields for reporting. The per-CVE summaries used by the mart are computed on
the same lists inside each row, which keeps the mart free of shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchwise.functions import nested as N
from patchwise.functions.text import strip_ws

COORDINATOR_ROLE = "CISA Coordinator"


def nvd_cves(store: DataFrame) -> DataFrame:
    return store.select(
        "cve_id",
        "published",
        "last_modified",
        "vuln_status",
        (F.col("vuln_status") == "Rejected").alias("is_rejected"),
        strip_ws(F.col("description_en")).alias("description"),
        N.flat_tags(F.col("cve_tags")).alias("tags"),
    )


def nvd_cvss(store: DataFrame) -> DataFrame:
    return store.select("cve_id", F.inline(N.cvss_entries(F.col("metrics"))))


def nvd_ssvc(store: DataFrame) -> DataFrame:
    return store.select("cve_id", F.inline(N.ssvc_entries(F.col("metrics"))))


def nvd_weaknesses(store: DataFrame) -> DataFrame:
    return store.select("cve_id", F.inline(N.weakness_rows(F.col("weaknesses")))).withColumn(
        "is_specific", F.col("cwe").startswith("CWE-")
    )


def nvd_references(store: DataFrame) -> DataFrame:
    return store.select("cve_id", F.inline(N.reference_rows(F.col("refs"))))


def nvd_vulnerable_cpes(store: DataFrame) -> DataFrame:
    return store.select("cve_id", F.coalesce("cpes", F.array().cast("array<string>")).alias("cpes"))


def with_scores(df: DataFrame) -> DataFrame:
    """Add `_cvss` (every score) and `_picks` (one chosen score per family).

    Each stage is its own projection so that the metrics JSON is parsed once
    per row; Spark does not merge projections that would repeat costly work.
    """
    entries = df.withColumn("_cvss", N.cvss_entries(F.col("metrics")))
    return entries.withColumn("_picks", N.chosen_scores(F.col("_cvss"), F.col("source_identifier")))


def cvss_choice(store: DataFrame) -> DataFrame:
    picks = with_scores(store).select("cve_id", F.inline("_picks"))
    return picks.select("cve_id", "family", "provider", "version", "source", "score", "vector", "severity")


def _family(picks, fam: str):
    return F.try_element_at(F.filter(picks, lambda p: p["family"] == fam), F.lit(1))


def with_headline(df: DataFrame) -> DataFrame:
    """Add the headline score columns (see `headline_columns`) to rows with `_picks`."""
    staged = with_scores(df).select(
        "*",
        _family(F.col("_picks"), "3").alias("_v3"),
        _family(F.col("_picks"), "4").alias("_v4"),
        _family(F.col("_picks"), "2").alias("_v2"),
        N.max_v31_score(F.col("_cvss"), F.col("source_identifier"), "nvd").alias("nvd31_score"),
        N.max_v31_score(F.col("_cvss"), F.col("source_identifier"), "cna").alias("cna31_score"),
    )
    return staged.select("*", *headline_columns()).drop("_cvss", "_picks", "_v3", "_v4", "_v2")


def headline_columns() -> list:
    """Score columns per family, the headline score and the disagreement flag."""
    v3, v4, v2 = F.col("_v3"), F.col("_v4"), F.col("_v2")
    nvd31, cna31 = F.col("nvd31_score"), F.col("cna31_score")
    return [
        # One family gives score, severity and version together, also where its score is missing.
        F.when(v3.isNotNull(), v3["score"]).when(v4.isNotNull(), v4["score"]).otherwise(v2["score"]).alias("cvss_score"),
        F.when(v3.isNotNull(), v3["severity"])
        .when(v4.isNotNull(), v4["severity"])
        .otherwise(v2["severity"])
        .alias("cvss_severity"),
        F.when(v3.isNotNull(), "3").when(v4.isNotNull(), "4").when(v2.isNotNull(), "2").alias("cvss_version"),
        v3["score"].alias("cvss3_score"),
        v3["vector"].alias("cvss3_vector"),
        v3["severity"].alias("cvss3_severity"),
        v3["provider"].alias("cvss3_provider"),
        v4["score"].alias("cvss4_score"),
        v4["vector"].alias("cvss4_vector"),
        v2["score"].alias("cvss2_score"),
        v2["vector"].alias("cvss2_vector"),
        (nvd31 != cna31).alias("cvss3_sources_disagree"),
    ]


HEADLINE = [
    "cvss_score", "cvss_severity", "cvss_version", "cvss3_score", "cvss3_vector", "cvss3_severity",
    "cvss3_provider", "cvss4_score", "cvss4_vector", "cvss2_score", "cvss2_vector", "cvss3_sources_disagree",
]


def cvss_headline(store: DataFrame) -> DataFrame:
    return with_headline(store).select("cve_id", *HEADLINE)


def with_products(df: DataFrame) -> DataFrame:
    """Add main_vendor, main_product, products and product_count from `cpes`."""
    counted = df.withColumn("_pairs", N.products(F.col("cpes")))
    # Main pair: most strings, ties by vendor then product.
    main = F.array_min(
        F.transform(
            F.col("_pairs"),
            lambda p: F.struct((-p["n"]).alias("neg_n"), p["vendor"].alias("vendor"), p["product"].alias("product")),
        )
    )
    names = F.array_sort(F.transform(F.col("_pairs"), lambda p: F.concat(p["vendor"], F.lit(":"), p["product"])))
    staged = counted.withColumn("_main", main)
    return staged.select(
        "*",
        F.col("_main.vendor").alias("main_vendor"),
        F.col("_main.product").alias("main_product"),
        F.array_distinct(names).alias("products"),
        F.size("_pairs").alias("product_count"),
    ).drop("_pairs", "_main")


def cve_products(store: DataFrame) -> DataFrame:
    return (
        with_products(store)
        .filter(F.col("product_count") > 0)
        .select(
            "cve_id",
            F.col("main_vendor").alias("vendor"),
            F.col("main_product").alias("product"),
            "products",
            F.size("products").alias("product_count"),
        )
    )


def reference_columns() -> list:
    refs = F.col("refs")
    return [
        F.size(N.reference_rows(refs)).cast("bigint").alias("reference_count"),
        N.any_tagged(refs, "Exploit").alias("has_exploit_ref"),
        N.any_tagged(refs, "Patch").alias("has_patch_ref"),
        N.any_tagged(refs, "Vendor Advisory").alias("has_vendor_advisory"),
    ]


def cve_reference_flags(store: DataFrame) -> DataFrame:
    return store.select("cve_id", *reference_columns()).filter(F.col("reference_count") > 0)


def with_assessment(df: DataFrame) -> DataFrame:
    """Add `_a`, the latest coordinator assessment of the row (see `latest_assessment`)."""
    staged = df.withColumn("_ssvc", N.ssvc_entries(F.col("metrics")))
    return staged.withColumn("_a", latest_assessment(F.col("_ssvc"))).drop("_ssvc")


def latest_assessment(entries):
    """Latest coordinator assessment: latest time (NULL last), then source,
    exploitation, automatable, technical impact ascending (NULL last)."""
    coord = F.filter(entries, lambda s: s["role"] == COORDINATOR_ROLE)
    big = F.lit("")
    keyed = F.transform(
        coord,
        lambda s: F.struct(
            s["assessed_at"].isNull().alias("no_time"),
            F.coalesce(
                -F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), s["assessed_at"]),
                F.lit(0),
            ).alias("neg_time"),
            s["source"].isNull().alias("s0"),
            F.coalesce(s["source"], big).alias("s1"),
            s["exploitation"].isNull().alias("e0"),
            F.coalesce(s["exploitation"], big).alias("e1"),
            s["automatable"].isNull().alias("a0"),
            F.coalesce(s["automatable"], big).alias("a1"),
            s["technical_impact"].isNull().alias("t0"),
            F.coalesce(s["technical_impact"], big).alias("t1"),
            s.alias("row"),
        ),
    )
    return F.array_min(keyed)["row"]


def cve_ssvc_latest(store: DataFrame) -> DataFrame:
    return (
        with_assessment(store.select("cve_id", "metrics"))
        .withColumnRenamed("_a", "a")
        .filter(F.col("a").isNotNull())
        .select(
            "cve_id",
            F.col("a.assessed_at").alias("assessed_at"),
            F.col("a.exploitation").alias("exploitation"),
            F.col("a.automatable").alias("automatable"),
            F.col("a.technical_impact").alias("technical_impact"),
        )
    )


def cve_cwes(store: DataFrame) -> DataFrame:
    return (
        store.select("cve_id", N.specific_cwes(F.col("weaknesses")).alias("cwes"))
        .filter(F.size("cwes") > 0)
    )
