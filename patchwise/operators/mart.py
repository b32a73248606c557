"""The enriched vulnerability mart: one row per non-rejected CVE.

Every per-CVE summary of the record is computed inside its stored row, so the
mart costs one scan of the record store plus two key joins: the catalog and
the latest scores. AQE picks broadcast or sort-merge for each from runtime sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchwise.functions import nested as N
from patchwise.functions import vectors as V
from patchwise.functions.text import strip_ws
from patchwise.operators.records import reference_columns, with_assessment, with_headline, with_products

MART_SCHEMA = (
    "cve_id string, published timestamp_ntz, last_modified timestamp_ntz, vuln_status string, "
    "description string, tags array<string>, cvss_score double, cvss_severity string, cvss_version string, "
    "cvss3_vector string, cvss4_vector string, cvss2_vector string, cvss3_sources_disagree boolean, "
    "vendor string, product string, cwes array<string>, in_kev boolean, kev_date_added date, "
    "kev_ransomware boolean, epss double, epss_percentile double, ssvc_exploitation string, "
    "ssvc_automatable string, ssvc_technical_impact string, ssvc_assessed_at timestamp_ntz, "
    "has_exploit_ref boolean, has_patch_ref boolean, reference_count bigint"
)
MART_COLUMNS = [f.split(" ")[0] for f in MART_SCHEMA.split(", ")]
NOT_NULL = ["cve_id", "in_kev"]


def mart_wide(store: DataFrame, kev_clean: DataFrame, epss_latest: DataFrame) -> DataFrame:
    """The mart plus helper columns used by reports (score provider, v3.1 scores,
    vector-derived inputs)."""
    live = store.filter(F.col("vuln_status") != "Rejected")
    enriched = with_assessment(with_products(with_headline(live)))
    rows = enriched.select(
        "*",
        strip_ws(F.col("description_en")).alias("description"),
        N.flat_tags(F.col("cve_tags")).alias("tags"),
        N.specific_cwes(F.col("weaknesses")).alias("nvd_cwes"),
        *reference_columns(),
    ).drop("vendor", "product")
    kev = kev_clean.select(
        "cve_id",
        F.col("vendor_project").alias("kev_vendor"),
        F.col("product").alias("kev_product"),
        F.col("cwes").alias("kev_cwes"),
        F.col("date_added").alias("kev_date_added"),
        F.col("kev_ransomware").alias("_kev_ransomware"),
        F.lit(True).alias("_in_kev"),
    )
    scores = epss_latest.select("cve_id", "epss", F.col("percentile").alias("epss_percentile"))
    joined = rows.join(kev, "cve_id", "left").join(scores, "cve_id", "left")
    in_kev = F.coalesce(F.col("_in_kev"), F.lit(False))
    v3, v4, v2 = F.col("cvss3_vector"), F.col("cvss4_vector"), F.col("cvss2_vector")
    return joined.select(
        "cve_id",
        "published",
        "last_modified",
        "vuln_status",
        "description",
        "tags",
        "cvss_score",
        "cvss_severity",
        "cvss_version",
        "cvss3_vector",
        "cvss4_vector",
        "cvss2_vector",
        "cvss3_sources_disagree",
        F.when(in_kev, F.col("kev_vendor")).otherwise(F.col("main_vendor")).alias("vendor"),
        F.when(in_kev, F.col("kev_product")).otherwise(F.col("main_product")).alias("product"),
        F.when(F.size("nvd_cwes") > 0, F.col("nvd_cwes"))
        .otherwise(F.coalesce(F.col("kev_cwes"), F.array().cast("array<string>")))
        .alias("cwes"),
        in_kev.alias("in_kev"),
        "kev_date_added",
        F.coalesce(F.col("_kev_ransomware"), F.lit(False)).alias("kev_ransomware"),
        "epss",
        "epss_percentile",
        F.col("_a.exploitation").alias("ssvc_exploitation"),
        F.col("_a.automatable").alias("ssvc_automatable"),
        F.col("_a.technical_impact").alias("ssvc_technical_impact"),
        F.col("_a.assessed_at").alias("ssvc_assessed_at"),
        F.coalesce("has_exploit_ref", F.lit(False)).alias("has_exploit_ref"),
        F.coalesce("has_patch_ref", F.lit(False)).alias("has_patch_ref"),
        F.coalesce("reference_count", F.lit(0).cast("bigint")).alias("reference_count"),
        # Helper columns.
        "cvss3_score",
        "cvss3_severity",
        "cvss3_provider",
        "nvd31_score",
        "cna31_score",
        V.automatable(v3, v4, v2).alias("vector_automatable"),
        V.total_impact(v3, v4, v2).alias("vector_total_impact"),
        V.vector_source(v3, v4, v2).alias("vector_source"),
    )


def mart(wide: DataFrame) -> DataFrame:
    """Project the wide mart to its published columns and types."""
    types = dict(f.split(" ", 1) for f in MART_SCHEMA.split(", "))
    return wide.select(*[F.col(c).cast(types[c]).alias(c) for c in MART_COLUMNS])
