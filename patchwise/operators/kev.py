"""Known-exploited catalog: validation, shrink guard, publication and cleaning.

A catalog version is all landed rows sharing ``catalog_version``. Versions are
judged in release order; a version is accepted when it has no entry problem,
is not empty, and keeps at least 95% of the entries of the previously
accepted version. Only that last rule chains versions together; it runs as
one array fold over the per-version summary, which holds one row per
catalog release (a weekly cadence), never the entries themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patchwise.functions.text import blank, is_cve_id, strip_ws

REQUIRED = ["cve_id", "vendor_project", "product", "vulnerability_name", "date_added"]
ENTRY_FIELDS = REQUIRED + ["short_description", "required_action", "due_date", "known_ransomware_use", "notes", "cwes"]
ISO_DATE = r"\A\d{4}-\d{2}-\d{2}\z"


def iso_date(col):
    """A valid yyyy-mm-dd date, else NULL."""
    return F.when(col.rlike(ISO_DATE), F.try_to_date(col, "yyyy-MM-dd"))


def _is_entry():
    """A landed row that carries an entry (an empty catalog lands as one all-NULL row)."""
    return F.greatest(*[F.col(c).isNotNull() for c in ENTRY_FIELDS])


def versions(entries: DataFrame) -> DataFrame:
    """One row per catalog version: release time, load time and entry count."""
    return entries.groupBy("catalog_version").agg(
        F.min("date_released").alias("date_released"),
        F.max("loaded_at").alias("loaded_at"),
        F.count_if(_is_entry()).alias("entries"),
    )


def validate(entries: DataFrame) -> DataFrame:
    """Every problem of every version: the first failing rule per entry, plus 'empty'."""
    rows = entries.filter(_is_entry())
    missing = F.greatest(*[blank(F.col(c)) for c in REQUIRED])
    first = rows.withColumn(
        "_p", F.when(missing, "missing field").when(~is_cve_id(F.col("cve_id")), "bad id")
    )
    early = first.filter(F.col("_p").isNotNull()).select("catalog_version", "cve_id", F.col("_p").alias("problem"))
    # Among entries passing the first two rules, every occurrence after the first
    # of an id is a repeat. One with a bad date counts as the first, so that its date is reported too.
    w = Window.partitionBy("catalog_version", "cve_id").orderBy(
        iso_date(F.col("date_added")).isNotNull(), F.col("date_added")
    )
    passing = first.filter(F.col("_p").isNull()).withColumn("_n", F.row_number().over(w))
    later = passing.select(
        "catalog_version",
        "cve_id",
        F.when(F.col("_n") > 1, "repeated id")
        .when(iso_date(F.col("date_added")).isNull(), "bad date")
        .alias("problem"),
    ).filter(F.col("problem").isNotNull())
    empty = versions(entries).filter(F.col("entries") == 0).select(
        "catalog_version", F.lit(None).cast("string").alias("cve_id"), F.lit("empty").alias("problem")
    )
    return early.unionByName(later).unionByName(empty)


def verdicts(entries: DataFrame, min_ratio: float = 0.95, stored: int | None = None) -> DataFrame:
    """Per version: entries, stored_entries (last accepted before it), problems and acceptance.

    `stored` is the number of entries of the catalog accepted before all of these.
    """
    problems = validate(entries).groupBy("catalog_version").agg(F.count(F.lit(1)).alias("problems"))
    summary = versions(entries).join(problems, "catalog_version", "left").fillna(0, ["problems"])
    folded = summary.agg(
        F.array_sort(
            F.collect_list(
                F.struct("date_released", "catalog_version", "entries", "problems", "loaded_at")
            )
        ).alias("vs")
    ).select(
        F.aggregate(
            "vs",
            F.struct(
                F.lit(stored).cast("bigint").alias("stored"),
                F.array().cast(
                    "array<struct<catalog_version: string, date_released: timestamp_ntz, loaded_at: timestamp_ntz, "
                    "entries: bigint, stored_entries: bigint, problems: bigint, refused: boolean, accepted: boolean>>"
                ).alias("out"),
            ),
            lambda acc, v: _step(acc, v, min_ratio),
        )["out"].alias("out")
    )
    return folded.select(F.inline("out"))


def _step(acc, v, min_ratio):
    shrunk = acc["stored"].isNotNull() & (v["entries"] < F.lit(min_ratio) * acc["stored"])
    accepted = (v["problems"] == 0) & (v["entries"] > 0) & ~F.coalesce(shrunk, F.lit(False))
    row = F.struct(
        v["catalog_version"].alias("catalog_version"),
        v["date_released"].alias("date_released"),
        v["loaded_at"].alias("loaded_at"),
        v["entries"].alias("entries"),
        acc["stored"].alias("stored_entries"),
        v["problems"].alias("problems"),
        F.coalesce(shrunk, F.lit(False)).alias("refused"),
        accepted.alias("accepted"),
    )
    return F.struct(
        F.when(accepted, v["entries"]).otherwise(acc["stored"]).alias("stored"),
        F.concat(acc["out"], F.array(row)).alias("out"),
    )


def shrink_guard(entries: DataFrame, min_ratio: float = 0.95) -> DataFrame:
    return verdicts(entries, min_ratio).select("catalog_version", "entries", "stored_entries", "refused")


def ingest(entries: DataFrame, min_ratio: float = 0.95, stored: int | None = None) -> DataFrame:
    """Entries of the latest accepted version, typed: the stored catalog."""
    latest = (
        verdicts(entries, min_ratio, stored)
        .filter("accepted")
        .orderBy(F.col("date_released").desc(), F.col("catalog_version").desc())
        .limit(1)
        .select("catalog_version", F.col("loaded_at").alias("_version_loaded_at"))
    )
    chosen = entries.filter(_is_entry()).join(F.broadcast(latest), "catalog_version")
    return chosen.select(
        "cve_id",
        "vendor_project",
        "product",
        "vulnerability_name",
        iso_date(F.col("date_added")).alias("date_added"),
        "short_description",
        "required_action",
        iso_date(F.col("due_date")).alias("due_date"),
        "known_ransomware_use",
        "notes",
        F.coalesce("cwes", F.array().cast("array<string>")).alias("cwes"),
        "catalog_version",
        F.col("_version_loaded_at").alias("loaded_at"),
    )


def clean(catalog: DataFrame) -> DataFrame:
    """Trimmed text, ransomware flag."""
    return catalog.select(
        "cve_id",
        *[strip_ws(F.col(c)).alias(c) for c in ["vendor_project", "product", "vulnerability_name", "short_description", "required_action"]],
        "date_added",
        "due_date",
        F.coalesce(strip_ws(F.col("known_ransomware_use")) == "Known", F.lit(False)).alias("kev_ransomware"),
        "cwes",
        "catalog_version",
    )
