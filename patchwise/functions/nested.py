"""Row-local work on the nested fields of a vulnerability record.

Each stored record is one row, so every per-CVE summary of its nested lists
(scores, assessments, weaknesses, links, products) is computed inside the row
with higher-order array functions. No shuffle is needed for any of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CVSS_ENTRY = (
    "array<struct<source: string, type: string, baseSeverity: string, "
    "cvssData: struct<version: string, vectorString: string, baseScore: double, baseSeverity: string>>>"
)
SSVC_ENTRY = (
    "array<struct<source: string, ssvcData: struct<timestamp: string, id: string, role: string, "
    "version: string, options: array<struct<exploitation: string, automatable: string, "
    "technicalImpact: string>>>>>"
)


def _nonnull(arr: Column) -> Column:
    """Drop NULL elements; a NULL list becomes empty."""
    return F.filter(F.coalesce(arr, F.array()), lambda x: x.isNotNull())


def first_english(descriptions: Column) -> Column:
    """Value of the first description whose lang is 'en' (untrimmed), NULL if none."""
    return F.try_element_at(F.filter(_nonnull(descriptions), lambda d: d["lang"] == "en"), F.lit(1))["value"]


def vulnerable_cpes(configurations: Column) -> Column:
    """Sorted distinct criteria of matches marked vulnerable; NULL lists add nothing."""
    crit = F.flatten(
        F.transform(
            _nonnull(configurations),
            lambda c: F.flatten(
                F.transform(
                    _nonnull(c["nodes"]),
                    lambda n: F.transform(
                        F.filter(
                            _nonnull(n["cpe_match"]),
                            lambda m: (m["vulnerable"] == F.lit(True)) & m["criteria"].isNotNull(),
                        ),
                        lambda m: m["criteria"],
                    ),
                )
            ),
        )
    )
    return F.array_sort(F.array_distinct(crit))


def metric_map(metrics: Column) -> Column:
    """The open-keyed metrics object as map<key, raw JSON text>; NULL when unparsable."""
    return F.from_json(metrics, "map<string,string>")


def cvss_entries(metrics: Column) -> Column:
    """Every score under any 'cvssMetricV*' key, as one list of flat structs."""
    entries = F.filter(F.map_entries(metric_map(metrics)), lambda e: e["key"].startswith("cvssMetricV"))
    per_key = F.transform(
        entries,
        lambda e: F.transform(
            _nonnull(F.from_json(e["value"], CVSS_ENTRY)),
            lambda m: F.struct(
                e["key"].alias("metric_key"),
                m["cvssData"]["version"].alias("version"),
                m["source"].alias("source"),
                m["type"].alias("type"),
                m["cvssData"]["baseScore"].alias("score"),
                m["cvssData"]["vectorString"].alias("vector"),
                F.upper(F.coalesce(m["cvssData"]["baseSeverity"], m["baseSeverity"])).alias("severity"),
            ),
        ),
    )
    return F.coalesce(F.flatten(per_key), F.array().cast(_CVSS_FLAT))


_CVSS_FLAT = (
    "array<struct<metric_key: string, version: string, source: string, type: string, "
    "score: double, vector: string, severity: string>>"
)


def ssvc_entries(metrics: Column) -> Column:
    """Assessments under 'ssvcV203' with the first non-NULL value of each option."""
    raw = _nonnull(F.from_json(metric_map(metrics)["ssvcV203"], SSVC_ENTRY))

    def first(opts: Column, field: str) -> Column:
        return F.try_element_at(
            F.filter(F.transform(_nonnull(opts), lambda o: o[field]), lambda v: v.isNotNull()), F.lit(1)
        )

    return F.transform(
        raw,
        lambda s: F.struct(
            s["source"].alias("source"),
            s["ssvcData"]["role"].alias("role"),
            s["ssvcData"]["timestamp"].try_cast("timestamp_ntz").alias("assessed_at"),
            first(s["ssvcData"]["options"], "exploitation").alias("exploitation"),
            first(s["ssvcData"]["options"], "automatable").alias("automatable"),
            first(s["ssvcData"]["options"], "technicalImpact").alias("technical_impact"),
        ),
    )


def weakness_rows(weaknesses: Column) -> Column:
    """Distinct (source, type, cwe) of English weakness descriptions."""
    rows = F.flatten(
        F.transform(
            _nonnull(weaknesses),
            lambda w: F.transform(
                F.filter(_nonnull(w["description"]), lambda d: d["lang"] == "en"),
                lambda d: F.struct(
                    w["source"].alias("source"),
                    w["type"].alias("type"),
                    d["value"].alias("cwe"),
                ),
            ),
        )
    )
    return F.array_distinct(rows)


def specific_cwes(weaknesses: Column) -> Column:
    """Sorted distinct weakness ids starting with 'CWE-' (code-point order)."""
    ids = F.transform(weakness_rows(weaknesses), lambda r: r["cwe"])
    return F.array_sort(F.array_distinct(F.filter(ids, lambda c: c.startswith("CWE-"))))


def flat_tags(cve_tags: Column) -> Column:
    """Sorted distinct non-NULL tags of all tag lists; empty when none."""
    tags = F.flatten(F.transform(_nonnull(cve_tags), lambda t: F.coalesce(t["tags"], F.array().cast("array<string>"))))
    return F.array_sort(F.array_distinct(F.filter(tags, lambda x: x.isNotNull())))


def reference_rows(refs: Column) -> Column:
    """Reference links with tags defaulting to an empty list."""
    return F.transform(
        _nonnull(refs),
        lambda r: F.struct(
            r["url"].alias("url"),
            r["source"].alias("source"),
            F.coalesce(r["tags"], F.array().cast("array<string>")).alias("tags"),
        ),
    )


def any_tagged(refs: Column, tag: str) -> Column:
    return F.exists(reference_rows(refs), lambda r: F.array_contains(r["tags"], tag))


def cvss_provider(entry: Column, publisher: Column) -> Column:
    """'nvd' for primary analysis, 'cna' when the publisher scored it, else 'other'."""
    return (
        F.when(entry["type"] == "Primary", "nvd")
        .when(entry["source"] == publisher, "cna")
        .otherwise("other")
    )


def cvss_family(version: Column) -> Column:
    return (
        F.when(version.isin("3.0", "3.1"), "3")
        .when(version == "4.0", "4")
        .when(version == "2.0", "2")
    )


def chosen_scores(entries: Column, publisher: Column) -> Column:
    """Per family the one score to trust: provider nvd, cna, other; then higher
    version, higher score; then vector and source ascending.

    `entries` is the list from `cvss_entries`. Returns a list of structs with
    one entry per family present.
    """
    ranked = F.transform(
        entries,
        lambda e: F.struct(
            cvss_family(e["version"]).alias("family"),
            F.when(cvss_provider(e, publisher) == "nvd", 0)
            .when(cvss_provider(e, publisher) == "cna", 1)
            .otherwise(2)
            .alias("provider_rank"),
            F.coalesce(-e["version"].try_cast("double"), F.lit(float("inf"))).alias("neg_version"),
            F.coalesce(-e["score"], F.lit(float("inf"))).alias("neg_score"),
            e["vector"].alias("vector"),
            e["source"].alias("source"),
            cvss_provider(e, publisher).alias("provider"),
            e["version"].alias("version"),
            e["score"].alias("score"),
            e["severity"].alias("severity"),
        ),
    )
    fams = F.array(F.lit("3"), F.lit("4"), F.lit("2"))
    picks = F.transform(
        fams, lambda f: F.array_min(F.filter(ranked, lambda r: r["family"] == f))
    )
    return F.filter(picks, lambda p: p.isNotNull())


def max_v31_score(entries: Column, publisher: Column, provider: str) -> Column:
    """Greatest version-3.1 score from one provider, over every score of the record."""
    return F.array_max(
        F.transform(
            F.filter(
                entries,
                lambda e: (e["version"] == "3.1") & (cvss_provider(e, publisher) == provider),
            ),
            lambda e: e["score"],
        )
    )


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is worked out once.

    An expression (or a column that the optimizer merges into this one) used inside a
    function over an array would be worked out again for every element.
    """
    return F.try_element_at(F.transform(F.array(value), body), F.lit(1))


def products(cpes: Column) -> Column:
    """Vendor and product (4th and 5th ':' fields) of each CPE, missing fields dropped,
    as a sorted list of (vendor, product, strings) with one entry per distinct pair."""
    pairs = F.array_sort(
        F.filter(
            F.transform(
                _nonnull(cpes),
                lambda c: F.struct(
                    F.try_element_at(F.split(c, ":"), F.lit(4)).alias("vendor"),
                    F.try_element_at(F.split(c, ":"), F.lit(5)).alias("product"),
                ),
            ),
            lambda p: p["vendor"].isNotNull() & p["product"].isNotNull(),
        )
    )

    def starts(own: Column) -> Column:
        """Positions where the pair changes; runs of equal pairs lie between them."""
        places = F.when(F.size(own) > 0, F.sequence(F.lit(1), F.size(own))).otherwise(F.array().cast("array<int>"))
        return F.filter(places, lambda i: (i == 1) | (F.try_element_at(own, i) != F.try_element_at(own, i - 1)))

    def counted(own: Column, at: Column) -> Column:
        return F.transform(
            at,
            lambda s, k: F.struct(
                F.try_element_at(own, s)["vendor"].alias("vendor"),
                F.try_element_at(own, s)["product"].alias("product"),
                (F.coalesce(F.try_element_at(at, k + 2), F.size(own) + 1) - s).alias("n"),
            ),
        )

    return bound(pairs, lambda own: bound(starts(own), lambda at: counted(own, at)))
