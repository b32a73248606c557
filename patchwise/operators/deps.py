"""Dependency scan: asset checks, installed packages, advisory matching and fixes.

Advisory work is done per distinct installed (package, version), never per
system: matches, fixes and upgrade targets are computed once for each pair
and then joined to the systems that install it. A few packages sit in most
systems; pre-aggregating per pair keeps that skew out of the advisory joins,
and AQE splits the remaining skewed partitions of the system-side join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patchwise.functions.text import blank, canonical_package, normalise_path, path_escapes, strip_ws
from patchwise.functions.versions import normal_version, version_key

REPO = r"\A[A-Za-z0-9_.-]+/[A-Za-z0-9_.-]+\z"
PYTHON = r"\A3\.\d{1,2}\z"


# --- assets -----------------------------------------------------------------


def _nonempty(col: Column) -> Column:
    return col.isNotNull() & (F.length(col) > 0)


def validate_assets(inventory: DataFrame) -> DataFrame:
    """Every inventory row with defaults applied and its first failing rule (NULL if valid)."""
    name = strip_ws(F.col("name"))
    dup_w = Window.partitionBy("_name")
    rows = inventory.withColumn("_name", name).withColumn(
        "_dups", F.when(~blank(F.col("name")), F.count(F.lit(1)).over(dup_w))
    )
    python = F.coalesce(F.col("python"), F.lit("3.13"))
    ref = F.coalesce(F.col("ref"), F.lit("main"))
    has_repo, has_path = _nonempty(F.col("repo")), _nonempty(F.col("path"))
    reqs = F.col("requirements")
    paths = F.concat(F.coalesce(reqs, F.array().cast("array<string>")), F.coalesce(F.col("direct_requirements"), F.array().cast("array<string>")))
    unsafe = F.exists(paths, lambda p: p.isNull() | F.coalesce(path_escapes(normalise_path(p)), F.lit(True)))
    problem = (
        F.when(blank(F.col("name")), "missing name")
        .when(F.col("_dups") > 1, "duplicate name")
        .when(has_repo == has_path, "repo or path")
        .when(reqs.isNull() | (F.size(reqs) == 0) | F.exists(reqs, lambda r: r.isNull()), "requirements")
        .when(~python.rlike(PYTHON), "python")
        .when(~F.coalesce(F.col("publicly_exposed").isin("yes", "no"), F.lit(False)), "publicly_exposed")
        .when(~F.coalesce(F.col("mission_impact").isin("low", "medium", "high"), F.lit(False)), "mission_impact")
        .when(has_repo & (~F.col("repo").rlike(REPO) | ref.contains("..") | ref.rlike(r"\s")), "repo or ref")
        .when(unsafe, "unsafe path")
    )
    location = F.when(has_repo, F.concat(F.lit("github:"), F.col("repo"), F.lit("@"), ref)).otherwise(
        F.concat(F.lit("local:"), F.col("path"))
    )
    return rows.select(
        F.col("_name").alias("name"),
        problem.alias("problem"),
        location.alias("location"),
        python.alias("python"),
        "publicly_exposed",
        "mission_impact",
        F.coalesce(F.col("alerts"), F.lit(True)).alias("alerts"),
        F.transform(F.coalesce(reqs, F.array().cast("array<string>")), normalise_path).alias("requirements"),
        F.transform(F.coalesce(F.col("direct_requirements"), F.array().cast("array<string>")), normalise_path).alias(
            "direct_requirements"
        ),
    )


def valid_assets(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("problem").isNull()).drop("problem")


# --- installed packages --------------------------------------------------------


def installed(reports: DataFrame) -> DataFrame:
    """Distinct (asset, resolved_at, package, version, is_direct) of successful reports."""
    ok = reports.filter((F.col("status") == "ok") & F.col("install").isNotNull())
    return (
        ok.select("asset", "resolved_at", F.explode("install").alias("i"))
        .select(
            "asset",
            "resolved_at",
            canonical_package(F.col("i.metadata.name")).alias("package"),
            F.col("i.metadata.version").alias("version"),
            F.coalesce(F.col("i.requested"), F.lit(False)).alias("is_direct"),
        )
        .filter(F.col("package").isNotNull())
        .distinct()
    )


def latest_reports(reports: DataFrame, assets: DataFrame) -> DataFrame:
    """Per valid asset, its latest successful report (asset, resolved_at)."""
    ok = reports.filter(F.col("status") == "ok").join(
        assets.select(F.col("name").alias("asset")), "asset", "left_semi"
    )
    return ok.groupBy("asset").agg(F.max("resolved_at").alias("resolved_at"))


def scanned_packages(packages: DataFrame, chosen: DataFrame) -> DataFrame:
    """Installed rows of the chosen report per asset."""
    return packages.join(chosen, ["asset", "resolved_at"], "left_semi")


def direct_flags(scan_rows: DataFrame, assets: DataFrame, direct_names: DataFrame) -> DataFrame:
    """(asset, package, version, is_direct): names from direct-requirement files where the
    asset lists them, else the resolver's flag (true if any repeat is)."""
    per_version = scan_rows.groupBy("asset", "package", "version").agg(F.max("is_direct").alias("_flag"))
    names_assets = assets.filter(F.size("direct_requirements") > 0).select(
        F.col("name").alias("asset"), F.lit(True).alias("_uses_names")
    )
    named = direct_names.select("asset", F.col("target").alias("package"), F.lit(True).alias("_named")).distinct()
    return (
        per_version.join(names_assets, "asset", "left")
        .join(named, ["asset", "package"], "left")
        .select(
            "asset",
            "package",
            "version",
            F.when(F.col("_uses_names").isNotNull(), F.coalesce(F.col("_named"), F.lit(False)))
            .otherwise(F.col("_flag"))
            .alias("is_direct"),
        )
    )


# --- advisories -------------------------------------------------------------


def advisory_rows(advisories: DataFrame) -> DataFrame:
    """Advisory fields as cached: sorted aliases with the own id, last vector per family."""
    aliases = F.array_sort(
        F.array_distinct(
            F.filter(
                F.concat(F.coalesce(F.col("aliases"), F.array().cast("array<string>")), F.array(F.col("osv_id"))),
                lambda a: a.isNotNull(),
            )
        )
    )

    def last_vector(kind: str) -> Column:
        sev = F.filter(F.coalesce(F.col("severity"), F.array()), lambda s: s["type"] == kind)
        return F.try_element_at(sev, F.lit(-1))["score"]

    return advisories.select(
        "osv_id",
        "modified",
        aliases.alias("aliases"),
        "summary",
        last_vector("CVSS_V3").alias("cvss3_vector"),
        last_vector("CVSS_V4").alias("cvss4_vector"),
        "affected",
        "fetched_at",
    )


def flaw_key(aliases: Column) -> Column:
    """Smallest 'CVE-' id among the id and its aliases, else the smallest of all."""
    return F.coalesce(F.array_min(F.filter(aliases, lambda a: a.startswith("CVE-"))), F.array_min(aliases))


def refresh(advisories: DataFrame) -> DataFrame:
    """Final advisory cache: fetches in order replace the cached row whenever the
    modified text differs; an equal text keeps the earlier row."""
    rows = advisory_rows(advisories)
    w = Window.partitionBy("osv_id").orderBy("fetched_at", "modified")
    marked = rows.withColumn("_prev", F.lag("modified").over(w)).withColumn("_seq", F.row_number().over(w))
    starts = marked.filter(F.col("_prev").isNull() | (F.col("_prev") != F.col("modified")))
    last = Window.partitionBy("osv_id").orderBy(F.col("_seq").desc())
    kept = starts.withColumn("_rn", F.row_number().over(last)).filter("_rn = 1")
    return kept.select(
        "osv_id",
        "modified",
        "aliases",
        "summary",
        "cvss3_vector",
        "cvss4_vector",
        flaw_key(F.col("aliases")).alias("vuln_key"),
        "fetched_at",
        "affected",
    )


def flaw_rollup(cache: DataFrame) -> DataFrame:
    """Per flaw: sorted advisory ids, one summary (GHSA first, then by id), first vectors by id."""
    not_ghsa = ~F.col("osv_id").startswith("GHSA-")
    return cache.groupBy("vuln_key").agg(
        F.array_sort(F.collect_set("osv_id")).alias("osv_ids"),
        F.min(F.when(F.col("summary").isNotNull(), F.struct(not_ghsa, F.col("osv_id"), F.col("summary"))))[
            "summary"
        ].alias("summary"),
        F.min(F.when(F.col("cvss3_vector").isNotNull(), F.struct("osv_id", "cvss3_vector")))["cvss3_vector"].alias(
            "cvss3_vector"
        ),
        F.min(F.when(F.col("cvss4_vector").isNotNull(), F.struct("osv_id", "cvss4_vector")))["cvss4_vector"].alias(
            "cvss4_vector"
        ),
    )


def pypi_entries(cache: DataFrame) -> DataFrame:
    """One row per PyPI affected entry: (osv_id, package, versions, ranges)."""
    return (
        cache.select("osv_id", F.posexplode("affected").alias("ai", "a"))
        .filter(F.col("a.package.ecosystem") == "PyPI")
        .select(
            "osv_id",
            "ai",
            canonical_package(F.col("a.package.name")).alias("package"),
            F.col("a.versions").alias("versions"),
            F.col("a.ranges").alias("ranges"),
        )
        .filter(F.col("package").isNotNull())
    )


def range_events(entries: DataFrame) -> DataFrame:
    """Valid events of ECOSYSTEM ranges: (osv_id, package, range_id, kind, value, key)."""
    ranges = entries.select(
        "osv_id", "package", "ai", F.posexplode("ranges").alias("ri", "r")
    ).filter(F.col("r.type") == "ECOSYSTEM")
    events = ranges.select(
        "osv_id", "package", F.struct("ai", "ri").alias("range_id"), F.explode("r.events").alias("e")
    )
    kind = (
        F.when(F.col("e.introduced").isNotNull(), "introduced")
        .when(F.col("e.fixed").isNotNull(), "fixed")
        .when(F.col("e.last_affected").isNotNull(), "last_affected")
    )
    value = F.coalesce("e.introduced", "e.fixed", "e.last_affected")
    staged = events.select("osv_id", "package", "range_id", kind.alias("kind"), value.alias("value"))
    keyed = staged.withColumn("key", version_key(F.col("value"))).withColumn(
        "any", (F.col("kind") == "introduced") & (F.col("value") == "0")
    )
    return keyed.filter(F.col("kind").isNotNull() & (F.col("key").isNotNull() | F.col("any")))


def installed_pairs(packages: DataFrame) -> DataFrame:
    pairs = packages.select("package", "version").distinct()
    return pairs.withColumn("vkey", version_key(F.col("version")))


def placed_versions(pairs: DataFrame) -> DataFrame:
    """(package, version, place): the valid installed versions of each package, numbered from 0 in version order."""
    place = F.row_number().over(Window.partitionBy("package").orderBy("vkey", "version")) - 1
    return pairs.filter(F.col("vkey").isNotNull()).select("package", "version", place.alias("place"))


def placed_events(pairs: DataFrame, events: DataFrame) -> DataFrame:
    """The events with `at`, the place of the first installed version that they apply to.

    One sweep over a package's versions and events in sorted order counts the versions
    before each event, so versions and events are never compared pair by pair.
    """
    installed = pairs.filter(F.col("vkey").isNotNull()).select("package", F.col("vkey").alias("key"), F.lit(1).alias("side"))
    # What is fixed or introduced at a version applies to it; what was last affected applies to those after it.
    side = F.when(F.col("kind") == "last_affected", 2).otherwise(0)
    marks = events.join(installed.select("package"), "package", "left_semi").withColumn("side", side)
    swept = marks.unionByName(installed, allowMissingColumns=True)
    before = F.count_if(F.col("side") == 1).over(Window.partitionBy("package").orderBy("key", "side"))
    return swept.withColumn("at", F.when(F.col("any"), 0).otherwise(before)).filter("side <> 1").drop("side")


def versions_between(spans: DataFrame, versions: DataFrame) -> DataFrame:
    """The rows of `spans` once for each installed version of the package from place `at` to before `end`."""
    places = spans.filter("at < end").withColumn("place", F.explode(F.sequence("at", F.col("end") - 1)))
    return places.drop("at", "end").join(versions, ["package", "place"]).drop("place")


def fixed_in(pairs: DataFrame, cache: DataFrame) -> DataFrame:
    """Per installed (package, version) and advisory of the package: the lowest valid
    fixed version strictly above it, in normal form."""
    entries = pypi_entries(cache)
    links = pairs.select("package", "version").join(entries.select("package", "osv_id").distinct(), "package")
    fixes = placed_events(pairs, range_events(entries).filter(F.col("kind") == "fixed"))
    fixes = fixes.select("osv_id", "package", "key", normal_version(F.col("value")).alias("fixed_in"), F.col("at").alias("end"))
    # A fix serves the versions below it that no lower fix serves.
    lower = F.lag("end", 1, 0).over(Window.partitionBy("package", "osv_id").orderBy("key", "fixed_in"))
    served = versions_between(fixes.withColumn("at", lower).drop("key"), placed_versions(pairs))
    return links.join(served, ["package", "version", "osv_id"], "left")


def _kind_rank(kind: Column) -> Column:
    """Order of events at the same version: introduced, last_affected, fixed."""
    return F.when(kind == "introduced", 0).when(kind == "last_affected", 1).otherwise(2)


def matches(pairs: DataFrame, cache: DataFrame) -> DataFrame:
    """Advisories affecting each installed (package, version): by listed version, or by an
    ECOSYSTEM range whose last applicable event (in version order) is an introduction."""
    entries = pypi_entries(cache)
    listed = (
        entries.select("osv_id", "package", F.explode("versions").alias("version"))
        .join(pairs.select("package", "version"), ["package", "version"])
        .select("package", "version", "osv_id")
    )
    events = placed_events(pairs, range_events(entries))
    in_range = Window.partitionBy("package", "osv_id", "range_id").orderBy(F.col("any").desc(), "key", _kind_rank(F.col("kind")))
    # An introduction holds until the first version that a later event applies to, else for all versions.
    later = F.min("at").over(in_range.rowsBetween(1, Window.unboundedFollowing))
    versions = placed_versions(pairs)
    totals = versions.groupBy("package").agg(F.count("*").alias("total"))
    spans = events.withColumn("later", later).filter("kind = 'introduced'").join(totals, "package")
    spans = spans.select("package", "osv_id", "at", F.coalesce("later", "total").alias("end"))
    by_range = versions_between(spans, versions).select("package", "version", "osv_id")
    return listed.unionByName(by_range).distinct()


def flaw_fixes(pairs: DataFrame, cache: DataFrame) -> DataFrame:
    """Per installed (package, version) and flaw: sorted matching advisory ids and the
    highest fix among them. Independent of systems, so computed once per pair."""
    keys = cache.select("osv_id", "vuln_key")
    m = matches(pairs, cache).join(keys, "osv_id")
    fx = fixed_in(pairs, cache)
    joined = m.join(fx, ["package", "version", "osv_id"], "left").withColumn("_fkey", version_key(F.col("fixed_in")))
    return joined.groupBy("package", "version", "vuln_key").agg(
        F.array_sort(F.collect_set("osv_id")).alias("osv_ids"),
        F.max(F.when(F.col("_fkey").isNotNull(), F.struct("_fkey", "fixed_in")))["fixed_in"].alias("fixed_in"),
    )


def pair_summary(flaws: DataFrame) -> DataFrame:
    """Per installed (package, version): number of flaws and the upgrade target
    (highest fix over its fixed flaws)."""
    return flaws.withColumn("_fkey", version_key(F.col("fixed_in"))).groupBy("package", "version").agg(
        F.count(F.lit(1)).alias("vuln_count"),
        F.max(F.when(F.col("_fkey").isNotNull(), F.struct("_fkey", "fixed_in")))["fixed_in"].alias("upgrade_to"),
    )


def one_version(rows: DataFrame) -> DataFrame:
    """Collapse repeated entries to one row per (asset, package): the highest version."""
    w = Window.partitionBy("asset", "package").orderBy(
        version_key(F.col("version")).desc_nulls_last(), F.col("version").desc_nulls_last()
    )
    return rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def asset_packages(scan_rows: DataFrame, flags: DataFrame, summary: DataFrame) -> DataFrame:
    """(asset, package, version, is_direct, vuln_count, upgrade_to) of scanned assets."""
    base = one_version(scan_rows.select("asset", "package", "version").distinct())
    return (
        base.join(flags, ["asset", "package", "version"], "left")
        .join(summary, ["package", "version"], "left")
        .select(
            "asset",
            "package",
            "version",
            F.coalesce("is_direct", F.lit(False)).alias("is_direct"),
            F.coalesce("vuln_count", F.lit(0)).cast("bigint").alias("vuln_count"),
            "upgrade_to",
        )
    )


def asset_vulns(packages: DataFrame, flaws: DataFrame) -> DataFrame:
    return packages.select("asset", "package", "version").join(flaws, ["package", "version"]).select(
        "asset", "package", "version", "vuln_key", "osv_ids", "fixed_in"
    )


def flaw_changes(reports: DataFrame, assets: DataFrame, packages: DataFrame, flaws: DataFrame) -> DataFrame:
    """Per valid asset, package and flaw: new, resolved or open between its last two successful scans.

    Both scans are judged by the same advisories (`flaws`). An asset with a single
    successful scan has only new flaws.
    """
    ok = reports.filter("status = 'ok'").join(assets.select(F.col("name").alias("asset")), "asset", "left_semi")
    newest_first = Window.partitionBy("asset").orderBy(F.col("resolved_at").desc())
    scans = ok.select("asset", "resolved_at").distinct().withColumn("_nth", F.row_number().over(newest_first)).filter("_nth <= 2")
    found = packages.join(scans, ["asset", "resolved_at"]).join(flaws.select("package", "version", "vuln_key"), ["package", "version"])

    def versions(nth: int) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col("_nth") == nth, F.col("version"))))

    grouped = found.groupBy("asset", "package", "vuln_key").agg(versions(2).alias("versions_before"), versions(1).alias("versions_after"))
    change = F.when(F.size("versions_before") == 0, "new").when(F.size("versions_after") == 0, "resolved").otherwise("open")
    return grouped.select("asset", "package", "vuln_key", change.alias("change"), "versions_before", "versions_after")


def scan_log(reports: DataFrame, assets: DataFrame, latest: DataFrame, packages: DataFrame, vulns: DataFrame) -> DataFrame:
    """Per valid asset: packages, flaws and time of its latest successful scan, and whether a later one failed."""
    last = reports.groupBy("asset").agg((F.max_by("status", "resolved_at") != "ok").alias("last_failed"))
    out = assets.select(F.col("name").alias("asset")).join(latest, "asset", "left").join(last, "asset", "left")
    for rows, name in ((packages, "packages"), (vulns, "flaws")):
        out = out.join(rows.groupBy("asset").agg(F.count("*").alias(name)), "asset", "left")
    counts = [F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("packages", "flaws")]
    return out.select("asset", *counts, "resolved_at", "last_failed")


def replace_assets(old: DataFrame, new: DataFrame, new_status: DataFrame, valid: DataFrame) -> DataFrame:
    """Assets whose new scan succeeded take the new rows; the rest keep their old rows;
    assets no longer valid in the inventory disappear."""
    ok_assets = new_status.filter(F.col("status") == "ok").select("asset")
    kept_old = old.join(ok_assets, "asset", "left_anti")
    fresh = new.join(ok_assets, "asset", "left_semi")
    names = valid.select(F.col("name").alias("asset"))
    return kept_old.unionByName(fresh).join(names, "asset", "left_semi")
