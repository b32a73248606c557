"""Advisory fixes, matching, flaw keys and upgrade targets on small advisories."""

from __future__ import annotations

import datetime as dt

from patchwise.operators import deps
from tests.builders import table

FETCHED = dt.datetime(2026, 10, 1)


def advisory(osv_id, aliases, package, events, versions=None, summary=None, modified="2026-01-01T00:00:00Z"):
    return {
        "osv_id": osv_id,
        "modified": modified,
        "aliases": aliases,
        "summary": summary,
        "severity": None,
        "affected": [
            {
                "package": {"name": package, "ecosystem": "PyPI"},
                "versions": versions,
                "ranges": [{"type": "ECOSYSTEM", "events": events}],
            }
        ],
        "fetched_at": FETCHED,
    }


def ev(introduced=None, fixed=None, last_affected=None):
    return {"introduced": introduced, "fixed": fixed, "last_affected": last_affected}


def pairs_of(spark, package, versions):
    rows = spark.createDataFrame([(package, v) for v in versions], "package string, version string")
    return deps.installed_pairs(rows)


def test_lowest_fix_above_the_installed_version(spark):
    # Fixes out of order, one of them a later patch of an old line, one a release candidate.
    events = [ev(fixed="5.1"), ev("0"), ev(fixed="4.10.2"), ev(fixed="6.0rc1"), ev(fixed="4.9")]
    cache = deps.refresh(table(spark, "osv_advisories", [advisory("GHSA-q", [], "Quill_Pen", events)]))
    pairs = pairs_of(spark, "quill-pen", ["4.8.7", "4.9", "4.10.2", "5.1.post1", "6.0", "n/a"])
    got = {r["version"]: r["fixed_in"] for r in deps.fixed_in(pairs, cache).collect()}
    assert got == {"4.8.7": "4.9", "4.9": "4.10.2", "4.10.2": "5.1", "5.1.post1": "6.0rc1", "6.0": None, "n/a": None}


def test_ranges_and_listed_versions_decide_matches(spark):
    adv = table(
        spark,
        "osv_advisories",
        [
            advisory("GHSA-a", ["CVE-2024-0002"], "pkg", [ev("1.0"), ev(fixed="1.5")]),
            advisory("GHSA-b", [], "pkg", [ev("0"), ev(last_affected="2.0")]),
            advisory("GHSA-c", [], "pkg", [], versions=["0.9"]),
        ],
    )
    cache = deps.refresh(adv)
    pairs = pairs_of(spark, "pkg", ["0.9", "1.0", "1.4", "1.5", "2.0", "2.1"])
    got = {(r["version"], r["osv_id"]) for r in deps.matches(pairs, cache).collect()}
    assert got == {
        ("0.9", "GHSA-b"), ("0.9", "GHSA-c"),
        ("1.0", "GHSA-a"), ("1.0", "GHSA-b"),
        ("1.4", "GHSA-a"), ("1.4", "GHSA-b"),
        ("1.5", "GHSA-b"), ("2.0", "GHSA-b"),
    }


def test_events_at_one_version_and_reopened_ranges(spark):
    adv = table(
        spark,
        "osv_advisories",
        [
            # Fixed in 2.0 and last affected at 2.0: the fix counts. Reintroduced at 3.0 for good.
            advisory("GHSA-d", [], "pkg", [ev("1.0"), ev(last_affected="2.0"), ev(fixed="2.0"), ev("3.0")]),
            advisory("GHSA-e", [], "pkg", [ev("1"), ev(last_affected="1.0.0")]),
        ],
    )
    pairs = pairs_of(spark, "pkg", ["0.9", "1.0", "1.0.0", "1.9", "2", "2.5", "3.0", "4.0", "odd one"])
    got = {(r["version"], r["osv_id"]) for r in deps.matches(pairs, deps.refresh(adv)).collect()}
    assert got == {(v, "GHSA-d") for v in ("1.0", "1.0.0", "1.9", "3.0", "4.0")} | {("1.0", "GHSA-e"), ("1.0.0", "GHSA-e")}


def test_many_versions_meet_many_events_in_one_sweep(spark):
    # 10,000 versions and 10,000 events of one package: compared pair by pair, these would be 100 million rows.
    n = 5000
    events = [e for i in range(n) for e in (ev(f"{i}.1"), ev(fixed=f"{i}.2"))]
    pairs = pairs_of(spark, "pkg", [f"{i}.{j}" for i in range(n) for j in (1, 2)])
    cache = deps.refresh(table(spark, "osv_advisories", [advisory("GHSA-w", [], "pkg", events)]))
    assert {r.version for r in deps.matches(pairs, cache).collect()} == {f"{i}.1" for i in range(n)}
    got = {r.version: r.fixed_in for r in deps.fixed_in(pairs, cache).collect()}
    assert got == {f"{i}.{j}": f"{i}.2" if j == 1 else f"{i + 1}.2" if i + 1 < n else None for i in range(n) for j in (1, 2)}


def test_two_advisories_of_one_cve_form_one_flaw(spark):
    adv = table(
        spark,
        "osv_advisories",
        [
            advisory("PYSEC-k", ["CVE-2025-6001"], "ink", [ev("0"), ev(fixed="1.4")]),
            advisory("GHSA-k", ["CVE-2025-6001"], "ink", [ev("0"), ev(fixed="1.3")]),
            advisory("GHSA-m", ["CVE-2025-6002"], "ink", [ev("1.2"), ev(last_affected="1.2")]),
        ],
    )
    flaws = deps.flaw_fixes(pairs_of(spark, "ink", ["1.2"]), deps.refresh(adv))
    got = {r["vuln_key"]: (r["osv_ids"], r["fixed_in"]) for r in flaws.collect()}
    assert got == {"CVE-2025-6001": (["GHSA-k", "PYSEC-k"], "1.4"), "CVE-2025-6002": (["GHSA-m"], None)}
    summary = deps.pair_summary(flaws).collect()[0]
    assert (summary["upgrade_to"], summary["vuln_count"]) == ("1.4", 2)


def test_flaw_key_prefers_smallest_cve_then_smallest_id(spark):
    adv = table(
        spark,
        "osv_advisories",
        [
            advisory("GHSA-2", ["CVE-2024-9", "CVE-2024-10"], "p", []),
            advisory("PYSEC-1", None, "p", []),
            advisory("GHSA-3", ["PYSEC-0"], "p", []),
        ],
    )
    keys = {r["osv_id"]: r["vuln_key"] for r in deps.refresh(adv).collect()}
    # Plain text order: 'CVE-2024-10' < 'CVE-2024-9'.
    assert keys == {"GHSA-2": "CVE-2024-10", "PYSEC-1": "PYSEC-1", "GHSA-3": "GHSA-3"}


def test_refresh_keeps_row_while_modified_text_is_unchanged(spark):
    rows = [
        dict(advisory("GHSA-r", [], "p", [], summary="first"), fetched_at=dt.datetime(2026, 1, 1)),
        dict(advisory("GHSA-r", [], "p", [], summary="refetched, same text"), fetched_at=dt.datetime(2026, 2, 1)),
        dict(advisory("GHSA-s", [], "p", [], summary="old", modified="2026-01-01T00:00:00Z"), fetched_at=dt.datetime(2026, 1, 1)),
        dict(advisory("GHSA-s", [], "p", [], summary="new", modified="2026-01-01T00:00:00.000Z"), fetched_at=dt.datetime(2026, 2, 1)),
    ]
    cache = {r["osv_id"]: r for r in deps.refresh(table(spark, "osv_advisories", rows)).collect()}
    assert cache["GHSA-r"]["summary"] == "first"
    assert cache["GHSA-s"]["summary"] == "new"
