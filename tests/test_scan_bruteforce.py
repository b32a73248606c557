"""The per-system scan (packages, direct flags, flaws, upgrade targets) agrees with plain Python.

Python recomputes the scan from the landed tables: the latest successful
report per valid system, canonical names, direct flags from direct-requirement
files and their includes, matching advisories per installed version (using the
job's own advisory matches, which are checked separately against `packaging`)
and the highest fix per flaw and per package.
"""

from __future__ import annotations

import posixpath
import re
from collections import defaultdict

import pytest
from packaging.version import InvalidVersion, Version

from patchwise.plans.workspace import Workspace
from patchwise.params import Params
from tests.conftest import data_dir
from tests.test_requirements_bruteforce import _audit, _lines


def _key(v):
    try:
        return Version(v)
    except (InvalidVersion, TypeError):
        return None


def _canon(name):
    return re.sub(r"[-_.]+", "-", name).lower()


def _reach(asset, starts, files):
    edges = defaultdict(set)
    for (a, path), text in files.items():
        if a != asset:
            continue
        for _, line in _lines(text):
            kind, target, _ = _audit(path, line)
            if kind == "include":
                edges[posixpath.normpath(path)].add(target)
    seen, frontier = set(starts), set(starts)
    while frontier:
        frontier = {t for p in frontier for t in edges[p]} - seen
        seen |= frontier
    missing = any((asset, p) not in {(a, posixpath.normpath(q)) for (a, q) in files} for p in seen)
    return None if missing or len(seen) > 50 else seen


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scan_agrees_with_python(spark, scale):
    ws = Workspace(spark, data_dir(scale), Params())
    assets = {r["name"]: r for r in ws.assets.collect()}
    files = {(r["asset"], r["path"]): r["text"] for r in ws.table("requirement_files").collect()}
    reports = [r for r in ws.table("resolver_reports").collect() if r["asset"] in assets and r["status"] == "ok"]
    latest = {}
    for r in reports:
        if r["asset"] not in latest or r["resolved_at"] > latest[r["asset"]]["resolved_at"]:
            latest[r["asset"]] = r
    keys = {r["osv_id"]: r["vuln_key"] for r in ws.osv_cache.collect()}
    matched = defaultdict(set)
    for r in ws.flaw_fixes.collect():
        matched[(r["package"], r["version"])].add((r["vuln_key"], tuple(r["osv_ids"]), r["fixed_in"]))
    expected_pk, expected_vulns = {}, set()
    for name, rep in latest.items():
        rows = defaultdict(list)
        for i in rep["install"] or []:
            if i is None or i["metadata"] is None or i["metadata"]["name"] is None:
                continue
            rows[_canon(i["metadata"]["name"])].append((i["metadata"]["version"], bool(i["requested"])))
        named = None
        direct_files = [posixpath.normpath(p) for p in assets[name]["direct_requirements"]]
        if direct_files:
            reached = _reach(name, direct_files, files) or set()
            named = set()
            for path in reached:
                text = next((t for (a, q), t in files.items() if a == name and posixpath.normpath(q) == path), "")
                for _, line in _lines(text):
                    kind, target, _ = _audit(path, line)
                    if kind == "package":
                        named.add(target)
        for pkg, entries in rows.items():
            version = max((v for v, _ in entries), key=lambda v: (_key(v) is not None, _key(v) or Version("0"), v or ""))
            flags = [d for v, d in entries if v == version]
            is_direct = (pkg in named) if named is not None else any(flags)
            flaws = matched.get((pkg, version), set())
            fixes = [f for _, _, f in flaws if f is not None]
            upgrade = max(fixes, key=Version) if fixes else None
            expected_pk[(name, pkg)] = (version, is_direct, len(flaws), upgrade)
            for vk, ids, fx in flaws:
                expected_vulns.add((name, pkg, version, vk, ids, fx))
    got_pk = {(r["asset"], r["package"]): (r["version"], r["is_direct"], r["vuln_count"], r["upgrade_to"]) for r in ws.asset_packages.collect()}
    got_vulns = {(r["asset"], r["package"], r["version"], r["vuln_key"], tuple(r["osv_ids"]), r["fixed_in"]) for r in ws.asset_vulns.collect()}
    assert got_pk == expected_pk
    assert got_vulns == expected_vulns
    assert set(keys.values()) >= {v[3] for v in expected_vulns}
