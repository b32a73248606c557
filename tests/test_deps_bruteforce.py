"""Advisory fixes and matches agree with a direct Python evaluation using `packaging`.

The Python side walks every installed (package, version) and every cached
advisory of that package and applies the rules literally (the public OSV
range evaluation), so it checks the Spark joins, canonical names and
version keys on the sample tables, including the odd copy.
"""

from __future__ import annotations

import re

import pytest
from packaging.version import InvalidVersion, Version

from patchwise.operators import deps
from patchwise.sources.tables import read_table
from tests.conftest import data_dir


def _v(text):
    try:
        return Version(text) if text is not None else None
    except InvalidVersion:
        return None


def _canon(name):
    return re.sub(r"[-_.]+", "-", name).lower() if name is not None else None


def _installed_pairs(reports):
    pairs = set()
    for r in reports:
        if r["status"] != "ok" or r["install"] is None:
            continue
        for i in r["install"]:
            if i is None or i["metadata"] is None or i["metadata"]["name"] is None:
                continue
            pairs.add((_canon(i["metadata"]["name"]), i["metadata"]["version"]))
    return pairs


def _entries(cache):
    for adv in cache:
        for a in adv["affected"] or []:
            if a is None or a["package"] is None or a["package"]["ecosystem"] != "PyPI" or a["package"]["name"] is None:
                continue
            yield adv["osv_id"], _canon(a["package"]["name"]), a


def _expected(pairs, cache):
    fixed_by_key, matches = {}, set()
    entries = list(_entries(cache))
    for package, version in pairs:
        v = _v(version)
        for osv_id, pkg, a in entries:
            if pkg != package:
                continue
            key = (package, version, osv_id)
            fixed = []
            for rng in a["ranges"] or []:
                if rng is None or rng["type"] != "ECOSYSTEM":
                    continue
                events = []
                for e in rng["events"] or []:
                    if e is None:
                        continue
                    for kind, rank in (("introduced", 0), ("fixed", 2), ("last_affected", 1)):
                        text = e[kind]
                        if text is None:
                            continue
                        zero = kind == "introduced" and text == "0"
                        parsed = _v(text)
                        if parsed is None and not zero:
                            break
                        events.append((0 if zero else 1, parsed if not zero else Version("0"), rank, kind))
                        if kind == "fixed":
                            fixed.append(parsed)
                        break
                if v is None:
                    continue
                affected = False
                for zero_first, at, _, kind in sorted(events, key=lambda t: (t[0], t[1], t[2])):
                    if kind == "introduced" and (zero_first == 0 or v >= at):
                        affected = True
                    elif kind == "fixed" and v >= at:
                        affected = False
                    elif kind == "last_affected" and v > at:
                        affected = False
                if affected:
                    matches.add(key)
            if version in (a["versions"] or []):
                matches.add(key)
            fixed_by_key.setdefault(key, []).extend(f for f in fixed if v is not None and f > v)
    fixes = {k: (str(min(above)) if above else None) for k, above in fixed_by_key.items()}
    return fixes, matches


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fixes_and_matches_agree_with_packaging(spark, scale):
    root = data_dir(scale)
    cache_df = deps.refresh(read_table(spark, root, "osv_advisories"))
    installed = deps.installed(read_table(spark, root, "resolver_reports"))
    pairs_df = deps.installed_pairs(installed)
    expected_fix, expected_match = _expected(_installed_pairs(read_table(spark, root, "resolver_reports").collect()), cache_df.collect())
    got_fix = {(r["package"], r["version"], r["osv_id"]): r["fixed_in"] for r in deps.fixed_in(pairs_df, cache_df).collect()}
    got_match = {(r["package"], r["version"], r["osv_id"]) for r in deps.matches(pairs_df, cache_df).collect()}
    assert got_fix == expected_fix
    assert got_match == expected_match
