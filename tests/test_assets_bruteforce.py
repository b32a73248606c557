"""Inventory checks agree with a direct Python reading of the rules on the sample tables."""

from __future__ import annotations

import posixpath
import re
from collections import Counter

import pytest

from patchwise.operators import deps
from patchwise.sources.tables import read_table
from tests.conftest import data_dir


def _problem(row, dups):
    name = row["name"].strip() if row["name"] is not None else None
    if not name:
        return "missing name"
    if dups[name] > 1:
        return "duplicate name"
    has_repo, has_path = bool(row["repo"]), bool(row["path"])
    if has_repo == has_path:
        return "repo or path"
    reqs = row["requirements"]
    if not reqs or any(r is None for r in reqs):
        return "requirements"
    python = row["python"] if row["python"] is not None else "3.13"
    if not re.fullmatch(r"3\.[0-9]{1,2}", python):
        return "python"
    if row["publicly_exposed"] not in ("yes", "no"):
        return "publicly_exposed"
    if row["mission_impact"] not in ("low", "medium", "high"):
        return "mission_impact"
    ref = row["ref"] if row["ref"] is not None else "main"
    if has_repo and (not re.fullmatch(r"[A-Za-z0-9_.-]+/[A-Za-z0-9_.-]+", row["repo"]) or ".." in ref or re.search(r"\s", ref)):
        return "repo or ref"
    for p in list(reqs) + list(row["direct_requirements"] or []):
        n = posixpath.normpath(p.replace("\\", "/"))
        if n.startswith(("/", "../")) or n == ".." or ":" in n:
            return "unsafe path"
    return None


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_inventory_rules_agree(spark, scale):
    inventory = read_table(spark, data_dir(scale), "asset_inventory")
    rows = inventory.collect()
    dups = Counter(r["name"].strip() for r in rows if r["name"] is not None and r["name"].strip())
    expected = Counter((r["name"].strip() if r["name"] is not None else None, _problem(r, dups)) for r in rows)
    got = Counter((r["name"], r["problem"]) for r in deps.validate_assets(inventory).collect())
    assert got == expected
