"""Version keys order like PEP 440 and normal forms match the public packaging library."""

from __future__ import annotations

import itertools

from packaging.version import InvalidVersion, Version
from pyspark.sql import functions as F

from patchwise.functions.versions import normal_version, version_key

SAMPLES = [
    "0", "0.0", "0.1", "1.0.dev0", "1.0a1", "1.0a2.dev1", "1.0b1", "1.0rc1", "1.0c2", "1.0", "1.0.0", "1.0.post1",
    "1.0-1", "1.0.post1.dev3", "1.0+local.7", "1.0+abc", "1.0+5", "1!0.5", "2.2", "2.2.9", "2.2.10", "v3.0.1",
    "3.0.1-RC1", "10.0", "1.01", " 4.0 ", "junk", "1.0.x", "", "2.0.0.0.1",
]


def _packaging_key(text: str):
    try:
        return Version(text)
    except InvalidVersion:
        return None


def test_keys_order_like_pep_440(spark):
    df = spark.createDataFrame([(s,) for s in SAMPLES], "v string").select("v", version_key(F.col("v")).alias("k"))
    keys = {r["v"]: r["k"] for r in df.collect()}
    for a, b in itertools.combinations(SAMPLES, 2):
        pa, pb = _packaging_key(a), _packaging_key(b)
        assert (keys[a] is None) == (pa is None), a
        assert (keys[b] is None) == (pb is None), b
        if pa is None or pb is None:
            continue
        assert (keys[a] < keys[b]) == (pa < pb), (a, b)
        assert (keys[a] == keys[b]) == (pa == pb), (a, b)


def test_normal_form_matches_packaging(spark):
    rows = spark.createDataFrame([(s,) for s in SAMPLES], "v string").select("v", normal_version(F.col("v")).alias("n")).collect()
    for r in rows:
        expected = _packaging_key(r["v"])
        assert r["n"] == (str(expected) if expected is not None else None), r["v"]
