"""Per-asset replacement after a rescan, and the score-file reader's refusals."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from patchwise.operators import deps
from patchwise.plans import jobs
from patchwise.plans.workspace import Workspace
from patchwise.params import Params
from patchwise.sources import landed
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_replacement_keeps_failed_rescans_and_drops_unlisted_assets(spark, scale):
    root = data_dir(scale)
    cut = dt.datetime(2026, 10, 10)
    ws = Workspace(spark, root, Params())
    valid = {r["name"] for r in ws.assets.collect()}
    reports = ws.table("resolver_reports").filter(F.col("asset").isin(list(valid))).collect()
    new_latest = {}
    for r in reports:
        if r["resolved_at"] >= cut and (r["asset"] not in new_latest or r["resolved_at"] > new_latest[r["asset"]]["resolved_at"]):
            new_latest[r["asset"]] = r
    rescanned = {a for a, r in new_latest.items() if r["status"] == "ok"}
    old_reports = ws.table("resolver_reports").filter(F.col("resolved_at") < F.lit("2026-10-10 00:00:00").cast("timestamp_ntz"))
    old = {(r["asset"], r["package"]): (r["version"], r["is_direct"]) for r in ws.packages_for(deps.latest_reports(old_reports, ws.assets)).collect()}
    new_chosen = spark.createDataFrame([(a, new_latest[a]["resolved_at"]) for a in rescanned], "asset string, resolved_at timestamp_ntz")
    new = {(r["asset"], r["package"]): (r["version"], r["is_direct"]) for r in ws.packages_for(new_chosen).collect()}
    expected = {k: v for k, v in old.items() if k[0] not in rescanned}
    expected.update(new)
    got = {(r["asset"], r["package"]): (r["version"], r["is_direct"]) for r in jobs.asset_replace(spark, root, cut).collect()}
    assert got == expected
    assert {a for a, _ in got} <= valid


def _landing(files: dict[str, str]) -> str:
    """Made-up score files for the test, laid out as day=/load= folders."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for rel, text in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with gzip.open(path, "wt", encoding="utf-8") as f:
            f.write(text)
    return root


def test_three_layouts_read_into_one_schema(spark):
    root = _landing(
        {
            "day=2022-01-01/load=a/f.csv.gz": "cve,epss\nCVE-2021-0001,0.5\n",
            "day=2022-03-01/load=b/f.csv.gz": "cve,epss,percentile\nCVE-2021-0001,0.25,0.9\nCVE-2021-0002,,\n",
            "day=2024-01-01/load=c/f.csv.gz": "#model_version:v3,score_date:2024-01-01T00:00:00Z\ncve,epss,percentile\nCVE-2021-0001,1e-4,0.1\n",
        }
    )
    meta = {r["load"]: (str(r["score_date"]), r["model_version"], r["layout"]) for r in landed.epss_file_meta(spark, root).collect()}
    assert meta == {
        "a": ("2022-01-01", None, "cve,epss"),
        "b": ("2022-03-01", None, "cve,epss,percentile"),
        "c": ("2024-01-01", "v3", "header+cve,epss,percentile"),
    }
    rows = sorted((r["load"], r["cve_id"], r["epss"], r["percentile"]) for r in landed.read_epss_files(spark, root).collect())
    assert rows == [
        ("a", "CVE-2021-0001", 0.5, None),
        ("b", "CVE-2021-0001", 0.25, 0.9),
        ("b", "CVE-2021-0002", None, None),
        ("c", "CVE-2021-0001", 0.0001, 0.1),
    ]


@pytest.mark.parametrize(
    "text",
    [
        "cve,score\nCVE-2021-0001,0.5\n",
        "#model_version:v3,score_date:2024-02-01T00:00:00Z\ncve,epss\nCVE-2021-0001,0.5\n",
        "cve,epss\nCVE-2021-0001,high\n",
        "CVE-2021-0001,0.5\ncve,epss\n",
        "cve,epss\nCVE-2021-0001,0.5\ncve,epss\n",
        "",
    ],
)
def test_bad_files_fail_the_read(spark, text):
    root = _landing({"day=2024-01-01/load=x/f.csv.gz": text})
    with pytest.raises(Exception):
        landed.read_epss_files(spark, root).collect()


def _feed(n: int, promised: int | None = None, indent: int | None = None) -> str:
    """A made-up record document, compact unless indented."""
    text = 'says {"cve": and "vulnerabilities":[ in its text'
    records = [{"cve": {"id": f"CVE-2024-{1000 + i}", "descriptions": [{"lang": "en", "value": f"{i} {text} " + "x" * 500}], "metrics": {"a": [i]}}} for i in range(n)]
    total = n if promised is None else promised
    body = {"resultsPerPage": total, "startIndex": 0, "totalResults": total, "vulnerabilities": records}
    return json.dumps(body, indent=indent, separators=None if indent else (",", ":"))


def test_one_record_document_is_read_by_several_tasks(spark, tmp_path):
    (tmp_path / "big.json").write_text(_feed(400))
    (tmp_path / "indented.json").write_text(_feed(3, indent=2))
    (tmp_path / "empty.json").write_text(_feed(0))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        tasks = landed._nvd_pieces(spark, str(tmp_path)).filter("feed = 'big'").select(F.spark_partition_id()).distinct().count()
        rows = landed.nvd_scan_rows(landed.read_nvd_documents(spark, str(tmp_path))).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert tasks > 3
    assert sorted((r.feed, r.cve_id) for r in rows) == sorted([("big", f"CVE-2024-{1000 + i}") for i in range(400)] + [("indented", f"CVE-2024-{1000 + i}") for i in range(3)])
    assert all(r.description_en.startswith(f"{int(r.cve_id[9:]) - 1000} says") and json.loads(r.metrics) == {"a": [int(r.cve_id[9:]) - 1000]} for r in rows)


@pytest.mark.parametrize("text", [_feed(5)[:-40], _feed(5, promised=6), '{"message":"try again later"}', _feed(5).replace('"vulnerabilities"', '"records"')])
def test_damaged_record_documents_fail_the_read(spark, tmp_path, text):
    (tmp_path / "feed.json").write_text(text)
    with pytest.raises(Exception):
        landed.read_nvd_documents(spark, str(tmp_path)).collect()
