"""Catalog validation and shrink guard; score-day validation, retention and backfill."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from patchwise.operators import epss, kev
from tests.builders import table, ts


def entry(cve, version="2026.10.01", released="2026-10-01 00:00:00", **kw):
    row = {
        "catalog_version": version,
        "date_released": ts(released),
        "cve_id": cve,
        "vendor_project": "Vendor",
        "product": "Product",
        "vulnerability_name": "Flaw",
        "date_added": "2026-09-01",
        "loaded_at": ts(released),
    }
    row.update(kw)
    return row


def test_a_bad_date_on_a_repeated_id_is_reported_too(spark):
    rows = [entry("CVE-2025-5001"), entry("CVE-2025-5001", date_added="soon"), entry("CVE-2025-5001")]
    found = sorted(r["problem"] for r in kev.validate(table(spark, "kev_entries", rows)).collect())
    assert found == ["bad date", "repeated id", "repeated id"]


def test_problems_are_found_per_catalog_version(spark):
    rows = [
        entry("CVE-2025-5001", version="w1"),
        entry("CVE-2025-5001", version="w2"),  # once in each version: no repeat
        entry("CVE-2025-5002", version="w2", date_added="2026-13-40"),
        entry("cve-2025-5003", version="w1"),
        entry("CVE-2025-5004", version="w2", vendor_project=None),
    ]
    found = {(r["catalog_version"], r["cve_id"], r["problem"]) for r in kev.validate(table(spark, "kev_entries", rows)).collect()}
    assert found == {
        ("w1", "cve-2025-5003", "bad id"),
        ("w2", "CVE-2025-5002", "bad date"),
        ("w2", "CVE-2025-5004", "missing field"),
    }


def test_a_shrunken_catalog_is_refused_and_the_old_one_stays(spark):
    big = [entry(f"CVE-2024-{i:04d}", version="v1") for i in range(20)]
    small = [entry("CVE-2024-0001", version="v2", released="2026-10-08 00:00:00")]
    entries = table(spark, "kev_entries", big + small)
    guard = {r["catalog_version"]: r for r in kev.shrink_guard(entries).collect()}
    assert guard["v2"]["refused"] and guard["v2"]["stored_entries"] == 20
    stored = kev.ingest(entries)
    assert stored.count() == 20 and {r["catalog_version"] for r in stored.collect()} == {"v1"}


def score(day, cve, value, loaded="2026-01-01 00:00:00", percentile=None):
    return {"score_date": dt.date.fromisoformat(day), "cve_id": cve, "epss": value, "percentile": percentile, "loaded_at": ts(loaded)}


def test_bad_loads_are_refused_and_leave_the_day(spark):
    good = [score("2026-01-01", "CVE-2024-0001", 0.5), score("2026-01-01", "CVE-2024-0002", 0.1)]
    bad_loads = [
        [score("2026-01-01", "CVE-2024-0001", 1.5, loaded="2026-01-02 00:00:00")],
        [score("2026-01-01", "CVE-2024-0001", 0.5, loaded="2026-01-03 00:00:00", percentile=-0.1)],
        [score("2026-01-01", "CVE-2024-0001", 0.5, loaded="2026-01-04 00:00:00"), score("2026-01-01", "CVE-2024-0001", 0.6, loaded="2026-01-04 00:00:00")],
        [score("2026-01-01", "cve-2024-0001", 0.5, loaded="2026-01-05 00:00:00")],
        [score("2026-01-01", "CVE-2024-0001", None, loaded="2026-01-06 00:00:00")],
    ]
    baseline = sorted(epss.ingest(table(spark, "epss_scores", good)).collect())
    for load in bad_loads:
        scores = table(spark, "epss_scores", good + load)
        assert sorted(epss.ingest(scores).collect()) == baseline
        assert epss.validate(scores).filter("refused").count() == 1


def test_retention_counts_back_from_the_last_stored_day(spark):
    # Ten days back from 30 June is 20 June, which stays; the 12th and 19th go, the 5th is June's first stored day.
    days = ["2025-05-31", "2025-06-05", "2025-06-12", "2025-06-19", "2025-06-20", "2025-06-30"]
    stored = table(spark, "epss_scores", [score(d, "CVE-2025-5005", 0.2) for d in days])
    kept = {str(r["score_date"]) for r in epss.retention(stored, 10).filter("kept").collect()}
    assert kept == {"2025-05-31", "2025-06-05", "2025-06-20", "2025-06-30"}


def test_backfill_picks_the_earliest_available_day_of_each_missing_month(spark):
    available = spark.createDataFrame(
        [(dt.date(2026, 1, 1),), (dt.date(2026, 2, 2),), (dt.date(2026, 2, 3),), (dt.date(2026, 3, 1),), (dt.date(2026, 4, 5),)],
        "score_date date",
    )
    stored = available.filter(F.col("score_date") < F.lit("2026-02-01").cast("date"))
    plan = epss.backfill_plan(available, stored, dt.date(2026, 1, 1), dt.date(2026, 4, 30))
    assert sorted((str(r["month"]), str(r["score_date"])) for r in plan.collect()) == [
        ("2026-02-01", "2026-02-02"),
        ("2026-03-01", "2026-03-01"),
    ]


def test_repeats_are_counted_per_id_and_neighbours_share_a_row(spark):
    ids = [f"CVE-2024-{i}" for i in range(1000, 3000)] + ["CVE-2024-1000", "CVE-2024-01000", "CVE-2024-0100", "CVE-2024-" + "9" * 20, "CVE-2024-" + "9" * 20, "bad", "bad", None, None]
    scores = table(spark, "epss_scores", [score("2026-01-01", cve, 0.5) for cve in ids])
    row = epss.validate(scores).first()
    # Rows without an id are no distinct id.
    assert (row.row_count, row.duplicates, row.bad_ids) == (len(ids), 5, 4)
    assert epss.neighbours(scores).count() < 50
