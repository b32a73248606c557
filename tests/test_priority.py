"""Score choice, decisions, deadlines, reasons and the global order on a few CVEs."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from patchwise.operators import mart, priority, records, reports
from patchwise.params import Params
from patchwise.sources.tables import read_table
from tests.builders import cvss, metrics, record, table, ts
from tests.conftest import data_dir

V_REMOTE = "CVSS:3.1/AV:N/AC:L/PR:N/UI:N/S:U/C:L/I:N/A:N"


@pytest.fixture(scope="module")
def rules(spark):
    return tuple(read_table(spark, data_dir("sf0.001"), name) for name in ("ssvc_rules", "deadline_rules"))


def _headline(spark, **own_metrics):
    row = record("CVE-2025-7001", metrics=metrics(**own_metrics))
    store = table(spark, "nvd_records", [row]).withColumn("cpes", F.array().cast("array<string>"))
    return records.cvss_headline(store).collect()[0]


def test_the_higher_of_two_primary_scores_is_chosen(spark):
    got = _headline(spark, cvssMetricV31=[cvss("3.1", 5.9, V_REMOTE), cvss("3.1", 6.1, V_REMOTE)])
    assert (got["cvss_score"], got["cvss3_provider"], got["cvss3_sources_disagree"]) == (6.1, "nvd", None)


def test_score_and_severity_come_from_one_family(spark):
    unscored = cvss("3.1", None, V_REMOTE, severity="MEDIUM")
    got = _headline(spark, cvssMetricV31=[unscored], cvssMetricV40=[cvss("4.0", 8.2, "CVSS:4.0/AV:A", severity="HIGH")])
    assert (got["cvss_version"], got["cvss_severity"], got["cvss_score"], got["cvss4_score"]) == ("3", "MEDIUM", None, 8.2)


def test_scores_a_whole_point_apart_are_counted(spark):
    # As binary numbers 4.1 - 3.1 and 8.3 - 7.3 fall just short of 1; 6.0 and 5.1 are really closer.
    wide = spark.createDataFrame([(4.1, 3.1), (7.3, 8.3), (6.0, 5.1), (2.0, 2.0)], "nvd31_score double, cna31_score double")
    got = reports.cvss_disagreement(wide).collect()[0]
    assert (got["cves"], got["differ"], got["differ_by_1"], got["straddle_7"]) == (4, 0.75, 0.5, 0.0)


def test_products_of_a_record_with_thousands_of_strings(spark):
    cpes = [f"cpe:2.3:a:maker{i % 7}:tool{i % 35}:{i}:*" for i in range(5000)] + ["cpe:2.3:a:maker3:tool3:x:*", "cpe:2.3:a"]
    store = spark.createDataFrame([("CVE-2025-7002", cpes)], "cve_id string, cpes array<string>")
    records.cve_products(store).collect()
    began = time.monotonic()
    got = records.cve_products(store).collect()[0]
    assert time.monotonic() - began < 5
    # 35 tools, each of one maker (35 is a multiple of 7); tool3 has one string more than the others.
    assert (got["vendor"], got["product"], got["product_count"]) == ("maker3", "tool3", 35)


def _wide(spark, rows, kev_rows, scores):
    store = table(spark, "nvd_records", rows).withColumn("description_en", F.lit("text")).withColumn(
        "cpes", F.array().cast("array<string>")
    )
    kev = spark.createDataFrame(
        kev_rows,
        "cve_id string, vendor_project string, product string, cwes array<string>, date_added date, kev_ransomware boolean",
    )
    latest = spark.createDataFrame(scores, "cve_id string, epss double, percentile double")
    return mart.mart_wide(store, kev, latest)


def test_order_is_catalog_then_exploit_score_then_severity_then_age_then_id(spark, rules):
    def scored(cve, score, published="2025-03-01 00:00:00"):
        return record(cve, metrics=metrics(cvssMetricV31=[cvss("3.1", score, V_REMOTE)]), published=ts(published))

    rows = [
        scored("CVE-2025-10", 9.9),
        scored("CVE-2025-11", 2.0),
        scored("CVE-2025-12", 4.0),
        scored("CVE-2025-13", 6.5),
        scored("CVE-2025-14", 6.5, "2025-04-01 00:00:00"),
        scored("CVE-2025-15", 6.5),
    ]
    catalog = [("CVE-2025-11", "Maker", "Tool", [], dt.date(2025, 5, 5), True)]
    scores = [("CVE-2025-12", 0.3, 0.8), ("CVE-2025-10", 0.2, 0.7)]
    decided = priority.decided(_wide(spark, rows, catalog, scores), *rules, Params(mission_impact="low"))
    ranked = {row["priority_rank"]: row for row in priority.rank_priorities(decided).collect()}
    # 11 is exploited; 12 and 10 have exploit scores; 14 is newer than its equals 13 and 15.
    assert [ranked[i]["cve_id"][-2:] for i in range(1, 7)] == ["11", "12", "10", "14", "13", "15"]
    assert ranked[1]["priority_reason"] == "exploited in the wild (KEV, ransomware); automatable; CVSS 2.0"


def test_mission_impact_changes_the_decision(spark, rules):
    wide = _wide(spark, [record("CVE-2025-16", metrics=metrics(cvssMetricV31=[cvss("3.1", 5.0, V_REMOTE)]))], [], [])
    looked_up = {row["mission_impact"]: row["decision"] for row in rules[0].collect()
                 if (row["exploitation"], row["automatable"], row["technical_impact"]) == ("none", "yes", "partial")}
    for impact in ("low", "high"):
        got = priority.decided(wide, *rules, Params(mission_impact=impact)).collect()[0]
        assert got["ssvc_decision"] == looked_up[impact]
    assert looked_up["low"] != looked_up["high"]


def test_reason_truncates_the_score(spark, rules):
    wide = _wide(spark, [record("CVE-2024-0009")], [], [("CVE-2024-0009", 0.99999, None)])
    decided = priority.decided(wide, *rules, Params()).collect()[0]
    assert decided["priority_reason"] == "EPSS 99.9%"


def test_invalid_parameters_fail_before_any_work(spark, rules):
    with pytest.raises(ValueError):
        Params(mission_impact="critical").validate()
    with pytest.raises(ValueError):
        Params(publicly_exposed="maybe").validate()
