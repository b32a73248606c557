"""The workspace writes shared tables once, logs accepted loads and enforces contracts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from patchwise.operators import epss, loadlog
from patchwise.plans import jobs
from patchwise.plans.workspace import Workspace, workspace
from patchwise.params import Params
from patchwise.session import storage_root
from tests.conftest import data_dir


def test_accepted_loads_are_logged_after_their_writes(spark):
    ws = Workspace(spark, data_dir("sf0.001"), Params())
    ws.nvd_store, ws.kev_catalog, ws.epss_store, ws.osv_cache, ws.asset_packages
    log = spark.read.schema(loadlog.LOG_SCHEMA).parquet(f"{storage_root(spark)}/patchwise/{ws.run_id}/load_log")
    sources = {r["source"] for r in log.select("source").distinct().collect()}
    assert sources == {"nvd", "nvd_sync", "kev", "epss", "osv", "deps"}
    sync = log.filter(F.col("source") == "nvd_sync").collect()
    assert len(sync) == 1 and sync[0]["covered_until"] is not None
    loads = log.filter(F.col("source") == "epss").select("version", "loaded_at").collect()
    accepted = epss.validate(ws.table("epss_scores")).filter("not refused").select(F.col("score_date").cast("string"), "loaded_at")
    assert sorted(loads) == sorted(accepted.collect())
    assert len(loads) > ws.epss_store.select("score_date").distinct().count()


def test_a_broken_table_is_reported_not_raised(spark):
    root = data_dir("sf0.001")
    params = Params(top_n=19)  # a workspace of its own
    assert jobs.check_contract(spark, root, params).count() == 0
    ws = workspace(spark, root, params)
    broken = ws.mart_wide.drop("vendor").withColumn("epss", F.col("epss").cast("string")).withColumn("in_kev", F.lit(None).cast("boolean"))
    ws.__dict__["mart_wide"] = broken
    found = {tuple(row) for row in jobs.check_contract(spark, root, params).collect()}
    assert found == {("cve_mart", "vendor", "missing"), ("cve_mart", "epss", "type string"), ("cve_mart", "in_kev", "null")}


def test_jobs_take_the_organisation_from_their_parameters(spark):
    root = data_dir("sf0.001")
    scenarios = jobs.decision_scenarios(spark, root).collect()
    for mission, exposed in (("medium", "yes"), ("high", "no")):
        own = jobs.cve_priorities(spark, root, Params(mission_impact=mission, publicly_exposed=exposed))
        counted = own.groupBy("ssvc_decision", "remediation").count().collect()
        expected = [(r.ssvc_decision, r.remediation, r.cves) for r in scenarios if (r.mission_impact, r.publicly_exposed) == (mission, exposed)]
        assert sorted(map(tuple, counted), key=str) == sorted(expected, key=str)


def test_contract_breaks_are_refused(spark):
    df = spark.createDataFrame([(None, 1)], "cve_id string, in_kev int")
    with pytest.raises(loadlog.ContractError, match="type int"):
        loadlog.enforce(df, "cve_id string, in_kev boolean", ["cve_id"], "t")
    ok_types = spark.createDataFrame([(None, True)], "cve_id string, in_kev boolean")
    with pytest.raises(loadlog.ContractError, match="NULL in cve_id"):
        loadlog.enforce(ok_types, "cve_id string, in_kev boolean", ["cve_id"], "t")


def test_results_do_not_depend_on_the_session_time_zone(spark):
    root = data_dir("sf0.001")
    utc = sorted(jobs.check_freshness(spark, root).collect())
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        shifted = sorted(jobs.check_freshness(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert shifted == utc
