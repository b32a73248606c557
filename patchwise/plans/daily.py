"""The daily job: ingest with failure isolation, rebuild, check, export.

Each step is run and materialised on its own; a failing step is recorded and
the steps that do not depend on it still run. The export writes each result
set as a folder of JSON files for the dashboard, keeping the partitioning of
the result (no single-task funnel), plus a one-row status object.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchwise.operators import reports
from patchwise.params import Params
from patchwise.plans import jobs
from patchwise.plans.publication import check_and_publish
from patchwise.plans.workspace import new_workspace, workspace
from patchwise.session import new_location

EXPORTS = {
    "top_priorities": lambda ws: reports.top_priorities(ws.priorities_wide, 100),
    "not_yet_exploited": lambda ws: reports.not_yet_exploited(ws.priorities_wide, 100),
    "recent_kev": lambda ws: reports.recent_kev(ws.mart_wide, ws.kev_clean),
    "coverage": lambda ws: ws.backtest_coverage,
    "coverage_matrix": lambda ws: reports.coverage_matrix(ws.backtest_coverage, ws.params.headline_budgets),
    "period_matrix": lambda ws: jobs.period_matrix(ws.spark, ws.root, ws.params),
    "reach_summary": lambda ws: reports.reach_summary(ws.backtest_reach),
    "cvss_sources": lambda ws: reports.cvss_sources(ws.mart_wide, ws.params.cvss_sources_first_year),
    "asset_summary": lambda ws: jobs.asset_summary(ws.spark, ws.root, ws.params),
    "asset_upgrades": lambda ws: jobs.asset_upgrades(ws.spark, ws.root, ws.params),
    "asset_findings": lambda ws: ws.findings,
    "alerts": lambda ws: jobs.asset_alerts(ws.spark, ws.root, ws.params),
    "status": lambda ws: jobs.dataset_status(ws.spark, ws.root, ws.params),
}

STEP_SCHEMA = "step string, status string, rows bigint, seconds double, error string"


def export_json(
    spark: SparkSession, root: str, out_dir: str | None = None, threads: int = 4, params: Params | None = None
) -> DataFrame:
    """Write every result set as JSON (ISO dates, numbers as numbers, NULLs kept).

    Result sets are independent, so they are written concurrently. A result set
    whose landed tables do not exist is written as an empty set; any other error
    ends the export. Returns one row per result set with its folder.
    """
    ws = workspace(spark, root, params)
    out_dir = out_dir or new_location(spark, "export")

    def write(item):
        name, build = item
        path = f"{out_dir}/{name}"
        try:
            df = build(ws)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            df = None
        if df is None:
            spark.createDataFrame([], "value string").write.mode("overwrite").text(path)
            return (name, path, False)
        (
            df.write.mode("overwrite")
            .option("ignoreNullFields", "false")
            .option("dateFormat", "yyyy-MM-dd")
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss")
            .json(path)
        )
        return (name, path, True)

    with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
        written = list(pool.map(write, EXPORTS.items()))
    return spark.createDataFrame(written, "result_set string, path string, built boolean")


class HeldBack(Exception):
    """A check found violations, so nothing was published."""


def daily_refresh(spark: SparkSession, root: str, params: Params | None = None) -> DataFrame:
    """Run every step of the daily job on what has landed by now; one failing source does not stop the rest.

    The last step checks the new tables and publishes them with the JSON export. If
    a check finds violations, its status is 'held back' and the last publication stays.

    All steps are submitted at once on their own threads, so Spark overlaps
    their jobs. A step that needs a table another step builds waits for that
    build (the workspace builds each table once, under a lock), so the steps
    run in dependency order and the whole job takes about its critical path.
    """
    ws = new_workspace(spark, root, params)

    def publication() -> DataFrame:
        checks = check_and_publish(ws)
        failed = [f"{row.check_name}: {row.violations} rows" for row in checks.filter("failed").collect()]
        if failed:
            raise HeldBack("; ".join(failed))
        return checks

    waves = [
        [
            ("ingest nvd", lambda: ws.nvd_store),
            ("ingest kev", lambda: ws.kev_catalog),
            ("ingest epss", lambda: ws.epss_store),
            ("refresh osv", lambda: ws.osv_cache),
            ("scan assets", lambda: ws.asset_packages),
        ],
        [("build mart", lambda: ws.mart_wide)],
        [("rank priorities", lambda: ws.priorities), ("backtest", lambda: ws.backtest_coverage)],
        [("findings", lambda: ws.findings)],
        [("check and publish", publication)],
    ]

    def run_step(step):
        name, run = step
        t0 = time.time()
        try:
            rows = run().count()
            return (name, "ok", rows, round(time.time() - t0, 3), None)
        except Exception as err:
            status = "held back" if isinstance(err, HeldBack) else "failed"
            return (name, status, None, round(time.time() - t0, 3), str(err))

    steps = [step for wave in waves for step in wave]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        results = list(pool.map(run_step, steps))
    return spark.createDataFrame(results, STEP_SCHEMA).withColumn("seconds", F.col("seconds").cast("double"))
