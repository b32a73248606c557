"""Publication of newly built tables, held back unless every check passes.

A publication is a folder of its own with the tables and the JSON export. It counts
only once its row in the publication log is written, which is the last step, so
readers see either the previous publication or the new one, never a part.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchwise.plans import jobs
from patchwise.plans.workspace import Workspace
from patchwise.session import storage_root, write_table

#: Checks in the order in which they are reported; each returns its violating rows.
CHECKS = {
    "check_contract": jobs.check_contract,
    "check_row_count": jobs.check_row_count,
    "check_severity": jobs.check_severity,
    "check_kev_in_mart": jobs.check_kev_in_mart,
    "check_coverage_monotone": jobs.check_coverage_monotone,
    "check_backtest_complete": jobs.check_backtest_complete,
    "check_freshness": lambda *args: jobs.check_freshness(*args).filter("level = 'error'"),
}
TABLES = {
    "cve_mart": jobs.cve_mart,
    "cve_priorities": jobs.cve_priorities,
    "backtest_coverage": jobs.backtest_coverage,
    "asset_findings": jobs.asset_findings,
    "asset_alerts": jobs.asset_alerts,
    "alert_messages": jobs.alert_messages,
}


def publications(spark: SparkSession, root: str) -> str:
    """The folder that holds all publications of a source folder; the same in every session."""
    return f"{storage_root(spark)}/patchwise/published/{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"


def published_folder(spark: SparkSession, root: str) -> str | None:
    """The folder of the latest publication, or None if nothing was published yet."""
    try:
        log = spark.read.schema("folder string, at timestamp").parquet(f"{publications(spark, root)}/log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    row = log.orderBy(F.desc("at")).first()
    return row and row.folder


def publish(ws: Workspace) -> str:
    """Write all tables and the export, then name them in the log."""
    from patchwise.plans.daily import export_json

    folder = f"{publications(ws.spark, ws.root)}/{uuid.uuid4().hex}"
    for name, build in TABLES.items():
        build(ws.spark, ws.root, ws.params).write.parquet(f"{folder}/{name}")
    export_json(ws.spark, ws.root, f"{folder}/json", params=ws.params)
    row = ws.spark.range(1).select(F.lit(folder).alias("folder"), F.current_timestamp().alias("at"))
    row.write.mode("append").parquet(f"{publications(ws.spark, ws.root)}/log")
    return folder


def check_and_publish(ws: Workspace, checks: dict = CHECKS) -> DataFrame:
    """One row per check: violations, failed, and whether everything was published.

    The violating rows of each check are kept as tables. A check that cannot be run
    raises, so nothing is published.
    """
    counts = {name: write_table(check(ws.spark, ws.root, ws.params), name).count() for name, check in checks.items()}
    passed = not any(counts.values())
    if passed:
        publish(ws)
    rows = [(name, n, n > 0, passed) for name, n in counts.items()]
    return ws.spark.createDataFrame(rows, "check_name string, violations bigint, failed boolean, published boolean")
