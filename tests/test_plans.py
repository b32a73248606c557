"""Plans stay in the JVM: no job evaluates Python per row or per batch."""

from __future__ import annotations

import pytest

from patchwise.plans import jobs
from tests.conftest import data_dir

JOBS = [
    "nvd_ingest", "cvss_headline", "cve_mart", "cve_priorities", "backtest_candidates", "backtest_ranks",
    "backtest_coverage", "advisory_fixed_in", "advisory_match", "asset_findings", "alert_messages",
    "requirement_audit", "asset_validate", "epss_validate", "kev_validate",
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize("name", JOBS)
def test_no_python_in_the_plan(spark, name):
    plan = getattr(jobs, name)(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert not [node for node in PYTHON_NODES if node in plan]
