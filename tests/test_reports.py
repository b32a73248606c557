"""Report filters keep global ranks; vendor totals add up to the mart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from patchwise.operators import reports
from patchwise.plans.workspace import Workspace
from patchwise.params import Params
from tests.conftest import data_dir


def test_top_filters_keep_global_ranks(spark):
    ws = Workspace(spark, data_dir("sf0.01"), Params())
    wide = ws.priorities_wide
    vendor = wide.filter(F.col("vendor").isNotNull()).orderBy("priority_rank").first()["vendor"]
    term = vendor[1:4].upper()
    got = reports.top_priorities(wide, n=5, vendor=term, since=dt.datetime(2018, 1, 1)).collect()
    allowed = (
        wide.filter(F.lower("vendor").contains(term.lower()) & (F.col("published") >= F.lit("2018-01-01").cast("timestamp_ntz")))
        .orderBy("priority_rank")
        .limit(5)
        .collect()
    )
    assert [r["priority_rank"] for r in got] == [r["priority_rank"] for r in allowed]
    assert all(term.lower() in r["vendor"].lower() for r in got)


def test_vendor_totals_add_up_to_the_mart(spark):
    ws = Workspace(spark, data_dir("sf0.01"), Params())
    totals = reports.vendor_summary(ws.priorities_wide).agg(F.sum("cves"), F.sum("in_kev")).first()
    mart = ws.mart.agg(F.count(F.lit(1)), F.count_if("in_kev")).first()
    assert tuple(totals) == tuple(mart)
