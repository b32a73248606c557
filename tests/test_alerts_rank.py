"""Alert text, ticket reconciliation and the distributed dense ranking."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from patchwise.operators import findings
from patchwise.operators.rank import dense_rank_by


def test_untrusted_text_is_made_inert(spark):
    # Made-up advisory text for the test: backticks, bars, a mention and line breaks.
    texts = ["run `rm -rf` | ping @admin\n now", None, "   ", "x" * 400]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(findings.safe(F.col("t"))).collect()]
    assert got[0] == "`run rm -rf ping @\u200badmin now`"
    assert got[1] == "\u2013" and got[2] == "\u2013"
    assert got[3] == "`" + "x" * 299 + "\u2026`"


def test_ticket_text(spark):
    # Made-up alerts: one with every field, one with hardly any.
    schema = (
        "alert_key string, asset string, package string, version string, vuln_id string, in_kev boolean, ssvc_decision string, "
        "remediation_days int, fixed_in string, upgrade_to string, kev_date_added date, priority_reason string, summary string"
    )
    full = ("k1", "shop", "ink", "1.0", "CVE-2026-1", True, "act", 3, "1.1", "1.2", dt.date(2026, 9, 1), "exploited", "bad | `thing`")
    bare = ("k2", "till", "nib", "2.0", "GHSA-x", False, "act", None, None, None, None, "public exploit", None)
    got = {r.alert_key: (r.title, r.body.split("\n")) for r in findings.messages(spark.createDataFrame([full, bare], schema)).collect()}
    assert got["k1"] == (
        "Exploited: CVE-2026-1 in ink 1.0 (shop)",
        ["`ink` `1.0` in **`shop`** has `CVE-2026-1`.", "", "| Decision | act, fix within 3 days |", "| Upgrade to | `ink` `1.2` |",
         "| In KEV since | 2026-09-01 |", "| Why | `exploited` |", "| Advisory | `bad thing` |", "", "<!-- alert-key:k1 -->"],
    )
    assert got["k2"] == (
        "Act now: GHSA-x in nib 2.0 (till)",
        ["`nib` `2.0` in **`till`** has `GHSA-x`.", "", "| Decision | act, fix at the next upgrade |", "| Upgrade to | no fixed version released yet |",
         "| In KEV since | \u2013 |", "| Why | `public exploit` |", "| Advisory | \u2013 |", "", "<!-- alert-key:k2 -->"],
    )


def _body(text: str, key: str) -> str:
    return f"{text}\n<!-- alert-key:{key} -->"


def test_reconcile_creates_updates_and_closes(spark):
    k1, k2, k3, k4 = "a|p|CVE-1", "a|p|CVE-2", "a|p|CVE-3", "a|p|CVE-4"
    alerts = spark.createDataFrame(
        [(k1, "t1", _body("b1", k1)), (k2, "t2", _body("b2 new", k2)), (k3, "t3", _body("b3", k3))],
        "alert_key string, title string, body string",
    )
    tickets = spark.createDataFrame(
        [
            (1, "t1", _body("b1", k1), False),
            (2, "t2", _body("b2 old", k2), False),
            (4, "t4", _body("old", k4), False),
            (5, "a pull request", _body("b3", k3), True),
            (6, "no marker", "text", False),
        ],
        "number bigint, title string, body string, is_pull_request boolean",
    )
    got = {(r["action"], r["alert_key"], r["number"]) for r in findings.reconcile(alerts, tickets).collect()}
    assert got == {("update", k2, 2), ("create", k3, None), ("close", k4, 4)}


def test_dense_rank_matches_a_single_window_whatever_the_partitioning(spark):
    rows = spark.range(0, 5000).select(
        (F.col("id") % 7).alias("g"), (F.col("id") % 13).alias("k"), F.col("id").cast("string").alias("id")
    )
    expected = rows.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy(F.col("k").desc(), "id")))
    for parts in (1, 3, 17):
        got = dense_rank_by(rows.repartition(parts), [F.col("k").desc(), F.col("id").asc()], "r", group_cols=["g"])
        assert sorted(got.select("g", "k", "id", "r").collect()) == sorted(expected.select("g", "k", "id", "r").collect())
    flat = dense_rank_by(rows.repartition(5), [F.col("id").asc()], "r")
    assert sorted(r["r"] for r in flat.collect()) == list(range(1, 5001))
