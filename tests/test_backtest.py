"""Ranks by counting and by sorting agree, also with ties and missing scores; a small date is worked out by hand."""

from __future__ import annotations

import datetime as dt
import random
import re
import tracemalloc
from fractions import Fraction
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from patchwise.operators import backtest
from patchwise.params import Params
from tests.builders import table

SCHEMA = "decision_date date, cve_id string, epss double, cvss_score decimal(3,1), ssvc_decision string, remediation string, exploited boolean"


def test_counted_ranks_equal_sorted_ones(spark):
    rng = random.Random(5)
    deadlines = ["3 days", "14 days", "60 days", "3 days & forensic investigation", "fix on system upgrade"]
    rows = [
        (dt.date(2026, 1 + i % 3, 1), f"CVE-2025-{i:04d}", rng.choice((None, 0.0, 0.1, 0.5)), rng.choice((None, 0, 5, 9)),
         rng.choice(("act", "attend", "track*", "track")), rng.choice(deadlines), i % 3 < 2 and rng.random() < 0.2)
        for i in range(400)
    ]
    cands = spark.createDataFrame(rows, SCHEMA.replace("decimal(3,1)", "int")).withColumn("cvss_score", backtest.F.col("cvss_score").cast("decimal(3,1)"))
    columns = ["decision_date", "cve_id", "strategy", "rank", "candidates"]
    counted = backtest.ranks(cands).select(columns).collect()
    assert len(counted) == 6 * sum(row[-1] for row in rows)
    assert sorted(map(tuple, counted)) == sorted(map(tuple, backtest.ranks(cands, most_counted=0).select(columns).collect()))
    assert backtest.ranks(cands.filter("not exploited")).count() == 0


def test_ranks_worked_out_by_hand(spark):
    day = dt.date(2026, 1, 1)
    rows = [
        (day, "CVE-2025-0001", 0.9, "track", "60 days", False),
        (day, "CVE-2025-0002", 0.1, "act", "3 days", True),
        (day, "CVE-2025-0003", 0.5, "attend", "14 days", True),
        (day, "CVE-2025-0004", None, "act", "14 days", False),
    ]
    schema = SCHEMA.replace("cvss_score decimal(3,1), ", "")
    cands = spark.createDataFrame(rows, schema).withColumn("cvss_score", backtest.F.lit(None).cast("decimal(3,1)"))
    got = {(r.cve_id[-1], r.strategy): r["rank"] for r in backtest.ranks(cands).collect()}
    # Scores: 1, 3, 2, 4. Decisions: 2 and 4 before 3. Deadlines: 2, then 4 (act) before 3 (attend).
    assert {key: got[key] for key in got if key[1] in ("epss", "priority", "timeline_first")} == {
        ("2", "epss"): 3, ("3", "epss"): 2, ("2", "priority"): 1, ("3", "priority"): 3, ("2", "timeline_first"): 1, ("3", "timeline_first"): 3,
    }


def test_sign_test_holds_for_thousands_of_cases(spark):
    pairs = [(0, 0), (1, 0), (3, 3), (2, 9), (40, 60), (2400, 2700), (0, 3000)]

    def exact(a: int, b: int) -> float:
        return float(min(Fraction(1), Fraction(2 * sum(comb(a + b, k) for k in range(min(a, b) + 1)), 2 ** (a + b))))

    got = spark.createDataFrame(pairs, "a bigint, b bigint").select("a", "b", backtest.sign_test(F.col("a"), F.col("b")).alias("p"))
    assert all(abs(r.p - exact(r.a, r.b)) <= 1e-9 * exact(r.a, r.b) for r in got.collect())


def test_slices_of_a_date_add_up(spark, monkeypatch):
    rng = random.Random(6)
    rows = [
        (dt.date(2026, 1 + i % 2, 1), f"CVE-2025-{i:04d}", rng.choice((None, 0.0, 0.1, 0.5)), 5.0, rng.choice(("act", "attend", "track")), "3 days", i % 7 == 0)
        for i in range(300)
    ]
    cands = spark.createDataFrame(rows, SCHEMA.replace("decimal(3,1)", "double"))
    whole = sorted(map(tuple, backtest.ranks(cands).collect()))
    assert len(whole) == 6 * sum(row[-1] for row in rows)
    monkeypatch.setattr(backtest, "SLICE", 40)
    assert sorted(map(tuple, backtest.ranks(cands).collect())) == whole


def test_the_first_warning_is_the_first_date_within_the_budget(spark):
    days = [dt.date(2026, 1, 1), dt.date(2026, 2, 1)]
    # On the first date the later exploited record stands behind another one, on the second before it.
    rows = [(day, cve, score, 5.0, "track", "60 days", False) for day, scores in zip(days, ((0.2, 0.9), (0.8, 0.1))) for cve, score in zip(("CVE-2025-0001", "CVE-2025-0002"), scores)]
    cands = spark.createDataFrame(rows, SCHEMA.replace("decimal(3,1)", "double"))
    catalog = spark.createDataFrame([("CVE-2025-0001", dt.date(2026, 2, 11))], "cve_id string, date_added date")
    got = backtest.warning_lead(cands, catalog, Params(headline_budgets=(1, 2))).collect()
    assert sorted((r.budget, r.first_warning, r.lead_days, r.warnings, r.dates) for r in got) == [(1, days[1], 10, 1, 2), (2, days[0], 41, 2, 2)]


def test_candidates_look_known_facts_up_without_sorting_the_scores(spark):
    day = dt.date(2025, 3, 1)
    dates = spark.createDataFrame([(day, dt.date(2025, 5, 30))], "decision_date date, window_end date")
    ids = [f"CVE-2024-000{i}" for i in range(5)]
    scores = spark.createDataFrame([(day, cve, 0.5) for cve in ids], "score_date date, cve_id string, epss double")
    # The last id is scored but unknown.
    mart = spark.createDataFrame(
        [(cve, dt.datetime(2025, 4 if cve == ids[3] else 1, 1)) for cve in ids[:4]], "cve_id string, published timestamp_ntz"
    ).selectExpr(
        "*", "7.5D as cvss_score", "'poc' as ssvc_exploitation", "'yes' as ssvc_automatable", "'total' as ssvc_technical_impact",
        "timestamp_ntz'2025-01-02' as ssvc_assessed_at", "true as vector_automatable", "true as vector_total_impact",
    )
    kev = spark.createDataFrame([(ids[1], dt.date(2025, 3, 9)), (ids[2], dt.date(2025, 2, 1))], "cve_id string, date_added date")
    rules = table(spark, "ssvc_rules", []), table(spark, "deadline_rules", [])
    found = backtest.candidates(dates, scores, mart, kev, *rules, Params())
    assert "ShuffledHashJoin [cve_id" in found._jdf.queryExecution().executedPlan().toString()
    # One was exploited before the date, one published after it.
    assert sorted((row.cve_id, row.exploited) for row in found.collect()) == [(ids[0], False), (ids[1], True)]


def test_decisions_are_looked_up_once_for_each_record_not_on_every_date(spark):
    days = [dt.date(2025, 1, 1), dt.date(2025, 3, 1)]
    dates = spark.createDataFrame([(day, day + dt.timedelta(30)) for day in days], "decision_date date, window_end date")
    scores = spark.createDataFrame([(day, "CVE-2024-0001", 0.5) for day in days], "score_date date, cve_id string, epss double")
    # Assessed between the two dates.
    mart = spark.createDataFrame(
        [("CVE-2024-0001", dt.datetime(2024, 5, 1), 7.5, "active", "yes", "total", dt.datetime(2025, 2, 1), False, None)],
        "cve_id string, published timestamp_ntz, cvss_score double, ssvc_exploitation string, ssvc_automatable string, "
        "ssvc_technical_impact string, ssvc_assessed_at timestamp_ntz, vector_automatable boolean, vector_total_impact boolean",
    )
    kev = spark.createDataFrame([], "cve_id string, date_added date")
    ssvc = spark.createDataFrame(
        [("none", "no", "partial", "medium", "track"), ("active", "yes", "total", "medium", "act")],
        "exploitation string, automatable string, technical_impact string, mission_impact string, decision string",
    )
    deadlines = spark.createDataFrame(
        [("no", "yes", "yes", "total", "14 days")],
        "in_kev string, publicly_exposed string, automatable string, technical_impact string, remediation string",
    )
    found = backtest.candidates(dates, scores, mart, kev, ssvc, deadlines, Params())
    # The topmost join is that of scores and records; the rules are joined below it, to the records.
    assert re.search(r"\w+Join", found._jdf.queryExecution().executedPlan().toString()).group() == "ShuffledHashJoin"
    columns = ["exploitation", "automatable", "technical_impact", "ssvc_decision", "remediation"]
    assert [tuple(row) for row in found.orderBy("decision_date").select(*columns).collect()] == [
        ("none", "no", "partial", "track", None),
        ("active", "yes", "total", "act", "14 days"),
    ]


def test_counting_takes_little_memory_for_each_candidate():
    rng = np.random.default_rng(7)

    def rows(n: int) -> pa.Table:
        hashes = [rng.bytes(16) for _ in range(n)]
        scores = {"epss": rng.random(n).round(2), "cvss_score": rng.integers(0, 100, n) / 10}
        return pa.table({"tiers": np.zeros(n, "i8"), **scores, "hash": pa.array(hashes, pa.binary())})

    own, exploited = rows(100_000), rows(5)
    tracemalloc.start()
    (by_cvss,) = backtest._counts_before(own, exploited, ["cvss"])
    backtest._counts_before(own, exploited, backtest.STRATEGIES)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # The sort keys of six orders as texts would take 198 bytes.
    assert peak < 150 * own.num_rows
    keys = [[(-score, key) for score, key in zip(part["cvss_score"].to_pylist(), part["hash"].to_pylist())] for part in (own, exploited)]
    assert by_cvss.tolist() == [sum(key < target for key in keys[0]) for target in keys[1]]
    assert [n.tolist() for n in backtest._counts_before(own.slice(0, 0), exploited, ["cvss"])] == [[0] * 5]


def test_reach_looks_up_only_the_scores_of_catalog_additions(spark):
    day = dt.date(2025, 3, 1)
    dates = spark.createDataFrame([(day, dt.date(2025, 5, 30))], "decision_date date, window_end date")
    ids = [f"CVE-2024-000{i}" for i in range(5)]
    kev = spark.createDataFrame([(cve, dt.date(2025, 3, 9)) for cve in ids[:4]], "cve_id string, date_added date")
    mart = spark.createDataFrame([(cve, dt.datetime(2025, 4 if cve == ids[1] else 1, 1)) for cve in ids[1:]], "cve_id string, published timestamp_ntz")
    # The last id is scored but was never added to the catalog.
    scores = spark.createDataFrame([(day, cve) for cve in (ids[1], ids[3], ids[4])], "score_date date, cve_id string")
    found = backtest.reach(dates, kev, mart, scores)
    # Scores of other records are dropped where they are read, before any rows are exchanged.
    assert re.search(r"BroadcastHashJoin \[\w+#\d+, cve_id#\d+\], \[\w+#\d+, cve_id#\d+\], LeftSemi", found._jdf.queryExecution().executedPlan().toString())
    assert sorted((row.cve_id, row.reach) for row in found.collect()) == [
        (ids[0], "not in NVD or rejected"),
        (ids[1], "published after the decision date"),
        (ids[2], "not scored by EPSS that day"),
        (ids[3], "rankable"),
    ]
