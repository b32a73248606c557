"""The record store after feeds that change their minds: always what merging all feeds at once gives."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from patchwise.operators import nvd, upkeep
from patchwise.partstore import PartStore
from tests.builders import record, table, ts
from tests.compare import diff


def apply(spark, store, run, landed, feeds):
    """Judge the given feeds from all rows landed so far."""
    rows = nvd.accepted_rows(nvd.prepare_records(table(spark, "nvd_records", [r for r in landed if r["feed"] in feeds])))
    good = {row.feed for row in rows.select("feed").distinct().collect()}
    judged = spark.createDataFrame([(feed, feed in good) for feed in feeds], "feed string, accepted boolean")
    store.commit(upkeep.merge_feeds(store, run, judged, rows, buckets=16))


def test_one_changed_record_rewrites_one_bucket(spark, tmp_path):
    store = PartStore(spark, str(tmp_path))
    landed = [record(f"CVE-2024-{1000 + i}") for i in range(60)]
    apply(spark, store, 1, landed, ["nvdcve-2.0-2024"])
    before = store.parts(upkeep.RECORDS)
    landed.append(record("CVE-2024-1007", feed="page-1", last_modified=ts("2024-05-01 00:00:00"), vuln_status="Modified"))
    apply(spark, store, 2, landed, ["page-1"])
    after = store.parts(upkeep.RECORDS)
    assert len(before) > 8 and before.keys() == after.keys()
    assert sum(before[part] != after[part] for part in before) == 1
    stored = upkeep.stored_records(store)
    assert stored.count() == 60 and stored.filter("vuln_status = 'Modified'").collect()[0].cve_id == "CVE-2024-1007"


def test_a_feed_that_turns_bad_gives_way_to_the_next_best_version(spark, tmp_path):
    store = PartStore(spark, str(tmp_path))
    landed = [
        record("CVE-2024-1000", feed="a", vuln_status="Received"),
        record("CVE-2024-1000", feed="b", vuln_status="Modified", last_modified=ts("2024-06-01 00:00:00")),
        record("CVE-2024-2000", feed="b"),
    ]
    apply(spark, store, 1, landed, ["a"])
    apply(spark, store, 2, landed, ["b"])
    assert {r.cve_id: r.feed for r in upkeep.stored_records(store).collect()} == {"CVE-2024-1000": "b", "CVE-2024-2000": "b"}
    # A later row of feed b has no status, so the whole feed is refused.
    landed.append(record("CVE-2024-3000", feed="b", vuln_status=None))
    apply(spark, store, 3, landed, ["b"])
    assert [(r.cve_id, r.vuln_status) for r in upkeep.stored_records(store).collect()] == [("CVE-2024-1000", "Received")]


def test_any_order_of_feeds_equals_one_merge(spark, tmp_path):
    pick = random.Random(5)
    store, landed = PartStore(spark, str(tmp_path)), []
    for run in range(1, 7):
        feeds = pick.sample(["a", "b", "c", "d"], 2)
        for _ in range(8):
            fields = {"last_modified": ts(f"2024-0{pick.randint(1, 6)}-01 00:00:00"), "vuln_status": pick.choice(["Analyzed"] * 12 + [None])}
            landed.append(record(f"CVE-2024-{1000 + pick.randint(0, 9)}", feed=pick.choice(feeds), landed=f"2026-10-0{pick.randint(1, 9)} 00:00:00", **fields))
        apply(spark, store, run, landed, feeds)
        if run == 4:
            apply(spark, store, run, landed, feeds)  # as after a failure: nothing changes
    whole = nvd.merge_batches(nvd.accepted_rows(nvd.prepare_records(table(spark, "nvd_records", landed))))
    columns = [F.col(c) for c in nvd.STORE_COLUMNS]
    assert not diff(upkeep.stored_records(store).select(*columns).collect(), whole.select(*columns).collect())
