"""Lasting stores: only changed parts are written, tables switch together, and a failed run changes nothing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from patchwise.operators import nvd, upkeep
from patchwise.partstore import Change, PartStore
from tests.builders import record, table, ts


def versions(spark, *rows):
    return nvd.reduce_incoming(nvd.prepare_records(table(spark, "nvd_records", [record(*r[:1], last_modified=ts(r[1]), vuln_status=r[2]) for r in rows]))).select(
        *nvd.STORE_COLUMNS
    )


def test_a_small_change_rewrites_only_its_bucket(spark, tmp_path):
    store = PartStore(spark, str(tmp_path))
    ids = [f"CVE-2024-{1000 + i}" for i in range(60)]
    first = versions(spark, *((cve, "2024-03-01 00:00:00", "Analyzed") for cve in ids))
    upkeep.upsert_records(store, first, buckets=16)
    before = store.parts(upkeep.RECORDS)
    running = store.read(upkeep.RECORDS, first.schema)
    changes = versions(spark, (ids[7], "2024-04-01 00:00:00", "Modified"))
    got = upkeep.upsert_records(store, changes, buckets=16)
    after = store.parts(upkeep.RECORDS)
    assert len(before) > 8 and sum(before[part] != after[part] for part in before) == 1
    assert {r.cve_id: r.vuln_status for r in got.collect()} == {cve: "Modified" if cve == ids[7] else "Analyzed" for cve in ids}
    # An older version changes nothing, a reader of the earlier state is not disturbed, and every load is logged.
    older = versions(spark, (ids[7], "2024-01-01 00:00:00", "Received"), ("CVE-2025-9999", "2024-01-01 00:00:00", "Received"))
    assert upkeep.upsert_records(store, older, buckets=16).filter("vuln_status = 'Received'").count() == 1
    assert running.filter("vuln_status = 'Analyzed'").count() == 60
    assert len(store.parts(upkeep.LOADS)) == 3


def test_scores_are_loaded_and_deleted_by_day(spark, tmp_path):
    days = ["2026-06-01", "2026-06-02", "2026-07-03", "2026-07-20", "2026-09-01", "2026-09-02", "2026-10-14", "2026-10-15"]
    rows = [(dt.date.fromisoformat(day), f"CVE-2024-100{i}", 0.5, 0.5, "v4", ts(f"{day} 12:00:00")) for day in days for i in range(2)]
    accepted = spark.createDataFrame(rows, upkeep.SCORE_SCHEMA)
    limits = dt.date(2026, 6, 1), dt.date(2026, 10, 15), 35
    store = PartStore(spark, str(tmp_path))
    got = upkeep.keep_scores_up(store, accepted, *limits, stored_from=dt.date(2026, 9, 1)).collect()
    assert {str(r.score_date): (r.row_count, r.action) for r in got} == {
        "2026-06-01": (2, "loaded"),
        "2026-07-03": (2, "loaded"),
        "2026-09-01": (2, "kept"),
        "2026-09-02": (2, "removed"),
        "2026-10-14": (2, "kept"),
        "2026-10-15": (2, "kept"),
    }
    later = PartStore(spark, str(tmp_path))  # as another session finds it
    assert "2026-09-02" not in later.parts(upkeep.SCORES) and later.read(upkeep.SCORES, upkeep.SCORE_SCHEMA).count() == 10
    assert set(later.parts(upkeep.LOADS)) == {"2026-06-01", "2026-07-03"}
    again = upkeep.keep_scores_up(later, accepted, *limits, stored_from=dt.date(2026, 9, 1)).collect()
    assert {r.action for r in again} == {"kept"} and len(again) == 5


def test_tables_switch_together_or_not_at_all(spark, tmp_path):
    store, one = PartStore(spark, str(tmp_path)), spark.range(3)
    upkeep.replace_together(store, {"a": one, "b": one})
    broken = spark.range(5).select(F.when(F.col("id") < 9, F.raise_error(F.lit("lost"))).cast("long").alias("id"))
    with pytest.raises(Exception, match="lost"):
        store.commit({"a": Change(spark.range(5), F.lit("all")), "b": Change(broken, F.lit("all"))})
    assert [store.read(name, "id long").count() for name in "ab"] == [3, 3]
    upkeep.replace_together(store, {"a": one.limit(0), "b": spark.range(5)})
    assert [store.read(name, "id long").count() for name in "ab"] == [0, 5]
