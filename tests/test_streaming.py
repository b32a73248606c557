"""Streaming loaders end in the same state as the batch jobs, across restarts and re-deliveries."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from patchwise.operators import epss, nvd
from patchwise.sources.tables import read_table
from patchwise.streaming.stores import epss_stream, nvd_stream, read_log
from tests.builders import table, ts
from tests.compare import diff
from tests.conftest import data_dir

SCALE = "sf0.001"


def _landing(spark, name: str, key: str, parts: int) -> tuple[str, list[str]]:
    """Split a landed table into one Parquet folder per batch of keys (made up for the test)."""
    rows = read_table(spark, data_dir(SCALE), name)
    keys = sorted(r[0] for r in rows.select(key).distinct().collect())
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    chunks = [keys[i::parts] for i in range(parts)]
    paths = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(folder, f"part{i:03d}")
        rows.filter(F.col(key).isin(chunk)).coalesce(1).write.parquet(path)
        paths.append(path)
    return folder, paths


def test_score_stream_equals_batch_ingest_across_restarts(spark):
    scores = read_table(spark, data_dir(SCALE), "epss_scores")
    expected = epss.ingest(scores).collect()
    folder, _ = _landing(spark, "epss_scores", "loaded_at", 4)
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = epss_stream(spark, f"{folder}/part00[01]", state)
    assert first.count() <= len(expected)
    final = epss_stream(spark, f"{folder}/part*", state)
    assert not diff(final.collect(), expected)


def test_record_stream_equals_batch_ingest_and_ignores_redelivery(spark):
    records = read_table(spark, data_dir(SCALE), "nvd_records")
    expected = nvd.merge_batches(nvd.accepted_rows(nvd.prepare_records(records))).select(*nvd.STORE_COLUMNS).collect()
    folder, paths = _landing(spark, "nvd_records", "feed", 3)
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = nvd_stream(spark, f"{folder}/part*", state).select(*nvd.STORE_COLUMNS)
    assert not diff(got.collect(), expected)
    # Re-deliver the first batch under a new folder: nothing changes.
    again = os.path.join(folder, "part999")
    spark.read.parquet(paths[0]).write.parquet(again)
    got = nvd_stream(spark, f"{folder}/part*", state).select(*nvd.STORE_COLUMNS)
    assert not diff(got.collect(), expected)


def _scattered(spark, name: str) -> str:
    """A landed table as a folder of three files, each with rows of every load."""
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), f"{name}.parquet")
    read_table(spark, data_dir(SCALE), name).repartition(3).write.parquet(folder)
    return folder


def test_score_loads_spread_over_files_are_judged_whole(spark):
    folder, state = _scattered(spark, "epss_scores"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = epss_stream(spark, folder, state)
    assert not diff(got.collect(), epss.ingest(read_table(spark, data_dir(SCALE), "epss_scores")).collect())
    log = read_log(spark, state)
    accepted = epss.validate(read_table(spark, data_dir(SCALE), "epss_scores")).filter("not refused")
    assert log.count() == accepted.count()


def test_a_load_that_later_rows_spoil_is_not_logged(spark):
    # Made-up scores: the second file repeats an id of the load.
    folder, state = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    row = {"score_date": dt.date(2026, 10, 1), "cve_id": "CVE-2024-1000", "epss": 0.1, "percentile": 0.2, "loaded_at": ts("2026-10-01 12:00:00")}
    for part in ("a", "b"):
        table(spark, "epss_scores", [row]).coalesce(1).write.parquet(f"{folder}/{part}")
        stored = epss_stream(spark, folder, state)
        assert (stored.count(), read_log(spark, state).count()) == ((1, 1) if part == "a" else (0, 0))


def test_record_feeds_spread_over_files_are_judged_whole(spark):
    folder, state = _scattered(spark, "nvd_records"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    records = read_table(spark, data_dir(SCALE), "nvd_records")
    expected = nvd.merge_batches(nvd.accepted_rows(nvd.prepare_records(records))).select(*nvd.STORE_COLUMNS)
    for _ in range(2):  # the second run finds nothing new
        assert not diff(nvd_stream(spark, folder, state).select(*nvd.STORE_COLUMNS).collect(), expected.collect())
    assert read_log(spark, state).filter("covered_until is not null").count() > 0
