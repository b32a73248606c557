"""Fetched files against a plain replay, one run and one file after another."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re

import duckdb
import pytest

from patchwise.operators import syncs
from patchwise.plans import jobs
from patchwise.sources.tables import SCHEMAS
from tests.conftest import data_dir

T = dt.datetime


def _time(text):
    try:
        return T.fromisoformat(text)
    except (TypeError, ValueError):
        return None


def _manifest(text):
    pairs = [line.split(":", 1) for line in (text or "").split("\r\n") if ":" in line]
    return {key: value for key, value in reversed(pairs)}


def _records(files, may_be_empty):
    """The newest record of each CVE, or None if the batch is to be refused."""
    newest = {}
    for file_id, _, _, content, _ in files:
        try:
            found = json.loads(content)["vulnerabilities"]
        except (ValueError, TypeError, KeyError):
            return None
        if not isinstance(found, list) or not (found or may_be_empty):
            return None
        for record in (item["cve"] for item in found):
            modified = _time(record.get("lastModified"))
            old = newest.get(record.get("id"))
            if old is None or (modified or T.min) >= (old[1] or T.min):
                text = next((d["value"] for d in record.get("descriptions") or [] if d["lang"] == "en"), None)
                newest[record.get("id")] = (_time(record.get("published")), modified, record.get("vulnStatus"), text, file_id)
    for cve, (published, modified, status, _, _) in newest.items():
        if not re.fullmatch(r"CVE-\d{4}-\d{4,}", cve or "") or None in (published, modified, status):
            return None
    return newest


def replay(runs, files):
    store, loaded, log, status = {}, {}, [], {}
    for sync, mode, window_end, finished in sorted(runs, key=lambda run: (run[3], run[0])):
        own = sorted((file for file in files if file[1] == sync), key=lambda file: (file[2], file[0]))
        total, refused = 0, False
        for batch in [own] if mode == "changes" and own else [[file] for file in own]:
            if mode != "changes":
                _, _, name, content, manifest = batch[0]
                told, raw = _manifest(manifest), content.encode()
                sha = told.get("sha256", "").lower()
                if sha and loaded.get(name) == sha:
                    status[batch[0][0]] = "skipped"
                    continue
                sound = told.get("size") == str(len(raw)) and sha == hashlib.sha256(raw).hexdigest()
            else:
                sound = True
            newest = _records(batch, mode == "changes") if sound else None
            for file in batch:
                status[file[0]] = "refused" if newest is None else "loaded"
            if newest is None:
                refused = True
                continue
            if mode != "changes":
                loaded[name] = sha
            total += len(newest)
            for cve, row in newest.items():
                if cve not in store or row[1] >= store[cve][1]:
                    store[cve] = row
        if own and not refused and mode in ("feeds", "changes"):
            until = window_end if mode == "changes" else max((row[1] for row in store.values()), default=None)
            log.append((sync, mode, until, finished, total))
    return {(cve, *row) for cve, row in store.items()}, set(log), status


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sync_equals_replay_of_all_runs(spark, scale):
    folder = data_dir(scale)
    runs = duckdb.sql(f"select sync_id, sync_mode, window_end, finished_at from '{folder}/sync_runs.parquet'").fetchall()
    files = duckdb.sql(f"select file_id, sync_id, file_name, content, manifest from '{folder}/sync_files.parquet'").fetchall()
    store, log, status = replay(runs, files)
    assert len(store) > 50 and {"loaded", "skipped", "refused"} <= {*status.values()}
    found = [tuple(row) for row in jobs.feed_sync(spark, folder).collect()]
    assert {*found} == store and len(found) == len(store)
    assert {tuple(row) for row in jobs.nvd_sync_log(spark, folder).collect()} == log
    assert {row.file_id: row.status for row in jobs.sync_file_report(spark, folder).collect()} == status


def _document(*records):
    keys = ("id", "published", "lastModified", "vulnStatus")
    return json.dumps({"vulnerabilities": [{"cve": dict(zip(keys, record))} for record in records]})


def test_old_content_loads_again_but_does_not_replace_newer_records(spark):
    # Made-up records: a feed goes to a second content, is cut off once, then falls back to the first.
    first = _document(("CVE-2031-0001", "2031-01-01T00:00:00", "2031-01-02T00:00:00", "Analyzed"))
    second = _document(("CVE-2031-0001", "2031-01-01T00:00:00", "2031-01-09T00:00:00", "Modified"))
    contents = [first, first, second, second[:-9], first]
    runs, files = [], []
    for day, content in enumerate(contents, 1):
        whole = second if day == 4 else content
        manifest = f"size:{len(whole)}\r\nsha256:{hashlib.sha256(whole.encode()).hexdigest().upper()}"
        if day == 4:
            manifest = manifest.replace("sha256:", "sha256:0")
        runs.append((f"run{day}", "feeds", None, T(2031, 2, day)))
        files.append((f"file{day}", f"run{day}", "feed-a", content, manifest))
    runs.append(("run6", "changes", T(2031, 2, 6), T(2031, 2, 6)))
    files.append(("file6", "run6", "page", '[{"vulnerabilities": []}]', None))
    read = syncs.read_files(spark.createDataFrame(runs, SCHEMAS["sync_runs"]), spark.createDataFrame(files, SCHEMAS["sync_files"]))
    newest = syncs.newest_records(read)
    verdicts = syncs.judge_files(read, newest)
    status = {row.file_id: row.status for row in verdicts.collect()}
    assert [status[f"file{day}"] for day in range(1, 7)] == ["loaded", "skipped", "loaded", "refused", "loaded", "refused"]
    assert [row.file_id for row in syncs.merged_store(newest, verdicts).collect()] == ["file3"]
    marks = {row.sync_id: (row.covered_until, row.cve_count) for row in syncs.sync_log(verdicts).collect()}
    assert marks == {
        "run1": (T(2031, 1, 2), 1),
        "run2": (T(2031, 1, 2), 0),
        "run3": (T(2031, 1, 9), 1),
        "run5": (T(2031, 1, 9), 1),
    }
