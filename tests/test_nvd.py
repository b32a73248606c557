"""Record batches: deduplication, refusal, merge order and change counts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from patchwise.operators import nvd
from tests.builders import record, table, ts


def store_of(spark, rows):
    prepared = nvd.prepare_records(table(spark, "nvd_records", rows))
    return {r["cve_id"]: r for r in nvd.merge_batches(nvd.accepted_rows(prepared)).collect()}


def test_the_newest_version_wins_in_any_order_of_landing(spark):
    # Three versions of one record in three feeds; the number is the day of its last change.
    for order in ([9, 4, 6], [4, 9, 6], [6, 4, 9]):
        rows = [
            record("CVE-2025-8001", feed=f"page-{day}", landed=f"2026-08-0{i + 1} 06:00:00", last_modified=ts(f"2025-11-0{day} 12:00:00"))
            for i, day in enumerate(order)
        ]
        assert store_of(spark, rows)["CVE-2025-8001"]["feed"] == "page-9"


def test_a_version_without_a_time_never_replaces_one_with_a_time(spark):
    rows = [
        record("CVE-2025-8002", feed="dated", landed="2026-08-01 06:00:00"),
        record("CVE-2025-8002", feed="undated", landed="2026-08-02 06:00:00", last_modified=None),
    ]
    assert store_of(spark, rows)["CVE-2025-8002"]["feed"] == "dated"


def test_a_bad_batch_is_refused_whole(spark):
    rows = [
        record("CVE-2024-0001", feed="good"),
        record("CVE-2024-0002", feed="bad", landed="2026-10-02 00:00:00"),
        record("CVE-24-2", feed="bad", landed="2026-10-02 00:00:00"),
    ]
    assert set(store_of(spark, rows)) == {"CVE-2024-0001"}


def test_equal_times_replace_but_only_later_ones_count_as_updates(spark):
    rows = [
        record("CVE-2024-0001", feed="a", landed="2026-10-01 00:00:00"),
        record("CVE-2024-0001", feed="b", landed="2026-10-02 00:00:00"),
        record("CVE-2024-0001", feed="c", landed="2026-10-03 00:00:00", last_modified=ts("2024-05-01 00:00:00")),
        record("CVE-2024-0002", feed="c", landed="2026-10-03 00:00:00"),
    ]
    prepared = nvd.prepare_records(table(spark, "nvd_records", rows))
    accepted = nvd.accepted_rows(prepared)
    counts = {r["feed"]: (r["new"], r["updated"]) for r in nvd.change_counts(accepted).collect()}
    assert counts == {"a": (1, 0), "b": (0, 0), "c": (1, 1)}
    assert store_of(spark, rows[:2])["CVE-2024-0001"]["feed"] == "b"


def test_repeats_within_a_page_keep_the_latest_and_english_text(spark):
    rows = [
        record("CVE-2024-0001", descriptions=[{"lang": "es", "value": "hola"}, {"lang": "en", "value": " hi "}],
               configurations=[{"nodes": [{"cpe_match": [
                   {"vulnerable": True, "criteria": "cpe:2.3:a:v:p:1:*"},
                   {"vulnerable": True, "criteria": "cpe:2.3:a:v:p:1:*"},
                   {"vulnerable": False, "criteria": "cpe:2.3:o:v:os:1:*"},
               ]}, {"cpe_match": None}]}, None]),
        record("CVE-2024-0001", last_modified=None),
    ]
    row = store_of(spark, rows)["CVE-2024-0001"]
    assert row["description_en"] == " hi "
    assert row["cpes"] == ["cpe:2.3:a:v:p:1:*"]


def test_upsert_is_idempotent_and_never_drops_ids(spark):
    base = nvd.prepare_records(table(spark, "nvd_records", [record("CVE-2024-0001"), record("CVE-2024-0002")]))
    store = nvd.merge_batches(nvd.accepted_rows(base)).select(*nvd.STORE_COLUMNS)
    incoming_rows = nvd.prepare_records(
        table(spark, "nvd_records", [record("CVE-2024-0002", last_modified=ts("2025-01-01 00:00:00"), feed="api"), record("CVE-2024-0003", feed="api")])
    ).select(*nvd.STORE_COLUMNS)
    once = nvd.upsert(store, incoming_rows)
    twice = nvd.upsert(once, incoming_rows)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert {r["cve_id"] for r in once.collect()} == {"CVE-2024-0001", "CVE-2024-0002", "CVE-2024-0003"}


def test_one_choice_per_cve_equals_two(spark):
    """Choosing among all rows of accepted batches gives what choosing per batch and then per CVE gives."""
    rng = random.Random(3)
    rows = [
        record(
            f"CVE-2024-{rng.randrange(1000, 1030)}", feed=f"api-{rng.randrange(6)}", landed=f"2026-10-0{rng.randrange(1, 4)} 00:00:00",
            last_modified=rng.choice((None, ts("2024-02-01 00:00:00"), ts("2024-02-02 00:00:00"))) if i > 250 else ts(f"2024-02-0{rng.randrange(1, 4)} 00:00:00"),
            metrics=rng.choice((None, "{}", '{"a":[]}')), refs=rng.choice((None, [])), source_identifier=rng.choice("abc"),
        )
        for i in range(300)
    ]
    rows.append(record("bad", feed="api-5"))
    prepared = nvd.prepare_records(table(spark, "nvd_records", rows))
    verdicts = nvd.judge_batches(prepared)
    accepted = nvd.accepted_rows(prepared)
    assert verdicts.filter("refused").count() >= 1
    assert sorted(map(str, nvd.merge_judged(prepared, verdicts).select(accepted.columns).collect())) == sorted(map(str, nvd.merge_batches(accepted).collect()))


def test_a_large_feed_does_not_end_in_one_task(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    plain = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        prepared = nvd.prepare_records(table(spark, "nvd_records", [record(f"CVE-2024-{i:04d}") for i in range(60)]))
        tasks = nvd.accepted_rows(prepared).groupBy(F.spark_partition_id()).count().collect()
    finally:
        for name, value in plain.items():
            spark.conf.set(name, value)
    assert len(tasks) > 1
    assert sum(row["count"] for row in tasks) == 60
