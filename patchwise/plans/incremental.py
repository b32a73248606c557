"""A lasting ingest store: each run applies only what has landed since the run before.

What is judged as a whole is a unit: a record batch (feed), a score load (day and
load time) or a catalog version. A run takes the units that no earlier run judged and
works out which parts of the stored tables they change: hash buckets of records, days
of scores, the catalog. One commit switches to the new parts and names the run's units,
so a run that fails halfway changes nothing, and any later session finds the same state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from patchwise.functions.times import ntz
from patchwise.operators import epss, kev, nvd, upkeep
from patchwise.partstore import Change, PartStore
from patchwise.session import write_table

UNITS = (
    "source string, unit string, landed_at timestamp_ntz, run int, accepted boolean, cve_count bigint, "
    "covered_until timestamp_ntz"
)
CATALOG = (
    "cve_id string, vendor_project string, product string, vulnerability_name string, date_added date, "
    "short_description string, required_action string, due_date date, known_ransomware_use string, notes string, "
    "cwes array<string>, catalog_version string, loaded_at timestamp_ntz"
)


class IngestStore:
    """Stored records, scores and catalog under `folder`."""

    def __init__(self, spark: SparkSession, folder: str, epss_min_rows: int = 1, kev_min_ratio: float = 0.95):
        self.store = PartStore(spark, folder)
        self.epss_min_rows, self.kev_min_ratio = epss_min_rows, kev_min_ratio

    def units(self) -> DataFrame:
        """Every unit judged so far. Accepted ones are the load log; covered_until is the records' sync mark."""
        return self.store.read("units", UNITS)

    def apply(self, records: DataFrame, scores: DataFrame, entries: DataFrame, before: dt.datetime | None = None) -> int:
        """Judge what is new in the landed tables (of what landed before a time, if given); returns the number of units."""
        run = max(map(int, self.store.parts("units")), default=0) + 1
        changes: dict[str, Change] = {}
        judged = None
        for source, judge, landed in (("nvd", self._records, records), ("epss", self._scores, scores), ("kev", self._catalogs, entries)):
            changed, units = judge(landed, before, run)
            changes |= changed
            units = units.select(
                F.lit(source).alias("source"),
                "unit",
                "landed_at",
                F.lit(run).alias("run"),
                "accepted",
                "cve_count",
                F.expr("covered_until") if source == "nvd" else F.lit(None).cast("timestamp_ntz").alias("covered_until"),
            )
            judged = units if judged is None else judged.unionByName(units)
        judged = write_table(judged, "judged-units")
        found = judged.count()
        if found:
            self.store.commit(changes | {"units": Change(judged, F.col("run"))})
        return found

    def _new(self, source: str, units: DataFrame, before: dt.datetime | None) -> DataFrame:
        judged = self.units().filter(F.col("source") == source).select("unit", "landed_at")
        in_time = units if before is None else units.filter(F.col("landed_at") < ntz(before))
        return write_table(in_time.join(judged, ["unit", "landed_at"], "left_anti"), f"new-{source}-units")

    def _records(self, records: DataFrame, before: dt.datetime | None, run: int) -> tuple[dict[str, Change], DataFrame]:
        feeds = records.groupBy(F.col("feed").alias("unit")).agg(
            F.max("landed_at").alias("landed_at"), F.min("landed_at").alias("batch_landed_at")
        )
        new = self._new("nvd", feeds, before)
        landing = new.select(F.col("unit").alias("feed"), F.col("landed_at").alias("unit_landed_at"), "batch_landed_at")
        batches = write_table(nvd.dedupe_batches(nvd.prepare_records(records).join(landing, "feed")), "new-records")
        verdicts = nvd.validate_batches(batches).select(F.col("feed").alias("unit"), (~F.col("refused")).alias("accepted"))
        facts = batches.groupBy(F.col("feed").alias("unit")).agg(
            F.count("cve_id").alias("cve_count"), F.max("last_modified").alias("covered_until")
        )
        judged = write_table(verdicts.withColumnRenamed("unit", "feed"), "new-record-verdicts")
        accepted = batches.join(judged.filter("accepted"), "feed", "left_semi")
        units = new.join(judged.withColumnRenamed("feed", "unit"), "unit").join(facts, "unit")
        return upkeep.merge_feeds(self.store, run, judged, accepted), units

    def _scores(self, scores: DataFrame, before: dt.datetime | None, run: int) -> tuple[dict[str, Change], DataFrame]:
        day = F.col("score_date").cast("string")
        loads = scores.select(day.alias("unit"), F.col("loaded_at").alias("landed_at")).distinct()
        new = self._new("epss", loads, before).select(F.col("unit").cast("date").alias("score_date"), F.col("landed_at").alias("loaded_at"))
        rows = scores.join(new, epss.LOAD, "left_semi")
        verdicts = write_table(epss.validate(rows, self.epss_min_rows), "new-score-verdicts")
        units = verdicts.select(
            day.alias("unit"),
            F.col("loaded_at").alias("landed_at"),
            (~F.col("refused")).alias("accepted"),
            (F.col("row_count") - F.col("duplicates")).alias("cve_count"),
        )
        stored = self.units().filter("source = 'epss' and accepted").groupBy(F.col("unit").cast("date").alias("score_date"))
        later = verdicts.join(stored.agg(F.max("landed_at").alias("stored_at")), "score_date", "left")
        later = later.filter(F.col("stored_at").isNull() | (F.col("loaded_at") > F.col("stored_at")))
        return {upkeep.SCORES: Change(epss.chosen_rows(rows, later), F.col("score_date"))}, units

    def _catalogs(self, entries: DataFrame, before: dt.datetime | None, run: int) -> tuple[dict[str, Change], DataFrame]:
        versions = entries.groupBy(F.col("catalog_version").alias("unit")).agg(
            F.max("date_released").alias("landed_at"), F.count_distinct("cve_id").alias("cve_count")
        )
        new = self._new("kev", versions, before)
        rows = entries.join(new.select(F.col("unit").alias("catalog_version")), "catalog_version", "left_semi")
        last = self._last_catalog()
        stored = last and last.cve_count  # An accepted catalog names no CVE twice.
        verdicts = kev.verdicts(rows, self.kev_min_ratio, stored).select(F.col("catalog_version").alias("unit"), "accepted")
        units = write_table(new.join(verdicts, "unit"), "new-catalog-verdicts")
        best = self._latest(units)
        if best is None or last is not None and (last.landed_at, last.unit) > (best.landed_at, best.unit):
            return {}, units
        return {"catalog": Change(kev.ingest(rows, self.kev_min_ratio, stored), F.lit("all"))}, units

    @staticmethod
    def _latest(catalogs: DataFrame) -> Row | None:
        return catalogs.filter("accepted").orderBy(F.desc("landed_at"), F.desc("unit")).first()

    def _last_catalog(self) -> Row | None:
        return self._latest(self.units().filter("source = 'kev'"))

    def records(self) -> DataFrame:
        """The merged records. A feed that landed again counts as it was judged last."""
        return upkeep.stored_records(self.store)

    def scores(self) -> DataFrame:
        """Each day's rows from its latest accepted load."""
        return self.store.read(upkeep.SCORES, upkeep.SCORE_SCHEMA)

    def catalog(self) -> DataFrame:
        """The latest accepted catalog."""
        return self.store.read("catalog", CATALOG)
