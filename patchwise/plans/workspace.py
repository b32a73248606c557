"""A workspace: the landed tables of one source folder and the tables built from them.

Built tables (stores, mart, priorities, candidates, findings) are written once
per workspace under the shared storage folder and read back, so every report
scans columnar files instead of recomputing the lineage, and the jobs survive
executor loss. One workspace is kept per (session, source folder, parameters).
"""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchwise.functions.times import ntz
from patchwise.functions.text import normalise_path
from patchwise.operators import backtest, deps, epss, findings, kev, loadlog, mart, nvd, priority, requirements, syncs
from patchwise.params import Params
from patchwise.plans.incremental import IngestStore
from patchwise.session import write_table
from patchwise.sources.tables import read_table

_WORKSPACES: dict[tuple, "Workspace"] = {}

#: When a row of each source landed.
LANDING = {"nvd_records": "landed_at", "epss_scores": "loaded_at", "kev_entries": "loaded_at"}


class cached_property:
    """A per-workspace table built at most once, also when several threads ask for it.

    Independent steps of the daily job run concurrently; a lock per table
    makes the second caller wait for the first build instead of repeating it.
    """

    def __init__(self, fn):
        self.fn = fn
        self.name = fn.__name__
        self.__doc__ = fn.__doc__

    def __set_name__(self, owner, name):
        self.name = name

    def __get__(self, obj, owner=None):
        if obj is None:
            return self
        if self.name in obj.__dict__:
            return obj.__dict__[self.name]
        with obj._guard:
            lock = obj._locks.setdefault(self.name, threading.Lock())
        with lock:
            if self.name not in obj.__dict__:
                obj.__dict__[self.name] = self.fn(obj)
        return obj.__dict__[self.name]


def workspace(spark: SparkSession, root: str, params: Params | None = None) -> "Workspace":
    params = params or Params()
    key = (spark.sparkContext.applicationId, root.rstrip("/"), params)
    if key not in _WORKSPACES:
        _WORKSPACES[key] = Workspace(spark, root, params)
    return _WORKSPACES[key]


def new_workspace(spark: SparkSession, root: str, params: Params | None = None) -> "Workspace":
    """A workspace that sees everything landed by now; later calls of `workspace` return it."""
    key = (spark.sparkContext.applicationId, root.rstrip("/"), params or Params())
    _WORKSPACES.pop(key, None)
    return workspace(spark, root, params)


class Workspace:
    def __init__(self, spark: SparkSession, root: str, params: Params):
        self.spark = spark
        self.root = root.rstrip("/")
        self.params = params.validate()
        self._guard = threading.Lock()
        self._locks: dict[str, threading.Lock] = {}
        self.run_id = f"{spark.sparkContext.applicationId}/run-{uuid.uuid4().hex[:12]}"

    def log(self, rows: DataFrame) -> None:
        """Append load-log rows after the data they describe is written."""
        loadlog.append(rows, self.run_id)

    def table(self, name: str) -> DataFrame:
        """A landed table, as it was at `params.landed_before` if that is set."""
        rows, before = read_table(self.spark, self.root, name), self.params.landed_before
        return rows if before is None or name not in LANDING else rows.filter(F.col(LANDING[name]) < ntz(before))

    @cached_property
    def ingested(self) -> IngestStore | None:
        """The lasting store with everything landed applied, if the parameters name one."""
        if self.params.store is None:
            return None
        store = IngestStore(self.spark, self.params.store, self.params.epss_min_rows, self.params.kev_min_ratio)
        store.apply(self.table("nvd_records"), self.table("epss_scores"), self.table("kev_entries"))
        return store

    # --- vulnerability records ------------------------------------------------

    @cached_property
    def nvd_prepared(self) -> DataFrame:
        return nvd.prepare_records(self.table("nvd_records"))

    @cached_property
    def nvd_accepted(self) -> DataFrame:
        return nvd.accepted_rows(self.nvd_prepared)

    @cached_property
    def nvd_store(self) -> DataFrame:
        """The merged record store with the nested fields the views need."""
        if self.ingested:
            return write_table(self.ingested.records(), "nvd_store")
        verdicts = write_table(nvd.judge_batches(self.nvd_prepared), "nvd_verdicts")
        merged = nvd.merge_judged(self.nvd_prepared, verdicts)
        stored = write_table(merged.select(*nvd.STORE_COLUMNS, *nvd.NESTED_COLUMNS), "nvd_store")
        self.log(loadlog.nvd_rows(verdicts))
        return stored

    # --- fetched files -----------------------------------------------------------

    @cached_property
    def sync_files(self) -> DataFrame:
        return write_table(syncs.read_files(self.table("sync_runs"), self.table("sync_files")), "sync_files")

    @cached_property
    def sync_verdicts(self) -> DataFrame:
        return write_table(syncs.judge_files(self.sync_files, syncs.newest_records(self.sync_files)), "sync_verdicts")

    @cached_property
    def synced_records(self) -> DataFrame:
        """The records merged from fetched files; the loads are logged once they are stored, the sync marks last."""
        store = syncs.merged_store(syncs.newest_records(self.sync_files), self.sync_verdicts)
        stored = write_table(store, "synced_records")
        self.log(syncs.load_rows(self.sync_verdicts))
        self.log(syncs.mark_rows(self.sync_verdicts))
        return stored

    # --- catalog ---------------------------------------------------------------

    @cached_property
    def kev_catalog(self) -> DataFrame:
        if self.ingested:
            return self.ingested.catalog()
        entries = self.table("kev_entries")
        stored = write_table(kev.ingest(entries, self.params.kev_min_ratio), "kev_catalog")
        self.log(loadlog.kev_rows(kev.verdicts(entries, self.params.kev_min_ratio)))
        return stored

    @cached_property
    def kev_clean(self) -> DataFrame:
        return kev.clean(self.kev_catalog)

    # --- scores ----------------------------------------------------------------

    @cached_property
    def epss_store(self) -> DataFrame:
        if self.ingested:
            return self.ingested.scores()
        scores = self.table("epss_scores")
        verdicts = write_table(epss.validate(scores, self.params.epss_min_rows), "epss_verdicts")
        # Kept in the order of landing, which is by day, so the scores are neither shuffled nor sorted.
        stored = write_table(epss.chosen_rows(scores, verdicts), "epss_store")
        self.log(loadlog.epss_rows(verdicts))
        return stored

    @cached_property
    def epss_latest(self) -> DataFrame:
        return epss.latest(self.epss_store)

    # --- mart and priorities ----------------------------------------------------

    @cached_property
    def mart_wide(self) -> DataFrame:
        wide = mart.mart_wide(self.nvd_store, self.kev_clean, self.epss_latest)
        return write_table(wide, "cve_mart")

    @cached_property
    def mart(self) -> DataFrame:
        return loadlog.enforce(mart.mart(self.mart_wide), mart.MART_SCHEMA, mart.NOT_NULL, "cve_mart")

    @cached_property
    def decided(self) -> DataFrame:
        return priority.decided(self.mart_wide, self.table("ssvc_rules"), self.table("deadline_rules"), self.params)

    @cached_property
    def priorities_wide(self) -> DataFrame:
        return priority.rank_priorities(self.decided)

    @cached_property
    def priorities(self) -> DataFrame:
        return loadlog.enforce(
            priority.priorities(self.priorities_wide), priority.PRIORITIES_SCHEMA, priority.NOT_NULL, "cve_priorities"
        )

    # --- backtest --------------------------------------------------------------

    @cached_property
    def backtest_dates(self) -> DataFrame:
        return backtest.decision_dates(self.epss_store, self.kev_clean, self.params)

    @cached_property
    def backtest_candidates(self) -> DataFrame:
        cands = backtest.candidates(
            self.backtest_dates,
            self.epss_store,
            self.mart_wide,
            self.kev_clean,
            self.table("ssvc_rules"),
            self.table("deadline_rules"),
            self.params,
        )
        return write_table(cands, "backtest_candidates")

    @cached_property
    def backtest_ranks(self) -> DataFrame:
        return write_table(backtest.ranks(self.backtest_candidates), "backtest_rank_rows")

    @cached_property
    def backtest_coverage(self) -> DataFrame:
        return backtest.coverage(self.backtest_ranks, self.backtest_candidates, self.params)

    @cached_property
    def backtest_reach(self) -> DataFrame:
        return backtest.reach(self.backtest_dates, self.kev_clean, self.mart_wide, self.epss_store)

    # --- dependencies ---------------------------------------------------------

    @cached_property
    def assets_checked(self) -> DataFrame:
        return deps.validate_assets(self.table("asset_inventory"))

    @cached_property
    def assets(self) -> DataFrame:
        return write_table(deps.valid_assets(self.assets_checked), "assets")

    @cached_property
    def installed(self) -> DataFrame:
        return write_table(deps.installed(self.table("resolver_reports")), "installed")

    @cached_property
    def requirement_lines(self) -> DataFrame:
        return requirements.logical_lines(self.table("requirement_files"))

    @cached_property
    def requirement_audit(self) -> DataFrame:
        return write_table(requirements.audit(self.requirement_lines), "requirement_audit")

    @cached_property
    def requirement_includes(self) -> DataFrame:
        starts = requirements.entry_files(self.assets, "requirements")
        return requirements.reachable(
            starts, self.table("requirement_files"), self.requirement_audit, self.params.max_requirement_files, "includes"
        )

    @cached_property
    def direct_names(self) -> DataFrame:
        """'package' targets of each asset's direct-requirement files and their includes."""
        starts = requirements.entry_files(self.assets, "direct_requirements")
        reached = requirements.reachable(
            starts, self.table("requirement_files"), self.requirement_audit, self.params.max_requirement_files, "direct"
        ).filter(F.col("failure").isNull())
        audit = self.requirement_audit.withColumn("path", normalise_path(F.col("path")))
        return audit.filter(F.col("kind") == "package").join(reached.select("asset", "path"), ["asset", "path"], "left_semi")

    def scan_rows(self, chosen: DataFrame) -> DataFrame:
        return deps.scanned_packages(self.installed, chosen)

    @cached_property
    def latest_reports(self) -> DataFrame:
        return deps.latest_reports(self.table("resolver_reports"), self.assets)

    @cached_property
    def direct_flags(self) -> DataFrame:
        return deps.direct_flags(self.scan_rows(self.latest_reports), self.assets, self.direct_names)

    @cached_property
    def osv_cache(self) -> DataFrame:
        cache = write_table(deps.refresh(self.table("osv_advisories")), "osv_cache")
        self.log(loadlog.osv_rows(cache))
        return cache

    @cached_property
    def pairs(self) -> DataFrame:
        return deps.installed_pairs(self.installed)

    @cached_property
    def flaw_fixes(self) -> DataFrame:
        return write_table(deps.flaw_fixes(self.pairs, self.osv_cache), "flaw_fixes")

    @cached_property
    def pair_summary(self) -> DataFrame:
        return deps.pair_summary(self.flaw_fixes)

    def packages_for(self, chosen: DataFrame) -> DataFrame:
        rows = self.scan_rows(chosen)
        flags = deps.direct_flags(rows, self.assets, self.direct_names)
        return deps.asset_packages(rows, flags, self.pair_summary)

    @cached_property
    def asset_packages(self) -> DataFrame:
        packages = write_table(self.packages_for(self.latest_reports), "asset_packages")
        self.log(loadlog.deps_rows(packages, self.table("resolver_reports")))
        return packages

    @cached_property
    def asset_vulns(self) -> DataFrame:
        return write_table(deps.asset_vulns(self.asset_packages, self.flaw_fixes), "asset_vulns")

    @cached_property
    def flaw_rollup(self) -> DataFrame:
        return deps.flaw_rollup(self.osv_cache)

    @cached_property
    def findings_wide(self) -> DataFrame:
        facts = findings.flaw_facts(self.asset_vulns.select("vuln_key"), self.priorities_wide, self.flaw_rollup)
        rows = findings.findings_rows(
            self.asset_vulns, self.asset_packages, self.assets, facts, self.table("ssvc_rules"), self.table("deadline_rules")
        )
        return findings.rank_findings(rows)

    @cached_property
    def findings(self) -> DataFrame:
        return loadlog.enforce(
            findings.findings(self.findings_wide), findings.FINDINGS_SCHEMA, findings.NOT_NULL, "asset_findings"
        )

    @cached_property
    def alerts(self) -> DataFrame:
        return findings.alerts(self.findings_wide, self.assets, self.asset_packages, self.mart_wide)

    @cached_property
    def alert_messages(self) -> DataFrame:
        return findings.messages(self.alerts)
