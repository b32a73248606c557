"""Jobs over one folder of landed tables: each takes (spark, source folder).

Each job reads the landed tables of the folder (or tables built from them in
the same workspace) and returns a DataFrame. `params` sets the time that counts
as now, the organisation's mission impact and exposure, budgets and limits. Tables that several jobs need
(stores, mart, priorities, candidates, findings) are built once per workspace.
"""

from __future__ import annotations

import datetime as dt
import itertools
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchwise.functions.times import ntz
from patchwise.operators import backtest, deps, epss, findings, kev, mart, nvd, priority, quality, records, reports, syncs, upkeep
from patchwise.params import Params
from patchwise.partstore import PartStore
from patchwise.plans.incremental import IngestStore
from patchwise.plans.workspace import Workspace, workspace
from patchwise.session import new_location

# Cut-over points of the incremental jobs, in the landed data's own time line.
NVD_UPSERT_FROM = dt.datetime(2026, 10, 1)
EPSS_REPLACE_DAY = dt.date(2026, 10, 15)
EPSS_STORE_BEFORE = dt.datetime(2026, 10, 15, 10, 0, 0)
EPSS_BACKFILL_SINCE = dt.date(2022, 1, 1)
EPSS_BACKFILL_UNTIL = dt.date(2026, 10, 15)
EPSS_STORED_FROM = dt.date(2026, 9, 1)
ASSET_RESCAN_FROM = dt.datetime(2026, 10, 10)


def _ws(spark: SparkSession, root: str, params: Params | None = None) -> Workspace:
    return workspace(spark, root, params)


# --- records -------------------------------------------------------------------


def nvd_ingest(spark, root, params: Params | None = None):
    """Merged record store: newest version per CVE from accepted batches."""
    return _ws(spark, root, params).nvd_store.select(*nvd.STORE_COLUMNS)


def nvd_dedupe(spark, root, params: Params | None = None):
    """One version per (feed, CVE): the latest modification."""
    ws = _ws(spark, root, params)
    return nvd.dedupe_batches(ws.nvd_prepared).select("feed", "cve_id", "last_modified", "vuln_status")


def nvd_validate(spark, root, params: Params | None = None):
    """Problem counts per deduplicated batch."""
    return nvd.validate_batches(nvd.dedupe_batches(_ws(spark, root, params).nvd_prepared)).select(
        "feed",
        F.col("row_count").cast("bigint"),
        F.col("bad_ids").cast("bigint"),
        F.col("missing_dates").cast("bigint"),
        F.col("missing_status").cast("bigint"),
        "refused",
    )


def nvd_change_counts(spark, root, params: Params | None = None):
    """New and strictly-newer updated CVEs per accepted batch."""
    ws = _ws(spark, root, params)
    counts = nvd.change_counts(ws.nvd_accepted)
    return counts.select("feed", "landed_at", F.col("new").cast("bigint"), F.col("updated").cast("bigint"))


def nvd_upsert(spark, root, cutover: dt.datetime = NVD_UPSERT_FROM, params: Params | None = None, folder: str | None = None):
    """The store of earlier batches merged with the later landings (later-or-equal wins).

    The store is kept in `folder`, in hash buckets of which a merge rewrites only those it touches.
    """
    ws = _ws(spark, root, params)
    before = F.col("landed_at") < ntz(cutover)
    store = nvd.merge_batches(nvd.accepted_rows(ws.nvd_prepared.filter(before)))
    incoming = nvd.reduce_incoming(ws.nvd_prepared.filter(~before))
    kept = PartStore(spark, folder or new_location(spark, "record-store"))
    upkeep.upsert_records(kept, store.select(*nvd.STORE_COLUMNS))
    return upkeep.upsert_records(kept, incoming.select(*nvd.STORE_COLUMNS))


def nvd_sync_window(spark, root, params: Params | None = None):
    """Full or incremental next sync and its change window."""
    p = params or Params()
    return nvd.sync_window(_ws(spark, root, params).table("load_history"), p.now, p.force_full_sync, p.nvd_full_after_days)


def feed_sync(spark, root, params: Params | None = None):
    """The record store after all fetched files: sound, changed files merged in the order of their runs."""
    return _ws(spark, root, params).synced_records


def nvd_sync_log(spark, root, params: Params | None = None):
    """The mark that each complete feed or change run leaves for the next sync."""
    ws = _ws(spark, root, params)
    ws.synced_records  # A mark counts only once its records are stored.
    return syncs.sync_log(ws.sync_verdicts)


def sync_file_report(spark, root, params: Params | None = None):
    """Every fetched file as loaded, skipped or refused, with the reason."""
    return _ws(spark, root, params).sync_verdicts.select("sync_id", "file_name", "file_id", "status", "reason")


def nvd_cves(spark, root, params: Params | None = None):
    return records.nvd_cves(_ws(spark, root, params).nvd_store)


def nvd_cvss(spark, root, params: Params | None = None):
    return records.nvd_cvss(_ws(spark, root, params).nvd_store)


def nvd_ssvc(spark, root, params: Params | None = None):
    return records.nvd_ssvc(_ws(spark, root, params).nvd_store)


def nvd_weaknesses(spark, root, params: Params | None = None):
    return records.nvd_weaknesses(_ws(spark, root, params).nvd_store)


def nvd_references(spark, root, params: Params | None = None):
    return records.nvd_references(_ws(spark, root, params).nvd_store)


def nvd_vulnerable_cpes(spark, root, params: Params | None = None):
    return records.nvd_vulnerable_cpes(_ws(spark, root, params).nvd_store)


def cvss_choice(spark, root, params: Params | None = None):
    return records.cvss_choice(_ws(spark, root, params).nvd_store)


def cvss_headline(spark, root, params: Params | None = None):
    return records.cvss_headline(_ws(spark, root, params).nvd_store)


def cve_products(spark, root, params: Params | None = None):
    return records.cve_products(_ws(spark, root, params).nvd_store)


def cve_reference_flags(spark, root, params: Params | None = None):
    return records.cve_reference_flags(_ws(spark, root, params).nvd_store)


def cve_ssvc_latest(spark, root, params: Params | None = None):
    return records.cve_ssvc_latest(_ws(spark, root, params).nvd_store)


def cve_cwes(spark, root, params: Params | None = None):
    return records.cve_cwes(_ws(spark, root, params).nvd_store)


# --- catalog -------------------------------------------------------------------


def kev_ingest(spark, root, params: Params | None = None):
    """The latest accepted catalog version, typed."""
    return _ws(spark, root, params).kev_catalog


def kev_validate(spark, root, params: Params | None = None):
    return kev.validate(_ws(spark, root, params).table("kev_entries"))


def kev_shrink_guard(spark, root, params: Params | None = None):
    ws = _ws(spark, root, params)
    return kev.shrink_guard(ws.table("kev_entries"), ws.params.kev_min_ratio).select(
        "catalog_version", F.col("entries").cast("bigint"), F.col("stored_entries").cast("bigint"), "refused"
    )


def kev_clean(spark, root, params: Params | None = None):
    return _ws(spark, root, params).kev_clean


# --- scores --------------------------------------------------------------------


def epss_ingest(spark, root, params: Params | None = None):
    return _ws(spark, root, params).epss_store


def epss_validate(spark, root, params: Params | None = None):
    ws = _ws(spark, root, params)
    return epss.validate(ws.table("epss_scores"), ws.params.epss_min_rows)


def epss_latest(spark, root, params: Params | None = None):
    return _ws(spark, root, params).epss_latest


def epss_replace_day(spark, root, day: dt.date = EPSS_REPLACE_DAY, before: dt.datetime = EPSS_STORE_BEFORE, params: Params | None = None):
    """Stored scores of earlier loads with one day replaced by its latest accepted load."""
    ws = _ws(spark, root, params)
    scores = ws.table("epss_scores")
    store = epss.ingest(scores.filter(F.col("loaded_at") < ntz(before)), ws.params.epss_min_rows)
    new_rows = epss.ingest(scores.filter(F.col("score_date") == F.lit(day).cast("date")), ws.params.epss_min_rows)
    return epss.replace_day(store, new_rows, day)


def epss_retention(spark, root, params: Params | None = None):
    ws = _ws(spark, root, params)
    return epss.retention(ws.epss_store, ws.params.epss_keep_days).select(
        "score_date", F.col("row_count").cast("bigint"), "kept"
    )


def epss_backfill_plan(
    spark, root, since: dt.date = EPSS_BACKFILL_SINCE, until: dt.date = EPSS_BACKFILL_UNTIL, stored_from: dt.date = EPSS_STORED_FROM
, params: Params | None = None):
    ws = _ws(spark, root, params)
    available = ws.epss_store.select("score_date").distinct()
    stored = available.filter(F.col("score_date") >= F.lit(stored_from).cast("date"))
    return epss.backfill_plan(available, stored, since, until)


def score_store_upkeep(spark, root, params: Params | None = None, folder: str | None = None):
    """Upkeep of the lasting score store in `folder` (a new one if not given): days loaded, kept and removed."""
    ws = _ws(spark, root, params)
    store = PartStore(spark, folder or new_location(spark, "score-store"))
    return upkeep.keep_scores_up(
        store, ws.epss_store, EPSS_BACKFILL_SINCE, EPSS_BACKFILL_UNTIL, ws.params.epss_keep_days, EPSS_STORED_FROM
    )


# --- mart, priorities ------------------------------------------------------------


def cve_mart(spark, root, params: Params | None = None):
    """One enriched row per non-rejected CVE (written once per workspace)."""
    return _ws(spark, root, params).mart


def _decided(spark, root, params: Params | None = None):
    return _ws(spark, root, params).decided


def vector_automatable(spark, root, params: Params | None = None):
    return _ws(spark, root, params).mart_wide.select(
        "cve_id", F.col("vector_automatable").alias("automatable"), "vector_source"
    )


def vector_total_impact(spark, root, params: Params | None = None):
    return _ws(spark, root, params).mart_wide.select("cve_id", F.col("vector_total_impact").alias("total_impact"))


def exploitation_evidence(spark, root, params: Params | None = None):
    return _ws(spark, root, params).mart_wide.select("cve_id", *priority.exploitation_columns())


def decision_inputs(spark, root, params: Params | None = None):
    return _ws(spark, root, params).mart_wide.select("cve_id", *priority.decision_input_columns())


def ssvc_decision(spark, root, params: Params | None = None):
    return _decided(spark, root, params).select("cve_id", "ssvc_decision")


def remediation_deadline(spark, root, params: Params | None = None):
    return _decided(spark, root, params).select(
        "cve_id", "remediation", F.col("remediation_days").cast("int"), "forensic_investigation"
    )


def priority_reason(spark, root, params: Params | None = None):
    return _decided(spark, root, params).select("cve_id", "priority_reason")


def cve_priorities(spark, root, params: Params | None = None):
    return _ws(spark, root, params).priorities


def decision_tables(spark, root, params: Params | None = None):
    """Coverage of both rule tables: every input combination exactly once."""
    ws = _ws(spark, root, params)
    s = spark

    def grid(values: dict[str, list[str]]) -> DataFrame:
        # Every combination of the fixed input domains (at most 36 rows), built in one step.
        combos = list(itertools.product(*values.values()))
        return s.createDataFrame(combos, ", ".join(f"{c} string" for c in values)).coalesce(1)

    def coverage(name: str, rules: DataFrame, values: dict[str, list[str]]) -> DataFrame:
        keys = list(values)
        counts = rules.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        per = grid(values).join(counts, keys, "left")
        total = rules.agg(F.count(F.lit(1)).alias("rows"))
        return per.agg(
            F.count_if(F.col("_n").isNull()).alias("missing"), F.count_if(F.col("_n") > 1).alias("repeated")
        ).crossJoin(total).select(
            F.lit(name).alias("table_name"), F.col("rows").cast("bigint"), F.col("missing").cast("bigint"), F.col("repeated").cast("bigint")
        )

    yes_no, impact = ["yes", "no"], ["partial", "total"]
    ssvc = coverage(
        "ssvc_rules",
        ws.table("ssvc_rules"),
        {"exploitation": ["none", "poc", "active"], "automatable": yes_no, "technical_impact": impact, "mission_impact": ["low", "medium", "high"]},
    )
    deadline = coverage(
        "deadline_rules",
        ws.table("deadline_rules"),
        {"in_kev": yes_no, "publicly_exposed": yes_no, "automatable": yes_no, "technical_impact": impact},
    )
    return ssvc.unionByName(deadline)


# --- backtest --------------------------------------------------------------------


def backtest_dates(spark, root, params: Params | None = None):
    return _ws(spark, root, params).backtest_dates


def backtest_candidates(spark, root, params: Params | None = None):
    return _ws(spark, root, params).backtest_candidates


def backtest_ranks(spark, root, params: Params | None = None):
    return _ws(spark, root, params).backtest_ranks


def backtest_coverage(spark, root, params: Params | None = None):
    return _ws(spark, root, params).backtest_coverage


def backtest_by_year(spark, root, params: Params | None = None):
    ws = _ws(spark, root, params)
    return backtest.by_year(ws.backtest_ranks, ws.params.year_budget)


def backtest_by_period(spark, root, params: Params | None = None):
    ws = _ws(spark, root, params)
    return backtest.by_period(ws.backtest_ranks, ws.params)


def backtest_reach(spark, root, params: Params | None = None):
    return _ws(spark, root, params).backtest_reach


def coverage_matrix(spark, root, params: Params | None = None):
    ws = _ws(spark, root, params)
    return reports.coverage_matrix(ws.backtest_coverage, ws.params.headline_budgets)


def period_matrix(spark, root, params: Params | None = None):
    ws = _ws(spark, root, params)
    return reports.period_matrix(backtest.by_period(ws.backtest_ranks, ws.params), ws.params.backtest_split, ws.params.period_budget)


def reach_summary(spark, root, params: Params | None = None):
    return reports.reach_summary(_ws(spark, root, params).backtest_reach)


def check_coverage_monotone(spark, root, params: Params | None = None):
    return quality.check_coverage_monotone(_ws(spark, root, params).backtest_coverage)


def check_backtest_complete(spark, root, params: Params | None = None):
    ws = _ws(spark, root, params)
    return quality.check_backtest_complete(ws.backtest_reach, ws.backtest_ranks, backtest.STRATEGIES)


# --- dependencies ----------------------------------------------------------------


def asset_validate(spark, root, params: Params | None = None):
    return _ws(spark, root, params).assets_checked.select(
        "name", "problem", "location", "python", "publicly_exposed", "mission_impact", "alerts"
    )


def package_inventory_scan(spark, root, params: Params | None = None):
    return _ws(spark, root, params).installed


def requirement_lines(spark, root, params: Params | None = None):
    return _ws(spark, root, params).requirement_lines


def requirement_audit(spark, root, params: Params | None = None):
    return _ws(spark, root, params).requirement_audit


def requirement_includes(spark, root, params: Params | None = None):
    return _ws(spark, root, params).requirement_includes


def direct_dependencies(spark, root, params: Params | None = None):
    return _ws(spark, root, params).direct_flags


def osv_refresh(spark, root, params: Params | None = None):
    return _ws(spark, root, params).osv_cache.drop("affected")


def flaw_key(spark, root, params: Params | None = None):
    return _ws(spark, root, params).osv_cache.select("osv_id", "vuln_key")


def flaw_rollup(spark, root, params: Params | None = None):
    return _ws(spark, root, params).flaw_rollup


def advisory_fixed_in(spark, root, params: Params | None = None):
    ws = _ws(spark, root, params)
    return deps.fixed_in(ws.pairs, ws.osv_cache)


def advisory_match(spark, root, params: Params | None = None):
    ws = _ws(spark, root, params)
    return deps.matches(ws.pairs, ws.osv_cache)


def asset_vulns(spark, root, params: Params | None = None):
    return _ws(spark, root, params).asset_vulns


def upgrade_targets(spark, root, params: Params | None = None):
    return _ws(spark, root, params).asset_packages.select("asset", "package", "upgrade_to")


def asset_scan(spark, root, params: Params | None = None):
    return _ws(spark, root, params).asset_packages


def asset_replace(spark, root, cutover: dt.datetime = ASSET_RESCAN_FROM, params: Params | None = None, folder: str | None = None):
    """Per-asset replacement after a rescan: successful rescans replace, failures keep.

    Packages, vulnerabilities and assets are kept in `folder` and switch together.
    """
    ws = _ws(spark, root, params)
    reports_all = ws.table("resolver_reports")
    cut = ntz(cutover)
    old_chosen = deps.latest_reports(reports_all.filter(F.col("resolved_at") < cut), ws.assets)
    old = ws.packages_for(old_chosen)
    later = reports_all.filter(F.col("resolved_at") >= cut).join(
        ws.assets.select(F.col("name").alias("asset")), "asset", "left_semi"
    )
    latest_new = later.groupBy("asset").agg(F.max("resolved_at").alias("resolved_at"))
    new_status = later.join(latest_new, ["asset", "resolved_at"], "left_semi").select("asset", "resolved_at", "status")
    new_chosen = new_status.filter(F.col("status") == "ok").select("asset", "resolved_at")
    new = ws.packages_for(new_chosen)
    store = PartStore(spark, folder or new_location(spark, "scanned-assets"))

    def tables(chosen: DataFrame, packages: DataFrame) -> dict[str, DataFrame]:
        return {"packages": packages, "vulnerabilities": deps.asset_vulns(packages, ws.flaw_fixes), "assets": chosen.select("asset", "resolved_at")}

    before, after = tables(old_chosen, old), tables(new_chosen, new)
    upkeep.replace_together(store, before)
    stored = {name: store.read(name, rows.schema) for name, rows in before.items()}
    upkeep.replace_together(store, {name: deps.replace_assets(rows, after[name], new_status, ws.assets) for name, rows in stored.items()})
    return store.read("packages", old.schema).select("asset", "package", "version", "is_direct")


def asset_findings(spark, root, params: Params | None = None):
    return _ws(spark, root, params).findings


def asset_upgrades(spark, root, params: Params | None = None):
    ws = _ws(spark, root, params)
    return findings.upgrades(ws.findings_wide, ws.asset_packages)


def asset_summary(spark, root, params: Params | None = None):
    ws = _ws(spark, root, params)
    return findings.summary(ws.assets, ws.asset_packages, ws.findings_wide)


def asset_alerts(spark, root, params: Params | None = None):
    return _ws(spark, root, params).alerts.drop("priority_reason", "summary")


def alert_messages(spark, root, params: Params | None = None):
    return _ws(spark, root, params).alert_messages


def alert_reconcile(spark, root, params: Params | None = None):
    ws = _ws(spark, root, params)
    return findings.reconcile(ws.alert_messages, ws.table("open_tickets"))


# --- reports ---------------------------------------------------------------------


def top_priorities(
    spark,
    root,
    vendor: str | None = None,
    product: str | None = None,
    since: dt.datetime | None = None,
    params: Params | None = None,
):
    """The first rows of the global order, optionally of one vendor, product or publication time on."""
    ws = _ws(spark, root, params)
    return reports.top_priorities(ws.priorities_wide, ws.params.top_n, vendor, product, since)


def not_yet_exploited(spark, root, params: Params | None = None):
    return reports.not_yet_exploited(_ws(spark, root, params).priorities_wide)


def recent_kev(spark, root, params: Params | None = None):
    ws = _ws(spark, root, params)
    return reports.recent_kev(ws.mart_wide, ws.kev_clean)


def cvss_sources(spark, root, params: Params | None = None):
    ws = _ws(spark, root, params)
    return reports.cvss_sources(ws.mart_wide, ws.params.cvss_sources_first_year)


def latest_loads(spark, root, params: Params | None = None):
    return reports.latest_loads(_ws(spark, root, params).table("load_history"))


def dataset_status(spark, root, params: Params | None = None):
    ws = _ws(spark, root, params)
    return reports.dataset_status(ws.nvd_store, ws.kev_catalog, ws.epss_store, ws.table("load_history"))


def cvss_disagreement(spark, root, params: Params | None = None):
    return reports.cvss_disagreement(_ws(spark, root, params).mart_wide)


def derivation_agreement(spark, root, params: Params | None = None):
    ws = _ws(spark, root, params)
    assessed = records.cve_ssvc_latest(ws.nvd_store)
    return reports.derivation_agreement(ws.mart_wide, assessed)


def feed_integrity(spark, root, params: Params | None = None):
    return reports.feed_integrity(_ws(spark, root, params).table("landed_feeds"))


def changed_feeds(spark, root, params: Params | None = None):
    ws = _ws(spark, root, params)
    return reports.changed_feeds(ws.table("landed_feeds"), ws.table("load_history"))


def findings_report(spark, root, asset_filter: str | None = None, params: Params | None = None):
    """Summaries, upgrades, finding details and alerts in one long report."""
    ws = _ws(spark, root, params)
    summ = findings.summary(ws.assets, ws.asset_packages, ws.findings_wide)
    upg = findings.upgrades(ws.findings_wide, ws.asset_packages)
    det = ws.findings
    alr = ws.alerts.drop("priority_reason", "summary")

    def section(name: str, df: DataFrame, order_key):
        rows = df if asset_filter is None else df.filter(F.col("asset").ilike(f"%{asset_filter}%"))
        return rows.select(
            F.lit(name).alias("section"),
            "asset",
            order_key.alias("ordinal"),
            F.to_json(F.struct(*df.columns)).alias("detail"),
        )

    return (
        section("summary", summ, (-F.col("findings")).cast("bigint"))
        .unionByName(section("upgrades", upg, F.col("best_rank")))
        .unionByName(section("details", det, F.col("priority_rank")))
        .unionByName(section("alerts", alr, F.col("priority_rank")))
        .orderBy("section", "ordinal", "asset")
    )


# --- checks ----------------------------------------------------------------------


def _sources(ws: Workspace) -> dict[str, DataFrame]:
    return {n: ws.table(n) for n in ["kev_entries", "epss_scores", "nvd_records", "osv_advisories", "asset_inventory", "resolver_reports", "ssvc_rules", "deadline_rules"]}


def check_unique(spark, root, params: Params | None = None):
    keys = {
        "kev_entries": ["catalog_version", "cve_id"],
        "epss_scores": ["score_date", "loaded_at", "cve_id"],
        "nvd_records": ["feed", "cve_id"],
        "osv_advisories": ["osv_id", "modified"],
        "asset_inventory": ["name"],
    }
    return quality.check_unique(_sources(_ws(spark, root, params)), keys)


def check_not_null(spark, root, params: Params | None = None):
    ws = _ws(spark, root, params)
    tables = _sources(ws)
    tables["backtest_candidates"] = ws.backtest_candidates
    required = {
        "nvd_records": ["cve_id", "published", "last_modified", "vuln_status"],
        "epss_scores": ["cve_id", "epss"],
        "kev_entries": ["cve_id", "date_added"],
        "backtest_candidates": ["ssvc_decision"],
    }
    return quality.check_not_null(tables, required)


def check_accepted_values(spark, root, params: Params | None = None):
    allowed = {
        ("nvd_records", "vuln_status"): ["Received", "Awaiting Analysis", "Undergoing Analysis", "Analyzed", "Modified", "Deferred", "Rejected"],
        ("kev_entries", "known_ransomware_use"): ["Known", "Unknown"],
        ("asset_inventory", "publicly_exposed"): ["yes", "no"],
        ("asset_inventory", "mission_impact"): ["low", "medium", "high"],
        ("resolver_reports", "status"): ["ok", "failed"],
    }
    return quality.check_accepted_values(_sources(_ws(spark, root, params)), allowed)


def check_range(spark, root, params: Params | None = None):
    ws = _ws(spark, root, params)
    tables = _sources(ws)
    tables["nvd_cvss"] = records.nvd_cvss(ws.nvd_store)
    bounds = {("epss_scores", "epss"): (0.0, 1.0), ("epss_scores", "percentile"): (0.0, 1.0), ("nvd_cvss", "score"): (0.0, 10.0)}
    return quality.check_range(tables, bounds)


def check_row_count(spark, root, params: Params | None = None):
    return quality.check_row_count(_sources(_ws(spark, root, params)), {"ssvc_rules": 36, "deadline_rules": 16})


def check_freshness(spark, root, params: Params | None = None):
    ws = _ws(spark, root, params)
    latest = {
        "nvd": ws.table("nvd_records").select("landed_at"),
        "epss": ws.table("epss_scores").select("loaded_at"),
        "kev": ws.table("kev_entries").select("loaded_at"),
    }
    return quality.check_freshness(latest, ws.params.now)


def check_contract(spark, root, params: Params | None = None):
    ws = _ws(spark, root, params)
    # The tables as they were built, before they are cast to their declared types.
    tables = {"cve_mart": ws.mart_wide, "cve_priorities": ws.priorities_wide, "asset_findings": ws.findings_wide}
    contracts = {"cve_mart": mart.MART_SCHEMA, "cve_priorities": priority.PRIORITIES_SCHEMA, "asset_findings": findings.FINDINGS_SCHEMA}
    not_null = {"cve_mart": mart.NOT_NULL, "cve_priorities": priority.NOT_NULL, "asset_findings": findings.NOT_NULL}
    return quality.check_contract(tables, contracts, not_null)


def check_kev_in_mart(spark, root, params: Params | None = None):
    ws = _ws(spark, root, params)
    return quality.check_kev_in_mart(ws.kev_clean, ws.mart)


def check_severity(spark, root, params: Params | None = None):
    return quality.check_severity(_ws(spark, root, params).mart_wide)


def publish_gate(spark, root, params: Params | None = None):
    """All checks of the newly built tables; they are published only if every check passes."""
    from patchwise.plans.publication import check_and_publish

    return check_and_publish(_ws(spark, root, params))


# --- streams and the daily job ---------------------------------------------------


def epss_day_stream(spark, root, params: Params | None = None):
    """Score loads applied as a stream; the final store equals the batch ingest."""
    from patchwise.streaming.stores import epss_stream

    return epss_stream(spark, f"{root}/epss_scores.parquet", new_location(spark, "epss-stream"), files_per_trigger=1000)


def nvd_change_stream(spark, root, params: Params | None = None):
    """Record batches applied as a stream; the final store equals the batch ingest."""
    from patchwise.streaming.stores import nvd_stream

    store = nvd_stream(spark, f"{root}/nvd_records.parquet", new_location(spark, "nvd-stream"), files_per_trigger=1000)
    return store.select(*nvd.STORE_COLUMNS)


def export_json(spark, root, params: Params | None = None):
    """Daily result sets written as JSON for the dashboard; one row per result set."""
    from patchwise.plans.daily import export_json as export

    return export(spark, root, params=params)


def daily_refresh(spark, root, params: Params | None = None):
    """The whole daily job with failure isolation; one row per step."""
    from patchwise.plans.daily import daily_refresh as refresh

    return refresh(spark, root, params=params)


# --- further reports ------------------------------------------------------------


def vendor_summary(spark, root, params: Params | None = None):
    """Per vendor: CVEs, catalogued, act/attend, best rank and top score."""
    return reports.vendor_summary(_ws(spark, root, params).priorities_wide)


def epss_movers(spark, root, params: Params | None = None):
    """The 100 CVEs whose exploit score rose most between the two latest stored days."""
    return reports.epss_movers(_ws(spark, root, params).epss_store)


def incremental_refresh(spark, root, store: str | None = None, params: Params | None = None):
    """Two ingest runs into one lasting store, the second with only what landed since; one row per judged unit.

    The first run sees what landed before `params.changes_since`.
    """
    ws = _ws(spark, root, params)
    ingested = IngestStore(spark, store or new_location(spark, "ingest-store"), ws.params.epss_min_rows, ws.params.kev_min_ratio)
    landed = [ws.table(name) for name in ("nvd_records", "epss_scores", "kev_entries")]
    for before in (ws.params.changes_since, None):
        ingested.apply(*landed, before)
    return ingested.units().select("source", "unit", "landed_at", "run", "accepted", "cve_count")


def decision_scenarios(spark, root, params: Params | None = None):
    """What each kind of organisation would have to patch, and by when."""
    ws = _ws(spark, root, params)
    return priority.scenarios(ws.mart_wide, ws.table("ssvc_rules"), ws.table("deadline_rules"))


def epss_calibration(spark, root, params: Params | None = None):
    """Expected against actual exploitation per model version and score band."""
    ws = _ws(spark, root, params)
    return backtest.calibration(ws.backtest_candidates, ws.epss_store)


def priority_changes(spark, root, params: Params | None = None):
    """CVEs whose decision, deadline or catalog status changed since `params.changes_since`."""
    now = _ws(spark, root, params)
    before = _ws(spark, root, replace(now.params, landed_before=now.params.changes_since))
    return priority.changes(before.priorities, now.priorities)


def finding_changes(spark, root, params: Params | None = None):
    """Flaws that appeared, went or stayed between each system's last two successful scans."""
    ws = _ws(spark, root, params)
    return deps.flaw_changes(ws.table("resolver_reports"), ws.assets, ws.installed, ws.flaw_fixes)


def asset_scan_log(spark, root, params: Params | None = None):
    """Packages, flaws and time of each system's last successful scan."""
    ws = _ws(spark, root, params)
    return deps.scan_log(ws.table("resolver_reports"), ws.assets, ws.latest_reports, ws.asset_packages, ws.asset_vulns)


def strategy_duel(spark, root, params: Params | None = None):
    """Whether the priority order's lead over each rival strategy is more than luck."""
    ws = _ws(spark, root, params)
    return backtest.duel(ws.backtest_ranks, ws.params)


def warning_lead(spark, root, params: Params | None = None):
    """How early the monthly order would have warned of each CVE that was exploited later."""
    ws = _ws(spark, root, params)
    return backtest.warning_lead(ws.backtest_candidates, ws.kev_clean, ws.params)


def upgrade_rollout(spark, root, params: Params | None = None):
    """Which package to upgrade on all systems next, to which version, and how many findings then remain."""
    ws = _ws(spark, root, params)
    return findings.rollout(ws.findings_wide, ws.asset_packages)
