"""Landed raw tables, read from Parquet with declared schemas (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the landed tables, in Spark DDL.
SCHEMAS: dict[str, str] = {
    "ssvc_rules": (
        "exploitation string, automatable string, technical_impact string, "
        "mission_impact string, decision string"
    ),
    "deadline_rules": (
        "in_kev string, publicly_exposed string, automatable string, technical_impact string, "
        "remediation string"
    ),
    "nvd_records": (
        "cve_id string, source_identifier string, published timestamp_ntz, last_modified timestamp_ntz, "
        "vuln_status string, "
        "cve_tags array<struct<source_identifier: string, tags: array<string>>>, "
        "descriptions array<struct<lang: string, value: string>>, "
        "metrics string, "
        "weaknesses array<struct<source: string, type: string, description: array<struct<lang: string, value: string>>>>, "
        "configurations array<struct<nodes: array<struct<cpe_match: array<struct<vulnerable: boolean, criteria: string>>>>>>, "
        "refs array<struct<url: string, source: string, tags: array<string>>>, "
        "feed string, landed_at timestamp_ntz"
    ),
    "epss_scores": (
        "score_date date, cve_id string, epss double, percentile double, model_version string, "
        "loaded_at timestamp_ntz"
    ),
    "kev_entries": (
        "catalog_version string, date_released timestamp_ntz, cve_id string, vendor_project string, "
        "product string, vulnerability_name string, date_added string, short_description string, "
        "required_action string, due_date string, known_ransomware_use string, notes string, "
        "cwes array<string>, loaded_at timestamp_ntz"
    ),
    "osv_advisories": (
        "osv_id string, modified string, aliases array<string>, summary string, "
        "severity array<struct<type: string, score: string>>, "
        "affected array<struct<package: struct<name: string, ecosystem: string>, versions: array<string>, "
        "ranges: array<struct<type: string, events: array<struct<introduced: string, fixed: string, "
        "last_affected: string>>>>>>, "
        "fetched_at timestamp_ntz"
    ),
    "asset_inventory": (
        "name string, repo string, ref string, path string, requirements array<string>, "
        "direct_requirements array<string>, python string, publicly_exposed string, "
        "mission_impact string, trust_build_scripts boolean, alerts boolean"
    ),
    "resolver_reports": (
        "asset string, report_version string, status string, "
        "install array<struct<metadata: struct<name: string, version: string>, requested: boolean>>, "
        "resolved_at timestamp_ntz"
    ),
    "requirement_files": "asset string, path string, text string",
    "open_tickets": "number bigint, title string, body string, is_pull_request boolean, opened_at timestamp_ntz",
    "landed_feeds": "feed_name string, content string, manifest string, landed_at timestamp_ntz",
    "load_history": (
        "source string, version string, row_count bigint, url string, sha256 string, "
        "loaded_at timestamp_ntz, sync_mode string, covered_until timestamp_ntz"
    ),
    "sync_runs": "sync_id string, sync_mode string, window_end timestamp_ntz, finished_at timestamp_ntz",
    "sync_files": "file_id string, sync_id string, file_name string, content string, manifest string",
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landed table `name` from `<root>/<name>.parquet` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")
