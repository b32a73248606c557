"""Small hand-made input rows with the landed tables' declared schemas."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from patchwise.sources.tables import SCHEMAS


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = StructType.fromDDL(SCHEMAS[name])
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def cvss(version: str, score: float, vector: str, source: str = "nvd@nist.gov", kind: str = "Primary", severity: str = "HIGH") -> dict:
    return {
        "source": source,
        "type": kind,
        "cvssData": {"version": version, "vectorString": vector, "baseScore": score, "baseSeverity": severity},
    }


def metrics(**keys) -> str:
    return json.dumps(keys)


def record(cve_id: str, feed: str = "nvdcve-2.0-2024", landed: str = "2026-10-01 00:00:00", **fields) -> dict:
    row = {
        "cve_id": cve_id,
        "source_identifier": "cna@vendor.example",
        "published": ts("2024-01-01 00:00:00"),
        "last_modified": ts("2024-02-01 00:00:00"),
        "vuln_status": "Analyzed",
        "descriptions": [{"lang": "en", "value": f"  flaw {cve_id}  "}],
        "feed": feed,
        "landed_at": ts(landed),
    }
    row.update(fields)
    return row
