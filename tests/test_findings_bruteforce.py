"""Findings, upgrades, summaries and alerts agree with a plain Python assembly.

Python starts from the per-system flaws, the global priorities, the flaw
summaries and the two decision tables (each checked elsewhere) and applies
the per-system rules: each system's own exposure and mission impact, the
deadline lookup, the ranking keys and the reason text.
"""

from __future__ import annotations

import math

import pytest
from packaging.version import Version

from patchwise.operators import findings
from patchwise.plans.workspace import Workspace
from patchwise.params import Params
from tests.conftest import data_dir

AUTO = {"cvss3": ["AV:N", "AC:L", "PR:N", "UI:N"], "cvss4": ["AV:N", "AC:L", "AT:N", "PR:N", "UI:N"]}
TOTAL = {"cvss3": ["C:H", "I:H"], "cvss4": ["VC:H", "VI:H"]}


def _derive(v3, v4, table):
    vec, kind = (v3, "cvss3") if v3 is not None else (v4, "cvss4")
    if vec is None:
        return None
    return all(t in vec.split("/") for t in table[kind])


def _tier(decision):
    return {"act": 0, "attend": 1}.get(decision, 2)


def _days(remediation):
    if remediation is None:
        return None
    for prefix, n in (("3 days", 3), ("14 days", 14), ("60 days", 60)):
        if remediation.startswith(prefix):
            return n
    return None


def _reason(f):
    parts = []
    if f["in_kev"]:
        parts.append("exploited in the wild (KEV, ransomware)" if f["ransomware"] else "exploited in the wild (KEV)")
    elif f["exploitation"] == "poc":
        parts.append("public exploit")
    if f["automatable"] == "yes":
        parts.append("automatable")
    if f["technical_impact"] == "total":
        parts.append("total control")
    if f["epss"] is not None:
        tenths = math.floor(f["epss"] * 1000)
        parts.append(f"EPSS {tenths // 10}.{tenths % 10}%")
    if f["cvss_score"] is not None:
        parts.append(f"CVSS {f['cvss_score']:.1f}")
    parts.append(f"fixed in {f['fixed_in']}" if f["fixed_in"] is not None else "no fix released")
    return "; ".join(parts)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_findings_agree_with_python(spark, scale):
    ws = Workspace(spark, data_dir(scale), Params())
    assets = {r["name"]: r for r in ws.assets.collect()}
    packages = {(r["asset"], r["package"]): r for r in ws.asset_packages.collect()}
    prio = {r["cve_id"]: r for r in ws.priorities_wide.collect()}
    roll = {r["vuln_key"]: r.asDict() for r in ws.flaw_rollup.collect()}
    ssvc = {(r["exploitation"], r["automatable"], r["technical_impact"], r["mission_impact"]): r["decision"] for r in ws.table("ssvc_rules").collect()}
    deadline = {(r["in_kev"], r["publicly_exposed"], r["automatable"], r["technical_impact"]): r["remediation"] for r in ws.table("deadline_rules").collect()}
    rows = []
    for v in ws.asset_vulns.collect():
        if (v["asset"], v["package"]) not in packages or v["asset"] not in assets:
            continue
        a, key = assets[v["asset"]], v["vuln_key"]
        cve = key if key.startswith("CVE-") else None
        p, r = prio.get(cve), roll.get(key, {})
        if p is not None:
            f = dict(in_kev=p["in_kev"], ransomware=p["kev_ransomware"], epss=p["epss"], cvss_score=p["cvss_score"],
                     exploitation=p["exploitation"], automatable=p["automatable"], technical_impact=p["technical_impact"])
        else:
            auto, total = _derive(r.get("cvss3_vector"), r.get("cvss4_vector"), AUTO), _derive(r.get("cvss3_vector"), r.get("cvss4_vector"), TOTAL)
            f = dict(in_kev=False, ransomware=False, epss=None, cvss_score=None, exploitation="none",
                     automatable="yes" if auto else "no", technical_impact="total" if total else "partial")
        f.update(asset=v["asset"], package=v["package"], version=v["version"], vuln_id=key, cve_id=cve,
                 fixed_in=v["fixed_in"], is_direct=packages[(v["asset"], v["package"])]["is_direct"], summary=r.get("summary"))
        f["ssvc_decision"] = ssvc.get((f["exploitation"], f["automatable"], f["technical_impact"], a["mission_impact"]))
        f["remediation"] = deadline.get(("yes" if f["in_kev"] else "no", a["publicly_exposed"], f["automatable"], f["technical_impact"]))
        f["remediation_days"] = _days(f["remediation"])
        f["priority_reason"] = _reason(f)
        rows.append(f)
    rows.sort(key=lambda f: (not f["in_kev"], _tier(f["ssvc_decision"]), f["epss"] is None, -(f["epss"] or 0),
                             f["cvss_score"] is None, -(f["cvss_score"] or 0), f["asset"], f["package"], f["vuln_id"]))
    cols = ["asset", "package", "version", "is_direct", "fixed_in", "vuln_id", "cve_id", "summary", "ssvc_decision",
            "remediation", "remediation_days", "priority_reason", "in_kev", "epss", "cvss_score"]
    expected = {(i + 1, *[f[c] for c in cols]) for i, f in enumerate(rows)}
    got = {tuple(r[c] for c in ["priority_rank", *cols]) for r in ws.findings.collect()}
    assert got == expected

    alerts = {r["alert_key"] for r in ws.alerts.collect()}
    want = {f"{f['asset']}|{f['package']}|{f['vuln_id']}" for f in rows
            if (f["in_kev"] or f["ssvc_decision"] == "act") and assets[f["asset"]]["alerts"]}
    assert alerts == want

    ranked = list(enumerate(rows, 1))
    groups: dict[tuple, list] = {}
    for rank, f in ranked:
        groups.setdefault((f["asset"], f["package"]), []).append((rank, f))

    def soonest(some):
        return min((f["remediation_days"] for f in some if f["remediation_days"] is not None), default=None)

    upgrades = {
        (a, p, own[0][1]["version"], packages[a, p]["upgrade_to"], len(own), sum(f["fixed_in"] is None for _, f in own), sum(f["in_kev"] for _, f in own),
         own[0][0], own[0][1]["ssvc_decision"], own[0][1]["vuln_id"], soonest([f for _, f in own]))
        for (a, p), own in groups.items()
    }
    assert {tuple(r) for r in findings.upgrades(ws.findings_wide, ws.asset_packages).collect()} == upgrades

    summaries = set()
    for a in assets:
        has, own = [p for (asset, _), p in packages.items() if asset == a], [f for f in rows if f["asset"] == a]
        decided = [f["ssvc_decision"] for f in own]
        summaries.add((a, len(has), sum(p["is_direct"] for p in has), len({f["package"] for f in own}), len(own), sum(f["in_kev"] for f in own),
                       decided.count("act"), decided.count("attend"), sum(f["fixed_in"] is None for f in own), soonest(own)))
    assert {tuple(r) for r in findings.summary(ws.assets, ws.asset_packages, ws.findings_wide).collect()} == summaries

    steps, left = [], len(rows)
    for package in dict.fromkeys(f["package"] for f in rows if f["fixed_in"] is not None):
        own = [f for f in rows if f["package"] == package and f["fixed_in"] is not None]
        targets = [p["upgrade_to"] for (_, name), p in packages.items() if name == package and p["upgrade_to"] is not None]
        best = max(map(Version, targets))
        left -= len(own)
        steps.append((len(steps) + 1, package, min(t for t in targets if Version(t) == best), len({f["asset"] for f in own}), len(own),
                      sum(f["ssvc_decision"] in ("act", "attend") for f in own), left))
    assert sorted(tuple(r) for r in findings.rollout(ws.findings_wide, ws.asset_packages).collect()) == steps
