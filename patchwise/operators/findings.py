"""Per-system findings, upgrades, summaries, alerts and ticket actions.

Flaw-level facts (priority fields, summary, vectors) are looked up once per
distinct flaw and then joined to the systems, so the heavy system-side rows
join a table with one row per flaw.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patchwise.functions import vectors as V
from patchwise.functions.versions import version_key
from patchwise.operators.priority import decision_tier, lookup_deadline, lookup_decision, reason_parts
from patchwise.operators.rank import dense_rank_by

FINDINGS_SCHEMA = (
    "priority_rank bigint, asset string, package string, version string, is_direct boolean, fixed_in string, "
    "vuln_id string, cve_id string, summary string, ssvc_decision string, remediation string, "
    "remediation_days int, priority_reason string, in_kev boolean, epss double, cvss_score double"
)
FINDINGS_COLUMNS = [f.split(" ")[0] for f in FINDINGS_SCHEMA.split(", ")]
NOT_NULL = ["priority_rank", "asset", "package", "vuln_id"]


def flaw_facts(vuln_keys: DataFrame, priorities_wide: DataFrame, rollup: DataFrame) -> DataFrame:
    """Per flaw key: catalog, scores and decision inputs from the priorities when the
    flaw is a ranked CVE, else from the advisory vectors."""
    prio = priorities_wide.select(
        F.col("cve_id").alias("_cve"),
        F.col("in_kev").alias("_in_kev"),
        F.col("kev_ransomware").alias("_ransomware"),
        F.col("epss").alias("_epss"),
        F.col("cvss_score").alias("_cvss"),
        F.col("exploitation").alias("_exploitation"),
        F.col("automatable").alias("_automatable"),
        F.col("technical_impact").alias("_technical_impact"),
    )
    keys = vuln_keys.select("vuln_key").distinct().withColumn(
        "cve_id", F.when(F.col("vuln_key").startswith("CVE-"), F.col("vuln_key"))
    )
    roll = rollup.select("vuln_key", "summary", "cvss3_vector", "cvss4_vector")
    joined = keys.join(prio, F.col("cve_id") == F.col("_cve"), "left").join(roll, "vuln_key", "left")
    ranked = F.col("_cve").isNotNull()
    v3, v4 = F.col("cvss3_vector"), F.col("cvss4_vector")
    none = F.lit(None).cast("string")
    derived_auto = V.automatable(v3, v4, none)
    derived_total = V.total_impact(v3, v4, none)
    return joined.select(
        "vuln_key",
        "cve_id",
        "summary",
        F.when(ranked, F.col("_in_kev")).otherwise(F.lit(False)).alias("in_kev"),
        F.when(ranked, F.col("_ransomware")).otherwise(F.lit(False)).alias("kev_ransomware"),
        F.col("_epss").alias("epss"),
        F.col("_cvss").alias("cvss_score"),
        F.when(ranked, F.col("_exploitation")).otherwise(F.lit("none")).alias("exploitation"),
        F.when(ranked, F.col("_automatable"))
        .otherwise(F.when(derived_auto, "yes").otherwise("no"))
        .alias("automatable"),
        F.when(ranked, F.col("_technical_impact"))
        .otherwise(F.when(derived_total, "total").otherwise("partial"))
        .alias("technical_impact"),
    )


def findings_rows(
    vulns: DataFrame,
    packages: DataFrame,
    assets: DataFrame,
    facts: DataFrame,
    ssvc_rules: DataFrame,
    deadline_rules: DataFrame,
) -> DataFrame:
    """Decided, unranked findings with each system's own exposure and mission impact."""
    sys = assets.select(F.col("name").alias("asset"), "mission_impact", "publicly_exposed")
    rows = (
        vulns.join(packages.select("asset", "package", "is_direct"), ["asset", "package"])
        .join(sys, "asset")
        .join(facts, "vuln_key")
        .withColumn("vuln_id", F.col("vuln_key"))
    )
    decided = lookup_decision(rows, ssvc_rules, F.col("mission_impact"))
    deadlines = lookup_deadline(decided, deadline_rules, F.col("in_kev"), F.col("publicly_exposed"))
    fix_part = F.when(F.col("fixed_in").isNotNull(), F.concat(F.lit("fixed in "), F.col("fixed_in"))).otherwise(
        "no fix released"
    )
    return deadlines.withColumn("priority_reason", F.concat_ws("; ", *reason_parts(plain_exploit=True), fix_part))


def rank_findings(rows: DataFrame) -> DataFrame:
    order = [
        F.col("in_kev").desc(),
        decision_tier(F.col("ssvc_decision")).asc(),
        F.col("epss").desc_nulls_last(),
        F.col("cvss_score").desc_nulls_last(),
        F.col("asset").asc(),
        F.col("package").asc(),
        F.col("vuln_id").asc(),
    ]
    return dense_rank_by(rows, order, "priority_rank", name="asset_findings")


def findings(ranked: DataFrame) -> DataFrame:
    types = dict(f.split(" ", 1) for f in FINDINGS_SCHEMA.split(", "))
    return ranked.select(*[F.col(c).cast(types[c]).alias(c) for c in FINDINGS_COLUMNS])


def upgrades(found: DataFrame, packages: DataFrame) -> DataFrame:
    best = F.min(F.struct("priority_rank", "ssvc_decision", "vuln_id"))
    return (
        found.groupBy("asset", "package")
        .agg(
            F.first("version").alias("version"),
            F.count(F.lit(1)).alias("flaws"),
            F.count_if(F.col("fixed_in").isNull()).alias("unfixed"),
            F.count_if(F.col("in_kev")).alias("in_kev"),
            best.alias("_best"),
            F.min("remediation_days").alias("min_remediation_days"),
        )
        .join(packages.select("asset", "package", "upgrade_to"), ["asset", "package"], "left")
        .select(
            "asset",
            "package",
            "version",
            "upgrade_to",
            F.col("flaws").cast("bigint"),
            F.col("unfixed").cast("bigint"),
            F.col("in_kev").cast("bigint"),
            F.col("_best.priority_rank").alias("best_rank"),
            F.col("_best.ssvc_decision").alias("top_decision"),
            F.col("_best.vuln_id").alias("top_vuln_id"),
            F.col("min_remediation_days").cast("int"),
        )
    )


def summary(assets: DataFrame, packages: DataFrame, found: DataFrame) -> DataFrame:
    pk = packages.groupBy("asset").agg(
        F.count(F.lit(1)).alias("packages"), F.count_if("is_direct").alias("direct")
    )
    fd = found.groupBy("asset").agg(
        F.count_distinct("package").alias("vulnerable"),
        F.count(F.lit(1)).alias("findings"),
        F.count_if("in_kev").alias("in_kev"),
        F.count_if(F.col("ssvc_decision") == "act").alias("act"),
        F.count_if(F.col("ssvc_decision") == "attend").alias("attend"),
        F.count_if(F.col("fixed_in").isNull()).alias("unfixed"),
        F.min("remediation_days").alias("shortest_deadline"),
    )
    counts = ["packages", "direct", "vulnerable", "findings", "in_kev", "act", "attend", "unfixed"]
    out = assets.select(F.col("name").alias("asset")).join(pk, "asset", "left").join(fd, "asset", "left")
    return out.select(
        "asset",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        F.col("shortest_deadline").cast("int"),
    )


def rollout(found: DataFrame, packages: DataFrame) -> DataFrame:
    """Packages in the order in which to upgrade them everywhere, the version to go to, and the findings left after each."""
    fixable = found.filter(F.col("fixed_in").isNotNull())
    per_package = fixable.groupBy("package").agg(
        F.min("priority_rank").alias("_best"),
        F.count_distinct("asset").alias("assets"),
        F.count("*").alias("fixes"),
        F.count_if(F.col("ssvc_decision").isin("act", "attend")).alias("urgent"),
    )
    # The highest target on any system; of equal versions the smallest text.
    targets = packages.filter("upgrade_to is not null").groupBy("package", version_key(F.col("upgrade_to")).alias("key"))
    targets = targets.agg(F.min("upgrade_to").alias("target")).groupBy("package").agg(F.max_by("target", "key").alias("target"))
    # One row per vulnerable package, of which there are far fewer than findings.
    order = Window.orderBy("_best")
    total = found.agg(F.count("*").alias("_total"))
    return per_package.join(targets, "package", "left").crossJoin(F.broadcast(total)).select(
        F.row_number().over(order).cast("bigint").alias("step"),
        "package",
        "target",
        "assets",
        "fixes",
        "urgent",
        (F.col("_total") - F.sum("fixes").over(order)).alias("remaining"),
    )


def alerts(found: DataFrame, assets: DataFrame, packages: DataFrame, mart: DataFrame) -> DataFrame:
    on = assets.filter(F.col("alerts")).select(F.col("name").alias("asset"))
    kev_dates = mart.select("cve_id", "kev_date_added")
    rows = (
        found.filter(F.col("in_kev") | (F.col("ssvc_decision") == "act"))
        .join(on, "asset", "left_semi")
        .join(packages.select("asset", "package", "upgrade_to"), ["asset", "package"], "left")
        .join(kev_dates, "cve_id", "left")
    )
    return rows.select(
        F.concat_ws("|", "asset", "package", "vuln_id").alias("alert_key"),
        "asset",
        "package",
        "version",
        "vuln_id",
        "in_kev",
        "ssvc_decision",
        "remediation_days",
        "fixed_in",
        "upgrade_to",
        "kev_date_added",
        "priority_rank",
        "priority_reason",
        "summary",
    )


def safe(text: Column, limit: int = 300) -> Column:
    """Untrusted text made inert in Markdown: backticks, bars and white space collapse to
    one space, '@' gains a zero-width space, long text is cut, the rest goes in a code span."""
    collapsed = F.regexp_replace(F.coalesce(text, F.lit("")), r"(?U)[`|\s]+", " ")
    value = F.regexp_replace(F.regexp_replace(collapsed, r"(?U)\A\s+|\s+\z", ""), "@", "@\u200b")
    cut = F.when(F.length(value) > limit, F.concat(F.substring(value, 1, limit - 1), F.lit("\u2026"))).otherwise(value)
    return F.when(cut == "", F.lit("\u2013")).otherwise(F.concat(F.lit("`"), cut, F.lit("`")))


def messages(alert_rows: DataFrame) -> DataFrame:
    """Ticket title and body per alert, ending in a hidden key marker."""
    def shown(c: str) -> Column:
        # Missing values read 'None', as in plain Python text formatting.
        return F.coalesce(F.col(c).cast("string"), F.lit("None"))

    title = F.concat(
        F.when(F.col("in_kev"), "Exploited").otherwise("Act now"),
        F.lit(": "),
        shown("vuln_id"),
        F.lit(" in "),
        shown("package"),
        F.lit(" "),
        shown("version"),
        F.lit(" ("),
        shown("asset"),
        F.lit(")"),
    )
    days = F.col("remediation_days")
    deadline = F.when(days.isNotNull() & (days != 0), F.concat(F.lit("within "), days.cast("string"), F.lit(" days"))).otherwise(
        "at the next upgrade"
    )
    target = F.coalesce(F.col("upgrade_to"), F.col("fixed_in"))
    upgrade = F.when(
        (target.isNotNull()) & (target != ""), F.concat(safe(F.col("package")), F.lit(" "), safe(target))
    ).otherwise("no fixed version released yet")
    lines = [
        F.concat(
            safe(F.col("package")),
            F.lit(" "),
            safe(F.col("version")),
            F.lit(" in **"),
            safe(F.col("asset")),
            F.lit("** has `"),
            shown("vuln_id"),
            F.lit("`."),
        ),
        F.lit(""),
        F.concat(F.lit("| Decision | "), F.coalesce(F.col("ssvc_decision"), F.lit("None")), F.lit(", fix "), deadline, F.lit(" |")),
        F.concat(F.lit("| Upgrade to | "), upgrade, F.lit(" |")),
        F.concat(
            F.lit("| In KEV since | "),
            F.coalesce(F.col("kev_date_added").cast("string"), F.lit("\u2013")),
            F.lit(" |"),
        ),
        F.concat(F.lit("| Why | "), safe(F.col("priority_reason")), F.lit(" |")),
        F.concat(F.lit("| Advisory | "), safe(F.col("summary")), F.lit(" |")),
        F.lit(""),
        F.concat(F.lit("<!-- alert-key:"), F.col("alert_key"), F.lit(" -->")),
    ]
    return alert_rows.select(
        "alert_key", F.substring(title, 1, 250).alias("title"), F.concat_ws("\n", *lines).alias("body")
    )


MARKER = r"(?s)<!-- alert-key:(.*?) -->"


def reconcile(msgs: DataFrame, tickets: DataFrame) -> DataFrame:
    """create / update / close actions from alerts and open tickets keyed by marker."""
    marked = tickets.filter(~F.col("is_pull_request") & F.col("body").rlike(MARKER)).select(
        F.regexp_extract("body", MARKER, 1).alias("alert_key"),
        "number",
        F.col("title").alias("t_title"),
        F.col("body").alias("t_body"),
    )
    joined = msgs.join(marked, "alert_key", "full_outer")
    has_alert, has_ticket = F.col("title").isNotNull() | F.col("body").isNotNull(), F.col("number").isNotNull()
    changed = ~F.col("title").eqNullSafe(F.col("t_title")) | ~F.col("body").eqNullSafe(F.col("t_body"))
    action = (
        F.when(has_alert & ~has_ticket, "create")
        .when(has_alert & has_ticket & changed, "update")
        .when(~has_alert & has_ticket, "close")
    )
    return joined.select(
        action.alias("action"),
        "alert_key",
        F.col("number").cast("bigint").alias("number"),
        F.when(has_alert, F.col("title")).alias("title"),
        F.when(has_alert, F.col("body")).alias("body"),
    ).filter(F.col("action").isNotNull())
