"""Decisions and the global patching order.

The decision inputs, the two rule-table lookups and the sort keys are written
once here and shared by the priorities, the backtest and the per-system
findings. Rule tables are fixed-size (36 and 16 rows), so they are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchwise.operators.rank import dense_rank_by
from patchwise.params import EXPOSURES, MISSION_IMPACTS, Params

PRIORITIES_SCHEMA = (
    "priority_rank bigint, cve_id string, published timestamp_ntz, in_kev boolean, epss double, "
    "cvss_score double, exploitation string, exploitation_evidence string, automatable string, "
    "technical_impact string, ssvc_decision string, remediation string, remediation_days int, "
    "forensic_investigation boolean, priority_reason string"
)
PRIORITIES_COLUMNS = [f.split(" ")[0] for f in PRIORITIES_SCHEMA.split(", ")]
NOT_NULL = ["cve_id", "priority_rank", "in_kev"]

SSVC_KEYS = ["exploitation", "automatable", "technical_impact", "mission_impact"]
DEADLINE_KEYS = ["in_kev", "publicly_exposed", "automatable", "technical_impact"]


def derived_exploitation(in_kev: Column, has_exploit_ref: Column) -> Column:
    return F.when(in_kev, "active").when(has_exploit_ref, "poc").otherwise("none")


def exploitation(assessed: Column, derived: Column) -> Column:
    """Strongest of the assessment and the derived evidence."""
    return (
        F.when((assessed == "active") | (derived == "active"), "active")
        .when((assessed == "poc") | (derived == "poc"), "poc")
        .otherwise("none")
    )


def exploitation_columns() -> list[Column]:
    in_kev, ssvc = F.col("in_kev"), F.col("ssvc_exploitation")
    derived = derived_exploitation(in_kev, F.col("has_exploit_ref"))
    return [
        exploitation(ssvc, derived).alias("exploitation"),
        F.when(in_kev, "kev")
        .when(ssvc.isin("poc", "active"), "cisa")
        .when(F.col("has_exploit_ref"), "nvd exploit reference")
        .otherwise("no evidence")
        .alias("exploitation_evidence"),
    ]


def decision_input_columns() -> list[Column]:
    """Assessed value, else vector-derived, else the safe default; with the source used."""
    src = F.col("vector_source")
    return [
        F.coalesce(
            F.col("ssvc_automatable"),
            F.when(F.col("vector_automatable"), "yes").when(~F.col("vector_automatable"), "no"),
            F.lit("no"),
        ).alias("automatable"),
        F.when(F.col("ssvc_automatable").isNotNull(), "cisa")
        .when(F.col("vector_automatable").isNotNull(), src)
        .otherwise("unknown")
        .alias("automatable_source"),
        F.coalesce(
            F.col("ssvc_technical_impact"),
            F.when(F.col("vector_total_impact"), "total").when(~F.col("vector_total_impact"), "partial"),
            F.lit("partial"),
        ).alias("technical_impact"),
        F.when(F.col("ssvc_technical_impact").isNotNull(), "cisa")
        .when(F.col("vector_total_impact").isNotNull(), src)
        .otherwise("unknown")
        .alias("technical_impact_source"),
    ]


def lookup_decision(df: DataFrame, ssvc_rules: DataFrame, mission_impact: Column) -> DataFrame:
    """Left-join the coordinator decision for (exploitation, automatable, impact, mission)."""
    rules = ssvc_rules.dropDuplicates(SSVC_KEYS).select(
        *[F.col(k).alias(f"_r_{k}") for k in SSVC_KEYS], F.col("decision").alias("ssvc_decision")
    )
    keyed = df.withColumn("_mission", mission_impact)
    cond = (
        (F.col("exploitation") == F.col("_r_exploitation"))
        & (F.col("automatable") == F.col("_r_automatable"))
        & (F.col("technical_impact") == F.col("_r_technical_impact"))
        & (F.col("_mission") == F.col("_r_mission_impact"))
    )
    return keyed.join(F.broadcast(rules), cond, "left").drop(*[f"_r_{k}" for k in SSVC_KEYS], "_mission")


def lookup_deadline(df: DataFrame, deadline_rules: DataFrame, in_kev: Column, exposed: Column) -> DataFrame:
    """Left-join the remediation deadline for (in KEV, exposed, automatable, impact)."""
    rules = deadline_rules.dropDuplicates(DEADLINE_KEYS).select(
        *[F.col(k).alias(f"_d_{k}") for k in DEADLINE_KEYS], "remediation"
    )
    keyed = df.withColumn("_kev", F.when(in_kev, "yes").when(~in_kev, "no")).withColumn("_exposed", exposed)
    cond = (
        (F.col("_kev") == F.col("_d_in_kev"))
        & (F.col("_exposed") == F.col("_d_publicly_exposed"))
        & (F.col("automatable") == F.col("_d_automatable"))
        & (F.col("technical_impact") == F.col("_d_technical_impact"))
    )
    out = keyed.join(F.broadcast(rules), cond, "left").drop(*[f"_d_{k}" for k in DEADLINE_KEYS], "_kev", "_exposed")
    return out.withColumn("remediation_days", remediation_days(F.col("remediation"))).withColumn(
        "forensic_investigation", F.col("remediation").contains("forensic")
    )


def remediation_days(remediation: Column) -> Column:
    return (
        F.when(remediation.startswith("3 days"), 3)
        .when(remediation.startswith("14 days"), 14)
        .when(remediation.startswith("60 days"), 60)
        .cast("int")
    )


def truncated_percent(epss: Column) -> Column:
    """epss * 100 truncated (not rounded) to one decimal, as text."""
    tenths = F.floor(epss * F.lit(1000)).cast("bigint")
    return F.format_string("%d.%d", F.floor(tenths / 10).cast("bigint"), tenths % 10)


def reason_parts(plain_exploit: bool = False) -> list[Column]:
    """Present reason parts in order; the caller joins them with '; '."""
    exploit = (
        F.lit("public exploit")
        if plain_exploit
        else F.concat(F.lit("public exploit ("), F.col("exploitation_evidence"), F.lit(")"))
    )
    return [
        F.when(
            F.col("in_kev"),
            F.when(F.col("kev_ransomware"), "exploited in the wild (KEV, ransomware)").otherwise(
                "exploited in the wild (KEV)"
            ),
        ).when(F.col("exploitation") == "poc", exploit),
        F.when(F.col("automatable") == "yes", "automatable"),
        F.when(F.col("technical_impact") == "total", "total control"),
        F.when(F.col("epss").isNotNull(), F.concat(F.lit("EPSS "), truncated_percent(F.col("epss")), F.lit("%"))),
        F.when(F.col("cvss_score").isNotNull(), F.format_string("CVSS %.1f", F.col("cvss_score"))),
    ]


def decision_tier(decision: Column) -> Column:
    """act first, then attend, then the rest (track, track* and NULL tie)."""
    return F.when(decision == "act", 0).when(decision == "attend", 1).otherwise(2)


def priority_keys() -> list[Column]:
    """The first four keys of the global order."""
    return [
        F.col("in_kev").desc(),
        decision_tier(F.col("ssvc_decision")).asc(),
        F.col("epss").desc_nulls_last(),
        F.col("cvss_score").desc_nulls_last(),
    ]


def decided(wide_mart: DataFrame, ssvc_rules: DataFrame, deadline_rules: DataFrame, params: Params) -> DataFrame:
    """Mart rows with exploitation, inputs, decision, deadline and reason (not yet ranked)."""
    params.validate()
    base = wide_mart.select("*", *exploitation_columns()).select("*", *decision_input_columns())
    with_decision = lookup_decision(base, ssvc_rules, F.lit(params.mission_impact))
    with_deadline = lookup_deadline(with_decision, deadline_rules, F.col("in_kev"), F.lit(params.publicly_exposed))
    return with_deadline.withColumn("priority_reason", F.concat_ws("; ", *reason_parts()))


def rank_priorities(decided_rows: DataFrame) -> DataFrame:
    """Number every CVE in the global order: KEV, decision tier, EPSS, CVSS, newest, id."""
    order = priority_keys() + [F.col("published").desc_nulls_last(), F.col("cve_id").asc()]
    return dense_rank_by(decided_rows, order, "priority_rank", name="priorities")


def scenarios(wide_mart: DataFrame, ssvc_rules: DataFrame, deadline_rules: DataFrame) -> DataFrame:
    """CVEs per decision and deadline, for every mission impact and exposure.

    CVEs with equal decision inputs are counted first (a few dozen groups), so all
    six combinations cost one pass over the mart.
    """
    facts = wide_mart.select("*", *exploitation_columns()).select("*", *decision_input_columns())
    groups = facts.groupBy("in_kev", "exploitation", "automatable", "technical_impact").agg(F.count("*").alias("n"))
    groups = groups.withColumn("mission_impact", F.explode(F.array(*map(F.lit, MISSION_IMPACTS))))
    groups = groups.withColumn("publicly_exposed", F.explode(F.array(*map(F.lit, EXPOSURES))))
    found = lookup_decision(groups, ssvc_rules, F.col("mission_impact"))
    found = lookup_deadline(found, deadline_rules, F.col("in_kev"), F.col("publicly_exposed"))
    return found.groupBy("mission_impact", "publicly_exposed", "ssvc_decision", "remediation").agg(
        F.sum("n").alias("cves"), F.sum(F.when(F.col("in_kev"), F.col("n")).otherwise(0)).alias("in_kev")
    )


def changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """CVEs in only one of two rankings, or with another catalog status, decision or deadline."""
    compared, shown = ["in_kev", "ssvc_decision", "remediation"], ["in_kev", "ssvc_decision", "remediation", "priority_rank"]

    def side(ranking: DataFrame, name: str) -> DataFrame:
        return ranking.select("cve_id", *[F.col(c).alias(f"{c}_{name}") for c in shown])

    both = side(before, "before").join(side(after, "after"), "cve_id", "full_outer")
    # Every ranked CVE has a rank, so a missing one tells that the CVE is absent.
    change = F.when(F.col("priority_rank_before").isNull(), "new").when(F.col("priority_rank_after").isNull(), "gone")
    same = [F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after")) for c in compared]
    change = change.when(~(same[0] & same[1] & same[2]), "changed")
    columns = [f"{c}_{name}" for c in shown for name in ("before", "after")]
    return both.withColumn("change", change).filter("change is not null").select("cve_id", "change", *columns)


def priorities(ranked: DataFrame) -> DataFrame:
    types = dict(f.split(" ", 1) for f in PRIORITIES_SCHEMA.split(", "))
    return ranked.select(*[F.col(c).cast(types[c]).alias(c) for c in PRIORITIES_COLUMNS])
