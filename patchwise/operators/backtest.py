"""Point-in-time backtest of ranking strategies.

Each month's first stored score day is a decision date. On it, every scored,
already published, not yet catalogued CVE is a candidate, decided with only
what was known then. Six strategies rank all candidates of a date; the ranks
of candidates later added to the catalog measure each strategy.

Decision dates are one per month, so the date table is tiny and broadcast.
Ranking counts how many candidates come before each exploited one, so the
candidates are shuffled once for all strategies and never sorted by them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchwise.operators.priority import lookup_deadline, lookup_decision
from patchwise.operators.rank import dense_rank_by
from patchwise.params import Params

STRATEGIES = ["random", "cvss", "epss", "timeline_first", "track_star_first", "priority"]
#: Strategies whose order looks at the exploit score, and at the severity score.
USE_EPSS = ("epss", "timeline_first", "track_star_first", "priority")
USE_CVSS = ("cvss", "timeline_first", "priority")


def decision_dates(stored_scores: DataFrame, kev_clean: DataFrame, params: Params) -> DataFrame:
    """Each month's earliest stored score day d, from the start date, while d + window
    is not after the latest catalog addition."""
    window = params.backtest_window_days
    firsts = stored_scores.groupBy(F.trunc("score_date", "month").alias("_m")).agg(
        F.min("score_date").alias("decision_date")
    )
    last_added = kev_clean.agg(F.max("date_added").alias("_last"))
    return (
        firsts.crossJoin(F.broadcast(last_added))
        .filter(
            (F.col("decision_date") >= F.lit(params.backtest_start).cast("date"))
            & (F.date_add("decision_date", window) <= F.col("_last"))
        )
        .select("decision_date", F.date_add("decision_date", window).alias("window_end"))
    )


def candidates(
    dates: DataFrame,
    stored_scores: DataFrame,
    wide_mart: DataFrame,
    kev_clean: DataFrame,
    ssvc_rules: DataFrame,
    deadline_rules: DataFrame,
    params: Params,
) -> DataFrame:
    """Scored CVEs of each decision date with their point-in-time decision and outcome."""
    window = params.backtest_window_days
    scores = stored_scores.join(
        F.broadcast(dates.select(F.col("decision_date").alias("score_date"))), "score_date", "left_semi"
    ).select(F.col("score_date").alias("decision_date"), "cve_id", "epss")
    facts = wide_mart.select(
        "cve_id",
        "published",
        "cvss_score",
        "ssvc_exploitation",
        "ssvc_automatable",
        "ssvc_technical_impact",
        "ssvc_assessed_at",
        "vector_automatable",
        "vector_total_impact",
    )
    kev = kev_clean.select("cve_id", F.col("date_added").alias("kev_date_added"))
    d = F.col("decision_date")
    # An assessment is known on a date or not, so each CVE has two decisions at most: they are looked up once, not on every date.
    known = facts.join(kev, "cve_id", "left")
    for name, assessed in (("unassessed", False), ("assessed", True)):
        known = _decided_if(known, name, assessed, ssvc_rules, deadline_rules, params)
    # A CVE has a row here and a score on every date, so these rows are looked up by hash and the scores never sorted.
    looked_up = known.select("cve_id", "published", "cvss_score", "ssvc_assessed_at", "kev_date_added", "unassessed", "assessed").hint("shuffle_hash")
    rows = (
        scores.join(looked_up, "cve_id")
        .filter((F.col("published") < d.cast("timestamp_ntz")))
        .filter(F.col("kev_date_added").isNull() | (F.col("kev_date_added") >= d))
    )
    then = F.when(F.col("ssvc_assessed_at") < d.cast("timestamp_ntz"), F.col("assessed")).otherwise(F.col("unassessed"))
    return rows.withColumn("then", then).select(
        "decision_date",
        "cve_id",
        "epss",
        "cvss_score",
        *[F.col(f"then.{c}").alias(c) for c in DECIDED],
        "kev_date_added",
        F.coalesce(F.col("kev_date_added") < F.date_add(d, window), F.lit(False)).alias("exploited"),
    )


#: What is decided about a candidate, and from what.
DECIDED = ["exploitation", "automatable", "technical_impact", "ssvc_decision", "remediation"]


def _decided_if(
    known: DataFrame, name: str, assessed: bool, ssvc_rules: DataFrame, deadline_rules: DataFrame, params: Params
) -> DataFrame:
    """Adds the decision on each CVE as a struct, with its assessment or as if it had none yet."""
    if assessed:
        evidence = F.when(F.col("ssvc_exploitation").isin("poc", "active"), F.col("ssvc_exploitation")).otherwise("none")
        automatable, impact = F.col("ssvc_automatable"), F.col("ssvc_technical_impact")
    else:
        evidence = F.lit("none")
        automatable = F.when(F.col("vector_automatable"), "yes").otherwise("no")
        impact = F.when(F.col("vector_total_impact"), "total").otherwise("partial")
    inputs = known.select("*", evidence.alias("exploitation"), automatable.alias("automatable"), impact.alias("technical_impact"))
    with_decision = lookup_decision(inputs, ssvc_rules, F.lit(params.mission_impact))
    with_deadline = lookup_deadline(with_decision, deadline_rules, F.lit(False), F.lit(params.publicly_exposed))
    return with_deadline.select(*known.columns, F.struct(*DECIDED).alias(name))


def calibration(cands: DataFrame, stored_scores: DataFrame) -> DataFrame:
    """Per model version and tenth of the score: mean score against the share exploited later."""
    versions = stored_scores.select(F.col("score_date").alias("decision_date"), "cve_id", "model_version")
    # As a decimal, a score like 0.3 falls exactly on its band's lower end.
    band = F.least(F.floor(F.col("epss").cast("decimal(30,20)") * 10).cast("int"), F.lit(9))
    return (
        cands.join(versions, ["decision_date", "cve_id"])
        .groupBy("model_version", band.alias("band"))
        .agg(
            F.count("*").alias("candidates"),
            F.count_if("exploited").alias("exploited"),
            F.avg("epss").alias("expected"),
            (F.count_if("exploited") / F.count("*")).alias("actual"),
        )
    )


#: Exploited candidates of one date that a task holds at most, at about 200 bytes each.
MOST_COUNTED = 2_000_000
#: Candidates of one date that a task compares with them at once.
SLICE = 2_000_000


def _strategy_keys(strategy: Column) -> list[Column]:
    """Sort key columns shared by every strategy; unused keys are constant per strategy."""
    dec = F.col("ssvc_decision")
    tier = F.when(dec == "act", 0).when(dec == "attend", 1).otherwise(2)
    star_tier = F.when(dec == "act", 0).when(dec == "attend", 1).when(dec == "track*", 2).otherwise(3)
    rem = F.col("remediation")
    deadline_tier = (
        F.when(rem == "3 days & forensic investigation", 0)
        .when(rem == "3 days", 1)
        .when(rem == "14 days", 2)
        .when(rem == "60 days", 3)
        .otherwise(4)
    )
    zero = F.lit(0)
    k1 = (
        F.when(strategy == "timeline_first", deadline_tier)
        .when(strategy == "track_star_first", star_tier)
        .when(strategy == "priority", tier)
        .otherwise(zero)
    )
    k2 = F.when(strategy == "timeline_first", tier).otherwise(zero)
    uses_epss = strategy.isin(*USE_EPSS)
    uses_cvss = strategy.isin(*USE_CVSS)
    k3 = F.when(uses_epss, F.col("epss")).otherwise(F.lit(0.0))
    k4 = F.when(uses_cvss, F.col("cvss_score")).otherwise(F.lit(0.0))
    return [k1.alias("_k1"), k2.alias("_k2"), k3.alias("_k3"), k4.alias("_k4")]


def _tiers(strategies: Sequence[str]) -> Column:
    """The tiers of a candidate in each strategy's order, a byte for each strategy."""
    packed = F.lit(0).cast("bigint")
    for i, strategy in enumerate(strategies):
        k1, k2, _, _ = _strategy_keys(F.lit(strategy))
        packed = packed + F.shiftleft((k1 * 16 + k2).cast("bigint"), 8 * i)
    return packed


def _descending(values: pa.ChunkedArray) -> np.ndarray:
    """The numbers with their signs changed, so that the largest comes first; missing ones come last."""
    numbers = values.to_numpy().astype("f8")
    return np.where(np.isnan(numbers), np.inf, -numbers)


def _hashes(rows: pa.Table) -> np.ndarray:
    fixed = pa.concat_arrays(rows["hash"].cast(pa.binary(16)).chunks or [pa.array([], pa.binary(16))])
    return np.frombuffer(fixed.buffers()[1] or b"", "S16", len(fixed), 16 * fixed.offset)


def _among(values: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whole numbers for both that compare as they do: odd ones for targets and what equals them, even ones for what lies between."""
    steps = np.unique(targets)
    at = np.searchsorted(steps, values)
    return 2 * at + (steps[np.minimum(at, len(steps) - 1)] == values), 2 * np.searchsorted(steps, targets) + 1


def _counts_before(own: pa.Table, exploited: pa.Table, strategies: Sequence[str]) -> list[np.ndarray]:
    """Per strategy, how many rows of `own` come before each exploited one.

    Scores and hashes are placed among the exploited ones' once for all strategies. An order by several
    keys then joins their places key by key, so rows are compared as whole numbers only.
    """
    epss, cvss = (_among(_descending(own[c]), _descending(exploited[c])) for c in ("epss", "cvss_score"))
    hashes = _among(_hashes(own), _hashes(exploited))
    width = 2 * len(exploited) + 2
    tiers = own["tiers"].to_numpy(), exploited["tiers"].to_numpy()
    found = []
    for i, strategy in enumerate(strategies):
        places, targets = (t >> (8 * i) & 255 for t in tiers)
        for used, (values, marks) in ((strategy in USE_EPSS, epss), (strategy in USE_CVSS, cvss), (True, hashes)):
            if used:
                places, targets = _among(places * width + values, targets * width + marks)
        found.append(np.cumsum(np.bincount(places, minlength=width))[targets - 1])
    return found


def ranks(cands: DataFrame, most_counted: int = MOST_COUNTED, strategies: Sequence[str] = STRATEGIES) -> DataFrame:
    """Where each exploited candidate stands among all candidates of its date, in six orders or some of them.

    Only exploited candidates need a rank, and that is how many others come before them. So the
    candidates of a date are dealt into slices, each slice meets all exploited ones of its date and
    counts how many of its own come before each of them, and these counts are added up. The
    candidates are shuffled once, however many strategies there are. With more than `most_counted`
    exploited ones on a date, all candidates are sorted instead.
    """
    sizes = cands.groupBy("decision_date").agg(F.count("*").alias("candidates"), F.count_if("exploited").alias("exploited"))
    most = sizes.agg(F.max("candidates").alias("candidates"), F.max("exploited").alias("exploited"), F.count("*").alias("dates")).first()
    if (most.exploited or 0) > most_counted:
        return sorted_ranks(cands, strategies)
    slices = 1 + (most.candidates or 0) // SLICE
    key = ["decision_date", "slice"]
    order = [_tiers(strategies).alias("tiers"), F.col("epss").cast("double"), F.col("cvss_score").cast("double"), F.unhex(F.md5("cve_id")).alias("hash")]
    dealt = cands.select("decision_date", F.pmod(F.xxhash64("cve_id"), F.lit(slices)).cast("int").alias("slice"), *order)
    # Its date has a name of its own, so that Spark can tell the two sides apart.
    marks = cands.filter("exploited").select(F.col("decision_date").alias("date"), F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"), F.col("cve_id").alias("cve"), *order)
    if slices > 1:
        dealt, marks = dealt.repartition(most.dates * slices, *key), marks.repartition(most.dates * slices, "date", "slice")
    names = list(strategies)

    def count_before(own: pa.Table, exploited: pa.Table) -> pa.Table:
        counts = {"decision_date": exploited["date"], "cve_id": exploited["cve"]}
        if len(exploited):
            counts |= zip(names, map(pa.array, _counts_before(own, exploited, names)))
        else:
            counts |= {name: pa.array([], "int64") for name in names}
        return pa.table(counts)

    schema = "decision_date date, cve_id string, " + ", ".join(f"{name} bigint" for name in names)
    counted = dealt.groupBy(*key).cogroup(marks.groupBy("date", "slice")).applyInArrow(count_before, schema)
    total = counted.groupBy("decision_date", "cve_id").agg(*(F.sum(name).alias(name) for name in names))
    ranked = total.select("decision_date", "cve_id", F.explode(F.array(*(F.struct(F.lit(name).alias("strategy"), (F.col(name) + 1).alias("rank")) for name in names))).alias("at"))
    # One row per month.
    return ranked.join(F.broadcast(sizes.select("decision_date", "candidates")), "decision_date").select("decision_date", "cve_id", "at.strategy", "at.rank", "candidates")


def sorted_ranks(cands: DataFrame, names: Sequence[str] = STRATEGIES) -> DataFrame:
    """The same ranks by sorting all candidates of each date once for each strategy."""
    per_date = cands.groupBy("decision_date").agg(F.count(F.lit(1)).alias("candidates"))
    strategies = cands.sparkSession.createDataFrame([(s,) for s in names], "strategy string")
    expanded = cands.select(
        "decision_date", "cve_id", "epss", "cvss_score", "ssvc_decision", "remediation", "exploited",
        F.md5("cve_id").alias("_h"),
    ).crossJoin(F.broadcast(strategies))
    keyed = expanded.select("decision_date", "strategy", "cve_id", "exploited", "_h", *_strategy_keys(F.col("strategy")))
    order = [
        F.col("_k1").asc(),
        F.col("_k2").asc(),
        F.col("_k3").desc_nulls_last(),
        F.col("_k4").desc_nulls_last(),
        F.col("_h").asc(),
        F.col("cve_id").asc(),
    ]
    ranked = dense_rank_by(
        keyed, order, "rank", group_cols=["decision_date", "strategy"], name="backtest_ranks", keep=["cve_id", "exploited"]
    )
    return (
        ranked.filter("exploited")
        .join(F.broadcast(per_date), "decision_date")
        .select("decision_date", "cve_id", "strategy", "rank", F.col("candidates").cast("bigint").alias("candidates"))
    )


def _budgets(spark, budgets) -> DataFrame:
    return spark.createDataFrame([(int(b),) for b in budgets], "budget bigint")


def _round(x: Column, places: int) -> Column:
    scale = 10 ** places
    return F.round(x * F.lit(scale)) / F.lit(scale)


def coverage(rank_rows: DataFrame, cands: DataFrame, params: Params) -> DataFrame:
    """Caught, coverage, efficiency and budget share per strategy and budget."""
    spark = rank_rows.sparkSession
    budgets = _budgets(spark, params.budgets)
    cycles = cands.groupBy("decision_date").agg(F.count(F.lit(1)).alias("_n")).agg(
        F.count(F.lit(1)).alias("cycles"), F.avg("_n").alias("mean_candidates")
    )
    exploited = cands.agg(F.count_if("exploited").alias("exploited"))
    strategies = spark.createDataFrame([(s,) for s in STRATEGIES], "strategy string")
    caught = (
        rank_rows.crossJoin(F.broadcast(budgets))
        .groupBy("strategy", "budget")
        .agg(F.count_if(F.col("rank") <= F.col("budget")).alias("caught"))
    )
    grid = strategies.crossJoin(budgets).crossJoin(F.broadcast(cycles)).crossJoin(F.broadcast(exploited))
    out = grid.join(caught, ["strategy", "budget"], "left").fillna(0, ["caught"])
    return out.select(
        "strategy",
        "budget",
        F.col("caught").cast("bigint").alias("caught"),
        F.col("exploited").cast("bigint").alias("exploited"),
        _round(F.try_divide(F.col("caught"), F.col("exploited")), 4).alias("coverage"),
        _round(F.try_divide(F.col("caught"), F.col("budget") * F.col("cycles")), 6).alias("efficiency"),
        _round(F.try_divide(F.col("budget"), F.col("mean_candidates")), 4).alias("budget_share"),
    )


def by_year(rank_rows: DataFrame, budget: int = 1000) -> DataFrame:
    return (
        rank_rows.groupBy(F.year("decision_date").alias("year"), "strategy")
        .agg(
            F.count_if(F.col("rank") <= budget).alias("caught"),
            F.count(F.lit(1)).alias("exploited"),
        )
        .select(
            F.col("year").cast("int").alias("year"),
            "strategy",
            F.col("caught").cast("bigint").alias("caught"),
            F.col("exploited").cast("bigint").alias("exploited"),
            _round(F.try_divide(F.col("caught"), F.col("exploited")), 4).alias("coverage"),
        )
    )


def period_label(d: Column, split: dt.date) -> Column:
    return F.when(d < F.lit(split).cast("date"), f"before {split.year}").otherwise(f"from {split.year}")


def by_period(rank_rows: DataFrame, params: Params) -> DataFrame:
    budgets = _budgets(rank_rows.sparkSession, params.budgets)
    return (
        rank_rows.withColumn("period", period_label(F.col("decision_date"), params.backtest_split))
        .crossJoin(F.broadcast(budgets))
        .groupBy("period", "strategy", "budget")
        .agg(
            F.count_if(F.col("rank") <= F.col("budget")).alias("caught"),
            F.count(F.lit(1)).alias("exploited"),
        )
        .select(
            "period",
            "strategy",
            "budget",
            F.col("caught").cast("bigint").alias("caught"),
            F.col("exploited").cast("bigint").alias("exploited"),
            _round(F.try_divide(F.col("caught"), F.col("exploited")), 4).alias("coverage"),
        )
    )


def reach(dates: DataFrame, kev_clean: DataFrame, wide_mart: DataFrame, stored_scores: DataFrame) -> DataFrame:
    """Why each catalog addition inside a window could or could not be ranked on its date."""
    additions = kev_clean.select("cve_id", "date_added").join(
        F.broadcast(dates),
        (F.col("date_added") >= F.col("decision_date")) & (F.col("date_added") < F.col("window_end")),
    )
    facts = wide_mart.select("cve_id", "published", F.lit(True).alias("_in_mart"))
    # An accepted load names no CVE twice. Only scores of additions matter, and the catalog is small beside a day's scores.
    scored = stored_scores.select(F.col("score_date").alias("decision_date"), "cve_id").join(
        F.broadcast(additions.select("decision_date", "cve_id")), ["decision_date", "cve_id"], "left_semi"
    ).withColumn("_scored", F.lit(True))
    joined = additions.join(facts, "cve_id", "left").join(scored, ["decision_date", "cve_id"], "left")
    return joined.select(
        "decision_date",
        "cve_id",
        "date_added",
        F.when(F.col("_in_mart").isNull(), "not in NVD or rejected")
        .when(F.col("published") >= F.col("decision_date").cast("timestamp_ntz"), "published after the decision date")
        .when(F.col("_scored").isNull(), "not scored by EPSS that day")
        .otherwise("rankable")
        .alias("reach"),
    )


def duel(rank_rows: DataFrame, params: Params) -> DataFrame:
    """Per rival strategy and budget: the exploited cases that it, the priority order, both or none would have
    caught, and how likely so uneven a split of the undecided ones is by luck (exact two-sided sign test)."""
    case = ["decision_date", "cve_id"]
    own = rank_rows.filter("strategy = 'priority'").select(*case, F.col("rank").alias("own"))
    rivals = rank_rows.filter("strategy <> 'priority'").select(*case, F.col("strategy").alias("rival"), "rank")
    caught = rivals.join(own, case).crossJoin(F.broadcast(_budgets(rank_rows.sparkSession, params.budgets)))
    ours, theirs = F.col("own") <= F.col("budget"), F.col("rank") <= F.col("budget")
    counts = caught.groupBy("rival", "budget").agg(
        F.count_if(ours & theirs).alias("both"),
        F.count_if(ours & ~theirs).alias("only_priority"),
        F.count_if(~ours & theirs).alias("only_rival"),
        F.count_if(~ours & ~theirs).alias("neither"),
    )
    return counts.withColumn("p_value", sign_test(F.col("only_priority"), F.col("only_rival")))


def sign_test(a: Column, b: Column) -> Column:
    """Exact two-sided sign test of two counts.

    The largest term of the binomial sum is taken as a logarithm, since it is too small for a double
    when the counts are in the thousands; the others follow from it as ratios.
    """
    n, m = a + b, F.least(a, b)
    steps = F.when(m > 0, F.sequence(F.lit(1).cast("bigint"), m)).otherwise(F.array().cast("array<bigint>"))
    largest = F.aggregate(steps, -n * F.log(F.lit(2.0)), lambda total, i: total + F.log((n - m + i) / i))
    # From C(n, m) down to C(n, 0), each as a share of the first.
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))

    def lower(acc: Column, i: Column) -> Column:
        term = acc["term"] * (m - i + 1) / (n - m + i)
        return F.struct(term.alias("term"), (acc["sum"] + term).alias("sum"))

    shares = F.aggregate(steps, start, lower)["sum"]
    return F.least(F.lit(1.0), 2 * F.exp(largest + F.log(shares)))


def warning_lead(cands: DataFrame, kev_clean: DataFrame, params: Params) -> DataFrame:
    """Per catalogued CVE that was ever a candidate, and budget: when the priority order first had it within the
    budget, how many days before its addition, and on how many of its decision dates."""
    added = kev_clean.select("cve_id", "date_added", F.lit(True).alias("exploited"))
    marked = cands.drop("exploited").join(added.drop("date_added"), "cve_id", "left").fillna(False, ["exploited"])
    ranked = ranks(marked, strategies=["priority"]).join(added, "cve_id")
    within = F.col("rank") <= F.col("budget")
    per_cve = ranked.crossJoin(F.broadcast(_budgets(cands.sparkSession, params.headline_budgets))).groupBy("cve_id", "budget", "date_added").agg(
        F.min(F.when(within, F.col("decision_date"))).alias("first_warning"), F.count_if(within).alias("warnings"), F.count("*").alias("dates")
    )
    lead = F.date_diff("date_added", "first_warning").alias("lead_days")
    return per_cve.select("cve_id", "budget", "date_added", "first_warning", lead, "warnings", "dates")
