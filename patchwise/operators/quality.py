"""Data-quality checks. Each returns its violating rows; an empty result passes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patchwise.functions.times import ntz


def _text(col):
    return F.coalesce(F.col(col).cast("string"), F.lit(""))


def check_unique(tables: dict[str, DataFrame], keys: dict[str, list[str]]) -> DataFrame:
    """Key values held by more than one row, per table (NULL keys count as a value)."""
    out = None
    for name, cols in keys.items():
        rows = (
            tables[name]
            .groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col("rows") > 1)
            .select(
                F.lit(name).alias("table_name"),
                F.lit(",".join(cols)).alias("key_columns"),
                F.concat_ws("|", *[_text(c) for c in cols]).alias("key_value"),
                F.col("rows").cast("bigint"),
            )
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def check_not_null(tables: dict[str, DataFrame], required: dict[str, list[str]]) -> DataFrame:
    out = None
    for name, cols in required.items():
        counts = tables[name].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        rows = counts.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("null_rows")) for c in cols])
            ).alias("x")
        ).select(F.lit(name).alias("table_name"), "x.column_name", "x.null_rows")
        out = rows if out is None else out.unionByName(rows)
    return out.filter(F.col("null_rows") > 0)


def check_accepted_values(tables: dict[str, DataFrame], allowed: dict[tuple[str, str], list[str]]) -> DataFrame:
    out = None
    for (name, col), values in allowed.items():
        rows = (
            tables[name]
            .filter(F.col(col).isNotNull() & ~F.col(col).isin(*values))
            .groupBy(F.col(col).alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), F.lit(col).alias("column_name"), "value", F.col("rows").cast("bigint"))
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def check_range(tables: dict[str, DataFrame], bounds: dict[tuple[str, str], tuple[float, float]]) -> DataFrame:
    out = None
    for (name, col), (lo, hi) in bounds.items():
        v = F.col(col).cast("double")
        rows = (
            tables[name]
            .filter(v.isNotNull() & ((v < lo) | (v > hi)))
            .groupBy(v.alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), F.lit(col).alias("column_name"), "value", F.col("rows").cast("bigint"))
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def check_row_count(tables: dict[str, DataFrame], expected: dict[str, int]) -> DataFrame:
    out = None
    for name, n in expected.items():
        rows = tables[name].agg(F.count(F.lit(1)).alias("actual")).select(
            F.lit(name).alias("table_name"), F.lit(n).cast("bigint").alias("expected"), F.col("actual").cast("bigint")
        )
        out = rows if out is None else out.unionByName(rows)
    return out.filter(F.col("expected") != F.col("actual"))


def check_freshness(latest: dict[str, DataFrame], as_of: dt.datetime, warn_days: int = 2, error_days: int = 7) -> DataFrame:
    """`latest` maps a source to a one-column DataFrame of load times."""
    out = None
    as_of_lit = ntz(as_of)
    for source, times in latest.items():
        rows = times.agg(F.max(times.columns[0]).alias("latest")).select(F.lit(source).alias("source"), "latest")
        out = rows if out is None else out.unionByName(rows)
    age_micros = F.timestamp_diff("MICROSECOND", F.col("latest"), as_of_lit)
    age = F.floor(age_micros / F.lit(3_600_000_000)).cast("bigint")

    def older(days: int):
        return F.col("latest") < as_of_lit - F.expr(f"INTERVAL {days} DAYS")

    return out.select(
        "source",
        "latest",
        age.alias("age_hours"),
        F.when(older(error_days), "error").when(older(warn_days), "warn").otherwise("ok").alias("level"),
    )


def check_contract(tables: dict[str, DataFrame], contracts: dict[str, str], not_null: dict[str, list[str]]) -> DataFrame:
    """Missing or retyped columns, and NULLs under not-NULL guarantees."""
    spark = next(iter(tables.values())).sparkSession
    problems = []
    for name, ddl in contracts.items():
        declared = StructType.fromDDL(ddl)
        actual = {f.name: f.dataType for f in tables[name].schema.fields}
        for f in declared.fields:
            if f.name not in actual:
                problems.append((name, f.name, "missing"))
            elif actual[f.name] != f.dataType:
                problems.append((name, f.name, f"type {actual[f.name].simpleString()}"))
    schema_rows = spark.createDataFrame(problems, "table_name string, column_name string, problem string")
    null_rows = check_not_null(tables, {k: [c for c in v if c in tables[k].columns] for k, v in not_null.items()})
    nulls = null_rows.select("table_name", "column_name", F.lit("null").alias("problem"))
    return schema_rows.unionByName(nulls)


def check_severity(mart_wide: DataFrame) -> DataFrame:
    s = F.col("cvss3_score")
    expected = (
        F.when(s == 0, "NONE").when(s < 4.0, "LOW").when(s < 7.0, "MEDIUM").when(s < 9.0, "HIGH").otherwise("CRITICAL")
    )
    return (
        mart_wide.filter(s.isNotNull())
        .select("cve_id", "cvss3_score", "cvss3_severity", expected.alias("expected"))
        .filter(~F.col("cvss3_severity").eqNullSafe(F.col("expected")))
    )


def check_kev_in_mart(kev_clean: DataFrame, mart: DataFrame) -> DataFrame:
    return kev_clean.select("cve_id").join(mart.select("cve_id"), "cve_id", "left_anti").distinct()


def check_coverage_monotone(coverage: DataFrame) -> DataFrame:
    w = Window.partitionBy("strategy").orderBy("budget")
    return (
        coverage.withColumn("previous_coverage", F.lag("coverage").over(w))
        .filter(F.col("coverage") < F.col("previous_coverage"))
        .select("strategy", "budget", "coverage", "previous_coverage")
    )


def check_backtest_complete(reach: DataFrame, rank_rows: DataFrame, strategies: list[str]) -> DataFrame:
    spark = reach.sparkSession
    rankable = reach.agg(F.count_if(F.col("reach") == "rankable").alias("rankable"))
    ranked = rank_rows.groupBy("strategy").agg(F.count(F.lit(1)).alias("ranked"))
    names = spark.createDataFrame([(s,) for s in strategies], "strategy string")
    rows = names.join(ranked, "strategy", "left").crossJoin(F.broadcast(rankable)).select(
        "strategy", F.coalesce("ranked", F.lit(0)).cast("bigint").alias("ranked"), F.col("rankable").cast("bigint")
    )
    return rows.filter(F.col("ranked") != F.col("rankable"))
