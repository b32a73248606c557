"""PEP 440 versions as sortable Spark structs.

A version text is parsed with the public PEP 440 pattern into a struct whose
natural Spark ordering is the PEP 440 ordering:

    epoch, release (trailing zeros dropped, so 1.0 == 1.0.0), pre, post, dev, local

A dev-only release sorts before every pre-release of the same release, a
final release after its pre-releases, a post-release after the final. Text
that is not a valid version gives a NULL key. The normal form is rebuilt from
the parsed parts (``v1.0-RC1`` becomes ``1.0rc1``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The public PEP 440 version pattern (appendix B of the PEP), case-insensitive,
# surrounding white space allowed. Groups: 1 epoch, 2 release, 3 pre label,
# 4 pre number, 5 post number after '-', 6 post label, 7 post number,
# 8 dev label, 9 dev number, 10 local.
VERSION_PATTERN = (
    r"(?i)\A\s*v?"
    r"(?:([0-9]+)!)?"
    r"([0-9]+(?:\.[0-9]+)*)"
    r"(?:[-_.]?(alpha|beta|preview|pre|rc|a|b|c)[-_.]?([0-9]+)?)?"
    r"(?:-([0-9]+)|[-_.]?(post|rev|r)[-_.]?([0-9]+)?)?"
    r"(?:[-_.]?(dev)[-_.]?([0-9]+)?)?"
    r"(?:\+([a-z0-9]+(?:[-_.][a-z0-9]+)*))?"
    r"\s*\z"
)

_NUM = "decimal(38,0)"


def _group(col: Column, idx: int) -> Column:
    """Regex group, NULL when it did not take part in the match."""
    g = F.regexp_extract(col, VERSION_PATTERN, idx)
    return F.when(g == "", F.lit(None)).otherwise(g)


def _num(text: Column) -> Column:
    return text.try_cast(_NUM)


def parse_version(col: Column) -> Column:
    """Struct of the parsed parts, NULL for invalid text. Field `key` orders versions."""
    valid = col.isNotNull() & col.rlike(VERSION_PATTERN)
    epoch = F.coalesce(_num(_group(col, 1)), F.lit(0).cast(_NUM))
    release = F.transform(F.split(_group(col, 2), r"\."), lambda s: s.try_cast(_NUM))
    # Trailing zeros do not count for ordering: keep the release up to its last non-zero part.
    last_nonzero = F.aggregate(
        F.sequence(F.lit(1), F.size(release)),
        F.lit(0),
        lambda acc, i: F.when(F.element_at(release, i) != 0, i).otherwise(acc),
    )
    release_key = F.slice(release, 1, last_nonzero)
    pre_label = F.lower(_group(col, 3))
    pre_norm = (
        F.when(pre_label.isin("a", "alpha"), "a")
        .when(pre_label.isin("b", "beta"), "b")
        .when(pre_label.isin("rc", "c", "pre", "preview"), "rc")
    )
    pre_num = F.coalesce(_num(_group(col, 4)), F.lit(0).cast(_NUM))
    has_post = _group(col, 5).isNotNull() | _group(col, 6).isNotNull()
    post_num = F.coalesce(_num(_group(col, 5)), _num(_group(col, 7)), F.lit(0).cast(_NUM))
    has_dev = _group(col, 8).isNotNull()
    dev_num = F.coalesce(_num(_group(col, 9)), F.lit(0).cast(_NUM))
    local = F.lower(_group(col, 10))
    local_parts = F.when(local.isNull(), F.array().cast("array<string>")).otherwise(F.split(local, r"[-_.]"))
    # Pre-release rank: 0 dev-only release, 1 a, 2 b, 3 rc, 4 none.
    pre_rank = (
        F.when(pre_norm.isNull() & ~has_post & has_dev, 0)
        .when(pre_norm == "a", 1)
        .when(pre_norm == "b", 2)
        .when(pre_norm == "rc", 3)
        .otherwise(4)
    )
    key = F.struct(
        epoch.alias("epoch"),
        release_key.alias("release"),
        pre_rank.alias("pre_rank"),
        F.when(pre_norm.isNotNull(), pre_num).otherwise(F.lit(0).cast(_NUM)).alias("pre_num"),
        has_post.cast("int").alias("post_rank"),
        F.when(has_post, post_num).otherwise(F.lit(0).cast(_NUM)).alias("post_num"),
        F.when(has_dev, 0).otherwise(1).alias("dev_rank"),
        F.when(has_dev, dev_num).otherwise(F.lit(0).cast(_NUM)).alias("dev_num"),
        # Local parts: strings sort before numbers, numbers by value.
        F.transform(
            local_parts,
            lambda p: F.struct(
                p.rlike(r"\A[0-9]+\z").cast("int").alias("is_num"),
                F.when(p.rlike(r"\A[0-9]+\z"), p.try_cast(_NUM)).alias("num"),
                F.when(~p.rlike(r"\A[0-9]+\z"), p).alias("text"),
            ),
        ).alias("local"),
    )
    normal = F.concat(
        F.when(epoch != 0, F.concat(epoch.cast("string"), F.lit("!"))).otherwise(F.lit("")),
        F.array_join(F.transform(release, lambda x: x.cast("string")), "."),
        F.when(pre_norm.isNotNull(), F.concat(pre_norm, pre_num.cast("string"))).otherwise(F.lit("")),
        F.when(has_post, F.concat(F.lit(".post"), post_num.cast("string"))).otherwise(F.lit("")),
        F.when(has_dev, F.concat(F.lit(".dev"), dev_num.cast("string"))).otherwise(F.lit("")),
        F.when(local.isNotNull(), F.concat(F.lit("+"), F.regexp_replace(local, r"[-_]", "."))).otherwise(F.lit("")),
    )
    return F.when(valid, F.struct(key.alias("key"), normal.alias("normal")))


def version_key(col: Column) -> Column:
    """Sortable PEP 440 key of a version text; NULL when invalid."""
    return parse_version(col).getField("key")


def normal_version(col: Column) -> Column:
    """PEP 440 normal form of a version text; NULL when invalid."""
    return parse_version(col).getField("normal")
