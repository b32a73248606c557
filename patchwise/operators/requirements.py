"""Requirement files: logical lines, line audit and include reachability.

Each file is one row, so splitting into logical lines is row-local array work
(linear in the file length). Reachability follows include edges from each
asset's entry files with a frontier loop: every round joins the new frontier
to the edges and anti-joins what was already reached. There are as many rounds
as the longest chain of includes; each is written to the shared folder, which
keeps the plan short.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchwise.functions.text import canonical_package, join_path, normalise_path, parent_dir, path_escapes, strip_ws
from patchwise.session import write_table

INCLUDE = r"\A(-r|--requirement|-c|--constraint)(?:\s+|=)(\S+)\z"
URL_SCHEME = r"[A-Za-z][A-Za-z0-9+.-]*://"
# Only the version after === may be empty.
_SPEC = r"(?:===\s*[A-Za-z0-9.*+!_-]*|(?:==|!=|<=|>=|~=|<|>)\s*[A-Za-z0-9.*+!_-]+)"
REQUIREMENT = (
    r"\A[A-Za-z0-9](?:[A-Za-z0-9._-]*[A-Za-z0-9])?"
    r"\s*(?:\[\s*(?:[A-Za-z0-9][A-Za-z0-9._-]*(?:\s*,\s*[A-Za-z0-9][A-Za-z0-9._-]*)*)?\s*\])?"
    rf"\s*(?:{_SPEC}(?:\s*,\s*{_SPEC})*)?"
    r"\s*(?:;.*)?\z"
)
NAME = r"\A([A-Za-z0-9](?:[A-Za-z0-9._-]*[A-Za-z0-9])?)"


def logical_lines(files: DataFrame) -> DataFrame:
    """One row per logical line: continuations joined, comments and hash options dropped."""
    lines = F.transform(F.split(F.col("text"), "\n"), lambda s: F.regexp_replace(s, r"\r\z", ""))
    staged = files.select("asset", "path", lines.alias("_lines"))
    n = F.size("_lines")
    starts = F.filter(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: (i == 1) | ~F.coalesce(F.try_element_at(F.col("_lines"), i - 1), F.lit("")).endswith("\\"),
    )
    staged = staged.withColumn("_starts", F.when(n > 0, starts).otherwise(F.array().cast("array<int>")))
    joined = F.transform(
        F.col("_starts"),
        lambda s, k: F.struct(
            s.alias("line_no"),
            F.array_join(
                F.transform(
                    F.slice(F.col("_lines"), s, F.coalesce(F.try_element_at(F.col("_starts"), k + 2), n + 1) - s),
                    lambda part: F.regexp_replace(part, r"\\\z", ""),
                ),
                "",
            ).alias("raw"),
        ),
    )
    exploded = staged.select("asset", "path", F.inline(joined))
    no_comment = F.regexp_replace(F.col("raw"), r"(?s)(\A|\s)#.*\z", "")
    no_hash = F.regexp_replace(no_comment, r"\s+--hash(?:=|\s+)\S*", "")
    return exploded.select(
        "asset", "path", F.col("line_no").cast("int").alias("line_no"), strip_ws(no_hash).alias("text")
    ).filter(F.col("text") != "")


def audit(lines: DataFrame) -> DataFrame:
    """Label each logical line: package (target = canonical name), include (target =
    normalised path) or refused with a reason."""
    text = F.col("text")
    inc_target = F.regexp_extract(text, INCLUDE, 2)
    joined = normalise_path(join_path(parent_dir(F.col("path")), F.regexp_replace(inc_target, r"\\", "/")))
    is_include = text.rlike(INCLUDE)
    staged = lines.withColumn("_inc", F.when(is_include, joined))
    kind = (
        F.when(is_include & ~path_escapes(F.col("_inc")), "include")
        .when(is_include, "refused")
        .when(text.startswith("-"), "refused")
        .when(text.contains(" @ ") | text.rlike(URL_SCHEME), "refused")
        .when(text.rlike(REQUIREMENT), "package")
        .otherwise("refused")
    )
    reason = (
        F.when(is_include & path_escapes(F.col("_inc")), "path escape")
        .when(is_include, F.lit(None))
        .when(text.startswith("-"), "option")
        .when(text.contains(" @ ") | text.rlike(URL_SCHEME), "direct url")
        .when(~text.rlike(REQUIREMENT), "syntax")
    )
    target = (
        F.when(is_include & ~path_escapes(F.col("_inc")), F.col("_inc"))
        .when(kind == "package", canonical_package(F.regexp_extract(text, NAME, 1)))
    )
    return staged.select("asset", "path", "line_no", kind.alias("kind"), target.alias("target"), reason.alias("reason"))


def reachable(
    starts: DataFrame, files: DataFrame, audited: DataFrame, max_files: int = 50, name: str = "reached"
) -> DataFrame:
    """Files reachable from each asset's start files through include lines.

    `starts` has (asset, path) with normalised paths. An asset fails with
    'missing file' when a reached path has no file row, else with 'too many
    files' past `max_files`; a failed asset yields one row with NULL path.
    """
    # Written once: every round reads the links between files instead of parsing the files again.
    edges = write_table(
        audited.filter(F.col("kind") == "include")
        .select("asset", normalise_path(F.col("path")).alias("path"), F.col("target").alias("next"))
        .distinct(),
        f"{name}-includes",
    )
    present = files.select("asset", normalise_path(F.col("path")).alias("path")).distinct()
    visited = frontier = write_table(starts.select("asset", "path").distinct().withColumn("depth", F.lit(0)), f"{name}-0")
    for depth in count(1):
        # The search goes on past the limit: a missing file further on decides the failure.
        step = (
            frontier.join(edges, ["asset", "path"])
            .select("asset", F.col("next").alias("path"))
            .distinct()
            .join(visited, ["asset", "path"], "left_anti")
            .withColumn("depth", F.lit(depth))
        )
        frontier = write_table(step, f"{name}-{depth}")
        if frontier.isEmpty():
            break
        visited = visited.unionByName(frontier)
        if depth % 8 == 0:
            # Keep the plan short.
            visited = write_table(visited, f"{name}-upto-{depth}")
    summary = visited.join(present.withColumn("_present", F.lit(True)), ["asset", "path"], "left").groupBy("asset").agg(
        F.count_if(F.col("_present").isNull()).alias("_missing"), F.count(F.lit(1)).alias("_n")
    )
    failure = (
        F.when(F.col("_missing") > 0, "missing file").when(F.col("_n") > max_files, "too many files")
    )
    status = summary.select("asset", failure.alias("failure"))
    ok = visited.join(status.filter(F.col("failure").isNull()), "asset").select(
        "asset", "path", F.col("depth").cast("int").alias("depth"), "failure"
    )
    failed = status.filter(F.col("failure").isNotNull()).select(
        "asset", F.lit(None).cast("string").alias("path"), F.lit(None).cast("int").alias("depth"), "failure"
    )
    return write_table(ok.unionByName(failed), name)


def entry_files(assets: DataFrame, column: str) -> DataFrame:
    """(asset, normalised path) of each asset's entry files in `column`."""
    return assets.select(F.col("name").alias("asset"), F.explode(column).alias("path")).select(
        "asset", normalise_path(F.col("path")).alias("path")
    )
