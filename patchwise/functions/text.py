"""Text predicates and normalisers as Spark Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A CVE id: full match of CVE-<4 digits>-<4 or more digits>. \A and \z anchor the
# whole text, so a trailing line break does not match.
CVE_ID_PATTERN = r"\ACVE-\d{4}-\d{4,}\z"


def is_cve_id(col: Column) -> Column:
    """True when the text is a well-formed CVE id (NULL stays NULL)."""
    return col.rlike(CVE_ID_PATTERN)


def strip_ws(col: Column) -> Column:
    """Trim leading and trailing white space, Unicode-aware (tabs, line breaks, no-break spaces)."""
    return F.regexp_replace(col, r"(?U)\A\s+|\s+\z", "")


def blank(col: Column) -> Column:
    """NULL or only white space."""
    return col.isNull() | (strip_ws(col) == "")


def canonical_package(col: Column) -> Column:
    """PEP 503 name: lower case, every run of '-', '_' or '.' becomes one '-'."""
    return F.lower(F.regexp_replace(col, r"[-_.]+", "-"))


def normalise_path(col: Column) -> Column:
    """POSIX normalisation of a relative path ('\\' read as '/').

    Drops '.' and empty segments, folds 'x/..'; a path that climbs above its
    start keeps leading '..' segments, an absolute path keeps its leading '/'.
    An empty result is '.'.
    """
    text = F.regexp_replace(col, r"\\", "/")
    absolute = text.startswith("/")
    segments = F.split(text, "/")
    folded = F.aggregate(
        segments,
        F.array().cast("array<string>"),
        lambda acc, s: F.when((s == "") | (s == "."), acc)
        .when(
            s == "..",
            F.when(
                (F.size(acc) > 0) & (F.element_at(acc, -1) != ".."),
                F.slice(acc, 1, F.size(acc) - 1),
            )
            .when(absolute, acc)
            .otherwise(F.concat(acc, F.array(F.lit("..")))),
        )
        .otherwise(F.concat(acc, F.array(s))),
    )
    joined = F.array_join(folded, "/")
    return (
        F.when(col.isNull(), F.lit(None))
        .when(absolute, F.concat(F.lit("/"), joined))
        .when(joined == "", F.lit("."))
        .otherwise(joined)
    )


def path_escapes(normalised: Column) -> Column:
    """A normalised path that is absolute, leaves the tree, or holds ':'."""
    return (
        normalised.startswith("/")
        | normalised.startswith("../")
        | (normalised == "..")
        | normalised.contains(":")
    )


def parent_dir(col: Column) -> Column:
    """Folder part of a path ('' for a bare file name)."""
    return F.regexp_extract(col, r"\A(.*)/[^/]*\z", 1)


def join_path(folder: Column, relative: Column) -> Column:
    """folder/relative; an absolute relative part, or no folder, gives relative alone."""
    return (
        F.when((folder == "") | relative.startswith("/"), relative)
        .otherwise(F.concat(folder, F.lit("/"), relative))
    )
