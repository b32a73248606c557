"""Requirement files: logical lines, line audit and include reachability."""

from __future__ import annotations

from pyspark.sql import functions as F

from patchwise.operators import requirements

# Made-up requirement files for the test; the hashes are not real digests.
BASE = "\n".join(
    [
        "# service dependencies",
        "alpha==1.0 \\",
        "    --hash=sha256:0000 \\",
        "    --hash=sha256:1111",
        "--index-url https://mirror.example/simple",
        "beta @ https://files.example/beta.tar.gz",
        "-r ../../outside.txt",
        "-r common.txt",
        "Gamma_Pkg[extra]>=2.0,<3 ; python_version >= '3.10'  # pinned",
        "not a requirement!",
        "",
    ]
)


def files(spark, rows):
    return spark.createDataFrame(rows, "asset string, path string, text string")


def test_lines_join_continuations_and_drop_comments_and_hashes(spark):
    lines = requirements.logical_lines(files(spark, [("a", "reqs/base.txt", BASE)])).orderBy("line_no").collect()
    assert [(r["line_no"], r["text"]) for r in lines][:2] == [(2, "alpha==1.0"), (5, "--index-url https://mirror.example/simple")]
    assert [r["line_no"] for r in lines] == [2, 5, 6, 7, 8, 9, 10]


def test_audit_labels_each_line_with_file_and_line(spark):
    lines = requirements.logical_lines(files(spark, [("a", "reqs/base.txt", BASE)]))
    got = {r["line_no"]: (r["kind"], r["target"], r["reason"]) for r in requirements.audit(lines).collect()}
    assert got == {
        2: ("package", "alpha", None),
        5: ("refused", None, "option"),
        6: ("refused", None, "direct url"),
        7: ("refused", None, "path escape"),
        8: ("include", "reqs/common.txt", None),
        9: ("package", "gamma-pkg", None),
        10: ("refused", None, "syntax"),
    }


def test_includes_follow_cycles_and_fail_on_missing_files(spark):
    rows = [
        ("ok", "a.txt", "-r b.txt\nx==1"),
        ("ok", "b.txt", "-r a.txt\n-c sub/c.txt"),
        ("ok", "sub/c.txt", "y==2"),
        ("broken", "a.txt", "-r missing.txt"),
    ]
    f = files(spark, rows)
    audited = requirements.audit(requirements.logical_lines(f))
    starts = spark.createDataFrame([("ok", "a.txt"), ("broken", "a.txt")], "asset string, path string")
    got = {(r["asset"], r["path"]): (r["depth"], r["failure"]) for r in requirements.reachable(starts, f, audited, 50).collect()}
    assert got == {
        ("ok", "a.txt"): (0, None),
        ("ok", "b.txt"): (1, None),
        ("ok", "sub/c.txt"): (2, None),
        ("broken", None): (None, "missing file"),
    }


def test_too_many_files_fail_the_asset(spark):
    chain = [("big", f"f{i}.txt", f"-r f{i + 1}.txt") for i in range(5)] + [("big", "f5.txt", "z==1")]
    f = files(spark, chain)
    audited = requirements.audit(requirements.logical_lines(f))
    starts = spark.createDataFrame([("big", "f0.txt")], "asset string, path string")
    got = requirements.reachable(starts, f, audited, max_files=3).collect()
    assert [(r["path"], r["failure"]) for r in got] == [(None, "too many files")]


def test_paths_normalise_like_posix(spark):
    from patchwise.functions.text import normalise_path

    cases = ["a/./b/../c.txt", "../x", "/etc/passwd", "a/../../b", "a\\b.txt", "./", "a//b"]
    got = [r[0] for r in spark.createDataFrame([(c,) for c in cases], "p string").select(normalise_path(F.col("p"))).collect()]
    assert got == ["a/c.txt", "../x", "/etc/passwd", "../b", "a/b.txt", ".", "a/b"]


def test_a_missing_file_far_down_a_long_chain_decides(spark):
    # Seven files, each including the next; the last one of the first chain includes a file that is not there.
    chain = [("deep", f"r/{i}.txt", f"-r {i + 1}.txt\n") for i in range(7)]
    whole = [("long", f"r/{i}.txt", f"-r {i + 1}.txt\n" if i < 6 else "alpha\n") for i in range(7)]
    rows = files(spark, chain + whole)
    starts = spark.createDataFrame([("deep", "r/0.txt"), ("long", "r/0.txt")], "asset string, path string")
    audited = requirements.audit(requirements.logical_lines(rows))
    got = {r["asset"]: r["failure"] for r in requirements.reachable(starts, rows, audited, 4).collect()}
    assert got == {"deep": "missing file", "long": "too many files"}
