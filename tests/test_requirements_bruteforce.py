"""Logical lines and the line audit agree with a direct Python reading of the rules."""

from __future__ import annotations

import posixpath
import re

import pytest

from patchwise.operators import requirements
from patchwise.sources.tables import read_table
from tests.conftest import data_dir

SPEC = r"(?:(?:===|==|!=|<=|>=|~=|<|>)\s*[A-Za-z0-9.*+!_-]+|===)"
NAME = r"[A-Za-z0-9](?:[A-Za-z0-9._-]*[A-Za-z0-9])?"
EXTRA = r"[A-Za-z0-9][A-Za-z0-9._-]*"
REQ = rf"{NAME}\s*(?:\[\s*(?:{EXTRA}(?:\s*,\s*{EXTRA})*)?\s*\])?\s*(?:{SPEC}(?:\s*,\s*{SPEC})*)?\s*(?:;.*)?"


def _lines(text):
    physical = [p[:-1] if p.endswith("\r") else p for p in text.split("\n")]
    out, i = [], 0
    while i < len(physical):
        start, cur = i + 1, physical[i]
        while cur.endswith("\\") and i + 1 < len(physical):
            cur = cur[:-1] + physical[i + 1]
            i += 1
        if cur.endswith("\\"):
            cur = cur[:-1]
        cur = re.sub(r"(\A|\s)#.*\Z", "", cur, flags=re.S)
        cur = re.sub(r"\s+--hash(?:=|\s+)\S*", "", cur).strip()
        if cur:
            out.append((start, cur))
        i += 1
    return out


def _audit(path, line):
    m = re.fullmatch(r"(-r|--requirement|-c|--constraint)(?:\s+|=)(\S+)", line)
    if m:
        target = posixpath.normpath(posixpath.join(posixpath.dirname(path), m.group(2).replace("\\", "/")))
        if target.startswith(("/", "../")) or target == ".." or ":" in target:
            return ("refused", None, "path escape")
        return ("include", target, None)
    if line.startswith("-"):
        return ("refused", None, "option")
    if " @ " in line or re.search(r"[A-Za-z][A-Za-z0-9+.-]*://", line):
        return ("refused", None, "direct url")
    if re.fullmatch(REQ, line, flags=re.S):
        name = re.match(NAME, line).group(0)
        return ("package", re.sub(r"[-_.]+", "-", name).lower(), None)
    return ("refused", None, "syntax")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lines_and_audit_agree(spark, scale):
    files = read_table(spark, data_dir(scale), "requirement_files")
    expected_lines, expected_audit = set(), set()
    for f in files.collect():
        for n, text in _lines(f["text"]):
            expected_lines.add((f["asset"], f["path"], n, text))
            expected_audit.add((f["asset"], f["path"], n, *_audit(f["path"], text)))
    lines = requirements.logical_lines(files)
    assert {tuple(r) for r in lines.collect()} == expected_lines
    assert {tuple(r) for r in requirements.audit(lines).collect()} == expected_audit
