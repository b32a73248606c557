"""Periodic runs against brute force on made-up words."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from patchwise.llm import periodic_runs as periodic


def brute_force(words: list, least_words: int = 6, least_periods: int = 4) -> list[tuple[int, int, int]]:
    """Every stretch that keeps its smallest period and cannot be made longer."""
    runs = set()
    for period in range(1, len(words) // least_periods + 1):
        start = 0
        for at in range(period, len(words) + 1):
            if at == len(words) or words[at] != words[at - period]:
                part = words[start:at]
                if len(part) >= max(least_words, least_periods * period) and not any(part[d:] == part[:-d] for d in range(1, period)):
                    runs.add((start, len(part), period))
                start = at - period + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=9), st.integers(1, 9)), max_size=6))
def test_runs_equal_brute_force(parts):
    words = [word for part, times in parts for word in part * times]
    assert list(map(tuple, periodic.find_runs(np.array(words, dtype=np.int64)).tolist())) == brute_force(words)


def test_long_periods_and_frequent_words():
    rng = random.Random(2)
    line = [rng.choice((0, 0, 0, rng.randrange(50))) for _ in range(700)]
    words = [7] * 3000 + line * 5 + line[:13] + [9] + [1, 2] * 2000
    found = list(map(tuple, periodic.find_runs(np.array(words)).tolist()))
    assert (0, 3000, 1) in found and (len(words) - 4000, 4000, 2) in found
    assert [run[1:] for run in found if run[2] == 700] == [(3513, 700)]


def test_documents(spark):
    texts = ["say it " * 5 + "once", " a\ta\na a a a", None, "", "a a a a a", "x " + "la la la li " * 4 + "\n end", "a a a"]
    rows = [(i % 6, text, "n", 1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string, starts int")
    got = [(r.doc_id, r.n_words, list(zip(r.starts, r.lengths, r.periods)), r.collapsed) for r in periodic.periodic_runs(docs).collect()]
    assert sorted(got, key=str) == sorted(
        [
            (0, 11, [(0, 10, 2)], "say it once"),
            (1, 6, [(0, 6, 1)], "a"),
            (2, 0, [], ""),
            (3, 0, [], ""),
            (4, 5, [], "a a a a a"),
            (5, 18, [(1, 16, 4)], "x la la la li end"),
            (0, 3, [], "a a a"),
        ],
        key=str,
    )
    assert periodic.periodic_runs(docs.limit(0)).count() == 0


def test_runs_end_with_their_text():
    texts = [[b"a"] * n for n in (7, 0, 3, 9)]
    columns = periodic._searched(texts, (6, 4))
    assert columns[0] == [7, 0, 3, 9] and columns[-1] == ["a", "", "a a a", "a"]
