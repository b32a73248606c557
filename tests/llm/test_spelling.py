"""Spelling variants against brute force on small made-up words."""

from __future__ import annotations

import random
import re
from collections import Counter

from patchwise.llm import spelling_variants as spelling


def near(a: str, b: str) -> bool:
    """Whether one letter is added, removed or replaced."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(texts: list[str | None]) -> dict[str, tuple]:
    upper = {c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    runs = [w.translate(str.maketrans(upper)) for text in texts for w in re.findall("[A-Za-zÀ-ÿ]+", text or "")]
    counts = {w: n for w, n in Counter(runs).items() if len(w) >= 6 and n >= 5}
    forms, found = {}, {}
    for w, n in counts.items():
        others = [o for o in counts if near(w, o)]
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        forms[w] = best if best and counts[best] >= 5 * n else None
        found[w] = len(others)
    result = {}
    for w, n in counts.items():
        root = w
        while forms[root]:
            root = forms[root]
        result[w] = (forms[w], root, n, found[w], counts.get(forms[w]))
    return result


def variants(spark, texts):
    rows = [(i, text, "x", "y") for i, text in enumerate(texts)]
    got = spelling.spelling_variants(spark.createDataFrame(rows, "doc_id long, text string, word string, name string")).collect()
    assert len({r.word for r in got}) == len(got)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got}


def test_variants_equal_brute_force(spark):
    rng = random.Random(3)
    words = {"".join(rng.choices("aabé", k=rng.choice((6, 6, 7, 8)))) for _ in range(220)} | {"aaaaaa", "aaaaaaa", "aaaaab"}
    long = "long" * 16  # at the length from which words are named by a digest
    words |= {long, long + "x", long + "xy", long[:-1], "z" + long[1:] + "x", long * 3, long * 3 + "a", long * 3 + "b"}
    texts = [" ".join([w] * rng.choice((4, 5, 6, 25, 30, 125, 126, 700))) for w in sorted(words)]
    texts += [None, "", "12 short", "ÉCOLES École; écoles×ÿ", "AAAaaa-aaaaaa"] * 3
    rng.shuffle(texts)
    expected = brute_force(texts)
    assert sum(form is not None for form, *_ in expected.values()) > 50
    assert variants(spark, texts) == expected


def test_chains_lead_to_the_last_form(spark):
    words = ["aaaaaa", "aaaaab", "aaaabb", "aaabbb", "aabbbb"]
    texts = [" ".join([w] * 5 ** (i + 1)) for i, w in enumerate(words)]
    got = variants(spark, texts)
    assert got["aaaaaa"][:2] == ("aaaaab", "aabbbb") and {root for _, root, *_ in got.values()} == {"aabbbb"}


def test_no_words(spark):
    assert variants(spark, [None, "", "one two"]) == {}
