"""Fingerprints against a plain Python version on made-up texts."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from patchwise.llm.fingerprints import ANCHORS, document_fingerprints, likeness, signatures

TEXTS = [
    "The quick fox jumps over a lazy dog, and THE end is near.",
    "the quick fox jumps -- over a lazy\ndog and the end is near",
    "Quick fox", "quick", "the of is", "The the; of is", "...", "", None, "日本語のテキスト", "a b c1d of 12345 x",
]


def chains(text: str | None) -> frozenset:
    words = re.sub(r"[\W_]+", " ", (text or "").lower()).split()
    anchors, found = set(ANCHORS.split()), set()
    for i in range(-1, len(words)):
        if i < 0 or words[i] in anchors or len(words[i]) < 3:
            chain = []
            for word in words[i + 1 : i + 4]:
                if word in anchors or len(word) < 3:
                    break
                chain.append(word)
            found.add(" ".join(chain))
    return frozenset(found - {""} or {" ".join(words)} - {""})


def test_likeness_equals_that_of_the_chains(spark):
    rng = random.Random(1)
    vocabulary = [*ANCHORS.split()[:30], *(f"word{i}" for i in range(40)), "is", "x"]
    texts = TEXTS + [" ".join(rng.choices(vocabulary, k=rng.randrange(90))) for _ in range(25)]
    texts += [text[: len(text) * 3 // 4] + texts[-1][:40] for text in texts[-20:]]
    rows = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, signatures string")
    prints = document_fingerprints(rows)
    other = prints.select(F.col("doc_id").alias("other"), F.col("signatures").alias("others"))
    got = prints.crossJoin(other).select("doc_id", "other", likeness(F.col("signatures"), F.col("others"), 0.2).alias("near")).collect()
    for row in got:
        a, b = chains(texts[row.doc_id]), chains(texts[row.other])
        share = len(a & b) / len(a | b) if a | b else 1.0
        assert row.near == pytest.approx(share if share >= 0.2 else 0.0), (texts[row.doc_id], texts[row.other])
    names = {r.doc_id: r.fingerprint for r in prints.collect()}
    assert names[0] == names[1] and names[6] == names[7] == names[8] == ""
    assert len({names[i] for i in (0, 2, 3, 4, 9, 10)}) == 6


def test_no_python_in_the_plan(spark, capsys):
    spark.range(1).select(signatures(F.col("id").cast("string"))).explain()
    assert "Python" not in capsys.readouterr().out and document_fingerprints(spark.sql("select 1 as doc_id, '' as text").limit(0)).count() == 0
