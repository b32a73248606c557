"""Exact, near, passage and embedding deduplication against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from patchwise.llm.embedding_neardup import near_duplicate_vectors
from patchwise.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from patchwise.llm.minhash_neardup import near_duplicates
from patchwise.llm.repeated_passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, digest string, row int"


def documents(spark, texts):
    """Rows with ids from 0, and extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)], SCHEMA)


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def test_exact_copies_ignore_kinds_of_white_space(spark):
    docs = documents(spark, ["a  b", "a\n\tb", "a b ", None, "", "A b", "a b"])
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs, counters=1).collect()}
    assert got == {
        0: (0, 2, True), 1: (0, 2, False), 2: (2, 1, True), 3: (3, 2, True), 4: (3, 2, False), 5: (5, 1, True), 6: (6, 1, True),
    }
    kept = drop_exact_duplicates(docs.union(docs))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 5, 6]
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_near_copies_equal_brute_force(spark):
    base = prose(1, 120)
    texts = [" ".join(base)]
    for i in range(90):  # a family of copies with up to eight changed words, compared in tiles
        own = list(base)
        for at in random.Random(i).sample(range(120), i % 9):
            own[at] = f"changed{i}"
        texts.append(" ".join(own))
    texts += [" ".join(prose(2, 60)), " ".join(prose(2, 60)).upper(), "one two", "One  two", None, "", " \n"]
    words = [(text or "").lower().split() for text in texts]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in words]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(documents(spark, texts)).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


def test_near_copies_whose_sketches_share_less_than_half(spark):
    words = prose(586, 200)  # 148 of 196 shingles are common, but only 15 of the 32 smallest names
    got = near_duplicates(documents(spark, [" ".join(words), " ".join(words[:152])])).collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(0, 0), (1, 0)}


def test_repeated_passages_equal_brute_force(spark):
    shared, width = prose(3, 70), 35
    texts = [
        prose(4, 50) + shared + prose(5, 20),
        shared[10:60],
        prose(6, 40) + shared[:34] + prose(7, 9),
        ["ha"] * 80,
        prose(8, 36) + prose(8, 36),
        prose(9, 34),
        prose(9, 34),
        [],
    ]
    windows = [tuple(t[i : i + width]) for t in texts for i in range(len(t) - width + 1)]
    docs = documents(spark, [*("\n".join(t) for t in texts), None])
    got = {r.doc_id: r for r in remove_repeated_passages(docs, with_text=True).collect()}
    for doc, words in enumerate([*texts, []]):
        gone = {i + k for i in range(len(words) - width + 1) if windows.count(tuple(words[i : i + width])) > 1 for k in range(width)}
        left = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (got[doc].n_words, got[doc].n_removed) == (len(words), len(gone))
        assert got[doc].kept_sha256 == hashlib.sha256(left.encode()).hexdigest()


def test_linked_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 16))
    vectors = (centres[rng.integers(0, 12, 300)] + 0.14 * rng.normal(size=(300, 16))).astype(np.float32)
    vectors[7] = vectors[8]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] + [1.0] * 15, 1), (903, rows[0][1], None), (904, [None] * 16, 0)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    labels = np.arange(300) % 2
    links = (unit @ unit.T >= 0.98) & (labels[:, None] == labels) & ~np.eye(300, dtype=bool)
    group = np.arange(300)
    for _ in range(300):
        group = np.minimum(group, np.where(links, group, 300).min(axis=1))
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(frame, tile=40).collect()}
    assert links.sum() > 100
    assert all(got[i] == (links[i].sum(), group[i], group[i] == i) for i in range(300))
    assert all(got[i] == (0, i, True) for i in range(900, 905))
