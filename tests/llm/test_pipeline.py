"""The corpus pipeline on odd rows: repeated ids, nulls, a very long text and an empty table."""

from __future__ import annotations

import random

import corpus_pipeline
from patchwise.llm.minhash_neardup import drop_near_duplicates

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randrange(3, 9))) for _ in range(n))


def test_other_texts_under_a_dropped_id_stay(spark):
    first, other = prose(1, 80), prose(2, 80)
    rows = [(1, first), (5, first + " more"), (5, other), (6, other + " again"), (7, None), (7, ""), (None, prose(3, 9))]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or -1, r.text) for r in kept if r.text) == sorted([(-1, prose(3, 9)), (1, first), (5, other)])
    assert sum(not r.text for r in kept) == 2


def test_all_stages_on_odd_rows(spark, tmp_path):
    # Made-up texts and credentials.
    texts = [
        (1, prose(1, 90)),
        (2, prose(1, 90).replace(" ", "  ")),
        (3, prose(1, 90) + " changed"),
        (3, prose(3, 60) + " password = vK9$wq2!Lz7"),
        (4, None),
        (5, ""),
        (6, prose(6, 120_000)),
        (7, "日本" * 400),
        (7, prose(7, 50)),
    ]
    rows = [(doc, text, "xx", "web", len(text or "")) for doc, text in texts]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/odd/documents.parquet")
    docs = corpus_pipeline.documents(spark, f"{tmp_path}/odd")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.write_table(stage(spark, docs, f"{tmp_path}/odd"), "stage")
        assert docs.columns == [field.split()[0] for field in SCHEMA.split(", ")], name
        kept.append(sorted(r.doc_id for r in docs.collect()))
    assert kept[0] == [1, 2, 3, 3, 6, 7] or kept[0] == [1, 2, 3, 3, 6, 7, 7]
    assert kept[1] == [i for i in kept[0] if i != 2]
    assert kept[2].count(3) == 1 and kept[3] == kept[2]
    assert "vK9" not in "".join(r.text for r in docs.collect())
    pieces = corpus_pipeline.run(spark, f"{tmp_path}/odd").collect()
    assert {r.doc_id for r in pieces} == set(kept[3]) and all(r.length <= 4096 for r in pieces)
    assert sum(r.piece == 0 for r in pieces) == len(kept[3])

    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/empty/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0
