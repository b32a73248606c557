"""Spelling variants: words that differ by one letter, each tied to a much more frequent form.

Every word gets a terminator and is rotated to begin at each of its letters (a
permuterm index). Two words that differ by one letter have rotations that agree up
to that letter, so a replaced letter is skipped at the end of both rotations, and an
added one at the end of the longer word's. Sorting the rotations without the skipped
letter brings such words together. As the rest of the word is fixed, a group has at
most one word per letter of the alphabet and one without it, however large the corpus.

Rules: words are maximal runs of A-Z, a-z and U+00C0 to U+00FF, and only A-Z are lower-cased;
a null text has none. Of near words with equal counts the first in code-point order counts as
the form. Repeated rows and ids count each on their own. An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchwise.session import write_table

LETTERS = r"a-zÀ-ÿ"
SHORTEST = 6
LEAST = 5
#: How many times more frequent a form is than its variants.
RATIO = 5
#: Distinct words that a task counts before it hands them on.
COUNTED = 400_000
#: Longer rotations and words are named by their SHA-256, so that a word takes room in proportion to its length.
NAMED = 64


def word_counts(docs: DataFrame, text_col: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """(word, n) for every word of at least `shortest` letters."""
    pattern = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def handed_on(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                # As bytes, only A-Z have a lower case.
                counts.update(pattern.findall((text.as_py() or "").encode().lower().decode()))
                if len(counts) > COUNTED:
                    yield handed_on(counts)
                    counts = Counter()
        yield handed_on(counts)

    return docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def rotations(words: DataFrame) -> DataFrame:
    """(key, n, name, kind) for every rotation of a word: whole (kind 0), or without its last letter.

    Without one letter of a double one, a word is the same whichever letter goes, so kind 1
    marks the first of equal neighbours and 2 the others.
    """
    head, tail = "substr(word, 1, i)", "substr(word, i + {})"
    whole = f"concat({tail.format(1)}, '$', {head})"
    skipped = f"concat({tail.format(2)}, '$', {head})"
    kind = "if(i > 0 and substr(word, i, 1) = substr(word, i + 1, 1), 2, 1)"

    def entry(key: str, kind: str, added: int) -> str:
        # The limit is on the key's length, which is alike for all words of a group.
        return f"struct(if(length(word) + {added} > {NAMED}, sha2({key}, 256), {key}) as key, {kind} as kind)"

    entries = (
        f"concat(transform(sequence(0, length(word)), i -> {entry(whole, '0', 1)}), "
        f"transform(sequence(0, length(word) - 1), i -> {entry(skipped, kind, 0)}))"
    )
    return words.select("n", "name", F.explode(F.expr(entries)).alias("entry")).select("entry.key", "n", "name", "entry.kind")


def near_words(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """(name, n_near, form, form_n) for every word with near ones; a form is at least `ratio` times as frequent."""
    groups = rotations(words).groupBy("key").agg(F.collect_list(F.struct("n", "name", "kind")).alias("members"))
    # Two skipped letters are a replacement; a skipped and a missing one are an addition.
    near = "filter(members, o -> o.name <> m.name and (o.kind * m.kind > 0 or o.kind + m.kind = 1))"
    found = groups.filter("size(members) > 1").select(F.explode(F.expr(f"transform(members, m -> struct(m.name, m.n, {near} as near))")).alias("m"))
    found = found.select("m.*").filter("size(near) > 0").withColumn("most", F.expr("array_max(near.n)"))
    forms = F.expr(f"if(most >= {ratio} * n, filter(near, o -> o.n = most).name, array())")
    found = found.select("name", "most", F.size("near").alias("near"), F.posexplode_outer(forms).alias("place", "form"))
    long = words.filter(F.length("word") > NAMED).select(F.col("name").alias("form"), "word")
    found = found.join(long, "form", "left").withColumn("form", F.coalesce("word", "form"))
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("most")).alias("order"), "form")))
    counted = F.sum(F.when(F.coalesce("place", F.lit(0)) == 0, F.col("near")))
    return found.groupBy("name").agg(counted.alias("n_near"), best.alias("best")).select(
        "name", "n_near", "best.form", (-F.col("best.order")).alias("form_n")
    )


def followed(links: DataFrame) -> DataFrame:
    """(word, root) for links (word, form): the last form that each word leads to.

    Each round doubles the steps taken. Forms grow in frequency, so a handful of rounds is enough.
    """
    reached = write_table(links.select("word", F.col("form").alias("root")), "variant-roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = write_table(reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "variant-roots")
        if reached.filter("next is not null").isEmpty():
            return reached.select("word", "root")
        reached = reached.select("word", "root")


def spelling_variants(docs: DataFrame, text_col: str = "text", shortest: int = SHORTEST, least: int = LEAST, ratio: int = RATIO) -> DataFrame:
    """One row per word with at least `least` occurrences: word, form, root, n, n_near, form_n."""
    name = F.when(F.length("word") > NAMED, F.concat(F.lit("$"), F.sha2("word", 256))).otherwise(F.col("word"))
    words = write_table(word_counts(docs, text_col, shortest).filter(F.col("n") >= least).withColumn("name", name), "frequent-words")
    found = write_table(words.join(near_words(words, ratio), "name", "left"), "near-words")
    roots = followed(found.filter("form is not null").select("word", "form"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"
    )
