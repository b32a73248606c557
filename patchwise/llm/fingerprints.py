"""Document fingerprints from chains of words that follow very common words.

Very common words (anchors) are spread over running text but rare in menus, tables and
other frames around it. The signature of a place is the chain of up to three content
words right behind an anchor or the text's beginning, and a document's fingerprint is
the set of its signatures. An edit changes only the signatures that it touches, so the
share of common signatures (Jaccard) tells how much of two texts is the same. Sets whose
lengths alone rule out a likeness are not compared. Everything is a column expression
without Python, so that the work stays in the scan of the texts.

Rules: case and everything but letters and digits are ignored. A text without a chain has
itself as its one signature; a null text counts as empty. Two texts without letters and
digits are alike. Equal texts have equal fingerprints in every run and corpus, as they
depend on the text alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Very common English, German, French and Spanish words of three and more letters. Words of one or two letters are all anchors.
ANCHORS = """
    and are for from has have that the this was were with you
    auf das dem den der des die ein eine ist mit nicht sie und von
    dans est les par pas pour que qui sur une
    con del las los para por una
"""
#: Content words in a chain.
CHAIN = 3
#: Less likeness than this counts as none.
LEAST = 0.05



def _any_of(words: list[str]) -> str:
    """A pattern for the words that looks at each first letter once."""
    ends: dict[str, list[str]] = {}
    for word in sorted(set(words)):
        ends.setdefault(word[0], []).append(word[1:])
    return "|".join(f"{letter}(?:{'|'.join(own)})" for letter, own in ends.items())


#: An anchor with the blank before it.
_BREAK = f" (?:[^ ]{{1,2}}|{_any_of(ANCHORS.split())})(?= )"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def signatures(text: Column) -> Column:
    """The sorted set of a text's signatures, as 64-bit numbers."""

    def marks(plain: Column) -> Column:
        whole = F.when(plain != "", F.array(plain)).otherwise(F.array().cast("array<string>"))
        behind = F.split(F.concat(F.lit(" "), plain, F.lit(" ")), _BREAK)
        found = F.array_remove(F.transform(behind, lambda words: F.substring_index(F.trim(words), " ", CHAIN)), "")
        return _once(found, lambda chains: F.when(F.size(chains) > 0, chains).otherwise(whole))

    plain = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))
    return F.sort_array(F.array_distinct(F.transform(_once(plain, marks), lambda chain: F.xxhash64(chain))))


def fingerprint(marks: Column) -> Column:
    """Signatures as text: 16 hexadecimal digits each, comma-joined."""
    return F.array_join(F.transform(marks, lambda mark: F.lpad(F.lower(F.hex(mark)), 16, "0")), ",")


def likeness(one: Column, other: Column, least: float = LEAST) -> Column:
    """Common signatures as a share of all signatures of two sets, from 0 to 1; below `least` 0."""
    shorter, longer = F.least(F.size(one), F.size(other)), F.greatest(F.size(one), F.size(other))
    # With one set so much shorter, even sharing all of it would be too little.
    hopeless = shorter < F.lit(least) * longer
    common = F.size(F.array_intersect(one, other))
    share = common / (shorter + longer - common)
    return F.when(longer == 0, 1.0).when(hopeless, 0.0).otherwise(F.when(share >= least, share).otherwise(0.0))


def document_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, signatures, fingerprint."""
    marked = docs.select(F.col(id_col).alias("doc_id"), signatures(F.col(text_col)).alias("signatures"))
    return marked.select("doc_id", "signatures", fingerprint(F.col("signatures")).alias("fingerprint"))
