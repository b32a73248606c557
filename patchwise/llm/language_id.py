"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent one- to three-letter sequences of a language,
most frequent first; words are padded with a blank on either side. A document's
own list, made from its whole text, is compared with every profile: each
sequence costs the distance between its two ranks, or the profile length when
the profile lacks it. The language with the smallest total wins; equal totals go
to the language that sorts first.

Rules: a text that is null, empty or without a letter gets `und` and score 0.
Repeated rows are predicted alike. An empty table gives an empty result; without
any labelled text, every document gets `und`.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from patchwise.llm.batches import map_batches

UNKNOWN = "und"
PROFILE_LENGTH = 300
#: Documents used for each profile: all of a language, or a sample of about this many.
FIT_ROWS = 20_000
#: Letters counted at a time, so that a text of any length takes little memory beside itself.
STEP = 1 << 18


def _letter_codes() -> np.ndarray:
    """A 16-bit code for every character: 0 for anything but a letter."""
    codes = np.zeros(sys.maxunicode + 1, dtype=np.uint32)
    letters = np.fromiter((c for c in range(sys.maxunicode + 1) if chr(c).isalpha()), dtype=np.int64)
    codes[letters] = letters % 65521 + 1
    return codes


_codes: np.ndarray | None = None


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct sequences of one to three letters in a text, and how often each occurs."""
    global _codes
    if _codes is None:
        _codes = _letter_codes()
    letters = _codes[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)]
    letters = np.concatenate((np.zeros(1, np.uint32), letters, np.zeros(1, np.uint32)))
    # Only one blank between words.
    letters = letters[np.concatenate((np.ones(1, bool), (letters[1:] > 0) | (letters[:-1] > 0)))]
    # Every sequence belongs to the step in which it starts; the two letters that follow a step complete its last ones.
    return added_up([_sequences(letters[at : at + STEP + 2].astype(np.int64), STEP) for at in range(0, len(letters), STEP)])


def _sequences(letters: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequences that start within the first `step` letters, and how often each does."""
    pairs = letters[:-1] << 16 | letters[1:]
    triples = letters[:-2] << 32 | pairs[1:] if len(letters) > 2 else np.empty(0, np.int64)
    single, middle = letters[:step], letters[1:-1] > 0
    if not letters.any():
        return letters[:0], letters[:0]
    keys = np.concatenate((single[single > 0], pairs[:step] | 1 << 48, triples[middle][:step] | 1 << 49))
    return np.unique(keys, return_counts=True)


def added_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and their total counts over all parts."""
    if len(parts) == 1:
        return parts[0]
    keys, places = np.unique(np.concatenate([keys for keys, _ in parts]), return_inverse=True)
    counts = np.bincount(places, np.concatenate([counts for _, counts in parts]), len(keys))
    return keys, counts.astype(np.int64)


def ranked(keys: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """The `length` most frequent keys, most frequent first; equal counts by key."""
    if len(keys) > length:
        # Leave out what is rarer than the last place before sorting.
        last = np.partition(counts, len(counts) - length)[len(counts) - length]
        keys, counts = keys[counts >= last], counts[counts >= last]
    return keys[np.lexsort((keys, -counts))][:length]


@dataclass
class Profiles:
    """Per language, its sequences in sorted order with their ranks."""

    languages: list[str]
    keys: list[np.ndarray]
    ranks: list[np.ndarray]
    length: int = PROFILE_LENGTH

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language, and 1 minus its distance as a share of the largest possible one."""
        own = ranked(*ngram_counts(text or ""), self.length)
        if not len(own) or not self.languages:
            return UNKNOWN, 0.0
        places = np.arange(len(own))
        totals = []
        for keys, ranks in zip(self.keys, self.ranks):
            at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
            totals.append(int(np.where(keys[at] == own, np.abs(ranks[at] - places), self.length).sum()))
        best = int(np.argmin(totals))
        return self.languages[best], 1.0 - totals[best] / (self.length * len(own))


def fit_profiles(labelled: DataFrame, length: int = PROFILE_LENGTH, fit_rows: int = FIT_ROWS) -> Profiles:
    """Learn one profile per language from columns `text` and `lang`.

    `fit_rows` bounds the sample of each language (chosen by a hash of the text, so alike in every run).
    """
    labelled = labelled.select("text", "lang").filter("text is not null and lang is not null")
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    # The lowest place always counts, so that a language of a few repeated texts keeps one of them.
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("rows"), F.min(place).alias("lowest"))
    sampled = place <= F.greatest("lowest", F.lit(1_000_000 * fit_rows) / F.col("rows"))
    labelled = labelled.join(F.broadcast(sizes), "lang").filter(sampled).select("text", "lang")

    def counted(lang: str, texts: list[str]) -> list:
        keys, counts = ngram_counts("\n".join(texts))
        return [[lang] * len(keys), keys, counts]

    def start():
        def work(batch):
            texts: dict[str, list[str]] = {}
            sizes: dict[str, int] = {}
            for text, lang in zip(*batch.columns):
                text, lang = text.as_py(), lang.as_py()
                texts.setdefault(lang, []).append(text)
                sizes[lang] = sizes.get(lang, 0) + len(text)
                if sizes[lang] >= STEP:
                    yield counted(lang, texts.pop(lang))
                    del sizes[lang]
            for lang, own in texts.items():
                yield counted(lang, own)

        return work

    counts = map_batches(labelled, {"lang": "string", "gram": "long", "n": "long"}, start)
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(W.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top: dict[str, list[int]] = {}
    for row in counts.withColumn("rank", rank).filter(F.col("rank") <= length).orderBy("lang", "rank").collect():
        top.setdefault(row.lang, []).append(row.gram)
    learned = [(lang, np.array(grams, dtype=np.int64)) for lang, grams in sorted(top.items())]
    orders = [np.argsort(grams) for _, grams in learned]
    return Profiles([lang for lang, _ in learned], [g[o] for (_, g), o in zip(learned, orders)], orders, length)


def identify_languages(docs: DataFrame, profiles: Profiles, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, lang_pred, score."""

    def start():
        def work(batch):
            found = [profiles.predict(text.as_py()) for text in batch.column(1)]
            yield [batch.column(0), [lang for lang, _ in found], [score for _, score in found]]

        return work

    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col))
    return map_batches(rows, {"doc_id": "long", "lang_pred": "string", "score": "double"}, start)


def predicted_language(text: Column | str, profiles: Profiles, least_score: float = 0.0) -> Column:
    """The predicted language as a column expression; `und` also for scores under `least_score`."""

    @F.pandas_udf("string")
    def language(texts: pd.Series) -> pd.Series:
        found = map(profiles.predict, texts)
        return pd.Series([lang if score >= least_score else UNKNOWN for lang, score in found], dtype=object)

    return language(text)
