"""Remove passages that occur more than once, wherever they start.

A window of `width` words is repeated if the same words start anywhere else, in
the same document or another. Every word that such a window covers goes.

Comparing all windows would shuffle a name for every word of the corpus, so
recompression narrows them down first. In rounds, runs of equal symbols and then
certain pairs of neighbours get a new symbol, named by its content, so equal
passages grow the same symbols inside wherever they stand. Each symbol remembers
which words decided it. Three neighbouring high-level symbols that occur only
once in the corpus rule out all windows around them. The windows that remain,
mostly real repeats, are counted by 128-bit names of all their words, and only
the places of those that turn out to be single travel back.

Rules: a null text has no words. White space is space and tab to carriage return;
words are compared unchanged. Windows are judged on the input, not on what is
left. Rows that repeat an id and text count as further occurrences. An empty
table gives an empty result.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchwise.llm.batches import map_batches
from patchwise.llm.lookup import only_keys
from patchwise.llm.words import mix, window_names, word_bounds, word_names
from patchwise.session import write_table

WIDTH = 35
ROUNDS = 3
_RUN, _LEFT, _RIGHT = (np.uint64(x) for x in (0x8CB92BA72F3D8DD7, 0xA24BAED4963EE407, 0x9FB21C651E98DF25))


def recompress(names: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols after some rounds, and for each the first and the end word that decided it.

    Whatever depends on the beginning or the end of the text reaches beyond it
    (-1, or one past the last word), for no other text need share it.
    """
    symbols, first, end = names, np.arange(len(names)), np.arange(1, len(names) + 1)
    for turn in range(rounds):
        # A run is known once both neighbours are.
        heads = np.flatnonzero(np.concatenate(([True], symbols[1:] != symbols[:-1])))
        tails = np.concatenate((heads[1:], [len(symbols)]))
        length = (tails - heads).astype(np.uint64)
        runs = np.where(length > 1, mix(symbols[heads] * _RUN + length), symbols[heads])
        first, end = np.concatenate(([-1], first[heads[1:] - 1])), np.concatenate((end[tails[:-1]], [len(names) + 1]))
        # A symbol's side depends on itself alone; a left one joins a right one behind it.
        right = (mix(runs + np.uint64(turn)) & np.uint64(1)).astype(bool)
        joins = np.concatenate((~right[:-1] & right[1:], [False]))
        joined = np.concatenate(([False], joins[:-1]))
        after, before = np.concatenate((end[1:], [len(names) + 1])), np.concatenate(([-1], first[:-1]))
        pair = mix(runs * _LEFT + np.concatenate((runs[1:], runs[:1])) * _RIGHT)
        symbols = np.where(joins, pair, runs)[~joined]
        # What stays single does so because of the neighbour it might have joined.
        first, end = np.where(right, before, first)[~joined], np.where(right, end, after)[~joined]
    return symbols, first, end


def landmarks(names: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of selected symbol triples with the first and end word that decided them, if those fit into a window."""
    if len(names) < width:
        return names[:0], np.empty(0, np.int64), np.empty(0, np.int64)
    symbols, first, end = recompress(names)
    if len(symbols) < 3:
        return symbols[:0], first[:0], end[:0]
    order = mix(symbols)
    # One in three on average, chosen by content: the middle symbol is the least of the three.
    chosen = (order[1:-1] < order[:-2]) & (order[1:-1] <= order[2:])
    triples = window_names(symbols, 3)
    first, end = np.minimum(first[:-2], first[1:-1]), np.maximum(end[2:], end[1:-1])
    chosen &= (first >= 0) & (end <= len(names)) & (end - first <= width)
    return triples[chosen], first[chosen], end[chosen]


def open_windows(n_words: int, single: np.ndarray, width: int) -> np.ndarray:
    """For every window start, whether no single landmark (first * 64 + length) lies within the window."""
    count = max(n_words - width + 1, 0)
    first, length = single >> 6, single & 63
    steps = np.zeros(count + 1, dtype=np.int64)
    np.add.at(steps, np.clip(first + length - width, 0, count), 1)
    np.add.at(steps, np.clip(first + 1, 0, count), -1)
    return np.cumsum(steps)[:count] == 0


def _ranges(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True."""
    edges = np.diff(mask.astype(np.int8), prepend=0, append=0)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def _starts(begins, ends) -> np.ndarray:
    """All window starts in the given ranges."""
    return np.concatenate([np.arange(a, b) for a, b in zip(begins, ends)])


def remove_repeated_passages(
    docs: DataFrame, width: int = WIDTH, id_col: str = "doc_id", text_col: str = "text", with_text: bool = False
) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept_sha256.

    `with_text` adds kept_text: the words left, one space between, or null where the
    document has no repeated window. `width` is at most 63 words.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    # One key for an id and its text, so that rows that repeat an id stay apart.
    docs = docs.withColumn("row", F.xxhash64("doc_id", "text"))

    def mark():
        def work(batch):
            keys, found = [], []
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                names, first, end = landmarks(word_names((text.as_py() or "").encode()), width)
                keys.append(np.full(len(names), row))
                found.append((names.view(np.int64), first << 6 | end - first))
            if keys:
                yield [np.concatenate([f[0] for f in found]), np.concatenate(keys), np.concatenate([f[1] for f in found])]

        return work

    marks = map_batches(docs.select("row", "text"), {"name": "long", "row": "long", "place": "long"}, mark)
    once = marks.groupBy("name").agg(F.count("*").alias("n"), F.min("row").alias("row"), F.min("place").alias("place"))
    single = once.filter("n = 1").groupBy("row").agg(F.collect_list("place").alias("places"))

    def measure():
        def work(batch):
            words = [(text.as_py() or "").encode().split() for text in batch.column(2)]
            digests = [hashlib.sha256(b" ".join(own)).hexdigest() for own in words]
            yield [*batch.columns[:2], [len(own) for own in words], digests]

        return work

    schema = {"row": "long", "doc_id": "long", "n_words": "long", "all_sha256": "string"}
    whole = write_table(map_batches(docs.select("row", "doc_id", "text"), schema, measure), "word-counts")
    sizes = whole.filter(F.col("n_words") >= width).select("row", "n_words").distinct()

    def narrow():
        def work(batch):
            rows = []
            for row, n_words, places in zip(*(column.to_pylist() for column in batch.columns)):
                begins, ends = _ranges(open_windows(n_words, np.array(places or [], dtype=np.int64), width))
                if len(begins):
                    rows.append((row, begins, ends))
            if rows:
                yield [list(column) for column in zip(*rows)]

        return work

    known = sizes.join(single, "row", "left").select("row", "n_words", "places")
    candidates = map_batches(known, {"row": "long", "begins": "array<long>", "ends": "array<long>"}, narrow)
    candidates = write_table(candidates, "open-windows")
    texts = only_keys(docs, candidates, "row").join(candidates, "row")

    def name_windows():
        def work(batch):
            for row, text, begins, ends in zip(*(column.to_pylist() for column in batch.columns)):
                data = text.encode()
                bounds, at = word_bounds(data), _starts(begins, ends)
                lanes = [window_names(word_names(data, lane, bounds=bounds), width, lane)[at].view(np.int64) for lane in (0, 1)]
                yield [*lanes, np.full(len(at), row), at]

        return work

    schema = {"name": "long", "check": "long", "row": "long", "place": "long"}
    windows = map_batches(texts.select("row", "text", "begins", "ends"), schema, name_windows)
    once = windows.groupBy("name", "check").agg(F.count("*").alias("n"), F.min("row").alias("row"), F.min("place").alias("place"))
    lone = once.filter("n = 1").groupBy("row").agg(F.collect_list("place").alias("places"))
    repeated = write_table(candidates.join(lone, "row", "left"), "repeated-windows")

    def cut():
        def work(batch):
            rows = []
            for row, text, begins, ends, places in zip(*(column.to_pylist() for column in batch.columns)):
                words = text.encode().split()
                at = np.setdiff1d(_starts(begins, ends), np.array(places or [], dtype=np.int64), assume_unique=True)
                steps = np.zeros(len(words) + 1, dtype=np.int64)
                steps[at] += 1
                steps[at + width] -= 1
                kept = b" ".join(words[i] for i in np.flatnonzero(np.cumsum(steps)[:-1] == 0))
                removed = int((np.cumsum(steps)[:-1] > 0).sum())
                rows.append((row, removed, hashlib.sha256(kept).hexdigest(), kept.decode() if with_text else None))
            yield [list(column) for column in zip(*rows)] if rows else [[]] * 4

        return work

    # Only documents with open windows are read again; the others keep all their words.
    texts = only_keys(docs, repeated, "row").dropDuplicates(["row"]).join(repeated, "row")
    schema = {"row": "long", "n_removed": "long", "kept_sha256": "string", "kept_text": "string"}
    changed = map_batches(texts.select("row", "text", "begins", "ends", "places"), schema, cut)
    return whole.join(changed, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("kept_sha256", "all_sha256").alias("kept_sha256"),
        *(["kept_text"] if with_text else []),
    )
