"""Runs of words that repeat with a period, such as a line said over and over.

Two words that are equal lie on the diagonal of their distance (lag). A diagonal's
match length grows while each word equals the one a lag before, and when it ends, the
stretch behind it is a run if it holds enough periods. Only diagonals that can become
runs are kept: for lags of more than g/2 and up to g words, those on which a phrase of
g words last occurred. As a run spans several periods, its phrases last occurred exactly
one smallest period before, so there is at most one diagonal per word and phrase length,
also for very frequent words, and no run is reported again under a multiple of its period.

Rules: words are separated by space, tab and line ends (U+0009 to U+000D); a null text has
none. Runs lie within one text. Repeated rows are searched alike; an empty table gives an
empty result.
"""

from __future__ import annotations

from itertools import chain, count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchwise.llm.batches import map_batches

#: A run has at least this many words and this many periods.
LEAST_WORDS = 6
LEAST_PERIODS = 4
#: Words looked at together, so that short texts share the cost of each step.
TOGETHER = 250_000


def find_runs(words: np.ndarray, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> np.ndarray:
    """(start, length, period) of every run in a sequence of numbered words, by start and period.

    `least_periods` is 3 or more.
    """
    if least_periods < 3:
        raise ValueError("a run needs at least three periods")
    found = [np.empty((0, 3), dtype=np.int64)]
    places, names, phrase = np.arange(len(words)), words.astype(np.int64), 1
    while len(places):
        order = np.argsort(names, kind="stable")
        names, at = names[order], places[order]
        again = names[1:] == names[:-1]
        # Lags at which a phrase last occurred, put back into text order.
        lags = at[1:] - at[:-1]
        here = again & (2 * lags > phrase) & (lags <= phrase)
        ends, lags = at[1:][here], lags[here]
        in_order = np.argsort(ends)
        found.append(_ended(ends[in_order], lags[in_order], phrase, least_words, least_periods))
        # Phrases of twice the length, from those that occur more than once.
        repeated = np.concatenate((again, [False])) | np.concatenate(([False], again))
        numbers = np.zeros(len(words) + phrase, dtype=np.int64)
        numbers[at[repeated]] = (np.cumsum(np.concatenate(([True], ~again))))[repeated]
        places = np.flatnonzero((numbers[: len(words)] > 0) & (numbers[phrase:] > 0))
        names = numbers[places] * (len(words) + 1) + numbers[places + phrase]
        phrase *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _ended(at: np.ndarray, lags: np.ndarray, phrase: int, least_words: int, least_periods: int) -> np.ndarray:
    """The runs behind diagonals: neighbouring places with one lag are one match that grew word by word."""
    begins = np.flatnonzero(np.concatenate(([True], (at[1:] != at[:-1] + 1) | (lags[1:] != lags[:-1])))) if len(at) else np.arange(0)
    matched = np.diff(begins, append=len(at)) + phrase - 1
    periods = lags[begins]
    lengths = matched + periods
    enough = (lengths >= least_words) & (lengths >= least_periods * periods)
    return np.stack((at[begins] - periods, lengths, periods), axis=1)[enough]


def repeats(runs: np.ndarray, n_words: int) -> np.ndarray:
    """Whether each word lies in a run behind its first period."""
    edges = np.zeros(n_words + 1, dtype=np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(edges)[:n_words] > 0


def _searched(texts: list[list[bytes]], limits: tuple[int, int]) -> list[list]:
    """Runs and collapsed text of each text, found in one pass over all their words."""
    numbers = dict(zip(set(chain.from_iterable(texts)), count()))
    # A number of its own after each text keeps runs from reaching into the next one.
    words = np.fromiter(
        chain.from_iterable(chain(map(numbers.__getitem__, text), [len(numbers) + i]) for i, text in enumerate(texts)), np.int64
    )
    runs = find_runs(words, *limits)
    begins = np.cumsum([0, *(len(text) + 1 for text in texts)])
    parts = np.searchsorted(runs[:, 0], begins)
    rows = []
    for text, begin, first, last in zip(texts, begins, parts, parts[1:]):
        own = runs[first:last] - [begin, 0, 0]
        kept = text if first == last else [word for word, gone in zip(text, repeats(own, len(text))) if not gone]
        rows.append([len(text), *own.T, b" ".join(kept).decode()])
    return [list(column) for column in zip(*rows)]


def periodic_runs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS
) -> DataFrame:
    """One row per document: doc_id, n_words, starts, lengths and periods of its runs, and the text with each run once.

    The collapsed text keeps the first period of every run; its words are joined by one space.
    """

    def start():
        def work(batch):
            texts, first, size = [], 0, 0
            for text in batch.column(1):
                texts.append((text.as_py() or "").encode().split())
                size += len(texts[-1])
                if size >= TOGETHER:
                    yield [batch.column(0)[first : first + len(texts)], *_searched(texts, (least_words, least_periods))]
                    texts, first, size = [], first + len(texts), 0
            if texts:
                yield [batch.column(0)[first:], *_searched(texts, (least_words, least_periods))]

        return work

    schema = {"n_words": "long", "starts": "array<long>", "lengths": "array<long>", "periods": "array<long>", "collapsed": "string"}
    return map_batches(docs.select(F.col(id_col).cast("long"), F.col(text_col)), {"doc_id": "long"} | schema, start)
