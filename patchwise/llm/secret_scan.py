"""Secrets in documents: known shapes, and values next to credential words that are hard to guess.

Known shapes are assignments to a credential name (`assign`), cloud access key
ids (`access`) and long hexadecimal strings (`hex`). Beyond them, every value
that follows a credential word is priced by the cheapest way to guess it: it is
cut into common words, dates, repeated characters, keyboard or alphabet runs and
characters tried one by one, and the cut with the fewest guesses in total, found
by dynamic programming, gives its cost. Costly values are reported as `guess`.

Rules: a null text counts as empty and has no spans. Spans are in code points,
end exclusive, ordered by start, then assign, access, hex, guess. Repeated rows
are scanned alike; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import math
import operator
import re
from bisect import bisect_right
from collections.abc import Callable
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchwise.llm.batches import map_batches

KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: A credential word and a separator before a value. The value is not part of the match, as it may be a credential word too.
CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|private)[_ -]?key|login|bearer)"""
    r"""["']?(?:\x20*[:=]\x20*|\x20+is\x20+|\x20+)["']?(?=[^\s"',;<>]{6})""",
    re.IGNORECASE | re.ASCII,
)
#: Between a credential word and its value there is more than words in a sentence.
_ASSIGNED = re.compile(r"""[:="']""")
#: An address without a login or parameters.
_ADDRESS = re.compile(r"(?:[a-z][a-z0-9+.-]*://|www\.)[^@?=]*", re.IGNORECASE | re.ASCII)
_KINDS_OF_CHARACTER = [re.compile(pattern) for pattern in (r"[^\W\d_A-Z]", r"[A-Z]", r"\d", r"[\W_]")]
_VALUE = re.compile(r"""[^\s"',;<>]+""", re.ASCII)
_HINTS = ("pass", "pwd", "secret", "token", "credential", "key", "login", "bearer")

#: Values that take fewer guesses than ten to this power are words or placeholders.
HARD = 10.0
#: Size of the word list.
WORDS = 20_000

RUNS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
_DATE = re.compile(r"(?:19|20)\d\d|\d{1,2}[-/.]?\d{1,2}[-/.]?(?:19|20)\d\d|(?:19|20)\d\d[-/.]?\d{1,2}[-/.]?\d{1,2}")
_SWAPS = str.maketrans("013457@$!", "oleastasi")
_NEIGHBOURS = {pair for row in RUNS for line in (row, row[::-1]) for pair in zip(line, line[1:])}
#: Longest word that is looked up.
LONGEST_WORD = 24
#: Repeats and runs are tried from this many first characters of their stretch. A later start is never
#: cheaper: only a word can lead into a stretch, and after two more words one long run costs less.
STARTS = 3 * LONGEST_WORD


class Span(NamedTuple):
    """A found secret; `value` is where the part to hide begins."""

    kind: str
    start: int
    end: int
    value: int


def _single(char: str) -> float:
    """Guesses (as a power of ten) for one character on its own."""
    return math.log10(10 if char.isdigit() else 26 if char.isalpha() else 33)


def _stretches(value: str, joined: Callable[[str, str], bool]) -> list[tuple[int, int]]:
    """For each position, start and end of the stretch around it in which all neighbours are joined."""
    cuts = [0, *(i for i in range(1, len(value)) if not joined(value[i - 1], value[i])), len(value)]
    return [part for part in zip(cuts, cuts[1:]) for _ in range(*part)]


def guess_cost(value: str, ranks: dict[str, int], enough: float = math.inf) -> float:
    """The fewest guesses for `value`, as a power of ten, over all ways to cut it into known parts.

    Costs of `enough` and more are not told apart. The time grows linearly with the value.
    """
    lower = value.lower() if len(value.lower()) == len(value) else value
    plain = lower.translate(_SWAPS)
    repeats = _stretches(value, operator.eq)
    runs = _stretches(lower, lambda a, b: (a, b) in _NEIGHBOURS)
    best = [0.0] + [math.inf] * len(value)
    for i, char in enumerate(value):
        cost = best[i]
        if cost >= enough:
            continue
        best[i + 1] = min(best[i + 1], cost + _single(char))
        first, last = repeats[i]
        if i - first < STARTS:
            for end in range(i + 3, last + 1):
                best[end] = min(best[end], cost + _single(char) + math.log10(end - i))
        first, last = runs[i]
        if i - first < STARTS:
            for end in range(i + 3, last + 1):
                best[end] = min(best[end], cost + math.log10(2 * sum(map(len, RUNS)) * (end - i)))
        for end in range(i + 4, min(i + 10, len(value)) + 1):
            if char.isdigit() and _DATE.fullmatch(value, i, end):
                best[end] = min(best[end], cost + math.log10(365 * 100))
        for end in range(i + 3, min(i + LONGEST_WORD, len(value)) + 1):
            rank = ranks.get(lower[i:end]) or ranks.get(plain[i:end])
            if rank:
                # Twice the guesses for capitals, twice for letters written as digits or signs.
                twists = (value[i:end] != lower[i:end]) + (lower[i:end] not in ranks)
                best[end] = min(best[end], cost + math.log10(rank + 1) + twists * math.log10(2) + math.log10(2))
    return best[-1]


def _plausible(context: str, value: str) -> bool:
    """Whether a value may be a credential at all.

    What merely follows a credential word in a sentence is mostly another word, so it
    must mix three of small letters, capitals, digits and signs.
    """
    if _ADDRESS.fullmatch(value):
        return False
    return bool(_ASSIGNED.search(context)) or sum(bool(kind.search(value)) for kind in _KINDS_OF_CHARACTER) >= 3


def find_secrets(text: str | None, ranks: dict[str, int], hard: float = HARD) -> list[Span]:
    """All spans of one text in order."""
    text, spans = text or "", []
    lower = text.lower()
    if any(hint in lower for hint in _HINTS):
        for match in ASSIGN.finditer(text):
            if len(match[2]) >= 6:
                spans.append(Span("assign", match.start(), match.end(), match.start(2)))
        known, stop, end, covered = list(spans), 0, 0, 0
        for match in CONTEXT.finditer(text):
            start = match.end()
            if start >= stop:
                stop = _VALUE.match(text, start).end()
                end = start + len(text[start:stop].rstrip("."))
            # A value that was found already, or lies in one that was, is not priced again.
            at = bisect_right(known, start, key=lambda span: span.value) - 1
            if end <= covered or at >= 0 and (known[at].value == start or known[at].end >= end):
                continue
            if _plausible(match[0], text[start:end]) and guess_cost(text[start:end], ranks, hard) >= hard:
                spans.append(Span("guess", start, end, start))
                covered = end
    if "AKIA" in text:
        spans += [Span("access", *match.span(), match.start()) for match in ACCESS.finditer(text)]
    spans += [Span("hex", *match.span(), match.start()) for match in HEX.finditer(text)]
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def redact(text: str | None, spans: list[Span], mark: str = "[REDACTED]") -> str | None:
    """The text with every secret value replaced by `mark`; overlapping ones by a single mark."""
    parts, at = [], 0
    for start, end in sorted((span.value, span.end) for span in spans):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def word_ranks(docs: DataFrame, text_col: str = "text", words: int = WORDS) -> dict[str, int]:
    """The most frequent words of all documents, ranked from 1."""
    texts = docs.select(F.col(text_col).alias("text"))
    found = texts.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).filter("length(word) >= 3")
    counts = found.groupBy("word").agg((-F.count("*")).alias("place"))
    # A task merges the best of all parts, so that the driver gets a single list however many parts there are.
    top = counts.orderBy("place", "word").limit(words).agg(F.sort_array(F.collect_list(F.struct("place", "word"))).alias("all"))
    return {entry.word: rank for rank, entry in enumerate(top.first()["all"], 1)}


def spans_text(spans: list[Span]) -> str:
    """The spans as kind:start:end, comma-joined."""
    return ",".join(f"{span.kind}:{span.start}:{span.end}" for span in spans)


def scan_secrets(docs: DataFrame, ranks: dict[str, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: numbers of each known shape, a digest of their spans, and all spans."""

    def start():
        def work(batch):
            columns: list[list] = [[] for _ in range(6)]
            for text in batch.column(1):
                spans = find_secrets(text.as_py(), ranks)
                base = [span for span in spans if span.kind != "guess"]
                row = [sum(span.kind == kind for span in base) for kind in KINDS]
                row[3:] = [len(spans) - len(base), hashlib.sha256(spans_text(base).encode()).hexdigest(), spans_text(spans)]
                for column, value in zip(columns, row, strict=True):
                    column.append(value)
            yield [batch.column(0), *columns]

        return work

    schema = {
        "doc_id": "long",
        "n_assign": "long",
        "n_access": "long",
        "n_hex": "long",
        "n_guess": "long",
        "base_sha256": "string",
        "spans": "string",
    }
    return map_batches(docs.select(F.col(id_col).cast("long"), F.col(text_col)), schema, start)


def redacted(text: Column | str, ranks: dict[str, int]) -> Column:
    """The text without its secret values, as a column expression."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([redact(text, find_secrets(text, ranks)) for text in texts], dtype=object)

    return clean(text)
