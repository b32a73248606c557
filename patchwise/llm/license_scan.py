"""License notices in documents, found exactly and with a few typing errors.

Texts are compared as words: A-Z in lower case, letters, digits and everything
beyond ASCII, one space between. Exact phrases give the base labels. A notice may
also differ in up to `errors` characters: one of its errors + 1 parts must then
stand in the text unchanged, so a plain search for the parts finds every place
worth a look, and the regex library's bounded-error matching settles each one.

Rules: a null text counts as empty and has no words, labels or spans, and score
0. Repeated rows are scanned alike; an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchwise.llm.batches import map_batches

#: Phrases that must match word for word.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Short notices that may contain typing errors.
NOTICES = {
    "licensed under the apache license": "apache",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "licensed under cc by": "cc-by",
    "creative commons attribution": "cc-by",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "reserved",
}
ERRORS = 2

_WORD_BYTES = bytes(
    c + 32 if 0x41 <= c <= 0x5A else c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80 else 0x20 for c in range(256)
)


@dataclass(frozen=True)
class Notice:
    """One notice with its seeds and the pattern that allows errors."""

    text: str
    label: str
    seeds: tuple[tuple[int, bytes], ...]
    pattern: regex.Pattern
    errors: int


def prepare(notices: dict[str, str], errors: int) -> list[Notice]:
    """Cut each notice into errors + 1 parts, at least one of which survives `errors` changes."""
    ready = []
    for text, label in notices.items():
        cuts = [len(text) * i // (errors + 1) for i in range(errors + 2)]
        seeds = tuple((a, text[a:b].encode()) for a, b in zip(cuts, cuts[1:]))
        pattern = regex.compile(rf"(?b)\b(?:{regex.escape(text, literal_spaces=True)}){{e<={errors}}}\b")
        ready.append(Notice(text, label, seeds, pattern, errors))
    return ready


def plain_words(text: str | None) -> bytes:
    """The text's words with one space between, in UTF-8."""
    return b" ".join((text or "").encode().translate(_WORD_BYTES).split())


def find_all(data: bytes, part: bytes) -> list[int]:
    """Every place where `part` stands in `data`, overlapping ones too."""
    found, at = [], data.find(part)
    while at >= 0:
        found.append(at)
        at = data.find(part, at + 1)
    return found


def fuzzy_spans(words: bytes, notice: Notice) -> list[tuple[int, int, int]]:
    """Byte start, end and number of errors of each place where the notice stands, errors allowed."""
    reach = len(notice.text.encode()) + 2 * notice.errors
    spans: dict[tuple[int, int], int] = {}
    checked = -1
    for at in sorted(place - offset for offset, seed in notice.seeds for place in find_all(words, seed)):
        if at <= checked:
            continue
        # Word boundaries of the window are those of the text: begin and end between characters, one word further out.
        start = words.rfind(b" ", 0, max(0, at - 2 * notice.errors)) + 1
        stop = words.find(b" ", at + reach + 1)
        window = words[start : stop if stop >= 0 else len(words)].decode()
        for match in notice.pattern.finditer(window):
            begin = start + len(window[: match.start()].encode())
            spans[begin, begin + len(match[0].encode())] = sum(match.fuzzy_counts)
        checked = at + notice.errors
    return sorted((a, b, n) for (a, b), n in spans.items())


def scan_text(text: str | None, phrases: dict[str, str], notices: list[Notice]) -> tuple:
    """n_words, n_base, first_word, last_word, base_labels, labels, score, spans for one text."""
    words = plain_words(text)
    n_words = words.count(b" ") + 1 if words else 0
    padded = b" " + words + b" "
    places, base, labels, spans, score = [], set(), set(), [], 0.0
    for phrase, label in phrases.items():
        for at in find_all(padded, b" " + phrase.encode() + b" "):
            places.append(padded.count(b" ", 0, at))
            base.add(label)
    for notice in notices:
        for begin, end, errors in fuzzy_spans(words, notice):
            labels.add(notice.label)
            first = words.count(b" ", 0, begin)
            spans.append(f"{notice.label}:{first}:{first + words.count(b' ', begin, end) + 1}:{errors}")
            score = max(score, 1.0 - errors / len(notice.text))
    score = 1.0 if base else score
    first, last = min(places, default=None), max(places, default=None)
    found = (",".join(sorted(own)) for own in (base, base | labels, set(spans)))
    base_labels, all_labels, all_spans = found
    return n_words, len(places), first, last, base_labels, all_labels, score, all_spans


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    errors: int = ERRORS,
) -> DataFrame:
    """One row per document: counts and places of exact phrases, labels of both kinds, a score, and spans.

    `spans` lists label:first word:end word:errors for every place of a notice.
    """

    def start():
        ready = prepare(notices, errors)

        def work(batch):
            rows = [scan_text(text.as_py(), phrases, ready) for text in batch.column(1)]
            yield [batch.column(0), *(list(column) for column in zip(*rows))] if rows else [[]] * 9

        return work

    schema = {
        "doc_id": "long",
        "n_words": "long",
        "n_base": "long",
        "first_word": "long",
        "last_word": "long",
        "base_labels": "string",
        "labels": "string",
        "score": "double",
        "spans": "string",
    }
    return map_batches(docs.select(F.col(id_col).cast("long"), F.col(text_col)), schema, start)
