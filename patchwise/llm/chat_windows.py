"""Format conversations as training windows within a token budget.

Turns are never cut. Running totals of turn tokens decide where a window ends:
the next turn opens a new window when it no longer fits. Each window starts with
the conversation's system turn and as many of the latest turns as the history
budget allows; both are context only. Assistant texts that are new in a window
are its targets, so every assistant text is a target exactly once.

Every turn is written as <|role|>, a line break, the text and <|end|>. Control
strings inside texts get a backslash after their first character, which
`unescape` takes out again.

Rules: a null text counts as empty, a null role as an empty role. Rows are taken
in the order of turn, role and text, and repeated rows are turns of their own. A
turn that alone exceeds the budget gets a window of its own, marked over_budget.
An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from patchwise.llm.batches import map_rows

BUDGET = 2048
HISTORY = 512

_CONTROL = r"(?=\||/?s>|/?INST\])"
_TO_ESCAPE = re.compile(r"([<\[])(\\*)" + _CONTROL)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _CONTROL)
_TURN = re.compile(r"<\|([^|]*)\|>\n(.*?)<\|end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """Break control strings apart so that no text can end its turn or open another."""
    return _TO_ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """The text before `escape`."""
    return _ESCAPED.sub(r"\1\2", text)


class Turn(NamedTuple):
    role: str
    text: str
    head: str
    body: str
    tokens: int


def _turn(role: str | None, text: str | None, tokenizer: Tokenizer) -> Turn:
    head, body = f"<|{quote(role or '', safe='')}|>\n", escape(text or "")
    tokens = len(tokenizer.encode(f"{head}{body}<|end|>\n", add_special_tokens=False).ids)
    return Turn(role or "", text or "", head, body, tokens)


def _render(context: list[Turn], new: list[Turn], budget: int) -> tuple:
    """Text, loss span starts and ends (code points), number of context turns, tokens, over_budget."""
    parts, at, starts, ends = [], 0, [], []
    for i, turn in enumerate([*context, *new]):
        if i >= len(context) and turn.role == "assistant":
            starts.append(at + len(turn.head))
            ends.append(at + len(turn.head) + len(turn.body))
        parts.append(f"{turn.head}{turn.body}<|end|>\n")
        at += len(parts[-1])
    tokens = sum(turn.tokens for turn in [*context, *new])
    return "".join(parts), starts, ends, len(context), tokens, tokens > budget


def windows(turns: Iterator[Turn], budget: int, history: int) -> Iterator[tuple]:
    """The windows of one conversation; holds no more turns than fit into one window."""
    system: list[Turn] = []
    context: list[Turn] = []
    new: list[Turn] = []
    total = 0
    for i, turn in enumerate(turns):
        if new and total + turn.tokens > budget:
            yield _render(context, new, budget)
            # The latest turns that fit into the history budget and leave room for the next turn.
            spare = budget - turn.tokens - sum(t.tokens for t in system)
            recent: list[Turn] = []
            used = 0
            for old in reversed([t for t in [*context[len(system) :], *new] if t not in system]):
                used += old.tokens
                if used > min(history, spare):
                    break
                recent.insert(0, old)
            context = [*(system if spare >= 0 else []), *recent]
            new, total = [], sum(t.tokens for t in context)
        if i == 0 and turn.role == "system":
            system = [turn]
        new.append(turn)
        total += turn.tokens
    if new:
        yield _render(context, new, budget)


def format_conversations(turns: DataFrame, tokenizer: str, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """One row per window of (conv_id, turn, role, text) rows; `tokenizer` is a tokenizer's JSON text.

    A conversation is read as a stream of sorted turns, so a very long one needs no
    more memory than a short one.
    """

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        count = Tokenizer.from_str(tokenizer)
        for conversation, own in groupby(rows, key=lambda row: row[0]):
            made = windows((_turn(role, text, count) for _, _, role, text in own), budget, history)
            for number, window in enumerate(made):
                yield conversation, number, *window

    columns = ["conv_id", "turn", "role", "text"]
    ordered = turns.select(F.col("conv_id").cast("long"), *columns[1:]).repartition("conv_id").sortWithinPartitions(*columns)
    schema = {
        "conv_id": "long",
        "window": "long",
        "formatted": "string",
        "loss_starts": "array<int>",
        "loss_ends": "array<int>",
        "n_context": "int",
        "n_tokens": "long",
        "over_budget": "boolean",
    }
    return map_rows(ordered, schema, work, size=100)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn in a formatted window."""
    return [(unquote(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What can be read back from formatted windows, one row per conversation.

    Context turns are skipped, so the digests cover every turn once: turns_sha256 is
    over role, line break, text, line break of each turn, and loss_sha256 over all
    target texts with nothing between. Comparing them with the source proves that
    formatting lost nothing.
    """

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conversation, own in groupby(rows, key=lambda row: row[0]):
            turns, loss, n_turns, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for _, _, formatted, starts, ends, n_context in own:
                for role, text in read_turns(formatted)[n_context:]:
                    turns.update(f"{role}\n{text}\n".encode())
                    n_turns += 1
                for start, end in zip(starts, ends):
                    target = unescape(formatted[start:end])
                    loss.update(target.encode())
                    loss_chars += len(target)
                chars += len(formatted)
            yield conversation, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

    columns = ["conv_id", "window", "formatted", "loss_starts", "loss_ends", "n_context"]
    ordered = windows.select(*columns).repartition("conv_id").sortWithinPartitions("conv_id", "window")
    schema = {
        "conv_id": "long",
        "n_turns": "long",
        "turns_sha256": "string",
        "loss_chars": "long",
        "loss_sha256": "string",
        "formatted_chars": "long",
    }
    return map_rows(ordered, schema, work)
