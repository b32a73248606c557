"""Pack tokenised documents into as few fixed-length training sequences as possible.

Only the histogram of piece lengths matters for a good packing, and it has at
most `capacity` entries however large the corpus is. The configuration linear
program over it (how often to use each way of filling a sequence) is solved by
multiplicative weights: every round prices the lengths by how much of them is
still uncovered and finds the most valuable filling with a knapsack dynamic
program. The fillings are rounded to whole numbers; the few pieces that several
passes leave over are filled in largest first. The plan is broadcast (its size
depends on `capacity` alone) and every piece finds its place from its rank among
the pieces of its length.

Rules: a document is its token ids followed by an end id, so a null or empty text
still takes one token. Only documents longer than a sequence are cut. Repeated
rows are packed each on their own; an empty table gives an empty result.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, bisect_right

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from patchwise.llm.batches import map_batches
from patchwise.session import write_table

CAPACITY = 4096
#: Rounds of multiplicative weights, and how often what rounding leaves over is planned anew.
ROUNDS = 1000
PASSES = 4
#: Classes of nearly equal length.
CLASSES = 256
#: Groups into which the pieces of one length are dealt for ranking.
GROUPS = 64
#: Full-length pieces in a group, about.
GROUP_ROWS = 250_000
#: Words remembered per task; the memory is emptied when it is full.
REMEMBERED = 700_000

_WORD = re.compile(r"([^\W\d_]+)([.,]?)")


def _byte_letters() -> dict[int, int]:
    """Byte-level vocabularies write every byte as one printable character: itself, or the next free one from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: 256 + i for i, byte in enumerate(others)}


class WordTokenizer:
    """Token ids of whole texts, worked out once per distinct word.

    For tokenizers that drop white space: the ids of a text are those of its
    words in order. `tokenizer` is the tokenizer's JSON text.
    """

    def __init__(self, tokenizer: str):
        self.whole = Tokenizer.from_str(tokenizer)
        self.letters = _byte_letters()
        self.known: dict[bytes, bytes] = {}
        probes = ["the", "Straße", "déjà", "then,", "end.", "Élan", "x"]
        self.direct = all(self._direct(word) == self._full(word) for word in probes)

    def _full(self, text: str) -> bytes:
        return np.array(self.whole.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _direct(self, word: str) -> bytes | None:
        """Ids of a plain word straight from the vocabulary model, or None if it needs the whole tokenizer."""
        match = _WORD.fullmatch(word)
        lower = match[1].lower() if match and match[1].isalpha() else ""
        if not lower or max(lower) >= "̀":
            return None
        found = self.whole.model.tokenize(lower.encode().decode("latin-1").translate(self.letters))
        if match[2]:
            found += self.whole.model.tokenize(match[2])
        return np.array([token.id for token in found], dtype="<u4").tobytes()

    def ids(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit numbers."""
        words = (text or "").encode().split()
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            if len(self.known) > REMEMBERED:
                self.known.clear()
            for word in {*words}.difference(self.known):
                text = word.decode()
                ids = self._direct(text) if self.direct else None
                self.known[word] = self._full(text) if ids is None else ids
            return b"".join(map(self.known.__getitem__, words))


def tokenised_pieces(
    docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32."""

    def start():
        tokens = WordTokenizer(tokenizer)
        end = np.array([end_id], dtype="<u4").tobytes()

        def work(batch):
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = tokens.ids(text.as_py()) + end
                for at in range(0, len(ids), 4 * capacity):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc, at // (4 * capacity), at // 4, len(part) // 4, zlib.crc32(part)))
            yield [list(column) for column in zip(*rows)] if rows else [[]] * 5

        return work

    schema = {"doc_id": "long", "piece": "int", "start": "long", "length": "long", "ids_crc32": "long"}
    return map_batches(docs.select(F.col(id_col).cast("long"), F.col(text_col)), schema, start)


def best_filling(lengths: np.ndarray, values: np.ndarray, capacity: int) -> dict[int, int]:
    """Knapsack: the multiset of lengths that fits into `capacity` with the highest total value."""
    worth = np.full(capacity + 1, -np.inf)
    worth[lengths] = values
    best, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=np.int64)
    for room in range(1, capacity + 1):
        totals = best[room - 1 :: -1] + worth[1 : room + 1]
        take = room - 1 - int(totals[::-1].argmax())  # of equal ones the longest, as short pieces fit in later
        if totals[take] > best[room - 1]:
            best[room], choice[room] = totals[take], take + 1
        else:
            best[room] = best[room - 1]
    filling: dict[int, int] = {}
    room = capacity
    while room > 0:
        if choice[room]:
            filling[int(choice[room])] = filling.get(int(choice[room]), 0) + 1
            room -= int(choice[room])
        else:
            room -= 1
    return filling


def fractional_fillings(counts: dict[int, int], capacity: int, rounds: int) -> list[tuple[dict[int, int], float]]:
    """Fillings with how often to use each, from multiplicative weights on the configuration linear program."""
    lengths = np.array(sorted(counts))
    wanted = np.array([counts[length] for length in lengths], dtype=float)
    covered = np.zeros(len(lengths))
    used: dict[tuple, float] = {}
    for _ in range(rounds):
        # A length weighs less the more of it is covered already; longer pieces are worth their room.
        share = covered / wanted
        filling = best_filling(lengths, lengths * np.exp(-8.0 * (share - share.min())), capacity)
        at = np.searchsorted(lengths, list(filling))
        takes = np.array(list(filling.values()))
        # Go on until the scarcest length of the filling has gained an eighth of what is wanted.
        times = float((wanted[at] / takes).min()) / 8
        covered[at] += takes * times
        key = tuple(sorted(filling.items()))
        used[key] = used.get(key, 0.0) + times
    over = max(1.0, float((covered / wanted).max()))
    return [(dict(filling), times / over) for filling, times in used.items()]


class _Pieces:
    """How many pieces of each length are still to be placed."""

    def __init__(self, counts: dict[int, int]):
        self.counts = {length: n for length, n in counts.items() if n > 0}
        self.lengths = sorted(self.counts)

    def fill(self, room: int, filling: dict[int, int], times: int = 1, pieces: int | None = None) -> int:
        """Add the longest pieces that fit and are there `times` times, at most `pieces` of them; returns the room left."""
        at = bisect_right(self.lengths, room)
        while at and room and pieces != 0:
            length = self.lengths[at - 1]
            n = min(self.counts[length] // times - filling.get(length, 0), room // length)
            n = n if pieces is None else min(n, pieces)
            if n > 0:
                filling[length] = filling.get(length, 0) + n
                room -= length * n
                pieces = pieces and pieces - n
            at = min(at - 1, bisect_right(self.lengths, room))
        return room

    def take(self, filling: dict[int, int], times: int) -> None:
        for length, n in filling.items():
            self.counts[length] -= n * times
            if not self.counts[length]:
                del self.counts[length]
                del self.lengths[bisect_left(self.lengths, length)]

    def times(self, filling: dict[int, int]) -> int:
        """How many sequences can be filled alike."""
        return min(self.counts[length] // n for length, n in filling.items())


def plan_sequences(
    counts: dict[int, int], capacity: int = CAPACITY, rounds: int = ROUNDS, passes: int = PASSES
) -> tuple[list[tuple[dict[int, int], int]], int]:
    """Fillings with whole numbers of sequences that hold exactly the counted pieces, and how many the program planned.

    The program works on classes of nearly equal length, so that a class has many pieces
    even where a length has few. Its fillings are rounded down and made up of the classes'
    actual pieces, the last of each sequence being the longest that fits. Short pieces fill
    the room that is left. What rounding leaves over goes through the program again.
    """
    left = _Pieces(counts)
    plan: list[tuple[dict[int, int], int]] = []

    def use(filling: dict[int, int], times: int) -> int:
        plan.append((filling, times))
        left.take(filling, times)
        return times

    if capacity in left.counts:
        use({capacity: 1}, left.counts[capacity])
    unit, short, planned = max(1, capacity // CLASSES), capacity // 32, 0
    for again in range(passes):
        classes: dict[int, int] = {}
        for length in left.lengths[bisect_right(left.lengths, short) :]:
            classes[-(-length // unit)] = classes.get(-(-length // unit), 0) + left.counts[length]
        if not classes:
            break
        for filling, share in sorted(fractional_fillings(classes, capacity // unit, rounds), key=lambda item: -item[1]):
            times = int(share + 0.5 * (again > 0))
            while times > 0 and (own := _actual_pieces(filling, left, unit, capacity)):
                done = use(own, min(times, left.times(own)))
                times, planned = times - done, planned + done
    while left.counts:
        filling: dict[int, int] = {}
        left.fill(capacity, filling)
        use(filling, left.times(filling))
    return plan, planned


def _actual_pieces(classes: dict[int, int], left: _Pieces, unit: int, capacity: int) -> dict[int, int]:
    """Pieces for one filling by classes, or nothing if they don't fill a sequence."""
    own: dict[int, int] = {}
    room, last = capacity, min(classes)
    for size, n in sorted(classes.items(), reverse=True):
        at = bisect_right(left.lengths, size * unit)
        n -= size == last
        while n > 0:
            at -= 1
            if at < 0 or left.lengths[at] <= (size - 1) * unit:
                return {}
            length = left.lengths[at]
            own[length] = min(n, left.counts[length])
            room -= length * own[length]
            n -= own[length]
    room = left.fill(room, own, pieces=1)
    room = left.fill(room, own)
    # A poorly filled sequence is left to the last step.
    return own if room <= capacity // 256 else {}


def _places(plan: list[tuple[dict[int, int], int]], capacity: int) -> dict[str, np.ndarray]:
    """For each length and range of ranks: first sequence, pieces of that length in each, and the offset of the first."""
    rows, sequence, ranks = [], 0, {}
    for filling, times in plan:
        offset = 0
        for length, n in sorted(filling.items(), reverse=True):
            rank = ranks.get(length, 0)
            rows.append((length, rank, sequence, n, offset))
            ranks[length] = rank + n * times
            offset += length * n
        sequence += times
    rows.sort()
    columns = np.array(rows, dtype=np.int64).reshape(-1, 5).T
    return dict(zip(("length", "rank", "sequence", "each", "offset"), columns))


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to written pieces (see `tokenised_pieces`)."""
    # Cut documents give full pieces, which may be most of the corpus, so their groups grow in number with the table.
    full_groups = max(GROUPS, pieces.count() // GROUP_ROWS)
    groups = F.when(F.col("length") == capacity, full_groups).otherwise(GROUPS)
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), groups))
    sizes = dealt.groupBy("length", "_group").agg(F.count("*").alias("_n"))
    table = np.zeros(capacity * GROUPS + full_groups, dtype=np.int64)
    for row in sizes.collect():  # at most one row per entry of the table
        table[row["length"] * GROUPS + row["_group"]] = row["_n"]
    before = np.concatenate((np.zeros(1, np.int64), np.cumsum(table)))
    starts = before[np.arange(capacity + 1) * GROUPS]
    totals = np.diff(starts, append=before[-1])
    counts = {length: int(n) for length, n in enumerate(totals) if n}
    places = _places(plan_sequences(counts, capacity)[0], capacity)
    keys = places["length"] << 40 | places["rank"]
    shared = pieces.sparkSession.sparkContext.broadcast((before, starts, places, keys))
    in_order = W.partitionBy("length", "_group").orderBy("doc_id", "piece", "ids_crc32", "start")
    ranked = dealt.withColumn("_rank", F.row_number().over(in_order) - 1)

    def start():
        before, starts, places, keys = shared.value

        def work(batch):
            length, group, rank = (batch.column(name).to_numpy() for name in ("length", "_group", "_rank"))
            rank = rank + before[length * GROUPS + group] - starts[length]
            at = np.searchsorted(keys, length << 40 | rank, side="right") - 1
            nth = rank - places["rank"][at]
            each = places["each"][at]
            yield [*batch.columns[:5], places["sequence"][at] + nth // each, places["offset"][at] + length * (nth % each)]

        return work

    schema = {"doc_id": "long", "piece": "int", "start": "long", "length": "long", "ids_crc32": "long"}
    columns = [*schema, "_group", "_rank"]
    return map_batches(ranked.select(*columns), schema | {"sequence_id": "long", "offset": "long"}, start)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, **columns: str) -> DataFrame:
    """Tokenise, cut and pack whole documents: one row per piece with its place."""
    return pack_pieces(write_table(tokenised_pieces(docs, tokenizer, capacity=capacity, **columns), "token-pieces"), capacity)
