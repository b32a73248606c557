"""SentencePiece encoding that keeps track of where every piece came from.

The model's own normalisation is replayed first: from each position the longest
entry of its compiled character map is replaced, and every byte of the result
remembers the source byte it stands for. The pieces then cover the normalised
text from left to right, which gives each of them a span in the original text.

Encoding is done once per distinct word. Pieces never reach from a word into the
space after it, so the pieces are those of the whole text.

Rules: a null text counts as empty and has no pieces. Repeated rows are encoded
alike; an empty table gives an empty result. Only BPE models that keep white
space as it is are accepted; others are refused with a ValueError.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Callable

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from patchwise.llm.batches import map_batches

SPACE = "▁"
#: Words remembered per task; the memory is emptied when it is full.
REMEMBERED = 500_000


class CharacterMap:
    """A model's compiled normalisation rules: a double-array trie and the replacements it points to."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if compiled else []
        self.replacements = compiled[4 + size :]

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest rule that matches at a position."""
        if not self.units:
            return None
        found, node = None, self._offset(self.units[0])
        for length, byte in enumerate(data[at:], 1):
            node ^= byte
            if node >= len(self.units) or self.units[node] & 0x800000FF != byte:
                break
            unit = self.units[node]
            node ^= self._offset(unit)
            if unit >> 8 & 1:
                begin = self.units[node] & 0x7FFFFFFF
                found = length, self.replacements[begin : self.replacements.index(b"\0", begin)]
        return found

    @staticmethod
    def _offset(unit: int) -> int:
        return unit >> 10 << ((unit & 0x200) >> 6)

    def normalise(self, data: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised bytes, and for each of them (and the end) the source byte it stands for."""
        if not self.units:
            return data, np.arange(len(data) + 1)
        parts, source, at = [], [], 0
        while at < len(data):
            rule = self.longest(data, at)
            if rule is None:
                lead = data[at]
                length = 1 if lead < 0xC0 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
                rule = length, data[at : at + length]
            parts.append(rule[1])
            source += [at] * len(rule[1])
            at += rule[0]
        return b"".join(parts), np.array([*source, at])


class PieceEncoder:
    """Encodes texts with one model; `encode` gives ids, `spans` their places in the source."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        if proto.trainer_spec.model_type != proto.trainer_spec.BPE or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
            raise ValueError("only BPE models with a leading space and untouched white space are supported")
        self.map = CharacterMap(rules.precompiled_charsmap)
        pieces = [piece.piece for piece in proto.pieces]
        # Bytes that each piece covers in the normalised text, where a space is one byte.
        self.widths = np.array([1 if p.type == p.BYTE else len(p.piece.replace(SPACE, " ").encode()) for p in proto.pieces])
        self.names = [str(i) for i in range(len(pieces))]
        self.by_word = not self.map.units and not any(SPACE in piece[1:] and piece.strip(SPACE) for piece in pieces)
        self.known: dict[str, bytes] = {}

    def _simple(self, text: str) -> bool:
        """Whether single spaces between words are the only white space marks."""
        return self.by_word and text != "" and not (SPACE in text or "  " in text or text[0] == " " or text[-1] == " ")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """For each text the ids that the library gives for it."""
        split = [text.split(" ") if self._simple(text) else None for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list({word for words in split if words for word in words}.difference(self.known))
        for word, ids in zip(new, self.library.encode(new, num_threads=1)):
            self.known[word] = np.array(ids, dtype=np.int32).tobytes()
        return [
            np.array(self.library.encode(text), dtype=np.int32)
            if words is None
            else np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)
            for text, words in zip(texts, split)
        ]

    def spans(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end byte of every piece in the original text."""
        normal, source = self.map.normalise(text.encode())
        # A space mark written in the text itself takes three bytes there and one in `widths`.
        if SPACE.encode() in normal:
            keep = np.ones(len(normal) + 1, bool)
            at = normal.find(SPACE.encode())
            while at >= 0:
                keep[at + 1 : at + 3] = False
                at = normal.find(SPACE.encode(), at + 3)
            source = source[keep]
        ends = np.cumsum(self.widths[ids])
        # The leading space has no source of its own.
        places = np.concatenate(([0], ends))
        places = source[np.maximum(places - 1, 0)]
        return places[:-1], places[1:]


def encode_documents(
    docs: DataFrame,
    model: bytes,
    finish: Callable[[PieceEncoder, str, np.ndarray], tuple],
    schema: dict[str, str],
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode each text and keep what `finish(encoder, text, ids)` makes of it, one row per document.

    `schema` names the columns that `finish` returns. See `pieces` and `digests`.
    """

    def start():
        encoder = PieceEncoder(model)

        def work(batch):
            texts = [text or "" for text in batch.column(1).to_pylist()]
            rows = [finish(encoder, text, ids) for text, ids in zip(texts, encoder.encode(texts))]
            yield [batch.column(0), *(list(column) for column in zip(*rows))] if rows else [[]] * (len(schema) + 1)

        return work

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_batches(rows, {"doc_id": "long", **schema}, start)


PIECES = {"ids": "array<int>", "starts": "array<int>", "ends": "array<int>"}


def pieces(encoder: PieceEncoder, text: str, ids: np.ndarray) -> tuple:
    """Ids with the source span of each piece."""
    starts, ends = encoder.spans(text, ids)
    return ids, starts.tolist(), ends.tolist()


DIGESTS = {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string", "covered_bytes": "long"}


def digests(encoder: PieceEncoder, text: str, ids: np.ndarray) -> tuple:
    """Digests of the ids and of the decoded text, and how many source bytes the pieces cover."""
    starts, ends = encoder.spans(text, ids)
    numbers = ids.tolist()
    listed = ",".join(map(encoder.names.__getitem__, numbers))
    decoded = encoder.library.decode(numbers)
    shas = (hashlib.sha256(value.encode()).hexdigest() for value in (listed, decoded))
    return len(numbers), *shas, int((ends - starts).sum())
