"""SentencePiece encoding by a prefix table, and decoding.

A merge-type model encodes a text the same way whatever follows, up to the last token of
each prefix: for every prefix there is exactly one token that its encoding ends with. The
table stores that token for each position. An automaton finds all pieces that end at a
position; the right one is the piece that is compatible with the last token of the prefix
before it, that is, the pair isn't merged or split otherwise when encoded alone. The ids
are then read off the table backwards.

No piece has a word mark after another character, so words are encoded apart, and frequent
ones once for each Python worker.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

MARK = "▁"
SPACED = re.compile(" +[^ ]*")
WORD = re.compile(f"{MARK}+[^{MARK}]*")
KEPT_WORDS = 400_000
KEPT_PAIRS = 1_000_000
LONGEST_KEPT = 64
NEVER = -math.inf


class PieceEncoder(dict):
    """Encoded words by their text: little-endian 32-bit ids, worked out when first asked."""

    def __init__(self, model: bytes):
        super().__init__()
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.library.get_piece_size())
        special = {i for i in ids if self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i)}
        self.ids = {self.library.id_to_piece(i): i for i in ids if i not in special}
        self.score = {piece: self.library.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(re.search(f"[^{MARK}]{MARK}", piece) for piece in self.ids):
            raise ValueError("the model has pieces that span words")
        if self.library.normalize("a  b ") != f"{MARK}a{MARK}{MARK}b{MARK}":
            raise ValueError("the model drops spaces or doesn't start a text with one")
        self.older: dict[str, bytes] = {}
        self.histories: dict[str, list[tuple[float, str, str]]] = {}
        self.pairs = 0
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, (piece, len(piece), {}))
        self.automaton.make_automaton()

    def encode(self, text: str) -> bytes:
        """All ids of a text, without an end id."""
        return b"".join(map(self.__getitem__, SPACED.findall(" " + text.replace(MARK, " ")))) if text else b""

    def __missing__(self, word: str) -> bytes:
        if (ids := self.older.get(word)) is None:
            normal = self.library.normalize(word[1:]) or MARK
            ids = array("i", [x for part in WORD.findall(normal) for x in self._word(part)]).tobytes()
        if len(word) <= LONGEST_KEPT:
            if len(self) >= KEPT_WORDS:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def _word(self, word: str) -> list[int]:
        last: list[str] = [""] * (len(word) + 1)
        for end, (piece, size, known) in self.automaton.iter(word):
            end += 1
            if not last[end]:
                before = last[end - size]
                if (fits := known.get(before)) is None:
                    fits = known[before] = self.compatible(before, piece)
                    self._count_pair()
                if fits:
                    last[end] = piece
        ids, end = [], len(word)
        while end:
            if piece := last[end]:
                ids.append(self.ids[piece])
            else:
                ids += [self.bytes[b] for b in reversed(word[end - 1].encode())]
            end -= len(piece) or 1
        return ids[::-1]

    def _count_pair(self) -> None:
        """Forget all tested pairs once there are too many."""
        self.pairs += 1
        if self.pairs > KEPT_PAIRS:
            self.pairs = 0
            for _, _, known in self.automaton.values():
                known.clear()

    def compatible(self, before: str, piece: str) -> bool:
        """Whether `piece` stays whole and apart right after `before` ("" at the start of a
        word or after a character that no piece holds).

        Both sides merge on their own until a merge across their border is the best one.
        """
        right = self._history(piece)
        left = self._history(before) if before else [(NEVER, "", "")]
        if not left or not right:
            return False
        i = j = 0
        while True:
            (left_score, _, edge), (right_score, start, _) = left[i], right[j]
            across = self.score.get(edge + start, NEVER) if before else NEVER
            if across > left_score and across >= right_score:
                return False
            if left_score == right_score == NEVER:
                return True
            if left_score >= right_score:
                i += 1
            else:
                j += 1

    def _history(self, piece: str) -> list[tuple[float, str, str]]:
        """How a piece forms when encoded alone, by merging the best-scored pair, leftmost
        first: the score of each next merge, and the first and last part before it. Empty if
        it doesn't become whole."""
        if piece not in self.histories:
            parts, steps = list(piece), []
            while not steps or steps[-1][0] > NEVER:
                score, k = max(((self.score.get(a + b, NEVER), -k) for k, (a, b) in enumerate(zip(parts, parts[1:]))),
                               default=(NEVER, 0))
                steps.append((score, parts[0], parts[-1]))
                if score > NEVER:
                    parts[-k:2 - k] = [parts[-k] + parts[1 - k]]
            self.histories[piece] = steps if len(parts) == 1 else []
        return self.histories[piece]


@lru_cache(maxsize=1)
def encoder(model: bytes) -> PieceEncoder:
    """One encoder for each Python worker."""
    return PieceEncoder(model)


def _encoding(model: bytes, end: bool):
    """Arrow batches of (doc_id, text) to (doc_id, ids)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(model)
        tail = array("i", [pieces.library.eos_id()] * end).tobytes()
        for batch in batches:
            for part in _portions(batch):
                ids = [pieces.encode(x or "") + tail for x in part.column(1).to_pylist()]
                bounds = np.cumsum([0] + [len(x) // 4 for x in ids], dtype=np.int32)
                values = pa.array(np.frombuffer(b"".join(ids), dtype=np.int32))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(bounds, values)],
                                                 ["doc_id", "ids"])
    return run


def _decoding(model: bytes):
    """Arrow batches of (doc_id, ids) to (doc_id, ids, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = encoder(model).library
        for batch in batches:
            for part in _portions(batch):
                texts = [library.decode(x.values.to_numpy().tolist()) if x.is_valid else "" for x in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())],
                                                 ["doc_id", "ids", "text"])
    return run


def encode_documents(docs: DataFrame, model: bytes, end: bool = True) -> DataFrame:
    """(doc_id, ids) of every whole text, as the sentencepiece library encodes it.

    `model` is the content of a merge-type model file; with `end` its end id is appended.
    Null texts count as empty. One row per row of `docs`, whose other columns are not read.
    """
    return docs.select("doc_id", "text").mapInArrow(_encoding(model, end), "doc_id long, ids array<int>")


def decode_documents(tokens: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, ids, text) from (doc_id, ids): the text that the library decodes them to.

    Null ids decode to an empty text.
    """
    return tokens.select("doc_id", "ids").mapInArrow(_decoding(model), "doc_id long, ids array<int>, text string")


def encode_and_decode(docs: DataFrame, model: bytes) -> DataFrame:
    """What `decode_documents` returns for the encoded documents, by one Python worker for each
    task, so that a machine holds half as many encoders."""
    encode, decode = _encoding(model, True), _decoding(model)
    return docs.select("doc_id", "text").mapInArrow(lambda batches: decode(encode(batches)),
                                                    "doc_id long, ids array<int>, text string")


def _portions(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Short runs of a batch's rows, which bound the Python objects alive at once."""
    for first in range(0, len(batch), rows):
        yield batch.slice(first, rows)
