"""Encoding texts with a SentencePiece BPE model, and decoding them again.

A BPE model joins neighbouring pieces, the best score first, until nothing can be
joined. Replaying the joins over a whole text is slow, so the encoder looks for
their result instead. From each place it takes the longest piece that starts there
(all pieces are found at once by an Aho-Corasick automaton), provided it is
compatible with the piece before: joining the characters of both afresh must give
these two pieces again. If no piece fits, it goes back one piece, takes a shorter
one, and marks the place as failed in a bitfield, so no place fails twice. A
sequence whose neighbours are all compatible is the only one that the joins can
end in, so the ids are exactly those of the SentencePiece library.

Texts are cut where no piece of the model reaches across, at words at least. The
parts are encoded on their own and remembered while a worker runs. Characters
without a piece become the ids of their bytes.

Models with byte fallback whose pieces stay within words and that don't change
texts beforehand are supported; others raise ``ValueError``.

Defined results: a NULL text is an empty one, whose ids are the begin and end ids
alone. Rows are neither dropped nor merged, and columns keep their names and
values; a column named like the new one is replaced.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tablehealth.functions.exprs import quote
from tablehealth.llm.textarrays import bound_batches

SPACE = "▁"
#: Parts of a text that no piece joins, finest first: runs of Latin letters and runs
#: of anything else, each with the spaces before it, or whole words.
PARTS = (
    f"{SPACE}*[A-Za-zÀ-ɏ]+|{SPACE}*[^{SPACE}A-Za-zÀ-ɏ\\n]+|{SPACE}+|\\n",
    f"{SPACE}*[^{SPACE}]+|{SPACE}+",
)
#: A worker remembers this many parts, and as many that it learnt before them.
REMEMBERED = 400_000
#: Longer parts hardly repeat.
LONGEST_REMEMBERED = 40


class PieceEncoder:
    """Ids of texts under one model, given as the bytes of its file."""

    def __init__(self, model: bytes) -> None:
        self.library = SentencePieceProcessor(model_proto=model)
        ids = range(self.library.vocab_size())
        special = {i for i in ids if self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i)}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        pieces = {self.library.id_to_piece(i): i for i in ids if i not in special}
        if not set(self.bytes) <= special or any(map(self.library.is_unused, ids)):
            raise ValueError("the model has no byte fallback, or pieces that it does not use")
        if self.library.normalize(" a  ﬁ") != f"{SPACE}{SPACE}a{SPACE}{SPACE}ﬁ":
            raise ValueError("the model changes texts before it encodes them")
        patterns = [p for p in map(re.compile, PARTS) if all(map(p.fullmatch, pieces))]
        if not patterns:
            raise ValueError("the model has pieces of several words")
        self.parts = patterns[0]
        self.score = {piece: self.library.get_score(i) for piece, i in pieces.items()}
        self.ids = {piece: (i,) for piece, i in pieces.items() if self.join(piece) == [piece]}
        self.shorter: dict[str, str] = {}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, (len(piece) - 1, piece))
            starts = (piece[:n] for n in range(len(piece) - 1, 0, -1))
            self.shorter[piece] = next((p for p in starts if p in self.ids or len(p) == 1), "")
        self.automaton.make_automaton()
        self.known: dict[str, tuple[int, ...]] = {}
        self.older = self.known
        self.fitting: dict[tuple[str, str], bool] = {}

    def join(self, text: str) -> list[str]:
        """The pieces of a short text by joining neighbours: the best score
        first, of equal ones the leftmost."""
        pieces = list(text)
        while len(pieces) > 1:
            scores = [self.score.get(a + b, -np.inf) for a, b in zip(pieces, pieces[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            pieces[at : at + 2] = [pieces[at] + pieces[at + 1]]
        return pieces

    def compatible(self, pair: tuple[str, str]) -> bool:
        """Whether two pieces stay as they are next to each other."""
        if len(self.fitting) >= REMEMBERED:
            self.fitting.clear()
        fits = self.fitting[pair] = self.join(pair[0] + pair[1]) == [*pair]
        return fits

    def pieces(self, part: str) -> list[str]:
        """The pieces of a part of a text, found by backtracking."""
        longest = list(part)  # matches come by their last place, so longer ones replace shorter ones
        for last, (back, piece) in self.automaton.iter(part):
            longest[last - back] = piece
        shorter, known = self.shorter.get, self.fitting.get
        failed = bytearray()  # a bit for each place, from the first failure on
        found: list[str] = []
        at, before, piece = 0, "", longest[0]
        while True:
            while piece:
                end = at + len(piece)
                if not failed or not failed[end >> 3] >> (end & 7) & 1:
                    fits = not before or known((before, piece))
                    if fits or (fits is None and self.compatible((before, piece))):
                        break
                piece = shorter(piece, "")
            if piece:
                found.append(piece)
                if end == len(part):
                    return found
                at, before, piece = end, piece, longest[end]
            else:
                failed = failed or bytearray(len(part) // 8 + 1)
                failed[at >> 3] |= 1 << (at & 7)
                piece = found.pop()
                at -= len(piece)
                before = found[-1] if found else ""

    def part_ids(self, part: str) -> tuple[int, ...]:
        ids = []
        for piece in [part] if part in self.ids else self.pieces(part):
            ids += self.ids.get(piece) or [self.bytes[b] for b in piece.encode()]
        return tuple(ids)

    def encode(self, text: str) -> list[int]:
        """The ids of a text between the begin and the end id."""
        parts = self.parts.findall(SPACE + text.replace(" ", SPACE)) if text else []
        new = set(parts).difference(self.known)
        for part in new:
            self.known[part] = self.older.get(part) or self.part_ids(part)
        ids = [self.library.bos_id(), *chain.from_iterable(map(self.known.__getitem__, parts)), self.library.eos_id()]
        for part in new:
            if len(part) > LONGEST_REMEMBERED:
                del self.known[part]
        if len(self.known) >= REMEMBERED:
            self.older, self.known = self.known, {}
        return ids


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> PieceEncoder:
    """One encoder for each worker and model."""
    return PieceEncoder(model)


def read_model(path: str) -> bytes:
    """The model file at ``path``, read where the session runs and sent to the workers."""
    with open(path, "rb") as file:
        return file.read()


def _rows(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of all rows of a list column, and where each row ends (and the first begins)."""
    return ids.flatten().to_numpy(), np.cumsum(np.append(0, ids.value_lengths().fill_null(0).to_numpy()))


def encode_texts(docs: DataFrame, model: bytes, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with an array column of the ids of each text, begin and end ids included."""
    bound_batches(docs.sparkSession)

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        encoder = _encoder(model)
        offsets, parts = [0], []
        for value in texts:
            found = np.array(encoder.encode(value.as_py() or ""), np.int32)
            offsets.append(offsets[-1] + len(found))
            parts.append(found)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), np.concatenate(parts or [np.zeros(0, np.int32)]))

    return docs.withColumn(ids, encoded(F.col(quote(text))))


def decode_ids(docs: DataFrame, model: bytes, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text that each array of ids stands for."""
    bound_batches(docs.sparkSession)

    @F.arrow_udf("string")
    def decoded(column: pa.Array) -> pa.Array:
        library = _encoder(model).library
        values, ends = _rows(column)
        return pa.array([library.decode(values[a:b].tolist()) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.string())

    return docs.withColumn(text, decoded(F.col(quote(ids))))


def packed_ids(ids: Column) -> Column:
    """Ids as little-endian unsigned 32-bit integers, the form in which training files keep them."""

    @F.arrow_udf("binary")
    def packed(column: pa.Array) -> pa.Array:
        values, ends = _rows(column)
        values = values.astype("<u4")
        return pa.array([values[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())

    return packed(ids)
