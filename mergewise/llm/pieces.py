"""Encode and decode texts with SentencePiece models of the merging (BPE) kind.

Merging joins the neighbours that form the best-scored piece, again and again.
Two facts about its results make one pass over a text enough. A row of pieces
is the result exactly when each neighbouring pair is the result for its own
characters; and every prefix of a text has a result with one last piece. So an
automaton lists the pieces that end at each character, the one that is
compatible with the last piece of the prefix before it is stored, and the whole
text's pieces are read off backwards. Memory and time grow with the text's
length, however long a word is.

No piece joins two characters that stand side by side in none of the model's
pieces, so texts are cut there into units whose ids are remembered.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mergewise.llm.arrow import map_batches, texts

SPACE = "▁"


def model_file(name: str, folder: str | None = None) -> bytes:
    """A SentencePiece model; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class PieceEncoder(dict):
    """Ids of units of text, remembered up to ``remember`` units and as many pairs of pieces."""

    def __init__(self, model: bytes, remember: int = 500_000):
        super().__init__()
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        p = self.processor
        plain = [i for i in range(p.vocab_size()) if not (p.is_unknown(i) or p.is_control(i) or p.is_byte(i) or p.is_unused(i))]
        self.pieces = {p.id_to_piece(i): array("I", [i]).tobytes() for i in plain}
        self.score = {p.id_to_piece(i): p.get_score(i) for i in plain}
        self.bytes = [array("I", [p.piece_to_id(f"<0x{b:02X}>")]).tobytes() for b in range(256)]
        self.ends = array("I", [p.bos_id()]).tobytes(), array("I", [p.eos_id()]).tobytes()
        self.automaton = ahocorasick.Automaton()
        for piece in self.pieces:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.side_by_side = {piece[k : k + 2] for piece in self.pieces for k in range(len(piece) - 1)}
        cut = "\n" if not any("\n" in piece for piece in self.pieces) else ""
        inside = any(pair[1] == SPACE != pair[0] for pair in self.side_by_side)
        self.units = re.compile("(?s).+" if inside else f"{SPACE}*[^{SPACE}{cut}]+|{SPACE}+|\n")
        self.remember = remember
        self.compatible: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging the best pair, the leftmost of equals, until none is left."""
        parts = list(text)
        while True:
            joined = [(-self.score[both], k) for k in range(len(parts) - 1) if (both := parts[k] + parts[k + 1]) in self.score]
            if not joined:
                return parts
            _, k = min(joined)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]

    def fits(self, before: str, piece: str) -> bool:
        """Whether merging leaves the two pieces as they are side by side; the answer is remembered."""
        if len(self.compatible) >= self.remember:
            self.compatible.clear()
        found = self.merged(before + piece) == ([before, piece] if before else [piece])
        self.compatible[before, piece] = found
        return found

    def last_pieces(self, unit: str) -> list[str]:
        """The last piece of the prefix of each length; empty where it ends in a character that the model lacks."""
        last, known = [""] * (len(unit) + 1), self.compatible
        for end, piece in self.automaton.iter(unit):
            if not last[end + 1]:
                before = last[end + 1 - len(piece)]
                fits = known.get((before, piece))
                if self.fits(before, piece) if fits is None else fits:
                    last[end + 1] = piece
        return last

    def __missing__(self, unit: str) -> bytes:
        if len(unit) > 1 and unit[-2:] not in self.side_by_side:
            ids = self[unit[:-1]] + self[unit[-1]] if len(unit) <= 64 else self.recover(unit)
        else:
            ids = self.recover(unit)
        if len(unit) <= 64:
            if len(self) >= self.remember:
                self.clear()
            self[unit] = ids
        return ids

    def recover(self, unit: str) -> bytes:
        """Ids of a unit, read off its last pieces from the end."""
        last, at, found = self.last_pieces(unit), len(unit), []
        while at:
            piece = last[at]
            found.append(self.pieces[piece] if piece else b"".join(map(self.bytes.__getitem__, unit[at - 1].encode())))
            at -= len(piece) or 1
        found.reverse()
        return b"".join(found)

    def encode(self, text: str) -> bytes:
        """Ids of a text between the begin and end ids, as little-endian unsigned 32-bit integers."""
        first, end = self.ends
        return first + b"".join(map(self.__getitem__, self.units.findall(self.processor.normalize(text)))) + end

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids."""
        return self.processor.decode(np.frombuffer(ids, "<u4").tolist())


@lru_cache(maxsize=1)
def encoder_of(model: bytes) -> PieceEncoder:
    """The encoder of this process, which keeps what it learned from task to task."""
    return PieceEncoder(model)


def _encode(batches: Iterator[pa.RecordBatch], model, decode: bool) -> Iterator[pa.RecordBatch]:
    encoder = encoder_of(model.value)
    for batch in batches:
        ids = [encoder.encode(t) for t in texts(batch["text"])]
        columns = {"doc_id": batch["doc_id"], "ids": pa.array(ids, pa.binary())}
        if decode:
            columns["decoded"] = pa.array(map(encoder.decode, ids), pa.string())
        yield pa.RecordBatch.from_pydict(columns)


def encode_texts(docs: DataFrame, model: bytes, decode: bool = False) -> DataFrame:
    """(``doc_id``, ``ids``) of every document, and with ``decode`` also ``decoded``, the text that its ids give.

    ``ids`` are little-endian unsigned 32-bit integers with begin and end id. A
    null text counts as empty. Repeated rows stay, other columns are left out.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, ids binary" + (", decoded string" if decode else "")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_batches(docs.select("doc_id", "text"), partial(_encode, model=shared, decode=decode), schema)


def _decode(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    encoder = encoder_of(model.value)
    for batch in batches:
        decoded = [encoder.decode(ids or b"") for ids in batch["ids"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(decoded, pa.string())], ["doc_id", "text"])


def decode_ids(encoded: DataFrame, model: bytes) -> DataFrame:
    """(``doc_id``, ``text``) from rows of ``doc_id`` and ``ids`` as ``encode_texts`` gives them; null ids give an empty text."""
    kind = encoded.schema["doc_id"].dataType.simpleString()
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    return map_batches(encoded.select("doc_id", "ids"), partial(_decode, model=shared), f"doc_id {kind}, text string")
