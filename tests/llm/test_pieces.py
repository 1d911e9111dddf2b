"""SentencePiece encoding against the library itself."""

from __future__ import annotations

import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from mergewise.llm import pieces
from tests.llm.samples import documents, odd_texts


@pytest.fixture(scope="module")
def model() -> bytes:
    return pieces.model_file("piece_bpe_32k.model")


def expected(processor: SentencePieceProcessor, text: str | None) -> list[int]:
    return processor.encode(text or "", add_bos=True, add_eos=True)


def test_any_row_of_pieces_encodes_like_the_library(model):
    encoder, r = pieces.PieceEncoder(model, remember=5_000), random.Random(5)
    every = list(encoder.pieces)
    short = [p for p in every if len(p) < 4]
    odd = ["\n", "\0", "�", "😀", "\r\n", "x́", "    ", "\t", "<s>", "<0x0A>", "▁"]
    for k in range(8_000):
        text = "".join(r.choice(odd if r.random() < 0.1 else short if k % 2 else every) for _ in range(r.randint(1, 14)))
        text = text.replace("▁", " ") if k % 3 else text
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected(encoder.processor, text), repr(text)


def test_documents_encode_and_decode_like_the_library(spark, model):
    texts = [*odd_texts(), " " * 50_000, "ab中" * 20_000, "a" * 30_000, " leading", "trailing ", "two  spaces"]
    docs = documents(spark, texts)
    encoded = pieces.encode_texts(docs, model, decode=True)
    assert encoded.columns == ["doc_id", "ids", "decoded"]
    processor = SentencePieceProcessor(model_proto=model)
    rows = encoded.collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    for r in rows:
        ids = expected(processor, texts[r["doc_id"]])
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids
        assert r["decoded"] == processor.decode(ids)
    again = {r["doc_id"]: r["text"] for r in pieces.decode_ids(encoded, model).collect()}
    assert again == {r["doc_id"]: r["decoded"] for r in rows}


def test_empty_table(spark, model):
    assert pieces.encode_texts(documents(spark, ["x"]).where("false"), model).count() == 0
