"""Piece encoding and decoding, against the library that the model files are made for."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from outlay.llm import queries
from outlay.llm.piece_encoding import PieceVocabulary, decoded_pieces, encoded_pieces
from tests.llm.conftest import frame


@pytest.fixture(scope="module")
def model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECES)


@pytest.fixture(scope="module")
def library(model) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model)


def expected(library: SentencePieceProcessor, text: str) -> bytes:
    return np.array(library.encode(text, add_bos=True, add_eos=True), dtype="<u4").tobytes()


def test_encoding_equals_the_library(model, library):
    known, rng = PieceVocabulary(model), random.Random(2)
    texts = [c * n for c in " a▁\n-=0é" for n in (*range(1, 60), 400)]
    signs = "aeinrst  \n\t▁éß日本\x00😀🏽.,-=(){}<>0123ABC​　�"
    texts += ["".join(rng.choices(signs, k=rng.randint(0, 40))) for _ in range(5000)]
    texts += ["ab" * 30_000, "日本語" * 10_000]
    for text in texts:
        assert known.encode(text) == expected(library, text)


def test_decoding_equals_the_library_for_any_ids(model, library):
    known, rng = PieceVocabulary(model), random.Random(3)
    size = library.get_piece_size()
    for _ in range(5000):
        # Bytes that are no UTF-8, spaces and special ids turn up often.
        ids = [rng.choice([rng.randrange(size), rng.randrange(259), 28705, 259]) for _ in range(rng.randint(0, 12))]
        assert known.decode(np.array(ids, dtype="<u4").tobytes()) == library.decode(ids)


def test_odd_documents(spark, model, library, odd_texts):
    docs = frame(spark, odd_texts).withColumnRenamed("source", "ids")
    docs = docs.union(docs.where("doc_id = 5")).union(docs.where("doc_id = 5").selectExpr("null", "text", "lang", "ids", "n_chars"))
    found = decoded_pieces(encoded_pieces(docs, model), model).collect()
    assert len(found) == len(odd_texts) + 2
    for r in found:
        text = odd_texts[5 if r.doc_id is None else r.doc_id] or ""
        assert (r.ids, r.text) == (expected(library, text), text)
    assert encoded_pieces(docs.limit(0), model).collect() == []
    assert decoded_pieces(spark.createDataFrame([(1, None)], "doc_id long, ids binary"), model).first().text is None


def test_query_returns_digests_of_every_document(spark, data_dir, library):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()}
    found = queries.piece_round_trip(spark, f"{data_dir}/sf0.001").collect()
    assert len(found) == len(texts)
    for r in found:
        ids = library.encode(texts[r.doc_id] or "", add_bos=True, add_eos=True)
        digests = [hashlib.sha256(x).hexdigest() for x in (np.array(ids, dtype="<u4").tobytes(), library.decode(ids).encode())]
        assert list(r[1:]) == [len(ids), *digests]
