"""Piece ids against the SentencePiece library, for byte-pair and unigram models, and round trips."""

from __future__ import annotations

from dataclasses import replace
import os

import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from ledgerlight.llm.pieces import MODEL_FILE, PieceModel, decode, encode

TEXTS = ["Hello world", "  two  spaces and trailing  ", "line\nbreaks\tand tabs", "日本語のテキスト 🦙 naïve café",
         "aaaaaaaaaaaaaaaaaaaaaa bbbbbb", "<s> </s> <0x0A> <unk>", "x" * 500 + " " + "ab" * 90, "", None,
         "The quick brown fox jumps over the lazy dog. " * 500, "1234567890 3.14159 a@b.cd", "\x00\x7f�", "Hello world"]


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
def test_equals_the_library(spark, kind, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    if kind == "unigram":  # the same pieces and scores read as a unigram model
        with open(path, "rb") as file:
            proto = sentencepiece_model_pb2.ModelProto.FromString(file.read())
        proto.trainer_spec.model_type = 1
        path = str(tmp_path / "unigram.model")
        with open(path, "wb") as file:
            file.write(proto.SerializeToString())
    model, library = PieceModel.read(path), SentencePieceProcessor(model_file=path)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, word int")
    encoded = encode(docs, model)
    got = {r.doc_id: r for r in encoded.collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        ids = library.encode(text) if text else []
        if kind == "bpe":
            assert list(got[i].ids) == ids, text
        else:  # equally good paths may differ
            score = lambda found: sum(library.get_score(j) for j in found if not library.is_byte(j))
            assert score(got[i].ids) == pytest.approx(score(ids), rel=1e-6), text
        assert got[i].round_trip and got[i].n_ids == len(got[i].ids)
    back = {r.doc_id: r.text for r in decode(encoded, model).collect()}
    assert back == {i: t or "" for i, t in enumerate(TEXTS)}


def test_no_documents(spark):
    model = PieceModel.read(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    assert encode(spark.createDataFrame([], "doc_id long, text string"), model).count() == 0
