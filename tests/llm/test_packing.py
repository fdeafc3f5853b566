"""Packed sequences give back every document's ids, and words encoded one by one equal whole texts."""

from __future__ import annotations

import random
import zlib

from hypothesis import given, settings
from hypothesis import strategies as st
import numpy as np
from tokenizers import Tokenizer

from ledgerlight.llm import packing

RULES = packing.tokenizer_rules()
TOKENIZER = Tokenizer.from_str(RULES)
TOKENIZER.encode_special_tokens = True
ENCODE = packing.text_encoder(RULES)


def ids(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from(" \t\n\x0b\x1c\x85́Σσ'sA<|>"))))
def test_words_encode_like_whole_texts(text):
    assert np.frombuffer(ENCODE(text), "<u4").tolist() == ids(text)


def test_every_token_lies_in_one_piece(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices(["Haus", "the", "señor's", "x1", "—"], k=rng.randrange(40))) for _ in range(200)]
    texts += [None, "", " \n", "word " * 3000, "same", "same", "a" * 5000, "<|endoftext|>"]
    rows = [(i if i != 7 else None, t, "own") for i, t in enumerate(texts)] + [(2 ** 60 + 1, "far id", "own")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, sequence_id string").repartition(7)
    packed = packing.pack_documents(docs, RULES, length=64).cache()

    line = {}
    for stretch in packed.collect():
        tokens = np.frombuffer(stretch.ids, "<u4")
        assert len(tokens) == stretch.length <= 64 - stretch.offset
        for p in stretch.pieces:
            part = tokens[p.offset - stretch.offset:p.offset - stretch.offset + p.length]
            assert len(part) == p.length > 0 and zlib.crc32(part.tobytes()) == p.ids_crc32
            line[stretch.sequence_id * 64 + p.offset] = (p.doc_id, p.start, p.doc_tokens, part.tolist())
    place, whole, found = 0, [], []
    for at, (doc_id, start, total, part) in sorted(line.items()):
        assert at == place and start == len(whole)
        place, whole = at + len(part), whole + part
        if len(whole) == total:
            found.append((doc_id, whole))
            whole = []
    assert not whole
    key = lambda row: (row[0] is None, row[0] or 0, row[1])
    assert sorted(found, key=key) == sorted([(i, ids(t) + [1]) for i, t, _ in rows], key=key)

    sequences = {r.sequence_id: r for r in packing.training_sequences(packed, length=64, pad_id=9).collect()}
    assert sorted(sequences) == list(range(len(sequences)))
    joined = np.concatenate([np.frombuffer(sequences[i].ids, "<u4") for i in sorted(sequences)]).tolist()
    assert joined == [t for _, (*_, part) in sorted(line.items()) for t in part] + [9] * (-place % 64)
    assert sum(r.tokens for r in sequences.values()) == place


def test_no_documents(spark):
    packed = packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), RULES)
    assert packed.count() == 0 and packing.training_sequences(packed).count() == 0
