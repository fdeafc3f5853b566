"""The trie against plain lookups, and text scores against a direct count of the corpus."""

from __future__ import annotations

from collections import Counter
import math

import numpy as np
from pyspark.sql import functions as F
import pytest

from ledgerlight.llm.lm_score import DISCOUNT, score_texts
from ledgerlight.llm.trie import BigramTrie, MonotoneList, dequantise, quantise


@pytest.mark.parametrize("top", [50, 10_000, 2 ** 40, 2 ** 64 - 1])
def test_monotone_list_finds_and_returns_every_value(top):
    rng = np.random.default_rng(1)
    values = np.sort(rng.integers(0, top, 3000, dtype=np.uint64, endpoint=True))
    held = MonotoneList(values)
    assert (held[np.arange(3000)] == values).all()
    assert (values[held.find(values)] == values).all()
    other = np.setdiff1d(rng.integers(0, top, 3000, dtype=np.uint64, endpoint=True), values)
    assert (held.find(other) == -1).all()


def test_monotone_list_of_nothing_and_of_zeros():
    assert MonotoneList(np.zeros(0, np.uint64)).find(np.array([0, 7], np.uint64)).tolist() == [-1, -1]
    assert MonotoneList(np.zeros(3, np.uint64))[np.arange(3)].tolist() == [0, 0, 0]


def test_quantised_probabilities_stay_close():
    p = np.array([0, 1e-9, 1e-5, 0.3, 1.0])
    back = dequantise(quantise(p))
    assert back[0] == 0 and back[-1] == 1
    assert np.abs(np.log10(back[1:]) - np.log10(p[1:])).max() < 0.02


def test_trie_answers_only_for_followers_of_the_word():
    words = np.array([3, 9, 2 ** 63], np.uint64)
    trie = BigramTrie(words, np.array([5, 8, 5], np.uint32), np.array([1, 3, 2]), np.array([2, 0, 1]), 0.5)
    rest, p = trie.query(np.array([3, 4, 9, 2 ** 63], np.uint64), np.array([8, 7, 5, 5, 5, 8], np.uint32),
                         np.array([2, 1, 1, 2]))
    assert np.allclose(dequantise(rest), [0.25, 1, 1, 0.25], rtol=0.05)
    assert np.allclose(dequantise(p), [2.5 / 4, 0, 0, 0, 0.75, 0], rtol=0.05)


def test_scores_match_a_direct_count(spark):
    texts = ["The cat sat. The cat ran.", "the\tdog sat", "", None, " \n ", "unseen words here", "The cat sat.",
             "É the é " * 2000, "the cat sat"]
    rows = [(i, t, i in (5, 8)) for i, t in enumerate(texts)] + [(0, texts[0], False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, batch boolean")  # an input column may have any name
    got = score_texts(docs, F.col("batch")).collect()
    assert len(got) == len(rows)

    split = lambda t: (t or "").encode().lower().split() + [b"\n"]
    one, two, context = Counter(), Counter(), Counter()
    for _, t, held_out in rows:
        if not held_out:
            s = split(t)
            one.update(s)
            two.update(zip([b"\n"] + s, s))
            context.update([b"\n"] + s[:-1])
    n, v = sum(one.values()), len(one)
    degree = Counter(a for a, _ in two)
    for r in got:
        s = split(texts[r.doc_id])
        alone = [(one[w] + 1) / (n + v + 1) for w in s]
        assert r.base_score == pytest.approx(sum(map(math.log10, alone)))
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(s), sum(w in one for w in s), n)
        full = 0.0
        for a, w, p in zip([b"\n"] + s, s, alone):
            seen = max(two[a, w] - DISCOUNT, 0) / context[a] if context[a] else 0
            full += math.log10(seen + (DISCOUNT * degree[a] / context[a] if context[a] else 1) * p)
        assert abs(r.score - full) <= 0.02 * len(s)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert score_texts(docs, F.lit(False)).count() == 0
