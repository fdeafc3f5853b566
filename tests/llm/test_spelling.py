"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

from collections import Counter
import random
import re

from ledgerlight.llm import spelling


def near(a, b):
    """One letter inserted, deleted or replaced."""
    if len(a) < len(b):
        a, b = b, a
    if a == b or len(a) - len(b) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a[same + 1:] == b[same + (len(a) == len(b)):]


def made_up_words(rng, many):
    bases = ["".join(rng.choices("abcéß", k=rng.randrange(5, 12))) for _ in range(many)]
    for base in list(bases):
        at = rng.randrange(len(base))
        bases += [base[:at] + base[at + 1:], base[:at] + rng.choice("abz") + base[at:], base[:at] + "é" + base[at + 1:]]
    return bases


def test_one_letter_apart():
    words = sorted({w for w in made_up_words(random.Random(2), 200) if len(w) in (8, 9)})
    found = {(words[a], words[b]) for a, b in zip(*map(list, spelling.one_letter_apart(words)))}
    want = {(a, b) for a in words for b in words if len(a) == 9 and near(a, b) and (len(b) == 8 or a < b)}
    assert found == want and len(want) > 100


def test_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK", 5)  # so that groups split
    rng = random.Random(4)
    words = made_up_words(rng, 120)
    texts = [" ".join(rng.choices(words, weights=[1 / (i % 97 + 1) ** 2 for i in range(len(words))], k=150)).title()
             for _ in range(60)]
    texts += [None, "", "x" * 30000, "Straße1Straße-straße straße STRAßE Ωmega", "12 %"] * 5
    texts.append("chainaa " * 5 + "chainab " * 30 + "chaimab " * 160)  # a form that has a form itself
    docs = spark.createDataFrame([(t, "own") for t in texts], "text string, word string").repartition(5)

    def lower(run):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in run)

    n = Counter(lower(run) for t in texts for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in n.items() if len(w) >= 6 and c >= 5}
    around = {w: sorted((-n[v], v) for v in n if near(w, v)) for w in n}
    form = {w: v[0][1] if v and -v[0][0] >= 5 * n[w] else None for w, v in around.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    got = {r.word: tuple(r) for r in spelling.spelling_variants(docs).collect()}
    assert got == {w: (w, form[w], root(w), n[w], len(around[w]), n.get(form[w])) for w in n}
    assert got["chainaa"][1:3] == ("chainab", "chaimab")


def test_no_documents(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
