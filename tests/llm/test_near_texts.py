"""Near-duplicate documents against a comparison of all pairs; components against union-find."""

from __future__ import annotations

import random

import pytest

from ledgerlight.llm.graph import components
from ledgerlight.llm.near_texts import near_duplicates


def roots(ids, links):
    parent = {i: i for i in ids}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {i: find(i) for i in ids}


def test_components(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    links += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)] + links[:5]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = roots({i for link in links for i in link}, links)
    assert got == {i: r for i, r in want.items() if i in got} and all(want[i] == i for i in want if i not in got)
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def shingles(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_matches_all_pairs(spark, monkeypatch):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(900)]
    passage = " ".join(rng.choices(vocabulary, k=60))
    texts = []
    for _ in range(25):  # near copies that differ in a few words, some just below the threshold
        base = rng.choices(vocabulary, k=rng.choice([30, 120, 400]))
        for changes in (0, 0, 1, 1, 2, 3, 4, 6):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    texts += [passage + " " + " ".join(rng.choices(vocabulary, k=50)) for _ in range(60)]
    texts += [None, "", " \n\t", "one", "ONE", "one two", "One Two", "é one", passage * 200]
    rows = [(i * 3, t, "c") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:2], "doc_id long, text string, component_id string")
    monkeypatch.setattr("ledgerlight.llm.near_texts.NODE", 20)           # so that nodes branch and blocks split
    monkeypatch.setattr("ledgerlight.llm.near_texts.BLOCK_SHINGLES", 900)

    sets = {i: shingles(t) for i, t, _ in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = roots(sets, links)
    got = near_duplicates(docs).collect()
    assert len(got) == len(rows) + 2
    for r in got:
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), want[r.doc_id], want[r.doc_id] == r.doc_id)


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
