"""Base patterns against plain regular expressions, the tagger's gradient, and masking.

All addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import re

import numpy as np
import pytest

from ledgerlight.llm import pii
from ledgerlight.llm.tagger import Tagger

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for k, kind in enumerate(pii.KINDS):
        for m in re.finditer(PLAIN[kind], text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and any(int(p) > 255 for p in m[0].split(".")):
                continue
            if kind == "card" and not (12 <= len(digits) <= 19 and pii.passes_luhn(digits)):
                continue
            if kind == "phone" and not 9 <= len(digits) <= 15:
                continue
            found.append((m.start(), m.end(), k))
    return sorted(found, key=lambda s: (s[0], s[2]))


def test_base_spans_equal_plain_patterns_on_random_text():
    rng = np.random.default_rng(4)
    alphabet = list("a1b2.@-+ ()0é%") + ["@x.yz", "+1 (216) 555-", "4111 1111 1111 1111", "1.2.3.4", "é@"]
    for _ in range(4000):
        text = "".join(rng.choice(alphabet, rng.integers(0, 40)))
        assert pii.base_spans(text) == plain_spans(text), text


@pytest.mark.parametrize("text", ["a" * 300_000, "1" * 300_000, "@" * 300_000, "+1" * 150_000, "1.1." * 75_000])
def test_long_runs_take_linear_time(text):
    pii.base_spans(text)


def test_gradient_matches_differences():
    rng = np.random.default_rng(2)
    model = Tagger.new(5, 3, 4, 0)
    model.params = [p.astype(np.float64) for p in model.params]
    x, tags = rng.integers(0, 5, (7, 3)), rng.integers(0, 3, (7, 3))
    _, slopes = model.slopes(x, tags)
    for p, slope in zip(model.params, slopes):
        place = tuple(rng.integers(0, n) for n in p.shape)
        kept = p[place]
        p[place] = kept + 1e-2
        high = model.slopes(x, tags)[0]
        p[place] = kept - 1e-2
        low = model.slopes(x, tags)[0]
        p[place] = kept
        assert slope[place] == pytest.approx((high - low) / 2e-2, abs=2e-3)


def test_finds_and_masks(spark):
    filler = "some plain words without anything of note "
    rows = [(i, f"{filler * (i % 3)}write to user{i}@mail{i % 7}.example.com or call +1 ({200 + i}) 555-{1000 + i} now. {filler}")
            for i in range(150)]
    odd = [(900, None), (901, ""), (902, filler * 3000), (903, f"{filler}call (212) 555-0187 today. {filler}"), (0, rows[0][1])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows + odd], "doc_id long, text string, spans string")
    tagger = pii.train(docs)
    got = {r.doc_id: r for r in pii.find_personal_data(docs, tagger).collect()}
    assert all(got[i].n_email == got[i].n_phone == 1 for i in range(150))
    assert [got[i].spans for i in (900, 901, 902)] == ["", "", ""]
    assert got[903].n_phone == 0 and got[903].spans.startswith("phone:")  # only the tagger knows this form
    masked = {r.doc_id: r for r in pii.mask_personal_data(docs, tagger).collect()}
    assert "write to <email> or call <phone> now" in masked[5].text and masked[5].spans == "x"
    assert masked[900].text is None and masked[902].text == odd[2][1]


def test_repeated_passage_takes_one_place_in_the_sample(spark, monkeypatch):
    texts = [f"write to user{i}@mail.example.com" for i in range(10)] + ["form 20417, all rights reserved"]
    docs = spark.createDataFrame([(t,) for t in texts + texts[-1:] * 40], "text string")
    seen, windows = [], pii.training_windows
    monkeypatch.setattr(pii, "training_windows", lambda found: seen.extend(found) or windows(found))
    assert pii.train(docs, passages=12, epochs=1) is not None
    assert sorted(seen) == sorted(texts)


def test_without_labelled_spans(spark):
    docs = spark.createDataFrame([(1, "nothing here")], "doc_id long, text string")
    assert pii.train(docs) is None
    assert pii.find_personal_data(docs, None).first().spans == ""
    assert pii.train(docs.limit(0)) is None and pii.find_personal_data(docs.limit(0), None).count() == 0
