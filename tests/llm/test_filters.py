"""URL rules, source mixing, language and quality on small made-up rows."""

from __future__ import annotations

import random

import pytest

from ledgerlight.llm import language_id, mixing, quality, url_filter


def test_url_rules(spark):
    want = {
        "http://A.Example.NET/en/x?q": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://m.casino-win.example.org/en/": ("m.casino-win.example.org", "/en/", None, "block"),
        "no address": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
    }
    rows = [(i, u, "x") for i, u in enumerate([*want, None])]
    got = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, host string")).collect()
    assert len(got) == len(rows)
    assert all((r.host, r.path, r.rule, r.verdict) == want[rows[r.page_id][1]] for r in got)


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (i % 9), "abc"[i % 3] if i % 4 else None) for i in range(300)] + [(900, None, "a"), (901, "", "z")]
    got = mixing.mixing_plan(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(got) == len(rows) and all(0 <= r.taken <= 2 * r.size for r in got)
    targets = {r.source: r.target for r in got}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r.size for r in got))
    for source, target in targets.items():
        assert abs(sum(r.taken for r in got if r.source == source) - target) <= 1


def test_language_and_quality_of_unseen_texts(spark):
    rng = random.Random(1)
    stock = {"en": "the and with that this have from they", "de": "der und nicht das ist ein mit auf"}
    rows = [(i, " ".join(rng.choices(stock[lang].split(), k=30)), lang) for i in range(200) for lang in [("en", "de")[i % 2]]]
    docs = spark.createDataFrame(rows + [(900, None, None), (901, "12 !", "en")], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_id.identify(docs, language_id.train(docs.where("doc_id < 100"))).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows)
    assert found[900].lang_pred == found[901].lang_pred == "und"
    labels = docs.where("doc_id < 100").selectExpr("doc_id", "cast(lang = 'en' as int) quality")
    scored = {r.doc_id: r for r in quality.score_quality(docs, quality.train(docs, labels)).collect()}
    assert all(scored[i].predicted == (lang == "en") for i, _, lang in rows) and 0 <= scored[900].score <= 1
