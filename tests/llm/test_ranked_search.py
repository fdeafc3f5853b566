"""Ranked search against sums over all documents, and against SQL on the tables."""

from __future__ import annotations

import os
import random

import duckdb
import numpy as np
import pytest

from ledgerlight.llm import ranked_search
from tests.compare import assert_matches_sql
from tests.conftest import data_folder


def test_best_sums(monkeypatch):
    monkeypatch.setattr(ranked_search, "RANGE", 50)
    rng = np.random.default_rng(8)
    for case in range(200):
        documents, k = int(rng.integers(1, 700)), int(rng.integers(1, 12))
        lists, total = [], np.zeros(documents, dtype=np.int64)
        for _ in range(rng.integers(1, 9)):
            place = np.flatnonzero(rng.random(documents) < rng.choice([0.01, 0.1, 0.9]))
            if len(place):
                value = rng.integers(0, rng.choice([3, 1000]), len(place))
                lists.append((place, value))
                total[place] += value
        best, top = ranked_search.best_documents(lists, documents, k)
        want = sorted(((-s, p) for p, s in enumerate(total.tolist()) if s > 0))[:k]
        assert sorted(zip((-top).tolist(), best.tolist())) == want


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01"])
def test_matches_sql(spark, name):
    con = duckdb.connect()
    for table in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(data_folder(name), table)}.parquet')")
    got = ranked_search.benchmark_documents(spark, data_folder(name))
    assert assert_matches_sql(got, con, ranked_search.BENCHMARK_DOCUMENTS_SQL, ["item_id", "rank"]) > 0


def test_odd_rows(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choices(["alpha", "BETA", "gamma,", "ñu", "x9"], k=rng.randrange(1, 9))) for _ in range(50)]
    rows = [(i, t, 1) for i, t in enumerate(texts + [None, "", "--", "alpha " * 9000])] + [(None, "alpha", 1), (3, texts[3], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rank int").repartition(3)
    queries = spark.createDataFrame([(1, "Alpha ñu alpha"), (1, "Alpha ñu alpha"), (2, None), (None, "beta"), (4, "unknown"),
                                     (5, "Ñu")], "query_id long, text string")
    found = ranked_search.search(ranked_search.index_documents(docs), queries, k=60).collect()
    assert {r.query_id for r in found} == {1}
    ranked = sorted(found, key=lambda r: r.rank)
    assert [r.rank for r in ranked] == list(range(1, len(ranked) + 1))
    assert [(-r.score, r.doc_id) for r in ranked] == sorted((-r.score, r.doc_id) for r in ranked)
    assert {r.doc_id for r in found} == {i for i, t, _ in rows if t and i is not None and {"alpha", "ñu"} & set(t.split())}

    none = docs.limit(0)
    assert ranked_search.search(ranked_search.index_documents(none), queries).count() == 0
    assert ranked_search.search(ranked_search.index_documents(docs), queries.limit(0)).count() == 0
