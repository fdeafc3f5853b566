"""Vector search and near-duplicate vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
import pytest

from ledgerlight.llm import near_vectors as near
from ledgerlight.llm import top_products as top

SCHEMA = "vec_id long, embedding array<float>, score int"


@pytest.fixture(params=[2, 24])
def vectors(request):
    rng = np.random.default_rng(8)
    base = rng.normal(size=(40, request.param))
    x = np.concatenate([base + 0.1 * rng.normal(size=base.shape) for _ in range(12)] + [rng.normal(size=(300, request.param))])
    x *= rng.lognormal(0, 0.5, (len(x), 1))
    x[5] = x[6] = x[7]
    x[9] = 0
    rows = [(i * 5, [float(v) for v in r], 1) for i, r in enumerate(x.astype(np.float32))]
    odd = [(9001, None, 1), (9002, [], 1), (9003, [float("nan")] * request.param, 1), (9100, [None] * request.param, 1)]
    return rows, odd


def test_top_products(spark, vectors, monkeypatch):
    monkeypatch.setattr(top, "BLOCK", 100)
    monkeypatch.setattr(top, "CHUNK", 16)
    monkeypatch.setattr(top, "QUERIES", 7)
    monkeypatch.setattr(top, "DIRECTIONS", 3)
    rows, odd = vectors
    got = top.top_products(spark.createDataFrame(rows + odd, SCHEMA), F.col("vec_id") % 100 == 0).collect()
    ids = np.array([r[0] for r in rows])
    x = np.floor(1024 * np.array([r[1] for r in rows])).astype(np.int64)
    want = set()
    for q in np.flatnonzero(ids % 100 == 0):
        scores = x @ x[q]
        order = [i for i in np.lexsort((ids, -scores)) if i != q][:10]
        want |= {(int(ids[q]), n + 1, int(ids[i]), int(scores[i])) for n, i in enumerate(order)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_near_vectors(spark, vectors, monkeypatch):
    monkeypatch.setattr(near, "SLAB", 90)
    monkeypatch.setattr(near, "CHUNK", 16)
    rows, odd = vectors
    rows = rows + [(7777, rows[0][1], 1)]
    got = near.near_vectors(spark.createDataFrame(rows + odd, SCHEMA)).collect()
    ids, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    length = np.linalg.norm(x, axis=1)
    with np.errstate(invalid="ignore"):
        links = (x @ x.T / np.outer(length, length)) >= 0.9
    np.fill_diagonal(links, False)
    component = ids.copy()
    while True:
        new = np.minimum(component, np.where(links, component[None, :], 10 ** 9).min(1))
        if (new == component).all():
            break
        component = new
    want = {int(i): (int(n), int(c)) for i, n, c in zip(ids, links.sum(1), component)} | {r[0]: (0, r[0]) for r in odd}
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want and len(got) == len(want)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_larger_tables_make_no_more_blocks(spark, monkeypatch):
    monkeypatch.setattr(near, "SLAB", 20)
    made, packed = [], near.packed
    monkeypatch.setattr(near, "packed", lambda *args, **options: made.append(packed(*args, **options)) or made[-1])
    rng = np.random.default_rng(5)
    rows = [(i, [float(v) for v in x], 1) for i, x in enumerate(rng.normal(size=(1200, 6)))]
    near.near_vectors(spark.createDataFrame(rows, SCHEMA))
    assert sum(blocks.count() for blocks in made) <= 2 * 10


def test_few_and_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert top.top_products(empty, F.lit(True)).count() == 0 and near.near_vectors(empty).count() == 0
    two = spark.createDataFrame([(1, [1.0, 0.0], 0), (2, [1.0, 0.0], 0)], SCHEMA)
    assert [tuple(r) for r in top.top_products(two, F.col("vec_id") == 1).collect()] == [(1, 1, 2, 1024 * 1024)]


def test_lengths_are_searched_apart(spark):
    rng = np.random.default_rng(3)
    short, long = ([(i, [float(v) for v in rng.normal(size=n)], 1) for i in range(first, first + count)]
                   for n, first, count in ((2, 0, 60), (5, 60, 20)))
    tables = [spark.createDataFrame(rows, SCHEMA) for rows in (short, long, short + long)]
    for search in (near.near_vectors, lambda rows: top.top_products(rows, F.col("vec_id") % 10 == 0)):
        few, many, both = ([tuple(r) for r in search(t).collect()] for t in tables)
        assert few and many and sorted(both) == sorted(few + many)
