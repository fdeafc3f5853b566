"""Rank documents by the words they share with each query, reading long word lists only where they can matter.

The documents are indexed in shards of bounded size.  A shard holds, for each
term, the documents with that term, how often they hold it and how long they
are.  A query's terms are of two kinds.  Lists of rare terms are short: their
scores are summed per document first, term by term.  The sums then act as one
more list next to the long lists of frequent terms, and all of them are walked
in document order.  For each range of documents the greatest possible score
follows from the lists' largest values there; a range that cannot reach the
best scores so far is skipped, and the walk leaves a range as soon as the lists
not yet read cannot lift any of its documents high enough.

Scores are whole numbers, so they are the same on any cluster.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.functions.ordered import top_n_per_group
from ledgerlight.llm.graph import on_groups, stored
from ledgerlight.sources.tables import read_table

SHARD_TERMS = 2_000_000      # terms, repeats counted, after which a shard is closed
SENT_TERMS = 1_000_000       # distinct query terms up to which they are sent to the lists, not the lists to them
QUERIES_AT_ONCE = 512        # queries scored together in one group
RANGE = 1024                 # documents judged together by their bound
SHORT = 0.05                 # lists that together hold at most this share of a shard's documents are summed first

# One document of a term's list: its place among the shard's documents by id, its id, occurrences, terms in all.
POSTING = np.dtype([("place", "<i4"), ("doc", "<i8"), ("tf", "<i4"), ("size", "<i4")])
ALL_DOCUMENTS = ""           # the list of a shard's documents; no term is empty

# Terms consist of ASCII letters and digits and all other characters beyond ASCII; the rest separates them.
_KEPT = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """UTF-8 terms of a text, A-Z lower-cased."""
    return text.encode("utf-8").translate(_KEPT).split() if text else []


def _index_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard = count(TaskContext.get().partitionId() << 32)
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    docs: list[int] = []
    found: list[np.ndarray] = []
    held = 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            words = terms(text.as_py())
            if words:
                docs.append(doc_id)
                found.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
                held += len(words)
            if held > SHARD_TERMS:
                yield _shard(next(shard), numbers, docs, found)
                numbers, docs, found, held = defaultdict(count().__next__), [], [], 0
    if docs:
        yield _shard(next(shard), numbers, docs, found)


def _shard(shard: int, numbers: dict[bytes, int], docs: list[int], found: list[np.ndarray]) -> pa.RecordBatch:
    """One row per term with its packed list, and one for all documents."""
    ids, sizes = np.array(docs), np.array([len(f) for f in found])
    order = np.argsort(ids, kind="stable")
    place = np.empty(len(ids), dtype=np.int64)
    place[order] = np.arange(len(ids))
    held, tf = np.unique(np.concatenate(found) * len(ids) + np.repeat(place, sizes), return_counts=True)
    which, where = np.divmod(held, len(ids))
    everything = np.concatenate([where, np.arange(len(ids))])
    postings = np.empty(len(everything), dtype=POSTING)
    postings["place"], postings["doc"], postings["size"] = everything, ids[order][everything], sizes[order][everything]
    postings["tf"] = np.concatenate([tf, np.zeros(len(ids), dtype=np.int64)])
    df = np.append(np.bincount(which, minlength=len(numbers)), len(ids))
    starts = np.concatenate([[0], np.cumsum(df)]) * POSTING.itemsize
    names = pa.array([*numbers, ALL_DOCUMENTS.encode()], pa.binary()).cast(pa.string())
    lists = pa.Array.from_buffers(pa.binary(), len(df), [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(postings)])
    total = np.append(np.bincount(which, weights=tf, minlength=len(numbers)).astype(np.int64), sizes.sum())
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(df), shard)), names, pa.array(df), pa.array(total), lists],
                                      names=["shard", "term", "df", "total", "postings"])


def index_documents(docs: DataFrame) -> DataFrame:
    """Term lists per shard: shard, term, df (documents), total (occurrences) and packed postings.

    The list of the empty term holds all documents with at least one term.
    Rows without doc_id are left out; repeated ids count as separate documents.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null").mapInArrow(
        _index_shards, "shard long, term string, df long, total long, postings binary")


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(i, t) for i, text in zip(batch["query_id"].to_pylist(), batch["text"].to_pylist()) for t in terms(text)]
        yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in rows], pa.int64()),
                                          pa.array([t for _, t in rows], pa.binary()).cast(pa.string())],
                                         names=["query_id", "term"])


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], documents: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and sums of the ``k`` highest positive sums over sorted (places, values) lists; ties to smaller places."""
    lists = sorted(lists, key=lambda one: len(one[0]))
    sums, held = np.zeros(documents, dtype=np.int64), 0
    while lists and held + len(lists[0][0]) <= SHORT * documents:
        place, value = lists.pop(0)
        sums[place] += value
        held += len(place)
    summed = sums[sums > 0]
    # A document must beat this sum; those in the running already reach the k-th largest partial sum.
    beaten = int(np.partition(summed, -k)[-k]) - 1 if len(summed) >= k else 0
    edges = np.arange(0, documents + RANGE, RANGE)
    lists.sort(key=lambda one: -int(one[1].max()))
    cuts = [np.searchsorted(place, edges) for place, _ in lists]
    bound = np.array([[int(value[a:b].max()) if b > a else 0 for a, b in zip(cut, cut[1:])]
                      for (_, value), cut in zip(lists, cuts)], dtype=np.int64).reshape(len(lists), len(edges) - 1)
    rest = np.vstack([np.cumsum(bound[::-1], axis=0)[::-1], np.zeros((1, len(edges) - 1), dtype=np.int64)])
    best, top = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    for r, start in enumerate(edges[:-1]):
        here = sums[start:start + RANGE]
        highest = int(here.max(initial=0))
        for (place, value), cut, left in zip(lists, cuts, rest[:, r]):
            if highest + left <= beaten:
                break
            a, b = cut[r], cut[r + 1]
            here[place[a:b] - start] += value[a:b]
            highest = int(here.max())
        if highest <= beaten:
            continue
        near = np.flatnonzero(here > beaten)
        best, top = np.concatenate([best, start + near]), np.concatenate([top, here[near]])
        if len(best) > k:
            kept = np.sort(np.lexsort((best, -top))[:k])
            best, top = best[kept], top[kept]
        if len(best) == k:
            beaten = max(beaten, int(top.min()))
    return best, top


def _score_shard(documents: int, occurrences: int, k: int):
    def score(group: pd.DataFrame) -> pd.DataFrame | None:
        asked: dict[int, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)
        postings = [np.frombuffer(packed, POSTING) for packed in group["postings"]]
        ids = np.zeros(max(int(found["place"][-1]) for found in postings) + 1, dtype=np.int64)
        for found, weight, queries, times in zip(postings, group["weight"], group["queries"], group["times"]):
            tf, size = found["tf"].astype(np.int64), found["size"].astype(np.int64)
            norm = 75 + 25 * size * documents // occurrences
            value = weight * (1_000_000_000 * tf // (1000 * tf + 12 * norm))
            place = found["place"].astype(np.int64)
            ids[place] = found["doc"]
            for query, repeats in zip(queries, times):
                asked[query].append((place, value * repeats))
        rows = []
        for query, lists in asked.items():
            best, top = best_documents(lists, len(ids), k)
            rows += zip([query] * len(best), ids[best].tolist(), top.tolist())
        return pd.DataFrame(rows, columns=["query_id", "doc_id", "score"]) if rows else None
    return score


def search(index: DataFrame, queries: DataFrame, *, k: int = 20) -> DataFrame:
    """The ``k`` best documents of each query (query_id, text) with a score above 0: query_id, rank, doc_id, score.

    A term found in df of N documents weighs w = floor(1000 ln((2N + 2) / (2df + 1))).
    A document with tf of its n terms equal to it adds w * (10^9 tf div (1000 tf + 12 m)),
    where m is 75 + (25 n N div L) and L the terms of all documents.  Terms
    count as often as the query repeats them.  Equal scores go to the smaller doc_id.  Repeated query rows
    count once; rows that share an id are one query.  Queries without id or
    terms find nothing.
    """
    asked = stored(queries.select(F.col("query_id").cast("long"), "text").where("query_id is not null").distinct()
                   .mapInArrow(_query_terms, "query_id long, term string")
                   .groupBy("term", "query_id").agg(F.count("*").alias("times")), "query-terms")
    wanted = asked.select("term").distinct().union(index.sparkSession.createDataFrame([(ALL_DOCUMENTS,)], "term string"))
    wanted = F.broadcast(wanted) if wanted.count() <= SENT_TERMS else wanted
    lists = stored(index.join(wanted, "term"), "term-lists")
    corpus = lists.where(F.col("term") == ALL_DOCUMENTS).agg(F.sum("df").alias("n"), F.sum("total").alias("l")).first()
    documents, occurrences = corpus["n"] or 0, corpus["l"] or 1

    weight = F.floor(1000 * F.log((F.lit(2.0) * documents + 2) / (2 * F.sum("df") + 1)))
    weights = lists.where(F.col("term") != ALL_DOCUMENTS).groupBy("term").agg(weight.alias("weight"))
    blocks = -(-asked.select("query_id").distinct().count() // QUERIES_AT_ONCE) or 1
    together = asked.groupBy("term", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).alias("block")).agg(
        F.collect_list("query_id").alias("queries"), F.collect_list("times").alias("times"))
    found = (lists.select("shard", "term", "postings").join(together.join(weights, "term"), "term")
             .repartition("shard", "block").sortWithinPartitions("shard", "block")
             .select("shard", "block", "postings", "weight", "queries", "times")
             .mapInPandas(on_groups(["shard", "block"], _score_shard(documents, occurrences, k)),
                          "query_id long, doc_id long, score long"))
    order = [F.col("score").desc(), F.col("doc_id").asc()]
    return top_n_per_group(found, ["query_id"], order, k, "rank", F.col("doc_id")).select("query_id", "rank", "doc_id", "score")


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents most like each benchmark item."""
    items = read_table(spark, folder, "benchmark").withColumnRenamed("item_id", "query_id")
    return search(index_documents(read_table(spark, folder, "documents")), items).withColumnRenamed("query_id", "item_id")


# Equivalent DuckDB SQL: every document scored for every item.
BENCHMARK_DOCUMENTS_SQL = r"""
WITH found AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                           '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents),
asked AS (
  SELECT item_id, term, count(*) AS times FROM (
    SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                              '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark) q
  GROUP BY item_id, term),
sizes AS (SELECT doc_id, count(*) AS n FROM found GROUP BY doc_id),
corpus AS (SELECT count(*) AS docs, CAST(sum(n) AS BIGINT) AS terms FROM sizes),
counts AS (SELECT doc_id, term, count(*) AS tf FROM found GROUP BY doc_id, term),
weights AS (
  SELECT term, CAST(floor(1000 * ln((2.0::DOUBLE * docs + 2) / (2 * df + 1))) AS BIGINT) AS w
  FROM (SELECT term, count(*) AS df FROM counts GROUP BY term) t, corpus),
scores AS (
  SELECT item_id, doc_id,
         CAST(sum(times * w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * docs) // terms)))) AS BIGINT) AS score
  FROM asked JOIN counts USING (term) JOIN weights USING (term) JOIN sizes USING (doc_id), corpus
  GROUP BY item_id, doc_id)
SELECT * FROM (
  SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score
  FROM scores WHERE score > 0) t
WHERE rank <= 20
"""
