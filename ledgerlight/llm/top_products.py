"""Exact search for the largest inner products.

Candidates are sorted by length, longest first, and cut into blocks.  Each
query first meets the block of the longest vectors, which gives it a score to
beat.  In every other block a partial sum over the strongest rotated
directions, plus the Cauchy-Schwarz bound for the rest, rules out nearly all
candidates; only those that could still win get their exact product.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlight.llm.graph import stored
from ledgerlight.llm.vectors import each_length, packed, rotation, unpack, usable
from ledgerlight.sources.tables import read_table

BLOCK = 8192
QUERIES = 1024
CHUNK = 1024
DIRECTIONS = 16
NO_SCORE = -2 ** 62


def _search(turn: np.ndarray, k: int):
    """The k best candidates of one block for each query of another; a query's weight is its score to beat."""
    def search(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        (ids, beat, x), (others, _, y) = unpack(asked.iloc[0]), unpack(block.iloc[0])
        beat = beat.astype(float)
        order = np.argsort(-np.linalg.norm(y, axis=1), kind="stable")
        others, y = others[order], y[order]
        tx, ty, length = x @ turn, y @ turn, np.linalg.norm(x, axis=1)
        rest_x, rest_y = (np.linalg.norm(t[:, DIRECTIONS:], axis=1) for t in (tx, ty))
        whole_x, whole_y = x.astype(np.int64), y.astype(np.int64)
        query = vec = score = np.zeros(0, np.int64)
        for start in range(0, len(y), CHUNK):
            part = slice(start, start + CHUNK)
            longest = np.linalg.norm(y[start])
            slack = 1e-9 * (length * longest + 1)
            live = np.flatnonzero(length * longest + slack >= beat)
            if not len(live):
                break       # all later candidates are shorter still
            bound = tx[live, :DIRECTIONS] @ ty[part, :DIRECTIONS].T + np.outer(rest_x[live], rest_y[part])
            q, c = np.nonzero(bound + slack[live, None] >= beat[live, None])
            q, c = live[q], c + start
            other = ids[q] != others[c]
            q, c = q[other], c[other]
            query, vec = np.concatenate([query, q]), np.concatenate([vec, others[c]])
            score = np.concatenate([score, (whole_x[q] * whole_y[c]).sum(1)])
            ranked = np.lexsort((vec, -score, query))
            query, vec, score = query[ranked], vec[ranked], score[ranked]
            place = np.arange(len(query)) - np.searchsorted(query, query)
            full = place == k - 1
            beat[query[full]] = np.maximum(beat[query[full]], score[full])
            query, vec, score = (a[place < k] for a in (query, vec, score))
        return pd.DataFrame({"query_id": ids[query], "vec_id": vec, "score": score})
    return search


def _best_products(live: DataFrame, k: int) -> DataFrame:
    """The k best candidates of every query, among vectors of one length."""
    queries = live.where("asks")
    count, asked, turn = live.count(), queries.count(), rotation(live, "vector")
    blocks = packed(live, [F.desc("place"), F.col("id")], BLOCK, count)
    longest = F.col("block") == F.lit(blocks.agg(F.max_by("block", "high")).first()[0])

    def meet(questions: DataFrame, candidates: DataFrame) -> DataFrame:
        """Each block of queries with the blocks whose longest vector could still beat one of its scores.

        Blocks are paired by name alone; only then do the vectors move.
        """
        needed = F.when(F.col("place") > 0, F.col("weight") / F.col("place")).otherwise(F.lit(float(NO_SCORE)))
        asking = packed(questions.withColumn("place", needed), [F.col("place"), F.col("id")], QUERIES,
                        asked).withColumnRenamed("block", "ask")
        pairs = stored(asking.select("ask", F.col("low").alias("needed"))
                       .join(candidates.select("block", "high"), F.col("high") * (1 + 1e-6) + 1e-6 >= F.col("needed"))
                       .select("ask", "block"), "pairs")
        named = pairs.select(F.col("ask").alias("by"), F.col("block").alias("on"))
        return pairs.join(asking, "ask").groupBy("ask", "block").cogroup(
            named.join(candidates, F.col("on") == F.col("block")).groupBy("by", "on")).applyInPandas(
            _search(turn, k), "query_id long, vec_id long, score long")

    first = stored(meet(queries, blocks.where(longest)), "first")
    beat = first.groupBy(F.col("query_id").alias("id")).agg(
        F.when(F.count("*") >= k, F.min("score")).otherwise(NO_SCORE).alias("weight"))
    later = meet(queries.drop("weight").join(beat, "id", "left").fillna(NO_SCORE, ["weight"]), blocks.where(~longest))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (first.union(later).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def top_products(rows: DataFrame, is_query: Column, *, k: int = 10, scale: float = 1024.0, id_column: str = "vec_id",
                 vector_column: str = "embedding") -> DataFrame:
    """The k other rows with the largest inner product for every query row.

    Components x count as floor(scale * x); products must fit 64 bits.
    Returns query_id, rank (from 1), vec_id and score; equal scores go to the
    smaller vec_id.  A query with fewer than k other rows gets them all.
    Only vectors of the query's own length are candidates; each length is
    searched by itself.  Vectors that are null, empty or hold null or
    non-finite components take no part, and a repeated id counts once.  Other
    columns are ignored.
    """
    whole = F.transform(F.col(vector_column), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    live = stored(usable(rows.withColumn("_asks", F.coalesce(is_query, F.lit(False))), vector_column)
                  .select(F.col(id_column).alias("id"), F.lit(NO_SCORE).alias("weight"), F.col("_asks").alias("asks"),
                          whole.alias("vector"))
                  .dropDuplicates(["id"])
                  .withColumn("place", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))), "vectors")
    return reduce(DataFrame.union, [_best_products(part, k) for part in each_length(live, "vector")])


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Ten best partners among all embeddings for every hundredth id."""
    return top_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
