"""Connected components, stored intermediate tables and work on sorted groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.session import scratch_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """The table written once to the cluster's shared folder and read from there.

    Later steps then see the same rows even if executors are lost.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """Smallest id reachable over links (columns a, b): one row (node, component) per linked node.

    Each round ties the larger neighbours of every node to its smallest
    neighbour, then does the same with the smaller ones, until only stars
    remain.  Both steps are aggregates and joins, so a node with very many
    links needs no task of its own.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    links = stored(links.select(high.alias("high"), low.alias("low")).where("high > low").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return (links.select(F.col("high").alias("node"), F.col("low").alias("component"))
                    .union(links.select("low", "low").distinct()))
        before = state
        both = links.select(F.col("high").alias("u"), F.col("low").alias("v")).union(links.select("low", "high"))
        least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("high"), F.col("m").alias("low"))
        smallest = larger.groupBy("high").agg(F.min("low").alias("m"))
        links = stored(larger.join(smallest, "high").where("low > m")
                       .select(F.col("low").alias("high"), F.col("m").alias("low"))
                       .union(smallest).distinct(), "links")


def local_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest position reachable from each of ``size`` positions over the pairs (a, b)."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = np.minimum(new[new], new)
        if (new == root).all():
            return root
        root = new


def on_groups(keys: list[str], work: Callable[[pd.DataFrame], pd.DataFrame | None]) -> Callable:
    """For mapInPandas on rows sorted by ``keys``: call ``work`` with the whole rows of each group.

    Only the current batch and an unfinished group are held, which costs far
    less than a separate hand-over for each of very many small groups.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest: list[pd.DataFrame] = []

        def finish(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
            change = np.flatnonzero((frame[keys].to_numpy()[1:] != frame[keys].to_numpy()[:-1]).any(1)) + 1
            found = []
            for start, end in zip([0, *change], [*change, len(frame)]):
                if (out := work(frame.iloc[start:end])) is not None:
                    found.append(out)
            if found:
                yield pd.concat(found, ignore_index=True)

        for batch in batches:
            if not len(batch):
                continue
            values = batch[keys].to_numpy()
            if rest and (values[0] != rest[-1][keys].to_numpy()[-1]).any():
                yield from finish(pd.concat(rest, ignore_index=True))
                rest = []
            last = np.flatnonzero((values != values[-1]).any(1))
            start = last[-1] + 1 if len(last) else 0
            if start:
                yield from finish(pd.concat([*rest, batch.iloc[:start]], ignore_index=True))
                rest = []
            rest.append(batch.iloc[start:])
        if rest:
            yield from finish(pd.concat(rest, ignore_index=True))
    return run
