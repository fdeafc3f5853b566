"""Blocks of vectors: which take part, a common rotation, and packed rows for matrix work."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlight.llm.graph import stored


def usable(rows: DataFrame, column: str) -> DataFrame:
    """Rows whose vector has components, none of them null or non-finite."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return rows.where(F.col(column).isNotNull() & (F.size(column) > 0) & finite)


def each_length(rows: DataFrame, column: str) -> list[DataFrame]:
    """The rows of every vector length apart, as only vectors of one length compare; an empty table stays one part."""
    lengths = rows.select(F.size(column).alias("n")).distinct().orderBy("n").collect()
    return [rows.where(F.size(column) == row.n) for row in lengths] or [rows]


def rotation(rows: DataFrame, column: str) -> np.ndarray:
    """Orthogonal matrix of the right singular vectors of all vectors, strongest direction first.

    Tasks send sums of products, whose number depends on the vectors' length only.
    """
    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                x = np.stack(batch[column]).astype(float)
                total = x.T @ x + (0 if total is None else total)
        if total is not None:
            i, j = np.indices(total.shape)
            yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "v": total.ravel()})

    sums = rows.select(column).mapInPandas(products, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v").alias("v"))
    cells = sums.collect()
    if not cells:
        return np.eye(1)
    gram = np.zeros((max(c.i for c in cells) + 1,) * 2)
    for c in cells:
        gram[c.i, c.j] = c.v
    return np.linalg.eigh(gram)[1][:, ::-1]


def packed(rows: DataFrame, order: list[Column], size: int, count: int, kind: type = np.float64) -> DataFrame:
    """One row per block of at most ``size`` neighbours in ``order``.

    Input columns: id, weight, place (double) and vector (array).  Output:
    block, lowest and highest place, and the ids, weights and vectors
    (components of ``kind``) as bytes.
    """
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def block(part: pd.DataFrame) -> tuple:
            matrix = np.stack(part["vector"]).astype(kind)
            return (float(part["place"].min()), float(part["place"].max()), len(part),
                    part["id"].to_numpy(np.int64).tobytes(), part["weight"].to_numpy(np.int64).tobytes(),
                    matrix.tobytes())

        rest = None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            while len(rest) > size:
                yield pd.DataFrame([block(rest.iloc[:size])], columns=NAMES)
                rest = rest.iloc[size:]
        if rest is not None and len(rest):
            yield pd.DataFrame([block(rest)], columns=NAMES)

    blocks = (rows.select("id", "weight", "place", "vector")
              .repartitionByRange(max(1, -(-count // size)), *order).sortWithinPartitions(*order)
              .mapInPandas(pack, "low double, high double, n int, ids binary, weights binary, vectors binary"))
    return stored(blocks.withColumn("block", F.monotonically_increasing_id()), "blocks")


NAMES = ["low", "high", "n", "ids", "weights", "vectors"]


def unpack(row, kind: type = np.float64) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, weights and vectors of a packed block."""
    return (np.frombuffer(row.ids, np.int64), np.frombuffer(row.weights, np.int64),
            np.frombuffer(row.vectors, kind).reshape(row.n, -1))
