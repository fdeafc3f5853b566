"""Near-duplicate vectors by a join of large sorted blocks.

Two unit vectors with cosine c lie at distance sqrt(2 - 2c), so along any
direction they lie no further apart.  The vectors are sorted along the
strongest direction of the table and cut into blocks; only blocks closer than
that distance are compared, by one matrix product in single precision.  What
comes near the threshold is verified in double precision.

Every vector travels once per block it is compared with.  So blocks grow with
the table and their number stays the same, until a block reaches the size that
a task can hold.

A pair of blocks returns a count per vector and links that span what it
joined, never all its pairs.  Equal vectors are compared once.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.llm.graph import components, local_roots, stored
from ledgerlight.llm.vectors import each_length, packed, rotation, unpack, usable
from ledgerlight.sources.tables import read_table

BLOCKS = 10                  # a table is cut into about as many blocks
SLAB = 4096                  # vectors in a block at least
BLOCK_VALUES = 4_194_304     # components in a block at most
CHUNK = 1024                 # vectors of one block compared at once with
WIDTH = 8192                 # so many of the other


def _block_links(least: float, kind: type):
    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        rows = list(pair.sort_values("block").itertuples())
        (ids, weights, x), (other_ids, other_weights, y) = unpack(rows[0], kind), unpack(rows[-1], kind)
        same = len(rows) == 1
        nx, ny = (np.linalg.norm(v.astype(float), axis=1) for v in (x, y))
        a32, b32 = ((v / n[:, None]).astype(np.float32) for v, n in ((x, nx), (y, ny)))
        likely = np.float32(least - 2e-7 * (x.shape[1] + 8))  # single precision errs by less
        shift = 0 if same else len(x)
        every = ids if same else np.concatenate([ids, other_ids])
        links, root = np.zeros(len(every)), np.arange(len(every))
        for start in range(0, len(x), CHUNK):
            for other in range(start // WIDTH * WIDTH if same else 0, len(y), WIDTH):
                i, j = np.nonzero(a32[start:start + CHUNK] @ b32[other:other + WIDTH].T >= likely)
                i, j = i + start, j + other
                if same:
                    i, j = i[i < j], j[i < j]
                for s in range(0, len(i), 100_000):
                    p, q = i[s:s + 100_000], j[s:s + 100_000]
                    true = (x[p].astype(float) * y[q]).sum(1) / (nx[p] * ny[q]) >= least
                    p, q = p[true], q[true]
                    links += np.bincount(p, weights=other_weights[q], minlength=len(every))
                    links += np.bincount(q + shift, weights=weights[p], minlength=len(every))
                    p, q = root[p], root[q + shift]
                    if (p != q).any():
                        root = local_roots(len(every), p, q)[root]
        linked = np.flatnonzero(links)
        return pd.DataFrame({"a": every[linked], "b": every[root[linked]], "links": links[linked].astype(np.int64)})
    return compare


def _resolved(classes: DataFrame, least: float) -> DataFrame:
    """Links and component of every distinct vector (id, weight, vector), all of one length."""
    count, turn = classes.count(), rotation(classes, "vector")
    kind = np.float32 if classes.schema["vector"].dataType.elementType.typeName() == "float" else np.float64

    direction = F.array(*[F.lit(float(v)) for v in turn[:, 0]])
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    along = F.aggregate(F.zip_with("vector", direction, lambda x, d: x * d), F.lit(0.0), lambda s, x: s + x)
    size = min(max(SLAB, -(-count // BLOCKS)), max(1, BLOCK_VALUES // len(turn)))
    # Half as much room again, so that an uneven cut leaves no small blocks over.
    blocks = packed(classes.withColumn("place", along / length), [F.col("place"), F.col("id")],
                    size * 3 // 2, count * 3 // 2, kind=kind)

    reach = float(np.sqrt(max(0.0, 2 - 2 * least))) * 1.001 + 1e-5
    edge = blocks.select("block", "low", "high")
    a, b = edge.alias("a"), edge.alias("b")
    pairs = a.join(b, (F.col("a.block") <= F.col("b.block")) & (F.col("b.low") - F.col("a.high") <= reach)
                   & (F.col("a.low") - F.col("b.high") <= reach)).select(
        F.col("a.block").alias("first"), F.col("b.block").alias("second"))
    sides = pairs.select("first", "second", F.explode(F.array_distinct(F.array("first", "second"))).alias("block"))
    links = stored(sides.join(blocks, "block").groupBy("first", "second")
                   .applyInPandas(_block_links(least, kind), "a long, b long, links long"), "links")

    totals = links.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    joined = components(links.select("a", "b")).withColumnRenamed("node", "id")
    return classes.join(totals, "id", "left").join(joined, "id", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))


def near_vectors(rows: DataFrame, *, least: float = 0.9, id_column: str = "vec_id",
                 vector_column: str = "embedding") -> DataFrame:
    """Groups of vectors linked by a cosine of at least ``least``.

    Returns vec_id, n_links (other vectors linked directly), component_id
    (smallest id reachable, itself included) and kept (id = component_id), one
    row per input row.  Vectors that are null, zero, or hold null or
    non-finite components link with nothing; vectors of different lengths
    don't link either.  Other columns are ignored.
    """
    named = rows.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    live = usable(named, "vector").where(F.exists("vector", lambda x: x != 0))
    classes = stored(live.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("weight")), "classes")
    resolved = reduce(DataFrame.union, [_resolved(part, least) for part in each_length(classes, "vector")])
    component = F.coalesce("component_id", "id")
    return named.join(resolved, "vector", "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (component == F.col("id")).alias("kept"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group the near-duplicates among all embeddings."""
    return near_vectors(read_table(spark, folder, "embeddings"))
