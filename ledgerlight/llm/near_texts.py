"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its five-word shingles.  Documents with equal sets
form one class, and only one member of each class is compared.  In each of
several independent trees a document follows a path of minwise shingles:
similar documents mostly choose the same ones and stay together.  A node that
is still large branches again; a small node is compared exhaustively on short
signatures.  The trees repeat until a pair at the threshold is missed about
once in a hundred thousand.

Documents joined by likely links form candidate groups.  Their full shingle
sets are then compared exactly, so every reported link is a true one.
"""

from __future__ import annotations

from collections.abc import Iterator
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.llm.graph import components, on_groups, stored
from ledgerlight.llm.text import word_hashes, words
from ledgerlight.sources.tables import read_table

SHINGLE = 5
POSITIONS = 64            # minwise values per signature
DEPTH = 10                # levels after which a large node is compared in blocks instead
NODE = 2500               # documents compared exhaustively
BLOCK_SHINGLES = 1_000_000
SENT_SHINGLES = 500_000   # handed to Spark at once

_ODD = np.random.default_rng(2024).integers(1, 2 ** 63, POSITIONS + SHINGLE + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of five words; fewer words count as one run, none as none."""
    found = word_hashes(words(text))
    if not len(found):
        return found
    size = min(SHINGLE, len(found))
    mixed = np.full(len(found) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        mixed += found[i:len(found) - size + 1 + i] * _ODD[POSITIONS + i]
    mixed ^= mixed >> np.uint64(31)
    mixed *= _ODD[-1]
    return np.unique(mixed ^ (mixed >> np.uint64(29)))


def minwise(shingles: np.ndarray) -> np.ndarray:
    """For each position the smallest shingle under that position's own order (32 bits)."""
    least = np.full(POSITIONS, np.uint64(2 ** 64 - 1), dtype=np.uint64)
    for start in range(0, len(shingles), 2048):
        least = np.minimum(least, (shingles[start:start + 2048, None] * _ODD[:POSITIONS]).min(0))
    return (least >> np.uint64(32)).astype(np.uint32)


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        # Only a few texts at a time become Python strings.
        for start in range(0, whole.num_rows, 256):
            batch = whole.slice(start, 256)
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                s = shingle_set(text)
                key = (int(np.bitwise_xor.reduce(s * _ODD[0])), int(np.add.reduce(s * (s >> np.uint64(32))))) if len(s) else (0, 0)
                rows.append((doc_id, len(s), *[k - 2 ** 64 if k >= 2 ** 63 else k for k in key],
                             minwise(s).tobytes() if len(s) else None))
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                names=["doc_id", "n_shingles", "key1", "key2", "signature"])


def tree_count(percent: int) -> int:
    """Trees in which a pair at the threshold parts within five branchings every time once in a hundred thousand."""
    return math.ceil(math.log(1e-5) / math.log1p(-min(percent / 100, 0.99) ** 5))


def likely_agreement(percent: int) -> float:
    """Signature agreement of pairs worth an exact look, 5.6 deviations below the threshold."""
    share = percent / 100
    return share - 5.6 * math.sqrt(share * (1 - share) / POSITIONS)


def _first_nodes(trees: int):
    """The first branch of every document in every tree."""
    def branch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                signatures = np.stack([np.frombuffer(s, np.uint32) for s in batch["signature"]])
                for tree in range(trees):
                    node = _step(np.full(len(batch), tree, dtype=np.uint64), signatures)
                    yield pd.DataFrame({"node": node.view(np.int64), "doc": batch["doc"]})
    return branch


def _step(node: np.ndarray, signatures: np.ndarray) -> np.ndarray:
    """Child of each node for its document: the node alone chooses which minwise shingle decides."""
    mixed = (node + np.uint64(1)) * _ODD[1]
    mixed ^= mixed >> np.uint64(32)
    chosen = ((mixed * _ODD[2]) >> np.uint64(40)) % np.uint64(POSITIONS)
    token = signatures[np.arange(len(node)), chosen.astype(np.int64)].astype(np.uint64)
    child = (mixed ^ (token * _ODD[3])) * _ODD[4]
    return child ^ (child >> np.uint64(32))


def _next_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            signatures = np.stack([np.frombuffer(s, np.uint32) for s in batch["signature"]])
            child = _step(batch["node"].to_numpy().view(np.uint64), signatures)
            yield batch.assign(node=child.view(np.int64))[["node", "doc", "signature"]]


def _in_blocks(rows: DataFrame, group: str, blocks: F.Column) -> DataFrame:
    """Copies of the rows such that every two rows of a group meet in some (group, i, j) of bounded size."""
    own = F.pmod(F.xxhash64("doc"), F.col("blocks"))
    return (rows.withColumn("blocks", F.greatest(blocks.cast("long"), F.lit(1).cast("long"))).withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))
            .drop("blocks", "own", "other")
            .repartition(group, "i", "j").sortWithinPartitions(group, "i", "j"))


def _spanning(size: int, linked) -> list[tuple[int, int]]:
    """Links that join what ``linked(v, others)`` joins: each position is looked up once against those not yet reached."""
    left, found = np.arange(size), []
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            v = queue.pop()
            near = linked(v, left)
            found += [(v, w) for w in left[near]]
            queue += list(left[near])
            left = left[~near]
    return found


def _likely_links(percent: int):
    least = likely_agreement(percent) * POSITIONS

    def compare(group: pd.DataFrame) -> pd.DataFrame | None:
        if len(group) < 2:
            return None
        short = np.stack([np.frombuffer(s, np.uint8)[::4] for s in group["signature"]])
        found = _spanning(len(group), lambda v, others: np.count_nonzero(short[others] == short[v], axis=1) >= least)
        ids = group["doc"].to_numpy()
        return pd.DataFrame([(ids[a], ids[b]) for a, b in found], columns=["a", "b"]) if found else None
    return compare


def _true_links(percent: int):
    def compare(group: pd.DataFrame) -> pd.DataFrame | None:
        if len(group) < 2:
            return None
        sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
        size = np.array([len(s) for s in sets])
        distinct, place = np.unique(np.concatenate(sets), return_inverse=True)
        start = np.concatenate([[0], np.cumsum(size)])
        marked = np.zeros(len(distinct), dtype=np.int64)

        def linked(v: int, others: np.ndarray) -> np.ndarray:
            marked[place[start[v]:start[v + 1]]] = 1
            common = np.add.reduceat(marked[place], start[:-1])[others]
            marked[place[start[v]:start[v + 1]]] = 0
            return 100 * common >= percent * (size[v] + size[others] - common)

        ids, found = group["doc"].to_numpy(), _spanning(len(group), linked)
        return pd.DataFrame([(ids[a], ids[b]) for a, b in found], columns=["a", "b"]) if found else None
    return compare


def _send_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows, held = [], 0
        for group, doc, text in zip(batch["group"], batch["doc"], batch["text"]):
            shingles = shingle_set(text)
            rows.append((group, doc, len(shingles), shingles.tobytes()))
            held += len(shingles)
            if held > SENT_SHINGLES:
                yield pd.DataFrame(rows, columns=["group", "doc", "n", "shingles"])
                rows, held = [], 0
        if rows:
            yield pd.DataFrame(rows, columns=["group", "doc", "n", "shingles"])


def _candidate_links(signed: DataFrame, percent: int) -> DataFrame:
    """Likely links (a, b) between documents (doc, signature) that meet in a small node of some tree."""
    nodes = stored(signed.mapInPandas(_first_nodes(tree_count(percent)), "node long, doc long"), "nodes")
    sizes = nodes.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
    shared = stored(nodes.join(sizes, "node").join(signed, "doc").select("node", "doc", "signature", "size"), "shared")
    leaves = [shared.where(F.col("size") <= NODE)]
    large = shared.where(F.col("size") > NODE)
    for _ in range(DEPTH):
        if large.isEmpty():
            break
        nodes = stored(large.select("node", "doc", "signature")
                       .mapInPandas(_next_nodes, "node long, doc long, signature binary"), "nodes")
        sizes = nodes.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
        shared = nodes.join(sizes, "node").select("node", "doc", "signature", "size")
        leaves.append(shared.where(F.col("size") <= NODE))
        large = shared.where(F.col("size") > NODE)
    else:
        leaves.append(large)
    every = leaves[0]
    for more in leaves[1:]:
        every = every.union(more)
    return (_in_blocks(every, "node", F.ceil(F.col("size") / NODE))
            .mapInPandas(on_groups(["node", "i", "j"], _likely_links(percent)), "a long, b long").distinct())


def near_duplicates(docs: DataFrame, *, percent: int = 85) -> DataFrame:
    """Groups of documents linked by shingle sets whose overlap is at least ``percent`` of their union.

    Returns doc_id, n_shingles, component_id (smallest doc_id reachable over
    links, itself included) and kept (doc_id = component_id), one row per
    input row.  Texts without words, null ones included, link with nothing.
    Every row needs a doc_id; rows that share one are read as one document.
    Other columns are ignored.
    """
    profiles = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _profiles, "doc_id long, n_shingles long, key1 long, key2 long, signature binary"), "profiles")
    keys = ["n_shingles", "key1", "key2"]
    classes = stored(profiles.where("n_shingles > 0").groupBy(*keys)
                     .agg(F.min("doc_id").alias("doc"), F.min("signature").alias("signature")), "classes")

    likely = components(_candidate_links(classes.select("doc", "signature"), percent))
    members = likely.select(F.col("node").alias("doc"), F.col("component").alias("group"))
    # The list of members grows with the corpus, so it is never sent to every task.
    sets = stored(docs.select(F.col("doc_id").alias("doc"), "text").join(members.hint("merge"), "doc")
                  .mapInPandas(_send_sets, "group long, doc long, n long, shingles binary")
                  .dropDuplicates(["doc"]), "sets")
    totals = sets.groupBy("group").agg(F.sum("n").alias("total"))
    links = (_in_blocks(sets.join(totals, "group"), "group", F.ceil(F.col("total") / BLOCK_SHINGLES))
             .select("group", "i", "j", "doc", "shingles")
             .mapInPandas(on_groups(["group", "i", "j"], _true_links(percent)), "a long, b long"))

    joined = components(links).withColumnRenamed("node", "doc")
    resolved = classes.drop("signature").join(joined, "doc", "left").select(
        *keys, F.coalesce("component", "doc").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return profiles.drop("signature").join(resolved, keys, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group the near-duplicates among all documents."""
    return near_duplicates(read_table(spark, folder, "documents"))
