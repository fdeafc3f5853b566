"""Pack documents into token sequences of one fixed length by concatenating them and cutting.

Every document is tokenised once, ends with an end token and is stored with
the number of tokens before it in its partition.  A prefix sum over the
partitions' totals, one row each, turns that into a place in one long line of
tokens.  The line is cut every ``length`` tokens.  Each task fills the
sequences that lie within its own stretch of the line; only sequences that
cross from one stretch into the next travel, as boundary records, and are
joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import islice
import os
import re
from struct import pack
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlight.llm.graph import stored
from ledgerlight.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
CACHED_WORDS = 700_000       # words that a Python worker remembers with their ids
LONGEST_CACHED = 40          # bytes
SLICE_BYTES = 8_000_000      # ids handed to Spark at once

_WORD_END = re.compile(rb"(?<=[a-z0-9])([.,;:!?]+)(?=\s)")

_PIECE = pa.struct([(name, pa.int64()) for name in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "offset")])
_STRETCH = pa.schema([("sequence_id", pa.int64()), ("offset", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                      ("pieces", pa.list_(_PIECE))])
_STRETCH_DDL = ("sequence_id long, offset long, length long, ids binary, pieces array<struct<doc_id: long, start: long, "
                "length: long, ids_crc32: long, doc_tokens: long, offset: long>>")


def tokenizer_rules(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=1)
def text_encoder(rules: str) -> Callable[[str], bytes]:
    """Function from a text to its ids as little-endian 32-bit numbers.

    The tokenizer ignores case, never joins characters across white space and
    never joins a letter or digit to a following punctuation mark.  So each
    word is encoded once and remembered; when too many are held, the later half
    is forgotten, since frequent words come early.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(rules)
    tokenizer.encode_special_tokens = True
    known: dict[bytes, bytes] = {}

    def packed(ids: list[int]) -> bytes:
        return pack(f"<{len(ids)}I", *ids)

    def encode(text: str) -> bytes:
        nonlocal known
        words = _WORD_END.sub(rb" \1", text.encode("utf-8").lower()).split()
        new = list(set(words).difference(known))
        if not new:
            return b"".join(map(known.__getitem__, words))
        found = tokenizer.encode_batch_fast([w.decode("utf-8") for w in new], add_special_tokens=False)
        known.update((word, packed(ids.ids)) for word, ids in zip(new, found))
        ids = b"".join(map(known.__getitem__, words))
        for word in new:
            if len(word) > LONGEST_CACHED:
                del known[word]
        if len(known) > CACHED_WORDS:
            known = dict(islice(known.items(), CACHED_WORDS // 2))
        return ids
    return encode


def _encode(rules: str, end_id: int):
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, before = text_encoder(rules), TaskContext.get().partitionId(), 0
        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py() or "") + end
                rows.append((part, before, doc_id, ids))
                before += len(ids) // 4
                size += len(ids)
                if size > SLICE_BYTES:
                    yield _table(rows)
                    rows, size = [], 0
            if rows:
                yield _table(rows)
    return run


def _table(rows: list[tuple]) -> pa.RecordBatch:
    part, before, doc_id, ids = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(part, pa.int64()), pa.array(before, pa.int64()),
                                       pa.array(doc_id, pa.int64()), pa.array(ids, pa.binary())],
                                      names=["part", "before", "doc_id", "ids"])


def _cut(length: int):
    """Fill sequences from consecutive documents; a gap in the line starts a new stretch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[dict] = []
        ids, pieces, first, place, size = [], [], 0, -1, 0

        def close() -> None:
            nonlocal ids, pieces
            if pieces:
                done.append({"sequence_id": first // length, "offset": first % length, "length": place - first,
                             "ids": b"".join(ids), "pieces": pieces})
            ids, pieces = [], []

        for batch in batches:
            for doc_id, at, doc in zip(batch["doc_id"].to_pylist(), batch["at"].to_pylist(), batch["ids"]):
                tokens = doc.as_py()
                total, start = len(tokens) // 4, 0
                if at != place:
                    close()
                    first = place = at
                while start < total:
                    taken = min(total - start, length - place % length)
                    part = tokens[4 * start:4 * (start + taken)]
                    ids.append(part)
                    pieces.append({"doc_id": doc_id, "start": start, "length": taken, "ids_crc32": zlib.crc32(part),
                                   "doc_tokens": total, "offset": place % length})
                    start += taken
                    place += taken
                    size += len(part)
                    if place % length == 0:
                        close()
                        first = place
                    if size > SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(done, schema=_STRETCH)
                        done, size = [], 0
        close()
        yield pa.RecordBatch.from_pylist(done, schema=_STRETCH)
    return run


def pack_documents(docs: DataFrame, rules: str, *, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Stretches of packed sequences: sequence_id, offset, length, ids and the pieces of documents they hold.

    A stretch with ``length`` tokens is a whole sequence; shorter ones are
    boundary records, which ``training_sequences`` joins.  Every token of every
    document lies in exactly one piece.  Null and empty texts consist of the
    end token alone; repeated rows and null ids are packed like any others.
    Other input columns are ignored.  Ids are little-endian 32-bit numbers.
    """
    encoded = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _encode(rules, end_id), "part long, before long, doc_id long, ids binary"), "encoded")
    tokens = F.col("before") + F.octet_length("ids") / 4
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (encoded.groupBy("part").agg(F.max(tokens).cast("long").alias("total"))
               .select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("first")))
    # One row per input partition, so it can be sent to every task and the documents keep their order.
    return (encoded.join(F.broadcast(offsets), "part")
            .select("doc_id", (F.col("first") + F.col("before")).alias("at"), "ids")
            .mapInArrow(_cut(length), _STRETCH_DDL))


def training_sequences(packed: DataFrame, *, length: int = 2048, pad_id: int = 0) -> DataFrame:
    """Whole sequences: sequence_id, ids (``length`` 32-bit numbers) and tokens (how many are not padding).

    Only boundary records are shuffled.  The last sequence is padded.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = (packed.where(F.col("length") < length).groupBy("sequence_id")
              .agg(parts.alias("parts"), F.sum("length").alias("tokens"))
              .select("sequence_id", F.aggregate("parts", F.lit(b""), lambda ids, p: F.concat(ids, p["ids"])).alias("ids"),
                      "tokens"))
    padding = np.full(length, pad_id, dtype="<u4").tobytes()
    filled = F.concat("ids", F.substring(F.lit(padding), F.lit(1), (4 * (length - F.col("tokens"))).cast("int")))
    return (packed.where(F.col("length") == length).select("sequence_id", "ids", F.col("length").alias("tokens"))
            .union(joined.select("sequence_id", filled.alias("ids"), "tokens")))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    packed = pack_documents(read_table(spark, folder, "documents"), tokenizer_rules())
    return packed.select("sequence_id", F.explode("pieces").alias("p")).select(
        "p.doc_id", "p.start", "p.length", "p.ids_crc32", "p.doc_tokens", "sequence_id", "p.offset")
