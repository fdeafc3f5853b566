"""SentencePiece encoding and decoding as a lattice of pieces.

Every substring of a word up to the longest piece is an edge of the word's
lattice if it equi-joins with the piece table.  The edges, grouped by word, are
folded with Spark's higher-order ``aggregate``: for unigram models the fold is
Viterbi's best path, for byte-pair models it applies the merges in their order,
which no path score can express.  Either way the result is the set of cuts in
the word, held as bits.

Texts repeat words, so a task folds each word once and remembers its ids.
Documents stay in their partition: a word's lattice travels ahead of the first
document that needs it, and nothing is shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
import xxhash

from ledgerlight.sources.tables import read_table

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
LONGEST_WORD = 60         # cuts of a word fit in one 64-bit number
REMEMBERED = 500_000      # words whose ids a task keeps before it starts anew
PARTS_AT_ONCE = 5_000
CHARACTERS_AT_ONCE = 1 << 18
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class PieceModel:
    """What encoding needs of a SentencePiece model file with byte fallback and no text normalisation."""

    pieces: tuple[tuple[int, str, float], ...]      # id, piece, score
    first_byte: int
    is_bpe: bool
    file: bytes

    @staticmethod
    def read(path: str) -> PieceModel:
        with open(path, "rb") as file:
            raw = file.read()
        model = sentencepiece_model_pb2.ModelProto.FromString(raw)
        rules, kinds = model.normalizer_spec, [p.type for p in model.pieces]
        if rules.name != "identity" or rules.remove_extra_whitespaces or not rules.add_dummy_prefix or 6 not in kinds:
            raise ValueError("only models with identity normalisation, a leading space and byte fallback are supported")
        return PieceModel(tuple((i, p.piece, p.score) for i, p in enumerate(model.pieces) if p.type == 1),
                          kinds.index(6), model.trainer_spec.model_type == 2, raw)

    def contents(self) -> list[bytes]:
        """Bytes that each id stands for."""
        size = max(max(i for i, _, _ in self.pieces), self.first_byte + 255) + 1
        table = [b""] * size
        for i, piece, _ in self.pieces:
            table[i] = piece.replace(SPACE, " ").encode()
        for value in range(256):
            table[self.first_byte + value] = bytes([value])
        return table


def _merge_fold() -> str:
    """Cuts left after all merges: the best edge whose span holds a single cut goes first, the leftmost on ties.

    Edges come in that order, so one pass does it unless a merge makes a better edge possible, which only pieces
    marked ``late`` can.  The sign bit then tells to start anew and look for the best edge after every merge.
    """
    start, sign = "shiftleft(2L, size) - 1", "shiftleft(1L, 63)"
    joins = "({0} & {1}.ends) = {1}.ends AND bit_count({0} & {1}.inner) = 1".format
    better = f"exists(edges, f -> f.cost <= e.cost AND {joins('m & ~e.inner', 'f')})"
    best = f"array_min(filter(edges, e -> {joins('m', 'e')})).inner"
    anew = f"aggregate(sequence(0, size - 1), {start}, (m, step) -> if(m < 0, m, coalesce(m & ~{best}, m | {sign})))"
    return (f"aggregate(edges, {start},"
            f" (m, e) -> if(m > 0 AND {joins('m', 'e')}, if(e.late AND {better}, {sign}, m & ~e.inner), m),"
            f" m -> if(m > 0, m, {anew}))")


def _viterbi_fold() -> str:
    """Best path to each position: its score and its cuts; ties go to the path with the longest last piece."""
    steps = ("transform(filter(edges, e -> e.at + e.length = step),"
             " e -> struct(element_at(paths, e.at + 1).score - e.cost AS score, -e.at AS at,"
             " element_at(paths, e.at + 1).cuts | shiftleft(1L, step) AS cuts))")
    return (f"element_at(aggregate(sequence(1, size), array(struct(0D AS score, 0 AS at, 1L AS cuts)),"
            f" (paths, step) -> concat(paths, array(array_max({steps})))), -1).cuts")


def _substrings(items: list[str], longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length, where in the joined items a substring starts that stays within its item, and its 64-bit hash."""
    size = np.fromiter(map(len, items), np.int64, len(items))
    letter = np.frombuffer("".join(items).encode("utf-32-le", "replace"), np.uint32) * np.uint64(0x9E3779B97F4A7C15)
    letter = (letter ^ (letter >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    start, code = np.arange(len(letter)), np.zeros(len(letter), np.uint64)
    left = np.repeat(np.cumsum(size), size) - start
    for length in range(1, longest + 1):
        fits = left[start] >= length
        start, code = start[fits], code[fits]
        code = code * np.uint64(0xD6E8FEB86659FD93) + letter[start + length - 1]
        yield length, start, code


class _PieceTable:
    """The piece table, keyed by hash for the equi-join with substrings."""

    def __init__(self, model: PieceModel) -> None:
        texts = [p for _, p, _ in model.pieces]
        size = np.array([len(t) for t in texts])
        first, codes = np.cumsum(size) - size, np.zeros(len(texts), np.uint64)
        self.longest, self.shortest = int(size.max()), 2 if model.is_bpe else 1
        for length, start, code in _substrings(texts, self.longest):
            whole = size == length
            codes[whole] = code[np.searchsorted(start, first[whole])]
        order = np.argsort(codes)
        self.codes, self.cost = codes[order], -np.array([s for _, _, s in model.pieces])[order]
        self.late = np.zeros(len(texts), dtype=bool)    # pieces inside a better piece
        self.seen = np.zeros(1 << 22, dtype=bool)       # rules most other substrings out at once
        self.seen[codes >> np.uint64(42)] = True
        whole = np.repeat(self.cost[np.argsort(order)], size)
        for _, start, code in _substrings(texts, self.longest):
            found, place = self._join(code)
            self.late[place[self.cost[place] > whole[start[found]]]] = True
        # The last place stands for a character in no piece.
        self.cost = np.append(self.cost, self.cost.max() + UNKNOWN_PENALTY)
        self.late = np.append(self.late, False)
        self.rank = np.unique(self.cost, return_inverse=True)[1]

    def _join(self, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which substrings are pieces, and their places in the table."""
        likely = np.flatnonzero(self.seen[code >> np.uint64(42)])
        place = np.minimum(np.searchsorted(self.codes, code[likely]), len(self.codes) - 1)
        equal = self.codes[place] == code[likely]
        return likely[equal], place[equal]

    def edges(self, items: list[str]) -> pa.Array:
        """Each item's edges, best first; one character in no piece is an edge at the highest cost."""
        starts, lengths, places = [], [], []
        for length, start, code in _substrings(items, self.longest):
            if length < self.shortest:
                continue
            found, place = self._join(code)
            if length == 1:
                every = np.full(len(start), len(self.codes))
                every[found] = place
                found, place = np.arange(len(start)), every
            starts.append(start[found])
            lengths.append(np.full(len(found), length))
            places.append(place)
        start, length, place = map(np.concatenate, (starts, lengths, places))
        bounds = np.cumsum([0, *map(len, items)])
        item = np.repeat(np.arange(len(items)), np.diff(bounds))[start]
        order = np.argsort((item << 40) | (self.rank[place] << 8) | (start - bounds[item]))
        item, start, length, place = item[order], start[order], length[order], place[order]
        at, one = start - bounds[item], np.int64(1)
        columns = [self.cost[place], at.astype(np.int32), length.astype(np.int32),
                   (one << at) | (one << (at + length)), (one << (at + length)) - (one << (at + 1)), self.late[place]]
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(item, np.arange(len(items) + 1)), pa.int32()),
                                        pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(EDGE)))


EDGE = pa.struct([("cost", pa.float64()), ("at", pa.int32()), ("length", pa.int32()), ("ends", pa.int64()),
                  ("inner", pa.int64()), ("late", pa.bool_())])
# A row is a word part with its lattice (or, if very long, its ids), or a document as numbers of parts.
TRAVELLING = pa.schema([("part", pa.string()), ("edges", pa.list_(EDGE)), ("doc_id", pa.int64()),
                        ("numbers", pa.list_(pa.int32())), ("mark", pa.int64())])


class _Parts:
    """Numbers texts by word parts: the runs of characters between which no piece reaches."""

    def __init__(self, model: PieceModel) -> None:
        texts = [p for _, p, _ in model.pieces]
        letters = sorted(set("".join(texts)))
        self.letter = np.zeros(0x110000, np.int32)
        self.letter[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.size = len(letters) + 1
        self.meet = np.zeros(self.size * self.size, dtype=bool)     # pairs of neighbours in any piece
        first, second = zip(*{(p[i], p[i + 1]) for p in texts for i in range(len(p) - 1)})
        self.meet[self._pairs(self._letters("".join(first)), self._letters("".join(second)))] = True
        self.factor = np.random.default_rng(1).integers(0, 1 << 64, (2, max(self.size, LONGEST_WORD)), np.uint64)
        self.forget()

    def forget(self) -> None:
        self.number: defaultdict[int, int] = defaultdict()
        self.number.default_factory = self.number.__len__

    def _letters(self, text: str) -> np.ndarray:
        return self.letter[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]

    def _pairs(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return first * self.size + second

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """Part numbers of all texts, where each text's numbers start, and the parts not seen before."""
        joined, ends = "".join(texts), np.cumsum([0, *map(len, texts)])
        letter = self._letters(joined)
        cut = np.ones(len(letter) + 1, dtype=bool)
        cut[1:-1] = ~self.meet[self._pairs(letter[:-1], letter[1:])]
        cut[ends] = True
        bounds = np.flatnonzero(cut)
        start, size = bounds[:-1], np.diff(bounds)
        place = np.arange(len(letter)) - np.repeat(start, size)
        # A sum of letters, each times a random factor of its place, tells parts apart.
        code = np.add.reduceat(self.factor[0][letter] * self.factor[1][np.minimum(place, LONGEST_WORD - 1)], start)
        for i in np.flatnonzero((size > LONGEST_WORD) | (letter[start] == 0)):
            code[i] = xxhash.xxh3_64_intdigest(joined[start[i]:start[i] + size[i]].encode("utf-8", "replace"))
        order, codes = pd.factorize(code)
        known = len(self.number)
        numbers = np.fromiter(map(self.number.__getitem__, codes.tolist()), np.int32, len(codes))
        first = np.flatnonzero(np.diff(np.maximum.accumulate(order), prepend=-1))[numbers >= known]
        return numbers[order], np.searchsorted(bounds, ends), [
            joined[i:j] for i, j in zip(start[first].tolist(), bounds[first + 1].tolist())]


def _mark(text: bytes) -> int:
    return xxhash.xxh3_64_intdigest(text) - (1 << 63)


def _lattices(model: PieceModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Documents as numbers of word parts, each new part's lattice ahead of them."""
    def rows(**columns: list | pa.Array) -> pa.RecordBatch:
        size = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in TRAVELLING],
            schema=TRAVELLING)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, table, library = _Parts(model), _PieceTable(model), None
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
            bounds = np.flatnonzero(np.diff(sizes // CHARACTERS_AT_ONCE, prepend=-1, append=-1))
            for first, end in zip(bounds, bounds[1:]):
                if len(parts.number) > REMEMBERED:
                    parts.forget()
                    yield rows(part=[""])
                some = batch.slice(first, end - first)
                texts = [t or "" for t in some["text"].to_pylist()]
                numbers, starts, new = parts([t and SPACE + t.replace(" ", SPACE) for t in texts])
                for start in range(0, len(new), PARTS_AT_ONCE):
                    own = new[start:start + PARTS_AT_ONCE]
                    ids = [None] * len(own)
                    for i, part in enumerate(own):
                        if len(part) > LONGEST_WORD:
                            library = library or SentencePieceProcessor(model_proto=model.file)
                            # The library puts a space in front; a mark that ends in no piece keeps it apart.
                            found = library.encode("\n" + part.replace(SPACE, " "))
                            ids[i] = found[found.index(model.first_byte + 10) + 1:]
                    yield rows(part=own, numbers=ids,
                               edges=table.edges([p if len(p) <= LONGEST_WORD else "" for p in own]))
                yield rows(doc_id=some["doc_id"], mark=[_mark(t.encode()) for t in texts],
                           numbers=pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(numbers)))
            pa.default_memory_pool().release_unused()  # two workers per core share the executor's memory
    return run


def _look_up(model: PieceModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Ids of documents from the cuts of the word parts that came before them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_of, contents = {p: i for i, p, _ in model.pieces}, model.contents()
        ids_of: list[list[int]] = []
        bytes_of: list[bytes] = []

        def ids(part: str, cuts: int) -> list[int]:
            found, start = [], 0
            for end in range(1, len(part) + 1):
                if cuts >> end & 1:
                    piece = part[start:end]
                    # A character that is no piece falls back to its bytes.
                    found += [id_of[piece]] if piece in id_of else [model.first_byte + b for b in piece.encode()]
                    start = end
            return found

        for batch in batches:
            numbers, docs = batch["numbers"], []
            values, bounds, given = numbers.values.to_numpy(), numbers.offsets.to_pylist(), numbers.is_valid().to_pylist()
            for i, (part, cuts, doc_id, mark) in enumerate(zip(*[
                    batch[c].to_pylist() for c in ("part", "cuts", "doc_id", "mark")])):
                own = values[bounds[i]:bounds[i + 1]].tolist() if given[i] else None
                if part == "":
                    ids_of, bytes_of = [], []
                elif part is not None:
                    ids_of.append(ids(part, cuts) if own is None else own)
                    bytes_of.append(b"".join(map(contents.__getitem__, ids_of[-1])))
                else:
                    found = np.fromiter(chain.from_iterable(map(ids_of.__getitem__, own)), np.int32)
                    back = b"".join(map(bytes_of.__getitem__, own))[1:]
                    docs.append((doc_id, found, len(found), _mark(back) == mark))
            if docs:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(
                        zip(*docs), (pa.int64(), pa.list_(pa.int32()), pa.int32(), pa.bool_()))],
                    names=["doc_id", "ids", "n_ids", "round_trip"])
    return run


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Piece ids of every whole text: doc_id, ids, n_ids and round_trip.

    ``round_trip`` tells whether decoding the ids gives the text back; only
    texts that hold the space mark U+2581 itself do not.  Null and empty texts
    have no ids.  One row per input row; other columns are ignored.

    Word parts over ``LONGEST_WORD`` characters, which hardly occur in prose,
    are encoded by the model's own library.
    """
    fold = _merge_fold() if model.is_bpe else _viterbi_fold()
    travelling = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _lattices(model), "part string, edges array<struct<cost: double, at: int, length: int, ends: long, inner: long, late: boolean>>,"
                          " doc_id long, numbers array<int>, mark long")
        .withColumn("size", F.char_length("part")))
    cuts = F.expr(f"CASE WHEN size > 0 AND numbers IS NULL THEN {fold} END").alias("cuts")
    return travelling.select("part", cuts, "doc_id", "numbers", "mark").mapInArrow(
        _look_up(model), "doc_id long, ids array<int>, n_ids int, round_trip boolean")


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Texts of piece ids: doc_id, text.  Null ids count as none; broken bytes become U+FFFD."""
    def join(batches):
        contents = model.contents()
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text": [
                b"".join(contents[i] for i in ids)[1:].decode("utf-8", "replace") if ids is not None else ""
                for ids in batch["ids"]]})

    return encoded.select("doc_id", "ids").mapInPandas(join, "doc_id long, text string")


def default_model(folder: str | None = None) -> PieceModel:
    """The model file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return PieceModel.read(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document."""
    return encode(read_table(spark, folder, "documents"), default_model())
