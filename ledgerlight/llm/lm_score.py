"""Language-model scores from an n-gram trie spread over the cluster.

The model is an interpolated bigram model with absolute discounting over all
words of the training documents.  Nothing is pruned, so it grows with the
corpus and is never held in one place: words are dealt into shards by their
hash, and each shard builds a compact trie of its words and their followers.

Documents travel once, in batches of bounded size.  A batch sends each shard
its distinct words and word pairs with their counts; the shard adds up the
counts of all batches, builds its trie and answers every batch with one byte
per pair.  The batch then scores its documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.llm.text import id_remainder, word_hashes, words
from ledgerlight.llm.trie import BigramTrie, dequantise
from ledgerlight.sources.tables import read_table

END = word_hashes([b"\n"])          # closes every text and precedes its first word; no word contains a line feed
BATCH_TOKENS = 1_500_000
SHARD_TOKENS = 1_500_000
DISCOUNT = 0.75


@dataclass
class BatchNgrams:
    """Distinct words and word pairs of a batch, and where each token finds its own."""

    document: np.ndarray        # token -> row of the batch
    word: np.ndarray            # token -> index in words
    context: np.ndarray         # token -> index in words of the token before
    pair: np.ndarray            # token -> index in pairs
    words: np.ndarray           # sorted 64-bit hashes
    followers: np.ndarray       # low half of the follower's hash, sorted within each word
    degree: np.ndarray          # followers per word

    @staticmethod
    def of(texts: pd.Series) -> BatchNgrams:
        parts = [np.concatenate([word_hashes(words(t)), END]) for t in texts]
        lengths = np.array([len(p) for p in parts])
        tokens = np.concatenate(parts)
        distinct, word = np.unique(tokens, return_inverse=True)
        context = np.empty_like(word)
        context[1:] = word[:-1]
        context[0] = word[-1]   # the batch ends with END; every other text follows the END of the one before
        keys = (context.astype(np.uint64) << np.uint64(32)) | (tokens & np.uint64(0xFFFFFFFF))
        pairs, pair = np.unique(keys, return_inverse=True)
        return BatchNgrams(np.repeat(np.arange(len(parts)), lengths), word, context, pair, distinct,
                           (pairs & np.uint64(0xFFFFFFFF)).astype(np.uint32),
                           np.bincount((pairs >> np.uint64(32)).astype(np.int64), minlength=len(distinct)))


def _array(blobs: pd.Series, dtype: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(b, dtype=dtype) for b in blobs]) if len(blobs) else np.zeros(0, dtype)


def _requests(shard_bits: int):
    """Counts of a batch's words and pairs, one row per shard that holds any."""
    def send(batch: pd.DataFrame) -> pd.DataFrame:
        found = BatchNgrams.of(batch["text"])
        learn = ~batch["held_out"].to_numpy(dtype=bool)[found.document]
        count = np.bincount(found.word[learn], minlength=len(found.words)).astype(np.uint32)
        pair_count = np.bincount(found.pair[learn], minlength=len(found.followers)).astype(np.uint32)
        shard = (found.words >> np.uint64(64 - shard_bits)).astype(np.int64) if shard_bits \
            else np.zeros(len(found.words), dtype=np.int64)
        ids, start = np.unique(shard, return_index=True)
        end = np.append(start[1:], len(shard))
        first_pair = np.concatenate([[0], np.cumsum(found.degree)])
        rows = []
        for s, a, b in zip(ids, start, end):
            pairs = slice(first_pair[a], first_pair[b])
            rows.append((batch["batch"].iloc[0], s, found.words[a:b].tobytes(), count[a:b].tobytes(),
                         found.degree[a:b].astype(np.uint32).tobytes(), found.followers[pairs].tobytes(),
                         pair_count[pairs].tobytes()))
        return pd.DataFrame(rows, columns=["batch", "shard", "words", "counts", "degree", "followers", "pair_counts"])
    return send


def _answers(requests: pd.DataFrame) -> pd.DataFrame:
    """Build one shard's trie from all batches and answer each of them."""
    all_words, counts = _array(requests["words"], np.uint64), _array(requests["counts"], np.uint32)
    distinct, rank = np.unique(all_words, return_inverse=True)
    total = np.bincount(rank, weights=counts, minlength=len(distinct)).astype(np.uint32)
    pair_counts = _array(requests["pair_counts"], np.uint32)
    learned = pair_counts > 0
    keys = (np.repeat(rank.astype(np.uint64), _array(requests["degree"], np.uint32)) << np.uint64(32))
    keys = (keys | _array(requests["followers"], np.uint32))[learned]
    pairs, place = np.unique(keys, return_inverse=True)
    trie = BigramTrie(distinct, (pairs & np.uint64(0xFFFFFFFF)).astype(np.uint32),
                      np.bincount(place, weights=pair_counts[learned], minlength=len(pairs)),
                      np.bincount((pairs >> np.uint64(32)).astype(np.int64), minlength=len(distinct)), DISCOUNT)
    rows = []
    for r in requests.itertuples():
        asked = np.frombuffer(r.words, np.uint64)
        rest, probability = trie.query(asked, np.frombuffer(r.followers, np.uint32),
                                       np.frombuffer(r.degree, np.uint32))
        rows.append((r.batch, r.shard, total[np.searchsorted(distinct, asked)].tobytes(), rest.tobytes(),
                     probability.tobytes()))
    return pd.DataFrame(rows, columns=["batch", "shard", "counts", "rest", "probability"])


def corpus_totals(docs: DataFrame) -> tuple[int, int, int]:
    """Tokens of all documents, tokens of the training documents, distinct tokens of the training documents."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            every, learned, seen = 0, 0, []
            for text, held_out in zip(batch["text"], batch["held_out"]):
                found = words(text)
                every += len(found) + 1
                if not held_out:
                    learned += len(found) + 1
                    seen.append(np.unique(word_hashes(found)))
            distinct = np.unique(np.concatenate([*seen, END] if seen else [np.zeros(0, np.uint64)])).view(np.int64)
            size = max(len(distinct), 1)
            yield pd.DataFrame({"word": pd.array(distinct if len(distinct) else [None], dtype="Int64"),
                                "every": [every] + [0] * (size - 1), "learned": [learned] + [0] * (size - 1)})

    row = (docs.select("text", "held_out").mapInPandas(count, "word long, every long, learned long")
           .agg(F.sum("every"), F.sum("learned"), F.count_distinct("word")).first())
    return row[0] or 0, row[1] or 0, row[2]


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """log10 probability of every whole text under a model of the texts that are not held out.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens
    seen in training), train_tokens, base_score (add-one unigram model) and
    score (the bigram model).  Null texts count as empty and consist of their
    end.  One row per input row; other columns are ignored.

    Words are told apart by 64-bit hashes, followers within a word by 32 bits,
    and the bigram probabilities are quantised to steps of 0.036 in log10.
    """
    chosen = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    every, learned, distinct = corpus_totals(chosen)
    batches = -(-every // BATCH_TOKENS) or 1
    shard_bits = int(np.ceil(np.log2(max(1.0, every / SHARD_TOKENS))))
    norm = learned + distinct + 1

    def score(batch: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        found, answers = BatchNgrams.of(batch["text"]), answers.sort_values("shard")
        count = _array(answers["counts"], np.uint32).astype(np.int64)[found.word]
        alone = (count + 1) / norm
        rest = dequantise(_array(answers["rest"], np.uint8))[found.context]
        together = dequantise(_array(answers["probability"], np.uint8))[found.pair] + rest * alone
        total = lambda weights: np.bincount(found.document, weights=weights, minlength=len(batch))
        return pd.DataFrame({
            "doc_id": batch["doc_id"].to_numpy(), "held_out": batch["held_out"].to_numpy(),
            "n_tokens": total(None), "n_known": total(count > 0).astype(np.int64), "train_tokens": learned,
            "base_score": total(np.log10(alone)), "score": total(np.log10(together))})

    dealt = chosen.withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(batches)))
    answers = (dealt.groupBy("batch")
               .applyInPandas(_requests(shard_bits), "batch long, shard long, words binary, counts binary,"
                                                     "degree binary, followers binary, pair_counts binary")
               .groupBy("shard")
               .applyInPandas(_answers, "batch long, shard long, counts binary, rest binary, probability binary"))
    return dealt.groupBy("batch").cogroup(answers.groupBy("batch")).applyInPandas(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
               "base_score double, score double")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document under a bigram model of the corpus; a seventh of the ids is held out."""
    return score_texts(read_table(spark, folder, "documents"), id_remainder("doc_id", 7) == 2)
