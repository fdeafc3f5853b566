"""Group the spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  Near words share their first or their last letters, so words meet
in groups by those letters and by length.  Within a group the words form a
bit-sliced index: for every position and letter one bitset tells which words
have that letter there.  All words of the group run through it at once: going
from letter to letter, bitwise operations on 64 words at a time keep the set
of words that agree so far, and next to it the sets that agree but for one
replaced letter (same position) or one missing letter (position shifted by one).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.llm.graph import on_groups, stored

LETTERS = "A-Za-zÀ-ÿ"
DISTINCT_WORDS = 200_000     # counted by a task before it hands them on
BLOCK = 4096                 # words of a group compared at once


def _count(least_letters: int):
    run_pattern = re.compile(f"[{LETTERS}]{{{least_letters},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def table() -> pa.RecordBatch:
            lowered = [w.encode("utf-8").lower() for w in counts]  # bytes.lower changes A-Z only
            return pa.RecordBatch.from_arrays([pa.array(lowered, pa.binary()).cast(pa.string()),
                                               pa.array(counts.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                counts.update(run_pattern.findall(text.as_py() or ""))
                if len(counts) > DISTINCT_WORDS:
                    yield table()
                    counts.clear()
        yield table()
    return run


def word_counts(docs: DataFrame, *, least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """Words (runs of letters, A-Z lower-cased) of all texts with their number of occurrences n."""
    return (docs.select("text").mapInArrow(_count(least_letters), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def one_letter_apart(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Positions (a, b) of near words; a is one of the longest words, b as long (then a < b) or one letter shorter."""
    length = max(map(len, words))
    letters = np.array(words, dtype=f"U{length}").view(np.uint32).reshape(len(words), length)
    size = np.array([len(w) for w in words])
    queries = np.flatnonzero(size == length)
    width = -(-len(words) // 64) * 64

    def bits(rows: np.ndarray) -> np.ndarray:
        padded = np.zeros((len(rows), width), dtype=bool)
        padded[:, :len(words)] = rows
        return np.packbits(padded, axis=1).view(np.uint64)

    agree = np.repeat(bits(np.ones((1, len(words)), dtype=bool)), len(queries), axis=0)
    replaced, missing = np.zeros_like(agree), np.zeros_like(agree)
    for i in range(length):
        asked = letters[queries, i]
        found, which = np.unique(asked, return_inverse=True)
        here = bits(letters[:, i] == found[:, None])[which]
        if i:
            missing &= bits(letters[:, i - 1] == found[:, None])[which]
        missing |= agree
        replaced &= here
        replaced |= agree & ~here
        agree &= here
    near = (replaced & bits((size == length)[None])) | (missing & bits((size == length - 1)[None]))
    rows = np.flatnonzero(near.any(axis=1))
    row, b = np.nonzero(np.unpackbits(near[rows].view(np.uint8), axis=1))
    a = queries[rows[row]]
    once = (size[b] < length) | (a < b)
    return a[once], b[once]


def _near_in_group(shared: int):
    def compare(group: pd.DataFrame) -> pd.DataFrame | None:
        words = group["word"].tolist()
        if len(words) < 2 or max(map(len, words)) < group["letters"].iat[0]:
            return None
        a, b = one_letter_apart(words)
        own, i, j = group["own"].to_numpy(), group["i"].iat[0], group["j"].iat[0]
        keep = (np.minimum(own[a], own[b]) == i) & (np.maximum(own[a], own[b]) == j)
        if group["at_end"].iat[0]:  # words that share their first letters too are found in that group
            start = np.array([w[:shared] for w in words])
            keep &= start[a] != start[b]
        a, b = a[keep], b[keep]
        n = group["n"].to_numpy()
        word = group["word"].to_numpy()
        return pd.DataFrame({"a": word[a], "n_a": n[a], "b": word[b], "n_b": n[b]}) if len(a) else None
    return compare


def near_words(words: DataFrame, *, least_letters: int = 6) -> DataFrame:
    """All pairs of near words (a, n_a, b, n_b), each once, among distinct words (word, n) of at least that length.

    Groups of more than ``BLOCK`` words are split so that every two of their
    blocks still meet.
    """
    shared = least_letters // 2
    size = F.length("word")
    spread = words.select(
        "word", "n", F.explode(F.array(size, size + 1)).alias("letters"),
        F.explode(F.array(F.lit(False), F.lit(True))).alias("at_end")).withColumn(
        "edge", F.when(F.col("at_end"), F.expr(f"right(word, {shared})")).otherwise(F.expr(f"left(word, {shared})")))
    group = ["letters", "at_end", "edge"]
    sizes = (spread.groupBy(*group).agg(F.count("*").alias("size")).where("size > 1")
             .select(*group, F.ceil(F.col("size") / BLOCK).alias("blocks")))
    return (spread.join(sizes, group)
            .withColumn("own", F.pmod(F.xxhash64("word"), F.col("blocks")))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))
            .select(*group, "i", "j", "own", "word", "n")
            .repartition(*group, "i", "j").sortWithinPartitions(*group, "i", "j")
            .mapInPandas(on_groups([*group, "i", "j"], _near_in_group(shared)), "a string, n_a long, b string, n_b long"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last one, doubling the steps in every round."""
    while True:
        ahead = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        forms = stored(forms.select("word", "root").join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"),
                       "roots")
        if forms.where("next is not null").isEmpty():
            return forms.select("word", "root")


def spelling_variants(docs: DataFrame, *, least_letters: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """Each frequent word with the word it is likely a variant of.

    A word's form is its most frequent near word (ties: first in code-point
    order), if that occurs at least ``times`` as often; root is the end of the
    chain of forms.  Returns word, form, root, n, n_near (number of near words)
    and form_n.  Null texts have no words.  Other columns are ignored.
    """
    words = stored(word_counts(docs, least_letters=least_letters, least_count=least_count), "words")
    pairs = stored(near_words(words, least_letters=least_letters), "near-words")
    both = pairs.select(F.col("a").alias("word"), (-F.col("n_b")).alias("rank"), F.col("b").alias("other")).union(
        pairs.select("b", -F.col("n_a"), "a"))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct("rank", "other")).alias("best"))
    likely = -F.col("best.rank") >= times * F.col("n")
    judged = stored(words.join(best, "word", "left").select(
        "word", F.when(likely, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(likely, -F.col("best.rank")).alias("form_n")), "judged-words")
    roots = _last_forms(judged.where("form is not null").select("word", F.col("form").alias("root")))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
