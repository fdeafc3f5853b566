"""Language identification with error-correcting output codes.

Each language has a codeword of bits.  One binary classifier per bit, a
logistic model on hashed character n-grams, predicts that bit for a text.  The
language whose codeword loses least under the predictions wins, each bit
weighted by how well its classifier separates the training texts, so some bits
may be wrong.  A small gap between the two best languages flags a text as
ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
import itertools

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.llm.text import id_remainder, sample_per_class
from ledgerlight.sources.tables import read_table

BUCKETS = 4096          # hashed n-gram features
PIECE = 1 << 20         # characters handled at once; longer texts are added up piece by piece
UNDETERMINED = "und"


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def ngram_profile(text: str | None) -> np.ndarray | None:
    """Unit-length square-rooted counts of hashed 1- to 3-grams of letters; None without any letter."""
    if not text:
        return None
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    counts, seen = np.zeros(BUCKETS), False
    for start in range(0, len(codes), PIECE):
        part = codes[max(0, start - 2):start + PIECE]
        letter = _letters()[part]
        if not letter.any():
            continue
        seen = True
        c = np.zeros(len(part) + 2, dtype=np.uint32)
        c[1:-1] = np.where(letter, part, 0)
        one = c * np.uint32(2654435761)
        two = (one[:-1] ^ (c[1:] * np.uint32(2246822519))) * np.uint32(3266489917)
        three = (two[:-1] ^ (c[2:] * np.uint32(668265263))) * np.uint32(374761393)
        for h, valid in ((one[1:-1], letter), (two, (c[:-1] > 0) | (c[1:] > 0)), (three, c[1:-1] > 0)):
            counts += np.bincount(h[valid] >> np.uint32(20), minlength=BUCKETS)
    if not seen:
        return None
    counts = np.sqrt(counts)
    return (counts / np.linalg.norm(counts)).astype(np.float32)


def codewords(classes: int, seed: int = 3) -> np.ndarray:
    """A +1/-1 codeword per class: all distinct splits for up to 7 classes, else the best of 50 random codes."""
    if classes <= 1:
        return np.ones((classes, 1))
    if classes <= 7:
        splits = [s for s in itertools.product((1, -1), repeat=classes - 1) if -1 in s]
        return np.array([(1, *s) for s in splits], dtype=float).T
    rng, bits = np.random.default_rng(seed), 15 * int(np.ceil(np.log2(classes)))
    best, best_gap = None, -1
    for _ in range(50):
        code = rng.choice((-1.0, 1.0), (classes, bits))
        gap = ((bits - code @ code.T) / 2 + bits * np.eye(classes)).min()
        if gap > best_gap:
            best, best_gap = code, gap
    return best


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    code: np.ndarray          # languages x bits
    weights: np.ndarray       # features x bits
    bias: np.ndarray
    trust: np.ndarray         # weight of each bit in decoding, summing to the number of bits

    def decode(self, profiles: np.ndarray) -> np.ndarray:
        """Probability-like score per text and language from the loss-weighted distance to each codeword."""
        margin = profiles @ self.weights + self.bias
        loss = np.stack([(np.logaddexp(0, -margin * word) * self.trust).sum(1) for word in self.code], axis=1)
        low = np.exp(loss.min(1, keepdims=True) - loss)
        return low / low.sum(1, keepdims=True)


def fit_language_model(profiles: np.ndarray, labels: list[str], steps: int = 150) -> LanguageModel:
    """Fit one logistic classifier per code bit by accelerated gradient descent, classes weighted equally."""
    languages = tuple(sorted(set(labels)))
    code = codewords(len(languages))
    index = np.searchsorted(np.array(languages), np.array(labels))
    share = 1.0 / (np.bincount(index)[index] * len(languages))
    target = code[index]
    x = profiles.astype(np.float32)
    w, b = np.zeros((x.shape[1], code.shape[1]), np.float32), np.zeros(code.shape[1], np.float32)
    vw, vb = w.copy(), b.copy()
    for _ in range(steps):
        aw, ab = w + 0.9 * vw, b + 0.9 * vb
        pull = (share[:, None] * target / (1 + np.exp(target * (x @ aw + ab)))).astype(np.float32)
        vw = 0.9 * vw + 8.0 * (x.T @ pull - 1e-5 * aw)
        vb = 0.9 * vb + 8.0 * pull.sum(0)
        w, b = w + vw, b + vb
    right = ((np.sign(x @ w + b) == target) * share[:, None]).sum(0)
    trust = np.clip(2 * right - 1, 0.05, 1)
    return LanguageModel(languages, code, w, b, trust * len(trust) / trust.sum())


def train(labelled: DataFrame, *, per_language: int = 800) -> LanguageModel | None:
    """Train on texts (columns doc_id, text, lang) with a known language; None without any.

    The sample is bounded: about ``per_language`` texts of each language,
    whole, chosen by a hash of doc_id.
    """
    known = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")

    def profiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(lang, p.astype(np.float16).tobytes()) for lang, text in zip(batch["lang"], batch["text"])
                    if (p := ngram_profile(text)) is not None]
            yield pd.DataFrame(rows, columns=["lang", "profile"])

    rows = (sample_per_class(known, "lang", "doc_id", per_language)
            .mapInPandas(profiles, "lang string, profile binary").collect())
    if not rows:
        return None
    rows.sort(key=lambda r: (r.lang, bytes(r.profile)))  # the sum's order, and so the model, is the same each run
    x = np.stack([np.frombuffer(bytes(r.profile), dtype=np.float16) for r in rows])
    return fit_language_model(x, [r.lang for r in rows])


def identify(docs: DataFrame, model: LanguageModel | None, *, close: float = 0.2) -> DataFrame:
    """Language of every whole text: doc_id, lang_pred, score (0 to 1) and ambiguous.

    Only the text is read.  Null texts and texts without a letter are ``und``
    with score 0, as is every text without a model.  ``ambiguous`` marks texts
    whose two best languages lie within ``close``.  One row per input row.
    """
    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for start in range(0, len(whole), 512):
                batch = whole.iloc[start:start + 512]
                found = [ngram_profile(t) if model else None for t in batch["text"]]
                known = [i for i, p in enumerate(found) if p is not None]
                lang = np.full(len(batch), UNDETERMINED, dtype=object)
                score, unsure = np.zeros(len(batch)), np.zeros(len(batch), dtype=bool)
                if known:
                    p = model.decode(np.stack([found[i] for i in known]))
                    ranked = np.sort(p, axis=1)
                    lang[known] = np.array(model.languages, dtype=object)[p.argmax(1)]
                    score[known] = ranked[:, -1]
                    unsure[known] = ranked[:, -1] - (ranked[:, -2] if p.shape[1] > 1 else 0) < close
                yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy(), "lang_pred": lang, "score": score,
                                    "ambiguous": unsure})

    return docs.select("doc_id", "text").mapInPandas(
        predict, "doc_id long, lang_pred string, score double, ambiguous boolean")


def best_language(text: Column, model: LanguageModel) -> Column:
    """The most likely language of each text, however close the second; null for null texts and those without a letter."""
    def predict(texts: pd.Series) -> pd.Series:
        profiles = map(ngram_profile, texts)
        return pd.Series([None if p is None else model.languages[model.decode(p[None]).argmax()] for p in profiles],
                         index=texts.index, dtype=object)

    return F.pandas_udf(predict, "string")(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document; a quarter of the ids is held out of training."""
    docs = read_table(spark, folder, "documents")
    held_out = id_remainder("doc_id", 4) == 2
    found = identify(docs, train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
