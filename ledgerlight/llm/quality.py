"""Text quality with a factorisation machine.

The inputs are hashed words, statistics of a text's structure and metadata.
Besides a weight per input the machine learns a short vector per input; the
inner product of two vectors is the weight of that pair.  The sum over all
pairs equals half of (sum squared minus sum of squares), so a text is scored in
time linear in its inputs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
import re
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.llm.text import id_remainder, sample_per_class, words
from ledgerlight.sources.tables import read_table

BUCKETS = 1024                      # hashed word features
CLOSERS = (b".", b"!", b"?", b"\"", b")")
SYMBOLS = re.compile(rb"[#$%&*|<>{}\\~^=_@]")
STATISTICS = ("words", "word length", "distinct words", "lines", "repeated lines", "closed lines", "upper case",
              "digits", "symbols", "exclamation marks", "longest word", "empty")


def structure(text: bytes, found: list[bytes]) -> list[float]:
    """One number, roughly within 0 to 1, per entry of ``STATISTICS``."""
    n, size = len(found), max(len(text), 1)
    lines = [line for line in text.split(b"\n") if line.strip()]
    chars = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    return [
        np.log1p(n) / 10,
        sum(map(len, found)) / max(n, 1) / 10,
        len(set(found)) / max(n, 1),
        np.log1p(len(lines)) / 8,
        1 - len(set(lines)) / max(len(lines), 1),
        sum(line.rstrip().endswith(CLOSERS) for line in lines) / max(len(lines), 1),
        chars[65:91].sum() / size,
        chars[48:58].sum() / size * 5,
        len(SYMBOLS.findall(text)) / max(n, 1),
        chars[33] / max(n, 1),
        min(max(map(len, found), default=0), 100) / 100,
        float(n == 0),
    ]


def text_inputs(text: str | None, metadata: Sequence[float | None]) -> np.ndarray:
    """Inputs of the machine: unit-length word counts, structure statistics, metadata (0 and a flag for null)."""
    raw = (text or "").encode("utf-8", "replace")
    found = words(text)
    counts = np.zeros(BUCKETS, dtype=np.float32)
    if found:
        hashes = np.fromiter(map(zlib.crc32, found), dtype=np.uint32, count=len(found))
        counts = np.sqrt(np.bincount(hashes % BUCKETS, minlength=BUCKETS)).astype(np.float32)
        counts /= np.linalg.norm(counts)
    extra = []
    for value in metadata:
        missing = value is None or not np.isfinite(value)
        extra += [0.0 if missing else np.sign(value) * np.log1p(abs(value)) / 12, float(missing)]
    return np.concatenate([counts, structure(raw, found), extra]).astype(np.float32)


@dataclass(frozen=True)
class FactorisationMachine:
    bias: float
    linear: np.ndarray        # inputs
    factors: np.ndarray       # inputs x rank

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        pairs = ((x @ self.factors) ** 2 - (x ** 2) @ (self.factors ** 2)).sum(1) / 2
        return 1 / (1 + np.exp(-np.clip(self.bias + x @ self.linear + pairs, -35, 35)))


def fit_machine(x: np.ndarray, y: np.ndarray, *, rank: int = 8, epochs: int = 40, batch: int = 128,
                step: float = 0.01, decay: float = 1e-4, seed: int = 11) -> FactorisationMachine:
    """Minimise the logistic loss with Adam; labels are 0 or 1."""
    rng = np.random.default_rng(seed)
    share = np.clip(y.mean(), 0.01, 0.99)
    params = [np.array([np.log(share / (1 - share))], np.float32), np.zeros(x.shape[1], np.float32),
              rng.normal(0, 0.02, (x.shape[1], rank)).astype(np.float32)]
    mean, var, t = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for epoch in range(epochs):
        order, rate = rng.permutation(len(x)), step * (1 - epoch / epochs)
        for rows in np.array_split(order, max(1, len(x) // batch)):
            b, w, v = params
            xb, summed = x[rows], x[rows] @ v
            squares = xb ** 2
            raw = b[0] + xb @ w + (summed ** 2 - squares @ v ** 2).sum(1) / 2
            error = ((1 / (1 + np.exp(-np.clip(raw, -35, 35))) - y[rows]) / len(rows)).astype(np.float32)
            slopes = [np.array([error.sum()], np.float32), xb.T @ error + decay * w,
                      xb.T @ (error[:, None] * summed) - (squares.T @ error)[:, None] * v + decay * v]
            t += 1
            for i, slope in enumerate(slopes):
                mean[i] = 0.9 * mean[i] + 0.1 * slope
                var[i] = 0.999 * var[i] + 0.001 * slope ** 2
                params[i] = params[i] - rate * (mean[i] / (1 - 0.9 ** t)) / (np.sqrt(var[i] / (1 - 0.999 ** t)) + 1e-8)
    return FactorisationMachine(float(params[0][0]), params[1], params[2])


def train(docs: DataFrame, labels: DataFrame, *, metadata: Sequence[str] = (),
          per_class: int = 3000) -> FactorisationMachine | None:
    """Train on documents with a label (doc_id, quality of 0 or 1); None without any.

    The sample is bounded: about ``per_class`` labels of each kind with their
    whole texts.  The intercept is then moved to the classes' true shares.
    """
    known = labels.where("quality in (0, 1)").select("doc_id", "quality")
    sample = sample_per_class(known, "quality", "doc_id", per_class)

    def inputs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"].astype("int32"), "x": [
                text_inputs(text, extra).astype(np.float16).tobytes()
                for text, extra in zip(batch["text"], batch[list(metadata)].to_numpy(dtype=float, na_value=np.nan))]})

    # The sample's size is bounded, so it goes to the texts and not they to it.
    rows = (docs.select("doc_id", "text", *metadata).join(F.broadcast(sample), "doc_id")
            .select("doc_id", "text", "quality", *metadata)
            .mapInPandas(inputs, "doc_id long, quality int, x binary").collect())
    if not rows:
        return None
    rows.sort(key=lambda r: (r.doc_id, r.quality, bytes(r.x)))
    x = np.stack([np.frombuffer(bytes(r.x), dtype=np.float16) for r in rows]).astype(np.float32)
    y = np.array([r.quality for r in rows], dtype=np.float32)
    machine = fit_machine(x, y)
    totals = {r.quality: r["count"] for r in known.groupBy("quality").count().collect()}
    if len(totals) == 2:
        shift = np.log(totals[1] / totals[0]) - np.log(y.sum() / max(len(y) - y.sum(), 1))
        machine = FactorisationMachine(machine.bias + float(shift), machine.linear, machine.factors)
    return machine


def score_quality(docs: DataFrame, machine: FactorisationMachine | None, *, metadata: Sequence[str] = (),
                  threshold: float = 0.3) -> DataFrame:
    """Quality of every whole text: doc_id, score (0 to 1, higher is better) and predicted (0 or 1).

    Null texts count as empty and are scored too.  Without a machine every
    score is 0.5.  One row per input row; other columns are ignored.
    """
    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for start in range(0, len(whole), 1024):
                batch = whole.iloc[start:start + 1024]
                extra = batch[list(metadata)].to_numpy(dtype=float, na_value=np.nan)
                score = machine.score(np.stack([text_inputs(t, e) for t, e in zip(batch["text"], extra)])) \
                    if machine else np.full(len(batch), 0.5)
                yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy(), "score": score.astype(float),
                                    "predicted": (score >= threshold).astype("int32")})

    return docs.select("doc_id", "text", *metadata).mapInPandas(predict, "doc_id long, score double, predicted int")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of every document; a fifth of the ids is held out of training."""
    docs = read_table(spark, folder, "documents")
    held_out = id_remainder("doc_id", 5) == 0
    labels = read_table(spark, folder, "labels").select("doc_id", "quality").where(~held_out)
    machine = train(docs, labels, metadata=["n_chars"])
    return score_quality(docs, machine, metadata=["n_chars"]).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted")
