"""Shared text rules: words, ASCII case folding, deterministic splits and bounded training samples."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than space and the control characters tab to carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def words(text: str | None) -> list[bytes]:
    """UTF-8 words of a text with A-Z lower-cased (bytes.lower and bytes.split know ASCII only)."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def word_hashes(items: list[bytes]) -> np.ndarray:
    """64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, items), dtype=np.uint64, count=len(items))


def id_remainder(column: str, modulus: int) -> Column:
    """crc32 of the id written as text, modulo ``modulus``: a split that any reader can repeat."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % F.lit(modulus)


def sample_per_class(labelled: DataFrame, label: str, key: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of every class, chosen by a hash of the key.

    Classes with fewer rows are kept whole.  The choice depends on the rows
    alone, so reruns agree, and no class is gathered in one task.
    """
    shares = labelled.groupBy(label).agg((F.lit(float(per_class)) / F.count("*")).alias("_share"))
    draw = F.pmod(F.xxhash64(F.col(key), F.lit(17)), F.lit(1_000_000)) / F.lit(1_000_000.0)
    # One row per class: small enough to send to every task, so the texts stay where they are.
    return labelled.join(F.broadcast(shares), label).where(draw < F.col("_share")).drop("_share")
