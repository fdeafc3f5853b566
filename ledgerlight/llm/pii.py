"""Personal data in text: e-mail and IP addresses, card and phone numbers.

Fixed patterns find the well-formed cases.  A character tagger, trained on
spans that the patterns label in a sample of the corpus and on looser ways of
writing them, adds cases the patterns miss, such as a phone number without its
plus sign.  It reads overlapping windows; every character takes its tag from
the window in which it lies furthest from an edge, and the spans are read from
that one sequence.

All four kinds hold a digit or an at sign, so windows without either are
skipped without loss.
"""

from __future__ import annotations

from collections.abc import Iterator
import hashlib
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.llm.tagger import Tagger
from ledgerlight.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]         # start, end (exclusive), index in KINDS; code points

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match always begins at the start of a run of digits, which keeps long runs linear.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]")


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def base_spans(text: str) -> list[Span]:
    """Well-formed cases, leftmost and non-overlapping within each kind, by start and then kind."""
    found: list[Span] = []
    last = before = 0               # end of the last address, place after the last at sign
    at = text.find("@")
    while at >= 0:
        if at >= last:
            run = text[max(last, before):at]
            start = at - len(run) + len(run.rstrip(LOCAL))
            match = DOMAIN.match(text, at) if start < at else None
            if match:
                found.append((start, match.end(), 0))
                last = match.end()
        before = at + 1
        at = text.find("@", before)
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            found.append((m.start(), m.end(), 1))
    for m in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", m[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), m.end(), 2))
    for m in PHONE.finditer(text):
        if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
            found.append((m.start(), m.end(), 3))
    return sorted(found, key=lambda s: (s[0], s[2]))


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind in spans)


# --- tagger: character classes, windows, training spans ---------------------------------------------------------

WINDOW, STRIDE = 64, 32
TAGS = 1 + 2 * len(KINDS)           # outside; begin and inside of each kind
MARKS = "@.+-() _%,:;/\n\t\"'=#<>[]"
CLASSES = 6 + len(MARKS)


def _classes() -> np.ndarray:
    """Class of each ASCII character: padding, lower, upper, digit, mark by itself, other."""
    table = np.full(128, 4, dtype=np.uint8)
    table[97:123], table[65:91], table[48:58] = 1, 2, 3
    for i, mark in enumerate(MARKS):
        table[ord(mark)] = 6 + i
    return table


CLASS = _classes()


def character_classes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)
    return np.where(codes < 128, CLASS[np.minimum(codes, 127)], 5).astype(np.uint8)


def tag_row(spans: list[Span], size: int) -> np.ndarray:
    tags = np.zeros(size, dtype=np.int64)
    for start, end, kind in spans:
        tags[start:end] = 2 + 2 * kind
        tags[start] = 1 + 2 * kind
    return tags


def looser(piece: str, kind: int, rng: np.random.Generator) -> str:
    """The same datum as people also write it."""
    digits = NOT_DIGIT.sub("", piece)
    if kind == 0:
        return piece.replace("@", " @ ") if rng.random() < 0.5 else piece.replace("@", "(@)")
    if kind == 3 and len(digits) >= 10:
        area, rest, end = digits[-10:-7], digits[-7:-4], digits[-4:]
        return (f"({area}) {rest}-{end}", f"{area}-{rest}-{end}", f"{area}.{rest}.{end}")[rng.integers(3)]
    return piece


def training_windows(texts: list[str], seed: int = 9) -> tuple[np.ndarray, np.ndarray]:
    """Windows around labelled spans, as written and loosened, and windows with digits but no personal data."""
    rng, rows, tags = np.random.default_rng(seed), [], []

    def add(text: str, spans: list[Span], first: int) -> None:
        part = text[first:first + WINDOW]
        inside = [(max(a - first, 0), min(b - first, WINDOW), k) for a, b, k in spans if a < first + WINDOW and b > first]
        rows.append(np.pad(character_classes(part), (0, WINDOW - len(part))))
        tags.append(tag_row(inside, WINDOW))

    for text in texts:
        spans = []
        for span in base_spans(text):
            if not spans or span[0] >= spans[-1][1]:
                spans.append(span)
        for start, end, kind in spans:
            for piece in (text[start:end], looser(text[start:end], kind, rng)):
                left, right = text[max(0, start - WINDOW):start], text[end:end + WINDOW]
                own = left + piece + right
                near = [(len(left), len(left) + len(piece), kind)]
                near += [(a - start + len(left), b - start + len(left), k) for a, b, k in spans
                         if b <= start and a >= start - len(left)]
                add(own, near, max(0, len(left) - int(rng.integers(0, WINDOW - 8))))
        for m in re.finditer(r"[0-9]{3,}", text):
            if not any(a < m.end() + WINDOW and b > m.start() - WINDOW for a, b, _ in spans):
                add(text, [], max(0, m.start() - int(rng.integers(0, WINDOW - 8))))
    return np.array(rows, np.uint8).reshape(-1, WINDOW), np.array(tags, np.int64).reshape(-1, WINDOW)


SIGNAL = re.compile(r"@|[0-9]{3}")
AROUND = 160


def train(docs: DataFrame, *, passages: int = 1500, hidden: int = 16, epochs: int = 10) -> Tagger | None:
    """Train on at most ``passages`` passages around digits and at signs, chosen by a hash of their text.

    All documents are searched.  A passage counts once however often it is repeated.  Returns None when no passage holds a labelled span.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                last = 0
                for m in SIGNAL.finditer(text):
                    if m.start() >= last:
                        rows.append(text[max(0, m.start() - AROUND):m.start() + AROUND])
                        last = m.start() + AROUND
            yield pd.DataFrame({"passage": pd.Series(rows, dtype=object)})

    chosen = (docs.select("text").where(F.col("text").rlike(SIGNAL.pattern)).mapInPandas(cut, "passage string")
              .distinct().orderBy(F.xxhash64("passage", F.lit(23)), "passage").limit(passages))
    x, tags = training_windows([r.passage for r in chosen.collect()])
    if not tags.any():
        return None
    return Tagger.new(CLASSES, TAGS, hidden, seed=1).fit(x, tags, epochs=epochs)


def plausible(piece: str, kind: int) -> bool:
    """Shape that any writing of the kind has; what the tagger proposes beyond it is noise."""
    digits = NOT_DIGIT.sub("", piece)
    if kind == 0:
        return re.fullmatch(r"[\w.%+-]{1,64}\s?\(?@\)?\s?[\w-]+(\.[\w-]+)+", piece) is not None
    if kind == 1:
        parts = re.split(r"\s?\.\s?", piece)
        return len(parts) == 4 and all(re.fullmatch(r"[0-9]{1,3}", p) and int(p) <= 255 for p in parts)
    if kind == 2:
        return 12 <= len(digits) <= 19 and passes_luhn(digits) and re.fullmatch(r"[0-9 ./-]+", piece) is not None
    groups = re.findall(r"[0-9]+", piece)
    return (9 <= len(digits) <= 15 and len(groups) >= 3 and re.fullmatch(r"[+(]?[0-9][0-9 ().-]+[0-9]", piece) is not None
            and re.fullmatch(r"[0-9]+(\.[0-9]+){3}", piece) is None)


def splits_number(text: str, place: int) -> bool:
    return 0 < place < len(text) and text[place - 1] in "0123456789" and text[place] in "0123456789"


def tagged_spans(text: str, tagger: Tagger) -> list[Span]:
    """Spans of the whole text as the tagger sees it."""
    classes = character_classes(text)
    signal = np.flatnonzero((classes == 3) | (classes == 6))
    if not len(signal):
        return []
    # Window k covers k*STRIDE .. k*STRIDE+WINDOW; take all that touch a digit or an at sign, and their neighbours.
    near = np.unique(np.concatenate([signal // STRIDE + d for d in (-2, -1, 0, 1)]))
    near = near[(near >= 0) & (near * STRIDE < len(classes))]
    tags = np.zeros(len(classes) + 2 * WINDOW, dtype=np.int64)
    depth = np.full(len(tags), -1)
    padded = np.pad(classes, (0, 2 * WINDOW))
    own_depth = np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1])
    for part in np.array_split(near, -(-len(near) // 512)):
        decoded = tagger.decode(padded[part[:, None] * STRIDE + np.arange(WINDOW)])
        for k, row in zip(part, decoded):
            place = slice(k * STRIDE, k * STRIDE + WINDOW)
            deeper = own_depth > depth[place]
            tags[place][deeper] = row[deeper]
            depth[place][deeper] = own_depth[deeper]
    found = []
    change = np.flatnonzero(np.diff(np.concatenate([[0], (tags + 1) // 2, [0]])) | np.concatenate([tags % 2 == 1, [False]]))
    for start, end in zip(change, change[1:]):
        kind = (tags[start] + 1) // 2 - 1
        if kind >= 0 and end <= len(text) and not splits_number(text, start) and not splits_number(text, end) \
                and plausible(text[start:end], kind):
            found.append((int(start), int(end), int(kind)))
    return found


def all_spans(text: str, base: list[Span], tagger: Tagger | None) -> list[Span]:
    """Base spans, which always stay, and those of the tagger that overlap none of them."""
    more = tagged_spans(text, tagger) if tagger else []
    if not more:
        return base
    starts, reach = [s[0] for s in base], np.maximum.accumulate([s[1] for s in base]) if base else []
    free = [s for s in more if not (i := int(np.searchsorted(starts, s[1]))) or reach[i - 1] <= s[0]]
    return sorted(base + free, key=lambda s: (s[0], s[2]))


def find_personal_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """Personal data of every whole text: doc_id, counts and digest of the base spans, and all spans.

    ``spans`` lists kind:start:end in code points, end exclusive, joined by
    commas.  Null texts count as empty.  One row per input row; other columns
    are ignored.
    """
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            text = text or ""
            base = base_spans(text)
            counts = [sum(s[2] == k for s in base) for k in range(len(KINDS))]
            rows.append((*counts, hashlib.sha256(written(base).encode()).hexdigest(), written(all_spans(text, base, tagger))))
        return pd.DataFrame(rows, columns=[*[f"n_{k}" for k in KINDS], "base_sha256", "spans"])

    found = F.pandas_udf(find, "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
    return docs.select("doc_id", found("text").alias("_found")).select("doc_id", "_found.*")


def mask_personal_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """The documents with each found span replaced by its kind in angle brackets; all columns are kept."""
    def mask(texts: pd.Series) -> pd.Series:
        masked = []
        for text in texts:
            if text:
                parts, last = [], 0
                for start, end, kind in all_spans(text, base_spans(text), tagger):
                    if start >= last:
                        parts += [text[last:start], f"<{KINDS[kind]}>"]
                    last = max(last, end)
                text = "".join([*parts, text[last:]])
            masked.append(text)
        return pd.Series(masked, index=texts.index, dtype=object)

    return docs.withColumn("text", F.pandas_udf(mask, "string")("text"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Find personal data in every document."""
    docs = read_table(spark, folder, "documents")
    return find_personal_data(docs, train(docs))
