"""Language identification from character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirescreen.llm.batches import map_rows

UNKNOWN = "und"
BUCKETS = 1 << 15
ORDERS = (1, 2, 3)


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Counts of the lower-cased letters' n-grams by hash bucket; None without letters.

    Everything between letters counts as one space.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return None
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    codes = np.concatenate([[32], np.where(letter, codes, 32)[keep], [32]]).astype(np.uint32)
    counts, rolled = np.zeros(BUCKETS, np.int64), np.zeros(len(codes), np.uint32)
    for n in range(1, max(ORDERS) + 1):
        if len(codes) < n:
            break
        rolled = rolled[: len(codes) - n + 1] * np.uint32(0x01000193) + codes[n - 1 :] + np.uint32(n)
        if n in ORDERS:
            counts += np.bincount(rolled * np.uint32(0x9E3779B1) >> np.uint32(17), minlength=BUCKETS)
    return counts


def _features(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.flatnonzero(counts)
    value = (1 + np.log(counts[at])) * idf[at]
    return at, value / (np.linalg.norm(value) or 1)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit_ftrl(
    rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int,
    alpha: float = 1.0, beta: float = 1.0, l1: float = 1e-3, l2: float = 1e-3, epochs: int = 3,
) -> np.ndarray:
    """Weights of a multinomial logistic regression, learned by follow-the-regularised-
    leader with an elastic-net penalty: coordinates that matter little stay zero."""
    z, n = np.zeros((BUCKETS, classes)), np.zeros((BUCKETS, classes))

    def weights(at) -> np.ndarray:
        pull = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -pull / ((beta + np.sqrt(n[at])) / alpha + l2)

    for epoch in range(epochs):
        for i in np.random.default_rng(epoch).permutation(len(rows)):
            at, value = rows[i]
            w = weights(at)
            error = _softmax(value @ w)
            error[labels[i]] -= 1
            slope = value[:, None] * error
            grown = n[at] + slope**2
            z[at] += slope - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    return weights(slice(None))


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and its calibrated probability; ``und`` and 0 for a text without letters."""
        counts = ngram_counts(text) if self.languages else None
        if counts is None:
            return UNKNOWN, 0.0
        at, value = _features(counts, self.idf)
        chance = _softmax(value @ self.weights[at] / self.temperature)
        best = int(chance.argmax())
        return self.languages[best], float(chance[best])


def train_language_model(
    docs: DataFrame, label_col: str = "lang", text_col: str = "text", id_col: str = "doc_id", sample_rows: int = 6_000
) -> LanguageModel:
    """Learn the languages of ``docs``; rows with a null label or no letters teach nothing.

    Document frequencies of the n-grams come from all labelled documents.  The
    classifier is fitted on about ``sample_rows`` of them, the same number of each
    language where there are enough, picked by a hash of the id.  A fifth of those set
    the temperature that turns scores into honest probabilities.
    """
    known = docs.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(label_col).count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((0, 0)), 1.0)

    def frequencies(part: Iterator[tuple]) -> Iterator[tuple]:
        seen, total = np.zeros(BUCKETS, np.int64), 0
        for (text,) in part:
            counts = ngram_counts(text)
            if counts is not None:
                seen += counts > 0
                total += 1
        yield -1, total
        yield from ((int(i), int(seen[i])) for i in np.flatnonzero(seen))

    found = map_rows(known.select(text_col), frequencies, "bucket int, n long").groupBy("bucket").agg(F.sum("n"))
    frequency = dict(found.collect())  # a row for each bucket at most
    idf = np.log((1 + frequency.pop(-1, 0)) / (1 + np.array([frequency.get(i, 0) for i in range(BUCKETS)]))) + 1

    each = max(1, sample_rows // len(languages))
    rate = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, each / n)])[F.col(label_col)]
    draw = F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(1 << 30)) / (1 << 30)

    def sample(part: Iterator[tuple]) -> Iterator[tuple]:
        for label, order, text in part:
            counts = ngram_counts(text)
            if counts is not None:
                at = np.flatnonzero(counts)
                yield label, order, at.astype("<u2").tobytes(), counts[at].astype("<u4").tobytes()

    rows = map_rows(
        known.where(draw < rate).select(F.col(label_col).cast("string"), F.xxhash64(id_col, text_col), text_col),
        sample, "label string, position long, buckets binary, counts binary",
    ).collect()
    rows.sort(key=lambda r: (r["position"], r["label"]))
    features, labels = [], np.array([languages.index(r["label"]) for r in rows], int)
    for r in rows:
        counts = np.zeros(BUCKETS, np.int64)
        counts[np.frombuffer(r["buckets"], "<u2")] = np.frombuffer(r["counts"], "<u4")
        features.append(_features(counts, idf))
    spare = len(rows) // 5
    weights = fit_ftrl(features[spare:], labels[spare:], len(languages))
    temperature = 1.0
    if spare:
        scores = np.array([value @ weights[at] for at, value in features[:spare]])
        loss = lambda t: -np.log(_softmax(scores / t)[np.arange(spare), labels[:spare]] + 1e-12).mean()
        temperature = float(min(np.geomspace(0.05, 20, 121), key=loss))
    return LanguageModel(languages, idf, weights, temperature)


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score``.

    A text that is null or has no letter gets ``und`` with score 0, as does every text
    if the model knows no language.  Columns named like the added ones are replaced.
    """
    docs = docs.drop("lang_pred", "lang_score")
    schema = docs.schema.fromJson(docs.schema.jsonValue())
    at = docs.columns.index(text_col)

    def rows(part: Iterator[tuple]) -> Iterator[tuple]:
        return ((*row, *model.predict(row[at])) for row in part)

    return map_rows(docs, rows, schema.add("lang_pred", "string").add("lang_score", "double"))


def in_fold(id_col: str, folds: int) -> Column:
    """True for the documents of a fixed 1-in-``folds`` hold-out set."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == 0
