"""Score text quality with a regularised quadratic discriminant.

A document is described by statistics of its whole text (shares of repeated
words, symbols, capitals and the like), put on an open scale by logs and
log-odds. Each class gets a normal density whose covariance is shrunk toward
the pooled one and toward a multiple of the identity. The score is the logistic
value of the difference of the two log densities plus the log prior odds; each
density needs one triangular solve with its stored Cholesky factor.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from operator import eq
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergewise.llm.arrow import lists, map_batches, matrix, texts
from mergewise.session import materialize

STATISTICS = (
    "characters", "word_length", "distinct_words", "repeated_neighbours", "commonest_word", "capitals",
    "digits", "sentence_marks", "other_marks", "words_without_letters", "words_per_line", "repeated_lines",
)
THRESHOLD = 0.3
_KINDS = {"Lu": 1, "Lt": 1, "Nd": 2, "Zs": 4, "Cc": 4}


def _kind(code: int) -> int:
    """0 other letter or mark, 1 capital, 2 digit, 3 sentence mark, 4 space, 5 other sign."""
    c = chr(code)
    return 3 if c in ".,;:?'\"()-" else _KINDS.get(category(c), 0 if category(c)[0] in "LM" else 5)


_TABLE = np.array([_kind(c) for c in range(0x3000)], np.uint8)


def _odds(part: float, whole: float) -> float:
    """Log-odds of a share, kept finite at none and all."""
    return float(np.log((part + 0.01 * whole + 0.05) / (whole - part + 0.01 * whole + 0.05)))


def statistics(text: str) -> list[float]:
    """The transformed ``STATISTICS`` of one text; defined for the empty text too."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    kinds = np.bincount(_TABLE[np.minimum(codes, 0x2FFF)], minlength=6) if len(codes) else np.zeros(6)
    visible = float(kinds.sum() - kinds[4])
    words = text.split()
    counts = Counter(words)
    lines = [x for x in text.split("\n") if x.strip()]
    n = len(words)
    return [
        float(np.log1p(len(text))),
        float(np.log1p(visible / max(n, 1))),
        _odds(len(counts), n),
        _odds(sum(map(eq, words, words[1:])), n),
        _odds(max(counts.values(), default=0), n),
        _odds(kinds[1], visible),
        _odds(kinds[2], visible),
        _odds(kinds[3], visible),
        _odds(kinds[5], visible),
        _odds(sum(k for w, k in counts.items() if not any(map(str.isalpha, w))), n),
        float(np.log1p(n / max(len(lines), 1))),
        _odds(len(lines) - len(set(lines)), len(lines)),
    ]


@dataclass(frozen=True)
class Discriminant:
    """Class means and inverse Cholesky factors over scaled statistics."""

    centre: np.ndarray
    scale: np.ndarray
    means: tuple[np.ndarray, np.ndarray]
    factors: tuple[np.ndarray, np.ndarray]
    log_prior_odds: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        z = (rows - self.centre) / self.scale
        density = []
        for mean, factor in zip(self.means, self.factors):
            inside = (z - mean) @ factor.T
            density.append(np.log(np.diag(factor)).sum() - 0.5 * np.einsum("ij,ij->i", inside, inside))
        return 1 / (1 + np.exp(-np.clip(density[1] - density[0] + self.log_prior_odds, -500, 500)))


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    width = len(STATISTICS) + 1
    sums = np.zeros((2, width, width))
    for batch in batches:
        rows = np.insert(matrix(batch["statistics"], width - 1), 0, 1.0, axis=1)
        label = batch["label"].to_numpy()
        for k in (0, 1):
            own = rows[label == k]
            sums[k] += own.T @ own
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["cell", "value"])


def fit(labelled: DataFrame, pooled: float = 0.2, identity: float = 0.02) -> Discriminant:
    """Fit from rows of ``statistics`` and ``label`` (0 or 1; other labels are left out).

    ``pooled`` and ``identity`` are the two shrinkage weights. Only sums of
    products leave the tasks. A class without rows takes the other's moments;
    without any rows every score is one half.
    """
    rows = labelled.where(F.col("label").isin(0, 1)).select("statistics", F.col("label").cast("int").alias("label"))
    cells = map_batches(rows, _moments, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    width = len(STATISTICS) + 1
    sums = np.zeros(2 * width * width)
    for r in cells.collect():
        sums[r["cell"]] = r["value"]
    sums = sums.reshape(2, width, width)
    n = sums[:, 0, 0]
    if not n.sum():
        one, zero = np.eye(width - 1), np.zeros(width - 1)
        return Discriminant(zero, zero + 1, (zero, zero), (one, one), 0.0)
    whole = sums.sum(axis=0) / n.sum()
    centre = whole[0, 1:]
    scale = np.sqrt(np.maximum(np.diag(whole)[1:] - centre**2, 1e-6))
    means, spreads = [], []
    for k in (0, 1):
        own = sums[k] / n[k] if n[k] else whole
        mean = own[0, 1:]
        means.append((mean - centre) / scale)
        spreads.append((own[1:, 1:] - np.outer(mean, mean)) / np.outer(scale, scale))
    within = (n[0] * spreads[0] + n[1] * spreads[1]) / n.sum()
    factors = []
    for spread in spreads:
        mixed = (1 - pooled) * spread + pooled * within
        mixed = (1 - identity) * mixed + identity * max(np.trace(mixed) / len(mixed), 1e-3) * np.eye(len(mixed))
        factors.append(np.linalg.inv(np.linalg.cholesky(mixed)))
    return Discriminant(centre, scale, tuple(means), tuple(factors), float(np.log((n[1] + 1) / (n[0] + 1))))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = np.array([statistics(t) for t in texts(batch["text"])]).reshape(-1, len(STATISTICS))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], lists(rows)], ["doc_id", "statistics"])


def describe(docs: DataFrame) -> DataFrame:
    """(``doc_id``, ``statistics``) of each document; a null text counts as empty."""
    return map_batches(docs.select("doc_id", "text"), _describe, "doc_id long, statistics array<double>")


def _score(batches: Iterator[pa.RecordBatch], model: Discriminant) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        score = model.score(matrix(batch["statistics"], len(STATISTICS)))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(score)], ["doc_id", "score"])


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(``doc_id``, ``score``): how likely each document is of label 1.

    ``labels`` has ``doc_id`` and ``quality``; give only those to learn from.
    Texts are read once: the model is fitted on, and applied to, the stored
    statistics.
    """
    described = materialize(describe(docs))
    model = fit(described.join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id"))
    return map_batches(described, partial(_score, model=model), "doc_id long, score double")


def _keep(batches: Iterator[pa.RecordBatch], model: Discriminant, threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = np.array([statistics(t) for t in texts(batch["text"])]).reshape(-1, len(STATISTICS))
        yield batch.filter(pa.array(model.score(rows) >= threshold))


def drop_low_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores ``threshold`` or more."""
    known = docs.select("doc_id", "text").join(labels.select("doc_id").distinct(), "doc_id", "left_semi")
    model = fit(describe(known).join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id"))
    return map_batches(docs, partial(_keep, model=model, threshold=threshold), docs.schema)
