"""Name the language of a text: first its family, then the language within it.

Texts are described by hashed one- to three-letter sequences of their words. A
multinomial model chooses the language family; inside it, one linear support
vector machine for each pair of languages votes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergewise.llm.arrow import lists, map_batches, texts
from mergewise.session import materialize

#: Language codes of each family; any other code is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
}
UNKNOWN = "und"
WIDTH = 2048
#: Most documents of one language to learn from.
SAMPLE = 1500
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def letter_profile(text: str, width: int = WIDTH) -> np.ndarray | None:
    """Unit vector of hashed letter sequences with damped counts; None without letters."""
    plain = _NOT_LETTERS.sub(" ", f" {text.lower()} ")
    # Fractions, superscripts and numeral signs are word characters but no letters.
    if not any(map(str.isalpha, plain)):
        return None
    codes = np.frombuffer(plain.encode("utf-32-le", "replace"), "<u4")
    one = codes[1:-1] * np.uint32(2654435761)
    two = one ^ (codes[:-2] * np.uint32(2246822519))
    three = two ^ (codes[2:] * np.uint32(3266489917))
    counts = sum(np.bincount((x ^ (x >> np.uint32(15))) % np.uint32(width), minlength=width) for x in (one, two, three))
    damped = np.log1p(counts)
    return damped / np.linalg.norm(damped)


@dataclass(frozen=True)
class LanguageModel:
    """Families with their languages, the family model and the pairwise separators."""

    families: list[list[str]]
    family_weights: np.ndarray
    pairs: dict[tuple[str, str], np.ndarray]

    def predict(self, profile: np.ndarray | None) -> tuple[str, float]:
        """Language and a score in [0, 1]."""
        if profile is None or not self.families:
            return UNKNOWN, 0.0
        row = np.append(profile, 1.0)
        odds = self.family_weights @ row
        chance = np.exp(odds - odds.max())
        chance /= chance.sum()
        best = int(chance.argmax())
        votes = {language: [0, 0.0] for language in self.families[best]}
        worst = {language: 1.0 for language in votes}
        for pair in combinations(self.families[best], 2):
            margin = float(self.pairs[pair] @ row)
            for language, value in zip(pair, (margin, -margin)):
                votes[language][0] += value >= 0
                votes[language][1] += value
                worst[language] = min(worst[language], 1 / (1 + np.exp(-np.clip(4 * value, -500, 500))))
        language = max(votes, key=votes.get)
        return language, float(chance[best] * worst[language])


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [letter_profile(t) for t in texts(batch["text"])]
        kept = pa.array([k for k, r in enumerate(rows) if r is not None], pa.int64())
        profiles = np.array([r for r in rows if r is not None]).reshape(-1, WIDTH)
        yield pa.RecordBatch.from_arrays([batch["lang"].take(kept), lists(profiles)], ["lang", "profile"])


def _weights(model) -> np.ndarray:
    return np.append(model.coefficients.toArray(), model.intercept)


def fit(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows without a language or a letter are left out.

    At most about ``sample`` different texts of each language are used, chosen
    by a hash of the text. Copies count once, so a language with few different
    texts is learned from all of them.
    """
    labelled = labelled.where(F.col("lang").isNotNull()).select("text", "lang")
    different = labelled.groupBy("lang").agg(F.countDistinct(F.xxhash64("text")).alias("texts"))
    counts = {r["lang"]: r["texts"] for r in different.collect()}
    if not counts:
        return LanguageModel([], np.zeros((0, WIDTH + 1)), {})
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample / n))])
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000).distinct()
    rows = materialize(map_batches(chosen, _profiles, "lang string, profile array<double>"))
    known = {r["lang"] for r in rows.select("lang").distinct().collect()}
    family_of = {code: name for name, codes in FAMILIES.items() for code in codes}
    groups: dict[str, list[str]] = {}
    for language in sorted(known):
        groups.setdefault(family_of.get(language, language), []).append(language)
    families = list(groups.values())
    rows = rows.withColumn("features", array_to_vector("profile"))

    family_weights = np.zeros((len(families), WIDTH + 1))
    if len(families) > 1:
        number = F.create_map(*[F.lit(x) for k, own in enumerate(families) for lang in own for x in (lang, float(k))])
        learner = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=30, standardization=False)
        model = learner.fit(rows.withColumn("label", number[F.col("lang")]))
        family_weights = np.c_[model.coefficientMatrix.toArray(), model.interceptVector.toArray()]
    pairs = {}
    for own in families:
        for a, b in combinations(own, 2):
            two = rows.where(F.col("lang").isin(a, b)).withColumn("label", (F.col("lang") == a).cast("double"))
            pairs[a, b] = _weights(LinearSVC(regParam=1e-4, maxIter=30, standardization=False).fit(two))
    return LanguageModel(families, family_weights, pairs)


def _predict(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [model.value.predict(letter_profile(t)) for t in texts(batch["text"])]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
            ["doc_id", "lang_pred", "score"],
        )


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(``doc_id``, ``lang_pred``, ``score``); a text without letters is ``UNKNOWN`` with score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_batches(docs.select("doc_id", "text"), partial(_predict, model=shared), "doc_id long, lang_pred string, score double")
