"""Tells the language of texts in two steps: the family first, then the language within it.

A text is described by how often each sequence of three bytes occurs in it, hashed into a fixed number of features. One
model picks the family; for each pair of languages of a family, a linear support vector machine tells the two apart, and
the language that wins most of its duels is taken. All models are fitted by MLlib on a bounded sample of labelled texts,
and are small enough to travel with the tasks that predict.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.text import save

# Closely related languages by their ISO 639-1 codes. A language that is not listed is a family of its own.
FAMILIES = {
    "Germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "Romance": "ca es fr gl it la oc pt ro",
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "Baltic": "lt lv",
    "Celtic": "br cy ga gd",
    "Uralic": "et fi hu",
    "Turkic": "az kk ky tr tt uz",
    "Indo-Aryan": "bn gu hi mr ne pa si ur",
    "Iranian": "fa ku ps tg",
    "Malayo-Polynesian": "id jv mg ms tl",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
UNKNOWN = "und"

_PLAIN = np.arange(256, dtype=np.uint32)
_PLAIN[:128] = ord(" ")  # digits, signs and spaces all separate words alike
for _c in range(ord("a"), ord("z") + 1):
    _PLAIN[_c] = _PLAIN[_c - 32] = _c


def features(text: str, size: int) -> np.ndarray:
    """Square roots of the shares of all hashed byte triples of the whole text, a vector of length 1."""
    letters = _PLAIN[np.frombuffer(b" " + text.encode("utf-8", "replace") + b" ", np.uint8)]
    triples = (letters[:-2] << np.uint32(16)) | (letters[1:-1] << np.uint32(8)) | letters[2:]
    triples = triples[triples != 0x202020]
    buckets = (triples * np.uint32(2654435761)) >> np.uint32(32 - int(size).bit_length() + 1)
    counts = np.bincount(buckets, minlength=size)
    return np.sqrt(counts / max(len(triples), 1))


@dataclass(frozen=True)
class LanguageModel:
    """The fitted models. Each has a column of ``weights`` and a number in ``offsets``: first one for each family (none if
    there is a single one), then one for each pair of ``duels``, positive for the pair's first language."""

    size: int
    families: list[list[str]] = field(default_factory=list)
    duels: list[tuple[str, str]] = field(default_factory=list)
    weights: np.ndarray | None = None
    offsets: np.ndarray | None = None

    def classify(self, text: str) -> tuple[str, float]:
        """The language of a text, and a score from 0 to 1 of how clearly it won."""
        if not self.families:
            return UNKNOWN, 0.0
        family, sure, values = self.families[0], 1.0, []
        if self.weights is not None:
            values = features(text, self.size) @ self.weights + self.offsets
        n_families = len(self.families) if len(self.families) > 1 else 0
        if n_families:
            chances = np.exp(values[:n_families] - max(values[:n_families]))
            family, sure = self.families[int(np.argmax(chances))], float(max(chances) / sum(chances))
        wins = {language: [0, 0.0] for language in family}
        for (a, b), margin in zip(self.duels, values[n_families:], strict=True):
            if a in wins:
                for language, own in ((a, margin), (b, -margin)):
                    wins[language][0] += own > 0
                    wins[language][1] += 1 / (1 + np.exp(-2 * own))
        best = max(wins, key=lambda language: wins[language])
        return best, float(sure * (wins[best][1] / (len(family) - 1) if len(family) > 1 else 1.0))

    def predict(self, docs: DataFrame, text_col: str = "text", into: str = "language") -> DataFrame:
        """Add column ``into``, a struct (lang, score), replacing one of that name.

        Null texts, and texts without a letter, get the language ``und`` and the score 0, as do all texts if the model has
        learned no language.
        """
        def batches(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for some in texts:
                yield pd.DataFrame([self.classify(t) if t else (UNKNOWN, 0.0) for t in some], columns=["lang", "score"])

        told = F.pandas_udf(batches, "lang string, score double")(F.col(text_col))
        letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
        return docs.withColumn(into, told).withColumn(into, F.when(letters, F.col(into)).otherwise(
            F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))))


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 1500, size: int = 2048,
        seed: int = 42) -> LanguageModel:
    """Learn the languages of column ``lang_col``.

    The models see a random sample of about ``per_language`` whole texts of each language, so that their cost doesn't grow
    with the corpus. Rows with a null language, or a text without letters, are left out. ``size``, the number of
    features, must be a power of two.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel(size)
    described = F.pandas_udf(lambda texts: pd.Series([features(t, size) for t in texts]), "array<double>")
    sample = save(rows.sampleBy("lang", {c: min(1.0, per_language / n) for c, n in counts.items()}, seed).select(
        "lang", described("text").alias("features")), "language-sample").withColumn("features", array_to_vector("features"))
    groups: dict[str, list[str]] = {}
    for language in sorted(counts):
        groups.setdefault(FAMILY_OF.get(language, language), []).append(language)
    families = list(groups.values())
    weights, offsets = [], []
    if len(families) > 1:
        number = F.coalesce(*[F.when(F.col("lang").isin(f), float(k)) for k, f in enumerate(families)])
        model = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=40, standardization=False).fit(
            sample.withColumn("label", number))
        weights += list(model.coefficientMatrix.toArray())
        offsets += list(model.interceptVector.toArray())
    duels = [pair for family in families for pair in combinations(family, 2)]
    for a, b in duels:
        model = LinearSVC(regParam=1e-4, maxIter=40, standardization=False).fit(
            sample.filter(F.col("lang").isin(a, b)).withColumn("label", (F.col("lang") == a).cast("double")))
        weights.append(model.coefficients.toArray())
        offsets.append(model.intercept)
    return LanguageModel(size, families, duels, np.array(weights).T if weights else None, np.array(offsets))
