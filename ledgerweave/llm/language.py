"""Language identification by string kernels.

Two texts are as alike as the letter n-grams (one to four letters) that both contain:
K(a, b) = |A and B| / sqrt(|A| |B|), with A and B their sets of n-grams. A bounded sample of
labelled texts gives the landmarks of a Nyström approximation of that kernel and the weights
of one ridge regression per language. Since the kernel is a product of presence vectors, a
batch of texts is scored by one matrix product with the landmarks folded into the weights.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerweave.llm.frames import map_batches, texts

BUCKETS = 1 << 15  # n-grams are told apart by a hash into so many
LONGEST = 4
STEP = 1 << 20  # letters looked at together


def letters(text: str) -> np.ndarray:
    """Code points of the lower-cased text, everything but letters as one blank."""
    low = text.lower()
    if not low.isascii():
        low = "".join([c if c.isalpha() else " " for c in low]) if not LATIN.issuperset(low) else low
    points = np.frombuffer(low.encode("utf-32-le", "replace"), dtype=np.uint32)
    small = np.minimum(points, 0x250)
    return np.where(IS_LETTER[small], points, 32).astype(np.uint32)


LATIN = frozenset(map(chr, range(0x250)))
IS_LETTER = np.array([chr(i).isalpha() for i in range(0x250)] + [True])


def presence(text: str, row: np.ndarray) -> bool:
    """Marks in ``row`` the n-grams that the text contains; False if it has no letter."""
    points = letters(text)
    if not (points != 32).any():
        return False
    for start in range(0, len(points), STEP):
        part = points[max(0, start - LONGEST + 1):start + STEP]
        mixed = np.zeros(len(part) + 1, dtype=np.uint32)
        for n in range(1, LONGEST + 1):
            if len(part) < n:
                break
            mixed = mixed[:len(part) - n + 1] * np.uint32(0x9E3779B1) + part[n - 1:] + np.uint32(n)
            row[(mixed * np.uint32(0x85EBCA6B)) >> np.uint32(17)] = 1
    return True


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # n-gram buckets x languages: landmarks times regression weights
    offset: np.ndarray

    def scores(self, batch: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Scores of texts x languages, and which texts have a letter."""
        rows = np.zeros((len(batch), BUCKETS), dtype=np.float32)
        has = np.array([presence(t, r) for t, r in zip(batch, rows)], dtype=bool)
        size = np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))
        return rows @ self.weights / size + self.offset, has


def fit(sample: list[tuple[str, str]], landmarks: int = 400, ridge: float = 1e-3, seed: int = 1) -> LanguageModel:
    """Learns from (language, text) pairs; texts without letters are left out."""
    languages = sorted({lang for lang, _ in sample})
    rows = np.zeros((len(sample), BUCKETS), dtype=np.float32)
    has = np.array([presence(t, r) for (_, t), r in zip(sample, rows)], dtype=bool)
    if not has.any():
        return LanguageModel(languages, np.zeros((BUCKETS, len(languages)), np.float32), np.zeros(len(languages)))
    rows = rows[has]
    rows /= np.sqrt(rows.sum(axis=1, keepdims=True))
    truth = np.array([languages.index(lang) for (lang, _), h in zip(sample, has) if h])
    marks = rows[np.random.default_rng(seed).permutation(len(rows))[:landmarks]]
    value, vector = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    keep = value > 1e-6 * value.max()
    root = vector[:, keep] / np.sqrt(value[keep])
    features = rows @ marks.T @ root
    target = np.eye(len(languages))[truth]
    # Every language weighs the same, however many texts the sample has of it.
    weight = (1 / np.bincount(truth, minlength=len(languages)).clip(1))[truth][:, None]
    mean_x, mean_y = (features * weight).sum(0) / weight.sum(), (target * weight).sum(0) / weight.sum()
    x, y = features - mean_x, target - mean_y
    beta = np.linalg.solve(x.T @ (x * weight) + ridge * np.eye(x.shape[1]), x.T @ (y * weight))
    return LanguageModel(languages, (marks.T @ (root @ beta)).astype(np.float32), mean_y - mean_x @ beta)


def learn(labelled: DataFrame, per_language: int = 300, id_col: str = "doc_id", text_col: str = "text",
          lang_col: str = "lang") -> LanguageModel:
    """Fits on at most ``per_language`` labelled texts of each language, chosen by a hash of the id.

    The bound holds for any size of input; texts are only read for the chosen ids.
    """
    ids = labelled.select(F.col(id_col).alias("chosen_id"), F.col(lang_col).alias("chosen_lang")) \
        .filter("chosen_lang is not null")
    order = Window.partitionBy("chosen_lang").orderBy(F.xxhash64("chosen_id"), "chosen_id")
    chosen = ids.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= per_language)
    rows = labelled.select(F.col(id_col).alias("chosen_id"), F.col(text_col).alias("chosen_text")) \
        .join(F.broadcast(chosen), "chosen_id").filter("chosen_text is not null") \
        .select("chosen_id", "chosen_lang", "chosen_text").collect()
    return fit([(r[1], r[2]) for r in sorted(rows)])


def identify(df: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
             carry: bool = False) -> DataFrame:
    """Per row: doc_id, lang_pred and score (0 to 1) of the whole text.

    A null text or one without a letter is ``und`` with score 0, as is every text if the
    model has seen no language. Equal texts get equal results. Extra columns are ignored, or
    with ``carry`` handed on in a struct named ``row``.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def predict(cols):
        model = shared.value
        if not model.languages:
            return {"doc_id": cols["doc_id"], "lang_pred": ["und"] * len(cols["doc_id"]), "score": [0.0] * len(cols["doc_id"])}
        scores, has = model.scores(cols["text"])
        best = scores.argmax(axis=1)
        return {"doc_id": cols["doc_id"],
                "lang_pred": [model.languages[b] if h else "und" for b, h in zip(best, has)],
                "score": np.where(has, scores.max(axis=1).clip(0, 1), 0).astype(float).tolist()}

    return map_batches(texts(df, id_col, text_col, carry), predict,
                       {"doc_id": "bigint", "lang_pred": "string", "score": "double"}, rows=64)
