"""Text quality by regularised quadratic discriminant analysis.

Each text becomes a dozen transformed statistics of its letters, words and lines. Good and bad
texts are two Gaussians over them, each with its own covariance, shrunk towards the pooled one
and towards its diagonal so that it stays invertible. Their means and covariances come from
sums over all labelled rows, so fitting needs no sample. The score is the probability of the
good class, from the difference of the two log-densities.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerweave.llm.frames import map_batches, settled, texts

# Kinds of characters: lower case, upper case, digit, blank, line end, common punctuation, other.
LOWER, UPPER, DIGIT, BLANK, LINE, STOP, OTHER = range(7)


def kind(c: str) -> int:
    if c == "\n":
        return LINE
    for k, found in ((UPPER, c.isupper()), (LOWER, c.isalpha()), (DIGIT, c.isdigit()), (BLANK, c.isspace()),
                     (STOP, c in ".,;:?'\"()-")):
        if found:
            return k
    return OTHER


KINDS = np.array([kind(chr(i)) for i in range(0x250)] + [LOWER], dtype=np.uint8)
STATISTICS = ("letters", "upper", "digit", "blank", "line", "stop", "other", "word_length", "distinct_words",
              "repeated_words", "distinct_lines", "longest_word")


def statistics(text: str) -> list[float]:
    """The transformed statistics of a text: logarithms of sizes, square roots of shares."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)
    counts = np.bincount(KINDS[np.minimum(points, 0x250)], minlength=7)
    words, lines = text.split(), text.split("\n")
    n, w = max(len(text), 1), max(len(words), 1)
    share = np.sqrt(counts / n)
    repeated = sum(map(eq, words, words[1:])) / w
    return [float(np.log1p(counts[LOWER] + counts[UPPER])), *map(float, share[1:]),
            float(np.log1p(n / w)), float(np.log(max(len(set(words)), 1)) / np.log(w + 1)), repeated ** 0.5,
            (len(set(lines)) / len(lines)) ** 0.5, float(np.log1p(max(map(len, words), default=0)))]


def describe(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id and the statistics of the whole text (null: of an empty one)."""
    return map_batches(texts(df, id_col, text_col),
                       lambda cols: {"doc_id": cols["doc_id"], "stats": list(map(statistics, cols["text"]))},
                       {"doc_id": "bigint", "stats": "array<double>"})


@dataclass
class Discriminant:
    """Of both classes: log of the prior, mean, and inverse Cholesky factor with its log-determinant."""

    prior: np.ndarray
    mean: np.ndarray
    inverse: np.ndarray
    log_det: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        density = [p - 0.5 * (((x - m) @ i.T) ** 2).sum(axis=1) - d
                   for p, m, i, d in zip(self.prior, self.mean, self.inverse, self.log_det)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit(count: np.ndarray, total: np.ndarray, square: np.ndarray, shrink: float = 0.1,
        ridge: float = 1e-3) -> Discriminant:
    """From each class's count, sums, and sums of products. A class without rows takes the
    pooled mean and covariance and half a row, so that scores stay defined."""
    n = np.maximum(count, 0.5)
    everything = max(count.sum(), 1)
    pooled_mean = total.sum(0) / everything
    pooled = square.sum(0) / everything - np.outer(pooled_mean, pooled_mean)
    mean = np.array([t / c if c else pooled_mean for c, t in zip(count, total)])
    inverse, log_det = [], []
    for c, m, s in zip(count, mean, square):
        own = s / c - np.outer(m, m) if c else pooled
        own = (1 - shrink) * own + shrink * np.diag(np.diag(pooled)) + ridge * np.eye(len(m))
        factor = np.linalg.cholesky(own)
        inverse.append(np.linalg.inv(factor))
        log_det.append(np.log(np.diag(factor)).sum())
    return Discriminant(np.log(n / n.sum()), mean, np.array(inverse), np.array(log_det))


def learn(described: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality") -> Discriminant:
    """Fits on every described row with a label of 0 or 1; the driver gets two rows of sums."""
    d = len(STATISTICS)
    known = labels.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(label_col).cast("int").alias("label")) \
        .filter("label in (0, 1)")
    s = [F.col("stats")[i] for i in range(d)]
    sums = [F.count("*"), *map(F.sum, s), *(F.sum(s[i] * s[j]) for i in range(d) for j in range(i + 1))]
    count, total, square = np.zeros(2), np.zeros((2, d)), np.zeros((2, d, d))
    rows = described.join(known, "doc_id").groupBy("label").agg(*(c.alias(f"s{i}") for i, c in enumerate(sums)))
    for label, n, *rest in rows.collect():
        count[label], total[label] = n, rest[:d]
        square[label][np.tril_indices(d)] = rest[d:]
        square[label] += np.tril(square[label], -1).T
    return fit(count, total, square)


def score(df: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``df``: doc_id and score (0 to 1, higher: better), learnt from ``labels``.

    Texts are read once: their statistics are written to the shared checkpoint folder, then
    fitted and scored. Null and empty texts are scored like any other. With an empty table of
    labels every score is 0.5. Equal texts get equal scores.
    """
    described = settled(describe(df, id_col, text_col))
    shared = df.sparkSession.sparkContext.broadcast(learn(described, labels))
    return map_batches(described, lambda cols: {
        "doc_id": cols["doc_id"], "score": shared.value.score(np.array(cols["stats"])).tolist()},
        {"doc_id": "bigint", "score": "double"}, rows=10_000)
