"""Quality scores by regularised quadratic discriminant analysis of document statistics.

Each text is reduced to a few transformed statistics (length, word length, shares of
capitals, digits, symbols and so on). Both classes are modelled as Gaussians whose
covariances are shrunk towards their diagonals. A text's score follows from the
difference of the two log-densities, computed from Mahalanobis distances with
Cholesky factors made once. Texts are read once; the fit takes all labelled rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.labels import training_labels
from staylens.llm.storage import staged
from staylens.llm.words import blocks, distinct, mixed

STATISTICS = (
    "words", "word_length", "capitals", "digits", "symbols", "stops", "other_bytes", "lines", "repeats", "variety", "entropy",
)
SHRINKAGE = 0.1
LEAST_VARIANCE = 1e-4
SCORE_LIMIT = 30.0

_BYTES = np.arange(256)
_CLASSES = np.stack(
    [
        (_BYTES >= 65) & (_BYTES <= 90),
        (_BYTES >= 97) & (_BYTES <= 122) | (_BYTES >= 128),
        (_BYTES >= 48) & (_BYTES <= 57),
        np.isin(_BYTES, list(b"\"#$%&*+/<=>@[\\]^_`{|}~!")),
        np.isin(_BYTES, list(b".,;:?'()-")),
        _BYTES >= 128,
        _BYTES == 10,
    ],
    axis=1,
).astype(np.float64)


def statistics(texts: pa.Array) -> np.ndarray:
    """A row of ``STATISTICS`` for each text; shares are arcsine-transformed, counts are logarithms."""
    counts = np.zeros((len(texts), 256))
    for k, text in enumerate(texts):
        counts[k] = np.bincount(np.frombuffer((text.as_py() or "").encode(), np.uint8), minlength=256)
    words, repeats, variety = (np.zeros(len(texts)) for _ in range(3))
    for block in blocks(texts):
        hashes, bounds = block.words()
        n = len(block.lengths)
        rows = np.repeat(np.arange(n), np.diff(bounds))
        here = slice(block.first, block.first + n)
        words[here] = np.diff(bounds)
        repeats[here] = np.bincount(rows[1:][(hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])], minlength=n)
        once = distinct((mixed(hashes) & np.uint64((1 << 40) - 1)) | (rows.astype(np.uint64) << np.uint64(40)))
        variety[here] = np.bincount((once >> np.uint64(40)).astype(np.int64), minlength=n)
    capitals, small, digits, symbols, stops, other, breaks = (counts @ _CLASSES).T
    size = np.maximum(counts.sum(axis=1), 1)
    share = counts / size[:, None]
    entropy = -(share * np.log2(np.where(share > 0, share, 1))).sum(axis=1)
    angle = lambda part, whole: np.arcsin(np.sqrt(np.clip(part / np.maximum(whole, 1), 0, 1)))
    return np.stack(
        [
            np.log1p(words),
            np.log1p(size / np.maximum(words, 1)),
            angle(capitals, capitals + small),
            angle(digits, size),
            angle(symbols, size),
            angle(stops, size),
            angle(other, size),
            np.log1p(breaks) - np.log1p(words),
            angle(repeats, words),
            np.log1p(variety) / np.log1p(np.maximum(words, 1)),
            entropy,
        ],
        axis=1,
    )


@dataclass
class Gaussian:
    """One class: its share, mean and the inverse Cholesky factor of its covariance."""

    log_share: float
    mean: np.ndarray
    whitening: np.ndarray

    @classmethod
    def of(cls, share: float, mean: np.ndarray, covariance: np.ndarray, shrinkage: float = SHRINKAGE) -> Gaussian:
        diagonal = np.diag(np.diag(covariance) + LEAST_VARIANCE)
        factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * diagonal + LEAST_VARIANCE * np.eye(len(mean)))
        return cls(float(np.log(share)), mean, np.linalg.inv(factor))

    def log_density(self, x: np.ndarray) -> np.ndarray:
        """Up to a constant that is the same for every class."""
        distance = (((x - self.mean) @ self.whitening.T) ** 2).sum(axis=1)
        return self.log_share + np.log(np.diag(self.whitening)).sum() - distance / 2


def probability(x: np.ndarray, low: Gaussian, high: Gaussian) -> np.ndarray:
    """Probability of the class ``high`` for each row of statistics."""
    return 1 / (1 + np.exp(np.clip(low.log_density(x) - high.log_density(x), -SCORE_LIMIT, SCORE_LIMIT)))


def statistics_column(text: Column) -> Column:
    """``statistics`` of whole texts as an array; null counts as empty."""

    @F.arrow_udf("array<double>")
    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array(list(statistics(texts)), pa.list_(pa.float64()))

    return of_texts(text)


def fit(measured: DataFrame, labels: DataFrame, name: str = "quality") -> tuple[Gaussian, Gaussian] | None:
    """Both classes' Gaussians from all labelled rows of ``measured`` (doc_id, x) outside the held-out fold.

    Means and covariances are aggregated by Spark; only they reach the driver. None if
    a class has fewer than two labelled rows.
    """
    size = len(STATISTICS)
    known = measured.join(training_labels(labels, name), "doc_id").select("label", *[F.col("x")[k].alias(f"x{k}") for k in range(size)])
    moments = known.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(f"x{i}").alias(f"m{i}") for i in range(size)],
        *[F.covar_samp(f"x{i}", f"x{j}").alias(f"c{i}_{j}") for i in range(size) for j in range(i, size)],
    )
    rows = {r["label"]: r for r in moments.collect()}
    if any(label not in rows or rows[label]["n"] < 2 for label in (0, 1)):
        return None
    total = sum(r["n"] for r in rows.values())
    pairs = lambda r: np.array([[r[f"c{min(i, j)}_{max(i, j)}"] for j in range(size)] for i in range(size)])
    return tuple(Gaussian.of(r["n"] / total, np.array([r[f"m{i}"] for i in range(size)]), pairs(r)) for r in (rows[0], rows[1]))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each row of ``docs``: doc_id and score, the probability of label 1.

    Null texts count as empty. If the labels don't allow a fit, every score is 0.5.
    Other columns of ``docs`` are ignored.
    """
    measured = staged(docs.select(docs["doc_id"], statistics_column(docs["text"]).alias("x")), "statistics")
    classes = fit(measured, labels)

    @F.arrow_udf("double")
    def scored(x: pa.Array) -> pa.Array:
        return pa.array(probability(x.flatten().to_numpy().reshape(len(x), -1), *classes))

    return measured.select("doc_id", (scored(F.col("x")) if classes else F.lit(0.5)).alias("score"))
