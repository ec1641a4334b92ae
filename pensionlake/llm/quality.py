"""Text quality by regularised quadratic discriminant analysis.

Each text becomes a short vector of transformed statistics (character classes,
word shapes, repetition).  Per class, a mean and a shrunken covariance describe
the training vectors; a text's score comes from the difference of the two log
densities.  Class moments are plain sums, so training covers every labelled
row however many there are, and only the sums reach the driver.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pensionlake.llm.storage import stored

_BYTES = np.arange(256)
#: Byte classes: upper case, lower case, digits, blanks, sentence marks, other ASCII marks, non-ASCII.
_CLASSES = np.select(
    [(_BYTES >= 65) & (_BYTES <= 90), (_BYTES >= 97) & (_BYTES <= 122), (_BYTES >= 48) & (_BYTES <= 57),
     np.isin(_BYTES, [9, 10, 11, 12, 13, 32]), np.isin(_BYTES, [*b".,;:'\"-?"]), _BYTES < 128],
    range(6), default=6)
_CLASS_OF = np.eye(7)[_CLASSES]
STATISTICS = 15


def text_statistics(text: bytes) -> np.ndarray:
    """Transformed statistics of a UTF-8 text; an empty text gives zeros."""
    out = np.zeros(STATISTICS)
    if not text:
        return out
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASS_OF / len(text)
    out[:7] = np.arcsin(np.sqrt(np.minimum(shares, 1)))
    words = text.split()
    if not words:
        return out
    distinct, lines = set(words), text.split(b"\n")
    out[7] = np.log(len(text) / len(words))
    out[8] = np.log1p(len(words)) / 5
    out[9] = np.log(len(distinct)) / np.log(len(words) + 1)
    out[10] = np.arcsin(np.sqrt(len(set(lines)) / len(lines)))
    out[11] = np.log(len(zlib.compress(text, 1)) / len(text))
    out[12] = np.log1p(np.mean([len(word) for word in distinct]))
    out[13] = np.arcsin(np.sqrt(sum(not word.isalnum() for word in distinct) / len(distinct)))
    out[14] = np.arcsin(np.sqrt(sum(word.isupper() for word in distinct) / len(distinct)))
    return out


def with_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``stats`` of every row; null texts count as empty."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_statistics(text.as_py() or b"") for text in batch[1]]
            flat = pa.array(np.concatenate(rows) if rows else [], pa.float64())
            stats = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * STATISTICS, flat)
            yield pa.RecordBatch.from_arrays([batch[0], stats], ["doc_id", "stats"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary"))
            .mapInArrow(measure, "doc_id long, stats array<double>"))


@dataclass(frozen=True)
class Discriminant:
    """Per class: log prior, mean, inverse Cholesky factor of the covariance and its log determinant."""

    priors: np.ndarray
    means: np.ndarray
    factors: np.ndarray
    log_dets: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        logs = np.empty((2, len(x)))
        for c in (0, 1):
            z = (x - self.means[c]) @ self.factors[c].T
            logs[c] = self.priors[c] - 0.5 * (z * z).sum(axis=1) - self.log_dets[c]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))


def fit_discriminant(examples: DataFrame, shrinkage: float = 0.05) -> Discriminant:
    """Fit to rows of ``(stats, label)``.

    Each covariance is drawn to its own diagonal and, slightly, to the identity.
    Without examples of a class its density is the other one's, so the
    scores equal the smoothed share of class 1.
    """
    size = STATISTICS + 1

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, size, size))
        for batch in batches:
            if len(batch):
                x = np.stack(batch[0].to_numpy(zero_copy_only=False))
                x, y = np.hstack([np.ones((len(x), 1)), x]), np.asarray(batch[1])
                for c in (0, 1):
                    sums[c] += x[y == c].T @ x[y == c]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["cell", "value"])

    cells = (examples.select("stats", F.col("label").cast("int")).mapInArrow(moments, "cell long, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).collect())
    sums = np.zeros(2 * size * size)
    for cell, value in cells:
        sums[cell] = value
    sums = sums.reshape(2, size, size)
    counts = sums[:, 0, 0].copy()
    for c in (0, 1):
        if counts[c] < 2:
            sums[c] = sums[1 - c]
    means, factors, log_dets = np.zeros((2, size - 1)), np.zeros((2, size - 1, size - 1)), np.zeros(2)
    for c in (0, 1):
        n = max(sums[c, 0, 0], 1)
        means[c] = sums[c, 0, 1:] / n
        cov = sums[c, 1:, 1:] / n - np.outer(means[c], means[c])
        cov = (1 - shrinkage) * cov + shrinkage * np.diag(np.diag(cov)) + 1e-4 * np.eye(size - 1)
        lower = np.linalg.cholesky(cov)
        factors[c] = np.linalg.inv(lower)
        log_dets[c] = np.log(np.diag(lower)).sum()
    return Discriminant(np.log((counts + 1) / (counts.sum() + 2)), means, factors, log_dets)


def score_quality(docs: DataFrame, labels: DataFrame, train: Column, id_col: str = "doc_id",
                  text_col: str = "text", label: str = "quality") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1; higher: label 1 likelier) of every row of ``docs``.

    ``train`` is a condition on ``doc_id`` that picks the rows to learn from.
    Null and empty texts are scored like any other; null labels teach nothing;
    of several labels for one id the larger counts.  Repeated and null
    ids keep one result per row.  Further columns are not read.
    """
    stats = stored(with_statistics(docs, id_col, text_col), "text-statistics")
    known = (labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label).alias("label"))
             .filter(F.col("label").isin(0, 1)).groupBy("doc_id").agg(F.max("label").alias("label")))
    model = docs.sparkSession.sparkContext.broadcast(fit_discriminant(stats.filter(train).join(known, "doc_id")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.stack(batch[1].to_numpy(zero_copy_only=False)) if len(batch) else np.zeros((0, STATISTICS))
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(model.value.scores(x))], ["doc_id", "score"])

    return stats.mapInArrow(score, "doc_id long, score double")
