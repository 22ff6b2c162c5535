"""Text quality by regularised quadratic discriminant analysis.

Every document becomes a vector of transformed statistics (lengths, character classes,
repetition). Each quality class is a normal distribution over these vectors; its
covariance is shrunk towards a diagonal one so that few labels suffice. The score
compares the two log densities, whose Mahalanobis distances come from Cholesky factors
computed once per model.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewrank.llm.texts import fold, map_texts
from reviewrank.session import materialize

#: The share of the diagonal target in each class covariance.
SHRINKAGE = 0.1

_UPPER, _LOWER, _DIGIT = slice(65, 91), slice(97, 123), slice(48, 58)
_PLAIN = [ord(c) for c in " \n.,'"]


def _statistics(text: str) -> list[float]:
    raw = text.encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    n = max(len(raw), 1)
    upper, lower, digits = counts[_UPPER].sum(), counts[_LOWER].sum(), counts[_DIGIT].sum()
    beyond = counts[128:].sum()
    plain = counts[_PLAIN].sum()
    symbols = n - upper - lower - digits - beyond - plain
    words = text.split()
    w = max(len(words), 1)
    lines = text.split("\n")
    share = lambda part, whole: np.log((part + 0.01 * 50) / (whole + 50))  # noisy shares of short texts shrink
    return [
        np.log1p(len(words)),
        np.log((n + 5) / (w + 1)),
        share(upper, n),
        share(digits, n),
        share(symbols, n),
        share(counts[46] + counts[44], n),
        share(sum(map(eq, words, words[1:])), w),
        np.log((len(set(words)) + 5) / (w + 5)) + 0.15 * np.log1p(w),
        share(len(lines) - len(set(lines)), len(lines)),
        np.log((len(lines) + 1) / (w + 20)),
    ]


def text_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key and ``stats``, an array of transformed statistics.

    A null text counts as an empty one.
    """

    def start():
        return lambda texts: {"stats": pa.array([_statistics(t or "") for t in texts], pa.list_(pa.float64()))}

    return map_texts(docs, start, "stats array<double>", key, text=text)


@dataclass
class QuadraticDiscriminant:
    """Two normal distributions (class 0, class 1): means, inverse Cholesky factors, log determinants, log priors."""

    means: list[np.ndarray]
    factors: list[np.ndarray]
    offsets: list[float]

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The likelihood of class 1 for each row, from 0 to 1."""
        if len(self.means) < 2:
            return np.full(len(x), 0.5)
        density = [o - 0.5 * np.square((x - m) @ f.T).sum(1) for m, f, o in zip(self.means, self.factors, self.offsets)]
        # Statistics of one text depend on each other, so the difference is tempered by their number.
        z = (density[1] - density[0]) / np.sqrt(x.shape[1])
        return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def fit(stats: DataFrame, label: str = "label", shrinkage: float = SHRINKAGE) -> QuadraticDiscriminant:
    """Fit both classes from all rows of ``stats`` (``stats``, ``label`` 0 or 1).

    The driver receives only sums: one row per class and cell of the moment matrix. If a
    class has no row, the model scores every text 0.5.
    """
    rows = stats.select(F.col(label).alias("_label"), F.concat(F.array(F.lit(1.0)), "stats").alias("x"))
    cells = rows.select("_label", F.posexplode("x").alias("i", "a"), "x").select(
        "_label", "i", "a", F.posexplode("x").alias("j", "b")
    )
    sums = cells.groupBy("_label", "i", "j").agg(F.sum(F.col("a") * F.col("b")).alias("s")).collect()
    moments: dict[int, np.ndarray] = {}
    for r in sums:
        size = 1 + max(x.i for x in sums)
        moments.setdefault(r["_label"], np.zeros((size, size)))[r.i, r.j] = r.s
    if set(moments) != {0, 1}:
        return QuadraticDiscriminant([], [], [])
    total = sum(m[0, 0] for m in moments.values())
    pooled = np.zeros(len(moments[0]) - 1)
    covariances, means = [], []
    for c in (0, 1):
        m = moments[c]
        means.append(m[0, 1:] / m[0, 0])
        covariances.append(m[1:, 1:] / m[0, 0] - np.outer(means[c], means[c]))
        pooled += np.diag(covariances[c]) * m[0, 0] / total
    factors, offsets = [], []
    for c, covariance in enumerate(covariances):
        shrunk = (1 - shrinkage) * covariance + np.diag(shrinkage * pooled + 1e-4)
        lower = np.linalg.cholesky(shrunk)
        factors.append(np.linalg.inv(lower))
        offsets.append(np.log(moments[c][0, 0] / total) - np.log(np.diag(lower)).sum())
    return QuadraticDiscriminant(means, factors, offsets)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    folds: int = 4,
    held_out: int = 2,
    threshold: float = 0.7,
) -> DataFrame:
    """Score every whole text: ``doc_id``, ``held_out``, ``score`` and ``predicted``.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; other rows are ignored). The model
    learns from labelled documents outside the fold ``held_out``. ``score`` is from 0 to 1
    and grows with the likelihood of quality 1; ``predicted`` is 1 from ``threshold`` on.
    Null and empty texts are scored as empty; repeated rows are scored alike.
    """
    stats = materialize(text_statistics(docs))
    marks = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").alias("label"))
    model = fit(stats.join(marks.where(fold("doc_id", folds) != held_out), "doc_id"))

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                x = np.array(batch.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(x))], names=["doc_id", "score"])

    scored = stats.mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")
    return scored.select(
        "doc_id",
        F.coalesce(fold("doc_id", folds) == held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
