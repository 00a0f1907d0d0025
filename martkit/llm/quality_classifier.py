"""Document quality by regularised quadratic discriminant analysis.

Each class of labelled documents is one Gaussian over transformed surface
statistics.  Its covariance is shrunk toward the pooled covariance and a
multiple of the identity, which keeps it invertible when a class has few
documents.  A document's score is the posterior of the good class, from the
difference of the two log densities.

Learning takes one aggregate of sums and products over all labelled rows, and
scoring is arithmetic on columns, so both stay in the JVM.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.labels import fold, with_label
from martkit.llm.statistics import document_statistics
from martkit.llm.texts import staged


def features() -> dict[str, Column]:
    """The transformed statistics.  Shares are taken on a log scale; documents
    without words get the values of a count of zero."""
    c = F.col
    share = lambda part, whole: F.log((c(part) + 0.5) / (c(whole) + 10.0))
    return {
        "size": F.log(c("n_words") + 1.0),
        "word_length": F.log((c("word_chars") + 1.0) / (c("n_words") + 1.0)),
        "symbols": share("n_symbols", "word_chars"),
        "upper": share("n_upper", "n_letters"),
        "stops": share("n_stops", "n_words"),
        "repeats": share("n_repeat_words", "n_words"),
        "distinct": F.log((c("n_distinct_words") + 1.0) / (c("n_words") + 1.0)),
        "copied_lines": share("n_dup_lines", "n_lines"),
    }


@dataclass(frozen=True)
class QuadraticModel:
    """Per class (0, 1): mean, inverse Cholesky factor of the covariance, and
    the log of its prior times the density's constant."""

    means: tuple[np.ndarray, np.ndarray]
    inverse_factors: tuple[np.ndarray, np.ndarray]
    constants: tuple[float, float]

    def score(self) -> Column:
        """Posterior of class 1 as a column over document statistics."""
        x = list(features().values())
        logs = []
        for mean, inverse, constant in zip(self.means, self.inverse_factors, self.constants):
            distance = F.lit(0.0)
            for row in range(len(x)):
                z = sum((x[j] - float(mean[j])) * float(inverse[row, j]) for j in range(row + 1))
                distance = distance + z * z
            logs.append(F.lit(constant) - distance / 2)
        margin = F.greatest(F.lit(-500.0), F.least(F.lit(500.0), logs[1] - logs[0]))
        return 1 / (1 + F.exp(-margin))


def fit(labelled: DataFrame, shrink: float = 0.1, ridge: float = 0.02) -> QuadraticModel:
    """Learn from document statistics with a ``label`` of 0 or 1.

    ``shrink`` is the weight of the pooled covariance in each class and
    ``ridge`` that of the identity.  A class without documents takes the
    pooled mean and covariance, so its score follows the priors alone.
    """
    columns = features()
    names = list(columns)
    pairs = list(itertools.combinations_with_replacement(names, 2))
    table = labelled.select("label", *[v.alias(k) for k, v in columns.items()])
    found = {r["label"]: r for r in table.groupBy("label").agg(
        F.count("*").alias("n"), *[F.sum(k).alias(k) for k in names],
        *[F.sum(F.col(a) * F.col(b)).alias(f"{a}*{b}") for a, b in pairs]).collect()}
    d = len(names)

    def moments(rows: list) -> tuple[float, np.ndarray, np.ndarray]:
        n = sum(r["n"] for r in rows)
        mean = np.array([sum(r[k] for r in rows) for k in names]) / max(n, 1)
        products = np.zeros((d, d))
        for a, b in pairs:
            i, j = names.index(a), names.index(b)
            products[i, j] = products[j, i] = sum(r[f"{a}*{b}"] for r in rows)
        return n, mean, products / max(n, 1) - np.outer(mean, mean) if n else np.eye(d)

    total, pooled_mean, pooled = moments(list(found.values()))
    means, factors, constants = [], [], []
    for label in (0, 1):
        n, mean, own = moments([found[label]]) if label in found else (0, pooled_mean, pooled)
        covariance = (1 - shrink) * own + shrink * pooled + ridge * np.eye(d)
        factor = np.linalg.cholesky(covariance)
        means.append(mean)
        factors.append(np.linalg.inv(factor))
        constants.append(math.log((n + 1) / (total + 2)) - float(np.log(np.diag(factor)).sum()))
    return QuadraticModel(tuple(means), tuple(factors), tuple(constants))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``held_out``, ``score`` and ``predicted`` for every document.

    The model learns from labelled documents outside fold 0 of 5.  Null and
    empty texts are scored like any document with zero counts.
    """
    stats = staged(document_statistics(docs, id_col, text_col), "quality")
    held_out = fold(id_col, 5) == 0
    model = fit(with_label(stats.where(~held_out), labels, "quality", id_col))
    score = model.score()
    return stats.select(id_col, held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
