"""Document quality by regularised quadratic discriminant analysis.

Each class of labelled documents is a Gaussian over transformed text
statistics. Class covariances are shrunk towards their diagonal, and a
document's score is the logistic of the difference of the two log densities,
read from Mahalanobis distances with the Cholesky factors kept in the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.llm.tables import read

#: Statistics of one text, in the order of ``text_statistics``.
STATISTICS = ("upper", "symbols", "marks", "breaks", "word_length", "variety", "stutter", "longest_run")
SYMBOLS = b"#*$%&|<>"
MARKS = b"!?"
SPACES = b" \t\n\r\x0b\x0c"
PLAIN_WORDS = 20
ACCEPT = 0.7
#: Labels used for a fit; the model has some ninety parameters, so more would hardly change it.
FIT_LABELS = 100_000


def text_statistics(text: str | None) -> np.ndarray:
    """Transformed statistics of a whole text; NULL counts as empty.

    Every share has a constant added below, as if a little plain text came
    first, so that a few characters cannot make a short text look extreme.
    """
    raw = (text or "").encode("utf-8", "surrogatepass")
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words = raw.split()
    n, size = len(words) + PLAIN_WORDS, len(raw) + 6 * PLAIN_WORDS
    again = np.fromiter(map(bytes.__eq__, words, words[1:]), bool, max(len(words) - 1, 0))
    edges = np.flatnonzero(np.diff(np.concatenate(([False], again, [False])).astype(np.int8)))
    longest = int((edges[1::2] - edges[::2]).max()) if len(edges) else 0
    upper = counts[65:91].sum() / size
    share = lambda characters: counts[list(characters)].sum() / size
    return np.array(
        [
            np.sqrt(upper),
            np.log1p(200 * share(SYMBOLS)),
            np.log1p(200 * share(MARKS)),
            np.sqrt(counts[10] / size),
            np.log1p((len(raw) - counts[list(SPACES)].sum() + 5 * PLAIN_WORDS) / n),
            (len(set(words)) + PLAIN_WORDS) / n**0.9,
            np.log1p(100 * again.sum() / n),
            np.log1p(longest),
        ]
    )


@dataclass(frozen=True)
class QualityModel:
    """Per class (0 and 1): mean, inverse Cholesky factor of the covariance, and log weight."""

    means: np.ndarray
    whiten: np.ndarray
    log_weight: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability-like score of class 1, between 0 and 1, for each row of statistics."""
        log_density = [
            w - 0.5 * np.square((rows - m) @ inverse.T).sum(axis=1)
            for m, inverse, w in zip(self.means, self.whiten, self.log_weight, strict=True)
        ]
        return 1 / (1 + np.exp(np.clip(log_density[0] - log_density[1], -700, 700)))


def _moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Count, sum and sum of outer products per class of one partition's labelled texts."""
    d = len(STATISTICS)
    totals = np.zeros((2, 1 + d + d * d))
    for batch in batches:
        for text, quality in zip(batch["text"], batch["quality"], strict=True):
            x = text_statistics(text)
            totals[int(quality)] += np.concatenate(([1.0], x, np.outer(x, x).ravel()))
    yield pd.DataFrame({"quality": [0, 1], "moments": list(totals)})


def fit(labelled: DataFrame, shrinkage: float = 0.02) -> QualityModel:
    """Fit on ``text, quality`` rows; labels other than 0 and 1 are ignored.

    Only sums reach the driver, a few hundred numbers per class. ``shrinkage``
    is the weight of the diagonal in each covariance. A class without rows gets
    the other's shape and no weight, so that the score is then constant.
    """
    d = len(STATISTICS)
    sums = (
        labelled.where(F.col("quality").isin(0, 1))
        .select("text", "quality")
        .mapInPandas(_moments, "quality int, moments array<double>")
        .select("quality", F.posexplode("moments").alias("at", "value"))
        .groupBy("quality", "at")
        .agg(F.sum("value").alias("value"))
        .collect()
    )
    totals = np.zeros((2, 1 + d + d * d))
    for row in sums:
        totals[row["quality"], row["at"]] = row["value"]
    means, whiten, weights = np.zeros((2, d)), np.tile(np.eye(d), (2, 1, 1)), np.zeros(2)
    for k in (0, 1):
        n = totals[k, 0]
        if not n:
            continue
        means[k] = totals[k, 1 : 1 + d] / n
        covariance = totals[k, 1 + d :].reshape(d, d) / n - np.outer(means[k], means[k])
        diagonal = np.maximum(np.diag(covariance), 0) + 1e-3
        shrunk = (1 - shrinkage) * covariance + shrinkage * np.diag(diagonal)
        factor = np.linalg.cholesky(shrunk + 1e-4 * np.eye(d))
        whiten[k] = np.linalg.inv(factor)
        weights[k] = -np.log(np.diag(factor)).sum() + np.log(n / totals[:, 0].sum())
    if not totals[:, 0].all():
        k = int(totals[1, 0] > 0)
        means[1 - k], whiten[1 - k], weights[1 - k] = means[k], whiten[k], weights[k]
        weights[1 - k] -= 50.0 if totals[:, 0].any() else 0.0
    return QualityModel(means, whiten, weights)


def quality_score(text: Column, model: QualityModel) -> Column:
    """The score of each text; it is the only input, so rows stay where they are."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        rows = [text_statistics(t) for t in texts]
        return pd.Series(model.score(np.array(rows).reshape(-1, len(STATISTICS))))

    return score(text)


def score_texts(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score, predicted`` for every row."""
    scored = docs.select("doc_id", quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))


def accepted_by_model(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs`` that the model accepts, with all their columns."""
    return docs.where(quality_score(F.col("text"), model) >= ACCEPT)


def is_held_out() -> Column:
    """A fixed quarter of the documents, never used for fitting."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def fit_on_labels(docs: DataFrame, labels: DataFrame, most_labels: int = FIT_LABELS) -> QualityModel:
    """Fit on at most ``most_labels`` labels, chosen by a hash of their document's id.

    The bound makes the labels small enough to send to the texts, which then
    need not be shuffled.
    """
    known = labels.where(~is_held_out() & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    chosen = known.orderBy(F.xxhash64("doc_id"), "quality").limit(most_labels)
    return fit(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model learnt from the labels that are not held out."""
    docs = read(spark, data_dir, "documents")
    model = fit_on_labels(docs, read(spark, data_dir, "labels"))
    scores = score_texts(docs, model)
    return scores.select("doc_id", F.coalesce(is_held_out(), F.lit(False)).alias("held_out"), "score", "predicted")
