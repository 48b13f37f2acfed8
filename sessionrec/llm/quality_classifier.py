"""Quality classifier: regularised quadratic discriminant analysis over document statistics.

Each class is a normal distribution over transformed statistics of a text.  Its
covariance is shrunk towards the pooled variances, so that a statistic that
never varies in a class cannot decide alone.  A document's score is the
probability that follows from the difference of the two log-densities.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionrec.llm.tables import read, store
from sessionrec.session import ship_package

SHRINKAGE = 0.2
#: Shares count as if a text had so many ordinary words more, so that a few words don't make extreme ones.
PRIOR_WORDS = 20
#: Smallest variance of a statistic, against constant ones.
FLOOR = 1e-4
FEATURES = ["words", "word_length", "symbols", "echoes", "repeated_words", "capitals", "repeated_lines", "digits", "stops", "top_word"]
SYMBOL = re.compile(r"[#*$%&|<>{}\[\]=~^\\]")
CAPITAL = re.compile(r"[A-Z]")
DIGIT = re.compile(r"[0-9]")
STOP = re.compile(r"[.,;:!?]")


def statistics(text: str) -> list[float]:
    """The transformed statistics of one whole text, in the order of ``FEATURES``; all 0 without words.

    Shares are square-rooted and sizes are logarithms, which brings both closer
    to a normal distribution.
    """
    words = text.split()
    n = len(words)
    if not n:
        return [0.0] * len(FEATURES)
    lines = [line for line in text.split("\n") if line.strip()]
    counts = Counter(words)
    letters = len(text) + 6 * PRIOR_WORDS
    shares = (
        len(SYMBOL.findall(text)) / (n + PRIOR_WORDS),
        sum(map(str.__eq__, words, words[1:])) / (n + PRIOR_WORDS),
        (n - len(counts)) / (n + PRIOR_WORDS),
        len(CAPITAL.findall(text)) / letters,
        (len(lines) - len(set(lines))) / (len(lines) + 1),
        len(DIGIT.findall(text)) / letters,
        len(STOP.findall(text)) / (n + PRIOR_WORDS),
        (max(counts.values()) - 1) / (n + PRIOR_WORDS),
    )
    return [float(np.log(n + PRIOR_WORDS)), float(np.log(letters / (n + PRIOR_WORDS))), *(x ** 0.5 for x in shares)]


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, x`` for ``docs(doc_id, text)``; a null text counts as empty, other columns are not read."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [statistics(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(x, pa.list_(pa.float64()))], names=["doc_id", "x"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, x array<double>")


@dataclass
class Discriminant:
    """Two fitted classes: log prior, mean, Cholesky factor of the covariance, log-determinant."""

    classes: dict[int, tuple[float, np.ndarray, np.ndarray, float]]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        density = {}
        for label, (prior, mean, factor, logdet) in self.classes.items():
            distance = np.linalg.solve(factor, (x - mean).T)
            density[label] = prior - 0.5 * (logdet + (distance ** 2).sum(0))
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def fit(examples: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant | None:
    """Fit to all rows of ``examples(x, label)``; None unless both labels occur.

    Only counts, sums and sums of products per label reach the driver.
    """
    d = len(FEATURES)
    x = [F.get("x", F.lit(i)) for i in range(d)]
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    rows = examples.where(F.col("label").isin(0, 1)).groupBy("label").agg(
        F.count(F.lit(1)), *[F.sum(c) for c in x], *[F.sum(x[i] * x[j]) for i, j in pairs]).collect()
    if len(rows) < 2:
        return None
    moments = {}
    for label, n, *sums in rows:
        mean, second = np.array(sums[:d]) / n, np.zeros((d, d))
        for (i, j), value in zip(pairs, sums[d:], strict=True):
            second[i, j] = second[j, i] = value / n
        moments[label] = n, mean, second - np.outer(mean, mean)
    total = sum(n for n, _, _ in moments.values())
    pooled = sum(n * np.diag(cov) for n, _, cov in moments.values()) / total
    classes = {}
    for label, (n, mean, cov) in moments.items():
        factor = np.linalg.cholesky((1 - shrinkage) * cov + np.diag(shrinkage * pooled + FLOOR))
        classes[label] = float(np.log(n / total)), mean, factor, float(2 * np.log(np.diag(factor)).sum())
    return Discriminant(classes)


def score(measured: DataFrame, model: Discriminant | None) -> DataFrame:
    """Add ``score`` to ``measured(doc_id, x)``; 0.5 everywhere without a model."""
    id_type = measured.schema["doc_id"].dataType.simpleString()
    ship_package(measured.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, len(FEATURES))
            found = model.score(x) if model else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.float64())], names=["doc_id", "score"])

    return measured.select("doc_id", "x").mapInArrow(run, f"doc_id {id_type}, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: a third of all ids, by checksum."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 3 == 1


def text_score(model: Discriminant | None):
    """A column function from texts to scores, for filtering documents in place."""
    @F.pandas_udf("double")
    def run(texts: pd.Series) -> pd.Series:
        if not model or not len(texts):
            return pd.Series(np.full(len(texts), 0.5))
        return pd.Series(model.score(np.array([statistics(text or "") for text in texts])))

    return run


def learn(measured: DataFrame, labels: DataFrame) -> Discriminant | None:
    """Fit to the rows of ``measured(doc_id, x)`` that ``labels(doc_id, quality)`` covers.

    Held-out documents, null labels and ids labelled both ways are left out.
    """
    known = (labels.where(~held_out(F.col("doc_id"))).groupBy("doc_id")
             .agg(F.min("quality").alias("label"), F.max("quality").alias("other")).where("label = other").drop("other"))
    return fit(measured.join(known, "doc_id"))


def classify(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score ``docs(doc_id, text)`` with a model learnt from ``labels(doc_id, quality)``.

    Returns ``doc_id, held_out, score``.  Repeated rows stay.
    """
    measured = store(document_statistics(docs), "statistics")
    return score(measured, learn(measured, labels)).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score")


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and prediction of every document."""
    found = classify(read(spark, folder, "documents"), read(spark, folder, "labels"))
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
