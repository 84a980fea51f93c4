"""A quality classifier: regularised quadratic discriminant analysis of text statistics.

Every text becomes a short vector of transformed statistics.  Each class has a
mean and a covariance, shrunk towards a multiple of the identity so that it can
be inverted; a text's score compares its Mahalanobis distances to both classes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickfit.llm.batches import documents, id_and_text, id_field, map_batches, text_bytes
from clickfit.llm.repetition import measure, sums
from clickfit.session import ensure_checkpoint_dir, table_path

#: Added to shares before their logarithm, so that one stray mark does not make an outlier.
FLOOR = 0.02

#: Number of words whose repeated sequences are measured.
REPEATED = 5

STATISTICS = 11


def _byte_table(codes: bytes) -> np.ndarray:
    table = np.zeros(256, np.int8)
    table[list(codes)] = 1
    return table


UPPER = _byte_table(bytes(range(65, 91)))
DIGIT = _byte_table(b"0123456789")
STOPS = _byte_table(b".,;:?")
LINES = _byte_table(b"\n")


def statistics(texts: pa.Array) -> np.ndarray:
    """Texts by :data:`STATISTICS`, all finite, also for empty texts."""
    data, offsets = text_bytes(texts)
    m = measure(texts, (REPEATED,))
    words, chars = np.maximum(m["n_words"], 1), np.maximum(m["word_chars"], 1)
    share = lambda values, whole: np.log(np.minimum(values / whole, 1.0) + FLOOR)
    return np.stack([
        np.log1p(np.minimum(m["n_words"], 200)),
        np.log(m["word_chars"] / words + 1),
        share(m["n_marks"], chars),
        share(m["n_symbols"], chars),
        share(sums(UPPER[data], offsets), chars),
        share(sums(DIGIT[data], offsets), chars),
        share(sums(STOPS[data], offsets), chars),
        share(sums(LINES[data], offsets), words),
        share(m["dup_line_chars"], chars),
        share(m[f"chars_{REPEATED}"], chars),
        np.sqrt(np.minimum(m["n_dup_lines"], 100)),
    ], axis=1)


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and the vector ``x`` of every whole text (null: empty)."""

    def kernel(batch: pa.RecordBatch) -> dict:
        x = statistics(batch.column(1))
        ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * STATISTICS)
        return {id_col: batch.column(0), "x": pa.ListArray.from_arrays(ends, pa.array(x.ravel()))}

    schema = T.StructType([id_field(docs, id_col), T.StructField("x", T.ArrayType(T.DoubleType()))])
    return map_batches(id_and_text(docs, id_col, text_col), kernel, schema)


@dataclass
class Discriminant:
    """Class means, inverse Cholesky factors of their covariances, and the constant of the score."""

    means: np.ndarray
    inverses: np.ndarray
    constants: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 of each row of ``x``."""
        log_density = [c - 0.5 * (((x - mean) @ inverse.T) ** 2).sum(axis=1) for mean, inverse, c in zip(self.means, self.inverses, self.constants, strict=True)]
        return 1 / (1 + np.exp(np.clip(log_density[0] - log_density[1], -700, 700)))


def class_moments(labelled: DataFrame) -> DataFrame:
    """For each value of ``label`` the count, the sum of ``x`` and the sum of its products."""
    schema = "label int, n double, total array<double>, products array<double>"

    def partial(stream):
        held = {k: np.zeros((STATISTICS + 1, STATISTICS + 1)) for k in (0, 1)}
        for batch in stream:
            label = batch.column(0).to_numpy()
            x = np.asarray(batch.column(1).flatten()).reshape(-1, STATISTICS)
            x = np.hstack([np.ones((len(x), 1)), x])
            for k in held:
                held[k] += x[label == k].T @ x[label == k]
        yield pa.RecordBatch.from_pylist(
            [{"label": k, "n": m[0, 0], "total": m[0, 1:].tolist(), "products": m[1:, 1:].ravel().tolist()} for k, m in held.items()],
            schema=pa.schema([("label", pa.int32()), ("n", pa.float64()), ("total", pa.list_(pa.float64())), ("products", pa.list_(pa.float64()))]),
        )

    parts = labelled.select(F.col("label").cast("int").alias("label"), "x").mapInArrow(partial, schema)
    add = lambda name, size: F.array(*(F.sum(F.col(name)[i]) for i in range(size))).alias(name)
    return parts.groupBy("label").agg(F.sum("n").alias("n"), add("total", STATISTICS), add("products", STATISTICS**2))


def fit(labelled: DataFrame, shrinkage: float = 0.1) -> Discriminant:
    """Learn from rows (``label`` 0 or 1, ``x``); all rows count, only their sums reach the driver.

    A class without rows gets a standard normal density and next to no weight.
    """
    rows = {r.label: r for r in class_moments(labelled).collect()}
    means, inverses, constants = [], [], []
    for k in (0, 1):
        r = rows.get(k)
        n = r.n if r else 0.0
        mean = np.array(r.total) / n if n else np.zeros(STATISTICS)
        cov = np.array(r.products).reshape(STATISTICS, STATISTICS) / n - np.outer(mean, mean) if n else np.eye(STATISTICS)
        cov = (1 - shrinkage) * cov + shrinkage * np.eye(STATISTICS) * max(np.trace(cov) / STATISTICS, 1e-3)
        inverse = np.linalg.inv(np.linalg.cholesky(cov))
        means.append(mean)
        inverses.append(inverse)
        constants.append(np.log(n + 1e-6) + np.log(np.diag(inverse)).sum())
    return Discriminant(np.array(means), np.array(inverses), np.array(constants))


def score(vectors: DataFrame, model: Discriminant, id_col: str = "doc_id") -> DataFrame:
    """The id column and ``score``, the probability of class 1, for every row of ``x``."""

    def kernel(stream):
        for batch in stream:
            x = np.asarray(batch.column(1).flatten()).reshape(-1, STATISTICS)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(x))], names=[id_col, "score"])

    return vectors.select(id_col, "x").mapInArrow(kernel, T.StructType([id_field(vectors, id_col), T.StructField("score", T.DoubleType())]))


#: Score from which a text counts as good.
GOOD = 0.3


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality scores of all documents, learnt from the labels of four fifths of the ids.

    ``held_out`` marks the fifth whose labels the classifier never saw.
    """
    ensure_checkpoint_dir(spark)
    vectors = text_statistics(documents(spark, base_dir)).checkpoint()
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(table_path(base_dir, "labels")).select("doc_id", F.col("quality").alias("label"))
    model = fit(vectors.where(~held_out).join(labels.where(F.col("label").isin(0, 1)), "doc_id"))
    return score(vectors, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
