"""Keyed tables: labels and a sparse matrix that share ``row_id``.

``targets (row_id, label)`` may repeat ids, carry nulls, other values or
conflicting labels; ``sparse_rows (row_id, indices, vals)`` may have
arrays of unequal length, negative indices or non-finite values.  Only
ids usable in both tables become training rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfit.sources.lines import EXAMPLE_SCHEMA


def usable_targets(targets: DataFrame) -> DataFrame:
    """One ``(row_id, label)`` per id whose rows all carry the same 0/1 label.

    Exact repeats count once; a null, another value, or two different
    labels make the id unusable.  One aggregate by ``row_id``.
    """
    per_id = targets.groupBy("row_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("label").alias("n_labels"),
        F.min("label").alias("lo"),
        F.max("label").alias("hi"),
    )
    ok = (
        (F.col("n") == F.col("n_labels"))
        & (F.col("lo") == F.col("hi"))
        & F.col("lo").isin(0.0, 1.0)
    )
    return per_id.filter(ok).select("row_id", F.col("lo").cast("double").alias("label"))


def matrix_row_ok(indices="indices", vals="vals"):
    """A matrix row is usable: equal lengths, no negative index, finite values."""
    i, v = F.col(indices), F.col(vals)
    return (
        i.isNotNull()
        & v.isNotNull()
        & (F.size(i) == F.size(v))
        & F.forall(i, lambda x: x.isNotNull() & (x >= 0))
        & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    )


def usable_matrix(sparse_rows: DataFrame) -> DataFrame:
    """Matrix rows that can be scored; empty arrays (label-only rows) are usable."""
    return sparse_rows.filter(matrix_row_ok()).select(
        "row_id",
        F.col("indices").cast("array<int>").alias("indices"),
        F.col("vals").cast("array<double>").alias("vals"),
    )


def keyed_examples(targets: DataFrame, sparse_rows: DataFrame) -> DataFrame:
    """Rows usable in both tables: ``row_id, label, indices, vals``.

    One join on ``row_id``; the arrays are passed through unchanged.
    """
    return usable_targets(targets).join(usable_matrix(sparse_rows), "row_id", "inner").select(
        *[f.name for f in EXAMPLE_SCHEMA.fields]
    )


def keyed_report(targets: DataFrame, sparse_rows: DataFrame) -> DataFrame:
    """Counts of unusable target rows and ids, unusable matrix rows and unmatched ids."""
    t = usable_targets(targets).select("row_id", F.lit(True).alias("t_ok"))
    t_all = targets.groupBy("row_id").agg(F.count(F.lit(1)).alias("in_t"))
    m_all = sparse_rows.select("row_id", matrix_row_ok().alias("m_ok"))
    ids = (
        t_all.join(t, "row_id", "left")
        .join(m_all.withColumn("in_m", F.lit(True)), "row_id", "full_outer")
    )
    bad_target = F.col("in_t").isNotNull() & F.col("t_ok").isNull()
    return ids.agg(
        F.coalesce(F.sum(F.when(bad_target, F.col("in_t"))), F.lit(0)).cast("bigint").alias("unusable_target_rows"),
        F.count(F.when(bad_target, 1)).cast("bigint").alias("unusable_target_ids"),
        F.count(F.when(F.col("in_m") & ~F.col("m_ok"), 1)).cast("bigint").alias("unusable_matrix_rows"),
        F.count(F.when(F.col("in_t").isNull() | F.col("in_m").isNull(), 1)).cast("bigint").alias("unmatched_ids"),
        F.count(F.when(F.col("t_ok") & F.col("m_ok"), 1)).cast("bigint").alias("usable_rows"),
    )


#: Parts of a laid-out table, at least.
LEAST_PARTS = 512


def parts_for(stored: DataFrame) -> int:
    """Parts in which to lay out a stored table: as many as it has splits, :data:`LEAST_PARTS` at least.

    A split holds at most ``spark.sql.files.maxPartitionBytes``, so parts keep their size however
    large the table is.
    """
    return max(LEAST_PARTS, stored.rdd.getNumPartitions())


def copartition(df: DataFrame, partitions: int, key: str = "row_id") -> DataFrame:
    """Hash-partition ``df`` by ``key`` into ``partitions`` parts, sort each part, cache it.

    Two tables laid out this way with the same count join on ``key`` as
    a sort-merge join (see :func:`join_laid_out`) with no exchange and no
    sort: both sides stream in order, so the join needs no hash table and
    its memory does not grow with the data.
    """
    return df.repartition(partitions, key).sortWithinPartitions(key).persist()


def join_laid_out(left: DataFrame, right: DataFrame, key: str = "row_id") -> DataFrame:
    """Join two tables laid out by :func:`copartition`, reading them as they are cached.

    The merge hint keeps the optimizer from broadcasting a small side
    instead of using the layout.
    """
    return left.hint("merge").join(right, key, "inner")
