"""Shape and content of example tables: sizes, entries and feature counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shape(examples: DataFrame, fail_when_empty: bool = True) -> DataFrame:
    """One row ``(n_rows BIGINT, max_index INT)`` in a single pass.

    ``max_index`` is null when no example has an entry.  With
    ``fail_when_empty`` the query raises a clear error when there is no
    example at all, instead of returning a row that would size an empty
    model.
    """
    agg = examples.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.max(F.array_max("indices")).cast("int").alias("max_index"),
    )
    if not fail_when_empty:
        return agg
    return agg.select(
        F.when(F.col("n_rows") > 0, F.col("n_rows"))
        .otherwise(F.raise_error(F.lit("no valid example: the input has no usable row")))
        .cast("bigint").alias("n_rows"),
        "max_index",
    )


def collect_shape(examples: DataFrame) -> tuple[int, int | None]:
    """``(n, D)`` as Python numbers; raises when there is no example."""
    row = shape(examples, fail_when_empty=False).first()
    n, d = int(row["n_rows"]), row["max_index"]
    if n == 0:
        raise ValueError("no valid example: the input has no usable row")
    return n, (None if d is None else int(d))


def entries(examples: DataFrame) -> DataFrame:
    """Coordinate form: one ``(row_id, feature, x)`` per stored entry, as written."""
    return examples.select(
        "row_id",
        F.inline(F.arrays_zip(F.col("indices").alias("feature"), F.col("vals").alias("x"))),
    ).select("row_id", F.col("feature").cast("int").alias("feature"), F.col("x").cast("double").alias("x"))


def feature_counts(examples: DataFrame) -> DataFrame:
    """Per feature: stored entries, examples holding it, and the value sum.

    One explode and one aggregate.  An entry counts towards ``rows`` only
    at the first position of its index in the row, so no distinct count
    (and no second shuffle) is needed; hot features combine map-side.
    """
    exploded = examples.select(
        "indices", F.posexplode(F.arrays_zip(F.col("indices").alias("f"), F.col("vals").alias("x")))
    ).select(
        F.col("col.f").alias("feature"),
        F.col("col.x").alias("x"),
        (F.array_position(F.col("indices"), F.col("col.f")) == F.col("pos") + 1).alias("first"),
    )
    return exploded.groupBy("feature").agg(
        F.count(F.lit(1)).cast("bigint").alias("entries"),
        F.count(F.when(F.col("first"), 1)).cast("bigint").alias("rows"),
        F.sum("x").alias("value_sum"),
    ).select(F.col("feature").cast("int").alias("feature"), "entries", "rows", "value_sum")


def distinct_features(examples: DataFrame) -> DataFrame:
    """The distinct feature indices present in stored entries."""
    return examples.select(F.explode("indices").alias("feature")).distinct()
