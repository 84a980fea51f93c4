"""Isotonic regression: the never-falling step function that fits 0/1 labels best.

Neighbouring scores whose click rates fall are pooled until none do.  Blocks pooled
within a sorted partition stay together in the whole solution, so partitions pool
their own scores first and the blocks that are left are pooled once more.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfit.operators.model import broadcast_limit
from clickfit.session import ensure_checkpoint_dir, ship_package

BLOCKS = "low double, high double, clicks long, n long"


def pool_blocks(stream):
    """Merge neighbouring blocks (``low``, ``high``, ``clicks``, ``n``), sorted by score, whose rates do not rise."""
    held: list[list] = []
    for batch in stream:
        for low, high, clicks, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            while held and held[-1][2] * n >= clicks * held[-1][3]:
                before = held.pop()
                low, clicks, n = before[0], clicks + before[2], n + before[3]
            held.append([low, high, clicks, n])
    kinds = (pa.float64(), pa.float64(), pa.int64(), pa.int64())
    columns = list(zip(*held, strict=True)) or [()] * 4
    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["low", "high", "clicks", "n"])


def fit_isotonic(scored: DataFrame, score: str, label: str) -> DataFrame:
    """``(place, score, rate)``: the corners of the fitted function, numbered from 0 by rising score.

    Equal scores share one rate.  Blocks have different rates, so there are far fewer
    than rows (about n^(2/3) at most), and one task can pool those that the partitions leave.
    """
    ensure_checkpoint_dir(scored.sparkSession)
    ship_package(scored.sparkSession)
    points = scored.groupBy(F.col(score).alias("low")).agg(F.sum(label).cast("long").alias("clicks"), F.count(F.lit(1)).alias("n"))
    points = points.select("low", F.col("low").alias("high"), "clicks", "n").checkpoint()
    local = points.repartitionByRange("low").sortWithinPartitions("low").mapInArrow(pool_blocks, BLOCKS)
    blocks = local.repartition(1).sortWithinPartitions("low").mapInArrow(pool_blocks, BLOCKS)
    ends = F.when(F.col("low") == F.col("high"), F.array("low")).otherwise(F.array("low", "high"))
    corners = blocks.select(F.explode(ends).alias("score"), (F.col("clicks") / F.col("n")).alias("rate"))
    return corners.select(F.monotonically_increasing_id().alias("place"), "score", "rate").checkpoint()


def apply_isotonic(rows: DataFrame, corners: DataFrame, score: str, out: str) -> DataFrame:
    """``rows`` with ``out``: the fitted rate at ``score``, in a straight line between corners and level beyond them.

    Corners go to the rows in slices of at most as many as the session may broadcast as weights.
    """
    spark = rows.sparkSession
    total, size = corners.count(), max(2, broadcast_limit(spark))
    parts = []
    for first in range(0, max(total - 1, 1), size - 1):
        own = corners.where(F.col("place").between(first, first + size - 1)).orderBy("place").toPandas()
        at = F.col(score)
        inside = (at > F.lit(float(own.score.iloc[0])) if first else F.lit(True)) & (at <= F.lit(float(own.score.iloc[-1])) if first + size < total else F.lit(True))
        parts.append(_interpolated(rows.where(inside), own.score.to_numpy(), own.rate.to_numpy(), score, out))
    result = parts[0]
    for part in parts[1:]:
        result = result.union(part)
    return result


def _interpolated(rows: DataFrame, x: np.ndarray, y: np.ndarray, score: str, out: str) -> DataFrame:
    from pyspark.sql import types as T

    line = rows.sparkSession.sparkContext.broadcast((x, y))

    def run(stream):
        for batch in stream:
            found = np.interp(batch.column(score).to_numpy(zero_copy_only=False), *line.value)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], names=[*batch.schema.names, out])

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField(out, T.DoubleType())]))
