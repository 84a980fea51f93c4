"""Model weights: as a table, and as compact NumPy arrays for broadcasting.

A model is a weights table ``(feature INT, weight DOUBLE)`` with the bias
at ``feature = -1``; a feature without a row weighs 0.  To score or
differentiate on executors without a shuffle, the table is collected
once, checked against a size limit, and broadcast as sorted arrays.  Its
size is bounded by the number of distinct features, never by rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BIAS = -1

# Largest number of weights collected to the driver and broadcast.  At
# 8 bytes a weight this is 128 MiB per vector on each Python worker.
DEFAULT_MAX_FEATURES = 1 << 24

# Session setting that replaces the number above.  A model beyond it stays a
# table, and jobs join with it; the results are the same.
LIMIT_SETTING = "clickfit.maxBroadcastWeights"


def broadcast_limit(spark: SparkSession) -> int:
    """The largest number of weights this session collects and broadcasts."""
    return int(spark.conf.get(LIMIT_SETTING, str(DEFAULT_MAX_FEATURES)))

MODEL_WEIGHTS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), True),
        T.StructField("feature", T.IntegerType(), True),
        T.StructField("weight", T.DoubleType(), True),
        T.StructField("m", T.DoubleType(), True),
        T.StructField("v", T.DoubleType(), True),
        T.StructField("step", T.IntegerType(), True),
    ]
)


class ModelTooLarge(RuntimeError):
    """The model has more weights than may be collected and broadcast."""


@dataclass
class WeightVector:
    """Sorted feature ids with their weights, and the bias.

    ``lookup`` returns the weight of each requested index, 0 for indices
    without a weight.  A dense table is used when the index range is
    small next to the number of weights, a binary search otherwise.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: float = 0.0
    _dense: np.ndarray | None = field(default=None, repr=False, compare=False)

    def __post_init__(self):
        self.features = np.asarray(self.features, dtype=np.int64)
        self.weights = np.asarray(self.weights, dtype=np.float64)
        if self.features.size > 1 and np.any(np.diff(self.features) <= 0):
            order = np.argsort(self.features, kind="stable")
            self.features = self.features[order]
            self.weights = self.weights[order]

    def __getstate__(self):
        return {"features": self.features, "weights": self.weights, "bias": self.bias}

    def __setstate__(self, state):
        self.features = state["features"]
        self.weights = state["weights"]
        self.bias = state["bias"]
        self._dense = None

    @property
    def size(self) -> int:
        return int(self.features.size)

    def _dense_table(self) -> np.ndarray | None:
        if self._dense is None and self.size:
            top = int(self.features[-1])
            if top + 1 <= max(8 * self.size, 1 << 20):
                dense = np.zeros(top + 1, dtype=np.float64)
                dense[self.features] = self.weights
                self._dense = dense
        return self._dense

    def lookup(self, idx: np.ndarray) -> np.ndarray:
        idx = np.asarray(idx, dtype=np.int64)
        if not self.size or idx.size == 0:
            return np.zeros(idx.shape, dtype=np.float64)
        dense = self._dense_table()
        if dense is not None:
            top = dense.size - 1
            inside = idx <= top
            return np.where(inside, dense[np.minimum(idx, top)], 0.0)
        pos = np.searchsorted(self.features, idx)
        pos = np.minimum(pos, self.size - 1)
        hit = self.features[pos] == idx
        return np.where(hit, self.weights[pos], 0.0)


def stored_model(model_weights: DataFrame, run_id: int) -> DataFrame:
    """One run of a stored-model table, one row per feature.

    Rows equal in ``(run_id, feature)`` are copies of one another, so one
    is kept.  Missing ``m`` and ``v`` mean 0.
    """
    return (
        model_weights.filter(F.col("run_id") == F.lit(run_id))
        .select(
            F.col("feature").cast("int").alias("feature"),
            F.col("weight").cast("double").alias("weight"),
            F.coalesce(F.col("m").cast("double"), F.lit(0.0)).alias("m"),
            F.coalesce(F.col("v").cast("double"), F.lit(0.0)).alias("v"),
            F.col("step").cast("int").alias("step"),
        )
        .dropDuplicates(["feature"])
    )


def collect_weights(
    weights: DataFrame,
    max_features: int | None = None,
    columns: tuple[str, ...] = ("weight",),
) -> dict[str, np.ndarray]:
    """Collect a weights table after checking its size.

    Returns ``features`` (sorted, bias excluded), one array per requested
    column aligned with it, and ``bias_<column>`` scalars for the bias
    row (0 when absent).  Raises :class:`ModelTooLarge` beyond the limit.
    """
    max_features = broadcast_limit(weights.sparkSession) if max_features is None else max_features
    n = weights.count()
    if n > max_features + 1:
        raise ModelTooLarge(
            f"model has {n} weights, more than the broadcast limit {max_features}"
        )
    table = weights.select("feature", *columns).toArrow()
    feats = table.column("feature").to_numpy(zero_copy_only=False).astype(np.int64)
    out: dict[str, np.ndarray] = {}
    order = np.argsort(feats, kind="stable")
    feats = feats[order]
    is_bias = feats == BIAS
    out["features"] = feats[~is_bias]
    for c in columns:
        arr = table.column(c).to_numpy(zero_copy_only=False).astype(np.float64)[order]
        arr = np.nan_to_num(arr, nan=0.0)
        out[c] = arr[~is_bias]
        out[f"bias_{c}"] = float(arr[is_bias][0]) if is_bias.any() else 0.0
    return out


def weight_vector(
    weights: DataFrame, max_features: int | None = None
) -> WeightVector:
    """A :class:`WeightVector` from a ``(feature, weight)`` table."""
    got = collect_weights(weights, max_features)
    return WeightVector(got["features"], got["weight"], got["bias_weight"])
