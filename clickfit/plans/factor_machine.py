"""A factorisation machine: a click model that also learns how pairs of features act together.

An example's margin is the linear one plus, for every pair of its stored entries, the
product of their values times the dot product of their features' factors.  Sums over the
entries give all pairs at once: half of (the squared sum minus the sum of squares).
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clickfit.operators import blocks as B
from clickfit.operators import kernels
from clickfit.operators.model import BIAS, ModelTooLarge, broadcast_limit
from clickfit.plans.jobs import training_rows
from clickfit.plans.training import PRIOR_BIAS
from clickfit.session import job_log, new_work_dir
from clickfit.sources.tables import read

log = job_log("clickfit.factor_machine")


@dataclass(frozen=True)
class FactorConfig:
    """Settings of a run; steps are full-batch Adam steps."""

    factors: int = 4
    steps: int = 20
    learning_rate: float = 0.01
    l2: float = 0.0001
    beta1: float = 0.9
    beta2: float = 0.999
    epsilon: float = 1e-8
    init_bias: float = PRIOR_BIAS
    seed: int = 42


def add_factor_gradient(block: B.Block, at: np.ndarray, sums: np.ndarray, rest: dict, shared: tuple[np.ndarray, float]) -> None:
    """Add a block's gradient sums and loss; the shared table has a row (weight, factors) for each feature."""
    table, bias = shared
    own = table[at]
    z, scaled, totals = block.margins(own[:, 0], bias), [], []
    for factor in range(1, table.shape[1]):
        scaled.append(own[:, factor][block.places] * block.vals)
        totals.append(block.row_sums(scaled[-1]))
        z += (totals[-1] ** 2 - block.row_sums(scaled[-1] ** 2)) / 2
    gap = kernels.sigmoid(z) - block.labels
    each = np.repeat(gap, block.sizes) * block.vals
    sums[0, at] += block.feature_sums(each)
    for factor, (x, total) in enumerate(zip(scaled, totals, strict=True), 1):
        sums[factor, at] += block.feature_sums(each * (np.repeat(total, block.sizes) - x))
    rest[B.BIAS_SUM][0] += gap.sum()
    rest[B.LOSS_SUM][0] += block.losses(z)


def first_factors(features: np.ndarray, cfg: FactorConfig) -> np.ndarray:
    """Small starting factors that depend on seed, factor and feature alone."""
    share = lambda f, j: int(hashlib.md5(f"{cfg.seed}:{f}:{j}".encode()).hexdigest()[:8], 16) / 2**32
    return np.array([[(share(f, j) - 0.5) / 50 for f in range(1, cfg.factors + 1)] for j in features.tolist()]).reshape(len(features), cfg.factors)


def fit_factor_machine(rows: DataFrame, cfg: FactorConfig = FactorConfig()) -> tuple[np.ndarray, np.ndarray, float, list[float]]:
    """Features, their table (weight, factors), the bias, and the mean loss after each step.

    ``rows`` has ``label, indices, vals``; they are packed once for all steps.  The penalty
    counts once for each stored entry.  The model has to fit the session's broadcast limit.
    """
    with B.packed(rows) as blocks:
        return _fit(blocks, cfg)


def _fit(blocks: DataFrame, cfg: FactorConfig) -> tuple[np.ndarray, np.ndarray, float, list[float]]:
    spark = blocks.sparkSession
    counts = B.feature_counts(blocks)
    if counts.count() * (cfg.factors + 1) > broadcast_limit(spark):
        raise ModelTooLarge(f"more parameters than the broadcast limit {broadcast_limit(spark)}")
    held, n = counts.orderBy("feature").toArrow(), B.shape(blocks)[0]
    if not n:
        raise ValueError("no valid example: the training input has no usable row")
    features, entries = held["feature"].to_numpy().astype(np.int64), held["count"].to_numpy()
    table, bias = np.column_stack([np.zeros(len(features)), first_factors(features, cfg)]), cfg.init_bias
    penalty = np.append(np.repeat(cfg.l2 * entries, table.shape[1]), 0.0)  # none for the bias

    def sums() -> tuple[np.ndarray, float]:
        found, rest = B.feature_sums(blocks, features, table.shape[1], add_factor_gradient, (table, bias))
        return np.append(found.T.ravel(), rest[B.BIAS_SUM][0]), float(rest[B.LOSS_SUM][0]) / n

    m = v = np.zeros(table.size + 1)
    losses: list[float] = []
    for t in range(1, cfg.steps + 2):
        total, loss = sums()
        if t > 1:  # the loss of the model after the step before
            losses.append(loss)
            log.info("step %d: loss %.6f", t - 1, loss)
        if t > cfg.steps:
            break
        now = np.append(table.ravel(), bias)
        g = (total + penalty * now) / n
        m, v = cfg.beta1 * m + (1 - cfg.beta1) * g, cfg.beta2 * v + (1 - cfg.beta2) * g * g
        now = now - cfg.learning_rate * (m / (1 - cfg.beta1**t)) / np.sqrt(v / (1 - cfg.beta2**t) + cfg.epsilon)
        table, bias = now[:-1].reshape(table.shape), float(now[-1])
    return features, table, bias, losses


def train_factor_machine_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train a factorisation machine on the training lines; ``(feature, weight, factors)``, the bias at -1.

    Invalid lines are set aside (``quarantine``) and the model is written as the table
    ``model`` in a new folder under the session's checkpoint folder.
    """
    work_dir = new_work_dir(spark, "job-factor-machine")
    with training_rows(read(spark, base_dir, "svm_lines"), f"{work_dir}/quarantine", cached=False) as rows:
        features, table, bias, _ = fit_factor_machine(rows)
    model = pa.table({
        "feature": pa.array(np.append(features, BIAS), pa.int32()),
        "weight": np.append(table[:, 0], bias),
        "factors": pa.array([*table[:, 1:].tolist(), None], pa.list_(pa.float64())),
    })
    spark.createDataFrame(model).write.parquet(f"{work_dir}/model")
    return spark.read.parquet(f"{work_dir}/model")
