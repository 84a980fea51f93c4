"""Gradient and sampling jobs with stored models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickfit.operators import gradients, sampling, shape
from clickfit.plans.ingest import keyed_examples, training_examples
from clickfit.plans.scoring import stored_weights

BATCH_RATE = 0.1024   # sampling rate of the repeatable batch jobs (about one row in ten)
SEED = 42


def _cached_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    return training_examples(spark, base_dir).persist()


def gradient_terms(spark: SparkSession, base_dir: str, run_id: int = 103, l2: float = 0.1) -> DataFrame:
    """``(row_id, feature, term)``: per-entry terms and one bias term per example."""
    ex = _cached_examples(spark, base_dir)
    n = ex.count()
    return gradients.gradient_terms(ex, stored_weights(spark, base_dir, run_id), l2, n)


def gradient_by_feature(spark: SparkSession, base_dir: str, run_id: int = 103, l2: float = 0.1) -> DataFrame:
    """Full-batch per-occurrence gradient, one row per feature with entries, bias at -1.

    Computed as the per-entry terms summed by feature (explode, then a
    map-side-combined ``groupBy``), so it equals the sums of
    :func:`gradient_terms`.
    """
    return _full_gradient(spark, base_dir, run_id, l2, "terms")


def gradient_partial_agg(spark: SparkSession, base_dir: str, run_id: int = 115, l2: float = 0.1) -> DataFrame:
    """The same gradient by partition-local accumulation: one partial sum per feature and partition."""
    return _full_gradient(spark, base_dir, run_id, l2, "partial")


def _full_gradient(spark, base_dir, run_id, l2, strategy):
    ex = _cached_examples(spark, base_dir)
    n, d = shape.collect_shape(ex)
    w = stored_weights(spark, base_dir, run_id)
    return gradients.gradient_table(ex, w, l2, "occurrence", float(n), d, strategy=strategy)


def gradient_ridge(spark: SparkSession, base_dir: str, run_id: int = 103, l2: float = 0.1) -> DataFrame:
    """Ridge gradient over the keyed rows for every feature 0..D, bias at -1."""
    ex = keyed_examples(spark, base_dir).persist()
    n, d = shape.collect_shape(ex)
    w = stored_weights(spark, base_dir, run_id)
    return gradients.gradient_table(ex, w, l2, "ridge", float(n), d,
                                    all_features_to=d if d is not None else -1)


def minibatch_sample(spark: SparkSession, base_dir: str, seed: int = SEED,
                     rate: float = BATCH_RATE, steps: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``(step, row_id, draws)`` of repeatable Poisson draws for steps 1-3."""
    ex = training_examples(spark, base_dir)
    return sampling.draw_table(ex.select("row_id"), seed, list(steps), rate)


def minibatch_gradient(spark: SparkSession, base_dir: str, run_id: int = 105, l2: float = 0.1,
                       seed: int = SEED, rate: float = BATCH_RATE, step: int = 1) -> DataFrame:
    """Gradient over one repeatable batch, divided by the requested size ``rate * n``."""
    ex = _cached_examples(spark, base_dir)
    n, d = shape.collect_shape(ex)
    batch = sampling.with_draws(ex, seed, step, rate)
    w = stored_weights(spark, base_dir, run_id)
    return gradients.gradient_table(batch, w, l2, "occurrence", rate * n, d)


def minibatch_sample_engine(spark: SparkSession, base_dir: str, rate: float = BATCH_RATE) -> DataFrame:
    """``(row_id, draws)`` from Spark's own unseeded Poisson sampler."""
    ex = training_examples(spark, base_dir)
    return sampling.engine_draws(ex.select("row_id"), rate)
