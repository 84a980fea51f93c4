"""Mini-batch sampling with replacement.

``hash`` draws are repeatable: each example's draw count is a function
of ``(seed, step, row_id)`` alone (see :mod:`clickfit.functions.sampling`),
so a batch does not change with partitioning, order or engine, and a
resumed run draws the same batches.  ``engine`` draws use Spark's own
Poisson sampler with no fixed seed, as an unseeded run would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfit.functions.sampling import draw_count, hash_uint32, poisson_thresholds


def with_draws(examples: DataFrame, seed: int, step: int, rate: float) -> DataFrame:
    """Examples drawn at least once at ``step``, with their ``draws`` count.

    The filter runs in the scan's whole-stage code, so only drawn rows
    reach later operators.
    """
    thresholds = poisson_thresholds(rate)
    h = hash_uint32(int(seed), int(step), F.col("row_id"))
    return examples.withColumn("draws", draw_count(h, thresholds)).filter(F.col("draws") > 0)


def with_step_draws(examples: DataFrame, seed: int, steps: range, rate: float) -> DataFrame:
    """Examples drawn at least once in ``steps``, with the draws of each step as ``step_draws``.

    One scan finds the batches of all these steps, and never returns more rows
    than ``examples`` has.  :func:`batch_of_step` takes one batch from it.
    """
    thresholds = poisson_thresholds(rate)
    draws = [draw_count(hash_uint32(int(seed), t, F.col("row_id")), thresholds) for t in steps]
    return examples.withColumn("step_draws", F.array(*draws)).filter(F.array_max("step_draws") > 0)


def batch_of_step(drawn: DataFrame, position: int) -> DataFrame:
    """The batch of the step at ``position`` (from 0) of :func:`with_step_draws`."""
    return drawn.withColumn("draws", F.col("step_draws")[position]).drop("step_draws").filter(F.col("draws") > 0)


def draw_table(examples: DataFrame, seed: int, steps: list[int], rate: float) -> DataFrame:
    """``(step, row_id, draws)`` for every step and every example drawn in it."""
    thresholds = poisson_thresholds(rate)
    step_col = F.explode(F.array(*[F.lit(int(t)) for t in steps])).alias("step")
    per_step = examples.select("row_id", step_col)
    h = hash_uint32(int(seed), F.col("step"), F.col("row_id"))
    return (
        per_step.select(F.col("step").cast("int").alias("step"), "row_id",
                        draw_count(h, thresholds).alias("draws"))
        .filter(F.col("draws") > 0)
    )


def engine_draws(examples: DataFrame, rate: float, seed: int | None = None) -> DataFrame:
    """``(row_id, draws)`` from Spark's Poisson sampler (unseeded unless ``seed``).

    ``sample(True, rate)`` repeats a row once per draw; the repeats of a
    row sit in the same partition, so the count per ``row_id`` is
    combined map-side before the shuffle.
    """
    sampled = examples.select("row_id").sample(True, float(rate), seed)
    return sampled.groupBy("row_id").agg(F.count(F.lit(1)).cast("int").alias("draws"))


def engine_batch(examples: DataFrame, rate: float, seed: int | None = None) -> DataFrame:
    """A mini-batch drawn by Spark's sampler, one row per draw (``draws = 1``)."""
    return examples.sample(True, float(rate), seed).withColumn("draws", F.lit(1))
