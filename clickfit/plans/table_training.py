"""Training with the model kept as a table, for models too large to broadcast.

When the number of weights passes the broadcast limit, the model and its
optimizer state live in a DataFrame ``(feature, weight, m, v)`` with the
bias at ``feature = -1``, and every step is a plan of joins:

1. stored entries join the weights on the feature and sum back per row
   (margins); adaptive execution splits a hot feature's partition;
2. each entry's term is summed by feature (map-side combined), and only
   these sums join the weights, for the penalty;
3. the state joins the gradient on the feature and applies the update
   rule as column expressions; the new state is checkpointed, so the
   plan of the next step starts from files, not from the whole history.

Nothing of the model passes through the driver except the bias, a single
number.  It is slower per step than the broadcast path (two shuffles of
the entries), and it is the path that keeps working when the feature
space grows without bound.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfit.functions.loss import log_loss, probability
from clickfit.operators.model import BIAS
from clickfit.operators.sampling import engine_draws, with_draws
from clickfit.operators.shape import distinct_features
from clickfit.session import durable


def _entries(batch: DataFrame) -> DataFrame:
    return batch.select(
        "row_id",
        F.inline(F.arrays_zip(F.col("indices").alias("feature"), F.col("vals").alias("x"))),
    )


def _bias(state: DataFrame) -> float:
    got = state.filter(F.col("feature") == BIAS).select("weight").first()
    return float(got[0]) if got else 0.0


def margins_by_join(rows: DataFrame, state: DataFrame) -> DataFrame:
    """``rows`` with ``margin`` added, through a join of entries with the weights table."""
    w = state.filter(F.col("feature") >= 0).select("feature", "weight")
    dots = (
        _entries(rows).join(w, "feature", "left")
        .groupBy("row_id")
        .agg(F.sum(F.col("x") * F.coalesce(F.col("weight"), F.lit(0.0))).alias("_dot"))
    )
    return rows.join(dots, "row_id", "left").withColumn(
        "margin", F.lit(_bias(state)) + F.coalesce(F.col("_dot"), F.lit(0.0))
    ).drop("_dot")


def gradient_sums(batch: DataFrame, state: DataFrame, l2: float, per_entry: bool) -> DataFrame:
    """``(feature, value)``: ``sum k*(r*x [+ l2*w])`` per feature and ``sum k*r`` at -1."""
    k = F.col("draws") if "draws" in batch.columns else F.lit(1)
    rows = margins_by_join(batch.select("row_id", "label", "indices", "vals", k.alias("_k")), state)
    terms = rows.select(
        "_k", (F.col("_k") * (probability("margin") - F.col("label"))).alias("_kr"),
        F.concat(F.array(F.lit(BIAS)), "indices").alias("indices"),
        F.concat(F.array(F.lit(1.0)), "vals").alias("vals"),
    ).select("_k", "_kr", F.inline(F.arrays_zip(F.col("indices").alias("feature"), F.col("vals").alias("x"))))
    sums = terms.groupBy(F.col("feature").cast("int").alias("feature")).agg(
        F.sum(F.col("_kr") * F.col("x")).alias("value"), F.sum("_k").alias("_entries")
    )
    if not (per_entry and l2):
        return sums.select("feature", "value")
    w = state.filter(F.col("feature") >= 0).select("feature", "weight")
    return sums.join(w, "feature", "left").select(
        "feature", (F.col("value") + F.lit(l2) * F.col("_entries") * F.coalesce("weight", F.lit(0.0))).alias("value")
    )


def initial_state(data: DataFrame, init_bias: float, start: DataFrame | None = None) -> DataFrame:
    """Every feature of ``data`` at zero (or as in ``start``), plus the bias row."""
    spark = data.sparkSession
    feats = distinct_features(data).select(F.col("feature").cast("int").alias("feature"))
    zeros = feats.select("feature", *[F.lit(0.0).alias(c) for c in ("weight", "m", "v")])
    if start is None:
        bias = spark.range(1).select(F.lit(BIAS).cast("int").alias("feature"), F.lit(float(init_bias)).alias("weight"),
                                     F.lit(0.0).alias("m"), F.lit(0.0).alias("v"))
        return zeros.unionByName(bias)
    start = start.select("feature", "weight", "m", "v")
    return start.unionByName(zeros.join(start.select("feature"), "feature", "left_anti"))


def update(state: DataFrame, grad: DataFrame, cfg, t: int, denom: float, max_index: int | None) -> DataFrame:
    """The state after one step of ``cfg.optimizer`` with gradient sums ``grad``."""
    s = state.join(grad, "feature", "left")
    g = F.coalesce(F.col("value"), F.lit(0.0))
    if cfg.penalty == "ridge" and cfg.l2 and max_index is not None:
        in_range = (F.col("feature") >= 0) & (F.col("feature") <= F.lit(max_index))
        g = g + F.when(in_range, F.lit(cfg.l2) * F.col("weight")).otherwise(0.0)
    g = g / F.lit(float(denom))
    lr = F.lit(cfg.learning_rate)
    if cfg.optimizer == "gd":
        m, v, u = F.col("m"), F.col("v"), g
    elif cfg.optimizer == "momentum":
        m = F.lit(cfg.beta1) * F.col("m") + g
        v, u = F.col("v"), m
    else:
        b1, b2 = cfg.beta1, cfg.beta2
        m = F.lit(b1) * F.col("m") + F.lit(1 - b1) * g
        v = F.lit(b2) * F.col("v") + F.lit(1 - b2) * g * g
        u = (m / F.lit(1 - b1**t)) / F.sqrt(v / F.lit(1 - b2**t) + F.lit(cfg.epsilon))
    return s.select("feature", (F.col("weight") - lr * u).alias("weight"), m.alias("m"), v.alias("v"))


def mean_loss_by_join(state: DataFrame, examples: DataFrame) -> tuple[float, int]:
    """Mean log loss and row count of ``examples`` under the model table ``state``."""
    scored = margins_by_join(examples.select("row_id", "label", "indices", "vals"), state)
    mean, n = scored.agg(F.avg(log_loss("label", "margin")), F.count(F.lit(1))).first()
    return (float(mean) if n else float("nan")), int(n)


def fit_table(data: DataFrame, cfg, *, n: int, max_index: int | None, t0: int = 0,
              start: DataFrame | None = None, eval_examples: DataFrame | None = None,
              requested: float | None = None, rate: float | None = None, full: bool = True,
              history: list[dict] | None = None, on_step=None, holdout: DataFrame | None = None):
    """Run steps ``t0 + 1 .. cfg.steps`` with the model as a table.

    Returns ``(state_table, history)``; the table holds every feature of
    the data (and of ``start``) and the bias.  ``on_step(table, row, t)``
    is called after every step, for saving state.
    """
    history = list(history or [])
    state = durable(initial_state(data, cfg.init_bias, start))
    evaluate_on = eval_examples if eval_examples is not None else data
    per_entry = cfg.penalty == "occurrence"
    for t in range(t0 + 1, cfg.steps + 1):
        begin = time.perf_counter()
        if full:
            batch, denom = data, float(n)
        elif cfg.sampler == "hash":
            batch, denom = with_draws(data, cfg.seed, t, rate), requested
        else:
            batch, denom = data.join(engine_draws(data, rate), "row_id"), requested
        grad = gradient_sums(batch, state, cfg.l2, per_entry)
        new_state = durable(update(state, grad, cfg, t, denom, max_index))
        state.unpersist()
        state = new_state
        row = {"iteration": t, "step_ms": (time.perf_counter() - begin) * 1000.0, "loss": None}
        if cfg.eval_every and t % cfg.eval_every == 0:
            row["loss"] = mean_loss_by_join(state, evaluate_on)[0]
        if holdout is not None:
            row["holdout_loss"] = mean_loss_by_join(state, holdout)[0]
        history.append(row)
        if on_step is not None:
            on_step(state, row, t)
    return state, history
