"""Training loops: full-batch and mini-batch descent, momentum and Adam.

Each step is one distributed gradient job over the cached examples: a
per-partition kernel against the broadcast weights, merged with one
``groupBy('feature').sum()``.  The driver keeps the model as NumPy arrays
over the features present (their number is checked against a limit) and
applies one update per step.  All weights and the bias move together,
each from the values before the step; the bias is never penalised.

Update rules, with ``g`` the gradient of the step:

* ``gd``: ``u = g``;
* ``momentum``: ``m = beta1 * m + g``, ``u = m`` (no ``1 - beta`` factor);
* ``adam``: ``m = b1*m + (1-b1)*g``, ``v = b2*v + (1-b2)*g^2``,
  ``u = (m / (1 - b1^t)) / sqrt(v / (1 - b2^t) + eps)`` with ``eps``
  inside the root.  Features absent from a batch still move.

Then ``theta = theta - learning_rate * u``.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickfit.operators import blocks as B
from clickfit.operators import kernels
from clickfit.operators.gradients import check_penalty, gradient_partials, gradient_terms_summed
from clickfit.operators.model import BIAS, ModelTooLarge, WeightVector, broadcast_limit
from clickfit.operators.sampling import batch_of_step, engine_batch, with_step_draws
from clickfit.operators.scoring import check_labels
from clickfit.operators.shape import distinct_features
from clickfit.session import durable, ensure_checkpoint_dir, job_log, ship_package

log = job_log("clickfit.training")

# Stored entries of one task.  A pass over more data has more tasks, however many
# task slots there are at the moment.
ENTRIES_PER_TASK = 1 << 24

# Mini-batch steps whose draws are made in one scan, and whose losses in another.
STEPS_PER_SCAN = 16

OPTIMIZERS = ("gd", "momentum", "adam")

# Starting bias of the mini-batch presets: the log-odds of a 20% click rate.
PRIOR_BIAS = math.log(0.2) - math.log(0.8)


@dataclass(frozen=True)
class FitConfig:
    """Settings of one training run."""

    optimizer: str = "gd"
    penalty: str = "occurrence"
    learning_rate: float = 0.1
    l2: float = 0.0001
    batch_size: float | None = None   # requested rows per step; None = full batch
    fraction: float | None = None     # sampling rate; the batch size is then fraction * n
    init_bias: float = 0.0
    beta1: float = 0.9
    beta2: float = 0.999
    epsilon: float = 1e-8
    steps: int = 5
    seed: int = 0
    sampler: str = "hash"             # "hash" (repeatable) or "engine" (Spark's sampler)
    strategy: str = "partial"         # "partial" (per-partition sums) or "terms" (exploded terms by key)
    eval_every: int = 1               # full-data loss after every k-th step; 0 = never
    max_features: int | None = None   # weights kept on the driver; None = the session's limit

    def checked(self) -> "FitConfig":
        opt = (self.optimizer or "").strip().lower()
        if opt not in OPTIMIZERS:
            raise ValueError(f"optimizer must be one of {OPTIMIZERS}, got {self.optimizer!r}")
        if self.batch_size is not None and self.batch_size <= 0:
            raise ValueError(f"batch_size must be positive, got {self.batch_size}")
        if self.strategy not in ("partial", "terms"):
            raise ValueError(f"strategy must be 'partial' or 'terms', got {self.strategy!r}")
        if self.sampler not in ("hash", "engine"):
            raise ValueError(f"sampler must be 'hash' or 'engine', got {self.sampler!r}")
        if self.steps < 0:
            raise ValueError("steps must be >= 0")
        return replace(self, optimizer=opt, penalty=check_penalty(self.penalty))


@dataclass
class TrainState:
    """Model and optimizer state over a sorted feature space (bias apart)."""

    features: np.ndarray
    w: np.ndarray
    m: np.ndarray
    v: np.ndarray
    b: float = 0.0
    mb: float = 0.0
    vb: float = 0.0
    t: int = 0

    @classmethod
    def zeros(cls, features: np.ndarray, bias: float = 0.0) -> "TrainState":
        f = np.asarray(features, dtype=np.int64)
        z = np.zeros(f.size)
        return cls(f, z.copy(), z.copy(), z.copy(), float(bias), 0.0, 0.0, 0)

    def widen(self, features: np.ndarray) -> "TrainState":
        """The same state over the union of its features and ``features`` (new ones at 0)."""
        features = np.asarray(features, dtype=np.int64)
        if features.size and self.features.size and np.isin(features, self.features).all():
            return self
        union = np.union1d(self.features, features)
        if union.size == self.features.size:
            return self
        pos = np.searchsorted(union, self.features)
        out = TrainState.zeros(union)
        out.w[pos], out.m[pos], out.v[pos] = self.w, self.m, self.v
        out.b, out.mb, out.vb, out.t = self.b, self.mb, self.vb, self.t
        return out

    def vector(self) -> WeightVector:
        return WeightVector(self.features, self.w.copy(), float(self.b))

    def frame(self, spark: SparkSession, only: np.ndarray | None = None) -> DataFrame:
        """``(feature, weight, m, v, step)`` with the bias at -1."""
        keep = np.ones(self.features.size, bool) if only is None else np.isin(self.features, only)
        pdf = pd.DataFrame({
            "feature": np.concatenate([[BIAS], self.features[keep]]).astype(np.int32),
            "weight": np.concatenate([[self.b], self.w[keep]]),
            "m": np.concatenate([[self.mb], self.m[keep]]),
            "v": np.concatenate([[self.vb], self.v[keep]]),
        })
        pdf["step"] = np.int32(self.t)
        return spark.createDataFrame(pdf, schema=STATE_SCHEMA)


STATE_SCHEMA = T.StructType([
    T.StructField("feature", T.IntegerType(), False),
    T.StructField("weight", T.DoubleType(), False),
    T.StructField("m", T.DoubleType(), False),
    T.StructField("v", T.DoubleType(), False),
    T.StructField("step", T.IntegerType(), False),
])

HISTORY_SCHEMA = T.StructType([
    T.StructField("iteration", T.IntegerType(), False),
    T.StructField("loss", T.DoubleType(), True),
    T.StructField("step_ms", T.DoubleType(), False),
])


@dataclass
class FitResult:
    """A trained model, its learning curve, and the features of its data.

    The model is ``state``, or ``table`` ``(feature, weight, m, v, step)`` where
    it has more weights than the driver may hold; the methods serve both.
    """

    state: TrainState | None
    n_rows: int
    max_index: int | None
    data_features: DataFrame
    history: list[dict] = field(default_factory=list)
    table: DataFrame | None = None

    def model(self) -> WeightVector | DataFrame:
        """The model in the form that scoring takes."""
        return self.table if self.state is None else self.state.vector()

    def state_table(self, spark: SparkSession) -> DataFrame:
        """``(feature, weight, m, v, step)``, for saving."""
        return self.table if self.state is None else self.state.frame(spark)

    def weights(self, spark: SparkSession, include: np.ndarray | None = None) -> DataFrame:
        """``(feature, weight)``: every feature with a stored entry, plus ``include``, and the bias.

        Built by a join of the data's distinct features with the model
        table, so features never updated show their weight (0 from a
        zero start) without collecting the feature list.
        """
        if self.table is not None:
            return self.table.select("feature", "weight")
        model = self.state.frame(spark).select("feature", "weight")
        feats = self.data_features.select(F.col("feature").cast("int").alias("feature"))
        if include is not None and len(include):
            extra = spark.createDataFrame(
                pd.DataFrame({"feature": np.asarray(include, dtype=np.int32)}),
                schema="feature int",
            )
            feats = feats.unionByName(extra).distinct()
        listed = feats.join(model, "feature", "left").select(
            "feature", F.coalesce(F.col("weight"), F.lit(0.0)).alias("weight")
        )
        return listed.unionByName(model.filter(F.col("feature") == BIAS))

    def history_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(int(h["iteration"]), h.get("loss"), float(h["step_ms"])) for h in self.history]
        return spark.createDataFrame(rows, schema=HISTORY_SCHEMA)

    def mean_step_ms(self) -> float:
        return float(np.mean([h["step_ms"] for h in self.history])) if self.history else 0.0


def _collect_partials(partials: DataFrame):
    tab = partials.toArrow()
    feat = tab.column("feature").to_numpy(zero_copy_only=False).astype(np.int64)
    val = tab.column("value").to_numpy(zero_copy_only=False).astype(np.float64)
    ent = tab.column("entries").to_numpy(zero_copy_only=False).astype(np.int64)
    return feat, val, ent


def step_gradient(state: TrainState, batch: DataFrame, cfg: FitConfig, denominator: float,
                  max_index: int | None, with_loss: bool = False):
    """Gradient of one step over ``batch``, as arrays over ``state.features``.

    Features met for the first time are added to ``state`` (at weight 0)
    before the gradient is laid out, so the model only ever holds
    features that occur.  Returns ``(state, g, g_b, loss_sum, rows)``;
    ``loss_sum`` is the loss under the weights before the step when
    ``with_loss``.
    """
    spark = batch.sparkSession
    bc = spark.sparkContext.broadcast(state.vector())
    top = int(state.features[-1]) if state.features.size else None
    try:
        if cfg.strategy == "terms":
            partials = gradient_terms_summed(batch, bc, with_loss)
        else:
            partials = gradient_partials(batch, None, cfg.l2, cfg.penalty, top, with_loss, broadcast=bc)
        feat, val, ent = _collect_partials(partials)
    finally:
        bc.destroy()
    is_f = feat >= 0
    state = state.widen(feat[is_f])
    limit = cfg.max_features if cfg.max_features is not None else broadcast_limit(spark)
    if state.features.size > limit:
        raise ModelTooLarge(f"model has {state.features.size} weights, limit {limit}")
    g = np.zeros(state.features.size)
    if is_f.any():
        pos = np.searchsorted(state.features, feat[is_f])
        g[pos] = val[is_f]
        if cfg.strategy == "terms" and cfg.penalty == "occurrence" and cfg.l2:
            # lambda * w_j once per stored entry (times its draws).
            g[pos] += cfg.l2 * ent[is_f] * state.w[pos]
    g_b = float(val[feat == BIAS].sum())
    loss_sum = float(val[feat == kernels.ROWS_KEY].sum())
    rows = int(ent[feat == kernels.ROWS_KEY].sum())
    if cfg.penalty == "ridge" and cfg.l2:
        # Once per feature 0..D; weights beyond D are left out of the penalty.
        limit = max_index if max_index is not None else -1
        g = g + np.where(state.features <= limit, cfg.l2 * state.w, 0.0)
    return state, g / denominator, g_b / denominator, loss_sum, rows


def apply_update(state: TrainState, g: np.ndarray, g_b: float, cfg: FitConfig) -> None:
    """One update of weights, bias and optimizer state, in place."""
    state.t += 1
    if cfg.optimizer == "gd":
        u, u_b = g, g_b
    elif cfg.optimizer == "momentum":
        state.m = cfg.beta1 * state.m + g
        state.mb = cfg.beta1 * state.mb + g_b
        u, u_b = state.m, state.mb
    else:
        b1, b2, eps, t = cfg.beta1, cfg.beta2, cfg.epsilon, state.t
        state.m = b1 * state.m + (1 - b1) * g
        state.v = b2 * state.v + (1 - b2) * g * g
        state.mb = b1 * state.mb + (1 - b1) * g_b
        state.vb = b2 * state.vb + (1 - b2) * g_b * g_b
        c1, c2 = 1 - b1**t, 1 - b2**t
        u = (state.m / c1) / np.sqrt(state.v / c2 + eps)
        u_b = (state.mb / c1) / math.sqrt(state.vb / c2 + eps)
    state.w = state.w - cfg.learning_rate * u
    state.b = state.b - cfg.learning_rate * u_b


def packed_gradient(state: TrainState, packed: DataFrame, cfg: FitConfig, max_index: int | None):
    """What :func:`step_gradient` returns, from all rows of packed examples whose features ``state`` has."""
    per_entry = cfg.l2 if cfg.penalty == "occurrence" else 0.0
    sums, rest = B.gradients(packed, state.features, [(state.w, state.b, per_entry, None)])
    g, n = sums[0], int(rest[B.ROW_SUM][0])
    if cfg.penalty == "ridge" and cfg.l2:
        g = g + np.where(state.features <= (-1 if max_index is None else max_index), cfg.l2 * state.w, 0.0)
    return state, g / n, float(rest[B.BIAS_SUM][0]) / n, float(rest[B.LOSS_SUM][0]), n


#: Models whose gradients one pass computes, at most.
MODELS_PER_PASS = 32


def fit_together(packed: DataFrame, features: np.ndarray, runs: list[tuple[FitConfig, int | None]]) -> list[TrainState]:
    """Full-batch runs side by side: each pass over the packed examples serves a step of all of them.

    ``features`` are those of the examples.  A run is its settings and the part of the
    examples that it leaves out, or None.  Every run starts from weights 0.
    """
    runs = [(cfg.checked(), left_out) for cfg, left_out in runs]
    states = [TrainState.zeros(features, cfg.init_bias) for cfg, _ in runs]
    at_once = max(1, min(MODELS_PER_PASS, broadcast_limit(packed.sparkSession) // max(features.size, 1)))
    for t in range(max((cfg.steps for cfg, _ in runs), default=0)):
        going = [i for i, (cfg, _) in enumerate(runs) if t < cfg.steps]
        for group in (going[i:i + at_once] for i in range(0, len(going), at_once)):
            sums, rest = B.gradients(packed, features, [
                (states[i].w, states[i].b, runs[i][0].l2 if runs[i][0].penalty == "occurrence" else 0.0, runs[i][1]) for i in group])
            for place, i in enumerate(group):
                cfg, n = runs[i][0], rest[B.ROW_SUM][place]
                if not n:
                    raise ValueError("no valid example: the training input has no usable row")
                # Features without an entry weigh 0, so the ridge penalty may count them all.
                g = sums[place] + (cfg.l2 * states[i].w if cfg.penalty == "ridge" else 0.0)
                apply_update(states[i], g / n, float(rest[B.BIAS_SUM][place] / n), cfg)
        log.info("step %d of %d runs", t + 1, len(going))
    return states


def mean_losses(models: list[WeightVector], examples: DataFrame, parts: list[int] | None = None) -> list[tuple[float, int]]:
    """Full-data mean log loss (no penalty) and row count under each model, in one scan.

    With ``parts`` (packed examples only) each model is judged on its part.
    """
    spark = examples.sparkSession
    ship_package(spark)
    bc = spark.sparkContext.broadcast(models)
    try:
        if B.is_packed(examples):
            rows, kernel = examples, lambda it: B.loss_partition(it, bc.value, parts)
        else:
            rows, kernel = examples.select("label", "indices", "vals"), lambda it: kernels.loss_partition(it, bc.value)
        sums = rows.mapInArrow(kernel, "model int, loss_sum double, rows long").groupBy("model").agg(
            F.sum("loss_sum").alias("s"), F.sum("rows").alias("n")).collect()
    finally:
        bc.destroy()
    found = {p["model"]: (p["s"] / p["n"], int(p["n"])) for p in sums if p["n"]}
    return [found.get(i, (float("nan"), 0)) for i in range(len(models))]


def mean_loss_of(model: TrainState | WeightVector | DataFrame, examples: DataFrame) -> tuple[float, int]:
    """Full-data mean log loss (no penalty) and row count under a model of any size."""
    if isinstance(model, DataFrame):
        from clickfit.plans.table_training import mean_loss_by_join

        return mean_loss_by_join(model, examples)
    return mean_losses([model.vector() if isinstance(model, TrainState) else model], examples)[0]


def _continue_as_table(data, cfg, state, n, max_index, last_step, eval_examples, requested, rate,
                       full, history, fused, on_step=None, holdout=None) -> FitResult:
    """Finish a run with the model as a table once it no longer fits the broadcast limit.

    ``state`` is a :class:`TrainState` still under the limit (the step
    before it was passed) or a saved state table ``(feature, weight, m,
    v, step)``.
    """
    from clickfit.plans.table_training import fit_table

    spark = data.sparkSession
    if cfg.penalty == "ridge" and max_index is None:
        max_index = data.agg(F.max(F.array_max("indices"))).first()[0]
    if isinstance(state, DataFrame):
        t0 = int(state.agg(F.max("step")).first()[0] or 0)
        start = state
    else:
        if fused and history and history[-1]["loss"] is None:
            history[-1]["loss"] = mean_loss_of(state, eval_examples if eval_examples is not None else data)[0]
        t0, start = state.t, state.frame(spark)
    save = None
    if on_step is not None:
        def save(table, row, t):
            on_step(table.withColumn("step", F.lit(t)), row)
    table, history = fit_table(data, replace(cfg, steps=last_step), n=n, max_index=max_index,
                               t0=t0, start=start, eval_examples=eval_examples,
                               requested=requested, rate=rate, full=full, history=history,
                               on_step=save, holdout=holdout)
    return FitResult(None, n, max_index, table.filter(F.col("feature") != BIAS).select("feature"), history,
                     table.withColumn("step", F.lit(last_step)))


def prepare(examples: DataFrame, cache: bool = True) -> DataFrame:
    """Checked training rows ``(row_id, label, indices, vals)``, checkpointed and cached."""
    rows = check_labels(examples.select("row_id", "label", "indices", "vals"))
    return durable(rows) if cache else rows


def _task_limit(spark: SparkSession, entries: int) -> int:
    """Tasks of one pass: enough for every slot, and more where tasks would get too large."""
    return max(2 * spark.sparkContext.defaultParallelism, -(-entries // ENTRIES_PER_TASK))


def fit(examples: DataFrame, cfg: FitConfig, *, init: TrainState | DataFrame | None = None,
        cache: bool = True, eval_examples: DataFrame | None = None,
        on_step: Callable[[TrainState | DataFrame, dict], None] | None = None,
        holdout: DataFrame | None = None, fuse_loss: bool = False, pack: bool = True,
        features: DataFrame | None = None) -> FitResult:
    """Train logistic regression on ``examples`` and return the model and its curve.

    ``examples`` has ``row_id, label, indices, vals``.  With ``cache``
    they are checkpointed (lineage cut, recoverable after executor loss)
    and cached until the run ends; pass ``cache=False`` for a plan that must
    re-run each step, such as a join of two laid-out keyed tables, or for rows
    the caller already prepared.  ``eval_examples`` (default: the
    training rows) are scored after each ``eval_every``-th step, ``holdout``
    after every step.  ``init`` resumes from a saved state, which stays as it
    is; step numbers continue from it.  ``on_step`` is called after every update
    with the state and its history row, for saving state.

    ``fuse_loss`` (full batch only) computes the loss of the model after
    step ``t`` inside the gradient pass of step ``t + 1``, so a curve
    costs one pass per step plus one at the end instead of two per step.
    Repeatable mini-batches of up to ``STEPS_PER_SCAN`` steps are drawn in one
    scan, and the losses after these steps computed in one more.

    Full-batch runs of several steps pass over every row in each, so the rows are packed into
    blocks first (see ``operators.blocks``); ``pack=False`` runs the plan of ``examples`` anew in
    each step.

    ``features`` are the distinct features of ``examples``, where the caller has found them
    already for several runs.

    Input partitions are merged (without a shuffle) to the number of tasks that
    the stored entries call for.  A model with more weights than
    ``cfg.max_features`` is trained as a table (see ``table_training``).
    """
    cfg = cfg.checked()
    data = prepare(examples, cache)
    cached_rows = data if cache else None
    try:
        if pack and cfg.steps > 1 and cfg.batch_size is None and cfg.fraction is None and cfg.strategy == "partial":
            with B.packed(data) as packed:
                if holdout is None:
                    return _fit(data, cfg, init, eval_examples, on_step, None, fuse_loss, packed)
                with B.packed(holdout) as held:
                    return _fit(data, cfg, init, eval_examples, on_step, holdout, fuse_loss, packed, held)
        return _fit(data, cfg, init, eval_examples, on_step, holdout, fuse_loss, features=features)
    finally:
        if cached_rows is not None:
            cached_rows.unpersist()


def _fit(data, cfg, init, eval_examples, on_step, holdout, fuse_loss, packed=None, packed_holdout=None,
         features=None) -> FitResult:
    spark = data.sparkSession
    if packed is not None:
        n, max_index, entries = B.shape(packed)
    else:
        shape = data.agg(F.count(F.lit(1)).alias("n"), F.max(F.array_max("indices")).alias("top"),
                         F.sum(F.size("indices")).alias("entries")).first()
        n, max_index, entries = int(shape["n"]), shape["top"], int(shape["entries"] or 0)
    if n == 0:
        raise ValueError("no valid example: the training input has no usable row")
    tasks = _task_limit(spark, entries)
    data = data.coalesce(tasks)
    # Features of the data, kept as a small table of its own so that no cache is needed later.
    ensure_checkpoint_dir(spark)
    if features is None:
        features = (distinct_features(data) if packed is None else B.feature_counts(packed).select("feature")).checkpoint()
    limit = cfg.max_features if cfg.max_features is not None else broadcast_limit(spark)
    full = cfg.batch_size is None and cfg.fraction is None
    requested = rate = None
    if not full:
        requested = float(cfg.batch_size) if cfg.batch_size is not None else float(cfg.fraction) * n
        rate = float(cfg.fraction) if cfg.fraction is not None else requested / n
        if cfg.batch_size is not None and requested == n:
            full = True       # the whole table, each row once
    evaluate_on = eval_examples if eval_examples is not None else data if packed is None else packed
    fused = fuse_loss and full and eval_examples is None and cfg.eval_every == 1
    history: list[dict] = []
    state = init if init is not None else TrainState.zeros([], cfg.init_bias)
    first = int(state.agg(F.max("step")).first()[0] or 0) if isinstance(state, DataFrame) else state.t
    last_step = first + cfg.steps

    def as_table(state) -> FitResult:
        return _continue_as_table(data, cfg, state, n, max_index, last_step, eval_examples, requested, rate,
                                  full, history, fused, on_step, holdout)

    # The features are counted before any gradient is collected.
    if isinstance(state, DataFrame) or (max_index is not None and max_index >= limit and features.count() > limit):
        return as_table(state)
    state = replace(state)
    if packed is not None and cfg.steps:
        wider = state.widen(features.toArrow()["feature"].to_numpy())
        if wider.features.size > limit:
            return as_table(state)
        state = replace(wider)
    drawn, drawn_from = None, 0
    waiting: list[tuple[dict, WeightVector]] = []   # steps whose loss is still to be computed

    def settle() -> None:
        for (row, _), (loss, _) in zip(waiting, mean_losses([m for _, m in waiting], evaluate_on), strict=True):
            row["loss"] = loss
            log.info("step %d: loss %.6f", row["iteration"], loss)
        waiting.clear()

    try:
        for _ in range(cfg.steps):
            t = state.t + 1
            start = time.perf_counter()
            if full:
                batch, denom = data, float(n)
            elif cfg.sampler == "hash":
                if drawn is None or t >= drawn_from + STEPS_PER_SCAN:
                    if drawn is not None:
                        drawn.unpersist()
                    steps = range(t, min(t + STEPS_PER_SCAN, last_step + 1))
                    drawn, drawn_from = with_step_draws(data, cfg.seed, steps, rate).persist(), t
                    drawn.count()
                # A small batch needs few tasks.
                few = 1 + int(requested * entries / n) // (1 << 18)
                batch, denom = batch_of_step(drawn.coalesce(min(few, tasks)), t - drawn_from), requested
            else:
                batch, denom = engine_batch(data, rate), requested
            try:
                if packed is not None:
                    state, g, g_b, loss_sum, rows = packed_gradient(state, packed, cfg, max_index)
                else:
                    state, g, g_b, loss_sum, rows = step_gradient(
                        state, batch, cfg, denom, max_index, with_loss=fused and bool(history)
                    )
            except ModelTooLarge:
                if waiting:
                    settle()
                return as_table(state)
            if fused and history:
                history[-1]["loss"] = loss_sum / rows
                log.info("step %d: loss %.6f", state.t, history[-1]["loss"])
            apply_update(state, g, g_b, cfg)
            row = {"iteration": state.t, "step_ms": (time.perf_counter() - start) * 1000.0, "loss": None}
            log.info("step %d: updated in %.1f ms", state.t, row["step_ms"])
            if not fused and cfg.eval_every and state.t % cfg.eval_every == 0:
                waiting.append((row, state.vector()))
                held = sum(m.size for _, m in waiting)
                if full or len(waiting) == STEPS_PER_SCAN or held + state.features.size > limit:
                    settle()
            if holdout is not None:
                row["holdout_loss"] = mean_loss_of(state, holdout if packed_holdout is None else packed_holdout)[0]
            history.append(row)
            if on_step is not None:
                on_step(state, row)
        if waiting:
            settle()
        if fused and history:
            history[-1]["loss"] = mean_loss_of(state, evaluate_on)[0]
            log.info("step %d: loss %.6f", state.t, history[-1]["loss"])
    finally:
        if drawn is not None:
            drawn.unpersist()
    return FitResult(state, n, max_index, features, history)
