"""Whole training jobs: load lines, validate, size, train, log the curve.

Six presets of one :func:`clickfit.plans.training.fit`:

=====================  ===========  ==========  ===========  ========
preset                 penalty      batch       start bias   update
=====================  ===========  ==========  ===========  ========
keyed_gd               ridge        full        0            gd
keyed_gd_copartitioned ridge        full        0            gd
gd                     occurrence   full        0            gd
aggregate_gd           occurrence   full        0            gd
minibatch              occurrence   1,024       log-odds .2  gd
adam                   occurrence   1,024       log-odds .2  adam
momentum               occurrence   full        0            momentum
=====================  ===========  ==========  ===========  ========

All use learning rate 0.1 and lambda 0.0001 over 5 steps.  Invalid lines
are set aside in a quarantine table; the loss after each step and the
mean step time are logged.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfit.operators import blocks as B
from clickfit.operators import keyed as K
from clickfit.operators import scoring
from clickfit.operators.gradients import check_penalty
from clickfit.operators.model import BIAS, broadcast_limit, collect_weights, stored_model
from clickfit.operators.ordinals import number_rows
from clickfit.plans import ingest
from clickfit.plans.training import (
    PRIOR_BIAS,
    STATE_SCHEMA as STATE_COLUMNS,
    FitConfig,
    FitResult,
    TrainState,
    fit,
    fit_together,
    mean_loss_of,
    mean_losses,
)
from clickfit.session import ensure_checkpoint_dir, job_log, new_work_dir
from clickfit.sources import lines as L
from clickfit.sources.tables import read
from clickfit.sources.text import read_libsvm_text

log = job_log("clickfit.jobs")

BASE = FitConfig(learning_rate=0.1, l2=0.0001, steps=5)
PRESETS: dict[str, FitConfig] = {
    "keyed_gd": replace(BASE, penalty="ridge"),
    "keyed_gd_copartitioned": replace(BASE, penalty="ridge"),
    "gd": BASE,
    "aggregate_gd": BASE,
    "minibatch": replace(BASE, batch_size=1024, init_bias=PRIOR_BIAS, seed=42),
    "adam": replace(BASE, optimizer="adam", batch_size=1024, init_bias=PRIOR_BIAS, seed=42),
    "momentum": replace(BASE, optimizer="momentum", beta1=0.9),
}


@contextmanager
def training_rows(lines: DataFrame, quarantine_dir: str | None = None,
                  extra: tuple[str, ...] = (), cached: bool = True) -> Iterator[DataFrame]:
    """Valid examples of a line table, checkpointed and cached for the ``with`` block.

    Jobs that read them only once or twice, to pack them say, need no cache.

    Invalid lines are written aside, never fatal.  Lines are parsed once, so the
    quarantine and the examples come from one pass over the text.  ``extra`` line
    columns are carried along.
    """
    parsed = ingest.parsed_once(lines, extra)
    if quarantine_dir is not None:
        (parsed.filter(F.col("status") == L.INVALID)
         .select("line_id", "file_name", "line_no", "value", "reason")
         .write.parquet(quarantine_dir))
    rows = L.examples_from_parsed(parsed, extra)
    if cached:
        rows = rows.persist()
    try:
        yield rows
    finally:
        if cached:
            rows.unpersist()


def _log_run(name: str, result: FitResult) -> None:
    log.info("%s: %d rows, largest index %s", name, result.n_rows, result.max_index)
    log.info("%s learning curve %s", name, [h.get("loss") for h in result.history])
    log.info("%s mean step time %.1f ms", name, result.mean_step_ms())


def run_line_job(spark: SparkSession, lines: DataFrame, cfg: FitConfig, name: str,
                 work_dir: str | None = None, fuse_loss: bool = True) -> FitResult:
    """Quarantine invalid lines, then train ``cfg`` on the valid examples.

    With ``fuse_loss`` a full-batch run computes each step's curve point
    inside the next gradient pass (see :func:`fit`).
    """
    work_dir = work_dir or new_work_dir(spark, f"job-{name}")
    full = cfg.batch_size is None and cfg.fraction is None
    with training_rows(lines, f"{work_dir}/quarantine", cached=not full) as rows:
        result = fit(rows, cfg, cache=False, fuse_loss=fuse_loss)
    _log_run(name, result)
    return result


def _train_preset(spark: SparkSession, base_dir: str, preset: str, fuse_loss: bool = True) -> FitResult:
    return run_line_job(spark, read(spark, base_dir, "svm_lines"), PRESETS[preset], preset,
                        fuse_loss=fuse_loss)


def train_gd_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full-batch gradient descent with the per-occurrence penalty; weights after 5 steps."""
    return _train_preset(spark, base_dir, "gd").weights(spark)


def train_aggregate_gd_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The partition-local aggregate variant of full-batch descent; same model."""
    return _train_preset(spark, base_dir, "aggregate_gd").weights(spark)


def train_minibatch_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mini-batch descent over repeatable 1,024-row batches from the 20% prior bias."""
    return _train_preset(spark, base_dir, "minibatch").weights(spark)


def train_adam_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adam over repeatable 1,024-row batches from the 20% prior bias."""
    return _train_preset(spark, base_dir, "adam").weights(spark)


def train_momentum_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full-batch descent with momentum (beta 0.9, no 1 - beta factor)."""
    return _train_preset(spark, base_dir, "momentum").weights(spark)


def train_ridge_minibatch_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adam over repeatable 8,192-row batches with the penalty counted once per feature; 6 steps.

    The penalty of a batch is divided by the batch size, as its gradient is.
    """
    cfg = FitConfig(optimizer="adam", penalty="ridge", learning_rate=0.01, l2=0.001, batch_size=8192,
                    beta1=0.8, beta2=0.99, epsilon=1e-6, steps=6, seed=99)
    return run_line_job(spark, read(spark, base_dir, "svm_lines"), cfg, "ridge-minibatch").weights(spark)


def train_text_files(spark: SparkSession, path: str, steps: int) -> DataFrame:
    """Train on LibSVM text files (plain, gzip or bzip2) by ``steps`` mini-batch steps; the weights.

    Rows are numbered from 0 over the valid lines, by file name and then place in
    the file, so that the draws do not depend on how the files are split.
    """
    work_dir = new_work_dir(spark, "job-text-files")
    with training_rows(read_libsvm_text(spark, path), f"{work_dir}/quarantine") as rows:
        # As many ranges as the parsed lines have parts, so that no task sorts more than a part.
        numbered = number_rows(rows.withColumnRenamed("row_id", "line_id"), ["line_id"], "row_id", rows.rdd.getNumPartitions())
        result = fit(numbered, replace(PRESETS["minibatch"], steps=steps))
    _log_run("text-files", result)
    return result.weights(spark)


def learning_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(iteration, loss, step_ms)`` of the full-batch gradient-descent job.

    The loss pass after each step is separate here, so ``step_ms`` times
    the update alone.
    """
    return _train_preset(spark, base_dir, "gd", fuse_loss=False).history_frame(spark)


# ---------------------------------------------------------------- keyed jobs

def fit_keyed(labels: DataFrame, matrix: DataFrame, cfg: FitConfig, fuse_loss: bool = False,
              laid_out: bool = False) -> FitResult:
    """Train on a label table and a matrix table joined on ``row_id`` every step.

    The two tables stay apart, as stored; each step re-runs their join.
    When both are laid out by ``row_id`` with the same partition count
    (see :func:`clickfit.operators.keyed.copartition`), that join moves
    neither table.  The joined partitions are merged (no shuffle) when
    there are many more of them than task slots, so that the Python
    kernels do not start a task per tiny partition.  With ``laid_out``
    the join is pinned to a sort-merge join over the sorted cached
    layouts (:func:`clickfit.operators.keyed.join_laid_out`); otherwise a
    small label table could be broadcast again at every step.  Cached tables are
    released when the run ends.
    """
    joined = K.join_laid_out(labels, matrix) if laid_out else labels.join(matrix, "row_id", "inner")
    joined = joined.select("row_id", "label", "indices", "vals")
    try:
        return fit(joined, cfg, cache=False, fuse_loss=fuse_loss, pack=False)
    finally:
        labels.unpersist()
        matrix.unpersist()


def _keyed_from_lines(spark: SparkSession, base_dir: str, laid_out: bool):
    lines = read(spark, base_dir, "svm_lines")
    labels, matrix = ingest.keyed_tables(lines)
    if laid_out:
        parts = K.parts_for(lines)
        return K.copartition(labels, parts), K.copartition(matrix, parts)
    return labels.persist(), matrix.persist()


def train_keyed_gd_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed ridge descent: numbered lines split into label and matrix tables."""
    labels, matrix = _keyed_from_lines(spark, base_dir, laid_out=False)
    result = fit_keyed(labels, matrix, PRESETS["keyed_gd"], fuse_loss=True)
    _log_run("keyed_gd", result)
    return result.weights(spark)


def train_keyed_gd_copartitioned_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed ridge descent with both tables laid out by ``row_id`` once, in 512 parts or more."""
    labels, matrix = _keyed_from_lines(spark, base_dir, laid_out=True)
    result = fit_keyed(labels, matrix, PRESETS["keyed_gd_copartitioned"], fuse_loss=True, laid_out=True)
    _log_run("keyed_gd_copartitioned", result)
    return result.weights(spark)


def keyed_learning_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(iteration, loss, step_ms)`` of the keyed ridge job."""
    labels, matrix = _keyed_from_lines(spark, base_dir, laid_out=False)
    return fit_keyed(labels, matrix, PRESETS["keyed_gd"]).history_frame(spark)


def fit_keyed_gd(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ridge descent on the stored ``targets`` and ``sparse_rows`` tables, 5 steps."""
    labels, matrix = ingest.copartitioned_tables(spark, base_dir)
    result = fit_keyed(labels, matrix, PRESETS["keyed_gd"], fuse_loss=True, laid_out=True)
    _log_run("fit_keyed_gd", result)
    return result.weights(spark)


# ------------------------------------------------------------ stored models

def state_from_stored(model: DataFrame, max_features: int | None = None) -> TrainState | DataFrame:
    """What :func:`fit` resumes from: a stored run (weights, moments, step count).

    A run with more weights than ``max_features`` stays a table.
    """
    limit = broadcast_limit(model.sparkSession) if max_features is None else max_features
    if model.count() > limit + 1:
        return model
    got = collect_weights(model, limit, columns=("weight", "m", "v"))
    step_row = model.agg(F.max("step")).first()
    st = TrainState(got["features"], got["weight"], got["m"], got["v"],
                    got["bias_weight"], got["bias_m"], got["bias_v"], int(step_row[0] or 0))
    return st


def config_from_run(run: dict) -> FitConfig | None:
    """A checked configuration from a ``fit_runs`` row, or None when it is not valid.

    Optimizer and penalty are trimmed and lower-cased; null penalty means
    occurrence, null start bias 0, null batch size full batch, null seed 0,
    null betas 0.9 and 0.999, null epsilon 1e-8.
    """
    opt = (run.get("optimizer") or "").strip().lower()
    pen = "occurrence" if run.get("penalty") is None else run["penalty"].strip().lower()
    bs = run.get("batch_size")
    if opt not in ("gd", "momentum", "adam") or pen not in ("occurrence", "ridge"):
        return None
    if bs is not None and bs <= 0:
        return None

    def val(name, default):
        v = run.get(name)
        return default if v is None or (isinstance(v, float) and np.isnan(v)) else v

    return FitConfig(
        optimizer=opt, penalty=check_penalty(pen),
        learning_rate=float(run["learning_rate"]), l2=float(run["l2"]),
        batch_size=None if bs is None else int(bs),
        init_bias=float(val("init_bias", 0.0)),
        beta1=float(val("beta1", 0.9)), beta2=float(val("beta2", 0.999)),
        epsilon=float(val("epsilon", 1e-8)),
        steps=int(run["steps"]), seed=int(val("seed", 0)),
    )


def _run_row(spark: SparkSession, base_dir: str, run_id: int) -> dict:
    row = read(spark, base_dir, "fit_runs").filter(F.col("run_id") == run_id).first()
    if row is None:
        raise ValueError(f"no fit_runs row for run {run_id}")
    return row.asDict()


def save_step(spark: SparkSession, state, state_dir: str) -> None:
    """Save the state of one step in a folder of its own under ``state_dir``.

    ``state`` is a :class:`TrainState` or, for a model kept as a table, a
    table ``(feature, weight, m, v, step)`` written by the executors.
    Each save gets a fresh folder, so nothing is ever overwritten; a save
    cut short leaves a folder without data, which :func:`latest_state`
    does not see.
    """
    if isinstance(state, DataFrame):
        step = int(state.agg(F.max("step")).first()[0])
        path = f"{state_dir}/step-{step:06d}-{uuid.uuid4().hex[:8]}"
        state.select(*[f.name for f in STATE_COLUMNS.fields]).write.parquet(path)
        return
    state.frame(spark).coalesce(1).write.parquet(f"{state_dir}/step-{state.t:06d}-{uuid.uuid4().hex[:8]}")


def fit_resume(spark: SparkSession, base_dir: str, run_id: int = 106, more_steps: int = 3) -> DataFrame:
    """Continue a stored Adam run for more steps from its weights, moments and step."""
    run = _run_row(spark, base_dir, run_id)
    cfg = config_from_run(run)
    if cfg is None:
        raise ValueError(f"run {run_id} has no valid settings")
    model = stored_model(read(spark, base_dir, "model_weights"), run_id)
    init = state_from_stored(model)
    examples = ingest.training_examples(spark, base_dir)
    result = fit(examples, replace(cfg, steps=more_steps), init=init)
    result.state_table(spark).write.parquet(new_work_dir(spark, f"resumed-{run_id}") + "/state")
    _log_run(f"resume-{run_id}", result)
    return result.weights(spark, include=None if isinstance(init, DataFrame) else init.features)


# ---------------------------------------------------------------- held out

def holdout_learning_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(iteration, train_loss, holdout_loss)`` of the full-batch descent job."""
    with (training_rows(read(spark, base_dir, "svm_lines"), cached=False) as train,
          training_rows(read(spark, base_dir, "holdout_lines"), cached=False) as holdout):
        result = fit(train, PRESETS["gd"], cache=False, holdout=holdout)
    rows = [(int(h["iteration"]), float(h["loss"]), float(h["holdout_loss"])) for h in result.history]
    return spark.createDataFrame(rows, "iteration int, train_loss double, holdout_loss double")


def grid_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train every ``fit_runs`` configuration; final training and held-out loss of each.

    Full-batch runs share the passes over the rows; mini-batch runs train one after the
    other.  All models are judged together.
    """
    runs = [r.asDict() for r in read(spark, base_dir, "fit_runs").orderBy("run_id").collect()]
    configs = {run["run_id"]: config_from_run(run) for run in runs}
    valid = {run: replace(cfg, eval_every=0) for run, cfg in configs.items() if cfg is not None}
    losses = {}
    with (training_rows(read(spark, base_dir, "svm_lines")) as train,
          training_rows(read(spark, base_dir, "holdout_lines"), cached=False) as holdout,
          B.packed(train) as blocks, B.packed(holdout) as held):
        full = [run for run, cfg in valid.items() if cfg.batch_size is None]
        listed = B.feature_counts(blocks).select("feature").checkpoint()
        features = _known_features(listed)
        if features is None:
            full = []
        models = {run: state.vector() for run, state in
                  zip(full, fit_together(blocks, features, [(valid[run], None) for run in full]), strict=True)} if full else {}
        for run in valid:
            if run not in models:
                models[run] = fit(train, valid[run], cache=False, features=listed).model()
        for group in _held_together(models, broadcast_limit(spark)):
            if isinstance(models[group[0]], DataFrame):
                found = [(mean_loss_of(models[group[0]], train)[0], mean_loss_of(models[group[0]], holdout)[0])]
            else:
                vectors = [models[run] for run in group]
                found = [(a[0], b[0]) for a, b in zip(mean_losses(vectors, blocks), mean_losses(vectors, held), strict=True)]
            losses |= dict(zip(group, found, strict=True))
    out = [(run["run_id"], run["run_id"] in losses, *losses.get(run["run_id"], (None, None))) for run in runs]
    return spark.createDataFrame(out, "run_id bigint, valid boolean, train_loss double, holdout_loss double")


def _known_features(listed: DataFrame) -> np.ndarray | None:
    """The listed features in order, or None where a model of them has to be a table."""
    if listed.count() > broadcast_limit(listed.sparkSession):
        return None
    return np.sort(listed.toArrow()["feature"].to_numpy())


def _held_together(models: dict, limit: int) -> Iterator[list]:
    """Keys of ``models`` in groups with at most ``limit`` weights; a model kept as a table is alone."""
    group, room = [], limit
    for key, model in models.items():
        size = limit if isinstance(model, DataFrame) else model.size
        if group and (size > room or isinstance(model, DataFrame) or isinstance(models[group[0]], DataFrame)):
            yield group
            group, room = [], limit
        group.append(key)
        room -= size
    if group:
        yield group


PENALTIES_TRIED = (0.0001, 0.001, 0.01, 0.1)
FOLDS = 5


def cross_validate_l2(rows: DataFrame, cfg: FitConfig, strengths: tuple[float, ...] = PENALTIES_TRIED,
                      folds: int = FOLDS) -> list[tuple[float, float, bool]]:
    """``(l2, mean held-out loss, chosen)`` per strength; an example's fold is ``row_id`` modulo ``folds``.

    Every example is scored once, by the model that did not see its fold.  The
    lowest loss is chosen, the largest strength among equal ones.
    """
    fold = F.pmod(F.col("row_id"), F.lit(folds))
    sums = {l2: [0.0, 0] for l2 in strengths}
    tried = [(part, l2) for part in range(folds) for l2 in strengths]
    ensure_checkpoint_dir(rows.sparkSession)
    with B.packed(rows, fold) as blocks:
        features = _known_features(B.feature_counts(blocks).select("feature").checkpoint()) if cfg.batch_size is None and cfg.fraction is None else None
        if features is not None:
            # All models take a step in each pass over the rows.
            states = fit_together(blocks, features, [(replace(cfg, l2=l2), part) for part, l2 in tried])
            models = dict(zip(tried, (state.vector() for state in states), strict=True))
            judged = [(key, result) for group in _held_together(models, broadcast_limit(rows.sparkSession)) for key, result in
                      zip(group, mean_losses([models[key] for key in group], blocks, [part for part, _ in group]), strict=True)]
        else:
            judged = [((part, l2), mean_loss_of(fit(rows.filter(fold != part), replace(cfg, l2=l2, eval_every=0), cache=False).model(),
                                                rows.filter(fold == part))) for part, l2 in tried]
    for (_, l2), (loss, n) in judged:
        if n:
            sums[l2][0] += loss * n
            sums[l2][1] += n
    means = {l2: total / n for l2, (total, n) in sums.items()}
    best = min(means, key=lambda l2: (means[l2], -l2))
    return [(l2, mean, l2 == best) for l2, mean in means.items()]


def cross_validate_l2_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Choose the penalty strength by cross-validation, then train and save the final model with it.

    Each model takes 10 full-batch Adam steps.  The final weights are written as
    the table ``model`` in a new folder under the session's checkpoint folder.
    """
    cfg = FitConfig(optimizer="adam", init_bias=PRIOR_BIAS, steps=10)
    work_dir = new_work_dir(spark, "job-cross-validation")
    with training_rows(read(spark, base_dir, "svm_lines"), f"{work_dir}/quarantine") as rows:
        report = cross_validate_l2(rows, cfg)
        chosen = next(l2 for l2, _, best in report if best)
        final = fit(rows, replace(cfg, l2=chosen, eval_every=0), cache=False)
    final.weights(spark).write.parquet(f"{work_dir}/model")
    log.info("cross-validation: %s; model with l2 %s saved in %s", report, chosen, f"{work_dir}/model")
    return spark.createDataFrame(report, "l2 double, mean_logloss double, chosen boolean")


# ------------------------------------------------------------- daily updates

DAILY_CONFIG = FitConfig(optimizer="momentum", beta1=0.9, init_bias=PRIOR_BIAS, steps=5, eval_every=0)
DAY_SCHEMA = "landed_date date, n_rows bigint, loss_before double, loss_after double"


def update_daily(lines: DataFrame, state_dir: str, cfg: FitConfig = DAILY_CONFIG,
                 max_days: int | None = None) -> DataFrame:
    """Test the model on each day's new examples, then train it on them; one row per day.

    A day is the UTC date of ``landed_at``.  The model and its momentum are saved
    after each day under ``state_dir``, in the same table as the day's figures, so
    a run started again goes on with the first day that is not finished.
    ``max_days`` bounds the days of one run.
    """
    spark = lines.sparkSession
    work_dir = new_work_dir(spark, "job-daily")
    with training_rows(lines, f"{work_dir}/quarantine", ("landed_at",)) as rows:
        # One folder per day: each day's steps then read that day alone.
        rows.withColumn("landed_date", F.to_date("landed_at")).drop("landed_at").write.partitionBy(
            "landed_date").parquet(f"{work_dir}/days")
        days = [r[0] for r in rows.select(F.to_date("landed_at").alias("d")).distinct().orderBy("d").collect()]
    if not days:
        return spark.createDataFrame([], DAY_SCHEMA)
    examples = spark.read.parquet(f"{work_dir}/days")
    done = _saved_days(spark, state_dir)
    last = None if done is None else done.agg(F.max("landed_date")).first()[0]
    state = None if last is None else state_from_stored(
        done.filter(F.col("landed_date") == last).dropDuplicates(["feature"]), cfg.max_features)
    for day in [d for d in days if last is None or d > last][:max_days]:
        today = examples.filter(F.col("landed_date") == F.lit(day)).drop("landed_date").persist()
        start = TrainState.zeros([], cfg.init_bias) if state is None else state
        before, n = mean_loss_of(start, today)
        result = fit(today, cfg, init=start, cache=False)
        after = mean_loss_of(result.model(), today)[0]
        today.unpersist()
        result.state_table(spark).select(
            "*", F.lit(day).alias("landed_date"), F.lit(n).cast("bigint").alias("n_rows"),
            F.lit(before).alias("loss_before"), F.lit(after).alias("loss_after"),
        ).write.parquet(f"{state_dir}/day-{day}-{uuid.uuid4().hex[:8]}")
        log.info("%s: %d examples, loss %.6f before and %.6f after training", day, n, before, after)
        state = result.table if result.state is None else result.state
    return _saved_days(spark, state_dir).filter(F.col("feature") == BIAS).select(
        "landed_date", "n_rows", "loss_before", "loss_after").distinct()


def _saved_days(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """Models and figures of the finished days, or None when there are none."""
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in STATE_COLUMNS.fields)
    try:
        return spark.read.schema(f"{fields}, {DAY_SCHEMA}").parquet(f"{state_dir}/day-*")
    except AnalysisException:
        return None


def daily_update_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(landed_date, n_rows, loss_before, loss_after)`` of a model kept up to date day by day."""
    return update_daily(read(spark, base_dir, "svm_lines"), new_work_dir(spark, "daily-state"))


# ------------------------------------------------------- restartable runs

def latest_state(spark: SparkSession, state_dir: str, max_features: int | None = None):
    """The last committed state under ``state_dir`` (one table per step), or None.

    A step's table becomes visible only when its write commits, so a run
    stopped while saving resumes from the step before.  A state with more
    weights than ``max_features`` is returned as its table, not collected.
    """
    try:
        saved = spark.read.schema(STATE_COLUMNS).parquet(f"{state_dir}/step-*")
        top = saved.agg(F.max("step")).first()[0]
    except AnalysisException:
        return None
    if top is None:
        return None
    return state_from_stored(saved.filter(F.col("step") == int(top)).dropDuplicates(["feature"]), max_features)


def resumable_fit(examples: DataFrame, cfg: FitConfig, state_dir: str,
                  max_new_steps: int | None = None) -> FitResult:
    """Train up to ``cfg.steps`` steps, saving the state after every step.

    Started again with the same ``state_dir`` after a stop, it continues
    after the last saved step; draws are keyed by the true step number,
    so no step is applied twice or skipped.  ``max_new_steps`` bounds the
    steps taken by this call (a time-boxed run).
    """
    spark = examples.sparkSession
    init = latest_state(spark, state_dir, cfg.max_features)
    if isinstance(init, DataFrame):
        done = int(init.agg(F.max("step")).first()[0])
    else:
        done = 0 if init is None else init.t
    todo = max(cfg.steps - done, 0)
    if max_new_steps is not None:
        todo = min(todo, max_new_steps)

    def save(state, _row: dict) -> None:
        save_step(spark, state, state_dir)

    return fit(examples, replace(cfg, steps=todo), init=init, on_step=save, cache=not examples.is_cached)


def train_resumable_adam(spark: SparkSession, base_dir: str, state_dir: str,
                         max_new_steps: int | None = None) -> FitResult:
    """The Adam preset as a restartable run keeping its state in ``state_dir``."""
    with training_rows(read(spark, base_dir, "svm_lines"), new_work_dir(spark, "resumable") + "/quarantine") as rows:
        return resumable_fit(rows, PRESETS["adam"], state_dir, max_new_steps)


def resume_training_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole job: restartable Adam mini-batch training; weights after step 5."""
    state_dir = new_work_dir(spark, "adam-state")
    result = train_resumable_adam(spark, base_dir, state_dir)
    _log_run("resumable-adam", result)
    return result.weights(spark)


# ------------------------------------------------------------ benchmarking

BENCH_PRESETS = ("keyed_gd", "gd", "minibatch", "adam")


def preset_benchmark(spark: SparkSession, base_dir: str, steps: int = 3) -> DataFrame:
    """``(preset, iteration, loss, step_ms)`` for four presets, 3 steps each.

    ``step_ms`` times the update step alone; loading and the loss pass
    after each step are timed apart and left out.
    """
    parsed = ingest.parsed_once(read(spark, base_dir, "svm_lines"))
    train = L.examples_from_parsed(parsed).persist()
    rows = []
    for name in BENCH_PRESETS:
        cfg = replace(PRESETS[name], steps=steps)
        if name == "keyed_gd":
            labels, matrix = ingest.keyed_from_parsed(parsed)
            result = fit_keyed(labels.persist(), matrix.persist(), cfg)
        else:
            result = fit(train, cfg, cache=False)
        for h in result.history:
            rows.append((name, int(h["iteration"]), float(h["loss"]), float(h["step_ms"])))
    train.unpersist()
    return spark.createDataFrame(rows, "preset string, iteration int, loss double, step_ms double")


# ------------------------------------------------------------- learned models

# Adam with a firm per-entry penalty: held-out loss well under a constant click
# rate on both the line tables and the keyed tables, small ones included.
LEARN_CONFIG = FitConfig(optimizer="adam", learning_rate=0.02, l2=0.1, steps=40, eval_every=0)


def learned_click_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train on the training lines, predict ``(row_id, probability)`` for the held-out lines.

    Held-out labels are never read for training; features unseen in
    training weigh 0.
    """
    with training_rows(read(spark, base_dir, "svm_lines"), cached=False) as rows:
        result = fit(rows, LEARN_CONFIG, cache=False)
    holdout = ingest.training_examples(spark, base_dir, "holdout_lines")
    return scoring.predict(holdout, result.model(), keep=["row_id"]).select("row_id", _clip_probability())


def learned_click_model_keyed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train on keyed rows with ``row_id % 5 != 0`` and predict the held-out fifth."""
    rows = ingest.keyed_examples(spark, base_dir)
    result = fit(rows.filter(F.col("row_id") % 5 != 0), LEARN_CONFIG)
    held = rows.filter(F.col("row_id") % 5 == 0)
    return scoring.predict(held, result.model(), keep=["row_id"]).select("row_id", _clip_probability())


def _clip_probability():
    # Keep probabilities strictly inside (0, 1) so every log loss is finite.
    eps = 1e-12
    return F.least(F.greatest(F.col("probability"), F.lit(eps)), F.lit(1 - eps)).alias("probability")


def fit_minibatch_engine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mini-batch descent drawing each batch with Spark's unseeded sampler."""
    cfg = replace(PRESETS["minibatch"], sampler="engine")
    result = run_line_job(spark, read(spark, base_dir, "svm_lines"), cfg, "minibatch-engine")
    return result.weights(spark)
