"""Whole training jobs against a brute-force NumPy run on the stored sf0.001 tables."""

import hashlib
import math
from dataclasses import replace

import numpy as np
import pytest

from clickfit.operators.model import LIMIT_SETTING
from clickfit.plans import gradients, ingest, jobs, scoring
from clickfit.sources.tables import read


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def examples(spark, base):
    rows = ingest.libsvm_examples(spark, base).collect()
    return [(r["row_id"], r["label"], list(r["indices"]), list(r["vals"])) for r in rows]


def thresholds(rate):
    out, cdf, k = [], 0.0, 0
    while True:
        cdf += math.exp(-rate + k * math.log(rate) - math.lgamma(k + 1))
        t = math.floor(2**32 * min(cdf, 1.0))
        if t >= 2**32 - 1:
            return out
        out.append(t)
        k += 1


def draws(seed, step, row_id, ts):
    h = int(hashlib.md5(f"{seed}:{step}:{row_id}".encode()).hexdigest()[:8], 16)
    return sum(1 for t in ts if t <= h)


def mean_loss(examples, w, b):
    total = 0.0
    for _, y, ix, xs in examples:
        z = b + sum(x * (w[i] if i < len(w) else 0.0) for i, x in zip(ix, xs))
        s = z if y == 0 else -z
        total += max(s, 0.0) + math.log1p(math.exp(-abs(s)))
    return total / len(examples)


def brute_force(examples, *, steps=5, lr=0.1, l2=1e-4, penalty="occurrence", optimizer="gd",
                batch=None, bias=0.0, seed=42, beta1=0.9, beta2=0.999, eps=1e-8, curve=None):
    d = max(max(ix) for _, _, ix, _ in examples if ix)
    w, m, v = np.zeros(d + 1), np.zeros(d + 1), np.zeros(d + 1)
    b = bias
    mb = vb = 0.0
    n = len(examples)
    ts = thresholds(batch / n) if batch else None
    for t in range(1, steps + 1):
        g, gb = np.zeros(d + 1), 0.0
        for rid, y, ix, xs in examples:
            k = draws(seed, t, rid, ts) if batch else 1
            if k == 0:
                continue
            z = b + sum(x * w[i] for i, x in zip(ix, xs))
            r = 1 / (1 + math.exp(-z)) - y
            for i, x in zip(ix, xs):
                g[i] += k * (r * x + (l2 * w[i] if penalty == "occurrence" else 0.0))
            gb += k * r
        if penalty == "ridge":
            g += l2 * w
        denom = batch if batch else n
        g, gb = g / denom, gb / denom
        if optimizer == "gd":
            u, ub = g, gb
        elif optimizer == "momentum":
            m, mb = beta1 * m + g, beta1 * mb + gb
            u, ub = m, mb
        else:
            m, mb = beta1 * m + (1 - beta1) * g, beta1 * mb + (1 - beta1) * gb
            v, vb = beta2 * v + (1 - beta2) * g * g, beta2 * vb + (1 - beta2) * gb * gb
            c1, c2 = 1 - beta1**t, 1 - beta2**t
            u = (m / c1) / np.sqrt(v / c2 + eps)
            ub = (mb / c1) / math.sqrt(vb / c2 + eps)
        w, b = w - lr * u, b - lr * ub
        if curve is not None:
            curve.append(mean_loss(examples, w, b))
    present = sorted({i for _, _, ix, _ in examples for i in ix})
    return {**{i: w[i] for i in present}, -1: b}


def check(got_df, want):
    got = {r["feature"]: r["weight"] for r in got_df.collect()}
    assert set(got) == set(want)
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-9), k


def test_gd_job(spark, base, examples):
    check(jobs.train_gd_job(spark, base), brute_force(examples))


def test_momentum_job(spark, base, examples):
    check(jobs.train_momentum_job(spark, base), brute_force(examples, optimizer="momentum"))


def test_minibatch_job(spark, base, examples):
    check(jobs.train_minibatch_job(spark, base),
          brute_force(examples, batch=1024, bias=math.log(0.2) - math.log(0.8)))


def test_adam_job(spark, base, examples):
    check(jobs.train_adam_job(spark, base),
          brute_force(examples, optimizer="adam", batch=1024, bias=math.log(0.2) - math.log(0.8)))


def test_keyed_ridge_jobs(spark, base, examples):
    want = brute_force(examples, penalty="ridge")
    check(jobs.train_keyed_gd_job(spark, base), want)
    check(jobs.train_keyed_gd_copartitioned_job(spark, base), want)


def test_resumed_run_equals_unbroken_run(spark, base, tmp_path):
    state_dir = str(tmp_path / "state")
    first = jobs.train_resumable_adam(spark, base, state_dir, max_new_steps=2)
    assert first.state.t == 2
    again = jobs.train_resumable_adam(spark, base, state_dir)
    assert again.state.t == 5
    done = jobs.train_resumable_adam(spark, base, state_dir)
    assert done.state.t == 5 and not done.history
    whole = jobs.train_adam_job(spark, base)
    got = {r["feature"]: r["weight"] for r in again.weights(spark).collect()}
    want = {r["feature"]: r["weight"] for r in whole.collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_learning_curve_shape(spark, base):
    rows = jobs.learning_curve(spark, base).orderBy("iteration").collect()
    assert [r["iteration"] for r in rows] == [1, 2, 3, 4, 5]
    losses = [r["loss"] for r in rows]
    assert losses == sorted(losses, reverse=True)
    assert all(r["step_ms"] > 0 for r in rows)


def test_learning_curves_equal_brute_force(spark, base, examples):
    want = []
    brute_force(examples, curve=want)
    got = [r["loss"] for r in jobs.learning_curve(spark, base).orderBy("iteration").collect()]
    assert got == pytest.approx(want, abs=1e-9)
    want_ridge = []
    brute_force(examples, penalty="ridge", curve=want_ridge)
    got = [r["loss"] for r in jobs.keyed_learning_curve(spark, base).orderBy("iteration").collect()]
    assert got == pytest.approx(want_ridge, abs=1e-9)


def test_preset_benchmark_losses(spark, base, examples):
    rows = jobs.preset_benchmark(spark, base).collect()
    got = {(r["preset"], r["iteration"]): r["loss"] for r in rows}
    prior = math.log(0.2) - math.log(0.8)
    for preset, kw in [("gd", {}), ("keyed_gd", {"penalty": "ridge"}),
                       ("minibatch", {"batch": 1024, "bias": prior}),
                       ("adam", {"optimizer": "adam", "batch": 1024, "bias": prior})]:
        want = []
        brute_force(examples, steps=3, curve=want, **kw)
        assert [got[(preset, i)] for i in (1, 2, 3)] == pytest.approx(want, abs=1e-9), preset
    assert all(r["step_ms"] > 0 for r in rows)


def test_grid_runs_equal_brute_force(spark, base, data_dir):
    from clickfit.plans import ingest

    holdout = [(r["row_id"], r["label"], list(r["indices"]), list(r["vals"]))
               for r in ingest.training_examples(spark, base, "holdout_lines").collect()]
    train = [(r["row_id"], r["label"], list(r["indices"]), list(r["vals"]))
             for r in ingest.libsvm_examples(spark, base).collect()]
    runs = {r["run_id"]: r.asDict() for r in spark.read.parquet(f"{base}/fit_runs.parquet").collect()}
    got = {r["run_id"]: r.asDict() for r in jobs.grid_runs(spark, base).collect()}
    assert set(got) == set(runs)
    for rid, run in runs.items():
        opt = (run["optimizer"] or "").strip().lower()
        pen = (run["penalty"] or "occurrence").strip().lower()
        bs = run["batch_size"]
        ok = opt in ("gd", "momentum", "adam") and pen in ("occurrence", "ridge") and (bs is None or bs > 0)
        assert got[rid]["valid"] == ok, rid
        if not ok:
            assert got[rid]["train_loss"] is None and got[rid]["holdout_loss"] is None
            continue

        def val(name, default):
            v = run[name]
            return default if v is None or (isinstance(v, float) and math.isnan(v)) else v

        d = max(max(ix) for _, _, ix, _ in train if ix)
        w = np.zeros(d + 1)
        b = float(val("init_bias", 0.0))
        if run["steps"]:
            weights = brute_force(train, steps=run["steps"], lr=run["learning_rate"], l2=run["l2"],
                                  penalty=pen, optimizer=opt, batch=bs, bias=b, seed=int(val("seed", 0)),
                                  beta1=val("beta1", 0.9), beta2=val("beta2", 0.999), eps=val("epsilon", 1e-8))
            b = weights.pop(-1)
            for f, x in weights.items():
                w[f] = x
        assert got[rid]["train_loss"] == pytest.approx(mean_loss(train, w, b), abs=1e-9), rid
        assert got[rid]["holdout_loss"] == pytest.approx(mean_loss(holdout, w, b), abs=1e-9), rid


def test_every_line_is_blank_valid_or_set_aside(spark, data_dir):
    from pyspark.sql import functions as F

    from clickfit.plans import ingest
    from clickfit.sources import lines as L
    from clickfit.sources.tables import read

    base = f"{data_dir}/sf0.01"
    lines = read(spark, base, "svm_lines")
    ids = lines.select("line_id").distinct()
    blank = L.line_status(lines).filter(F.col("status") == L.BLANK).select("line_id").distinct()
    valid = ingest.libsvm_examples(spark, base).select(F.col("row_id").alias("line_id"))
    aside = ingest.libsvm_quarantine(spark, base)
    assert aside.filter(F.col("reason").isNull() | (F.col("reason") == "")).count() == 0
    parts = blank.unionByName(valid).unionByName(aside.select("line_id"))
    assert parts.count() == ids.count() == parts.distinct().count()


def test_engine_sampler_stays_within_bounds(spark, data_dir):
    from clickfit.plans import gradients, ingest

    base = f"{data_dir}/sf0.01"
    n = ingest.libsvm_examples(spark, base).count()
    rows = gradients.minibatch_sample_engine(spark, base).collect()
    total = sum(r["draws"] for r in rows)
    twice = sum(1 for r in rows if r["draws"] >= 2)
    assert all(r["draws"] >= 1 for r in rows) and len({r["row_id"] for r in rows}) == len(rows)
    assert abs(total - 0.1024 * n) <= 6 * math.sqrt(0.1024 * n)
    assert abs(twice - 0.0049 * n) <= 6 * math.sqrt(0.0049 * n) + 1


def test_learned_model_beats_the_click_rate(spark, data_dir):
    from pyspark.sql import functions as F

    from clickfit.plans import ingest

    base = f"{data_dir}/sf0.01"
    pred = jobs.learned_click_model(spark, base)
    held = ingest.training_examples(spark, base, "holdout_lines").select("row_id", "label")
    rate = ingest.libsvm_examples(spark, base).agg(F.avg("label")).first()[0]
    joined = pred.join(held, "row_id")
    assert joined.count() == held.count() == pred.count()
    p, y = F.col("probability"), F.col("label")
    got = joined.agg(F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p)))).first()[0]
    hr = held.agg(F.avg("label")).first()[0]
    base_loss = -(hr * math.log(rate) + (1 - hr) * math.log(1 - rate))
    assert got <= 0.95 * base_loss


def test_ridge_minibatch_job(spark, base, examples):
    # 8,192 is more than the rows here, so a row is drawn several times a step.
    check(jobs.train_ridge_minibatch_job(spark, base), brute_force(
        examples, steps=6, lr=0.01, l2=0.001, penalty="ridge", optimizer="adam", batch=8192, seed=99,
        beta1=0.8, beta2=0.99, eps=1e-6))


def test_cross_validation(spark, base, examples):
    cfg = replace(jobs.BASE, optimizer="adam", init_bias=jobs.PRIOR_BIAS, steps=3)
    with jobs.training_rows(read(spark, base, "svm_lines")) as rows:
        got = jobs.cross_validate_l2(rows, cfg, strengths=(0.001, 0.1), folds=2)
    for (l2, loss, chosen), strength in zip(got, (0.001, 0.1), strict=True):
        total = 0.0
        for part in (0, 1):
            w = brute_force([e for e in examples if e[0] % 2 != part], steps=3, l2=strength, optimizer="adam",
                            bias=jobs.PRIOR_BIAS)
            held = [e for e in examples if e[0] % 2 == part]
            total += len(held) * mean_loss(held, [w.get(i, 0.0) for i in range(max(w) + 1)], w[-1])
        assert (l2, loss) == (strength, pytest.approx(total / len(examples), abs=1e-9))
        assert chosen == (loss == min(row[1] for row in got))


def test_daily_updates_go_on_after_a_stop(spark, base, tmp_path):
    lines = read(spark, base, "svm_lines")
    jobs.update_daily(lines, str(tmp_path), max_days=2)
    assert len(list(tmp_path.iterdir())) == 2
    got = jobs.update_daily(lines, str(tmp_path)).orderBy("landed_date").collect()
    days = {}
    for r in ingest.training_examples(spark, base, extra=("landed_at",)).collect():
        days.setdefault(r["landed_at"].date(), []).append((r["row_id"], r["label"], r["indices"], r["vals"]))
    size = 1 + max(i for rows in days.values() for r in rows for i in r[2])
    w, m, b, mb = np.zeros(size), np.zeros(size), jobs.PRIOR_BIAS, 0.0
    assert [r["landed_date"] for r in got] == sorted(days)
    for row in got:
        rows = days[row["landed_date"]]
        assert (row["n_rows"], row["loss_before"]) == (len(rows), pytest.approx(mean_loss(rows, w, b), abs=1e-9))
        for _ in range(5):
            g, gb = np.zeros(size), 0.0
            for _, y, ix, xs in rows:
                r = 1 / (1 + math.exp(-b - sum(x * w[i] for i, x in zip(ix, xs)))) - y
                gb += r / len(rows)
                for i, x in zip(ix, xs):
                    g[i] += (r * x + 1e-4 * w[i]) / len(rows)
            m, mb = 0.9 * m + g, 0.9 * mb + gb
            w, b = w - 0.1 * m, b - 0.1 * mb
        assert row["loss_after"] == pytest.approx(mean_loss(rows, w, b), abs=1e-9)


def test_ranking_of_stored_models(spark, base):
    rows = ingest.training_examples(spark, base, "holdout_lines").collect()
    models = {}
    for r in read(spark, base, "model_weights").collect():
        models.setdefault(r["run_id"], {})[r["feature"]] = r["weight"]
    got = {r["run_id"]: r for r in scoring.holdout_auc(spark, base).collect()}
    assert set(got) == set(models)
    for run_id, w in models.items():
        margins = [(round(w.get(-1, 0.0) + sum(x * w.get(i, 0.0) for i, x in zip(r["indices"], r["vals"])), 9), r["label"])
                   for r in rows]
        clicks, others = ([z for z, y in margins if y == label] for label in (1, 0))
        won = sum((c > o) + (c == o) / 2 for c in clicks for o in others)
        assert (got[run_id]["positives"], got[run_id]["negatives"]) == (len(clicks), len(others))
        assert got[run_id]["auc"] == pytest.approx(won / (len(clicks) * len(others)), abs=1e-6)


LIMITED = [gradients.gradient_terms, gradients.gradient_by_feature, gradients.gradient_partial_agg, gradients.gradient_ridge,
           gradients.minibatch_gradient, scoring.evaluate_models, jobs.fit_resume, jobs.holdout_learning_curve,
           jobs.train_minibatch_job]


@pytest.mark.parametrize("job", LIMITED, ids=lambda j: j.__name__)
def test_a_model_too_large_to_broadcast_gives_the_same(spark, base, job):
    def rows():
        return sorted((tuple(r) for r in job(spark, base).collect()), key=lambda r: r[:2])

    want = rows()
    spark.conf.set(LIMIT_SETTING, "2")
    try:
        got = rows()
    finally:
        spark.conf.unset(LIMIT_SETTING)
    assert len(got) == len(want)
    if job is gradients.gradient_terms:   # a row may hold a feature twice
        got, want = sorted(got), sorted(want)
    assert np.allclose(np.array(got, dtype=float), np.array(want, dtype=float), atol=1e-9)


def test_no_cached_rows_stay_after_training(spark, base):
    cached = spark.sparkContext._jsc.getPersistentRDDs
    before = set(cached())
    jobs.train_gd_job(spark, base).collect()
    jobs.train_keyed_gd_copartitioned_job(spark, base).collect()
    assert set(cached()) <= before
