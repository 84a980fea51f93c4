import math

import numpy as np
import pytest

from clickfit.plans.training import PRIOR_BIAS, FitConfig, fit
from clickfit.operators.sampling import with_draws
from clickfit.functions.sampling import poisson_thresholds

# Golden runs: three steps from zero, learning rate 0.5, lambda 0.1.
RUNS = [
    (FitConfig(learning_rate=0.5, l2=0.1, steps=3),
     [0.260633485, -0.401826708, 0.233989769, -0.058946931], 0.125933122,
     [0.607863131, 0.544271850, 0.495567354]),
    (FitConfig(learning_rate=0.5, l2=0.1, steps=3, penalty="ridge"),
     [0.263347694, -0.406005641, 0.239200168, -0.059573070], 0.125812620,
     [0.607863131, 0.543482361, 0.493690130]),
    (FitConfig(optimizer="momentum", learning_rate=0.5, l2=0.1, steps=3, beta1=0.9),
     [0.497367392, -0.764462906, 0.453818682, -0.114617781], 0.240849023,
     [0.607863131, 0.485780671, 0.373921423]),
    (FitConfig(optimizer="adam", learning_rate=0.5, l2=0.1, steps=3, init_bias=PRIOR_BIAS),
     [1.352771677, -1.495474375, 1.273904766, 0.720728425], -0.035538037,
     [0.533875718, 0.308125729, 0.222882414]),
    (FitConfig(learning_rate=0.5, l2=0.1, steps=3, batch_size=3, seed=42, init_bias=PRIOR_BIAS),
     [0.122483345, -0.066666667, 0.376077802, -0.033333333], -1.163811016,
     [0.953449831, 0.953449831, 0.791179545]),
]


def weights_of(result):
    st = result.state
    return [float(st.w[np.searchsorted(st.features, f)]) for f in (1, 2, 3, 4)], st.b


@pytest.mark.parametrize("cfg,w,b,losses", RUNS)
def test_golden_runs(spark, golden, cfg, w, b, losses):
    result = fit(golden, cfg)
    got_w, got_b = weights_of(result)
    assert got_w == pytest.approx(w, abs=1e-9)
    assert got_b == pytest.approx(b, abs=1e-9)
    assert [h["loss"] for h in result.history] == pytest.approx(losses, abs=1e-9)
    assert [h["iteration"] for h in result.history] == [1, 2, 3]


def test_fused_loss_gives_the_same_curve(spark, golden):
    cfg = RUNS[0][0]
    plain = fit(golden, cfg)
    fused = fit(golden, cfg, fuse_loss=True)
    assert [h["loss"] for h in fused.history] == pytest.approx([h["loss"] for h in plain.history], abs=1e-12)


def test_two_steps_then_one_resumed_equals_three(spark, golden):
    cfg = RUNS[3][0]
    from dataclasses import replace

    first = fit(golden, replace(cfg, steps=2))
    resumed = fit(golden, replace(cfg, steps=1), init=first.state)
    whole = fit(golden, cfg)
    assert resumed.state.t == 3
    assert resumed.state.w == pytest.approx(whole.state.w, abs=1e-12)
    assert resumed.state.b == pytest.approx(whole.state.b, abs=1e-12)


def test_result_does_not_depend_on_partitioning(spark, golden):
    cfg = RUNS[4][0]
    a = fit(golden.repartition(1), cfg)
    b = fit(golden.repartition(5), cfg)
    assert a.state.w == pytest.approx(b.state.w, abs=1e-12)


def test_hash_draws_match_hand_computed_counts(spark, golden):
    rate = 3 / 5
    got = []
    for t in (1, 2, 3):
        d = {r["row_id"]: r["draws"] for r in with_draws(golden, 42, t, rate).collect()}
        got.append([d.get(i, 0) for i in range(5)])
    assert got == [[0, 0, 0, 1, 1], [0, 0, 0, 0, 0], [1, 0, 0, 0, 0]]


def test_thresholds_and_hash():
    assert poisson_thresholds(0.1024) == [3876931309, 4273929075, 4294255360,
                                          4294949164, 4294966925, 4294967289]
    big = poisson_thresholds(10.24)
    assert big == sorted(big) and big[-1] < 2**32 - 1
    assert math.floor(2**32 * math.exp(-10.24)) == big[0]


def test_hash_of_known_key(spark):
    from pyspark.sql import functions as F

    from clickfit.functions.sampling import hash_uint32

    got = spark.range(1).select(hash_uint32(42, 1, F.lit(7))).first()[0]
    assert got == 2526767597


def test_bad_labels_fail(spark):
    from clickfit.operators.scoring import check_labels

    df = spark.createDataFrame([(1, -1.0, [1], [1.0])], "row_id long, label double, indices array<int>, vals array<double>")
    with pytest.raises(Exception, match="label must be 0 or 1"):
        check_labels(df).collect()


def test_empty_input_fails_clearly(spark):
    df = spark.createDataFrame([], "row_id long, label double, indices array<int>, vals array<double>")
    with pytest.raises(ValueError, match="no valid example"):
        fit(df, FitConfig(steps=1))


@pytest.mark.parametrize("cfg,w,b,losses", RUNS)
def test_model_over_the_broadcast_limit_trains_as_a_table(spark, golden, cfg, w, b, losses):
    from dataclasses import replace

    result = fit(golden, replace(cfg, max_features=2))
    assert result.table is not None and result.state is None
    got = {r["feature"]: r["weight"] for r in result.weights(spark).collect()}
    assert [got[f] for f in (1, 2, 3, 4)] == pytest.approx(w, abs=1e-9)
    assert got[-1] == pytest.approx(b, abs=1e-9)
    assert [h["loss"] for h in result.history] == pytest.approx(losses, abs=1e-9)


def test_switch_to_table_in_the_middle_of_a_run(spark, golden):
    from dataclasses import replace

    cfg, w, b, losses = RUNS[4]
    # The first batches hold three features; the third step brings a fourth.
    result = fit(golden, replace(cfg, max_features=3))
    assert result.table is not None
    got = {r["feature"]: r["weight"] for r in result.weights(spark).collect()}
    assert [got[f] for f in (1, 2, 3, 4)] == pytest.approx(w, abs=1e-9)
    assert got[-1] == pytest.approx(b, abs=1e-9)
    assert [h["loss"] for h in result.history] == pytest.approx(losses, abs=1e-9)


@pytest.mark.parametrize("cfg,w,b,losses", RUNS)
def test_terms_strategy_gives_the_same_runs(spark, golden, cfg, w, b, losses):
    from dataclasses import replace

    result = fit(golden, replace(cfg, strategy="terms"), fuse_loss=True)
    got_w, got_b = weights_of(result)
    assert got_w == pytest.approx(w, abs=1e-9)
    assert got_b == pytest.approx(b, abs=1e-9)
    assert [h["loss"] for h in result.history] == pytest.approx(losses, abs=1e-9)


def test_restartable_run_over_the_broadcast_limit(spark, golden, tmp_path):
    from dataclasses import replace

    from clickfit.plans.jobs import resumable_fit

    cfg, w, b, losses = RUNS[3]
    cfg = replace(cfg, max_features=2)
    state_dir = str(tmp_path / "state")
    first = resumable_fit(golden, cfg, state_dir, max_new_steps=2)
    assert first.table is not None and [h["iteration"] for h in first.history] == [1, 2]
    rest = resumable_fit(golden, cfg, state_dir)
    assert [h["iteration"] for h in rest.history] == [3]
    got = {r["feature"]: r["weight"] for r in rest.weights(spark).collect()}
    assert [got[f] for f in (1, 2, 3, 4)] == pytest.approx(w, abs=1e-9)
    assert got[-1] == pytest.approx(b, abs=1e-9)
    assert rest.history[0]["loss"] == pytest.approx(losses[2], abs=1e-9)


def test_equivalences(spark, golden):
    from dataclasses import replace

    base = FitConfig(learning_rate=0.5, l2=0.0, steps=3)
    occ = fit(golden, base)
    ridge = fit(golden, replace(base, penalty="ridge"))
    assert occ.state.w == pytest.approx(ridge.state.w, abs=1e-12)   # the penalties agree at lambda 0
    gd = fit(golden, replace(base, l2=0.1))
    momentum0 = fit(golden, replace(base, l2=0.1, optimizer="momentum", beta1=0.0))
    assert gd.state.w == pytest.approx(momentum0.state.w, abs=1e-12)  # momentum with beta 0 is plain descent
    assert gd.state.b == pytest.approx(momentum0.state.b, abs=1e-12)
