"""Packed examples give what the rows give, however many models share a pass."""

import numpy as np
import pytest

from clickfit.operators import blocks as B
from clickfit.plans.training import FitConfig, TrainState, fit, fit_together, mean_losses, step_gradient

# Repeats, an explicit zero, a row without entries, and a row larger than a block.
ROWS = [(0, 1.0, [5, 1, 5], [1.0, 0.5, -2.0]), (1, 0.0, [], []), (2, 0.0, [3], [0.0]), (3, 1.0, [1, 9], [2.0, 1.0]),
        (4, 0.0, list(range(70_000)), [0.001] * 70_000)]
SCHEMA = "row_id long, label double, indices array<int>, vals array<double>"


def test_a_pass_over_blocks_equals_one_over_rows(spark):
    rows = spark.createDataFrame(ROWS, SCHEMA)
    features = np.arange(70_000)
    state = TrainState.zeros(features, 0.3)
    state.w = np.sin(features)
    want = step_gradient(state, rows, FitConfig(l2=0.1), 5.0, None, True)
    with B.packed(rows) as blocks:
        assert B.shape(blocks) == (5, 69_999, 70_006)
        sums, rest = B.gradients(blocks, features, [(state.w, state.b, 0.1, None)])
        assert mean_losses([state.vector()], blocks) == [(pytest.approx(want[3] / 5), 5)]
    assert sums[0] / 5 == pytest.approx(want[1], abs=1e-12)
    assert rest[B.BIAS_SUM][0] / 5 == pytest.approx(want[2])


def test_runs_side_by_side_equal_runs_alone_and_share_their_passes(spark, monkeypatch):
    rows = spark.createDataFrame(ROWS[:4], SCHEMA)
    runs = [(FitConfig(steps=3), None), (FitConfig(steps=2, optimizer="adam", l2=0.1), 1), (FitConfig(steps=3, penalty="ridge", l2=0.5), 0)]
    passes, gradients = [], B.gradients
    monkeypatch.setattr(B, "gradients", lambda *given: passes.append(1) or gradients(*given))
    with B.packed(rows, rows.row_id % 2) as blocks:
        together = fit_together(blocks, np.array([1, 3, 5, 9]), runs)
    assert len(passes) == 3
    for state, (cfg, left_out) in zip(together, runs, strict=True):
        alone = fit(rows if left_out is None else rows.where(rows.row_id % 2 != left_out), cfg).model()
        assert state.w == pytest.approx(alone.lookup(state.features), abs=1e-12)
        assert state.b == pytest.approx(alone.bias, abs=1e-12)
