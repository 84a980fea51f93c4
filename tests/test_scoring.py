import numpy as np
import pytest
from pyspark.sql import functions as F

from clickfit.operators import gradients, scoring
from clickfit.operators.model import WeightVector
from tests.conftest import GOLDEN_WEIGHTS


def vector():
    feats = sorted(k for k in GOLDEN_WEIGHTS if k >= 0)
    return WeightVector(np.array(feats), np.array([GOLDEN_WEIGHTS[f] for f in feats]), GOLDEN_WEIGHTS[-1])


def weights_table(spark):
    return spark.createDataFrame(list(GOLDEN_WEIGHTS.items()), "feature int, weight double")


def test_margins_probabilities_and_losses(spark, golden):
    rows = scoring.row_losses(golden, vector(), keep=["row_id", "label"]).orderBy("row_id").collect()
    assert [round(r["margin"], 9) for r in rows] == [0.9, 0.05, 0.2, -1.3, 0.3]
    assert [r["loss"] for r in rows] == pytest.approx(
        [0.341153875, 0.718459648, 0.598138869, 0.241008454, 0.554355244], abs=1e-9)
    mean = scoring.mean_loss(golden, vector()).first()["mean_logloss"]
    assert mean == pytest.approx(0.490623218, abs=1e-9)
    probs = scoring.predict(golden, vector()).orderBy("row_id").collect()
    assert probs[0]["probability"] == pytest.approx(0.710949503, abs=1e-9)


def test_table_model_and_join_path_agree(spark, golden):
    by_table = scoring.score(golden, weights_table(spark)).orderBy("row_id").collect()
    by_join = scoring._score_by_join(golden, weights_table(spark), ["row_id"]).orderBy("row_id").collect()
    assert [r["margin"] for r in by_table] == pytest.approx([r["margin"] for r in by_join], abs=1e-12)


def test_loss_is_finite_far_out(spark):
    df = spark.createDataFrame([(0.0, -800.0), (1.0, -800.0), (1.0, 800.0)], "label double, margin double")
    from clickfit.functions.loss import log_loss

    got = [r[0] for r in df.select(log_loss("label", "margin")).collect()]
    assert got == pytest.approx([0.0, 800.0, 0.0], abs=1e-12)


OCCURRENCE = {-1: -0.087622314, 1: -0.127843300, 2: 0.178165486, 3: -0.092232216, 4: -0.042183597}
RIDGE = {-1: -0.087622314, 1: -0.137843300, 2: 0.183165486, 3: -0.096232216, 4: -0.022183597}


def as_dict(df):
    return {r["feature"]: r["gradient"] for r in df.collect()}


def test_gradients_both_penalties(spark, golden):
    w = weights_table(spark)
    occ = as_dict(gradients.gradient_table(golden, w, 0.1, "occurrence", 5, 4))
    assert set(occ) == set(OCCURRENCE)
    for k, v in OCCURRENCE.items():
        assert occ[k] == pytest.approx(v, abs=1e-9)
    ridge = as_dict(gradients.gradient_table(golden, w, 0.1, "ridge", 5, 4, all_features_to=4))
    assert set(ridge) == {-1, 0, 1, 2, 3, 4}
    for k, v in RIDGE.items():
        assert ridge[k] == pytest.approx(v, abs=1e-9)


def test_join_gradient_matches_partial_sums(spark, golden):
    w = weights_table(spark)
    for pen in ("occurrence", "ridge"):
        a = as_dict(gradients.gradient_by_join(golden, w, 0.1, pen))
        b = as_dict(gradients.gradient_table(golden, w, 0.1, pen, 5, 4))
        assert set(a) == set(b)
        for k in a:
            assert a[k] == pytest.approx(b[k], abs=1e-12)


def test_terms_sum_to_gradient(spark, golden):
    terms = gradients.gradient_terms(golden, weights_table(spark), 0.1, 5)
    sums = {r[0]: r[1] for r in terms.groupBy("feature").agg(F.sum("term")).collect()}
    for k, v in OCCURRENCE.items():
        assert sums[k] == pytest.approx(v, abs=1e-9)
    assert terms.filter(F.col("feature") == -1).count() == 5


def test_unseen_features_weigh_zero():
    wv = WeightVector(np.array([1, 5]), np.array([2.0, 3.0]), 0.5)
    assert list(wv.lookup(np.array([1, 2, 5, 10**9]))) == [2.0, 0.0, 3.0, 0.0]
    sparse = WeightVector(np.array([1, 2**30]), np.array([2.0, 3.0]))
    assert list(sparse.lookup(np.array([2**30, 7, 1]))) == [3.0, 0.0, 2.0]


def test_terms_strategy_gradient_matches(spark, golden):
    w = weights_table(spark)
    for pen, want in (("occurrence", OCCURRENCE), ("ridge", RIDGE)):
        got = as_dict(gradients.gradient_table(golden, w, 0.1, pen, 5, 4, strategy="terms"))
        for k, v in want.items():
            assert got[k] == pytest.approx(v, abs=1e-9)


def test_gradients_are_derivatives_of_their_objectives(spark, golden):
    """Occurrence: mean loss + l2/(2n) sum c_j w_j^2; ridge: mean loss + l2/(2n) sum w_j^2."""
    from clickfit.plans.training import TrainState, mean_loss_of

    feats = np.array([0, 1, 2, 3, 4])
    w0 = np.array([GOLDEN_WEIGHTS[f] for f in feats])
    b0, l2, n = GOLDEN_WEIGHTS[-1], 0.1, 5
    counts = np.array([0, 2, 2, 3, 2])          # stored entries per feature in the five rows

    def objective(w, b, penalty):
        st = TrainState(feats, w, np.zeros(5), np.zeros(5), b)
        reg = counts * w * w if penalty == "occurrence" else w * w
        return mean_loss_of(st, golden)[0] + l2 / (2 * n) * reg.sum()

    w_tab = weights_table(spark)
    for penalty in ("occurrence", "ridge"):
        g = as_dict(gradients.gradient_table(golden, w_tab, l2, penalty, n, 4, all_features_to=4))
        h = 1e-5
        for j in (1, 2, 3, 4):
            up, down = w0.copy(), w0.copy()
            up[j] += h
            down[j] -= h
            numeric = (objective(up, b0, penalty) - objective(down, b0, penalty)) / (2 * h)
            assert g[j] == pytest.approx(numeric, abs=1e-7), (penalty, j)
        numeric_b = (objective(w0, b0 + h, penalty) - objective(w0, b0 - h, penalty)) / (2 * h)
        assert g[-1] == pytest.approx(numeric_b, abs=1e-7)
