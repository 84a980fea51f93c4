"""The factorisation machine against a plain loop over all pairs of entries."""

import hashlib
import math

import numpy as np

from clickfit.plans.factor_machine import FactorConfig, fit_factor_machine

ROWS = [
    (1, 1.0, [1, 3, 3], [1.0, 2.0, -1.0]), (2, 0.0, [2, 3], [1.0, 1.0]), (3, 1.0, [1, 4], [1.0, 0.5]),
    (4, 0.0, [], []), (5, 0.0, [2, 4, 0], [2.0, 1.0, 0.0]), (6, 1.0, [3], [1.0]),
]


def plain_run(cfg):
    """Weights by name: ('b',), ('w', j) and ('v', j, f); gradients by central differences of the whole objective."""
    features = sorted({i for r in ROWS for i in r[2]})
    h = lambda f, j: int(hashlib.md5(f"{cfg.seed}:{f}:{j}".encode()).hexdigest()[:8], 16)
    p = {("b",): cfg.init_bias} | {("w", j): 0.0 for j in features}
    p |= {("v", j, f): (h(f, j) / 2**32 - 0.5) / 50 for j in features for f in range(1, cfg.factors + 1)}

    def losses(p):
        for _, y, idx, x in ROWS:
            z = p["b",] + sum(p["w", i] * v for i, v in zip(idx, x, strict=True))
            for a in range(len(idx)):
                for b in range(a):
                    z += x[a] * x[b] * sum(p["v", idx[a], f] * p["v", idx[b], f] for f in range(1, cfg.factors + 1))
            yield math.log1p(math.exp(-z)) + (0 if y else z)

    count = {j: sum(r[2].count(j) for r in ROWS) for j in features}
    objective = lambda p: (sum(losses(p)) + sum(cfg.l2 / 2 * count[k[1]] * w * w for k, w in p.items() if k != ("b",))) / len(ROWS)
    m, v, curve = dict.fromkeys(p, 0.0), dict.fromkeys(p, 0.0), []
    for t in range(1, cfg.steps + 1):
        g = {k: (objective(p | {k: p[k] + 1e-5}) - objective(p | {k: p[k] - 1e-5})) / 2e-5 for k in p}
        for k in p:
            m[k], v[k] = cfg.beta1 * m[k] + (1 - cfg.beta1) * g[k], cfg.beta2 * v[k] + (1 - cfg.beta2) * g[k] ** 2
        p = {k: p[k] - cfg.learning_rate * m[k] / (1 - cfg.beta1**t) / math.sqrt(v[k] / (1 - cfg.beta2**t) + cfg.epsilon) for k in p}
        curve.append(sum(losses(p)) / len(ROWS))
    return p, curve


def test_steps_equal_a_plain_loop(spark):
    cfg = FactorConfig(factors=2, steps=4, l2=0.3, epsilon=1e-4)
    rows = spark.createDataFrame(ROWS, "row_id long, label double, indices array<int>, vals array<double>").repartition(3)
    features, table, bias, losses = fit_factor_machine(rows, cfg)
    expected, curve = plain_run(cfg)
    assert abs(bias - expected["b",]) < 1e-6 and np.abs(np.array(losses) - curve).max() < 1e-6
    for j, (weight, *factors) in zip(features.tolist(), table.tolist(), strict=True):
        assert abs(weight - expected["w", j]) < 1e-6
        assert all(abs(x - expected["v", j, f]) < 1e-6 for f, x in enumerate(factors, 1))
