"""Calibration and exported impressions against brute force."""

import datetime
import math
import random
from collections import Counter

import numpy as np
import pytest

from clickfit.operators import isotonic
from clickfit.operators.model import LIMIT_SETTING
from clickfit.plans import calibration, impressions
from clickfit.plans.jobs import train_text_files


def best_fit(points):
    """The largest of the least averages over all runs that hold a point: isotonic regression by its definition."""
    x = sorted({p for p, _ in points})
    clicks, n = ([sum(f(y) for p, y in points if p == q) for q in x] for f in (int, lambda _: 1))
    a, b = np.concatenate([[0], np.cumsum(clicks)]), np.concatenate([[0], np.cumsum(n)])
    mean = lambda i, j: (a[j] - a[i]) / (b[j] - b[i])
    return x, [max(min(mean(i, j) for j in range(k + 1, len(x) + 1)) for i in range(k + 1)) for k in range(len(x))]


@pytest.mark.parametrize("limit", ["16777216", "3"])
def test_isotonic_fit_equals_its_definition(spark, limit):
    r = random.Random(1)
    points = [(x := round(r.gauss(0, 1), 1), float(r.random() < 1 / (1 + math.exp(-x)))) for _ in range(400)]
    table = spark.createDataFrame(points, "margin double, label double").repartition(5)
    corners = isotonic.fit_isotonic(table, "margin", "label")
    x, y = best_fit(points)
    asked = [*x, *np.random.default_rng(1).uniform(-5, 5, 50)]
    spark.conf.set(LIMIT_SETTING, limit)
    try:
        found = isotonic.apply_isotonic(spark.createDataFrame([(float(q),) for q in asked], "margin double"), corners, "margin", "rate").collect()
    finally:
        spark.conf.unset(LIMIT_SETTING)
    assert len(found) == len(asked)
    assert all(abs(row.rate - np.interp(row.margin, x, y)) < 1e-12 for row in found)


def test_calibrated_probabilities(spark, data_dir):
    found = calibration.calibrate_model_job(spark, f"{data_dir}/sf0.001").toPandas().sort_values(["probability", "calibrated"])
    assert len(found) and found.row_id.is_unique
    assert found.calibrated.between(0, 1).all() and found.calibrated.is_monotonic_increasing


def test_features_with_unexpected_clicks_are_flagged(spark):
    r = random.Random(2)
    rows = [(i, float(r.random() < (0.9 if i % 10 == 7 else 0.5)), [i % 10, i % 10, 50 + i % 3], [1.0] * 3) for i in range(3000)] + [(9999, 1.0, [], [])]
    examples = spark.createDataFrame(rows, "row_id long, label double, indices array<int>, vals array<double>").repartition(4)
    found = {f.feature: f for f in calibration.flag_features(examples, spark.createDataFrame([(-1, 0.0)], "feature int, weight double"), 300).collect()}
    assert sorted(found) == [*range(10), 50, 51, 52]
    tails = []
    for feature, f in found.items():
        own = [y for _, y, held, _ in rows if feature in held]
        z = (sum(own) - len(own) / 2) / math.sqrt(len(own) / 4)
        assert (f.n_rows, f.clicks, f.expected) == (len(own), sum(own), len(own) / 2) and abs(f.z - z) < 1e-9
        tails.append((math.erfc(abs(z) / math.sqrt(2)), feature))
    tails.sort()
    last = max((k for k, (t, _) in enumerate(tails, 1) if t <= 0.05 * k / len(tails)), default=0)
    assert {f for f in found if found[f].flagged} == {f for _, f in tails[:last]} and found[7].flagged


def expected_lines(events, least=5):
    events = set(events)
    end = max(t for _, t, *_ in events if t)
    day = datetime.timedelta(hours=24)
    views = []
    for event_id, ts, user, kind, k in events:
        if kind == "view" and ts and user is not None and end - ts >= day:
            label = any(c == "click" and u == user and t and ts <= t <= ts + day for _, t, u, c, _ in events)
            whole = isinstance(k, str) and k.startswith('{"k": ') and k[6:-1].isdigit()
            views.append((event_id, int(label), [f"user={user}", f"hour={ts.hour}", *([f"k={k[6:-1]}"] if whole else [])]))
    counts = Counter(name for *_, names in views for name in names)
    order = sorted((-n, name.encode()) for name, n in counts.items() if n >= least)
    number = {name.decode(): i + 1 for i, (_, name) in enumerate(order)}
    return Counter((e, " ".join([str(label), *(f"{i}:1" for i in sorted(number[x] for x in names if x in number))])) for e, label, names in views)


def test_exported_impressions(spark, tmp_path):
    """Events made up for this test: repeated ones, ones without time or user, and clicks exactly a day later."""
    r = random.Random(3)
    start = datetime.datetime(2026, 1, 1)
    props = [*('{"k": %d}' % i for i in range(4)), '{"k": "1"}', '{"k": 2.5}', "[1]", "broken", None]
    event = lambda i: (i, None if i % 50 == 0 else start + datetime.timedelta(minutes=r.randrange(0, 8000, 60)), None if i % 41 == 0 else r.randrange(25), r.choice(["view", "view", "click", "View", None]), r.choice(props))
    rows = [event(i) for i in range(900)]
    rows += rows[:30] + [(5, start + datetime.timedelta(hours=1), 3, "view", None)]
    events = spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, user_id long, event_type string, props string")
    events.write.parquet(str(tmp_path / "events.parquet"))
    found = impressions.export_impressions_job(spark, str(tmp_path))
    assert Counter(map(tuple, found.collect())) == expected_lines(rows)
    found.select("line").write.text(str(tmp_path / "lines"))
    assert train_text_files(spark, str(tmp_path / "lines"), 1).count() > 24
