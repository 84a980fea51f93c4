"""Rules for the keyed label and matrix tables, on hand-made rows."""

from clickfit.operators.keyed import keyed_examples, keyed_report, usable_matrix, usable_targets
from clickfit.operators.shape import feature_counts, shape


def targets(spark, rows):
    return spark.createDataFrame(rows, "row_id long, label double")


def matrix(spark, rows):
    return spark.createDataFrame(rows, "row_id long, indices array<int>, vals array<double>")


def test_usable_targets(spark):
    t = targets(spark, [
        (1, 1.0), (1, 1.0),          # exact repeat: usable once
        (2, 0.0), (2, 1.0),          # two labels: unusable
        (3, None),                   # null: unusable
        (4, -1.0),                   # not 0 or 1: unusable
        (5, 0.0), (5, None),         # a null among equal labels: unusable
        (6, 0.0),
    ])
    got = {r["row_id"]: r["label"] for r in usable_targets(t).collect()}
    assert got == {1: 1.0, 6: 0.0}


def test_usable_matrix(spark):
    m = matrix(spark, [
        (1, [1, 2], [1.0, 2.0]),
        (2, [], []),                        # label only: usable
        (3, [1, 2], [1.0]),                 # unequal lengths
        (4, [-3], [1.0]),                   # negative index
        (5, [1], [float("nan")]),           # not finite
        (6, [1], [float("inf")]),
        (7, [3, 1, 3, 0], [1.0, 0.0, 2.0, 1.0]),   # unsorted, repeated, zero: kept as written
    ])
    got = {r["row_id"]: (r["indices"], r["vals"]) for r in usable_matrix(m).collect()}
    assert set(got) == {1, 2, 7}
    assert got[7] == ([3, 1, 3, 0], [1.0, 0.0, 2.0, 1.0])


def test_keyed_join_and_report(spark):
    t = targets(spark, [(1, 1.0), (2, 0.0), (3, 1.0), (3, 0.0), (9, 1.0)])
    m = matrix(spark, [(1, [1], [1.0]), (2, [2], [float("nan")]), (3, [1], [1.0]), (8, [1], [1.0])])
    rows = keyed_examples(t, m).collect()
    assert [r["row_id"] for r in rows] == [1]
    rep = keyed_report(t, m).first()
    assert rep["unusable_target_rows"] == 2 and rep["unusable_target_ids"] == 1 and rep["unusable_matrix_rows"] == 1
    assert rep["unmatched_ids"] == 2 and rep["usable_rows"] == 1


def test_shape_and_feature_counts(spark):
    ex = spark.createDataFrame(
        [(1, 1.0, [2, 2, 5], [1.0, 3.0, 0.0]), (2, 0.0, [], []), (3, 0.0, [5], [2.0])],
        "row_id long, label double, indices array<int>, vals array<double>")
    s = shape(ex).first()
    assert (s["n_rows"], s["max_index"]) == (3, 5)
    counts = {r["feature"]: (r["entries"], r["rows"], r["value_sum"]) for r in feature_counts(ex).collect()}
    assert counts == {2: (2, 1, 4.0), 5: (2, 2, 2.0)}
    only_labels = spark.createDataFrame([(1, 1.0, [], [])], "row_id long, label double, indices array<int>, vals array<double>")
    assert shape(only_labels).first()["max_index"] is None
