"""The Spark jobs against the reference SQL, on the stored sf0.01 tables."""

import math

import duckdb
import pytest

from clickfit.plans import gradients, ingest, jobs, reference_sql as R, scoring

TABLES = ["svm_lines", "holdout_lines", "targets", "sparse_rows", "fit_runs", "model_weights"]

CASES = [
    (ingest.libsvm_examples, R.VALID_EXAMPLES, ["row_id"]),
    (ingest.validation_report, R.LINES_PER_FILE, ["file_name"]),
    (ingest.row_ordinals, R.FILE_ORDER_NUMBERS, ["line_id"]),
    (ingest.libsvm_keyed_tables, R.NUMBERED_EXAMPLES, ["row_id"]),
    (ingest.dataset_shape, R.EXAMPLE_SHAPE, []),
    (ingest.sparse_entries, R.STORED_ENTRIES, ["row_id", "feature", "x"]),
    (ingest.feature_counts, R.FEATURE_COUNTS, ["feature"]),
    (ingest.keyed_examples, R.KEYED_EXAMPLES, ["row_id"]),
    (ingest.keyed_shape, R.KEYED_SHAPE, []),
    (ingest.keyed_report, R.KEYED_TABLE_REPORT, []),
    (ingest.copartitioned_join, R.KEYED_EXAMPLES, ["row_id"]),
    (scoring.margins, R.MATRIX_MARGINS, ["row_id"]),
    (scoring.predict_proba, R.CLICK_PROBABILITIES, ["row_id"]),
    (scoring.row_logloss, R.ROW_LOSSES, ["row_id"]),
    (scoring.mean_logloss, R.MEAN_TRAINING_LOSS, []),
    (scoring.logloss_by_file, R.LOSS_BY_FILE, ["file_name"]),
    (scoring.score_holdout_job, R.HELD_OUT_SCORES, ["row_id"]),
    (scoring.residuals, R.SCALED_RESIDUALS, ["row_id"]),
    (scoring.keyed_logloss, R.KEYED_MEAN_LOSS, []),
    (scoring.transpose_matvec, R.TRANSPOSED_PRODUCT, ["feature"]),
    (gradients.gradient_terms, R.GRADIENT_TERMS, ["row_id", "feature", "term"]),
    (gradients.gradient_by_feature, R.OCCURRENCE_GRADIENT_RUN_103, ["feature"]),
    (gradients.gradient_partial_agg, R.OCCURRENCE_GRADIENT_RUN_115, ["feature"]),
    (gradients.gradient_ridge, R.RIDGE_GRADIENT, ["feature"]),
    (gradients.minibatch_sample, R.REPEATABLE_DRAWS, ["step", "row_id"]),
    (gradients.minibatch_gradient, R.BATCH_GRADIENT, ["feature"]),
    (jobs.train_gd_job, R.GD_WEIGHTS, ["feature"]),
    (jobs.train_aggregate_gd_job, R.GD_WEIGHTS, ["feature"]),
    (jobs.train_momentum_job, R.MOMENTUM_WEIGHTS, ["feature"]),
    (jobs.train_minibatch_job, R.MINIBATCH_WEIGHTS, ["feature"]),
    (jobs.train_adam_job, R.ADAM_WEIGHTS, ["feature"]),
    (jobs.resume_training_job, R.ADAM_WEIGHTS, ["feature"]),
    (jobs.train_keyed_gd_job, R.RIDGE_WEIGHTS, ["feature"]),
    (jobs.train_keyed_gd_copartitioned_job, R.RIDGE_WEIGHTS, ["feature"]),
    (jobs.fit_keyed_gd, R.KEYED_RIDGE_WEIGHTS, ["feature"]),
    (jobs.fit_resume, R.RESUMED_ADAM_WEIGHTS, ["feature"]),
    (jobs.holdout_learning_curve, R.HELD_OUT_CURVE, ["iteration"]),
    (scoring.evaluate_models, R.HELD_OUT_LOSS_PER_MODEL, ["run_id"]),
]


def normal(v):
    if isinstance(v, float):
        return round(v, 9) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(normal(x) for x in v)
    if hasattr(v, "item"):
        return normal(v.item())
    return v


def close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple)):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_dir):
    """The stored sf0.01 tables, and a small copy with nulls, repeats and repeated keys."""
    import os

    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables not found")
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{path}/{t}.parquet'")
    return path, con


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, dataset, job, sql, key):
    path, duck = dataset
    got_df = job(spark, path)
    cols = got_df.columns
    got = [tuple(r[c] for c in cols) for r in got_df.collect()]
    rel = duck.sql(sql)
    want_rows = rel.fetchall()
    want_cols = [d[0] for d in rel.description]
    want = [tuple(r[want_cols.index(c)] for c in cols) for r in want_rows]
    assert len(got) == len(want)
    kidx = [cols.index(k) for k in key] if key else list(range(len(cols)))
    got.sort(key=lambda r: tuple(normal(r[i]) for i in kidx))
    want.sort(key=lambda r: tuple(normal(r[i]) for i in kidx))
    for g, w in zip(got, want):
        assert close(list(g), list(w)), (g, w)
