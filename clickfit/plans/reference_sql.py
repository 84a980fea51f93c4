"""Reference SQL (DuckDB dialect) stating what several queries return.

Each constant is a self-contained query over the stored tables, registered
as views under their names.  The tests compare the Spark jobs with them;
they are written for clarity, not speed, and follow the same rules: the
LibSVM grammar of :mod:`clickfit.sources.lines`, copies of a record
counted once, unseen features weighing 0, and a loss written as a
softplus so it stays finite.
"""

from __future__ import annotations

import math

_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _examples_cte(table: str, prefix: str = "") -> str:
    """CTEs ``{prefix}checked`` (every distinct line with its kind) and ``{prefix}examples``."""
    return rf"""
{prefix}distinct_lines AS (
  SELECT DISTINCT line_id, file_name, line_no, value, landed_at FROM {table}
), {prefix}tokens AS (
  SELECT *, CASE WHEN txt = '' THEN [] ELSE regexp_split_to_array(txt, '[ \t\n\x0B\f\r]+') END AS toks
  FROM (SELECT *, regexp_replace(coalesce(value, ''), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS txt
        FROM {prefix}distinct_lines)
), {prefix}checked AS (
  SELECT *,
    len(toks) = 0 AS is_blank,
    len(toks) > 0
      AND regexp_full_match(toks[1], '{_NUMBER}')
      AND TRY_CAST(toks[1] AS DOUBLE) IN (0.0, 1.0)
      AND list_bool_and(list_transform(toks[2:], lambda t:
            regexp_full_match(t, '[0-9]+:{_NUMBER}')
            AND TRY_CAST(split_part(t, ':', 1) AS HUGEINT) <= 2147483647
            AND isfinite(TRY_CAST(split_part(t, ':', 2) AS DOUBLE)))) IS NOT FALSE AS is_valid
  FROM {prefix}tokens
), {prefix}examples AS (
  SELECT line_id AS row_id, file_name, line_no, landed_at,
         CASE WHEN TRY_CAST(toks[1] AS DOUBLE) = 1 THEN 1.0 ELSE 0.0 END AS label,
         list_transform(toks[2:], lambda t: CAST(split_part(t, ':', 1) AS INTEGER)) AS indices,
         list_transform(toks[2:], lambda t: CAST(split_part(t, ':', 2) AS DOUBLE)) AS vals
  FROM {prefix}checked WHERE is_valid
)"""


def _model_cte(run_id: int, name: str = "model") -> str:
    return f"""
{name} AS (SELECT DISTINCT feature, weight FROM model_weights WHERE run_id = {run_id})"""


_KEYED_CTE = r"""
target_ids AS (
  SELECT row_id, min(label) AS label FROM (SELECT DISTINCT row_id, label FROM targets)
  GROUP BY row_id
  HAVING count(*) = 1 AND count(label) = 1 AND min(label) IN (0.0, 1.0)
), usable_matrix AS (
  SELECT row_id, indices, vals FROM sparse_rows
  WHERE len(indices) = len(vals)
    AND list_bool_and(list_transform(indices, lambda i: i >= 0)) IS NOT FALSE
    AND list_bool_and(list_transform(vals, lambda x: isfinite(x))) IS NOT FALSE
), keyed AS (
  SELECT m.row_id, t.label, m.indices, m.vals FROM target_ids t JOIN usable_matrix m USING (row_id)
)"""


def _scored(rows: str, model: str = "model") -> str:
    """CTE ``scored``: rows of ``rows`` with their margin under ``model``."""
    return f"""
entries AS (
  SELECT row_id, UNNEST(indices) AS feature, UNNEST(vals) AS x FROM {rows}
), dots AS (
  SELECT e.row_id, sum(e.x * coalesce(m.weight, 0.0)) AS dot
  FROM entries e LEFT JOIN {model} m ON m.feature = e.feature GROUP BY e.row_id
), scored AS (
  SELECT r.*, coalesce((SELECT weight FROM {model} WHERE feature = -1), 0.0) + coalesce(d.dot, 0.0) AS margin
  FROM {rows} r LEFT JOIN dots d USING (row_id)
)"""


_LOSS_EXPR = ("(greatest(CASE WHEN label = 0 THEN margin ELSE -margin END, 0) "
              "+ ln(1 + exp(-abs(margin))))")

VALID_EXAMPLES = "WITH" + _examples_cte("svm_lines") + """
SELECT row_id, label, indices, vals FROM examples"""

LINES_PER_FILE = "WITH" + _examples_cte("svm_lines") + """
SELECT r.file_name, r.records, c.lines, c.blank_lines, c.valid_lines, c.invalid_lines,
       r.records - c.lines AS redelivered
FROM (SELECT file_name, count(*) AS records FROM svm_lines GROUP BY file_name) r
JOIN (SELECT file_name, count(*) AS lines,
             count(*) FILTER (WHERE is_blank) AS blank_lines,
             count(*) FILTER (WHERE is_valid) AS valid_lines,
             count(*) FILTER (WHERE NOT is_blank AND NOT is_valid) AS invalid_lines
      FROM checked GROUP BY file_name) c USING (file_name)"""

FILE_ORDER_NUMBERS = "WITH" + _examples_cte("svm_lines") + """
SELECT row_id AS line_id, row_number() OVER (ORDER BY file_name, line_no, row_id) - 1 AS row_id
FROM examples"""

NUMBERED_EXAMPLES = "WITH" + _examples_cte("svm_lines") + """
SELECT row_number() OVER (ORDER BY file_name, line_no, row_id) - 1 AS row_id, label, indices, vals
FROM examples"""

EXAMPLE_SHAPE = "WITH" + _examples_cte("svm_lines") + """
SELECT count(*) AS n_rows, max(list_max(indices)) AS max_index FROM examples"""

STORED_ENTRIES = "WITH" + _examples_cte("svm_lines") + """
SELECT row_id, UNNEST(indices) AS feature, UNNEST(vals) AS x FROM examples"""

FEATURE_COUNTS = "WITH" + _examples_cte("svm_lines") + """,
entries AS (SELECT row_id, UNNEST(indices) AS feature, UNNEST(vals) AS x FROM examples)
SELECT feature, count(*) AS entries, count(DISTINCT row_id) AS rows, sum(x) AS value_sum
FROM entries GROUP BY feature"""

KEYED_EXAMPLES = "WITH" + _KEYED_CTE + """
SELECT row_id, label, indices, vals FROM keyed"""

KEYED_SHAPE = "WITH" + _KEYED_CTE + """
SELECT count(*) AS n_rows, max(list_max(indices)) AS max_index FROM keyed"""

MATRIX_MARGINS = "WITH" + _KEYED_CTE + "," + _model_cte(106) + "," + _scored("usable_matrix") + """
SELECT row_id, margin FROM scored"""

CLICK_PROBABILITIES = "WITH" + _examples_cte("svm_lines") + "," + _model_cte(105) + "," + _scored("examples") + """
SELECT row_id, margin, 1 / (1 + exp(-margin)) AS probability FROM scored"""

ROW_LOSSES = "WITH" + _examples_cte("svm_lines") + "," + _model_cte(103) + "," + _scored("examples") + f"""
SELECT row_id, label, margin, {_LOSS_EXPR} AS loss FROM scored"""

MEAN_TRAINING_LOSS = "WITH" + _examples_cte("svm_lines") + "," + _model_cte(115) + "," + _scored("examples") + f"""
SELECT count(*) AS n_rows, avg({_LOSS_EXPR}) AS mean_logloss FROM scored"""

LOSS_BY_FILE = "WITH" + _examples_cte("svm_lines") + "," + _model_cte(103) + "," + _scored("examples") + f"""
SELECT file_name, count(*) AS n_rows, count(*) FILTER (WHERE label = 1) AS positives,
       avg({_LOSS_EXPR}) AS mean_logloss
FROM scored GROUP BY file_name"""

HELD_OUT_SCORES = "WITH" + _examples_cte("holdout_lines") + "," + _model_cte(106) + "," + _scored("examples") + """
SELECT row_id, label, 1 / (1 + exp(-margin)) AS probability FROM scored"""

_KEYED_SCORED = "WITH" + _KEYED_CTE + "," + _model_cte(103) + "," + _scored("keyed") + """,
resid AS (SELECT row_id, indices, vals, (1 / (1 + exp(-margin)) - label) / (SELECT count(*) FROM keyed) AS residual
          FROM scored)"""

SCALED_RESIDUALS = _KEYED_SCORED + """
SELECT row_id, residual FROM resid"""

TRANSPOSED_PRODUCT = _KEYED_SCORED + """,
tentries AS (SELECT residual, UNNEST(indices) AS feature, UNNEST(vals) AS x FROM resid)
SELECT feature, sum(x * residual) AS value FROM tentries GROUP BY feature"""

KEYED_MEAN_LOSS = "WITH" + _KEYED_CTE + "," + _model_cte(106) + "," + _scored("keyed") + f"""
SELECT count(*) AS n_rows, avg({_LOSS_EXPR}) AS mean_logloss FROM scored"""


def _occurrence_gradient(run_id: int) -> str:
    return "WITH" + _examples_cte("svm_lines") + "," + _model_cte(run_id) + "," + _scored("examples") + """,
n AS (SELECT count(*) AS n FROM examples),
r AS (SELECT row_id, indices, vals, 1 / (1 + exp(-margin)) - label AS r FROM scored),
e AS (SELECT r, UNNEST(indices) AS feature, UNNEST(vals) AS x FROM r)
SELECT e.feature, (sum(e.r * e.x) + 0.1 * count(*) * coalesce(any_value(m.weight), 0.0)) / (SELECT n FROM n) AS gradient
FROM e LEFT JOIN model m ON m.feature = e.feature GROUP BY e.feature
UNION ALL
SELECT -1 AS feature, sum(r) / (SELECT n FROM n) AS gradient FROM r"""


OCCURRENCE_GRADIENT_RUN_103 = _occurrence_gradient(103)
OCCURRENCE_GRADIENT_RUN_115 = _occurrence_gradient(115)

GRADIENT_TERMS = "WITH" + _examples_cte("svm_lines") + "," + _model_cte(103) + "," + _scored("examples") + """,
n AS (SELECT count(*) AS n FROM examples),
r AS (SELECT row_id, indices, vals, 1 / (1 + exp(-margin)) - label AS r FROM scored),
e AS (SELECT row_id, r, UNNEST(indices) AS feature, UNNEST(vals) AS x FROM r)
SELECT e.row_id, e.feature, (e.r * e.x + 0.1 * coalesce(m.weight, 0.0)) / (SELECT n FROM n) AS term
FROM e LEFT JOIN model m ON m.feature = e.feature
UNION ALL
SELECT row_id, -1 AS feature, r / (SELECT n FROM n) AS term FROM r"""

RIDGE_GRADIENT = "WITH" + _KEYED_CTE + "," + _model_cte(103) + "," + _scored("keyed") + """,
n AS (SELECT count(*) AS n FROM keyed),
d AS (SELECT max(list_max(indices)) AS d FROM keyed),
r AS (SELECT indices, vals, 1 / (1 + exp(-margin)) - label AS r FROM scored),
e AS (SELECT r, UNNEST(indices) AS feature, UNNEST(vals) AS x FROM r),
sums AS (SELECT feature, sum(r * x) AS s FROM e GROUP BY feature),
feats AS (SELECT range::INTEGER AS feature FROM range(0, (SELECT d FROM d) + 1))
SELECT f.feature, (coalesce(s.s, 0.0) + 0.1 * coalesce(m.weight, 0.0)) / (SELECT n FROM n) AS gradient
FROM feats f LEFT JOIN sums s USING (feature) LEFT JOIN model m USING (feature)
UNION ALL
SELECT -1 AS feature, sum(r) / (SELECT n FROM n) AS gradient FROM r"""

# Poisson thresholds floor(2^32 * P(K <= k)) at rate 0.1024, as the sampler computes them.
_DRAWS = """(CASE WHEN h >= 3876931309 THEN 1 ELSE 0 END + CASE WHEN h >= 4273929075 THEN 1 ELSE 0 END
 + CASE WHEN h >= 4294255360 THEN 1 ELSE 0 END + CASE WHEN h >= 4294949164 THEN 1 ELSE 0 END
 + CASE WHEN h >= 4294966925 THEN 1 ELSE 0 END + CASE WHEN h >= 4294967289 THEN 1 ELSE 0 END)"""

_HASH = "CAST(('0x' || substr(md5('42:' || step || ':' || row_id), 1, 8)) AS UBIGINT)"

REPEATABLE_DRAWS = "WITH" + _examples_cte("svm_lines") + f""",
hashed AS (SELECT step, row_id, {_HASH} AS h FROM examples, (VALUES (1), (2), (3)) s(step))
SELECT step, row_id, draws FROM (SELECT step, row_id, {_DRAWS} AS draws FROM hashed) WHERE draws > 0"""

BATCH_GRADIENT = "WITH" + _examples_cte("svm_lines") + "," + _model_cte(105) + f""",
hashed AS (SELECT *, 1 AS step FROM examples),
drawn AS (SELECT row_id, label, indices, vals, draws
          FROM (SELECT *, {_DRAWS} AS draws FROM (SELECT *, {_HASH} AS h FROM hashed)) WHERE draws > 0),
""" + _scored("drawn").lstrip() + """,
b AS (SELECT 0.1024 * count(*) AS b FROM examples),
r AS (SELECT draws, indices, vals, 1 / (1 + exp(-margin)) - label AS r FROM scored),
e AS (SELECT draws, r, UNNEST(indices) AS feature, UNNEST(vals) AS x FROM r)
SELECT e.feature, sum(e.draws * (e.r * e.x + 0.1 * coalesce(m.weight, 0.0))) / (SELECT b FROM b) AS gradient
FROM e LEFT JOIN model m ON m.feature = e.feature GROUP BY e.feature
UNION ALL
SELECT -1 AS feature, sum(draws * r) / (SELECT b FROM b) AS gradient FROM r"""


def _training(rows_cte: str, rows: str, *, steps: int = 5, lr: float = 0.1, l2: float = 0.0001,
              penalty: str = "occurrence", optimizer: str = "gd", batch: int | None = None,
              bias: float = 0.0, seed: int = 42, beta1: float = 0.9, beta2: float = 0.999,
              eps: float = 1e-8, start_run: int | None = None, curve_on: str | None = None) -> str:
    """Unrolled training: one group of CTEs per step, ending in the weights table.

    ``rows`` names a CTE with ``row_id, label, indices, vals``.  With
    ``batch``, step ``t`` draws each row ``k`` times from
    ``md5('seed:t:row_id')`` against Poisson thresholds at rate batch/n.
    """
    if start_run is None:
        w0 = f"""w0 AS (SELECT DISTINCT feature, 0.0 AS w, 0.0 AS m, 0.0 AS v FROM ent
       UNION ALL SELECT -1, {bias!r}, 0.0, 0.0)"""
        t0 = 0
    else:
        w0 = f"""stored AS (SELECT DISTINCT feature, weight AS w, coalesce(m, 0.0) AS m, coalesce(v, 0.0) AS v, step
           FROM model_weights WHERE run_id = {start_run}),
w0 AS (SELECT feature, w, m, v FROM stored
       UNION ALL SELECT DISTINCT feature, 0.0, 0.0, 0.0 FROM ent WHERE feature NOT IN (SELECT feature FROM stored))"""
        t0 = None
    parts = [rows_cte, f"""
n AS (SELECT count(*) AS n FROM {rows}),
ent AS (SELECT row_id, UNNEST(indices) AS feature, UNNEST(vals) AS x FROM {rows}),
{w0}"""]
    if batch:
        parts.append(f"""
thr AS (
  SELECT t FROM (
    SELECT floor(4294967296 * sum(exp(-r + k * ln(r) - lgamma(k + 1))) OVER (ORDER BY k)) AS t
    FROM (SELECT range AS k, {batch}.0 / (SELECT n FROM n) AS r FROM range(0, 200)))
  WHERE t < 4294967295)""")
    denom = f"{float(batch)!r}" if batch else "(SELECT n FROM n)"
    d_limit = f"(SELECT max(list_max(indices)) FROM {rows})"
    for i in range(1, steps + 1):
        p = f"w{i - 1}"
        t = i if t0 is not None else None
        step_no = str(t) if t is not None else f"' || ((SELECT max(step) FROM stored) + {i}) || '"
        if batch:
            k = (f"(SELECT count(*) FROM thr WHERE thr.t <= CAST(('0x' || substr(md5('{seed}:{step_no}:' || x.row_id), 1, 8)) "
                 f"AS UBIGINT))")
        else:
            k = "1"
        per_entry = f" + {l2!r} * coalesce(w.w, 0.0)" if penalty == "occurrence" else ""
        ridge = (f" + CASE WHEN p.feature BETWEEN 0 AND {d_limit} THEN {l2!r} * p.w ELSE 0 END"
                 if penalty == "ridge" else "")
        if optimizer == "gd":
            upd = f"p.w - {lr!r} * g.g AS w, p.m, p.v"
        elif optimizer == "momentum":
            upd = f"p.w - {lr!r} * ({beta1!r} * p.m + g.g) AS w, {beta1!r} * p.m + g.g AS m, p.v"
        else:
            m = f"({beta1!r} * p.m + {1 - beta1!r} * g.g)"
            v = f"({beta2!r} * p.v + {1 - beta2!r} * g.g * g.g)"
            if t is not None:
                c1, c2 = f"{1 - beta1**t!r}", f"{1 - beta2**t!r}"
            else:
                tt = f"((SELECT max(step) FROM stored) + {i})"
                c1, c2 = f"(1 - pow({beta1!r}, {tt}))", f"(1 - pow({beta2!r}, {tt}))"
            u = f"(({m}) / {c1}) / sqrt(({v}) / {c2} + {eps!r})"
            upd = f"p.w - {lr!r} * {u} AS w, {m} AS m, {v} AS v"
        parts.append(f"""
k{i} AS (SELECT x.row_id, x.label, {k} AS k FROM {rows} x),
z{i} AS (
  SELECT k.row_id, k.label, k.k,
         (SELECT w FROM {p} WHERE feature = -1) + coalesce(sum(e.x * w.w), 0.0) AS z
  FROM k{i} k LEFT JOIN ent e USING (row_id) LEFT JOIN {p} w ON w.feature = e.feature
  WHERE k.k > 0 GROUP BY k.row_id, k.label, k.k),
r{i} AS (SELECT row_id, k, 1 / (1 + exp(-z)) - label AS r FROM z{i}),
s{i} AS (
  SELECT e.feature, sum(r.k * (r.r * e.x{per_entry})) AS s
  FROM ent e JOIN r{i} r USING (row_id) LEFT JOIN {p} w ON w.feature = e.feature GROUP BY e.feature
  UNION ALL SELECT -1, coalesce(sum(k * r), 0.0) FROM r{i}),
w{i} AS (
  SELECT p.feature, {upd}
  FROM {p} p LEFT JOIN (SELECT p.feature, (coalesce(s.s, 0.0){ridge}) / {denom} AS g
                        FROM {p} p LEFT JOIN s{i} s USING (feature)) g USING (feature))""")
    body = ",".join(parts)
    if curve_on is None:
        return "WITH" + body + f"""
SELECT feature, w AS weight FROM w{steps}"""
    # Mean loss after each step over the training rows and over ``curve_on`` rows.
    losses = []
    for i in range(1, steps + 1):
        for name, src in (("train_loss", rows), ("holdout_loss", curve_on)):
            losses.append(f"""
SELECT {i} AS iteration, '{name}' AS kind, avg({_LOSS_EXPR}) AS loss FROM (
  SELECT x.label, (SELECT w FROM w{i} WHERE feature = -1) + coalesce(sum(e.x * w.w), 0.0) AS margin
  FROM {src} x LEFT JOIN (SELECT row_id, UNNEST(indices) AS feature, UNNEST(vals) AS x FROM {src}) e USING (row_id)
  LEFT JOIN w{i} w ON w.feature = e.feature GROUP BY x.row_id, x.label)""")
    return "WITH" + body + """,
curve AS (""" + "\nUNION ALL".join(losses) + """)
SELECT iteration, max(loss) FILTER (WHERE kind = 'train_loss') AS train_loss,
       max(loss) FILTER (WHERE kind = 'holdout_loss') AS holdout_loss
FROM curve GROUP BY iteration"""


_LINE_ROWS = _examples_cte("svm_lines")
_PRIOR = math.log(0.2) - math.log(0.8)

GD_WEIGHTS = _training(_LINE_ROWS, "examples")
MOMENTUM_WEIGHTS = _training(_LINE_ROWS, "examples", optimizer="momentum")
RIDGE_WEIGHTS = _training(_LINE_ROWS, "examples", penalty="ridge")
MINIBATCH_WEIGHTS = _training(_LINE_ROWS, "examples", batch=1024, bias=_PRIOR)
ADAM_WEIGHTS = _training(_LINE_ROWS, "examples", optimizer="adam", batch=1024, bias=_PRIOR)
KEYED_RIDGE_WEIGHTS = _training(_KEYED_CTE, "keyed", penalty="ridge")

RESUMED_ADAM_WEIGHTS = _training(_LINE_ROWS, "examples", optimizer="adam", batch=1024, steps=3,
                                 start_run=106)
HELD_OUT_CURVE = _training(_LINE_ROWS + "," + _examples_cte("holdout_lines", "h_"), "examples",
                           curve_on="h_examples")

HELD_OUT_LOSS_PER_MODEL = "WITH" + _examples_cte("holdout_lines") + f""",
models AS (SELECT DISTINCT run_id, feature, weight FROM model_weights),
ent AS (SELECT row_id, UNNEST(indices) AS feature, UNNEST(vals) AS x FROM examples),
dots AS (
  SELECT m.run_id, e.row_id, sum(e.x * m.weight) AS dot
  FROM ent e JOIN models m ON m.feature = e.feature GROUP BY m.run_id, e.row_id),
pairs AS (
  SELECT b.run_id, x.row_id, x.label, b.weight AS bias
  FROM examples x JOIN (SELECT run_id, coalesce(max(weight) FILTER (WHERE feature = -1), 0.0) AS weight
                        FROM models GROUP BY run_id) b ON TRUE),
scored AS (
  SELECT p.run_id, p.label, p.bias + coalesce(d.dot, 0.0) AS margin
  FROM pairs p LEFT JOIN dots d ON d.run_id = p.run_id AND d.row_id = p.row_id)
SELECT run_id, count(*) AS n_rows, avg({_LOSS_EXPR}) AS mean_logloss FROM scored GROUP BY run_id"""

STREAMED_SCORES = "WITH" + _examples_cte("svm_lines") + "," + _model_cte(106) + "," + _scored("examples") + """
SELECT row_id, margin, 1 / (1 + exp(-margin)) AS probability FROM scored"""

LOSS_BY_LANDING_DAY = "WITH" + _examples_cte("svm_lines") + "," + _model_cte(103) + "," + _scored("examples") + f"""
SELECT CAST(landed_at AS DATE) AS landed_date, count(*) AS n_rows, avg({_LOSS_EXPR}) AS mean_logloss
FROM scored GROUP BY CAST(landed_at AS DATE)"""

DRIFT_ALARMS = "WITH" + _examples_cte("svm_lines") + "," + _model_cte(103) + "," + _scored("examples") + """,
gaps AS (
  SELECT file_name, row_id, row_number() OVER place AS n_seen,
         sum(label - 1 / (1 + exp(-margin)) - 0.05) OVER place AS up,
         sum(1 / (1 + exp(-margin)) - label - 0.05) OVER place AS down
  FROM scored WINDOW place AS (PARTITION BY file_name ORDER BY landed_at, line_no, row_id ROWS UNBOUNDED PRECEDING)
), sums AS (
  SELECT file_name, row_id, n_seen,
         up - least(0, min(up) OVER place) AS up, down - least(0, min(down) OVER place) AS down
  FROM gaps WINDOW place AS (PARTITION BY file_name ORDER BY n_seen ROWS UNBOUNDED PRECEDING)
)
SELECT file_name, arg_min(row_id, n_seen) AS line_id, min(n_seen) AS n_seen,
       arg_min(CASE WHEN up > 10 THEN 'up' ELSE 'down' END, n_seen) AS direction
FROM sums WHERE up > 10 OR down > 10 GROUP BY file_name"""

KEYED_TABLE_REPORT = "WITH" + _KEYED_CTE + """,
t_ids AS (SELECT DISTINCT row_id FROM targets),
m_ids AS (SELECT row_id, row_id IN (SELECT row_id FROM usable_matrix) AS ok FROM sparse_rows)
SELECT
  (SELECT count(*) FROM targets WHERE row_id NOT IN (SELECT row_id FROM target_ids)) AS unusable_target_rows,
  (SELECT count(*) FROM t_ids WHERE row_id NOT IN (SELECT row_id FROM target_ids)) AS unusable_target_ids,
  (SELECT count(*) FROM m_ids WHERE NOT ok) AS unusable_matrix_rows,
  (SELECT count(*) FROM t_ids WHERE row_id NOT IN (SELECT row_id FROM m_ids))
    + (SELECT count(*) FROM m_ids WHERE row_id NOT IN (SELECT row_id FROM t_ids)) AS unmatched_ids,
  (SELECT count(*) FROM keyed) AS usable_rows"""
