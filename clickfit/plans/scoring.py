"""Scoring and evaluation jobs with stored models.

A stored model is one ``run_id`` of ``model_weights``: its weights table
is collected once (size checked) and broadcast; every example table is
scored inside its own partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfit.functions.loss import log_loss, probability
from clickfit.operators import gradients, keyed, ranking, scoring
from clickfit.operators.model import stored_model
from clickfit.plans.ingest import keyed_examples, training_examples
from clickfit.session import new_work_dir
from clickfit.sources import lines as L
from clickfit.sources.tables import read


def stored_weights(spark: SparkSession, base_dir: str, run_id: int) -> DataFrame:
    """``(feature, weight)`` of a stored run; bias at -1."""
    return stored_model(read(spark, base_dir, "model_weights"), run_id).select("feature", "weight")


def margins(spark: SparkSession, base_dir: str, run_id: int = 106) -> DataFrame:
    """``(row_id, margin)`` for every usable matrix row, under a stored model."""
    matrix = keyed.usable_matrix(read(spark, base_dir, "sparse_rows"))
    return scoring.score(matrix, stored_weights(spark, base_dir, run_id), keep=["row_id"])


def predict_proba(spark: SparkSession, base_dir: str, run_id: int = 105) -> DataFrame:
    """``(row_id, margin, probability)`` for every valid training example."""
    ex = training_examples(spark, base_dir)
    return scoring.predict(ex, stored_weights(spark, base_dir, run_id), keep=["row_id"])


def row_logloss(spark: SparkSession, base_dir: str, run_id: int = 103) -> DataFrame:
    """``(row_id, label, margin, loss)`` for every valid training example."""
    ex = training_examples(spark, base_dir)
    return scoring.row_losses(ex, stored_weights(spark, base_dir, run_id), keep=["row_id", "label"]).select(
        "row_id", "label", "margin", "loss"
    )


def mean_logloss(spark: SparkSession, base_dir: str, run_id: int = 115) -> DataFrame:
    """``(n_rows, mean_logloss)`` of a stored model over the valid training examples."""
    ex = training_examples(spark, base_dir)
    return scoring.mean_loss(ex, stored_weights(spark, base_dir, run_id)).select("n_rows", "mean_logloss")


def logloss_by_file(spark: SparkSession, base_dir: str, run_id: int = 103) -> DataFrame:
    """Per input file: examples, positives and mean loss of a stored model."""
    ex = training_examples(spark, base_dir, extra=("file_name",))
    return scoring.mean_loss(ex, stored_weights(spark, base_dir, run_id), by=["file_name"]).select(
        "file_name", "n_rows", "positives", "mean_logloss"
    )


def evaluate_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored model's mean log loss on the held-out examples, from one pass over them."""
    weights = read(spark, base_dir, "model_weights")
    scored = scoring.score_models(training_examples(spark, base_dir, "holdout_lines"), weights, ["label"])
    losses = scored.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"), F.avg(log_loss("label", "margin")).alias("loss"))
    return weights.select("run_id").distinct().join(losses, "run_id", "left").select(
        "run_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_rows"), F.col("loss").alias("mean_logloss"))


def holdout_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well every stored model ranks held-out clicks above the other examples.

    ``auc`` is the share of pairs of a click and a non-click in which the click
    has the higher margin, ties (to 9 decimals) counting one half; null where
    either kind is missing.
    """
    weights = read(spark, base_dir, "model_weights")
    scored = scoring.score_models(training_examples(spark, base_dir, "holdout_lines"), weights, ["label"])
    areas = ranking.area_under_curve(scored.withColumn("margin", F.round("margin", 9)), "run_id", "margin", "label")
    none = F.lit(0).cast("bigint")
    return weights.select("run_id").distinct().join(areas, "run_id", "left").select(
        "run_id", F.coalesce("positives", none).alias("positives"), F.coalesce("negatives", none).alias("negatives"), "auc")


def score_lines(lines: DataFrame, model, out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Validate lines, score the valid ones and set the invalid ones aside.

    Returns ``(scores, quarantine)``; with ``out_dir`` (a folder that does
    not exist yet) both are written there as Parquet tables (``scores/``
    and ``quarantine/``) and read back.
    """
    parsed = L.parse_lines(lines).persist()
    quarantine = parsed.filter(F.col("status") == L.INVALID).select(
        "line_id", "file_name", "line_no", "value", "reason"
    ).dropDuplicates(["line_id"])
    examples = L.examples_from_parsed(parsed).dropDuplicates(["row_id"])
    scores = scoring.predict(examples, model, keep=["row_id", "label"]).select("row_id", "label", "probability")
    if out_dir is None:
        return scores, quarantine
    quarantine.write.parquet(f"{out_dir}/quarantine")
    scores.write.parquet(f"{out_dir}/scores")
    parsed.unpersist()
    spark = lines.sparkSession
    return spark.read.parquet(f"{out_dir}/scores"), spark.read.parquet(f"{out_dir}/quarantine")


def score_holdout_job(spark: SparkSession, base_dir: str, run_id: int = 106) -> DataFrame:
    """Whole job: validate held-out lines, score them and write the scores as a table."""
    out_dir = new_work_dir(spark, "holdout-scores")
    scores, _ = score_lines(read(spark, base_dir, "holdout_lines"),
                            stored_weights(spark, base_dir, run_id), out_dir)
    return scores


def residuals_of(examples: DataFrame, model, n_rows: int | None = None) -> DataFrame:
    """``(row_id, residual)`` with ``residual = (p - y) / n``."""
    n = float(n_rows if n_rows is not None else examples.count())
    scored = scoring.score(examples, model, keep=["row_id", "label"])
    return scored.select("row_id", ((probability("margin") - F.col("label")) / F.lit(n)).alias("residual"))


def residuals(spark: SparkSession, base_dir: str, run_id: int = 103) -> DataFrame:
    """Scaled residuals ``(p - y)/n`` of the usable keyed rows under a stored model."""
    ex = keyed_examples(spark, base_dir).persist()
    return residuals_of(ex, stored_weights(spark, base_dir, run_id))


def keyed_logloss(spark: SparkSession, base_dir: str, run_id: int = 106) -> DataFrame:
    """``(n_rows, mean_logloss)`` over the usable keyed rows under a stored model."""
    ex = keyed_examples(spark, base_dir)
    return scoring.mean_loss(ex, stored_weights(spark, base_dir, run_id)).select("n_rows", "mean_logloss")


def transpose_matvec(spark: SparkSession, base_dir: str, run_id: int = 103) -> DataFrame:
    """Per feature, the sum of ``x * residual`` over the usable keyed rows."""
    ex = keyed_examples(spark, base_dir).persist()
    res = residuals_of(ex, stored_weights(spark, base_dir, run_id))
    return gradients.transpose_matvec(ex.select("row_id", "indices", "vals"), res)
