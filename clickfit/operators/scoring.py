"""Scoring: margins, probabilities and log loss of example tables.

The default path broadcasts the model once (size checked) and computes
margins inside each partition with ``mapInArrow``: no shuffle, no
exploded rows.  When the model is over the broadcast limit, the join
path explodes the stored entries, joins them to the weights table on the
feature (Spark picks the join; adaptive execution splits hot features)
and sums back per row.
"""

from __future__ import annotations

from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfit.session import ship_package
from pyspark.sql import types as T

from clickfit.functions.loss import log_loss, probability
from clickfit.operators import kernels
from clickfit.operators.model import (
    BIAS,
    ModelTooLarge,
    WeightVector,
    broadcast_limit,
    weight_vector,
)


def broadcastable(model, max_features: int | None = None):
    """``model`` as a vector where its size allows, else as the table that it is."""
    if isinstance(model, (WeightVector, Broadcast)):
        return model   # a vector, or a vector already broadcast
    try:
        return weight_vector(model, max_features)
    except ModelTooLarge:
        return model


def score(examples: DataFrame, model, keep: list[str] | None = None,
          max_features: int | None = None, entry_weights: bool = False) -> DataFrame:
    """Add ``margin = b + sum x*w`` to the ``keep`` columns of an example table.

    With ``entry_weights`` (models that can be broadcast only) ``weights`` gives the
    weight of each stored entry, in the order of ``indices``.

    ``model`` is a :class:`WeightVector` or a ``(feature, weight)`` table
    with the bias at -1.  Indices without a weight count as 0, so unseen
    features never fail a job.
    """
    keep = list(keep if keep is not None else ["row_id"])
    wv = broadcastable(model, max_features)
    if isinstance(wv, DataFrame):
        return _score_by_join(examples, model, keep)
    spark = examples.sparkSession
    ship_package(spark)
    bc = wv if isinstance(wv, Broadcast) else spark.sparkContext.broadcast(wv)
    src = examples.select(*dict.fromkeys(keep + ["indices", "vals"]))
    fields = [src.schema[c] for c in keep] + [T.StructField("margin", T.DoubleType(), True)]
    if entry_weights:
        fields.append(T.StructField("weights", T.ArrayType(T.DoubleType())))

    def run(batches):
        return kernels.score_partition(batches, bc.value, keep, entry_weights)

    return src.mapInArrow(run, T.StructType(fields))


def _score_by_join(examples: DataFrame, weights: DataFrame, keep: list[str]) -> DataFrame:
    """Margins through a join on the feature, for models too large to broadcast.

    Examples must carry a unique ``row_id``; the per-row sums join back on it.
    """
    got = weights.filter(F.col("feature") == BIAS).agg(F.sum("weight")).first()
    bias = float(got[0]) if got and got[0] is not None else 0.0
    entries = examples.select(
        "row_id",
        F.inline(F.arrays_zip(F.col("indices").alias("feature"), F.col("vals").alias("x"))),
    )
    w = weights.filter(F.col("feature") != BIAS).select("feature", "weight")
    dots = (
        entries.join(w, "feature", "inner")
        .groupBy("row_id")
        .agg(F.sum(F.col("x") * F.col("weight")).alias("dot"))
    )
    return examples.join(dots, "row_id", "left").select(
        *keep, (F.lit(bias) + F.coalesce(F.col("dot"), F.lit(0.0))).alias("margin")
    )


def score_models(examples: DataFrame, model_weights: DataFrame, keep: list[str]) -> DataFrame:
    """``(run_id, keep..., margin)`` of every example under every stored model.

    Models are broadcast together as far as the limit on weights allows, so the
    examples are read once for each such group; one over the limit is joined.
    ``model_weights`` has ``(run_id, feature, weight)``; rows equal in run and
    feature are copies.
    """
    spark = examples.sparkSession
    ship_package(spark)
    weights = model_weights.select("run_id", "feature", "weight").dropDuplicates(["run_id", "feature"])
    limit = broadcast_limit(spark)
    groups: list[list[int]] = []
    room = 0
    # One row per stored model.
    for run_id, size in weights.groupBy("run_id").count().orderBy("run_id").collect():
        if size > limit:
            groups.insert(0, [run_id])
            continue
        if size > room or not groups:
            groups.append([])
            room = limit
        groups[-1].append(run_id)
        room -= size
    src = examples.select(*dict.fromkeys(keep + ["indices", "vals"]))
    schema = T.StructType([T.StructField("run_id", T.LongType()), *[src.schema[c] for c in keep],
                           T.StructField("margin", T.DoubleType())])
    out = spark.createDataFrame([], schema)
    for runs in groups:
        group = weights.filter(F.col("run_id").isin(runs))
        if len(runs) == 1:
            part = score(examples, group.select("feature", "weight"), keep).select(
                F.lit(runs[0]).cast("long").alias("run_id"), *keep, "margin")
        else:
            table = group.toPandas()
            models = {}
            for run_id, rows in table.groupby("run_id"):
                bias = rows["feature"] == BIAS
                models[int(run_id)] = WeightVector(rows["feature"][~bias].to_numpy(), rows["weight"][~bias].to_numpy(),
                                                   float(rows["weight"][bias].sum()))
            bc = spark.sparkContext.broadcast(models)
            part = src.mapInArrow(lambda it, bc=bc: kernels.score_models_partition(it, bc.value, keep), schema)
        out = out.unionByName(part)
    return out


def predict(examples: DataFrame, model, keep: list[str] | None = None, **kw) -> DataFrame:
    """Margins and click probabilities."""
    scored = score(examples, model, keep, **kw)
    return scored.withColumn("probability", probability("margin"))


def row_losses(examples: DataFrame, model, keep: list[str] | None = None, **kw) -> DataFrame:
    """Per-row label, margin and cross-entropy loss."""
    keep = list(keep if keep is not None else ["row_id", "label"])
    if "label" not in keep:
        keep.append("label")
    scored = score(examples, model, keep, **kw)
    return scored.withColumn("loss", log_loss("label", "margin"))


def mean_loss(examples: DataFrame, model, by: list[str] | None = None, **kw) -> DataFrame:
    """Mean log loss (no penalty) and row count, overall or per ``by`` group.

    The grouped form is a plain aggregate, combined map-side, so a group
    holding a third of all rows costs one partial sum per partition.
    """
    by = list(by or [])
    losses = row_losses(examples, model, keep=by + ["label"], **kw)
    aggs = [
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.sum(F.when(F.col("label") == 1.0, 1).otherwise(0)).cast("bigint").alias("positives"),
        F.avg("loss").alias("mean_logloss"),
    ]
    return losses.groupBy(*by).agg(*aggs) if by else losses.agg(*aggs)


def check_labels(examples: DataFrame) -> DataFrame:
    """Fail at run time on a label other than 0 or 1 (loss and gradient would disagree)."""
    return examples.withColumn(
        "label",
        F.when(F.col("label").isin(0.0, 1.0), F.col("label")).otherwise(
            F.raise_error(F.concat(F.lit("label must be 0 or 1, got "), F.col("label").cast("string")))
        ).cast("double"),
    )
