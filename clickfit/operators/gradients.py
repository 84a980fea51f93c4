"""Gradients of the mean log loss with an L2 penalty.

Two penalties are supported, as two different objectives:

* ``occurrence``: ``lambda * w_j`` is added once per stored entry of
  feature ``j`` (explicit zeros and repeats included), so
  ``g_j = (sum_i r_i x_ij + lambda * c_j * w_j) / n``;
* ``ridge``: ``lambda * w_j`` is added once per feature,
  ``g_j = (sum_i r_i x_ij + lambda * w_j) / n`` for every ``j`` in 0..D.

The bias is never penalised: ``g_b = sum_i r_i / n``.

The partial-sum path runs one NumPy kernel per partition (through
``mapInArrow``) against a broadcast model and emits one row per feature
present in that partition; ``groupBy('feature').sum()`` merges them.
The shuffle is therefore bounded by partitions times features, not by
rows or entries.  The join path computes the same values with plain
DataFrame joins and aggregates and serves as its cross-check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfit.session import ship_package
from pyspark.sql import types as T

from clickfit.functions.loss import log_loss, probability
from clickfit.operators import kernels
from clickfit.operators.model import BIAS, WeightVector
from clickfit.operators.scoring import broadcastable, score

PENALTIES = ("occurrence", "ridge")

PARTIAL_SCHEMA = T.StructType(
    [
        T.StructField("feature", T.IntegerType(), False),
        T.StructField("value", T.DoubleType(), False),
        T.StructField("entries", T.LongType(), False),
    ]
)


def check_penalty(penalty: str) -> str:
    p = (penalty or "occurrence").strip().lower()
    if p not in PENALTIES:
        raise ValueError(f"penalty must be one of {PENALTIES}, got {penalty!r}")
    return p


def dense_limit(max_index: int | None) -> int | None:
    """Accumulate densely when the index range is at most 2^22 (32 MiB a partition)."""
    if max_index is None:
        return None
    return max_index + 1 if max_index < (1 << 22) else None


def gradient_partials(examples: DataFrame, wv: WeightVector, l2: float = 0.0,
                      penalty: str = "occurrence", max_index: int | None = None,
                      with_loss: bool = False, broadcast=None) -> DataFrame:
    """Per-feature sums ``(feature, value, entries)`` merged over partitions.

    ``value`` is ``sum k*(r*x [+ l2*w])`` for features, ``sum k*r`` at
    ``feature = -1`` and the loss sum (when ``with_loss``) at -2, where
    ``entries`` is the number of rows counted with their draws.
    """
    penalty = check_penalty(penalty)
    spark = examples.sparkSession
    ship_package(spark)
    bc = broadcast if broadcast is not None else spark.sparkContext.broadcast(wv)
    per_entry = penalty == "occurrence"
    dense = dense_limit(max_index)
    cols = ["label", "indices", "vals"] + (["draws"] if "draws" in examples.columns else [])

    def run(batches):
        return kernels.gradient_partition(batches, bc.value, l2, per_entry, dense, with_loss)

    return (
        examples.select(*cols)
        .mapInArrow(run, PARTIAL_SCHEMA)
        .groupBy("feature")
        .agg(F.sum("value").alias("value"), F.sum("entries").alias("entries"))
    )


def gradient_terms_summed(examples: DataFrame, model, with_loss: bool = False) -> DataFrame:
    """Per-feature sums by exploding the entries: ``(feature, value, entries)``.

    Margins come from :func:`score`, which joins models too large to broadcast.
    Each row's arrays get an entry of value 1 for the bias at -1 (and one
    holding the row's loss at -2), so one pass gives all sums: exploded in
    generated JVM code, combined map-side, then merged by ``groupBy('feature')``.
    ``value`` is ``sum k*r*x`` (no penalty: the per-entry penalty is
    ``lambda * w_j`` times ``entries``, added by the caller).
    """
    keep = ["label", "indices", "vals"] + (["draws"] if "draws" in examples.columns else [])
    scored = score(examples, model, keep=keep)
    k = F.col("draws").cast("double") if "draws" in examples.columns else F.lit(1.0)
    extra = [(BIAS, F.lit(1.0))] + ([(kernels.ROWS_KEY, log_loss("label", "margin"))] if with_loss else [])
    rows = scored.select(
        k.alias("k"), (k * (probability("margin") - F.col("label"))).alias("kr"),
        F.concat(F.array(*[F.lit(f) for f, _ in extra]), "indices").alias("indices"),
        F.concat(F.array(*[x for _, x in extra]), "vals").alias("vals"),
    )
    term = F.when(F.col("feature") == kernels.ROWS_KEY, F.col("x")).otherwise(F.col("kr") * F.col("x"))
    return rows.select(
        "k", "kr", F.inline(F.arrays_zip(F.col("indices").alias("feature"), F.col("vals").alias("x")))
    ).groupBy(F.col("feature").cast("int").alias("feature")).agg(
        F.sum(term).alias("value"), F.sum("k").cast("long").alias("entries")
    )


def gradient_table(examples: DataFrame, weights: DataFrame, l2: float,
                   penalty: str = "occurrence", denominator: float | None = None,
                   max_index: int | None = None, all_features_to: int | None = None,
                   strategy: str = "partial") -> DataFrame:
    """The gradient as a table ``(feature INT, gradient DOUBLE)``, bias at -1.

    ``denominator`` defaults to the number of rows (full batch).  With the
    ridge penalty and ``all_features_to = D``, every feature 0..D gets a
    row, ``lambda * w_j / n`` for features without entries; stored
    weights beyond ``D`` are ignored.  ``strategy`` is ``partial``
    (partition-local accumulation in the kernel) or ``terms`` (exploded
    per-entry terms summed by key); both give the same values.  A model
    too large to broadcast takes ``terms``, with margins from a join.
    """
    penalty = check_penalty(penalty)
    if denominator is None:
        denominator = float(examples.count())
    denominator = float(denominator)
    model = broadcastable(weights)
    if strategy == "terms" or isinstance(model, DataFrame):
        partials = gradient_terms_summed(examples, model)
        if penalty == "occurrence" and l2:
            w = weights.filter(F.col("feature") >= 0).select("feature", "weight")
            partials = partials.join(w, "feature", "left").select(
                "feature",
                (F.col("value") + F.when(F.col("feature") >= 0, F.lit(l2) * F.col("entries")
                                         * F.coalesce(F.col("weight"), F.lit(0.0))).otherwise(0.0)).alias("value"),
                "entries",
            )
    else:
        partials = gradient_partials(examples, model, l2, penalty, max_index)
    body = partials.filter(F.col("feature") != kernels.ROWS_KEY).select("feature", "value")
    if penalty == "ridge":
        w = weights.filter(F.col("feature") >= 0).select("feature", "weight")
        if all_features_to is not None:
            feats = examples.sparkSession.range(BIAS, all_features_to + 1).select(
                F.col("id").cast("int").alias("feature")
            )
            body = feats.join(body, "feature", "left")
        body = body.join(w, "feature", "left").select(
            "feature",
            (F.coalesce(F.col("value"), F.lit(0.0))
             + F.when(F.col("feature") >= 0, F.lit(l2) * F.coalesce(F.col("weight"), F.lit(0.0)))
             .otherwise(0.0)).alias("value"),
        )
    return body.select(
        F.col("feature").cast("int").alias("feature"),
        (F.col("value") / F.lit(denominator)).alias("gradient"),
    )


def gradient_terms(examples: DataFrame, weights: DataFrame, l2: float, n_rows: float) -> DataFrame:
    """One row per stored entry, ``(r*x + l2*w)/n``, and one bias row ``r/n`` per example.

    The pass that scores a row also gives the weights of its entries.  Only a model too
    large to broadcast is joined by feature.
    """
    model, keep = broadcastable(weights), ["row_id", "label", "indices", "vals"]
    joined = isinstance(model, DataFrame)
    scored = score(examples, model, keep=keep, entry_weights=not joined)
    unknown = F.transform("vals", lambda x: F.lit(0.0))
    entries = scored.select(
        "row_id", (probability("margin") - F.col("label")).alias("r"),
        F.concat(F.array(F.lit(BIAS)), "indices").alias("indices"),
        F.concat(F.array(F.lit(1.0)), "vals").alias("vals"),
        F.concat(F.array(F.lit(0.0)), unknown if joined else F.col("weights")).alias("weights"),
    ).select("row_id", "r", F.inline(F.arrays_zip(
        F.col("indices").alias("feature"), F.col("vals").alias("x"), F.col("weights").alias("w"))))
    if joined:
        penalised = weights.filter(F.col("feature") != BIAS).select("feature", "weight")
        entries = entries.join(penalised, "feature", "left").withColumn("w", F.coalesce(F.col("weight"), F.lit(0.0)))
    return entries.select(
        "row_id", F.col("feature").cast("int").alias("feature"),
        ((F.col("r") * F.col("x") + F.lit(l2) * F.col("w")) / F.lit(float(n_rows))).alias("term"),
    )


def transpose_matvec(matrix: DataFrame, vector: DataFrame, value_col: str = "residual") -> DataFrame:
    """``sum_i x_ij * d_i`` per feature: the transposed matrix times a row vector.

    A join on ``row_id`` (co-located when both sides share a layout), an
    ``inline`` of the entries and a map-side-combined sum by feature.
    """
    joined = matrix.join(vector.select("row_id", F.col(value_col).alias("_d")), "row_id", "inner")
    entries = joined.select(
        "_d", F.inline(F.arrays_zip(F.col("indices").alias("feature"), F.col("vals").alias("x")))
    )
    return entries.groupBy("feature").agg(F.sum(F.col("x") * F.col("_d")).alias("value")).select(
        F.col("feature").cast("int").alias("feature"), "value"
    )


def gradient_by_join(examples: DataFrame, weights: DataFrame, l2: float,
                     penalty: str = "occurrence", n_rows: float | None = None) -> DataFrame:
    """The full-batch gradient with joins and aggregates only (no Python), as a cross-check."""
    penalty = check_penalty(penalty)
    got = weights.filter(F.col("feature") == BIAS).agg(F.sum("weight")).first()
    bias = float(got[0]) if got and got[0] is not None else 0.0
    n = float(n_rows if n_rows is not None else examples.count())
    w = weights.filter(F.col("feature") >= 0).select("feature", "weight")
    entries = examples.select(
        "row_id",
        F.inline(F.arrays_zip(F.col("indices").alias("feature"), F.col("vals").alias("x"))),
    )
    dots = entries.join(w, "feature", "left").groupBy("row_id").agg(
        F.sum(F.col("x") * F.coalesce(F.col("weight"), F.lit(0.0))).alias("dot")
    )
    rows = (
        examples.select("row_id", "label")
        .join(dots, "row_id", "left")
        .select(
            "row_id",
            (probability(F.lit(bias) + F.coalesce(F.col("dot"), F.lit(0.0))) - F.col("label")).alias("r"),
        )
    )
    feat = (
        entries.join(rows, "row_id")
        .groupBy("feature")
        .agg(F.sum(F.col("r") * F.col("x")).alias("rx"), F.count(F.lit(1)).alias("c"))
        .join(w.withColumnRenamed("weight", "w"), "feature", "left")
        .select(
            "feature",
            (F.col("rx") + F.lit(l2) * F.coalesce(F.col("w"), F.lit(0.0))
             * (F.col("c") if penalty == "occurrence" else F.lit(1.0))).alias("value"),
        )
    )
    bias_row = rows.agg(F.sum("r").alias("value")).select(F.lit(BIAS).alias("feature"), "value")
    return feat.unionByName(bias_row).select(
        F.col("feature").cast("int").alias("feature"), (F.col("value") / F.lit(n)).alias("gradient")
    )
