"""Exact area under the ROC curve of many groups, from sorted partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickfit.session import ensure_checkpoint_dir


def area_under_curve(scored: DataFrame, group: str, score: str, label: str) -> DataFrame:
    """``(group, positives, negatives, auc)``; labels are 1 and 0, equal scores count one half.

    Rows with equal scores are counted together first.  The counts are
    range-partitioned by group and score, so one group spreads over many tasks; a
    table with one row per group and partition carries the negatives that lie in
    earlier partitions.
    """
    ensure_checkpoint_dir(scored.sparkSession)
    counts = scored.groupBy(group, score).agg(
        F.count(F.when(F.col(label) == 1, 1)).alias("pos"), F.count(F.when(F.col(label) == 0, 1)).alias("neg"))
    # Written out, so that the partitions counted are those joined.
    parts = counts.repartitionByRange(group, score).withColumn("_part", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.groupBy(group, "_part").agg(F.sum("neg").alias("_n")).select(
        group, "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    lower = Window.partitionBy(group, "_part").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    ranked = parts.withColumn("_lower", F.coalesce(F.sum("neg").over(lower), F.lit(0))).join(offsets, [group, "_part"])
    below = F.col("_before") + F.col("_lower") + F.col("neg") / 2
    totals = ranked.groupBy(group).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"), F.sum(F.col("pos") * below).alias("_won"))
    pairs = F.col("positives").cast("double") * F.col("negatives")
    return totals.select(group, "positives", "negatives", F.when(pairs > 0, F.col("_won") / pairs).alias("auc"))
