"""Connected components of a graph of ids, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfit.session import ensure_checkpoint_dir


def components(edges: DataFrame) -> DataFrame:
    """For every id in ``edges`` (``a``, ``b``) the smallest id that it is connected with: ``id``, ``root``.

    Each round links every id to its smallest neighbour, first among larger
    and then among smaller ids, and is written to the checkpoint folder.  The
    rounds grow with the logarithm of a component's width, the rows never do.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    least, most = F.least("a", "b"), F.greatest("a", "b")
    now = edges.where("a <> b").select(most.alias("a"), least.alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = now.union(now.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        small = large.groupBy("a").agg(F.min("b").alias("m"))
        now = large.join(small, "a").select(F.greatest("b", "m").alias("b"), "m", "a")
        now = now.select("a", F.col("m").alias("b")).union(now.select(F.col("b").alias("a"), F.col("m").alias("b"))).where("a <> b").distinct().checkpoint()
        last, state = state, now.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == last:
            break
    return now.select(F.col("a").alias("id"), F.col("b").alias("root")).union(now.select("b", "b").distinct())
