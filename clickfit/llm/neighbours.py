"""Approximate nearest neighbours by cosine, through a permutation index.

Every vector is described by the order of its nearest pivots.  Vectors and
queries meet in blocks: within a block, each pivot has an inverted file of the
vectors that rank it, with their ranks.  A query goes through the files of its own
pivots; their ranks give the footrule distance between the two orders, and the
vectors with the smallest distances are ranked again by their true cosine.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickfit.llm.batches import drawn, one_of_each
from clickfit.session import ship_package, table_path

#: Pivots, the number of rows from which they are drawn, about, and the cosine that two may not reach.
PIVOTS, DRAWN, APART = 256, 2048, 0.8

#: Nearest pivots that describe a vector.
RANKED = 64

#: Share of a block, and least number of ids, whose true cosine is computed.
RERANKED, LEAST_RERANKED = 0.12, 256

#: Vectors within this share of the largest footrule distance are all compared, however many:
#: distances of ranks can't tell apart the members of a large group of near copies.
CLOSE = 0.4

#: Vectors and queries that meet in one block, about.
BLOCK_VECTORS, BLOCK_QUERIES = 4096, 16384

FOUND = "query_id long, vec_id long, score double"


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows (``id``, ``v``) that can be compared: with an id, the usual length, finite components, not all zero.

    Rows that agree in both are one; ``row`` is a hash of both.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where("id IS NOT NULL AND v IS NOT NULL")
    fine = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < F.lit(math.inf))) & F.exists("v", lambda x: x != 0)
    rows = rows.where(fine)
    usual = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return one_of_each(rows.where(F.size("v") == (usual.n if usual else 0)).withColumn("row", F.xxhash64("id", "v")), "row")


def units(column: pa.Array) -> np.ndarray:
    """The vectors as rows of length one."""
    flat = np.asarray(column.flatten(), np.float64)
    x = flat.reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def draw_pivots(rows: DataFrame) -> np.ndarray:
    """Up to :data:`PIVOTS` unit vectors, none close to another: a common vector makes one pivot."""
    found = drawn(rows, DRAWN, "row").orderBy("id", "row").toArrow().combine_chunks()
    if not found.num_rows:
        return np.zeros((0, 1))
    x = units(found["v"].combine_chunks())
    near, chosen = np.full(len(x), -1.0), []
    while len(chosen) < PIVOTS and (free := np.flatnonzero(near < APART)).size:
        chosen.append(free[0])
        near = np.maximum(near, x @ x[free[0]])
    return x[chosen]


def pivot_weights(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Vectors by pivots: the nearest pivot weighs most, those not among the nearest nothing."""
    ranked = min(RANKED, len(pivots))
    order = np.argsort(-(x @ pivots.T), axis=1, kind="stable")[:, :ranked]
    weights = np.zeros((len(x), len(pivots)), np.int32)
    np.put_along_axis(weights, order, np.arange(ranked, 0, -1, dtype=np.int32)[None, :], axis=1)
    return weights


def search_block(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, q: np.ndarray, pivots: np.ndarray, k: int) -> list[tuple]:
    """The ``k`` nearest ids that the index finds for every query among one block's vectors, each with its best score."""
    order = np.argsort(ids, kind="stable")
    ids, x = ids[order], x[order]
    weights = pivot_weights(x, pivots)
    totals = weights.sum(axis=1, dtype=np.int64)
    files = [(rows := np.flatnonzero(weights[:, p]), weights[rows, p]) for p in range(len(pivots))]
    n, reranked = len(ids), max(LEAST_RERANKED, math.ceil(RERANKED * len(ids)))
    first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))  # of each id
    close = CLOSE * 2 * pivot_weights(pivots[:1], pivots).sum()
    out = []
    for query, vector, own in zip(query_ids, q, pivot_weights(q, pivots), strict=True):
        shared = np.zeros(n, np.int64)
        for p in np.flatnonzero(own):
            rows, weight = files[p]
            shared[rows] += np.minimum(weight, own[p])
        footrule = totals + own.sum() - 2 * shared  # sum of rank differences, over pivots that either ranks
        other = ids != query
        chosen = other
        near = np.where(other, footrule * n + np.arange(n), np.iinfo(np.int64).max)  # equal distances: smaller id first
        if len(first) > reranked:
            chosen = other & ((footrule <= close) | (near <= np.partition(np.minimum.reduceat(near, first), reranked - 1)[reranked - 1]))
        places = np.flatnonzero(chosen)
        score = (x[places] * vector).sum(axis=1)
        ranked = np.lexsort((ids[places], -score))
        best = ranked[np.sort(np.unique(ids[places][ranked], return_index=True)[1])[:k]]
        out += [(int(query), int(ids[places[i]]), float(score[i])) for i in best]
    return out


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for each row of ``queries``: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Ranks go by cosine, then by smaller id; a query never finds its own id.
    Vectors take no part if they or their ids are null, if they are zero or of an
    unusual length, or if a component is null or not finite.  A repeated id is
    found once, with its best score.
    """
    ship_package(vectors.sparkSession)
    rows, asked = usable(vectors, id_col, vector_col), usable(queries, id_col, vector_col)
    pivots = draw_pivots(rows)
    parts = max(1, math.ceil(rows.count() / BLOCK_VECTORS))
    query_parts = max(1, math.ceil(asked.count() / BLOCK_QUERIES))
    part = lambda n, seed: F.pmod(F.xxhash64("row", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = rows.withColumn("part", part(parts, 1)).withColumn("query_part", every(query_parts))
    right = asked.withColumn("query_part", part(query_parts, 2)).withColumn("part", every(parts))

    def search(block: pa.Table, asking: pa.Table) -> pa.Table:
        found = []
        if block.num_rows and asking.num_rows:
            sides = [(t["id"].to_numpy(), units(t["v"].combine_chunks())) for t in (block, asking)]
            found = search_block(*sides[0], *sides[1], pivots, k)
        names = [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
        columns = list(zip(*found, strict=True)) or [[], [], []]
        return pa.table({name: pa.array(c, kind) for (name, kind), c in zip(names, columns, strict=True)})

    keys = ("part", "query_part")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, FOUND)
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, among all."""
    vectors = spark.read.parquet(table_path(base_dir, "embeddings"))
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
