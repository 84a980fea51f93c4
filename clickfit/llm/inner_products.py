"""Exact search for the largest inner products, without random access.

Vectors are rounded down to whole numbers.  Those of a block are sorted once by each
component.  A query reads all lists from the end that favours it, in ever deeper
stretches.  What it has read of a vector bounds the vector's score from both sides:
unread components lie between the last one read and the list's other end.  Once
few vectors can still reach the best lower bounds, their scores are completed.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickfit.llm.batches import one_of_each
from clickfit.session import ship_package, table_path

#: Steps of a component's whole numbers.
STEPS = 256

#: Vectors and queries that meet in one block, about.
BLOCK_VECTORS, BLOCK_QUERIES = 4096, 1024

#: Shares of the lists after which scores are bounded, and the share of a block whose scores are then completed.
DEPTHS, FEW = (0.5, 0.75), 0.05

#: Components from this size on would make sums that 64 bits can't hold.
LARGEST = 1 << 18

FOUND = "query_id long, vec_id long, score long"


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows (``id``, ``v``) that take part, ``v`` in whole steps; rows that agree in both are one."""
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    rows = rows.where(F.col("id").isNotNull() & (F.size("v") > 0) & F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < LARGEST)))
    rows = rows.withColumn("v", F.transform("v", lambda x: F.floor(STEPS * x).cast("long")))
    return one_of_each(rows.withColumn("row", F.xxhash64("id", "v")), "row")


def exact(x: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Both sides in a type whose inner products are exact: doubles (much faster) where these hold all sums."""
    largest = float(np.abs(x).max(initial=0)) * float(np.abs(q).max(initial=0)) * x.shape[1]
    return (x.astype(float), q.astype(float)) if largest < 1 << 50 else (x, q)


def search_block(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, q: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """The ``k`` ids with the largest inner products for each query: ``(query, id, score)``; a query never finds its own id."""
    order = np.argsort(ids, kind="stable")
    ids = ids[order]
    x, q = exact(x[order], q)
    n = len(ids)
    heads = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))  # of each id
    values = np.sort(x, axis=0)[::-1]  # every component's list, largest first
    place = np.empty(x.shape, np.int64)
    np.put_along_axis(place, np.argsort(-x, axis=0, kind="stable"), np.arange(n)[:, None], axis=0)
    asking = np.hstack([np.maximum(q, 0), np.minimum(q, 0)])  # the first half reads from the top, the other from the bottom
    own = query_ids[:, None] == ids[None, :]
    worst = np.concatenate([values[-1], values[0]])
    alive = ~own
    for share in DEPTHS:
        depth = math.ceil(share * n)
        read = np.hstack([place < depth, place >= n - depth])
        last = np.concatenate([values[depth - 1], values[n - depth]])
        both = np.hstack([x, x])
        upper = asking @ ((both - last) * read).T + (asking @ last)[:, None]
        lower = asking @ ((both - worst) * read).T + (asking @ worst)[:, None]
        lower = np.where(own, -np.inf, lower.astype(float))
        lower = np.maximum.reduceat(lower, heads, axis=1) if len(heads) < n else lower
        if lower.shape[1] > k:
            alive &= upper >= np.partition(lower, -k, axis=1)[:, -k][:, None]
        if alive.mean() <= FEW:
            break
    if alive.mean() <= FEW:
        who, what = np.nonzero(alive)
        scores = np.concatenate([np.einsum("ij,ij->i", q[who[a : a + 65536]], x[what[a : a + 65536]]) for a in range(0, len(who), 65536)] or [np.zeros(0)])
    else:  # the lists have to be read to their ends
        who, what = np.nonzero(alive)
        scores = (q @ x.T)[who, what]
    out, edges = [], np.searchsorted(who, np.arange(len(query_ids) + 1))
    for i, query in enumerate(query_ids.tolist()):
        mine, score = ids[what[edges[i] : edges[i + 1]]], scores[edges[i] : edges[i + 1]]
        ranked = np.lexsort((mine, -score))
        first = np.sort(np.unique(mine[ranked], return_index=True)[1])[:k]  # each id once, with its best score
        out += [(query, int(mine[j]), int(score[j])) for j in ranked[first]]
    return out


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner products for each row of ``queries``: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Ties go to the smaller id; a query never finds its own id.  Null ids, null or
    empty vectors and those with a null, non-finite or very large component take no part;
    vectors are compared with queries of their own length.  A repeated id is found
    once, with its best score.
    """
    ship_package(vectors.sparkSession)
    rows, asked = whole_vectors(vectors, id_col, vector_col), whole_vectors(queries, id_col, vector_col)
    parts = max(1, math.ceil(rows.count() / BLOCK_VECTORS))
    query_parts = max(1, math.ceil(asked.count() / BLOCK_QUERIES))
    part = lambda n, seed: F.pmod(F.xxhash64("row", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = rows.withColumn("part", part(parts, 1)).withColumn("query_part", every(query_parts)).withColumn("size", F.size("v"))
    right = asked.withColumn("query_part", part(query_parts, 2)).withColumn("part", every(parts)).withColumn("size", F.size("v"))

    def search(block: pa.Table, asking: pa.Table) -> pa.Table:
        found = []
        if block.num_rows and asking.num_rows:
            sides = [(t["id"].to_numpy(), np.asarray(t["v"].combine_chunks().flatten()).reshape(t.num_rows, -1)) for t in (block, asking)]
            found = search_block(*sides[0], *sides[1], k)
        columns = list(zip(*found, strict=True)) or [[], [], []]
        return pa.table({name: pa.array(c, pa.int64()) for name, c in zip(("query_id", "vec_id", "score"), columns, strict=True)})

    keys = ("part", "query_part", "size")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, FOUND)
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def largest_embedding_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five embeddings with the largest inner products for every fiftieth one, among all."""
    vectors = spark.read.parquet(table_path(base_dir, "embeddings"))
    return largest_products(vectors, vectors.where("vec_id % 50 = 0"))
