"""Documents that share most of their word sequences: an exact Jaccard join.

Texts with the same words are one class and take part once.  MinHash values in
bands bring together texts that may be similar.  Pairs are then compared on more
and more MinHash values; a pair is dropped as soon as the posterior probability
that its similarity reaches the threshold is below a tolerance.  The similarity of
the pairs that are left is computed exactly.

A band that many texts share never becomes a list of pairs: texts are linked to
the first of their band, connected groups are cut into tiles, and pairs of tiles
are compared as matrices, which return counts and a few links for each text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickfit.llm.batches import documents, id_and_text, id_field, map_batches, numbered, one_of_each, range_hashes, text_bytes, word_edges, word_hashes
from clickfit.llm.components import components
from clickfit.session import ensure_checkpoint_dir

#: Words of a sequence, and the least share of common sequences.
WORDS, THRESHOLD = 5, 0.8

#: Bands of MinHash values: a pair at the threshold shares none of them once in 300,000 times.
BANDS, BAND_VALUES = 32, 5

#: Values compared in each step, and the posterior probability below which a pair is dropped.
STEP, TOLERANCE = 32, 1e-6

#: Texts in a tile of a group, about, and their bytes.
TILE, TILE_BYTES = 1024, 1 << 25

_RANDOM = np.random.Generator(np.random.PCG64(7))
FACTORS = _RANDOM.integers(0, 1 << 31, BANDS * BAND_VALUES, np.uint32) * np.uint32(2) + np.uint32(1)
OFFSETS = _RANDOM.integers(0, 1 << 32, BANDS * BAND_VALUES, np.uint32)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the word sequences of all texts, the place where each text's begin, and a hash of all its words.

    A text with fewer words than a sequence has one of all its words.
    """
    data, offsets = text_bytes(texts)
    starts, ends, edges = word_edges(data, offsets)
    words = word_hashes(data, starts, ends)
    counts = np.diff(edges)
    sizes = np.where(counts, np.maximum(counts - WORDS + 1, 1), 0)
    places = np.concatenate([[0], np.cumsum(sizes)])
    first = np.arange(places[-1]) + np.repeat(edges[:-1] - places[:-1], sizes)
    return range_hashes(words, first, np.minimum(first + WORDS, np.repeat(edges[1:], sizes))), places, range_hashes(words, edges[:-1], edges[1:])


def signatures(hashes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """MinHash values by text; zero for a text without words."""
    out = np.zeros((len(places) - 1, len(FACTORS)), np.uint32)
    full = np.flatnonzero(np.diff(places))
    if len(full):
        low = (hashes >> np.uint64(32)).astype(np.uint32)
        for i, (factor, offset) in enumerate(zip(FACTORS, OFFSETS, strict=True)):
            out[full, i] = np.minimum.reduceat(low * factor + offset, places[full])
    return out


def least_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> dict[int, int]:
    """For each number of compared values, the matches that a pair needs to stay.

    With an even prior, the similarity after m matches of n has the density of
    s^m (1 - s)^(n - m).
    """
    s = (np.arange(20_000) + 0.5) / 20_000
    out = {}
    for n in range(STEP, len(FACTORS) + 1, STEP):
        for m in range(n + 1):
            log = m * np.log(s) + (n - m) * np.log1p(-s)
            density = np.exp(log - log.max())
            if density[s >= threshold].sum() >= tolerance * density.sum():
                out[n] = m
                break
    return out


def similar_pairs(sets: list[np.ndarray], values: np.ndarray, needed: dict[int, int], split: int) -> np.ndarray:
    """Which pairs of texts are similar, as a matrix; rows below ``split`` against the others, or all if it is 0."""
    n = len(sets)
    rows, columns = (np.arange(split), np.arange(split, n)) if split else (np.arange(n), np.arange(n))
    alive = np.ones((len(rows), len(columns)), bool) if split else np.triu(np.ones((n, n), bool), 1)
    matches = np.zeros(alive.shape, np.int16)
    for done, least in needed.items():
        a = np.flatnonzero(alive.any(axis=1))
        b = np.flatnonzero(alive.any(axis=0))
        part = np.zeros((len(a), len(b)), np.int16)
        for i in range(done - STEP, done):
            part += values[rows[a], i][:, None] == values[columns[b], i][None, :]
        matches[np.ix_(a, b)] += part
        alive &= matches >= least
    a, b = np.flatnonzero(alive.any(axis=1)), np.flatnonzero(alive.any(axis=0))
    if not len(a):
        return alive
    common = np.zeros((len(a), len(b)), np.float32)
    left, right = [sets[i] for i in rows[a]], [sets[i] for i in columns[b]]
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    for at in range(0, len(shared), 4096):
        part = shared[at : at + 4096]
        common += _incidence(left, part) @ _incidence(right, part).T
    size_a, size_b = (np.array([len(x) for x in side]) for side in (left, right))
    alike = common >= THRESHOLD * (size_a[:, None] + size_b[None, :] - common) - 1e-6
    alive[np.ix_(a, b)] &= alike
    return alive


def _incidence(sets: list[np.ndarray], part: np.ndarray) -> np.ndarray:
    """Texts by sequences: 1 where a text has the sequence."""
    out = np.zeros((len(sets), len(part)), np.float32)
    for i, own in enumerate(sets):
        near = own[np.searchsorted(own, part[0]) : np.searchsorted(own, part[-1], "right")]
        place = np.searchsorted(part, near)
        out[i, place[part[place] == near]] = 1
    return out


def _row_key() -> Column:
    """What tells apart the texts of one id; repeated rows have the same."""
    return F.xxhash64("id", "text")


def _classes(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Classes of texts with equal words; ``first`` is the key of the row that stands for a class.

    One table has ``id``, ``first`` and ``copies`` (the ids in the class) for each text of
    each document, the other ``first`` and ``band`` for each class.
    """
    fields = [T.StructField(c, T.LongType()) for c in ("row", "words", "size")] + [T.StructField("bands", T.ArrayType(T.LongType()))]

    def kernel(batch: pa.RecordBatch) -> dict:
        hashes, places, words = shingles(batch.column(2))
        values = signatures(hashes, places).astype(np.uint64)
        edges = np.arange(0, BANDS * BAND_VALUES, BAND_VALUES)
        bands = np.stack([range_hashes(row, edges, edges + BAND_VALUES) for row in values]) + np.arange(BANDS, dtype=np.uint64)
        ends = pa.array(np.arange(len(bands) + 1, dtype=np.int32) * BANDS)
        bands = pa.ListArray.from_arrays(ends, pa.array(bands.ravel().view(np.int64)))
        return {"id": batch.column(0), "row": batch.column(1), "words": words.view(np.int64), "size": np.diff(places), "bands": bands}

    rows = texts.where("id IS NOT NULL").select("id", _row_key().alias("row"), "text")
    found = map_batches(rows, kernel, T.StructType([id_field(rows, "id"), *fields]), sliced_by=2).where("size > 0").checkpoint()
    first = found.groupBy("words", "size").agg(F.min(F.struct("id", "row")).alias("head"), F.countDistinct("id").alias("copies"))
    first = first.select("words", "size", F.col("head.row").alias("first"), "copies").checkpoint()
    classes = found.select("id", "words", "size").distinct().join(first, ["words", "size"]).select("id", "first", "copies")
    heads = found.join(first.select(F.col("first").alias("row")), "row", "left_semi").select(F.col("row").alias("first"), "bands")
    return classes.checkpoint(), heads.dropDuplicates(["first"]).select("first", F.explode("bands").alias("band"))


def _tiles(groups: DataFrame) -> DataFrame:
    """Every text (``first``, ``copies``, ``text``) with the pairs of tiles that it takes part in: ``root``, ``i``, ``j``, ``tile``.

    A tile has about :data:`TILE` texts or :data:`TILE_BYTES`, whichever comes first.
    """
    need = F.greatest(F.ceil(F.count("*") / TILE), F.ceil(F.sum(F.octet_length("text")) / TILE_BYTES))
    sizes = groups.groupBy("root").agg(need.cast("int").alias("tiles"))
    rows = groups.join(sizes, "root").withColumn("tile", F.pmod(F.xxhash64("first"), F.col("tiles")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    return rows.select("first", "copies", "root", F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j"), "tile", "text")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's group of similar ones: ``class_id``, ``n_links``, ``n_copies``.

    Two documents are linked if they share 0.8 or more of their sequences of five
    words.  ``class_id`` is the smallest id connected by links, ``n_links`` the
    number of documents linked to this one, ``n_copies`` how many of them have
    the same words.  Documents without words are linked to none.  A repeated id is
    one document, with several texts if these differ; its counts are those of the
    text that has most.  Rows without an id have a null class.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = id_and_text(docs, id_col, text_col).toDF("id", "text")
    classes, bands = _classes(texts)
    heads = bands.groupBy("band").agg(F.min("first").alias("b"), F.count("*").alias("n")).where("n > 1")
    groups = components(bands.join(heads, "band").select(F.col("first").alias("a"), "b")).withColumnRenamed("id", "first")
    members = groups.join(classes.select("first", "copies").distinct(), "first")
    grouped = texts.withColumn("first", _row_key()).join(members, "first").dropDuplicates(["first"]).checkpoint()
    placed = _tiles(grouped)
    needed = least_matches()

    def compare(table: pa.Table) -> pa.Table:
        table = table.take(pa.array(np.argsort(table["tile"].to_numpy(), kind="stable")))
        hashes, places, _ = shingles(table["text"].combine_chunks())
        tile, weight = table["tile"].to_numpy(), table["copies"].to_numpy()
        split = int(np.searchsorted(tile, tile[-1])) if table["i"][0].as_py() != table["j"][0].as_py() else 0
        n, links, head = len(tile), np.zeros(len(tile), np.int64), np.arange(len(tile))
        if split or tile[0] == table["j"][0].as_py() == table["i"][0].as_py():
            sets = [np.unique(hashes[a:b]) for a, b in zip(places[:-1], places[1:], strict=True)]
            alike = similar_pairs(sets, signatures(hashes, places), needed, split)
            full = np.zeros((n, n), bool)
            full[: alike.shape[0], n - alike.shape[1] :] = alike
            full |= full.T
            links = full @ weight
            while True:  # the smallest place that each text is connected with
                low = np.minimum(head, np.where(full, head[None, :], n).min(axis=1))
                if (low == head).all():
                    break
                head = low[low]
        ids = table["first"].combine_chunks()
        return pa.table({"first": ids, "head": ids.take(pa.array(head)), "links": pa.array(links, pa.int64())})

    found = placed.groupBy("root", "i", "j").applyInArrow(compare, "first long, head long, links long").where("links > 0").checkpoint()
    links = found.groupBy("first").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("first").alias("a"), F.col("head").alias("b"))).withColumnRenamed("id", "first")
    known = classes.join(links, "first", "left").join(roots, "first", "left").withColumn("root", F.coalesce("root", "first")).checkpoint()
    least = known.groupBy("root").agg(F.min("id").alias("class_id"))
    result = known.join(least, "root").groupBy("id").agg(
        F.min("class_id").alias("class_id"),
        F.max(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.max(F.col("copies") - 1).alias("n_copies"),
    )
    ids = docs.select(F.col(id_col).alias("own"))
    joined = ids.join(result, F.col("own") == F.col("id"), "left")
    return joined.select(F.col("own").alias(id_col), F.coalesce("class_id", "own").alias("class_id"), *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_copies")))


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs``, columns as they were, with one row of each group of similar ones: the one with the smallest id.

    Every row is judged by its own text, also if others have its id.  Rows without
    an id come after all others.  Rows that agree in id and text are one; apart
    from that, rows without words stay.
    """
    own, text = (f"c{docs.columns.index(c)}" for c in (id_col, text_col))
    rows = one_of_each(numbered(docs).withColumn("row", F.xxhash64(own, text)), "row")
    linked = similar_documents(rows, "row", text).where("n_links > 0")
    members = linked.join(rows.select("row", own), "row").checkpoint()
    first = members.groupBy("class_id").agg(F.min(F.struct(F.col(own).isNull().alias("last"), own, "row")).alias("first")).select("first.row")
    extra = members.select("row").join(first, "row", "left_anti")
    return rows.join(extra, "row", "left_anti").drop("row").toDF(*docs.columns)


def similar_stored_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return similar_documents(documents(spark, base_dir))
