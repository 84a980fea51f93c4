"""Drawing documents that look like a target collection, by importance resampling.

Words and word runs are hashed into buckets.  How much more common a bucket is in
the target than in the corpus gives its gain; the mean gain of a document's features
is its weight.  Gumbel noise from the id turns the weights into scores whose
highest values are a draw without replacement in proportion to the weights.

The drawn documents get exact ranks through parallel sorting by regular sampling:
sorted runs give samples at regular places, these give the borders of ranges, the
ranges in question are exchanged and sorted, and prefix sums of their counts tell
the rank at which each range begins.
"""

from __future__ import annotations

import math
import re
import zlib
from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickfit.llm.batches import documents, id_and_text, id_field, map_batches, slices
from clickfit.session import ensure_checkpoint_dir, ship_package, table_path

#: Buckets of hashed features, and the most words of a feature.
BUCKETS, LONGEST_RUN = 10_000, 1

#: Only documents with so many words can be drawn, and so many of a hundred are.
LEAST_WORDS, DRAWN_PERCENT = 20, 10

#: Seed of the noise.
SEED = 2024

#: Rows of a sorted range, about, and the samples that settle each border.
RANGE_ROWS, SAMPLES_PER_RANGE = 1 << 20, 32

#: Words of a lower-cased text: ASCII letters, digits and everything beyond ASCII.
find_words = re.compile(rb"[0-9a-z\x80-\xff]+").findall


def feature_buckets(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of every feature of all texts, and for each text the places of its first feature and first word (and the ends).

    Features are all runs of 1 to ``longest`` words, joined by one space.
    """
    features, ends, words = [], [0], [0]
    for text in texts.cast(pa.binary()).to_pylist():
        found = find_words(text.lower())
        features += found
        for n in range(2, longest + 1):
            features += [b" ".join(found[i : i + n]) for i in range(len(found) - n + 1)]
        ends.append(len(features))
        words.append(words[-1] + len(found))
    return np.fromiter(map(zlib.crc32, features), np.int64, len(features)) % buckets, np.array(ends), np.array(words)


def bucket_counts(texts: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """Number of features of all texts in each bucket; ``texts`` has one text column."""
    ship_package(texts.sparkSession)

    def count(stream):
        total = np.zeros(buckets, np.int64)
        for batch in stream:
            for piece in slices(batch, 0):
                total += np.bincount(feature_buckets(piece.column(0), longest, buckets)[0], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in the target and in the corpus, rounded down."""
    s, t, size = corpus.astype(float), target.astype(float), float(len(corpus))
    return np.floor(1000 * np.log((t + 1) * (s.sum() + size) / ((s + 1) * (t.sum() + size)))).astype(np.int64)


def weighted(docs: DataFrame, gains: np.ndarray, longest: int = LONGEST_RUN, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, ``n_words``, ``n_features`` and ``weight`` (the mean gain, rounded down; 0 without features) of every document."""
    long = [T.StructField(c, T.LongType()) for c in ("n_words", "n_features", "weight")]

    def kernel(batch: pa.RecordBatch) -> dict:
        found, ends, words = feature_buckets(batch.column(1), longest, len(gains))
        total = np.concatenate([[0], np.cumsum(gains[found])])[ends]
        n = np.diff(ends)
        return {id_col: batch.column(0), "n_words": np.diff(words), "n_features": n, "weight": np.diff(total) // np.maximum(n, 1)}

    return map_batches(id_and_text(docs, id_col, text_col), kernel, T.StructType([id_field(docs, id_col), *long]))


def noise(id_col: str, seed: int):
    """Thousandths of a Gumbel variable that depends on seed and id alone (a null id counts as empty), rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share))).cast("long")


def with_ranks(rows: DataFrame, score: str, id_col: str, most: int) -> DataFrame:
    """``rows`` with ``rank``: 1 to ``most`` by falling score, then rising id (null last); null for the others.

    Rows that agree in both have ranks of their own, in any order.
    """
    spark = rows.sparkSession
    ship_package(spark)
    order = [F.desc(score), F.col(id_col).asc_nulls_last()]
    runs = rows.sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    total = runs.count()
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(total / RANGE_ROWS))
    step = max(1, total // (ranges * SAMPLES_PER_RANGE))
    place = F.col("_at").bitwiseAND((1 << 33) - 1)  # within the run
    key = lambda s, i, at: (-s, i is None, i, at)
    samples = sorted(key(*r) for r in runs.where(place % step == 0).select(score, id_col, "_at").collect())
    borders = [samples[i * len(samples) // ranges] for i in range(1, ranges)] if samples else []

    def place_rows(stream):
        for batch in stream:
            columns = (batch.column(c).to_pylist() for c in (score, id_col, "_at"))
            found = [bisect_right(borders, key(*row)) for row in zip(*columns, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int32())], names=[*batch.schema.names, "_range"])

    placed = runs.mapInArrow(place_rows, T.StructType([*runs.schema.fields, T.StructField("_range", T.IntegerType())])).checkpoint()
    before, firsts = 0, []
    for row in placed.groupBy("_range").count().orderBy("_range").collect():
        if before < most:
            firsts.append((row._range, before))
        before += row["count"]
    first = F.broadcast(spark.createDataFrame(firsts, "_range int, _first long"))  # one row for each range
    number = F.col("_first") + F.row_number().over(Window.partitionBy("_range").orderBy(*order, "_at"))
    drawn = placed.join(first, "_range").withColumn("rank", number).withColumn("rank", F.when(F.col("rank") <= most, F.col("rank")))
    others = placed.where(F.col("_range") > (firsts[-1][0] if firsts else -1)).withColumn("rank", F.lit(None).cast("long"))
    names = [*rows.columns, "rank"]
    return drawn.select(*names).union(others.select(*names))


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, id_col: str = "doc_id", text_col: str = "text", target_col: str = "text",
             longest: int = LONGEST_RUN, buckets: int = BUCKETS, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Every document's ``n_features``, ``weight``, ``score`` and ``rank`` in the draw (null if not drawn).

    ``percent`` of the documents with ``least_words`` words or more are drawn, those
    with the highest scores; ties go to the smaller id.  Null texts count as empty
    and are never drawn.  Each of several equal rows is scored and drawn by itself.
    Without target texts all weights follow from the corpus alone.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    only_text = lambda df, c: df.select(F.coalesce(F.col(c).cast("string"), F.lit("")).alias("text"))
    gains = bucket_gains(*(bucket_counts(only_text(*x), longest, buckets) for x in ((docs, text_col), (target, target_col))))
    scored = weighted(docs, gains, longest, id_col, text_col).withColumn("score", F.col("weight") + noise(id_col, seed)).checkpoint()
    fit = scored.where(F.col("n_words") >= least_words)
    ranked = with_ranks(fit, "score", id_col, percent * fit.count() // 100)
    short = scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.union(short).select(id_col, "n_features", "weight", "score", "rank")


def resampled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to look like the benchmark's texts; all documents with their scores."""
    return resample(documents(spark, base_dir), spark.read.parquet(table_path(base_dir, "benchmark")))
