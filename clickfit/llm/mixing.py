"""Mixing sources of documents to target weights, in whole documents.

Every document gets a random key from its id.  Each source is ordered by key;
prefix sums of the word counts tell up to which key its documents fill its
budget, and a budget above the source's size repeats the source in epochs.  The
sums run over ranges of keys first and over single documents only in the range
where the budget ends, so a source of any size is never ordered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickfit.llm.batches import documents, numbered
from clickfit.session import ensure_checkpoint_dir

#: Weights of the sources in the order of their names, repeated as often as needed.
WEIGHTS = (5, 2, 1)

#: Words of the mix as a multiple of all words, and the most epochs of one source.
TOTAL_SHARE, MOST_EPOCHS = 1.5, 2

#: Keys have 63 bits; their first 12 name one of 4,096 ranges.
RANGE_SHIFT = 51

#: Cuts of up to so many sources are sent to every executor (some 10 MB).
MOST_BROADCAST = 100_000


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def random_key(doc_id: Column, text: Column) -> Column:
    """A key of 63 bits that depends on the row alone."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, text), 1)


def source_targets(sizes: DataFrame) -> DataFrame:
    """Add each source's ``target`` to rows (``source``, ``source_size``), one for each source.

    Weights share :data:`TOTAL_SHARE` of all words.  No source gets more than
    :data:`MOST_EPOCHS` times its size; what it leaves goes to the others by
    weight.  In the order of size by weight, the capped sources come first.  The
    words that each unit of weight gets rise with every source that is rightly
    capped and fall with every one that is not, so their largest value is right.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), ((F.row_number().over(by_name) - 1) % len(WEIGHTS) + 1).cast("int"))
    ranked = sizes.withColumn("weight", weight).withColumn("cap", F.lit(float(MOST_EPOCHS)) * F.col("source_size"))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "weight", F.col("source").asc_nulls_last())
    before, after = by_cap.rowsBetween(Window.unboundedPreceding, -1), by_cap.rowsBetween(0, Window.unboundedFollowing)
    left = TOTAL_SHARE * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = ranked.withColumn("level", left / F.sum("weight").over(after))
    found = F.max("level").over(everything)
    return level.select("source", "source_size", F.least("cap", F.coalesce(found, F.lit(0.0)) * F.col("weight")).alias("target"))


def source_cuts(rows: DataFrame) -> DataFrame:
    """For each source its size, target, full ``epochs`` and the ``last_key`` of the epoch that is cut.

    ``rows`` has ``source``, ``size`` and ``key`` for each document.
    """
    rows = rows.withColumn("range", F.shiftright("key", RANGE_SHIFT))
    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("words"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = targets.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    so_far = Window.partitionBy("source").orderBy("range")
    sums = ranges.withColumn("through", F.sum("words").over(so_far))
    b = budgets.select(F.col("source").alias("name"), "source_size", "target", "epochs", "rest")
    cut = (
        sums.join(b, F.col("source").eqNullSafe(F.col("name")))
        .where((F.col("through") > F.col("rest")) & (F.col("through") - F.col("words") <= F.col("rest")))
        .select("name", F.col("range").alias("cut_range"), (F.col("through") - F.col("words")).alias("before"), F.col("rest").alias("budget"))
    )
    inside = rows.join(cut, F.col("source").eqNullSafe(F.col("name")) & (F.col("range") == F.col("cut_range")))
    through = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("key"))
    nearer = 2 * F.col("through") - F.col("size") <= 2 * F.col("budget")  # taking the document comes nearer to the budget
    last = inside.withColumn("through", through).groupBy(F.col("source").alias("cut_source"), "cut_range").agg(F.max(F.when(nearer, F.col("key"))).alias("last"))
    below = F.shiftleft(F.col("cut_range"), RANGE_SHIFT) - 1
    last = last.select("cut_source", F.coalesce("last", below).alias("last_key"))
    return budgets.join(last, F.col("source").eqNullSafe(F.col("cut_source")), "left").select(
        F.col("source").alias("cut_source"), "source_size", "target", "epochs", F.coalesce("last_key", F.lit(-1)).alias("last_key")
    )


def with_own_keys(rows: DataFrame) -> DataFrame:
    """``rows`` with a ``key`` of its own for each of several rows that share one.

    Copies are numbered and the number goes into the key, so the keys are the same
    in every run.  They are counted within partitions first, so a row may repeat
    without limit.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    repeated = rows.groupBy("key").count().where("count > 1").select("key").checkpoint()
    if repeated.isEmpty():
        return rows
    placed = rows.withColumn("_part", F.spark_partition_id()).withColumn("_place", F.monotonically_increasing_id())
    several = placed.join(repeated, "key", "left_semi").checkpoint()
    before = F.sum("_n").over(Window.partitionBy("key").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    first = several.groupBy("key", "_part").agg(F.count("*").alias("_n")).select("key", "_part", F.coalesce(before, F.lit(0)).alias("_first"))
    number = F.col("_first") + F.row_number().over(Window.partitionBy("key", "_part").orderBy("_place"))
    own = several.join(first, ["key", "_part"]).withColumn("key", F.shiftrightunsigned(F.xxhash64("key", number), 1))
    return rows.join(repeated, "key", "left_anti").select(*rows.columns).union(own.select(*rows.columns))


def with_cuts(rows: DataFrame, cuts: DataFrame, source: str) -> DataFrame:
    """``rows`` joined with their sources' cuts; they stay where they are unless there are very many sources."""
    cuts = cuts.checkpoint()
    cuts = F.broadcast(cuts) if cuts.count() <= MOST_BROADCAST else cuts
    return rows.join(cuts, rows[source].eqNullSafe(F.col("cut_source")))


def copies(key: Column) -> Column:
    """How often the mix takes the document with ``key``, given its source's cut."""
    return F.col("epochs") + (key <= F.col("last_key")).cast("long")


def keyed_sizes(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """Id, ``source``, ``size`` in words and ``key`` of every document."""
    key = random_key(F.col(id_col), F.col(text_col))
    rows = docs.select(F.col(id_col), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), key.alias("key"))
    return with_own_keys(rows.checkpoint())  # texts are read once; these rows are small


def mix_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """For every document its size in words, its source's size and target, and the words taken.

    The same rows give the same mix in every run.  Null texts have size 0; a null
    source is a source of its own, after all others.  A source without words has
    target 0.  Each of several equal rows is taken or left by itself.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = keyed_sizes(docs, id_col, text_col, source_col)
    return with_cuts(rows, source_cuts(rows), "source").select(
        id_col, "source", "size", "source_size", "target", copies(F.col("key")).alias("copies"), (F.col("size") * copies(F.col("key"))).alias("taken")
    )


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: ``docs``, columns as they were, each row as often as :func:`mix_plan` says."""
    ensure_checkpoint_dir(docs.sparkSession)
    cuts = source_cuts(keyed_sizes(docs, id_col, text_col, source_col))
    own, text, source = (f"c{docs.columns.index(c)}" for c in (id_col, text_col, source_col))
    rows = numbered(docs)
    joined = with_cuts(with_own_keys(rows.withColumn("key", random_key(F.col(own), F.col(text)))), cuts, source)
    taken = joined.select(*rows.columns, F.explode(F.array_repeat(F.lit(0), copies(F.col("key")).cast("int"))))
    return taken.select(*rows.columns).toDF(*docs.columns)


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    return mix_plan(documents(spark, base_dir)).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
