"""LibSVM text files read into a line table.

``spark.read.text`` splits large files (bzip2 included) across tasks, and ends
lines at LF, CR or CR LF.  Each line gets its file, its line number in the file
and a number over all files, its id:

* within a split, a line's position is its ``monotonically_increasing_id``
  minus the smallest one of the split (a split's lines are contiguous in
  one partition);
* the lines before a split are counted on a table with one row per split, in the
  order of file names (as UTF-8 bytes) and places in the file.

Like ``zipWithIndex``, this counts in one pass and numbers in a second,
relying on the file scan giving the same splits and order both times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickfit.session import ensure_checkpoint_dir


def read_libsvm_text(spark: SparkSession, path: str) -> DataFrame:
    """A line table ``(line_id, file_name, line_no, value, landed_at)`` from text files.

    ``line_id`` runs from 0 without gaps.  A byte order mark at the start of a
    file is not part of its first line.
    """
    raw = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
    ).withColumn("_pos", F.monotonically_increasing_id())
    ensure_checkpoint_dir(spark)
    splits = raw.groupBy("file_name", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    ).checkpoint()
    # One row per split, so the window over all of them stays small.
    before = Window.orderBy("file_name", "_block").rowsBetween(Window.unboundedPreceding, -1)
    in_file = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_name", "_block", "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
        F.coalesce(F.sum("_n").over(in_file), F.lit(0)).alias("_in_file"),
    )
    place = F.col("_pos") - F.col("_first")
    return raw.join(offsets, ["file_name", "_block"]).select(
        (F.col("_before") + place).cast("bigint").alias("line_id"),
        "file_name",
        (F.col("_in_file") + place).cast("bigint").alias("line_no"),
        F.when(F.col("_in_file") + place == 0, F.regexp_replace("value", "^\ufeff", ""))
        .otherwise(F.col("value")).alias("value"),
        "landed_at",
    )
