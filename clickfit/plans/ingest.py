"""Loading jobs over stored line and keyed tables.

Each public function takes a session and the folder holding the tables
and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfit.operators import keyed, ordinals, shape
from clickfit.session import ensure_checkpoint_dir, job_log, new_work_dir
from clickfit.sources import lines as L
from clickfit.sources.tables import read
from clickfit.sources.text import read_libsvm_text

log = job_log("clickfit.ingest")

# Total order of line records for numbering: file (UTF-8 bytes), line, id.
FILE_ORDER = ["file_name", "line_no", "line_id"]


def training_examples(spark: SparkSession, base_dir: str, table: str = "svm_lines",
                      extra: tuple[str, ...] = ()) -> DataFrame:
    """The valid examples of a line table, one per ``line_id``."""
    return L.libsvm_examples(read(spark, base_dir, table), extra)


def libsvm_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid training lines as ``row_id, label, indices, vals``; blank lines skipped."""
    return training_examples(spark, base_dir)


def libsvm_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that are neither blank nor valid, with file, line number, text and reason."""
    return L.quarantine(read(spark, base_dir, "svm_lines"))


def validation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file: records, distinct lines, blank, valid, invalid lines and redeliveries."""
    return L.validation_report(read(spark, base_dir, "svm_lines"))


def parsed_once(lines: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The distinct parsed lines, checkpointed: everything that is made from them shares one parse."""
    ensure_checkpoint_dir(lines.sparkSession)
    return L.distinct_parsed(lines, extra).checkpoint()


def numbered_keys(parsed: DataFrame) -> DataFrame:
    """``(line_id, row_id, label)``: valid ones of the distinct parsed lines, numbered 0..n-1 in file order.

    Only these columns are sorted and checkpointed; the arrays stay out of it.
    """
    valid = L.examples_from_parsed(parsed, ("file_name", "line_no"))
    order = valid.select(F.col("row_id").alias("line_id"), "file_name", "line_no", "label")
    return ordinals.number_rows(order, FILE_ORDER, "row_id").select("line_id", "row_id", "label")


def row_ordinals(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(line_id, row_id)``: valid lines numbered in file order without gaps."""
    return numbered_keys(L.distinct_parsed(read(spark, base_dir, "svm_lines"))).select("line_id", "row_id")


def keyed_tables(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A label table and a matrix table sharing the gap-free ``row_id``.

    Numbers and labels come from one small checkpointed table.  The arrays are moved
    once, by ``line_id``, to drop redelivered copies; the numbers join them there.
    """
    return keyed_from_parsed(parsed_once(lines))


def keyed_from_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The tables of :func:`keyed_tables` from what :func:`parsed_once` returned."""
    keys = numbered_keys(parsed)
    arrays = L.examples_from_parsed(parsed).select(F.col("row_id").alias("line_id"), "indices", "vals")
    matrix = arrays.join(keys.select("line_id", "row_id"), "line_id").select("row_id", "indices", "vals")
    return keys.select("row_id", "label"), matrix


def libsvm_keyed_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the keyed label and matrix tables, and show them as their join on ``row_id``.

    Both are Parquet folders, ``labels`` and ``matrix``, in a new folder under
    the session's checkpoint folder.
    """
    folder = new_work_dir(spark, "keyed")
    for name, table in zip(("labels", "matrix"), keyed_tables(read(spark, base_dir, "svm_lines")), strict=True):
        table.write.parquet(f"{folder}/{name}")
    labels, matrix = (spark.read.parquet(f"{folder}/{name}") for name in ("labels", "matrix"))
    return labels.join(matrix, "row_id", "inner").select("row_id", "label", "indices", "vals")


def dataset_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(n_rows, max_index)`` of the valid examples; fails clearly when there are none."""
    return shape.shape(training_examples(spark, base_dir))


def sparse_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(row_id, feature, x)``: one row per stored entry of the valid examples."""
    return shape.entries(training_examples(spark, base_dir))


def feature_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feature: stored entries, examples holding it and value sum."""
    return shape.feature_counts(training_examples(spark, base_dir))


def keyed_examples(spark: SparkSession, base_dir: str, report: bool = False) -> DataFrame:
    """Usable keyed rows: labels and matrix rows joined on ``row_id``.

    With ``report`` the counts of unusable target ids, unusable matrix
    rows and unmatched ids are computed and logged first.
    """
    targets, sparse = read(spark, base_dir, "targets"), read(spark, base_dir, "sparse_rows")
    if report:
        counts = keyed.keyed_report(targets, sparse).first().asDict()
        log.info("keyed tables in %s: %s", base_dir, counts)
    return keyed.keyed_examples(targets, sparse)


def keyed_examples_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed rows, after logging what was left out and why."""
    return keyed_examples(spark, base_dir, report=True)


def keyed_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of unusable target ids, unusable matrix rows and unmatched ids."""
    return keyed.keyed_report(read(spark, base_dir, "targets"), read(spark, base_dir, "sparse_rows"))


def keyed_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(n_rows, max_index)`` over the usable keyed rows (a true count)."""
    return shape.shape(keyed_examples(spark, base_dir), fail_when_empty=False)


def copartitioned_tables(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Usable labels and matrix rows, each hash-laid-out by ``row_id`` and cached."""
    targets, sparse = read(spark, base_dir, "targets"), read(spark, base_dir, "sparse_rows")
    parts = keyed.parts_for(sparse)
    return keyed.copartition(keyed.usable_targets(targets), parts), keyed.copartition(keyed.usable_matrix(sparse), parts)


def copartitioned_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed rows from label and matrix tables laid out by ``row_id`` in 512 parts, or more for a large matrix.

    Later joins of the two cached tables on ``row_id`` add no exchange
    and no sort.
    """
    labels, matrix = copartitioned_tables(spark, base_dir)
    return keyed.join_laid_out(labels, matrix).select("row_id", "label", "indices", "vals")


def libsvm_text_examples(spark: SparkSession, path: str) -> DataFrame:
    """Examples straight from LibSVM text files (``.bz2`` and ``.gz`` included)."""
    return L.examples_from_parsed(L.parse_lines(read_libsvm_text(spark, path)))
