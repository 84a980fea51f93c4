"""Fixed schemas and readers for the stored tables of a click-model project.

* ``svm_lines`` / ``holdout_lines``: LibSVM text lines (see :mod:`.lines`);
* ``targets (row_id, label)`` and ``sparse_rows (row_id, indices, vals)``:
  examples already split into a keyed label table and a keyed matrix;
* ``fit_runs``: training run settings;
* ``model_weights``: stored models with their optimizer state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clickfit.operators.model import MODEL_WEIGHTS_SCHEMA
from clickfit.session import table_path
from clickfit.sources.lines import LINE_SCHEMA

TARGETS_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType(), True),
    T.StructField("label", T.DoubleType(), True),
])

SPARSE_ROWS_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType(), True),
    T.StructField("indices", T.ArrayType(T.IntegerType(), True), True),
    T.StructField("vals", T.ArrayType(T.DoubleType(), True), True),
])

FIT_RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType(), True),
    T.StructField("optimizer", T.StringType(), True),
    T.StructField("penalty", T.StringType(), True),
    T.StructField("learning_rate", T.DoubleType(), True),
    T.StructField("l2", T.DoubleType(), True),
    T.StructField("batch_size", T.IntegerType(), True),
    T.StructField("init_bias", T.DoubleType(), True),
    T.StructField("beta1", T.DoubleType(), True),
    T.StructField("beta2", T.DoubleType(), True),
    T.StructField("epsilon", T.DoubleType(), True),
    T.StructField("steps", T.IntegerType(), True),
    T.StructField("seed", T.LongType(), True),
    T.StructField("note", T.StringType(), True),
])

SCHEMAS = {
    "svm_lines": LINE_SCHEMA,
    "holdout_lines": LINE_SCHEMA,
    "targets": TARGETS_SCHEMA,
    "sparse_rows": SPARSE_ROWS_SCHEMA,
    "fit_runs": FIT_RUNS_SCHEMA,
    "model_weights": MODEL_WEIGHTS_SCHEMA,
}


# Tables whose rows carry the parsing and scoring work.
ROW_TABLES = ("svm_lines", "holdout_lines", "sparse_rows")


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its fixed schema.

    A table stored in fewer splits than there are task slots (one small
    file, say) is spread over the slots first, so parsing and scoring use
    every core; a large table already has more splits and is read as is.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
    return spread(df) if name in ROW_TABLES else df


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the task slots when it has fewer partitions than slots."""
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df
