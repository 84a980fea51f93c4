"""Plan checks: layouts that must not shuffle, and no Python in SQL-only paths."""

from pyspark.sql import functions as F

from clickfit.operators.keyed import copartition
from clickfit.sources.lines import libsvm_examples
from tests.conftest import make_lines


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_laid_out_tables_join_without_a_new_exchange(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        labels = spark.range(1000).select(F.col("id").alias("row_id"), (F.col("id") % 2).cast("double").alias("label"))
        matrix = spark.range(1000).select(F.col("id").alias("row_id"), F.array(F.lit(1)).alias("indices"))
        plain = labels.join(matrix, "row_id")
        laid_l, laid_m = copartition(labels, 16), copartition(matrix, 16)
        laid = laid_l.join(laid_m, "row_id")
        # Each cached table holds its own one-time exchange; the join adds none.
        assert plan_text(plain).count("Exchange hashpartitioning") == 2
        top = plan_text(laid).split("InMemoryRelation")[0]
        assert "Exchange" not in top
        assert laid.count() == 1000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_parsing_is_pure_jvm_and_filters_above_the_dedup(spark):
    ex = libsvm_examples(make_lines(spark, ["1 1:1", "0 2:1"]))
    text = plan_text(ex)
    assert "Python" not in text and "ArrowEval" not in text
    assert "LambdaFunction" not in text and "lambdafunction" not in text
    # The parse appears once: one regexp_extract_all for indices, one for values.
    assert text.count("regexp_extract_all") == 2


def test_laid_out_keyed_join_reads_the_cached_layouts(spark):
    from clickfit.operators.keyed import join_laid_out

    labels = copartition(spark.range(300).select(F.col("id").alias("row_id"), F.lit(1.0).alias("label")), 16)
    matrix = copartition(spark.range(300).select(F.col("id").alias("row_id"), F.array(F.lit(1)).alias("indices")), 16)
    joined = join_laid_out(labels, matrix)
    assert joined.count() == 300
    top = plan_text(joined).split("InMemoryRelation")[0]
    assert "SortMergeJoin" in top
    assert "Exchange" not in top and "Broadcast" not in top and "Sort [" not in top


def test_gradient_pass_has_one_shuffle_of_partial_sums(spark, golden):
    import numpy as np

    from clickfit.operators.gradients import gradient_partials
    from clickfit.operators.model import WeightVector

    wv = WeightVector(np.array([1, 2, 3, 4]), np.zeros(4), 0.0)
    partials = gradient_partials(golden, wv, 0.1)
    partials.collect()
    top = plan_text(partials).split("InMemoryRelation")[0]
    assert top.count("Exchange hashpartitioning(feature") == 1
    assert "MapInArrow" in top and "Broadcast" not in top


def test_parts_of_a_layout_grow_with_the_table(spark, tmp_path):
    from clickfit.operators.keyed import LEAST_PARTS, join_laid_out, parts_for

    rows = spark.range(20_000).select(F.col("id").alias("row_id"), F.rand(1).alias("label"))
    assert parts_for(rows) == LEAST_PARTS
    rows.coalesce(1).write.parquet(str(tmp_path / "large"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        large = spark.read.parquet(str(tmp_path / "large"))
        parts = parts_for(large)
        assert parts > LEAST_PARTS
        left, right = copartition(large, parts), copartition(large.select("row_id"), parts)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    joined = join_laid_out(left, right)
    assert joined.rdd.getNumPartitions() == parts
    assert "Exchange" not in plan_text(joined).split("InMemoryRelation")[0]
    left.unpersist(), right.unpersist()


def test_gradient_terms_do_not_join_a_model_that_fits(spark, golden):
    from clickfit.operators.gradients import gradient_terms
    from clickfit.operators.model import LIMIT_SETTING

    weights = spark.createDataFrame([(-1, 0.2), (1, 0.5), (3, 0.1)], "feature int, weight double")
    terms = gradient_terms(golden, weights, 0.1, 5)
    assert "Join" not in plan_text(terms)
    spark.conf.set(LIMIT_SETTING, "1")
    try:
        joined = gradient_terms(golden, weights, 0.1, 5)
        assert "Join" in plan_text(joined)
        rounded = lambda df: sorted((r.row_id, r.feature, round(r.term, 12)) for r in df.collect())
        assert rounded(terms) == rounded(joined)
    finally:
        spark.conf.unset(LIMIT_SETTING)
