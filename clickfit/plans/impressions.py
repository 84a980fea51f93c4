"""From a raw event log to labelled training lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfit.operators.ordinals import number_rows
from clickfit.session import ensure_checkpoint_dir, job_log, new_work_dir, table_path

log = job_log("clickfit.impressions")

#: Hours after a view in which a click counts for it.
WINDOW_HOURS = 24

#: Impressions that a feature needs.
LEAST_IMPRESSIONS = 5

#: Feature names sent to every executor, at most; more are joined.
MOST_BROADCAST = 1_000_000


def labelled_impressions(events: DataFrame) -> DataFrame:
    """``(event_id, label, names)``: each view with a time and a user whose label is settled, and its feature names.

    ``events`` has ``event_id, ts, user_id, event_type, props``.  Rows equal in every
    column are one event.  A view is labelled 1 if its user clicks within
    :data:`WINDOW_HOURS`, both ends included; views nearer to the end of the log are
    left out.  A user's first and last click of each day decide that, so no view is
    paired with single clicks.
    """
    events = events.distinct()
    window = F.expr(f"INTERVAL {WINDOW_HOURS} HOURS")
    end = events.agg(F.max("ts").alias("ts")).first().ts
    known = events.where("ts IS NOT NULL AND user_id IS NOT NULL").withColumn("day", F.to_date("ts"))
    clicks = known.where("event_type = 'click'").groupBy("user_id", "day").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    views = known.where("event_type = 'view'").where(F.col("ts") + window <= F.lit(end).cast(events.schema["ts"].dataType))
    today = clicks.select("user_id", "day", "last")
    tomorrow = clicks.select("user_id", F.date_sub("day", 1).alias("day"), "first")
    joined = views.join(today, ["user_id", "day"], "left").join(tomorrow, ["user_id", "day"], "left")
    clicked = F.coalesce(F.col("last") >= F.col("ts"), F.lit(False)) | F.coalesce(F.col("first") <= F.col("ts") + window, F.lit(False))
    k = F.when(F.ltrim("props").startswith("{"), F.from_json("props", "k BIGINT")["k"])
    name = lambda key, value: F.concat(F.lit(f"{key}="), value.cast("string"))
    names = F.array_compact(F.array(name("user", F.col("user_id")), name("hour", F.hour("ts")), name("k", k)))
    return joined.select("event_id", clicked.cast("int").alias("label"), names.alias("names"))


def feature_names(impressions: DataFrame, least: int = LEAST_IMPRESSIONS) -> DataFrame:
    """``(name, feature)``: names of at least ``least`` impressions, numbered from 1, the most frequent first."""
    counts = impressions.select(F.explode("names").alias("name")).groupBy("name").agg((-F.count(F.lit(1))).alias("order")).where(F.col("order") <= -least)
    return number_rows(counts, ["order", "name"], "place").select("name", (F.col("place") + 1).cast("int").alias("feature"))


def training_lines(impressions: DataFrame, names: DataFrame) -> DataFrame:
    """``(event_id, line)``: each impression as LibSVM text with the value 1 for each of its features."""
    rows = impressions.withColumn("key", F.monotonically_increasing_id())
    names = F.broadcast(names) if names.count() <= MOST_BROADCAST else names
    found = rows.select("key", F.explode("names").alias("name")).join(names, "name").groupBy("key").agg(F.sort_array(F.collect_list("feature")).alias("found"))
    entries = F.transform(F.coalesce("found", F.array().cast("array<int>")), lambda i: F.concat(i.cast("string"), F.lit(":1")))
    return rows.join(found, "key", "left").select("event_id", F.array_join(F.concat(F.array(F.col("label").cast("string")), entries), " ").alias("line"))


def export_impressions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(event_id, line)`` of every settled view in the event log.

    The lines are written as text files (``lines``) that the training jobs load, and the
    feature names as a table (``features``), in a new folder under the session's
    checkpoint folder.
    """
    ensure_checkpoint_dir(spark)
    folder = new_work_dir(spark, "impressions")
    impressions = labelled_impressions(spark.read.parquet(table_path(base_dir, "events"))).checkpoint()
    feature_names(impressions).write.parquet(f"{folder}/features")
    lines = training_lines(impressions, spark.read.parquet(f"{folder}/features")).checkpoint()
    lines.select("line").write.text(f"{folder}/lines")
    log.info("%d impressions with their features in %s", lines.count(), folder)
    return lines
