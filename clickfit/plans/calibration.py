"""How well a stored model's probabilities match real click rates, and mending them."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfit.functions.loss import probability
from clickfit.operators import isotonic, scoring
from clickfit.operators.ordinals import number_rows
from clickfit.plans.ingest import training_examples
from clickfit.plans.jobs import training_rows
from clickfit.plans.scoring import stored_weights
from clickfit.session import job_log, new_work_dir, ship_package
from clickfit.sources.tables import read

log = job_log("clickfit.calibration")


def _margins(examples: DataFrame, model, keep: list[str]) -> DataFrame:
    """Margins to 9 decimals, so that equal examples have equal ones however they were summed."""
    return scoring.score(examples, model, keep).withColumn("margin", F.round("margin", 9))


def calibrate_model_job(spark: SparkSession, base_dir: str, run_id: int = 106) -> DataFrame:
    """Learn from the training lines how margins map to click rates; apply that to the held-out lines.

    The map never falls.  It is written as the table ``calibration`` (``place``,
    ``score``, ``rate``), and invalid lines of both tables beside it, in a new folder
    under the session's checkpoint folder.  Returns ``(row_id, probability, calibrated)``.
    """
    work_dir, model = new_work_dir(spark, "job-calibration"), scoring.broadcastable(stored_weights(spark, base_dir, run_id))
    with training_rows(read(spark, base_dir, "svm_lines"), f"{work_dir}/quarantine") as rows:
        if rows.isEmpty():
            raise ValueError("no valid example: there is nothing to calibrate with")
        isotonic.fit_isotonic(_margins(rows, model, ["label"]), "margin", "label").write.parquet(f"{work_dir}/calibration")
    corners = spark.read.parquet(f"{work_dir}/calibration")
    log.info("calibration of run %s: %d corners in %s", run_id, corners.count(), f"{work_dir}/calibration")
    with training_rows(read(spark, base_dir, "holdout_lines"), f"{work_dir}/holdout-quarantine") as held:
        scored = _margins(held, model, ["row_id"]).withColumn("probability", probability("margin"))
    return isotonic.apply_isotonic(scored, corners, "margin", "calibrated").select("row_id", "probability", "calibrated")


#: Held-out examples that a feature needs, and the expected share of false alarms.
LEAST_EXAMPLES, FALSE_ALARMS = 100, 0.05


def flag_features(examples: DataFrame, model, least: int = LEAST_EXAMPLES, false_alarms: float = FALSE_ALARMS) -> DataFrame:
    """Features whose clicks differ from the model's expectation by more than chance.

    One row for each feature of at least ``least`` examples: ``feature``, ``n_rows``,
    ``clicks``, ``expected``, ``z`` (their difference in standard deviations) and
    ``flagged``.  Flags follow the Benjamini-Hochberg rule: ``false_alarms`` bounds the
    expected share of features among them that are fine.
    """
    ship_package(examples.sparkSession)
    scored = scoring.score(examples, model, ["label", "indices"]).withColumn("p", probability("margin"))
    each = scored.select("label", "p", F.explode(F.array_distinct("indices")).alias("feature"))
    sums = each.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("label").cast("long").alias("clicks"),
        F.sum("p").alias("expected"), F.sum(F.col("p") * (1 - F.col("p"))).alias("variance"),
    ).where(F.col("n_rows") >= least)
    gap = F.col("clicks") - F.col("expected")
    sums = sums.withColumn("z", F.when(F.col("variance") > 0, gap / F.sqrt(F.greatest("variance", F.lit(1e-300)))).when(gap == 0, 0.0).otherwise(F.signum(gap) * math.inf))

    def tails(stream):
        for batch in stream:
            t = [math.erfc(abs(z) / math.sqrt(2)) for z in batch.column("z").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.array(t, float))], names=[*batch.schema.names, "tail"])

    columns = sums.drop("variance")
    tailed = columns.mapInArrow(tails, f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in columns.schema)}, tail double")
    ranked = number_rows(tailed, ["tail", "feature"], "place").checkpoint()
    flagged = ranked.where(F.col("tail") <= false_alarms * (F.col("place") + 1) / F.lit(max(ranked.count(), 1)))
    last = flagged.agg(F.max("place")).first()[0]
    return ranked.select("feature", "n_rows", "clicks", "expected", "z", (F.col("place") <= F.lit(-1 if last is None else last)).alias("flagged"))


def miscalibrated_features(spark: SparkSession, base_dir: str, run_id: int = 106) -> DataFrame:
    """Features on whose held-out examples a stored model expects too many or too few clicks."""
    return flag_features(training_examples(spark, base_dir, "holdout_lines"), stored_weights(spark, base_dir, run_id))
