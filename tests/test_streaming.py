import datetime
import os

from clickfit.plans.ingest import libsvm_keyed_tables
from clickfit.plans.jobs import config_from_run


def test_only_a_missing_penalty_means_occurrence():
    run = {"optimizer": "gd", "learning_rate": 0.1, "l2": 0.1, "steps": 2}
    assert config_from_run(run | {"penalty": None}).penalty == "occurrence"
    assert config_from_run(run | {"penalty": ""}) is None


def test_keyed_tables_are_written(spark, data_dir):
    before = libsvm_keyed_tables(spark, f"{data_dir}/sf0.001")
    assert before.count() == before.select("row_id").distinct().count() > 0
    assert {os.path.basename(os.path.dirname(f)) for f in before.inputFiles()} == {"labels", "matrix"}
