import datetime
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from clickfit.sources.lines import LINE_SCHEMA


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="clickfit-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("clickfit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{work}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (no default)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def make_lines(spark, texts, file_name="f.svm", copies=()):
    """A line table from texts; ``copies`` lists positions delivered twice."""
    ts = datetime.datetime(2026, 3, 2)
    rows = [(i, file_name, i, t, ts) for i, t in enumerate(texts)]
    rows += [rows[i] for i in copies]
    return spark.createDataFrame(rows, LINE_SCHEMA)


# Five examples with hand-computed values (weights w_0..w_4, bias 0.2).
GOLDEN_TEXT = ["1 1:1 3:2", "0 2:1 3:1", "1 1:1 4:0.5", "0 2:2 4:1", "1 3:1"]
GOLDEN_WEIGHTS = {-1: 0.2, 0: 0.0, 1: 0.5, 2: -0.25, 3: 0.1, 4: -1.0}


@pytest.fixture(scope="session")
def golden(spark):
    from clickfit.sources.lines import libsvm_examples

    return libsvm_examples(make_lines(spark, GOLDEN_TEXT)).persist()
