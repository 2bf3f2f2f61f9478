import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("linkrank-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="linkrank-test-checkpoints-"))
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="linkrank-test-")


@pytest.fixture()
def lines_of(spark):
    """Build a lines table (line_id, value) from Python strings."""

    def build(texts):
        rows = [(i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "line_id long, value string")

    return build
