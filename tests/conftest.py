import os

import pytest

from newsgauge import scratch
from newsgauge.models.word import WordModel
from newsgauge.session import build_session
from newsgauge.sources.inputs import input_path
from tests.crowded_data import write_edge_case_data

pytest.register_assert_rewrite("tests.expected")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "newsgauge tests",
        "local[4, 2]",
        {
            # A time zone with a half-hour offset and daylight saving exposes any reliance on UTC.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # The remaining settings only reduce overhead for the many small test jobs.
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.sql.ui.retainedExecutions": "1",
            "spark.sql.ui.explainMode": "simple",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    scratch.release(session)
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the provided sample dataset of a few thousand realistic posts."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def crowded_dir(tmp_path_factory) -> str:
    """Write a small dataset with many ties, duplicates, nulls and boundary values."""
    return write_edge_case_data(tmp_path_factory.mktemp("crowded"))


@pytest.fixture(scope="session")
def word_model(spark, crowded_dir) -> WordModel:
    return WordModel.load(spark, input_path(crowded_dir, "model_tokens"))
