import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from ebbwatch.operators.skew import BROADCAST_SETTING, HOT_KEY_SETTING
from ebbwatch.session import build_session
from tests import datasets
from tests.helpers import settings


@pytest.fixture(scope="session")
def _session() -> SparkSession:
    session = build_session(
        "ebbwatch-tests",
        **{
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # The suite runs thousands of tiny queries, so planning and codegen dominate runtime.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def spark(_session: SparkSession) -> Iterator[SparkSession]:
    """Yield a session in a time zone with DST and a half-hour offset to expose time zone bugs."""
    with settings(_session, {"spark.sql.session.timeZone": "America/St_Johns"}):
        yield _session


@pytest.fixture
def at_scale(spark: SparkSession) -> Iterator[None]:
    """Force large-scale code paths on small inputs: no broadcasts, salted keys, many partitions."""
    large_scale_settings = {
        BROADCAST_SETTING: "-1",
        HOT_KEY_SETTING: "20",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "5",
    }
    with settings(spark, large_scale_settings):
        yield


def _get_dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_dataset_path("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path of the smallest dataset with enough users for model training."""
    return _get_dataset_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _get_dataset_path("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return datasets.write_dataset(
        tmp_path_factory.mktemp("odd"), **datasets.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return datasets.write_dataset(tmp_path_factory.mktemp("empty"))
