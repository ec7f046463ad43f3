import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tillwright.session import Limit, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # Query plans retained from thousands of small jobs would otherwise exhaust the driver heap.
        "spark.driver.memory": "4g",
        "spark.sql.ui.retainedExecutions": "10",
        # Use a time zone with DST to verify that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    session = build_session("tillwright-tests", "local[4]", conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def small_tables() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[Limit | str, object], None]]:
    """Override a limit or Spark config for one test, so that small inputs exercise the large-scale code paths."""
    original_values = {}

    def set_conf(setting: Limit | str, value: object) -> None:
        key = setting.key if isinstance(setting, Limit) else setting
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
