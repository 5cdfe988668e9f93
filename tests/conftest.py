import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from innledger.crosscheck import load_statements
from innledger.operators import joins
from innledger.session import build_session, session_settings
from tests.odd_extract import write_edge_case_extract


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session with one task retry and a DST time zone to expose time zone dependence."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_extract(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sql() -> dict[str, str]:
    return load_statements()


@pytest.fixture
def as_if_large(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Force large-table code paths: disable auto-broadcast and lower the hot-key skew threshold."""
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 5)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
