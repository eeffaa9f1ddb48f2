import os

import pytest

from tests.odd_tables import make_edge_case_tables
from tests.support import warehouse
from trendscore.operators.skew import HOT_KEY_ROWS_SETTING
from trendscore.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "2",
        "spark.buffer.pageSize": "2m",
        "spark.driver.memory": "4g",
        # Tests plan many small queries, so the optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with daylight saving time to expose time-zone-dependent logic.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    return warehouse(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return warehouse(
        tmp_path_factory.mktemp("empty"),
        {table: [] for table in make_edge_case_tables()},
    )


@pytest.fixture
def setting(spark):
    """Override Spark session settings for the duration of one test."""
    overridden_keys = []

    def set_conf(key: str, value) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture(params=["whole", "sliced"])
def layout(request, setting) -> str:
    """Run a test twice: with each key in a single task, then with a low hot-key threshold and auto-broadcast off."""
    if request.param == "sliced":
        setting(HOT_KEY_ROWS_SETTING, 20)
        setting("spark.sql.autoBroadcastJoinThreshold", -1)
    return request.param
