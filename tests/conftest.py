"""Shared test fixtures: the Spark session and input table directories."""

import os

import hypothesis
import pytest

from barhouse.session import build_session
from barhouse.sources.tables import SCHEMAS, read_table
from barhouse.storage.warehouse import Warehouse
from tests.support.frames import bar, write_tables
from tests.support.odd_market import RUN_DATES, build_edge_case_tables

# Generate deterministic examples and disable timing checks to avoid flaky failures on a busy machine.
hypothesis.settings.register_profile(
    "steady",
    derandomize=True,
    deadline=None,
    suppress_health_check=[hypothesis.HealthCheck.too_slow],
)
hypothesis.settings.load_profile("steady")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Without its native library, Hadoop spawns a process for each local file it creates.
        "spark.driver.extraJavaOptions": "-Djdk.lang.Process.launchMechanism=VFORK",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.01 and sf0.1.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, []))


@pytest.fixture(params=["sample", "odd"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Return a warehouse with multiple symbol buckets, as used at scale. The queries' scratch warehouses use one."""
    return Warehouse(spark, str(tmp_path / "warehouse"), symbol_buckets=3)


@pytest.fixture
def three_runs(spark, tmp_path):
    """Return three runs from one file: a duplicate correction, only invalid rows, a blank symbol with a null open."""
    # The malformed rows are synthetic test data.
    rows = [
        *[bar(" ace", 1, 20, record_id=1, run_date=RUN_DATES[0])] * 2,
        *[bar(None, 1, record_id=2, run_date=RUN_DATES[1])] * 2,
        bar("ACE", None, record_id=3, run_date=RUN_DATES[1]),
        bar(" ", 400, 30, open_price=None, record_id=4, run_date=RUN_DATES[2]),
        bar("BOLT", 0, 99, volume=None, record_id=5, run_date=RUN_DATES[2]),
    ]
    return read_table(
        spark, write_tables(tmp_path / "inputs", {"fetched_bars": rows}), "fetched_bars"
    )


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)
