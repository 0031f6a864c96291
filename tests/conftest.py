import os
from pathlib import Path

import pytest
from pyspark import cloudpickle

import tests
from tests.support import odd_tables
from tests.support.tables import Tables
from threadmill import session

cloudpickle.register_pickle_by_value(tests)

# Thresholds low enough for a few dozen rows to trigger the query plans for hot keys and large inputs.
LOW_LIMITS_CONF = {
    session.SMALL_INPUT_BYTES: -1,
    session.CHUNK_ROWS: 3,
    session.TILE_ROWS: 7,
    session.BROADCAST_ROWS: 2,
    session.GROUP_ROWS: 4,
}


def pytest_addoption(parser):
    parser.addoption(
        "--sample",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR that holds the sample tables",
    )
    parser.addoption(
        "--seed", default=7, type=int, help="the seed of the made-up odd tables"
    )
    parser.addoption(
        "--conf",
        action="append",
        default=[],
        help="a Spark setting to test under, as key=value",
    )


@pytest.fixture(scope="session")
def spark(request, tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone far from UTC to verify that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        **dict(setting.split("=", 1) for setting in request.config.getoption("--conf")),
    }
    spark = session.build_session("local[*]", conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@pytest.fixture
def tight_limits(spark):
    for limit, value in LOW_LIMITS_CONF.items():
        spark.conf.set(limit.key, value)
    yield
    for limit in LOW_LIMITS_CONF:
        spark.conf.unset(limit.key)


@pytest.fixture(scope="session")
def sample(request):
    return Tables(
        Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--sample")
    )


@pytest.fixture(scope="session")
def large_sample():
    return Tables(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd(spark, request, tmp_path_factory):
    return Tables.write(
        tmp_path_factory.mktemp("odd"),
        **odd_tables.generate(request.config.getoption("--seed"))
    )


@pytest.fixture
def odd_and_split(odd, tight_limits):
    return odd


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return Tables.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd", "empty"])
def tables(request):
    """Parametrize a test over the sample tables, synthetic edge-case tables and empty tables."""
    return request.getfixturevalue(request.param)
