"""Shared fixtures for the Spark session and test tables."""

from functools import partial

import pytest

from tallyhouse.operators import ordered
from tallyhouse.session import build_session
from tallyhouse.sources.literal import literal_frame
from tests.awkward import generate_edge_case_rows
from tests.support import TABLE_SCHEMAS, get_sample_data_dir, write_tables


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with DST to expose arithmetic that depends on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        # The C2 JIT compiler and a large young generation don't pay off for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Xmn512m"
        ),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from rows and a schema."""
    return partial(literal_frame, spark)


@pytest.fixture
def fine_slices(monkeypatch):
    """Sample every row so that even tiny DataFrames are split into many range partitions."""
    monkeypatch.setattr(ordered, "SAMPLE_ONE_IN", 1)


@pytest.fixture(scope="session")
def sample_dir():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows(seed=1)
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, ())
    )
