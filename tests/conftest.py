import os

import pytest

from dueline.functions.dates import TODAY_ENV_VAR
from dueline.operators import slices
from dueline.session import build_session
from tests import factories

# Planning and compilation dominate the runtime on tiny tables, so tune the JVM for fast startup.
_SETTINGS = {
    "spark.sql.shuffle.partitions": "2",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=768m -XX:+UseParallelGC",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    # Results must not depend on the session time zone, so the tests use an unusual one.
    "spark.sql.session.timeZone": "Pacific/Chatham",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", _SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    with pytest.MonkeyPatch.context() as patch:
        # Split even tiny tables into many slices so every test exercises slice boundaries.
        patch.setattr(slices, "SMALLEST_SLICE", 1)
        # Pin today to the as-of date of the sample tables.
        patch.setenv(TODAY_ENV_VAR, "17-10-2025")
        yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return factories.write_parquet(
        factories.awkward(), tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def workshop(tmp_path_factory):
    return factories.write_parquet(
        factories.workshop(), tmp_path_factory.mktemp("workshop")
    )


@pytest.fixture(scope="session")
def medium(data_dir):
    return f"{data_dir}/sf0.01"
