import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from hireloom.operators import skills
from hireloom.session import local_session
from tests import odd_tables

# Each example runs a Spark job over many generated rows, so a few examples are enough.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    # The test tables are tiny, so task startup and query plan formatting dominate the runtime.
    spark_conf = {
        "spark.default.parallelism": "2",
        "spark.sql.ui.explainMode": "simple",
    }
    session = local_session(settings=spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)
