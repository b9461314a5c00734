import os

import pytest

from kerbflow.session import build_session
from tests import awkward, samples
from tests.site import Site


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the time zone, so use one with a half-hour offset and DST.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def get_generated_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1.", False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_data():
    return get_generated_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return get_generated_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return get_generated_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return samples.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def site(spark, tmp_path):
    return Site.with_one_poll(tmp_path)


@pytest.fixture
def settings(spark):
    """Yield a function that sets Spark config values, which are unset after the test."""
    overridden_keys = []

    def set_conf(key, value):
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)
