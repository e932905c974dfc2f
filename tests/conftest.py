import os
from functools import partial

import pytest

from tallystar.sources.scratch import inline_table
from tests.support.awkward import generate_edge_case_tables, write_tables
from tests.support.sessions import build_large_scale_session, build_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def large_spark(spark):
    return build_large_scale_session(spark)


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from rows and a schema."""
    return partial(inline_table, spark)


@pytest.fixture(scope="session")
def large_table(large_spark):
    """Like `table`, but uses the session configured to treat every table as large."""
    return partial(inline_table, large_spark)


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(), files=3
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {}, files=1)
