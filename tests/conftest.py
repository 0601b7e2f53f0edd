import os
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from skyherald.session import start_session
from tests.awkward_tables import generate_edge_case_tables
from tests.support import write_tables

OUTCOME_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark():
    # A time zone with DST and a half-hour offset exposes any dependence on the session time zone.
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "6g",
        "spark.buffer.pageSize": "2m",
    }
    session = start_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=0)
    )


@pytest.fixture
def with_siblings(request):
    """Run a check concurrently for all selected cases of a parametrized test and report this case's outcome.

    Small Spark jobs spend most of their time waiting, so concurrency speeds up the suite considerably.
    """

    def run(check):
        if OUTCOME_KEY not in request.node.stash:
            with ThreadPoolExecutor(5) as pool:
                for item in request.session.items:
                    if item.function is request.function:
                        item.stash[OUTCOME_KEY] = pool.submit(
                            check, **item.callspec.params
                        )
        request.node.stash[OUTCOME_KEY].result()

    return run
