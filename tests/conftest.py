import pytest

from kitstock.session import build_session
from tests import worked_example
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_source

LOCAL_SETTINGS = {
    "spark.master": "local[*]",
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "3g",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("kitstock-tests", LOCAL_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory):
    return write_source(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def shop(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("shop"), **worked_example.TABLES)
