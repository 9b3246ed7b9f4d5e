import os

import pytest

from railtally.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", conf={"spark.sql.shuffle.partitions": "8",
                                              "spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]
