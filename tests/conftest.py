import os
import uuid
from pathlib import Path

import pytest

from apronlake.session import build_local_session
from tests.messy import write_messy_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a non-UTC time zone with DST, to catch time zone dependencies."""
    session = build_local_session(
        "apronlake-tests",
        cores=4,
        settings={
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def database(spark) -> str:
    """Create a database in the session's in-memory catalog and return its name."""
    name = f"airport_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name}")
    return name


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("messy")
    write_messy_dataset(folder)
    return str(folder)
