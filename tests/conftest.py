import os
from collections.abc import Callable
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starloom.sources.store import TableStore
from tests.support.awkward import edge_case_tables
from tests.support.extracts import write_extracts
from tests.support.session import local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def samples() -> Path:
    """Directory containing the sample extracts at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    """Small extracts with a high rate of edge cases and bad data."""
    return write_extracts(
        tmp_path_factory.mktemp("awkward"), **edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    """Extracts in which every table is empty."""
    return write_extracts(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def extracts(spark, tmp_path) -> Callable[..., str]:
    """Factory that writes the given rows to a new extracts directory, leaving the other tables empty."""
    counter = count()
    return lambda **tables: write_extracts(
        tmp_path / f"extracts-{next(counter)}", **tables
    )


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))
