from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from platbook.sources.data_folder import DataFolder
from platbook.sources.layout import Layout
from tests.odd_records import layout_rows, make_edge_case_tables
from tests.support import start_session, supplied_data_dir, write_data_folder


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = start_session()
    yield session
    session.stop()


@pytest.fixture(scope="session")
def supplied() -> str:
    """Return a supplied data folder that is large enough for model training."""
    return supplied_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a small data folder with nulls, duplicates and edge-case values."""
    return write_data_folder(
        tmp_path_factory.mktemp("odd"), make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data folder in which only the field layout has rows."""
    return write_data_folder(
        tmp_path_factory.mktemp("empty"), {"field_layout": layout_rows()}
    )


@pytest.fixture(scope="session")
def layout(spark: SparkSession, empty: str) -> Layout:
    """Return the field layout of the synthetic test data."""
    return DataFolder(spark, empty).layout()


@pytest.fixture(params=["supplied", "odd"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the supplied and edge-case datasets."""
    return request.getfixturevalue(request.param)
