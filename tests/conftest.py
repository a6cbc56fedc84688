"""Shared test fixtures."""

import os
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.made_up import DirtyDataGenerator, write_tables
from tests.sessions import create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Local SparkSession shared across the test run."""
    return create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Directory containing the sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory containing small raw tables with dirty, skewed data."""
    return write_tables(tmp_path_factory.mktemp("odd"), **DirtyDataGenerator().draw())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory containing empty raw tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Factory that builds a DataFrame from a schema and rows without starting Python workers."""

    def create_df(
        schema: str, rows: Iterable[Sequence], session: SparkSession = spark
    ) -> DataFrame:
        struct_type = StructType.fromDDL(schema)
        records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
        return session.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
        )

    return create_df
