"""Document fixtures for the corpus operator tests."""

from collections.abc import Callable, Iterable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.made_up import Row, make_edge_case_rows


@pytest.fixture(scope="session")
def sample_rows(sample_tables: str) -> list[Row]:
    """The id and text of each sample document."""
    documents = pq.read_table(Path(sample_tables, "documents.parquet"))
    return list(
        zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist(), strict=True)
    )


@pytest.fixture(scope="session")
def mixed_rows(sample_rows: list[Row]) -> list[Row]:
    """A subset of the sample documents plus the edge-case rows."""
    return sample_rows[:150] + make_edge_case_rows()


@pytest.fixture
def documents(
    spark: SparkSession, frame: Callable[..., DataFrame]
) -> Callable[..., DataFrame]:
    """Factory that builds a multi-partition DataFrame from ``(doc_id, text)`` rows."""

    def create_df(rows: Iterable[Row], session: SparkSession = spark) -> DataFrame:
        return frame("doc_id bigint, text string", rows, session).repartition(3)

    return create_df
