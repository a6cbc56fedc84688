"""Fixtures that run each report once per dataset. Reports run concurrently because each leaves most cores idle."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import Row, SparkSession

from callweave.plans.catalog import REPORTS
from tests.reports.results import ReportResult, run_report
from tests.sessions import create_stress_session


@pytest.fixture(scope="package", params=["sample", "odd", "empty"])
def kind(request: pytest.FixtureRequest) -> str:
    """Return the name of the dataset the reports run on."""
    return request.param


@pytest.fixture(scope="package")
def tables(request: pytest.FixtureRequest, kind: str) -> str:
    """Return the directory containing the dataset's tables."""
    return request.getfixturevalue(f"{kind}_tables")


@pytest.fixture(scope="package")
def runs(
    request: pytest.FixtureRequest, spark: SparkSession, kind: str, tables: str
) -> Iterator[dict[str, Future]]:
    """Submit the reports required by the selected tests and yield their futures, keyed by report name."""
    test_params = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    selected_reports = dict.fromkeys(
        params["report"] for params in test_params if params["kind"] == kind
    )
    session = create_stress_session(spark) if kind == "odd" else spark
    pool = ThreadPoolExecutor(6)
    yield {
        report: pool.submit(run_report, REPORTS[report], session, tables)
        for report in selected_reports
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(runs: dict[str, Future], report: str) -> ReportResult:
    """Wait for the report under test and return its result."""
    return runs[report].result()


@pytest.fixture
def rows(result: ReportResult) -> list[Row]:
    """Return the rows of the report under test."""
    return result.rows
