"""Test helpers for collecting report results and querying the underlying call graph."""

from typing import NamedTuple

import pytest
from pyspark.sql import Row, SparkSession

from callweave.plans.catalog import Report
from callweave.plans.inputs_sql import GRAPH
from tests.comparing import fetch_sql_rows


class ReportResult(NamedTuple):
    """A report's column names and rows."""

    columns: list[str]
    rows: list[Row]


def run_report(report: Report, spark: SparkSession, tables: str) -> ReportResult:
    """Run a report and collect its output."""
    df = report(spark, tables)
    assert df.sparkSession is spark
    return ReportResult(df.columns, df.collect())


def covers_reports(*reports: str) -> pytest.MarkDecorator:
    """Parametrize a test over the reports it covers."""
    return pytest.mark.parametrize("report", reports)


def query_call_graph(query: str, tables: str) -> list[tuple]:
    """Run a DuckDB query against the call graph CTEs and return its rows."""
    return fetch_sql_rows(f"WITH {GRAPH} {query}", tables)
