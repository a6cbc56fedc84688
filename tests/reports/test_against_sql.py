"""Test that reports with a reference SQL query return exactly the same rows as that query."""

from importlib import import_module
from importlib.util import find_spec

from callweave.plans.catalog import REPORTS
from tests.comparing import assert_same_rows, run_sql
from tests.reports import test_by_hand, test_estimates, test_models, test_structure
from tests.reports.results import covers_reports


def _get_reference_sql(report: str) -> str | None:
    """Return the SQL constant named after a report from its sibling ``_sql`` module, if any."""
    module_name = f"{REPORTS[report].__module__}_sql"
    constant_name = report.removeprefix("approx_").removeprefix("stream_").upper()
    return (
        getattr(import_module(module_name), constant_name, None)
        if find_spec(module_name)
        else None
    )


REFERENCE_SQL = {
    report: sql for report in REPORTS if (sql := _get_reference_sql(report))
}


@covers_reports(*REFERENCE_SQL)
def test_report_matches_reference_sql(report, result, tables, kind):
    columns, expected = run_sql(REFERENCE_SQL[report], tables)
    assert result.columns == columns
    assert_same_rows(result.rows, expected)
    assert expected or kind == "empty"


def test_reports_without_reference_sql_have_dedicated_tests():
    modules = test_by_hand, test_estimates, test_models, test_structure
    functions = [value for module in modules for value in vars(module).values()]
    marks = [
        mark for function in functions for mark in getattr(function, "pytestmark", ())
    ]
    assert {report for mark in marks for report in mark.args[1]} >= set(REPORTS) - set(
        REFERENCE_SQL
    )
