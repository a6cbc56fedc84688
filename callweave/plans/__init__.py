"""Predefined reports: functions that take a SparkSession and a source of raw tables and return a DataFrame.

A source is a directory or a catalog database, given as ``table:db``. A report runs the operators and jobs with the
dates in ``callweave.defaults``, or with custom dates if the source is a ``DatedTables``. Anything it persists goes
to scratch storage. Each module has a companion ``*_sql`` module with equivalent DuckDB SQL, which the tests use
as the reference implementation.
"""
