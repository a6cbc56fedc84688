"""Tests for every built-in report on sample tables, dirty tables with salted joins, and empty tables."""
