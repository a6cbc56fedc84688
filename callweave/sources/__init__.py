"""Readers for raw tables and review files, and writers for text, partitioned and versioned tables."""
