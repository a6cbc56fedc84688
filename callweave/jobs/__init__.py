"""Batch jobs that export files or update stored tables."""
