"""Column expressions for phone numbers, timestamps and call metrics. All tolerate malformed input."""
