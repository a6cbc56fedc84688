"""Risk analytics over a phone-contact network, written with Spark DataFrames."""

__version__ = "0.1.0"
