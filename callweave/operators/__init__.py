"""DataFrame operators for contact networks. They take DataFrames and parameters, never file paths."""
