"""Catalog transformations that take and return DataFrames without writing output files."""
