"""Parquet tables that persist between job runs."""

from tickloom.store.catalog import LoadResult, Problem, Store
from tickloom.store.table import Table

__all__ = ["LoadResult", "Problem", "Store", "Table"]
