"""Initialize a store, either empty or from existing data."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tickloom.operators.conform import rejected, find_duplicate_keys, with_reject_reason
from tickloom.session import run_concurrently, create_local_df
from tickloom.store import Store
from tickloom.store.catalog import VIEWS
from tickloom.tables import CORE_TABLES, TableSpec


def create_store(
    store: Store, source_dfs: Mapping[TableSpec, DataFrame] | None = None
) -> list[str]:
    """Create any missing core tables, publish all five with their views, and return the new tables' names.

    Rows in `source_dfs` are imported unchanged, including ids. Rows that violate a not-null, width or key
    constraint are reported in the quarantine but still imported, so a migration loses no data.
    """
    source_dfs = source_dfs or {}
    missing_specs = [spec for spec in CORE_TABLES if not store[spec].exists()]

    def create_table(spec: TableSpec) -> None:
        store[spec].overwrite(
            source_dfs[spec]
            if spec in source_dfs
            else create_local_df(store.spark, [], spec.schema)
        )

    problems = []
    for spec in (spec for spec in missing_specs if spec in source_dfs):
        problems.append(
            (spec.name, rejected(with_reject_reason(source_dfs[spec], spec)))
        )
        if spec.key:
            problems.append((spec.name, find_duplicate_keys(source_dfs[spec], spec)))
    if problems:
        store.quarantine(*problems)
    run_concurrently(store.spark, create_table, missing_specs)
    store.publish(*CORE_TABLES)
    return [spec.name for spec in missing_specs]


def count_rows_by_object(store: Store) -> DataFrame:
    """Return the row count of each core table and view, queried by SQL name. The store must be published first."""
    objects = [(spec.name, "table") for spec in CORE_TABLES] + [
        (name, "view") for name in VIEWS
    ]
    counts = [
        store.spark.table(name).agg(lit(name), lit(kind), count("*"))
        for name, kind in objects
    ]
    return reduce(DataFrame.union, counts).toDF("object_name", "kind", "row_count")
