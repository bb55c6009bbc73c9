"""Readers for datasets: directories of named Parquet tables, such as `market_data.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.tables import TableSpec


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table from a dataset using its declared schema."""
    return spark.read.schema(spec.schema).parquet(f"{data_dir}/{spec.name}.parquet")


def read_tables(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> list[DataFrame]:
    """Read multiple tables from a dataset, in the order of `specs`."""
    return [read_table(spark, data_dir, spec) for spec in specs]
