"""Loading the warehouse and raw-input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def load_many(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [load(spark, folder, name) for name in names]
