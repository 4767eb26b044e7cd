"""Access to the input tables, one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazy scan of table ``name``; later selects and filters reach the Parquet reader."""
    return spark.read.parquet(table_path(data_dir, name))
