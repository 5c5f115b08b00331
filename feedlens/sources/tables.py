"""Reading the feed's tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table (`<root>/<name>.parquet`, a file or a folder of files)."""
    return spark.read.parquet(table_path(root, name))
