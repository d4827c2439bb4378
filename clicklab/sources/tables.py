"""The raw landing zone: one Parquet table per name under a root folder or URI."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw tables of the landing zone, in the order the load checks report them.
RAW_TABLES = (
    "shop_users",
    "catalog_products",
    "web_sessions",
    "event_log",
    "experiment_assignments",
    "experiment_registry",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one raw table. Filters and projections applied later reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))
