"""Creating and emptying the load's tables, stored as Parquet folders under one root.

``ensure_tables`` creates any of the five tables that is missing (staging
books, staging sales, fact, error log headers and details) and leaves
existing data alone. ``truncate_table`` publishes an empty table with the same
schema in place of the current one; the previous contents are moved aside,
not deleted.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from booktrail.schemas import BOOKS, ERROR_DETAIL_SCHEMA, ERROR_LOG_SCHEMA, FACT_SCHEMA, SALES
from booktrail.sources.files import path_exists, replace_path, staging_path

TABLES = {
    "book_staging": BOOKS.schema(),
    "sale_staging": SALES.schema(),
    "sale_facts": FACT_SCHEMA,
    "error_logs": ERROR_LOG_SCHEMA,
    "error_log_details": ERROR_DETAIL_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, name)


def ensure_tables(spark: SparkSession, root: str) -> list[str]:
    """Create the missing tables under ``root``; returns the names created."""
    made = []
    for name, schema in TABLES.items():
        target = table_path(root, name)
        if not path_exists(spark, target):
            tmp = staging_path(target)
            spark.createDataFrame([], schema).write.parquet(tmp)
            replace_path(spark, tmp, target)
            made.append(name)
    return made


def truncate_table(spark: SparkSession, root: str, name: str) -> None:
    """Replace a table with an empty one of the same schema."""
    target = table_path(root, name)
    schema = spark.read.parquet(target).schema if path_exists(spark, target) else TABLES[name]
    tmp = staging_path(target)
    spark.createDataFrame([], schema).write.parquet(tmp)
    replace_path(spark, tmp, target)
