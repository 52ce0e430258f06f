"""The error log: headers (one per failed rule) and details (offending values)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from booktrail.functions.text import utc_date


def error_log_view(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Each header with each of its logged values; a header without details once."""
    d = details.select("error_log_id", F.col("error_description").alias("logged_value"))
    return headers.join(d, "error_log_id", "left").select(
        "error_log_id", "error_description", "error_date", "username", "hostname", "logged_value")


def log_detail_orphans(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Details whose error_log_id names no header."""
    return details.join(headers.select("error_log_id"), "error_log_id", "left_anti")


def error_log_summary(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Headers and logged values per message and UTC day."""
    per_header = details.groupBy("error_log_id").agg(F.count(F.lit(1)).alias("n"))
    h = headers.select("error_log_id", "error_description", utc_date("error_date").alias("day"))
    return (h.join(per_header, "error_log_id", "left")
            .groupBy("error_description", "day")
            .agg(F.count(F.lit(1)).alias("headers"),
                 F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("logged_values")))


def key_violations(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values that are NULL or held by more than one row."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col(key).isNull() | (F.col("occurrences") > 1))
            .select(F.lit(table_name).alias("table_name"),
                    F.col(key).cast("string").alias("key_value"), "occurrences"))


def fact_key_violations(fact: DataFrame, headers: DataFrame) -> DataFrame:
    return key_violations(fact, "sales_id", "sale_facts").unionByName(
        key_violations(headers, "error_log_id", "audit_errors"))


def assign_log_ids(failures: DataFrame, start_after, order: list[str]) -> DataFrame:
    """Give each failure a new header id: ``start_after`` plus its rank in ``order``.

    Failures are one row per failing batch, a small table; the ranking window
    runs over it alone.
    """
    w = Window.orderBy(*order)
    return failures.withColumn("error_log_id", (F.row_number().over(w) + start_after).cast("bigint"))


def max_log_id(headers: DataFrame) -> F.Column:
    """The largest header id as a scalar subquery, 0 for an empty log."""
    return headers.select(F.coalesce(F.max("error_log_id"), F.lit(0)).cast("bigint")).scalar()
