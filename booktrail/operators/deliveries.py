"""Delivered files applied to the fact table line by line.

A malformed line is set aside and the rest of its file goes on. Sales are
checked against one catalogue over both sources of books, the staged catalogue
rows and the delivered catalogue files: for each book, the latest of either that
had arrived by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from booktrail.operators import fact, rules
from booktrail.operators.staging import split_feed_lines
from booktrail.schemas import BOOKS


def with_delivered_books(books: DataFrame, delivered: DataFrame) -> DataFrame:
    """Staged catalogue rows and those of delivered files as one table."""
    columns = [*BOOKS.names, "load_id", "line_no"]
    return books.select(*columns).unionByName(delivered.select(*columns))


def judge_delivered_sales(lines: DataFrame, batches: DataFrame, books: DataFrame) -> DataFrame:
    """The well-formed sales lines of delivered files, each with the reasons why it is unfit for the fact table."""
    file_books, file_sales, _ = split_feed_lines(lines, batches)
    return rules.quarantine_reasons(rules.sales_line_checks(file_sales, with_delivered_books(books, file_books), batches))


def load_delivered_files(lines: DataFrame, batches: DataFrame, books: DataFrame, facts: DataFrame) -> DataFrame:
    """The fact table after all delivered files were applied in order of arrival."""
    return fact.apply_in_order(facts, fact.kept_fact_rows(judge_delivered_sales(lines, batches, books)))
