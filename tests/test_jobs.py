"""Jobs with side effects: the fact log, the whole load cycle and error-log appends."""

import datetime as dt
import os
import xml.etree.ElementTree as ET
from decimal import Decimal

from pyspark.sql import functions as F

from booktrail.operators import fact, rules
from booktrail.plans.load_cycle import log_suite_failures, run_sales_load
from booktrail.schemas import ERROR_LOG_SCHEMA
from tests.fixtures import tables

BASE = [("10", "PL", "202401", dt.date(2024, 1, 31), "A & B", "1000000001", "0", "1", Decimal("20.00"),
         Decimal("20.00"), Decimal("0.05"), Decimal("21.00")),
        ("99", "PL", "202301", dt.date(2023, 1, 5), "X", "1000000009", "0", "1", Decimal("20.00"),
         Decimal("20.00"), Decimal("0.05"), Decimal("21.00"))]


def _expected(spark, books, sales, batches, base):
    q = rules.quarantine_reasons(rules.sales_line_checks(sales, books, batches))
    return sorted(map(tuple, fact.apply_in_order(base, fact.kept_fact_rows(q)).collect()))


def test_log_suite_failures_ids_rise_in_arrival_order(spark):
    books, sales, batches = tables(spark)
    headers = spark.createDataFrame([(40, "old", dt.datetime(2024, 1, 1), "u", "h")], ERROR_LOG_SCHEMA)
    got = sorted(map(tuple, log_suite_failures(sales, books, batches, headers).collect()))
    assert got == [(41, 4, 2, "28"), (42, 5, 1, "No rows in sale staging")]


def test_price_history_merge_equals_full_rebuild(spark):
    from booktrail.operators.catalogue import book_price_history
    from booktrail.plans.publish import merge_price_history

    books, _, batches = tables(spark)
    first = books.filter(F.col("load_id") == 1)
    later = books.filter(F.col("load_id") == 3)
    merged = merge_price_history(book_price_history(first, batches), later, batches)
    full = book_price_history(books, batches)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, full.collect()))
    open_rows = {r.book_id: r.valid_to for r in merged.filter(F.col("book_id") == "1").collect() if r.load_id == 1}
    assert open_rows["1"] == dt.datetime(2024, 6, 20, 8)


def test_ingest_files_stage_accepted_and_record_rejected(spark, scratch):
    from pyspark.sql import types as T

    from booktrail.plans.ingest import ingest_files
    from tests.fixtures import BATCH_SCHEMA

    line_schema = T.StructType([T.StructField("load_id", T.LongType()), T.StructField("line_no", T.LongType()),
                                T.StructField("raw", T.BinaryType())])
    bh = "book_id\ttitle\tauthor\tgenre\tdescr\tcountry\tnetto_value\tvat\tbrutto_value"
    sh = "sales_id\tsale_date\tclient_name\tclient_nip\tbook_id\tquantity_sold\tunit_price\tnetto_value\tbrutto_value"
    raw = [(1, 1, bh), (1, 2, "1\tT\tA\t\t\tPL\t10.0\t0.23\t12.3"), (1, 3, "2\tU\tA\t\t\tPL\t5.0\t0.23\t6.15"),
           (2, 1, sh), (2, 2, "5\t2024-01-02\tC\t1000000001\t1\t2\t10.0\t20.0\t24.6"),
           (2, 3, "6\t2024-01-03\tC\t1000000001\t9\t1\t5.0\t5.0\t6.15"),
           (3, 1, sh), (3, 2, "7\t2024-01-02\tC\t1000000001\t1")]
    lines = spark.createDataFrame([(a, b, bytearray((c + "\r").encode("cp1250"))) for a, b, c in raw], line_schema)
    batches = spark.createDataFrame(
        [(1, "books", "lines", "b.tsv", dt.datetime(2024, 1, 5, 1), dt.date(2024, 1, 5)),
         (2, "sales", "lines", "s.tsv", dt.datetime(2024, 1, 5, 2), dt.date(2024, 1, 5)),
         (3, "sales", "lines", "s2.tsv", dt.datetime(2024, 1, 5, 3), dt.date(2024, 1, 5))], BATCH_SCHEMA)
    headers = spark.createDataFrame([(3, "old", dt.datetime(2024, 1, 1), "u", "h")], ERROR_LOG_SCHEMA)
    log_dir = os.path.join(scratch, "log")
    books = ingest_files(spark, lines, batches, "books", os.path.join(scratch, "books"),
                         os.path.join(scratch, "rejects"), log_dir, headers)
    assert books.count() == 2
    ingest_files(spark, lines, batches, "sales", os.path.join(scratch, "sales"), os.path.join(scratch, "rejects"),
                 log_dir, headers, books_rows=books)
    staged = spark.read.parquet(os.path.join(scratch, "sales"))
    assert sorted((r.load_id, r.sales_id) for r in staged.collect()) == [(2, "5"), (2, "6")]
    rejects = spark.read.parquet(os.path.join(scratch, "rejects")).collect()
    assert [(r.load_id, r.line_no, r.reason) for r in rejects] == [(3, 2, "field_count")]
    det = spark.read.parquet(os.path.join(log_dir, "details")).collect()
    assert [(d.error_log_id, d.error_description) for d in det] == [(4, "9")]  # book 9 is not in books file 1


def test_suite_failures_are_appended_headers_first(spark, scratch):
    from booktrail.plans.load_cycle import append_suite_failures, log_books_suite_failures

    books, sales, batches = tables(spark)
    extra = spark.createDataFrame([("4", "T", "A", "", "", "PL", "1.0", "0.05", "1.05", 3, 9),
                                   ("4 ", "T", "A", "", "", "PL", "1.0", "0.05", "1.05", 3, 10)], books.schema)
    headers = spark.createDataFrame([(40, "old", dt.datetime(2024, 1, 1), "u", "h")], ERROR_LOG_SCHEMA)
    log_dir = os.path.join(scratch, "log")
    sales_entries = log_suite_failures(sales, books, batches, headers)
    append_suite_failures(spark, sales_entries.select("error_log_id", "rule", "logged_value"), log_dir)
    logged = spark.read.parquet(os.path.join(log_dir, "headers"))
    book_entries = log_books_suite_failures(books.unionByName(extra), batches, logged.unionByName(headers))
    append_suite_failures(spark, book_entries.select("error_log_id", "rule", "logged_value"), log_dir, kind="books")
    hdr = {r.error_log_id: r.error_description for r in spark.read.parquet(os.path.join(log_dir, "headers")).collect()}
    assert hdr == {41: "Check failed on sale staging: sales_id stands on several lines",
                   42: "Check failed on sale staging: no line was staged",
                   43: "Check failed on book staging: book_id stands on several lines"}
    det = sorted(map(tuple, spark.read.parquet(os.path.join(log_dir, "details")).collect()))
    assert det == [(41, "28"), (42, "No rows in sale staging"), (43, "4")]
