"""Small hand-built staged tables: a clean catalogue and sales load plus odd lines."""

import datetime as dt

from pyspark.sql import types as T

BOOK_COLS = ["book_id", "title", "author", "genre", "descr", "country", "netto_value", "vat", "brutto_value"]
SALE_COLS = ["sales_id", "sale_date", "client_name", "client_nip", "book_id", "quantity_sold", "unit_price",
             "netto_value", "brutto_value"]
FACT_COLS = ["sales_id", "country", "sale_month", "sale_date", "client_name", "client_nip", "book_id",
             "quantity_sold", "unit_price", "netto_value", "vat", "brutto_value"]

BOOKS = [
    # load 1, line, fields
    (1, 2, ["0", "Atlas", "Łucja Żak", "Maps", "Large", "PL", "20.0", "0.05", "21.0"]),
    (1, 3, ["1", '"Tides"', "Sam Reed", "", "", "ENG", "16.5", "0.23", "20.3"]),
    (1, 4, ["2", "Unsold", "Sam Reed", "Poetry", "Slim", "ENG", "10.0", "0.08", "10.8"]),
    # load 3 reprices book 1
    (3, 2, ["1", '"Tides"', "Sam Reed", "", "", "ENG", "17.0", "0.23", "20.91"]),
]

SALES = [
    # load 2: the clean unit rows
    (2, 2, ["10", "2024-01-31", "A & B", "1000000001", "0", "2", "20.0", "40.0", "42.0"]),
    (2, 3, ["11", "2024-02-29", "A & B", "1000000001", "1", "1", "16.5", "16.5", "20.3"]),
    (2, 4, ["12", "2024-05-31", "A & B", "1000000002", "1", "2", "16.5", "33.0", "40.59"]),
    (2, 5, ["9", "2023-12-01", "A & B", "1000000001", "0", "1", "20.0", "20.0", "21.0"]),
    # load 4: odd lines (made up for the test)
    (4, 2, ["20", "2024-06-15", "C", "1000000003", "1", "1", "17.0", "17.0", "20.91"]),   # clean, new price
    (4, 2, ["20", "2024-06-15", "C", "1000000003", "1", "1", "17.0", "17.0", "20.91"]),   # repeated delivery
    (4, 3, ["21", "2024-06-15", "C", "1000000003", "1", "1", "16.5", "16.5", "20.3"]),    # stale price
    (4, 4, ["22", "2024-06-15", "C", "1000000003", "7", "1", "5.0", "5.0", "6.15"]),      # unknown book
    (4, 5, ["23", "2024-07-01", "C", "1000000003", "0", "1", "20.0", "20.0", "21.0"]),    # dated on as_of
    (4, 6, ["24", "2024-02-30", "C", "1000000003", "0", "1", "20.0", "20.0", "21.0"]),    # impossible date
    (4, 7, ["S25", "2024-06-15", "C", "1000000003", "0", "1", "20.0", "20.0", "21.0"]),   # id not digits
    (4, 8, ["26", "2024-06-15", "C", "1000000003", "0", "2", "20.0", "40.01", "42.01"]),  # net off by a cent
    (4, 9, ["27", "2024-06-15", "C", "1000000003", "1", "1", "17.0", "17.0", "20.9"]),    # gross tie rounded down
    (4, 10, ["28", "2024-06-15", "C", "1000000003", "0", "1", "20.0", "20.0", "21.0"]),   # repeated id ...
    (4, 11, ["28 ", "2024-06-15", "C", "1000000003", "0", "1", "20.0", "20.0", "21.0"]),  # ... with a trailing space
    (4, 12, ["10", "2024-06-10", "A & B", "1000000001", "0", "3", "20.0", "60.0", "63.0"]),  # resend of sale 10
    (4, 13, ["29", "2024-06-15", "   ", "1000000003", "0", "1", "20.0", "20.0", "21.0"]),  # blank name
]

BATCHES = [
    (1, "books", "rows", "books_1.tsv", dt.datetime(2024, 5, 1, 8), dt.date(2024, 5, 1)),
    (2, "sales", "rows", "sales_2.tsv", dt.datetime(2024, 6, 1, 8), dt.date(2024, 6, 1)),
    (3, "books", "rows", "books_3.tsv", dt.datetime(2024, 6, 20, 8), dt.date(2024, 6, 20)),
    (4, "sales", "rows", "sales_4.tsv", dt.datetime(2024, 7, 1, 8), dt.date(2024, 7, 1)),
    (5, "sales", "rows", "sales_5.tsv", dt.datetime(2024, 7, 2, 8), dt.date(2024, 7, 2)),  # no rows
]

BATCH_SCHEMA = T.StructType([
    T.StructField("load_id", T.LongType()), T.StructField("kind", T.StringType()),
    T.StructField("layout", T.StringType()), T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampType()), T.StructField("as_of", T.DateType())])


def staged(spark, rows, cols):
    schema = T.StructType([T.StructField(c, T.StringType()) for c in cols]
                          + [T.StructField("load_id", T.LongType()), T.StructField("line_no", T.LongType())])
    return spark.createDataFrame([tuple(f) + (l, n) for l, n, f in rows], schema)


def tables(spark):
    books = staged(spark, BOOKS, BOOK_COLS)
    sales = staged(spark, SALES, SALE_COLS)
    batches = spark.createDataFrame(BATCHES, BATCH_SCHEMA)
    return books, sales, batches


def fact_table(spark, rows=()):
    from booktrail.schemas import FACT_SCHEMA

    return spark.createDataFrame(list(rows), FACT_SCHEMA)
