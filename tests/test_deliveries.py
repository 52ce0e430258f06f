"""Delivered files applied line by line, and tables that switch versions in one step. All file contents are made up."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from booktrail.operators.deliveries import load_delivered_files
from booktrail.schemas import BOOKS, SALES
from tests.fixtures import BATCH_SCHEMA, fact_table, tables

AMOUNTS = (Decimal(20), Decimal(20), Decimal("0.05"), Decimal(21))
OLD = ("7", "PL", "202301", dt.date(2023, 1, 5), "Old", "1000000009", "0", "1", *AMOUNTS)
OLD_TEN = ("10 ", "PL", "202301", dt.date(2023, 1, 6), "Old", "1000000009", "0", "1", *AMOUNTS)
FILES = [
    (11, "books", dt.datetime(2024, 6, 25, 8), ["0\tAtlas\tŁucja Żak\tMaps\tLarge\tPL\t30.0\t0.05\t31.5", "bad line",
                                                "8\tNew\tSam\t\t\tENG\t10.0\t0.08\t10.8"]),
    (12, "sales", dt.datetime(2024, 6, 25, 9), ["10\t2024-06-01\tC\t1000000003\t0\t1\t30.0\t30.0\t31.5",    # the file's new price
                                                "11\t2024-06-01\tC\t1000000003\t1\t1\t17.0\t17.0\t20.91",   # a book staged before
                                                "12\t2024-06-01\tC\t1000000003\t0\t1\t20.0\t20.0\t21.0",    # the old price
                                                "13\t2024-06-01\tC\t1000000003\t8\t1\t10.0\t10.0\t10.8\tx",  # a field too many
                                                "", "14\t2024-06-01\tC\t1000000003\t8\t2\t10.0\t20.0\t21.6"]),
    (13, "sales", dt.datetime(2024, 6, 26, 9), []),
    (14, "sales", dt.datetime(2024, 6, 27, 9), ["10\t2024-06-02\tC\t1000000003\t0\t2\t30.0\t60.0\t63.0"]),
]
WANT = {("7", "1"), ("10", "2"), ("11", "1"), ("14", "2")}


def content(kind, lines):
    header = "\t".join((BOOKS if kind == "books" else SALES).names)
    return [(line + "\r").encode("cp1250") for line in [header, *lines]]


@pytest.fixture()
def staged(spark):
    books, _, batches = tables(spark)
    more = spark.createDataFrame([(i, k, "lines", f"{i}.tsv", t, t.date()) for i, k, t, _ in FILES], BATCH_SCHEMA)
    return books, batches, more, fact_table(spark, [OLD, OLD_TEN])


def test_good_lines_of_bad_files_reach_the_fact_table(spark, staged):
    books, batches, more, facts = staged
    lines = spark.createDataFrame([(i, n + 1, bytearray(raw)) for i, kind, _, rows in FILES for n, raw in enumerate(content(kind, rows))],
                                  "load_id long, line_no long, raw binary")
    got = load_delivered_files(lines, batches.unionByName(more), books, facts).collect()
    assert {(r.sales_id, r.quantity_sold) for r in got} == WANT and len(got) == len(WANT)
    assert [float(r.brutto_value) for r in got if r.sales_id == "10"] == [63.0]


def test_a_byte_without_a_character_rejects_a_file(spark, scratch):
    from booktrail.plans.ingest import FileRejected, load_delimited_file

    path = os.path.join(scratch, "bad.tsv")
    with open(path, "wb") as f:
        f.write("\t".join(BOOKS.names).encode() + b"\r\n1\tA\x81\tB\t\t\tPL\t1.0\t0.05\t1.05\r\n")
    with pytest.raises(FileRejected, match="undecodable"):
        load_delimited_file(spark, path, BOOKS, 7)
