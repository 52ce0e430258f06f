"""Raw line decoding, file ingest, XML documents and exports on built rows."""

import datetime as dt
import os
import xml.etree.ElementTree as ET
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from booktrail.operators import staging, xml_reports
from booktrail.plans.exports import ExportError, export_fact_tsv
from booktrail.sources.feed import decode_feed_lines
from tests.fixtures import BATCH_SCHEMA, fact_table

LINE_SCHEMA = T.StructType([T.StructField("load_id", T.LongType()), T.StructField("line_no", T.LongType()),
                            T.StructField("raw", T.BinaryType())])


def test_decode_matches_python_codec_for_every_byte(spark):
    raw = bytes(range(256)) + b"\r"
    df = spark.createDataFrame([(1, 1, bytearray(raw)), (1, 2, bytearray(b"abc\r\r"))], LINE_SCHEMA)
    rows = {r.line_no: r for r in decode_feed_lines(df).collect()}
    assert rows[1].text == bytes(range(256)).decode("cp1250", errors="replace")
    assert rows[1].undecodable is True
    assert rows[2].text == "abc\r" and rows[2].undecodable is False


def _feed(spark):
    books_header = "\t".join(["book_id", "title", "author", "genre", "descr", "country", "netto_value", "vat",
                              "brutto_value"])
    good = "1\t\"Tides\"\tSam Reed\t\t\tENG\t16.5\t0.23\t20.3"
    lines = [
        (1, 1, (books_header + "\r").encode("cp1250")),
        (1, 2, ("0\tAtlas\tŁucja Żak\tMaps\tLarge\tPL\t20.0\t0.05\t21.0\r").encode("cp1250")),
        (1, 3, (good + "\r").encode("cp1250")),
        (1, 4, b"\r"),  # blank line
        (2, 1, books_header.encode("cp1250")),
        (2, 2, b"1\tShort\tline"),  # too few fields
        (2, 3, (good + "\tx").encode("cp1250")),  # too many fields
        (3, 1, books_header.encode("cp1250")),
        (3, 2, ("7\t" + "x" * 101 + "\tA\t\t\tPL\t1.0\t0.05\t1.05").encode("cp1250")),  # over-long title
        (4, 1, books_header.encode("cp1250")),
        (4, 2, b"8\t  \tA\t\t\tPL\t1.0\t0.05\t1.05"),  # blank title
        (5, 1, books_header.encode("cp1250")),
        (5, 2, b"9\tT\x81\tA\t\t\tPL\t1.0\t0.05\t1.05"),  # byte without a character
    ]
    batches = spark.createDataFrame(
        [(i, "books", "lines", f"b{i}.tsv", dt.datetime(2024, 1, i), dt.date(2024, 1, i)) for i in range(1, 6)],
        BATCH_SCHEMA)
    return spark.createDataFrame([(a, b, bytearray(c)) for a, b, c in lines], LINE_SCHEMA), batches


def test_reject_malformed_lines_names_first_reason(spark):
    lines, batches = _feed(spark)
    got = {(r.load_id, r.line_no): (r.reason, r.column)
           for r in staging.reject_malformed_lines(lines, batches).collect()}
    assert got == {(2, 2): ("field_count", None), (2, 3): ("field_count", None), (3, 2): ("width", "title"),
                   (4, 2): ("required", "title"), (5, 2): ("undecodable", None)}


def test_ingest_keeps_accepted_files_exactly(spark):
    lines, batches = _feed(spark)
    rows, rejected = staging.ingest_feed_files(lines, batches, "books")
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [(1, 2, "0", "Atlas", "Łucja Żak", "Maps", "Large", "PL", "20.0", "0.05", "21.0"),
                   (1, 3, "1", '"Tides"', "Sam Reed", "", "", "ENG", "16.5", "0.23", "20.3")]
    assert sorted(r.load_id for r in rejected.collect()) == [2, 3, 4, 5]


FACT = [
    ("10", "PL", "202401", dt.date(2024, 1, 31), "A & B", "1000000001", "0", "2", Decimal("20.00"),
     Decimal("40.00"), Decimal("0.05"), Decimal("42.00")),
    ("12", "ENG", "202405", dt.date(2024, 5, 31), "A & B", "1000000002", "1", "2", Decimal("16.50"),
     Decimal("33.00"), Decimal("0.23"), Decimal("40.59")),
    ("9", "PL", "202312", dt.date(2023, 12, 1), "A & B", "1000000001", "0", "1", Decimal("20.00"),
     Decimal("20.00"), Decimal("0.05"), Decimal("21.00")),
    ("11", "ENG", "202402", dt.date(2024, 2, 29), "<Q> \"x\"", "1000000001", "1", "1", Decimal("16.50"),
     Decimal("16.50"), Decimal("0.23"), Decimal("20.30")),
]


def _doc(spark, name):
    fragments = xml_reports.DOCUMENTS[name](fact_table(spark, FACT))
    text = "".join(r.line for r in xml_reports.ordered_lines(fragments).collect())
    return ET.fromstring(text.split("?>", 1)[1])


def test_client_element_layout(spark):
    rows = {r.sales_id: r.xml for r in xml_reports.client_elements(fact_table(spark, FACT)).collect()}
    assert rows["12"] == ("<Sale><Country>ENG</Country><SaleMonth>202405</SaleMonth><SaleDate>2024-05-31</SaleDate>"
                          "<SalesId>12</SalesId><BookId>1</BookId><QuantitySold>2</QuantitySold>"
                          "<UnitPrice>16.50</UnitPrice><NettoValue>33.00</NettoValue><VAT>0.23</VAT>"
                          "<BruttoValue>40.59</BruttoValue></Sale>")


def test_documents_flatten_back_to_the_fact_table(spark):
    root = _doc(spark, "by_client")
    assert root.tag == "ClientsSalesDataCollection"
    flat = [(c.get("ClientName"), c.get("ClientNip"), s.findtext("SalesId"))
            for c in root for s in c.find("Sales")]
    assert flat == [("<Q> \"x\"", "1000000001", "11"), ("A & B", "1000000001", "10"),
                    ("A & B", "1000000001", "9"), ("A & B", "1000000002", "12")]
    book = _doc(spark, "by_book")
    got = sorted((b.get("BookId"), c.get("ClientName"), s.findtext("SalesId"), s.findtext("NettoValue"))
                 for b in book for c in b.find("Clients") for s in c.find("Sales"))
    assert got == sorted((r[6], r[4], r[0], f"{r[9]:.2f}") for r in FACT)
    country = _doc(spark, "by_country")
    assert [c.get("Country") for c in country] == ["ENG", "PL"]
    assert sorted(s.get("BookId") + s.findtext("SalesId") for c in country for s in c.find("Sales")) == \
        sorted(r[6] + r[0] for r in FACT)
    flat_doc = _doc(spark, "flat")
    assert [e.findtext("SalesId") for e in flat_doc] == ["10", "11", "12", "9"]


def test_export_tsv_writes_ordered_crlf_lines(spark, scratch):
    target = os.path.join(scratch, "fact_tsv")
    export_fact_tsv(spark, fact_table(spark, FACT), target)
    parts = sorted(p for p in os.listdir(target) if p.startswith("part-"))
    data = b"".join(open(os.path.join(target, p), "rb").read() for p in parts).decode("utf-8")
    lines = data.split("\r\n")
    assert lines[0].split("\t")[:3] == ["country", "sale_month", "sale_date"]
    assert [ln.split("\t")[3] for ln in lines[1:-1]] == ["10", "11", "12", "9"]
    assert lines[1] == "PL\t202401\t2024-01-31\t10\tA & B\t1000000001\t0\t2\t20.00\t40.00\t0.05\t42.00"


def test_export_refuses_tabs(spark, scratch):
    bad = fact_table(spark, FACT).withColumn("client_name", F.lit("a\tb"))
    target = os.path.join(scratch, "bad")
    try:
        export_fact_tsv(spark, bad, target)
        raise AssertionError("expected ExportError")
    except ExportError:
        pass
    assert not os.path.exists(target)


def test_tables_are_created_once_and_truncated(spark, scratch):
    from booktrail.plans.tables import ensure_tables, truncate_table

    root = os.path.join(scratch, "db")
    assert len(ensure_tables(spark, root)) == 5
    spark.createDataFrame([(1, "x")], "error_log_id bigint, error_description string") \
        .write.mode("append").parquet(os.path.join(root, "error_log_details"))
    assert ensure_tables(spark, root) == []
    assert spark.read.parquet(os.path.join(root, "error_log_details")).count() == 1
    truncate_table(spark, root, "error_log_details")
    assert spark.read.parquet(os.path.join(root, "error_log_details")).count() == 0


def test_delivered_file_is_read_as_code_page_1250(spark, scratch):
    from booktrail.plans.ingest import load_delimited_file
    from booktrail.schemas import BOOKS

    # A made-up catalogue line for the test, with Polish letters.
    line = ("1", "Żółw i świt", "Łucja Dąb", "", "źródło", "PL", "10.0", "0.08", "10.8")
    path = os.path.join(scratch, "polish.tsv")
    with open(path, "wb") as f:
        f.write(("\t".join(BOOKS.names) + "\r\n" + "\t".join(line) + "\r\n").encode("cp1250"))
    assert [tuple(r) for r in load_delimited_file(spark, path, BOOKS, 7).collect()] == [(*line, 7)]


def test_documents_sort_values_and_hold_the_elements_of_the_reports(spark):
    fact = fact_table(spark, FACT)
    elements = {"flat": xml_reports.flat_elements, "by_client": xml_reports.client_elements,
                "by_book": xml_reports.book_elements, "by_country": xml_reports.country_elements}
    for name, build in xml_reports.DOCUMENTS.items():
        lines = xml_reports.ordered_lines(build(fact))
        written = [r.line for r in lines.collect()]
        assert sorted(x for x in written if "<SalesId>" in x) == sorted(r.xml for r in elements[name](fact).collect()), name
        plan = lines._jdf.queryExecution().optimizedPlan().toString()
        assert "<SalesId>" in plan.split("Sort [")[0] and "<SalesId>" not in plan.split("Sort [")[1], name
