"""Long chains of clients, line breaks in ids and in XML text."""

import xml.etree.ElementTree as ET

from pyspark.sql import functions as F

from booktrail.functions.text import breaks_nonnegative_id, is_amount_text, quantity_int
from booktrail.functions.xml import attributes, element
from booktrail.operators.clients import connected_groups
from booktrail.operators.components import connected_components


def test_a_long_chain_is_one_group(spark):
    pairs = [(f"n{i}", f"{9000000000 - i - k}") for i in range(40) for k in (0, 1)] + [("alone", "1000000000")]
    got = connected_groups(spark.createDataFrame(pairs, "name string, nip string")).collect()
    assert {(r.name, r.group_id) for r in got} == {(f"n{i}", "8999999960") for i in range(40)} | {("alone", "1000000000")}


def test_components_of_no_links_and_of_loops(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
    links = spark.createDataFrame([(1, 1), (5, 3), (3, 5), (None, 3), (9, 5)], "a long, b long")
    assert sorted(map(tuple, connected_components(links).collect())) == [(3, 3), (5, 3), (9, 3)]


def test_a_line_break_is_no_part_of_a_number(spark):
    row = spark.createDataFrame([("5\n",)], "t string").select(
        breaks_nonnegative_id("t"), is_amount_text("t"), quantity_int("t")).first()
    assert tuple(row) == (True, False, None)


def test_white_space_survives_an_xml_parser(spark):
    text = "a\tb\nc\rd & <e>"
    markup = spark.createDataFrame([(text,)], "t string").select(
        F.concat(F.lit("<r"), attributes([("k", F.col("t"))]), F.lit(">"), element("v", F.col("t")), F.lit("</r>"))).first()[0]
    parsed = ET.fromstring(markup)
    assert parsed.get("k") == text and parsed.find("v").text == text
