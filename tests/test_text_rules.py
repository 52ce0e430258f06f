"""What counts as an id, a number, an amount and a date in staged text."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from booktrail.functions import text
from booktrail.operators import rules


def _eval(spark, expr, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_nonnegative_id_rule(spark):
    values = ["0", "-0", "12", " 12 ", "+5", "-123", "B-123", "", "S1", "99999999999999999999999", "- 1", None]
    assert _eval(spark, text.breaks_nonnegative_id, values) == [
        False, False, False, False, False, True, True, True, True, False, True, True]


def test_number_text(spark):
    values = ["17.2", " 17.20 ", "-3", "1.", ".5", "1e3", "NaN", "12,5", "", None]
    assert _eval(spark, text.parse_number, values) == [
        Decimal("17.2"), Decimal("17.2"), Decimal("-3"), None, None, None, None, None, None, None]


def test_amount_typing_is_strict(spark):
    values = ["86", "86.0", "86.00", "86.001", " 86", "-1.00", "12345678901234567", None]
    assert _eval(spark, text.parse_amount, values) == [
        Decimal("86.00"), Decimal("86.00"), Decimal("86.00"), None, None, None, None, None]


def test_iso_dates(spark):
    values = ["2024-02-29", "2024-02-30", "2023-13-45", "28.04.2024", "20240428", "2024-2-3", None]
    assert _eval(spark, text.parse_iso_date, values) == [dt.date(2024, 2, 29), None, None, None, None, None, None]


def test_blank(spark):
    assert _eval(spark, text.is_blank, ["", "   ", " a ", None, "\t"]) == [True, True, False, True, False]


@pytest.mark.parametrize("net,price,qty,breaks", [
    ("33.0", "16.5", "2", False), ("33.0005", "16.5", "2", False), ("33.002", "16.5", "2", True),
    ("33", "16.50", " 2 ", False), ("x", "16.5", "2", True), ("33.0", "16.5", None, True),
    ("99999999999999999999", "9999999999999999", "9999999999999999", True),
])
def test_net_rule(spark, net, price, qty, breaks):
    df = spark.createDataFrame([(net, price, qty)], "n string, p string, q string")
    assert df.select(rules.net_breaks(F.col("n"), F.col("p"), F.col("q"))).first()[0] is breaks


@pytest.mark.parametrize("gross,net,vat,breaks", [
    ("20.3", "16.5", "0.23", False),    # 20.295 rounds half up to 20.30
    ("20.29", "16.5", "0.23", True),    # a tie rounded down breaks the rule
    ("41.7", "33.9", "0.23", False),    # 41.697 -> 41.70, equal as numbers to 41.7
    ("42.0", "40.0", "0.05", False),
    ("42.0", "40.0", "x", True),
    ("", "40.0", "0.05", True),
])
def test_gross_rule(spark, gross, net, vat, breaks):
    df = spark.createDataFrame([(gross, net, vat)], "g string, n string, v string")
    assert df.select(rules.gross_breaks(F.col("g"), F.col("n"), F.col("v"))).first()[0] is breaks
