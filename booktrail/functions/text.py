"""Column expressions for the text conventions of staged book-sales data.

Staged values are text exactly as delivered. These helpers say, in one place,
what counts as an id, a number, an amount or a date, so that every rule and
report reads the same text the same way. All of them are built-in Spark
expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact arithmetic on staged numbers: 16 integer digits and 8 decimals.
NUMBER_TYPE = "decimal(24,8)"
# Fact amounts and tax rates.
AMOUNT_TYPE = "decimal(18,2)"
# Totals over many amounts.
TOTAL_TYPE = "decimal(38,2)"

_INT_TEXT = r"^[+-]?[0-9]+\z"
_DIGITS = r"^[0-9]+\z"
_NUMBER_TEXT = r"^ *[+-]?[0-9]+(\.[0-9]+)? *\z"
_AMOUNT_TEXT = r"^[0-9]{1,16}(\.[0-9]{1,2})?\z"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rtrim_spaces(c: str | Column) -> Column:
    """Text with trailing spaces removed (how ids and prices compare)."""
    return F.rtrim(col_(c))


def is_blank(c: str | Column) -> Column:
    """True for NULL, empty or only-spaces text."""
    return F.coalesce(F.trim(col_(c)) == F.lit(""), F.lit(True))


def is_signed_int_text(c: str | Column) -> Column:
    """An optionally signed run of decimal digits, exactly (no spaces)."""
    return F.coalesce(col_(c).rlike(_INT_TEXT), F.lit(False))


def is_digits(c: str | Column) -> Column:
    """A bare run of decimal digits."""
    return F.coalesce(col_(c).rlike(_DIGITS), F.lit(False))


def breaks_nonnegative_id(c: str | Column) -> Column:
    """An id that, trimmed, is not an optionally signed integer, or is below zero.

    '-0' and ids beyond 64 bits pass: the sign decides, not the width.
    """
    t = F.trim(col_(c))
    negative = t.startswith("-") & F.regexp_replace(t, "[-+0]", "").rlike("[1-9]")
    return F.coalesce(~t.rlike(_INT_TEXT) | negative, F.lit(True))


def is_number_text(c: str | Column) -> Column:
    """An optionally signed decimal number, surrounding spaces allowed."""
    return F.coalesce(col_(c).rlike(_NUMBER_TEXT), F.lit(False))


def parse_number(c: str | Column) -> Column:
    """Exact value of number text, NULL when it is not a number or too wide."""
    return F.when(is_number_text(c), F.trim(col_(c)).try_cast(NUMBER_TYPE))


def is_amount_text(c: str | Column) -> Column:
    """Digits with an optional dot and one or two decimals, fitting decimal(18,2)."""
    return F.coalesce(col_(c).rlike(_AMOUNT_TEXT), F.lit(False))


def parse_amount(c: str | Column) -> Column:
    """Strict decimal(18,2) typing of an amount, NULL when it cannot be typed."""
    return F.when(is_amount_text(c), col_(c).try_cast(AMOUNT_TYPE))


def parse_iso_date(c: str | Column) -> Column:
    """A real calendar date written yyyy-MM-dd, else NULL."""
    return F.when(F.coalesce(col_(c).rlike(_ISO_DATE), F.lit(False)),
                  F.try_to_date(col_(c), "yyyy-MM-dd"))


def quantity_int(c: str | Column, signed: bool = True) -> Column:
    """Quantity text read as an integer: optionally signed digits, else NULL."""
    ok = is_signed_int_text(c) if signed else is_digits(c)
    return F.when(ok, col_(c).try_cast("bigint"))


def month_of_date_text(c: str | Column) -> Column:
    """sale_month as the fact table derives it: first six characters without dashes."""
    return F.substring(F.replace(col_(c), F.lit("-"), F.lit("")), 1, 6)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(ts)) / F.lit(86_400_000_000)).cast("int"))


def round_cents(c: Column) -> Column:
    """Round half up to cents (Spark rounds decimals half up)."""
    return F.round(c, 2)


def gross_of(net: Column, vat: Column) -> Column:
    """net × (1 + vat), exact, rounded half up to cents."""
    return round_cents(net * (F.lit(1).cast("decimal(1,0)") + vat))


# ---- staged numbers of any length ---------------------------------------------
#
# Spark keeps 38 digits of a decimal and cuts a product's decimals to make room.
# So a long number is held as a whole number together with its count of decimals:
# 1.25 is (125, 2). Products and sums of these are exact up to 38 digits.

_WHOLE = "decimal(38,0)"


def is_short_number(c: str | Column, decimals: int = 2) -> Column:
    """Number text of at most 12 digits before and ``decimals`` after the dot, for which plain decimals are exact."""
    return F.coalesce(col_(c).rlike(rf"^ *[+-]?[0-9]{{1,12}}(\.[0-9]{{1,{decimals}}})? *\z"), F.lit(False))


def whole_and_decimals(c: str | Column) -> tuple[Column, Column]:
    """Number text as (whole number, count of decimals); both NULL when it is not a number."""
    number = F.when(is_number_text(c), F.trim(col_(c)))
    decimals = F.regexp_extract(number, r"\.([0-9]*[1-9])0*\z", 1)
    return F.concat(F.regexp_extract(number, "^[+-]?[0-9]+", 0), decimals).try_cast(_WHOLE), F.length(decimals)


def power_of_ten(k: Column) -> Column:
    return F.rpad(F.lit("1"), k + 1, "0").try_cast(_WHOLE)


def as_decimal(whole: Column, decimals: Column, kind: str) -> Column:
    """The number (whole, decimals) as a decimal type, rounded half up; NULL when it does not fit."""
    digits = F.abs(whole).cast("string")
    digits = F.lpad(digits, F.greatest(F.length(digits), decimals + 1), "0")
    before = F.length(digits) - decimals
    text = F.concat(F.when(whole < 0, "-").otherwise(""), F.substring(digits, F.lit(1), before), F.lit("."),
                    F.substring(digits, before + 1, decimals), F.lit("0"))
    return text.try_cast(kind)


def differs(a: Column, b: Column) -> Column:
    """Text inequality where NULL on either side counts as differing."""
    return F.coalesce(a != b, F.lit(True))
