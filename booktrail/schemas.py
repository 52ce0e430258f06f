"""Table layouts of the book-sales load: staging columns, widths and the fact table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (DateType, DecimalType, LongType, StringType,
                               StructField, StructType, TimestampType)


@dataclass(frozen=True)
class StagingColumn:
    name: str
    width: int
    required: bool = True


@dataclass(frozen=True)
class StagingSpec:
    """A delivered file: its columns in header order, widths and required flags."""
    kind: str
    table: str
    columns: tuple[StagingColumn, ...]
    key: str

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def schema(self) -> StructType:
        return StructType([StructField(c.name, StringType(), True) for c in self.columns])


# Catalogue file: genre and descr may be empty; widths in characters.
BOOKS = StagingSpec(
    kind="books",
    table="book_feed",
    key="book_id",
    columns=(
        StagingColumn("book_id", 50),
        StagingColumn("title", 100),
        StagingColumn("author", 100),
        StagingColumn("genre", 100, required=False),
        StagingColumn("descr", 100, required=False),
        StagingColumn("country", 50),
        StagingColumn("netto_value", 50),
        StagingColumn("vat", 50),
        StagingColumn("brutto_value", 50),
    ),
)

# Sales file: every field is required; widths in characters.
SALES = StagingSpec(
    kind="sales",
    table="sale_feed",
    key="sales_id",
    columns=(
        StagingColumn("sales_id", 50),
        StagingColumn("sale_date", 10),
        StagingColumn("client_name", 50),
        StagingColumn("client_nip", 20),
        StagingColumn("book_id", 50),
        StagingColumn("quantity_sold", 50),
        StagingColumn("unit_price", 50),
        StagingColumn("netto_value", 50),
        StagingColumn("brutto_value", 50),
    ),
)

SPECS = {BOOKS.kind: BOOKS, SALES.kind: SALES}

_AMOUNT = DecimalType(18, 2)

# The typed fact table, keyed by sales_id.
FACT_SCHEMA = StructType([
    StructField("sales_id", StringType(), False),
    StructField("country", StringType(), False),
    StructField("sale_month", StringType(), False),
    StructField("sale_date", DateType(), False),
    StructField("client_name", StringType(), False),
    StructField("client_nip", StringType(), False),
    StructField("book_id", StringType(), False),
    StructField("quantity_sold", StringType(), False),
    StructField("unit_price", _AMOUNT, False),
    StructField("netto_value", _AMOUNT, False),
    StructField("vat", _AMOUNT, False),
    StructField("brutto_value", _AMOUNT, False),
])
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

# Order of columns in exports and in the flat report.
FACT_EXPORT_ORDER = ["country", "sale_month", "sale_date", "sales_id", "client_name",
                     "client_nip", "book_id", "quantity_sold", "unit_price",
                     "netto_value", "vat", "brutto_value"]

ERROR_LOG_SCHEMA = StructType([
    StructField("error_log_id", LongType(), False),
    StructField("error_description", StringType(), False),
    StructField("error_date", TimestampType(), False),
    StructField("username", StringType(), False),
    StructField("hostname", StringType(), False),
])

ERROR_DETAIL_SCHEMA = StructType([
    StructField("error_log_id", LongType(), False),
    StructField("error_description", StringType(), False),
])
