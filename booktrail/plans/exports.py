"""Export of the fact table as tab-separated text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from booktrail.functions.xml import as_text
from booktrail.schemas import FACT_EXPORT_ORDER
from booktrail.sources.files import write_lines

_KINDS = {"sale_date": "date", "unit_price": "decimal", "netto_value": "decimal", "vat": "decimal",
          "brutto_value": "decimal"}


class ExportError(ValueError):
    """The table holds a value that cannot be written as tab-separated text."""


def fact_tsv_lines(fact: DataFrame) -> DataFrame:
    """One tab-joined line per fact row, in export column order, unquoted."""
    values = [as_text(F.col(c), _KINDS.get(c, "text")) for c in FACT_EXPORT_ORDER]
    return fact.select("sales_id", F.concat_ws("\t", *[F.coalesce(v, F.lit("")) for v in values]).alias("line"))


def unsafe_rows(fact: DataFrame) -> DataFrame:
    """Fact rows with a text value holding a tab, carriage return or line feed."""
    bad = F.lit(False)
    for c in ("country", "sale_month", "sales_id", "client_name", "client_nip", "book_id", "quantity_sold"):
        bad = bad | F.coalesce(F.col(c).rlike("[\t\r\n]"), F.lit(False))
    return fact.filter(bad)


def export_fact_tsv(spark: SparkSession, fact: DataFrame, target: str) -> None:
    """Write the fact table as a UTF-8 TSV with a header, CRLF line ends, ordered by sales_id.

    Output is ordered part files under ``target`` (concatenated in name order
    they are the file). A value holding a tab, CR or LF fails the export
    before anything is written; an existing ``target`` is replaced only once
    the new output is complete.
    """
    if unsafe_rows(fact).limit(1).count() > 0:
        raise ExportError("a fact value contains a tab, carriage return or line feed")
    write_lines(spark, fact_tsv_lines(fact), target, header="\t".join(FACT_EXPORT_ORDER),
                line_sep="\r\n", order=["sales_id"])
