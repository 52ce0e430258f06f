"""The four XML reports over the fact table.

Each report gives one row per fact row with that sale's XML element, and can
write the whole document. A document is written as ordered fragments (opening
tags of each group, its sale elements, closing tags), each with sort keys; a
global sort range-partitions them, so a very large client, book or country is
spread over many tasks instead of being gathered into one row. Sales are sorted as
bare values, which are far shorter than their markup, and written as elements
afterwards. The part files, read in name order, form the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from booktrail.functions import xml

AMOUNTS = [("QuantitySold", "quantity_sold", "text"), ("UnitPrice", "unit_price", "decimal"),
           ("NettoValue", "netto_value", "decimal"), ("VAT", "vat", "decimal"),
           ("BruttoValue", "brutto_value", "decimal")]
_HEAD = [("Country", "country", "text"), ("SaleMonth", "sale_month", "text"),
         ("SaleDate", "sale_date", "date"), ("SalesId", "sales_id", "text")]

FLAT_FIELDS = _HEAD + [("ClientName", "client_name", "text"), ("ClientNip", "client_nip", "text"),
                       ("BookId", "book_id", "text")] + AMOUNTS
CLIENT_FIELDS = _HEAD + [("BookId", "book_id", "text")] + AMOUNTS
BOOK_FIELDS = _HEAD + AMOUNTS
COUNTRY_FIELDS = _HEAD[1:] + AMOUNTS
COUNTRY_ATTRIBUTES = [("BookId", "book_id"), ("ClientName", "client_name"), ("ClientNip", "client_nip")]

DECLARATION = '<?xml version="1.0" encoding="UTF-8"?>'


def _children(fields) -> Column:
    return xml.elements([(tag, xml.as_text(F.col(c), kind)) for tag, c, kind in fields])


def flat_elements(fact: DataFrame) -> DataFrame:
    return fact.select("sales_id", xml.wrap("SalesData", _children(FLAT_FIELDS)).alias("xml"))


def client_elements(fact: DataFrame) -> DataFrame:
    return fact.select("client_name", "client_nip", "sales_id",
                       xml.wrap("Sale", _children(CLIENT_FIELDS)).alias("xml"))


def book_elements(fact: DataFrame) -> DataFrame:
    return fact.select("book_id", "client_name", "client_nip", "sales_id",
                       xml.wrap("Sale", _children(BOOK_FIELDS)).alias("xml"))


def country_elements(fact: DataFrame) -> DataFrame:
    attrs = [(tag, F.col(c)) for tag, c in COUNTRY_ATTRIBUTES]
    return fact.select("country", "sales_id", xml.wrap("Sale", _children(COUNTRY_FIELDS), attrs).alias("xml"))


# ---- whole documents -----------------------------------------------------

def _frag(df: DataFrame, top: int, keys: list[Column], line: Column) -> DataFrame:
    return df.select(F.lit(top).alias("k0"), *[k.alias(f"k{i + 1}") for i, k in enumerate(keys)],
                     line.alias("line"))


def _sales(fact: DataFrame, keys: list[Column], tag: str, fields, attributes=()) -> DataFrame:
    """A fragment per sale with its values in a column named ``tag``, attributes marked by an @; ``ordered_lines`` writes them."""
    values = F.struct(*[F.col(c).alias(f"@{name}") for name, c in attributes], *[F.col(c).alias(name) for name, c, _ in fields])
    return fact.select(F.lit(1).alias("k0"), *[k.alias(f"k{i + 1}") for i, k in enumerate(keys)], values.alias(tag))


def _document(root: str, body: list[DataFrame], n_keys: int, spark_df: DataFrame) -> DataFrame:
    blanks = [F.lit("")] * n_keys
    one = spark_df.sparkSession.range(1)
    head = _frag(one, 0, blanks, F.lit(DECLARATION + f"<{root}>"))
    tail = _frag(one, 2, blanks, F.lit(f"</{root}>"))
    out = head
    for b in body + [tail]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out


def _keys_text(*cols: Column) -> list[Column]:
    return [c.cast("string") for c in cols]


def flat_document(fact: DataFrame) -> DataFrame:
    body = _sales(fact, _keys_text(F.col("sales_id")), "SalesData", FLAT_FIELDS)
    return _document("SalesDataCollection", [body], 1, fact)


def client_document(fact: DataFrame) -> DataFrame:
    name, nip, sid = F.col("client_name"), F.col("client_nip"), F.col("sales_id")
    clients = fact.select("client_name", "client_nip").distinct()
    attrs = [("ClientName", name), ("ClientNip", nip)]
    body = [
        _frag(clients, 1, [name, nip, F.lit("0"), F.lit("")], F.concat(xml.open_tag("Client", attrs), F.lit("<Sales>"))),
        _sales(fact, [name, nip, F.lit("1"), sid], "Sale", CLIENT_FIELDS),
        _frag(clients, 1, [name, nip, F.lit("2"), F.lit("")], F.lit("</Sales></Client>")),
    ]
    return _document("ClientsSalesDataCollection", body, 4, fact)


def book_document(fact: DataFrame) -> DataFrame:
    book, name, nip, sid = F.col("book_id"), F.col("client_name"), F.col("client_nip"), F.col("sales_id")
    books = fact.select("book_id").distinct()
    pairs = fact.select("book_id", "client_name", "client_nip").distinct()
    e = F.lit("")
    body = [
        _frag(books, 1, [book, F.lit("0"), e, e, e, e],
              F.concat(xml.open_tag("Book", [("BookId", book)]), F.lit("<Clients>"))),
        _frag(pairs, 1, [book, F.lit("1"), name, nip, F.lit("0"), e],
              F.concat(xml.open_tag("Client", [("ClientName", name), ("ClientNip", nip)]), F.lit("<Sales>"))),
        _sales(fact, [book, F.lit("1"), name, nip, F.lit("1"), sid], "Sale", BOOK_FIELDS),
        _frag(pairs, 1, [book, F.lit("1"), name, nip, F.lit("2"), e], F.lit("</Sales></Client>")),
        _frag(books, 1, [book, F.lit("2"), e, e, e, e], F.lit("</Clients></Book>")),
    ]
    return _document("BooksSalesDataCollection", body, 6, fact)


def country_document(fact: DataFrame) -> DataFrame:
    country, sid = F.col("country"), F.col("sales_id")
    countries = fact.select("country").distinct()
    body = [
        _frag(countries, 1, [country, F.lit("0"), F.lit("")],
              F.concat(xml.open_tag("Country", [("Country", country)]), F.lit("<Sales>"))),
        _sales(fact, [country, F.lit("1"), sid], "Sale", COUNTRY_FIELDS, COUNTRY_ATTRIBUTES),
        _frag(countries, 1, [country, F.lit("2"), F.lit("")], F.lit("</Sales></Country>")),
    ]
    return _document("CountriesSalesDataCollection", body, 3, fact)


DOCUMENTS = {
    "flat": flat_document,
    "by_client": client_document,
    "by_book": book_document,
    "by_country": country_document,
}


def ordered_lines(fragments: DataFrame) -> DataFrame:
    """Document lines in document order: a global sort on the fragment keys."""
    keys = [c for c in fragments.columns if c.startswith("k")]
    kinds = {tag: kind for tag, _, kind in FLAT_FIELDS}
    lines = [F.col("line")]
    for tag in fragments.columns:
        if tag not in (*keys, "line"):
            names, value = fragments.schema[tag].dataType.names, F.col(tag)
            children = xml.elements([(n, xml.as_text(value[n], kinds[n])) for n in names if not n.startswith("@")])
            element = xml.wrap(tag, children, [(n[1:], value[n]) for n in names if n.startswith("@")])
            lines.append(F.when(value.isNotNull(), element))
    return fragments.orderBy(*keys).select(F.coalesce(*lines).alias("line"))


def write_document(fragments: DataFrame, path: str) -> None:
    """Write a document as ordered text part files under ``path``."""
    ordered_lines(fragments).write.mode("overwrite").text(path)
