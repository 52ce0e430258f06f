"""Reproducible random catalogue, clients and sales, generated as Spark jobs.

Every random choice is a hash of (seed, column tag, row number), so a row's
values depend only on its number and the seed, never on how rows are split
into partitions. Rows come from ``spark.range`` and are generated in parallel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Label values of generated rows.
COUNTRIES = ["PL", "ENG"]
GENRES = ["Adventure", "Biography", "Cookery", "Essays", "History", "Poetry", "Travel"]
AUTHORS = 10
VAT_TEXT = "0.23"
NIP_LOW, NIP_HIGH = 1_000_000_000, 2_147_483_647
# A primitive root modulo the prime 2^31 - 1: row * 48271 mod p is a permutation
# of 1 .. p - 1, so generated sales ids never repeat.
ID_MULTIPLIER, ID_MODULUS = 48271, 2_147_483_647


def uniform_int(seed: int, tag: str, row: Column, low: int, high: int) -> Column:
    """A uniform integer in [low, high] drawn from a hash of (seed, tag, row)."""
    h = F.xxhash64(F.lit(seed), F.lit(tag), row)
    return (F.pmod(h, F.lit(high - low + 1)) + F.lit(low)).cast("bigint")


def short_decimal_text(c: Column) -> Column:
    """Cents as text, shortest with at least one decimal: 17.2, 17.0, 17.25."""
    s = c.cast("decimal(20,2)").cast("string")
    return F.regexp_replace(s, "(\\.[0-9])0$", "$1")


def generate_books(spark: SparkSession, n: int, seed: int, num_partitions: int | None = None) -> DataFrame:
    """n catalogue rows in the staging layout, ids '1' to 'n', all passing the books rules."""
    rows = spark.range(1, n + 1, numPartitions=num_partitions).withColumnRenamed("id", "i")
    i = F.col("i")
    cents = uniform_int(seed, "price", i, 1000, 5000)
    net = (cents / F.lit(100)).cast("decimal(18,2)")
    gross = F.round(net * F.lit(1.23).cast("decimal(3,2)"), 2)
    genres = F.array(*[F.lit(g) for g in GENRES])
    countries = F.array(*[F.lit(c) for c in COUNTRIES])
    return rows.select(
        i.cast("string").alias("book_id"),
        F.format_string("Volume %d", i).alias("title"),
        F.format_string("Writer %d", uniform_int(seed, "author", i, 1, AUTHORS)).alias("author"),
        F.element_at(genres, uniform_int(seed, "genre", i, 1, len(GENRES)).cast("int")).alias("genre"),
        F.format_string("Printed and bound edition of volume %d", i).alias("descr"),
        F.element_at(countries, uniform_int(seed, "country", i, 1, len(COUNTRIES)).cast("int")).alias("country"),
        short_decimal_text(net).alias("netto_value"),
        F.lit(VAT_TEXT).alias("vat"),
        short_decimal_text(gross).alias("brutto_value"),
    )


def generate_clients(spark: SparkSession, n: int, seed: int, num_partitions: int | None = None) -> DataFrame:
    """n clients numbered 0 to n - 1, each with one ten-digit tax number."""
    rows = spark.range(0, n, numPartitions=num_partitions).withColumnRenamed("id", "i")
    return rows.select(F.format_string("Buyer %d", F.col("i")).alias("client_name"),
                       uniform_int(seed, "nip", F.col("i"), NIP_LOW, NIP_HIGH).cast("string").alias("client_nip"))


def generate_sales(spark: SparkSession, n: int, books: DataFrame, clients: DataFrame,
                   as_of: dt.date, seed: int, num_partitions: int | None = None) -> DataFrame:
    """n sales against generated books and clients, passing every sales rule for ``as_of``.

    Each sale draws a client number and a book id, then fetches them with
    equi-joins on those keys.
    """
    n_books = books.count()
    n_clients = clients.count()
    rows = spark.range(1, n + 1, numPartitions=num_partitions).withColumnRenamed("id", "i")
    i = F.col("i")
    draws = rows.select(
        ((i * F.lit(ID_MULTIPLIER)) % F.lit(ID_MODULUS)).cast("string").alias("sales_id"),
        F.date_format(F.date_sub(F.lit(as_of), uniform_int(seed, "days", i, 1, 365).cast("int")),
                      "yyyy-MM-dd").alias("sale_date"),
        uniform_int(seed, "client", i, 0, n_clients - 1).alias("client_no"),
        uniform_int(seed, "book", i, 1, n_books).cast("string").alias("book_id"),
        uniform_int(seed, "qty", i, 1, 10).alias("qty"))
    numbered = clients.select(
        F.regexp_extract("client_name", r"([0-9]+)$", 1).cast("bigint").alias("client_no"),
        "client_name", "client_nip")
    priced = books.select("book_id", F.col("netto_value").alias("unit_price"))
    j = draws.join(numbered, "client_no").join(priced, "book_id")
    net = (F.col("unit_price").cast("decimal(18,2)") * F.col("qty")).cast("decimal(18,2)")
    gross = F.round(net * F.lit(1.23).cast("decimal(3,2)"), 2)
    return j.select("sales_id", "sale_date", "client_name", "client_nip", "book_id",
                    F.col("qty").cast("string").alias("quantity_sold"), "unit_price",
                    short_decimal_text(net).alias("netto_value"),
                    short_decimal_text(gross).alias("brutto_value"))
