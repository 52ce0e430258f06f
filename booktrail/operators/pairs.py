"""Books that the same clients buy.

A pair can only be frequent if both of its books are, which leaves few books.
Each client's frequent books are cut into chunks of bounded size, and pairs are
formed chunk against chunk, so that a client who bought everything is spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 64
CLIENT = ["client_name", "client_nip"]


def books_bought_together(facts: DataFrame, percent: int = 1) -> DataFrame:
    """Frequent pairs of different books, once for each direction.

    A pair is frequent if at least ``percent`` of all clients bought both books.
    confidence is the share of the book's buyers who bought the other one as
    well; lift compares it with the other book's share of all clients.
    """
    bought = facts.select(*CLIENT, "book_id").distinct()
    clients = facts.select(*CLIENT).distinct().agg(F.count(F.lit(1)).alias("n"))
    n = clients.first().n
    buyers = bought.groupBy("book_id").agg(F.count(F.lit(1)).alias("buyers")).filter(100 * F.col("buyers") >= percent * n)
    chunk = F.pmod(F.xxhash64("book_id"), F.greatest(F.ceil(F.lit(buyers.count() / CHUNK)), F.lit(1)))
    chunks = (bought.join(buyers.select("book_id"), "book_id").groupBy(*CLIENT, chunk.alias("chunk"))
              .agg(F.collect_list("book_id").alias("books")))
    other = chunks.select(*CLIENT, F.col("chunk").alias("other_chunk"), F.col("books").alias("other_books"))
    pairs = (chunks.join(other, CLIENT).filter(F.col("chunk") <= F.col("other_chunk"))
             .select(F.explode("books").alias("x"), "other_books").select("x", F.explode("other_books").alias("y"))
             .filter(F.col("x") != F.col("y")))
    # within a chunk a pair comes both ways round, across chunks once
    together = (pairs.groupBy("x", "y").agg(F.count(F.lit(1)).alias("c"))
                .groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).agg(F.max("c").alias("clients"))
                .filter(100 * F.col("clients") >= percent * n))
    ways = together.select(F.explode(F.array(F.struct(F.col("a").alias("book_id"), F.col("b").alias("other_book_id")),
                                             F.struct(F.col("b").alias("book_id"), F.col("a").alias("other_book_id")))).alias("w"), "clients")
    of_other = buyers.select(F.col("book_id").alias("other_book_id"), F.col("buyers").alias("other_buyers"))
    confidence = F.col("clients") / F.col("buyers")
    return (ways.select("w.*", "clients").join(buyers, "book_id").join(of_other, "other_book_id")
            .select("book_id", "other_book_id", "clients", confidence.alias("confidence"),
                    (F.col("clients") * F.lit(n) / (F.col("buyers") * F.col("other_buyers"))).alias("lift")))
