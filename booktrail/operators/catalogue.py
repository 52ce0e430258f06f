"""The book catalogue as it stood when each sales load arrived, and its history.

A sales load is checked against, per book id (trailing spaces removed), the
lines of the latest books load holding that id received at or before the
sales load. This is an as-of lookup. It runs as a sort within each book id
over the union of "book load" and "sales load asks for this book" events,
carrying the last book load forward. Requests are first reduced to distinct
(sales load, book) pairs, so a best-selling book adds one event per load,
not one per sale, and no pairs of loads are ever formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from booktrail.functions.text import rtrim_spaces

BOOK_KEY = "book_key"
# What the checks and the fact table need of a catalogue line.
CATALOGUE_FIELDS = ["book_line_no", "book_id", "country", "netto_value", "vat"]


def arrival(batches: DataFrame) -> DataFrame:
    return batches.select("load_id", "received_at")


def book_lines(books: DataFrame) -> DataFrame:
    """Distinct staged catalogue lines keyed by book id without trailing spaces."""
    return books.repartition("load_id", "line_no").distinct().withColumn(BOOK_KEY, rtrim_spaces("book_id"))


def catalogue_loads(requests: DataFrame, books: DataFrame, batches: DataFrame) -> DataFrame:
    """For each requested (load_id, received_at, book_key): the catalogue's books load.

    Returns (load_id, book_key, book_load_id) for requests whose book was in
    some books load received at or before the request; ties in arrival time
    go to the larger load id.
    """
    holders = (books.select(rtrim_spaces("book_id").alias(BOOK_KEY), "load_id").distinct()
               .join(arrival(batches), "load_id"))
    events = holders.select(BOOK_KEY, F.col("received_at").alias("t"), F.lit(0).alias("prio"),
                            F.col("load_id").alias("book_load_id"),
                            F.lit(None).cast("bigint").alias("load_id"))
    asks = requests.select(BOOK_KEY, F.col("received_at").alias("t"), F.lit(1).alias("prio"),
                           F.lit(None).cast("bigint").alias("book_load_id"), "load_id")
    w = (Window.partitionBy(BOOK_KEY).orderBy("t", "prio", "book_load_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = events.unionByName(asks).withColumn(
        "cat_load", F.last("book_load_id", ignorenulls=True).over(w))
    return (carried.filter((F.col("prio") == 1) & F.col("t").isNotNull() & F.col("cat_load").isNotNull())
            .select("load_id", BOOK_KEY, F.col("cat_load").alias("book_load_id")))


def catalogue_versions(books: DataFrame, batches: DataFrame) -> DataFrame:
    """Per book and books load holding it: its lines there, and the time for which they are current.

    A version is current from its load's arrival (``current_from``) until the
    next load with the book arrives (``current_to``, NULL for the last one). Of
    loads that arrive together the one with the larger id counts. ``books`` holds
    the distinct lines of the book in that load, usually one; two when a books
    file repeated the id. The table is as long as the catalogue, however many sales
    look books up in it.
    """
    lines = book_lines(books).withColumnsRenamed({"load_id": "book_load_id", "line_no": "book_line_no"})
    loads = arrival(batches).withColumnsRenamed({"load_id": "book_load_id", "received_at": "current_from"})
    held = (lines.join(loads, "book_load_id").filter(F.col("current_from").isNotNull())
            .groupBy(BOOK_KEY, "current_from", "book_load_id")
            .agg(F.sort_array(F.collect_list(F.struct("book_load_id", *CATALOGUE_FIELDS))).alias("books")))
    following = F.lead("current_from").over(Window.partitionBy(BOOK_KEY).orderBy("current_from", "book_load_id"))
    return (held.withColumn("current_to", following)
            .filter(F.col("current_to").isNull() | (F.col("current_from") < F.col("current_to")))
            .select(BOOK_KEY, "current_from", "current_to", "books"))


def latest_book_versions(books: DataFrame, batches: DataFrame) -> DataFrame:
    """Current catalogue: per book id, its line from the latest load holding it."""
    lines = book_lines(books).join(arrival(batches), "load_id", "left")
    order = F.struct(F.col("received_at"), F.col("load_id"), F.col("line_no"))
    cols = ["title", "author", "genre", "descr", "country", "netto_value", "vat",
            "brutto_value", "load_id", "line_no"]
    best = lines.groupBy(BOOK_KEY).agg(F.max_by(F.struct(*cols), order).alias("b"))
    return best.select(F.col(BOOK_KEY).alias("book_id"), *[F.col(f"b.{c}").alias(c) for c in cols])


def book_load_versions(books: DataFrame, batches: DataFrame) -> DataFrame:
    """One row per (book_key, load holding it): that load's largest-line_no line."""
    lines = book_lines(books).join(arrival(batches), "load_id")
    per_load = lines.groupBy(BOOK_KEY, "load_id").agg(
        F.max_by(F.struct("netto_value", "vat", "received_at"), "line_no").alias("v"))
    return per_load.select(BOOK_KEY, "load_id", "v.*")


def book_price_history(books: DataFrame, batches: DataFrame) -> DataFrame:
    """Validity intervals of each book's net price, one per run of equal prices."""
    v = book_load_versions(books, batches)
    w = Window.partitionBy(BOOK_KEY).orderBy("received_at", "load_id")
    price = rtrim_spaces("netto_value")
    starts = v.withColumn("new_version", F.coalesce(
        ~(price.eqNullSafe(F.lag(price).over(w))) | F.lag("load_id").over(w).isNull(), F.lit(True)))
    firsts = starts.filter(F.col("new_version"))
    return firsts.select(
        F.col(BOOK_KEY).alias("book_id"), "netto_value", "vat",
        F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(w).alias("valid_to"), "load_id")


def book_price_changes(history: DataFrame) -> DataFrame:
    """Consecutive catalogue versions with numeric prices, and the relative change."""
    def price(c):
        return F.when(F.trim(c).rlike(r"^[0-9]+(\.[0-9]+)?\z"), F.trim(c).try_cast("decimal(18,2)"))

    w = Window.partitionBy("book_id").orderBy("valid_from")
    pairs = history.select("book_id", "valid_from", price(F.col("netto_value")).alias("new_price"),
                           F.lag(price(F.col("netto_value"))).over(w).alias("old_price"),
                           F.lag("valid_from").over(w).alias("prev_from"))
    pct = F.when(F.col("old_price") != 0,
                 (F.col("new_price") - F.col("old_price")).cast("double") / F.col("old_price").cast("double"))
    return (pairs.filter(F.col("prev_from").isNotNull() & F.col("old_price").isNotNull()
                         & F.col("new_price").isNotNull())
            .select("book_id", F.col("valid_from").alias("changed_at"), "old_price", "new_price",
                    pct.alias("pct_change")))
