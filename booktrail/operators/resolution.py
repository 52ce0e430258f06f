"""What became of quarantined sales lines.

A line is settled by the first later load that either brings a fit line of the
same sale, or brings its book in a version with which the line passes. Only the
versions of its own book can change a line's checks, and only lines whose other
checks are clean can be released, so few lines meet few versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from booktrail.functions.text import rtrim_spaces
from booktrail.operators.catalogue import BOOK_KEY, arrival, book_lines
from booktrail.operators.fact import typed_fact_columns
from booktrail.operators.rules import gross_breaks

LINE = ["load_id", "line_no"]
CATALOGUE_REASONS = ["book", "price", "gross"]


def _corrections(quarantined: DataFrame) -> DataFrame:
    """(load_id, line_no, event) of quarantined lines with the next load that kept a line of the same sale."""
    event = F.struct("received_at", F.col("load_id").alias("by"))
    # backwards through a sale's lines, the last kept one seen is the next in time
    later = (Window.partitionBy("sid_key").orderBy(F.desc("received_at"), F.desc("load_id"))
             .rowsBetween(Window.unboundedPreceding, -1))
    return (quarantined.select(*LINE, "sid_key", "received_at", "kept")
            .withColumn("event", F.last(F.when(F.col("kept"), event), ignorenulls=True).over(later))
            .filter(~F.col("kept") & F.col("event").isNotNull()).select(*LINE, "event"))


def _releases(quarantined: DataFrame, books: DataFrame, batches: DataFrame) -> DataFrame:
    """Quarantined lines with each later version of their book with which they pass, as event and book.

    A version counts if its load holds the book on one line only.
    """
    versions = (book_lines(books).join(arrival(batches), "load_id").groupBy(BOOK_KEY, "load_id", "received_at")
                .agg(F.count(F.lit(1)).alias("lines"), F.first(F.struct("country", "vat", "netto_value")).alias("version"))
                .filter(F.col("lines") == 1)
                .select(F.col(BOOK_KEY).alias("version_key"), F.struct("received_at", F.col("load_id").alias("by")).alias("event"),
                        "version", rtrim_spaces("version.netto_value").alias("price")))
    waiting = quarantined.filter(~F.col("kept") & (F.size(F.array_except("reasons", F.array(*map(F.lit, CATALOGUE_REASONS)))) == 0))
    return (waiting.join(versions, (F.col(BOOK_KEY) == F.col("version_key")) & (rtrim_spaces("unit_price") == F.col("price")))
            .filter((F.col("event") > F.struct("received_at", F.col("load_id").alias("by")))
                    & ~gross_breaks(F.col("brutto_value"), F.col("netto_value"), F.col("version.vat"))))


def resolve_quarantine(quarantined: DataFrame, books: DataFrame, batches: DataFrame) -> DataFrame:
    """Every line that is not kept with its status: corrected, released or open.

    ``quarantined`` has all staged lines with their reasons, kept ones too.
    settled_by and settled_at name the first load that settled the line.
    """
    events = (_corrections(quarantined).withColumn("status", F.lit("corrected"))
              .unionByName(_releases(quarantined, books, batches).select(*LINE, "event").withColumn("status", F.lit("released"))))
    first = events.groupBy(*LINE).agg(F.min(F.struct("event", "status")).alias("first"))
    return (quarantined.filter(~F.col("kept")).select(*LINE, "sales_id").join(first, LINE, "left")
            .select(*LINE, "sales_id", F.coalesce("first.status", F.lit("open")).alias("status"),
                    F.col("first.event.by").alias("settled_by"), F.col("first.event.received_at").alias("settled_at")))


def released_rows(quarantined: DataFrame, resolved: DataFrame, books: DataFrame, batches: DataFrame) -> DataFrame:
    """The released lines typed for the fact table with the book version that released them.

    They keep the place of their own load among all loads, so applying them never
    replaces a newer version of a sale.
    """
    settled = resolved.filter(F.col("status") == "released").select(*LINE, "settled_by")
    rows = (_releases(quarantined, books, batches).join(settled, LINE).filter(F.col("event.by") == F.col("settled_by"))
            .withColumns({"b_country": F.col("version.country"), "b_vat": F.col("version.vat")}))
    return rows.select("sid_key", "received_at", "load_id", *typed_fact_columns(strict=False))
