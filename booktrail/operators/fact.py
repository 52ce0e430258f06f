"""Typing staged sales into the fact layout and replacing fact rows by key.

Applying sales loads one after another, each replacing the fact rows whose
sales_id (trailing spaces ignored) it carries, ends with: for every key touched
by some kept line, that key's line from the latest load; every other fact row
unchanged. Quarantine rules depend only on the load itself, its catalogue and
its run date, never on the fact table, so the in-order result is computed in
one pass: old rows and kept lines are sorted by (arrival time, load id) within
each key, and the last one stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from booktrail.functions.text import (AMOUNT_TYPE, is_number_text, month_of_date_text, parse_amount,
                                      parse_iso_date, rtrim_spaces)
from booktrail.operators.catalogue import BOOK_KEY, catalogue_loads
from booktrail.operators.rules import fit_fact_lines
from booktrail.schemas import FACT_COLUMNS, FACT_SCHEMA

LINE = ["load_id", "line_no"]


def _with_book(checks: DataFrame) -> DataFrame:
    """One row per (sales line, catalogue line), catalogue fields prefixed ``b_``."""
    return checks.select("*", F.explode("books").alias("b")).select(
        "*", *[F.col(f"b.{c}").alias(f"b_{c}") for c in ("book_load_id", "book_line_no", "country", "vat",
                                                         "netto_value")]).drop("b")


def typed_fact_columns(strict: bool = True) -> list[Column]:
    """The twelve fact columns from a sales line joined with its book (``b_`` fields).

    Strict typing gives NULL for a value that is not a real yyyy-MM-dd date
    or not an amount with at most two decimals; lenient typing rounds a
    trimmed number to cents.
    """
    def amount(c: Column) -> Column:
        return parse_amount(c) if strict else F.when(is_number_text(c), F.trim(c).try_cast(AMOUNT_TYPE))

    return [
        F.col("sales_id"),
        F.col("b_country").alias("country"),
        month_of_date_text("sale_date").alias("sale_month"),
        parse_iso_date("sale_date").alias("sale_date"),
        F.col("client_name"), F.col("client_nip"), F.col("book_id"), F.col("quantity_sold"),
        amount(F.col("unit_price")).alias("unit_price"),
        amount(F.col("netto_value")).alias("netto_value"),
        amount(F.col("b_vat")).alias("vat"),
        amount(F.col("brutto_value")).alias("brutto_value"),
    ]


def build_sales_fact(checks: DataFrame) -> DataFrame:
    """Every distinct staged sales line paired with each of its catalogue lines, typed."""
    j = _with_book(checks)
    return j.select(*LINE, F.col("b_book_load_id").alias("book_load_id"),
                    F.col("b_book_line_no").alias("book_line_no"), *typed_fact_columns(strict=True))


def upsert_batch(fact: DataFrame, batch_checks: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Replace fact rows by key with one load's lines joined to their books.

    Returns (new fact table, inserted rows, problems). Problems lists inserted
    rows with an untypable or NULL value and sales ids inserted twice; the new
    table may only be published when it is empty. Keys the batch carries are
    removed even when their line has no book and is not reinserted.
    """
    inserted = _with_book(batch_checks).select(*typed_fact_columns(strict=False))
    null_any = F.lit(False)
    for c in FACT_COLUMNS:
        null_any = null_any | F.col(c).isNull()
    untyped = inserted.filter(null_any).select("sales_id", F.lit("untyped").alias("problem"))
    repeated = (inserted.groupBy(rtrim_spaces("sales_id").alias("sales_id")).count().filter(F.col("count") > 1)
                .select("sales_id", F.lit("repeated_key").alias("problem")))
    problems = untyped.unionByName(repeated)
    keys = batch_checks.select(F.col("sid_key")).distinct()
    kept = fact.join(keys, rtrim_spaces(fact["sales_id"]) == keys["sid_key"], "left_anti")
    return kept.unionByName(inserted.select(*FACT_COLUMNS)), inserted, problems


def staged_key_deletions(fact: DataFrame, sales: DataFrame, books: DataFrame,
                         batches: DataFrame) -> DataFrame:
    """Fact rows staged sales would remove, and whether the first load reinserts them."""
    lines = (sales.select("load_id", rtrim_spaces("sales_id").alias("sid_key"),
                          rtrim_spaces("book_id").alias(BOOK_KEY)).distinct()
             .join(batches.select("load_id", "received_at"), "load_id", "left"))
    requests = lines.select("load_id", "received_at", BOOK_KEY).distinct()
    has_book = catalogue_loads(requests.filter(F.col("received_at").isNotNull()), books, batches) \
        .select("load_id", BOOK_KEY, F.lit(True).alias("has_book"))
    per_load = (lines.join(has_book, ["load_id", BOOK_KEY], "left")
                .groupBy("sid_key", "load_id", "received_at")
                .agg(F.coalesce(F.bool_or("has_book"), F.lit(False)).alias("reinserted")))
    first = per_load.groupBy("sid_key").agg(
        F.min_by(F.struct("load_id", "reinserted"), F.struct("received_at", "load_id")).alias("f"))
    return (fact.select("sales_id").join(first, rtrim_spaces(fact["sales_id"]) == first["sid_key"])
            .select("sales_id", F.col("f.load_id").alias("first_load_id"), F.col("f.reinserted").alias("reinserted")))


def kept_fact_rows(quarantined: DataFrame) -> DataFrame:
    """Kept lines typed for the fact table, with their key and arrival order."""
    kept = _with_book(quarantined.filter(F.col("kept")))
    return kept.select("sid_key", "received_at", "load_id", *typed_fact_columns(strict=False))


def kept_rows_of(rows: DataFrame) -> DataFrame:
    """The same as ``kept_fact_rows`` from staged rows checked one by one (``rules.sales_row_checks``)."""
    return fit_fact_lines(rows, typed_fact_columns(strict=False))


def _mark(columns: list[Column]) -> Column:
    """16 bytes that stand for a whole fact row, given as its columns in order: equal only for equal rows."""
    row = F.struct(*[c.cast(f.dataType).alias(f.name) for c, f in zip(columns, FACT_SCHEMA, strict=True)])
    return F.substring(F.unhex(F.sha2(F.to_json(row), 256)), 1, 16).alias("mark")


def kept_marks_of(rows: DataFrame) -> DataFrame:
    """The same as ``kept_rows_of`` with a ``mark`` in place of each row's values, to tell whether rows differ."""
    return fit_fact_lines(rows, [_mark(typed_fact_columns(strict=False))])


def _newest(base: DataFrame, rows: DataFrame, order: list[Column]) -> DataFrame:
    """Rows of both tables that no other row of their sale (``sid_key``) replaces; ``order`` has the newest first.

    Of ``rows`` one stays per sale, of ``base`` all that come first equally. Checked
    lines are already dealt out by sale, so only ``base`` is shuffled here.
    """
    sale = Window.partitionBy("sid_key").orderBy(*order)
    both = base.repartition("sid_key").withColumn("is_base", F.lit(True)).unionByName(rows.withColumn("is_base", F.lit(False)))
    return (both.withColumns({"place": F.rank().over(sale), "number": F.row_number().over(sale)})
            .filter((F.col("place") == 1) & (F.col("is_base") | (F.col("number") == 1))))


def apply_in_order(fact: DataFrame, kept_rows: DataFrame) -> DataFrame:
    """Fact table after applying every load's kept rows in arrival order."""
    base = fact.select(rtrim_spaces("sales_id").alias("sid_key"), F.lit(None).cast("timestamp").alias("received_at"),
                       F.lit(None).cast("bigint").alias("load_id"), *FACT_COLUMNS)
    rows = kept_rows.select("sid_key", "received_at", "load_id", *FACT_COLUMNS)
    return _newest(base, rows, [F.col("is_base"), F.desc("received_at"), F.desc("load_id")]).select(*FACT_COLUMNS)


def fold_loads(base: DataFrame, kept_rows: DataFrame) -> DataFrame:
    """``base`` with the kept rows of some loads folded in, and the load each row comes from.

    Adds applied_load_id and applied_at (that load's arrival), both NULL for rows
    that no load brought. ``base`` may be the result of an earlier fold: a row
    gives way only to one of a later load. So folding loads at once, in parts, in
    any order or twice ends with the same table.
    """
    for name, kind in (("applied_load_id", "bigint"), ("applied_at", "timestamp")):
        base = base if name in base.columns else base.withColumn(name, F.lit(None).cast(kind))
    columns = [*FACT_COLUMNS, "applied_load_id", "applied_at"]
    rows = kept_rows.withColumnsRenamed({"load_id": "applied_load_id", "received_at": "applied_at"}).select("sid_key", *columns)
    base = base.select(rtrim_spaces("sales_id").alias("sid_key"), *columns)
    unloaded = F.col("is_base") & F.col("applied_at").isNull()
    order = [unloaded, F.desc("applied_at"), F.desc("applied_load_id"), F.desc("is_base")]
    return _newest(base, rows, order).select(*columns)


def change_summary(fact: DataFrame, kept_rows: DataFrame, lines: DataFrame,
                   batches: DataFrame) -> DataFrame:
    """Per sales load in arrival order: inserted, updated, unchanged and quarantined lines.

    ``lines`` has every distinct staged line. Each kept line is one of
    ``kept_rows``, so the others are the quarantined ones. Rows of a sale are
    compared by their marks, so that no whole row is shuffled; ``kept_rows`` may
    come from ``kept_marks_of``.
    """
    mark = _mark([F.col(c) for c in FACT_COLUMNS])
    if "mark" not in kept_rows.columns:
        kept_rows = kept_rows.withColumn("mark", mark)
    base = fact.select(rtrim_spaces("sales_id").alias("sid_key"), F.lit(0).alias("stage"),
                       F.lit(None).cast("timestamp").alias("received_at"),
                       F.lit(None).cast("bigint").alias("load_id"), mark)
    new = kept_rows.select("sid_key", F.lit(1).alias("stage"), "received_at", "load_id", "mark")
    w = Window.partitionBy("sid_key").orderBy("stage", "received_at", "load_id")
    prev = F.lag("mark").over(w)
    seq = base.repartition("sid_key").unionByName(new).withColumn("prev", prev).filter(F.col("stage") == 1)
    kind = (F.when(F.col("prev").isNull(), "inserted")
            .when((F.col("prev") == F.col("mark")), "unchanged").otherwise("updated"))
    applied = seq.groupBy("load_id").agg(
        F.count_if(kind == "inserted").alias("inserted"),
        F.count_if(kind == "updated").alias("updated"),
        F.count_if(kind == "unchanged").alias("unchanged"))
    staged = lines.groupBy("load_id").agg(F.count(F.lit(1)).alias("lines"))
    loads = batches.filter((F.col("kind") == "sales") & (F.col("layout") == "rows")).select("load_id", "received_at")
    out = loads.join(applied, "load_id", "left").join(staged, "load_id", "left").select(
        "load_id", "received_at", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("inserted", "updated", "unchanged", "lines")])
    quarantined = F.col("lines") - F.col("inserted") - F.col("updated") - F.col("unchanged")
    return out.select("load_id", "received_at", "inserted", "updated", "unchanged", quarantined.alias("quarantined"))
