"""Checks on staged catalogue and sales rows, and on delivered raw lines.

Staged tables may hold the same line (load_id, line_no) more than once. Checks
that look at one line at a time run on every row and de-duplicate only their
(small) output, so the full staged table is never shuffled just to drop
copies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from booktrail.functions.text import (breaks_nonnegative_id, is_amount_text, is_blank,
                                      parse_iso_date, rtrim_spaces)
from booktrail.schemas import BOOKS, SALES, SPECS, StagingSpec
from booktrail.sources.feed import parse_feed_lines

LINE = ["load_id", "line_no"]


def _unpivot_hits(df: DataFrame, hits: list[Column], keep: list[str]) -> DataFrame:
    """Explode a list of nullable structs, one per column check, keeping the non-null."""
    arr = F.filter(F.array(*hits), lambda x: x.isNotNull())
    return df.select(*keep, F.explode(arr).alias("hit")).select(*keep, "hit.*")


def width_violations(staged: DataFrame, spec: StagingSpec) -> DataFrame:
    """Values longer than their staging column, per distinct line and column."""
    hits = [F.when(F.length(c.name) > c.width,
                   F.struct(F.lit(c.name).alias("column_name"),
                            F.length(c.name).cast("int").alias("length")))
            for c in spec.columns]
    too_long = reduce(lambda a, b: a | b, [F.length(c.name) > c.width for c in spec.columns])
    out = _unpivot_hits(staged.filter(too_long), hits, LINE)
    return out.select(F.lit(spec.table).alias("table_name"), *LINE, "column_name", "length").distinct()


def field_width_violations(books: DataFrame, sales: DataFrame) -> DataFrame:
    return width_violations(books, BOOKS).unionByName(width_violations(sales, SALES))


def required_violations(staged: DataFrame, spec: StagingSpec) -> DataFrame:
    """Required fields NULL or blank, and optional fields NULL, per distinct line."""
    hits = []
    for c in spec.columns:
        if c.required:
            problem = F.when(F.col(c.name).isNull(), "null").when(is_blank(c.name), "blank")
        else:
            problem = F.when(F.col(c.name).isNull(), "null")
        hits.append(F.when(problem.isNotNull(),
                           F.struct(F.lit(c.name).alias("column_name"), problem.alias("problem"))))
    out = _unpivot_hits(staged, hits, LINE)
    return out.select(F.lit(spec.table).alias("table_name"), *LINE, "column_name", "problem").distinct()


def required_field_violations(books: DataFrame, sales: DataFrame) -> DataFrame:
    return required_violations(books, BOOKS).unionByName(required_violations(sales, SALES))


def fact_cast_failures(sales: DataFrame) -> DataFrame:
    """Staged sales values the fact table cannot type: dates and amounts."""
    checks = [("sale_date", parse_iso_date("sale_date").isNotNull())] + [
        (c, is_amount_text(c)) for c in ("unit_price", "netto_value", "brutto_value")]
    hits = [F.when(~ok, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
            for c, ok in checks]
    return _unpivot_hits(sales, hits, LINE).distinct()


def id_negatives(staged: DataFrame, key: str) -> DataFrame:
    """Lines whose id is not an optionally signed integer or is below zero."""
    return staged.filter(breaks_nonnegative_id(key)).select(*LINE, key).distinct()


def id_duplicates(staged: DataFrame, key: str) -> DataFrame:
    """Ids (trailing spaces removed) on two or more distinct lines of one load.

    Lines are dealt out before copies are dropped, so that no task has to remember
    all lines of a large file.
    """
    lines = staged.select(*LINE, rtrim_spaces(key).alias(key)).repartition(*LINE).distinct()
    return (lines.groupBy("load_id", key).agg(F.count(F.lit(1)).alias("lines"))
            .filter(F.col("lines") >= 2))


def dedupe_lines(staged: DataFrame, spec: StagingSpec) -> DataFrame:
    """One row per (load_id, line_no) with its columns and the number of copies.

    Copies of a line are equal in every column, so grouping by the whole row
    gives one group per line; hashing on (load_id, line_no) first keeps the
    copies of a line together, and a line can never be a hot key.
    """
    return (staged.repartition(*LINE).groupBy(*LINE, *spec.names)
            .agg(F.count(F.lit(1)).alias("copies"))
            .select(*LINE, *spec.names, "copies"))


def distinct_lines(staged: DataFrame) -> DataFrame:
    """Staged lines with repeated deliveries of a (load_id, line_no) dropped.

    Copies of a line are equal in every column, so a distinct over the row,
    inside a shuffle on (load_id, line_no), keeps one of them.
    """
    return staged.repartition(*LINE).distinct()


def _nonempty_data_line(raw: Column, line_no: Column) -> Column:
    # A line is empty when it has no bytes apart from one trailing CR.
    return (line_no != 1) & (F.length(raw) > 0) & (F.hex(raw) != F.lit("0D"))


def batch_row_counts(batches: DataFrame, books: DataFrame, sales: DataFrame,
                     lines: DataFrame) -> DataFrame:
    """Lines per delivered load, as delivered and distinct."""
    def counts(df: DataFrame, kind: str) -> DataFrame:
        return (df.groupBy("load_id").agg(F.count(F.lit(1)).alias("delivered_rows"),
                                          F.count_distinct("line_no").alias("distinct_lines"))
                .withColumn("_kind", F.lit(kind)).withColumn("_layout", F.lit("rows")))

    raw = (lines.filter(_nonempty_data_line(F.col("raw"), F.col("line_no")))
           .groupBy("load_id").agg(F.count(F.lit(1)).alias("delivered_rows"))
           .withColumn("distinct_lines", F.col("delivered_rows"))
           .withColumn("_kind", F.lit(None).cast("string")).withColumn("_layout", F.lit("lines")))
    allc = counts(books, "books").unionByName(counts(sales, "sales")).unionByName(raw)
    b = batches.select("load_id", "kind", "layout")
    cond = ((b.load_id == allc.load_id) & (b.layout == allc._layout)
            & (allc._kind.isNull() | (b.kind == allc._kind)))
    j = b.join(allc, cond, "left")
    return j.select(b.load_id, "kind", "layout",
                    F.coalesce("delivered_rows", F.lit(0)).cast("bigint").alias("delivered_rows"),
                    F.coalesce("distinct_lines", F.lit(0)).cast("bigint").alias("distinct_lines"),
                    F.coalesce(F.col("delivered_rows") == 0, F.lit(True)).alias("is_empty"))


def load_manifest_check(batches: DataFrame, books: DataFrame, sales: DataFrame,
                        lines: DataFrame) -> DataFrame:
    """Staged and raw rows checked against the load manifest."""
    expected = [("book_feed", books, "books", "rows"),
                ("sale_feed", sales, "sales", "rows"),
                ("feed_lines", lines, None, "lines")]
    b = batches.select("load_id", "kind", "layout")
    parts = []
    for name, df, kind, layout in expected:
        per_load = df.groupBy("load_id").agg(F.count(F.lit(1)).alias("rows"))
        j = per_load.join(b, "load_id", "left")
        right = F.col("layout") == layout
        if kind is not None:
            right = right & (F.col("kind") == kind)
        problem = F.when(F.col("layout").isNull(), "unknown_load").when(~F.coalesce(right, F.lit(False)),
                                                                         "wrong_load")
        parts.append(j.select(F.lit(name).alias("table_name"), "load_id", problem.alias("problem"), "rows")
                     .filter(F.col("problem").isNotNull()))
        want = b.filter(F.col("layout") == layout)
        if kind is not None:
            want = want.filter(F.col("kind") == kind)
        parts.append(want.join(per_load, "load_id", "left_anti")
                     .select(F.lit(name).alias("table_name"), "load_id",
                             F.lit("no_rows").alias("problem"), F.lit(0).cast("bigint").alias("rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _line_problems(parsed: DataFrame) -> DataFrame:
    """Parsed data lines with the first reason and column for which their file's load would fail, NULL for good lines."""
    def first_failing(spec: StagingSpec, test) -> Column:
        expr = F.lit(None).cast("string")
        for i, c in reversed(list(enumerate(spec.columns))):
            expr = F.when(test(F.col("fields")[i], c), F.lit(c.name)).otherwise(expr)
        return expr

    def per_kind(fn) -> Column:
        return F.when(F.col("kind") == "books", fn(BOOKS)).when(F.col("kind") == "sales", fn(SALES))

    width_col = per_kind(lambda s: first_failing(s, lambda v, c: F.length(v) > c.width))
    required_col = per_kind(lambda s: first_failing(s, lambda v, c: F.lit(c.required) & is_blank(v)))
    reason = (F.when(F.col("undecodable"), "undecodable")
              .when(F.col("n_fields") != 9, "field_count")
              .when(width_col.isNotNull(), "width")
              .when(required_col.isNotNull(), "required"))
    column = F.when(reason == "width", width_col).when(reason == "required", required_col)
    return parsed.select("load_id", "line_no", "kind", "fields", reason.alias("reason"), column.alias("column"))


def reject_malformed_lines(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """Every delivered data line that would make its file fail to load."""
    return (_line_problems(parse_feed_lines(lines, batches))
            .filter(F.col("reason").isNotNull())
            .select("load_id", "line_no", "reason", "column"))


def split_feed_lines(lines: DataFrame, batches: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Data lines of delivered files as (books rows, sales rows, malformed lines with their reason).

    Lines are judged one by one, so a malformed one leaves the rest of its file usable.
    """
    marked = _line_problems(parse_feed_lines(lines, batches))

    def rows(spec: StagingSpec) -> DataFrame:
        return marked.filter(F.col("reason").isNull() & (F.col("kind") == spec.kind)).select(
            *[F.col("fields")[i].alias(c) for i, c in enumerate(spec.names)], *LINE)

    malformed = marked.filter(F.col("reason").isNotNull()).select(*LINE, "kind", "reason", "column", "fields")
    return rows(BOOKS), rows(SALES), malformed


def ingest_feed_files(lines: DataFrame, batches: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """Staged rows of every accepted file of ``kind``, and the rejected files.

    A file is rejected whole when any data line fails; the rejection names its
    first bad line and reason. Accepted lines bind fields by position in
    header order, with text exactly as decoded.
    """
    spec = SPECS[kind]
    loads = batches.filter((F.col("kind") == kind) & (F.col("layout") == "lines")).select("load_id", "kind")
    own = lines.join(loads.select("load_id"), "load_id", "left_semi")
    parsed = parse_feed_lines(own, batches)
    problems = _line_problems(parsed).filter(F.col("reason").isNotNull())
    rejected = (problems.groupBy("load_id")
                .agg(F.min_by(F.struct("line_no", "reason", "column"), "line_no").alias("first"))
                .select("load_id", "first.line_no", "first.reason", "first.column"))
    accepted = parsed.join(rejected.select("load_id"), "load_id", "left_anti")
    rows = accepted.select("load_id", "line_no",
                           *[F.col("fields")[i].alias(c) for i, c in enumerate(spec.names)])
    return rows, rejected
