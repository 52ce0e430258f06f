"""Loading delivered files from raw lines into staging, with rejection and rule checks.

A file is accepted or rejected whole. Accepted files replace their own
staging partition (``load_id=<id>``); rejected files are recorded with their
first bad line and reason; each accepted file's rule suite runs and its first
failure is appended to the error log. A sales file is checked against the
books file delivered just before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from booktrail.functions.text import rtrim_spaces
from booktrail.operators import audit, rules, staging
from booktrail.operators.catalogue import BOOK_KEY, CATALOGUE_FIELDS
from booktrail.plans.load_cycle import EMPTY_VALUE, TABLE_LABEL, _message
from booktrail.sources.files import list_names, path_exists, replace_path, staging_path


def replace_partitions(spark: SparkSession, rows: DataFrame, target: str, key: str = "load_id",
                       emptied: list[int] | None = None) -> list[str]:
    """Write ``rows`` partitioned by ``key`` and move each new partition onto ``target``.

    Partitions of ``target`` for other keys are left alone; a replaced
    partition's old folder is kept aside by the move. The keys in ``emptied``
    have no rows any more, so theirs are replaced by empty ones.
    """
    tmp = staging_path(target)
    rows.write.partitionBy(key).parquet(tmp)
    moved = []
    for name in list_names(spark, tmp):
        if name.startswith(f"{key}="):
            replace_path(spark, os.path.join(tmp, name), os.path.join(target, name))
            moved.append(name)
    for value in emptied or []:
        name = f"{key}={value}"
        if path_exists(spark, os.path.join(target, name)):
            tmp = staging_path(os.path.join(target, name))
            rows.drop(key).limit(0).write.parquet(tmp)
            replace_path(spark, tmp, os.path.join(target, name))
            moved.append(name)
    return moved


def previous_books_file(batches: DataFrame) -> DataFrame:
    """For each sales 'lines' file, the books 'lines' file received last before it."""
    files = batches.filter(F.col("layout") == "lines").select("load_id", "kind", "received_at")
    w = (Window.orderBy("received_at", "load_id").rowsBetween(Window.unboundedPreceding, -1))
    marked = files.withColumn("books_load_id", F.last(
        F.when(F.col("kind") == "books", F.col("load_id")), ignorenulls=True).over(w))
    return marked.filter(F.col("kind") == "sales").select("load_id", "books_load_id")


def catalogue_from_files(pairs: DataFrame, books_rows: DataFrame) -> DataFrame:
    """Catalogue per (sales load, book) from the one books file paired with each sales file."""
    lines = books_rows.withColumn(BOOK_KEY, rtrim_spaces("book_id")).select(
        F.col("load_id").alias("book_load_id"), BOOK_KEY, F.col("line_no").alias("book_line_no"),
        "book_id", "title", "author", "genre", "descr", "country", "netto_value", "vat", "brutto_value")
    return (pairs.join(lines, F.col("books_load_id") == F.col("book_load_id"))
            .groupBy("load_id", BOOK_KEY)
            .agg(F.sort_array(F.collect_list(F.struct("book_load_id", *CATALOGUE_FIELDS))).alias("books")))


def _append_log(spark: SparkSession, failures: DataFrame, headers: DataFrame, log_dir: str, kind: str) -> None:
    written = os.path.join(log_dir, "headers")
    if path_exists(spark, written):  # ids go on after those of earlier runs
        headers = headers.select("error_log_id").unionByName(spark.read.parquet(written).select("error_log_id"))
    numbered = audit.assign_log_ids(failures.select("load_id", "rule").distinct(), audit.max_log_id(headers),
                                    ["load_id"]).persist()
    numbered.select("error_log_id",
                    F.concat(F.lit(f"Check failed on {TABLE_LABEL[kind]}: "), _message(F.col("rule")))
                    .alias("error_description"),
                    F.current_timestamp().alias("error_date"), F.current_user().alias("username"),
                    F.lit(os.uname().nodename).alias("hostname")) \
        .write.mode("append").parquet(os.path.join(log_dir, "headers"))
    failures.join(numbered, ["load_id", "rule"]).select(
        "error_log_id", F.col("logged_value").alias("error_description")) \
        .write.mode("append").parquet(os.path.join(log_dir, "details"))
    numbered.unpersist()


def ingest_files(spark: SparkSession, lines: DataFrame, batches: DataFrame, kind: str, staging_target: str,
                 rejects_target: str, log_dir: str, headers: DataFrame,
                 books_rows: DataFrame | None = None) -> DataFrame:
    """Ingest every delivered ``kind`` file; returns the staged rows of accepted files.

    A file that holds only its header is accepted: it empties its staged rows
    and is logged as empty.
    For sales files ``books_rows`` are the staged rows of ingested books files.
    """
    rows, rejected = staging.ingest_feed_files(lines, batches, kind)
    rows = rows.persist()
    accepted = (lines.select("load_id").distinct().join(batches.filter(F.col("kind") == kind).select("load_id"), "load_id", "left_semi")
                .join(rejected.select("load_id"), "load_id", "left_anti"))
    loads = (accepted.join(rows.select("load_id", F.lit(True).alias("has_lines")).distinct(), "load_id", "left")
             .select("load_id", F.coalesce("has_lines", F.lit(False)).alias("has_lines"))).persist()
    replace_partitions(spark, rows, staging_target, emptied=[r.load_id for r in loads.filter(~F.col("has_lines")).collect()])
    rejected.write.mode("append").parquet(rejects_target)
    if kind == "books":
        checks, line_rules = rules.book_line_checks(rows, ["load_id"]), rules.BOOK_LINE_RULES
    else:
        cat = catalogue_from_files(previous_books_file(batches), books_rows)
        checks, line_rules = rules.sales_line_checks(rows, books_rows, batches, catalogue=cat), rules.SALES_LINE_RULES
    _append_log(spark, first_failures(checks, line_rules, loads, kind), headers, log_dir, kind)
    loads.unpersist()
    return rows


def first_failures(checks: DataFrame, line_rules: list, loads: DataFrame, kind: str) -> DataFrame:
    """(load_id, rule, logged_value) of each load's first failing rule; a load without lines fails the first rule."""
    names = F.array(*[F.lit(n) for n in (rules.BOOK_RULES if kind == "books" else rules.SALES_RULES)])
    res = rules.first_failures(rules.line_failures(checks, line_rules), loads)
    values = F.when(F.size("logged_values") == 0, F.array(F.lit(EMPTY_VALUE[kind]))).otherwise(F.col("logged_values"))
    return res.filter(F.col("first_failed_rule").isNotNull()).select(
        "load_id", F.element_at(names, F.col("first_failed_rule").cast("int")).alias("rule"), F.explode(values).alias("logged_value"))


class FileRejected(ValueError):
    """A delivered file holds a malformed row, so none of its rows are staged."""


def split_rejects(rows: DataFrame, spec) -> tuple[DataFrame, DataFrame]:
    """Split rows read by ``read_delimited`` into good rows and rejects with a reason.

    A reject names the first failure: 'undecodable' (a byte that has no
    character), 'field_count' (the parser kept the raw line in
    ``_corrupt_record``), 'width' or 'required', with the failing column for
    the last two and the raw line when there is one.
    """
    width = F.lit(None).cast("string")
    required = F.lit(None).cast("string")
    for c in reversed(spec.columns):
        width = F.when(F.length(c.name) > c.width, F.lit(c.name)).otherwise(width)
        if c.required:
            required = F.when(F.coalesce(F.trim(c.name) == "", F.lit(True)), F.lit(c.name)).otherwise(required)
    # a byte without a character in the file's encoding was read as U+FFFD
    undecodable = F.contains(F.concat_ws("", "_corrupt_record", *spec.names), F.lit("\ufffd"))
    reason = (F.when(undecodable, "undecodable").when(F.col("_corrupt_record").isNotNull(), "field_count")
              .when(width.isNotNull(), "width").when(required.isNotNull(), "required"))
    column = F.when(reason == "width", width).when(reason == "required", required)
    marked = rows.select("*", reason.alias("reason"), column.alias("column"))
    good = marked.filter(F.col("reason").isNull()).select(*spec.names)
    rejects = marked.filter(F.col("reason").isNotNull()).select(
        "reason", "column", F.col("_corrupt_record").alias("raw"), *spec.names)
    return good, rejects


def load_delimited_file(spark: SparkSession, path: str, spec, load_id: int) -> DataFrame:
    """Read one delivered file (tab-separated, code page 1250) into staging rows, or reject it whole.

    All columns and the corrupt-record column are evaluated together, so a
    wrong field count is never hidden by column pruning.
    """
    from booktrail.sources.files import read_delimited

    good, rejects = split_rejects(read_delimited(spark, path, spec, cp1250=True).persist(), spec)
    bad = rejects.limit(5).collect()
    if bad:
        raise FileRejected(f"{path}: {[(r.reason, r.column) for r in bad]}")
    return good.withColumn("load_id", F.lit(load_id).cast("bigint"))
