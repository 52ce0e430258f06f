"""One whole load cycle, and appending suite failures to the error log.

The cycle for one sales load: empty the error log (details, then headers,
with header ids still rising after the reset), run the books rules on the
catalogue current at the load's arrival and the sales rules on the load, log
each suite's first failure, replace fact rows by key even when a rule failed
(by default; ``on_failure="raise"`` stops instead), and
write the four XML reports over the whole new fact table.
"""

from __future__ import annotations

import os
import socket

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from booktrail.operators import audit, fact, rules, xml_reports
from booktrail.operators.catalogue import BOOK_KEY, book_lines
from booktrail.operators.relational import persist_tracked
from booktrail.schemas import ERROR_DETAIL_SCHEMA, ERROR_LOG_SCHEMA
from booktrail.sources.files import replace_path, staging_path
from booktrail.sources.versions import VersionedTable

TABLE_LABEL = {"books": "book staging", "sales": "sale staging"}
EMPTY_VALUE = {"books": "No rows in book staging", "sales": "No rows in sale staging"}


class ValidationFailed(RuntimeError):
    """A rule suite failed and the cycle was asked to stop."""


class PublishFailed(RuntimeError):
    """The new fact table could not be typed or keyed; the old one is kept."""


def catalogue_at(books: DataFrame, batches: DataFrame, at) -> DataFrame:
    """Catalogue lines as of time ``at``: each book id's lines from its latest load by then."""
    lines = book_lines(books).join(batches.select("load_id", "received_at"), "load_id")
    lines = lines.filter(F.col("received_at") <= F.lit(at))
    latest = lines.groupBy(BOOK_KEY).agg(F.max_by("load_id", F.struct("received_at", "load_id")).alias("load_id"))
    return lines.join(latest, [BOOK_KEY, "load_id"])


def _books_failure(catalogue: DataFrame) -> DataFrame:
    """(rule name, logged value) rows of the books suite's first failure on one catalogue."""
    checks = rules.book_line_checks(catalogue.withColumn("_batch", F.lit(0)), ["_batch"])
    checks = checks.withColumn("load_id", F.col("_batch"))
    fails = rules.line_failures(checks, rules.BOOK_LINE_RULES)
    loads = catalogue.agg((F.count(F.lit(1)) > 0).alias("has_lines")).select(
        F.lit(0).alias("load_id"), "has_lines")
    first = rules.first_failures(fails, loads)
    return _explode_first(first, rules.BOOK_RULES, "books")


def _explode_first(first: DataFrame, names: list[str], kind: str) -> DataFrame:
    arr = F.array(*[F.lit(n) for n in names])
    values = F.when(F.col("first_failed_rule") == 1, F.array(F.lit(EMPTY_VALUE[kind]))).otherwise(F.col("logged_values"))
    return (first.filter(F.col("first_failed_rule").isNotNull())
            .select(F.lit(kind).alias("suite"), F.element_at(arr, F.col("first_failed_rule")).alias("rule"),
                    F.explode(values).alias("logged_value")))


def suite_failures(sales: DataFrame, books: DataFrame, batches: DataFrame, load_id: int) -> DataFrame:
    """(suite, rule, logged_value) of the books and sales suites' first failures for one load."""
    at = batches.filter(F.col("load_id") == load_id).select("received_at").first()[0]
    books_part = _books_failure(persist_tracked(catalogue_at(books, batches, at)))
    batch = sales.filter(F.col("load_id") == F.lit(load_id))
    checks = rules.sales_line_checks(batch, books, batches)
    loads = batches.filter(F.col("load_id") == load_id).select("load_id").join(
        batch.select("load_id").distinct().withColumn("has_lines", F.lit(True)), "load_id", "left") \
        .select("load_id", F.coalesce("has_lines", F.lit(False)).alias("has_lines"))
    first = rules.first_failures(rules.line_failures(checks, rules.SALES_LINE_RULES), loads)
    return books_part.unionByName(_explode_first(first, rules.SALES_RULES, "sales")), checks


def _message(rule: F.Column) -> F.Column:
    texts = F.create_map(*[x for k, v in rules.RULE_MESSAGES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(texts[rule], rule)


def _headers(spark: SparkSession, failures: DataFrame, id_base: int):
    suites = failures.select("suite", "rule").distinct().collect()
    order = {"books": 1, "sales": 2}
    rows = []
    for i, r in enumerate(sorted(suites, key=lambda r: order[r.suite])):
        rows.append((id_base + i + 1, r.suite, r.rule))
    ids = spark.createDataFrame(rows, "error_log_id bigint, suite string, rule string") if rows else None
    return ids


def run_sales_load(spark: SparkSession, sales: DataFrame, books: DataFrame, batches: DataFrame,
                   facts: DataFrame, headers: DataFrame, load_id: int, out_dir: str,
                   on_failure: str = "continue", user: str | None = None,
                   host: str | None = None) -> DataFrame:
    """Run the cycle for ``load_id`` writing under ``out_dir``; returns the new log entries.

    Written: ``error_log/headers`` and ``error_log/details`` (the reset log
    with the new entries), ``fact`` (a new version of the fact table, only when it types
    and keys cleanly) and ``reports/<name>`` (ordered XML part files).
    """
    id_base = headers.select(F.coalesce(F.max("error_log_id"), F.lit(0))).first()[0]
    log_dir = os.path.join(out_dir, "error_log")
    # Reset: details first, then headers, as empty tables.
    for name, schema in (("details", ERROR_DETAIL_SCHEMA), ("headers", ERROR_LOG_SCHEMA)):
        tmp = staging_path(os.path.join(log_dir, name))
        spark.createDataFrame([], schema).write.parquet(tmp)
        replace_path(spark, tmp, os.path.join(log_dir, name))

    failures, checks = suite_failures(sales, books, batches, load_id)
    failures = failures.cache()
    ids = _headers(spark, failures, id_base)
    entries = spark.createDataFrame([], "error_log_id bigint, rule string, logged_value string")
    if ids is not None:
        entries = failures.join(ids, ["suite", "rule"]).select("error_log_id", "rule", "logged_value")
        user_col = F.lit(user) if user else F.current_user()
        host_col = F.lit(host or socket.gethostname())
        new_headers = ids.select(
            "error_log_id",
            F.concat(F.lit("Check failed on "),
                     F.when(F.col("suite") == "books", TABLE_LABEL["books"]).otherwise(TABLE_LABEL["sales"]),
                     F.lit(": "), _message(F.col("rule"))).alias("error_description"),
            F.current_timestamp().alias("error_date"), user_col.alias("username"), host_col.alias("hostname"))
        # Headers are written before their details.
        new_headers.write.mode("append").parquet(os.path.join(log_dir, "headers"))
        entries.select("error_log_id", F.col("logged_value").alias("error_description")).distinct() \
            .write.mode("append").parquet(os.path.join(log_dir, "details"))
        if on_failure == "raise":
            raise ValidationFailed(f"load {load_id} failed: {[r.rule for r in ids.collect()]}")

    new_fact, _, problems = fact.upsert_batch(facts, checks)
    if problems.limit(1).count() == 0:
        published = VersionedTable(spark, os.path.join(out_dir, "fact")).publish(new_fact)
    else:
        if on_failure == "raise":
            raise PublishFailed(f"load {load_id} cannot be typed or keyed; fact table unchanged")
        published = facts
    for name, build in xml_reports.DOCUMENTS.items():
        target = os.path.join(out_dir, "reports", name)
        tmp = staging_path(target)
        xml_reports.ordered_lines(build(published)).write.text(tmp)
        replace_path(spark, tmp, target)
    failures.unpersist()
    return entries


def log_suite_failures(sales: DataFrame, books: DataFrame, batches: DataFrame, headers: DataFrame,
                       checks: DataFrame | None = None) -> DataFrame:
    """Per failing sales load: a new header id and its logged values.

    Ids continue after the largest existing header id, in order of the
    failing loads' arrival, then load id.
    """
    suite = rules.validate_sales_suite(sales, books, batches, checks)
    failing = (suite.filter(F.col("first_failed_rule").isNotNull())
               .join(batches.select("load_id", "received_at"), "load_id", "left"))
    numbered = audit.assign_log_ids(failing.select("load_id", "received_at", "first_failed_rule", "logged_values"),
                                    audit.max_log_id(headers), ["received_at", "load_id"])
    values = F.when(F.size("logged_values") == 0, F.array(F.lit(EMPTY_VALUE["sales"]))).otherwise(F.col("logged_values"))
    return numbered.select("error_log_id", "load_id", F.col("first_failed_rule").alias("rule"),
                           F.explode(values).alias("logged_value"))


def log_books_suite_failures(books: DataFrame, batches: DataFrame, headers: DataFrame) -> DataFrame:
    """Per failing staged books load: a new header id, its rule name and logged values."""
    suite = rules.validate_books_suite(books)
    failing = (suite.filter(F.col("first_failed_rule").isNotNull())
               .join(batches.select("load_id", "received_at"), "load_id", "left"))
    numbered = audit.assign_log_ids(failing.select("load_id", "received_at", "first_failed_rule", "logged_values"),
                                    audit.max_log_id(headers), ["received_at", "load_id"])
    values = F.when(F.size("logged_values") == 0, F.array(F.lit(EMPTY_VALUE["books"]))).otherwise(F.col("logged_values"))
    return numbered.select("error_log_id", "load_id", F.col("first_failed_rule").alias("rule"),
                           F.explode(values).alias("logged_value"))


def append_suite_failures(spark: SparkSession, entries: DataFrame, log_dir: str, kind: str = "sales",
                          user: str | None = None, host: str | None = None) -> None:
    """Append one header per failing load, then its details, to the log under ``log_dir``.

    ``entries`` are (error_log_id, rule, logged_value) rows; sales rules are
    numbers 1 to 8, books rules their names. Headers are written first.
    """
    names = F.array(*[F.lit(n) for n in rules.SALES_RULES])
    rule_name = (F.element_at(names, F.col("rule").cast("int")) if kind == "sales" else F.col("rule"))
    hdr = entries.select("error_log_id", "rule").distinct().select(
        "error_log_id",
        F.concat(F.lit(f"Check failed on {TABLE_LABEL[kind]}: "), _message(rule_name)).alias("error_description"),
        F.current_timestamp().alias("error_date"),
        (F.lit(user) if user else F.current_user()).alias("username"),
        F.lit(host or socket.gethostname()).alias("hostname"))
    hdr.write.mode("append").parquet(os.path.join(log_dir, "headers"))
    entries.select("error_log_id", F.col("logged_value").alias("error_description")) \
        .write.mode("append").parquet(os.path.join(log_dir, "details"))
