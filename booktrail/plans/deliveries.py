"""From delivered files to the fact table and its reports, in one run.

Files are applied one by one in order of arrival. Each replaces the staged rows of
its kind, even by none; its malformed lines are set aside with file and reason;
the first rule it breaks goes to the error log; and after each sales file the
fact table switches to its new version. Unfit sales lines go to the quarantine.

Layout under the output folder::

    staging/books, staging/sales   staged rows of the last file of each kind
    fact                           the fact table
    malformed, quarantine          lines set aside, with their reasons
    error_log/headers, details     the first rule that each file broke
    reports/<name>                 the four XML documents
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from booktrail.operators import fact, rules
from booktrail.operators.deliveries import with_delivered_books
from booktrail.operators.relational import release_persisted
from booktrail.operators.staging import split_feed_lines
from booktrail.plans.ingest import _append_log, first_failures
from booktrail.plans.publish import write_reports
from booktrail.schemas import SALES
from booktrail.sources.files import read_raw_lines
from booktrail.sources.versions import VersionedTable


@dataclass(frozen=True)
class Delivery:
    """One delivered file; ``as_of`` is the run date that its sales must lie before."""

    load_id: int
    kind: str
    path: str
    received_at: dt.datetime
    as_of: dt.date


def apply_deliveries(spark: SparkSession, deliveries: list[Delivery], books: DataFrame, batches: DataFrame,
                     facts: DataFrame, headers: DataFrame, out_dir: str) -> DataFrame:
    """Apply ``deliveries`` to ``facts`` and publish everything under ``out_dir``; returns the new fact table.

    ``books`` and ``batches`` are the staged catalogue rows and the manifest of
    their loads; ``headers`` is the error log so far, after whose ids new ones
    go on. Staged rows left by an earlier run are dropped first. If the run
    stops, the fact table is that after the last complete file; a new run may
    start from it with the remaining files.
    """
    staged = {kind: VersionedTable(spark, os.path.join(out_dir, "staging", kind)) for kind in ("books", "sales")}
    for table in staged.values():
        table.drop()
    table = VersionedTable(spark, os.path.join(out_dir, "fact"))
    current = table.publish(facts)
    manifest = batches.select("load_id", "kind", "received_at", "as_of")
    for d in sorted(deliveries, key=lambda d: (d.received_at, d.load_id)):
        manifest = manifest.unionByName(spark.createDataFrame([(d.load_id, d.kind, d.received_at, d.as_of)], manifest.schema))
        lines = read_raw_lines(spark, d.path).withColumn("load_id", F.lit(d.load_id).cast("bigint"))
        file_books, file_sales, malformed = split_feed_lines(lines, manifest.filter(F.col("load_id") == d.load_id))
        malformed.withColumn("file", F.lit(d.path)).write.mode("append").parquet(os.path.join(out_dir, "malformed"))
        rows = staged[d.kind].publish(file_books if d.kind == "books" else file_sales)
        if d.kind == "books":
            checks, line_rules = rules.book_line_checks(rows, ["load_id"]), rules.BOOK_LINE_RULES
            books = with_delivered_books(books, rows)
        else:
            checks, line_rules = rules.sales_line_checks(rows, books, manifest), rules.SALES_LINE_RULES
            judged = rules.quarantine_reasons(checks).persist()
            (judged.filter(~F.col("kept")).select("load_id", "line_no", *SALES.names, "reasons")
             .write.mode("append").parquet(os.path.join(out_dir, "quarantine")))
            current = table.publish(fact.apply_in_order(current, fact.kept_fact_rows(judged)))
            judged.unpersist()
        load = spark.createDataFrame([(d.load_id, not rows.isEmpty())], "load_id bigint, has_lines boolean")
        _append_log(spark, first_failures(checks, line_rules, load, d.kind), headers, os.path.join(out_dir, "error_log"), d.kind)
        release_persisted()
    write_reports(spark, current, os.path.join(out_dir, "reports"))
    return current
