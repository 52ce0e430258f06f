"""Publishing jobs: catalogue, price history, quarantine, reports, generated files, upserts.

Tables switch to a new version in one step, so that readers find the old or the
new one at any moment. Documents and files are written to a fresh path and moved
into place when complete.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from booktrail.functions.text import rtrim_spaces
from booktrail.operators import catalogue, fact, xml_reports
from booktrail.plans.load_cycle import PublishFailed
from booktrail.schemas import SALES
from booktrail.sources.files import replace_path, staging_path, write_lines
from booktrail.sources.versions import VersionedTable


def publish(spark: SparkSession, df: DataFrame, target: str) -> DataFrame:
    """Make ``df`` the new version of the table at ``target`` (see ``VersionedTable``) and return it."""
    return VersionedTable(spark, target).publish(df)


def publish_current_catalogue(spark: SparkSession, books: DataFrame, batches: DataFrame, target: str) -> None:
    """Overwrite the current catalogue table (latest version of every book) atomically."""
    publish(spark, catalogue.latest_book_versions(books, batches), target)


def merge_price_history(history: DataFrame, new_books: DataFrame, batches: DataFrame) -> DataFrame:
    """Merge newly arrived books loads into a stored price history.

    Stored rows are version starts; new loads (arriving after them) add a
    version only when their price differs from the book's open version, which
    is then closed at the new version's start. Books the new loads do not
    carry keep their rows untouched.
    """
    new_versions = catalogue.book_load_versions(new_books, batches).select(
        F.col(catalogue.BOOK_KEY).alias("book_id"), "netto_value", "vat",
        F.col("received_at").alias("valid_from"), "load_id")
    touched = new_versions.select("book_id").distinct()
    stored = history.select("book_id", "netto_value", "vat", "valid_from", "load_id")
    affected = stored.join(touched, "book_id", "left_semi").unionByName(new_versions)
    w = Window.partitionBy("book_id").orderBy("valid_from", "load_id")
    price = rtrim_spaces("netto_value")
    starts = affected.withColumn("_new", F.coalesce(
        ~price.eqNullSafe(F.lag(price).over(w)) | F.lag("load_id").over(w).isNull(), F.lit(True)))
    merged = starts.filter("_new").select("book_id", "netto_value", "vat", "valid_from",
                                          F.lead("valid_from").over(w).alias("valid_to"), "load_id")
    untouched = history.join(touched, "book_id", "left_anti")
    return untouched.select(*merged.columns).unionByName(merged)


def write_quarantine(spark: SparkSession, quarantined: DataFrame, clean_target: str, quarantine_target: str) -> None:
    """Kept lines to a clean staging table; quarantined lines with their reasons to another."""
    cols = ["load_id", "line_no", *SALES.names]
    q = quarantined.persist()
    publish(spark, q.filter("kept").select(*cols), clean_target)
    publish(spark, q.filter(~F.col("kept")).select(*cols, "reasons"), quarantine_target)
    q.unpersist()


def write_reports(spark: SparkSession, fact_df: DataFrame, out_dir: str) -> dict[str, str]:
    """The four XML documents over the whole fact table, as ordered part files."""
    paths = {}
    for name, build in xml_reports.DOCUMENTS.items():
        target = os.path.join(out_dir, name)
        tmp = staging_path(target)
        xml_reports.ordered_lines(build(fact_df)).write.text(tmp)
        replace_path(spark, tmp, target)
        paths[name] = target
    return paths


def write_generated(spark: SparkSession, rows: DataFrame, target: str, order_by: F.Column) -> None:
    """Generated rows as a tab-separated UTF-8 file with a header line, in ``order_by`` order."""
    cols = rows.columns
    lines = rows.select(order_by.alias("_k"),
                        F.concat_ws("\t", *[F.coalesce(F.col(c), F.lit("")) for c in cols]).alias("line"))
    write_lines(spark, lines, target, header="\t".join(cols), order=["_k"])


def upsert_and_publish(spark: SparkSession, facts: DataFrame, batch_checks: DataFrame, target: str) -> DataFrame:
    """Replace fact rows by key with one load, all or nothing; raise and keep the old table on failure."""
    new_fact, _, problems = fact.upsert_batch(facts, batch_checks)
    bad = problems.limit(20).collect()
    if bad:
        raise PublishFailed(f"cannot publish: {[(r.sales_id, r.problem) for r in bad]}")
    return publish(spark, new_fact, target)
