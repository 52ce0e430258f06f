"""Named jobs over a data folder: each takes (spark, folder) and returns a DataFrame.

The folder holds one Parquet table per name: ``load_batches`` (the manifest of
delivered files), ``book_feed`` and ``sale_feed`` (staged rows, all text),
``feed_lines`` (delivered files line by line, raw bytes), ``sale_facts`` (the
typed fact table) and ``audit_errors`` / ``audit_error_values`` (the error log).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from booktrail.operators import (approx, audit, catalogue, clients, fact, generate,
                                 insights, rules, staging, xml_reports)
from booktrail.operators.relational import persist_tracked
from booktrail.schemas import BOOKS, SALES
from booktrail.sources.feed import decode_feed_lines as _decode
from booktrail.sources.feed import parse_feed_lines as _parse
from booktrail.sources.tables import Tables


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


# ---- reports over the fact table ------------------------------------------


def books_bought_together(spark, folder):
    """Pairs of books that at least one percent of all clients bought both of."""
    from booktrail.operators.pairs import books_bought_together as run
    return run(_t(spark, folder).sale_facts)


def approx_distinct_clients_by_month(spark, folder):
    return approx.approx_distinct_clients_by_month(_t(spark, folder).sale_facts)


def approx_gross_quantiles(spark, folder):
    return approx.approx_gross_quantiles(_t(spark, folder).sale_facts)


def approx_top_books(spark, folder):
    return approx.approx_top_books(_t(spark, folder).sale_facts)


def audit_sample_by_country(spark, folder, fraction: float = 0.01, seed: int = 7):
    return approx.audit_sample_by_country(_t(spark, folder).sale_facts, fraction, seed)


def forecast_book_demand(spark, folder):
    return insights.forecast_book_demand(_t(spark, folder).sale_facts)


def client_segments(spark, folder):
    return insights.client_segments(_t(spark, folder).sale_facts)


# ---- XML reports and exports -----------------------------------------------

def report_flat_xml(spark, folder):
    return xml_reports.flat_elements(_t(spark, folder).sale_facts)


def report_by_client_xml(spark, folder):
    return xml_reports.client_elements(_t(spark, folder).sale_facts)


def report_by_book_xml(spark, folder):
    return xml_reports.book_elements(_t(spark, folder).sale_facts)


def report_by_country_xml(spark, folder):
    return xml_reports.country_elements(_t(spark, folder).sale_facts)


def export_fact_tsv(spark, folder):
    """Export lines; fails, as the file export does, when a value holds a tab, CR or LF."""
    from booktrail.plans.exports import ExportError, fact_tsv_lines, unsafe_rows
    facts = _t(spark, folder).sale_facts
    if unsafe_rows(facts).limit(1).count() > 0:
        raise ExportError("a fact value contains a tab, carriage return or line feed")
    return fact_tsv_lines(facts)


# ---- error log -----------------------------------------------------------------

def error_log_summary(spark, folder):
    t = _t(spark, folder)
    return audit.error_log_summary(t.audit_errors, t.audit_error_values)


def error_log_view(spark, folder):
    t = _t(spark, folder)
    return audit.error_log_view(t.audit_errors, t.audit_error_values)


def log_detail_orphans(spark, folder):
    t = _t(spark, folder)
    return audit.log_detail_orphans(t.audit_errors, t.audit_error_values)


def fact_key_violations(spark, folder):
    t = _t(spark, folder)
    return audit.fact_key_violations(t.sale_facts, t.audit_errors)


# ---- delivered files and staged rows ---------------------------------------

def decode_feed_lines(spark, folder):
    return _decode(_t(spark, folder).feed_lines)


def parse_feed_lines(spark, folder):
    t = _t(spark, folder)
    return _parse(t.feed_lines, t.load_batches).drop("undecodable")


def reject_malformed_lines(spark, folder):
    t = _t(spark, folder)
    return staging.reject_malformed_lines(t.feed_lines, t.load_batches)


def ingest_books_file(spark, folder):
    t = _t(spark, folder)
    return staging.ingest_feed_files(t.feed_lines, t.load_batches, "books")[0]


def ingest_sales_file(spark, folder):
    t = _t(spark, folder)
    return staging.ingest_feed_files(t.feed_lines, t.load_batches, "sales")[0]


def field_width_violations(spark, folder):
    t = _t(spark, folder)
    return staging.field_width_violations(t.book_feed, t.sale_feed)


def required_field_violations(spark, folder):
    t = _t(spark, folder)
    return staging.required_field_violations(t.book_feed, t.sale_feed)


def fact_cast_failures(spark, folder):
    return staging.fact_cast_failures(_t(spark, folder).sale_feed)


def batch_row_counts(spark, folder):
    t = _t(spark, folder)
    return staging.batch_row_counts(t.load_batches, t.book_feed, t.sale_feed, t.feed_lines)


def load_manifest_check(spark, folder):
    t = _t(spark, folder)
    return staging.load_manifest_check(t.load_batches, t.book_feed, t.sale_feed, t.feed_lines)


def book_id_duplicates(spark, folder):
    return staging.id_duplicates(_t(spark, folder).book_feed, "book_id")


def book_id_negatives(spark, folder):
    return staging.id_negatives(_t(spark, folder).book_feed, "book_id")


def sale_id_duplicates(spark, folder):
    return staging.id_duplicates(_t(spark, folder).sale_feed, "sales_id")


def sale_id_negatives(spark, folder):
    return staging.id_negatives(_t(spark, folder).sale_feed, "sales_id")


def dedupe_sale_feed(spark, folder):
    return staging.dedupe_lines(_t(spark, folder).sale_feed, SALES)


def dedupe_book_feed(spark, folder):
    return staging.dedupe_lines(_t(spark, folder).book_feed, BOOKS)


# ---- catalogue versions ----------------------------------------------------------

def latest_book_versions(spark, folder):
    t = _t(spark, folder)
    return catalogue.latest_book_versions(t.book_feed, t.load_batches)


def book_price_history(spark, folder):
    t = _t(spark, folder)
    return catalogue.book_price_history(t.book_feed, t.load_batches)


def book_price_changes(spark, folder):
    t = _t(spark, folder)
    return catalogue.book_price_changes(catalogue.book_price_history(t.book_feed, t.load_batches))


# ---- sales rules ----------------------------------------------------------------------

def _sales_checks(spark, folder):
    t = _t(spark, folder)
    return t, rules.sales_line_checks(t.sale_feed, t.book_feed, t.load_batches)


def validate_books_suite(spark, folder):
    return rules.validate_books_suite(_t(spark, folder).book_feed)


def _sales_rows(spark, folder):
    t = _t(spark, folder)
    return t, rules.sales_row_checks(t.sale_feed, t.book_feed, t.load_batches)


def validate_sales_suite(spark, folder):
    t = _t(spark, folder)
    return rules.validate_sales_suite(t.sale_feed, t.book_feed, t.load_batches)


def rule_counts_all(spark, folder):
    t = _t(spark, folder)
    return rules.rule_counts_all(t.sale_feed, t.book_feed, t.load_batches)


def quarantine_sales(spark, folder):
    return rules.quarantine_sales(_sales_checks(spark, folder)[1])


def sale_dates_not_past(spark, folder):
    t = _t(spark, folder)
    lines = t.sale_feed.join(t.load_batches.select("load_id", "as_of"), "load_id")
    return (lines.filter(F.col("sale_date") >= F.date_format("as_of", "yyyy-MM-dd"))
            .select("load_id", "line_no", "sale_date", "as_of").distinct())


def sale_book_missing(spark, folder):
    _, rows = _sales_rows(spark, folder)
    return rows.filter(F.col("r_book")).select("load_id", "line_no", "book_id").distinct()


def sale_price_mismatch(spark, folder):
    from booktrail.functions.text import differs, rtrim_spaces
    _, rows = _sales_rows(spark, folder)
    pairs = rows.select("load_id", "line_no", "unit_price", F.explode("books").alias("b"))
    return (pairs.filter(differs(rtrim_spaces("unit_price"), rtrim_spaces(F.col("b.netto_value"))))
            .select("load_id", "line_no", F.col("b.book_load_id").alias("book_load_id"),
                    F.col("b.book_line_no").alias("book_line_no"), F.col("b.book_id").alias("book_id"),
                    "unit_price", F.col("b.netto_value").alias("book_netto_value")).distinct())


def sale_net_mismatch(spark, folder):
    _, rows = _sales_rows(spark, folder)
    return rows.filter(F.col("r_net")).select(
        "load_id", "line_no", "netto_value",
        rules.expected_netto(F.col("unit_price"), F.col("quantity_sold")).alias("expected_netto")).distinct()


def sale_gross_mismatch(spark, folder):
    _, rows = _sales_rows(spark, folder)
    pairs = rows.select("load_id", "line_no", "netto_value", "brutto_value", F.explode("books").alias("b"))
    return (pairs.filter(rules.gross_breaks(F.col("brutto_value"), F.col("netto_value"), F.col("b.vat")))
            .select("load_id", "line_no", F.col("b.book_load_id").alias("book_load_id"),
                    F.col("b.book_line_no").alias("book_line_no"), "brutto_value",
                    rules.expected_brutto(F.col("netto_value"), F.col("b.vat")).alias("expected_brutto")).distinct())


def quality_scorecard_by_load(spark, folder):
    t, rows = _sales_rows(spark, folder)
    per_load = rules.line_quality(rows).groupBy("load_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kept")).alias("kept"),
        F.count_if(~F.col("kept")).alias("quarantined"),
        F.count_if(F.col("late")).alias("late_lines"))
    delivered = t.sale_feed.groupBy("load_id").agg(F.count(F.lit(1)).alias("delivered_rows"))
    b = t.load_batches.select("load_id", "received_at", "as_of")
    return (delivered.join(per_load, "load_id").join(b, "load_id", "left")
            .select("load_id", "received_at", "as_of", "delivered_rows", "lines", "kept", "quarantined",
                    (F.col("quarantined") / F.col("lines")).cast("double").alias("reject_rate"),
                    "late_lines"))


def late_sales_by_load(spark, folder):
    from booktrail.functions.text import TOTAL_TYPE, parse_iso_date
    t = _t(spark, folder)
    d = parse_iso_date("sale_date")
    lines = (t.sale_feed.join(t.load_batches.select("load_id", "as_of"), "load_id")
             .filter(d < F.date_sub("as_of", 30))
             .distinct())
    net = F.when(F.col("netto_value").rlike(r"^[0-9]+(\.[0-9]{1,2})?\z"),
                 F.col("netto_value").try_cast("decimal(18,2)"))
    return lines.groupBy("load_id", F.date_format(d, "yyyyMM").alias("sale_month")).agg(
        F.count(F.lit(1)).alias("late_lines"), F.sum(net).cast(TOTAL_TYPE).alias("late_netto"))


def sale_corrections(spark, folder):
    from booktrail.operators.corrections import sale_corrections as run
    t = _t(spark, folder)
    return run(t.sale_feed, t.load_batches)


def client_name_conflicts(spark, folder):
    return clients.client_name_conflicts(_t(spark, folder).sale_feed)


def client_entity_groups(spark, folder):
    return clients.client_entity_groups(_t(spark, folder).sale_feed)


# ---- the fact table ----------------------------------------------------------------

def build_sales_fact(spark, folder):
    return fact.build_sales_fact(_sales_checks(spark, folder)[1])


def staged_key_deletions(spark, folder):
    t = _t(spark, folder)
    return fact.staged_key_deletions(t.sale_facts, t.sale_feed, t.book_feed, t.load_batches)


def _kept(spark, folder):
    t, rows = _sales_rows(spark, folder)
    return t, fact.kept_rows_of(rows)


def process_loads_in_order(spark, folder):
    t, kept = _kept(spark, folder)
    return fact.apply_in_order(t.sale_facts, kept)


def load_delivered_files(spark, folder):
    """The fact table after every delivered file was applied, malformed lines set aside one by one."""
    from booktrail.operators.deliveries import load_delivered_files as run
    t = _t(spark, folder)
    return run(t.feed_lines, t.load_batches, t.book_feed, t.sale_facts)


def fact_log_compaction(spark, folder):
    """The fact table with all sales loads folded in, each row with the load it comes from."""
    t, kept = _kept(spark, folder)
    return fact.fold_loads(t.sale_facts, kept).drop("applied_at")


def resolve_quarantine(spark, folder):
    """Each quarantined sales line with the later load that settled it, if any."""
    from booktrail.operators.resolution import resolve_quarantine as run
    t, checks = _sales_checks(spark, folder)
    q = rules.quarantine_reasons(checks)
    # every step below reads the lines again, so they are checked once
    q = persist_tracked(q.select("load_id", "line_no", "sales_id", "sid_key", catalogue.BOOK_KEY, "received_at",
                                 "unit_price", "netto_value", "brutto_value", "kept", "reasons"))
    return run(q, t.book_feed, t.load_batches)


def fact_change_summary(spark, folder):
    t, rows = _sales_rows(spark, folder)
    kept = fact.kept_marks_of(rows)
    lines = staging.distinct_lines(t.sale_feed.select("load_id", "line_no"))
    return fact.change_summary(t.sale_facts, kept, lines, t.load_batches)


def default_as_of_time(batches: DataFrame):
    """Middle sales load's arrival (the lower median): the default point in time for fact_as_of.

    An exact discrete percentile, computed as one aggregate on the executors.
    """
    loads = batches.filter((F.col("kind") == "sales") & (F.col("layout") == "rows"))
    micros = loads.select(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY unix_micros(received_at))")
                          .alias("m")).first()[0]
    return None if micros is None else loads.sparkSession.range(1).select(
        F.timestamp_micros(F.lit(int(micros))).alias("t")).first()[0]


def fact_as_of(spark, folder, as_of_time=None):
    t, rows = _sales_rows(spark, folder)
    ts = as_of_time if as_of_time is not None else default_as_of_time(t.load_batches)
    if ts is None:
        return t.sale_facts
    # repeated ids are looked for within a load, so later loads can go first
    return fact.apply_in_order(t.sale_facts, fact.kept_rows_of(rows.filter(F.col("received_at") <= F.lit(ts))))


def default_sales_load(batches: DataFrame) -> int | None:
    """First staged sales load in arrival order: the default load to upsert."""
    r = (batches.filter((F.col("kind") == "sales") & (F.col("layout") == "rows"))
         .orderBy("received_at", "load_id").select("load_id").first())
    return None if r is None else r.load_id


def upsert_sales_fact(spark, folder, load_id: int | None = None):
    t = _t(spark, folder)
    load_id = load_id if load_id is not None else default_sales_load(t.load_batches)
    staged = t.sale_feed.filter(F.col("load_id") == F.lit(load_id))
    batch = rules.sales_line_checks(staged, t.book_feed, t.load_batches)
    new_fact, _, problems = fact.upsert_batch(t.sale_facts, batch)
    if problems.limit(1).count() > 0:
        return t.sale_facts
    return new_fact


# ---- generators ------------------------------------------------------------------------

def generate_books(spark, folder, seed: int = 1, n: int | None = None):
    t = _t(spark, folder)
    n = n or t.book_feed.select(F.count_distinct("book_id")).first()[0]
    return generate.generate_books(spark, max(int(n), 1), seed)


def generate_clients(spark, folder, seed: int = 1, n: int | None = None):
    t = _t(spark, folder)
    n = n or t.sale_feed.select(F.count_distinct("client_name", "client_nip")).first()[0]
    return generate.generate_clients(spark, max(int(n), 1), seed)


def generate_sales(spark, folder, seed: int = 1, n: int | None = None, as_of=None):
    t = _t(spark, folder)
    n = n or t.sale_feed.count()
    as_of = as_of or t.load_batches.select(F.max("as_of")).first()[0]
    books = generate_books(spark, folder, seed)
    clients_df = generate_clients(spark, folder, seed)
    return generate.generate_sales(spark, max(int(n), 1), books, clients_df, as_of, seed)


# ---- jobs with side effects --------------------------------------------------------

def log_suite_failures(spark, folder):
    from booktrail.plans.load_cycle import log_suite_failures as run
    t = _t(spark, folder)
    return run(t.sale_feed, t.book_feed, t.load_batches, t.audit_errors)


def run_sales_load(spark, folder, load_id: int | None = None, out_dir: str | None = None):
    """The whole cycle for one load, written under a fresh folder beside the session's checkpoints."""
    from booktrail.plans.load_cycle import run_sales_load as run
    from booktrail.session import scratch_path
    t = _t(spark, folder)
    load_id = load_id if load_id is not None else default_sales_load(t.load_batches)
    out_dir = out_dir or scratch_path(spark, "sales-load")
    entries = run(spark, t.sale_feed, t.book_feed, t.load_batches, t.sale_facts, t.audit_errors,
                  load_id, out_dir)
    return entries.select("error_log_id", "rule", "logged_value")
