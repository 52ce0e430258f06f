"""Ordered data-quality rules for staged catalogue and sales loads.

Every rule is evaluated per distinct staged line, all rules in one pass, and
the per-load result keeps only the first failing rule, as a rule suite that
stops at its first failure would. Violating lines stay on the executors: only
per-load counts and the logged values of the first failure are produced.

Books rules, in order: books_empty, books_unique_id, books_nonnegative_id.
Sales rules, in order (1 to 8): sales_empty, sales_unique_id,
sales_nonnegative_id, sale_date_in_past, book_exists, price_matches,
net_matches, gross_matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from booktrail.functions.text import (as_decimal, breaks_nonnegative_id, differs, gross_of, is_blank,
                                      is_number_text, is_short_number, parse_iso_date, parse_number,
                                      power_of_ten, rtrim_spaces, whole_and_decimals)
from booktrail.operators.catalogue import BOOK_KEY, catalogue_versions
from booktrail.operators.relational import broadcast_if_small, persist_tracked, spread_out
from booktrail.operators.staging import distinct_lines
from booktrail.schemas import SALES

LINE = ["load_id", "line_no"]

BOOK_RULES = ["books_empty", "books_unique_id", "books_nonnegative_id"]
SALES_RULES = ["sales_empty", "sales_unique_id", "sales_nonnegative_id", "sale_date_in_past",
               "book_exists", "price_matches", "net_matches", "gross_matches"]

# Text of each rule as written to the error log, after "Check failed on <table>: ".
RULE_MESSAGES = {
    "books_empty": "no line was staged",
    "books_unique_id": "book_id stands on several lines",
    "books_nonnegative_id": "book_id is no whole number from 0 up",
    "sales_empty": "no line was staged",
    "sales_unique_id": "sales_id stands on several lines",
    "sales_nonnegative_id": "sales_id is no whole number from 0 up",
    "sale_date_in_past": "sale_date is not before the run date",
    "book_exists": "the catalogue has no such book_id",
    "price_matches": "unit_price differs from the catalogue price",
    "net_matches": "netto_value is not unit_price times quantity_sold",
    "gross_matches": "brutto_value is not netto_value plus tax",
}


def _exact_netto(unit_price: Column, quantity: Column) -> tuple[Column, Column]:
    (price, price_decimals), (count, count_decimals) = whole_and_decimals(unit_price), whole_and_decimals(quantity)
    return F.try_multiply(price, count), price_decimals + count_decimals


def expected_netto(unit_price: Column, quantity: Column) -> Column:
    """unit_price × quantity_sold as decimal(38,6); NULL unless both are numbers.

    Exact up to 38 digits. Short numbers, which are nearly all, take the faster way.
    """
    short = F.try_multiply(parse_number(unit_price), parse_number(quantity)).cast("decimal(38,6)")
    return (F.when(is_short_number(unit_price) & is_short_number(quantity), short)
            .otherwise(as_decimal(*_exact_netto(unit_price, quantity), "decimal(38,6)")))


def net_breaks(netto: Column, unit_price: Column, quantity: Column) -> Column:
    """True where netto_value is more than 0.001 off the product, or one of the three is not a number."""
    short = F.abs(F.try_subtract(parse_number(netto), expected_netto(unit_price, quantity))) > F.lit(0.001).cast("decimal(4,3)")
    (net, net_decimals), (product, decimals) = whole_and_decimals(netto), _exact_netto(unit_price, quantity)
    most = F.greatest(net_decimals, decimals)
    apart = F.abs(F.try_subtract(F.try_multiply(net, power_of_ten(most - net_decimals)),
                                 F.try_multiply(product, power_of_ten(most - decimals))))
    exact = F.try_multiply(apart, F.lit(1000).cast("decimal(38,0)")) > power_of_ten(most)
    all_short = is_short_number(netto) & is_short_number(unit_price) & is_short_number(quantity)
    return F.coalesce(F.when(all_short, short).otherwise(exact), F.lit(True))


def expected_brutto(netto: Column, vat: Column) -> Column:
    """netto × (1 + vat) rounded half up to cents once, NULL when not computable."""
    short = gross_of(parse_number(netto), parse_number(vat)).try_cast("decimal(18,2)")
    (net, net_decimals), (rate, rate_decimals) = whole_and_decimals(netto), whole_and_decimals(vat)
    exact = as_decimal(F.try_multiply(net, F.try_add(rate, power_of_ten(rate_decimals))), net_decimals + rate_decimals, "decimal(18,2)")
    return F.when(is_short_number(netto) & is_short_number(vat, 4), short).otherwise(exact)


def gross_breaks(brutto: Column, netto: Column, vat: Column) -> Column:
    """True where brutto_value is not exactly the expected amount of cents."""
    cents = F.when(is_number_text(brutto) & ~brutto.rlike(r"\.[0-9]{2}0*[1-9]"), F.trim(brutto).try_cast("decimal(38,2)"))
    return F.coalesce(cents != expected_brutto(netto, vat), F.lit(True))


def _id_repeated() -> Column:
    """True where another line of the same load has the same sale (``sid_key``)."""
    same_id = Window.partitionBy("sid_key").orderBy("load_id").rangeBetween(Window.currentRow, Window.currentRow)
    line = F.struct("line_no")
    return (F.col("sid_key").isNotNull() & F.col("load_id").isNotNull()
            & (F.min(line).over(same_id) != F.max(line).over(same_id)))


def sales_line_checks(sales: DataFrame, books: DataFrame, batches: DataFrame,
                      catalogue: DataFrame | None = None) -> DataFrame:
    """Distinct staged sales lines with their catalogue lines and every rule flag.

    The staged rows are shuffled once, on their sale (``sid_key``). Copies of a line
    (equal in every column) are dropped and repeated ids found there, and steps that
    compare the lines of a sale need no other shuffle. A line's book is found from
    the time for which each version of the catalogue is current; that table is
    broadcast only after measuring it.

    ``catalogue`` replaces the as-of catalogue with given (load_id, book_key,
    books) rows, as when a sales file is checked against one books file.
    """
    lines = sales.withColumn("sid_key", rtrim_spaces("sales_id")).withColumn("r_unique", _id_repeated()).distinct()
    return _own_rules(lines, books, batches, catalogue)


def sales_row_checks(sales: DataFrame, books: DataFrame, batches: DataFrame) -> DataFrame:
    """Every staged sales row, copies included, with its catalogue lines and the flags of all rules but the unique id.

    These rules look at one line alone, so no row is shuffled for them while the
    catalogue can be broadcast. What is made of the rows is mostly far narrower
    than they are, and copies are dropped there.
    """
    return _own_rules(spread_out(sales).withColumn("sid_key", rtrim_spaces("sales_id")), books, batches)


def _own_rules(lines: DataFrame, books: DataFrame, batches: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Sales lines with their catalogue lines and the flag of every rule that looks at one line alone."""
    lines = lines.withColumn(BOOK_KEY, rtrim_spaces("book_id")).join(
        F.broadcast(batches.select("load_id", "received_at", "as_of")), "load_id", "left")
    if catalogue is not None:
        j = lines.join(broadcast_if_small(catalogue), ["load_id", BOOK_KEY], "left")
    else:
        # Past the bound, each task keeps its part of the catalogue in a hash table: lines are not sorted, so none are spilled.
        versions = broadcast_if_small(catalogue_versions(books, batches).withColumnRenamed(BOOK_KEY, "version_key"),
                                      otherwise="shuffle_hash")
        current = ((F.col(BOOK_KEY) == F.col("version_key")) & (F.col("received_at") >= F.col("current_from"))
                   & (F.col("current_to").isNull() | (F.col("received_at") < F.col("current_to"))))
        j = lines.join(versions, current, "left").drop("version_key", "current_from", "current_to")
    books_arr = F.col("books")
    n_books = F.when(books_arr.isNull(), 0).otherwise(F.size(books_arr))
    price_bad = F.coalesce(F.exists(books_arr, lambda b: differs(
        rtrim_spaces(F.col("unit_price")), rtrim_spaces(b["netto_value"]))), F.lit(False))
    gross_bad = F.coalesce(F.exists(books_arr, lambda b: gross_breaks(
        F.col("brutto_value"), F.col("netto_value"), b["vat"])), F.lit(False))
    today = F.date_format("as_of", "yyyy-MM-dd")
    return j.select(
        "*",
        breaks_nonnegative_id("sales_id").alias("r_nonnegative"),
        F.coalesce(F.col("sale_date") >= today, F.lit(False)).alias("r_date"),
        (n_books == 0).alias("r_book"),
        price_bad.alias("r_price"),
        net_breaks(F.col("netto_value"), F.col("unit_price"), F.col("quantity_sold")).alias("r_net"),
        gross_bad.alias("r_gross"),
        n_books.alias("n_books"),
    )


# Rule number, flag column and logged value of each line-level sales rule.
SALES_LINE_RULES = [
    (2, "r_unique", "sid_key"),
    (3, "r_nonnegative", "sid_key"),
    (4, "r_date", "sale_date"),
    (5, "r_book", BOOK_KEY),
    (6, "r_price", BOOK_KEY),
    (7, "r_net", "netto_value"),
    (8, "r_gross", "brutto_value"),
]


def line_failures(checks: DataFrame, rules) -> DataFrame:
    """(load_id, line_no, rule, value) for every rule a line breaks."""
    hits = F.filter(F.array(*[F.when(F.col(flag), F.struct(F.lit(n).alias("rule"), F.col(v).cast("string").alias("value")))
                              for n, flag, v in rules]), lambda x: x.isNotNull())
    return checks.select(*LINE, F.explode(hits).alias("f")).select(*LINE, "f.rule", "f.value")


def sales_failures(sales: DataFrame, books: DataFrame, batches: DataFrame) -> DataFrame:
    """(load_id, line_no, rule, value) for every sales rule that a distinct staged line breaks.

    Only the ids of all lines are shuffled, to find repeated ones.
    """
    ids = sales.select(*LINE, rtrim_spaces("sales_id").alias("sid_key")).withColumn("r_unique", _id_repeated())
    alone = line_failures(sales_row_checks(sales, books, batches), SALES_LINE_RULES[1:])
    return line_failures(ids, SALES_LINE_RULES[:1]).unionByName(alone).distinct()


def first_failures(failures: DataFrame, loads: DataFrame) -> DataFrame:
    """Per load: first failing rule, its violating line count and sorted distinct values.

    ``loads`` lists every load to report, with ``has_lines``; a load without
    lines fails rule 1 with no logged values. Counts per (load, rule) are
    partial aggregates; values are gathered only for each load's first
    failing rule, after de-duplication. The failures (violating lines only)
    are persisted, since both steps read them.
    """
    failures = persist_tracked(failures)
    per_rule = failures.groupBy("load_id", "rule").agg(F.count(F.lit(1)).alias("violating_lines"))
    first = per_rule.groupBy("load_id").agg(
        F.min_by(F.struct("rule", "violating_lines"), "rule").alias("f")).select(
        "load_id", F.col("f.rule").alias("rule"), F.col("f.violating_lines").alias("violating_lines"))
    first = broadcast_if_small(first)
    values = (failures.join(first.select("load_id", "rule"), ["load_id", "rule"], "left_semi")
              .select("load_id", "value").distinct()
              .groupBy("load_id").agg(F.array_sort(F.collect_list("value")).alias("logged_values")))
    empty_values = F.array().cast("array<string>")
    j = loads.join(first, "load_id", "left").join(values, "load_id", "left")
    rule = F.when(~F.col("has_lines"), F.lit(1)).otherwise(F.col("rule"))
    return j.select(
        "load_id", rule.alias("first_failed_rule"),
        F.when(~F.col("has_lines"), F.lit(0)).otherwise(F.coalesce(F.col("violating_lines"), F.lit(0)))
        .cast("bigint").alias("violating_lines"),
        F.when(~F.col("has_lines"), empty_values)
        .otherwise(F.coalesce(F.col("logged_values"), empty_values)).alias("logged_values"))


def sales_loads(batches: DataFrame, sales: DataFrame) -> DataFrame:
    """Sales loads to report: the manifest's staged sales loads and any load in the staged rows."""
    manifest = batches.filter((F.col("kind") == "sales") & (F.col("layout") == "rows")).select("load_id")
    staged = sales.select("load_id").distinct().withColumn("has_lines", F.lit(True))
    return (manifest.unionByName(staged.select("load_id")).distinct()
            .join(staged, "load_id", "left")
            .select("load_id", F.coalesce("has_lines", F.lit(False)).alias("has_lines")))


def validate_sales_suite(sales: DataFrame, books: DataFrame, batches: DataFrame,
                         checks: DataFrame | None = None) -> DataFrame:
    failures = line_failures(checks, SALES_LINE_RULES) if checks is not None else sales_failures(sales, books, batches)
    res = first_failures(failures, sales_loads(batches, sales))
    return res.select("load_id", F.col("first_failed_rule").cast("int"), "violating_lines", "logged_values")


def rule_counts_all(sales: DataFrame, books: DataFrame, batches: DataFrame,
                    checks: DataFrame | None = None) -> DataFrame:
    """Lines breaking each of the eight sales rules per load, zeros included."""
    failures = line_failures(checks, SALES_LINE_RULES) if checks is not None else sales_failures(sales, books, batches)
    per_load = failures.groupBy("load_id").agg(
        *[F.count_if(F.col("rule") == n).alias(f"c{n}") for n, _, _ in SALES_LINE_RULES])
    loads = batches.filter((F.col("kind") == "sales") & (F.col("layout") == "rows")).select("load_id")
    j = loads.join(sales_loads(batches, sales), "load_id").join(per_load, "load_id", "left")
    counts = F.array(
        F.struct(F.lit(1).alias("rule"), F.when(F.col("has_lines"), 0).otherwise(1).cast("bigint").alias("n")),
        *[F.struct(F.lit(n).alias("rule"), F.coalesce(F.col(f"c{n}"), F.lit(0)).cast("bigint").alias("n"))
          for n, _, _ in SALES_LINE_RULES])
    return j.select("load_id", F.inline(counts)).select(
        "load_id", F.col("rule").cast("int"), F.col("n").alias("violating_lines"))


def quarantine_reasons(checks: DataFrame) -> DataFrame:
    """Every reason a distinct staged sales line is unfit for the fact table."""
    required = F.lit(False)
    width = F.lit(False)
    for c in SALES.columns:
        required = required | is_blank(c.name)
        width = width | F.coalesce(F.length(c.name) > c.width, F.lit(False))
    has_book = F.col("n_books") > 0
    checks_in_order = [
        ("required", required),
        ("width", width),
        ("id_format", ~F.coalesce(F.trim("sales_id").rlike(r"^[0-9]+\z"), F.lit(False))),
        ("id_repeated", F.col("r_unique")),
        ("date", ~F.coalesce(parse_iso_date("sale_date") < F.col("as_of"), F.lit(False))),
        ("book", F.col("n_books") != 1),
        ("price", has_book & F.col("r_price")),
        ("net", F.col("r_net")),
        ("gross", has_book & F.col("r_gross")),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks_in_order]),
                       lambda x: x.isNotNull())
    return checks.withColumn("reasons", reasons).withColumn("kept", F.size("reasons") == 0)


def fit_alone(rows: DataFrame) -> DataFrame:
    """Checked rows with ``fit``: whether nothing but a repeated id could keep the line from the fact table."""
    return quarantine_reasons(rows.withColumn("r_unique", F.lit(False))).withColumnRenamed("kept", "fit")


def line_quality(rows: DataFrame) -> DataFrame:
    """Per distinct line: whether it is kept for the fact table, and whether its sale is over 30 days old."""
    late = F.coalesce(parse_iso_date("sale_date") < F.date_sub("as_of", 30), F.lit(False))
    lines = fit_alone(rows).select(*LINE, "sid_key", "fit", late.alias("late")).withColumn("r_unique", _id_repeated()).distinct()
    return lines.select(*LINE, (F.col("fit") & ~F.col("r_unique")).alias("kept"), "late")


def fit_fact_lines(rows: DataFrame, columns: list[Column]) -> DataFrame:
    """``columns`` of every distinct line that is kept for the fact table, with its sale, load and arrival.

    Lines are shuffled by sale to find repeated ids, with nothing but these columns,
    and lines that are unfit anyway with their id alone.
    """
    book = F.get("books", 0)
    typed = fit_alone(rows).withColumns({"b_country": book["country"], "b_vat": book["vat"]}).select(
        "sid_key", "received_at", *LINE, "fit", *columns)
    keys = ["sid_key", "received_at", *LINE, "fit"]
    names = [c for c in typed.columns if c not in keys]
    lines = typed.select(*keys, *[F.when(F.col("fit"), F.col(c)).alias(c) for c in names])
    before = F.lag("load_id").over(Window.partitionBy("sid_key").orderBy("load_id"))
    return (lines.withColumns({"r_unique": _id_repeated(), "copy": F.coalesce(before == F.col("load_id"), F.lit(False))})
            .filter(F.col("fit") & ~F.col("r_unique") & ~F.col("copy")).select("sid_key", "received_at", "load_id", *names))


def quarantine_sales(checks: DataFrame) -> DataFrame:
    return quarantine_reasons(checks).select(*LINE, "kept", "reasons")


# ---- books rules ---------------------------------------------------------

def book_line_checks(books: DataFrame, batch_key: list[str]) -> DataFrame:
    """Distinct catalogue lines of each batch with the books rule flags."""
    lines = distinct_lines(books).withColumn(BOOK_KEY, rtrim_spaces("book_id"))
    repeated = (lines.groupBy(*batch_key, BOOK_KEY).agg(F.count(F.lit(1)).alias("key_lines"))
                .filter(F.col("key_lines") >= 2))
    return lines.join(broadcast_if_small(repeated), batch_key + [BOOK_KEY], "left").select(
        "*", F.col("key_lines").isNotNull().alias("r_unique"),
        breaks_nonnegative_id("book_id").alias("r_nonnegative"))


BOOK_LINE_RULES = [(2, "r_unique", BOOK_KEY), (3, "r_nonnegative", BOOK_KEY)]


def validate_books_suite(books: DataFrame) -> DataFrame:
    """First failing books rule per load in the staged catalogue rows."""
    checks = book_line_checks(books, ["load_id"])
    loads = books.select("load_id").distinct().withColumn("has_lines", F.lit(True))
    res = first_failures(line_failures(checks, BOOK_LINE_RULES), loads)
    names = F.array(*[F.lit(r) for r in BOOK_RULES])
    return res.select("load_id",
                      F.when(F.col("first_failed_rule").isNotNull(),
                             F.element_at(names, F.col("first_failed_rule"))).alias("first_failed_rule"),
                      "violating_lines", "logged_values")
