"""Rules, quarantine and the fact table on small hand-built loads."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from booktrail.operators import fact, rules
from tests.fixtures import FACT_COLS, fact_table, tables


def _line_checks(spark):
    books, sales, batches = tables(spark)
    return books, sales, batches, rules.sales_line_checks(sales, books, batches)


def test_quarantine_reasons(spark):
    *_, checks = _line_checks(spark)
    got = {(r.load_id, r.line_no): list(r.reasons) for r in rules.quarantine_sales(checks).collect()}
    assert all(got[(2, n)] == [] for n in (2, 3, 4, 5))
    expected_load4 = {2: [], 3: ["price"], 4: ["book"], 5: ["date"], 6: ["date"], 7: ["id_format"],
                      8: ["net"], 9: ["gross"], 10: ["id_repeated"], 11: ["id_repeated"], 12: [],
                      13: ["required"]}
    assert {n: got[(4, n)] for n in expected_load4} == expected_load4
    assert len(got) == 16  # the repeated delivery of line (4, 2) counts once


def test_validate_sales_suite_first_failure(spark):
    books, sales, batches, checks = _line_checks(spark)
    res = {r.load_id: r for r in rules.validate_sales_suite(sales, books, batches, checks).collect()}
    assert res[2].first_failed_rule is None and res[2].violating_lines == 0 and list(res[2].logged_values) == []
    assert res[4].first_failed_rule == 2 and res[4].violating_lines == 2 and list(res[4].logged_values) == ["28"]
    assert res[5].first_failed_rule == 1 and res[5].violating_lines == 0


def test_rule_counts_all_counts_every_rule(spark):
    books, sales, batches, checks = _line_checks(spark)
    counts = {(r.load_id, r.rule): r.violating_lines
              for r in rules.rule_counts_all(sales, books, batches, checks).collect()}
    assert [counts[(4, k)] for k in range(1, 9)] == [0, 2, 1, 1, 1, 1, 1, 1]
    assert [counts[(5, k)] for k in range(1, 9)] == [1, 0, 0, 0, 0, 0, 0, 0]
    assert all(counts[(2, k)] == 0 for k in range(1, 9))


def test_books_suite(spark):
    books, _, _ = tables(spark)
    extra = spark.createDataFrame(
        [("-5", "T", "A", "", "", "PL", "1.0", "0.05", "1.05", 9, 2),
         ("4 ", "T", "A", "", "", "PL", "1.0", "0.05", "1.05", 9, 3),
         ("4", "T", "A", "", "", "PL", "1.0", "0.05", "1.05", 9, 4),
         ("B-1", "T", "A", "", "", "PL", "1.0", "0.05", "1.05", 10, 2)], books.schema)
    res = {r.load_id: r for r in rules.validate_books_suite(books.unionByName(extra)).collect()}
    assert res[1].first_failed_rule is None
    assert (res[9].first_failed_rule, res[9].violating_lines, list(res[9].logged_values)) == \
        ("books_unique_id", 2, ["4"])
    assert (res[10].first_failed_rule, list(res[10].logged_values)) == ("books_nonnegative_id", ["B-1"])


def _sequential(kept_rows):
    """Brute force: apply each load's kept rows one load at a time, in arrival order."""
    table = {}
    for load in sorted({(r.received_at, r.load_id) for r in kept_rows}):
        for r in kept_rows:
            if (r.received_at, r.load_id) == load:
                table[r.sid_key] = tuple(r[c] for c in FACT_COLS)
    return sorted(table.values())


def test_apply_in_order_equals_sequential_loads(spark):
    *_, checks = _line_checks(spark)
    q = rules.quarantine_reasons(checks)
    kept = fact.kept_fact_rows(q)
    out = fact.apply_in_order(fact_table(spark), kept)
    got = sorted(tuple(r) for r in out.collect())
    assert got == _sequential(kept.collect())
    by_id = {r.sales_id: r for r in out.collect()}
    assert set(by_id) == {"9", "10", "11", "12", "20"}
    assert by_id["10"].quantity_sold == "3" and by_id["10"].sale_month == "202406"
    assert by_id["11"].brutto_value == Decimal("20.30") and by_id["20"].vat == Decimal("0.23")


def test_checked_lines_are_applied_without_another_shuffle(spark):
    *_, checks = _line_checks(spark)
    out = fact.apply_in_order(fact_table(spark), fact.kept_fact_rows(rules.quarantine_reasons(checks)))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(sid_key") == 2  # the staged lines and the fact table


def test_apply_twice_equals_once(spark):
    *_, checks = _line_checks(spark)
    kept = fact.kept_fact_rows(rules.quarantine_reasons(checks))
    once = fact.apply_in_order(fact_table(spark), kept)
    twice = fact.apply_in_order(once, kept)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_change_summary(spark):
    _, _, batches, checks = _line_checks(spark)
    q = rules.quarantine_reasons(checks)
    kept = fact.kept_fact_rows(q)
    s = {r.load_id: r for r in fact.change_summary(fact_table(spark), kept, q, batches).collect()}
    assert (s[2].inserted, s[2].updated, s[2].unchanged, s[2].quarantined) == (4, 0, 0, 0)
    assert (s[4].inserted, s[4].updated, s[4].unchanged, s[4].quarantined) == (1, 1, 0, 10)
    assert (s[5].inserted, s[5].quarantined) == (0, 0)


def test_upsert_all_or_nothing(spark):
    *_, checks = _line_checks(spark)
    base = fact_table(spark, [("10", "PL", "202401", dt.date(2024, 1, 31), "A & B", "1000000001", "0", "1",
                               Decimal("20.00"), Decimal("20.00"), Decimal("0.05"), Decimal("21.00")),
                              ("99", "PL", "202301", dt.date(2023, 1, 5), "X", "1000000009", "0", "1",
                               Decimal("20.00"), Decimal("20.00"), Decimal("0.05"), Decimal("21.00"))])
    ok_batch = checks.filter(F.col("load_id") == 2)
    new, inserted, problems = fact.upsert_batch(base, ok_batch)
    assert problems.count() == 0
    rows = {r.sales_id: r for r in new.collect()}
    assert set(rows) == {"9", "10", "11", "12", "99"} and rows["10"].quantity_sold == "2"
    bad_batch = checks.filter(F.col("load_id") == 4)
    _, _, problems = fact.upsert_batch(base, bad_batch)
    assert problems.filter(F.col("problem") == "untyped").count() >= 1  # 2024-02-30 cannot be typed


def test_staged_key_deletions_flags_orphans(spark):
    books, sales, batches = tables(spark)
    base = fact_table(spark, [(sid, "PL", "202301", dt.date(2023, 1, 5), "X", "1", "0", "1", Decimal("1.00"),
                               Decimal("1.00"), Decimal("0.05"), Decimal("1.05")) for sid in ("10", "22", "77")])
    got = {r.sales_id: (r.first_load_id, r.reinserted)
           for r in fact.staged_key_deletions(base, sales, books, batches).collect()}
    assert got == {"10": (2, True), "22": (4, False)}


def test_fact_table_takes_one_pass_over_checked_lines(spark):
    _, _, batches, checks = _line_checks(spark)
    kept = fact.kept_fact_rows(rules.quarantine_reasons(checks))
    for table in (fact.apply_in_order(fact_table(spark), kept), fact.fold_loads(fact_table(spark), kept)):
        plan = table._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("RepartitionByExpression") == 1


def test_catalogue_is_no_longer_than_its_versions(spark):
    """The table joined to the sales has a row per book version, not per sales load that asks for the book."""
    from booktrail.operators.catalogue import catalogue_versions
    at = [dt.datetime(2024, 1, d) for d in (1, 2, 2, 3)]
    batches = spark.createDataFrame(list(zip((1, 2, 3, 4), at)), "load_id bigint, received_at timestamp")
    books = spark.createDataFrame([("7 ", "t", "a", "g", "d", "PL", p, "0.05", "1", load, 2) for load, p in ((1, "1"), (2, "2"), (3, "3"), (4, "4"))],
                                  "book_id string, title string, author string, genre string, descr string, country string,"
                                  "netto_value string, vat string, brutto_value string, load_id bigint, line_no bigint")
    rows = sorted((r.current_from, r.current_to, [b.book_load_id for b in r.books])
                  for r in catalogue_versions(books, batches).filter("current_to is not null").collect())
    assert rows == [(at[0], at[1], [1]), (at[1], at[3], [3])]
    assert catalogue_versions(books, batches).count() == 3
