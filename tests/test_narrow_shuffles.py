"""Jobs over staged sales shuffle only what they need of a line, and give the same rows as whole lines do."""

from collections import Counter

import pytest

from booktrail import queries
from booktrail.operators import fact, relational, rules
from booktrail.schemas import FACT_COLUMNS, FACT_SCHEMA
from tests.fixtures import fact_table, tables


@pytest.fixture
def folder(spark, tmp_path):
    books, sales, batches = tables(spark)
    for name, table in (("book_feed", books), ("sale_feed", sales), ("load_batches", batches), ("sale_facts", fact_table(spark))):
        table.write.parquet(str(tmp_path / "tables" / f"{name}.parquet"))
    return str(tmp_path / "tables")


def _rows(df):
    return sorted(map(str, df.collect()))


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_line_rules_compare_no_lines(spark, folder):
    for job in (queries.sale_gross_mismatch, queries.sale_price_mismatch, queries.sale_net_mismatch, queries.sale_book_missing):
        found = job(spark, folder)
        assert "min(struct(line_no" not in _plan(found), job.__name__
        assert found.select("load_id", "line_no").distinct().count() == found.count() > 0


def test_suite_and_counts_equal_those_of_whole_lines(spark):
    books, sales, batches = tables(spark)
    whole = rules.sales_line_checks(sales, books, batches)
    assert _rows(rules.validate_sales_suite(sales, books, batches)) == _rows(rules.validate_sales_suite(sales, books, batches, whole))
    assert _rows(rules.rule_counts_all(sales, books, batches)) == _rows(rules.rule_counts_all(sales, books, batches, whole))


def test_kept_rows_equal_those_of_whole_lines(spark):
    books, sales, batches = tables(spark)
    whole = rules.quarantine_reasons(rules.sales_line_checks(sales, books, batches))
    rows = rules.sales_row_checks(sales, books, batches)
    assert _rows(fact.kept_rows_of(rows)) == _rows(fact.kept_fact_rows(whole))
    assert _rows(rules.line_quality(rows).select("load_id", "line_no", "kept")) == _rows(whole.select("load_id", "line_no", "kept"))


def test_changes_are_told_by_marks_as_by_whole_rows(spark, folder):
    books, sales, batches = tables(spark)
    rows = rules.sales_row_checks(sales, books, batches)
    assert fact.kept_marks_of(rows).columns == ["sid_key", "received_at", "load_id", "mark"]
    kept = sorted(fact.kept_rows_of(rows).collect(), key=lambda r: (r.received_at, r.load_id))
    # the fact table already holds one of the rows as it is and one with another client
    same, other = kept[0], kept[1]
    stored = spark.createDataFrame([tuple(same[c] for c in FACT_COLUMNS),
                                    tuple("another" if c == "client_name" else other[c] for c in FACT_COLUMNS)], FACT_SCHEMA)
    stored.write.mode("overwrite").parquet(f"{folder}/sale_facts.parquet")
    table, expected = {r.sales_id.rstrip(" "): tuple(r) for r in stored.collect()}, Counter()
    for r in kept:
        new, old = tuple(r[c] for c in FACT_COLUMNS), table.get(r.sid_key)
        expected[r.load_id, "inserted" if old is None else "unchanged" if old == new else "updated"] += 1
        table[r.sid_key] = new
    found = queries.fact_change_summary(spark, folder)
    got = {(r.load_id, k): r[k] for r in found.collect() for k in ("inserted", "updated", "unchanged") if r[k]}
    assert got == dict(expected) and {k for _, k in got} == {"inserted", "updated", "unchanged"}


def test_lines_are_not_sorted_to_meet_a_large_catalogue(spark, monkeypatch):
    books, sales, batches = tables(spark)
    expected = _rows(rules.sales_row_checks(sales, books, batches))
    monkeypatch.setattr(relational.broadcast_if_small, "__defaults__", (0, None))
    found = rules.sales_row_checks(sales, books, batches)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan.split("InMemoryRelation")[0]
    assert _rows(found) == expected
