"""Generators pass the rules at any partition count; estimates keep their stated error."""

import datetime as dt
import math

from pyspark.sql import functions as F
from pyspark.sql import types as T

from booktrail import queries
from booktrail.operators import approx, clients, generate, rules
from tests.fixtures import BATCH_SCHEMA


def _generated(spark, parts):
    books = generate.generate_books(spark, 50, seed=3, num_partitions=parts)
    cl = generate.generate_clients(spark, 20, seed=3, num_partitions=parts)
    sales = generate.generate_sales(spark, 400, books, cl, dt.date(2024, 6, 1), seed=3, num_partitions=parts)
    return books, cl, sales


def test_generated_rows_do_not_depend_on_partitioning(spark):
    a = [sorted(map(tuple, df.collect())) for df in _generated(spark, 1)]
    b = [sorted(map(tuple, df.collect())) for df in _generated(spark, 7)]
    assert a == b
    books, cl, sales = a
    assert [r[0] for r in books] == sorted(str(i) for i in range(1, 51))
    assert len({r[0] for r in sales}) == 400
    assert all(1_000_000_000 <= int(r[1]) <= 2_147_483_647 for r in cl)


def test_generated_sales_pass_every_rule(spark):
    books, _, sales = _generated(spark, 3)
    batches = spark.createDataFrame(
        [(1, "books", "rows", "b.tsv", dt.datetime(2024, 5, 1), dt.date(2024, 5, 1)),
         (2, "sales", "rows", "s.tsv", dt.datetime(2024, 6, 1), dt.date(2024, 6, 1))], BATCH_SCHEMA)
    books_f = books.withColumn("load_id", F.lit(1).cast("bigint")).withColumn(
        "line_no", F.col("book_id").cast("bigint") + 1)
    sales_f = sales.withColumn("load_id", F.lit(2).cast("bigint")).withColumn(
        "line_no", F.monotonically_increasing_id() + 2)
    checks = rules.sales_line_checks(sales_f, books_f, batches)
    q = rules.quarantine_sales(checks)
    assert q.filter(~F.col("kept")).count() == 0
    res = rules.validate_sales_suite(sales_f, books_f, batches, checks).collect()
    assert [r.first_failed_rule for r in res] == [None]
    assert [r.first_failed_rule for r in rules.validate_books_suite(books_f).collect()] == [None]


def test_estimates_within_stated_error(spark, sf001):
    fact = queries._t(spark, sf001).sale_facts
    exact = {r.sale_month: r.n for r in fact.groupBy("sale_month").agg(
        F.count_distinct("client_name", "client_nip").alias("n")).collect()}
    est = {r.sale_month: r.approx_clients for r in approx.approx_distinct_clients_by_month(fact).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)

    values = {}
    for r in fact.select("country", "brutto_value").collect():
        values.setdefault(r.country, []).append(r.brutto_value)
    for r in approx.approx_gross_quantiles(fact).collect():
        v = sorted(values[r.country])
        n = len(v)
        ranks = [i + 1 for i, x in enumerate(v) if x == r.value]
        assert ranks and any(abs(k - r.q * n) <= 0.01 * n + 1 for k in ranks)

    n = fact.count()
    counts = {r.book_id: r["count"] for r in fact.groupBy("book_id").count().collect()}
    top = {r.book_id: r.est_sales for r in approx.approx_top_books(fact).collect()}
    assert {b for b, c in counts.items() if c >= 0.01 * n} <= set(top)
    assert all(counts[b] >= 0.005 * n and abs(top[b] - counts[b]) <= 0.005 * n for b in top)


def test_sample_is_reproducible_and_stratified(spark, sf001):
    fact = queries._t(spark, sf001).sale_facts
    a = {r.sales_id for r in approx.audit_sample_by_country(fact.repartition(3), 0.05, 11).collect()}
    b = {r.sales_id for r in approx.audit_sample_by_country(fact.repartition(9), 0.05, 11).collect()}
    c = {r.sales_id for r in approx.audit_sample_by_country(fact, 0.05, 12).collect()}
    assert a == b and a != c
    per = {r.country: r["count"] for r in fact.groupBy("country").count().collect()}
    kept = {r.country: r["count"] for r in fact.filter(F.col("sales_id").isin(list(a)))
            .groupBy("country").count().collect()}
    for k, n in per.items():
        assert abs(kept.get(k, 0) - n * 0.05) <= 4 * math.sqrt(n * 0.05 * 0.95) + 1


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for name, nip in pairs:
        parent[find(("n", name))] = find(("p", nip))
    groups = {}
    for name, nip in pairs:
        groups.setdefault(find(("p", nip)), []).append(nip)
    return {(name, nip): min(groups[find(("p", nip))]) for name, nip in pairs}


def test_entity_groups_match_union_find(spark):
    schema = T.StructType([T.StructField("client_name", T.StringType()), T.StructField("client_nip", T.StringType())])
    # Made-up client spellings for the test.
    rows = [("Ala  Kot", "1000000005"), ("ala kot", "PL1000000004"), ("  ALA KOT ", "100-000-00-03"),
            ("Bob", "1000000004"), ("Cy", "1000000009"), ("Cy", "123"), ("", "1000000001"),
            ("Dee", "1000000008"), ("éva", "1000000007"), ("éva", "1000000006")]
    sales = spark.createDataFrame(rows, schema)
    got = {(r.name, r.nip): r.group_id for r in clients.client_entity_groups(sales).collect()}
    pairs = [(r.name, r.nip) for r in clients.normalized_pairs(sales).collect()]
    assert got == _union_find(pairs)
    assert got[("ala kot", "1000000005")] == "1000000003" and got[("bob", "1000000004")] == "1000000003"
    assert got[("éva", "1000000007")] == "1000000006"


def test_forecast_and_segments_are_well_formed(spark, sf001):
    from booktrail.operators import insights

    fact = queries._t(spark, sf001).sale_facts
    fc = insights.forecast_book_demand(fact).collect()
    assert len(fc) == fact.select("book_id").distinct().count()
    assert all(r.forecast_quantity >= 0 and r.history_months >= 1 for r in fc)
    last = fact.agg(F.max("sale_month")).first()[0]
    nxt = f"{int(last[:4]) + int(last[4:]) // 12:04d}{int(last[4:]) % 12 + 1:02d}"
    assert {r.forecast_month for r in fc} == {nxt}
    seg = insights.client_segments(fact).collect()
    assert len(seg) == fact.select("client_name", "client_nip").distinct().count()
    assert {r.segment for r in seg} <= set(insights.SEGMENTS)
    assert all(1 <= s <= 5 for r in seg for s in (r.r_score, r.f_score, r.m_score))
