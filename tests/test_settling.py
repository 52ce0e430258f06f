"""Quarantined lines and folded loads against a replay load by load, and book pairs against all pairs. All rows are made up."""

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from booktrail.operators import fact, rules
from booktrail.operators.pairs import books_bought_together
from booktrail.operators.resolution import released_rows, resolve_quarantine
from booktrail.schemas import FACT_COLUMNS, FACT_SCHEMA
from tests.fixtures import BATCH_SCHEMA, BOOK_COLS, SALE_COLS, staged


def loads(seed, n=14):
    """Random loads in which books change price or repeat, and sales come again right or wrong."""
    rng = random.Random(seed)
    books, sales, batches = [], [], []
    for i in range(n):
        kind = "books" if i % 3 == 0 else "sales"
        load = 100 - i if i % 2 else 200 + i  # ids do not follow arrival
        batches.append((load, kind, "rows", f"{load}.tsv", dt.datetime(2024, 6, 1) + dt.timedelta(days=i // 2 if i % 4 else i), dt.date(2024, 7, 1)))
        for line in range(2, 8):
            price = rng.choice(["10.0", "20.0"])
            if kind == "books":
                books.append((load, line, [str(rng.randrange(4)), "T", "A", "", "", "PL", price, "0.05", "1.0"]))
            else:
                gross = rng.choice(["10.5", "21.0", "21.0"]) if rng.random() < 0.2 else {"10.0": "10.5", "20.0": "21.0"}[price]
                sid = rng.choice(["", " "]).join([str(rng.randrange(12)), ""])
                sales.append((load, line, [sid, rng.choice(["2024-05-01"] * 6 + ["2024-08-01"]), "C", "1000000001", str(rng.randrange(5)), "1", price, price, gross]))
    return books, sales, batches


def replay(books, sales, batches):
    """Status of every rejected line by walking through the loads after its own."""
    order = sorted(batches, key=lambda b: (b[4], b[0]))
    sold, stocked = defaultdict(list), defaultdict(lambda: defaultdict(list))
    for load, line, f in sales:
        sold[load].append((line, f))
    for load, _, f in books:
        stocked[load][f[0]].append(f)

    def reasons(f, load, version):
        ids = Counter(x[0].rstrip() for _, x in sold[load])
        fixed = ids[f[0].rstrip()] > 1 or f[1] >= "2024-07-01"
        if not version or len(version) != 1:
            return True, fixed
        return fixed or f[6] != version[0][6] or f[8] != {"10.0": "10.5", "20.0": "21.0"}[f[7]], fixed

    kept, rejected = set(), []
    for load, kind, _, _, at, _ in order:
        if kind == "sales":
            catalogue = {}
            for b in order:
                if b[1] == "books" and b[4] <= at:
                    catalogue.update(stocked[b[0]])
            for line, f in sold[load]:
                bad, fixed = reasons(f, load, catalogue.get(f[4]))
                (rejected.append((load, line, f, fixed)) if bad else kept.add((load, f[0].rstrip())))
    out = set()
    for load, line, f, fixed in rejected:
        after = order[[b[0] for b in order].index(load) + 1:]
        status = ("open", None)
        for b in after:
            if b[1] == "sales" and (b[0], f[0].rstrip()) in kept:
                status = ("corrected", b[0])
            elif b[1] == "books" and not fixed and f[4] in stocked[b[0]] and not reasons(f, load, stocked[b[0]][f[4]])[0]:
                status = ("released", b[0])
            if status[1]:
                break
        out.add((load, line, f[0], *status))
    return out


def judged(spark, seed):
    books, sales, batches = loads(seed)
    frames = staged(spark, books, BOOK_COLS), staged(spark, sales, SALE_COLS), spark.createDataFrame(batches, BATCH_SCHEMA)
    return (books, sales, batches), frames, rules.quarantine_reasons(rules.sales_line_checks(frames[1], frames[0], frames[2])).persist()


def test_quarantined_lines_are_settled_as_in_a_replay(spark):
    seen = Counter()
    for seed in (1, 2):
        rows, (books, _, batches), q = judged(spark, seed)
        resolved = resolve_quarantine(q, books, batches)
        got = {(r.load_id, r.line_no, r.sales_id, r.status, r.settled_by) for r in resolved.collect()}
        assert got == replay(*rows)
        seen.update(x[3] for x in got)
        released = released_rows(q, resolved, books, batches)
        assert released.count() == sum(x[3] == "released" for x in got)
        assert released.filter(F.col("vat").isNull() | F.col("country").isNull()).count() == 0
    assert min(seen[s] for s in ("open", "corrected", "released")) > 0


def test_folding_in_parts_or_twice_gives_one_table(spark):
    _, _, q = judged(spark, 3)
    kept = fact.kept_fact_rows(q).persist()
    old = [("3 ", "PL", "202301", dt.date(2023, 1, 5), "Old", "1", "0", "1", None, None, None, None),
           ("99", "PL", "202301", dt.date(2023, 1, 5), "Old", "1", "0", "1", None, None, None, None)]
    base = spark.createDataFrame(old, StructType([StructField(f.name, f.dataType) for f in FACT_SCHEMA.fields]))

    def rows(df):
        return sorted(map(str, df.collect()))

    once = fact.fold_loads(base, kept)
    assert rows(once.select(*FACT_COLUMNS)) == rows(fact.apply_in_order(base, kept))
    ids = sorted(r.load_id for r in kept.select("load_id").distinct().collect())
    for first in (ids[::2], ids[1::2]):
        part = fact.fold_loads(base, kept.filter(F.col("load_id").isin(first)))
        assert rows(fact.fold_loads(part, kept.filter(~F.col("load_id").isin(first)))) == rows(once)
    assert rows(fact.fold_loads(once, kept)) == rows(once)
    assert {r.sales_id: r.applied_load_id for r in once.collect()}["99"] is None


def test_book_pairs_match_all_pairs(spark):
    rng = random.Random(5)
    baskets = {f"c{k}": set(rng.choices([f"b{i}" for i in range(150)], weights=[150 - i for i in range(150)], k=rng.randrange(1, 40))) for k in range(250)}
    baskets["all"] = {f"b{i}" for i in range(150)}
    sales = [(c, "1", b) for c, own in baskets.items() for b in own] * 2
    got = {(r.book_id, r.other_book_id): (r.clients, round(r.confidence, 9), round(r.lift, 9))
           for r in books_bought_together(spark.createDataFrame(sales, "client_name string, client_nip string, book_id string")).collect()}
    n, buyers = len(baskets), Counter(b for own in baskets.values() for b in own)
    both = Counter(p for own in baskets.values() for p in itertools.permutations(own, 2))
    assert got == {(a, b): (c, round(c / buyers[a], 9), round(c * n / buyers[a] / buyers[b], 9)) for (a, b), c in both.items() if 100 * c >= n}
