"""Amount rules on numbers of any length, against exact fractions."""

import random
import re
from decimal import ROUND_HALF_UP, Decimal, getcontext

from booktrail.operators import rules
from pyspark.sql import functions as F

NUMBER = re.compile(r" *[+-]?[0-9]+(\.[0-9]+)? *")


def test_amounts_are_exact_and_rounded_once(spark):
    getcontext().prec = 120
    rng = random.Random(1)

    def number():
        whole = str(rng.randrange(10 ** rng.choice([1, 2, 3, 8])))
        return rng.choice(["", "", "", "-", " "]) + whole + rng.choice(["", f".{rng.randrange(10 ** rng.choice([1, 2, 3, 6, 11]))}", ".005", ".00", ".00999999"])

    rows = [("0.5", "1", "0.5", "0.00999999", "0.50"), ("12345678901234567", "1", "12345678901234567", "0", "12345678901234567"),
            ("0.005", "1", "0.005", "0", "0.01"), ("x", "1", "1", "0.05", "1.05"), (None, "1", "1", "0.05", "1.05"), ("1", "1", "1.0011", "0", "1.001"),
            ("1", "1", "1.001", "0.05", "1.0500000000001"), ("1", "3", "3", "0.23", "3.690")]
    for _ in range(600):
        price, count, vat = number(), number(), rng.choice(["0.05", "0.23", "0.2345", "0.00999999"])
        product = Decimal(price) * Decimal(count)
        net = f"{product + rng.choice([0, 0, Decimal('0.001'), Decimal('0.00100001')]):f}"
        gross = (Decimal(net) * (1 + Decimal(vat))).quantize(Decimal("0.01"), ROUND_HALF_UP)
        rows.append((price, count, net, vat, f"{gross + rng.choice([0, 0, Decimal('0.01')]):f}"))
    table = spark.createDataFrame(rows, "p string, q string, n string, v string, g string")
    c = {name: F.col(name) for name in table.columns}
    got = table.select("*", rules.expected_netto(c["p"], c["q"]), rules.net_breaks(c["n"], c["p"], c["q"]),
                       rules.expected_brutto(c["n"], c["v"]), rules.gross_breaks(c["g"], c["n"], c["v"])).collect()
    for p, q, n, v, g, netto, net_breaks, brutto, gross_breaks in map(tuple, got):
        numbers = [Decimal(x.strip()) if x is not None and NUMBER.fullmatch(x) else None for x in (p, q, n, v, g)]
        if None in numbers[:2]:
            assert (netto, net_breaks) == (None, True)
            continue
        product = numbers[0] * numbers[1]
        assert netto == product.quantize(Decimal("0.000001"), ROUND_HALF_UP)
        assert net_breaks == (abs(numbers[2] - product) > Decimal("0.001")), (p, q, n)
        if len((numbers[2] * (1 + numbers[3])).as_tuple().digits) > 38:
            continue
        want = (numbers[2] * (1 + numbers[3])).quantize(Decimal("0.01"), ROUND_HALF_UP)
        if abs(want) < 10**16:
            assert brutto == want and gross_breaks == (numbers[4] != want), (n, v, g)
        else:
            assert (brutto, gross_breaks) == (None, True)
