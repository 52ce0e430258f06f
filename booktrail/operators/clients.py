"""Client identity in staged sales: conflicting spellings and linked entities.

There is no client table; a client is a (name, tax number) pair as staged.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from booktrail.functions.text import is_blank
from booktrail.operators.components import connected_components
from booktrail.session import checkpoint_dir


def client_name_conflicts(sales: DataFrame) -> DataFrame:
    """Names staged with several tax numbers, and tax numbers with several names."""
    rows = sales.filter(~is_blank("client_name")).select("client_name", "client_nip")
    pairs = rows.groupBy("client_name", "client_nip").agg(F.count(F.lit(1)).alias("n"))

    def side(value: str, other: str, kind: str) -> DataFrame:
        g = pairs.groupBy(value).agg(F.array_sort(F.collect_set(other)).alias("variants"),
                                     F.sum("n").alias("rows"))
        return g.filter(F.size("variants") >= 2).select(
            F.lit(kind).alias("kind"), F.col(value).alias("value"), "variants",
            F.col("rows").cast("bigint"))

    return side("client_name", "client_nip", "name").unionByName(side("client_nip", "client_name", "nip"))


def _name_normalizer():
    """A vectorized UDF: NFC, lower case, surrounding spaces removed, inner white space runs as one space.

    Built in a closure so that executors receive it by value.
    """
    space_runs = re.compile(r"[\t\n\f\r ]+")

    def one(s):
        if s is None:
            return None
        return space_runs.sub(" ", unicodedata.normalize("NFC", s).lower()).strip(" ")

    @pandas_udf("string")
    def normalize_client_name(names: pd.Series) -> pd.Series:
        return names.map(one)

    return normalize_client_name


def normalize_nip(c: F.Column) -> F.Column:
    """Tax number without a leading 'PL' and without dashes and spaces."""
    return F.regexp_replace(F.regexp_replace(c, "^PL", ""), "[- ]", "")


def normalized_pairs(sales: DataFrame) -> DataFrame:
    """Distinct normalized (name, nip) pairs with a non-empty name and a 10-digit nip.

    Distinct raw spellings are normalized, so the Python step sees each
    spelling once rather than every staged row.
    """
    raw = sales.select("client_name", "client_nip").distinct()
    norm = raw.select(_name_normalizer()("client_name").alias("name"),
                      normalize_nip(F.col("client_nip")).alias("nip"))
    return (norm.filter((F.col("name") != "") & F.col("nip").rlike(r"^[0-9]{10}\z"))
            .distinct())


def connected_groups(pairs: DataFrame) -> DataFrame:
    """Pairs with the smallest tax number that is linked to them under any chain of pairs."""
    edges = pairs.select("name", "nip")
    # the mark before a node keeps names and numbers apart, and numbers first
    links = edges.select(F.concat(F.lit("0"), "nip").alias("a"), F.concat(F.lit("1"), "name").alias("b"))
    groups = connected_components(links).where(F.col("node").startswith("0"))
    return edges.join(groups.select(F.expr("substring(node, 2)").alias("nip"),
                                    F.expr("substring(component, 2)").alias("group_id")), "nip").select("name", "nip", "group_id")


def client_entity_groups(sales: DataFrame) -> DataFrame:
    checkpoint_dir(sales.sparkSession)
    return connected_groups(normalized_pairs(sales).checkpoint())
