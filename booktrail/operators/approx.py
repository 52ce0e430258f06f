"""Bounded-memory estimates and reproducible samples over the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_clients_by_month(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct clients per sale_month.

    A client is hashed as the (name, tax number) pair; with rsd 0.01 the
    sketch holds 2^14 registers per month and the error is about 1%.
    """
    client = F.xxhash64("client_name", "client_nip")
    return fact.groupBy("sale_month").agg(
        F.approx_count_distinct(client, rsd).cast("double").alias("approx_clients"))


def approx_gross_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of gross value per country.

    percentile_approx keeps a mergeable sketch per group, with rank error
    about 1/accuracy of the group size, and returns values from the data.
    """
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    per_country = fact.groupBy("country").agg(
        F.percentile_approx("brutto_value", qs, accuracy).alias("values"))
    qarr = F.array(*[F.lit(q).cast("double") for q in QUANTILES])
    return (per_country.select("country", F.arrays_zip(qarr.alias("q"), F.col("values").alias("value")).alias("z"))
            .select("country", F.inline("z"))
            .select("country", F.col("q").cast("double"), F.col("value").cast("decimal(18,2)")))


def approx_top_books(fact: DataFrame, share: float = 0.01) -> DataFrame:
    """Books with at least ``share`` of all fact rows, with their sale counts.

    Counts are exact: a map-side combined count per book, compared with the
    table size from a scalar subquery. Memory per task is bounded by the
    aggregation's spillable hash map, not by the data.
    """
    total = fact.select(F.count(F.lit(1))).scalar()
    counts = fact.groupBy("book_id").agg(F.count(F.lit(1)).alias("c"))
    return (counts.filter(F.col("c") >= F.lit(share) * total)
            .select("book_id", F.col("c").cast("double").alias("est_sales")))


def bernoulli_keep(seed: int, key: F.Column, fraction: float) -> F.Column:
    """Keep a row with probability ``fraction`` from a hash of (seed, key).

    The draw depends only on the row's key and the seed, never on partitioning.
    """
    h = F.xxhash64(F.lit(seed), key)
    u = F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)
    return u < F.lit(fraction)


def audit_sample_by_country(fact: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Independent Bernoulli sample of fact rows, the same fraction in every country."""
    return fact.filter(bernoulli_keep(seed, F.col("sales_id"), fraction))
