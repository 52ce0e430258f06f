"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from booktrail.session import checkpoint_dir


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node reachable from each linked node: (node, component).

    Alternates two steps until the links no longer change: every larger
    neighbour of a node is linked to the node's smallest neighbour, then every
    smaller one is. Links end up as stars around each component's smallest
    node, after a number of passes that grows with the logarithm of the longest
    chain. Minima are partial aggregates joined back, so a node with very many
    links never meets in one task. Nodes must be of one orderable type; links
    with a null end and links of a node to itself say nothing and are dropped.
    """
    checkpoint_dir(links.sparkSession)
    now = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
           .where("u <> v and u is not null and v is not null").distinct().checkpoint())
    seen = _state(now)
    while seen[0]:
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.join(low, "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct())
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(low, "u")
                 .select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
                                           F.struct(F.col("u").alias("u"), F.col("m").alias("v")))).alias("e"))
                 .select("e.u", "e.v").where("u <> v").distinct())
        now = small.checkpoint()
        last, seen = seen, _state(now)
        if seen == last:
            break
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _state(links: DataFrame) -> tuple[int, int | None]:
    row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
    return row[0], row[1]
