"""Monthly totals per country kept current as loads are applied to a fact log.

After each committed load, only the (sale_month, country) groups it touches
are restated: the replaced versions of its keys are subtracted and the new
versions added, then those groups' new values are written as that load's
change set. The current totals are the base totals overridden by the latest
change of each group; groups left with no sales disappear. Change sets are
numbered like the log's commits, so a restart continues after the last one
and never counts a load twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from booktrail.functions.text import TOTAL_TYPE, quantity_int, rtrim_spaces
from booktrail.operators.relational import broadcast_if_small, release_persisted
from booktrail.plans.fact_log import FactLog
from booktrail.sources.files import list_names, path_exists, replace_path, staging_path, write_marker

GROUP = ["sale_month", "country"]


def _contributions(rows: DataFrame, sign: int) -> DataFrame:
    q = quantity_int("quantity_sold")
    return rows.groupBy(*GROUP).agg(
        (F.count(F.lit(1)) * sign).alias("sales"),
        (F.coalesce(F.sum(q), F.lit(0)) * sign).alias("quantity"),
        (F.count(q) * sign).alias("quantity_rows"),
        (F.coalesce(F.sum("netto_value"), F.lit(0)) * sign).cast(TOTAL_TYPE).alias("netto_total"),
        (F.coalesce(F.sum("brutto_value"), F.lit(0)) * sign).cast(TOTAL_TYPE).alias("brutto_total"))


def _sum_parts(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in
                                       ("sales", "quantity", "quantity_rows", "netto_total", "brutto_total")])


class MonthlyTotals:
    def __init__(self, spark: SparkSession, root: str, log: FactLog):
        self.spark, self.root, self.log = spark, root.rstrip("/"), log

    def _p(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def _done(self) -> list[int]:
        return sorted(int(n.split("=")[1]) for n in list_names(self.spark, self._p("changes")) if n.startswith("seq="))

    def _ensure_base(self) -> None:
        if not path_exists(self.spark, self._p("base")):
            tmp = staging_path(self._p("base"))
            _contributions(self.log.base(), 1).write.parquet(tmp)
            replace_path(self.spark, tmp, self._p("base"))

    def _state(self) -> DataFrame:
        base = self.spark.read.parquet(self._p("base")).withColumn("_seq", F.lit(0))
        done = self._done()
        if done:
            ch = self.spark.read.option("basePath", self._p("changes")).parquet(
                *[self._p("changes", f"seq={s}") for s in done])
            base = base.unionByName(ch.withColumn("_seq", F.col("seq")).drop("seq"), allowMissingColumns=True)
        cols = ["sales", "quantity", "quantity_rows", "netto_total", "brutto_total"]
        return (base.groupBy(*GROUP).agg(F.max_by(F.struct(*cols), "_seq").alias("v")).select(*GROUP, "v.*"))

    def update(self) -> list[int]:
        """Restate the groups of every committed load not yet counted; returns their sequence numbers."""
        self._ensure_base()
        done = set(self._done())
        applied = []
        for seq, _ in self.log.commits():
            if seq in done:
                continue
            new = self.spark.read.parquet(self.log._p("deltas", f"seq={seq}"))
            keys = broadcast_if_small(new.select("sid_key").distinct())
            earlier = [self.log._p("deltas", f"seq={s}") for s, _ in self.log.commits() if s < seq]
            prev_base = self.log.base().withColumn("sid_key", rtrim_spaces("sales_id")).join(keys, "sid_key", "left_semi")
            prev = (prev_base.withColumn("_o", F.lit(0))
                    .withColumn("received_at", F.lit(None).cast("timestamp"))
                    .withColumn("load_id", F.lit(None).cast("bigint")))
            if earlier:
                d = self.spark.read.parquet(*earlier).join(keys, "sid_key", "left_semi").withColumn("_o", F.lit(1))
                prev = prev.unionByName(d, allowMissingColumns=True)
            order = F.struct("_o", "received_at", "load_id")
            prev_rows = prev.groupBy("sid_key").agg(F.max_by(F.struct(*[c for c in self.log.base().columns]),
                                                             order).alias("r")).select("r.*")
            delta = _sum_parts(_contributions(new, 1).unionByName(_contributions(prev_rows, -1)))
            touched = broadcast_if_small(delta.select(*GROUP))
            current = self._state().join(touched, GROUP, "left_semi")
            restated = _sum_parts(current.unionByName(delta))
            tmp = staging_path(self._p("changes", f"seq={seq}"))
            restated.write.parquet(tmp)
            replace_path(self.spark, tmp, self._p("changes", f"seq={seq}"))
            write_marker(self.spark, self._p("commits", f"{seq:08d}"), str(seq))
            release_persisted()
            applied.append(seq)
        return applied

    def current(self) -> DataFrame:
        s = self._state().filter(F.col("sales") > 0)
        return s.select(*GROUP, F.col("sales").cast("bigint"),
                        F.when(F.col("quantity_rows") > 0, F.col("quantity")).cast("bigint").alias("quantity"),
                        F.col("netto_total").cast(TOTAL_TYPE), F.col("brutto_total").cast(TOTAL_TYPE),
                        (F.col("brutto_total") - F.col("netto_total")).cast(TOTAL_TYPE).alias("tax_total"))
