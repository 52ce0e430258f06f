"""Sales sent again in later loads, and what each resend changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from booktrail.functions.text import rtrim_spaces
from booktrail.operators.relational import broadcast_if_small
from booktrail.schemas import SALES

COMPARED = [c for c in SALES.names if c != "sales_id"]


def sale_corrections(sales: DataFrame, batches: DataFrame) -> DataFrame:
    """One row per consecutive pair of loads holding a sales id, naming changed columns.

    Each load contributes its largest-line_no line for the id; loads are
    ordered by arrival, then load id.
    """
    lines = sales.withColumn("sid_key", rtrim_spaces("sales_id"))
    # whole lines are only compared for sales that stand in several loads
    resent = (lines.groupBy("sid_key").agg(F.min("load_id").alias("first"), F.max("load_id").alias("last"))
              .filter(F.col("first") < F.col("last")).select("sid_key"))
    lines = lines.join(broadcast_if_small(resent), "sid_key", "left_semi")
    per_load = lines.groupBy("sid_key", "load_id").agg(
        F.max_by(F.struct(*COMPARED), "line_no").alias("v"))
    per_load = per_load.join(batches.select("load_id", "received_at"), "load_id", "left")
    w = Window.partitionBy("sid_key").orderBy("received_at", "load_id")
    seq = per_load.select("sid_key", "load_id", "v", F.lag("v").over(w).alias("pv"),
                          F.lag("load_id").over(w).alias("previous_load_id"))
    changed = F.filter(F.array(*[F.when(~F.col(f"v.{c}").eqNullSafe(F.col(f"pv.{c}")), F.lit(c))
                                 for c in COMPARED]), lambda x: x.isNotNull())
    return (seq.filter(F.col("previous_load_id").isNotNull())
            .select(F.col("sid_key").alias("sales_id"), "load_id", "previous_load_id",
                    changed.alias("changed_columns")))
