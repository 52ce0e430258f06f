"""Demand forecasts and client segments built from the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from booktrail.functions.text import TOTAL_TYPE, quantity_int


def _month_index(d: F.Column) -> F.Column:
    return F.year(d) * 12 + F.month(d) - 1


def _month_text(idx: F.Column) -> F.Column:
    return F.format_string("%04d%02d", (idx / 12).cast("int"), (idx % 12 + 1).cast("int"))


def forecast_book_demand(fact: DataFrame, season: int = 3) -> DataFrame:
    """Forecast next month's quantity per book.

    Each book's monthly quantities are filled with zeros from its first month
    to the last month of the whole table. The forecast blends a least-squares
    trend (built-in regr_slope and regr_intercept) with the mean of the last
    ``season`` months, and is never negative.
    """
    q = quantity_int("quantity_sold")
    monthly = (fact.select("book_id", _month_index(F.col("sale_date")).alias("m"), q.alias("q"))
               .groupBy("book_id", "m").agg(F.coalesce(F.sum("q"), F.lit(0)).alias("quantity")))
    last_month = fact.select(F.max(_month_index(F.col("sale_date")))).scalar()
    span = monthly.groupBy("book_id").agg(F.min("m").alias("first_m"))
    grid = span.select("book_id", F.explode(F.sequence(F.col("first_m"), last_month)).alias("m"))
    series = grid.join(monthly, ["book_id", "m"], "left").fillna(0, ["quantity"])
    recent = F.when(F.col("m") > last_month - season, F.col("quantity"))
    g = series.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("history_months"),
        F.sum("quantity").alias("total_quantity"),
        F.avg(recent).alias("recent_mean"),
        F.regr_slope("quantity", "m").alias("slope"),
        F.regr_intercept("quantity", "m").alias("intercept"),
        F.max("m").alias("last_m"))
    trend = F.col("intercept") + F.col("slope") * (F.col("last_m") + 1)
    blended = F.when(F.col("history_months") >= 2 * season,
                     (F.coalesce(trend, F.col("recent_mean")) + F.col("recent_mean")) / 2
                     ).otherwise(F.col("recent_mean"))
    return g.select(
        "book_id",
        _month_text(F.col("last_m") + 1).alias("forecast_month"),
        "history_months", "total_quantity",
        F.col("recent_mean").cast("double"),
        F.col("slope").cast("double").alias("trend_slope"),
        F.greatest(blended, F.lit(0.0)).cast("double").alias("forecast_quantity"))


SEGMENTS = ("champions", "loyal", "promising", "at_risk", "hibernating")


def client_segments(fact: DataFrame) -> DataFrame:
    """Recency, frequency and monetary (RFM) segments of clients.

    Recency is days from the client's last purchase to the table's last sale
    date, frequency the purchase days, monetary the gross total. Each is
    scored 1 to 5 against quintile cut points from percentile_approx (a
    one-row scalar subquery), and the scores map to five named segments.
    """
    client = ["client_name", "client_nip"]
    end = fact.select(F.max("sale_date")).scalar()
    per = fact.groupBy(*client).agg(
        F.datediff(end, F.max("sale_date")).alias("recency_days"),
        F.count_distinct("sale_date").alias("frequency"),
        F.sum("brutto_value").cast(TOTAL_TYPE).alias("monetary"))
    cuts = [0.2, 0.4, 0.6, 0.8]

    def score(c: str, higher_is_better: bool) -> F.Column:
        qs = per.select(F.percentile_approx(c, cuts, 10_000)).scalar()
        s = F.lit(1)
        for i in range(4):
            s = s + F.when(F.col(c) > F.element_at(qs, i + 1), 1).otherwise(0)
        return s if higher_is_better else F.lit(6) - s

    scored = per.select("*", score("recency_days", False).alias("r_score"),
                        score("frequency", True).alias("f_score"),
                        score("monetary", True).alias("m_score"))
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    segment = (F.when((r >= 4) & (f >= 4) & (m >= 4), SEGMENTS[0])
               .when((r >= 3) & (f + m >= 7), SEGMENTS[1])
               .when(r >= 4, SEGMENTS[2])
               .when((r <= 2) & (f + m >= 6), SEGMENTS[3])
               .otherwise(SEGMENTS[4]))
    return scored.withColumn("segment", segment).select(
        *client, "recency_days", "frequency", "monetary",
        F.col("r_score").cast("int"), F.col("f_score").cast("int"), F.col("m_score").cast("int"), "segment")
