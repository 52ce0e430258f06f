"""From raw documents to a training mix, in stages that each write their result.

    run(spark, folder) reads <folder>/documents.parquet, benchmark.parquet and
    labels.parquet and returns the mixed documents.

A stage takes (spark, docs, folder). All but the last return the columns of
documents, so stages can be left out or put in another order. Each stage's
result is written as Parquet under the session's checkpoint folder before the
next begins: a lost executor repeats a stage's tasks, not the whole run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from booktrail.llm.decontaminate import drop_contaminated
from booktrail.llm.lines import dedupe_lines
from booktrail.llm.mixing import mix_domains
from booktrail.llm.near_duplicates import keep_first_of_groups
from booktrail.llm.quality import judge_quality
from booktrail.session import scratch_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_poor_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without documents that the quality rules reject."""
    row = F.xxhash64("text")
    kept = judge_quality(docs.withColumn("_text", row), "_text").where("kept").select("_text").distinct()
    return docs.withColumn("_text", row).join(kept, "_text", "left_semi").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """With each line only where it comes first; documents left without any text go."""
    once = dedupe_lines(docs)
    blank = F.coalesce(F.length(F.trim("text")), F.lit(0)) == 0
    once = once.where(~blank | (F.col("n_removed") == 0))
    if "n_chars" in docs.columns:
        once = once.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return once.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """With one document of each group of near-duplicates."""
    return keep_first_of_groups(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without documents that hold a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def set_rates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """With the rate at which to use each document, so that domains get their target shares."""
    return mix_domains(docs, spark.read.parquet(f"{folder}/labels.parquet"))


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", drop_poor_text),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing", set_rates),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
