"""The corpus jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from booktrail.llm import decontaminate, lines, mixing, near_duplicates, phrases, quality, toxicity, whitening
from booktrail.llm import language as languages
from booktrail.llm import main_text as pages
from booktrail.llm import personal_data as personal
from booktrail.llm import repeated_spans as spans


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: tokens, domain probabilities and the rate that brings domains to their target shares."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return mixing.mix_domains(docs, _table(spark, folder, "labels")).drop("text")


def lines_once(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its text without lines that nearly equal an earlier one anywhere, and how many went."""
    return lines.dedupe_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the benchmark items that occur in them, small edits allowed."""
    return decontaminate.benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts of the quality rules, distances from its language, and whether it is kept."""
    return quality.judge_quality(_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its group of near-duplicates and whether it stands for the group."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def language(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its language as told from the text, and whether it was held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    filters = languages.learn_languages(docs.where("not held_out"))
    return languages.identify_languages(docs.select("doc_id", "text", "held_out"), filters).select("doc_id", "held_out", "lang_pred", "score")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many identifiers the fixed patterns find, a digest of these, and all spans."""
    found = personal.find_personal_data(_table(spark, folder, "documents"))
    parts = F.transform(F.concat("fixed", "learned"), lambda s: F.split(s, ":"))
    ordered = F.array_sort(F.transform(parts, lambda p: F.struct(
        F.array_position(F.array(*map(F.lit, personal.KINDS)), p[0]).alias("kind"), p[1].cast("int").alias("start"), F.concat_ws(":", p).alias("span"))))
    return found.select("doc_id", *(f"n_{k}" for k in personal.KINDS), F.sha2(F.array_join("fixed", ",").cast("binary"), 256).alias("base_sha256"),
                        F.array_join(F.transform(ordered, lambda s: s["span"]), ",").alias("spans"))


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Per web page: its main text without menus, adverts and other surroundings."""
    return pages.extract_main_text(_table(spark, folder, "pages").select("page_id", "url", "html"))


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the bytes that repeat 50 bytes or more of an earlier document, and a digest of the rest."""
    return spans.repeated_spans(_table(spark, folder, "documents"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector and leading component: its whitened value, and the vector's squared distance from the mean.

    Entries are taken as whole numbers of 1/1024. With n vectors and their sum
    S, the distance is that of n times the vector from S, so that it is exact;
    it is null where it does not fit 64 bits.
    """
    table = _table(spark, folder, "embeddings")
    vectors = table.where(whitening.is_usable("embedding")).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100000).alias("vector"))
    model = whitening.fit_whitening(vectors, "vector")
    sums = F.array(*(F.lit(int(s)) for s in model.sums)).cast("array<bigint>")
    apart = F.zip_with("vector", sums, lambda x, s: (x * model.n - s).cast("decimal(19,0)"))
    square = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))
    return whitening.whiten(vectors, "vector", model).select(
        "vec_id", "component", F.lit(model.n).cast("long").alias("n"), square.try_cast("long").alias("deviation"),
        "whitened", "explained", "identity_error")


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Per language: the phrases of two or three words that most belong together."""
    return phrases.find_collocations(_table(spark, folder, "documents"))


def toxic_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how likely it is toxic, and whether its label was held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    docs = _table(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out"))
    index = toxicity.learn_toxicity(docs.where("not held_out"), _table(spark, folder, "labels"))
    return toxicity.score_toxicity(docs, index).select("doc_id", "held_out", "score", "predicted", "evidence")
