"""Mixing documents so that each domain gets its share of the tokens.

Which domain a document belongs to is known only for labelled ones, and a text
can be a bit of several. A naive Bayes classifier learns from the labelled
documents and gives every document a probability for each domain. Then each
document gets a rate, the expected number of times it is used, such that the
expected tokens of each domain meet a target share.

Everything is built-in Spark functions. A document is scored within its row:
each feature has a slot by its hash in an array of weights, which every task gets.
The driver sees these weights and one row of sums per step.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from booktrail.session import checkpoint_dir, scratch_path

# Shares of the expected tokens.
TARGETS = {"clean": 0.94, "toxic": 0.03, "junk": 0.03}
# The classifier learns from this many labelled documents at most.
LABELLED = 50_000
FEATURES = 2_000
MIN_DOCUMENTS = 5
SLOTS = 1 << 16
STEPS = 60
TOLERANCE = 1e-4


def domain_of(quality: Column, toxic: Column) -> Column:
    """The domain of a labelled document; null where a label is missing."""
    return F.when(toxic == 1, "toxic").when(quality == 0, "junk").when((quality == 1) & (toxic == 0), "clean")


def _tokens(text: Column) -> Column:
    """A text's runs of letters in lower case."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}]+"), "")


def _slots(text: Column, words: Column) -> Column:
    """The slots of a text's features.

    Features are the text's distinct words, and how many symbols, capitals and
    different words it has, in steps of a twentieth.
    """
    size = F.greatest(F.length(text), F.lit(1))
    distinct = F.array_distinct(words)

    def step(name: str, share: Column) -> Column:
        return F.concat(F.lit(name), F.least(F.floor(share * 20), F.lit(10)).cast("string"))

    features = F.concat(distinct, F.array(
        step("symbols=", F.regexp_count(text, F.lit("[#*$%&|<>]")) / size),
        step("capitals=", F.regexp_count(text, F.lit("[A-Z]")) / size),
        step("variety=", F.size(distinct) / F.greatest(F.size(words), F.lit(1)))))
    return F.transform(features, lambda f: F.pmod(F.xxhash64(f), F.lit(SLOTS)).cast("int"))


def _classifier(docs: DataFrame, labels: DataFrame, domains: list[str]) -> tuple[list[Column], list[float]]:
    """For each domain, an array of SLOTS weights and its log prior."""
    known = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), domain_of(F.col("quality"), F.col("toxic")).alias("domain"))
             .where(F.col("domain").isin(domains)).dropDuplicates(["doc_id"])
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED))
    text = _text(F.col("text"))
    sample = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).join(F.broadcast(known), "doc_id").select(
        "domain", F.array_distinct(_slots(F.col("text"), _tokens(F.col("text")))).alias("slots")).checkpoint()
    counts = {r.domain: r["count"] for r in sample.groupBy("domain").count().collect()}
    total = sum(counts.values())
    own = [counts.get(d, 0) for d in domains]
    hits = sample.select("domain", F.explode("slots").alias("slot")).groupBy("slot").agg(
        F.count("*").alias("n"), *(F.count_if(F.col("domain") == d).alias(f"n{k}") for k, d in enumerate(domains)))
    expected = [F.col("n") * ((c + 1) / (total + len(domains))) for c in own]
    telling = sum((F.pow(F.col(f"n{k}") - e, 2) / e for k, e in enumerate(expected)), F.lit(0.0))
    chosen = hits.where(F.col("n") >= MIN_DOCUMENTS).orderBy(telling.desc(), "slot").limit(FEATURES).checkpoint()
    seen = chosen.agg(*(F.sum(f"n{k}") for k in range(len(domains)))).first()
    weights = [F.log((F.col(f"n{k}") + 0.1) / ((n or 0) + 0.1 * FEATURES)) for k, n in enumerate(seen)]
    rows = chosen.select("slot", *(w.alias(f"w{k}") for k, w in enumerate(weights))).collect()
    arrays = []
    for k in range(len(domains)):
        values = ["0"] * SLOTS
        for r in rows:
            values[r.slot] = repr(r[f"w{k}"])
        arrays.append(F.split(F.lit(",".join(values)), ",").cast("array<double>"))  # Spark folds this into a constant
    return arrays, [math.log((c + 1) / (total + len(domains))) for c in own]


def _text(text: Column) -> Column:
    return F.coalesce(text.cast("string"), F.lit(""))


def with_probabilities(docs: DataFrame, labels: DataFrame, domains: list[str]) -> DataFrame:
    """`docs` with n_tokens and p_<domain> for each domain."""
    tables, prior = _classifier(docs, labels, domains)
    new = [f"p_{d}" for d in domains]
    kept = docs.drop("n_tokens", *new)
    text = _text(F.col("text"))
    # arrays named once, so that a text is split once
    work = kept.select(F.struct(*kept.columns).alias("row"), text.alias("text"), _tokens(text).alias("words"))
    work = work.select("row", F.size("words").alias("n_tokens"), _slots(F.col("text"), F.col("words")).alias("slots"))

    def score(start: float, weights: Column) -> Column:
        return F.aggregate("slots", F.lit(start), lambda total, slot: total + F.get(weights, slot))

    scores = [score(p, weights) for p, weights in zip(prior, tables, strict=True)]
    work = work.select("row", "n_tokens", F.array(*scores).alias("scores"))
    weights = F.transform("scores", lambda s: F.exp(s - F.array_max("scores")))
    work = work.select("row", "n_tokens", weights.alias("weights")).withColumn("total", F.aggregate("weights", F.lit(0.0), lambda a, b: a + b))
    return work.select("row.*", "n_tokens", *((F.col("weights")[k] / F.col("total")).alias(p) for k, p in enumerate(new)))


def fit_rates(scored: DataFrame, targets: dict[str, float]) -> Column:
    """The rate of each row of `scored` as an expression over its columns p_<domain>.

    Minimizes the squared distance of the expected domain totals from the
    targets over rates that are not negative, starting from a rate of 1. Each
    step moves along the gradient, scaled by the domain's size, and the sum of
    the steps is projected onto rates of 0 or more.
    """
    p, n, targets = [F.col(f"p_{d}") for d in targets], F.col("n_tokens"), list(targets.values())
    moved = [0.0] * len(targets)
    size: list[float] = []

    def rate() -> Column:
        return F.greatest(F.lit(0.0), sum((x * m for x, m in zip(p, moved, strict=True)), F.lit(1.0)))

    for _ in range(STEPS):
        sums = [s or 0.0 for s in scored.agg(*(F.sum(n * x * rate()) for x in p)).first()]
        size = size or sums
        total = sum(size)
        wanted = sum(t for t, s in zip(targets, size, strict=True) if s > 0)
        if not total or not wanted:
            break
        gap = [t / wanted * total - s if z > 0 else 0.0 for t, s, z in zip(targets, sums, size, strict=True)]
        if max(map(abs, gap)) <= TOLERANCE * total:
            break
        moved = [m + g / z if z > 0 else m for m, g, z in zip(moved, gap, size, strict=True)]
    return rate()


def mix_domains(docs: DataFrame, labels: DataFrame, targets: dict[str, float] | None = None) -> DataFrame:
    """`docs` with n_tokens, a probability for each domain (p_<domain>) and rate.

    `rate` is how often to use the document in expectation: 0 drops it, 2.5
    repeats it two or three times. The rates keep the number of tokens and bring
    each domain to its target share. Every row comes back; a null or empty text
    has no tokens and gets the rate of its probabilities. Equal texts get equal
    results. Columns of `docs` with these names are replaced.
    Labels count where both are set; of repeated labels one counts. A domain
    without expected tokens leaves its share to the others.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    targets = targets or TARGETS
    path = scratch_path(spark, "domains")
    with_probabilities(docs.drop("rate"), labels, list(targets)).write.parquet(path)
    scored = spark.read.parquet(path)
    return scored.withColumn("rate", fit_rates(scored, targets))
