"""Mixing documents so that each domain gets its target share of the tokens.

Documents rarely belong to one domain only. A classifier fitted on labelled documents
gives each document its posterior over the domains; a document with t tokens counts
t * posterior[d] tokens towards domain d, times the rate at which it is used. The rates
are found by projected-gradient least squares on the domains' totals: each step sums
the totals over all documents and moves every rate along its own gradient, never below
the least rate allowed. Only one number per domain leaves the cluster in a step.

Everything here is DataFrame operations. Only the token counts of the few thousand most
frequent words are looked up beforehand.
"""

from __future__ import annotations

import math
import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.encoding import ByteLevelEncoder
from cardlake.llm.shared import ROW_KEY, SAMPLE_BUCKETS, bounded_sample, read_table, with_row_key, written

# Shares of the tokens by language, the domains of the corpus.
TARGET_SHARES = {"en": 0.60, "de": 0.15, "fr": 0.15, "es": 0.10}
TOLERANCE = 1e-3


def words_of(text: Column) -> Column:
    """Lower-case words between blanks; none in a null or blank text."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")


def word_model(labelled: DataFrame, domains: list[str], max_words: int,
               tokenizer_dir: str | None = None) -> tuple[DataFrame, list[float]]:
    """The ``max_words`` most frequent words (word, weights, tokens), and each domain's tokens per character of others.

    ``weights`` are a word's log probabilities in the domains and ``tokens`` the number of
    token ids that it takes behind a blank. Words beyond the table are taken to have as many
    for their length as the domain's words in its less frequent half.
    """
    words = labelled.select("domain", F.explode(words_of(F.col("text"))).alias("word"))
    counts = words.groupBy("word").agg(*[F.count_if(F.col("domain") == d).alias(f"n{i}") for i, d in enumerate(domains)])
    total = sum((F.col(f"n{i}") for i in range(len(domains))), F.lit(0))
    top = counts.orderBy(total.desc(), "word").limit(max_words).collect()
    sums = [sum(row[1 + i] for row in top) for i in range(len(domains))]
    encoder = ByteLevelEncoder(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    rows = [(row.word, [math.log((row[1 + i] + 0.5) / (sums[i] + 0.5 * max_words)) for i in range(len(domains))],
             len(encoder.encode(" " + row.word))) for row in top]
    rates = []
    for i in range(len(domains)):
        rare = [(row[1 + i] * tokens, row[1 + i] * len(word)) for row, (word, _, tokens) in zip(top, rows)][len(rows) // 2:]
        rates.append(sum(n for n, _ in rare) / (sum(n for _, n in rare) or 1))
    return labelled.sparkSession.createDataFrame(rows, "word string, weights array<double>, tokens long"), rates


def domain_posteriors(documents: DataFrame, labelled: DataFrame, per_domain: int = 2_000,
                      max_words: int = 5_000, tokenizer_dir: str | None = None) -> tuple[DataFrame, list[str]]:
    """(row key, tokens, posterior) per distinct row of ``documents``, and the domains' names in order.

    ``labelled`` has doc_id, text and domain; the model is fitted on about
    ``per_domain`` documents of each and knows ``max_words`` words, so it is small
    enough for every task. Tokens are the sum over a text's words, estimated for those it
    doesn't know, and one that ends the document. Texts without a known word have an even
    posterior. Without labelled documents there is one nameless domain.
    """
    sample = bounded_sample(labelled, "domain", "doc_id", per_domain).persist()
    domains = sorted(r[0] for r in sample.select("domain").distinct().collect()) or [""]
    model, rates = word_model(sample, domains, max_words, tokenizer_dir)
    words = documents.select(*ROW_KEY, F.explode_outer(words_of(F.col("text"))).alias("word"))
    scores = [F.coalesce(F.sum(F.col("weights")[i]), F.lit(0.0)).alias(f"s{i}") for i in range(len(domains))]
    sums = words.join(F.broadcast(model), "word", "left").groupBy(*ROW_KEY).agg(
        F.coalesce(F.sum("tokens"), F.lit(0)).alias("known"),
        F.coalesce(F.sum(F.when(F.col("tokens").isNull(), F.length("word"))), F.lit(0)).alias("others"), *scores)
    best = F.greatest(*[F.col(f"s{i}") for i in range(len(domains))]) if len(domains) > 1 else F.col("s0")
    odds = F.array(*[F.exp(F.col(f"s{i}") - best) for i in range(len(domains))])
    posterior = F.transform(odds, lambda o: o / F.aggregate(odds, F.lit(0.0), lambda a, b: a + b))
    members = sums.select(*ROW_KEY, "known", "others", posterior.alias("posterior"))
    expected = sum((F.col("posterior")[i] * rate for i, rate in enumerate(rates)), F.lit(0.0))
    tokens = (F.round(F.col("known") + F.col("others") * expected) + 1).cast("long")
    result = written(members.select(*ROW_KEY, tokens.alias("tokens"), "posterior"), "posteriors")
    sample.unpersist()
    return result, domains


def fit_rates(members: DataFrame, shares: list[float], total: float | None = None, least: float = 0.0,
              tolerance: float = TOLERANCE) -> DataFrame:
    """``members`` (tokens, posterior, copies) with the ``rate`` at which each document is used.

    The rates minimise the squared distances between the domains' expected totals and
    ``shares`` of ``total`` tokens, each divided by the tokens that the domain has, subject to
    rate >= ``least`` >= 0. Without ``total`` it is the smallest one for which no domain
    has to shrink. Steps go on until the totals are within ``tolerance`` of the target or
    a step shortens the distance by less than a hundredth.
    """
    n = len(shares)
    part = [F.col("posterior")[d] * F.col("tokens") for d in range(n)]

    def totals(rate: Column) -> list[float]:
        return [float(v or 0.0) for v in members.agg(*[F.sum(p * rate) for p in part]).first()]

    mass = totals(F.lit(1.0))
    known = [s if m > 0 else 0.0 for s, m in zip(shares, mass)]
    if not sum(known):
        return members.withColumn("rate", F.lit(max(1.0, least)))
    shares = [s / sum(known) for s in known]
    if total is None:
        total = max(m / s for m, s in zip(mass, shares) if s)
    # A step subtracts posterior . step from every rate. Dividing the gradient by each
    # domain's mass makes the full step stable, whatever the number of documents.
    steps: list[list[float]] = []
    rate, current, error = F.lit(max(1.0, least)), mass, float("inf")
    while True:
        gaps = [c - s * total for c, s in zip(current, shares)]
        now = math.sqrt(sum(g * g / m for g, m in zip(gaps, mass) if m))
        if max(map(abs, gaps)) <= tolerance * total or now > 0.99 * error:
            return members.withColumn("rate", rate)
        error = now
        steps.append([g / m if m else 0.0 for g, m in zip(gaps, mass)])
        moves = F.array(*[F.array(*map(F.lit, step)) for step in steps])
        rate = F.aggregate(moves, F.lit(float(max(1.0, least))), lambda r, step: F.greatest(
            F.lit(float(least)), r - F.aggregate(F.zip_with("posterior", step, lambda p, g: p * g), F.lit(0.0),
                                                 lambda a, b: a + b)))
        current = totals(rate)


def language_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled documents of good quality with their language as the domain."""
    good = labels.where((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).select("doc_id").distinct()
    known = documents.where(F.col("lang").isin(list(TARGET_SHARES)) & F.col("text").isNotNull())
    return known.select("doc_id", "text", F.col("lang").alias("domain")).join(good, "doc_id", "left_semi")


def mixing_rates(documents: DataFrame, labelled: DataFrame, target: Mapping[str, float] = TARGET_SHARES,
                 total: float | None = None, least: float = 0.0) -> DataFrame:
    """(row key, tokens, posterior, rate, copies) for each row of ``documents`` (see ``with_row_key``).

    ``copies`` realises the rate in whole documents: its whole part, and one more with
    the probability of the rest, decided by a hash so that it doesn't change when a
    task runs again. Domains missing from ``target`` get no share; where none has a target, every rate is 1.
    """
    posteriors, domains = domain_posteriors(documents, labelled)
    rated = fit_rates(posteriors, [float(target.get(d, 0.0)) for d in domains], total, least)
    chance = F.pmod(F.xxhash64(*ROW_KEY, F.lit("copies")), F.lit(SAMPLE_BUCKETS)) / SAMPLE_BUCKETS
    return rated.withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))


def mix_documents(documents: DataFrame, labelled: DataFrame, target: Mapping[str, float] = TARGET_SHARES) -> DataFrame:
    """The documents, each repeated as often as the target shares ask for, and once at least.

    No document is dropped: the total is chosen so that under-represented domains are
    repeated instead. All columns pass through.
    """
    keyed = with_row_key(documents)
    rates = mixing_rates(keyed, labelled, target, least=1.0).select(*ROW_KEY, F.col("copies").alias("_copies"))
    repeated = keyed.join(rates, ROW_KEY).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return repeated.select(*documents.columns)


def run_mixing_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The rate at which each document enters a corpus with the target share of each language."""
    documents = read_table(spark, sf_dir, "documents")
    labelled = language_labels(documents, read_table(spark, sf_dir, "labels"))
    rates = mixing_rates(with_row_key(documents), labelled)
    return rates.select(F.when(F.col("_id") != -1, F.col("_id")).alias("doc_id"), "tokens", "posterior", "rate", "copies")
