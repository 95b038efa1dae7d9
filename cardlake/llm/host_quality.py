"""Quality rules with a verdict per host.

Each text is measured and held against rules. How many of a host's documents fail
says something about the host, but little when the host has few documents. So the
failure rates are shrunk towards what is usual among all hosts, with a beta prior
whose two parameters are fitted to the hosts' own rates. Documents of hosts whose
shrunken rate is too high are dropped even where they pass the rules themselves.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.shared import read_table, written

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOL = re.compile(r"[#*$%&|<>]")
METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]


def repeated_words(words: list[str], width: int = 3) -> int:
    """Words that lie in a window of ``width`` words found more than once in the text."""
    windows = list(zip(*(words[i:] for i in range(width))))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered, total = 0, 0
    for at, window in enumerate(windows):
        if counts[window] > 1:
            total += at + width - max(at, covered)
            covered = at + width
    return total


def measure(text: str | None) -> tuple[int, ...]:
    """The values of METRICS for a whole text; a null text has none of anything."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(SYMBOL.findall(text)), len(lines) - len(set(lines)),
            repeated_words(words), len(lines))


def measured(documents: DataFrame, host: str) -> DataFrame:
    """doc_id, host ('' where null) and the metrics of each document."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = pd.DataFrame([measure(t) for t in batch["text"]], columns=METRICS, dtype="int64")
            yield pd.concat([batch[["doc_id", "host"]].reset_index(drop=True), values], axis=1)

    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col(host), F.lit("")).alias("host"), "text")
    return rows.mapInPandas(run, "doc_id long, host string, " + ", ".join(f"{m} long" for m in METRICS))


def host_verdicts(judged: DataFrame, failed: str, limit: float) -> DataFrame:
    """Per host: documents, failures, shrunken failure rate, and whether the host is refused.

    The prior Beta(a, b) has the mean and the variance of the hosts' observed rates
    (method of moments); a host's rate is (a + failures) / (a + b + documents).
    """
    hosts = judged.groupBy("host").agg(F.count("host").alias("documents"),
                                       F.sum(F.col(failed).cast("long")).alias("failures"))
    hosts = written(hosts, "host-failures")
    rate = F.col("failures") / F.col("documents")
    mean, variance = hosts.agg(F.avg(rate), F.var_pop(rate)).first()
    mean = min(max(mean or 0.0, 1e-6), 1 - 1e-6)
    strength = max(mean * (1 - mean) / max(variance or 0.0, 1e-9) - 1, 1.0)
    shrunk = (F.col("failures") + mean * strength) / (F.col("documents") + strength)
    return hosts.withColumn("failure_rate", shrunk).withColumn("host_refused", F.col("failure_rate") > limit)


def judge_documents(documents: DataFrame, host: str = "source", host_limit: float = 0.6) -> DataFrame:
    """One row per document: its metrics, ``base_failed``, its host's failure rate, and ``kept``.

    A document fails the base rules with fewer than 50 words, or when more than half
    of its words lie in repeated three-word windows. For the host's rate it also fails
    with more than one symbol to five words, or with over 30 % repeated lines. It is
    kept unless it fails a rule or its host is refused. Null hosts form one host;
    repeated rows are judged each.
    """
    rows = written(measured(documents, host), "text-metrics")
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    noisy = (5 * F.col("n_symbols") > F.col("n_words")) | (10 * F.col("n_dup_lines") > 3 * F.col("n_lines"))
    judged = rows.withColumn("base_failed", base).withColumn("failed", base | noisy)
    verdicts = host_verdicts(judged, "failed", host_limit).select("host", "failure_rate", "host_refused")
    return (judged.join(verdicts, "host")
            .withColumn("kept", ~F.col("failed") & ~F.col("host_refused")))


def run_host_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality verdict on every document."""
    return judge_documents(read_table(spark, sf_dir, "documents")).select(
        "doc_id", *METRICS[:5], "base_failed", "kept", "n_lines", "failure_rate")
