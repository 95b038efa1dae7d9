"""Language identification: known words first, character n-grams for the others.

A word seen in training is scored by the logarithm of its frequency in each language.
For an unseen word, its longest known character n-grams decide: those of four letters,
or else of three, two and one. A text's language has the highest sum over its words.

The tables are fitted on a bounded sample of labelled texts and hold a bounded number
of words and n-grams, so they fit in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.llm.shared import bounded_sample, read_table

WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
GRAM_LENGTHS = (4, 3, 2, 1)
UNKNOWN = "und"
CACHED_WORDS = 200_000


def grams(word: str, n: int) -> list[str]:
    """Character n-grams of the word with its ends marked (single letters unmarked)."""
    marked = f"^{word}$" if n > 1 else word
    return [marked[i:i + n] for i in range(len(marked) - n + 1)]


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies per language: ``tables[0]`` of words, ``tables[n]`` of n-grams."""

    languages: list[str]
    tables: dict[int, dict[str, np.ndarray]]

    def word_scores(self, word: str) -> np.ndarray:
        known = self.tables[0].get(word)
        if known is not None:
            return known
        for n in GRAM_LENGTHS:
            found = [s for g in grams(word, n) if (s := self.tables[n].get(g)) is not None]
            if found:
                return np.mean(found, axis=0)
        return np.zeros(len(self.languages))


class WordScores(dict):
    """word -> its row in ``rows``, filled as words are met."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model = model
        self.rows = np.zeros((1024, len(model.languages)))

    def __missing__(self, word: str) -> int:
        at = len(self)
        if at == len(self.rows):
            self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
        self.rows[at] = self.model.word_scores(word)
        self[word] = at
        return at

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most probable language, ties to the first by name, and its probability."""
        words = WORD.findall((text or "").lower())
        if not words or not self.model.languages:
            return UNKNOWN, 0.0
        if len(self) > CACHED_WORDS:
            self.clear()
        at = [self[w] for w in words]
        total = self.rows[at].sum(0)
        best = int(total.argmax())
        return self.model.languages[best], float(1 / np.exp(total - total[best]).sum())


def fit_languages(labelled: DataFrame, per_language: int = 2_000, max_words: int = 20_000,
                  max_grams: int = 5_000) -> LanguageModel:
    """Fit on about ``per_language`` texts of each language (columns doc_id, text, lang).

    Keeps the ``max_words`` most frequent words and, for each length, the ``max_grams``
    most frequent n-grams of every language. A term that one language keeps is counted in
    all of them. Rows without text or language are ignored.
    """
    rows = labelled.select("doc_id", "text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sample = bounded_sample(rows, "lang", "doc_id", per_language)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                words = pd.Series(WORD.findall(text.lower()), dtype=object).value_counts()
                yield pd.DataFrame({"lang": lang, "term": words.index, "n": words.to_numpy()})

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for n in GRAM_LENGTHS:
                yield pd.DataFrame([(lang, n, g, c) for lang, word, c in zip(batch["lang"], batch["term"], batch["n"])
                                    for g in grams(word, n)], columns=["lang", "size", "term", "n"])

    words = (sample.select("text", "lang").mapInPandas(count, "lang string, term string, n long")
             .groupBy("lang", "term").agg(F.sum("n").alias("n"))).persist()
    pieces = (words.mapInPandas(split, "lang string, size int, term string, n long")
              .groupBy("lang", "size", "term").agg(F.sum("n").alias("n")))
    terms = words.select("lang", F.lit(0).alias("size"), "term", "n").unionByName(pieces)
    group = Window.partitionBy("lang", "size")
    top = (terms.withColumn("total", F.sum("n").over(group))
           .withColumn("rank", F.row_number().over(group.orderBy(F.col("n").desc(), "term")))
           .withColumn("rank", F.min("rank").over(Window.partitionBy("size", "term")))
           .where(F.col("rank") <= F.when(F.col("size") == 0, max_words).otherwise(max_grams))
           .select("lang", "size", "term", "n", "total").toPandas())
    words.unpersist()
    languages = sorted(top["lang"].unique())
    tables: dict[int, dict[str, np.ndarray]] = {n: {} for n in (0, *GRAM_LENGTHS)}
    for size, of_size in top.groupby("size"):
        totals = of_size.groupby("lang")["total"].first().reindex(languages).fillna(1).to_numpy(dtype=float)
        wide = of_size.pivot(index="term", columns="lang", values="n").reindex(columns=languages).fillna(0)
        scores = np.log((wide.to_numpy(dtype=float) + 0.5) / (totals + 0.5 * len(wide)))
        tables[int(size)] = dict(zip(wide.index, scores))
    return LanguageModel(languages, tables)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` for each whole text.

    Texts that are null or have no letter get 'und' and 0.0, as all do without a
    learned language. Existing columns of these names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = WordScores(shared.value)
        for batch in texts:
            yield pd.DataFrame([scores.predict(t) for t in batch], columns=["lang_pred", "score"])

    others = [c for c in documents.columns if c not in ("lang_pred", "score")]
    return (documents.select(*others, predict("text").alias("_language"))
            .select(*others, "_language.lang_pred", "_language.score"))


def run_document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document; a fifth of the ids is held out of training."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    documents = read_table(spark, sf_dir, "documents")
    model = fit_languages(documents.where(fold != 0))
    found = identify_languages(documents.select("doc_id", "text", F.coalesce(fold == 0, F.lit(False)).alias("held_out")),
                               model)
    return found.select("doc_id", "held_out", "lang_pred", "score")
