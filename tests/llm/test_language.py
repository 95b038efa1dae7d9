import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardlake.llm.language import fit_languages, grams, identify_languages, run_document_languages


def test_held_out_accuracy(spark, small_corpus):
    folder = small_corpus.replace("sf0.001", "sf0.1")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = run_document_languages(spark, folder).join(truth, "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_unseen_words_fall_back_to_their_letters(spark):
    rows = [(i, "der schnelle hund springt über den zaun", "de") for i in range(20)]
    rows += [(100 + i, "the quick dog jumps over the fence", "en") for i in range(20)]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "schnellster"), (2, "quickest fences"), (3, "123 !"), (4, None)], "doc_id long, text string")
    got = {r.doc_id: (r.lang_pred, r.score > 0.5) for r in identify_languages(asked, model).collect()}
    assert got == {1: ("de", True), 2: ("en", True), 3: ("und", False), 4: ("und", False)}


def test_scores_equal_plain_counts_also_of_terms_that_another_language_keeps(spark):
    texts = {"de": "was das da was das was ist", "en": "was it was it was it it the that the"}
    rows = spark.createDataFrame([(i, text, lang) for i, (lang, text) in enumerate(texts.items())],
                                 "doc_id long, text string, lang string")
    model = fit_languages(rows, max_words=1, max_grams=3)
    assert model.languages == ["de", "en"]
    assert set(model.tables[0]) == {"was", "it"}
    for size in range(5):
        counts = {lang: Counter(t for w in text.split() for t in (grams(w, size) if size else [w]))
                  for lang, text in texts.items()}
        kept = {t for c in counts.values() for t, _ in sorted(c.items(), key=lambda x: (-x[1], x[0]))[:3 if size else 1]}
        assert set(model.tables[size]) == kept
        for term in kept:
            plain = [math.log((counts[lang][term] + 0.5) / (counts[lang].total() + 0.5 * len(kept))) for lang in texts]
            assert model.tables[size][term].tolist() == pytest.approx(plain)


def test_odd_rows_and_empty_tables(odd_rows, no_documents):
    model = fit_languages(odd_rows)
    found = identify_languages(odd_rows.withColumn("score", F.lit("mine")), model)
    assert found.count() == odd_rows.count() and found.columns.count("score") == 1
    assert {r.lang_pred for r in identify_languages(odd_rows, fit_languages(no_documents)).collect()} == {"und"}
    assert identify_languages(no_documents, model).count() == 0
