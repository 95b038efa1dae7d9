import corpus_pipeline


def test_stages_pass_on_documents(spark, small_corpus):
    documents = spark.read.parquet(f"{small_corpus}/documents.parquet")
    placed = corpus_pipeline.run(spark, small_corpus)
    assert {"doc_id", "sequence_id", "offset", "length"} <= set(placed.columns)
    assert placed.select("doc_id").distinct().count() > 0.6 * documents.count()


def test_each_stage_returns_the_columns_it_was_given(spark, small_corpus, odd_rows, no_documents):
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, odd_rows, small_corpus).columns == odd_rows.columns
        assert stage(spark, no_documents, small_corpus).count() == 0
