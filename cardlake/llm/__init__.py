"""Preparing text corpora for language-model training, as Spark jobs.

One module per operation: toxicity grading, secret scanning, sequence packing,
exact vector search, host-level quality rules, line deduplication, language
identification, domain mixing, personal-data disclosure, near-duplicate joins, alignment of
two vocabularies' tokens, fill-in-the-middle texts and sharding.
Each operation takes DataFrames; the ``run_*`` functions apply it to a folder of
Parquet tables (``documents``, ``labels``, ``embeddings``).
"""
