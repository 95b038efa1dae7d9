import os

import pytest


@pytest.fixture(scope="session")
def small_corpus():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_rows(spark):
    """Documents with nulls everywhere, repeated rows, ties, a very long text and clashing column names."""
    rows = [(1, None, None, None, None, 1), (None, "some words without an id here", "en", "a", 5, 2),
            (2, "", "en", "a", 0, 3), (3, " \n\t\n ", "de", None, 4, 4), (4, "twice the same row", "en", "b", 18, 5),
            (4, "twice the same row", "en", "b", 18, 5), (5, "word " * 60_000, "en", "b", None, 6),
            (6, "\U0001F600 ünïcode \U0001F600 text", None, "c", 3, 7)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, length int"
    return spark.createDataFrame(rows, schema).coalesce(2)


@pytest.fixture(scope="session")
def no_documents(spark, odd_rows):
    return spark.createDataFrame([], odd_rows.schema)
