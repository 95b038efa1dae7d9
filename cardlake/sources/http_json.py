"""Fetching documents over HTTP, in parallel on the executors.

What the workers run is defined inside functions, so that they need not have this package.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

FORMAT = "http_documents"


def fetcher(timeout: float) -> Callable[[str], str]:
    """A function that returns the text of a URL, or fails with a message naming the URL and any status."""

    def fetch(url: str) -> str:
        import http.client
        import urllib.error
        import urllib.request

        try:
            with urllib.request.urlopen(url, timeout=timeout) as answer:
                return answer.read().decode("utf-8")
        except urllib.error.HTTPError as error:
            raise RuntimeError(f"fetching {url} failed with status {error.code}") from error
        except (OSError, http.client.HTTPException, ValueError) as error:
            raise RuntimeError(f"fetching {url} failed: {error}") from error

    return fetch


def fetch_documents(urls: DataFrame, timeout: float = 3) -> DataFrame:
    """The text each URL answers with, as (url, body); no document passes through the driver.

    ``urls`` has a column url; its partitions fetch side by side. A URL that gives no answer
    within ``timeout`` seconds, or answers with an error status, fails the job with a
    message naming the URL and the status.
    """
    text_of = fetcher(timeout)

    def fetch(batches):
        import pandas as pd

        for batch in batches:
            for url in batch["url"]:
                yield pd.DataFrame({"url": [url], "body": [text_of(url)]})

    return urls.select("url").mapInPandas(fetch, "url string, body string")


def register_http_source(spark: SparkSession) -> None:
    """Make ``spark.read.format("http_documents")`` available in the session.

    Option ``urls`` is a JSON list of URLs and ``timeout`` the seconds to wait for each. Every URL
    is one partition with one row (url, body), fetched when the table is read.
    """

    class Reader(DataSourceReader):
        def __init__(self, options):
            self.urls = json.loads(options["urls"])
            self.fetch = fetcher(float(options.get("timeout", 3)))

        def partitions(self):
            return [InputPartition(url) for url in self.urls]

        def read(self, partition):
            if partition is not None and partition.value is not None:
                yield partition.value, self.fetch(partition.value)

    class HttpDocuments(DataSource):
        @classmethod
        def name(cls):
            return FORMAT

        def schema(self):
            return "url string, body string"

        def reader(self, schema):
            return Reader(self.options)

    spark.dataSource.register(HttpDocuments)


def read_http_documents(spark: SparkSession, urls: Iterable[str], timeout: float = 3) -> DataFrame:
    """The documents at ``urls`` as a table (url, body), one partition each."""
    listed = list(urls)
    if not listed:
        return spark.createDataFrame([], "url string, body string")
    register_http_source(spark)
    return spark.read.format(FORMAT).option("urls", json.dumps(listed)).option("timeout", timeout).load()
