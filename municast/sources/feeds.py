"""Fetching feed URLs in parallel.

Two entry points return one landed-payload row per URL:
``url, http_status, body, fetched_at, error``.

* :func:`fetch_url_table` fetches the URLs of a DataFrame with
  ``mapInPandas``; the URL table stays distributed, so it scales with the
  number of feeds.
* ``spark.read.format("feed_fetch")`` (:func:`fetch_urls`) is a Python data
  source for a short list given as an option, one input partition per URL.

TLS certificates are verified and every request has a timeout; a failure
becomes a row with an error instead of failing the job.

Every action on a data source fetches again, and a live feed may change, so
callers materialise the result once (write it to the landing zone) and work
from that copy.
"""

from __future__ import annotations

import http.client
import ssl
import sys
import urllib.error
import urllib.request
from datetime import datetime, timezone

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

FETCH_SCHEMA = "url string, http_status int, body binary, fetched_at timestamp, error string"
DEFAULT_TIMEOUT_SECONDS = 30.0

# Readers run in Python workers that need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fetch(url: str, timeout: float = DEFAULT_TIMEOUT_SECONDS) -> tuple:
    """One GET: ``(url, status, body, fetched_at, error)``."""
    context = ssl.create_default_context()
    try:
        with urllib.request.urlopen(url, timeout=timeout, context=context) as response:
            body = response.read()
            status = getattr(response, "status", None) or 200
            return url, int(status), body, datetime.now(timezone.utc), None
    except urllib.error.HTTPError as err:
        return url, int(err.code), None, datetime.now(timezone.utc), f"http {err.code}"
    except (urllib.error.URLError, http.client.HTTPException, OSError, ValueError) as err:
        return url, None, None, datetime.now(timezone.utc), f"{type(err).__name__}: {err}"


class UrlPartition(InputPartition):
    def __init__(self, url: str):
        super().__init__(url)
        self.url = url


class FeedFetchReader(DataSourceReader):
    def __init__(self, options: dict):
        self.urls = [u.strip() for u in options.get("urls", "").splitlines() if u.strip()]
        self.timeout = float(options.get("timeout", DEFAULT_TIMEOUT_SECONDS))

    def partitions(self):
        return [UrlPartition(u) for u in self.urls]

    def read(self, partition):
        yield fetch(partition.url, self.timeout)


class FeedFetchSource(DataSource):
    """Batch data source fetching one URL per input partition."""

    @classmethod
    def name(cls) -> str:
        return "feed_fetch"

    def schema(self) -> str:
        return FETCH_SCHEMA

    def reader(self, schema):
        return FeedFetchReader(self.options)


def _fetch_batches(batches, timeout: float):
    for batch in batches:
        fetched = [fetch(u, timeout) for u in batch["url"]]
        yield pd.DataFrame(fetched, columns=["url", "http_status", "body", "fetched_at", "error"]).astype(
            {"http_status": "Int32"}
        )


def fetch_url_table(urls: DataFrame, timeout: float = DEFAULT_TIMEOUT_SECONDS, partitions: int | None = None) -> DataFrame:
    """Fetch every ``url`` of a DataFrame once; one row per distinct URL.

    The URLs are spread over ``partitions`` tasks (default: the shuffle
    partition count) so fetches run in parallel.
    """
    n = partitions or int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    spread = urls.select("url").distinct().repartition(n)
    return spread.mapInPandas(lambda it: _fetch_batches(it, timeout), FETCH_SCHEMA)


def fetch_urls(spark: SparkSession, urls: list[str], timeout: float = DEFAULT_TIMEOUT_SECONDS) -> DataFrame:
    """Fetch every URL in parallel; one row per URL."""
    spark.dataSource.register(FeedFetchSource)
    return (
        spark.read.format(FeedFetchSource.name())
        .option("urls", "\n".join(urls))
        .option("timeout", str(timeout))
        .load()
    )


def land_fetches(fetched: DataFrame, feeds: DataFrame, landing: str) -> DataFrame:
    """Attach feed and run to fetched rows and append them to ``landing`` as
    payload rows (``payload_id, feed_id, url, run_time, fetched_at,
    http_status, body``).  ``feeds`` maps ``url`` to ``feed_id, run_time``
    and a ``payload_id``.  Returns the landed rows, read back once written."""
    rows = fetched.join(feeds, "url").select(
        "payload_id", "feed_id", "url", F.col("run_time").cast("int"), "fetched_at", "http_status", "body"
    )
    rows.write.mode("append").parquet(landing)
    return fetched.sparkSession.read.parquet(landing)
