"""Landed payload files: a folder of gzipped JSON fetches as payload rows.

A landing zone keeps one file per fetch at
``<root>/<feed_id>/<YYYYMMDDHH>/<name>.json.gz``.  :func:`read_landed_files`
scans it with the ``binaryFile`` source (one row per file, content as bytes)
and shapes the rows like landed payloads, so files go through the same
validation, first-fetch choice and ingest as payloads kept in a table.  A
file that landed is a fetch that answered, so its status is 200; its
modification time is the fetch time and its path is its address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# <feed_id>/<YYYYMMDDHH>/<file> at the end of a landed file's path.
LANDED_PATH = r"/([^/]+)/([0-9]{10})/[^/]+$"


def read_landed_files(spark: SparkSession, root: str, glob: str = "*.json.gz") -> DataFrame:
    """Payload rows (``payload_id, feed_id, url, run_time, fetched_at,
    http_status, body``) for every landed file under ``root``.

    ``payload_id`` is a 64-bit hash of the path.  Files outside the
    ``<feed_id>/<YYYYMMDDHH>/`` layout are ignored.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root)
    )
    feed = F.regexp_extract("path", LANDED_PATH, 1)
    run = F.regexp_extract("path", LANDED_PATH, 2)
    return files.where(run != "").select(
        F.xxhash64("path").alias("payload_id"),
        feed.alias("feed_id"),
        F.col("path").alias("url"),
        run.cast("int").alias("run_time"),
        F.col("modificationTime").alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.col("content").alias("body"),
    )
