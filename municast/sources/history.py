"""The raw observation history.

The history holds one row per feed record, stamped with the ``run_time`` it
was fetched for and the ``feed_id`` that delivered it.  Every feed field is
text.  Downstream jobs only need a handful of columns; :func:`observation_columns`
projects them (so the Parquet scan prunes the rest, such as long free-text
fields) and null-fills any the history lacks, e.g. a history where no record
ever carried ``tmin``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Record fields of the weather feed, in the order the feed delivers them.
FEED_FIELDS = [
    "ides", "idmun", "nes", "nmun", "dloc", "ndia", "tmax", "tmin", "prec",
    "probprec", "velvien", "dirvienc", "dirvieng", "raf", "desciel", "cc", "lat", "lon",
]

# Columns the averaging and reporting jobs read.
OBSERVATION_COLUMNS = ["run_time", "feed_id", "ides", "idmun", "tmax", "tmin"]


def text_or_null(df: DataFrame, name: str) -> Column:
    """The column ``name`` if ``df`` has it, else an all-null text column."""
    if name in df.columns:
        return F.col(name)
    return F.lit(None).cast("string").alias(name)


def observation_columns(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Project the history onto the columns the jobs use, null-filling absent ones."""
    cols = [F.col("run_time").cast("int").alias("run_time")]
    for name in OBSERVATION_COLUMNS[1:] + list(extra or []):
        cols.append(text_or_null(df, name).alias(name))
    return df.select(*cols)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """Read a history written by the ingest stage (partitioned by run and
    feed); feed ids stay text even when they look like numbers."""
    df = spark.read.option("basePath", root).option("mergeSchema", True).parquet(root)
    if "feed_id" in df.columns and not isinstance(df.schema["feed_id"].dataType, T.StringType):
        fields = [T.StructField(f.name, T.StringType() if f.name == "feed_id" else f.dataType) for f in df.schema.fields]
        df = spark.read.option("basePath", root).schema(T.StructType(fields)).parquet(root)
    return df


def read_bare_history(spark: SparkSession, root: str) -> DataFrame:
    """Read a history stored as ``<root>/<YYYYMMDDHH>/*.parquet``.

    The files do not carry ``run_time``; it is recovered from each file's
    folder name through the hidden ``_metadata.file_path`` column.  Files
    outside a ten-digit folder are ignored.
    """
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .option("mergeSchema", True)
        .option("pathGlobFilter", "*.parquet")
        .parquet(root)
    )
    run = F.regexp_extract(F.col("_metadata.file_path"), r"/([0-9]{10})/[^/]*$", 1)
    out = raw.withColumn("run_time", F.when(run != "", run.cast("int")))
    return out.where(F.col("run_time").isNotNull())
