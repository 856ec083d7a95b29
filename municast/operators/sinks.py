"""Write-once, run-partitioned Parquet outputs.

Every output (history, averages, enriched rows) is a Parquet folder
partitioned by ``run_time`` (the history also by ``feed_id``).  A partition
that exists is never rewritten: the first write wins.  Existing partitions
are found by listing folders, never by opening files, and removed from the
frame with an anti-join; only new partitions are written, with dynamic
partition overwrite so a retried job replaces its own half-written partitions
and nothing else.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.types import StructType


def _with_text_keys(spark: SparkSession, reader_paths: list[str], base: str, df: DataFrame, text_keys: list[str]) -> DataFrame:
    """Re-read with ``text_keys`` declared as strings, so partition values
    such as ``007`` keep their text instead of being inferred as numbers."""
    keys = [k for k in text_keys if k in df.columns]
    if not keys:
        return df
    fields = [T.StructField(f.name, T.StringType() if f.name in keys else f.dataType) for f in df.schema.fields]
    return spark.read.option("basePath", base).schema(T.StructType(fields)).parquet(*reader_paths)


def read_output(
    spark: SparkSession,
    root: str,
    schema: StructType | str | None = None,
    text_keys: list[str] | None = None,
) -> DataFrame | None:
    """Read an output folder, or ``None`` when it does not exist yet.

    ``text_keys`` names partition columns to read as text (ids that look
    like numbers); ``schema`` fixes every column's type instead.
    """
    if not _exists(spark, root):
        return None
    # Files written at different times can differ in their columns.
    reader = spark.read.option("basePath", root).option("mergeSchema", schema is None)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        df = reader.parquet(root)
        df.schema  # forces the listing, so a missing folder fails here
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    if schema is None and text_keys:
        df = _with_text_keys(spark, [root], root, df, text_keys)
    return df


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists (``True`` when it cannot be checked)."""
    try:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
    except Exception:
        return True
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))


def existing_folders(spark: SparkSession, paths: list[str]) -> list[str]:
    """The subset of ``paths`` that exist, checked through the cluster's
    Hadoop file system (works for any scheme Spark can read).  Sessions
    without a JVM handle fall back to probing each path with the reader."""
    try:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
    except Exception:
        return [p for p in paths if read_output(spark, p) is not None]
    found = []
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        if p.getFileSystem(conf).exists(p):
            found.append(path)
    return found


def folders_in(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders directly under ``root``; none if it doesn't exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in system.listStatus(path) if f.isDirectory()] if system.exists(path) else []


def read_partitions(
    spark: SparkSession,
    root: str,
    key: str,
    values: list,
    schema: StructType | str | None = None,
    text_keys: list[str] | None = None,
) -> DataFrame | None:
    """Read only the ``key=value`` folders of ``root`` for the given values,
    without listing the rest of the output; ``None`` when none exists."""
    paths = existing_folders(spark, [f"{root.rstrip('/')}/{key}={v}" for v in values])
    if not paths:
        return None
    # Files written at different times can differ in their columns.
    reader = spark.read.option("basePath", root).option("mergeSchema", schema is None)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(*paths)
    if schema is None and text_keys:
        df = _with_text_keys(spark, paths, root, df, text_keys)
    return df


def _folder_value(path: Column, key: str) -> Column:
    """The value of partition ``key`` in a file's path, with Spark's escapes undone."""
    name = F.regexp_extract(path, f"/{key}=([^/]*)/", 1)
    # In a folder name a plus is a plus; `url_decode` would make it a space.
    return F.when(name != "__HIVE_DEFAULT_PARTITION__", F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))))


def existing_partitions(spark: SparkSession, root: str | list[str], keys: list[str]) -> DataFrame | None:
    """Distinct partition values already written under ``root``, or under some
    of its folders; ``run_time`` is an integer, other keys are text.  Only paths
    are listed; no file is opened."""
    if isinstance(root, str) and not _exists(spark, root):
        return None
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load(root)
    values = [_folder_value(F.col("path"), k).cast("int" if k == "run_time" else "string").alias(k) for k in keys]
    return files.select(*values).distinct()


def new_partitions_only(df: DataFrame, existing: DataFrame | None, keys: list[str]) -> DataFrame:
    """Drop rows whose partition already exists (first write wins)."""
    if existing is None:
        return df
    typed = existing.select(*[F.col(k).cast(df.schema[k].dataType).alias(k) for k in keys])
    return df.join(typed, keys, "left_anti")


def write_partitions(df: DataFrame, root: str, keys: list[str], groups: int | None = None) -> dict[int, int]:
    """Write ``df`` under ``root`` partitioned by ``keys``, replacing only the
    partitions it holds.

    By default rows are rebalanced on the keys: small partitions share a task,
    and one that is too large for a task is split.  ``groups`` tells how many
    partitions of like size there are: all tasks then share the work, each
    partition being dealt over as many of them as there are to spare.

    Returns the number of rows written per run, counted while they are written;
    only where ``groups`` is given.
    """
    counted = Observation()
    if groups is None:
        spread = df.hint("rebalance", *keys)
    else:
        tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        share = F.pmod(F.xxhash64(*df.columns), F.lit(max(1, tasks // max(1, groups))))
        # With a bar for every run, the histogram is a count per run.
        bars = F.histogram_numeric("run_time", F.lit(max(2, groups + 1))).alias("runs")
        spread = df.repartition(tasks, *keys, share).observe(counted, bars)
    (
        spread.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .parquet(root)
    )
    rows: dict[int, int] = {}
    for bar in (counted.get["runs"] or []) if groups is not None else []:
        rows[int(bar["x"])] = rows.get(int(bar["x"]), 0) + int(bar["y"])
    return rows


def write_once(spark: SparkSession, df: DataFrame, root: str, keys: list[str]) -> DataFrame:
    """Write the partitions of ``df`` that ``root`` does not hold yet.

    Returns the rows that were handed to the writer (lazy; re-reading it
    recomputes ``df``, so callers usually read the written folder instead).
    """
    fresh = new_partitions_only(df, existing_partitions(spark, root, keys), keys)
    write_partitions(fresh, root, keys)
    return fresh
