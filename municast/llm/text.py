"""Column expressions and table access shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from municast.session import apply_recommended_conf, work_folder
from municast.sources.tables import read_table

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Arrow batches are bounded by their bytes: rows here range from a few
#: numbers to whole texts.
BATCHES = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "20000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}

#: What separates words: space and the control characters 0x09 to 0x0D.
WORD_GAP = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table, in a session set up for long texts."""
    apply_recommended_conf(spark)
    for key, value in BATCHES.items():
        spark.conf.set(key, value)
    return read_table(spark, folder, "documents")


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it was.

    ``lower`` does exactly that for pure ASCII, and is much faster than
    ``translate``, which the remaining texts need.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once.

    Inside a lambda an outer expression is evaluated again for each element;
    binding it to a lambda variable first avoids that.
    """
    return F.transform(F.array(value), body)[0]


#: Lets Spark remove the shuffle files of a query as soon as it ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: The folder of each table that :func:`stored` wrote.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, name: str, replaces: DataFrame | None = None) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Cuts the lineage at a table that outlives any executor, so that later
    steps neither repeat nor lose the work, and what was shuffled for it can go
    at once.  ``replaces`` is an earlier result of this function that nothing
    reads from now on: its files are deleted.
    """
    spark = df.sparkSession
    path = work_folder(spark, name)
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    if replaces is not None:
        old = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_folders.pop(replaces))
        old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)
    out = spark.read.schema(df.schema).parquet(path)
    _folders[out] = path
    return out
