"""Exact deduplication by sorting the content itself.

Rows are range-partitioned on a short text prefix and a hash, with splitters
that Spark samples from the data, then sorted (spilling to disk as needed) so
that equal texts are neighbours.  Neighbours are compared in full.  A text
with very many copies is dealt over several ranges, and the few partial groups
that this leaves are put together at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from municast.llm.text import ascii_lower, documents, stored

#: Characters of a text that take part in choosing its range.
PREFIX = 32


def sort_duplicates(
    df: DataFrame,
    text: Column,
    id_col: str,
    keep: str = "smallest",
    hot_share: float = 0.001,
    salts: int = 64,
) -> DataFrame:
    """Find rows whose ``text`` is identical, byte for byte.

    Returns one row per input row: ``id_col``, ``keep_id`` (the identifier
    that stays), ``group_size``, ``kept`` and ``text_sha256``.  ``keep`` is
    ``"smallest"`` or ``"largest"``.

    A null text counts as empty.  Repeated identifiers are separate rows, of
    which one at most is kept; a null identifier stays only where its whole
    group has none.  An empty table gives an empty result.  Other columns of
    ``df`` are ignored.

    Texts that hold over ``hot_share`` of all rows (at most ``1 / hot_share``
    texts, so their list is small) are spread over ``salts`` sort groups.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    best = F.min if keep == "smallest" else F.max
    rows = df.select(F.col(id_col).alias("_id"), F.coalesce(text, F.lit("")).alias("_text"))
    rows = rows.withColumn("_hash", F.xxhash64("_text"))

    counts = stored(rows.groupBy("_hash").count(), "content_sort/counts")
    total = counts.agg(F.sum("count")).first()[0] or 0
    most = max(1000, int(total * hot_share))
    hot = [r["_hash"] for r in counts.where(F.col("count") > most).select("_hash").collect()]
    salt = F.pmod(F.xxhash64("_id", F.lit(1)), F.lit(salts)).cast("int")
    rows = rows.withColumn("_salt", F.when(F.col("_hash").isin(hot), salt).otherwise(F.lit(-1)))

    # The ranges are cut on columns that the windows are partitioned by, so
    # the windows use the same sorted partitions without another shuffle.
    ranges = ["_prefix", "_hash", "_salt"]
    dealt = rows.withColumn("_prefix", F.substring("_text", 1, PREFIX)).repartitionByRange(*ranges)
    equal = Window.partitionBy(*ranges, "_text")
    first = F.col("_id").asc_nulls_last() if keep == "smallest" else F.col("_id").desc_nulls_last()
    whole = equal.orderBy(first).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    runs = dealt.select(
        "_id",
        "_salt",
        F.first("_id").over(whole).alias("_keep"),
        F.count(F.lit(1)).over(whole).alias("_size"),
        (F.row_number().over(equal.orderBy(first)) == 1).alias("_first"),
        F.sha2(F.col("_text").cast("binary"), 256).alias("text_sha256"),
    )
    if not hot:
        return runs.select(
            F.col("_id").alias(id_col),
            F.col("_keep").alias("keep_id"),
            F.col("_size").alias("group_size"),
            F.col("_first").alias("kept"),
            "text_sha256",
        )

    runs = stored(runs, "content_sort/runs")
    # One row per part of a hot text: at most salts / hot_share rows.
    parts = runs.where((F.col("_salt") >= 0) & F.col("_first"))
    whole_groups = parts.groupBy("text_sha256").agg(
        best("_keep").alias("_all_keep"),
        F.sum("_size").alias("_all_size"),
        F.coalesce((F.min_by if keep == "smallest" else F.max_by)("_salt", "_keep"), F.min("_salt")).alias("_all_salt"),
    )
    return runs.join(F.broadcast(whole_groups), "text_sha256", "left").select(
        F.col("_id").alias(id_col),
        F.when(F.col("_all_size").isNull(), F.col("_keep")).otherwise(F.col("_all_keep")).alias("keep_id"),
        F.coalesce("_all_size", "_size").alias("group_size"),
        (F.col("_first") & F.coalesce(F.col("_all_salt") == F.col("_salt"), F.lit(True))).alias("kept"),
        "text_sha256",
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group ``documents`` with equal text, A-Z and a-z counting as equal.

    The document with the largest ``doc_id`` of a group is the one to keep.
    """
    docs = documents(spark, sf_dir)
    return sort_duplicates(docs, ascii_lower(F.coalesce("text", F.lit(""))), "doc_id", keep="largest")
