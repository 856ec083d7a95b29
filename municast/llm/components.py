"""Connected components of a link table, as a distributed union-find."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from municast.llm.text import stored


def connected_components(links: DataFrame, name: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every linked node.

    ``links`` has two columns of one type, in any order and with repeats.
    Null ends and loops are dropped; nodes without another are not returned.

    Every node hooks the larger of its neighbours to its smallest one, then
    itself and the smaller ones, until nothing changes.  That takes a number
    of rounds that grows with the logarithm of the longest path.  The minimum
    of each node is taken before the shuffle, so a node with very many links
    needs no task of its own.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    edges = stored(edges.where("u != v").distinct(), f"{name}/links")
    before = None
    while (state := _state(edges)) != before:
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), f"{name}/links", replaces=edges)
    roots = edges.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _state(edges: DataFrame) -> tuple:
    r = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return r[0], r[1]
