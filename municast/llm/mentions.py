"""Leave out rows that a later join can't need, before they are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the filter, in 64-bit words: 2 MB, whatever the input.
WORDS = 1 << 17


def split_by_mention(df: DataFrame, id_col: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that ``ids`` may mention and rows that it doesn't.

    One bit per hash of an identifier makes a filter of fixed size, small
    enough to broadcast.  Rows whose bit is set by another identifier stay in
    the first part, so a join must still follow.
    """
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(WORDS * 64))
    bits = (
        ids.select(place(F.col(ids.columns[0])).alias("p"))
        .groupBy(F.shiftright("p", 6).alias("_word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, CAST(p & 63 AS INT))")).alias("_bits"))
    )
    marked = df.withColumn("_p", place(F.col(id_col))).withColumn("_word", F.shiftright("_p", 6))
    marked = marked.join(F.broadcast(bits), "_word", "left")
    hit = F.expr("coalesce(shiftrightunsigned(_bits, CAST(_p & 63 AS INT)) & 1L, 0L) = 1")
    return tuple(marked.where(c).select(*df.columns) for c in (hit, ~hit))
