"""Which hours can be averaged: their own rows and their previous hour's rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from municast.functions.hours import hour_index, previous_run, run_time_of_index
from municast.operators.observations import run_list


def hour_span(runs: DataFrame, first: int | None = None, last: int | None = None) -> DataFrame:
    """Every calendar hour from ``first`` to ``last`` (default: the runs' span).

    The bounds come from one aggregate row; the hours are generated from it
    and are bounded by the length of the span.
    """
    bounds = runs.agg(
        F.min(hour_index("run_time")).alias("lo"),
        F.max(hour_index("run_time")).alias("hi"),
    )
    if first is not None:
        bounds = bounds.withColumn("lo", hour_index(F.lit(int(first))))
    if last is not None:
        bounds = bounds.withColumn("hi", hour_index(F.lit(int(last))))
    hours = bounds.where(F.col("lo") <= F.col("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("idx")
    )
    return hours.select(run_time_of_index("idx").alias("run_time"))


def run_availability(history: DataFrame, previous: str = "calendar") -> DataFrame:
    """One row per hour of the history's span.

    ``run_time, previous_run, has_current, has_previous, status`` where status
    is ``both``, ``current_only`` or ``missing``.
    """
    runs = run_list(history)
    present = runs.select("run_time", F.lit(True).alias("has_current"))
    hours = hour_span(runs).withColumn("previous_run", previous_run("run_time", previous))
    prev = present.select(F.col("run_time").alias("previous_run"), F.col("has_current").alias("has_previous"))
    out = hours.join(F.broadcast(present), "run_time", "left").join(F.broadcast(prev), "previous_run", "left")
    cur = F.coalesce("has_current", F.lit(False))
    prv = F.coalesce("has_previous", F.lit(False))
    return out.select(
        "run_time",
        "previous_run",
        cur.alias("has_current"),
        prv.alias("has_previous"),
        F.when(cur & prv, "both").when(cur, "current_only").otherwise("missing").alias("status"),
    )
