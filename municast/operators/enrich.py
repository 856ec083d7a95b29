"""Full outer enrichment of each run's means with the snapshot in force.

For every run that has means and a chosen version, the version's rows and
the run's means are full-outer-joined on the key: matching pairs give one
row each (a repeated snapshot key multiplies), and unmatched rows of both
sides stay with nulls on the other side.  Every row carries its run.

Plan: the snapshot rows of each version are copied to the runs using that
version by a broadcast hash join with the chosen-runs list (bounded by the
hours of the span), after spreading the snapshot rows over many partitions
so one popular version does not put all of its copies into one task.  The
copies and the means then meet in one shuffled join on ``(run_time, esmun)``,
a key that spreads evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENRICHED_COLUMNS = ["run_time", "esmun", "Value", "avg_tmax", "avg_tmin"]


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def snapshot_per_run(keyed: DataFrame, chosen: DataFrame) -> DataFrame:
    """Copy each version's keyed rows to every run that uses the version.

    ``keyed``: ``snapshot_date, esmun, Value``; ``chosen``: ``run_time,
    snapshot_date`` with one row per run.  Result: ``run_time, esmun, Value``.
    """
    spread = keyed.repartition(_partitions(keyed), "snapshot_date", "esmun")
    return spread.join(F.broadcast(chosen), "snapshot_date").select("run_time", "esmun", "Value")


def enrich_with_origin(
    averages: DataFrame, chosen: DataFrame, keyed: DataFrame, mean_runs: DataFrame | None = None
) -> DataFrame:
    """The enriched rows plus ``from_snapshot`` and ``from_means`` origin flags.

    ``averages``: ``run_time, esmun, avg_tmax, avg_tmin`` (keys may repeat or be
    null); ``chosen``: ``run_time, snapshot_date`` (null date: no version).
    Only runs present in both produce rows.  ``mean_runs`` lists the runs
    that have means when the caller knows it more cheaply than by
    aggregating ``averages`` (see ``runs_with_means``).
    """
    if mean_runs is None:
        mean_runs = averages.select("run_time").distinct()
    runs = chosen.where(F.col("snapshot_date").isNotNull()).join(F.broadcast(mean_runs), "run_time", "left_semi")
    snap = snapshot_per_run(keyed, runs).select(
        F.col("run_time").alias("s_run"), F.col("esmun").alias("s_key"), "Value", F.lit(True).alias("from_snapshot")
    )
    means = averages.join(F.broadcast(runs.select("run_time")), "run_time", "left_semi").select(
        F.col("run_time").alias("m_run"),
        F.col("esmun").alias("m_key"),
        F.col("avg_tmax").cast("double").alias("avg_tmax"),
        F.col("avg_tmin").cast("double").alias("avg_tmin"),
        F.lit(True).alias("from_means"),
    )
    # Null keys never match: the join condition is false for them on both sides.
    cond = (F.col("s_run") == F.col("m_run")) & (F.col("s_key") == F.col("m_key"))
    joined = snap.join(means, cond, "full")
    return joined.select(
        F.coalesce("s_run", "m_run").alias("run_time"),
        F.when(F.col("from_snapshot").isNotNull(), F.col("s_key")).otherwise(F.col("m_key")).alias("esmun"),
        F.col("Value").cast("bigint").alias("Value"),
        "avg_tmax",
        "avg_tmin",
        F.coalesce("from_snapshot", F.lit(False)).alias("from_snapshot"),
        F.coalesce("from_means", F.lit(False)).alias("from_means"),
    )


def enrich(
    averages: DataFrame, chosen: DataFrame, keyed: DataFrame, mean_runs: DataFrame | None = None
) -> DataFrame:
    """``run_time, esmun, Value, avg_tmax, avg_tmin`` for runs with means and a version."""
    return enrich_with_origin(averages, chosen, keyed, mean_runs).select(*ENRICHED_COLUMNS)
