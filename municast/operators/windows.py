"""Trailing means over run hours.

For run ``t`` the two-hour mean pools every row of ``t`` with every row of the
hour before ``t`` and averages per key.  It is a sliding window of two hours
that advances hourly; it pools rows (it is not a mean of hourly means) and it
emits keys seen only in the earlier hour.  ``lag`` or a range frame over
hourly rows cannot express that last point, so the window is computed by
sending each row's partial state to every run whose window covers it:

    history -> copy each row to the stored runs whose      broadcast join
               window covers it
            -> sums and counts per (run, key)              partial + final aggregate

The aggregate combines map-side, so a key holding a large share of the rows
costs one partial row per task, and the only data crossing the network is
per (run, key) partial state.  For windows longer than two hours the rows
are first summed per hour (one more aggregation), so the copies are of
hourly sums rather than N times the raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from municast.functions.hours import next_run, previous_run
from municast.operators.observations import clean_observations, hourly_sums, mean_of, row_partials, run_flags, run_list

MEANS_COLUMNS = ["run_time", "esmun", "avg_tmax", "avg_tmin"]


def window_means(
    sums: DataFrame,
    runs: DataFrame,
    hours: int = 2,
    previous: str = "calendar",
) -> DataFrame:
    """Trailing ``hours``-hour means from partial sums, for the runs in ``runs``.

    ``sums`` has ``run_time, esmun, sum_tmax, n_tmax, sum_tmin, n_tmin``
    (hourly sums, or one row per record);
    ``runs`` has ``run_time`` and names each run to produce once.
    """
    if int(hours) < 1:
        raise ValueError("hours must be at least 1")
    hours = int(hours)
    # runs is bounded by the hours of the span: broadcast it.  The hours that its
    # windows cover are worked out once per run, not for every row.
    covered = runs.select(F.col("run_time").alias("target"), F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("step"))
    covered = covered.select("target", F.when(F.col("step") == 0, F.col("target")).otherwise(next_run("target", -F.col("step"), previous)).alias("run_time"))
    spread = sums.join(F.broadcast(covered), "run_time")
    merged = spread.groupBy("target", "esmun").agg(
        F.sum("sum_tmax").alias("sum_tmax"),
        F.sum("n_tmax").alias("n_tmax"),
        F.sum("sum_tmin").alias("sum_tmin"),
        F.sum("n_tmin").alias("n_tmin"),
    )
    return merged.select(
        F.col("target").alias("run_time"),
        "esmun",
        mean_of("sum_tmax", "n_tmax").alias("avg_tmax"),
        mean_of("sum_tmin", "n_tmin").alias("avg_tmin"),
    )


def trailing_means(
    history: DataFrame,
    hours: int = 2,
    previous: str = "calendar",
    runs: DataFrame | None = None,
) -> DataFrame:
    """Per run and key, means over the run's hour and the ``hours - 1`` before it.

    ``runs`` restricts the output to some runs (all runs of the history by
    default).  Only runs of the history ever produce rows.
    """
    clean = clean_observations(history)
    all_runs = run_list(history)
    targets = all_runs if runs is None else all_runs.join(F.broadcast(runs.select("run_time")), "run_time", "left_semi")
    partials = row_partials(clean) if hours <= 2 else hourly_sums(clean)
    return window_means(partials, targets, hours, previous)


def two_hour_means(history: DataFrame, previous: str = "calendar", runs: DataFrame | None = None) -> DataFrame:
    """The two-hour means: ``run_time, esmun, avg_tmax, avg_tmin``."""
    return trailing_means(history, 2, previous, runs)


def runs_with_previous(history: DataFrame, previous: str = "calendar") -> DataFrame:
    """Runs with a flag telling whether their previous run is stored.

    Columns: ``run_time int, has_previous boolean``.
    """
    runs = run_list(history)
    prev = runs.select(F.col("run_time").alias("previous_run"), F.lit(True).alias("has_previous"))
    flagged = runs.withColumn("previous_run", previous_run("run_time", previous)).join(
        F.broadcast(prev), "previous_run", "left"
    )
    return flagged.select("run_time", F.coalesce("has_previous", F.lit(False)).alias("has_previous"))


def passthrough_rows(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Unaggregated rows of ``runs``: each record with its own parsed measures.

    Repeats and null keys are kept; the measures are renamed to the means'
    names so the rows share the averages' schema.
    """
    clean = clean_observations(history).join(F.broadcast(runs.select("run_time")), "run_time", "left_semi")
    return clean.select("run_time", "esmun", F.col("tmax").alias("avg_tmax"), F.col("tmin").alias("avg_tmin"))


def means_with_options(
    history: DataFrame,
    previous: str = "calendar",
    single_run: str = "average",
) -> DataFrame:
    """Two-hour means with the previous-hour rule and single-run handling as options.

    ``single_run="average"`` averages a run with no stored previous run on its
    own rows; ``"passthrough"`` emits that run's records unaggregated instead.
    """
    if single_run == "average":
        return two_hour_means(history, previous)
    if single_run != "passthrough":
        raise ValueError(f"single_run must be 'average' or 'passthrough', not {single_run!r}")
    flagged = runs_with_previous(history, previous)
    paired = flagged.where("has_previous").select("run_time")
    alone = flagged.where(~F.col("has_previous")).select("run_time")
    averaged = two_hour_means(history, previous, runs=paired)
    return averaged.unionByName(passthrough_rows(history, alone))


def runs_with_means(history: DataFrame, previous: str = "calendar", single_run: str = "average") -> DataFrame:
    """Runs whose two-hour means have at least one row.

    A run has means when it or its previous run holds a row with a key, or,
    with ``single_run="passthrough"``, when it has no previous run at all
    (its records pass through).  Computed from run-level flags only.
    """
    flags = run_flags(history)
    before = flags.select(
        F.col("run_time").alias("previous_run"),
        F.lit(True).alias("stored_before"),
        F.col("has_keys").alias("keyed_before"),
    )
    joined = flags.withColumn("previous_run", previous_run("run_time", previous)).join(
        F.broadcast(before), "previous_run", "left"
    )
    has = F.col("has_keys") | F.coalesce(F.col("keyed_before"), F.lit(False))
    if single_run == "passthrough":
        has = has | F.col("stored_before").isNull()
    return joined.where(has).select("run_time")
