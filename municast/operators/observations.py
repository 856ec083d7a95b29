"""Observation rows reduced to what the averages need."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from municast.functions.keys import feed_key
from municast.functions.measures import parse_measure
from municast.sources.history import observation_columns


def clean_observations(history: DataFrame, on_invalid: str = "error") -> DataFrame:
    """One row per history row: run, feed, composite key and parsed temperatures.

    Columns: ``run_time int, feed_id string, esmun string, tmax double, tmin double``.
    The key is null when either id is null; such rows are kept here.
    """
    obs = observation_columns(history)
    return obs.select(
        "run_time",
        "feed_id",
        feed_key("ides", "idmun").alias("esmun"),
        parse_measure("tmax", on_invalid).alias("tmax"),
        parse_measure("tmin", on_invalid).alias("tmin"),
    )


def run_flags(history: DataFrame) -> DataFrame:
    """One row per run of the history: ``run_time, has_keys`` (whether any of
    its rows has a non-null key).

    Every run-level question (which runs exist, which can have means) is
    answered from this one small aggregate, so plans that ask several of
    them share a single exchange.  Its size is bounded by the hours of the
    history's span, so it is safe to broadcast.
    """
    has_key = F.col("ides").isNotNull() & F.col("idmun").isNotNull()
    return history.groupBy(F.col("run_time").cast("int").alias("run_time")).agg(
        F.max(has_key).alias("has_keys")
    )


def run_list(history: DataFrame) -> DataFrame:
    """Distinct ``run_time`` values of the history, rows with null keys included."""
    return run_flags(history).select("run_time")


def hourly_sums(clean: DataFrame) -> DataFrame:
    """Per run and non-null key: sums and counts of the parsed measures.

    This is the mergeable partial state of every mean the jobs compute.  The
    aggregation combines map-side, so a key holding a large share of the rows
    costs one partial row per task, not a skewed reducer.
    """
    return row_sums(clean.where(F.col("esmun").isNotNull()))


def row_sums(clean: DataFrame) -> DataFrame:
    """:func:`hourly_sums`, with those of rows without a key under a null key."""
    return clean.groupBy("run_time", "esmun").agg(
        F.sum("tmax").alias("sum_tmax"),
        F.count("tmax").alias("n_tmax"),
        F.sum("tmin").alias("sum_tmin"),
        F.count("tmin").alias("n_tmin"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def row_partials(clean: DataFrame) -> DataFrame:
    """Each keyed row as its own partial state (``sum = value``, ``n = 0/1``),
    in the same shape as :func:`hourly_sums`, for plans that aggregate raw
    rows directly."""
    return clean.where(F.col("esmun").isNotNull()).select(
        "run_time",
        "esmun",
        F.col("tmax").alias("sum_tmax"),
        F.col("tmax").isNotNull().cast("long").alias("n_tmax"),
        F.col("tmin").alias("sum_tmin"),
        F.col("tmin").isNotNull().cast("long").alias("n_tmin"),
    )


def mean_of(sum_col: str, n_col: str) -> F.Column:
    """Mean from a sum and a count of non-null values; null when the count is 0."""
    return F.when(F.col(n_col) > 0, F.col(sum_col) / F.col(n_col)).cast("double")


def hourly_key_means(history: DataFrame) -> DataFrame:
    """Per run hour and key, the means of that hour alone and its row count."""
    sums = hourly_sums(clean_observations(history))
    return sums.select(
        "run_time",
        "esmun",
        mean_of("sum_tmax", "n_tmax").alias("avg_tmax"),
        mean_of("sum_tmin", "n_tmin").alias("avg_tmin"),
        "n_rows",
    )
