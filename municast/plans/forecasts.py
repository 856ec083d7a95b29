"""How the forecast of a date changed from hour to hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from municast.functions.keys import feed_key
from municast.functions.measures import parse_measure
from municast.plans import duck_sql as q
from municast.plans.common import history_table
from municast.sources.history import observation_columns


def revisions(history: DataFrame) -> DataFrame:
    """Per key and forecast date, the first and the latest temperatures forecast.

    An hour's forecast is the mean of its rows, over the values that are there.
    Hours are compared as wholes: a value missing in the first or last hour stays
    null.  Rows without a key or a date are dropped.  Both aggregations combine
    before their shuffle, so a key with very many rows needs no task of its own.
    """
    rows = observation_columns(history, extra=["dloc"]).select(
        "run_time", "dloc", feed_key().alias("esmun"), parse_measure("tmax").alias("tmax"), parse_measure("tmin").alias("tmin")
    )
    hourly = rows.dropna(subset=["esmun", "dloc"]).groupBy("esmun", "dloc", "run_time").agg(F.avg("tmax").alias("tmax"), F.avg("tmin").alias("tmin"))
    issue = F.struct("run_time", "tmax", "tmin")
    ends = hourly.groupBy("esmun", "dloc").agg(F.count("*").alias("n_runs"), F.min(issue).alias("first"), F.max(issue).alias("last"))
    return ends.select(
        "esmun",
        "dloc",
        "n_runs",
        F.col("first.run_time").alias("first_run"),
        F.col("last.run_time").alias("last_run"),
        F.col("first.tmax").alias("first_tmax"),
        F.col("first.tmin").alias("first_tmin"),
        F.col("last.tmax").alias("last_tmax"),
        F.col("last.tmin").alias("last_tmin"),
    )


def forecast_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """First and latest forecast of every municipality and date of the history."""
    return revisions(history_table(spark, folder))


FORECAST_REVISIONS_SQL = f"""
WITH hourly AS (
  SELECT ides || '-' || idmun AS esmun, dloc, run_time, avg({q.measure('tmax')}) AS tmax, avg({q.measure('tmin')}) AS tmin
  FROM weather_obs WHERE ides IS NOT NULL AND idmun IS NOT NULL AND dloc IS NOT NULL GROUP BY ALL
), ends AS (
  SELECT esmun, dloc, count(*) AS n_runs, min(run_time) AS first_run, max(run_time) AS last_run FROM hourly GROUP BY ALL
)
SELECT e.*, a.tmax AS first_tmax, a.tmin AS first_tmin, b.tmax AS last_tmax, b.tmin AS last_tmin
FROM ends e
JOIN hourly a ON a.esmun = e.esmun AND a.dloc = e.dloc AND a.run_time = e.first_run
JOIN hourly b ON b.esmun = e.esmun AND b.dloc = e.dloc AND b.run_time = e.last_run
"""
