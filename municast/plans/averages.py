"""Averaging jobs: two-hour means per run and key, and their variants.

Each public ``(spark, folder)`` function reads the deployment's tables from
``folder`` and returns a DataFrame.  The ``*_SQL`` constants state the same
results in DuckDB SQL over the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from municast.operators.observations import clean_observations, hourly_key_means
from municast.operators.windows import means_with_options, trailing_means, two_hour_means
from municast.plans import duck_sql as q
from municast.plans.common import history_table
from municast.plans.stages import average_stage

# Default trailing window, in hours, of the N-hour means.
DEFAULT_WINDOW_HOURS = 6


def clean_observations_query(spark: SparkSession, folder: str) -> DataFrame:
    """The history as ``run_time, feed_id, esmun, tmax, tmin`` (parsed)."""
    return clean_observations(history_table(spark, folder))


CLEAN_OBSERVATIONS_SQL = q.CLEAN


def hourly_key_means_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per run hour and key, that hour's means and row count."""
    return hourly_key_means(history_table(spark, folder))


HOURLY_KEY_MEANS_SQL = f"""
WITH clean AS ({q.CLEAN})
SELECT run_time, esmun, avg(tmax) AS avg_tmax, avg(tmin) AS avg_tmin, count(*) AS n_rows
FROM clean WHERE esmun IS NOT NULL GROUP BY run_time, esmun
"""


def average_two_hour_means(spark: SparkSession, folder: str) -> DataFrame:
    """Two-hour means of every run, written once per run to a fresh output
    folder and read back."""
    result = average_stage(spark, history_table(spark, folder))
    return result.rows


def two_hour_means_query(spark: SparkSession, folder: str) -> DataFrame:
    """Two-hour means of every run (calendar previous hour), without writing."""
    return two_hour_means(history_table(spark, folder))


TWO_HOUR_MEANS_SQL = f"""
WITH clean AS ({q.CLEAN}), runs AS ({q.RUNS})
{q.pooled_means("calendar")}
"""


def average_integer_previous(spark: SparkSession, folder: str) -> DataFrame:
    """Two-hour means whose previous run is the run key minus one."""
    return two_hour_means(history_table(spark, folder), previous="integer")


INTEGER_PREVIOUS_MEANS_SQL = f"""
WITH clean AS ({q.CLEAN}), runs AS ({q.RUNS})
{q.pooled_means("integer")}
"""


def _single_run_sql(previous: str) -> str:
    prev = q.shift("r.run_time", -1) if previous == "calendar" else "r.run_time - 1"
    return f"""
WITH clean AS ({q.CLEAN}), runs AS ({q.RUNS}),
flagged AS (
  SELECT r.run_time, EXISTS (SELECT 1 FROM runs p WHERE p.run_time = {prev}) AS has_previous FROM runs r
),
paired AS (SELECT run_time FROM flagged WHERE has_previous)
{q.pooled_means(previous, "paired")}
UNION ALL
SELECT c.run_time, c.esmun, c.tmax AS avg_tmax, c.tmin AS avg_tmin
FROM clean c JOIN flagged f ON c.run_time = f.run_time AND NOT f.has_previous
"""


def average_passthrough_single_run(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar two-hour means; runs without a previous run pass records through."""
    return means_with_options(history_table(spark, folder), "calendar", "passthrough")


PASSTHROUGH_SINGLE_RUN_MEANS_SQL = _single_run_sql("calendar")


def compat_mode_means(spark: SparkSession, folder: str) -> DataFrame:
    """Means with integer previous runs and unaggregated single runs."""
    return means_with_options(history_table(spark, folder), "integer", "passthrough")


def average_compat_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Compat-mode means (integer previous run, unaggregated single runs),
    written once per run and read back."""
    result = average_stage(spark, history_table(spark, folder), previous="integer", single_run="passthrough")
    return result.rows


COMPAT_MODE_MEANS_SQL = _single_run_sql("integer")


def average_n_hour_window(spark: SparkSession, folder: str, hours: int = DEFAULT_WINDOW_HOURS) -> DataFrame:
    """Trailing means over the ``hours`` calendar hours ending at each run."""
    return trailing_means(history_table(spark, folder), hours=hours)


def n_hour_means_sql(hours: int = DEFAULT_WINDOW_HOURS) -> str:
    return f"""
WITH clean AS ({q.CLEAN}), runs AS ({q.RUNS})
SELECT r.run_time, c.esmun, avg(c.tmax) AS avg_tmax, avg(c.tmin) AS avg_tmin
FROM runs r JOIN clean c
  ON {q.run_ts('c.run_time')} > {q.run_ts('r.run_time')} - INTERVAL {int(hours)} HOUR
 AND {q.run_ts('c.run_time')} <= {q.run_ts('r.run_time')}
WHERE c.esmun IS NOT NULL
GROUP BY r.run_time, c.esmun
"""


N_HOUR_MEANS_SQL = n_hour_means_sql()


def latest_per_municipality(spark: SparkSession, folder: str) -> DataFrame:
    """Each key's most recent two-hour means.

    ``max_by`` keeps this a single map-side-combined aggregation per key; no
    window sort over a key's whole history.
    """
    means = two_hour_means(history_table(spark, folder))
    latest = means.groupBy("esmun").agg(
        F.max_by(F.struct("run_time", "avg_tmax", "avg_tmin"), "run_time").alias("m")
    )
    return latest.select("esmun", "m.run_time", "m.avg_tmax", "m.avg_tmin")


LATEST_PER_MUNICIPALITY_SQL = f"""
WITH clean AS ({q.CLEAN}), runs AS ({q.RUNS}), means AS ({q.pooled_means("calendar")})
SELECT esmun, run_time, avg_tmax, avg_tmin FROM means
QUALIFY row_number() OVER (PARTITION BY esmun ORDER BY run_time DESC) = 1
"""
