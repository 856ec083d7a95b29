"""Building blocks of the DuckDB SQL that the tests run against
the same tables, registered as views under their table names.

Each query module states its expected result as a top-level SQL constant built
from these fragments; the tests compare the Spark result with it.
"""

from __future__ import annotations


def measure(col: str) -> str:
    """Measurement text to double; null, blank and NaN give null."""
    return (
        f"CASE WHEN {col} IS NULL OR trim({col}) = '' OR lower(trim({col})) = 'nan' "
        f"THEN NULL ELSE CAST(trim({col}) AS DOUBLE) END"
    )


def integer(col: str) -> str:
    """Integer text after trimming; blank or junk gives null."""
    return f"CASE WHEN regexp_full_match(trim({col}), '[+-]?0*[0-9]{{1,18}}') THEN CAST(trim({col}) AS BIGINT) END"


def run_ts(col: str) -> str:
    return f"strptime(CAST({col} AS VARCHAR), '%Y%m%d%H')"


def shift(col: str, hours: int) -> str:
    """Run key ``hours`` calendar hours after ``col``."""
    sign = "+" if hours >= 0 else "-"
    return f"CAST(strftime({run_ts(col)} {sign} INTERVAL {abs(hours)} HOUR, '%Y%m%d%H') AS INTEGER)"


CLEAN = f"""
SELECT run_time, feed_id, ides || '-' || idmun AS esmun,
       {measure('tmax')} AS tmax, {measure('tmin')} AS tmin
FROM weather_obs
"""

RUNS = "SELECT DISTINCT run_time FROM weather_obs"

VERSIONS = """
SELECT f.name AS snapshot_date,
       EXISTS (SELECT 1 FROM snapshot_files d
               WHERE NOT d.is_dir AND d.parent = f.name AND d.name = 'data.csv') AS has_data
FROM snapshot_files f
WHERE f.is_dir AND f.parent = '' AND regexp_full_match(f.name, '[0-9]{8}')
"""

KEYED = f"""
SELECT r.folder AS snapshot_date,
       CAST({integer('r.Cve_Ent')} AS VARCHAR) || '-' || CAST({integer('r.Cve_Mun')} AS VARCHAR) AS esmun,
       {integer('r.Value')} AS Value
FROM snapshot_rows r
WHERE r.file_name = 'data.csv' AND r.folder IN (SELECT snapshot_date FROM versions)
"""


def chosen(floor: str = "20220501") -> str:
    return f"""
SELECT r.run_time, max(v.snapshot_date) AS snapshot_date
FROM runs r LEFT JOIN versions v
  ON v.snapshot_date >= '{floor}' AND v.snapshot_date <= substr(CAST(r.run_time AS VARCHAR), 1, 8)
GROUP BY r.run_time
"""


def pooled_means(previous: str = "calendar", where_runs: str = "runs") -> str:
    """Two-hour means for the runs of the CTE ``where_runs``."""
    prev = shift("r.run_time", -1) if previous == "calendar" else "r.run_time - 1"
    return f"""
SELECT run_time, esmun, avg(tmax) AS avg_tmax, avg(tmin) AS avg_tmin
FROM (
  SELECT r.run_time, c.esmun, c.tmax, c.tmin FROM {where_runs} r JOIN clean c ON c.run_time = r.run_time
  UNION ALL
  SELECT r.run_time, c.esmun, c.tmax, c.tmin FROM {where_runs} r JOIN clean c ON c.run_time = {prev}
) pooled
WHERE esmun IS NOT NULL
GROUP BY run_time, esmun
"""


def enriched(means_cte: str = "means") -> str:
    """Full outer enrichment of the CTE ``means_cte`` with the chosen versions."""
    return f"""
SELECT coalesce(s.run_time, m.run_time) AS run_time,
       CASE WHEN s.run_time IS NOT NULL THEN s.esmun ELSE m.esmun END AS esmun,
       s.Value, m.avg_tmax, m.avg_tmin
FROM (
  SELECT mr.run_time, k.esmun, k.Value
  FROM (SELECT DISTINCT m.run_time, c.snapshot_date FROM {means_cte} m JOIN chosen c USING (run_time)
        WHERE c.snapshot_date IS NOT NULL) mr
  JOIN keyed k ON k.snapshot_date = mr.snapshot_date
) s
FULL OUTER JOIN (
  SELECT * FROM {means_cte}
  WHERE run_time IN (SELECT run_time FROM chosen WHERE snapshot_date IS NOT NULL)
) m
ON s.run_time = m.run_time AND s.esmun = m.esmun
"""
