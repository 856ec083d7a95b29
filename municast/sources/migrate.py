"""Moving a history from bare ``YYYYMMDDHH`` folders to the partitioned layout.

Older stores keep each run under a folder named by its run key, without the
``run_time`` column in the files.  The migration reads every file below the
root, recovers ``run_time`` from the folder name and writes the rows under
``run_time=<r>/`` (and ``feed_id=<f>/`` when the rows carry a feed),
write-once per partition so a rerun adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from municast.operators.sinks import read_output, write_once
from municast.sources.history import read_bare_history


def migrate_bare_history(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Copy a bare-folder history at ``source`` into the layout at ``target``;
    return the migrated table as read from ``target``."""
    rows = read_bare_history(spark, source)
    keys = ["run_time", "feed_id"] if "feed_id" in rows.columns else ["run_time"]
    write_once(spark, rows, target, keys)
    out = read_output(spark, target, text_keys=["feed_id"])
    if out is None:
        return spark.createDataFrame([], rows.schema)
    return out.select(*rows.columns)
