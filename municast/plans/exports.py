"""Per-municipality exports: one folder per key holding exactly its rows.

Rows are hash-partitioned by key before the write, so each key's rows are
written by one task into one file of its own ``esmun=<key>`` folder (rows
with a null key go to Spark's default-partition folder).  A key has at most
one row per run, so no key can outgrow a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from municast.operators.sinks import read_output
from municast.operators.windows import two_hour_means
from municast.plans.common import history_table, snapshot_tables
from municast.plans.averages import TWO_HOUR_MEANS_SQL
from municast.plans.enrichment import ENRICHED_SQL, enriched_rows
from municast.session import work_folder

HISTORY_EXPORT_SCHEMA = "run_time int, avg_tmax double, avg_tmin double, esmun string"
ENRICHED_EXPORT_SCHEMA = "run_time int, Value bigint, avg_tmax double, avg_tmin double, esmun string"


def export_per_key(df: DataFrame, output: str) -> None:
    """Write ``df`` under ``output`` with one folder per ``esmun``."""
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    df.repartition(partitions, "esmun").write.mode("errorifexists").partitionBy("esmun").parquet(output)


def per_municipality_history_export(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Export the two-hour means history with one folder per key; return it
    as read back from the export."""
    output = output or work_folder(spark, "history_by_key")
    export_per_key(two_hour_means(history_table(spark, folder)), output)
    return read_output(spark, output, HISTORY_EXPORT_SCHEMA).select("esmun", "run_time", "avg_tmax", "avg_tmin")


def per_municipality_enriched_export(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Export the enriched history with one folder per key (null keys in their
    own folder); return it as read back from the export."""
    output = output or work_folder(spark, "enriched_by_key")
    files, rows = snapshot_tables(spark, folder)
    export_per_key(enriched_rows(history_table(spark, folder), files, rows), output)
    return read_output(spark, output, ENRICHED_EXPORT_SCHEMA).select(
        "esmun", "run_time", "Value", "avg_tmax", "avg_tmin"
    )


# The exports hold exactly the rows of the means and of the enrichment.
HISTORY_EXPORT_SQL = TWO_HOUR_MEANS_SQL
ENRICHED_EXPORT_SQL = ENRICHED_SQL
