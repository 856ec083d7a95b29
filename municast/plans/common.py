"""Loading a deployment's tables from one folder of Parquet datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from municast.sources.tables import read_table


def history_table(spark: SparkSession, folder: str) -> DataFrame:
    """The stored observation history (``weather_obs``)."""
    return read_table(spark, folder, "weather_obs")


def payload_table(spark: SparkSession, folder: str) -> DataFrame:
    """Landed feed payloads (``feed_payloads``)."""
    return read_table(spark, folder, "feed_payloads")


def regional_payload_table(spark: SparkSession, folder: str) -> DataFrame:
    """Landed payloads of several feeds per run (``regional_payloads``)."""
    return read_table(spark, folder, "regional_payloads")


def snapshot_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The snapshot root's listing and CSV lines (``snapshot_files``, ``snapshot_rows``)."""
    return read_table(spark, folder, "snapshot_files"), read_table(spark, folder, "snapshot_rows")


def output_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Output partitions already present before a restart (``output_runs``)."""
    return read_table(spark, folder, "output_runs")
