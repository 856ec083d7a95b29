"""Dated municipality snapshots and the as-of choice of a version per run.

A snapshot root holds one folder per version, named ``YYYYMMDD``, each with a
``data.csv`` of ``Cve_Ent, Cve_Mun, Value``.  Two tables describe it: a listing
(``path, parent, name, is_dir, modified_at``; relative paths) and the CSV data
lines (``folder, file_name, Cve_Ent, Cve_Mun, Value``, fields as text).

For run ``t`` the version in force is the greatest version between a floor
date and ``t``'s date, compared as text.  The choice is per run, never per
key: a key missing from that version gets no value, never an older one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from municast.functions.hours import run_date_text
from municast.functions.keys import has_padded_id, integer_key, parse_integer

# Earliest snapshot date the enrichment accepts by default.
DEFAULT_FLOOR = "20220501"
DATA_FILE = "data.csv"
# A version folder is named with exactly eight ASCII digits (no calendar check).
VERSION_PATTERN = r"^[0-9]{8}\z"

SNAPSHOT_COLUMNS = ["Cve_Ent", "Cve_Mun", "Value"]


def snapshot_catalog(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Folders at the root: ``folder, is_version, has_data, n_rows``.

    ``has_data`` means the listing shows a ``data.csv`` file directly inside;
    ``n_rows`` counts its data lines (0 for a header-only file).
    """
    folders = files.where(F.col("is_dir") & (F.col("parent") == "")).select(F.col("name").alias("folder"))
    data_files = (
        files.where(~F.col("is_dir") & (F.col("name") == DATA_FILE))
        .select(F.col("parent").alias("folder"), F.lit(True).alias("has_data"))
        .distinct()
    )
    counts = rows.where(F.col("file_name") == DATA_FILE).groupBy("folder").agg(F.count(F.lit(1)).alias("n_rows"))
    return (
        folders.join(data_files, "folder", "left")
        .join(counts, "folder", "left")
        .select(
            "folder",
            F.col("folder").rlike(VERSION_PATTERN).alias("is_version"),
            F.coalesce("has_data", F.lit(False)).alias("has_data"),
            F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        )
    )


def snapshot_versions(files: DataFrame) -> DataFrame:
    """Version folders with ``has_data``; one row per version."""
    folders = files.where(F.col("is_dir") & (F.col("parent") == "") & F.col("name").rlike(VERSION_PATTERN))
    data_files = (
        files.where(~F.col("is_dir") & (F.col("name") == DATA_FILE))
        .select(F.col("parent").alias("snapshot_date"), F.lit(True).alias("has_data"))
        .distinct()
    )
    return (
        folders.select(F.col("name").alias("snapshot_date"))
        .join(data_files, "snapshot_date", "left")
        .select("snapshot_date", F.coalesce("has_data", F.lit(False)).alias("has_data"))
    )


def collect_versions(files: DataFrame) -> list[tuple[str, bool]]:
    """The version list on the driver, sorted by name.

    A listing of folder names, one per snapshot date: small metadata that the
    as-of choice embeds in its plan instead of joining runs to versions.
    """
    return sorted((r["snapshot_date"], bool(r["has_data"])) for r in snapshot_versions(files).collect())


def chosen_version(run_time: Column | str, versions: list[tuple[str, bool]], floor: str = DEFAULT_FLOOR) -> Column:
    """The version in force for a run: greatest ``v`` with ``floor <= v <= date``;
    null when none qualifies."""
    if not versions:
        return F.lit(None).cast("string")
    day = run_date_text(run_time)
    # One literal, however long the list: the plan doesn't grow with it.
    names = F.split(F.lit(",".join(v for v, _ in versions)), ",")
    return F.array_max(F.filter(names, lambda v: (v >= F.lit(floor)) & (v <= day)))


def choose_versions(
    runs: DataFrame, versions: list[tuple[str, bool]], floor: str = DEFAULT_FLOOR, to_read: bool = False
) -> DataFrame:
    """``run_time, snapshot_date`` for every run; the date is null when none qualifies.

    With ``to_read``, a chosen version without a ``data.csv`` fails the job:
    its data can't be read, and older versions are not tried.
    """
    choice = chosen_version("run_time", versions, floor)
    missing = [v for v, has_data in versions if not has_data]
    if to_read and missing:
        failure = F.raise_error(F.concat(F.lit("snapshot folder lists no data.csv: "), choice))
        choice = F.when(choice.isin(missing), failure).otherwise(choice)
    return runs.select("run_time", choice.alias("snapshot_date"))


def keyed_snapshot_values(
    files: DataFrame, rows: DataFrame, versions: list[tuple[str, bool]] | None = None
) -> DataFrame:
    """Every version's ``data.csv`` lines as ``snapshot_date, esmun, Value``.

    Ids and values parse as base-10 integers after trimming (padding dropped,
    blank is null); the key is null when either id is null.  Repeated keys
    stay repeated.  ``versions`` may supply the collected version list, which
    turns the version check into a plain filter.
    """
    data = rows.where(F.col("file_name") == DATA_FILE)
    if versions is not None:
        data = data.where(F.col("folder").isin([v for v, _ in versions]))
    else:
        names = snapshot_versions(files).select(F.col("snapshot_date").alias("folder"))
        data = data.join(F.broadcast(names), "folder", "left_semi")
    ent, mun = parse_integer("Cve_Ent"), parse_integer("Cve_Mun")
    return data.select(
        F.col("folder").alias("snapshot_date"),
        integer_key(ent, mun).alias("esmun"),
        parse_integer("Value").alias("Value"),
    )


def _blank(name: str) -> Column:
    return F.col(name).isNull() | (F.trim(F.col(name)) == "")


def snapshot_quality(rows: DataFrame) -> DataFrame:
    """Per snapshot file: blank ids, padded ids, blank values and repeated keys."""
    key = integer_key(parse_integer("Cve_Ent"), parse_integer("Cve_Mun"))
    per_key = rows.groupBy("folder", "file_name", key.alias("esmun")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(_blank("Cve_Ent") | _blank("Cve_Mun"), 1).otherwise(0)).alias("n_blank_id"),
        F.sum(F.when(has_padded_id("Cve_Ent") | has_padded_id("Cve_Mun"), 1).otherwise(0)).alias("n_padded_id"),
        F.sum(F.when(_blank("Value"), 1).otherwise(0)).alias("n_blank_value"),
    )
    return per_key.groupBy("folder", "file_name").agg(
        F.sum("n").alias("n_rows"),
        F.sum("n_blank_id").alias("n_blank_id"),
        F.sum("n_padded_id").alias("n_padded_id"),
        F.sum("n_blank_value").alias("n_blank_value"),
        (F.sum(F.when(F.col("esmun").isNotNull(), F.col("n")).otherwise(0)) - F.count("esmun")).alias(
            "n_repeated_keys"
        ),
    )
