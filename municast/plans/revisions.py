"""Revising stored hours after the history changed.

New or corrected rows of an hour change the means and enriched rows of that
hour and of the one after it, whose window reaches back to it.  Only these are
computed again and replaced.

Corrections never touch the files they correct.  Each is stored whole in a
folder of its own, and counts from the moment its list of affected hours is
complete; the history is then read without the feed-runs that it replaces.  The
hours stay pending until their outputs are replaced, so a job that is stopped
anywhere goes on where it was when it is run again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from municast.functions.hours import shift_run
from municast.operators.enrich import ENRICHED_COLUMNS, enrich
from municast.operators.ingest import FEED_RUN, ingested_history, store_feed_runs, stored_feed_runs, stored_metrics
from municast.operators.observations import run_list
from municast.operators.sinks import existing_folders, folders_in, read_output, write_partitions
from municast.operators.snapshots import DEFAULT_FLOOR, choose_versions, collect_versions, keyed_snapshot_values
from municast.operators.windows import MEANS_COLUMNS, two_hour_means
from municast.plans.common import history_table, payload_table, snapshot_tables
from municast.plans.stages import ENRICHED_SCHEMA
from municast.session import work_folder
from municast.sources.payloads import gate_payloads


@dataclass(frozen=True)
class Snapshots:
    """The snapshot root's listing, data lines and version list."""

    files: DataFrame
    rows: DataFrame
    versions: list[tuple[str, bool]]
    floor: str = DEFAULT_FLOOR


def with_next(hours: list[int]) -> list[int]:
    """The hours whose means change with the rows of ``hours``."""
    return sorted(set(hours) | {shift_run(h, 1) for h in hours})


def needed_for(hours: list[int]) -> list[int]:
    """The hours whose rows the means of ``hours`` are made of."""
    return sorted(set(hours) | {shift_run(h, -1) for h in hours})


def revise_runs(spark: SparkSession, history: DataFrame, hours: list[int], averages: str, current: str, snapshots: Snapshots) -> None:
    """Compute the means and enriched rows of ``hours`` again and replace them.

    ``history`` needs the rows of these hours and of the one before each.  Hours
    that it has no rows of are left out.
    """
    asked = spark.createDataFrame([(h,) for h in hours], "run_time int")
    means = two_hour_means(history, runs=asked).select(*MEANS_COLUMNS).persist()
    try:
        write_partitions(means, averages, ["run_time"])
        stored = run_list(history).join(F.broadcast(asked), "run_time", "left_semi")
        chosen = choose_versions(stored, snapshots.versions, snapshots.floor, to_read=True)
        keyed = keyed_snapshot_values(snapshots.files, snapshots.rows, snapshots.versions)
        write_partitions(enrich(means, chosen, keyed).select(*ENRICHED_COLUMNS), current, ["run_time"])
    finally:
        means.unpersist()


def latest_resent(gated: DataFrame, stored: DataFrame) -> DataFrame:
    """Per stored feed-run, the accepted payload fetched last (ties: greatest
    ``payload_id``), if any."""
    accepted = gated.where("accepted").join(stored, FEED_RUN, "left_semi")
    payload = F.struct("payload_id", "fetched_at", "n_records", "fields", "packed")
    last = accepted.groupBy(*FEED_RUN).agg(F.max_by(payload, F.struct("fetched_at", "payload_id")).alias("p"))
    return last.select(*FEED_RUN, "p.*")


class Corrections:
    """The corrections stored under ``root``, in numbered folders."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _marked(self, mark: str) -> list[str]:
        folders = [f"{self.root}/{name}" for name in sorted(folders_in(self.spark, self.root))]
        done = set(existing_folders(self.spark, [f"{f}/{mark}/_SUCCESS" for f in folders]))
        return [f for f in folders if f"{f}/{mark}/_SUCCESS" in done]

    def applied(self) -> DataFrame:
        """Per corrected feed-run, the payload that it was last replaced by, and
        the folder that holds it."""
        found = self.spark.createDataFrame([], "feed_id string, run_time int, payload_id bigint, folder string")
        for folder in self._marked("_affected"):
            found = found.union(stored_metrics(self.spark, folder).select(*FEED_RUN, "payload_id", F.lit(folder).alias("folder")))
        last = found.groupBy(*FEED_RUN).agg(F.max(F.struct("folder", "payload_id")).alias("p"))
        return last.select(*FEED_RUN, "p.*")

    def add(self, taken: DataFrame, stored_runs: list[int]) -> None:
        """Store a correction.  Until ``_affected`` is complete, nothing reads it."""
        folder = f"{self.root}/{len(folders_in(self.spark, self.root)):08d}"
        store_feed_runs(taken, folder, folder)
        hours = [r["run_time"] for r in stored_metrics(self.spark, folder).select("run_time").distinct().collect()]
        self._mark(folder, "_affected", [h for h in with_next(hours) if h in set(stored_runs)])

    def _mark(self, folder: str, mark: str, hours: list[int]) -> None:
        rows = self.spark.createDataFrame([(h,) for h in hours], "run_time int")
        rows.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{mark}")

    def affected(self, pending: bool = False) -> list[int]:
        """Hours that corrections change; with ``pending``, those whose outputs
        are not replaced yet."""
        folders = self._marked("_affected")
        if pending:
            folders = sorted(set(folders) - set(self._marked("_revised")))
        found = [self.spark.read.schema("run_time int").parquet(f"{f}/_affected") for f in folders]
        return sorted({r["run_time"] for part in found for r in part.collect()})

    def settle(self) -> None:
        """Note that the outputs of all corrections so far are replaced."""
        for folder in set(self._marked("_affected")) - set(self._marked("_revised")):
            self._mark(folder, "_revised", [])

    def history(self, stored: DataFrame, hours: list[int]) -> DataFrame:
        """The corrected history of some hours."""
        applied = self.applied().where(F.col("run_time").isin(hours))
        out = stored.where(F.col("run_time").isin(hours)).join(applied, FEED_RUN, "left_anti")
        for folder in self._marked("_affected"):
            own = applied.where(F.col("folder") == folder)
            rows = ingested_history(self.spark, folder, hours).join(own, FEED_RUN, "left_semi")
            out = out.unionByName(rows, allowMissingColumns=True)
        return out


def correct_history(
    spark: SparkSession, payloads: DataFrame, stored: DataFrame, snapshots: Snapshots, corrections: str, averages: str, current: str
) -> DataFrame:
    """Replace stored feed-runs by their latest resent payloads, and then the
    means and enriched rows of every hour affected.

    Returns the enriched rows of all hours that corrections ever changed.  Running
    the job again changes nothing, unless newer payloads arrived.
    """
    found = Corrections(spark, corrections)
    taken = latest_resent(gate_payloads(payloads), stored_feed_runs(stored))
    taken = taken.join(found.applied(), [*FEED_RUN, "payload_id"], "left_anti").persist()
    try:
        if not taken.isEmpty():
            found.add(taken, [r["run_time"] for r in run_list(stored).collect()])
    finally:
        taken.unpersist()
    pending = found.affected(pending=True)
    if pending:
        revise_runs(spark, found.history(stored, needed_for(pending)), pending, averages, current, snapshots)
        found.settle()
    rows = read_output(spark, current, ENRICHED_SCHEMA)
    if rows is None:
        rows = spark.createDataFrame([], ENRICHED_SCHEMA)
    return rows.where(F.col("run_time").isin(found.affected())).select(*ENRICHED_COLUMNS)


def replace_resent_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Correct the history with resent payloads; the enriched rows of every hour
    that this changes."""
    files, rows = snapshot_tables(spark, folder)
    root = work_folder(spark, "corrected")
    return correct_history(
        spark, payload_table(spark, folder), history_table(spark, folder), Snapshots(files, rows, collect_versions(files)),
        f"{root}/corrections", f"{root}/municipalities", f"{root}/current",
    )
