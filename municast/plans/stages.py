"""The hourly stages as jobs: average and enrich, each writing once per run.

A stage takes the runs to produce (all runs of the history by default, a
list, or an inclusive range), computes their rows as one DataFrame plan,
skips runs whose output partition already exists, writes the rest
partitioned by ``run_time`` and reports per run one of ``written``,
``exists``, ``no_input`` or ``no_snapshot``.

Only the run-level status (bounded by the hours asked for) is collected to
the driver; the rows themselves stay distributed.  Every status is stored
beside the output, with the number of rows counted while they were written.
"""

from __future__ import annotations

import logging
import uuid
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from municast.functions.hours import run_range, shift_run
from municast.operators.availability import hour_span
from municast.operators.enrich import ENRICHED_COLUMNS, enrich
from municast.operators.observations import run_list
from municast.operators.sinks import existing_partitions, read_output, write_partitions
from municast.operators.snapshots import DEFAULT_FLOOR, choose_versions, collect_versions, keyed_snapshot_values
from municast.operators.windows import MEANS_COLUMNS, means_with_options, runs_with_means
from municast.session import work_folder

log = logging.getLogger(__name__)

MEANS_SCHEMA = "esmun string, avg_tmax double, avg_tmin double, run_time int"
ENRICHED_SCHEMA = "esmun string, Value bigint, avg_tmax double, avg_tmin double, run_time int"
# One row per hour that a stage was asked for; ingest has one per feed, too.
STATUS_SCHEMA = "run_time int, stage string, feed_id string, status string, n_rows bigint, reason string"


@dataclass
class StageResult:
    """What a stage did: the rows it wrote (read back), the status per run and
    the output folder."""

    rows: DataFrame
    status: DataFrame
    output: str


@dataclass(frozen=True)
class RunSelection:
    """Runs a job should produce: all runs, a list, or an inclusive range."""

    runs: tuple[int, ...] | None = None
    first: int | None = None
    last: int | None = None

    @staticmethod
    def of(runs=None, first=None, last=None) -> "RunSelection":
        return RunSelection(tuple(int(r) for r in runs) if runs is not None else None, first, last)

    def requested(self, stored: DataFrame) -> DataFrame:
        """The runs asked for, whether ``stored`` (``run_time``) has them or not."""
        if self.runs is not None:
            asked = stored.sparkSession.createDataFrame([(r,) for r in sorted(set(self.runs))], "run_time int")
            return self.keep(asked)
        if self.first is not None and self.last is not None:
            return hour_span(stored, self.first, self.last)
        return self.keep(stored)

    def hours_of(self, feeds: DataFrame) -> DataFrame | None:
        """Every selected hour for each of ``feeds``; ``None`` without both bounds."""
        if self.runs is None and (self.first is None or self.last is None):
            return None
        runs = self.runs if self.runs is not None else run_range(self.first, self.last)
        hours = F.split(F.lit(",".join(str(r) for r in sorted(set(runs)))), ",").cast("array<int>")
        return feeds.select("feed_id", F.explode(hours).alias("run_time"))

    @property
    def everything(self) -> bool:
        return self.runs is None and self.first is None and self.last is None

    def keep(self, df: DataFrame, column: str = "run_time") -> DataFrame:
        c = F.col(column)
        if self.runs is not None:
            df = df.where(c.isin(list(self.runs)))
        if self.first is not None:
            df = df.where(c >= self.first)
        if self.last is not None:
            df = df.where(c <= self.last)
        return df

    def window_input(self, history: DataFrame, hours: int = 2, previous: str = "calendar") -> DataFrame:
        """Restrict the history to the hours the selected runs' windows read.

        The filter is on the partition/sort column ``run_time``, so it reaches
        the scan (partition pruning on a run-partitioned history, row-group
        skipping on a flat one).
        """
        if self.everything:
            return history
        back = hours - 1

        def earlier(r: int) -> int:
            return shift_run(r, -back) if previous == "calendar" else r - back

        c = F.col("run_time")
        if self.runs is not None:
            needed = set()
            for r in self.runs:
                for k in range(hours):
                    needed.add(shift_run(r, -k) if previous == "calendar" else r - k)
            history = history.where(c.isin(sorted(needed)))
        if self.first is not None:
            history = history.where(c >= earlier(self.first))
        if self.last is not None:
            history = history.where(c <= self.last)
        return history


def _existing(
    spark: SparkSession, output: str, done: DataFrame | None, select: RunSelection = RunSelection()
) -> DataFrame | None:
    """Runs already written to ``output`` (or listed in ``done``) among the
    selected runs.  The selection filters the partition column, so only the
    selected runs' folders are read."""
    found = existing_partitions(spark, output, ["run_time"])
    if found is not None:
        found = select.keep(found)
    if done is not None:
        done = done.select(F.col("run_time").cast("int"))
        found = done if found is None else found.select(F.col("run_time").cast("int")).unionByName(done)
    return found


def _flag(df: DataFrame, marks: DataFrame | None, name: str) -> DataFrame:
    if marks is None:
        return df.withColumn(name, F.lit(False))
    m = marks.select(F.col("run_time").cast("int").alias("run_time")).distinct().withColumn(name, F.lit(True))
    return df.join(F.broadcast(m), "run_time", "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def run_statuses(spark: SparkSession, output: str) -> DataFrame:
    """What each job did per run that it was asked for."""
    found = read_output(spark, f"{output}/_status", STATUS_SCHEMA)
    return found.drop("job") if found is not None else spark.createDataFrame([], STATUS_SCHEMA)


def keep_status(status: DataFrame, output: str) -> DataFrame:
    """Store a job's statuses beside its output, in a folder that readers of
    the output skip."""
    path = f"{output}/_status/job={uuid.uuid4().hex}"
    status.coalesce(1).write.parquet(path)
    return status.sparkSession.read.schema(STATUS_SCHEMA).parquet(path)


def _report(spark: SparkSession, stage: str, outcome: dict[int, str], n_rows: dict[int, int], output: str) -> DataFrame:
    """Store and log what a stage did with each run."""
    rows = [
        (run, stage, "", status, n_rows.get(run, 0) if status == "written" else None, None) for run, status in outcome.items()
    ]
    log.info("%s stage: %s", stage, Counter(outcome.values()))
    return keep_status(spark.createDataFrame(rows, STATUS_SCHEMA), output)


def _runs(spark: SparkSession, outcome: dict[int, str]) -> DataFrame:
    """The runs to write."""
    return spark.createDataFrame([(run,) for run, status in sorted(outcome.items()) if status == "written"], "run_time int")


def _outcome(status: DataFrame) -> dict[int, str]:
    return {r["run_time"]: r["status"] for r in status.select("run_time", "status").collect()}


def average_stage(
    spark: SparkSession,
    history: DataFrame,
    output: str | None = None,
    select: RunSelection = RunSelection(),
    previous: str = "calendar",
    single_run: str = "average",
    done: DataFrame | None = None,
    read_back: bool = True,
) -> StageResult:
    """Compute and write the two-hour means of the selected runs.

    ``done`` optionally lists runs (``run_time``) to treat as already written,
    such as a listing of partitions taken before a restart.  With
    ``read_back=False`` the result's rows are the lazily defined rows that
    were written instead of a read of the output.
    """
    output = output or work_folder(spark, "averages")
    hist = select.window_input(history, 2, previous)
    existing = _existing(spark, output, done, select)

    targets = select.requested(run_list(history))
    flags = _flag(targets, existing, "exists")
    flags = _flag(flags, select.keep(run_list(hist)), "has_input")
    status = F.when(F.col("exists"), "exists").when(~F.col("has_input"), "no_input").otherwise("written")
    outcome = _outcome(flags.withColumn("status", status))
    todo = _runs(spark, outcome)
    fresh = means_with_options(hist, previous, single_run).join(F.broadcast(todo), "run_time", "left_semi").select(*MEANS_COLUMNS)
    written = write_partitions(fresh, output, ["run_time"], groups=Counter(outcome.values())["written"])
    status = _report(spark, "average", outcome, written, output)
    if not read_back:
        return StageResult(fresh, status, output)
    return StageResult(_written(spark, output, MEANS_SCHEMA, todo).select(*MEANS_COLUMNS), status, output)


def _written(spark: SparkSession, output: str, schema: str, runs: DataFrame) -> DataFrame:
    """The rows of some runs of an output."""
    rows = read_output(spark, output, schema)
    if rows is None:
        rows = spark.createDataFrame([], schema)
    return rows.join(F.broadcast(runs), "run_time", "left_semi")


def enrich_stage(
    spark: SparkSession,
    history: DataFrame,
    files: DataFrame,
    snapshot_rows: DataFrame,
    output: str | None = None,
    select: RunSelection = RunSelection(),
    floor: str = DEFAULT_FLOOR,
    previous: str = "calendar",
    single_run: str = "average",
    done: DataFrame | None = None,
    averages: DataFrame | None = None,
    versions: list[tuple[str, bool]] | None = None,
    read_back: bool = True,
) -> StageResult:
    """Enrich the selected runs' means with the snapshot in force and write them.

    ``averages`` may supply stored means (``run_time, esmun, avg_tmax,
    avg_tmin``); otherwise they are computed from ``history``.  ``versions``
    may supply the snapshot version list already collected from ``files``.
    """
    output = output or work_folder(spark, "current")
    versions = versions if versions is not None else collect_versions(files)
    hist = select.window_input(history, 2, previous)
    existing = _existing(spark, output, done, select)

    targets = select.requested(run_list(history))
    if averages is None:
        means = select.keep(means_with_options(hist, previous, single_run))
        mean_runs = select.keep(runs_with_means(hist, previous, single_run))
    else:
        means = select.keep(averages.select(*MEANS_COLUMNS))
        mean_runs = means.select("run_time").distinct()
    flags = _flag(choose_versions(targets, versions, floor, to_read=True), existing, "exists")
    flags = _flag(flags, mean_runs, "has_input")
    status = (
        F.when(F.col("exists"), "exists")
        .when(~F.col("has_input"), "no_input")
        .when(F.col("snapshot_date").isNull(), "no_snapshot")
        .otherwise("written")
    )
    outcome = _outcome(flags.withColumn("status", status))
    todo = _runs(spark, outcome)
    chosen = choose_versions(todo, versions, floor, to_read=True)
    enriched = enrich(means, chosen, keyed_snapshot_values(files, snapshot_rows, versions), todo).select(*ENRICHED_COLUMNS)
    written = write_partitions(enriched, output, ["run_time"], groups=Counter(outcome.values())["written"])
    status = _report(spark, "enrich", outcome, written, output)
    if not read_back:
        return StageResult(enriched, status, output)
    return StageResult(_written(spark, output, ENRICHED_SCHEMA, todo).select(*ENRICHED_COLUMNS), status, output)
