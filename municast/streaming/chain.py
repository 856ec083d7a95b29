"""The continuous hourly job: payloads stream into the history, and the
means and enriched rows of every run they touch are brought up to date.

Per micro-batch: ingest (write-once per feed-run), then compute again the runs
that the stored feed-runs change, their hours and the hour after each, and
replace those runs' partitions of the averages and the enriched output.  Late
payloads therefore also refresh the following hour, which the hour-by-hour job
never revisits.  A payload that stores nothing changes no hour.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from municast.operators.ingest import ingested_history
from municast.operators.snapshots import DEFAULT_FLOOR
from municast.plans.revisions import Snapshots, needed_for, revise_runs, with_next
from municast.streaming.ingest import PayloadIngest


@dataclass
class HourlyChain:
    """``foreachBatch`` handler running ingest, averaging and enrichment."""

    ingest: PayloadIngest
    averages: str
    current: str
    snapshots: Snapshots

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.ingest.spark
        hours = with_next(self.ingest(batch, batch_id))
        if not hours:
            return
        needed = needed_for(hours)
        history = ingested_history(spark, self.ingest.output, needed)
        if self.ingest.stored is not None:
            stored = self.ingest.stored.where(F.col("run_time").isin(needed))
            history = stored.unionByName(history, allowMissingColumns=True)
        revise_runs(spark, history, hours, self.averages, self.current, self.snapshots)


def start_hourly_chain(
    payloads: DataFrame,
    history_output: str,
    averages: str,
    current: str,
    checkpoint: str,
    files: DataFrame,
    snapshot_rows: DataFrame,
    versions: list[tuple[str, bool]],
    stored: DataFrame | None = None,
    floor: str = DEFAULT_FLOOR,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the continuous hourly job over a payload stream."""
    spark: SparkSession = payloads.sparkSession
    ingest = PayloadIngest(spark, history_output, stored)
    handler = HourlyChain(ingest, averages, current, Snapshots(files, snapshot_rows, versions, floor))
    writer = payloads.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()
