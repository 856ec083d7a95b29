"""Continuous ingest of landed payloads into the history.

Each micro-batch is handled as a batch job (``foreachBatch``): validate the
payloads, record the rejected ones, take per new feed-run the first accepted
payload and write its records partitioned by ``run_time`` and ``feed_id``.
The stored history is the state: a feed-run present there (or in the output)
is never written again, whatever batch a later payload falls in.

Restarts are safe.  The file source replays an unfinished batch with the
same files, every write of a batch is keyed by the batch (side tables) or
write-once (history partitions, moved into place whole at job commit), so a
replay after a stop, even in the middle of writing, ends as if it never
stopped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from municast.operators.ingest import (
    METRICS_COLUMNS,
    ingested_history,
    store_feed_runs,
    stored_feed_runs,
    stored_metrics,
    take_first_payloads,
)
from municast.operators.sinks import existing_folders, existing_partitions
from municast.sources.payloads import gate_payloads

GATE_COLUMNS = ["payload_id", "feed_id", "run_time", "accepted", "reason", "n_records"]


@dataclass
class PayloadIngest:
    """``foreachBatch`` handler that appends new feed-runs to ``output``.

    ``stored`` is the history already stored elsewhere (may be ``None``).
    """

    spark: SparkSession
    output: str
    stored: DataFrame | None = None

    @property
    def rejected_root(self) -> str:
        return f"{self.output}/_rejected"

    def known_feed_runs(self, hours: list[int]) -> DataFrame | None:
        """Feed-runs of the batch's hours already stored or written.

        Only those hours are read: a filter on the partition column of the
        stored history and explicit folders of the output, so a batch never
        scans the whole history.
        """
        folders = existing_folders(self.spark, [f"{self.output}/run_time={h}" for h in hours])
        found = existing_partitions(self.spark, folders, ["feed_id", "run_time"]) if folders else None
        if self.stored is None:
            return found
        base = stored_feed_runs(self.stored.where(F.col("run_time").isin(hours)))
        return base if found is None else base.unionByName(found)

    def __call__(self, batch: DataFrame, batch_id: int) -> list[int]:
        """Ingest one batch; returns the hours in which it stored feed-runs, also
        when a first attempt at the batch stored some of them."""
        gated = gate_payloads(batch).drop("text").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rejected = gated.where(~F.col("accepted")).select(*GATE_COLUMNS, "url", "fetched_at")
            rejected.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).partitionBy("batch_id").parquet(self.rejected_root)
            # The hours of one batch: a short list, bounded by the batch.
            hours = sorted(r["run_time"] for r in gated.select("run_time").distinct().collect())
            taken = take_first_payloads(gated, self.known_feed_runs(hours)).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                store_feed_runs(taken, self.output, str(batch_id))
            finally:
                taken.unpersist()
        finally:
            gated.unpersist()
        own = stored_metrics(self.spark, self.output, hours).where(F.col("batch") == str(batch_id))
        return sorted(r["run_time"] for r in own.select("run_time").distinct().collect())


def start_payload_ingest(
    payloads: DataFrame,
    output: str,
    checkpoint: str,
    stored: DataFrame | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start ingesting a payload stream into the history folder ``output``.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: process
    what is available and stop).
    """
    handler = PayloadIngest(payloads.sparkSession, output, stored)
    writer = payloads.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def ingested_rows(spark: SparkSession, output: str) -> DataFrame:
    """The history rows a streaming ingest wrote: ``run_time, feed_id`` and every
    field that any batch wrote."""
    return ingested_history(spark, output)


def ingest_metrics(spark: SparkSession, output: str) -> DataFrame:
    """Load metrics recorded by a streaming ingest, one row per written feed-run."""
    return stored_metrics(spark, output).select(*METRICS_COLUMNS)
