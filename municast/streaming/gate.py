"""Continuous payload validation with a quarantine for rejected payloads.

A stateless stream: each payload is classified by the same check as the
batch report and written to a Parquet sink partitioned by ``accepted``, so
rejected payloads (with their reason) sit in their own ``accepted=false``
folder.  The file sink and its checkpoint make the output exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from municast.operators.sinks import read_output
from municast.sources.payloads import gate_payloads

GATE_COLUMNS = ["payload_id", "feed_id", "run_time", "accepted", "reason", "n_records"]
GATE_SCHEMA = "payload_id bigint, feed_id string, run_time int, reason string, n_records bigint, accepted boolean"


def start_payload_gate(payloads: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Classify a payload stream into ``output`` (partitioned by ``accepted``)."""
    gated = gate_payloads(payloads).select(*GATE_COLUMNS)
    writer = (
        gated.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .partitionBy("accepted")
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def gate_results(spark: SparkSession, output: str) -> DataFrame:
    """Every classified payload written by :func:`start_payload_gate`."""
    df = read_output(spark, output, GATE_SCHEMA)
    if df is None:
        df = spark.createDataFrame([], GATE_SCHEMA)
    return df.select(*GATE_COLUMNS)
