"""municast: hourly measurement feeds by municipality on Spark.

Land gzipped JSON feed payloads into a write-once, run-partitioned history;
compute trailing two-hour means per state-municipality key; enrich them with
the dated municipality snapshot in force at each hour through a full outer
join.  The same DataFrame operators serve one hour, a backfill or a stream.
"""

__version__ = "0.1.0"
