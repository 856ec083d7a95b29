"""Reports over the stored history and the output listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from municast.functions.hours import hour_index, run_time_of_index
from municast.functions.keys import feed_key
from municast.functions.measures import is_blank, is_decimal, is_nan_text, is_padded
from municast.operators.availability import hour_span, run_availability
from municast.operators.observations import run_list
from municast.operators.windows import runs_with_means
from municast.operators.snapshots import DEFAULT_FLOOR, choose_versions, collect_versions
from municast.plans import duck_sql as q
from municast.plans.common import history_table, output_listing, snapshot_tables
from municast.sources.history import text_or_null

MEASURES = ["tmax", "tmin"]
# Datasets written by the averaging and enrichment stages.
AVERAGES_DATASET = "municipalities"
ENRICHED_DATASET = "current"


def temperature_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and temperature field: null, empty, NaN, padded and junk counts.

    The two measures are unpivoted with ``stack`` and counted in one
    aggregation per run.
    """
    h = history_table(spark, folder)
    obs = h.select("run_time", *[text_or_null(h, m).alias(m) for m in MEASURES])
    long = obs.select(
        "run_time",
        F.expr("stack(2, 'tmax', tmax, 'tmin', tmin)").alias("measure", "value"),
    )
    v = F.col("value")
    present = v.isNotNull()
    invalid = present & ~is_blank(v) & ~is_nan_text(v) & ~is_decimal(v)
    return long.groupBy("run_time", "measure").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(v.isNull(), 1)).alias("n_null"),
        F.count(F.when(present & is_blank(v), 1)).alias("n_empty"),
        F.count(F.when(present & is_nan_text(v), 1)).alias("n_nan"),
        F.count(F.when(present & is_padded(v), 1)).alias("n_padded"),
        F.count(F.when(invalid, 1)).alias("n_invalid"),
    )


TEMPERATURE_QUALITY_SQL = """
SELECT run_time, measure, count(*) AS n_rows,
       count(*) FILTER (WHERE value IS NULL) AS n_null,
       count(*) FILTER (WHERE trim(value) = '') AS n_empty,
       count(*) FILTER (WHERE lower(trim(value)) = 'nan') AS n_nan,
       count(*) FILTER (WHERE length(value) > 0 AND (starts_with(value, ' ') OR ends_with(value, ' '))) AS n_padded,
       count(*) FILTER (WHERE trim(value) <> '' AND lower(trim(value)) <> 'nan'
                        AND NOT regexp_full_match(trim(value), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')) AS n_invalid
FROM (
  SELECT run_time, 'tmax' AS measure, tmax AS value FROM weather_obs
  UNION ALL
  SELECT run_time, 'tmin' AS measure, tmin AS value FROM weather_obs
) GROUP BY run_time, measure
"""


def key_volume_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per key across the history, with share of all rows and rank.

    Ranks come from a histogram of row counts: keys are grouped by their
    count, a running sum over the distinct counts (far fewer than keys) gives
    the number of keys with more rows, and an equi-join on the count hands
    it back to each key.  No single task sorts all keys.
    """
    h = history_table(spark, folder)
    per_key = h.groupBy(feed_key("ides", "idmun").alias("esmun")).agg(F.count(F.lit(1)).alias("n_rows"))
    hist = per_key.groupBy("n_rows").agg(
        F.count("esmun").alias("n_keys"),
        F.sum("n_rows").alias("rows_here"),
    )
    above = Window.orderBy(F.col("n_rows").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = hist.select(
        "n_rows",
        (F.coalesce(F.sum("n_keys").over(above), F.lit(0)) + 1).cast("int").alias("rank"),
        F.sum("rows_here").over(Window.partitionBy()).alias("total"),
    )
    keyed = per_key.where(F.col("esmun").isNotNull())
    out = keyed.join(F.broadcast(ranked), "n_rows")
    return out.select("esmun", "n_rows", (F.col("n_rows") / F.col("total")).alias("share"), "rank")


KEY_VOLUME_SQL = """
WITH k AS (SELECT ides || '-' || idmun AS esmun, count(*) AS n_rows FROM weather_obs GROUP BY 1)
SELECT esmun, n_rows, n_rows / (SELECT count(*) FROM weather_obs) AS share,
       CAST(rank() OVER (ORDER BY n_rows DESC) AS INTEGER) AS rank
FROM k WHERE esmun IS NOT NULL
"""


def run_coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored run: feeds, rows, distinct keys and rows without a key."""
    h = history_table(spark, folder)
    key = feed_key("ides", "idmun")
    return h.groupBy("run_time").agg(
        F.countDistinct("feed_id").alias("n_feeds"),
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct(key).alias("n_keys"),
        F.count(F.when(key.isNull(), 1)).alias("n_null_key_rows"),
    )


RUN_COVERAGE_SQL = """
SELECT run_time, count(DISTINCT feed_id) AS n_feeds, count(*) AS n_rows,
       count(DISTINCT ides || '-' || idmun) AS n_keys,
       count(*) FILTER (WHERE ides IS NULL OR idmun IS NULL) AS n_null_key_rows
FROM weather_obs GROUP BY run_time
"""


def approx_distinct_keys_per_run(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct keys per run (HyperLogLog++), with exact row counts.

    The sketch merges map-side, so its cost does not depend on how skewed
    the keys are; ``rsd`` of 1% keeps estimates well inside 5%.
    """
    h = history_table(spark, folder)
    return h.groupBy("run_time").agg(
        F.approx_count_distinct(feed_key("ides", "idmun"), rsd=rsd).cast("double").alias("approx_keys"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def duplicate_records_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and run: rows, distinct rows (all columns) and repeats.

    Each row is reduced to a SHA-256 digest of a canonical JSON encoding of
    all its columns (nulls written out, text exact), so the aggregation
    shuffles 32 bytes per row instead of whole records with their long
    free-text fields.  Equal digests mean equal rows short of a SHA-256
    collision.
    """
    h = history_table(spark, folder)
    encoded = F.to_json(F.struct(*[F.col(c) for c in h.columns]), {"ignoreNullFields": "false"})
    digests = h.select("feed_id", "run_time", F.sha2(encoded, 256).alias("digest"))
    per_row = digests.groupBy("feed_id", "run_time", "digest").agg(F.count(F.lit(1)).alias("n"))
    out = per_row.groupBy("feed_id", "run_time").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    )
    return out.select("feed_id", "run_time", "n_rows", "n_distinct", (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated"))


DUPLICATE_RECORDS_SQL = """
SELECT feed_id, run_time, sum(n) AS n_rows, count(*) AS n_distinct, sum(n) - count(*) AS n_repeated
FROM (SELECT *, count(*) AS n FROM weather_obs GROUP BY ALL) GROUP BY feed_id, run_time
"""


def missing_hours_report(spark: SparkSession, folder: str) -> DataFrame:
    """Hours each feed failed to deliver strictly inside its stored span.

    Per feed the span's hours are generated from its bounds (bounded by the
    span's length) and the stored hours removed with an anti-join.
    """
    h = history_table(spark, folder)
    present = h.select("feed_id", F.col("run_time").cast("int").alias("run_time")).distinct()
    bounds = present.groupBy("feed_id").agg(
        F.min(hour_index("run_time")).alias("lo"), F.max(hour_index("run_time")).alias("hi")
    )
    inner = bounds.where(F.col("hi") - F.col("lo") >= 2).select(
        "feed_id", F.explode(F.sequence(F.col("lo") + 1, F.col("hi") - 1)).alias("idx")
    )
    hours = inner.select("feed_id", run_time_of_index("idx").alias("run_time"))
    return hours.join(present, ["feed_id", "run_time"], "left_anti")


MISSING_HOURS_SQL = f"""
WITH p AS (SELECT DISTINCT feed_id, run_time FROM weather_obs),
b AS (SELECT feed_id, min({q.run_ts('run_time')}) AS lo, max({q.run_ts('run_time')}) AS hi FROM p GROUP BY feed_id),
h AS (SELECT feed_id, CAST(strftime(unnest(generate_series(lo + INTERVAL 1 HOUR, hi - INTERVAL 1 HOUR, INTERVAL 1 HOUR)), '%Y%m%d%H') AS INTEGER) AS run_time
      FROM b WHERE hi - lo >= INTERVAL 2 HOUR)
SELECT feed_id, run_time FROM h WHERE (feed_id, run_time) NOT IN (SELECT (feed_id, run_time) FROM p)
"""


def run_availability_query(spark: SparkSession, folder: str) -> DataFrame:
    """For every hour of the span: own rows, previous hour's rows, status."""
    return run_availability(history_table(spark, folder))


RUN_AVAILABILITY_SQL = f"""
WITH r AS ({q.RUNS}),
s AS (SELECT min({q.run_ts('run_time')}) AS lo, max({q.run_ts('run_time')}) AS hi FROM r),
h AS (SELECT CAST(strftime(unnest(generate_series(lo, hi, INTERVAL 1 HOUR)), '%Y%m%d%H') AS INTEGER) AS run_time FROM s)
SELECT h.run_time, {q.shift('h.run_time', -1)} AS previous_run,
       h.run_time IN (SELECT run_time FROM r) AS has_current,
       {q.shift('h.run_time', -1)} IN (SELECT run_time FROM r) AS has_previous,
       CASE WHEN h.run_time IN (SELECT run_time FROM r) AND {q.shift('h.run_time', -1)} IN (SELECT run_time FROM r) THEN 'both'
            WHEN h.run_time IN (SELECT run_time FROM r) THEN 'current_only' ELSE 'missing' END AS status
FROM h
"""


def output_runs_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each run of each output before a restart.

    ``written`` (listed with files), ``half_written`` (listed, no files),
    ``orphan`` (listed, but the history has no such run) or ``pending``
    (a run of the history not listed).
    """
    runs = run_list(history_table(spark, folder)).withColumn("in_history", F.lit(True))
    listed = (
        output_listing(spark, folder)
        .where(F.col("dataset").isin(AVERAGES_DATASET, ENRICHED_DATASET))
        .groupBy("dataset", F.col("run_time").cast("int").alias("run_time"))
        .agg(F.max("file_count").alias("file_count"))
    )
    datasets = F.array(F.lit(AVERAGES_DATASET), F.lit(ENRICHED_DATASET))
    expected = runs.select(F.explode(datasets).alias("dataset"), "run_time", "in_history")
    both = expected.join(listed, ["dataset", "run_time"], "full").join(
        F.broadcast(runs.select("run_time", F.lit(True).alias("stored"))), "run_time", "left"
    )
    status = (
        F.when(F.col("file_count").isNull(), "pending")
        .when(F.col("stored").isNull(), "orphan")
        .when(F.col("file_count") > 0, "written")
        .otherwise("half_written")
    )
    return both.select("dataset", "run_time", status.alias("status"))


OUTPUT_RUNS_AUDIT_SQL = f"""
WITH r AS ({q.RUNS}),
l AS (SELECT dataset, run_time, max(file_count) AS file_count FROM output_runs
      WHERE dataset IN ('municipalities', 'current') GROUP BY dataset, run_time),
e AS (SELECT d.dataset, r.run_time FROM r, (VALUES ('municipalities'), ('current')) d(dataset)),
j AS (SELECT coalesce(e.dataset, l.dataset) AS dataset, coalesce(e.run_time, l.run_time) AS run_time, l.file_count
      FROM e FULL OUTER JOIN l ON e.dataset = l.dataset AND e.run_time = l.run_time)
SELECT dataset, run_time,
       CASE WHEN file_count IS NULL THEN 'pending'
            WHEN run_time NOT IN (SELECT run_time FROM r) THEN 'orphan'
            WHEN file_count > 0 THEN 'written' ELSE 'half_written' END AS status
FROM j
"""


def stage_status_report(
    spark: SparkSession,
    folder: str,
    first: int | None = None,
    last: int | None = None,
    floor: str = DEFAULT_FLOOR,
) -> DataFrame:
    """For every hour of a range, what each stage would do.

    ``average``: exists, no_input or written; ``enrich``: exists, no_input,
    no_snapshot or written.  Everything here is run-level, so the plan only
    touches run flags, never the means themselves.
    """
    history = history_table(spark, folder)
    files, _ = snapshot_tables(spark, folder)
    runs = run_list(history)
    hours = hour_span(runs, first, last)
    listing = output_listing(spark, folder)

    def listed(dataset: str, name: str) -> DataFrame:
        return (
            listing.where(F.col("dataset") == dataset)
            .select(F.col("run_time").cast("int").alias("run_time"))
            .distinct()
            .withColumn(name, F.lit(True))
        )

    chosen = choose_versions(hours, collect_versions(files), floor)
    t = (
        chosen.join(F.broadcast(listed(AVERAGES_DATASET, "avg_listed")), "run_time", "left")
        .join(F.broadcast(listed(ENRICHED_DATASET, "cur_listed")), "run_time", "left")
        .join(F.broadcast(runs.withColumn("has_rows", F.lit(True))), "run_time", "left")
        .join(F.broadcast(runs_with_means(history).withColumn("has_means", F.lit(True))), "run_time", "left")
    )
    average = (
        F.when(F.col("avg_listed").isNotNull(), "exists").when(F.col("has_rows").isNull(), "no_input").otherwise("written")
    )
    enrich = (
        F.when(F.col("cur_listed").isNotNull(), "exists")
        .when(F.col("has_means").isNull(), "no_input")
        .when(F.col("snapshot_date").isNull(), "no_snapshot")
        .otherwise("written")
    )
    both = t.select(
        "run_time",
        F.explode(
            F.array(
                F.struct(F.lit("average").alias("stage"), average.alias("status")),
                F.struct(F.lit("enrich").alias("stage"), enrich.alias("status")),
            )
        ).alias("s"),
    )
    return both.select("run_time", "s.stage", "s.status")


STAGE_STATUS_SQL = f"""
WITH clean AS ({q.CLEAN}), runs AS ({q.RUNS}), versions AS ({q.VERSIONS}),
means AS ({q.pooled_means("calendar")}),
s AS (SELECT min({q.run_ts('run_time')}) AS lo, max({q.run_ts('run_time')}) AS hi FROM runs),
hours AS (SELECT CAST(strftime(unnest(generate_series(lo, hi, INTERVAL 1 HOUR)), '%Y%m%d%H') AS INTEGER) AS run_time FROM s),
chosen AS (
  SELECT h.run_time, max(v.snapshot_date) AS snapshot_date FROM hours h LEFT JOIN versions v
    ON v.snapshot_date >= '20220501' AND v.snapshot_date <= substr(CAST(h.run_time AS VARCHAR), 1, 8)
  GROUP BY h.run_time
)
SELECT run_time, 'average' AS stage,
       CASE WHEN run_time IN (SELECT run_time FROM output_runs WHERE dataset = 'municipalities') THEN 'exists'
            WHEN run_time NOT IN (SELECT run_time FROM runs) THEN 'no_input' ELSE 'written' END AS status
FROM hours
UNION ALL
SELECT c.run_time, 'enrich',
       CASE WHEN c.run_time IN (SELECT run_time FROM output_runs WHERE dataset = 'current') THEN 'exists'
            WHEN c.run_time NOT IN (SELECT run_time FROM means) THEN 'no_input'
            WHEN c.snapshot_date IS NULL THEN 'no_snapshot' ELSE 'written' END
FROM chosen c
"""
