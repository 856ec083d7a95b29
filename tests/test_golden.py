"""A small hand-derived case covering the averaging and enrichment rules.

The rows are invented for this test.  Expected results were worked out by
hand: pooled means across two hours, previous-only keys, null keys, padded
ids, midnight, a missing hour, a snapshot switch, and a key missing from the
newer snapshot.
"""

import pytest
from pyspark.sql import functions as F

from municast.operators.enrich import enrich
from municast.operators.observations import run_list
from municast.operators.snapshots import choose_versions, collect_versions, keyed_snapshot_values
from municast.operators.windows import means_with_options

OBS = [
    (2022050222, "1", "1", "10", "30"),
    (2022050222, "1", "1", "12", "32"),
    (2022050222, "1", "11", "5", "20"),
    (2022050223, "1", "1", "17", "37"),
    (2022050223, "11", "1", "-2.5", ""),
    (2022050223, None, "1", "0", "0"),
    (2022050300, "1", "1", "9", "27"),
    (2022050300, "01", "1", "4", "14"),
    (2022050302, "1", "11", "8", "26"),
]

SNAP = [
    ("20220430", "1", "1", "900"),
    ("20220501", "1", "1", "100"),
    ("20220501", "1", "11", "110"),
    ("20220501", "2", "1", "120"),
    ("20220503", "01", "001", "300"),
    ("20220601", "1", "1", "999"),
]


@pytest.fixture
def history(spark):
    rows = [(r, "feed-a", i, m, tmin, tmax) for r, i, m, tmin, tmax in OBS]
    return spark.createDataFrame(rows, "run_time int, feed_id string, ides string, idmun string, tmin string, tmax string")


@pytest.fixture
def snapshot(spark):
    dates = sorted({d for d, *_ in SNAP})
    files = [(d, "", d, True) for d in dates] + [(f"{d}/data.csv", d, "data.csv", False) for d in dates]
    files_df = spark.createDataFrame(files, "path string, parent string, name string, is_dir boolean").withColumn(
        "modified_at", F.current_timestamp()
    )
    rows_df = spark.createDataFrame(
        [(d, "data.csv", e, m, v) for d, e, m, v in SNAP],
        "folder string, file_name string, Cve_Ent string, Cve_Mun string, Value string",
    )
    return files_df, rows_df


def _rows(df):
    return sorted(tuple(r) for r in df.select("run_time", "esmun", "avg_tmax", "avg_tmin").collect())


def test_default_means_exact(history):
    got = {(r, k): (a, b) for r, k, a, b in _rows(means_with_options(history))}
    assert got == {
        (2022050222, "1-1"): (31.0, 11.0),
        (2022050222, "1-11"): (20.0, 5.0),
        (2022050223, "1-1"): (33.0, 13.0),
        (2022050223, "1-11"): (20.0, 5.0),
        (2022050223, "11-1"): (None, -2.5),
        (2022050300, "1-1"): (32.0, 13.0),
        (2022050300, "11-1"): (None, -2.5),
        (2022050300, "01-1"): (14.0, 4.0),
        (2022050302, "1-11"): (26.0, 8.0),
    }


def test_compat_options(history):
    got = sorted(_rows(means_with_options(history, previous="integer", single_run="passthrough")), key=repr)
    want = sorted(
        [
            (2022050222, "1-1", 30.0, 10.0),
            (2022050222, "1-1", 32.0, 12.0),
            (2022050222, "1-11", 20.0, 5.0),
            (2022050223, "1-1", 33.0, 13.0),
            (2022050223, "1-11", 20.0, 5.0),
            (2022050223, "11-1", None, -2.5),
            (2022050300, "1-1", 27.0, 9.0),
            (2022050300, "01-1", 14.0, 4.0),
            (2022050302, "1-11", 26.0, 8.0),
        ],
        key=repr,
    )
    assert got == want


def test_enrich_default(history, snapshot):
    files, rows = snapshot
    versions = collect_versions(files)
    chosen = choose_versions(run_list(history), versions)
    out = enrich(means_with_options(history), chosen, keyed_snapshot_values(files, rows))
    got = sorted(
        (tuple(r) for r in out.select("run_time", "esmun", "Value", "avg_tmax", "avg_tmin").collect()), key=repr
    )
    want = sorted(
        [
            (2022050222, "1-1", 100, 31.0, 11.0),
            (2022050222, "1-11", 110, 20.0, 5.0),
            (2022050222, "2-1", 120, None, None),
            (2022050223, "1-1", 100, 33.0, 13.0),
            (2022050223, "1-11", 110, 20.0, 5.0),
            (2022050223, "11-1", None, None, -2.5),
            (2022050223, "2-1", 120, None, None),
            (2022050300, "1-1", 300, 32.0, 13.0),
            (2022050300, "11-1", None, None, -2.5),
            (2022050300, "01-1", None, 14.0, 4.0),
            (2022050302, "1-1", 300, None, None),
            (2022050302, "1-11", None, 26.0, 8.0),
        ],
        key=repr,
    )
    assert got == want


def test_no_eligible_snapshot(history, spark):
    files = spark.createDataFrame(
        [("20220430", "", "20220430", True), ("20220430/data.csv", "20220430", "data.csv", False)],
        "path string, parent string, name string, is_dir boolean",
    )
    chosen = choose_versions(run_list(history), collect_versions(files))
    assert chosen.where(F.col("snapshot_date").isNotNull()).count() == 0


def test_chosen_folder_without_data_fails(history, spark):
    files = spark.createDataFrame([("20220501", "", "20220501", True)], "path string, parent string, name string, is_dir boolean")
    with pytest.raises(Exception, match="no data.csv"):
        choose_versions(run_list(history), collect_versions(files), to_read=True).collect()


def test_long_version_list(history, snapshot):
    files, _ = snapshot
    versions = [(f"{y}{m:02}{d:02}", True) for y in range(2010, 2020) for m in range(1, 13) for d in range(1, 29)] + collect_versions(files)
    inline = [tuple(r) for r in choose_versions(run_list(history), versions).collect()]
    assert dict(inline) == {
        2022050222: "20220501", 2022050223: "20220501", 2022050300: "20220503", 2022050302: "20220503"
    }
