"""Write-once stages, the hourly job, backfill and replay."""

import os

import pytest

from conftest import data_root, rows_of
from municast.operators.sinks import read_output, write_once
from municast.plans.common import history_table
from municast.plans.stages import RunSelection, average_stage


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


def test_write_once_keeps_first_write(spark, scratch_dir):
    out = os.path.join(scratch_dir, "t")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "run_time int, v string")
    write_once(spark, first, out, ["run_time"])
    second = spark.createDataFrame([(2, "changed"), (3, "c")], "run_time int, v string")
    write_once(spark, second, out, ["run_time"])
    got = sorted(tuple(r) for r in read_output(spark, out).select("run_time", "v").collect())
    assert got == [(1, "a"), (2, "b"), (3, "c")]


def test_average_stage_rerun_changes_nothing(spark, folder, scratch_dir):
    history = history_table(spark, folder)
    out = os.path.join(scratch_dir, "avg")
    sel = RunSelection.of(first=2022052800, last=2022052823)
    first = average_stage(spark, history, output=out, select=sel)
    n = first.rows.count()
    statuses = {r.status for r in first.status.collect()}
    assert statuses <= {"written", "no_input"} and n > 0
    again = average_stage(spark, history, output=out, select=sel)
    assert again.rows.count() == 0
    assert {r.status for r in again.status.collect()} <= {"exists", "no_input"}
    assert read_output(spark, out).count() == n


def test_range_equals_runs_one_by_one(spark, folder, scratch_dir):
    history = history_table(spark, folder)
    whole = average_stage(spark, history, output=os.path.join(scratch_dir, "a"), select=RunSelection.of(first=2022053022, last=2022053102))
    one_by_one = []
    for run in [2022053022, 2022053023, 2022053100, 2022053101, 2022053102]:
        res = average_stage(spark, history, output=os.path.join(scratch_dir, "b"), select=RunSelection.of(runs=[run]))
        one_by_one.extend(rows_of(res.rows))
    assert rows_of(whole.rows) == sorted(one_by_one, key=lambda r: repr(tuple(round(v, 3) if isinstance(v, float) else v for v in r)))


def test_numeric_looking_feed_ids_stay_text(spark, scratch_dir):
    from municast.operators.sinks import existing_partitions, write_once
    from municast.sources.history import read_history

    out = os.path.join(scratch_dir, "h")
    rows = spark.createDataFrame([(2022060100, "007", "1"), (2022060100, "7", "2")], "run_time int, feed_id string, ides string")
    write_once(spark, rows, out, ["run_time", "feed_id"])
    found = sorted(tuple(r) for r in existing_partitions(spark, out, ["run_time", "feed_id"]).collect())
    assert found == [(2022060100, "007"), (2022060100, "7")]
    again = spark.createDataFrame([(2022060100, "007", "x"), (2022060100, "07", "3")], "run_time int, feed_id string, ides string")
    write_once(spark, again, out, ["run_time", "feed_id"])
    got = sorted((r.feed_id, r.ides) for r in read_history(spark, out).collect())
    assert got == [("007", "1"), ("07", "3"), ("7", "2")]
