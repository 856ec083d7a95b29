"""No input is lost or crashes a job: odd payloads, changing columns, hours
without rows, snapshots without data."""

import gzip
import http.client
import json

import pytest
from municast.operators.sinks import write_partitions
from municast.operators.snapshots import choose_versions
from municast.plans.stages import RunSelection, average_stage, run_statuses
from municast.sources import feeds
from municast.sources.history import read_history
from municast.sources.payloads import explode_records, gate_payloads, inspect_body
from municast.sources.snapshot_root import read_snapshot_csvs


def test_deeply_nested_bodies(spark):
    deep = gzip.compress(b'[{"ides":"1","x":' + b"[" * 900 + b"]" * 900 + b"}]")
    df = spark.createDataFrame([(1, "f", 2022050100, 200, deep)], "payload_id long, feed_id string, run_time int, http_status int, body binary")
    gated = gate_payloads(df)
    found = gated.select("accepted", "n_records").first()
    assert explode_records(gated).count() == (found.n_records if found.accepted else 0)
    assert inspect_body(gzip.compress(b"[" * 200_000))[0] == "invalid_json"


def test_nested_values_keep_their_text(spark):
    record = {"ides": "1", "n": 1.5, "list": [[{"a": None}]] * 600}
    body = gzip.compress(json.dumps([record]).encode())
    df = spark.createDataFrame([(1, "f", 2022050100, 200, body)], "payload_id long, feed_id string, run_time int, http_status int, body binary")
    rec = explode_records(gate_payloads(df)).first().rec
    assert json.loads(rec["list"]) == record["list"] and rec["n"] == "1.5" and rec["ides"] == "1"


def test_history_has_the_columns_of_all_files(spark, tmp_path):
    for run, extra in ((1, "a"), (2, "b")):
        spark.createDataFrame([(run, "7", "x")], f"run_time int, feed_id string, {extra} string").write.mode("append").partitionBy("run_time", "feed_id").parquet(str(tmp_path / "h"))
    got = {(r.run_time, r.feed_id, r.a, r.b) for r in read_history(spark, str(tmp_path / "h")).collect()}
    assert got == {(1, "7", "x", None), (2, "7", None, "x")}


def test_status_of_every_requested_run(spark, tmp_path):
    history = spark.createDataFrame([(2022050100, "f", "1", "2", "30", "10")], "run_time int, feed_id string, ides string, idmun string, tmax string, tmin string")
    out = str(tmp_path / "means")
    one = average_stage(spark, history, out, RunSelection.of(runs=[2022050100, 2022050105]))
    assert {(r.run_time, r.status) for r in one.status.collect()} == {(2022050100, "written"), (2022050105, "no_input")}
    again = average_stage(spark, history, out, RunSelection.of(first=2022050100, last=2022050102))
    assert {(r.run_time, r.status) for r in again.status.collect()} == {(2022050100, "exists"), (2022050101, "no_input"), (2022050102, "no_input")}
    assert run_statuses(spark, out).count() == 5


def test_large_run_is_written_by_several_tasks(spark, tmp_path):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        write_partitions(spark.range(200_000).selectExpr("1 AS run_time", "uuid() AS v"), str(tmp_path / "o"), ["run_time"])
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    write_partitions(spark.range(200).selectExpr("1 AS run_time", "id"), str(tmp_path / "one"), ["run_time"], groups=1)
    for name in ("o", "one"):
        assert len(list((tmp_path / name / "run_time=1").glob("*.parquet"))) > 1


def test_version_without_data_fails_only_where_it_is_read(spark):
    runs = spark.createDataFrame([(2022050300,)], "run_time int")
    versions = [("20220501", True), ("20220502", False)]
    assert choose_versions(runs, versions).first().snapshot_date == "20220502"
    with pytest.raises(Exception, match="no data.csv"):
        choose_versions(runs, versions, to_read=True).collect()


def test_csv_without_a_column(spark, tmp_path):
    (tmp_path / "20220501").mkdir()
    (tmp_path / "20220501" / "data.csv").write_text("Cve_Ent,Cve_Mun\n1,1\n")
    with pytest.raises(ValueError, match="lacks Value"):
        read_snapshot_csvs(spark, str(tmp_path), ["20220501"])


def test_cut_off_response_is_a_failed_fetch(monkeypatch):
    def cut(*args, **options):
        raise http.client.IncompleteRead(b"")

    monkeypatch.setattr(feeds.urllib.request, "urlopen", cut)
    assert feeds.fetch("http://feed.invalid")[4].startswith("IncompleteRead")


def test_one_url_for_two_runs(spark, tmp_path):
    (tmp_path / "b").write_bytes(b"x")
    wanted = spark.createDataFrame([(f"file://{tmp_path}/b", "f", r, r) for r in (1, 2)], "url string, feed_id string, run_time int, payload_id long")
    landed = feeds.land_fetches(feeds.fetch_url_table(wanted), wanted, str(tmp_path / "landed"))
    assert sorted(r.run_time for r in landed.collect()) == [1, 2]
