"""Changing fields, stored outcomes, and corrections of stored hours."""

import gzip
import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from municast.operators.sinks import existing_partitions, write_partitions
from municast.plans import revisions as R
from municast.plans.forecasts import revisions
from municast.sources.payloads import gate_payloads, inspect_body
from municast.sources.snapshot_root import scan_snapshot_root

PAYLOAD = "payload_id bigint, feed_id string, url string, run_time int, fetched_at timestamp, http_status int, body binary"
HISTORY = "run_time int, feed_id string, ides string, idmun string, tmax string, tmin string"


def payloads(spark, *rows):
    """Payloads made up for a test: (id, feed, run, records or text, minutes late)."""
    body = lambda r: gzip.compress(r.encode() if isinstance(r, str) else json.dumps(r).encode())
    start = datetime(2022, 6, 4)
    return spark.createDataFrame([(i, f, "u", run, start + timedelta(minutes=late), 200, body(r)) for i, f, run, r, late in rows], PAYLOAD)


def test_numbers_keep_their_digits_and_only_json_is_accepted():
    long = "1" * 5000
    reason, n, fields, text = inspect_body(gzip.compress(f'[{{"a":{long},"b":1.50,"c":{{"d":[1.50,"x"]}},"e":true,"f":null}}]'.encode()))
    assert (reason, n, fields) == (None, 1, ["a", "b", "c", "e", "f"])
    assert json.loads(text) == [{"a": long, "b": "1.50", "c": '{"d":[1.50,"x"]}', "e": True, "f": None}]
    for word in ("NaN", "Infinity", "-Infinity"):
        assert inspect_body(gzip.compress(f'[{{"tmax":{word}}}]'.encode()))[0] == "invalid_json"


def test_bodies_are_inspected_once(spark):
    gated = gate_payloads(payloads(spark, (1, "a", 1, [{"x": 1}], 0))).where("accepted").select("payload_id", "text")
    plan = gated._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("_inspect(") == 1


def test_partitions_are_listed_from_folders(spark, tmp_path):
    values = ["007", "a b", "c:d", "e+f", "50%"]
    df = spark.createDataFrame([(2022060400, v, 1) for v in values], "run_time int, feed_id string, x int")
    write_partitions(df, str(tmp_path / "t"), ["run_time", "feed_id"])
    (tmp_path / "t" / "run_time=2022060400" / "feed_id=007").glob("*.parquet").__next__().write_bytes(b"no parquet")
    assert sorted(r.feed_id for r in existing_partitions(spark, str(tmp_path / "t"), ["run_time", "feed_id"]).collect()) == sorted(values)


@pytest.fixture
def snapshots(spark):
    files = spark.createDataFrame(
        [("20220601", "", "20220601", True), ("20220601/data.csv", "20220601", "data.csv", False)], "path string, parent string, name string, is_dir boolean"
    )
    rows = spark.createDataFrame([("20220601", "data.csv", "1", "1", "50")], "folder string, file_name string, Cve_Ent string, Cve_Mun string, Value string")
    return R.Snapshots(files, rows, [("20220601", True)])


@pytest.mark.parametrize("stop", ["never", "while storing", "while revising"])
def test_corrections_replace_only_what_changed(spark, tmp_path, monkeypatch, snapshots, stop):
    record = lambda t: {"ides": "1", "idmun": "1", "tmax": str(t), "tmin": "0"}
    stored = spark.createDataFrame(
        [(2022060400 + h, f, "1", "1", t, "0") for h, f, t in [(0, "a", "10"), (0, "b", "20"), (1, "a", "30"), (3, "a", "40"), (4, "a", "50")]], HISTORY
    )
    resent = payloads(
        spark, (1, "a", 2022060400, [record(70), record(70)], 1), (2, "a", 2022060400, [record(100)], 5), (3, "a", 2022060400, "{}", 9),
        (4, "z", 2022060403, [record(1)], 1), (5, "a", 2022060404, "[", 1),
    )
    paths = [str(tmp_path / p) for p in ("corrections", "means", "current")]
    job = lambda: R.correct_history(spark, resent, stored, snapshots, *paths)
    if stop != "never":
        name = {"while storing": "with_next", "while revising": "enrich"}[stop]

        def end(*args):
            raise KeyboardInterrupt("stopped")

        with monkeypatch.context() as m:
            m.setattr(R, name, end)
            with pytest.raises(KeyboardInterrupt):
                job()
    want = [(2022060400, "1-1", 50, 60.0, 0.0), (2022060401, "1-1", 50, 50.0, 0.0)]
    assert rows_of(job()) == want
    written = sorted(p.name for p in (tmp_path / "current").rglob("*.parquet"))
    assert rows_of(job()) == want and sorted(p.name for p in (tmp_path / "current").rglob("*.parquet")) == written


def test_snapshot_root_of_many_folders(spark, tmp_path):
    files = {
        "20220501/data.csv": 'Value,Nombre,Cve_Mun,Cve_Ent\r\n7,"A ""b"", c",01,09\r\n\r\n,x,2, \r\n9223372036854775807,,3,1\r\n',
        "20220502/data.csv": "Cve_Ent,Cve_Mun,Value\n", "20220503/data_old.csv": "x", "20220504/backup/data.csv": "Cve_Ent\n1\n",
        "2022050/data.csv": "x", "20220532/data.csv": "﻿Cve_Ent,Cve_Mun,Value\n1,1,", "20220505": "a file",
    } | {f"{20230000 + i}/data.csv": "Cve_Ent,Value,Cve_Mun\n1,2,3" for i in range(200)}
    for path, text in files.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(text.encode())
    got = scan_snapshot_root(spark, str(tmp_path)).collect()
    assert sorted((tuple(r) for r in got if r.snapshot_date < "2023"), key=repr) == sorted([
        ("20220501", 3, "9-1", 7), ("20220501", 3, None, None), ("20220501", 3, "1-3", 2**63 - 1), ("20220502", 0, None, None),
        ("20220503", None, None, None), ("20220504", None, None, None), ("20220532", 1, "1-1", None),
    ], key=repr)
    assert sum(r.esmun == "1-3" and r.Value == 2 for r in got) == 200
    (tmp_path / "20220502/data.csv").write_text("Cve_Ent,Value\n")
    with pytest.raises(Exception, match="lacks Cve_Mun"):
        scan_snapshot_root(spark, str(tmp_path)).collect()


def test_first_and_latest_forecast(spark):
    rows = [(2022060400 + h, "f", "1", "1", tmax, tmin, d) for h, tmax, tmin, d in [
        (0, "", "5", "A"), (1, "10", "6", "A"), (2, "20", None, "A"), (2, " 30", "NaN", "A"), (1, "1", "1", "B"), (1, "1", "1", None)]]
    df = spark.createDataFrame(rows + [(2022060400, "f", None, "1", "1", "1", "A")], HISTORY + ", dloc string")
    assert rows_of(revisions(df)) == [
        ("1-1", "A", 3, 2022060400, 2022060402, None, 5.0, 25.0, None), ("1-1", "B", 1, 2022060401, 2022060401, 1.0, 1.0, 1.0, 1.0)
    ]
    assert revisions(df.where(F.lit(False))).count() == 0
