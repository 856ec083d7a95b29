"""Streams equal their batch jobs; feed fetching and folder layouts round-trip."""

import glob
import gzip
import json
import os
import time

import pytest
from pyspark.sql import functions as F

from conftest import data_root, rows_of
from municast.plans.common import history_table
from municast.sources.feeds import fetch_url_table, fetch_urls
from municast.sources.migrate import migrate_bare_history
from municast.sources.snapshot_root import list_snapshot_root, read_snapshot_csvs
from municast.operators.snapshots import snapshot_catalog


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


def land(df, landing, n_files, order=None):
    """Write ``df`` as ``n_files`` files with increasing modification times."""
    if order:
        df = df.repartitionByRange(n_files, *order)
    else:
        df = df.repartition(n_files)
    df.write.parquet(landing)
    files = sorted(glob.glob(os.path.join(landing, "part-*.parquet")))
    base = time.time() - 10 * len(files)
    for i, path in enumerate(files):
        os.utime(path, (base + 10 * i, base + 10 * i))


def test_fetch_file_urls(spark, scratch_dir):
    # Feed bodies made up for this test, served as local files.
    urls = []
    for i in range(3):
        path = os.path.join(scratch_dir, f"feed{i}.json.gz")
        with open(path, "wb") as fh:
            fh.write(gzip.compress(json.dumps([{"ides": str(i), "idmun": "1"}]).encode()))
        urls.append(f"file://{path}")
    urls.append(f"file://{scratch_dir}/missing.json.gz")
    rows = {r.url: r for r in fetch_urls(spark, urls).collect()}
    assert len(rows) == 4
    assert gzip.decompress(rows[urls[0]].body) == b'[{"ides": "0", "idmun": "1"}]'
    assert rows[urls[3]].body is None and rows[urls[3]].error
    table = spark.createDataFrame([(u,) for u in urls], "url string")
    spread = {r.url: r for r in fetch_url_table(table, partitions=2).collect()}
    assert {u: (r.http_status, r.body) for u, r in spread.items()} == {u: (r.http_status, r.body) for u, r in rows.items()}


def test_migrate_bare_folders(spark, folder, scratch_dir):
    history = history_table(spark, folder).where(F.col("run_time") < 2022052706)
    bare = os.path.join(scratch_dir, "bare")
    for run in [r[0] for r in history.select("run_time").distinct().collect()]:
        history.where(F.col("run_time") == run).drop("run_time").coalesce(1).write.parquet(os.path.join(bare, str(run)))
    migrated = migrate_bare_history(spark, bare, os.path.join(scratch_dir, "out"))
    assert rows_of(migrated) == rows_of(history.select(*migrated.columns))
    again = migrate_bare_history(spark, bare, os.path.join(scratch_dir, "out"))
    assert again.count() == history.count()


def test_snapshot_root_folder(spark, scratch_dir):
    # A snapshot root made up for this test: reordered columns, padded ids,
    # a header-only file, a non-version folder and a stray file.
    root = os.path.join(scratch_dir, "ext")
    files = {
        "20220501/data.csv": "Cve_Ent,Cve_Mun,Value\r\n1,1,100\r\n01,011,110",
        "20220503/data.csv": "Value,Cve_Mun,Cve_Ent\r\n300,1,1",
        "20220504/data.csv": "Cve_Ent,Cve_Mun,Value\r\n",
        "notes/readme.txt": "x",
        "README.txt": "x",
    }
    for rel, text in files.items():
        os.makedirs(os.path.dirname(os.path.join(root, rel)), exist_ok=True)
        with open(os.path.join(root, rel), "w") as fh:
            fh.write(text)
    listing = list_snapshot_root(spark, root)
    rows = read_snapshot_csvs(spark, root, ["20220501", "20220503", "20220504"])
    got = sorted(tuple(r) for r in rows.select("folder", "Cve_Ent", "Cve_Mun", "Value").collect())
    assert got == [("20220501", "01", "011", "110"), ("20220501", "1", "1", "100"), ("20220503", "1", "1", "300")]
    cat = {r.folder: (r.is_version, r.has_data, r.n_rows) for r in snapshot_catalog(listing, rows).collect()}
    assert cat == {"20220501": (True, True, 2), "20220503": (True, True, 1), "20220504": (True, True, 0), "notes": (False, False, 0)}


def test_landed_files_read_as_payloads(spark, scratch_dir):
    # Landed fetches made up for this test: one good, one truncated, one
    # outside the folder layout.
    from municast.sources.landing import read_landed_files
    from municast.sources.payloads import gate_payloads

    root = os.path.join(scratch_dir, "landing")
    good = gzip.compress(json.dumps([{"ides": "1", "idmun": "2"}]).encode())
    for rel, body in {
        "feed-a/2022060100/a.json.gz": good,
        "feed-a/2022060101/b.json.gz": good[:-5],
        "stray/c.json.gz": good,
    }.items():
        os.makedirs(os.path.dirname(os.path.join(root, rel)), exist_ok=True)
        with open(os.path.join(root, rel), "wb") as fh:
            fh.write(body)
    gated = gate_payloads(read_landed_files(spark, root)).collect()
    assert sorted((r.feed_id, r.run_time, r.accepted, r.reason) for r in gated) == [
        ("feed-a", 2022060100, True, None),
        ("feed-a", 2022060101, False, "truncated_gzip"),
    ]
