"""Payload validation, flattening and ingest against a brute-force reading."""

import gzip
import json
import os
import tracemalloc
import zlib

import pytest

from conftest import data_root, duck
from municast.sources.payloads import examine_body, inspect_body, record_arrays


def brute_gate(body, status):
    if status >= 400:
        return False, None
    if not body:
        return False, None
    d = zlib.decompressobj(wbits=31)
    try:
        raw = d.decompress(body)
    except zlib.error:
        return False, None
    if not d.eof or d.unused_data:
        return False, None
    try:
        value = json.loads(raw.decode("utf-8"))
    except ValueError:
        return False, None
    if not isinstance(value, list) or not value or not all(isinstance(x, dict) for x in value):
        return False, None
    return True, value


def test_inspect_body_edge_cases():
    # Bodies made up for this test: every kind of broken payload.
    good = gzip.compress(b'[{"ides": "1", "tmax": null}]')
    assert inspect_body(good)[:2] == (None, 1)
    assert inspect_body(None)[0] == "empty_body"
    assert inspect_body(b"")[0] == "empty_body"
    assert inspect_body(b'[{"a": "b"}]')[0] == "not_gzip"
    assert inspect_body(good[:-6])[0] == "truncated_gzip"
    assert inspect_body(good + good)[0] == "trailing_bytes"
    assert inspect_body(gzip.compress(b"\xff\xfe"))[0] == "not_utf8"
    assert inspect_body(gzip.compress(b'[{"a": "b"'))[0] == "invalid_json"
    assert inspect_body(gzip.compress(b'[{"a": "b"}] x'))[0] == "invalid_json"
    assert inspect_body(gzip.compress(b"{}"))[0] == "not_array"
    assert inspect_body(gzip.compress(b"null"))[0] == "not_array"
    assert inspect_body(gzip.compress(b"[]"))[0] == "empty_array"
    assert inspect_body(gzip.compress(b'[{"a": 1}, 2]'))[0] == "non_object_record"
    assert inspect_body(gzip.compress(b"[null]"))[0] == "non_object_record"


def test_memory_does_not_grow_with_the_records_of_a_body():
    # Records made up for this test.
    peaks = []
    for n in (200_000, 600_000):
        body = gzip.compress(b"[" + b", ".join([b'{"ides": "1", "tmax": "30"}'] * n) + b"]", 1)
        tracemalloc.start()
        assert examine_body(body) == (None, n, ["ides", "tmax"], False)
        assert sum(len(json.loads(a)) for a in record_arrays(body, False)) == n
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 1.5 * peaks[0]


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="module")
def brute(folder):
    con = duck(folder)
    payloads = con.sql(
        "SELECT payload_id, feed_id, run_time, fetched_at, http_status, body FROM feed_payloads"
    ).fetchall()
    stored = set(con.sql("SELECT DISTINCT feed_id, run_time FROM weather_obs").fetchall())
    return payloads, stored
