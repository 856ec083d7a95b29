"""The stored history as ingest and corrections should leave it, from a plain
reading of the payloads, as a DuckDB view for the jobs' SQL."""

import pandas as pd

from conftest import duck
from test_payloads import brute_gate

HISTORY_FIELDS = ["ides", "idmun", "tmax", "tmin"]


def payloads_of(con, table: str) -> list[tuple]:
    """``(feed, run), fetched_at, payload_id, reason to reject or records``."""
    rows = con.sql(f"SELECT feed_id, run_time, fetched_at, payload_id, body, http_status FROM {table}").fetchall()
    return [((feed, run), at, pid, *brute_gate(body, status)) for feed, run, at, pid, body, status in rows]


def with_history(folder: str, table: str, replace: bool):
    """A connection whose ``weather_obs`` holds the payloads of ``table``, too.

    New feed-runs take their first accepted payload; with ``replace``, stored ones
    are replaced by their last one instead.  Also returns the feed-runs written.
    """
    con = duck(folder)
    con.execute(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    stored = set(con.sql("SELECT DISTINCT feed_id, run_time FROM weather_obs").fetchall())
    chosen = {}
    for key, at, pid, ok, records in sorted(payloads_of(con, table), key=lambda p: p[1:3]):
        if ok and (key in stored) == replace and (replace or key not in chosen):
            chosen[key] = records
    rows = [(run, feed, *(r.get(f) for f in HISTORY_FIELDS)) for (feed, run), records in chosen.items() for r in records]
    new = pd.DataFrame(rows, columns=["run_time", "feed_id", *HISTORY_FIELDS], dtype=object).astype({"run_time": int})
    con.register("written", new)
    gone = "WHERE (feed_id, run_time) NOT IN (SELECT (feed_id, run_time) FROM written)" if replace else ""
    columns = ", ".join(["run_time", "feed_id", *HISTORY_FIELDS])
    con.execute(f"CREATE TABLE history AS SELECT {columns} FROM weather_obs {gone} UNION ALL SELECT {columns} FROM written")
    con.execute("CREATE OR REPLACE VIEW weather_obs AS SELECT * FROM history")
    return con, chosen
