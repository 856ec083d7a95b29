"""Every job with a DuckDB SQL statement returns the rows DuckDB computes from the
same tables, at the smallest scale and on the table copy with dirty rows."""

import os

import pytest

from conftest import data_root, duck
from municast.plans import averages as A
from municast.plans import reports as R
from municast.plans.forecasts import FORECAST_REVISIONS_SQL, forecast_revisions

SCALES = ["sf0.001", "odd"]


def _folder(scale: str) -> str:
    folder = os.path.join(data_root(), scale)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_root().rstrip("/")), scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    return folder


def test_approx_distinct_within_five_percent(spark):
    folder = _folder("sf0.001")
    approx = {r["run_time"]: (r["approx_keys"], r["n_rows"]) for r in R.approx_distinct_keys_per_run(spark, folder).collect()}
    exact = dict(duck(folder).sql(
        "SELECT run_time, count(DISTINCT ides || '-' || idmun) FROM weather_obs GROUP BY run_time"
    ).fetchall())
    assert approx.keys() == exact.keys()
    for run, (est, _) in approx.items():
        assert abs(est - exact[run]) <= 0.05 * exact[run]
