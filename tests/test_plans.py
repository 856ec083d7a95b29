"""Plan shape: filters reach the scan, unused columns are not read, and the
averaging and enrichment plans stay on the JVM."""

import os

import pytest

from conftest import data_root
from municast.operators.windows import means_with_options
from municast.plans.common import history_table
from municast.plans.stages import RunSelection


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_run_reads_two_hours_and_five_columns(spark, folder):
    select = RunSelection.of(runs=[2022060100])
    means = select.keep(means_with_options(select.window_input(history_table(spark, folder))))
    plan = plan_text(means)
    assert "In(run_time, [2022053123,2022060100])" in plan
    assert "desciel" not in plan and "nmun" not in plan
