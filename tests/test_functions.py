"""Column functions: hour arithmetic, measurement parsing, keys."""

from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from municast.functions.hours import hour_index, previous_run, run_date_text, shift_hours, shift_run
from municast.functions.keys import feed_key, integer_key, parse_integer, unpadded_key
from municast.functions.measures import parse_measure

runs = st.datetimes(min_value=datetime(1971, 1, 1), max_value=datetime(2099, 12, 31)).map(
    lambda d: int(d.strftime("%Y%m%d%H"))
)


@settings(max_examples=25, deadline=None)
@given(st.lists(runs, min_size=1, max_size=30), st.integers(min_value=-50, max_value=50))
def test_shift_hours_matches_calendar(spark, rts, k):
    df = spark.createDataFrame([(r,) for r in rts], "run_time int")
    got = [r[0] for r in df.select(shift_hours("run_time", k)).collect()]
    assert got == [shift_run(r, k) for r in rts]


def test_previous_run_rules(spark):
    df = spark.createDataFrame([(2022060100,), (2023010100,), (2024030100,), (2022050223,)], "run_time int")
    cal = [r[0] for r in df.select(previous_run("run_time", "calendar")).collect()]
    intg = [r[0] for r in df.select(previous_run("run_time", "integer")).collect()]
    assert cal == [2022053123, 2022123123, 2024022923, 2022050222]
    assert intg == [2022060099, 2023010099, 2024030099, 2022050222]


def test_hour_index_is_epoch_hours(spark):
    df = spark.createDataFrame([(1970010100,), (2022060523,)], "run_time int")
    got = [r[0] for r in df.select(hour_index("run_time")).collect()]
    epoch = datetime(1970, 1, 1)
    assert got == [0, int((datetime(2022, 6, 5, 23) - epoch) / timedelta(hours=1))]


def test_run_date_text(spark):
    df = spark.createDataFrame([(2022060100,)], "run_time int")
    assert df.select(run_date_text("run_time")).first()[0] == "20220601"


def test_parse_measure(spark):
    values = ["23.4", " 23.40", "23.4 ", "", "   ", None, "NaN", "nan", " NAN ", "-2.5", "+1", ".5", "7."]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_measure("v")).collect()]
    assert got == [23.4, 23.4, 23.4, None, None, None, None, None, None, -2.5, 1.0, 0.5, 7.0]


def test_parse_measure_junk(spark):
    df = spark.createDataFrame([("abc",)], "v string")
    assert df.select(parse_measure("v", on_invalid="null")).first()[0] is None
    with pytest.raises(Exception, match="unparsable measurement"):
        df.select(parse_measure("v")).collect()


def test_keys(spark):
    df = spark.createDataFrame(
        [("09", "15", " 01", "007"), (None, "1", "", "3"), ("1", None, "12", "x")], "a string, b string, c string, d string"
    )
    out = df.select(
        feed_key("a", "b").alias("k"),
        integer_key(parse_integer("c"), parse_integer("d")).alias("s"),
        unpadded_key(feed_key("a", "b")).alias("u"),
    ).collect()
    assert [tuple(r) for r in out] == [("09-15", "1-7", "9-15"), (None, None, None), (None, None, None)]


def test_unpadded_key_keeps_one_digit(spark):
    df = spark.createDataFrame([("00-05",), ("10-100",), ("0-0",)], "k string")
    assert [r[0] for r in df.select(unpadded_key("k")).collect()] == ["0-5", "10-100", "0-0"]


def test_parse_integer_bounds(spark):
    values = ["0000000000000000000000042", "123456789012345678", "1234567890123456789", "9223372036854775808", " -7 ", "1.0", ""]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r[0] for r in df.select(parse_integer("v")).collect()] == [42, 123456789012345678, 1234567890123456789, None, -7, None, None]
