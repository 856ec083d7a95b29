"""Run-hour arithmetic on integer ``YYYYMMDDHH`` keys.

A run is identified by the integer ``YYYYMMDDHH`` (UTC).  All arithmetic here
goes through an *hour index* (hours since 1970-01-01T00 UTC) built from
``DateType`` functions only, so no result depends on the session time zone
and whole-stage codegen keeps every expression on the JVM.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN_FORMAT = "%Y%m%d%H"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def run_day(run_time: Column | str) -> Column:
    """The calendar date of a run key."""
    rt = _col(run_time)
    return F.make_date(
        (rt / 1000000).cast("int"),
        ((rt / 10000).cast("int") % 100),
        ((rt / 100).cast("int") % 100),
    )


def hour_index(run_time: Column | str) -> Column:
    """Hours since the epoch for a run key (bigint)."""
    rt = _col(run_time)
    return F.unix_date(run_day(rt)).cast("bigint") * 24 + (rt % 100)


def run_time_of_index(index: Column | str) -> Column:
    """Inverse of :func:`hour_index`: the ``YYYYMMDDHH`` key of an hour index."""
    idx = _col(index)
    day = F.date_from_unix_date(F.floor(idx / 24).cast("int"))
    return (
        F.year(day) * 1000000
        + F.month(day) * 10000
        + F.dayofmonth(day) * 100
        + F.pmod(idx, F.lit(24))
    ).cast("int")


def shift_hours(run_time: Column | str, hours: int | Column) -> Column:
    """The run key ``hours`` calendar hours after (negative: before) a run key."""
    k = hours if isinstance(hours, Column) else F.lit(hours)
    return run_time_of_index(hour_index(run_time) + k)


def previous_run(run_time: Column | str, previous: str = "calendar") -> Column:
    """Key of the run before ``run_time``.

    ``calendar`` is the preceding clock hour (``2022060100`` -> ``2022053123``);
    ``integer`` is the key minus one, which never names a real hour at midnight.
    """
    if previous == "calendar":
        return shift_hours(run_time, -1)
    if previous == "integer":
        return (_col(run_time) - 1).cast("int")
    raise ValueError(f"previous must be 'calendar' or 'integer', not {previous!r}")


def next_run(run_time: Column | str, steps: int | Column = 1, previous: str = "calendar") -> Column:
    """Key of the run ``steps`` runs after ``run_time`` under a ``previous`` rule."""
    if previous == "calendar":
        return shift_hours(run_time, steps)
    if previous == "integer":
        k = steps if isinstance(steps, Column) else F.lit(steps)
        return (_col(run_time) + k).cast("int")
    raise ValueError(f"previous must be 'calendar' or 'integer', not {previous!r}")


def run_date_text(run_time: Column | str) -> Column:
    """The first eight digits of a run key, as text (``YYYYMMDD``)."""
    return F.substring(_col(run_time).cast("string"), 1, 8)


def run_start_seconds(run_time: Column | str) -> Column:
    """Epoch seconds of the start of the run hour, in UTC."""
    return hour_index(run_time) * 3600


# Driver-side helpers for parameters (single values, never data).

def parse_run(run: int) -> datetime:
    return datetime.strptime(str(int(run)), RUN_FORMAT)


def format_run(ts: datetime) -> int:
    return int(ts.strftime(RUN_FORMAT))


def shift_run(run: int, hours: int) -> int:
    """Python twin of :func:`shift_hours` for a single parameter value."""
    return format_run(parse_run(run) + timedelta(hours=hours))


def run_range(first: int, last: int) -> list[int]:
    """Every calendar hour from ``first`` to ``last`` inclusive."""
    start, end = parse_run(first), parse_run(last)
    out = []
    while start <= end:
        out.append(format_run(start))
        start += timedelta(hours=1)
    return out
