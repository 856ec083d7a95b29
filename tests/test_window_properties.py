"""The windowed means against a brute-force computation on random rows.

Rows are generated for the test: ids with padding and nulls, temperatures
with spaces, blanks, NaN and nulls, and run hours around day, month and
year ends with gaps.
"""

import math
from collections import defaultdict
from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from municast.operators.windows import means_with_options, trailing_means

START = datetime(2022, 12, 31, 20)
IDS = st.sampled_from(["1", "01", "9", "15", None])
TEMPS = st.sampled_from(["23.4", " 23.40", "-2.5", "", " ", None, "NaN", "nan", "7", "0.5 "])
ROWS = st.lists(
    st.tuples(st.integers(min_value=0, max_value=10), IDS, IDS, TEMPS, TEMPS), min_size=1, max_size=40
)


def run_key(offset: int) -> int:
    return int((START + timedelta(hours=offset)).strftime("%Y%m%d%H"))


def parse(text):
    if text is None or text.strip() == "" or text.strip().lower() == "nan":
        return None
    return float(text.strip())


def brute_means(rows, hours, previous="calendar", passthrough=False):
    by_run = defaultdict(list)
    for r in rows:
        by_run[r[0]].append(r)
    runs = set(by_run)

    def earlier(run, k):
        if previous == "calendar":
            return int((datetime.strptime(str(run), "%Y%m%d%H") - timedelta(hours=k)).strftime("%Y%m%d%H"))
        return run - k

    out = []
    for run in runs:
        if passthrough and earlier(run, 1) not in runs:
            for _, i, m, tmax, tmin in by_run[run]:
                key = None if i is None or m is None else f"{i}-{m}"
                out.append((run, key, parse(tmax), parse(tmin)))
            continue
        pooled = defaultdict(lambda: ([], []))
        for k in range(hours):
            for _, i, m, tmax, tmin in by_run.get(earlier(run, k), []):
                if i is None or m is None:
                    continue
                a, b = pooled[f"{i}-{m}"]
                if parse(tmax) is not None:
                    a.append(parse(tmax))
                if parse(tmin) is not None:
                    b.append(parse(tmin))
        for key, (a, b) in pooled.items():
            out.append((run, key, sum(a) / len(a) if a else None, sum(b) / len(b) if b else None))
    return out


def rows_frame(spark, rows):
    data = [(run_key(h), "f", i, m, tmax, tmin) for h, i, m, tmax, tmin in rows]
    return spark.createDataFrame(data, "run_time int, feed_id string, ides string, idmun string, tmax string, tmin string")


def same(got, want):
    def norm(rows):
        return sorted(((r[0], r[1] or "", r[2], r[3]) for r in rows), key=lambda r: (r[0], r[1], repr(r[2]), repr(r[3])))

    g, w = norm(got), norm(want)
    if len(g) != len(w):
        return False
    for a, b in zip(g, w):
        if a[:2] != b[:2]:
            return False
        for x, y in zip(a[2:], b[2:]):
            if (x is None) != (y is None) or (x is not None and not math.isclose(x, y, abs_tol=1e-9)):
                return False
    return True


@settings(max_examples=15, deadline=None)
@given(ROWS, st.sampled_from([1, 2, 3]))
def test_trailing_means_match_brute_force(spark, rows, hours):
    got = [tuple(r) for r in trailing_means(rows_frame(spark, rows), hours=hours).collect()]
    keyed = [(run_key(h), i, m, tmax, tmin) for h, i, m, tmax, tmin in rows]
    assert same(got, brute_means(keyed, hours))


@settings(max_examples=10, deadline=None)
@given(ROWS)
def test_compat_mode_matches_brute_force(spark, rows):
    got = [tuple(r) for r in means_with_options(rows_frame(spark, rows), "integer", "passthrough").collect()]
    keyed = [(run_key(h), i, m, tmax, tmin) for h, i, m, tmax, tmin in rows]
    assert same(got, brute_means(keyed, 2, "integer", True))
