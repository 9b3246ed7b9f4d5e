"""Property tests of the column rules against plain Python on generated values."""

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from railtally.functions import iso_weekday, minute_diff, normalize_eva, round_half_up

TIMES = st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2040, 1, 1))
CODES = st.one_of(st.text(alphabet="0123456789", min_size=0, max_size=9),
                  st.sampled_from(["08", "080", "0812345", "08123456", "081234567"]))


def _minutes(t: dt.datetime) -> int:
    return (t.replace(second=0, microsecond=0) - dt.datetime(1970, 1, 1)) // dt.timedelta(minutes=1)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(TIMES, TIMES), min_size=1, max_size=40))
def test_minute_diff_is_difference_of_cut_minutes(spark, pairs):
    df = spark.createDataFrame(pairs, "p timestamp_ntz, a timestamp_ntz")
    got = [r[0] for r in df.select(minute_diff("p", "a")).collect()]
    assert got == [_minutes(a) - _minutes(p) for p, a in pairs]


@settings(max_examples=20, deadline=None)
@given(st.lists(CODES, min_size=1, max_size=40))
def test_normalize_eva_rule_and_idempotence(spark, codes):
    df = spark.createDataFrame([(c,) for c in codes], "e string")
    got = [tuple(r) for r in df.select(normalize_eva("e"), normalize_eva(normalize_eva("e"))).collect()]
    want = [c[1:] if len(c) == 8 and c.startswith("08") else c for c in codes]
    assert [g[0] for g in got] == want and [g[1] for g in got] == want


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10_000), st.integers(1, 10_000)), min_size=1, max_size=40))
def test_rounded_shares_match_scaled_rounding(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.selectExpr("100.0D * n / d AS x").select(round_half_up("x", 2)).collect()]
    for (n, d), g in zip(pairs, got):
        scaled = 100.0 * n / d * 100.0
        want = math.floor(scaled + 0.5) / 100.0
        assert math.isclose(g, want, abs_tol=1e-9)


@settings(max_examples=15, deadline=None)
@given(st.lists(TIMES, min_size=1, max_size=40))
def test_iso_weekday(spark, times):
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    assert [r[0] for r in df.select(iso_weekday("t")).collect()] == [t.isoweekday() for t in times]
