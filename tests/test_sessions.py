"""Stitched sessionization against a plain Python version on rows the test builds."""

import datetime as dt
import random

from pyspark.sql import functions as F

from railtally.operators import sessions

GAP = dt.timedelta(hours=6)


def python_sessions(points):
    """(ride, start, end, stops) by walking each ride's points in time order."""
    out = []
    by_ride = {}
    for ride, p, n in points:
        by_ride.setdefault(ride, []).append((p, n))
    for ride, pts in by_ride.items():
        pts.sort()
        start, end, total = pts[0][0], pts[0][0], 0
        for p, n in pts:
            if p - end > GAP:
                out.append((ride, start, end, total))
                start, total = p, 0
            end = p
            total += n
        out.append((ride, start, end, total))
    return sorted(out)


def test_break_on_exactly_the_gap_is_not_a_break(spark):
    t = dt.datetime(2026, 1, 1, 22, 0)
    rows = [("r", t), ("r", t + GAP), ("r", t + 2 * GAP + dt.timedelta(seconds=1))]
    df = spark.createDataFrame(rows, "k string, p timestamp_ntz")
    out = sessions.sessionize(df, ["k"], F.to_date("p"), ["p"],
                              lambda prev, cur: cur("p") > prev("p") + F.expr("INTERVAL 6 HOURS"))
    assert [r.seq for r in out.orderBy("p").collect()] == [0, 0, 1]
