"""Trip rebuild on small hand-made rides (times are minutes after 2026-05-04 08:00)."""

import datetime as dt
import random

import pytest

from railtally.operators import analyses, trips

BASE = dt.datetime(2026, 5, 4, 8, 0)
FACT_SCHEMA = (
    "stop_event_id string, station_key string, train_group string, raw_train_type string, "
    "service_month date, train_line_ride_id string, train_line_station_num int, "
    "arrival_planned_time timestamp_ntz, departure_planned_time timestamp_ntz, "
    "arrival_delay_min int, departure_delay_min int, arrival_is_canceled boolean, "
    "departure_is_canceled boolean, is_junk boolean, is_rail_service boolean")


def stop(ride, num, arrive, depart, arr_delay, dep_delay, station="A", day=0, group="ICE",
         arr_cancel=False, dep_cancel=False, base=BASE):
    t0 = base + dt.timedelta(days=day)
    a = t0 + dt.timedelta(minutes=arrive) if arrive is not None else None
    d = t0 + dt.timedelta(minutes=depart) if depart is not None else None
    p = a or d
    month = dt.date(p.year, p.month, 1)
    return (f"{ride}-{day}-{num}-{arrive}-{depart}", station, group, group, month, ride, num, a, d,
            arr_delay, dep_delay, arr_cancel, dep_cancel, False, True)


def base_trip(ride="r1", day=0, **kw):
    return [stop(ride, 1, None, 0, None, 2, "A", day, **kw),
            stop(ride, 2, 30, 32, 7, 10, "B", day, **kw),
            stop(ride, 3, 60, 62, 6, 6, "C", day, **kw),
            stop(ride, 4, 90, None, 6, None, "D", day, **kw)]


def run(spark, rows):
    fact = spark.createDataFrame(rows, FACT_SCHEMA)
    s = trips.trip_stops(fact)
    return s, trips.trip_decomposition(s)


def test_exact_split_adds_up(spark):
    s, t = run(spark, base_trip())
    (trip,) = t.collect()
    assert trip.ends_late and trip.origin_late_min == 2 and trip.final_late_min == 6
    assert (trip.running_added_min, trip.running_recovered_min) == (5, -4)
    assert (trip.dwell_added_min, trip.dwell_recovered_min) == (3, 0)
    parts = (trip.origin_late_min + trip.running_added_min + trip.running_recovered_min
             + trip.dwell_added_min + trip.dwell_recovered_min)
    assert parts == trip.final_late_min


def test_two_days_make_two_trips(spark):
    _, t = run(spark, base_trip() + base_trip(day=1))
    assert t.count() == 2


def test_early_arrival_is_not_late(spark):
    rows = [stop("r2", 1, None, 0, None, 0), stop("r2", 2, 30, 32, -3, 0), stop("r2", 3, 60, None, 0, None)]
    _, t = run(spark, rows)
    (trip,) = t.collect()
    assert trip.dwell_added_min == 0 and not trip.ends_late


def test_missing_stop_leaves_no_complete_trip(spark):
    rows = [r for r in base_trip() if r[6] != 3]
    s, t = run(spark, rows)
    by_station = {r.station_key: r for r in s.collect()}
    assert by_station["D"].running_gain_min is None
    assert by_station["B"].running_gain_min == 5
    assert t.count() == 0


def test_delay_start(spark):
    s, _ = run(spark, base_trip())
    got = {r.station_key: r.is_delay_start for r in trips.delay_starts(s).collect()}
    assert got == {"B": True, "C": False, "D": False}


def test_route_position(spark):
    rows = [stop("r3", 1, None, 0, None, 0)] + [stop("r3", n, 30 * (n - 1), 30 * (n - 1) + 1, 0, 0)
                                               for n in (2, 3, 4)] + [stop("r3", 5, 120, None, 0, None)]
    s, _ = run(spark, rows)
    assert sorted(r.route_pct for r in s.collect()) == [0, 30, 50, 80, 100]


def test_trip_ending_mid_route_or_cut_off_is_not_complete(spark):
    mid = base_trip()
    mid[1] = stop("r1", 2, 30, None, 7, None, "B")
    assert run(spark, mid)[1].count() == 0
    cut = base_trip()[:2] + [stop("r1", 3, 60, 62, 6, 6, "C")]
    assert run(spark, cut)[1].count() == 0


def test_null_delay_counts_zero_and_cancellation_breaks_completeness(spark):
    rows = base_trip()
    rows[2] = stop("r1", 3, 60, 62, None, None, "C")
    (trip,) = run(spark, rows)[1].collect()
    assert trip.final_late_min == 6
    cancelled = base_trip()
    cancelled[2] = stop("r1", 3, 60, 62, 6, 6, "C", arr_cancel=True)
    assert run(spark, cancelled)[1].count() == 0


@pytest.mark.parametrize("gap_min,extra_sec,trips_expected", [(360, 0, 1), (360, 1, 2)])
def test_six_hour_gap(spark, gap_min, extra_sec, trips_expected):
    rows = [stop("r4", 1, None, 0, None, 0), stop("r4", 2, 30, 32, 0, 0)]
    late = BASE + dt.timedelta(minutes=32 + gap_min, seconds=extra_sec)
    rows.append(("r4-x", "C", "ICE", "ICE", dt.date(2026, 5, 1), "r4", 3, late, None, 0, None,
                 False, False, False, True))
    s, _ = run(spark, rows)
    assert len({r.trip_seq for r in s.collect()}) == trips_expected


def test_month_end_and_repeated_stop_split_trips(spark):
    night = dt.datetime(2026, 5, 31, 23, 30)
    rows = [stop("r5", 1, None, 0, None, 0, base=night), stop("r5", 2, 20, 22, 0, 0, base=night),
            stop("r5", 3, 50, None, 0, None, base=night)]
    s, _ = run(spark, rows)
    assert len({(r.service_month, r.trip_seq) for r in s.collect()}) == 2
    twins = base_trip() + [stop("r1", 2, 30, 32, 7, 10, "B2")]
    s, _ = run(spark, twins)
    assert len({r.trip_seq for r in s.collect()}) == 2


def brute_force_trip_seq(rows):
    """Plain Python sessionization of (id, month, ride, stop, p) rows."""
    out = {}
    groups = {}
    for r in rows:
        groups.setdefault((r[4], r[5]), []).append(r)
    for key, members in groups.items():
        members.sort(key=lambda r: ((r[8] or r[7]), r[6], r[0]))
        seq, prev = 0, None
        for r in members:
            p = r[8] or r[7]
            if prev is not None and (r[6] <= prev[0] or p - prev[1] > dt.timedelta(hours=6)):
                seq += 1
            out[r[0]] = seq
            prev = (r[6], p)
    return out


def test_sessionize_matches_brute_force_on_random_rides(spark):
    rng = random.Random(3)
    rows = []
    for ride in range(12):
        t = BASE + dt.timedelta(minutes=rng.randint(0, 600))
        for i in range(rng.randint(5, 60)):
            t += dt.timedelta(minutes=rng.choice([5, 20, 45, 90, 200, 361, 400, 1440]))
            num = rng.randint(1, 8)
            rows.append((f"id{ride}-{i}", "A", "RE", "RE", dt.date(t.year, t.month, 1),
                         f"ride{ride % 5}", num, t if rng.random() < 0.8 else None,
                         t + dt.timedelta(minutes=1), 0, 0, False, False, False, True))
    rows = [r for r in rows if r[7] or r[8]]
    fact = spark.createDataFrame(rows, FACT_SCHEMA)
    got = {r.stop_event_id: r.trip_seq for r in
           trips.sessionize(trips.trip_candidates(fact)).collect()}
    assert got == brute_force_trip_seq(rows)


def test_ride_skew_profile(spark):
    rows = base_trip("r1") + base_trip("r2")[:1] + base_trip("R1", day=40)
    found = {(r.service_month.month, r.ride_id): tuple(r)[2:] for r in
             analyses.ride_skew_profile(trips.trip_candidates(spark.createDataFrame(rows, FACT_SCHEMA))).collect()}
    assert found == {(5, "r1"): (4, 5, 80.0, 80.0), (5, "r2"): (1, 5, 20.0, 80.0), (6, "R1"): (4, 4, 100.0, 100.0)}
