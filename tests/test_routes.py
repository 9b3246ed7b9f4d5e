"""Sections, the reach of delays, recurring late trains and the question sheet against plain Python."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

import plain_stops as plain
from railtally.operators import marts, question_sheet, routes, staging, trips


@pytest.fixture(scope="module")
def facts(spark):
    """Made-up records of rides with increasing stop numbers, many of them complete."""
    rng = random.Random(7)
    rows = []
    for ride in range(12):
        for day in range(30):
            start = dt.datetime(2026, 1, 20, 5 + ride) + dt.timedelta(days=day)
            late, length = rng.choice([0, 0, 4, 9]), rng.randint(3, 7)
            for num in range(1, length + 1):
                row = plain.made_up_stops(1, seed=rng.random())[0]
                arrives = start + dt.timedelta(minutes=20 * num, seconds=rng.choice([0, 40]))
                leaves = arrives + dt.timedelta(minutes=2)
                row.update(id=f"{ride}-{day}-{num}", eva=rng.choice(["8000001", "8000002", "8000003", "8000005", "8000099"]),
                           train_number=rng.choice(["7", "8"]), train_type=rng.choice(["ICE", "ICE", "IC"]), line_number=None,
                           delay_in_min=0, train_line_ride_id=f"ride {ride}", train_line_station_num=num, time=arrives,
                           arrival_is_canceled=rng.random() < 0.02, departure_is_canceled=False,
                           source_file=f"data-{arrives:%Y-%m}.parquet")
                for kind, time, missing in (("arrival", arrives, num == 1), ("departure", leaves, num == length)):
                    late = max(0, late + rng.choice([-4, -1, 0, 0, 1, 5]))
                    row[f"{kind}_planned_time"] = None if missing else time
                    row[f"{kind}_change_time"] = None if missing else time + dt.timedelta(minutes=late)
                rows.append(row)
    rng.shuffle(rows)
    known = staging.classify(staging.stage_stops(plain.frame(spark, rows)), plain.type_map(spark))
    return staging.stop_events(known).cache()


@pytest.fixture(scope="module")
def stops(facts):
    return trips.trip_stops(facts, extra=("train_number",)).cache()


@pytest.fixture(scope="module")
def by_trip(stops):
    found = defaultdict(list)
    for r in stops.collect():
        found[r.service_month, r.ride_id, r.trip_seq].append(r)
    return [sorted(t, key=lambda r: r.stop_num) for t in found.values()]


def test_sections(spark, stops, by_trip):
    expected = defaultdict(Counter)
    for trip in by_trip:
        for a, b in zip(trip, trip[1:]):
            if b.running_gain_min is None:
                continue
            planned = b.arrival_planned_time.replace(second=0) - a.departure_planned_time.replace(second=0)
            expected[a.station_key, b.station_key, b.service_month, b.train_group].update(
                trains=1, planned=planned // dt.timedelta(minutes=1), added=max(b.running_gain_min, 0),
                recovered=min(b.running_gain_min, 0), starts=a.departure_late_min < 6 <= b.arrival_late_min)
    found = routes.section_delay_gain(stops, plain.station_map(spark)).collect()
    assert {tuple(r)[:4]: tuple(r)[6:] for r in found} == {
        k: tuple(c[n] for n in ("trains", "planned", "added", "recovered", "starts")) for k, c in expected.items()}
    assert len(found) == len(expected) > 50
    names = {None: None, "8000099": None} | {k: v[0] for k, v in plain.STATIONS.items()}
    assert all((r.from_station_name, r.to_station_name) == (names[r.from_station_key], names[r.to_station_key]) for r in found)


def test_reach_of_delays(spark, stops, by_trip):
    expected = defaultdict(Counter)
    for trip in by_trip:
        for i, start in enumerate(trip):
            if not start.is_delay_start or start.station_key not in plain.STATIONS:
                continue
            reached = []
            for later in trip[i + 1:]:
                if later.is_delay_start or later.arrival_late_min is None or later.arrival_late_min < 6:
                    break
                reached.append(later.arrival_late_min)
            expected[(*plain.STATIONS[start.station_key], start.train_group)].update(
                starts=1, reached=len(reached), late=sum(reached), unrecovered=i + len(reached) + 1 == len(trip))
    found = routes.delay_start_reach(stops, plain.station_map(spark)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == {
        k: tuple(c[n] for n in ("starts", "reached", "late", "unrecovered")) for k, c in expected.items()}
    assert sum(c["reached"] for c in expected.values()) > 50


def test_recurring_late_trains(stops, by_trip):
    rides = defaultdict(list)
    for trip in by_trip:
        if trip[0].is_complete_trip:
            rides[trip[0].ride_id].append(trip)

    def usual(values):
        return min(((-n, v) for v, n in Counter(values).items()), default=(0, None))
    found = {r.ride_id: r for r in routes.recurring_late_trains(stops).collect()}
    assert found.keys() == rides.keys() and len(found) == 12
    for ride, ridden in rides.items():
        late = sorted(t[-1].arrival_late_min for t in ridden)
        rank, start = usual(r.station_key for t in ridden for r in t if r.is_delay_start)
        n = len(late)
        assert tuple(found[ride])[1:] == (
            usual(r.train_group for t in ridden for r in t)[1], usual(r.train_number for t in ridden for r in t)[1],
            n, sum(m >= 6 for m in late), pytest.approx(100 * sum(m >= 6 for m in late) / n),
            sum(t[0].departure_late_min >= 6 for t in ridden), late[-(-n // 2) - 1], late[-(-9 * n // 10) - 1], start, -rank)


def test_question_sheet(spark):
    """Two groups: one with ties and more stations than the list holds, one with next to nothing."""
    jan, feb = dt.date(2026, 1, 1), dt.date(2026, 2, 1)
    monthly = spark.createDataFrame(
        [("Nord", "S", jan, 50, 1, 40, 5), ("Nord", "S", feb, 60, 2, 20, 5), ("Sued", "RE", jan, 3, 0, 0, 0)],
        "federal_state string, train_group string, service_month date, planned_stop_count long, delay_over_60_count long, "
        "arrival_count long, cancelled_arrival_count long")
    hourly = spark.createDataFrame(
        [("Nord", "S", 9, 5), ("Nord", "S", 7, 3), ("Nord", "S", 7, 2)],
        "federal_state string, train_group string, service_hour int, arrival_count long")
    stations = spark.createDataFrame(
        [("Nord", "S", name, arrivals, lost) for name, arrivals, lost in (
            ("b", 60, 2), ("b", 40, 2), ("a", 100, 4), ("few", 99, 90), (None, 500, 50), ("c", 100, 9), ("d", 100, 0),
            ("e", 100, 1), ("f", 100, 0))],
        "federal_state string, train_group string, station_name string, arrival_count long, cancelled_arrival_count long")
    gains = spark.createDataFrame(
        [("Nord", "S", "x", 3, 4), ("Nord", "S", "y", 5, 0), ("Nord", "S", "y", 1, 1), ("Nord", "S", None, 99, 0)],
        "federal_state string, train_group string, station_name string, running_added_min long, dwell_added_min long")
    found = {r.federal_state: tuple(r)[2:] for r in question_sheet.state_question_sheet(monthly, hourly, stations, gains).collect()}
    assert found == {"Nord": (110, 5.0, pytest.approx(300 / 70), jan, 7, ["c", "a", "b", "e", "d"], "x"),
                     "Sued": (3, None, None, None, None, [], None)}


def test_question_sheet_of_no_stops(spark, facts):
    events = marts.rail_events(facts.limit(0), plain.station_map(spark))
    none = trips.station_delay_gain(trips.trip_stops(facts.limit(0)), plain.station_map(spark))
    assert question_sheet.state_question_sheet(marts.state_month_type(events), marts.state_hour_weekday(events),
                                               marts.station_month_type(events), none).count() == 0
