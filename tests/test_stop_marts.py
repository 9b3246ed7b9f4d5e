"""Staging, fact, marts, checks, connections and releases against plain Python on made-up records."""

import datetime as dt
import itertools
import statistics
from collections import Counter, defaultdict

import pytest

import plain_stops as plain
from railtally.operators import analyses, connections, dims, marts, quality, releases, reports, staging

SLOT = {True: "Weekday peak", False: "Off-peak"}


def peak(time):
    return SLOT[time.weekday() < 5 and time.hour in (6, 7, 8, 16, 17, 18)]


@pytest.fixture(scope="module")
def raw():
    return plain.made_up_stops(4000)


@pytest.fixture(scope="module")
def tables(spark, raw):
    known = staging.classify(staging.stage_stops(plain.frame(spark, raw)), plain.type_map(spark)).cache()
    fact = staging.stop_events(known, extra=("source_month",)).cache()
    return known, fact, marts.rail_events(fact, plain.station_map(spark)).cache()


def rows(frame, *columns):
    return Counter(tuple(r) for r in (frame.select(*columns) if columns else frame).collect())


def grouped(records, key):
    groups = defaultdict(list)
    for r in records:
        groups[key(r)].append(r)
    return groups


def share(part, whole, digits=2):
    return pytest.approx(round(100 * part / whole, 6), abs=0.51 * 10**-digits) if whole else None


def test_classified_records(tables, raw):
    known, _, _ = tables
    assert rows(known, "stop_record_id", "eva", "train_type", "code_train_group", "line_train_group", "train_group",
                "line_number", "is_grouped_by_line", "is_junk", "is_rail_service", "source_month", "service_time") == Counter(
        (r["id"], r["eva"], r["type"], r["code_group"], r["by_line"], r["group"], r["line"], r["moved"], r["junk"],
         r["rail"], r["file_month"], r["planned"]) for r in plain.classified(raw))


def test_fact(tables, raw):
    _, fact, _ = tables

    def type_key(r):
        return "(blank/unknown)" if r["type"] is None else r["type"] if r["type"] in plain.GROUPS else "(unmapped)"
    assert rows(fact, "stop_event_id", "station_key", "train_type_key", "line_key", "service_month", "date_key", "hour_key",
                "arrival_delay_min", "departure_delay_min", "is_cancelled") == Counter(
        (r["id"], r["eva"], type_key(r), f"{r['group']}|{r['line'] or '(unknown)'}", plain.month(r["planned"]),
         r["planned"] and r["planned"].date(), r["planned"] and r["planned"].hour, r["arr_delay"], r["dep_delay"],
         r["arr_cancel"] or r["dep_cancel"]) for r in plain.fact(raw))


@pytest.mark.parametrize("per_station", [False, True])
def test_monthly_marts(tables, raw, per_station):
    def key(r):
        return ((r["eva"], r["station"]) if per_station else ()) + (r["state"], plain.month(r["planned"]), r["group"])
    mart = (marts.station_month_type if per_station else marts.state_month_type)(tables[2]).collect()
    expected = grouped(plain.rail_events(raw), key)
    names = (("station_key", "station_name") if per_station else ()) + ("federal_state", "service_month", "train_group")
    assert len(mart) == len(expected)
    for row in mart:
        cell = expected[tuple(row[n] for n in names)]
        delays = [r["arr_delay"] for r in cell if plain.arrives(r)]
        lost = sum(map(plain.loses_arrival, cell))
        due = [max(r["arr_delay"] or 0, 0) for r in cell if r["arrival_planned_time"] and not r["arr_cancel"]]
        assert (row.planned_stop_count, row.arrival_count, row.on_time_arrival_count, row.cancelled_arrival_count) == (
            len(cell), len(delays), sum(d < 6 for d in delays), lost)
        assert row.cancelled_stop_count == sum(r["arr_cancel"] or r["dep_cancel"] for r in cell)
        assert row.punctuality_pct == share(row.on_time_arrival_count, len(delays))
        assert row.cancellation_pct == share(lost, len(delays) + lost)
        assert row.avg_arrival_delay_min == (pytest.approx(statistics.mean(due), abs=0.0051) if due else None)
        if not per_station:
            bands = [sum(low <= d <= high for d in delays) for low, high in ((6, 15), (16, 30), (31, 60), (61, 10**6))]
            assert [row.delay_6_15_count, row.delay_16_30_count, row.delay_31_60_count, row.delay_over_60_count] == bands


def test_bands_hours_and_slots(tables, raw):
    events = plain.rail_events(raw)

    def band(d):
        return next(name for top, name in ((5, "on_time"), (15, "6_15"), (30, "16_30"), (60, "31_60"), (10**6, "over_60")) if d <= top)
    assert rows(marts.delay_bands(tables[2])) == Counter(
        (r["id"], r["arr_delay"], band(r["arr_delay"])) for r in events if plain.arrives(r))
    cells = grouped(filter(plain.arrives, events), lambda r: (
        r["state"], plain.month(r["planned"]), r["group"], r["planned"].isoweekday(), r["planned"].hour))
    assert rows(marts.state_hour_weekday(tables[2])) == Counter(
        (*key, len(cell), sum(r["arr_delay"] < 6 for r in cell)) for key, cell in cells.items())
    usable = [r for r in plain.fact(raw) if not r["junk"] and r["rail"] and r["planned"]]
    slots = Counter((plain.month(r["planned"]), peak(r["planned"])) for r in usable)
    assert rows(marts.time_slot_counts(tables[1])) == Counter((*key, n) for key, n in slots.items())


def test_coverage_by_hour_and_month(tables, raw):
    usable = [r for r in plain.fact(raw) if not r["junk"] and r["rail"] and r["planned"]]
    hours = Counter(r["planned"].replace(minute=0) for r in usable)
    typical = {k: statistics.median(v) for k, v in _lists(
        ((plain.month(h), h.weekday(), h.hour), n) for h, n in hours.items()).items()}
    found = {r.service_month: r for r in marts.month_coverage(tables[1]).collect()}
    assert set(found) == {plain.month(h) for h in hours}
    for month, row in found.items():
        pairs = [(n, typical[month, h.weekday(), h.hour]) for h, n in hours.items() if plain.month(h) == month]
        assert (row.hour_count, row.low_data_hours) == (len(pairs), sum(n < t / 2 for n, t in pairs))
        assert row.volume_completeness_pct == share(sum(map(min, pairs)), sum(t for _, t in pairs), 1)
    assert {r.month: r.low_data_hours for r in reports.data_gaps(marts.month_coverage(tables[1])).collect()} == {
        f"{m:%Y-%m}": r.low_data_hours for m, r in found.items() if r.low_data_hours >= 24}
    per_group = grouped(usable, lambda r: (r["planned"].replace(minute=0), r["group"]))
    assert rows(marts.hourly_coverage(tables[1]), "service_hour", "train_group", "planned_stop_count", "delay_count",
                "change_time_count") == Counter(
        (*key, len(cell), sum(r["delay_in_min"] is not None for r in cell),
         sum(bool(r["arrival_change_time"] or r["departure_change_time"]) for r in cell)) for key, cell in per_group.items())


def _lists(pairs):
    lists = defaultdict(list)
    for key, value in pairs:
        lists[key].append(value)
    return lists


def test_area_weeks(tables, raw):
    expected = defaultdict(list)
    last = max(plain.month(r["planned"]) for r in plain.fact(raw) if r["planned"])
    until = (last + dt.timedelta(days=31)).replace(day=1)
    for r in plain.rail_events(raw):
        week = r["planned"].date() - dt.timedelta(days=r["planned"].weekday())
        if r["state"] != "Nord" or week < dt.date(2026, 1, 1) or week + dt.timedelta(days=7) > until:
            continue
        items = [("station", r["station"], r["eva"]), ("train_type", r["group"], r["eva"])]
        line = r["line"] or ""
        if (r["group"] == "S" and line not in ("", "S0")) or (line[:2] in ("RE", "RB") and line[2:].isdigit()):
            items.append(("line", line, None))
        for item in items:
            expected[(*item, week, peak(r["planned"]), r["group"])].append(r)
    found = marts.area_weekly(tables[2], tables[1], "Nord").collect()
    assert len(found) == len(expected)
    for row in found:
        cell = expected[row.item_kind, row.item_key, row.station_key, row.service_week, row.time_slot, row.train_group]
        late = [max(r["arr_delay"], 0) for r in cell if plain.arrives(r)]
        assert (row.stop_count, row.arrival_count, row.cancelled_arrival_count, row.delay_total_min) == (
            len(cell), len(late), sum(map(plain.loses_arrival, cell)), sum(late))


def test_dimensions_and_checks(spark, tables, raw):
    known, fact = plain.classified(raw), plain.fact(raw)
    assert rows(dims.dim_line(tables[0])) == Counter({(f"{r['group']}|{r['line'] or '(unknown)'}", r["line"], r["group"])
                                                      for r in known})
    days = sorted(r["planned"].date() for r in fact if r["planned"])
    assert rows(dims.dim_date(tables[1]), "date_key", "weekday_name", "is_weekend") == Counter(
        (d, f"{d:%A}", d.weekday() > 4) for d in (days[0] + dt.timedelta(days=i) for i in range((days[-1] - days[0]).days + 1)))
    unmapped = Counter(r["type"] for r in fact if r["type"] and r["type"] not in plain.GROUPS)
    assert rows(quality.unmapped_types(tables[1], over=10)) == Counter(unmapped.items())
    assert quality.unprefixed_lines(tables[1]).count() == 0
    orphans = Counter(r["eva"] for r in fact if r["eva"] not in plain.STATIONS)
    assert rows(quality.orphan_keys(tables[1], "station_key", plain.station_map(spark), "eva")) == Counter(orphans.items())
    labelled = grouped((r for r in known if not r["junk"] and r["by_line"] and r["code_group"] in ("IC/EC", "RE", "RB", "S")),
                       lambda r: (r["type"], r["code_group"]))
    disputed = {key for key, cell in labelled.items() if sum(r["by_line"] != key[1] for r in cell) >= 0.6 * len(cell)}
    assert {(r.train_type, r.code_train_group) for r in
            quality.type_map_contradictions(tables[0], min_stops=1, min_share=0.6).collect()} == disputed != set()


def test_regrouping_and_cancellation_methods(tables, raw):
    usable = [r for r in plain.classified(raw) if not r["junk"]]
    totals = Counter(r["code_group"] for r in usable)
    moved = Counter((r["code_group"], r["group"]) for r in usable)
    found = analyses.regroup_matrix(tables[0]).collect()
    assert {(r.code_train_group, r.train_group): (r.stops, r.share_pct) for r in found} == {
        key: (n, pytest.approx(100 * n / totals[key[0]])) for key, n in moved.items()}
    events = grouped(plain.rail_events(raw), lambda r: r["group"])
    for row in analyses.cancellation_methods(tables[2]).collect():
        cell = events.pop(row.train_group)
        whole = sum((r["arr_cancel"] or not r["arrival_planned_time"]) and (r["dep_cancel"] or not r["departure_planned_time"])
                    for r in cell)
        lost, kept = sum(map(plain.loses_arrival, cell)), sum(map(plain.arrives, cell))
        assert row.either_pct == pytest.approx(100 * sum(r["arr_cancel"] or r["dep_cancel"] for r in cell) / len(cell))
        assert row.full_pct == pytest.approx(100 * whole / len(cell))
        assert row.arrivals_pct == pytest.approx(100 * lost / (lost + kept))
    assert not events


def test_connections(spark):
    raw = plain.made_up_stops(2500, seed=5, days=4)
    for row in raw:  # many trains at the same minute
        for name in ("arrival_planned_time", "departure_planned_time"):
            if row[name]:
                row[name] = row[name].replace(minute=row[name].minute // 5 * 5)
    events = plain.rail_events(raw)
    onward = grouped((r for r in events if r["group"] in ("ICE", "IC/EC") and r["departure_planned_time"]),
                     lambda r: (r["station"], r["state"]))
    expected = defaultdict(Counter)
    for r in events:
        if r["group"] not in ("S", "RE", "RB") or not r["arrival_planned_time"] or not r["station"]:
            continue
        at, place = r["arrival_planned_time"], (r["station"], r["state"])
        choices = [o for o in onward[place] if dt.timedelta(minutes=5) <= o["departure_planned_time"] - at <= dt.timedelta(minutes=60)]
        if choices:
            best = min(choices, key=lambda o: (o["departure_planned_time"], o["id"]))
            left = (best["departure_change_time"] or best["departure_planned_time"]) - (r["arrival_change_time"] or at)
            expected[place]["cancelled" if r["arr_cancel"] or best["dep_cancel"] else
                            "missed" if left < dt.timedelta(minutes=5) else "kept"] += 1
    facts = staging.stop_events(staging.classify(staging.stage_stops(plain.frame(spark, raw)), plain.type_map(spark)))
    found = connections.connection_reliability(marts.rail_events(facts, plain.station_map(spark))).collect()
    assert {(r.station_name, r.federal_state): (r.connection_count, r.cancelled_count, r.missed_count, r.kept_count)
            for r in found} == {k: (c.total(), c["cancelled"], c["missed"], c["kept"]) for k, c in expected.items()}
    assert sum(c["missed"] for c in expected.values()) > 20
    assert all(r.kept_pct == pytest.approx(100 * r.kept_count / r.connection_count) for r in found)


def test_release_revisions_equal_separate_builds(tables, raw):
    months = sorted({r["file_month"] for r in plain.classified(raw)})

    def release(until):
        """The mart built from the files up to one month alone."""
        cells = grouped(plain.rail_events([r for r in raw if r["source_file"] <= f"data-{until:%Y-%m}.parquet"]),
                        lambda r: (r["state"], plain.month(r["planned"]), r["group"]))
        return {k: (len(c), sum(map(plain.arrives, c)), sum(plain.arrives(r) and r["arr_delay"] < 6 for r in c),
                    sum(map(plain.loses_arrival, c))) for k, c in cells.items()}
    expected = {}
    for before, after in itertools.pairwise(months):
        old, new = release(before), release(after)
        for key in {*old, *new}:
            pair = old.get(key, (0,) * 4), new.get(key, (0,) * 4)
            if key[1] <= before and pair[0] != pair[1]:
                expected[after, *key] = tuple(itertools.chain(*zip(*pair)))
    found = releases.release_revisions(tables[2], tables[0]).collect()
    assert {tuple(r)[:4]: tuple(r)[4:12] for r in found} == expected and len(found) == len(expected) > 20
    for r in found:
        assert r.punctuality_pct_before == share(r.on_time_arrival_count_before, r.arrival_count_before)
        assert r.punctuality_pct_after == share(r.on_time_arrival_count_after, r.arrival_count_after)
