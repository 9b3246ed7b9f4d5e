"""Reports over random mart rows, compared with sums and sorts in plain Python."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from railtally.operators import analyses, reports

STATES, GROUPS = ["Ostwald", "Bergland", "Heide", "Moor"], ["ICE", "IC/EC", "RE", "S", "Other"]
MONTHS = [dt.date(2026, m, 1) for m in (2, 3, 4)]
SLOTS = ("Weekday peak", "Off-peak")


def near(x):
    return None if x is None else pytest.approx(x)


def pct(part, whole):
    return near(100 * part / whole) if whole else None


def total(rows, *names):
    return sum(r[n] for r in rows for n in names)


def by(rows, *names):
    groups = defaultdict(list)
    for r in rows:
        groups[tuple(r[n] for n in names)].append(r)
    return groups


def table(spark, rows, **other_kinds):
    kinds = {str: "string", dt.date: "date", int: "long", float: "double", bool: "boolean"} | other_kinds
    sample = {k: next((r[k] for r in rows if r[k] is not None), 0.0) for k in rows[0]}
    return spark.createDataFrame([tuple(r.values()) for r in rows],
                                 ", ".join(f"{k} {kinds[type(v)]}" for k, v in sample.items()))


@pytest.fixture(scope="module")
def mart():
    rng, rows = random.Random(21), []
    for state in STATES:
        for month in MONTHS:
            for group in GROUPS:
                bands = [rng.randrange(n) for n in (400, 90, 40, 20, 9)] if rng.random() < 0.9 else [0] * 5
                rows.append({
                    "federal_state": state, "service_month": month, "train_group": group, "station_name": f"{group} {state[:1]}",
                    "planned_stop_count": sum(bands) + 30, "cancelled_arrival_count": rng.randrange(30),
                    "arrival_count": sum(bands), "on_time_arrival_count": bands[0], "delay_6_15_count": bands[1],
                    "delay_16_30_count": bands[2], "delay_31_60_count": bands[3], "delay_over_60_count": bands[4],
                    "avg_arrival_delay_min": rng.randrange(900) / 100 if sum(bands) else None})
    return rows


@pytest.fixture(scope="module")
def weekly():
    rng, rows = random.Random(22), []
    for kind, keys in (("line", ["S1", "S4", "RE7", "RB45"]), ("station", ["Alm", "Birk", "Zell"]), ("train_type", ["S"])):
        for key in keys:
            for week in range(4):
                for slot in SLOTS:
                    for group in rng.sample(["S", "RE"], rng.randint(1, 2)) if key != "Zell" else ["S"]:
                        n = rng.randrange(60)
                        rows.append({
                            "item_kind": kind, "item_key": key, "service_week": dt.date(2026, 2, 2) + dt.timedelta(weeks=week),
                            "time_slot": slot, "train_group": group, "stop_count": n + 5, "arrival_count": n,
                            "on_time_arrival_count": rng.randint(0, n), "cancelled_arrival_count": rng.randrange(9),
                            "delay_count": n, "delay_total_min": 3 * n})
    return rows


@pytest.fixture(scope="module")
def gains():
    rng = random.Random(23)
    return [{"station_name": f"Halt {i:02}", "federal_state": rng.choice(STATES), "service_month": rng.choice(MONTHS),
             "train_group": rng.choice(GROUPS[:4]), "measured_stop_count": rng.randrange(60, 400),
             "running_added_min": rng.choice([0, rng.randrange(1, 900)]), "dwell_added_min": rng.choice([0, rng.randrange(300)]),
             "delay_start_count": rng.randrange(20)} for i in range(70)]


def kpis(rows):
    minutes = sum((r["avg_arrival_delay_min"] or 0) * r["arrival_count"] for r in rows)
    n, lost = total(rows, "arrival_count"), total(rows, "cancelled_arrival_count")
    return (pct(total(rows, "on_time_arrival_count"), n), near(minutes / n) if n else None, pct(lost, n + lost),
            total(rows, "planned_stop_count"))


def test_headline_and_monthly_figures(spark, mart):
    frame = table(spark, mart)
    chosen = [r for r in mart if r["federal_state"] == "Heide" and r["train_group"] in ("S", "RE")]
    assert tuple(reports.headline_kpis(frame, state="Heide", groups=["S", "RE"]).first()) == kpis(chosen)
    assert tuple(reports.headline_kpis(frame, state="Nirgendwo").first()) == (None, None, None, 0)
    assert {r[0]: tuple(r)[1:] for r in reports.monthly_kpis(frame).collect()} == {
        f"{m:%Y-%m}": kpis(rows) for (m,), rows in by(mart, "service_month").items()}
    monthly = reports.monthly_by_type(frame, state="Moor")
    found = {(r.month, r.train_group): (r.punctuality_pct, r.avg_arrival_delay_min) for r in monthly.collect()}
    assert found == {(f"{m:%Y-%m}", g): kpis(rows)[:2] for (m, g), rows in by(
        [r for r in mart if r["federal_state"] == "Moor"], "service_month", "train_group").items()}
    for r in reports.monthly_change(monthly).collect():
        before = found.get((f"2026-{int(r.month[-2:]) - 1:02}", r.train_group), (None,))[0]
        now = found[r.month, r.train_group][0]
        assert r.change_pts == (None if before is None or now is None else near(now - before))
    assert {r.month for r in reports.available_months(frame).collect()} == {"2026-02", "2026-03", "2026-04"}


def test_states(spark, mart):
    frame = table(spark, mart)
    summary = reports.state_summary(frame, last="2026-03")
    early = by([r for r in mart if r["service_month"] < MONTHS[2]], "federal_state")
    found = {r.federal_state: (r.punctuality_pct, r.avg_arrival_delay_min, r.cancellation_pct, r.planned_stop_count)
             for r in summary.collect()}
    assert found == {state: kpis(rows) for (state,), rows in early.items()}
    ranked = reports.state_ranking(summary).orderBy("rank").collect()
    assert [r.federal_state for r in ranked] == sorted(found, key=lambda s: -found[s][0])
    national = kpis([r for rows in early.values() for r in rows])[0].expected
    assert all(r.diff_pts == near(r.punctuality_pct - national) for r in ranked)
    codes = spark.createDataFrame([("1", "Heide"), ("2", "Leer"), ("3", "Heide"), ("4", None)], "eva string, federal_state string")
    on_map = {r.federal_state: r.punctuality_pct for r in reports.state_map_values(codes, summary).collect()}
    assert on_map == {"Heide": found["Heide"][0], "Leer": None}
    for r in reports.state_range_by_month(frame, min_arrivals=100).collect():
        cells = [(100 * x["on_time_arrival_count"] / x["arrival_count"], x["federal_state"]) for x in mart
                 if (f"{x['service_month']:%Y-%m}", x["train_group"]) == (r.month, r.train_group) and x["arrival_count"] >= 100]
        assert (r.low_pct, r.low_state) == (near(min(cells)[0]), min(cells)[1])
        assert (r.high_pct, r.high_state) == (near(max(cells)[0]), max(cells)[1])


def test_cancellations(spark, mart):
    def lost(rows):
        return total(rows, "cancelled_arrival_count"), total(rows, "cancelled_arrival_count", "arrival_count")
    frame = table(spark, mart)
    expected = {g: lost(rows) for (g,), rows in by(mart, "train_group").items()}
    ranked = reports.cancellations_by_type(frame).orderBy("rank").collect()
    assert {r.train_group: (r.cancelled, r.planned) for r in ranked} == expected
    assert [r.train_group for r in ranked] == sorted(expected, key=lambda g: -expected[g][0] / expected[g][1])
    inside = [r for r in mart if r["federal_state"] == "Bergland" and r["train_group"] != "Other"]
    found = reports.cancellations_vs_national(frame, "Bergland").collect()
    assert len(found) == 4
    for r in found:
        months = {f"{m:%Y-%m}": lost(rows) for (g, m), rows in by(inside, "train_group", "service_month").items()
                  if g == r.train_group and lost(rows)[1]}
        worst = max(months, key=lambda m: months[m][0] / months[m][1])
        assert (r.worst_month, r.worst_month_pct) == (worst, pct(*months[worst]))
        assert (r.cancelled_pct, r.national_pct) == (pct(r.cancelled, r.planned), pct(*expected[r.train_group]))


def test_outcomes_of_planned_arrivals(spark, mart):
    names = [column for _, column in reports.BUCKETS]
    whole = total(mart, *names)
    assert [(r["count"], r.share_pct) for r in reports.delay_breakdown(table(spark, mart)).collect()] == [
        (total(mart, n), pct(total(mart, n), whole)) for n in names]
    per_group = by(mart, "train_group")
    for r in reports.delay_breakdown(table(spark, mart), by_group=True).collect():
        rows = per_group[(r.train_group,)]
        assert r.share_pct == pct(total(rows, dict(reports.BUCKETS)[r.bucket]), total(rows, *names))


def test_station_ranking(spark, mart):
    ranked = reports.station_ranking(table(spark, mart)).orderBy("rank").collect()
    expected = {name: kpis(rows) for (name,), rows in by(mart, "station_name").items()}
    assert {r.station_name: (r.punctuality_pct, r.cancellation_pct) for r in ranked} == {k: (v[0], v[2]) for k, v in expected.items()}
    shares = [r.punctuality_pct for r in ranked]
    assert shares == sorted(shares, key=lambda s: (s is None, s or 0))


def test_items_of_one_area(spark, weekly):
    frame = table(spark, weekly)
    lines, stations = ([r for r in weekly if r["item_kind"] == kind] for kind in ("line", "station"))
    for r in reports.weekly_items(frame, "line", [SLOTS[0]]).collect():
        rows = [x for x in by(lines, "item_key", "service_week")[r.item_key, r.service_week] if x["time_slot"] == SLOTS[0]]
        n = total(rows, "arrival_count")
        assert (r.arrival_count, r.punctuality_pct) == (n, pct(total(rows, "on_time_arrival_count"), n))
        assert r.avg_arrival_delay_min == (3 if n else None)
    volumes = {k: total(rows, "stop_count") for (k,), rows in by(stations, "item_key").items()}
    assert [(r.item_key, r.stop_count) for r in reports.items_by_volume(frame).orderBy("rank").collect()] == sorted(
        volumes.items(), key=lambda item: -item[1])
    assert {r.station_name: r.train_groups for r in reports.multi_type_stations(frame).collect()} == {"Alm": 2, "Birk": 2}
    arrivals = {k: total(rows, "arrival_count") for (k,), rows in by(lines, "item_key").items()}
    limit = min(arrivals["S1"], arrivals["S4"]) + 1
    assert {r.line for r in reports.line_family(frame, "S", limit).collect()} == {
        k for k, n in arrivals.items() if k[0] == "S" and n >= limit}
    for r in reports.line_table(frame).collect():
        weeks = [(total(rows, "on_time_arrival_count"), total(rows, "arrival_count")) for (key, _), rows in
                 sorted(by(lines, "item_key", "service_week").items()) if key == r.line]
        assert r.punctuality_pct == pct(sum(a for a, _ in weeks), sum(b for _, b in weeks)) and r.avg_delay == 3
        assert list(r.trend) == [pytest.approx(100 * a / b, abs=0.0501) for a, b in weeks if b]


def test_worst_week(spark, weekly):
    stations = [r for r in weekly if r["item_kind"] == "station"]

    def lost(rows):
        return total(rows, "cancelled_arrival_count"), total(rows, "cancelled_arrival_count", "arrival_count")
    found = reports.worst_week(table(spark, weekly), min_planned=50, min_week_planned=40).collect()
    assert {r.item_key for r in found} == {k for (k,), rows in by(stations, "item_key").items() if lost(rows)[1] >= 50}
    for r in found:
        weeks = {w: lost(rows) for (k, w), rows in by(stations, "item_key", "service_week").items()
                 if k == r.item_key and lost(rows)[1] >= 40}
        worst = max(weeks, key=lambda w: weeks[w][0] / weeks[w][1])
        assert (r.worst_week, r.worst_week_pct) == (worst, pct(*weeks[worst]))


def test_added_minutes(spark, gains):
    frame = table(spark, gains)

    def added(rows):
        return near(total(rows, "running_added_min", "dwell_added_min") / total(rows, "measured_stop_count")) if rows else None
    assert reports.delay_added_per_stop(frame, groups=["S"]).first()[0] == added([r for r in gains if r["train_group"] == "S"])
    assert reports.delay_added_per_stop(frame, state="Nirgendwo").first()[0] is None
    for r in reports.delay_added_by_month(frame, "Moor").collect():
        rows = [x for x in gains if f"{x['service_month']:%Y-%m}" == r.month]
        assert r.national_added_per_stop == added(rows)
        assert r.area_added_per_stop == added([x for x in rows if x["federal_state"] == "Moor"])
    sums = {r["station_name"]: r["running_added_min"] + r["dwell_added_min"] for r in gains}
    ranked = reports.station_gain_ranking(frame).orderBy("rank").collect()
    assert [r.station_name for r in ranked] == sorted((s for s in sums if sums[s]), key=lambda s: (-sums[s], s))
    assert all(r.on_the_way_pct == pct(r.running_added_min, r.added_min) for r in ranked)
    measured = sorted(((sums[r["station_name"]], r["measured_stop_count"]) for r in gains if r["measured_stop_count"] >= 100),
                      key=lambda x: -x[0])
    top = measured[:max(1, round(len(measured) * 0.05))]
    minutes = pct(sum(m for m, _ in top), sum(m for m, _ in measured))
    assert tuple(reports.top_share(frame).first()) == (len(measured), len(top), minutes)
    assert tuple(reports.concentration(frame).first()) == (
        len(measured), minutes, pct(sum(n for _, n in top), sum(n for _, n in measured)))


def test_where_lateness_comes_from(spark):
    rng = random.Random(24)
    parts = ("trip_count", "origin_late_min", "running_added_min", "dwell_added_min", "final_late_min")
    rows = [{"service_month": m, "train_group": g, "ends_late": late} | {p: rng.randrange(1, 500) for p in parts} | {
        "running_recovered_min": -rng.randrange(99), "dwell_recovered_min": -rng.randrange(99)}
        for m in MONTHS for g in GROUPS for late in (True, False) if g != "IC/EC" or not late]
    found = {r.train_group: r for r in reports.delay_sources_summary(table(spark, rows)).collect()}
    assert set(found) == {"ICE", "RE", "S"}
    for group, r in found.items():
        late = by(rows, "train_group", "ends_late")[group, True]
        trips, added = total(late, "trip_count"), total(late, *parts[1:4])
        assert (r.origin_pct, r.running_pct, r.dwell_pct) == tuple(pct(total(late, p), added) for p in parts[1:4])
        assert r.late_trip_pct == pct(trips, total(by(rows, "train_group")[group,], "trip_count"))
        assert r.avg_final_late_min == near(total(late, "final_late_min") / trips)
    assert analyses.recovery_share(table(spark, rows)).count() > 0


def test_lateness_along_the_route(spark):
    rng = random.Random(25)
    rows = [{"service_month": m, "train_group": g, "route_pct": p, "stop_count": rng.randrange(1, 90),
             "late_min": rng.randrange(900), "late_stop_count": rng.randrange(50)}
            for m in MONTHS for g in ("S", "ICE") for p in range(0, 101, 10)]
    found = reports.along_route_summary(table(spark, rows)).collect()
    assert len(found) == 22
    for r in found:
        cell = by(rows, "train_group", "route_pct")[r.train_group, r.route_pct]
        assert r.late_pct == pct(total(cell, "late_stop_count"), total(cell, "stop_count"))
        assert r.avg_late_min == near(total(cell, "late_min") / total(cell, "stop_count"))


def test_hours_of_the_week(spark):
    rng = random.Random(26)
    rows = [{"service_month": m, "iso_weekday": d, "service_hour": h, "arrival_count": (n := rng.randrange(1, 60)),
             "on_time_arrival_count": rng.randint(0, n)} for m in MONTHS[:2] for d in range(1, 7) for h in range(5, 24)]
    grid = reports.hour_weekday_grid(table(spark, rows))
    cells = {k: (total(c, "on_time_arrival_count"), total(c, "arrival_count"))
             for k, c in by(rows, "iso_weekday", "service_hour").items()}
    shown = {k: 100 * ok / n for k, (ok, n) in cells.items() if n >= 50}
    found = {(r.iso_weekday, r.service_hour): r.punctuality_pct for r in grid.collect()}
    assert len(found) == 168 and {k: v for k, v in found.items() if v is not None} == {k: near(v) for k, v in shown.items()}
    slots = {r.kind: (r.iso_weekday, r.service_hour) for r in reports.best_worst_slot(grid).collect()}
    assert slots == {"best": min(shown, key=lambda k: (-shown[k], k)), "worst": min(shown, key=lambda k: (shown[k], k))}


def test_period_and_gaps(spark, mart):
    coverage = table(spark, [{"service_month": m, "low_data_hours": n} for m, n in zip(MONTHS, (24, 3, 90))])
    assert tuple(reports.data_period(table(spark, mart), coverage).first()) == ("2026-02", "2026-04", ["2026-02", "2026-04"])
    assert Counter(map(tuple, reports.data_gaps(coverage, first="2026-03").collect())) == {("2026-04", 90): 1}
