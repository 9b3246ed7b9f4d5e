"""Quality checks, profile measures and analyses on small rows built here."""

import datetime as dt

from railtally.operators import analyses, profile, quality
from railtally.sources.tables import STOP_SCHEMA_WITH_FILE

D = dt.date(2026, 1, 1)


def test_checks_find_bad_rows(spark):
    mart = spark.createDataFrame(
        [("X", D, "RE", 10, 5, 3, 1, 1, 0), ("Y", D, "RE", 10, 5, 2, 1, 1, 0)],
        "federal_state string, service_month date, train_group string, arrival_count long, "
        "on_time_arrival_count long, delay_6_15_count long, delay_16_30_count long, "
        "delay_31_60_count long, delay_over_60_count long")
    assert [r.federal_state for r in quality.bands_add_up(mart).collect()] == ["Y"]
    sources = spark.createDataFrame(
        [(D, "RE", True, 2, 5, -4, 3, 0, 6), (D, "S", True, 2, 5, -4, 3, 0, 7),
         (D, "ICE", False, None, 1, 0, 0, 0, 0)],
        "service_month date, train_group string, ends_late boolean, origin_late_min long, "
        "running_added_min long, running_recovered_min long, dwell_added_min long, "
        "dwell_recovered_min long, final_late_min long")
    assert [r.train_group for r in quality.sources_add_up(sources).collect()] == ["S"]


def test_partial_months_use_the_median(spark):
    rows = [("X", dt.date(2026, m, 1), "RE", n) for m, n in ((1, 100), (2, 90), (3, 40), (4, 110))]
    mart = spark.createDataFrame(rows, "federal_state string, service_month date, "
                                 "train_group string, planned_stop_count long")
    got = quality.partial_months(mart).collect()
    assert [(r.service_month, r.stops) for r in got] == [(dt.date(2026, 3, 1), 40)]


def test_orphan_keys_and_report(spark):
    child = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "k string")
    parent = spark.createDataFrame([("a",)], "k string")
    (row,) = quality.orphan_keys(child, "k", parent, "k").collect()
    assert (row.k, row.violating_rows) == ("b", 2)
    checks = [quality.Check("orphans", "error", quality.orphan_keys(child, "k", parent, "k")),
              quality.Check("warned", "warn", child.where("k = 'a'")),
              quality.Check("clean", "error", child.where("k = 'z'"))]
    report = {r.check_name: r for r in quality.dq_report(checks).collect()}
    assert (report["orphans"].status, report["warned"].status, report["clean"].status) == (
        "fail", "warn", "pass")
    (summary,) = quality.check_summary(quality.dq_report(checks)).collect()
    assert (summary.checks, summary.passed, summary.failed, summary.warned) == (3, 1, 1, 1)


def raw_rows(spark):
    """Four made-up raw records: two S1 stops at one station under both code forms (same ride
    and stop), one ICE stop with only a departure, one S0 with a change time but no plan."""
    t = dt.datetime(2026, 8, 3, 7, 0)
    base = dict.fromkeys([f.name for f in STOP_SCHEMA_WITH_FILE.fields])
    rows = []
    for values in (
        {"id": "1", "eva": "08000001", "train_type": "S", "line_number": "S1", "train_number": "1",
         "delay_in_min": 0, "arrival_planned_time": t, "train_line_ride_id": "r1",
         "train_line_station_num": 2},
        {"id": "2", "eva": "8000001", "train_type": "S", "line_number": "S1", "train_number": "1",
         "delay_in_min": 1, "arrival_planned_time": t, "train_line_ride_id": "r1",
         "train_line_station_num": 2},
        {"id": "3", "eva": "8000002", "train_type": "ICE", "train_number": "5", "delay_in_min": 2,
         "departure_planned_time": t, "train_line_ride_id": "r2", "train_line_station_num": 1},
        {"id": "4", "eva": "8000001", "train_type": "S", "line_number": "S0", "train_number": "7",
         "arrival_change_time": t, "train_line_ride_id": "r3", "train_line_station_num": 1},
    ):
        row = dict(base, time=t, source_file="data-2026-08.parquet", **values)
        rows.append(tuple(row[f.name] for f in STOP_SCHEMA_WITH_FILE.fields))
    return spark.createDataFrame(rows, STOP_SCHEMA_WITH_FILE)


def test_profile_of_four_rows(spark):
    raw = raw_rows(spark)
    stations = spark.createDataFrame([("8000001", "Nord"), ("8000002", "Nord")],
                                     "eva string, federal_state string")
    lines = {r.line_number: (r.stops, r.stations) for r in
             profile.area_line_stations(raw, stations, area="Nord").collect()}
    assert lines == {"S1": (2, 1)}
    dups = {r.candidate_key: r.duplicate_rows for r in profile.duplicate_keys(raw).collect()}
    assert dups["id"] == 0 and dups["train_line_ride_id + train_line_station_num"] == 1
    (junk,) = profile.junk_counts(raw).collect()
    assert (junk.blank_train_type, junk.missing_delay, junk.bus_rows) == (0, 1, 0)
    (change,) = profile.change_without_plan(raw).collect()
    assert change.arrival_change_without_plan == 1
    rates = {r.column_name: r.null_pct for r in profile.null_rates(raw).collect()}
    assert rates["delay_in_min"] == 25.0 and rates["id"] == 0.0 and "source_file" not in rates
    (files,) = profile.rows_per_file(raw).collect()
    assert (files.month, files.rows) == ("2026-08", 4)


def test_schema_report_flags_missing_columns(spark):
    df = spark.createDataFrame([("x", 1)], "id string, delay_in_min int")
    report = {r.column_name: r for r in profile.schema_report(df).collect()}
    assert report["delay_in_min"].data_type == "int" and not report["id"].is_missing
    assert report["eva"].is_missing and report["eva"].data_type is None


def test_regroup_matrix_and_cancellation_methods(spark):
    cls = spark.createDataFrame(
        [("RB", "RB", False), ("RB", "RE", False), ("RB", "RE", False), ("RB", "RE", True)],
        "code_train_group string, train_group string, is_junk boolean")
    got = {(r.code_train_group, r.train_group): r.share_pct
           for r in analyses.regroup_matrix(cls).collect()}
    assert abs(got[("RB", "RE")] - 200 / 3) < 1e-9 and abs(got[("RB", "RB")] - 100 / 3) < 1e-9
    t = dt.datetime(2026, 1, 5, 8)
    events = spark.createDataFrame(
        [("RE", t, t, True, True, 0, True), ("RE", t, None, True, False, None, True),
         ("RE", t, t, False, False, 3, False), ("RE", None, t, False, True, None, True)],
        "train_group string, arrival_planned_time timestamp_ntz, "
        "departure_planned_time timestamp_ntz, arrival_is_canceled boolean, "
        "departure_is_canceled boolean, arrival_delay_min int, is_cancelled boolean")
    (r,) = analyses.cancellation_methods(events).collect()
    assert (r.either_pct, r.full_pct) == (75.0, 75.0)
    assert abs(r.arrivals_pct - 200 / 3) < 1e-9
