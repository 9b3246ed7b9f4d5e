"""Made-up raw stop records and what they come to, one record after the other in plain Python."""

from __future__ import annotations

import datetime as dt
import random
import re

from railtally.sources.tables import STOP_SCHEMA_WITH_FILE

STATIONS = {"8000001": ("Ahausen", "Nord"), "8000002": ("Ahausen", "Nord"), "8000003": ("Beckum", "Nord"),
            "8000004": ("Celle", "Sued"), "8000005": (None, "Sued")}
GROUPS = {"ICE": "ICE", "IC": "IC/EC", "S": "S", "ABR": "RB", "RE": "RE", "BUS": "Bus"}


def made_up_stops(n, seed=1, start=dt.datetime(2026, 1, 3), days=80):
    """Records over three months with the faults that real ones have."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        planned = start + dt.timedelta(minutes=rng.randrange(days * 24 * 60))
        stay = dt.timedelta(minutes=rng.randint(0, 4))
        row = dict.fromkeys(f.name for f in STOP_SCHEMA_WITH_FILE.fields)
        row.update(
            id=f"id{i:05}", eva=rng.choice(["8000001", "08000001", "8000002", "8000003", "8000004", "8000005", "8000099"]),
            train_number=rng.choice(["7", "8", "9", " "]), train_type=rng.choice([*GROUPS, *GROUPS, "XX", " ", None]),
            line_number=rng.choice(["S1", "S0", " 3 ", "RE7", "RB45", "SEV", None, "12"]),
            delay_in_min=rng.choice([0, 0, 5, 9, None]), time=planned, train_line_ride_id=f"r{rng.randrange(40)}",
            train_line_station_num=rng.randint(1, 9), arrival_is_canceled=rng.choice([None, False, False, True]),
            departure_is_canceled=rng.choice([None, False, False, False, True]),
            source_file=f"data-{(planned + dt.timedelta(days=rng.choice([0, 0, 0, 20, 40]))):%Y-%m}.parquet")
        if rng.random() < 0.9:
            row["arrival_planned_time"] = planned
        if rng.random() < 0.9:
            row["departure_planned_time"] = planned + stay
        for kind in ("arrival", "departure"):
            if row[f"{kind}_planned_time"] and rng.random() < 0.9:
                row[f"{kind}_change_time"] = row[f"{kind}_planned_time"] + dt.timedelta(
                    seconds=rng.choice([0, 50, 200, 359, 360, 900, 960, 1900, 5000, -130]))
        rows.append(row)
    return rows


def frame(spark, rows):
    return spark.createDataFrame([tuple(r.values()) for r in rows], STOP_SCHEMA_WITH_FILE)


def station_map(spark):
    return spark.createDataFrame([(k, *v) for k, v in STATIONS.items()], "eva string, station_name string, federal_state string")


def type_map(spark):
    return spark.createDataFrame(list(GROUPS.items()), "train_type string, train_group string")


def month(day):
    return dt.date(day.year, day.month, 1) if day else None


def minutes(planned, actual):
    """Minutes by the clock's minute hand, whatever the seconds."""
    if planned is None or actual is None:
        return None
    return (actual.replace(second=0) - planned.replace(second=0)) // dt.timedelta(minutes=1)


def classified(rows):
    """Type, line, group and flags of every record."""
    found = []
    for row in rows:
        kind, number, line = ((row[c] or "").strip(" ") or None for c in ("train_type", "train_number", "line_number"))
        code_group = GROUPS.get(kind, "Other")
        by_line = (re.match("(RE|RB|S)[0-9]", line or "") or [None, None])[1]
        moved = by_line is not None and code_group in ("IC/EC", "RE", "RB", "S")
        group = by_line if moved else code_group
        eva = row["eva"]
        planned = row["arrival_planned_time"] or row["departure_planned_time"]
        file_month = dt.datetime.strptime(row["source_file"], "data-%Y-%m.parquet").date()
        found.append(row | {
            "eva": eva[1:] if len(eva) == 8 and eva.startswith("08") else eva, "type": kind, "code_group": code_group,
            "by_line": by_line, "moved": moved, "group": group, "planned": planned, "file_month": file_month,
            "line": group + line if group in ("S", "RE", "RB") and (line or "").isdigit() else line,
            "junk": kind is None or number is None or row["delay_in_min"] is None, "rail": group != "Bus",
            "arr_cancel": bool(row["arrival_is_canceled"]), "dep_cancel": bool(row["departure_is_canceled"]),
            "arr_delay": minutes(row["arrival_planned_time"], row["arrival_change_time"]),
            "dep_delay": minutes(row["departure_planned_time"], row["departure_change_time"])})
    return found


def fact(rows):
    """Records inside the months that have a stop file, or without a planned time."""
    known = classified(rows)
    low, high = min(r["file_month"] for r in known), max(r["file_month"] for r in known)
    return [r for r in known if r["planned"] is None or low <= month(r["planned"]) <= high]


def rail_events(rows):
    """Usable rail records with a planned time at a known station, with its name and state."""
    return [r | dict(zip(("station", "state"), STATIONS[r["eva"]])) for r in fact(rows)
            if not r["junk"] and r["rail"] and r["planned"] and r["eva"] in STATIONS]


def arrives(r):
    """Whether the record counts as an arrival."""
    return r["arrival_planned_time"] is not None and not r["arr_cancel"] and r["arr_delay"] is not None


def loses_arrival(r):
    return r["arrival_planned_time"] is not None and r["arr_cancel"]
