"""Hub punctuality as a stream and settlement lags, against plain Python on made-up snapshots."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from railtally.sources.tables import SNAPSHOT_SCHEMA
from railtally.streaming import hubs
from railtally.streaming.common import write_partitions

NOON = dt.datetime(2026, 10, 5, 12)
TYPES = {"ICE": "ICE", "S": "S", "BUS": "Bus"}


def made_up_readings():
    """Readings of 150 stops: forecasts, settled times, late changes, some planned anew for the next day."""
    rng, rows = random.Random(31), []
    for i in range(150):
        planned = NOON + dt.timedelta(minutes=rng.randrange(3 * 24 * 60))
        kind, line = rng.choice([("ICE", None), ("S", " S1 "), ("BUS", None), ("XX", "RE7"), (" ", None), ("S", "RB3")])
        number = rng.choice(["5", "5", "5", ""])
        for n in range(rng.randint(1, 5)):
            fetched = planned + dt.timedelta(minutes=rng.randrange(-60, 200), seconds=rng.randrange(60))
            plan = planned + dt.timedelta(hours=18) if i % 10 == 0 and n == 0 else planned
            changed = rng.choice([None, plan, plan + dt.timedelta(minutes=rng.randrange(-3, 30))])
            for copy in range(rng.choice([1, 1, 1, 2])):
                rows.append(dict.fromkeys(SNAPSHOT_SCHEMA.names) | {
                    "fetched_at": fetched, "stored_at": fetched + dt.timedelta(minutes=rng.choice([1, 2, 900]) if not copy else 1),
                    "snapshot_file": f"f{fetched:%d%H%M%S}-{copy}", "eva": f"80{i % 3}", "station_name": "x", "stop_key": f"k{i}",
                    "train_type": kind, "train_number": number, "line_number": line, "planned_arrival": plan if i % 17 else None,
                    "changed_arrival": changed if i % 17 else None, "arrival_cancelled": rng.choice([None, False, False, True])})
    return rows


@pytest.fixture(scope="module")
def readings():
    return made_up_readings()


def settled(readings):
    first = {}
    for r in readings:
        expected = r["changed_arrival"] or r["planned_arrival"]
        if r["planned_arrival"] and r["fetched_at"] > expected:
            order = (r["fetched_at"], r["snapshot_file"])
            if r["stop_key"] not in first or order < first[r["stop_key"]][0]:
                first[r["stop_key"]] = (order, r)
    return [r for _, r in first.values()]


def expected_table(readings):
    cells = defaultdict(list)
    for r in settled(readings):
        kind, line = r["train_type"].strip(), (r["line_number"] or "").strip()
        group = TYPES.get(kind, "Other")
        if group == "S" and line.startswith("RB"):
            group = "RB"
        if kind and r["train_number"] and group != "Bus":
            delay = r["changed_arrival"] and (r["changed_arrival"] - r["planned_arrival"]) // dt.timedelta(minutes=1)
            cells[r["eva"], r["planned_arrival"].date(), group].append((delay, bool(r["arrival_cancelled"])))
    table = {}
    for key, stops in cells.items():
        delays, lost = [d for d, c in stops if not c and d is not None], sum(c for _, c in stops)
        on_time = sum(d < 6 for d in delays)
        table[key] = (len(delays), on_time, lost, pytest.approx(100 * on_time / len(delays)) if delays else None,
                      pytest.approx(100 * lost / (lost + len(delays))) if lost + len(delays) else None,
                      pytest.approx(sum(max(d, 0) for d in delays) / len(delays)) if delays else None)
    return table


@pytest.mark.parametrize("seed", [1, 2])
def test_table_is_current_after_every_stop_and_restart(spark, tmp_path, readings, seed):
    """Files arrive in any order, in two runs of one stream; the first part of them alone is right too."""
    rows = random.Random(seed).sample(readings, len(readings))
    types = spark.createDataFrame(list(TYPES.items()), "train_type string, train_group string")
    landing, parts = f"{tmp_path}/landing", [rows[:150], rows[150:300], rows[300:]]
    stream = hubs.HubPunctualityStream(spark, landing, f"{tmp_path}/out", types)
    seen = []
    for part in parts:
        spark.createDataFrame([tuple(r.values()) for r in part], SNAPSHOT_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        seen += part
        if part is not parts[1]:  # the second and third file are taken in one run, batch by batch
            stream.run(f"{tmp_path}/checkpoint")
            assert {tuple(r)[:3]: tuple(r)[3:] for r in stream.result().collect()} == expected_table(seen)
    stream.process(spark.read.schema(SNAPSHOT_SCHEMA).parquet(landing), 2)  # a batch repeated after a failure
    assert {tuple(r)[:3]: tuple(r)[3:] for r in stream.result().collect()} == expected_table(seen)


def test_a_run_writes_the_table_once_for_any_number_of_files(spark, tmp_path, readings, monkeypatch):
    types, written = spark.createDataFrame(list(TYPES.items()), "train_type string, train_group string"), []
    for part in (readings[::2], readings[1::2]):
        spark.createDataFrame([tuple(r.values()) for r in part], SNAPSHOT_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/landing")

    def write(df, path, *partition_by):
        written.append(path)
        write_partitions(df, path, *partition_by)
    monkeypatch.setattr(hubs, "write_partitions", write)
    stream = hubs.HubPunctualityStream(spark, f"{tmp_path}/landing", f"{tmp_path}/out", types, files_per_batch=1)
    stream.run(f"{tmp_path}/checkpoint")
    assert written == [f"{tmp_path}/out/table"]
    assert {tuple(r)[:3]: tuple(r)[3:] for r in stream.result().collect()} == expected_table(readings)


def test_settlement_lag(spark, readings):
    plans = defaultdict(set)
    for r in readings:
        plans[r["stop_key"]].add(r["planned_arrival"])
    groups = defaultdict(list)
    for r in settled(readings):
        expected = r["changed_arrival"] or r["planned_arrival"]
        groups[r["eva"], expected.hour].append(
            [(r[t] - expected) / dt.timedelta(minutes=1) for t in ("fetched_at", "stored_at")]
            + [len(plans[r["stop_key"]] - {None}) > 1])
    frame = spark.createDataFrame([tuple(r.values()) for r in readings], SNAPSHOT_SCHEMA)
    found = hubs.settlement_lag(frame).collect()
    assert len(found) == len(groups) and any(len(g) == 1 for g in groups.values())

    def figures(lags):
        lags = sorted(lags)
        return [pytest.approx(lags[-(-len(lags) * share // 100) - 1]) for share in (50, 95, 100)]
    for row in found:
        group = groups[row.eva, row.arrival_hour]
        fetch, stored, replanned = zip(*group)
        assert list(row)[2:] == [len(group), *figures(fetch), *figures(stored), sum(replanned)]
