"""Streaming jobs over files written by the test: out of order, repeated, restarted."""

import datetime as dt
import glob
import os
import tempfile

import pytest
from railtally.streaming.common import table_pattern, write_partitions
from railtally.sources.tables import STOP_SCHEMA_WITH_FILE

TYPES = [("ICE", "ICE"), ("RE", "RE"), ("S", "S")]
STATIONS = "eva string, station_name string, federal_state string"


def stop_rows():
    """Made-up stop records in three monthly files; February's last ride runs into March."""
    rows = []
    for m, start in (("2026-01", dt.datetime(2026, 1, 10, 7)), ("2026-02", dt.datetime(2026, 2, 28, 22)),
                     ("2026-03", dt.datetime(2026, 3, 5, 6))):
        for ride in range(3):
            t = start + dt.timedelta(hours=ride)
            for n in range(1, 5):
                a = t + dt.timedelta(minutes=40 * n) if n > 1 else None
                d = t + dt.timedelta(minutes=40 * n + 2) if n < 4 else None
                rows.append((f"{m}-{ride}-{n}", "S", None, f"80000{n}", "1", "RE5", None, 7 * n,
                             (d or a), False, False, ["ICE", "RE", " "][ride % 3], None, False, None,
                             f"ride{ride}", n, a, a and a + dt.timedelta(minutes=7 * n), d,
                             d and d + dt.timedelta(minutes=3 * n), f"data-{m}.parquet"))
    return rows


def land(spark, rows, folder, order, start=0, part=slice(None)):
    """Write one file per month into the landing folder, in the given order; `part` picks some of
    the month's rows."""
    os.makedirs(f"{folder}/landing", exist_ok=True)
    for i, month in enumerate(order, start):
        part_rows = [r for r in rows if r[-1] == f"data-{month}.parquet"][part]
        scratch = f"{folder}/scratch/{i:03d}"
        spark.createDataFrame(part_rows, STOP_SCHEMA_WITH_FILE).coalesce(1).write.parquet(scratch)
        (written,) = glob.glob(f"{scratch}/part-*.parquet")
        os.replace(written, f"{folder}/landing/{i:03d}-data-{month}.parquet")


def failing_write(table):
    """A write that stops the job when it comes to `table`."""
    def write(df, path, *partition_by):
        if path.endswith(f"/{table}"):
            raise OSError("no connection to the storage")
        write_partitions(df, path, *partition_by)
    return write


def test_table_pattern_matches_a_single_file():
    assert table_pattern("s3://bucket/data/stops.parquet/") == "s3://bucket/data/{stops.parquet}"
