"""Readers and source months on files and rows the tests build."""

import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from railtally.plans import jobs
from railtally.sources import months, stations, tables
from railtally.sources.tables import STOP_COLUMNS


def _arrow_type(spark_type, nanos):
    name = spark_type.simpleString()
    if name == "timestamp_ntz":
        return pa.timestamp("ns" if nanos else "us")
    return {"string": pa.string(), "int": pa.int32(), "boolean": pa.bool_()}[name]


def write_month(folder, name, rows, nanos):
    """A monthly file as the publisher writes it: no file-name column, optional ns timestamps."""
    schema = pa.schema([(n, _arrow_type(t, nanos)) for n, t in STOP_COLUMNS])
    cols = {n: [r.get(n) for r in rows] for n, _ in STOP_COLUMNS}
    pq.write_table(pa.table(cols, schema=schema), os.path.join(folder, name))


def stop(i, planned):
    return {"id": f"s{i}", "eva": "08000001", "train_type": "RE", "train_number": "1",
            "delay_in_min": 0, "time": planned, "arrival_planned_time": planned,
            "arrival_change_time": planned + dt.timedelta(minutes=3, seconds=59),
            "train_line_ride_id": "r", "train_line_station_num": i}


@pytest.mark.parametrize("nanos", [False, True])
def test_monthly_files_with_micro_or_nano_timestamps(spark, nanos):
    folder = tempfile.mkdtemp(prefix="monthly-")
    t = dt.datetime(2026, 3, 29, 1, 59, 30)
    write_month(folder, "data-2026-03.parquet", [stop(1, t)], nanos)
    write_month(folder, "data-2026-04.parquet", [stop(2, t + dt.timedelta(days=3))], nanos)
    df = tables.read_stop_history(spark, folder)
    got = sorted(df.select("id", "arrival_planned_time", "arrival_change_time",
                           "source_file").collect())
    assert [r.source_file for r in got] == ["data-2026-03.parquet", "data-2026-04.parquet"]
    assert got[0].arrival_planned_time == t
    assert got[0].arrival_change_time == t + dt.timedelta(minutes=3, seconds=59)
    assert dict(df.dtypes)["arrival_planned_time"] == "timestamp_ntz"


def test_schema_report_shows_the_columns_as_stored(spark):
    folder = tempfile.mkdtemp(prefix="schema-")
    columns = [n for n, _ in STOP_COLUMNS if n != "delay_in_min"]
    pq.write_table(pa.table({**{n: ["x"] for n in columns}, "platform": [7]}),
                   os.path.join(folder, "stop_history.parquet"))
    got = {r.column_name: (r.data_type, r.is_missing)
           for r in jobs.schema_report(spark, folder).collect()}
    assert got["delay_in_min"] == (None, True)
    assert got["platform"] == ("bigint", False) and got["time"] == ("string", False)
    assert len(got) == len(STOP_COLUMNS) + 1


def test_directory_page_as_json(spark):
    folder = tempfile.mkdtemp(prefix="pages-")
    with open(os.path.join(folder, "page.json"), "w") as f:
        json.dump({"total": 1, "offset": 0, "limit": 100, "result": [{
            "name": "Alpha", "number": 1, "ifopt": "de:1", "category": 2, "federalState": "Nord",
            "evaNumbers": [{"isMain": True, "number": 8000001, "geographicCoordinates": {
                "coordinates": [9.9, 53.5], "type": "Point"}}]}]}, f, indent=1)
    pages = tables.read_station_pages_json(spark, folder)
    (code,) = stations.station_eva_map(pages).collect()
    assert (code.eva, code.station_name, code.federal_state) == ("8000001", "Alpha", "Nord")


def test_month_helpers(spark):
    rows = [("data-2026-01.parquet",), ("data-2026-03.parquet",), ("junk.parquet",)]
    stops = spark.createDataFrame(rows, "source_file string")
    assert sorted(r.month for r in months.months_to_process(stops, ["2026-01"]).collect()) == ["2026-03"]
    spine = [r.month for r in months.month_spine(stops).orderBy("month").collect()]
    assert spine == [dt.date(2026, 1, 1), dt.date(2026, 2, 1), dt.date(2026, 3, 1)]
    assert months.month_spine(stops, "2026-02", "2026-02").count() == 1
    with pytest.raises(Exception):
        months.month_spine(stops, "2026-03", "2026-01").collect()
    (s,) = months.source_staleness(stops, today=dt.date(2026, 5, 10)).collect()
    assert s.newest_month == "2026-03" and s.month_end == dt.date(2026, 3, 31) and s.is_stale is False
    assert months.source_staleness(stops, today=dt.date(2026, 5, 11)).first().is_stale is True


def test_station_map_csv_keeps_codes_as_text(spark):
    folder = tempfile.mkdtemp(prefix="stations-")
    with open(os.path.join(folder, "stations.csv"), "w") as f:
        f.write("eva,station_name,federal_state,longitude,latitude,category,mapping_source\n"
                "08000001,Alpha,Nord,9.9,53.5,2,StaDa\n8000002,Beta,Sued,,,x,manual: test\n")
    from railtally.operators.dims import dim_station
    df = dim_station(tables.read_station_map_csv(spark, folder))
    got = {r.station_key: r for r in df.collect()}
    assert set(got) == {"08000001", "8000002"}
    assert got["08000001"].longitude == 9.9 and got["08000001"].category == 2
    assert got["8000002"].latitude is None and got["8000002"].category is None
