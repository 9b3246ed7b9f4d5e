"""Physical plans: everything stays JVM-side, dimensions are broadcast, trips never shuffle on
a bare (month, ride) key, and scans read only the columns a job needs."""

import inspect
import re

import pytest

from railtally.plans import jobs

# Jobs that write tables or run streams are planned elsewhere; the rest are lazily planned here.
WRITING = {"monthly_mart_build", "trip_delay_build", "dq_report", "check_summary",
           "dq_columns", "publish_release"}
PLANNED = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                 if f.__module__ == jobs.__name__ and not n.startswith("_") and n not in WRITING)
PYTHON_OPERATORS = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                    "MapInPandas", "PythonMapInArrow")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_in_plan(spark, small, name):
    plan = physical_plan(getattr(jobs, name)(spark, small))
    assert not any(op in plan for op in PYTHON_OPERATORS)


def test_dimensions_are_broadcast(spark, small):
    plan = physical_plan(jobs.agg_state_month_type(spark, small))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_trip_rows_never_shuffle_on_month_and_ride_alone(spark, small):
    from railtally.operators import trips
    from railtally.plans.model import TimetableModel

    plan = physical_plan(trips.trip_stops(TimetableModel(spark, small).fact))
    lines = plan.splitlines()
    keys = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert any("_bucket" in k for k in keys) and any("trip_seq" in k for k in keys)
    for i, line in enumerate(lines):
        key = re.search(r"Exchange hashpartitioning\(([^)]*)\)", line)
        if key and re.fullmatch(r"service_month#\d+, ride_id#\d+, \d+", key.group(1)):
            # Only the per-bucket summary (one row per ride and hour) may be keyed by ride.
            below = " ".join(lines[i + 1:i + 4])
            assert "_inner_breaks" in below or "Aggregate" in below, below


def test_scan_reads_only_needed_columns(spark, small):
    plan = physical_plan(jobs.junk_counts(spark, small))
    (schema,) = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert sorted(c.split(":")[0] for c in schema.split(",")) == [
        "delay_in_min", "train_number", "train_type"]
