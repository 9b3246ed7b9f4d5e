"""Streaming jobs: one function per stream, each taking (spark, data_dir).

Each reads its table in `data_dir` as a stream of files, processes all that are there, and returns
the result as kept by the stream. Output and checkpoint go to a new folder of the work folder; to
continue a stream as files arrive, use the classes in `intake` and `feed` with lasting folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railtally.plans.model import TimetableModel
from railtally.session import run_folder
from railtally.streaming.common import table_pattern
from railtally.streaming.feed import CallLogStream, SettledDelayStream
from railtally.streaming.hubs import HubPunctualityStream
from railtally.streaming.intake import (
    STATE_MONTH_TYPE_COLUMNS,
    GapSessionStream,
    HourlyVolumeStream,
    MonthIntake,
)


def incremental_month_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """State, month and type mart kept current by the intake of stop files."""
    m = TimetableModel(spark, data_dir)
    run = run_folder(spark, "intake")
    job = MonthIntake(spark, table_pattern(m.path("stop_history")), f"{run}/out",
                      m.train_type_map, m.station_map)
    job.run(f"{run}/checkpoint")
    return job.mart("agg_state_month_type", STATE_MONTH_TYPE_COLUMNS)


def hourly_volume_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rail stops per service hour."""
    m = TimetableModel(spark, data_dir)
    run = run_folder(spark, "hourly-volume")
    job = HourlyVolumeStream(spark, table_pattern(m.path("stop_history")), f"{run}/out",
                             type_map=m.train_type_map)
    job.run(f"{run}/checkpoint")
    return job.result()


def gap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of each ride, separated by more than six hours without a planned stop."""
    m = TimetableModel(spark, data_dir)
    run = run_folder(spark, "gap-sessions")
    job = GapSessionStream(spark, table_pattern(m.path("stop_history")), f"{run}/out")
    job.run(f"{run}/checkpoint")
    return job.result()


def feed_settled_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay of each stop from the first snapshot after its expected arrival."""
    m = TimetableModel(spark, data_dir)
    run = run_folder(spark, "settled")
    job = SettledDelayStream(spark, table_pattern(m.path("feed_snapshots")), f"{run}/out")
    job.run(f"{run}/checkpoint")
    return job.result()


def live_hub_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Punctuality per hub, day and train group, kept current as snapshots arrive."""
    m = TimetableModel(spark, data_dir)
    run = run_folder(spark, "hubs")
    job = HubPunctualityStream(spark, table_pattern(m.path("feed_snapshots")), f"{run}/out", m.train_type_map)
    job.run(f"{run}/checkpoint")
    return job.result()


def feed_call_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls made, answered, not found, failed and stored per collector run."""
    m = TimetableModel(spark, data_dir)
    run = run_folder(spark, "calls")
    job = CallLogStream(spark, table_pattern(m.path("call_log")), f"{run}/out", format="parquet")
    job.run(f"{run}/checkpoint")
    return job.result()
