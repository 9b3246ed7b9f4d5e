"""Connections from regional to long-distance trains, and how often passengers miss them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railtally import config
from railtally.functions import pct

STATION = ("station_name", "federal_state")


def connections(events: DataFrame, min_minutes: int = 5, max_minutes: int = 60) -> DataFrame:
    """Each feeder arrival with the next long-distance departure at its station.

    `events` are rail events (see marts.rail_events). The next departure is the one planned first,
    `min_minutes` to `max_minutes` after the planned arrival; of several at one time, the smallest
    identifier. Feeders without one are left out.

    Nothing is paired: arrivals and departures of a station are put in order, and every arrival takes
    the departure that follows it. Time is cut into slots as wide as the search, so that the busiest
    station is spread over as many groups as the data have hours; a departure also stands in the slot
    before its own, where arrivals at the end of that slot look for it.
    """
    named = events.where(F.col("station_name").isNotNull())
    earliest = F.col("arrival_planned_time") + F.make_dt_interval(mins=F.lit(min_minutes))
    width = max(1, max_minutes - min_minutes) * 60

    def slot(time):
        seconds = F.timestamp_diff("SECOND", F.lit("2000-01-01").cast("timestamp_ntz"), time)
        return F.floor(seconds / width)

    feeders = named.where(F.col("train_group").isin("RE", "RB", "S") & F.col("arrival_planned_time").isNotNull()).select(
        *STATION, slot(earliest).alias("slot"), earliest.alias("time"), "stop_event_id",
        F.struct("arrival_planned_time", F.coalesce("arrival_change_time", "arrival_planned_time").alias("arrives"),
                 F.col("arrival_is_canceled").alias("cancelled")).alias("feeder"),
        F.lit(None).cast("struct<planned:timestamp_ntz,leaves:timestamp_ntz,cancelled:boolean>").alias("onward"))
    planned = F.col("departure_planned_time")
    onward = named.where(F.col("train_group").isin(*config.LONG_DISTANCE_GROUPS) & planned.isNotNull()).select(
        *STATION, F.explode(F.array(slot(planned), slot(planned) - 1)).alias("slot"), planned.alias("time"), "stop_event_id",
        F.lit(None).cast(feeders.schema["feeder"].dataType).alias("feeder"),
        F.struct(planned.alias("planned"), F.coalesce("departure_change_time", planned).alias("leaves"),
                 F.col("departure_is_canceled").alias("cancelled")).alias("onward"))
    # From the latest on, the last departure seen is the next one; at equal times departures come first.
    backwards = Window.partitionBy(*STATION, "slot").orderBy(
        F.desc("time"), F.col("feeder").isNotNull(), F.desc("stop_event_id")).rowsBetween(Window.unboundedPreceding, 0)
    following = feeders.unionByName(onward).withColumn("onward", F.last("onward", ignorenulls=True).over(backwards))
    latest = F.col("feeder.arrival_planned_time") + F.make_dt_interval(mins=F.lit(max_minutes))
    changing = F.make_dt_interval(mins=F.lit(min_minutes))
    return following.where(F.col("feeder").isNotNull() & (F.col("onward.planned") <= latest)).select(
        *STATION, "stop_event_id", F.col("onward.planned").alias("onward_planned_time"),
        (F.col("feeder.cancelled") | F.col("onward.cancelled")).alias("is_cancelled"),
        (F.col("onward.leaves") < F.col("feeder.arrives") + changing).alias("is_too_short"))


def connection_reliability(events: DataFrame, min_minutes: int = 5, max_minutes: int = 60) -> DataFrame:
    """Per station: connections, cancelled ones (either train), missed ones (too little time left
    between the actual times) and the share that was kept."""
    cancelled, missed = F.col("is_cancelled"), ~F.col("is_cancelled") & F.col("is_too_short")
    return (connections(events, min_minutes, max_minutes).groupBy(*STATION)
            .agg(F.count("*").alias("connection_count"), F.count_if(cancelled).alias("cancelled_count"),
                 F.count_if(missed).alias("missed_count"), F.count_if(~cancelled & ~missed).alias("kept_count"))
            .withColumn("kept_pct", pct("kept_count", "connection_count")))
