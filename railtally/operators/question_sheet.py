"""Answers to the questions asked again and again, for every state and train group at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtally.functions import pct

GROUP = ["federal_state", "train_group"]


def _first_by(count: Column, value: str) -> Column:
    """The value with the largest count above zero; ties go to the smallest value."""
    return F.min(F.when((count > 0) & F.col(value).isNotNull(), F.struct((-count).alias("rank"), value))).getField(value)


def state_question_sheet(monthly: DataFrame, hourly: DataFrame, stations: DataFrame, gains: DataFrame,
                         top: int = 5, min_arrivals: int = 100) -> DataFrame:
    """One row per state and train group, from the marts by month, by hour, by station and of delay gains.

    The `top` stations by cancelled arrivals are those with at least `min_arrivals` arrivals. Stations
    are ranked before they are gathered, so a list never holds more than `top` names.
    """
    cancelled = F.col("cancelled_arrival_count")
    months = monthly.groupBy(*GROUP).agg(
        F.sum("planned_stop_count").alias("planned_stops"), F.sum("delay_over_60_count").alias("over_60"),
        F.sum("arrival_count").alias("arrivals"), F.sum(cancelled).alias("cancelled"),
        _first_by(cancelled, "service_month").alias("most_cancelled_month"))
    hours = (hourly.groupBy(*GROUP, "service_hour").agg(F.sum("arrival_count").alias("n"))
             .groupBy(*GROUP).agg(_first_by(F.col("n"), "service_hour").alias("busiest_hour")))
    most_first = Window.partitionBy(*GROUP).orderBy(F.desc("cancelled"), "station_name")
    lists = (stations.where(F.col("station_name").isNotNull()).groupBy(*GROUP, "station_name")
             .agg(F.sum("arrival_count").alias("arrivals"), F.sum(cancelled).alias("cancelled"))
             .where(F.col("arrivals") >= min_arrivals)
             .withColumn("place", F.row_number().over(most_first)).where(F.col("place") <= top)
             .groupBy(*GROUP).agg(F.sort_array(F.collect_list(F.struct("place", "station_name"))).alias("best"))
             .select(*GROUP, F.col("best.station_name").alias("most_cancelled_stations")))
    added = F.col("running_added_min") + F.col("dwell_added_min")
    delays = (gains.where(F.col("station_name").isNotNull()).groupBy(*GROUP, "station_name").agg(F.sum(added).alias("added"))
              .groupBy(*GROUP).agg(F.min(F.struct((-F.col("added")).alias("rank"), "station_name")).alias("worst"))
              .select(*GROUP, F.col("worst.station_name").alias("most_delay_station")))
    return (months.join(hours, GROUP, "left").join(lists, GROUP, "left").join(delays, GROUP, "left").select(
        *GROUP, "planned_stops", pct("over_60", "arrivals").alias("over_60_pct"),
        pct("over_60", F.col("arrivals") + F.col("cancelled")).alias("over_60_of_planned_pct"),
        "most_cancelled_month", "busiest_hour",
        F.coalesce("most_cancelled_stations", F.array().cast("array<string>")).alias("most_cancelled_stations"),
        "most_delay_station"))
