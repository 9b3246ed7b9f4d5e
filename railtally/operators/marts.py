"""Aggregate marts over the stop-event fact.

Each mart is one filtered aggregation: conditional counts (count_if) in a single hash
aggregate with partial aggregation before the shuffle, so a hot key (a hub station, a busy
month) is pre-combined on the map side and never collected into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtally import config
from railtally.functions import (
    hour_start,
    iso_weekday,
    month_start,
    pct,
    round_half_up,
    time_slot,
    week_start,
)

LIMIT = config.ON_TIME_LIMIT_MIN


def rail_events(fact: DataFrame, stations: DataFrame) -> DataFrame:
    """Fact rows that are rail service, not junk, with a service month, joined to the station
    map (rows without a map entry drop out)."""
    mapped = stations.select(F.col("eva").alias("station_key"), "station_name", "federal_state")
    return (fact.where(~F.col("is_junk") & F.col("is_rail_service")
                       & F.col("service_month").isNotNull())
            .join(mapped, "station_key"))


# Conditions on one rail event.
def planned_arrival() -> Column:
    return F.col("arrival_planned_time").isNotNull()


def counted_arrival() -> Column:
    """A planned arrival, not cancelled, with a known delay."""
    return (planned_arrival() & ~F.col("arrival_is_canceled")
            & F.col("arrival_delay_min").isNotNull())


def cancelled_arrival() -> Column:
    return planned_arrival() & F.col("arrival_is_canceled")


def delay() -> Column:
    return F.col("arrival_delay_min")


def _band_condition(lo: int, hi: int | None) -> Column:
    c = counted_arrival() & (delay() >= lo)
    return c & (delay() <= hi) if hi is not None else c


def delay_band(delay: Column) -> Column:
    """Band label of a counted arrival's delay."""
    expr = F.when(delay < LIMIT, F.lit("on_time"))
    for label, lo, hi in config.DELAY_BANDS:
        expr = expr.when(delay <= hi if hi is not None else delay >= lo, F.lit(label))
    return expr


def punctuality_measures(with_bands: bool) -> list[Column]:
    """Counts shared by the state and station marts."""
    measures = [
        F.count(F.lit(1)).alias("planned_stop_count"),
        F.count_if("is_cancelled").alias("cancelled_stop_count"),
        F.count_if(counted_arrival()).alias("arrival_count"),
        F.count_if(counted_arrival() & (delay() < LIMIT)).alias("on_time_arrival_count"),
    ]
    if with_bands:
        measures += [F.count_if(_band_condition(lo, hi)).alias(f"delay_{label}_count")
                     for label, lo, hi in config.DELAY_BANDS]
    measures += [
        F.count_if(cancelled_arrival()).alias("cancelled_arrival_count"),
        # Planned, uncancelled arrivals; a null delay counts as 0 minutes late.
        F.sum(F.when(planned_arrival() & ~F.col("arrival_is_canceled"),
                     F.greatest(delay(), F.lit(0)))).alias("_late_sum"),
        F.count_if(planned_arrival() & ~F.col("arrival_is_canceled")).alias("_late_n"),
    ]
    return measures


def _ratios(df: DataFrame) -> DataFrame:
    return (df.withColumn("punctuality_pct",
                          round_half_up(pct("on_time_arrival_count", "arrival_count"), 2))
            .withColumn("avg_arrival_delay_min",
                        round_half_up(F.try_divide(F.col("_late_sum").cast("double"),
                                                   F.col("_late_n")), 2))
            .withColumn("cancellation_pct",
                        round_half_up(pct("cancelled_arrival_count",
                                          F.col("arrival_count")
                                          + F.col("cancelled_arrival_count")), 2))
            .drop("_late_sum", "_late_n"))


def state_month_type(events: DataFrame) -> DataFrame:
    """Punctuality, delay bands and cancellations per state, month and train group."""
    return _ratios(events.groupBy("federal_state", "service_month", "train_group")
                   .agg(*punctuality_measures(with_bands=True)))


def station_month_type(events: DataFrame) -> DataFrame:
    """Punctuality and cancellations per station code, month and train group."""
    return _ratios(events.groupBy("station_key", "station_name", "federal_state",
                                  "service_month", "train_group")
                   .agg(*punctuality_measures(with_bands=False)))


def delay_bands(events: DataFrame) -> DataFrame:
    """Each counted arrival with its delay band."""
    return (events.where(counted_arrival())
            .select("stop_event_id", "arrival_delay_min",
                    delay_band(delay()).alias("delay_band")))


def state_hour_weekday(events: DataFrame) -> DataFrame:
    """Counted and on-time arrivals per state, month, group, ISO weekday and hour."""
    return (events.groupBy("federal_state", "service_month", "train_group",
                           iso_weekday("service_time").alias("iso_weekday"),
                           F.col("hour_key").alias("service_hour"))
            .agg(F.count_if(counted_arrival()).alias("arrival_count"),
                 F.count_if(counted_arrival() & (delay() < LIMIT)).alias("on_time_arrival_count"))
            .where(F.col("arrival_count") > 0))


def fact_window(fact: DataFrame) -> Column:
    """struct(first_day, last_day) of the fact's service months, as literals (two dates from
    one small aggregate)."""
    lo, hi = fact.agg(F.min("service_month"), F.last_day(F.max("service_month"))).first()
    return F.struct(F.lit(lo).cast("date").alias("first_day"),
                    F.lit(hi).cast("date").alias("last_day"))


def area_weekly(events: DataFrame, fact: DataFrame, area: str = config.DEFAULT_AREA) -> DataFrame:
    """Weekly punctuality and cancellations in one area per line, station and train group,
    split into weekday peak and off-peak; only weeks wholly inside the fact's months."""
    w = fact_window(fact)
    week = week_start("service_time")
    rows = (events.where((F.col("federal_state") == area) & F.col("service_time").isNotNull())
            .withColumn("service_week", week)
            .where((F.col("service_week") >= w.getField("first_day"))
                   & (F.date_add("service_week", 6) <= w.getField("last_day")))
            .withColumn("time_slot", time_slot("service_time")))
    is_line = (((F.col("train_group") == "S") & (F.col("line_number") != "S0"))
               | F.col("line_number").rlike("^R[EB][0-9]+$"))
    no_station = F.lit(None).cast("string")
    items = F.array_compact(F.array(
        F.struct(F.lit("station").alias("item_kind"), F.col("station_name").alias("item_key"),
                 F.col("station_key").alias("s_key"), F.col("station_name").alias("s_name")),
        F.struct(F.lit("train_type").alias("item_kind"), F.col("train_group").alias("item_key"),
                 F.col("station_key").alias("s_key"), F.col("station_name").alias("s_name")),
        F.when(F.coalesce(is_line, F.lit(False)),
               F.struct(F.lit("line").alias("item_kind"),
                        F.col("line_number").alias("item_key"),
                        no_station.alias("s_key"), no_station.alias("s_name"))),
    ))
    stacked = rows.select("*", F.explode(items).alias("item"))
    late = F.when(counted_arrival(), F.greatest(delay(), F.lit(0)))
    agg = (stacked.groupBy(F.col("item.item_kind").alias("item_kind"),
                           F.col("item.item_key").alias("item_key"),
                           F.col("item.s_key").alias("station_key"),
                           F.col("item.s_name").alias("station_name"),
                           "service_week", "time_slot", "train_group")
           .agg(F.count(F.lit(1)).alias("stop_count"),
                F.count_if(counted_arrival()).alias("arrival_count"),
                F.count_if(counted_arrival() & (delay() < LIMIT)).alias("on_time_arrival_count"),
                F.count_if(cancelled_arrival()).alias("cancelled_arrival_count"),
                F.coalesce(F.sum(late), F.lit(0)).cast("bigint").alias("delay_total_min")))
    return agg.select(
        "item_kind", "item_key", "station_key", "station_name", "service_week", "time_slot",
        "train_group", "stop_count", "arrival_count", "on_time_arrival_count",
        "cancelled_arrival_count", F.col("arrival_count").alias("delay_count"),
        "delay_total_min",
        round_half_up(pct("on_time_arrival_count", "arrival_count"), 2).alias("punctuality_pct"),
        round_half_up(F.try_divide(F.col("delay_total_min").cast("double"),
                                   F.col("arrival_count")), 2).alias("avg_arrival_delay_min"),
    )


def _fact_rail_rows(fact: DataFrame) -> DataFrame:
    return fact.where(~F.col("is_junk") & F.col("is_rail_service")
                      & F.col("service_time").isNotNull())


def time_slot_counts(fact: DataFrame) -> DataFrame:
    """Stops per month in weekday peak hours versus off-peak."""
    return (_fact_rail_rows(fact)
            .groupBy("service_month", time_slot("service_time").alias("time_slot"))
            .agg(F.count(F.lit(1)).alias("stop_count")))


def hourly_coverage(fact: DataFrame) -> DataFrame:
    """Per hour and train group: planned stops and how many carry a delay or a change time."""
    changed = F.col("arrival_change_time").isNotNull() | F.col("departure_change_time").isNotNull()
    return (_fact_rail_rows(fact)
            .groupBy(hour_start("service_time").alias("service_hour"), "train_group")
            .agg(F.count(F.lit(1)).alias("planned_stop_count"),
                 F.count("delay_in_min").alias("delay_count"),
                 F.count_if(changed).alias("change_time_count"))
            .withColumn("delay_coverage_pct",
                        round_half_up(pct("delay_count", "planned_stop_count"), 2))
            .withColumn("change_time_coverage_pct",
                        round_half_up(pct("change_time_count", "planned_stop_count"), 2)))


def hourly_volume(fact: DataFrame) -> DataFrame:
    """Rail stops per hour with data (hours without stops are absent)."""
    return (_fact_rail_rows(fact)
            .groupBy(hour_start("service_time").alias("service_hour"))
            .agg(F.count(F.lit(1)).alias("stop_count")))


def month_coverage(fact: DataFrame, factor: float = config.LOW_DATA_FACTOR) -> DataFrame:
    """Per month: hours with data, hours far below their typical volume (the median of the same
    month, weekday and hour) and overall volume completeness."""
    hourly = hourly_volume(fact).withColumn("service_month", month_start("service_hour"))
    slot = Window.partitionBy("service_month", iso_weekday("service_hour"),
                              F.hour("service_hour"))
    typed = hourly.withColumn("typical", F.median("stop_count").over(slot))
    return (typed.groupBy("service_month")
            .agg(F.count(F.lit(1)).alias("hour_count"),
                 F.count_if(F.col("stop_count") < F.lit(factor) * F.col("typical"))
                 .alias("low_data_hours"),
                 F.sum(F.least(F.col("stop_count").cast("double"), "typical")).alias("_kept"),
                 F.sum("typical").alias("_typical"))
            .select("service_month", "hour_count", "low_data_hours",
                    round_half_up(pct("_kept", "_typical"), 1).alias("volume_completeness_pct")))
