"""Analyses behind the published findings: spacing, regrouping, cancellation counting methods,
recovery, stability of the delay split, on-time share at trip ends, trip quality and the effect
of one month on a rate."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railtally import config
from railtally.functions import month_label, pct
from railtally.operators import reports
from railtally.operators.marts import cancelled_arrival, counted_arrival
from railtally.operators.trips import TRIP_KEYS


def stop_spacing(stops: DataFrame) -> DataFrame:
    """Median planned minutes between consecutive stops per raw type code and train group."""
    w = Window.partitionBy(*TRIP_KEYS).orderBy("stop_num", "stop_event_id")
    with_prev = stops.select(
        "raw_train_type", "train_group", "stop_num", "arrival_planned_time",
        F.lag("stop_num").over(w).alias("prev_stop"),
        F.lag("departure_planned_time").over(w).alias("prev_departure"))
    spaced = with_prev.where((F.col("prev_stop") == F.col("stop_num") - 1)
                             & F.col("prev_departure").isNotNull()
                             & F.col("arrival_planned_time").isNotNull())
    minutes = F.timestamp_diff("SECOND", F.col("prev_departure"),
                               F.col("arrival_planned_time")) / F.lit(60.0)
    return (spaced.groupBy("raw_train_type", "train_group")
            .agg(F.count(F.lit(1)).alias("legs"), F.median(minutes).alias("median_minutes")))


def regroup_matrix(classified: DataFrame) -> DataFrame:
    """Stops by seed group and final group with the share of each seed group."""
    counts = (classified.where(~F.col("is_junk"))
              .groupBy("code_train_group", "train_group")
              .agg(F.count(F.lit(1)).alias("stops")))
    total = F.sum("stops").over(Window.partitionBy("code_train_group"))
    return counts.select("code_train_group", "train_group", "stops",
                         pct("stops", total).alias("share_pct"))


def cancellation_methods(events: DataFrame, state: str | None = None) -> DataFrame:
    """Cancellation rate per group counted three ways."""
    rows = events if state is None else events.where(F.col("federal_state") == state)
    arr_planned = F.col("arrival_planned_time").isNotNull()
    dep_planned = F.col("departure_planned_time").isNotNull()
    fully = ((F.col("arrival_is_canceled") | ~arr_planned)
             & (F.col("departure_is_canceled") | ~dep_planned)
             & (arr_planned | dep_planned))
    agg = rows.groupBy("train_group").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("is_cancelled").alias("either"),
        F.count_if(fully).alias("full"),
        F.count_if(counted_arrival()).alias("arrivals"),
        F.count_if(cancelled_arrival()).alias("cancelled_arrivals"))
    return agg.select(
        "train_group", pct("either", "n").alias("either_pct"), pct("full", "n").alias("full_pct"),
        pct("cancelled_arrivals", F.col("arrivals") + F.col("cancelled_arrivals"))
        .alias("arrivals_pct"))


def recovery_share(sources: DataFrame, months: Iterable[str] | None = None) -> DataFrame:
    """Share of added lateness that timetable buffers win back, per group."""
    rows = reports.select_rows(sources, months=months)
    agg = rows.groupBy("train_group").agg(
        (F.sum("running_added_min") + F.sum("dwell_added_min")).cast("bigint").alias("added_min"),
        (-(F.sum("running_recovered_min") + F.sum("dwell_recovered_min"))).cast("bigint")
        .alias("recovered_min"))
    return agg.select("*", F.when(F.col("added_min") != 0,
                                  pct("recovered_min", "added_min")).alias("recovery_pct"))


def monthly_share_range(sources: DataFrame) -> DataFrame:
    """Lowest and highest monthly running and dwell shares of late trips per group."""
    monthly = reports.delay_sources_summary(sources, by_month=True)
    return monthly.groupBy("train_group").agg(
        F.count_if(F.col("running_pct").isNotNull() | F.col("dwell_pct").isNotNull())
        .alias("months"),
        F.min("running_pct").alias("running_pct_min"),
        F.max("running_pct").alias("running_pct_max"),
        F.min("dwell_pct").alias("dwell_pct_min"),
        F.max("dwell_pct").alias("dwell_pct_max"))


def ends_on_time(route_summary: DataFrame) -> DataFrame:
    """On-time share at the first and the last station of complete trips per group."""
    return route_summary.groupBy("train_group").agg(
        (F.lit(100.0) - F.max(F.when(F.col("route_pct") == 0, F.col("late_pct"))))
        .alias("first_on_time_pct"),
        (F.lit(100.0) - F.max(F.when(F.col("route_pct") == 100, F.col("late_pct"))))
        .alias("last_on_time_pct"))


def trip_quality(stops: DataFrame) -> DataFrame:
    """Per month: trips, share without a missing stop, trips with repeated stop numbers and
    complete trips."""
    per_trip = stops.groupBy(*TRIP_KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("stop_num").alias("distinct_stops"),
        F.min("stop_num").alias("lo"), F.max("stop_num").alias("hi"),
        F.min("is_complete_trip").alias("complete"))
    return per_trip.groupBy("service_month").agg(
        F.count(F.lit(1)).alias("trips"),
        pct(F.count_if(F.col("distinct_stops") == F.col("hi") - F.col("lo") + 1),
            F.count(F.lit(1))).alias("gap_free_pct"),
        F.count_if(F.col("rows") > F.col("distinct_stops")).alias("repeated_stop_trips"),
        F.count_if("complete").alias("complete_trips"))


def rate_without_month(mart: DataFrame, area: str = config.DEFAULT_AREA, group: str = "ICE",
                       month: str | None = None) -> DataFrame:
    """A state's cancelled share for one group with and without one month (by default the
    group's worst month in that state)."""
    rows = mart.where((F.col("federal_state") == area) & (F.col("train_group") == group))
    if month is None:
        worst = (reports.cancellations_vs_national(mart, area)
                 .where(F.col("train_group") == group).agg(F.max("worst_month"))).scalar()
        chosen = worst
    else:
        chosen = F.lit(month)

    def share(cond):
        c = F.sum(F.when(cond, F.col("cancelled_arrival_count")))
        a = F.sum(F.when(cond, F.col("arrival_count")))
        return pct(c, c + a)

    outside = month_label("service_month") != chosen
    return rows.agg(share(F.lit(True)).alias("with_pct"),
                    share(F.coalesce(outside, F.lit(True))).alias("without_pct")).select(
        chosen.alias("month"), "with_pct", "without_pct")


def ride_skew_profile(stops: DataFrame) -> DataFrame:
    """Rows per ride and month, their share of the month and the largest share of any ride: how
    uneven the trip rebuild would be if it were spread by ride."""
    rides = stops.groupBy("service_month", "ride_id").agg(F.count("*").alias("row_count"))
    months = stops.groupBy("service_month").agg(F.count("*").alias("month_row_count"))
    largest = rides.groupBy("service_month").agg(F.max("row_count").alias("largest"))
    return (rides.join(months.join(largest, "service_month"), "service_month")
            .select("service_month", "ride_id", "row_count", "month_row_count",
                    pct("row_count", "month_row_count").alias("share_pct"),
                    pct("largest", "month_row_count").alias("largest_share_pct")))
