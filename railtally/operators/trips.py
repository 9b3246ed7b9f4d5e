"""Trip rebuild and delay decomposition.

A ride id repeats every day and may restart its stop numbers, so trips are rebuilt: within a
month and ride, rows ordered by planned time p (then stop number, then id) start a new trip when
the stop number does not increase or p jumps more than six hours.

Skew: a single ride (or a single month of one) could hold a large share of all rows, so the
ordered pass does not partition by (month, ride). Rows are partitioned by (month, ride, hour of
p) instead; each hour bucket computes its breaks and running count locally, and a small table
with one row per bucket (its first and last row, its inner break count) stitches buckets
together exactly: the first row of a bucket compares with the last row of the bucket before,
and a prefix sum over buckets gives each bucket's trip offset. Trips themselves are bounded (stop
numbers strictly increase inside one), so the per-trip windows partition by trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railtally import config
from railtally.functions import hour_start, lateness, round_half_up
from railtally.operators import sessions

TRIP_KEYS = ["service_month", "ride_id", "trip_seq"]


def _gap():
    return F.expr(f"INTERVAL {int(config.TRIP_GAP.total_seconds())} SECONDS")


def trip_candidates(fact: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows that can belong to a trip: rail, not junk, not 'Other', ride, stop and planned
    time known. `extra` names further columns to keep."""
    p = F.coalesce("departure_planned_time", "arrival_planned_time")
    return (fact.where(~F.col("is_junk") & F.col("is_rail_service")
                       & (F.col("train_group") != "Other")
                       & F.col("train_line_ride_id").isNotNull()
                       & F.col("train_line_station_num").isNotNull()
                       & p.isNotNull())
            .select(
                "stop_event_id", "station_key", "train_group", "raw_train_type",
                "service_month",
                F.col("train_line_ride_id").alias("ride_id"),
                F.col("train_line_station_num").alias("stop_num"),
                p.alias("p"),
                "arrival_planned_time", "departure_planned_time",
                "arrival_delay_min", "departure_delay_min",
                "arrival_is_canceled", "departure_is_canceled", *extra,
            ))


def _trip_break(prev, cur):
    return (cur("stop_num") <= prev("stop_num")) | (cur("p") > prev("p") + _gap())


def sessionize(rows: DataFrame, hold: list | None = None) -> DataFrame:
    """Add starts_new_trip and trip_seq (0 for a ride's first trip in a month), stitched from
    hour buckets so a busy ride is spread over many tasks (see operators.sessions for `hold`)."""
    return sessions.sessionize(rows, ["service_month", "ride_id"], hour_start("p"),
                               ["p", "stop_num", "stop_event_id"], _trip_break,
                               seq_name="trip_seq", start_name="starts_new_trip", hold=hold)


def trip_stops(fact: DataFrame, hold: list | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
    """Every trip stop with lateness, previous departure lateness, running and dwell gain, trip
    bounds, completeness and route position, and the fact's columns named in `extra`."""
    s = sessionize(trip_candidates(fact, extra), hold)
    s = s.select(
        "*",
        lateness("arrival_delay_min", "arrival_planned_time", "arrival_is_canceled")
        .alias("arrival_late_min"),
        lateness("departure_delay_min", "departure_planned_time", "departure_is_canceled")
        .alias("departure_late_min"),
    )
    trip = Window.partitionBy(*TRIP_KEYS)
    ordered = trip.orderBy("stop_num", "stop_event_id")
    prev_stop = F.lag("stop_num").over(ordered)
    prev_dep = F.lag("departure_late_min").over(ordered)
    by_order = F.struct("stop_num", "stop_event_id")
    first_row = F.min(F.struct(by_order.alias("o"),
                               F.col("arrival_planned_time").isNull().alias("no_arr"))).over(trip)
    last_row = F.max(F.struct(by_order.alias("o"),
                              F.col("departure_planned_time").isNull().alias("no_dep"))).over(trip)
    observed = (
        (F.col("arrival_planned_time").isNull() | F.col("arrival_late_min").isNotNull())
        & (F.col("departure_planned_time").isNull() | F.col("departure_late_min").isNotNull()))
    with_bounds = s.select(
        "*",
        F.min("stop_num").over(trip).alias("first_stop_num"),
        F.max("stop_num").over(trip).alias("last_stop_num"),
        F.count(F.lit(1)).over(trip).alias("trip_stop_count"),
        first_row.getField("no_arr").alias("starts_at_origin"),
        last_row.getField("no_dep").alias("ends_at_terminus"),
        F.count_if(F.col("arrival_planned_time").isNull()).over(trip).alias("no_arrival_stops"),
        F.count_if(F.col("departure_planned_time").isNull()).over(trip)
        .alias("no_departure_stops"),
        F.min(observed).over(trip).alias("fully_observed"),
        F.when(prev_stop == F.col("stop_num") - 1, prev_dep).alias("prev_departure_late_min"),
    )
    complete = (
        (F.col("first_stop_num") == 1)
        & (F.col("last_stop_num") - F.col("first_stop_num") + 1 == F.col("trip_stop_count"))
        & (F.col("trip_stop_count") >= 3)
        & F.col("starts_at_origin") & F.col("ends_at_terminus")
        & (F.col("no_arrival_stops") == 1) & (F.col("no_departure_stops") == 1)
        & F.col("fully_observed"))
    span = F.col("last_stop_num") - F.col("first_stop_num")
    route_pct = F.when(span > 0, (F.lit(10) * round_half_up(
        F.lit(10.0) * (F.col("stop_num") - F.col("first_stop_num")) / span, 0)).cast("int"))
    return with_bounds.select(
        "*",
        (F.col("arrival_late_min") - F.col("prev_departure_late_min")).cast("int")
        .alias("running_gain_min"),
        (F.col("departure_late_min") - F.col("arrival_late_min")).cast("int")
        .alias("dwell_gain_min"),
        complete.alias("is_complete_trip"),
        route_pct.alias("route_pct"),
    ).withColumn(
        "is_delay_start",
        F.coalesce(((F.col("prev_departure_late_min") < config.ON_TIME_LIMIT_MIN)
                    & (F.col("arrival_late_min") >= config.ON_TIME_LIMIT_MIN))
                   | ((F.col("arrival_late_min") < config.ON_TIME_LIMIT_MIN)
                      & (F.col("departure_late_min") >= config.ON_TIME_LIMIT_MIN)),
                   F.lit(False)),
    )


TRIP_STOP_COLUMNS = [
    "stop_event_id", "station_key", "train_group", "service_month", "ride_id", "trip_seq",
    "stop_num", "first_stop_num", "last_stop_num", "arrival_late_min", "departure_late_min",
    "prev_departure_late_min", "running_gain_min", "dwell_gain_min", "is_complete_trip",
    "route_pct",
]


def trip_completeness(stops: DataFrame) -> DataFrame:
    """One row per trip with bounds, counts, origin/terminus flags and completeness."""
    return stops.groupBy(*TRIP_KEYS).agg(
        F.count(F.lit(1)).alias("trip_stop_count"),
        F.min("first_stop_num").alias("first_stop_num"),
        F.min("last_stop_num").alias("last_stop_num"),
        F.min("starts_at_origin").alias("starts_at_origin"),
        F.min("ends_at_terminus").alias("ends_at_terminus"),
        F.min("no_arrival_stops").alias("no_arrival_stops"),
        F.min("no_departure_stops").alias("no_departure_stops"),
        F.min("fully_observed").alias("fully_observed"),
        F.min("is_complete_trip").alias("is_complete_trip"),
    )


def _signed_sum(gain: str, positive: bool):
    part = F.greatest(F.col(gain), F.lit(0)) if positive else F.least(F.col(gain), F.lit(0))
    return F.when(F.count(gain) > 0, F.sum(part)).cast("bigint")


def trip_decomposition(stops: DataFrame) -> DataFrame:
    """Per complete trip: origin lateness, running and dwell minutes added and recovered, final
    lateness and whether the trip ended late."""
    first = F.col("stop_num") == F.col("first_stop_num")
    last = F.col("stop_num") == F.col("last_stop_num")
    return (stops.where("is_complete_trip")
            .groupBy(*TRIP_KEYS)
            .agg(F.min("train_group").alias("train_group"),
                 F.max(F.when(first, F.col("departure_late_min"))).alias("origin_late_min"),
                 _signed_sum("running_gain_min", True).alias("running_added_min"),
                 _signed_sum("running_gain_min", False).alias("running_recovered_min"),
                 _signed_sum("dwell_gain_min", True).alias("dwell_added_min"),
                 _signed_sum("dwell_gain_min", False).alias("dwell_recovered_min"),
                 F.max(F.when(last, F.col("arrival_late_min"))).alias("final_late_min"))
            .withColumn("ends_late", F.col("final_late_min") >= config.ON_TIME_LIMIT_MIN))


def delay_sources(trips: DataFrame) -> DataFrame:
    """Sums of the decomposition per month, train group and whether trips ended late."""
    parts = ["origin_late_min", "running_added_min", "running_recovered_min",
             "dwell_added_min", "dwell_recovered_min", "final_late_min"]
    return (trips.where(F.col("final_late_min").isNotNull())
            .groupBy("service_month", "train_group", "ends_late")
            .agg(F.count(F.lit(1)).alias("trip_count"),
                 *[F.sum(c).cast("bigint").alias(c) for c in parts]))


def station_delay_gain(stops: DataFrame, stations: DataFrame) -> DataFrame:
    """Lateness added and recovered on the way into and while standing at each station (by
    name), per state, month and train group; only groups with measured stops."""
    measured = F.col("running_gain_min").isNotNull() | F.col("dwell_gain_min").isNotNull()

    def total(c, positive):
        part = F.greatest(F.col(c), F.lit(0)) if positive else F.least(F.col(c), F.lit(0))
        return F.coalesce(F.sum(part), F.lit(0)).cast("bigint")

    return (stops.join(stations.select(F.col("eva").alias("station_key"), "station_name",
                                       "federal_state"), "station_key")
            .groupBy("station_name", "federal_state", "service_month", "train_group")
            .agg(F.count_if(measured).alias("measured_stop_count"),
                 total("running_gain_min", True).alias("running_added_min"),
                 total("running_gain_min", False).alias("running_recovered_min"),
                 total("dwell_gain_min", True).alias("dwell_added_min"),
                 total("dwell_gain_min", False).alias("dwell_recovered_min"),
                 F.count_if("is_delay_start").alias("delay_start_count"))
            .where(F.col("measured_stop_count") > 0))


def delay_along_route(stops: DataFrame) -> DataFrame:
    """Stops, late minutes and late stops per month, train group and 10 % route position of
    complete trips spanning at least five stop numbers."""
    late = F.coalesce("arrival_late_min", "departure_late_min")
    return (stops.where(F.col("is_complete_trip")
                        & (F.col("last_stop_num") - F.col("first_stop_num") >= 4))
            .groupBy("service_month", "train_group", "route_pct")
            .agg(F.count(F.lit(1)).alias("stop_count"),
                 F.sum(late).cast("bigint").alias("late_min"),
                 F.count_if(late >= config.ON_TIME_LIMIT_MIN).alias("late_stop_count")))


def delay_starts(stops: DataFrame) -> DataFrame:
    """Measured trip stops with the flag for where a train first becomes six minutes late."""
    return (stops.where(F.col("running_gain_min").isNotNull()
                        | F.col("dwell_gain_min").isNotNull())
            .select("stop_event_id", "station_key", "train_group", "is_delay_start"))
