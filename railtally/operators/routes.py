"""Where on their way trains lose time, how far a delay travels, and which trains are late again and again.

All three read trip stops (see trips.trip_stops) and keep their partitioning by trip: looking at a
neighbouring stop costs no further shuffle, and only counts leave the trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from railtally import config
from railtally.functions import minute_diff, pct
from railtally.operators.trips import TRIP_KEYS

LIMIT = config.ON_TIME_LIMIT_MIN


def _trip() -> WindowSpec:
    return Window.partitionBy(*TRIP_KEYS)


def _along() -> WindowSpec:
    """A trip from its first stop up to the current one."""
    return _trip().orderBy("stop_num", "stop_event_id")


def section_delay_gain(stops: DataFrame, stations: DataFrame) -> DataFrame:
    """Lateness added and recovered between neighbouring stops, per direction, month and train group.

    Sections join station codes. Codes that the station map lacks stay, without a name.
    """
    gain = F.col("running_gain_min")

    def total(minutes: Column) -> Column:
        return F.sum(minutes).cast("bigint")

    sections = (
        stops.withColumn("from_station_key", F.lag("station_key").over(_along()))
        .withColumn("left", F.lag("departure_planned_time").over(_along()))
        .where(gain.isNotNull())
        .groupBy("from_station_key", F.col("station_key").alias("to_station_key"), "service_month", "train_group")
        .agg(F.count("*").alias("train_count"),
             total(minute_diff("left", "arrival_planned_time")).alias("planned_running_min"),
             total(F.greatest(gain, F.lit(0))).alias("running_added_min"),
             total(F.least(gain, F.lit(0))).alias("running_recovered_min"),
             F.count_if((F.col("prev_departure_late_min") < LIMIT) & (F.col("arrival_late_min") >= LIMIT))
             .alias("delay_start_count")))
    for end in ("from", "to"):
        names = stations.select(F.col("eva").alias(f"{end}_station_key"), F.col("station_name").alias(f"{end}_station_name"))
        sections = sections.join(names, f"{end}_station_key", "left")
    return sections.select(
        "from_station_key", "to_station_key", "service_month", "train_group", "from_station_name", "to_station_name",
        "train_count", "planned_running_min", "running_added_min", "running_recovered_min", "delay_start_count")


def delay_start_reach(stops: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station and train group: delays that start there, the later stops they make late, and how
    many last until the trip ends.

    A delay reaches the stops after its start up to the first one where the train is on time again,
    has no measured arrival, or a new delay starts. Starts at codes without a station drop out.
    """
    late = F.col("arrival_late_min")
    ends_reach = F.col("is_delay_start") | late.isNull() | (late < LIMIT)
    # Every such stop opens a stretch of its trip; the rest of the stretch is what the delay reached.
    stretches = (
        stops.withColumn("stretch", F.count_if(ends_reach).over(_along()))
        .withColumn("stretches", F.count_if(ends_reach).over(_trip()))
        .groupBy(*TRIP_KEYS, "stretch", "stretches")
        .agg(F.max(F.when(F.col("is_delay_start"), F.struct("station_key", "train_group"))).alias("start"),
             (F.count("*") - 1).alias("reached"), F.sum(F.when(~ends_reach, late)).alias("late")))
    places = stations.select(F.col("eva").alias("station_key"), "station_name", "federal_state")
    return (stretches.where(F.col("start").isNotNull())
            .select("start.*", "reached", "late", (F.col("stretch") == F.col("stretches")).alias("is_unrecovered"))
            .join(places, "station_key")
            .groupBy("station_name", "federal_state", "train_group")
            .agg(F.count("*").alias("delay_start_count"), F.sum("reached").alias("reached_stop_count"),
                 F.coalesce(F.sum("late"), F.lit(0)).cast("bigint").alias("reached_late_min"),
                 F.count_if("is_unrecovered").alias("unrecovered_count")))


def recurring_late_trains(stops: DataFrame) -> DataFrame:
    """Per regular train (ride id): how often and how late its complete trips end, and the station
    where it most often becomes late.

    `stops` also carry train_number. Names are the most frequent ones; ties go to the text that sorts
    first. Equal values are counted before anything is ranked, so a ride with very many trips is no
    larger here than its distinct names and minutes.
    """
    def at(stop: str, minutes: str) -> Column:
        return F.max(F.when(F.col("stop_num") == F.col(stop), F.col(minutes))).over(_trip())

    def noted(kind: str, condition: Column, name: str | None = None) -> Column:
        return F.when(condition, F.struct(
            F.lit(kind).alias("kind"), (F.col(name) if name else F.lit(None).cast("string")).alias("name"),
            (F.lit(None).cast("int") if name else F.col("final_late_min")).alias("late"),
            (F.lit(False) if name else F.coalesce(F.col("origin_late_min") >= LIMIT, F.lit(False))).alias("late_at_origin")))

    trips = (stops.where("is_complete_trip")
             .withColumn("final_late_min", at("last_stop_num", "arrival_late_min"))
             .withColumn("origin_late_min", at("first_stop_num", "departure_late_min"))
             .where(F.col("final_late_min").isNotNull()))
    notes = F.array_compact(F.array(
        noted("trip", F.col("stop_num") == F.col("last_stop_num")),
        noted("group", F.col("train_group").isNotNull(), "train_group"),
        noted("number", F.col("train_number").isNotNull(), "train_number"),
        noted("start", F.col("is_delay_start") & F.col("station_key").isNotNull(), "station_key")))
    counted = (trips.select("ride_id", F.inline(notes))
               .groupBy("ride_id", "kind", "name", "late", "late_at_origin").agg(F.count("*").alias("n")))
    same = Window.partitionBy("ride_id", "kind")
    ranked = counted.select("*", F.sum("n").over(same.orderBy("late")).alias("up_to"), F.sum("n").over(same).alias("whole"))
    is_trip = F.col("kind") == "trip"

    def trips_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(is_trip & condition, F.col("n"))), F.lit(0)).cast("bigint")

    def percentile(share: int) -> Column:
        return F.min(F.when(is_trip & (100 * F.col("up_to") >= share * F.col("whole")), F.col("late")))

    def usual(kind: str) -> Column:
        return F.min(F.when(F.col("kind") == kind, F.struct((-F.col("n")).alias("rank"), "name")))

    return (ranked.groupBy("ride_id").agg(
        trips_where(F.lit(True)).alias("trip_count"), trips_where(F.col("late") >= LIMIT).alias("late_trip_count"),
        trips_where(F.col("late_at_origin")).alias("origin_late_trip_count"),
        percentile(50).alias("median_final_late_min"), percentile(90).alias("p90_final_late_min"),
        usual("group").alias("group"), usual("number").alias("number"), usual("start").alias("start"))
        .select("ride_id", F.col("group.name").alias("train_group"), F.col("number.name").alias("train_number"),
                "trip_count", "late_trip_count", pct("late_trip_count", "trip_count").alias("late_trip_pct"),
                "origin_late_trip_count", "median_final_late_min", "p90_final_late_min",
                F.col("start.name").alias("usual_start_station_key"),
                F.coalesce(-F.col("start.rank"), F.lit(0)).cast("bigint").alias("usual_start_count")))
