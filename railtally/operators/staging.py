"""Staging, classification and the stop-event fact.

raw stop files -> stage_stops (types, trimmed text, normalised code, service time, source month)
               -> classify (train group from the seed, regrouped by line name, prefixed lines,
                  junk/rail flags)
               -> stop_events (month clip to the source window, keys, minute delays)

All steps are narrow projections plus one broadcast join with the small type seed, so they run
in the same stage as the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally import config
from railtally.functions import (
    blank_to_null,
    line_group,
    minute_diff,
    month_start,
    normalize_eva,
    source_month,
)

STAGED_COLUMNS = [
    "stop_record_id", "source_eva", "eva", "station_name", "train_number", "train_type",
    "line_number", "delay_in_min", "arrival_planned_time", "arrival_change_time",
    "departure_planned_time", "departure_change_time", "arrival_is_canceled",
    "departure_is_canceled", "is_replacement_train", "train_line_ride_id",
    "train_line_station_num", "service_time", "source_month",
]


def eva_normalisation(stops: DataFrame) -> DataFrame:
    """Each distinct raw station code with its normalised form."""
    return (stops.where(F.col("eva").isNotNull())
            .select(F.col("eva").alias("source_eva")).distinct()
            .select("source_eva", normalize_eva("source_eva").alias("eva")))


def stage_stops(raw: DataFrame, keep_source_file: bool = False) -> DataFrame:
    """Typed, trimmed stop records with the normalised station code, cancel flags defaulted to
    false, service time (planned arrival, else planned departure) and the source month."""
    cols = [
        F.col("id").alias("stop_record_id"),
        F.col("eva").alias("source_eva"),
        normalize_eva("eva").alias("eva"),
        "station_name",
        blank_to_null("train_number").alias("train_number"),
        blank_to_null("train_type").alias("train_type"),
        blank_to_null("line_number").alias("line_number"),
        F.col("delay_in_min").cast("int").alias("delay_in_min"),
        "arrival_planned_time", "arrival_change_time",
        "departure_planned_time", "departure_change_time",
        F.coalesce("arrival_is_canceled", F.lit(False)).alias("arrival_is_canceled"),
        F.coalesce("departure_is_canceled", F.lit(False)).alias("departure_is_canceled"),
        "is_replacement_train",
        "train_line_ride_id",
        F.col("train_line_station_num").cast("int").alias("train_line_station_num"),
        F.coalesce("arrival_planned_time", "departure_planned_time").alias("service_time"),
        source_month("source_file").alias("source_month"),
    ]
    if keep_source_file:
        cols.append("source_file")
    return raw.select(*cols)


def classify(staged: DataFrame, type_map: DataFrame) -> DataFrame:
    """Staged stops with their train group and flags.

    code_train_group comes from the seed (exact code match, else 'Other'); a line name starting
    with RE, RB or S and a digit overrides it for IC/EC and regional codes only. Bare-number
    S, RE and RB line names get the group as prefix (the raw name stays in staged_line_number).
    """
    seed = type_map.select(F.col("train_type").alias("seed_type"),
                           F.col("train_group").alias("seed_group"))
    joined = staged.join(seed, staged["train_type"] == seed["seed_type"], "left")
    code_group = F.coalesce(F.col("seed_group"), F.lit("Other"))
    by_line = line_group("line_number")
    regrouped = by_line.isNotNull() & code_group.isin(*config.REGROUPABLE)
    out = joined.select(
        *[c for c in staged.columns if c != "line_number"],
        F.col("line_number").alias("staged_line_number"),
        code_group.alias("code_train_group"),
        F.col("seed_type").isNotNull().alias("is_mapped_type"),
        by_line.alias("line_train_group"),
        F.when(regrouped, by_line).otherwise(code_group).alias("train_group"),
        regrouped.alias("is_grouped_by_line"),
    )
    prefixed = F.when(
        F.col("train_group").isin(*config.PREFIXED_GROUPS)
        & F.col("staged_line_number").rlike("^[0-9]+$"),
        F.concat("train_group", "staged_line_number"),
    ).otherwise(F.col("staged_line_number"))
    return out.select(
        "*",
        prefixed.alias("line_number"),
        (F.col("train_type").isNull() | F.col("train_number").isNull()
         | F.col("delay_in_min").isNull()).alias("is_junk"),
        (F.col("train_group") != "Bus").alias("is_rail_service"),
    )


def train_type_key(train_type: Column, is_mapped: Column) -> Column:
    """'(blank/unknown)' for a missing type, '(unmapped)' for a code the seed lacks, else the code."""
    return (F.when(train_type.isNull(), F.lit(config.BLANK_TYPE_KEY))
            .when(~is_mapped, F.lit(config.UNMAPPED_TYPE_KEY))
            .otherwise(train_type))


def line_key(train_group: Column, line_number: Column) -> Column:
    return F.concat_ws("|", train_group, F.coalesce(line_number, F.lit(config.UNKNOWN_LINE)))


def source_window(classified: DataFrame) -> Column:
    """struct(lo, hi): the smallest and largest source month of all rows, as literals.

    The bounds are two dates, computed by one small aggregate that reads only the file-name
    column; passing them as literals keeps the fact's plan free of subqueries, so later
    shuffles over the fact can be reused within one plan.
    """
    lo, hi = classified.agg(F.min("source_month"), F.max("source_month")).first()
    return F.struct(F.lit(lo).cast("date").alias("lo"), F.lit(hi).cast("date").alias("hi"))


FACT_COLUMNS = [
    "stop_event_id", "station_key", "train_type_key", "raw_train_type", "train_group", "line_key",
    "train_number", "line_number", "train_line_ride_id", "train_line_station_num", "service_time",
    "service_month", "date_key", "hour_key", "arrival_planned_time", "arrival_change_time",
    "departure_planned_time", "departure_change_time", "delay_in_min", "arrival_delay_min",
    "departure_delay_min", "arrival_is_canceled", "departure_is_canceled", "is_cancelled",
    "is_replacement_train", "is_junk", "is_rail_service",
]


def stop_events(classified: DataFrame, window: Column | None = None,
                extra: tuple[str, ...] = ()) -> DataFrame:
    """The stop-event fact: classified stops whose service month lies inside the source window
    (or without service time), with keys and minute-boundary delays.

    `window` is a struct(lo, hi) of first days of months; by default it is taken over all rows
    of `classified` (see source_window).
    """
    w = window if window is not None else source_window(classified)
    month = month_start("service_time")
    kept = classified.where(F.col("service_time").isNull()
                            | month.between(w.getField("lo"), w.getField("hi")))
    return kept.select(
        F.col("stop_record_id").alias("stop_event_id"),
        F.col("eva").alias("station_key"),
        train_type_key(F.col("train_type"), F.col("is_mapped_type")).alias("train_type_key"),
        F.col("train_type").alias("raw_train_type"),
        "train_group",
        line_key(F.col("train_group"), F.col("line_number")).alias("line_key"),
        "train_number",
        "line_number",
        "train_line_ride_id",
        "train_line_station_num",
        "service_time",
        month.alias("service_month"),
        F.to_date("service_time").alias("date_key"),
        F.hour("service_time").cast("int").alias("hour_key"),
        "arrival_planned_time", "arrival_change_time",
        "departure_planned_time", "departure_change_time",
        "delay_in_min",
        minute_diff("arrival_planned_time", "arrival_change_time").alias("arrival_delay_min"),
        minute_diff("departure_planned_time", "departure_change_time")
        .alias("departure_delay_min"),
        "arrival_is_canceled",
        "departure_is_canceled",
        (F.col("arrival_is_canceled") | F.col("departure_is_canceled")).alias("is_cancelled"),
        "is_replacement_train",
        "is_junk",
        "is_rail_service",
        *extra,
    )


def delay_minutes(raw: DataFrame) -> DataFrame:
    """Arrival and departure delay of every raw record in whole minutes (minute boundaries)."""
    return raw.select(
        F.col("id").alias("stop_event_id"),
        minute_diff("arrival_planned_time", "arrival_change_time").alias("arrival_delay_min"),
        minute_diff("departure_planned_time", "departure_change_time")
        .alias("departure_delay_min"),
    )
