"""Dimensions of the star schema: station, train type, line, date and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally import config
from railtally.operators.staging import line_key


def dim_station(stations: DataFrame) -> DataFrame:
    """One row per mapped station code with typed coordinates and category."""
    return stations.select(
        F.col("eva").alias("station_key"), "station_name", "federal_state",
        F.col("longitude").try_cast("double").alias("longitude"),
        F.col("latitude").try_cast("double").alias("latitude"),
        F.col("category").try_cast("double").try_cast("int").alias("category"),
        "mapping_source",
    )


def dim_train_type(type_map: DataFrame) -> DataFrame:
    """Every seed code with its group and long-distance flag, plus the two sentinel keys."""
    spark = type_map.sparkSession
    seed = type_map.select(
        F.col("train_type").alias("train_type_key"), F.col("train_type").alias("raw_type"),
        "train_group",
        F.col("train_group").isin(*config.LONG_DISTANCE_GROUPS).alias("is_long_distance"))
    sentinels = spark.createDataFrame(
        [(config.BLANK_TYPE_KEY, config.BLANK_TYPE_KEY, "Other", False),
         (config.UNMAPPED_TYPE_KEY, config.UNMAPPED_TYPE_KEY, "Other", False)],
        "train_type_key string, raw_type string, train_group string, is_long_distance boolean")
    return seed.unionByName(sentinels)


def dim_line(classified: DataFrame) -> DataFrame:
    """Every distinct (train group, prefixed line name) of all classified stops."""
    return (classified.select("train_group", "line_number").distinct()
            .select(line_key(F.col("train_group"), F.col("line_number")).alias("line_key"),
                    F.col("line_number").alias("line_name"),
                    F.col("train_group").alias("train_type_key")))


def dim_date(fact: DataFrame) -> DataFrame:
    """Every day between the fact's first and last service date."""
    days = (fact.agg(F.min("date_key").alias("lo"), F.max("date_key").alias("hi"))
            .where(F.col("lo").isNotNull())
            .select(F.explode(F.sequence("lo", "hi")).alias("date_key")))
    return days.select(
        "date_key",
        F.year("date_key").alias("year"),
        F.month("date_key").alias("month"),
        F.date_format("date_key", "EEEE").alias("weekday_name"),
        (F.weekday("date_key") >= 5).alias("is_weekend"),
    )


def dim_hour(spark: SparkSession) -> DataFrame:
    """Hours 0-23 with the peak flag."""
    return spark.range(24).select(
        F.col("id").cast("int").alias("hour_key"),
        F.col("id").isin(*config.PEAK_HOURS).alias("peak_flag"))
