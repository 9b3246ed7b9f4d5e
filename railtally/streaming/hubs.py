"""Punctuality at the hubs, kept current while snapshots of the live feed arrive.

Every micro-batch adds the readings that may settle a stop. After the last one the days that they touch
are rewritten, each once: a late snapshot corrects a day that was already published, and a batch that
is repeated after a failure writes the same rows again. Days are partitions, so a run reads and writes
a few days, however long the feed has been running.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railtally import config
from railtally.functions import blank_to_null, minute_diff, pct
from railtally.operators.staging import classify
from railtally.sources.tables import SNAPSHOT_SCHEMA, batches_of
from railtally.streaming.common import BatchRows, run_available, write_partitions

TABLE_COLUMNS = {
    "eva": "string", "service_date": "date", "train_group": "string", "arrival_count": "bigint",
    "on_time_arrival_count": "bigint", "cancelled_arrival_count": "bigint", "punctuality_pct": "double",
    "cancellation_pct": "double", "avg_arrival_delay_min": "double"}
_READING = ("fetched_at", "snapshot_file", "stored_at", "eva", "planned_arrival", "changed_arrival", "arrival_cancelled",
            "train_type", "train_number", "line_number")


def readings_after_arrival(snapshots: DataFrame) -> DataFrame:
    """Readings fetched after the stop's expected arrival."""
    expected = F.coalesce("changed_arrival", "planned_arrival")
    return (snapshots.where(F.col("planned_arrival").isNotNull() & (F.col("fetched_at") > expected))
            .select("stop_key", *_READING))


def settling_readings(snapshots: DataFrame) -> DataFrame:
    """Per stop (stop_key) the first reading fetched after its expected arrival; of two fetched at
    the same time, that of the snapshot file that sorts first."""
    return (readings_after_arrival(snapshots).groupBy("stop_key").agg(F.min(F.struct(*_READING)).alias("r")).select("stop_key", "r.*"))


def hub_punctuality(settled: DataFrame, type_map: DataFrame) -> DataFrame:
    """Arrivals, punctuality and cancellations per hub, day and train group from settling readings.

    Buses and stops without train type or number are left out.
    """
    stops = settled.select(
        "eva", F.to_date("planned_arrival").alias("service_date"),
        *(blank_to_null(c).alias(c) for c in ("train_type", "train_number", "line_number")),
        minute_diff("planned_arrival", "changed_arrival").alias("delay_in_min"),
        F.coalesce("arrival_cancelled", F.lit(False)).alias("cancelled"))
    rail = classify(stops, type_map).where("is_rail_service AND train_type IS NOT NULL AND train_number IS NOT NULL")
    delay, counted = F.col("delay_in_min"), ~F.col("cancelled") & F.col("delay_in_min").isNotNull()
    return (rail.groupBy("eva", "service_date", "train_group").agg(
                F.count_if(counted).alias("arrival_count"),
                F.count_if(counted & (delay < config.ON_TIME_LIMIT_MIN)).alias("on_time_arrival_count"),
                F.count_if("cancelled").alias("cancelled_arrival_count"),
                F.avg(F.when(counted, F.greatest(delay, F.lit(0)))).alias("avg_arrival_delay_min"))
            .withColumn("punctuality_pct", pct("on_time_arrival_count", "arrival_count"))
            .withColumn("cancellation_pct", pct("cancelled_arrival_count",
                                                F.col("arrival_count") + F.col("cancelled_arrival_count")))
            .select(*TABLE_COLUMNS))


def settlement_lag(snapshots: DataFrame) -> DataFrame:
    """Per hub and hour of the expected arrival: how many minutes later the settling reading was
    fetched and stored (median, 95th percentile, largest), and how many stops were planned anew.

    Percentiles are exact: equal lags are counted first, and a running sum over the counts finds the
    smallest lag that enough stops do not exceed. A hub's stops are never gathered one by one.
    """
    plans = snapshots.groupBy("stop_key").agg(
        (F.min("planned_arrival") != F.max("planned_arrival")).alias("is_replanned"))
    expected = F.coalesce("changed_arrival", "planned_arrival")

    def minutes_to(time: str) -> Column:
        return F.timestamp_diff("MICROSECOND", expected, F.col(time)) / 60e6

    lags = F.array(*(F.struct(F.lit(kind).alias("kind"), minutes_to(time).alias("lag"))
                     for kind, time in (("fetch", "fetched_at"), ("stored", "stored_at"))))
    group = ("eva", "arrival_hour", "kind")
    counted = (settling_readings(snapshots).join(plans, "stop_key")
               .select("eva", F.hour(expected).alias("arrival_hour"), "is_replanned", F.inline(lags))
               .groupBy(*group, "lag").agg(F.count("*").alias("n"), F.count_if("is_replanned").alias("replanned")))
    whole = Window.partitionBy(*group)
    ranked = counted.select("*", F.sum("n").over(whole.orderBy("lag")).alias("up_to"), F.sum("n").over(whole).alias("stops"))

    def percentile(share: int) -> Column:
        return F.min(F.when(100 * F.col("up_to") >= share * F.col("stops"), F.col("lag")))

    per_kind = ranked.groupBy(*group).agg(
        F.first("stops").alias("stop_count"), F.sum("replanned").alias("replanned_stop_count"),
        percentile(50).alias("median"), percentile(95).alias("p95"), F.max("lag").alias("max"))
    return per_kind.groupBy("eva", "arrival_hour").agg(
        F.first("stop_count").alias("stop_count"),
        *(F.max(F.when(F.col("kind") == kind, F.col(name))).alias(f"{name}_{kind}_lag_min")
          for kind in ("fetch", "stored") for name in ("median", "p95", "max")),
        F.first("replanned_stop_count").alias("replanned_stop_count"))


@dataclass
class HubPunctualityStream:
    """The table of `hub_punctuality` under `out`, kept current from snapshot files.

    A stop may be planned anew for another day. `replan_days` bounds by how many days readings of one
    stop can differ; the feed lists a stop only from a few hours before to half a day after it.
    """

    spark: SparkSession
    landing: str
    out: str
    type_map: DataFrame
    files_per_batch: int | None = None
    replan_days: int = 1

    @property
    def readings(self) -> BatchRows:
        empty = readings_after_arrival(self.spark.createDataFrame([], SNAPSHOT_SCHEMA))
        return BatchRows(self.spark, f"{self.out}/readings",
                         T.StructType([*empty.schema.fields, T.StructField("service_date", T.DateType())]),
                         partition_by=("service_date",))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        found = readings_after_arrival(batch).withColumn("service_date", F.to_date("planned_arrival"))
        self.readings.write(found, batch_id)

    def rebuild(self, arrived: DataFrame, _: int) -> None:
        """Rewrite the days that the new readings touch."""
        days = [r[0] for r in arrived.select("service_date").distinct().collect()]

        def around(reach: int) -> Column:
            near = {day + dt.timedelta(days=n) for day in days for n in range(-reach, reach + 1)}
            return F.col("service_date").isin(*sorted(near))
        kept = self.readings.read().where(around(2 * self.replan_days))
        table = hub_punctuality(settling_readings(kept), self.type_map)
        # Every day has an empty row as well: one that lost all its stops to another day is then
        # written too, and replaces what it held before.
        both = table.unionByName(kept.select("service_date").distinct(), allowMissingColumns=True)
        write_partitions(both.where(around(self.replan_days)), f"{self.out}/table", "service_date")

    def run(self, checkpoint: str) -> None:
        snapshots = (batches_of(self.spark.readStream.schema(SNAPSHOT_SCHEMA), self.files_per_batch)
                     .parquet(self.landing))
        run_available(snapshots.writeStream.foreachBatch(self.process), checkpoint)
        self.readings.update(self.rebuild, f"{checkpoint}/tables")

    def result(self) -> DataFrame:
        """The table as last written."""
        return (self.spark.read.schema(", ".join(map(" ".join, TABLE_COLUMNS.items()))).parquet(f"{self.out}/table").where("eva IS NOT NULL")
                .select(*TABLE_COLUMNS))
