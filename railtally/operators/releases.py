"""What a new monthly stop file changes in figures that were already published."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railtally.functions import pct, round_half_up
from railtally.operators.marts import punctuality_measures

CELL = ("federal_state", "service_month", "train_group")
COUNTS = ("planned_stop_count", "arrival_count", "on_time_arrival_count", "cancelled_arrival_count")


def release_revisions(events: DataFrame, source_months: DataFrame) -> DataFrame:
    """Changed cells of the state, month and group mart for every release after the first.

    A release is built from all stop files up to its month. `events` are rail events with their
    `source_month`, `source_months` the months of all stop files. Counts are taken once per cell and
    file month; a running sum over the file months then gives every release, so history is read once
    however many releases there are. Only months that the release before had published are compared.
    Rows whose file names no month belong to every release.
    """
    measures = [m for m, name in zip(punctuality_measures(with_bands=False),
                                     ("planned_stop_count", None, "arrival_count", "on_time_arrival_count",
                                      "cancelled_arrival_count")) if name]
    added = events.groupBy("source_month", *CELL).agg(*measures)
    so_far = Window.partitionBy(*CELL).orderBy(F.asc_nulls_first("source_month"))
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    # One row per stop file's month: a window over them is small.
    releases = (source_months.select("source_month").where("source_month IS NOT NULL").distinct()
                .withColumn("published_month", F.lag("source_month").over(Window.orderBy("source_month"))))
    revised = added.select("source_month", *CELL, *(
        column for c in COUNTS for column in (
            F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before"),
            F.sum(c).over(so_far.rowsBetween(Window.unboundedPreceding, 0)).alias(f"{c}_after"))))

    def share(when: str):
        return round_half_up(pct(f"on_time_arrival_count_{when}", f"arrival_count_{when}"), 2).alias(f"punctuality_pct_{when}")

    return (revised.join(releases, "source_month").where(F.col("service_month") <= F.col("published_month"))
            .select(F.col("source_month").alias("release_month"), *CELL,
                    *(f"{c}_{when}" for c in COUNTS for when in ("before", "after")), share("before"), share("after")))
