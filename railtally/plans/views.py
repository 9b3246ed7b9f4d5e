"""Semantic views for ad-hoc questions, and a fixed corpus of named questions over them.

The views rename mart columns to plain words and hold counts and minute totals only, so any
ratio asked of them is summed first and divided afterwards. The corpus asks every measure about
every group in plain language and answers from the views; its answers serve as expected values
for whoever queries the views.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.plans.model import TimetableModel


def semantic_views(m: TimetableModel) -> dict[str, DataFrame]:
    """The six views, keyed by view name."""
    late_minutes = F.col("avg_arrival_delay_min") * F.col("arrival_count")
    return {
        "state_month": m.state_month_type.select(
            "federal_state", F.col("service_month").alias("month"), "train_group",
            F.col("planned_stop_count").alias("planned_stops"),
            F.col("arrival_count").alias("arrivals"),
            F.col("on_time_arrival_count").alias("on_time_arrivals"),
            F.col("cancelled_arrival_count").alias("cancelled_arrivals"),
            late_minutes.alias("late_minutes"),
            F.col("delay_6_15_count").alias("late_6_15"),
            F.col("delay_16_30_count").alias("late_16_30"),
            F.col("delay_31_60_count").alias("late_31_60"),
            F.col("delay_over_60_count").alias("late_over_60")),
        "station_month": m.station_month_type.select(
            "station_name", "federal_state", F.col("service_month").alias("month"),
            "train_group", F.col("planned_stop_count").alias("planned_stops"),
            F.col("arrival_count").alias("arrivals"),
            F.col("on_time_arrival_count").alias("on_time_arrivals"),
            F.col("cancelled_arrival_count").alias("cancelled_arrivals"),
            late_minutes.alias("late_minutes")),
        "state_hour": m.state_hour_weekday.select(
            "federal_state", F.col("service_month").alias("month"), "train_group",
            F.col("iso_weekday").alias("weekday"), F.col("service_hour").alias("hour"),
            F.col("arrival_count").alias("arrivals"),
            F.col("on_time_arrival_count").alias("on_time_arrivals")),
        "delay_sources": m.delay_sources.select(
            F.col("service_month").alias("month"), "train_group", "ends_late",
            F.col("trip_count").alias("trips"), "origin_late_min", "running_added_min",
            "running_recovered_min", "dwell_added_min", "dwell_recovered_min",
            "final_late_min"),
        "station_delay_gain": m.station_delay_gain.select(
            "station_name", "federal_state", F.col("service_month").alias("month"),
            "train_group", F.col("measured_stop_count").alias("measured_stops"),
            "running_added_min", "running_recovered_min", "dwell_added_min",
            "dwell_recovered_min", F.col("delay_start_count").alias("delay_starts")),
        "delay_along_route": m.delay_along_route.select(
            F.col("service_month").alias("month"), "train_group", "route_pct",
            F.col("stop_count").alias("stops"), "late_min",
            F.col("late_stop_count").alias("late_stops")),
    }


def register_views(views: dict[str, DataFrame]) -> None:
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def view_catalog(spark: SparkSession, views: dict[str, DataFrame]) -> DataFrame:
    """One row per view: name, column list and row count."""
    out = None
    for name, df in views.items():
        row = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("view_name"), F.lit(", ".join(df.columns)).alias("columns"),
            "row_count")
        out = row if out is None else out.unionByName(row)
    return out


# Shares and averages that can be asked of any view with the columns they use:
# name, wording, what is summed, what it is divided by, and the factor.
RATIOS = {
    "on_time": ("share of arrivals on time in %", "on_time_arrivals", "arrivals", 100),
    "cancelled": ("share of arrivals cancelled in %", "cancelled_arrivals", "arrivals + cancelled_arrivals", 100),
    "average_delay": ("average lateness of arrivals in minutes", "late_minutes", "arrivals", 1),
    "very_late": ("share of arrivals more than an hour late in %", "late_over_60", "arrivals", 100),
    "ends_late": ("share of complete trips that end late in %", "IF(ends_late, trips, 0)", "trips", 100),
    "lost_running": ("share of added lateness that builds up between stations in %", "running_added_min",
                     "origin_late_min + running_added_min + dwell_added_min", 100),
}
COUNTS = {
    "arrivals": ("number of arrivals", "arrivals"),
    "delay_starts": ("number of trips that first became late", "delay_starts"),
}
# What is asked: view, measure, and the column whose values are asked about.
FACTS = [("state_month", measure, by) for measure in ("on_time", "cancelled", "average_delay", "very_late", "arrivals")
         for by in ("train_group", "federal_state")] + [
    ("state_hour", "on_time", "hour"), ("state_hour", "on_time", "weekday"),
    ("delay_sources", "ends_late", "train_group"), ("delay_sources", "lost_running", "train_group"),
]
RANKED = [("station_month", "on_time", "station_name", "arrivals"),
          ("station_month", "average_delay", "station_name", "arrivals"),
          ("station_delay_gain", "delay_starts", "station_name", "measured_stops")]


def _measured(view: DataFrame, measure: str, by: str, sample: str | None = None) -> DataFrame:
    """One value per group: sums first, then one division; groups without a base have none."""
    if measure in COUNTS:
        wording, total = COUNTS[measure]
        value = F.sum(F.expr(total)).cast("double")
    else:
        wording, part, base, factor = RATIOS[measure]
        value = F.round(factor * F.try_divide(F.sum(F.expr(part)), F.sum(F.expr(base))), 1).cast("double")
    return (view.where(F.col(by).isNotNull()).groupBy(F.col(by).cast("string").alias("group"))
            .agg(value.alias("value"), F.sum(sample or F.lit(0)).alias("sample"))
            .where("value IS NOT NULL").withColumn("wording", F.lit(wording)))


def question_corpus(spark: SparkSession, views: dict[str, DataFrame], top: int = 5,
                    min_sample: int = 100) -> DataFrame:
    """Questions about the views with their answers: question_id, category, question, answer.

    Facts ask for one value of one group, comparisons for the best and worst group, and rankings
    for the `top` stations among those with at least `min_sample` observations.
    """
    register_views(views)
    rows = []
    for view, measure, by in FACTS:
        found = _measured(views[view], measure, by)
        label = by.replace("_", " ")
        rows.append(found.select(
            F.concat_ws("/", F.lit(measure), F.lit(by), "group").alias("question_id"), F.lit("fact").alias("category"),
            F.concat(F.lit("What is the "), "wording", F.lit(f" for {label} "), "group", F.lit("?")).alias("question"),
            F.col("value").cast("string").alias("answer")))
        ends = found.agg(F.min(F.struct("value", "group")).alias("low"), F.max(F.struct("value", "group")).alias("high"),
                         F.first("wording").alias("wording")).where("low IS NOT NULL")
        rows.append(ends.select(
            F.lit(f"{measure}/{by}/range").alias("question_id"), F.lit("comparison").alias("category"),
            F.concat(F.lit(f"Which {label} has the lowest and which the highest "), "wording", F.lit("?")).alias("question"),
            F.concat_ws(", ", "low.group", "high.group").alias("answer")))
    for view, measure, by, sample in RANKED:
        best = (_measured(views[view], measure, by, sample).where(F.col("sample") >= min_sample)
                .orderBy(F.desc("value"), "group").limit(top))
        rows.append(best.groupBy("wording").agg(F.array_sort(F.collect_list(F.struct((-F.col("value")).alias("k"), "group")))
                                                .alias("list")).select(
            F.lit(f"{measure}/{by}/top").alias("question_id"), F.lit("ranking").alias("category"),
            F.concat(F.lit(f"Which {top} stations have the highest "), "wording",
                     F.lit(f", of those with {min_sample} or more observations?")).alias("question"),
            F.array_join(F.transform("list", lambda x: x["group"]), ", ").alias("answer")))
    return reduce(DataFrame.unionByName, rows)
