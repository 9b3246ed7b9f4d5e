"""Data-quality checks on the dimensions, fact and marts.

A check is a DataFrame of violating rows: empty means it passes. `dq_report` counts the rows of
every check in one Spark job per check (a global count, pre-aggregated per partition) and
labels each outcome with its severity: an `error` check that finds rows fails the build, a
`warn` check is only reported.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally import config
from railtally.functions import round_half_up
from railtally.operators.column_checks import column_violations
from railtally.operators.marts import fact_window


@dataclass(frozen=True)
class Check:
    name: str
    severity: str  # "error" or "warn"
    rows: DataFrame


# Generic column tests -------------------------------------------------------------------------

def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is null."""
    return df.where(F.col(column).isNull()).select(column)


def unique(df: DataFrame, *columns: str) -> DataFrame:
    """Key values held by more than one row."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))


def accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Rows whose non-null value is outside the accepted set."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
            .groupBy(column).agg(F.count(F.lit(1)).alias("rows")))


def orphan_keys(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Child key values (non-null) absent from the parent, with the number of child rows."""
    counts = (child.where(F.col(column).isNotNull())
              .groupBy(F.col(column).alias("k")).agg(F.count(F.lit(1)).alias("violating_rows")))
    return counts.join(parent.select(F.col(key).alias("k")).distinct(), "k", "left_anti")


# Checks of this model ---------------------------------------------------------------------------

def relationships(fact: DataFrame, station: DataFrame, train_type: DataFrame, date: DataFrame,
                  hour: DataFrame) -> DataFrame:
    """Fact keys that their dimension lacks."""
    parts = [
        ("station_key", orphan_keys(fact, "station_key", station, "station_key"), F.col("k")),
        ("train_type_key", orphan_keys(fact, "train_type_key", train_type, "train_type_key"),
         F.col("k")),
        ("date_key", orphan_keys(fact, "date_key", date, "date_key"),
         F.date_format("k", "yyyy-MM-dd")),
        ("hour_key", orphan_keys(fact, "hour_key", hour, "hour_key"), F.col("k").cast("string")),
    ]
    out = None
    for name, rows, value in parts:
        part = rows.select(F.lit(name).alias("check"), value.alias("value"), "violating_rows")
        out = part if out is None else out.unionByName(part)
    return out


def bands_add_up(mart: DataFrame) -> DataFrame:
    """State-month-type cells whose on-time and band counts do not sum to the arrivals."""
    total = (F.col("on_time_arrival_count") + F.col("delay_6_15_count")
             + F.col("delay_16_30_count") + F.col("delay_31_60_count")
             + F.col("delay_over_60_count"))
    return (mart.where(total != F.col("arrival_count"))
            .select("federal_state", "service_month", "train_group"))


def sources_add_up(sources: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Delay-source rows whose parts differ from the final lateness by more than `tolerance`."""
    parts = (F.col("origin_late_min") + F.col("running_added_min")
             + F.col("running_recovered_min") + F.col("dwell_added_min")
             + F.col("dwell_recovered_min"))
    return (sources.where(F.abs(parts - F.col("final_late_min")) > tolerance)
            .select("service_month", "train_group", "ends_late"))


def unmapped_types(fact: DataFrame, over: int = config.UNMAPPED_WARN_STOPS) -> DataFrame:
    """Codes missing from the seed on more than `over` stops."""
    return (fact.where(F.col("train_type_key") == config.UNMAPPED_TYPE_KEY)
            .groupBy("raw_train_type").agg(F.count(F.lit(1)).alias("stops"))
            .where(F.col("stops") > over))


def weeks_outside(weekly: DataFrame, fact: DataFrame) -> DataFrame:
    """Weeks of the area mart not lying wholly inside the fact's months."""
    w = fact_window(fact)
    weeks = weekly.select("service_week").distinct()
    return weeks.where((F.col("service_week") < w.getField("first_day"))
                       | (F.date_add("service_week", 6) > w.getField("last_day")))


def unprefixed_lines(fact: DataFrame) -> DataFrame:
    """S, RE and RB lines still named by a bare number."""
    return (fact.where(F.col("train_group").isin(*config.PREFIXED_GROUPS)
                       & F.col("line_number").rlike("^[0-9]+$"))
            .groupBy("train_group", "line_number").agg(F.count(F.lit(1)).alias("stops")))


def partial_months(mart: DataFrame, factor: float = config.LOW_DATA_FACTOR) -> DataFrame:
    """Months whose planned stops fall below `factor` times the median month."""
    monthly = mart.groupBy("service_month").agg(
        F.sum("planned_stop_count").cast("bigint").alias("stops"))
    median = monthly.agg(F.median("stops")).scalar()
    return monthly.where(F.col("stops") < F.lit(factor) * median)


def type_map_contradictions(classified: DataFrame, min_stops: int = config.TYPE_MAP_MIN_STOPS,
                            min_share: float = config.TYPE_MAP_DISAGREE_SHARE) -> DataFrame:
    """Seed codes whose group disagrees with the line names of most of their labelled stops."""
    labelled = classified.where(~F.col("is_junk")
                                & F.col("code_train_group").isin(*config.REGROUPABLE)
                                & F.col("line_train_group").isNotNull())
    per_line = labelled.groupBy("train_type", "code_train_group", "line_train_group").agg(
        F.count(F.lit(1)).alias("n"))
    agg = per_line.groupBy("train_type", "code_train_group").agg(
        F.sum("n").alias("labelled_stops"),
        F.sum(F.when(F.col("line_train_group") != F.col("code_train_group"), F.col("n"))
              .otherwise(0)).alias("disagree"),
        F.min(F.struct((-F.col("n")).alias("k"), "line_train_group")).alias("mode"))
    share = F.col("disagree") / F.col("labelled_stops")
    return (agg.where((F.col("labelled_stops") >= min_stops) & (share >= min_share))
            .select("train_type", "code_train_group",
                    F.col("mode.line_train_group").alias("usual_line_group"),
                    F.col("labelled_stops").cast("bigint").alias("labelled_stops"),
                    round_half_up(share, 3).alias("share_disagreeing")))


def standard_checks(m) -> list[Check]:
    """Every check of the monthly build over a model with dims, fact and marts."""
    groups = ("ICE", "IC/EC", "RE", "RB", "S", "Bus", "Other")
    return [
        Check("relationships", "error", relationships(m.fact, m.dim_station, m.dim_train_type,
                                                      m.dim_date, m.dim_hour)),
        Check("delay_bands_add_up", "error", bands_add_up(m.state_month_type)),
        Check("delay_sources_add_up", "error", sources_add_up(m.delay_sources)),
        Check("few_unmapped_train_types", "warn", unmapped_types(m.fact)),
        Check("area_full_weeks", "error", weeks_outside(m.area_weekly, m.fact)),
        Check("lines_prefixed", "error", unprefixed_lines(m.fact)),
        Check("no_partial_months", "error", partial_months(m.state_month_type)),
        Check("train_type_map_matches_lines", "warn", type_map_contradictions(m.classified)),
        Check("unique_stop_event_id", "error", unique(m.fact, "stop_event_id")),
        Check("not_null_stop_event_id", "error", not_null(m.fact, "stop_event_id")),
        Check("unique_station_key", "error", unique(m.dim_station, "station_key")),
        Check("not_null_station_state", "error", not_null(m.dim_station, "federal_state")),
        Check("unique_train_type_key", "error", unique(m.dim_train_type, "train_type_key")),
        Check("unique_line_key", "error", unique(m.dim_line, "line_key")),
        Check("unique_date_key", "error", unique(m.dim_date, "date_key")),
        Check("accepted_train_group", "error", accepted_values(m.fact, "train_group", groups)),
        Check("unique_state_month_type", "error",
              unique(m.state_month_type, "federal_state", "service_month", "train_group")),
        Check("unique_station_month_type", "error",
              unique(m.station_month_type, "station_key", "service_month", "train_group")),
        Check("unique_delay_sources", "error",
              unique(m.delay_sources, "service_month", "train_group", "ends_late")),
        Check("accepted_time_slot", "error",
              accepted_values(m.area_weekly, "time_slot", ("Weekday peak", "Off-peak"))),
    ]


def release_checks(m, tables: dict[str, DataFrame]) -> list[Check]:
    """The checks that decide whether `tables` (by name) may be published: errors block, warnings
    do not."""
    fact, monthly = tables["fct_stop_event"], tables["agg_state_month_type"]
    dimensions = (tables[name] for name in ("dim_station", "dim_train_type", "dim_date", "dim_hour"))
    return [
        Check("dq_relationships", "error", relationships(fact, *dimensions)),
        Check("dq_bands", "error", bands_add_up(monthly)),
        Check("dq_sources", "error", sources_add_up(tables["agg_delay_sources"])),
        Check("dq_full_weeks", "error", weeks_outside(tables["agg_area_weekly"], fact)),
        Check("dq_lines", "error", unprefixed_lines(fact)),
        Check("dq_partial_months", "error", partial_months(monthly)),
        Check("dq_columns", "error", column_violations(tables).where("violations > 0")),
        Check("dq_unmapped", "warn", unmapped_types(fact)),
        Check("dq_type_map", "warn", type_map_contradictions(m.classified)),
    ]


def dq_report(checks: list[Check]) -> DataFrame:
    """One row per check: name, severity, outcome (pass, fail or warn) and failing rows."""
    out = None
    for c in checks:
        failing = c.rows.agg(F.count(F.lit(1)).alias("failing_rows"))
        row = failing.select(
            F.lit(c.name).alias("check_name"), F.lit(c.severity).alias("severity"),
            F.when(F.col("failing_rows") == 0, "pass")
            .otherwise("fail" if c.severity == "error" else "warn").alias("status"),
            "failing_rows")
        out = row if out is None else out.unionByName(row)
    return out


def check_summary(report: DataFrame) -> DataFrame:
    """Counts of pass, fail and warn outcomes."""
    return report.agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if(F.col("status") == "pass").alias("passed"),
        F.count_if(F.col("status") == "fail").alias("failed"),
        F.count_if(F.col("status") == "warn").alias("warned"))
