"""Jobs: one function per report or table, each taking (spark, data_dir).

`data_dir` is a folder holding the input tables as `<name>.parquet` (stop_history,
station_pages, state_overrides, train_type_map, feed_snapshots, call_log). Every job returns a
lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.operators import (analyses, column_checks, connections, marts, profile, quality, question_sheet,
                                 releases, reports, routes, staging, trips)
from railtally.plans import build
from railtally.plans import views as views_mod
from railtally.plans.model import TimetableModel
from railtally.plans.publish import Releases
from railtally.session import run_folder
from railtally.sources import months, stations
from railtally.streaming import feed, hubs


# Station directory ------------------------------------------------------------------------------

def station_eva_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directory pages flattened to one row per listed station code."""
    return stations.station_eva_map(TimetableModel(spark, data_dir).station_pages)


def station_map_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated codes, codes without a state and stations without any code."""
    return stations.station_map_violations(TimetableModel(spark, data_dir).station_pages)


def page_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the fetched pages hold every station the directory reports."""
    return stations.page_completeness(TimetableModel(spark, data_dir).station_pages)


def override_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of each curated override against the directory."""
    m = TimetableModel(spark, data_dir)
    return stations.override_outcomes(m.station_pages, m.state_overrides)


def station_map_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station code map into a new folder of the work folder: page check, quarantine
    of repeated codes and codes without state, rejected overrides with reasons, a report with
    the count of stations without codes, and the map itself, which is returned."""
    return build.build_station_map(TimetableModel(spark, data_dir), run_folder(spark, "station-map"))


def eva_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct normalised station codes of the stop records covered by the map."""
    m = TimetableModel(spark, data_dir)
    return stations.eva_coverage(m.stop_history, m.station_map)


# Source months ----------------------------------------------------------------------------------

def months_to_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source months not processed yet (none processed)."""
    return months.months_to_process(TimetableModel(spark, data_dir).stop_history)


def source_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the newest source month is more than 40 days old."""
    return months.source_staleness(TimetableModel(spark, data_dir).stop_history)


def month_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month between the first and last source month."""
    return months.month_spine(TimetableModel(spark, data_dir).stop_history)


# Staging and fact -----------------------------------------------------------------------------

def normalize_eva(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw station code with its normalised form."""
    return staging.eva_normalisation(TimetableModel(spark, data_dir).stop_history)


def stg_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged stop records."""
    return TimetableModel(spark, data_dir).staged.select(*staging.STAGED_COLUMNS)


def classify_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train group of every staged stop."""
    return TimetableModel(spark, data_dir).classified.select(
        "stop_record_id", "train_type", F.col("staged_line_number").alias("line_number"),
        "code_train_group", "is_mapped_type", "line_train_group", "train_group")


def prefixed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line names with the group prefix added to bare numbers."""
    return TimetableModel(spark, data_dir).classified.select("stop_record_id", "train_group",
                                                     "line_number")


def classified_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grouped-by-line, junk and rail-service flags of every classified stop."""
    return TimetableModel(spark, data_dir).classified.select(
        "stop_record_id", "is_grouped_by_line", "is_junk", "is_rail_service")


def delay_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival and departure delay of every record in whole minutes."""
    return staging.delay_minutes(TimetableModel(spark, data_dir).stop_history)


def fct_stop_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stop-event fact, written partitioned by service_month into a new folder of the work
    folder and returned as written."""
    return build.write_fact(TimetableModel(spark, data_dir), run_folder(spark, "stop-event-fact"))


# Dimensions -----------------------------------------------------------------------------------

def dim_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station dimension."""
    return TimetableModel(spark, data_dir).dim_station


def dim_train_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train type dimension with the two sentinel keys."""
    return TimetableModel(spark, data_dir).dim_train_type


def dim_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line dimension."""
    return TimetableModel(spark, data_dir).dim_line


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar between the fact's first and last service date."""
    return TimetableModel(spark, data_dir).dim_date


def dim_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour-of-day dimension."""
    return TimetableModel(spark, data_dir).dim_hour


# Marts ------------------------------------------------------------------------------------------

def agg_state_month_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Punctuality, bands and cancellations per state, month and group."""
    return TimetableModel(spark, data_dir).state_month_type


def delay_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay band of every counted arrival."""
    return marts.delay_bands(TimetableModel(spark, data_dir).rail_events)


def agg_station_month_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Punctuality and cancellations per station code, month and group."""
    return TimetableModel(spark, data_dir).station_month_type


def agg_state_hour_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per state, month, group, ISO weekday and hour."""
    return TimetableModel(spark, data_dir).state_hour_weekday


def agg_area_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly punctuality in the default area by line, station and group."""
    return TimetableModel(spark, data_dir).area_weekly


def time_slot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops per month in weekday peak versus off-peak."""
    return marts.time_slot_counts(TimetableModel(spark, data_dir).fact)


def agg_hourly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay and change-time coverage per hour and group."""
    return TimetableModel(spark, data_dir).hourly_coverage


def agg_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours with data, low-data hours and volume completeness per month."""
    return TimetableModel(spark, data_dir).month_coverage


# Trips ------------------------------------------------------------------------------------------

def trip_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip stop with lateness, gains, completeness and route position."""
    return TimetableModel(spark, data_dir).trip_stops.select(*trips.TRIP_STOP_COLUMNS)


def sessionize_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip number of every trip stop within its ride and month."""
    return TimetableModel(spark, data_dir).trip_stops.select(
        "stop_event_id", "service_month", "ride_id", "starts_new_trip", "trip_seq")


def trip_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounds, counts and completeness per trip."""
    return trips.trip_completeness(TimetableModel(spark, data_dir).trip_stops)


def route_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of every trip stop along its route in 10 % steps."""
    return TimetableModel(spark, data_dir).trip_stops.select("stop_event_id", "route_pct")


def running_dwell_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lateness gained between stops and while standing, per trip stop."""
    return TimetableModel(spark, data_dir).trip_stops.select(
        "stop_event_id", "prev_departure_late_min", "running_gain_min", "dwell_gain_min")


def delay_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured trip stops flagged where a train first becomes six minutes late."""
    return trips.delay_starts(TimetableModel(spark, data_dir).trip_stops)


def trip_delay_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per complete trip: origin, running and dwell parts of the final lateness.

    Writes the trip stops once under a new folder of the work folder, then the trips and the
    three trip marts from them; returns the trips.
    """
    return build.build_trip_marts(TimetableModel(spark, data_dir), run_folder(spark, "trip-build"))


def agg_delay_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin, running and dwell minutes per month, group and whether trips ended late."""
    return TimetableModel(spark, data_dir).delay_sources


def agg_station_delay_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lateness added and recovered at each station by name, state, month and group."""
    return TimetableModel(spark, data_dir).station_delay_gain


def agg_delay_along_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lateness along the route in 10 % steps."""
    return TimetableModel(spark, data_dir).delay_along_route


# Reports over the marts -----------------------------------------------------------------------

def state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state over all months: counts and the three shares."""
    return reports.state_summary(TimetableModel(spark, data_dir).state_month_type)


def station_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations worst on-time share first."""
    return reports.station_ranking(TimetableModel(spark, data_dir).station_month_type)


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures over all state-month-type rows."""
    return reports.headline_kpis(TimetableModel(spark, data_dir).state_month_type)


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures per month."""
    return reports.monthly_kpis(TimetableModel(spark, data_dir).state_month_type)


def delay_added_per_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes added per measured stop."""
    return reports.delay_added_per_stop(TimetableModel(spark, data_dir).station_delay_gain)


def monthly_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time share and average delay per month and group."""
    return reports.monthly_by_type(TimetableModel(spark, data_dir).state_month_type)


def cancellations_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled share per group, most cancelled first."""
    return reports.cancellations_by_type(TimetableModel(spark, data_dir).state_month_type)


def weekly_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly totals per area line."""
    return reports.weekly_items(TimetableModel(spark, data_dir).area_weekly)


def data_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months with at least 24 low-data hours."""
    return reports.data_gaps(TimetableModel(spark, data_dir).month_coverage)


def delay_sources_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of added lateness of late trips per group."""
    return reports.delay_sources_summary(TimetableModel(spark, data_dir).delay_sources)


def along_route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late share and average lateness by group and route position."""
    return reports.along_route_summary(TimetableModel(spark, data_dir).delay_along_route)


def station_gain_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations by lateness minutes added."""
    return reports.station_gain_ranking(TimetableModel(spark, data_dir).station_delay_gain)


def top_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of added minutes held by the top 5 % of stations."""
    return reports.top_share(TimetableModel(spark, data_dir).station_delay_gain)


def delay_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned arrivals by outcome bucket."""
    return reports.delay_breakdown(TimetableModel(spark, data_dir).state_month_type)


def delay_breakdown_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome buckets per group."""
    return reports.delay_breakdown(TimetableModel(spark, data_dir).state_month_type, by_group=True)


def hour_weekday_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time share for every weekday and hour."""
    return reports.hour_weekday_grid(TimetableModel(spark, data_dir).state_hour_weekday)


def best_worst_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best and worst weekday-hour slot."""
    grid = reports.hour_weekday_grid(TimetableModel(spark, data_dir).state_hour_weekday)
    return reports.best_worst_slot(grid)


def state_range_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest state per month and group."""
    return reports.state_range_by_month(TimetableModel(spark, data_dir).state_month_type)


def monthly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change of the on-time share per group."""
    return reports.monthly_change(
        reports.monthly_by_type(TimetableModel(spark, data_dir).state_month_type))


def state_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """States ranked by on-time share with the difference from the national share."""
    return reports.state_ranking(reports.state_summary(TimetableModel(spark, data_dir).state_month_type))


def state_map_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every mapped state with its summary values, states without data kept."""
    m = TimetableModel(spark, data_dir)
    return reports.state_map_values(m.station_map, reports.state_summary(m.state_month_type))


def concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of added minutes and of measured stops held by the top 5 % of stations."""
    return reports.concentration(TimetableModel(spark, data_dir).station_delay_gain)


def cancellations_vs_national(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled share per group in the default area beside the national share."""
    return reports.cancellations_vs_national(TimetableModel(spark, data_dir).state_month_type)


def worst_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled share per area station and its worst week."""
    return reports.worst_week(TimetableModel(spark, data_dir).area_weekly)


def line_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area lines with on-time share, delay, arrivals and weekly trend."""
    return reports.line_table(TimetableModel(spark, data_dir).area_weekly)


def multi_type_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area stations served by more than one group."""
    return reports.multi_type_stations(TimetableModel(spark, data_dir).area_weekly)


def items_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area stations ranked by stop volume."""
    return reports.items_by_volume(TimetableModel(spark, data_dir).area_weekly)


def line_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area S lines with at least 100 arrivals."""
    return reports.line_family(TimetableModel(spark, data_dir).area_weekly)


def data_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last month with data and incomplete months."""
    m = TimetableModel(spark, data_dir)
    return reports.data_period(m.state_month_type, m.month_coverage)


def available_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months present in the state mart."""
    return reports.available_months(TimetableModel(spark, data_dir).state_month_type)


def delay_added_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes added per measured stop by month, area and national."""
    return reports.delay_added_by_month(TimetableModel(spark, data_dir).station_delay_gain)


# Data quality -----------------------------------------------------------------------------------

def dq_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    m = TimetableModel(spark, data_dir)
    return quality.relationships(m.fact, m.dim_station, m.dim_train_type, m.dim_date, m.dim_hour)


def dq_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.bands_add_up(TimetableModel(spark, data_dir).state_month_type)


def dq_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.sources_add_up(TimetableModel(spark, data_dir).delay_sources)


def dq_unmapped(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unmapped_types(TimetableModel(spark, data_dir).fact)


def dq_full_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    m = TimetableModel(spark, data_dir)
    return quality.weeks_outside(m.area_weekly, m.fact)


def dq_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unprefixed_lines(TimetableModel(spark, data_dir).fact)


def dq_partial_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.partial_months(TimetableModel(spark, data_dir).state_month_type)


def dq_type_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.type_map_contradictions(TimetableModel(spark, data_dir).classified)


def dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome and failing-row count of every check. The fact and the trip stops are written
    first, as many checks read them."""
    m = build.written_model(TimetableModel(spark, data_dir), run_folder(spark, "checks"))
    return quality.dq_report(quality.standard_checks(m))


def check_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass, fail and warn counts over all checks."""
    return quality.check_summary(dq_report(spark, data_dir))


def dq_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of every column rule on the dimensions, the fact and the marts."""
    m = build.written_model(TimetableModel(spark, data_dir), run_folder(spark, "column-checks"))
    return column_checks.column_violations(build.checked_tables(m))


def ride_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unevenly rows are spread over rides, per month."""
    return analyses.ride_skew_profile(trips.trip_candidates(TimetableModel(spark, data_dir).fact))


# Connections and releases -----------------------------------------------------------------------

def connection_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the next long-distance train is missed, per station."""
    return connections.connection_reliability(TimetableModel(spark, data_dir).rail_events)


def release_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published figures that each new monthly stop file changed."""
    m = TimetableModel(spark, data_dir)
    fact = staging.stop_events(m.classified, extra=("source_month",))
    return releases.release_revisions(marts.rail_events(fact, m.station_map), m.staged)


def override_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names and states proposed for station codes that the map lacks."""
    m = TimetableModel(spark, data_dir)
    return stations.override_candidates(m.stop_history, m.trip_stops, m.station_map)


def hub_settlement_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after the expected arrival a hub's stops settle."""
    return hubs.settlement_lag(TimetableModel(spark, data_dir).feed_snapshots)


def agg_section_delay_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lateness that trains add and recover between neighbouring stops."""
    m = TimetableModel(spark, data_dir)
    return routes.section_delay_gain(m.trip_stops, m.station_map)


def delay_start_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many later stops a delay makes late, by the station where it starts."""
    m = TimetableModel(spark, data_dir)
    return routes.delay_start_reach(m.trip_stops, m.station_map)


def recurring_late_trains(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and how late each regular train ends, and where its delay usually begins."""
    fact = TimetableModel(spark, data_dir).fact
    return routes.recurring_late_trains(trips.trip_stops(fact, extra=("train_number",)))


def state_question_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recurring questions answered for every state and train group."""
    m = TimetableModel(spark, data_dir)
    return question_sheet.state_question_sheet(
        m.state_month_type, m.state_hour_weekday, m.station_month_type, m.station_delay_gain)


# Source profile ---------------------------------------------------------------------------------

def rows_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.rows_per_file(TimetableModel(spark, data_dir).stop_history)


def null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_rates(TimetableModel(spark, data_dir).stop_history)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.duplicate_keys(TimetableModel(spark, data_dir).stop_history)


def junk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.junk_counts(TimetableModel(spark, data_dir).stop_history)


def change_without_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.change_without_plan(TimetableModel(spark, data_dir).stop_history)


def type_codes_top(spark: SparkSession, data_dir: str) -> DataFrame:
    m = TimetableModel(spark, data_dir)
    return profile.type_codes_top(m.stop_history, m.train_type_map)


def type_group_share(spark: SparkSession, data_dir: str) -> DataFrame:
    m = TimetableModel(spark, data_dir)
    return profile.type_group_share(m.stop_history, m.train_type_map)


def area_line_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    m = TimetableModel(spark, data_dir)
    return profile.area_line_stations(m.stop_history, m.station_map)


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.schema_report(TimetableModel(spark, data_dir).stored_stops)


def hourly_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.hourly_gap_report(TimetableModel(spark, data_dir).stop_history)


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    m = TimetableModel(spark, data_dir)
    return profile.source_profile(m.stop_history, m.train_type_map, m.stored_stops)


# Analyses ---------------------------------------------------------------------------------------

def stop_spacing(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.stop_spacing(TimetableModel(spark, data_dir).trip_stops)


def regroup_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.regroup_matrix(TimetableModel(spark, data_dir).classified)


def cancellation_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.cancellation_methods(TimetableModel(spark, data_dir).rail_events)


def recovery_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.recovery_share(TimetableModel(spark, data_dir).delay_sources)


def monthly_share_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.monthly_share_range(TimetableModel(spark, data_dir).delay_sources)


def ends_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.ends_on_time(
        reports.along_route_summary(TimetableModel(spark, data_dir).delay_along_route))


def trip_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.trip_quality(TimetableModel(spark, data_dir).trip_stops)


def rate_without_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.rate_without_month(TimetableModel(spark, data_dir).state_month_type)


# Builds that write tables -----------------------------------------------------------------------

def monthly_mart_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full build into a new folder under the session's work folder; returns the run status."""
    return build.monthly_build(spark, data_dir, run_folder(spark, "monthly-build"))


def publish_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the marts in two attempts: with the station map as it is, and with the proposals for
    codes it lacks. One row per attempt and check."""
    run = run_folder(spark, "release")
    published = Releases(spark, f"{run}/releases")
    m = build.written_model(TimetableModel(spark, data_dir), run)
    rows, current = [], None
    for attempt in (1, 2):
        if attempt == 2:
            m = build.with_candidates(m, f"{run}/station_map")
        checks = build.release_attempt(m, published)
        current = attempt if checks[0][3] else current
        rows += [(attempt, *check[:4], current) for check in checks]
    return spark.createDataFrame(
        rows, "attempt int, check_name string, severity string, findings bigint, published boolean, current_attempt int")


def forecast_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast versus settled on-time shares per hub and for all hubs."""
    snapshots = TimetableModel(spark, data_dir).feed_snapshots
    return feed.forecast_bias(snapshots, feed.settled_delays(snapshots))


# Semantic views and named questions -------------------------------------------------------------

def semantic_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the six question views as temporary views; returns their catalog."""
    views = views_mod.semantic_views(TimetableModel(spark, data_dir))
    views_mod.register_views(views)
    return views_mod.view_catalog(spark, views)


def named_question_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected answers of the named questions over the semantic views."""
    m = build.written_model(TimetableModel(spark, data_dir), run_folder(spark, "questions"))
    return views_mod.question_corpus(spark, views_mod.semantic_views(m))
