"""The timetable model: input tables under one folder and every derived DataFrame.

`TimetableModel` only wires operators together. Each property builds a lazy DataFrame once per
model object; Spark plans and runs it when an action is called, with column pruning and filter
pushdown reaching the Parquet scans of the raw stop files. Only the size checks of the broadcast
dimensions and the range of source months are computed when first used. Reports that need the fact
many times work on a model of written tables (see plans.build).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from railtally import config
from railtally.functions import checked_broadcast
from railtally.operators import dims, marts, staging, trips
from railtally.sources import stations, tables


class TimetableModel:
    """Inputs read from `data_dir/<table>.parquet` and everything derived from them.

    Paths of single tables can be overridden (for example with a glob of monthly stop files).
    """

    def __init__(self, spark: SparkSession, data_dir: str, *, stop_history: str | None = None,
                 area: str = config.DEFAULT_AREA):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.area = area
        self._stop_path = stop_history

    def path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    # Inputs ----------------------------------------------------------------------------------

    @cached_property
    def stored_stops(self) -> DataFrame:
        """The stop files with the columns and types they are stored with."""
        return tables.stored_stop_history(self.spark, self._stop_path or self.path("stop_history"))

    @cached_property
    def stop_history(self) -> DataFrame:
        return tables.read_stop_history(self.spark, self._stop_path or self.path("stop_history"))

    @cached_property
    def station_pages(self) -> DataFrame:
        return tables.read_station_pages(self.spark, self.path("station_pages"))

    @cached_property
    def state_overrides(self) -> DataFrame:
        return tables.read_state_overrides(self.spark, self.path("state_overrides"))

    @cached_property
    def train_type_map(self) -> DataFrame:
        return checked_broadcast(tables.read_train_type_map(self.spark, self.path("train_type_map")))

    @cached_property
    def feed_snapshots(self) -> DataFrame:
        return tables.read_feed_snapshots(self.spark, self.path("feed_snapshots"))

    @cached_property
    def call_log(self) -> DataFrame:
        return tables.read_call_log(self.spark, self.path("call_log"))

    # Stations ---------------------------------------------------------------------------------

    @cached_property
    def station_map(self) -> DataFrame:
        """Station code map, marked for broadcast after a size check."""
        return checked_broadcast(stations.station_map(self.station_pages, self.state_overrides))

    # Staging and fact -------------------------------------------------------------------------

    @cached_property
    def staged(self) -> DataFrame:
        return staging.stage_stops(self.stop_history)

    @cached_property
    def classified(self) -> DataFrame:
        return staging.classify(self.staged, self.train_type_map)

    @cached_property
    def fact(self) -> DataFrame:
        """The stop-event fact."""
        return staging.stop_events(self.classified)

    @cached_property
    def rail_events(self) -> DataFrame:
        return marts.rail_events(self.fact, self.station_map)

    # Dimensions -------------------------------------------------------------------------------

    @cached_property
    def dim_station(self) -> DataFrame:
        return dims.dim_station(self.station_map)

    @cached_property
    def dim_train_type(self) -> DataFrame:
        return dims.dim_train_type(self.train_type_map)

    @cached_property
    def dim_line(self) -> DataFrame:
        return dims.dim_line(self.classified)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dims.dim_date(self.fact)

    @cached_property
    def dim_hour(self) -> DataFrame:
        return dims.dim_hour(self.spark)

    # Marts ------------------------------------------------------------------------------------

    @cached_property
    def state_month_type(self) -> DataFrame:
        return marts.state_month_type(self.rail_events)

    @cached_property
    def station_month_type(self) -> DataFrame:
        return marts.station_month_type(self.rail_events)

    @cached_property
    def state_hour_weekday(self) -> DataFrame:
        return marts.state_hour_weekday(self.rail_events)

    @cached_property
    def area_weekly(self) -> DataFrame:
        return marts.area_weekly(self.rail_events, self.fact, self.area)

    @cached_property
    def hourly_coverage(self) -> DataFrame:
        return marts.hourly_coverage(self.fact)

    @cached_property
    def month_coverage(self) -> DataFrame:
        return marts.month_coverage(self.fact)

    # Trips ------------------------------------------------------------------------------------

    @cached_property
    def trip_stops(self) -> DataFrame:
        """Stops of all rebuilt trips."""
        return trips.trip_stops(self.fact)

    @cached_property
    def trips(self) -> DataFrame:
        return trips.trip_decomposition(self.trip_stops)

    @cached_property
    def delay_sources(self) -> DataFrame:
        return trips.delay_sources(self.trips)

    @cached_property
    def station_delay_gain(self) -> DataFrame:
        return trips.station_delay_gain(self.trip_stops, self.station_map)

    @cached_property
    def delay_along_route(self) -> DataFrame:
        return trips.delay_along_route(self.trip_stops)
