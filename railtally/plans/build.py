"""Builds that write tables: the station map, the trip marts and the monthly full build.

Each build writes under an output folder it is given. Tables read again later are written once
and read back, which cuts the lineage (an executor lost later recomputes from the written table,
not from the raw files) and lets several marts share one trip rebuild.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.functions import checked_broadcast, month_label
from railtally.operators import quality, staging, trips
from railtally.plans.model import TimetableModel
from railtally.plans.publish import Releases
from railtally.sources import stations

PUBLISHED_MARTS = ("agg_state_month_type", "agg_station_month_type", "agg_area_weekly",
                   "agg_state_hour_weekday", "agg_month_coverage", "agg_delay_sources",
                   "agg_station_delay_gain", "agg_delay_along_route")


# Marts of the fact and the trip stops alone: they stay as they are when the station map changes.
MARTS_WITHOUT_STATIONS = {"month_coverage": "agg_month_coverage", "delay_sources": "agg_delay_sources",
                          "delay_along_route": "agg_delay_along_route"}


class BuildFailed(RuntimeError):
    """An input check failed before the build could start."""


def _write(df: DataFrame, path: str, *partition_by: str, compression: str = "zstd") -> None:
    # Every table of a build goes to its own new path; an existing path is an error, never
    # something to replace.
    writer = df.write.mode("errorifexists").option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def build_station_map(m: TimetableModel, out: str, require_complete: bool = True) -> DataFrame:
    """Write the station map with its quarantine, rejected overrides and a one-row report.

    Raises when the pages are incomplete (a page missing or empty) and `require_complete`.
    """
    pages, overrides = m.station_pages, m.state_overrides
    report = (stations.page_completeness(pages)
              .join(stations.stations_without_codes(pages), how="left"))
    row = report.first()
    if require_complete and not row["is_complete"]:
        raise BuildFailed(f"station pages incomplete: {row.asDict()}")
    _write(report, f"{out}/station_map_report")
    _write(stations.directory_quarantine(pages), f"{out}/station_map_quarantine")
    judged = stations.judged_overrides(pages, overrides)
    _write(judged.where(F.col("decision").startswith("rejected")), f"{out}/override_rejects")
    _write(stations.station_map(pages, overrides), f"{out}/station_map")
    return m.spark.read.parquet(f"{out}/station_map")


def _read_months(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).withColumn("service_month", F.col("service_month").cast("date"))


def write_fact(m: TimetableModel, path: str) -> DataFrame:
    """Write the stop-event fact partitioned by service_month and return it as written."""
    _write(m.fact, path, "service_month")
    return _read_months(m.spark, path).select(*staging.FACT_COLUMNS)


def write_trip_stops(m: TimetableModel, path: str) -> DataFrame:
    """Rebuild trips and write their stops, regrouped so that a month has few and even files."""
    held: list[DataFrame] = []
    try:
        stops = trips.trip_stops(m.fact, hold=held)
        _write(stops.hint("rebalance", F.col("service_month")), path, "service_month")
    finally:
        for df in held:
            df.unpersist()
    return _read_months(m.spark, path)


def build_trip_marts(m: TimetableModel, out: str) -> DataFrame:
    """Write trip stops once, then the trips and the three trip marts from them."""
    stops = write_trip_stops(m, f"{out}/trip_stops")
    decomposed = trips.trip_decomposition(stops)
    _write(decomposed, f"{out}/trip_delay", "service_month")
    decomposed = _read_months(m.spark, f"{out}/trip_delay")
    _write(trips.delay_sources(decomposed), f"{out}/agg_delay_sources")
    _write(trips.station_delay_gain(stops, m.station_map), f"{out}/agg_station_delay_gain")
    _write(trips.delay_along_route(stops), f"{out}/agg_delay_along_route")
    return decomposed.select("service_month", "ride_id", "trip_seq", "train_group",
                             "origin_late_min", "running_added_min", "running_recovered_min",
                             "dwell_added_min", "dwell_recovered_min", "final_late_min",
                             "ends_late")


class _WrittenModel(TimetableModel):
    """A model in which some tables are given, as written, instead of derived."""

    def __init__(self, base: TimetableModel, **written: DataFrame):
        super().__init__(base.spark, base.data_dir, area=base.area)
        self.__dict__.update(stop_history=base.stop_history, train_type_map=base.train_type_map,
                             **written)


def written_model(base: TimetableModel, out: str) -> TimetableModel:
    """The same model with the fact and the trip stops written under `out`, for reports that read
    them many times."""
    m = _WrittenModel(base, fact=write_fact(base, f"{out}/fct_stop_event"),
                      station_map=base.station_map)
    m.__dict__["trip_stops"] = write_trip_stops(m, f"{out}/trip_stops")
    return m


def checked_tables(m: TimetableModel) -> dict[str, DataFrame]:
    """The tables that column rules refer to, by name."""
    return {"dim_station": m.dim_station, "dim_train_type": m.dim_train_type, "dim_line": m.dim_line,
            "dim_date": m.dim_date, "dim_hour": m.dim_hour, "fct_stop_event": m.fact,
            "agg_state_month_type": m.state_month_type, "agg_station_month_type": m.station_month_type,
            "agg_state_hour_weekday": m.state_hour_weekday, "agg_area_weekly": m.area_weekly,
            "agg_month_coverage": m.month_coverage, "agg_delay_sources": m.delay_sources,
            "agg_station_delay_gain": m.station_delay_gain, "agg_delay_along_route": m.delay_along_route}


def monthly_build(spark: SparkSession, data_dir: str, out: str, gate: bool = True,
                  stop_history: str | None = None, releases: str | None = None) -> DataFrame:
    """Full build: station map, fact, dimensions, marts, checks and the run status.

    The fact is written partitioned by service_month; marts are written as zstd Parquet under
    `out/staging`, checked, and published as a new version only when no error check failed (with
    `gate`). `releases` is the lasting folder of versions (see publish.Releases), by default
    `out/published`. The data-quality report, check summary and run status are always written beside
    them; the run status of the marts built in this run, which also holds the counts of passed and
    failed checks, is returned without these. `stop_history` may name
    the monthly stop files (a folder or glob) when they do not sit in `data_dir`.
    """
    base = TimetableModel(spark, data_dir, stop_history=stop_history)
    station_map = build_station_map(base, f"{out}/stations")
    m = _WrittenModel(base, fact=write_fact(base, f"{out}/fct_stop_event"),
                      station_map=checked_broadcast(station_map))
    for name in ("dim_station", "dim_train_type", "dim_line", "dim_date", "dim_hour"):
        _write(getattr(m, name), f"{out}/{name}")
    _write(m.hourly_coverage, f"{out}/staging/agg_hourly_coverage")
    build_trip_marts(m, f"{out}/staging")
    marts = {
        "agg_state_month_type": m.state_month_type,
        "agg_station_month_type": m.station_month_type,
        "agg_area_weekly": m.area_weekly,
        "agg_state_hour_weekday": m.state_hour_weekday,
        "agg_month_coverage": m.month_coverage,
    }
    for name, df in marts.items():
        _write(df, f"{out}/staging/{name}")
    written = {name: spark.read.parquet(f"{out}/staging/{name}") for name in PUBLISHED_MARTS}
    m.__dict__.update({
        "state_month_type": written["agg_state_month_type"],
        "station_month_type": written["agg_station_month_type"],
        "area_weekly": written["agg_area_weekly"],
        "delay_sources": written["agg_delay_sources"],
    })
    report = quality.dq_report(quality.standard_checks(m))
    _write(report, f"{out}/dq_report", compression="snappy")
    report = spark.read.parquet(f"{out}/dq_report")
    _write(quality.check_summary(report), f"{out}/check_summary", compression="snappy")
    checks = spark.read.parquet(f"{out}/check_summary").first().asDict()
    status = run_status(spark, written, base.staged)
    _write(status.withColumns({name: F.lit(count) for name, count in checks.items()}),
           f"{out}/run_status", compression="snappy")
    status = spark.read.parquet(f"{out}/run_status")
    failed = [r[0] for r in report.where(F.col("status") == "fail").select("check_name").collect()]
    if not (failed and gate):
        published = Releases(spark, releases or f"{out}/published")
        published.switch(published.write({**written, "run_status": status}))
    return status.drop(*checks)


def release_attempt(m: TimetableModel, releases: Releases) -> list[tuple[str, str, int, bool]]:
    """Write a model's marts as a new version and show it to readers if no blocking check objects.
    The model then has the marts that need no station map as written.

    Returns per check its name, severity and findings, and whether the version was published.
    """
    tables = checked_tables(m)
    path = releases.write({name: tables[name] for name in PUBLISHED_MARTS})
    written = {name: m.spark.read.parquet(f"{path}/{name}") for name in PUBLISHED_MARTS}
    m.__dict__.update({name: written[mart] for name, mart in MARTS_WITHOUT_STATIONS.items()})
    report = quality.dq_report(quality.release_checks(m, tables | written)).collect()  # one row per check
    _write(run_status(m.spark, written, m.staged), f"{path}/run_status")
    published = all(r.status != "fail" for r in report)
    if published:
        releases.switch(path)
    return [(r.check_name, r.severity, r.failing_rows, published) for r in report]


def with_candidates(m: TimetableModel, path: str) -> TimetableModel:
    """The model with a name and state for station codes that the map lacks, as far as their
    neighbours on the line suggest one; the wider map is written to `path`."""
    known = m.station_map
    added = (stations.override_candidates(m.stop_history, m.trip_stops, known)
             .where(F.col("suggested_state").isNotNull())
             .select("eva", F.coalesce("station_name", "eva").alias("station_name"),
                     F.col("suggested_state").alias("federal_state"), F.lit("suggested").alias("mapping_source")))
    _write(known.unionByName(added, allowMissingColumns=True), path)
    return _WrittenModel(m, fact=m.fact, trip_stops=m.trip_stops,
                         station_map=checked_broadcast(m.spark.read.parquet(path)),
                         **{name: getattr(m, name) for name in MARTS_WITHOUT_STATIONS})


def run_status(spark: SparkSession, published: dict[str, DataFrame],
               staged: DataFrame) -> DataFrame:
    """One row per published mart: its row count, the event month range of the state mart and
    the source month range of the stop files."""
    events = published["agg_state_month_type"].agg(
        F.struct(F.min("service_month").alias("lo"), F.max("service_month").alias("hi"))).scalar()
    sources = staged.agg(F.struct(month_label(F.min("source_month")).alias("lo"),
                                  month_label(F.max("source_month")).alias("hi"))).scalar()
    counts = None
    for name, df in published.items():
        row = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("mart"),
                                                                   "row_count")
        counts = row if counts is None else counts.unionByName(row)
    return counts.select(
        "mart", "row_count",
        events.getField("lo").cast("date").alias("event_month_start"),
        events.getField("hi").cast("date").alias("event_month_end"),
        sources.getField("lo").alias("source_month_start"),
        sources.getField("hi").alias("source_month_end"))
