"""Reports over the marts: summaries, rankings, breakdowns and trends.

The marts hold additive counts, so every report sums counts first and divides afterwards; a
ratio is never averaged. Reports read small marts (thousands of rows), yet they are still
DataFrame aggregations, so they run where the marts live. Global rankings order one small,
already-aggregated table (states, stations, slots) whose size is bounded by the station
directory, not by the stop records.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtally import config
from railtally.functions import month_label, pct


def _in_months(df: DataFrame, first: str | None, last: str | None,
               column: str = "service_month") -> DataFrame:
    label = month_label(column)
    if first:
        df = df.where(label >= first)
    if last:
        df = df.where(label <= last)
    return df


def _in_set(df: DataFrame, column: str, values: Iterable[str] | None) -> DataFrame:
    if values is None:
        return df
    return df.where(F.col(column).isin(*list(values)))


def select_rows(mart: DataFrame, state: str | None = None, first: str | None = None,
                last: str | None = None, groups: Iterable[str] | None = None,
                months: Iterable[str] | None = None) -> DataFrame:
    """Mart rows of one state (optional), a month range or month set, and a set of groups."""
    df = _in_months(mart, first, last)
    if state is not None:
        df = df.where(F.col("federal_state") == state)
    if months is not None:
        df = df.where(month_label("service_month").isin(*list(months)))
    return _in_set(df, "train_group", groups)


def _delay_total() -> Column:
    # The mart's rounded average times its arrivals; a null average adds 0.
    return F.coalesce(F.col("avg_arrival_delay_min") * F.col("arrival_count"), F.lit(0.0))


def _rank(order: list[Column]) -> Column:
    return F.row_number().over(Window.orderBy(*order)).cast("int")


def state_summary(mart: DataFrame, first: str | None = None, last: str | None = None,
                  groups: Iterable[str] | None = None) -> DataFrame:
    """Per state: planned, cancelled, counted and on-time arrivals with the three shares."""
    rows = select_rows(mart, first=first, last=last, groups=groups)
    agg = rows.groupBy("federal_state").agg(
        F.sum("planned_stop_count").cast("bigint").alias("planned_stop_count"),
        F.sum("cancelled_arrival_count").cast("bigint").alias("cancelled_arrival_count"),
        F.sum("arrival_count").cast("bigint").alias("arrival_count"),
        F.sum("on_time_arrival_count").cast("bigint").alias("on_time_arrival_count"),
        F.sum(_delay_total()).alias("_delay_total"))
    return agg.select(
        "federal_state", "planned_stop_count", "cancelled_arrival_count", "arrival_count",
        "on_time_arrival_count",
        pct("on_time_arrival_count", "arrival_count").alias("punctuality_pct"),
        pct("cancelled_arrival_count", F.col("cancelled_arrival_count") + F.col("arrival_count"))
        .alias("cancellation_pct"),
        F.try_divide("_delay_total", F.col("arrival_count").cast("double"))
        .alias("avg_arrival_delay_min"))


def station_ranking(station_mart: DataFrame, first: str | None = None, last: str | None = None,
                    state: str | None = None) -> DataFrame:
    """Stations (codes sharing a name summed) worst on-time share first, no arrivals last."""
    rows = select_rows(station_mart, state=state, first=first, last=last)
    agg = rows.groupBy("station_name", "federal_state").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in
          ("planned_stop_count", "arrival_count", "on_time_arrival_count",
           "cancelled_arrival_count")])
    agg = agg.select(
        "*", pct("on_time_arrival_count", "arrival_count").alias("punctuality_pct"),
        pct("cancelled_arrival_count", F.col("cancelled_arrival_count") + F.col("arrival_count"))
        .alias("cancellation_pct"))
    return agg.select(
        _rank([F.col("punctuality_pct").asc_nulls_last(), F.col("station_name").asc_nulls_last(),
               F.col("federal_state").asc_nulls_last()]).alias("rank"),
        "station_name", "federal_state", "planned_stop_count", "arrival_count",
        "on_time_arrival_count", "cancelled_arrival_count", "punctuality_pct",
        "cancellation_pct")


def _kpis() -> list[Column]:
    return [
        pct(F.sum("on_time_arrival_count"), F.sum("arrival_count")).alias("punctuality"),
        F.try_divide(F.sum(_delay_total()), F.sum("arrival_count").cast("double")).alias("delay"),
        pct(F.sum("cancelled_arrival_count"),
            F.sum("cancelled_arrival_count") + F.sum("arrival_count")).alias("cancelled"),
        F.coalesce(F.sum("planned_stop_count"), F.lit(0)).cast("bigint").alias("stops"),
    ]


def headline_kpis(mart: DataFrame, state: str | None = None,
                  months: Iterable[str] | None = None,
                  groups: Iterable[str] | None = None) -> DataFrame:
    """Exactly one row of headline figures, also for an empty selection."""
    return select_rows(mart, state=state, months=months, groups=groups).agg(*_kpis())


def monthly_kpis(mart: DataFrame, state: str | None = None,
                 months: Iterable[str] | None = None,
                 groups: Iterable[str] | None = None) -> DataFrame:
    """Headline figures per month."""
    rows = select_rows(mart, state=state, months=months, groups=groups)
    return rows.groupBy(month_label("service_month").alias("month")).agg(*_kpis())


def _added() -> Column:
    return F.try_divide((F.sum("running_added_min") + F.sum("dwell_added_min")).cast("double"),
                        F.sum("measured_stop_count").cast("double"))


def delay_added_per_stop(gains: DataFrame, state: str | None = None,
                         months: Iterable[str] | None = None,
                         groups: Iterable[str] | None = None) -> DataFrame:
    """Minutes added per measured stop; recovered minutes do not offset added ones."""
    rows = select_rows(gains, state=state, months=months, groups=groups)
    return rows.agg(_added().alias("added_per_stop"))


def monthly_by_type(mart: DataFrame, state: str | None = None) -> DataFrame:
    """Arrival-weighted on-time share and average delay per month and train group."""
    rows = select_rows(mart, state=state)
    agg = rows.groupBy(month_label("service_month").alias("month"), "train_group").agg(
        F.sum("arrival_count").cast("bigint").alias("arrival_count"),
        F.sum("on_time_arrival_count").cast("bigint").alias("on_time_arrival_count"),
        F.sum(_delay_total()).alias("delay_total"))
    return agg.select(
        "*", pct("on_time_arrival_count", "arrival_count").alias("punctuality_pct"),
        F.try_divide("delay_total", F.col("arrival_count").cast("double"))
        .alias("avg_arrival_delay_min"))


def cancellations_by_type(mart: DataFrame, state: str | None = None,
                          months: Iterable[str] | None = None) -> DataFrame:
    """Cancelled share of planned arrivals per group, most cancelled first."""
    rows = select_rows(mart, state=state, months=months)
    agg = rows.groupBy("train_group").agg(
        F.sum("cancelled_arrival_count").cast("bigint").alias("cancelled"),
        (F.sum("cancelled_arrival_count") + F.sum("arrival_count")).cast("bigint")
        .alias("planned")).where(F.col("planned") > 0)
    agg = agg.withColumn("cancelled_pct", pct("cancelled", "planned"))
    return agg.select(_rank([F.col("cancelled_pct").desc(), F.col("train_group").asc()])
                      .alias("rank"), "train_group", "cancelled", "planned", "cancelled_pct")


def weekly_items(weekly: DataFrame, kind: str = "line",
                 slots: Iterable[str] | None = None) -> DataFrame:
    """Weekly totals per area item with on-time share and average delay."""
    rows = _in_set(weekly.where(F.col("item_kind") == kind), "time_slot", slots)
    sums = ("stop_count", "arrival_count", "on_time_arrival_count", "delay_count",
            "delay_total_min")
    agg = rows.groupBy("item_key", "service_week").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in sums])
    return agg.select(
        "*", pct("on_time_arrival_count", "arrival_count").alias("punctuality_pct"),
        F.try_divide(F.col("delay_total_min").cast("double"), F.col("delay_count").cast("double"))
        .alias("avg_arrival_delay_min"))


def data_gaps(coverage: DataFrame, first: str | None = None, last: str | None = None,
              min_hours: int = config.MIN_GAP_HOURS) -> DataFrame:
    """Months with at least `min_hours` low-data hours."""
    rows = _in_months(coverage, first, last).where(F.col("low_data_hours") >= min_hours)
    return rows.select(month_label("service_month").alias("month"), "low_data_hours")


def delay_sources_summary(sources: DataFrame, months: Iterable[str] | None = None,
                          by_month: bool = False) -> DataFrame:
    """Per group, for trips that ended late: shares of added lateness from origin, running and
    dwell, late-trip share and average final lateness (recovered minutes left out)."""
    rows = select_rows(sources, months=months)
    rows = rows.where(F.col("train_group").isin(*config.GROUP_ORDER))
    keys = ["train_group"] + (["service_month"] if by_month else [])
    late = F.col("ends_late") == F.lit(True)

    def late_sum(c):
        return F.sum(F.when(late, F.col(c)))

    agg = rows.groupBy(*keys).agg(
        F.sum(F.when(late, F.col("trip_count"))).cast("bigint").alias("late_trips"),
        F.sum("trip_count").alias("_all_trips"),
        late_sum("origin_late_min").alias("_origin"),
        late_sum("running_added_min").alias("_running"),
        late_sum("dwell_added_min").alias("_dwell"),
        late_sum("final_late_min").alias("_final"),
        F.max(late.cast("int")).alias("_has_late"))
    agg = agg.where(F.col("_has_late") == 1)
    added = F.col("_origin") + F.col("_running") + F.col("_dwell")
    order = F.array_position(F.array(*[F.lit(g) for g in config.GROUP_ORDER]),
                             F.col("train_group")).cast("int")
    return agg.select(
        *keys, order.alias("sort_order"),
        pct("_origin", added).alias("origin_pct"),
        pct("_running", added).alias("running_pct"),
        pct("_dwell", added).alias("dwell_pct"),
        pct("late_trips", "_all_trips").alias("late_trip_pct"),
        F.try_divide(F.col("_final").cast("double"), F.col("late_trips").cast("double"))
        .alias("avg_final_late_min"),
        "late_trips")


def along_route_summary(route: DataFrame, months: Iterable[str] | None = None) -> DataFrame:
    """Share of stops six or more minutes late and average lateness by group and position."""
    rows = select_rows(route, months=months)
    agg = rows.groupBy("train_group", "route_pct").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("stop_count", "late_min", "late_stop_count")])
    return agg.select(
        "*", pct("late_stop_count", "stop_count").alias("late_pct"),
        F.try_divide(F.col("late_min").cast("double"), F.col("stop_count").cast("double"))
        .alias("avg_late_min"))


def _station_gains(gains: DataFrame) -> DataFrame:
    return gains.groupBy("station_name", "federal_state").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in
          ("measured_stop_count", "running_added_min", "dwell_added_min", "delay_start_count")]
    ).withColumn("added_min", F.col("running_added_min") + F.col("dwell_added_min"))


def station_gain_ranking(gains: DataFrame, state: str | None = None,
                         months: Iterable[str] | None = None,
                         groups: Iterable[str] | None = None) -> DataFrame:
    """Stations by lateness minutes added, most first, with per-train figures."""
    rows = select_rows(gains, state=state, months=months, groups=groups)
    agg = _station_gains(rows).where(F.col("added_min") > 0)
    return agg.select(
        _rank([F.col("added_min").desc(), F.col("station_name").asc_nulls_last(),
               F.col("federal_state").asc_nulls_last()]).alias("rank"),
        "station_name", "federal_state", "measured_stop_count", "running_added_min",
        "dwell_added_min", "delay_start_count", "added_min",
        F.try_divide(F.col("added_min").cast("double"),
                     F.col("measured_stop_count").cast("double")).alias("added_per_train"),
        pct("running_added_min", "added_min").alias("on_the_way_pct"),
        (F.col("added_min") / F.lit(60.0)).alias("added_hours"))


def top_share(gains: DataFrame, min_measured: int = config.MIN_STATION_MEASURED,
              fraction: float = config.TOP_STATION_FRACTION,
              value: str = "added_min") -> DataFrame:
    """Share of all added minutes (or another per-station value) held by the top fraction of
    stations with at least `min_measured` measured stops."""
    kept = _station_gains(gains).where(F.col("measured_stop_count") >= min_measured)
    ranked = kept.select(F.col(value).alias("v"),
                         F.row_number().over(Window.orderBy(F.col(value).desc())).alias("pos"),
                         F.count(F.lit(1)).over(Window.partitionBy()).alias("n"))
    top_count = F.greatest(F.lit(1), F.bround(F.col("n") * F.lit(fraction), 0).cast("bigint"))
    ranked = ranked.withColumn("top_count", top_count)
    one = ranked.agg(
        F.count(F.lit(1)).alias("stations"),
        F.max("top_count").alias("top_count"),
        F.sum(F.when(F.col("pos") <= F.col("top_count"), F.col("v"))).alias("_top"),
        F.sum("v").alias("_all"))
    return one.select(
        "stations",
        F.coalesce("top_count", F.greatest(F.lit(1), F.lit(0))).cast("bigint").alias("top_count"),
        F.when(F.col("_all") != 0, pct("_top", "_all")).alias("minutes_share_pct"))


BUCKETS = (
    ("On time (<6 min)", "on_time_arrival_count"),
    ("6–15 min late", "delay_6_15_count"),
    ("16–30 min late", "delay_16_30_count"),
    ("31–60 min late", "delay_31_60_count"),
    ("Over 60 min late", "delay_over_60_count"),
    ("Cancelled", "cancelled_arrival_count"),
)


def delay_breakdown(mart: DataFrame, state: str | None = None,
                    months: Iterable[str] | None = None, groups: Iterable[str] | None = None,
                    by_group: bool = False) -> DataFrame:
    """Planned arrivals by outcome (on time, four bands, cancelled) with shares."""
    rows = select_rows(mart, state=state, months=months, groups=groups)
    keys = ["train_group"] if by_group else []
    sums = rows.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for _, c in BUCKETS])
    long = sums.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(label).alias("bucket"), F.col(c).alias("count")) for label, c in BUCKETS])))
    if not by_group:
        # A global aggregate of an empty selection still yields six rows with zero counts.
        long = long.withColumn("count", F.coalesce("count", F.lit(0)).cast("bigint"))
    total = F.sum("count").over(Window.partitionBy(*keys))
    return long.select(*keys, "bucket", "count",
                       F.when(total != 0, pct("count", total)).alias("share_pct"))


def hour_weekday_grid(hw: DataFrame, state: str | None = None,
                      months: Iterable[str] | None = None, groups: Iterable[str] | None = None,
                      min_arrivals: int = config.MIN_GRID_ARRIVALS) -> DataFrame:
    """On-time share for all 7 x 24 weekday-hour cells; null below `min_arrivals`."""
    spark = hw.sparkSession
    rows = select_rows(hw, state=state, months=months, groups=groups)
    sums = rows.groupBy("iso_weekday", "service_hour").agg(
        F.sum("arrival_count").cast("bigint").alias("n"),
        F.sum("on_time_arrival_count").cast("bigint").alias("ok"))
    cells = spark.range(7 * 24).select((F.col("id") / 24).cast("int").alias("d"),
                                       (F.col("id") % 24).cast("int").alias("service_hour"))
    cells = cells.select((F.col("d") + 1).alias("iso_weekday"), "service_hour")
    shown = F.col("n") >= min_arrivals
    return (cells.join(sums, ["iso_weekday", "service_hour"], "left")
            .select("iso_weekday", "service_hour",
                    F.when(shown, F.col("n")).alias("arrival_count"),
                    F.when(shown, pct("ok", "n")).alias("punctuality_pct")))


def best_worst_slot(grid: DataFrame) -> DataFrame:
    """The weekday-hour cells with the highest and the lowest on-time share."""
    cells = grid.where(F.col("punctuality_pct").isNotNull())
    best = cells.agg(F.min(F.struct((-F.col("punctuality_pct")).alias("k"),
                                    "iso_weekday", "service_hour", "punctuality_pct")).alias("c"))
    worst = cells.agg(F.min(F.struct(F.col("punctuality_pct").alias("k"),
                                     "iso_weekday", "service_hour", "punctuality_pct")).alias("c"))
    both = (best.select(F.lit("best").alias("kind"), "c")
            .unionByName(worst.select(F.lit("worst").alias("kind"), "c")))
    return both.where(F.col("c").isNotNull()).select(
        "kind", "c.iso_weekday", "c.service_hour", "c.punctuality_pct")


def state_range_by_month(mart: DataFrame,
                         min_arrivals: int = config.MIN_STATE_MONTH_ARRIVALS) -> DataFrame:
    """Per month and group: the states with the lowest and highest on-time share."""
    per_state = mart.groupBy("service_month", "train_group", "federal_state").agg(
        F.sum("arrival_count").alias("n"), F.sum("on_time_arrival_count").alias("ok"))
    kept = (per_state.where(F.col("n") >= min_arrivals)
            .withColumn("p", pct("ok", "n")))
    agg = kept.groupBy("service_month", "train_group").agg(
        F.min(F.struct("p", "federal_state")).alias("low"),
        F.min(F.struct((-F.col("p")).alias("np"), "federal_state", "p")).alias("high"))
    return agg.select(month_label("service_month").alias("month"), "train_group",
                      F.col("low.federal_state").alias("low_state"),
                      F.col("low.p").alias("low_pct"),
                      F.col("high.federal_state").alias("high_state"),
                      F.col("high.p").alias("high_pct"))


def monthly_change(monthly: DataFrame) -> DataFrame:
    """Month-over-month change of the on-time share per group."""
    w = Window.partitionBy("train_group").orderBy("month")
    return monthly.select(
        "train_group", "month", "punctuality_pct",
        (F.col("punctuality_pct") - F.lag("punctuality_pct").over(w)).alias("change_pts"))


def state_ranking(summary: DataFrame) -> DataFrame:
    """States by on-time share with the difference from the national share of the selection."""
    everything = Window.partitionBy()
    national = pct(F.sum("on_time_arrival_count").over(everything),
                   F.sum("arrival_count").over(everything))
    with_nat = summary.withColumn("national_pct", national)
    ranked = with_nat.where(F.col("punctuality_pct").isNotNull())
    return ranked.select(
        _rank([F.col("punctuality_pct").desc(), F.col("federal_state").asc()]).alias("rank"),
        "federal_state", "punctuality_pct", "avg_arrival_delay_min", "cancellation_pct",
        (F.col("punctuality_pct") - F.col("national_pct")).alias("diff_pts"))


def _cancel_sums(df: DataFrame, keys: list) -> DataFrame:
    return (df.groupBy(*keys)
            .agg(F.sum("cancelled_arrival_count").cast("bigint").alias("cancelled"),
                 (F.sum("cancelled_arrival_count") + F.sum("arrival_count")).cast("bigint")
                 .alias("planned"))
            .where(F.col("planned") > 0)
            .withColumn("cancelled_pct", pct("cancelled", "planned")))


def cancellations_vs_national(mart: DataFrame, area: str = config.DEFAULT_AREA) -> DataFrame:
    """Cancelled share per group in one state beside the national share, with the group's
    worst month in that state."""
    rows = mart.where(F.col("train_group") != "Other")
    state = rows.where(F.col("federal_state") == area)
    per_group = _cancel_sums(state, ["train_group"])
    national = _cancel_sums(rows, ["train_group"]).select(
        "train_group", F.col("cancelled_pct").alias("national_pct"))
    monthly = _cancel_sums(state, ["train_group", "service_month"])
    worst = monthly.groupBy("train_group").agg(
        F.min(F.struct((-F.col("cancelled_pct")).alias("k"), "service_month",
                       "cancelled_pct")).alias("w"))
    return (per_group.join(national, "train_group", "left").join(worst, "train_group", "left")
            .select("train_group", "cancelled", "planned", "cancelled_pct", "national_pct",
                    month_label("w.service_month").alias("worst_month"),
                    F.col("w.cancelled_pct").alias("worst_month_pct")))


def worst_week(weekly: DataFrame, kind: str = "station",
               min_planned: int = config.MIN_ITEM_PLANNED,
               min_week_planned: int = config.MIN_WEEK_PLANNED) -> DataFrame:
    """Cancelled share per item with enough planned arrivals, and its worst week."""
    rows = weekly.where(F.col("item_kind") == kind)
    items = _cancel_sums(rows, ["item_key"]).where(F.col("planned") >= min_planned)
    weeks = (_cancel_sums(rows, ["item_key", "service_week"])
             .where(F.col("planned") >= min_week_planned))
    worst = weeks.groupBy("item_key").agg(
        F.min(F.struct((-F.col("cancelled_pct")).alias("k"), "service_week",
                       "cancelled_pct")).alias("w"))
    shown = F.col("w.cancelled_pct") > 0
    return (items.join(worst, "item_key", "left")
            .select("item_key", "cancelled", "planned", "cancelled_pct",
                    F.when(shown, F.col("w.service_week")).alias("worst_week"),
                    F.when(shown, F.col("w.cancelled_pct")).alias("worst_week_pct")))


def line_table(weekly: DataFrame) -> DataFrame:
    """One row per area line: on-time share, average delay, arrivals and the weekly trend."""
    rows = weekly.where(F.col("item_kind") == "line")
    totals = rows.groupBy("item_key").agg(
        F.sum("on_time_arrival_count").alias("ok"),
        F.sum("arrival_count").cast("bigint").alias("arrivals"),
        F.sum("delay_total_min").alias("dt"), F.sum("delay_count").alias("dn"))
    totals = totals.where(F.col("arrivals") > 0)
    weeks = weekly_items(weekly, "line").where(F.col("punctuality_pct").isNotNull())
    trend = weeks.groupBy("item_key").agg(
        F.array_sort(F.collect_list(F.struct(
            "service_week", F.bround("punctuality_pct", 1).alias("v")))).alias("t"))
    joined = totals.join(trend, "item_key", "left")
    joined = joined.withColumn("punctuality_pct", pct("ok", "arrivals"))
    return joined.select(
        _rank([F.col("punctuality_pct").desc(), F.col("item_key").asc()]).alias("rank"),
        F.col("item_key").alias("line"), "punctuality_pct",
        F.try_divide(F.col("dt").cast("double"), F.col("dn").cast("double")).alias("avg_delay"),
        "arrivals",
        F.coalesce(F.transform("t", lambda x: x["v"]),
                   F.array().cast("array<double>")).alias("trend"))


def multi_type_stations(weekly: DataFrame) -> DataFrame:
    """Area stations served by more than one train group."""
    return (weekly.where(F.col("item_kind") == "station")
            .groupBy("item_key").agg(F.count_distinct("train_group").alias("train_groups"))
            .where(F.col("train_groups") > 1)
            .select(F.col("item_key").alias("station_name"), "train_groups"))


def items_by_volume(weekly: DataFrame, kind: str = "station",
                    slots: Iterable[str] | None = None) -> DataFrame:
    """Area items ranked by stop volume."""
    rows = _in_set(weekly.where(F.col("item_kind") == kind), "time_slot", slots)
    agg = rows.groupBy("item_key").agg(F.sum("stop_count").cast("bigint").alias("stop_count"))
    return agg.select(_rank([F.col("stop_count").desc(), F.col("item_key").asc()]).alias("rank"),
                      "item_key", "stop_count")


def line_family(weekly: DataFrame, family: str = "S",
                min_arrivals: int = config.MIN_LINE_ARRIVALS) -> DataFrame:
    """Area lines of one family (S, RE or RB) with at least `min_arrivals` arrivals."""
    if family not in config.PREFIXED_GROUPS:
        raise ValueError(f"family must be one of {config.PREFIXED_GROUPS}")
    rows = weekly.where((F.col("item_kind") == "line")
                        & F.col("item_key").rlike(f"^{family}[0-9]+$"))
    return (rows.groupBy("item_key").agg(F.sum("arrival_count").cast("bigint")
                                         .alias("arrival_count"))
            .where(F.col("arrival_count") >= min_arrivals)
            .select(F.col("item_key").alias("line"), "arrival_count"))


def data_period(mart: DataFrame, coverage: DataFrame,
                min_hours: int = config.MIN_GAP_HOURS) -> DataFrame:
    """One row: first and last month with data and the months flagged as incomplete."""
    gaps = (coverage.where(F.col("low_data_hours") >= min_hours)
            .agg(F.array_sort(F.collect_list(month_label("service_month")))).scalar())
    return mart.agg(month_label(F.min("service_month")).alias("first_month"),
                    month_label(F.max("service_month")).alias("last_month")
                    ).select("first_month", "last_month",
                             F.coalesce(gaps, F.array().cast("array<string>"))
                             .alias("gap_months"))


def available_months(mart: DataFrame) -> DataFrame:
    """Distinct months of a mart as 'YYYY-MM'."""
    return mart.select(month_label("service_month").alias("month")).distinct()


def delay_added_by_month(gains: DataFrame, area: str = config.DEFAULT_AREA) -> DataFrame:
    """Minutes added per measured stop by month, for one state and nationally."""
    in_area = F.col("federal_state") == area

    def per_stop(cond):
        added = F.sum(F.when(cond, F.col("running_added_min") + F.col("dwell_added_min")))
        return F.try_divide(added.cast("double"),
                            F.sum(F.when(cond, F.col("measured_stop_count"))).cast("double"))

    return gains.groupBy(month_label("service_month").alias("month")).agg(
        per_stop(in_area).alias("area_added_per_stop"),
        per_stop(F.lit(True)).alias("national_added_per_stop"))


def state_map_values(states: DataFrame, summary: DataFrame) -> DataFrame:
    """Every state of the station map with its summary values; states without data keep nulls
    (a map shows them as empty areas)."""
    names = states.select("federal_state").where(F.col("federal_state").isNotNull()).distinct()
    return names.join(summary, "federal_state", "left")


def concentration(gains: DataFrame, min_measured: int = config.MIN_STATION_MEASURED,
                  fraction: float = config.TOP_STATION_FRACTION) -> DataFrame:
    """The top fraction of stations by added minutes: their share of added minutes beside their
    share of measured stops."""
    kept = _station_gains(gains).where(F.col("measured_stop_count") >= min_measured)
    ranked = kept.select(
        "added_min", "measured_stop_count",
        # Ties in minutes are broken by name so the stop share is deterministic.
        F.row_number().over(Window.orderBy(F.col("added_min").desc(), "station_name",
                                           "federal_state")).alias("pos"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("n"))
    top = F.col("pos") <= F.greatest(F.lit(1), F.bround(F.col("n") * F.lit(fraction), 0))
    one = ranked.agg(F.count(F.lit(1)).alias("stations"),
                     F.sum(F.when(top, F.col("added_min"))).alias("_top_min"),
                     F.sum("added_min").alias("_all_min"),
                     F.sum(F.when(top, F.col("measured_stop_count"))).alias("_top_stops"),
                     F.sum("measured_stop_count").alias("_all_stops"))
    return one.select(
        "stations",
        F.when(F.col("_all_min") != 0, pct("_top_min", "_all_min")).alias("minutes_share_pct"),
        F.when(F.col("_all_stops") != 0, pct("_top_stops", "_all_stops"))
        .alias("stops_share_pct"))
