"""Profile of the raw monthly stop files.

Each measure is one aggregation over the raw scan (several measures share a single pass where
they can); `source_profile` stacks them into one long report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railtally import config
from railtally.functions import (
    blank_to_null,
    hour_start,
    month_start,
    normalize_eva,
    pct,
    round_half_up,
    source_month_label,
)


def rows_per_file(raw: DataFrame) -> DataFrame:
    """Raw rows per month named by the source file (null for other names)."""
    return (raw.groupBy(source_month_label("source_file").alias("month"))
            .agg(F.count(F.lit(1)).alias("rows")))


def null_rates(raw: DataFrame) -> DataFrame:
    """Share of nulls in every raw column except the file name, one row per column."""
    columns = [c for c in raw.columns if c != "source_file"]
    counts = raw.agg(F.count(F.lit(1)).alias("_n"),
                     *[F.count_if(F.col(c).isNull()).alias(f"_{i}") for i, c in enumerate(columns)])
    long = counts.select("_n", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").alias("nulls"))
        for i, c in enumerate(columns)])))
    return long.select("column_name", round_half_up(pct("nulls", "_n"), 2).alias("null_pct"))


def duplicate_keys(raw: DataFrame) -> DataFrame:
    """Rows beyond the first per candidate key: id; ride + stop; ride + stop + planned time."""
    planned = F.coalesce("arrival_planned_time", "departure_planned_time")
    one = raw.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("id").alias("d_id"),
        F.count_distinct(F.struct("train_line_ride_id", "train_line_station_num")).alias("d_rs"),
        F.count_distinct(F.struct("train_line_ride_id", "train_line_station_num",
                                  planned.alias("p"))).alias("d_rsp"))
    return one.select(F.inline(F.array(
        F.struct(F.lit("id").alias("candidate_key"),
                 (F.col("n") - F.col("d_id")).alias("duplicate_rows")),
        F.struct(F.lit("train_line_ride_id + train_line_station_num").alias("candidate_key"),
                 (F.col("n") - F.col("d_rs")).alias("duplicate_rows")),
        F.struct(F.lit("ride + stop + planned time").alias("candidate_key"),
                 (F.col("n") - F.col("d_rsp")).alias("duplicate_rows")),
    )))


def junk_counts(raw: DataFrame) -> DataFrame:
    """Rows with blank type, blank number, missing delay, and bus rows."""
    return raw.agg(
        F.count_if(blank_to_null("train_type").isNull()).alias("blank_train_type"),
        F.count_if(blank_to_null("train_number").isNull()).alias("blank_train_number"),
        F.count_if(F.col("delay_in_min").isNull()).alias("missing_delay"),
        F.count_if(F.col("train_type") == "Bus").alias("bus_rows"))


def change_without_plan(raw: DataFrame) -> DataFrame:
    """Rows with a change time but no planned time, for arrivals and departures."""
    return raw.agg(
        F.count_if(F.col("arrival_change_time").isNotNull()
                   & F.col("arrival_planned_time").isNull()).alias("arrival_change_without_plan"),
        F.count_if(F.col("departure_change_time").isNotNull()
                   & F.col("departure_planned_time").isNull())
        .alias("departure_change_without_plan"))


def _seed_group(raw: DataFrame, type_map: DataFrame) -> DataFrame:
    seed = type_map.select(F.col("train_type").alias("_code"), F.col("train_group").alias("_g"))
    code = blank_to_null("train_type")
    with_code = raw.select(code.alias("code"))
    return (with_code.join(seed, with_code["code"] == seed["_code"], "left")
            .select("code", F.coalesce("_g", F.lit("Other")).alias("train_group")))


def type_codes_top(raw: DataFrame, type_map: DataFrame, n: int = 40) -> DataFrame:
    """The n most frequent trimmed type codes ('(blank)' for none) with their seed group."""
    top = _code_counts(raw, type_map).orderBy(F.col("rows").desc(), F.col("code").asc()).limit(n)
    return top.select(F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("code")))
                      .cast("int").alias("rank"), "code", "train_group", "rows")


def type_group_share(raw: DataFrame, type_map: DataFrame) -> DataFrame:
    """Rows and share of all rows per seed group (no line regrouping)."""
    counted = (_seed_group(raw, type_map).groupBy("train_group")
               .agg(F.count(F.lit(1)).alias("rows")))
    total = F.sum("rows").over(Window.partitionBy())
    return counted.select("train_group", "rows", round_half_up(pct("rows", total), 2).alias("pct"))


def area_line_stations(raw: DataFrame, stations: DataFrame,
                       area: str = config.DEFAULT_AREA) -> DataFrame:
    """S-line stops and distinct stations per raw line name in one area, S0 excluded."""
    in_area = (stations.where(F.col("federal_state") == area)
               .select(F.col("eva").alias("code")))
    rows = (raw.where((F.col("train_type") == "S") & F.col("line_number").isNotNull()
                      & (F.col("line_number") != "S0"))
            .select("line_number", normalize_eva("eva").alias("code")))
    return (rows.join(in_area, "code")
            .groupBy("line_number")
            .agg(F.count(F.lit(1)).alias("stops"), F.count_distinct("code").alias("stations")))


def schema_report(raw: DataFrame,
                  expected: tuple[str, ...] = config.EXPECTED_SOURCE_COLUMNS) -> DataFrame:
    """The raw table's columns with their types, plus expected columns that are missing."""
    spark = raw.sparkSession
    present = [(f.name, f.dataType.simpleString().lower(), False) for f in raw.schema.fields]
    names = {f.name for f in raw.schema.fields}
    missing = [(c, None, True) for c in expected if c not in names]
    return spark.createDataFrame(present + missing,
                                 "column_name string, data_type string, is_missing boolean")


def hourly_gap_report(raw: DataFrame, factor: float = config.LOW_DATA_FACTOR) -> DataFrame:
    """Hours (every hour between the first and last with rows) with no rows, or with delay or
    change-time coverage below `factor` times their month's median."""
    p = F.coalesce("arrival_planned_time", "departure_planned_time")
    rows = raw.where(p.isNotNull() & (F.col("train_type") != "Bus")
                     & blank_to_null("train_type").isNotNull())
    changed = F.col("arrival_change_time").isNotNull() | F.col("departure_change_time").isNotNull()
    hourly = rows.groupBy(hour_start(p).alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("delay_in_min").alias("with_delay"),
        F.count_if(changed).alias("with_change"))
    # One row per hour of the calendar at most, so a single task can look at each one's successor.
    hour = F.expr("INTERVAL 1 HOUR")
    following = F.lead("hour").over(Window.orderBy("hour"))
    slots = (hourly.withColumn("last", F.coalesce(following - hour, F.col("hour")))
             .withColumn("slot", F.explode(F.sequence("hour", "last", hour))))
    seen = F.col("slot") == F.col("hour")
    full = slots.select(
        F.col("slot").alias("hour"), F.when(seen, F.col("rows")).otherwise(0).alias("rows"),
        F.when(seen, F.col("with_delay") / F.col("rows")).alias("delay_share"),
        F.when(seen, F.col("with_change") / F.col("rows")).alias("change_share"))
    month = Window.partitionBy(month_start("hour"))
    flagged = full.select(
        "*", F.median("delay_share").over(month).alias("md"),
        F.median("change_share").over(month).alias("mc"))
    low = ((F.col("rows") == 0) | (F.col("delay_share") < F.lit(factor) * F.col("md"))
           | (F.col("change_share") < F.lit(factor) * F.col("mc")))
    return flagged.where(low).select(
        "hour", F.col("rows").cast("bigint").alias("rows"),
        round_half_up(F.col("delay_share") * 100.0, 1).alias("delay_pct"),
        round_half_up(F.col("change_share") * 100.0, 1).alias("change_time_pct"))


def _code_counts(raw: DataFrame, type_map: DataFrame) -> DataFrame:
    return (_seed_group(raw, type_map)
            .groupBy(F.coalesce("code", F.lit("(blank)")).alias("code"), "train_group")
            .agg(F.count(F.lit(1)).alias("rows")))


def source_profile(raw: DataFrame, type_map: DataFrame, stored: DataFrame) -> DataFrame:
    """One long report (section, item, value) of every profile measure; `stored` has the columns
    that the files really hold.

    Null rates, junk counts and change times without plan are global counts, so they come from
    one aggregate pass over the raw files; the type-code sections share one grouping.
    """
    columns = [c for c in raw.columns if c != "source_file"]
    counts = [("null_pct", c, F.count_if(F.col(c).isNull()), True) for c in columns] + [
        ("junk", "blank_train_type", F.count_if(blank_to_null("train_type").isNull()), False),
        ("junk", "blank_train_number", F.count_if(blank_to_null("train_number").isNull()), False),
        ("junk", "missing_delay", F.count_if(F.col("delay_in_min").isNull()), False),
        ("junk", "bus_rows", F.count_if(F.col("train_type") == "Bus"), False),
        ("change_without_plan", "arrival_change_without_plan",
         F.count_if(F.col("arrival_change_time").isNotNull()
                    & F.col("arrival_planned_time").isNull()), False),
        ("change_without_plan", "departure_change_without_plan",
         F.count_if(F.col("departure_change_time").isNotNull()
                    & F.col("departure_planned_time").isNull()), False),
    ]
    one = raw.agg(F.count(F.lit(1)).alias("_n"),
                  *[expr.alias(f"_m{i}") for i, (_, _, expr, _) in enumerate(counts)])
    global_rows = one.select(F.inline(F.array(*[
        F.struct(F.lit(section).alias("section"), F.lit(item).alias("item"),
                 (round_half_up(pct(f"_m{i}", "_n"), 2) if as_pct else F.col(f"_m{i}"))
                 .cast("double").alias("value"))
        for i, (section, item, _, as_pct) in enumerate(counts)])))

    def section(name: str, df: DataFrame, item, value) -> DataFrame:
        return df.select(F.lit(name).alias("section"), item.cast("string").alias("item"),
                         value.cast("double").alias("value"))

    codes = _code_counts(raw, type_map)
    groups = codes.groupBy("train_group").agg(F.sum("rows").alias("rows"))
    share = round_half_up(pct("rows", F.sum("rows").over(Window.partitionBy())), 2)
    parts = [
        section("rows_per_file", rows_per_file(raw), F.col("month"), F.col("rows")),
        global_rows,
        section("duplicate_rows", duplicate_keys(raw), F.col("candidate_key"),
                F.col("duplicate_rows")),
        section("type_code_rows", codes, F.col("code"), F.col("rows")),
        section("type_group_pct", groups.select("train_group", share.alias("pct")),
                F.col("train_group"), F.col("pct")),
        section("gap_hour_rows", hourly_gap_report(raw), F.col("hour"), F.col("rows")),
        section("schema_missing", schema_report(stored).where("is_missing"), F.col("column_name"),
                F.lit(1)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
