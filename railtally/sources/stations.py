"""Station directory: flatten the nested pages, validate them and merge curated overrides.

The directory is small and fixed in size (a few thousand stations), but every step here is still
a DataFrame transformation, so the map is built where the pages live and never passes through
the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railtally import config
from railtally.functions import blank_to_null, normalize_eva, pct

# Control characters and others that no XML file can hold.
NOT_IN_XML = r"[\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]"

MAP_COLUMNS = ["eva", "station_name", "federal_state", "longitude", "latitude", "category",
               "mapping_source"]


def directory_stations(pages: DataFrame) -> DataFrame:
    """One row per station listed on any page."""
    return pages.select(F.explode("result").alias("s")).select(
        F.col("s.name").alias("station_name"),
        F.col("s.federalState").alias("federal_state"),
        F.col("s.category").alias("category"),
        F.col("s.evaNumbers").alias("eva_numbers"),
    )


def station_eva_map(pages: DataFrame) -> DataFrame:
    """One row per listed station code with a number; no validation."""
    coords = F.col("e.geographicCoordinates.coordinates")
    has_pair = F.coalesce(F.size(coords) >= 2, F.lit(False))
    return (
        directory_stations(pages)
        .select("station_name", "federal_state", "category",
                F.explode("eva_numbers").alias("e"))
        .where(F.col("e.number").isNotNull())
        .select(
            F.col("e.number").cast("string").alias("eva"),
            "station_name",
            "federal_state",
            F.when(has_pair, F.try_element_at(coords, F.lit(1))).alias("longitude"),
            F.when(has_pair, F.try_element_at(coords, F.lit(2))).alias("latitude"),
            "category",
            F.lit(config.DIRECTORY_SOURCE).alias("mapping_source"),
        )
    )


def _has_state(state) -> "F.Column":
    return blank_to_null(state).isNotNull()


def station_map_violations(pages: DataFrame) -> DataFrame:
    """Findings: codes listed more than once, codes of stations without a state, stations
    without any code. Identical findings appear once."""
    codes = station_eva_map(pages)
    listed = codes.groupBy("eva").agg(F.count(F.lit(1)).alias("listings"))
    duplicate = (codes.join(listed.where("listings > 1").select("eva"), "eva", "left_semi")
                 .select(F.lit("duplicate_eva").alias("kind"), "eva", "station_name"))
    missing_state = (codes.where(~_has_state(F.col("federal_state")))
                     .select(F.lit("missing_state").alias("kind"), "eva", "station_name"))
    no_eva = (directory_stations(pages)
              .where(F.coalesce(F.size("eva_numbers"), F.lit(0)) == 0)
              .select(F.lit("no_eva").alias("kind"), F.lit(None).cast("string").alias("eva"),
                      "station_name"))
    return duplicate.unionByName(missing_state).unionByName(no_eva).distinct()


def page_completeness(pages: DataFrame) -> DataFrame:
    """One row: page count, the reported total, stations listed, empty pages, completeness."""
    listed = F.coalesce(F.size("result"), F.lit(0))
    return pages.agg(
        F.count(F.lit(1)).alias("pages"),
        F.max(F.when(F.col("page_offset") == 0, F.col("total"))).alias("reported_total"),
        F.sum(listed).cast("bigint").alias("listed_stations"),
        F.count_if(listed == 0).alias("empty_pages"),
    ).withColumn(
        "is_complete",
        F.coalesce((F.col("listed_stations") == F.col("reported_total"))
                   & (F.col("empty_pages") == 0), F.lit(False)),
    )


def stations_without_codes(pages: DataFrame) -> DataFrame:
    """One row: the number of directory stations with no code."""
    return (directory_stations(pages)
            .agg(F.count_if(F.coalesce(F.size("eva_numbers"), F.lit(0)) == 0)
                 .alias("stations_without_codes")))


def _trimmed_overrides(overrides: DataFrame) -> DataFrame:
    return overrides.select(
        F.trim("eva").alias("eva"),
        F.trim("station_name").alias("station_name"),
        F.trim("federal_state").alias("federal_state"),
        F.trim("reason").alias("reason"),
    )


def override_outcomes(pages: DataFrame, overrides: DataFrame) -> DataFrame:
    """For each override row: 'blank', 'same', 'conflict' or 'added' against the directory."""
    directory = (station_eva_map(pages).where(_has_state(F.col("federal_state")))
                 .groupBy("eva").agg(F.collect_set("federal_state").alias("states")))
    o = _trimmed_overrides(overrides)
    blank = (F.coalesce(F.col("eva"), F.lit("")) == "") | (
        F.coalesce(F.col("federal_state"), F.lit("")) == "")
    outcome = (F.when(blank, "blank")
               .when(F.col("states").isNull(), "added")
               .when(F.array_contains("states", F.col("federal_state")), "same")
               .otherwise("conflict"))
    return (o.join(directory, "eva", "left")
            .select("eva", "federal_state", outcome.alias("outcome"), "reason")
            .select("eva", "federal_state", "outcome",
                    F.when(F.col("outcome") == "added",
                           F.concat(F.lit("manual: "), F.coalesce("reason", F.lit(""))))
                    .alias("mapping_source")))


def directory_quarantine(pages: DataFrame) -> DataFrame:
    """Directory rows kept out of the map, with the reason: repeated codes, codes without state."""
    codes = station_eva_map(pages)
    listed = codes.groupBy("eva").agg(F.count(F.lit(1)).alias("listings"))
    flagged = codes.join(listed, "eva").select(
        *MAP_COLUMNS,
        F.when(F.col("listings") > 1, "duplicate_eva")
        .when(~_has_state(F.col("federal_state")), "missing_state").alias("reason"),
    )
    return flagged.where(F.col("reason").isNotNull())


def directory_map(pages: DataFrame) -> DataFrame:
    """Directory rows accepted into the map: codes listed once, stations with a state."""
    codes = station_eva_map(pages)
    listed = codes.groupBy("eva").agg(F.count(F.lit(1)).alias("listings"))
    return (codes.join(listed.where("listings = 1").select("eva"), "eva", "left_semi")
            .where(_has_state(F.col("federal_state")))
            .select(*MAP_COLUMNS))


def judged_overrides(pages: DataFrame, overrides: DataFrame) -> DataFrame:
    """Each override row with its decision against the accepted directory map."""
    accepted = directory_map(pages).select("eva", F.col("federal_state").alias("mapped_state"))
    o = _trimmed_overrides(overrides)
    blank = (F.coalesce(F.col("eva"), F.lit("")) == "") | (
        F.coalesce(F.col("federal_state"), F.lit("")) == "")
    decision = (F.when(blank, "rejected: blank eva or state")
                .when(F.col("mapped_state").isNull(), "added")
                .when(F.col("mapped_state") == F.col("federal_state"), "skipped: same state")
                .otherwise("rejected: conflicts with directory state"))
    return o.join(accepted, "eva", "left").withColumn("decision", decision)


def station_map(pages: DataFrame, overrides: DataFrame) -> DataFrame:
    """The station code map: accepted directory rows plus accepted overrides, one row per code."""
    added = (judged_overrides(pages, overrides).where(F.col("decision") == "added")
             .groupBy("eva")
             .agg(F.min(F.struct("federal_state", "station_name", "reason")).alias("o"))
             .select(
                 "eva",
                 F.col("o.station_name").alias("station_name"),
                 F.col("o.federal_state").alias("federal_state"),
                 F.lit(None).cast("double").alias("longitude"),
                 F.lit(None).cast("double").alias("latitude"),
                 F.lit(None).cast("int").alias("category"),
                 F.concat(F.lit("manual: "), F.coalesce("o.reason", F.lit("")))
                 .alias("mapping_source"),
             ))
    return directory_map(pages).unionByName(added)


def eva_coverage(stops: DataFrame, stations: DataFrame) -> DataFrame:
    """Distinct normalised station codes of the stop records and how many the map covers."""
    codes = (stops.where(F.col("eva").isNotNull())
             .select(normalize_eva("eva").alias("eva")).distinct())
    mapped = stations.select("eva", F.lit(True).alias("mapped"))
    return (codes.join(mapped, "eva", "left")
            .agg(F.count(F.lit(1)).alias("total_codes"),
                 F.count_if(F.col("mapped").isNull()).alias("unmapped_codes"))
            .select("total_codes",
                    (F.col("total_codes") - F.col("unmapped_codes")).alias("mapped_codes"),
                    "unmapped_codes"))


def _most_frequent(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Per key the value found most often (value), how often (n) and of how many (total); missing
    values do not count, ties go to the text that sorts first."""
    counted = rows.where(F.col(value).isNotNull()).groupBy(key, value).count()
    return counted.groupBy(key).agg(
        F.min(F.struct((-F.col("count")).alias("rank"), value)).alias("best"), F.sum("count").alias("total")
    ).select(key, F.col(f"best.{value}").alias("value"), (-F.col("best.rank")).alias("n"), "total")


def override_candidates(stops: DataFrame, trip_stops: DataFrame, stations: DataFrame) -> DataFrame:
    """A name and federal state for every station code of the stop records that the map lacks.

    The name is the one most often recorded with the code. The state is a vote of the mapped stops
    directly before and after it on the same trips; state_share_pct tells how clear it was.
    """
    mapped = stations.select("eva", "federal_state")
    names = (F.nullif(F.trim(c), F.lit("")) for c in ("station_name", "xml_station_name"))
    missing = (stops.where(F.col("eva").isNotNull())
               .select(normalize_eva("eva").alias("eva"), *(n.alias(a) for n, a in zip(names, ("name", "feed_name"))))
               .join(mapped, "eva", "left_anti"))
    ordered = Window.partitionBy("service_month", "ride_id", "trip_seq").orderBy("stop_num", "stop_event_id")
    beside = trip_stops.select(
        F.col("station_key").alias("code"), F.array(
            F.lag("station_key").over(ordered), F.lead("station_key").over(ordered)).alias("both")
    ).select("code", F.explode("both").alias("eva"))
    votes = beside.join(mapped, "eva").join(missing.select(F.col("eva").alias("code")).distinct(), "code", "left_semi")
    states = _most_frequent(votes.select(F.col("code").alias("eva"), "federal_state"), "eva", "federal_state").select(
        "eva", F.col("value").alias("suggested_state"), "n")
    return (missing.groupBy("eva").agg(F.count("*").alias("stop_count"))
            .join(_most_frequent(missing, "eva", "name").select("eva", F.col("value").alias("name")), "eva", "left")
            .join(_most_frequent(missing, "eva", "feed_name").select("eva", F.col("value").alias("feed_name")), "eva", "left")
            .join(votes.groupBy(F.col("code").alias("eva")).agg(F.count("*").alias("neighbours")), "eva", "left")
            .join(states, "eva", "left")
            .select("eva", F.coalesce("name", "feed_name").alias("station_name"), "stop_count",
                    F.coalesce("neighbours", F.lit(0)).alias("neighbour_count"), "suggested_state",
                    pct("n", "neighbours").alias("state_share_pct")))


def hub_codes(station_list: DataFrame, snapshots: DataFrame, fact: DataFrame) -> DataFrame:
    """Every station code of the live collector's hubs, with the stops recorded under it.

    A hub is a station name of the snapshots. `station_list` (see tables.read_station_list_xml) may give
    it further codes, such as one for separate S-train platforms: the collector misses those with
    is_collected false. Names are equal to the character, apart from characters that XML can't hold.
    """
    collected = snapshots.where("station_name IS NOT NULL").select(F.col("station_name").alias("hub_name"), "eva").distinct()
    names = collected.select("hub_name", F.regexp_replace("hub_name", NOT_IN_XML, "").alias("station_name")).distinct()
    listed = station_list.select("station_name", "eva").distinct().join(names, "station_name")
    yes, no = F.lit(True), F.lit(False)
    codes = (listed.select("hub_name", "eva", yes.alias("listed"), no.alias("collected"))
             .unionByName(collected.select("hub_name", "eva", no.alias("listed"), yes.alias("collected")))
             .where(F.col("eva").isNotNull()).groupBy("hub_name", "eva")
             .agg(F.bool_or("listed").alias("in_station_list"), F.bool_or("collected").alias("is_collected")))
    stops = (fact.where(~F.col("is_junk") & F.col("is_rail_service")).groupBy(F.col("station_key").alias("eva"))
             .agg(F.count("*").alias("stops"), F.count_if(F.col("train_group") == "S").alias("s_stops")))
    return codes.join(stops, "eva", "left").select(
        "hub_name", "eva", "in_station_list", "is_collected", F.coalesce("stops", F.lit(0)).alias("stop_count"),
        F.coalesce("s_stops", F.lit(0)).alias("s_stop_count"))
