"""Readers for the input tables, each with a fixed schema.

Fixed schemas keep the plan stable across files and let Spark skip schema inference over
thousands of monthly files; column pruning and filter pushdown still reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

STOP_COLUMNS = [
    ("id", T.StringType()),
    ("station_name", T.StringType()),
    ("xml_station_name", T.StringType()),
    ("eva", T.StringType()),
    ("train_number", T.StringType()),
    ("line_number", T.StringType()),
    ("final_destination_station", T.StringType()),
    ("delay_in_min", T.IntegerType()),
    ("time", T.TimestampNTZType()),
    ("arrival_is_canceled", T.BooleanType()),
    ("departure_is_canceled", T.BooleanType()),
    ("train_type", T.StringType()),
    ("is_additional_stop", T.BooleanType()),
    ("is_replacement_train", T.BooleanType()),
    ("replaced_train_number", T.StringType()),
    ("train_line_ride_id", T.StringType()),
    ("train_line_station_num", T.IntegerType()),
    ("arrival_planned_time", T.TimestampNTZType()),
    ("arrival_change_time", T.TimestampNTZType()),
    ("departure_planned_time", T.TimestampNTZType()),
    ("departure_change_time", T.TimestampNTZType()),
]

STOP_SCHEMA = T.StructType([T.StructField(n, t) for n, t in STOP_COLUMNS])
STOP_SCHEMA_WITH_FILE = T.StructType(
    STOP_SCHEMA.fields + [T.StructField("source_file", T.StringType())])

COORDINATES = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("coordinates", T.ArrayType(T.DoubleType())),
])
EVA_ENTRY = T.StructType([
    T.StructField("number", T.LongType()),
    T.StructField("isMain", T.BooleanType()),
    T.StructField("geographicCoordinates", COORDINATES),
])
STATION = T.StructType([
    T.StructField("number", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("federalState", T.StringType()),
    T.StructField("category", T.IntegerType()),
    T.StructField("evaNumbers", T.ArrayType(EVA_ENTRY)),
])
PAGE_SCHEMA = T.StructType([
    T.StructField("page_offset", T.LongType()),
    T.StructField("page_limit", T.IntegerType()),
    T.StructField("total", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("result", T.ArrayType(STATION)),
])

OVERRIDE_SCHEMA = T.StructType([
    T.StructField(n, T.StringType()) for n in ("eva", "station_name", "federal_state", "reason")
])

TYPE_MAP_SCHEMA = T.StructType([
    T.StructField("train_type", T.StringType()),
    T.StructField("train_group", T.StringType()),
])

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("stored_at", T.TimestampNTZType()),
    T.StructField("snapshot_file", T.StringType()),
    T.StructField("eva", T.StringType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("stop_key", T.StringType()),
    T.StructField("train_type", T.StringType()),
    T.StructField("train_number", T.StringType()),
    T.StructField("line_number", T.StringType()),
    T.StructField("planned_arrival", T.TimestampNTZType()),
    T.StructField("changed_arrival", T.TimestampNTZType()),
    T.StructField("planned_departure", T.TimestampNTZType()),
    T.StructField("changed_departure", T.TimestampNTZType()),
    T.StructField("arrival_cancelled", T.BooleanType()),
    T.StructField("departure_cancelled", T.BooleanType()),
])

CALL_LOG_SCHEMA = T.StructType([
    T.StructField("log_file", T.StringType()),
    T.StructField("fetched_at", T.StringType()),
    T.StructField("eva", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("url_path", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("gz_bytes", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("seconds", T.DoubleType()),
])


NANOS_AS_LONG = "spark.sql.legacy.parquet.nanosAsLong"
TIMESTAMP_COLUMNS = [n for n, t in STOP_COLUMNS if isinstance(t, T.TimestampNTZType)]


def stored_stop_history(spark: SparkSession, path: str) -> DataFrame:
    """Stop files with the columns and types they are stored with. Nanosecond timestamps, which
    Spark cannot read as timestamps, appear as 64-bit integers."""
    try:
        return spark.read.parquet(path)
    except Exception as error:
        if "NANOS" not in str(error).upper():
            raise
        spark.conf.set(NANOS_AS_LONG, "true")
        return spark.read.parquet(path)


def _nanos_to_timestamp(column: str):
    # Whole microseconds since the epoch added to a zoneless epoch: no session time zone involved.
    micros = F.expr(f"`{column}` div 1000")
    return F.timestamp_add("MICROSECOND", micros,
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def _stop_rows(reader: DataFrameReader | DataStreamReader, path: str,
               stored: T.StructType) -> DataFrame:
    types = {f.name: f.dataType for f in stored.fields}
    nanos = [c for c in TIMESTAMP_COLUMNS if isinstance(types.get(c), T.LongType)]
    fields = [T.StructField(n, T.LongType() if n in nanos else t) for n, t in STOP_COLUMNS]
    with_file = "source_file" in types
    if with_file:
        fields.append(T.StructField("source_file", T.StringType()))
    df = reader.schema(T.StructType(fields)).parquet(path)
    if not with_file:
        df = df.withColumn("source_file", F.col("_metadata.file_name"))
    if nanos:
        df = df.select(*[_nanos_to_timestamp(c).alias(c) if c in nanos else F.col(c)
                         for c in df.columns])
    return df


def read_stop_history(spark: SparkSession, path: str) -> DataFrame:
    """Monthly stop files with a fixed schema and the name of each row's file as `source_file`.

    Tables that already carry a `source_file` column keep it; plain monthly files get the file
    name from the scan's hidden `_metadata` column, so one reader serves both layouts. Timestamps
    stored as nanoseconds are converted to zoneless microsecond timestamps.
    """
    return _stop_rows(spark.read, path, stored_stop_history(spark, path).schema)


BATCH_BYTES = 1 << 30


def batches_of(reader: DataStreamReader, files: int | None) -> DataStreamReader:
    """Limit a micro-batch to so many files, or without a number to `BATCH_BYTES` of files."""
    if files:
        return reader.option("maxFilesPerTrigger", files)
    return reader.option("maxBytesPerTrigger", BATCH_BYTES)


def stream_stop_history(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The same rows read as a stream of arriving files. At least one file must be there when the
    stream starts: its layout tells how to read the others."""
    reader = batches_of(spark.readStream, files_per_batch)
    return _stop_rows(reader, path, stored_stop_history(spark, path).schema)


def read_station_pages(spark: SparkSession, path: str) -> DataFrame:
    """Pages of the station directory, nested as fetched."""
    return spark.read.schema(PAGE_SCHEMA).parquet(path)


PAGE_JSON_SCHEMA = T.StructType([
    T.StructField("offset", T.LongType()),
    T.StructField("limit", T.IntegerType()),
    T.StructField("total", T.LongType()),
    T.StructField("result", T.ArrayType(STATION)),
])


def read_station_pages_json(spark: SparkSession, path: str) -> DataFrame:
    """The same pages from the directory's JSON responses (one document per file). Fields are
    matched by name; those the page schema lacks are ignored."""
    raw = spark.read.schema(PAGE_JSON_SCHEMA).option("multiLine", "true").json(path)
    return raw.select(
        F.col("offset").alias("page_offset"), F.col("limit").alias("page_limit"), "total",
        F.lit(None).cast("timestamp_ntz").alias("fetched_at"), "result")


def read_station_list_xml(spark: SparkSession, path: str) -> DataFrame:
    """The station list delivered as XML, `station` elements with the attributes name and eva, as
    station_name and eva. Both are text, kept to the character: codes may start with zeros."""
    listed = (spark.read.format("xml").schema("_name string, _eva string").option("rowTag", "station")
              .option("ignoreSurroundingSpaces", "false").load(path))
    return listed.select(F.col("_name").alias("station_name"), F.col("_eva").alias("eva"))


STATION_MAP_COLUMNS = ("eva", "station_name", "federal_state", "longitude", "latitude",
                       "category", "mapping_source")


def read_station_map_csv(spark: SparkSession, path: str) -> DataFrame:
    """A station map exported as CSV, every column read as text (codes keep leading zeros);
    the station dimension types coordinates and category with try_cast."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in STATION_MAP_COLUMNS])
    return spark.read.schema(schema).option("header", "true").csv(path)


def read_state_overrides(spark: SparkSession, path: str) -> DataFrame:
    """Curated station overrides; Parquet, or CSV read with every column as text."""
    if path.endswith(".csv"):
        return spark.read.schema(OVERRIDE_SCHEMA).option("header", "true").csv(path)
    return spark.read.schema(OVERRIDE_SCHEMA).parquet(path)


def read_train_type_map(spark: SparkSession, path: str) -> DataFrame:
    """Seed from train type code to train group; Parquet or CSV."""
    if path.endswith(".csv"):
        return spark.read.schema(TYPE_MAP_SCHEMA).option("header", "true").csv(path)
    return spark.read.schema(TYPE_MAP_SCHEMA).parquet(path)


def read_feed_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Readings of the live change feed, one row per stop listed in one snapshot."""
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(path)


def read_call_log(spark: SparkSession, path: str) -> DataFrame:
    """The collector's call log; Parquet, or JSON lines as written by the collector."""
    if path.endswith(".jsonl") or path.endswith(".json"):
        return spark.read.schema(CALL_LOG_SCHEMA).json(path)
    return spark.read.schema(CALL_LOG_SCHEMA).parquet(path)
