import datetime as dt

from pyspark.sql import functions as F

from railtally.functions import (
    hour_start,
    iso_weekday,
    minute_diff,
    normalize_eva,
    round_half_up,
    source_month_label,
    time_slot,
)


def test_minute_diff_counts_minute_boundaries(spark):
    rows = [
        (dt.datetime(2026, 5, 4, 10, 0, 59), dt.datetime(2026, 5, 4, 10, 1, 1), 1),
        (dt.datetime(2026, 5, 4, 10, 0, 0), dt.datetime(2026, 5, 4, 10, 0, 59), 0),
        (dt.datetime(2026, 5, 4, 10, 5, 0), dt.datetime(2026, 5, 4, 10, 2, 30), -3),
        (dt.datetime(2026, 3, 29, 1, 59, 0), dt.datetime(2026, 3, 29, 3, 1, 0), 62),
        (None, dt.datetime(2026, 5, 4, 10, 0), None),
    ]
    df = spark.createDataFrame(rows, "p timestamp_ntz, a timestamp_ntz, want int")
    got = df.select(minute_diff("p", "a").alias("d"), "want").collect()
    assert all(r.d == r.want for r in got)


def test_normalize_eva_drops_leading_zero_of_08_codes_once(spark):
    rows = [("08612345", "8612345"), ("8612345", "8612345"), ("07123456", "07123456"),
            ("0861234", "0861234"), (None, None)]
    df = spark.createDataFrame(rows, "e string, want string")
    got = df.select(normalize_eva("e").alias("n"), normalize_eva(normalize_eva("e")).alias("nn"),
                    "want").collect()
    assert all(r.n == r.want and r.nn == r.want for r in got)


def test_round_half_up_matches_scaled_rounding(spark):
    df = spark.createDataFrame([(0.285,), (1.005,), (2.5,), (-2.5,), (47.4226,)], "x double")
    got = [r[0] for r in df.select(round_half_up("x", 2)).collect()]
    assert got == [0.28, 1.0, 2.5, -2.5, 47.42]
    assert [r[0] for r in df.select(round_half_up("x", 0)).collect()][2:4] == [3.0, -3.0]


def test_time_helpers_ignore_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 29, 2, 30),), (dt.datetime(2026, 5, 4, 7, 5),)],
                               "t timestamp_ntz")
    got = df.select(hour_start("t").alias("h"), iso_weekday("t").alias("d"),
                    time_slot("t").alias("s")).collect()
    assert got[0].h == dt.datetime(2026, 3, 29, 2, 0) and got[0].d == 7 and got[0].s == "Off-peak"
    assert got[1].d == 1 and got[1].s == "Weekday peak"


def test_source_month_label_needs_the_monthly_name(spark):
    df = spark.createDataFrame([("data-2026-05.parquet",), ("x/y/data-2026-12.parquet",),
                                ("data-2026-13.parquet",), ("other.parquet",)], "f string")
    got = [r[0] for r in df.select(source_month_label("f")).collect()]
    assert got == ["2026-05", "2026-12", None, None]
    assert df.where(F.lit(True)).count() == 4


def test_cluster_conf_sizes_partitions_by_input():
    from railtally.session import cluster_conf

    conf = cluster_conf(total_cores=4000, input_bytes=100 * 1024 ** 4)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409600
    assert cluster_conf(8, 10 * 1024 ** 2)["spark.sql.shuffle.partitions"] == "16"


def test_results_do_not_depend_on_session_zone(spark):
    rows = [(dt.datetime(2026, 3, 29, 1, 59, 59), dt.datetime(2026, 3, 29, 3, 0, 1)),
            (dt.datetime(2026, 10, 25, 2, 30), dt.datetime(2026, 10, 25, 2, 59))]
    df = spark.createDataFrame(rows, "p timestamp_ntz, a timestamp_ntz")

    def compute():
        return df.select(minute_diff("p", "a").alias("d"), hour_start("a").alias("h"),
                         iso_weekday("a").alias("w"), time_slot("a").alias("s")).collect()

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        berlin = compute()
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        pacific = compute()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert berlin == pacific == compute()
    assert berlin[0].d == 61 and berlin[0].h == dt.datetime(2026, 3, 29, 3, 0)
