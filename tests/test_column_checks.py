"""Column rules that are broken on purpose, and proposals for station codes the map lacks."""

import datetime as dt
from railtally.sources import stations


def test_override_candidates(spark):
    """Code 9 stands between mapped stops of two states, 8 only beside a code without a state, 7 alone."""
    day = dt.date(2026, 1, 1)
    trips = [("r1", ["1", "9", "2"]), ("r2", ["9", "1"]), ("r3", ["2", "9", "3"]), ("r4", ["8", "9"]), ("r5", ["7"])]
    stops = spark.createDataFrame(
        [(day, ride, 1, n, f"{ride}-{n}", code) for ride, codes in trips for n, code in enumerate(codes)],
        "service_month date, ride_id string, trip_seq int, stop_num int, stop_event_id string, station_key string")
    raw = spark.createDataFrame(
        [("9", " Zell ", "z"), ("9", "Alm", "z"), ("9", "Alm ", "z"), ("9", "Zell", "z"), ("8", " ", "Feed B"), ("8", None, "Feed A"),
         ("7", None, None), ("1", "mapped", "mapped"), (None, "none", "none")],
        "eva string, station_name string, xml_station_name string")
    known = spark.createDataFrame([("1", "Nord"), ("2", "Heide"), ("3", "Nord")], "eva string, federal_state string")
    found = {r.eva: tuple(r)[1:] for r in stations.override_candidates(raw, stops, known).collect()}
    assert found == {"9": ("Alm", 4, 5, "Nord", 60.0), "8": ("Feed A", 2, 0, None, None), "7": (None, 1, 0, None, None)}
