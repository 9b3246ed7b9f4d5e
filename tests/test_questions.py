"""The question corpus over small hand-made views."""

from railtally.plans.views import question_corpus


def views(spark):
    month = spark.createDataFrame(
        [("A", "ICE", 10, 5, 0, 40.0, 1), ("A", "S", 90, 90, 10, 0.0, 0), ("B", "ICE", 0, 0, 0, None, 0)],
        "federal_state string, train_group string, arrivals long, on_time_arrivals long, cancelled_arrivals long,"
        " late_minutes double, late_over_60 long")
    station = spark.createDataFrame([("X", 200, 100, 400.0), ("Y", 150, 150, 0.0), ("Z", 2, 0, 99.0)],
                                    "station_name string, arrivals long, on_time_arrivals long, late_minutes double")
    hour = spark.createDataFrame([(7, 1, 10, 5), (8, 2, 10, 10)],
                                 "hour int, weekday int, arrivals long, on_time_arrivals long")
    sources = spark.createDataFrame([("ICE", True, 1, 1, 2, 1), ("ICE", False, 3, 0, 0, 0)],
                                    "train_group string, ends_late boolean, trips long, origin_late_min long,"
                                    " running_added_min long, dwell_added_min long")
    gain = spark.createDataFrame([("X", 500, 3), ("Y", 500, 7)],
                                 "station_name string, measured_stops long, delay_starts long")
    return {"state_month": month, "station_month": station, "state_hour": hour, "delay_sources": sources,
            "station_delay_gain": gain}


def test_answers(spark):
    answers = {r.question_id: r.answer for r in question_corpus(spark, views(spark)).collect()}
    assert answers["on_time/train_group/ICE"] == "50.0"
    assert answers["cancelled/train_group/S"] == "10.0"
    assert answers["average_delay/federal_state/A"] == "0.4"
    assert answers["very_late/train_group/ICE"] == "10.0"
    assert answers["ends_late/train_group/ICE"] == "25.0"
    assert answers["lost_running/train_group/ICE"] == "50.0"
    assert answers["on_time/train_group/range"] == "ICE, S"
    assert answers["on_time/station_name/top"] == "Y, X"  # Z has too few arrivals
    assert answers["delay_starts/station_name/top"] == "Y, X"
    assert "on_time/federal_state/B" not in answers  # no arrivals, so no share
