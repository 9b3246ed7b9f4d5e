"""railtally: timetable stop-event analytics on Spark.

Reads monthly stop records, the station directory and the train-type seed, builds a cleaned
stop-event fact, rebuilds trips, splits lateness into origin, running and dwell parts, and derives
punctuality, cancellation, coverage and ranking tables. Everything is DataFrame code that Catalyst
plans; no Python UDF runs in a hot path.
"""

__version__ = "0.1.0"
