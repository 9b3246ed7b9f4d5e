"""Thresholds, category orders and defaults shared by the jobs."""

from __future__ import annotations

import datetime as dt

# An arrival counts as on time below this many minutes of delay.
ON_TIME_LIMIT_MIN = 6

# Delay bands of counted arrivals: (label, lowest minute, highest minute or None).
DELAY_BANDS = (
    ("6_15", 6, 15),
    ("16_30", 16, 30),
    ("31_60", 31, 60),
    ("over_60", 61, None),
)

# A ride's stops start a new trip after a planned-time gap longer than this.
TRIP_GAP = dt.timedelta(hours=6)

# Hours of day that count as peak on weekdays.
PEAK_HOURS = (6, 7, 8, 16, 17, 18)

# Train groups of the type seed, in the order reports show them.
GROUP_ORDER = ("ICE", "IC/EC", "RE", "RB", "S")

# Groups whose line name may regroup a stop (a regional code running an RE line becomes RE).
REGROUPABLE = ("IC/EC", "RE", "RB", "S")

# Groups whose bare-number line names get the group as prefix.
PREFIXED_GROUPS = ("S", "RE", "RB")

LONG_DISTANCE_GROUPS = ("ICE", "IC/EC")

BLANK_TYPE_KEY = "(blank/unknown)"
UNMAPPED_TYPE_KEY = "(unmapped)"
UNKNOWN_LINE = "(unknown)"
DIRECTORY_SOURCE = "StaDa"

DEFAULT_AREA = "Hafenstadt"

# Minimum sample sizes used by the reports.
MIN_LINE_ARRIVALS = 100
MIN_WEEK_PLANNED = 20
MIN_ITEM_PLANNED = 100
MIN_GRID_ARRIVALS = 50
MIN_STATE_MONTH_ARRIVALS = 500
MIN_GAP_HOURS = 24
MIN_STATION_MEASURED = 100
TOP_STATION_FRACTION = 0.05
LOW_DATA_FACTOR = 0.5
UNMAPPED_WARN_STOPS = 1000
TYPE_MAP_MIN_STOPS = 1000
TYPE_MAP_DISAGREE_SHARE = 0.9
STALE_AFTER_DAYS = 40
DEFAULT_TODAY = dt.date(2027, 2, 15)

# Largest row count of a dimension that jobs broadcast; beyond it they shuffle.
BROADCAST_MAX_ROWS = 200_000

# Columns the monthly stop files are expected to carry.
EXPECTED_SOURCE_COLUMNS = (
    "station_name", "xml_station_name", "eva", "train_number", "line_number",
    "final_destination_station", "delay_in_min", "time", "arrival_is_canceled",
    "departure_is_canceled", "train_type", "is_additional_stop", "is_replacement_train",
    "replaced_train_number", "train_line_ride_id", "train_line_station_num",
    "arrival_planned_time", "arrival_change_time", "departure_planned_time",
    "departure_change_time", "id",
)
