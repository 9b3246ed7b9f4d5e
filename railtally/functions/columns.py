"""Column-level building blocks.

Every function returns a Spark Column built from built-in expressions, so it stays inside
whole-stage code generation. Time functions work on zoneless wall-clock timestamps
(TIMESTAMP_NTZ) and never pass through the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally import config

ColumnOrName = Column | str

# Monthly stop files are named data-YYYY-MM.parquet, possibly below a folder.
SOURCE_FILE_PATTERN = r"(?:^|/)data-([0-9]{4}-(?:0[1-9]|1[0-2]))\.parquet$"

EPOCH = "1970-01-01 00:00:00"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_eva(eva: ColumnOrName) -> Column:
    """Drop the leading zero of 8-character codes starting with '08'; others stay as given."""
    e = _col(eva)
    return F.when((F.length(e) == 8) & e.startswith("08"), F.substring(e, 2, 7)).otherwise(e)


def blank_to_null(text: ColumnOrName) -> Column:
    """Trim spaces at both ends; empty text becomes null."""
    return F.nullif(F.trim(_col(text)), F.lit(""))


def line_group(line_number: ColumnOrName) -> Column:
    """'RE', 'RB' or 'S' when the line name starts with it directly followed by a digit."""
    return F.nullif(F.regexp_extract(_col(line_number), r"^(RE|RB|S)[0-9]", 1), F.lit(""))


def _minute_index(ts: Column) -> Column:
    # Whole minutes since the epoch; timestampdiff on TIMESTAMP_NTZ ignores the session zone.
    return F.timestamp_diff("MINUTE", F.lit(EPOCH).cast("timestamp_ntz"), ts)


def minute_diff(planned: ColumnOrName, actual: ColumnOrName) -> Column:
    """Minute boundaries from planned to actual: both cut to the minute, then subtracted."""
    return (_minute_index(_col(actual)) - _minute_index(_col(planned))).cast("int")


def hour_start(ts: ColumnOrName) -> Column:
    """The timestamp cut down to its hour, still zoneless."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t),
                                F.lit(0), F.lit(0))


def month_start(ts: ColumnOrName) -> Column:
    """First day of the month of a timestamp or date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def week_start(ts: ColumnOrName) -> Column:
    """Monday of the ISO week of a timestamp or date."""
    d = F.to_date(_col(ts))
    return F.date_sub(d, F.weekday(d))


def iso_weekday(ts: ColumnOrName) -> Column:
    """ISO weekday, 1 = Monday to 7 = Sunday."""
    return (F.weekday(F.to_date(_col(ts))) + 1).cast("int")


def month_label(d: ColumnOrName) -> Column:
    """'YYYY-MM' text of a date."""
    return F.date_format(_col(d), "yyyy-MM")


def source_month_label(source_file: ColumnOrName) -> Column:
    """'YYYY-MM' named by a monthly file name, null when the name has another form."""
    return F.nullif(F.regexp_extract(_col(source_file), SOURCE_FILE_PATTERN, 1), F.lit(""))


def source_month(source_file: ColumnOrName) -> Column:
    """First day of the month named by a monthly file name, null when the name has another form."""
    return F.to_date(F.concat(source_month_label(source_file), F.lit("-01")))


def round_half_up(x: ColumnOrName, digits: int) -> Column:
    """Round a double half away from zero after scaling, as the published marts do.

    Scaling first (x * 10^d, round, divide) keeps binary neighbours of a half (0.285 is stored as
    0.28499...) on the side the stored value lies, so results equal scaled rounding in SQL engines such as DuckDB.
    """
    scale = float(10 ** digits)
    return F.round(_col(x).cast("double") * F.lit(scale), 0) / F.lit(scale)


def pct(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """100 x numerator / denominator as a double; null when the denominator is 0 or null."""
    return F.try_divide(F.lit(100.0) * _col(numerator).cast("double"),
                        _col(denominator).cast("double"))


def lateness(delay: ColumnOrName, planned: ColumnOrName, cancelled: ColumnOrName) -> Column:
    """Minutes late, floored at 0, for a planned and not cancelled event; a null delay counts 0."""
    return F.when(_col(planned).isNotNull() & ~_col(cancelled),
                  F.greatest(_col(delay), F.lit(0))).cast("int")


def time_slot(ts: ColumnOrName) -> Column:
    """'Weekday peak' for Monday-Friday in the peak hours, else 'Off-peak'."""
    t = _col(ts)
    return F.when((F.weekday(F.to_date(t)) < 5) & F.hour(t).isin(*config.PEAK_HOURS),
                  F.lit("Weekday peak")).otherwise(F.lit("Off-peak"))


def checked_broadcast(df: DataFrame, max_rows: int = config.BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark a dimension for broadcast only after checking it holds at most `max_rows` rows.

    The check reads at most max_rows + 1 rows; for a cached dimension it also fills the cache,
    so the check and the later broadcast share one computation. Larger inputs are returned
    unmarked: joins with them fall back to a shuffle join (which adaptive execution may still
    turn into a broadcast at run time).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
