"""Source months named by the monthly stop files: spine, what is new, staleness."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally import config
from railtally.functions import source_month_label


def available_source_months(stops: DataFrame) -> DataFrame:
    """Distinct 'YYYY-MM' named by well-formed file names."""
    return (stops.select(source_month_label("source_file").alias("month"))
            .where(F.col("month").isNotNull()).distinct())


def months_to_process(stops: DataFrame, processed: Iterable[str] = ()) -> DataFrame:
    """Available source months that are not in the processed set."""
    done = sorted(set(processed))
    months = available_source_months(stops)
    if done:
        months = months.where(~F.col("month").isin(*done))
    return months


def source_staleness(stops: DataFrame, today: dt.date = config.DEFAULT_TODAY,
                     stale_after_days: int = config.STALE_AFTER_DAYS) -> DataFrame:
    """One row: newest source month, its last day, and whether `today` is past last day + N."""
    newest = stops.agg(F.max(source_month_label("source_file")).alias("newest_month"))
    month_end = F.last_day(F.to_date(F.concat("newest_month", F.lit("-01"))))
    return newest.select(
        "newest_month",
        month_end.alias("month_end"),
        (F.lit(today) > F.date_add(month_end, stale_after_days)).alias("is_stale"),
    )


def _first_of(label) -> "F.Column":
    return F.to_date(F.concat(label, F.lit("-01")))


def month_spine(stops: DataFrame, first: str | None = None, last: str | None = None) -> DataFrame:
    """Every month from `first` to `last` ('YYYY-MM', both included); defaults to the smallest
    and largest source month. `first` after `last` fails the query instead of returning nothing."""
    bounds = stops.agg(F.min(source_month_label("source_file")).alias("lo"),
                       F.max(source_month_label("source_file")).alias("hi"))
    lo = _first_of(F.lit(first) if first else F.col("lo"))
    hi = _first_of(F.lit(last) if last else F.col("hi"))
    checked_hi = F.when(lo > hi, F.raise_error(F.lit("month_spine: first month is after last")))\
        .otherwise(hi)
    return bounds.select(
        F.explode(F.sequence(lo, checked_hi, F.expr("INTERVAL 1 MONTH"))).alias("month"))
