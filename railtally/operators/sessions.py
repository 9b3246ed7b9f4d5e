"""Ordered sessionization that never puts one key's rows into a single task.

Rows of one key (a ride, a ride in a month) are ordered; a row starts a new session when a
break condition holds against the row before it. A window over the whole key would put a hot key
into one task, so rows are partitioned by (key, time bucket) instead. Each bucket finds its
inner breaks and running count locally; a small table with one row per bucket (its first and
last row and inner break count) stitches buckets exactly: a bucket's first row is compared with
the previous bucket's last row, and a prefix sum over buckets gives each bucket's offset. The
bucket table has one row per (key, bucket), bounded by the time span, not by the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BreakRule = Callable[[Callable[[str], Column], Callable[[str], Column]], Column]


def sessionize(rows: DataFrame, keys: Sequence[str], bucket: Column, order: Sequence[str],
               breaks: BreakRule, seq_name: str = "seq", start_name: str = "starts_new",
               hold: list | None = None) -> DataFrame:
    """Add `start_name` (1 where a row starts a new session, 0 otherwise; 0 for a key's first
    row) and `seq_name` (sessions started up to this row, from 0) to `rows`.

    `order` must order rows totally within a key, and `bucket` must not decrease along that
    order. `breaks(prev, cur)` builds the break condition from field accessors of the previous
    and the current row (`prev("p")`, `cur("p")`).

    With `hold` (a list), the ordered bucket pass is persisted (memory, spilling to executor
    disk) and appended to `hold`: the per-bucket summary and the rows joined back then share one
    shuffle of the rows instead of two. The caller unpersists it after its action.
    """
    bucket_keys = [*keys, "_bucket"]
    b = rows.withColumn("_bucket", bucket)
    w = Window.partitionBy(*bucket_keys).orderBy(*order)
    inner = b.select(
        "*",
        F.when(F.row_number().over(w) > 1,
               F.when(breaks(lambda c: F.lag(c).over(w), F.col), 1).otherwise(0))
        .alias("_inner_break"),
    ).withColumn(
        "_inner_seq",
        F.sum(F.coalesce("_inner_break", F.lit(0)))
        .over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    if hold is not None:
        inner = inner.persist(StorageLevel.MEMORY_AND_DISK)
        hold.append(inner)

    row = F.struct(*order)
    per_bucket = inner.groupBy(*bucket_keys).agg(
        F.min(row).alias("_first"), F.max(row).alias("_last"),
        F.sum(F.coalesce("_inner_break", F.lit(0))).alias("_inner_breaks"))
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    prev_last = F.lag("_last").over(wb)
    stitched = per_bucket.select(
        *bucket_keys, "_inner_breaks",
        F.when(prev_last.isNull(), 0).otherwise(
            F.when(breaks(lambda c: prev_last.getField(c), lambda c: F.col("_first").getField(c)),
                   1).otherwise(0)).alias("_first_break"),
    ).withColumn(
        "_offset",
        F.coalesce(F.sum(F.col("_first_break") + F.col("_inner_breaks"))
                   .over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select(*bucket_keys, "_first_break", "_offset")

    return (inner.join(stitched, bucket_keys)
            .select(*rows.columns,
                    F.coalesce("_inner_break", "_first_break").cast("int").alias(start_name),
                    (F.col("_offset") + F.col("_first_break") + F.col("_inner_seq"))
                    .cast("bigint").alias(seq_name)))
