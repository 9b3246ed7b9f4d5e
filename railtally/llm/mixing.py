"""Interleave sources so that every stretch of the training order follows target weights.

Documents of a source are dealt into blocks of about equal text size. A source with weight w may
place its k-th block no earlier than slot k / w and must place it before slot (k + 1) / w; taking
the released block with the earliest deadline for each slot keeps every source within one block
of its target at all times. Releases and deadlines come from the exact weights over the whole run,
so no error builds up. The schedule takes one step per block, whatever the number of documents.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from fractions import Fraction
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railtally.llm.common import stored


def schedule(weights: Mapping[str, float], blocks: Mapping[str, int]) -> Iterator[tuple[str, int, int]]:
    """Source, number and slot of every block: of the released blocks, the earliest deadline first.

    A source that has run out leaves slots empty if no other block is released.
    """
    exact = {s: Fraction(w) for s, w in weights.items()}
    unit = max(w.denominator for w in exact.values())  # floats have powers of two
    parts = {s: int(w * unit) for s, w in exact.items()}
    total = sum(parts.values())
    waiting = [(0, s, 0) for s in parts if blocks[s]]  # release, source, block
    heapq.heapify(waiting)
    ready, slot = [], 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, source, block = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(block + 1) * total // parts[source]), source, block))
        _, source, block = heapq.heappop(ready)
        yield source, block, slot
        slot += 1
        if block + 1 < blocks[source]:
            heapq.heappush(waiting, ((block + 1) * total // parts[source], source, block + 1))


def mix(docs: DataFrame, weights: Mapping[str, float] | None = None, columns: list[str] | None = None,
        block_chars: int = 100_000, flatten: float = 0.5, rows_per_bucket: int = 20_000) -> DataFrame:
    """Give every document its place in a training order that follows the target weights.

    Returns row (a struct of the given columns, all by default), source, block, slot and place;
    sorted by slot and place the rows are the mix. No document is dropped or repeated: when a
    source runs out its slots stay empty and the others go on in their proportions.

    `weights` maps sources to positive numbers. Sources it leaves out, and all by default, get
    their share of characters to the power `flatten`, which lifts small sources. A missing source
    is a source of its own, a missing text has no size. Equal rows follow each other. An empty
    table gives an empty result.
    """
    rows = docs.select(
        F.struct(*(columns or docs.columns)).alias("row"), F.coalesce("source", F.lit("")).alias("source"),
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("chars"),
        F.xxhash64("doc_id", "text").alias("at"))
    sizes = stored(rows.groupBy("source").agg(F.sum("chars").alias("chars"), F.count("*").alias("rows")), "source-sizes")
    total, n_rows, n_sources = sizes.agg(F.sum("chars"), F.sum("rows"), F.count("*")).first()
    if not n_sources:
        return rows.select("row", "source", *(F.lit(0).cast("long").alias(c) for c in ("block", "slot", "place")))

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chars = {s: n for b in batches for s, n in zip(b["source"].to_pylist(), b["chars"].to_pylist())}
        share = {s: (weights or {}).get(s, max(n / (total or 1), 1e-9) ** flatten) for s, n in chars.items()}
        slots = schedule(share, {s: n // block_chars + 1 for s, n in chars.items()}) if chars else iter(())
        while some := list(islice(slots, 50_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*some), (pa.string(), pa.int64(), pa.int64()))], names=["source", "block", "slot"])

    slots = stored(sizes.coalesce(1).mapInArrow(plan, "source string, block long, slot long"), "schedule")

    # Documents of a source come in a fixed shuffled order. Its sizes are first summed in small
    # buckets of that order, so that many tasks number a source with most of the documents.
    buckets = max(1, -(-n_rows // rows_per_bucket))
    rows = rows.withColumn("bucket", F.pmod("at", F.lit(buckets)))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("source", "bucket").agg(F.sum("chars").alias("chars"))
              .select("source", "bucket", F.coalesce(F.sum("chars").over(before), F.lit(0)).alias("start")))
    within = (Window.partitionBy("source", "bucket").orderBy("at")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (rows.withColumn("passed", F.coalesce(F.sum("chars").over(within), F.lit(0)))
              .join(starts, ["source", "bucket"])
              .withColumn("place", F.col("start") + F.col("passed"))
              .withColumn("block", F.floor(F.col("place") / block_chars)))
    return placed.join(slots, ["source", "block"]).select("row", "source", "block", "slot", "place")


def mixed_documents(docs: DataFrame, weights: Mapping[str, float] | None = None) -> DataFrame:
    """The documents with all their columns, sorted into the order of `mix`."""
    order = mix(docs, weights)
    return order.repartitionByRange("slot", "place").sortWithinPartitions("slot", "place").select("row.*")
