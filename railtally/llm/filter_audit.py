"""Show what each quality filter removes in every order in which the filters could be applied.

Documents are first counted by the set of filters that they fail, so the corpus is read once
whatever the number of orders. Orders are numbered lexicographically. All orders that begin with
the same filters then have consecutive numbers, and a document that passes those before the last
and fails that one is removed at the same step in all of them: its count is added where this
interval begins and taken off where it ends. A running sum over the numbers gives the counts of
every single order.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railtally.llm.common import row_slices

FILTERS = "ABCDE"  # too short, repetitive, shouting, symbols, copy of an earlier document
MIN_WORDS, MIN_DISTINCT_PCT, MAX_CAPITALS_PCT, SYMBOLS = 200, 50, 3, b"#$%&*|"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_PIECE = 1 << 20  # bytes whose words are split at a time
_NO_ID = (1 << 63) - 1


def _word_counts(data: bytes) -> tuple[int, int]:
    """Words and distinct words; long texts are split piece by piece, so only distinct words add up."""
    words, distinct, at = 0, set(), 0
    while at < len(data):
        border = _SPACE.search(data, at + _PIECE)
        end = border.start() if border else len(data)
        found = data[at:end].split()
        words += len(found)
        distinct.update(found)
        at = end
    return words, len(distinct)


def failed_text_filters(text: str) -> int:
    """The filters that a text fails by itself, one bit each from the first on."""
    data = text.encode()
    words, distinct = _word_counts(data)
    capitals = len(data) - len(data.translate(None, _CAPITALS))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    failed = (words < MIN_WORDS, 100 * distinct < MIN_DISTINCT_PCT * words,
              100 * capitals > MAX_CAPITALS_PCT * len(text), symbols > 0)
    return sum(1 << i for i, fails in enumerate(failed) if fails)


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by `lang` (part; missing: empty) and set of failed filters (mask): n_docs, and how
    many of them `labels` calls good (quality 1) or toxic.

    The first row of a text in order of doc_id passes the copy filter, and so do repeated rows with
    the same identifier; rows without an identifier come last. Missing texts are empty. Several
    labels of one document count as good or toxic if any does. Other columns are ignored.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            texts = batch["text"].to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["part"], pa.array([hashlib.sha256(t.encode()).digest() for t in texts]),
                 pa.array(map(failed_text_filters, texts), pa.int32())],
                names=["doc_id", "part", "digest", "mask"])

    judged = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"),
                         F.coalesce(F.col("lang"), F.lit("")).alias("part"),
                         F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        judge, "doc_id long, part string, digest binary, mask int")
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.expr("quality <=> 1")).alias("good"), F.max(F.expr("toxic <=> 1")).alias("toxic"))
    # Equal rows first, then equal texts: each step adds up within its tasks before it shuffles, so
    # a text that a third of all documents share reaches the last task as a few rows.
    kind = ["digest", "mask", "part", "good", "toxic"]
    rows = judged.join(marks, "doc_id", "left").groupBy("doc_id", *kind).count()
    texts = rows.groupBy(*kind).agg(F.sum("count").alias("n"), F.min(F.struct("doc_id", "count")).alias("first"))
    earliest = F.min("first.doc_id").over(Window.partitionBy("digest"))
    passing = F.when(F.col("first.doc_id") == earliest, F.col("first.count")).otherwise(0)
    copies = 1 << FILTERS.index("E")
    split = F.array(F.struct("mask", F.col("passing").alias("n")),
                    F.struct(F.col("mask").bitwiseOR(copies).alias("mask"), (F.col("n") - F.col("passing")).alias("n")))
    return (texts.withColumn("passing", passing).select("part", "good", "toxic", F.explode(split).alias("s"))
            .groupBy("part", F.col("s.mask").alias("mask"))
            .agg(F.sum("s.n").alias("n_docs"),
                 *(F.sum(F.when(F.col(c), F.col("s.n")).otherwise(0)).alias(f"n_{c}") for c in ("good", "toxic"))))


def order_intervals(n_filters: int) -> list[tuple[int, int, bool, int, int]]:
    """For every set of failed filters: the steps at which one of them is met, as intervals of
    lexicographic order numbers (mask, step, whether it is the first one met, start, end)."""
    intervals = []
    for step in range(1, n_filters + 1):
        width = math.factorial(n_filters - step)
        # Beginnings of one length come in lexicographic order, and each begins `width` orders.
        for number, begin in enumerate(itertools.permutations(range(n_filters), step)):
            before = sum(1 << f for f in begin[:-1])
            intervals += [(mask, step, not mask & before, number * width, (number + 1) * width)
                          for mask in range(1 << n_filters) if mask >> begin[-1] & 1]
    return intervals


def audit_orders(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """From documents by part and mask (see `failure_counts`), one row per part, order of the
    filters and step, zeros included.

    kept and removed count documents after and at this step, redundant those that fail its filter
    but were removed before, unique_fails those that fail no other, good_lost and toxic_lost the
    labelled ones removed here, and shapley what the filter removes over all orders together. The
    table of intervals depends on the number of filters alone (at most seven). An empty input gives
    an empty result.
    """
    if not 0 < len(filters) <= 7:
        raise ValueError("between one and seven filters")
    spark, n_orders = counts.sparkSession, math.factorial(len(filters))
    intervals = F.broadcast(spark.createDataFrame(
        order_intervals(len(filters)), "mask int, step int, removes boolean, start int, end int"))
    ends = F.explode(F.array(F.struct(F.col("start").alias("number"), F.lit(1).alias("sign")),
                             F.struct(F.col("end").alias("number"), F.lit(-1).alias("sign"))))
    met = {"removed": ("n_docs", "removes"), "redundant": ("n_docs", "NOT removes"),
           "good_lost": ("n_good", "removes"), "toxic_lost": ("n_toxic", "removes")}
    changes = counts.join(intervals, "mask").withColumn("at", ends).select(
        "part", "step", "at.number",
        *(F.when(F.expr(when), F.col(n) * F.col("at.sign")).otherwise(0).alias(name) for name, (n, when) in met.items()))
    parts = counts.groupBy("part").agg(
        F.sum("n_docs").alias("n_part"),
        F.array(*(F.sum(F.when(F.col("mask") == 1 << i, F.col("n_docs")).otherwise(0))
                  for i in range(len(filters)))).alias("only"))
    every = (parts.select("part", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("step"))
             .select("part", "step", F.explode(F.sequence(F.lit(0), F.lit(n_orders - 1))).alias("number"))
             .select("*", *(F.lit(0).cast("long").alias(name) for name in met)))
    running = Window.partitionBy("part", "step").orderBy("number")
    per_order = (changes.unionByName(every).groupBy("part", "step", "number")
                 .agg(*(F.sum(name).alias(name) for name in met))
                 .select("part", "step", "number", *(F.sum(name).over(running).alias(name) for name in met))
                 .where(F.col("number") < n_orders))

    orders = F.array(*(F.lit("".join(order)) for order in itertools.permutations(filters)))
    here = F.substring("filter_order", F.col("step"), F.lit(1))
    so_far = F.sum("removed").over(Window.partitionBy("part", "number").orderBy("step"))
    return (per_order.join(parts, "part").withColumn("filter_order", orders[F.col("number")])
            .withColumn("filter", here)
            .select("part", "filter_order", "step", (F.col("n_part") - so_far).alias("kept"), "removed", "redundant",
                    F.col("only")[F.instr(F.lit(filters), F.col("filter")) - 1].alias("unique_fails"),
                    "good_lost", "toxic_lost",
                    F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley")))
