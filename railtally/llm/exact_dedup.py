"""Exact deduplication by content order.

Texts are compared without white space. Sampled splitters deal the documents over partitions by
content, each partition sorts its share (spilling to disk), equal texts end up next to each other
and neighbours are compared in full. The order continues with length and identifier, so the
first row of a run of equals is the one to keep, and a very large group of copies is spread over
several partitions, which are then stitched at their edges.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railtally.llm.common import WORD_SPACE, documents, stored

_SPACES = WORD_SPACE.encode()
_SPLITTER_BYTES = 64
_FIELDS = [("doc_id", pa.int64()), ("keep_id", pa.int64()), ("group_size", pa.int64()),
           ("kept", pa.bool_()), ("text_sha256", pa.string()), ("part", pa.int64()),
           ("at_edge", pa.bool_())]


def _mark_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare neighbours of a sorted partition; of a run only identifiers are held back."""
    part = TaskContext.get().partitionId()
    ids: list[int | None] = []
    current, digest, first, rows = None, "", True, []

    def close(last: bool) -> None:
        edge = first or last
        rows.extend((i, ids[0], len(ids), n == 0, digest, part, edge) for n, i in enumerate(ids))

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, (_, kind) in zip(zip(*rows), _FIELDS)],
            names=[name for name, _ in _FIELDS])

    for arrived in batches:
        for doc_id, text in zip(arrived["doc_id"].to_pylist(), arrived["text"]):
            content = text.as_buffer().to_pybytes().translate(None, _SPACES)
            if content == current:
                ids.append(doc_id)
                continue
            if ids:
                close(last=False)
                first = False
            current, ids, digest = content, [doc_id], hashlib.sha256(content).hexdigest()
            if len(rows) >= 10_000:
                yield batch()
                rows = []
    if ids:
        close(last=True)
        yield batch()


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are equal without white space and choose one of each group.

    The longest original text stays, then the smallest identifier. Returns one row per input
    row: doc_id, keep_id, group_size, kept and text_sha256 (of the text without white space).

    A missing text counts as empty, and all empty texts form one group. Rows without an
    identifier take part and stay only if no other row of their length does. Of repeated rows
    one is kept. An empty table gives an empty result; other columns are ignored.
    """
    content = F.translate("text", WORD_SPACE, "")
    # Long texts may share a long beginning; the digest settles the order behind the first bytes.
    order = [F.substring(content, 1, _SPLITTER_BYTES), F.sha2(content, 256)]
    keyed = documents(docs, id_col, text_col).select(
        "doc_id", "text", order[0].alias("head"), F.unhex(order[1]).alias("digest"),
        F.length("text").alias("length"))
    by = ["head", "digest", F.col("length").desc(), F.col("doc_id").asc_nulls_last()]
    runs = stored(keyed.repartitionByRange(*by).sortWithinPartitions(*by)
                  .select("doc_id", "text")
                  .mapInArrow(_mark_runs, "doc_id long, keep_id long, group_size long, kept boolean,"
                                          " text_sha256 string, part long, at_edge boolean"), "runs")

    # At most two runs of a partition reach its edges, so this table has two rows per partition.
    edges = (runs.where(F.col("at_edge") & F.col("kept"))
             .groupBy("text_sha256")
             .agg(F.min_by("keep_id", "part").alias("first_id"), F.min("part").alias("first_part"),
                  F.sum("group_size").alias("total"))
             .withColumnRenamed("text_sha256", "edge_sha256"))
    joined = runs.join(F.broadcast(edges),
                       F.col("at_edge") & (F.col("text_sha256") == F.col("edge_sha256")), "left")
    stitched = F.col("first_part").isNotNull()
    return joined.select(
        "doc_id", F.when(stitched, F.col("first_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("total", "group_size").alias("group_size"),
        (F.col("kept") & F.coalesce(F.col("part") == F.col("first_part"), F.lit(True))).alias("kept"),
        "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that `exact_duplicates` keeps, with all their columns.

    Rows that repeat both identifier and text are one document and stay once.
    """
    digest = F.sha2(F.translate(F.coalesce("text", F.lit("")), WORD_SPACE, ""), 256)
    keep = exact_duplicates(docs).where("kept").select(
        F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_sha256")).distinct()
    row = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("kept_id"),
                      digest.alias("kept_sha256"), F.coalesce(F.length("text"), F.lit(0)).alias("length"))
    same = Window.partitionBy("kept_id", "kept_sha256").orderBy(F.desc("length"))
    return (row.alias("a").join(keep.alias("b"),
                                F.col("a.kept_id").eqNullSafe(F.col("b.kept_id"))
                                & (F.col("a.kept_sha256") == F.col("b.kept_sha256")), "left_semi")
            .withColumn("copy", F.row_number().over(same)).where("copy = 1").select("row.*"))
