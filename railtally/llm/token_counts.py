"""Token totals that follow a changing corpus.

Totals by source, language and tokenizer version are kept as signed changes. A batch of changes
(inserted, revised and deleted documents) is turned into differences against what the earlier
batches say about the same documents, summed and written. Totals are
the sum over all batches. Everything is appended: a batch counts once its summed rows are
written, and of several attempts at a batch only one is read, so a retried job never counts
twice and a job that failed halfway leaves nothing behind that counts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.llm.common import row_slices
from railtally.llm.tokens import default_vocabulary, word_ids

_KEYS = ["source", "lang", "tokenizer"]
_TOTALS = "batch long, attempt string, source string, lang string, tokenizer string, docs long, tokens long"
_LEDGER = _TOTALS + ", doc_id long"


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add n_tokens, the number of ids of the whole text, to every row (missing text: 0)."""
    vocabulary = vocabulary or default_vocabulary()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = word_ids(vocabulary)
        for batch in row_slices(batches):
            counts = [len(memory.text_ids(text)) // 4 for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(counts, pa.int64())],
                                             names=[*batch.schema.names[1:], "n_tokens"])

    kept = [f for f in docs.schema.fields if f.name not in ("text", "n_tokens")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return (docs.select(F.coalesce("text", F.lit("")).alias("text"), *(f"`{f.name}`" for f in kept))
            .mapInArrow(count, f"{schema}, n_tokens long"))


class TokenTotals:
    """Token totals stored under `path`, a folder that all executors reach."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        for name, schema in (("ledger", _LEDGER), ("totals", _TOTALS)):  # readable from the start
            spark.createDataFrame([], schema).write.mode("append").parquet(f"{path}/{name}")

    def _committed(self, name: str, schema: str) -> DataFrame:
        """Rows of one attempt of every batch that was summed up."""
        attempts = (self.spark.read.schema(_TOTALS).parquet(f"{self.path}/totals")
                    .groupBy("batch").agg(F.min("attempt").alias("attempt")))
        return (self.spark.read.schema(schema).parquet(f"{self.path}/{name}")
                .join(attempts, ["batch", "attempt"], "left_semi"))

    def commit(self, batch: int, changes: DataFrame) -> None:
        """Record a batch of changes. Batches are numbered in order; repeating one has no effect.

        `changes` has doc_id, source, lang, tokenizer, n_tokens and deleted. A row replaces what
        is known of the document under the same tokenizer version, or removes it if deleted. Of
        several rows for one document the one with the most tokens counts, and a deletion yields
        to a new count. Rows without an identifier cannot be revised later and are only added.
        Deleting an unknown document changes nothing. A missing count is 0.
        """
        known = (self._committed("ledger", _LEDGER).where(F.col("batch") < batch)
                 .where("doc_id IS NOT NULL").groupBy("doc_id", *_KEYS)
                 .agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
                 .where("docs != 0"))
        new = changes.select("doc_id", *_KEYS,
                             F.coalesce("n_tokens", F.lit(0)).cast("long").alias("tokens"),
                             (~F.coalesce("deleted", F.lit(False))).alias("present"))
        latest = (new.where("doc_id IS NOT NULL").groupBy("doc_id", "tokenizer")
                  .agg(F.max(F.struct("present", "tokens", "source", "lang")).alias("row"))
                  .select("doc_id", "row.source", "row.lang", "tokenizer", "row.tokens", "row.present"))
        same = (F.col("old.doc_id") == F.col("new.doc_id")) & F.col("old.tokenizer").eqNullSafe(
            F.col("new.tokenizer"))
        removed = known.alias("old").join(latest.alias("new"), same, "left_semi").select(
            "doc_id", *_KEYS, (-F.col("docs")).alias("docs"), (-F.col("tokens")).alias("tokens"))
        added = latest.unionByName(new.where("doc_id IS NULL")).where("present").select(
            "doc_id", *_KEYS, F.lit(1).cast("long").alias("docs"), "tokens")
        attempt = uuid.uuid4().hex
        (removed.unionByName(added)
         .select(F.lit(batch).cast("long").alias("batch"), F.lit(attempt).alias("attempt"), *_KEYS,
                 "docs", "tokens", "doc_id")
         .write.mode("append").parquet(f"{self.path}/ledger"))
        (self.spark.read.schema(_LEDGER).parquet(f"{self.path}/ledger")
         .where(F.col("attempt") == attempt).groupBy("batch", "attempt", *_KEYS)
         .agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
         .repartition(1)  # a handful of rows; one file appears as a whole or not at all
         .write.mode("append").parquet(f"{self.path}/totals"))

    def totals(self) -> DataFrame:
        """Documents and tokens by source, language and tokenizer version, over all batches."""
        return (self._committed("totals", _TOTALS).groupBy(*_KEYS)
                .agg(F.sum("docs").alias("n_docs"), F.sum("tokens").alias("n_tokens"))
                .where("n_docs != 0"))
