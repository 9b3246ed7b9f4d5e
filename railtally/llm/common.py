"""Helpers shared by the document operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.session import run_folder

# The characters that separate words in every operator: space and the control characters 9 to 13.
WORD_SPACE = " \t\n\x0b\x0c\r"


def stored(frame: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write a result that several later steps read to the shared work folder and read it back.

    Later steps then depend on files that every executor reaches, not on shuffle output that is
    lost with the executor that holds it.
    """
    spark = frame.sparkSession
    path = run_folder(spark, name)
    frame.write.option("compression", compression).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **more: Column) -> DataFrame:
    """Only the identifier and the text, as `doc_id` and `text`, and `more` columns by name; a
    missing text is empty."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       *(column.alias(name) for name, column in more.items()))


def row_slices(batches: Iterator[pa.RecordBatch], size_col: str = "text",
               max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of bounded text size, so that what a task derives from a slice
    stays small however long the documents are (a single row is never cut)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(batch.schema.get_field_index(size_col))
        sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(
            zero_copy_only=False)
        start = total = 0
        for i, size in enumerate(sizes):
            if i > start and total + size > max_bytes:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += int(size)
        yield batch.slice(start)
