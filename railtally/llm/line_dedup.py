"""Remove lines or paragraphs that another document already has.

Texts are cut into units at line breaks (or blank lines, or sentence ends), units are compared by a digest of their
normalised words, and of all occurrences in the corpus the earliest stays: the one in the document
with the smallest identifier, then the first in its text. The others are cut out and reported with
their offsets in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.llm.common import row_slices

# A unit with its closing break, so that cutting units out leaves the others as they were.
LINE, PARAGRAPH = r"[^\n]*\n?", r"(?:[^\n]|\n(?!\s*\n))*(?:\n\s*\n)?"
# Up to a line break or a mark that ends a sentence, with the white space that follows.
SENTENCE = r"(?:[^\n.!?…؟।。]+|[.!?…؟।](?=\S))*(?:[.!?…؟।。]\s*|\n\s*|\Z)"


def repeated_units(docs: DataFrame, unit: str = LINE) -> DataFrame:
    """Occurrences that an earlier one precedes: doc_id, version (a hash of the text), start and end
    in code points, and n_words.

    Units of any length count, so passages laid out in short lines go as well. Empty ones stay.
    """
    pattern = re.compile(unit)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            rows = []
            for doc_id, version, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "version", "text"))):
                for found in pattern.finditer(text):
                    words = found[0].lower().split()
                    if words:
                        digest = xxhash.xxh3_128_digest(" ".join(words).encode())
                        rows.append((digest, doc_id, version, *found.span(), len(words)))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.binary(), *[pa.int64()] * 5))],
                    names=["digest", "doc_id", "version", "start", "end", "n_words"])

    units = (docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
             .select("doc_id", F.xxhash64("text").alias("version"), "text")
             .mapInArrow(cut, "digest binary, doc_id long, version long, start long, end long, n_words long"))
    place = F.struct("doc_id", "start")
    # Counted where the units are cut, so a line found everywhere reaches the shuffle once per task.
    firsts = (units.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n"))
              .where("n > 1").select("digest", "first"))
    return (units.join(firsts, "digest").where(place != F.col("first"))
            .select("doc_id", "version", "start", "end", "n_words"))


def _long_runs(spans: list[dict], min_words: int) -> list[dict]:
    """Of the spans in order, those that have at least `min_words` together with their neighbours."""
    runs: list[list[dict]] = []
    for span in spans:
        if runs and runs[-1][-1]["end"] == span["start"]:
            runs[-1].append(span)
        else:
            runs.append([span])
    return [{"start": s["start"], "end": s["end"]} for run in runs
            if sum(s["n_words"] for s in run) >= min_words for s in run]


def drop_repeated_units(docs: DataFrame, unit: str = LINE, min_words: int = 1) -> DataFrame:
    """All documents with repeated units cut out.

    A unit is only removed if it and the repeated units right beside it have at least `min_words`
    words, so that a short phrase found in many texts can stay where it stands alone.

    Returns doc_id, text (what is left), n_removed and removed (start and end of each removed
    unit in the original text, in order). Rows without an identifier or text come back as they
    are. Rows that repeat an identifier and text are one document. Other columns are ignored; an
    empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    @F.pandas_udf("string")
    def without(text: pd.Series, removed: pd.Series) -> pd.Series:
        def rest(whole, spans):
            if spans is None or not len(spans):
                return whole
            cuts = [0, *(x for s in spans for x in (s["start"], s["end"])), len(whole)]
            return "".join(whole[a:b] for a, b in zip(cuts[::2], cuts[1::2]))
        return pd.Series([rest(*pair) for pair in zip(text, removed)], dtype=object)

    @F.pandas_udf("array<struct<start:long,end:long>>")
    def long_runs(spans: pd.Series) -> pd.Series:
        return spans.map(lambda found: _long_runs(found, min_words))

    spans = (repeated_units(docs, unit).distinct().groupBy("doc_id", "version")
             .agg(F.array_sort(F.collect_list(F.struct("start", "end", "n_words"))).alias("removed"))
             .withColumn("removed", long_runs("removed")))
    joined = docs.withColumn("version", F.xxhash64("text")).join(spans, ["doc_id", "version"], "left")
    return joined.select("doc_id", F.when(F.col("removed").isNull(), F.col("text"))
                         .otherwise(without("text", "removed")).alias("text"),
                         F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"),
                         F.coalesce("removed", F.array().cast("array<struct<start:long,end:long>>"))
                         .alias("removed"))
