"""Pack documents into training sequences of a fixed number of tokens, wasting as little as possible.

Documents are dealt over partitions and each partition packs its own by best-fit decreasing.
Lower bounds from dual-feasible functions then certify partitions: where the number of sequences
equals the bound, no packing of those documents can do better and they are done. Partitions with
a gap give up their least filled sequences; the released documents meet in fewer partitions and
are packed again, until everything is certified or one last partition has packed the remainder.

Documents in an order that training is to follow are packed in short stretches of it instead.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtally.llm.common import documents, row_slices, stored
from railtally.llm.tokens import default_vocabulary, word_ids

END_OF_DOCUMENT = 0


def token_pieces(docs: DataFrame, capacity: int = 2048, vocabulary: str | None = None,
                 place: Column | None = None) -> DataFrame:
    """Tokenise whole texts and cut only documents longer than `capacity`.

    Returns per piece: doc_id, piece (from 0), start (the document's ids before it), length and
    ids_crc32 (CRC-32 of its ids as little-endian 32-bit numbers). Every document ends with an
    end-of-document id, so a missing or empty text is one piece of length 1. With `place` (a
    number per document) its pieces have that as well.
    """
    vocabulary = vocabulary or default_vocabulary()
    step = 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, end = word_ids(vocabulary), np.uint32(END_OF_DOCUMENT).tobytes()
        for batch in row_slices(batches):
            rows = []
            for doc_id, text, at_place in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "place"))):
                ids = memory.text_ids(text) + end
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at:at + step]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), at_place))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(),
                                                             pa.int64(), pa.int64(), pa.int64()))],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "place"])

    texts = documents(docs, place=F.lit(0).cast("long") if place is None else place)
    pieces = texts.mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, place long")
    return pieces.drop("place") if place is None else pieces


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item: longest first, each into the fullest bin that still takes it."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: dict[int, list[int]] = {}  # free space -> bins
    free: list[int] = []  # its keys in order
    opened = 0
    for item in np.argsort(-lengths, kind="stable"):
        length = int(lengths[item])
        at = bisect.bisect_left(free, length)
        if at == len(free):
            room, chosen, opened = capacity, opened, opened + 1
        else:
            room = free[at]
            chosen = with_room[room].pop()
            if not with_room[room]:
                del with_room[room], free[at]
        bins[item], offsets[item] = chosen, capacity - room
        if left := room - length:
            if left not in with_room:
                bisect.insort(free, left)
            with_room.setdefault(left, []).append(chosen)
    return bins, offsets


def bin_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """The largest lower bound on the number of bins over a family of dual-feasible functions.

    For a threshold t up to half the capacity, items longer than capacity - t count as whole
    bins, items shorter than t as nothing and the rest as their length. t = 0 is the plain sum.
    """
    if not len(lengths):
        return 0
    count = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    items = np.concatenate([[0], np.cumsum(count)])
    total = np.concatenate([[0], np.cumsum(count * np.arange(capacity + 1))])
    t = np.arange(capacity // 2 + 1)
    whole = items[-1] - items[capacity - t + 1]
    partly = total[capacity - t + 1] - total[t]
    return int((whole + -(-partly // capacity)).max())


def _fit_task(capacity: int, turn: int, last: bool):
    """Pack one task's pieces and mark those of its least filled sequences for another turn."""
    def fit(part: pd.DataFrame) -> pd.DataFrame:
        lengths = part["length"].to_numpy()
        bins, offsets = best_fit_decreasing(lengths, capacity)
        filled = np.bincount(bins, weights=lengths)
        gap = len(filled) - bin_lower_bound(lengths, capacity)
        released = np.zeros(len(filled), bool)
        if not last:  # a certified task still gives its one open sequence a second chance
            released[np.argsort(filled, kind="stable")[:2 * gap + 1]] = True
        first = (turn << 56) + (int(part["task"].iloc[0]) << 32)
        return part.drop(columns="task").assign(sequence_id=first + bins, offset=offsets, open=released[bins])
    return fit


def pack(pieces: DataFrame, capacity: int = 2048, rows_per_task: int = 50_000) -> DataFrame:
    """Add sequence_id and offset to pieces no longer than `capacity`.

    `pieces` has a numeric `length` from 1 to `capacity`; its other columns are carried along.
    Offsets are gapless from 0 in every sequence. An empty input gives an empty result. A
    partition whose packing misses its bound by some sequences releases twice as many and one
    more, the least filled; a certified one releases only one. So the pieces that meet again
    shrink with every turn until they fit one task of about `rows_per_task` rows.
    """
    columns = pieces.columns
    schema = (", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
              + ", sequence_id long, offset long, open boolean")
    tasks = max(1, -(-pieces.count() // rows_per_task))
    rest, done, turn = pieces, [], 0
    while True:
        dealt = rest.withColumn("task", F.pmod(F.xxhash64(*columns, F.lit(turn)), F.lit(tasks)))
        packed = stored(dealt.groupBy("task").applyInPandas(
            _fit_task(capacity, turn, last=tasks == 1), schema), "packed")
        done.append(packed.where(~F.col("open")).drop("open"))
        if tasks == 1:
            break
        rest, turn = packed.where("open").select(*columns), turn + 1
        tasks = min(tasks - 1, max(1, -(-rest.count() // rows_per_task)))
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result


def pack_documents(docs: DataFrame, capacity: int = 2048, vocabulary: str | None = None) -> DataFrame:
    """Tokenise and pack whole documents: one row per piece with its place in a sequence.

    Missing and empty texts take one place; documents longer than `capacity` are cut into full
    pieces and a rest. Repeated rows and rows without an identifier are packed like any other.
    Columns other than doc_id and text are ignored.
    """
    return pack(stored(token_pieces(docs, capacity, vocabulary), "pieces"), capacity)


def _fit_stretch(capacity: int):
    """Pack one stretch; a sequence takes the place of its longest piece, the one it starts with."""
    def fit(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["place", "piece"])
        bins, offsets = best_fit_decreasing(part["length"].to_numpy(), capacity)
        number = np.empty(bins.max() + 1, np.int64)
        number[bins[offsets == 0]] = np.arange(len(number))
        return part.drop(columns=["place", "stretch"]).assign(
            sequence_id=part["stretch"] + number[bins], offset=offsets)
    return fit


def pack_in_order(docs: DataFrame, capacity: int = 2048, vocabulary: str | None = None,
                  rows_per_stretch: int = 5_000) -> DataFrame:
    """Like `pack_documents`, with sequence ids that follow the order of the documents.

    `docs` is a table read from Parquet files as written by Spark; its order is that of the file
    names and of the rows in each file. Every `rows_per_stretch` documents of a file are packed on
    their own, so a document is never further from its place than that, and each stretch may
    leave one more sequence partly filled.
    """
    name, row = F.col("_metadata.file_name"), F.col("_metadata.row_index")
    files = (docs.select(name.alias("file")).distinct()  # one row per file
             .select("file", (F.row_number().over(Window.orderBy("file")) - 1).cast("long").alias("number")))
    placed = (docs.select("doc_id", "text", name.alias("file"), row.alias("row"))
              .join(F.broadcast(files), "file"))
    # 19 bits for the file, 44 for the row; a stretch leaves 24 bits for its sequences.
    pieces = token_pieces(placed, capacity, vocabulary, F.shiftleft("number", 44) + F.col("row"))
    stretch = (F.shiftleft(F.shiftright("place", 44), 44)
               + F.shiftleft(F.expr(f"(place & {(1 << 44) - 1}) div {rows_per_stretch}"), 24))
    return pieces.withColumn("stretch", stretch).groupBy("stretch").applyInPandas(
        _fit_stretch(capacity), "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                "sequence_id long, offset long")
