"""Cut out every passage that an earlier document already has, to the byte.

Finding equal strings of a given length takes the order of all suffixes of the corpus, but only as
deep as that length. The suffixes are sorted in two steps:

Copies of whole texts are set apart first: the original has all of their strings.

1. A difference cover picks about a fifth of all positions such that any two equal strings have a
   picked position at the same distance from their starts. The shorter strings at those positions
   are sorted over the whole corpus; equal neighbours get a name in common, and a position whose
   string is unique is out: no longer repeat can go through it.
2. The suffixes around named positions are sorted by their full compared length, and neighbours
   that are equal show which document has the string first.

Strings are sorted as 64-bit hashes, so two different ones could be taken for equal with a chance
of n * n / 2 ** 65 for n compared strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.llm.common import documents, row_slices, stored
from railtally.llm.sorted_keys import (key_ranges, mix, squeeze, squeeze_sorted, unsqueeze, unsqueeze_sorted)
from railtally.session import run_folder

# Remainders by modulus such that every distance between two positions occurs between two of them.
DIFFERENCE_COVERS = {1: [0], 3: [0, 1], 7: [0, 1, 3], 13: [0, 1, 3, 9], 31: [1, 5, 11, 24, 25, 27]}
BLOCK_BYTES = 4 << 20
_NO_ID = np.iinfo(np.int64).max  # documents without an identifier come last
_SALT = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def text_blocks(docs: DataFrame) -> tuple[DataFrame, int]:
    """The texts as compressed blocks of a few megabytes, and their total size in bytes.

    The table is stored in buckets of block numbers: what is learnt about a block later finds it
    without moving any text again.
    """
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held, size = [], 0

        def block() -> pa.RecordBatch:
            nonlocal number, held, size
            held.sort(key=lambda d: d[0])
            number += 1
            data = b"".join(text for _, text in held)
            row = pa.RecordBatch.from_pydict({
                "block": [number], "ids": [np.array([i for i, _ in held], np.int64).tobytes()],
                "sizes": [np.array([len(t) for _, t in held], np.int64).tobytes()],
                "bytes": [len(data)], "data": [zstandard.ZstdCompressor(level=3).compress(data)]})
            held, size = [], 0
            return row

        for batch in row_slices(batches, max_bytes=BLOCK_BYTES):
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                text = text.encode()
                if held and size + len(text) > BLOCK_BYTES:
                    yield block()
                held.append((_NO_ID if doc_id is None else doc_id, text))
                size += len(text)
        if held:
            yield block()

    spark = docs.sparkSession
    name = f"text_blocks_{uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (docs.mapInArrow(gather, "block long, ids binary, sizes binary, bytes long, data binary")
     .write.bucketBy(buckets, "block").option("path", run_folder(spark, "text-blocks")).saveAsTable(name))
    table = spark.table(name)
    return table, table.agg(F.sum("bytes")).first()[0] or 0


class Block:
    """The texts of a block in a row, with hashes of the strings in them."""

    def __init__(self, ids: bytes, sizes: bytes, data: bytes):
        self.ids = np.frombuffer(ids, np.int64)
        self.sizes = np.frombuffer(sizes, np.int64)
        self.data = zstandard.ZstdDecompressor().decompress(data) + b"\0" * 8
        self.ends = np.cumsum(self.sizes)
        self.owner = np.repeat(np.arange(len(self.ids), dtype=np.int32), self.sizes)

        self.copy = np.zeros(len(self.ids), bool)

    def starts(self, length: int) -> np.ndarray:
        """Whether a string of `length` bytes starts at each position and ends in the same text.

        Texts that are copies of an earlier one are left out.
        """
        fits = np.zeros(len(self.owner), bool)
        for end, size, copy in zip(self.ends.tolist(), self.sizes.tolist(), self.copy.tolist()):
            if not copy:
                fits[end - size:max(end - size, end - length + 1)] = True
        return fits

    def keys(self, at: np.ndarray, length: int) -> np.ndarray:
        """Hashes of the strings of `length` bytes at the given positions."""
        eight = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))
        last = max(length - 8, 0)
        keys = np.full(len(at), length, np.uint64)
        for step in [*range(0, last, 8), last]:
            part = eight[at + step] if length >= 8 else eight[at] & np.uint64((1 << 8 * length) - 1)
            keys = (keys * _SALT[0] ^ part) * _SALT[1]
            keys ^= keys >> np.uint64(32)
        return mix(keys)


class Repeats:
    """Distinct keys of a block in order, with the first and last document that has each."""

    def __init__(self, block: Block, at: np.ndarray, keys: np.ndarray):
        self.order = np.argsort(keys)
        keys = keys[self.order]
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        starts = np.flatnonzero(new)
        self.keys, self.which = keys[starts], np.cumsum(new) - 1
        owner = block.owner[at[self.order]]
        self.first = np.minimum.reduceat(owner, starts) if len(starts) else owner
        self.last = np.maximum.reduceat(owner, starts) if len(starts) else owner

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Values of the distinct keys at the positions that the keys came from."""
        result = np.empty(len(self.order), values.dtype)
        result[self.order] = values[self.which]
        return result


def _marks(answers: list[bytes] | None, size: int) -> np.ndarray:
    """One bit per distinct key of a block, put together from the answers of all key ranges."""
    marks = [np.unpackbits(np.frombuffer(zstandard.ZstdDecompressor().decompress(a["marks"]), np.uint8),
                           count=a["n"]).astype(bool) for a in answers or []]
    return np.concatenate(marks) if marks else np.zeros(size, bool)


def _ask(blocks: DataFrame, find: Callable[[dict], tuple[Block, Repeats]], ranges: int,
         bits: int, earlier: bool) -> DataFrame:
    """Compare the keys of all blocks: block and answers, a bit for each distinct key.

    The bit says that another block has the key, or with `earlier` that a document with a smaller
    identifier than any in this block has it. Only the upper `bits` of the keys are compared.
    """
    low = np.uint64(64 - bits)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block, repeats = find(row)
                for i, part in key_ranges(repeats.keys, ranges):
                    run = {"range": pa.array([i], pa.int32()), "block": [row["block"]],
                           "keys": [squeeze_sorted(repeats.keys[part] >> low)]}
                    used, index = np.unique(repeats.first[part], return_inverse=True)
                    run["ids"] = [squeeze_sorted(block.ids[used].view(np.uint64)) if earlier else b""]
                    run["owners"] = [squeeze(index.astype(np.uint32)) if earlier else b""]
                    yield pa.RecordBatch.from_pydict(run)

    def compare(table: pa.Table) -> pa.Table:
        runs = [unsqueeze_sorted(k) for k in table["keys"].to_pylist()]
        keys = np.concatenate(runs)
        order = np.argsort(keys, kind="stable")
        starts = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
        count = np.diff(starts, append=len(keys))
        marks = np.empty(len(keys), bool)
        if earlier:
            ids = np.concatenate([unsqueeze_sorted(i).view(np.int64)[unsqueeze(o, np.uint32)] for i, o in
                                  zip(table["ids"].to_pylist(), table["owners"].to_pylist())])[order]
            marks[order] = np.repeat(np.minimum.reduceat(ids, starts), count) < ids
        else:
            marks[order] = np.repeat(count > 1, count)
        ends = np.cumsum([len(r) for r in runs])
        pack = zstandard.ZstdCompressor(level=1).compress
        return pa.table({"block": table["block"], "range": table["range"],
                         "n": pa.array([len(r) for r in runs], pa.int64()),
                         "marks": [pack(np.packbits(m).tobytes()) for m in np.split(marks, ends[:-1])]})

    answers = (blocks.mapInArrow(send, "range int, block long, keys binary, ids binary, owners binary")
               .groupBy("range").applyInArrow(compare, "block long, range int, n long, marks binary"))
    return answers.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("range", "n", "marks"))).alias("answers"))


def _whole_texts(row: dict, length: int) -> tuple[Block, Repeats, np.ndarray]:
    """The texts themselves as strings, those of at least `length` bytes."""
    block = Block(row["ids"], row["sizes"], row["data"])
    long = np.flatnonzero(block.sizes >= length)
    at = (block.ends - block.sizes)[long]
    keys = [xxhash.xxh3_64_intdigest(block.data[a:b]) for a, b in zip(at.tolist(), block.ends[long].tolist())]
    return block, Repeats(block, at, np.array(keys, np.uint64)), at


def _in_earlier(block: Block, found: Repeats, at: np.ndarray, answers: list | None) -> np.ndarray:
    """Whether a document with a smaller identifier has the string at each position."""
    return (found.spread(_marks(answers, len(found.keys)))
            | (block.ids[block.owner[at]] > block.ids[found.spread(found.first)]))


def _sampled(row: dict, cover: np.ndarray, length: int) -> tuple[Block, Repeats, np.ndarray]:
    block, texts, at = _whole_texts(row, length)
    block.copy[block.owner[at]] = _in_earlier(block, texts, at, row["copies"])
    at = np.flatnonzero(block.starts(length - len(cover) + 1) & np.resize(cover, len(block.owner)))
    return block, Repeats(block, at, block.keys(at, length - len(cover) + 1)), at


def _candidates(row: dict, cover: np.ndarray, length: int) -> tuple[Block, Repeats, np.ndarray]:
    """Strings that start at most a cover's length before a named position."""
    block, names, at = _sampled(row, cover, length)
    named = at[names.spread(_marks(row["named"], len(names.keys)) | (names.first != names.last))]
    near = np.zeros(len(block.owner) + 1, np.int32)
    np.add.at(near, np.maximum(named - len(cover) + 1, 0), 1)
    np.add.at(near, named + 1, -1)
    at = np.flatnonzero((np.cumsum(near[:-1]) > 0) & block.starts(length))
    return block, Repeats(block, at, block.keys(at, length)), at


def drop_repeated_passages(docs: DataFrame, length: int = 50, keys_per_task: int = 3_000_000) -> DataFrame:
    """Remove every byte covered by a string of `length` bytes that also starts in a document with
    a smaller identifier.

    Returns one row per input row: doc_id, n_bytes, removed (start and end of each removed run in
    the UTF-8 text) and kept (the remaining bytes). Strings are judged on the original texts and
    never cross documents. A missing text is empty. Rows with equal identifiers do not affect each
    other; rows without one come after all others. Other columns are ignored. An empty table gives
    an empty result.
    """
    modulus = max(m for m in DIFFERENCE_COVERS if 3 * m <= 2 * length + 1)
    cover = np.isin(np.arange(modulus), DIFFERENCE_COVERS[modulus])
    blocks, size = text_blocks(documents(docs))
    ranges = max(1, -(-size * int(cover.sum()) // modulus // keys_per_task))
    # A name shared by chance only costs work later: one in some thousand is few enough.
    bits = min(64, max(size, 2).bit_length() + 11)
    copies = stored(_ask(blocks, lambda row: _whole_texts(row, length)[:2], 1 + ranges // 100, 64, earlier=True), "copies")
    blocks = blocks.join(copies.withColumnRenamed("answers", "copies"), "block", "left")
    named = stored(_ask(blocks, lambda row: _sampled(row, cover, length)[:2], ranges, bits, earlier=False), "names")
    blocks = blocks.join(named.withColumnRenamed("answers", "named"), "block", "left")
    earlier = stored(_ask(blocks, lambda row: _candidates(row, cover, length)[:2], ranges, 64, earlier=True), "first")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for row in batch.to_pylist():
                block, found, at = _candidates(row, cover, length)
                repeated = _in_earlier(block, found, at, row["earlier"])
                change = np.zeros(len(block.owner) + 1, np.int32)
                np.add.at(change, at[repeated], 1)
                np.add.at(change, at[repeated] + length, -1)
                gone = (np.cumsum(change[:-1]) > 0) | block.copy[block.owner]
                removed, kept = [], []
                for end, n in zip(block.ends.tolist(), block.sizes.tolist()):
                    edges = np.flatnonzero(np.diff(gone[end - n:end], prepend=False, append=False)).tolist()
                    removed.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
                    rest = [0, *edges, n]
                    text = block.data[end - n:end]
                    kept.append(b"".join(text[a:b] for a, b in zip(rest[::2], rest[1::2])))
                ids = [None if i == _NO_ID else i for i in block.ids.tolist()]
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(block.sizes),
                                                  pa.array(removed, spans), pa.array(kept, pa.binary())],
                                                 names=["doc_id", "n_bytes", "removed", "kept"])

    return blocks.join(earlier.withColumnRenamed("answers", "earlier"), "block", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")
