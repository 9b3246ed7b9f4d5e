"""Write the token ids of a corpus to compressed files from which single documents can be read.

A file holds one zstandard frame per document (several for a very long one), each readable on its
own, and ends with a seek table: a skippable frame with the compressed size, the size and the
checksum (low half of XXH64) of every frame, as the public seekable format lays it out. The frame
before it, which decoders skip as well, is an Arrow table of the file's documents. So any
zstandard tool unpacks the ids of a whole file, and a reader that wants a few documents fetches the
tables at the end and decompresses only those documents' frames.

Files are written by the tasks that hold a range of documents. A file counts once it stands in the
folder's index, which Spark commits after all tasks are done; what a lost or repeated task left
behind is never read.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railtally.llm.byte_tokens import byte_ids, default_vocabulary
from railtally.llm.common import documents, row_slices

END_OF_DOCUMENT = 0
FRAME_IDS = 4 << 20  # a document with more ids takes several frames
READ_BYTES = 8 << 20  # neighbouring documents are fetched together up to this size

# Numbers of the seekable format: a skippable frame, the one with the seek table, and its last bytes.
SKIPPABLE_MAGIC, SEEK_TABLE_MAGIC, SEEKABLE_FOOTER_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
CHECKSUM_FLAG = 0x80
_ENTRY = np.dtype([("compressed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_FOOTER = struct.Struct("<IBI")


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """One file, written from front to back. Ids are stored in two bytes if `wide` is false."""

    def __init__(self, sink: pa.NativeFile, wide: bool = False):
        self.sink, self.kind = sink, np.dtype("<u4" if wide else "<u2")
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.entries, self.doc_ids, self.frames = [], [], []
        self.size = self.n_ids = 0

    def _frame(self, frame: bytes, content: bytes = b"") -> None:
        self.sink.write(frame)
        self.entries.append((len(frame), len(content), _checksum(content)))
        self.size += len(frame)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        before = len(self.entries)
        for at in range(0, len(ids), FRAME_IDS):
            content = ids[at:at + FRAME_IDS].astype(self.kind).tobytes()
            self._frame(self.compressor.compress(content), content)
        self.doc_ids.append(doc_id)
        self.frames.append(len(self.entries) - before)
        self.n_ids += len(ids)

    def close(self) -> None:
        listed = pa.table({"doc_id": pa.array(self.doc_ids, pa.int64()), "frames": pa.array(self.frames, pa.int32())},
                          metadata={"id_bytes": str(self.kind.itemsize)})
        buffer = pa.BufferOutputStream()
        with pa.ipc.new_stream(buffer, listed.schema) as stream:
            stream.write_table(listed)
        content = buffer.getvalue().to_pybytes()
        self._frame(struct.pack("<II", SKIPPABLE_MAGIC, len(content)) + content)
        table = np.array(self.entries, _ENTRY).tobytes()
        self.sink.write(struct.pack("<II", SEEK_TABLE_MAGIC, len(table) + _FOOTER.size) + table
                        + _FOOTER.pack(len(self.entries), CHECKSUM_FLAG, SEEKABLE_FOOTER_MAGIC))
        self.sink.close()


class TokenFileReader:
    """The documents of one file: `doc_ids`, `n_ids` of each, and their ids on request."""

    def __init__(self, source: pa.NativeFile):
        self.source, size = source, source.size()
        n, flags, magic = _FOOTER.unpack(self._bytes(size - _FOOTER.size, _FOOTER.size))
        if magic != SEEKABLE_FOOTER_MAGIC or flags != CHECKSUM_FLAG:
            raise ValueError("not a token file, or an incomplete one")
        length = n * _ENTRY.itemsize
        self.entries = np.frombuffer(self._bytes(size - _FOOTER.size - length, length), _ENTRY)
        self.offsets = np.concatenate([[0], np.cumsum(self.entries["compressed"], dtype=np.int64)])
        listed = pa.ipc.open_stream(self._bytes(int(self.offsets[-2]) + 8, int(self.entries["compressed"][-1]) - 8)).read_all()
        self.kind = np.dtype(f"<u{int(listed.schema.metadata[b'id_bytes'])}")
        self.doc_ids = listed["doc_id"].to_pylist()
        self.first = np.concatenate([[0], np.cumsum(listed["frames"].to_numpy())]).astype(np.int64)
        before = np.concatenate([[0], np.cumsum(self.entries["size"], dtype=np.int64)]) // self.kind.itemsize
        self.starts = before[self.first]  # ids before each document, and of all at the end
        self.n_ids = np.diff(self.starts)

    def _bytes(self, start: int, length: int) -> bytes:
        self.source.seek(start)
        return self.source.read(length)

    def read(self, positions: list[int]) -> Iterator[tuple[int, np.ndarray]]:
        """Position and ids of the documents at ascending `positions`; no other frame is unpacked."""
        decompressor = zstandard.ZstdDecompressor()
        low = high = 0
        fetched = b""
        for i, position in enumerate(positions):
            start, end = (int(self.offsets[self.first[p]]) for p in (position, position + 1))
            if end > high:
                following = i + 1  # fetch neighbours that are wanted too
                while (following < len(positions) and positions[following] == positions[following - 1] + 1
                       and self.offsets[self.first[positions[following] + 1]] - start <= READ_BYTES):
                    following += 1
                low, high = start, int(self.offsets[self.first[positions[following - 1] + 1]])
                fetched = self._bytes(low, high - low)
            parts = []
            for frame in range(self.first[position], self.first[position + 1]):
                at, entry = int(self.offsets[frame]) - low, self.entries[frame]
                content = decompressor.decompress(fetched[at:at + int(entry["compressed"])])
                if _checksum(content) != entry["checksum"]:
                    raise ValueError(f"damaged frame {frame}")
                parts.append(np.frombuffer(content, self.kind))
            yield position, np.concatenate(parts).astype("<u4") if parts else np.zeros(0, "<u4")


def write_token_files(docs: DataFrame, folder: str, vocabulary: str | None = None,
                      file_bytes: int = 256 << 20) -> None:
    """Tokenise whole texts and write them to `folder` in ascending order of doc_id.

    Every document ends with an end-of-document id, which is all that a missing or empty text has.
    Rows without an identifier come first; rows that repeat an identifier are written one after the
    other, in an order that depends only on their texts. Other columns are ignored. An empty table
    gives an index without files. `folder` must be new and within reach of every executor.
    """
    vocabulary = vocabulary or default_vocabulary()
    filesystem, path = fs.FileSystem.from_uri(folder)
    filesystem.create_dir(path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, target, root = byte_ids(vocabulary), *fs.FileSystem.from_uri(folder)
        end = np.uint32(END_OF_DOCUMENT).tobytes()
        wide = memory.size > 1 << 16
        task, number, writer = TaskContext.get().partitionId(), 0, None

        def finish() -> pa.RecordBatch:
            writer.close()
            return pa.RecordBatch.from_pydict({
                "task": pa.array([task], pa.int32()), "number": pa.array([number], pa.int32()), "file": [name],
                "n_documents": [len(writer.doc_ids)], "n_ids": [writer.n_ids]})

        for batch in row_slices(batches):
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                if writer is None:
                    name = f"{uuid.uuid4().hex}.zst"
                    writer = TokenFileWriter(target.open_output_stream(f"{root}/{name}", compression=None), wide)
                writer.add(doc_id, np.frombuffer(memory.text_ids(text) + end, "<u4"))
                if writer.size >= file_bytes:
                    yield finish()
                    writer, number = None, number + 1
        if writer is not None:
            yield finish()

    order = ["doc_id", F.xxhash64("text")]
    (documents(docs).repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(write, "task int, number int, file string, n_documents long, n_ids long")
     .write.parquet(f"{folder}/index"))


def read_token_files(spark: SparkSession, folder: str,
                     wanted: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """Documents from the files in `folder`: doc_id, start (ids of all documents before it),
    n_tokens and ids (little-endian unsigned 32-bit numbers).

    `wanted` takes a file's identifiers (missing ones as the smallest 64-bit number) and tells which
    to read; without it all are. The frames of other documents are not decompressed.
    """
    index = spark.read.parquet(f"{folder}/index")
    # One row per file of some hundred megabytes, so the running total is a small single task.
    before = Window.orderBy("task", "number").rowsBetween(Window.unboundedPreceding, -1)
    files = index.select("file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                with filesystem.open_input_file(f"{root}/{name}") as source:
                    file = TokenFileReader(source)
                    keys = np.array([-1 << 63 if d is None else d for d in file.doc_ids], np.int64)
                    chosen = np.arange(len(keys)) if wanted is None else np.flatnonzero(wanted(keys))
                    rows, size = [], 0
                    for at, ids in file.read(chosen.tolist()):
                        rows.append((file.doc_ids[at], start + int(file.starts[at]), len(ids), ids.tobytes()))
                        size += ids.nbytes
                        if size >= READ_BYTES:
                            yield _token_rows(rows)
                            rows, size = [], 0
                    if rows:
                        yield _token_rows(rows)

    return (files.repartition(max(1, index.count()))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary"))


def _token_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                      names=["doc_id", "start", "n_tokens", "ids"])
