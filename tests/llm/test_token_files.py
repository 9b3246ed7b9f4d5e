"""Token files: exact ids, exact round trips, and readers that touch only what they need."""

import io
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from railtally.llm import byte_tokens, token_files, tokens

PARTS = ["a", "B", "'s", " ", "  ", "\n", "\n\n", " \n", " ", "\x1c", "\x85", "é", "İ", "Σ", "3", "12", "!", "...",
         "<|endoftext|>", "<|", "　", "́", "\t", "日本", "word", " the", "​", "\r\n", "'ll", ".\n", "½", "²"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(byte_tokens.default_vocabulary())


@pytest.mark.parametrize("memory", [byte_tokens.byte_ids, tokens.word_ids])
def test_ids_are_those_of_the_tokenizer(memory):
    module = byte_tokens if memory is byte_tokens.byte_ids else tokens
    ids, plain = memory(module.default_vocabulary()), Tokenizer.from_file(module.default_vocabulary())
    rng = random.Random(4)
    for _ in range(20_000):
        text = "".join(rng.choices(PARTS, k=rng.randint(0, 12)))
        found = np.frombuffer(ids.text_ids(text), "<u4").tolist()
        assert found == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_files_give_back_every_document(spark, tmp_path, tokenizer):
    rng = random.Random(1)
    rows = [(i, " ".join("".join(rng.choices("etaoin", k=4)) for _ in range(rng.randint(1, 300))), "x") for i in range(300)]
    rows += [(300, ""), (301, None), (302, "long text. " * 900_000), (7, rows[7][1]), (8, "another text, same identifier"),
             (None, "without identifier")]
    rows = [(r[0], r[1], "clash") for r in rows]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5)
    folder = f"{tmp_path}/files"
    token_files.write_token_files(docs, folder, file_bytes=20_000)
    found = token_files.read_token_files(spark, folder).collect()

    def ids(text):
        if text and len(text) > 10**6:  # equal sentences have equal ids
            first, other = (tokenizer.encode(t).ids for t in ("long text.", " long text."))
            return [*first, *other * 899_999, *tokenizer.encode(" ").ids, 0]
        return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    assert sorted((r.doc_id is not None, r.doc_id or 0, bytes(r.ids)) for r in found) == sorted(
        (i is not None, i or 0, np.array(ids(t), "<u4").tobytes()) for i, t, _ in rows)
    assert all(r.n_tokens * 4 == len(r.ids) for r in found)
    start = 0
    for row in sorted(found, key=lambda r: r.start):
        assert row.start == start
        start += row.n_tokens
    in_order = [r.doc_id for r in sorted(found, key=lambda r: r.start)]
    assert in_order[0] is None and in_order[1:] == sorted(in_order[1:])
    assert len([f for f in os.listdir(folder) if f.endswith(".zst")]) > 5

    some = token_files.read_token_files(spark, folder, wanted=lambda ids: np.isin(ids, [5, 302])).collect()
    assert {(r.doc_id, r.start) for r in some} == {(r.doc_id, r.start) for r in found if r.doc_id in (5, 302)}


def test_no_documents(spark, tmp_path):
    folder = f"{tmp_path}/none"
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), folder)
    assert token_files.read_token_files(spark, folder).collect() == []


class Counted(io.BytesIO):
    """A file that notes which bytes are read."""
    def __init__(self, data):
        super().__init__(data)
        self.spans = []

    def size(self):
        return len(self.getvalue())

    def read(self, n=-1):
        self.spans.append((self.tell(), self.tell() + n))
        return super().read(n)


@pytest.fixture
def three_documents():
    sink = pa.BufferOutputStream()
    writer = token_files.TokenFileWriter(sink)
    for doc_id in (1, 2, 3):
        writer.add(doc_id, np.full(50_000, doc_id) + np.arange(50_000) % 1000)
    writer.close()
    return sink.getvalue().to_pybytes()


def test_a_reader_fetches_one_document_only(three_documents):
    source = Counted(three_documents)
    file = token_files.TokenFileReader(source)
    source.spans.clear()
    (position, ids), = file.read([1])
    assert position == 1 and ids[:3].tolist() == [2, 3, 4]
    assert source.spans == [(int(file.offsets[1]), int(file.offsets[2]))]


def test_any_decoder_reads_the_whole_file(three_documents):
    with zstandard.ZstdDecompressor().stream_reader(three_documents, read_across_frames=True) as stream:
        assert np.frombuffer(stream.read(), "<u2").reshape(3, -1)[:, 0].tolist() == [1, 2, 3]


def test_damage_is_noticed(three_documents):
    file = token_files.TokenFileReader(Counted(three_documents))
    data = bytearray(three_documents)
    data[int(file.offsets[1]) + 40] ^= 1
    with pytest.raises((ValueError, zstandard.ZstdError)):
        list(token_files.TokenFileReader(Counted(bytes(data))).read([1]))
    with pytest.raises(ValueError, match="incomplete"):
        token_files.TokenFileReader(Counted(three_documents[:-20]))
