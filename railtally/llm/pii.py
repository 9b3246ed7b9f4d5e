"""Find personal data and credentials in whole texts.

Well-formed e-mail addresses, IP addresses, payment cards and phone numbers are found by their
patterns. For other strings that carry digits (keys, account numbers, malformed numbers) there is
no sure pattern, so labelers vote: one looks at the string itself, one looks up the words before
it in word lists and one looks at the characters around it. Expectation-maximisation estimates how
reliable each labeler is, and its labels train a classifier that makes the final decision from the
labelers' votes and the string's form.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.llm.common import documents, row_slices, stored
from railtally.llm.weak_labels import ABSTAIN, label_posteriors

KINDS = ["email", "ip", "card", "phone", "secret"]
SECRET = KINDS.index("secret")

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive runs that start where a run of digits starts: long digit strings take linear time.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT_STRING = re.compile(r"(?<![^\s\"'<>(),;:=|])[^\s\"'<>(),;:=|0-9]*+[0-9][^\s\"'<>(),;:=|]*+")
_NOT_DIGIT = re.compile(r"[^0-9]+")

# Words that announce a credential or a personal number, and words that announce a harmless one.
_PRIVATE_WORDS = {"token", "key", "apikey", "secret", "password", "passwd", "pwd", "pin", "auth",
                  "bearer", "credential", "iban", "account", "ssn", "passport", "login"}
_HARMLESS_WORDS = {"version", "license", "licensed", "section", "chapter", "page", "figure", "table",
                   "by-nc", "by-sa", "by", "in", "since", "no", "nr", "vol", "volume"}


def _luhn(digits: str) -> bool:
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def well_formed(text: str) -> list[tuple[int, int, int]]:
    """E-mail addresses, IP addresses, cards and phone numbers as (start, kind, end), in order.

    Matches of one kind never overlap; those of different kinds may.
    """
    found = []
    at, free = text.find("@"), 0
    while at >= 0:
        if domain := _DOMAIN.match(text, at):
            start = free + len(text[free:at].rstrip(_LOCAL_PART))
            if start < at:
                found.append((start, 0, domain.end()))
        free = domain.end() if domain and start < at else at + 1
        at = text.find("@", free)
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _evidence(text: str, start: int, end: int) -> int:
    """Votes and form of a string as one small number (see `_unpack`)."""
    string = text[start:end]
    digits = sum(map(string.count, "0123456789"))
    letters = len(re.findall("[A-Za-z]", string))
    before = text[max(0, start - 40):start]
    words = re.findall(r"[a-z][a-z-]*", before.lower())[-2:]
    form = (1 if len(string) >= 16 and digits >= 4 and letters >= 4 else
            0 if len(string) < 8 or digits < 3 else ABSTAIN)
    word = (1 if _PRIVATE_WORDS.intersection(words) else
            0 if _HARMLESS_WORDS.intersection(words) else ABSTAIN)
    lead = before.rstrip("\"' ")[-1:]
    around = 1 if lead in ("=", ":") and lead else 0 if lead.isalpha() or lead in (",", ".") else ABSTAIN
    size = min(3, len(string) // 8)
    return ((form * 3 + word) * 3 + around) * 16 + size * 4 + 2 * (letters > 0) + (2 * digits > len(string))


def _unpack(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Votes (form, words, surroundings) and form features of evidence numbers."""
    votes, shape = codes // 16, codes % 16
    features = [shape // 4 == s for s in range(4)] + [shape // 2 % 2 == 1, shape % 2 == 1]
    return np.stack([votes // 9, votes // 3 % 3, votes % 3], axis=1), np.stack(features, axis=1)


def private_evidence(codes: np.ndarray, counts: np.ndarray, steps: int = 500) -> list[int]:
    """The evidence numbers that mark a private string, learnt from how often each occurs."""
    if not len(codes):
        return []
    votes, shape = _unpack(codes)
    prior = ((votes == 1).sum(axis=1) + 0.1) / ((votes != ABSTAIN).sum(axis=1) + 1)
    target = label_posteriors(votes, counts, prior)
    x = np.concatenate([*(votes == v for v in (0, 1)), shape, np.ones((len(codes), 1))], axis=1).astype(float)
    weight, w = counts / counts.sum(), np.zeros(x.shape[1])
    for _ in range(steps):  # logistic regression on the estimated labels
        p = 1 / (1 + np.exp(-x @ w))
        w -= 2.0 * (x.T @ (weight * (p - target)) + 1e-4 * w)
    return [int(c) for c in codes[x @ w > 0]]


def private_spans(docs: DataFrame) -> DataFrame:
    """All personal data by document: doc_id and spans (kind, start, end, well_formed).

    Offsets are code points with an exclusive end; spans are in order of start and kind. A
    `secret` never overlaps a well-formed span. One row per input row, repeated rows too; a
    missing or empty text has no spans. Other columns are ignored. An empty table gives an empty
    result.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()),
                                   ("evidence", pa.int32())]))
        for batch in row_slices(batches):
            found = []
            for text in batch["text"].to_pylist():
                sure = well_formed(text)
                spans = [(*s, -1) for s in sure]
                reach, taken = 0, iter([*sure, (len(text) + 1, 0, len(text) + 1)])
                ahead = next(taken)
                for m in _DIGIT_STRING.finditer(text):
                    while ahead[0] < m.end():
                        reach, ahead = max(reach, ahead[2]), next(taken)
                    if m.start() >= reach and len(m[0]) >= 6:
                        spans.append((m.start(), SECRET, m.end(), _evidence(text, *m.span())))
                found.append([dict(zip(("start", "kind", "end", "evidence"), s)) for s in sorted(spans)])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, kind)], names=["doc_id", "spans"])

    found = stored(documents(docs).mapInArrow(
        find, "doc_id long, spans array<struct<start:long,kind:int,end:long,evidence:int>>"), "spans")
    # The evidence takes at most 432 values, whatever the size of the corpus.
    seen = (found.select(F.explode("spans.evidence").alias("evidence")).where("evidence >= 0")
            .groupBy("evidence").count().orderBy("evidence").collect())
    private = private_evidence(np.array([r[0] for r in seen], int), np.array([r[1] for r in seen], float))
    names = F.array(*map(F.lit, KINDS))
    allowed = F.array(F.lit(-1), *map(F.lit, private))
    return found.select("doc_id", F.transform(
        F.filter("spans", lambda s: F.array_contains(allowed, s["evidence"])),
        lambda s: F.struct(F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"),
                           s["end"].alias("end"), (s["evidence"] < 0).alias("well_formed"))).alias("spans"))
