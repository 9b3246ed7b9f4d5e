"""Tell usable documents from junk and abuse with few or no hand-made labels.

Overlapping heuristics vote on every document. Expectation-maximisation estimates how reliable
each one is and turns every combination of votes into a probability; these labels train a linear
scorer over hashed words and character shares, which then decides on all documents, also on those
that no heuristic recognises.

Abuse has other words in every language. Where some documents are labelled, the words that occur
almost only in toxic ones are learnt from a bounded sample of them, and texts with several of these
words are unusable whatever the scorer says. Without labels only English insults are known.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.llm.common import documents, row_slices
from railtally.llm.shingles import shingle_sets
from railtally.llm.weak_labels import label_posteriors

# Common English insults and slurs of contempt, as found in public moderation word lists.
INSULTS = frozenset("""
    ass asshole bastard bitch clown creep crap damn degenerate disgusting dumb dumbass filth filthy
    fool freak garbage hate idiot idiotic imbecile jerk kill loser lunatic moron moronic nasty
    pathetic pig psycho repulsive scum scumbag shit shut stupid sucker trash ugly useless vermin
    vile worthless wretched
""".split())
SYMBOLS = "#*$%&|<>"

_WORD_BUCKETS = 1 << 16
_SHARES = 12  # features after the hashed words
_LETTERS = re.compile(r"[^\W\d_]+")
_ABUSIVE_WORDS = 2  # a single one can be chance


def _measures(text: str) -> tuple[list[str], set[str], list[float]]:
    """Words, distinct lower-case letter strings, and the shares that heuristics and scorer use."""
    words = text.split()
    known = set(_LETTERS.findall(text.lower()))
    n, chars = max(len(words), 1), max(len(text), 1)
    symbols = sum(map(text.count, SYMBOLS))
    capitals = sum(w.isupper() and len(w) > 1 for w in words)
    return words, known, [
        symbols / chars, symbols / n, capitals / n, text.count("!") / n, text.count("|") / n,
        len(set(words)) / n, len(INSULTS & known) / n]


def votes(text: str) -> list[int]:
    """One vote per heuristic: 1 for unusable, 0 for usable."""
    words, known, (symbol_chars, symbols, capitals, shouts, bars, distinct, insults) = _measures(text)
    n = len(words)
    return [int(v) for v in (
        len(INSULTS & known) >= 1, insults > 0.002,
        symbol_chars > 0.02, symbols > 0.15,
        capitals > 0.3, shouts > 0.15,
        bars > 0.15, n >= 50 and distinct < 0.25)]


def features(text: str) -> np.ndarray:
    """Indices of the features a text has: hashed distinct words and steps of its shares."""
    _, known, shares = _measures(text)
    steps = [_WORD_BUCKETS + i for i, (share, at) in enumerate(zip(
        (*shares[:5], *shares[:5], 1 - shares[5]), (*[0.02, 0.1, 0.2, 0.1, 0.1], *[0.1, 0.5, 0.6, 0.5, 0.4], 0.75)))
        if share > at]
    return np.unique([_WORD_BUCKETS + _SHARES - 1, *steps,
                      *(zlib.crc32(w.encode()) % _WORD_BUCKETS for w in known)]).astype(np.int32)


def fit_scorer(rows: list[np.ndarray], target: np.ndarray, steps: int = 150,
               penalty: float = 1e-5) -> np.ndarray:
    """Weights of a logistic regression on probabilities, by gradient steps scaled per feature."""
    size = _WORD_BUCKETS + _SHARES
    index = np.concatenate(rows)
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    # Long texts have many words; dividing by the root of their number keeps them comparable.
    value = 1 / np.sqrt([len(r) for r in rows])[row]
    w, square = np.zeros(size), np.full(size, 1e-8)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.bincount(row, w[index] * value, len(rows))))
        slope = np.bincount(index, (p - target)[row] * value, size) / len(rows) + penalty * w
        square += slope ** 2
        w -= 0.5 * slope / np.sqrt(square)
    return w


def train(docs: DataFrame, sample_rows: int = 20_000) -> np.ndarray:
    """Learn the scorer's weights from the documents themselves.

    Reliabilities come from the votes on all documents; the scorer is fitted on about
    `sample_rows` of them, chosen by a hash of identifier and text. An empty table gives zeros.
    """
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            codes = [sum(v << i for i, v in enumerate(votes(t))) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(codes, pa.int32())], names=["votes"])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            texts = batch["text"].to_pylist()
            yield pa.RecordBatch.from_arrays(
                [pa.array([sum(v << i for i, v in enumerate(votes(t))) for t in texts], pa.int32()),
                 pa.array([features(t) for t in texts], pa.list_(pa.int32()))], names=["votes", "features"])

    docs = documents(docs)
    patterns = docs.mapInArrow(vote, "votes int").groupBy("votes").count().orderBy("votes").collect()
    if not patterns:
        return np.zeros(_WORD_BUCKETS + _SHARES)
    codes, counts = (np.array(c) for c in zip(*patterns))
    ballots = codes[:, None] >> np.arange(len(votes(""))) & 1
    bad = dict(zip(codes.tolist(), label_posteriors(ballots, counts, np.where(codes > 0, 0.95, 0.05))))
    part = int(min(1.0, sample_rows / counts.sum()) * (1 << 30))
    sample = (docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < part)
              .mapInArrow(describe, "votes int, features array<int>").toArrow())
    if not sample.num_rows:
        return np.zeros(_WORD_BUCKETS + _SHARES)
    return fit_scorer([np.asarray(r, np.int64) for r in sample["features"].to_pylist()],
                      np.array([bad[v] for v in sample["votes"].to_pylist()]))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """The table `labels` (doc_id, toxic) of a folder, or None if it has none."""
    try:
        return spark.read.parquet(f"{data_dir}/labels.parquet")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def abusive_words(docs: DataFrame, labels: DataFrame | None, label_rows: int = 20_000,
                  least_documents: int = 3, least_share: float = 0.8) -> dict[str, float]:
    """Words of any language that mark toxic documents, with the share of toxic ones among theirs.

    They are learnt from about `label_rows` labelled documents, chosen by a hash of the identifier.
    A word counts if at least `least_documents` toxic documents have it and they are at least
    `least_share` of all that do.
    """
    if labels is None:
        return {}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            texts = batch["text"].to_pylist()
            shingle, size = shingle_sets(texts)
            sets = np.split(shingle, np.cumsum(size)[:-1])
            ends = [(int(x.min() >> np.uint64(1)), int(x.max() >> np.uint64(1))) if len(x) else (0, 0) for x in sets]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "toxic": batch["toxic"],
                "low": pa.array([a for a, _ in ends], pa.int64()), "high": pa.array([b for _, b in ends], pa.int64()),
                "words": pa.array([sorted(set(_LETTERS.findall(t.lower()))) for t in texts], pa.list_(pa.string()))})

    labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("long").alias("toxic"))
    part = int(min(1.0, label_rows / max(labels.count(), 1)) * (1 << 30))
    sample = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < part)
    known = documents(docs).join(F.broadcast(sample), "doc_id").select("doc_id", "toxic", "text").mapInArrow(
        cut, "doc_id long, toxic long, low long, high long, words array<string>")
    # Near copies have most word sequences in common, so also the first or the last by hash. One of
    # them is enough: otherwise every word of a text that was copied often would seem to mark it.
    for end in ("low", "high"):
        known = known.groupBy(end).agg(F.min_by(F.struct(
            "doc_id", "toxic", "words", *(["high"] if end == "low" else [])), "doc_id").alias("first")).select("first.*")
    found = (known.select("toxic", F.explode("words").alias("word")).groupBy("word")
             .agg(F.sum("toxic").alias("n_toxic"), F.avg("toxic").alias("share"))
             .where((F.col("n_toxic") >= least_documents) & (F.col("share") >= least_share)))
    return {r.word: r.share for r in found.collect()}


def scorer(weights: np.ndarray, abusive: dict[str, float] | None = None) -> Callable:
    """A column function: probability that a text is unusable (missing text: that of an empty one).

    Texts with several of the `abusive` words get at least the mean share of toxic documents
    among those with these words.
    """
    weights, abusive = weights.astype(np.float32), abusive or {}

    def abuse(text: str) -> float:
        shares = [abusive[w] for w in abusive.keys() & set(_LETTERS.findall(text.lower()))] if abusive else []
        return sum(sorted(shares)) / len(shares) if len(shares) >= _ABUSIVE_WORDS else 0.0

    def judge(text: str) -> float:
        found = features(text)
        return max(1 / (1 + np.exp(-float(weights[found].sum()) / len(found) ** 0.5)), abuse(text))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([judge(t or "") for t in texts], dtype=float)

    return score


def judged_documents(docs: DataFrame, threshold: float = 0.5, sample_rows: int = 20_000,
                     labels: DataFrame | None = None) -> DataFrame:
    """One row per document: doc_id, score (probability of being unusable) and kept.

    `labels` (doc_id, toxic) may cover any part of the documents. Missing and empty texts have no
    words to object to and are kept; repeated rows get equal scores; other columns are ignored; an
    empty table gives an empty result.
    """
    score = scorer(train(docs, sample_rows), abusive_words(docs, labels))
    return (documents(docs).select("doc_id", score("text").alias("score"))
            .withColumn("kept", F.col("score") < threshold))


def usable_documents(docs: DataFrame, threshold: float = 0.5, sample_rows: int = 20_000,
                     labels: DataFrame | None = None) -> DataFrame:
    """The documents the scorer keeps, with all their columns."""
    score = scorer(train(docs, sample_rows), abusive_words(docs, labels))
    return docs.where(score(F.col("text")) < threshold)
