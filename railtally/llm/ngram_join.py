"""Find documents that share most of their word sequences, whatever the size of the corpus.

A document is the set of its five-word shingles. Sets of similar size are compared in size bands.
In each band the shingles are split over a number of parts by their hash, a little more than two
similar sets can differ in, so at least a few parts of two similar sets are equal: every non-empty
part, hashed as a whole, is a signature, and similar sets share signatures.

Equal signatures only suggest similarity. Each set is first compared with the one it shares most
signatures with, which joins groups of near copies without comparing all of their pairs. Only
sets that share a signature but ended in different groups are then compared in pairs. Signatures
shared by many sets (a common passage) need no pairs: parts of two similar sets agree so often that
they must also share a rare signature. Sets that consist of common passages for the most part are
the exception. They are paired by their rarest shingles, of which similar sets share some.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.llm.common import documents, row_slices, stored
from railtally.llm.components import components
from railtally.llm.shingles import shingle_sets
from railtally.llm.sorted_keys import (key_ranges, mix, squeeze, squeeze_sorted, unsqueeze, unsqueeze_sorted)

SIMILARITY = Fraction(3, 4)
BLOCK_BYTES = 4 << 20  # text whose signatures a task sorts at a time
COMMON = 16  # sets that share a signature before it counts as common
_SALT = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both * SIMILARITY.denominator >= SIMILARITY.numerator * (len(a) + len(b) - both) > 0


@lru_cache(maxsize=1)
def bands(largest: int = 1 << 40) -> tuple[np.ndarray, np.ndarray]:
    """Largest set size and number of parts of each size band.

    Similar sets lie in the same or in neighbouring bands; they meet in the larger one's band.
    """
    ends, low = [], 1
    while low <= largest:
        ends.append(int(low / SIMILARITY))
        low = ends[-1] + 1
    return np.array(ends), np.array([int(1.3 * (_differences(2 * end) + 1)) + 1 for end in ends])


def _differences(total):
    """The most shingles that two similar sets of `total` shingles together can differ in."""
    rate = (1 - SIMILARITY) / (1 + SIMILARITY)
    return total * rate.numerator // rate.denominator


def _parts(shingle: np.ndarray, size: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For each set's own band and the next: the band, the first part of each set and the part of
    each shingle (numbered through all sets), and the set's spare (see `signatures`)."""
    ends, parts = bands()
    owner = np.repeat(np.arange(len(size)), size)
    spread = mix(shingle + np.uint64(1)) >> np.uint64(32)
    for step in (0, 1):
        band = np.searchsorted(ends, size) + step
        n = parts[band]
        first = np.cumsum(n) - n
        part = first[owner] + (spread * n[owner].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        filled = np.zeros(n.sum(), np.int64)
        filled[part] = 1
        partner = np.minimum(ends[band], size * SIMILARITY.denominator // SIMILARITY.numerator)
        yield band, first, part, np.add.reduceat(filled, first) - _differences(size + partner)


def signatures(shingle: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, owners (position in `size`) and bands of all signatures of sets that follow each other.

    Bands are given as twice their number, plus one where it is the band after the set's own.

    A set's spare is how many non-empty parts it has in common with any similar set at least.
    Sets so small that this can be none also get each shingle as a signature (band -1).
    """
    owner = np.repeat(np.arange(len(size)), size)
    content = mix(shingle ^ _SALT[1])
    keys, owners, at, small = [], [], [], np.zeros(len(size), bool)
    for step, (band, first, part, spare) in enumerate(_parts(shingle, size)):
        order = np.argsort(part)
        ordered = part[order]
        starts = np.flatnonzero(np.diff(ordered, prepend=-1))
        whose = owner[order[starts]]
        place = ((ordered[starts] - first[whose]) * 256 + band[whose]).astype(np.uint64)
        keys.append(mix(np.add.reduceat(content[order], starts) + mix(place + _SALT[0])))
        owners.append(whose)
        at.append(2 * band[whose] + step)
        small |= spare <= 0
    few = small[owner]
    return (np.concatenate([*keys, mix(shingle[few] ^ _SALT[2])]), np.concatenate([*owners, owner[few]]),
            np.concatenate([*at, np.full(few.sum(), -2)]))


def _set_ids(shingle: np.ndarray, size: np.ndarray) -> list[int | None]:
    """An identifier of each set's content, none for empty sets."""
    ends = np.cumsum(size).tolist()
    return [xxhash.xxh3_64_intdigest(shingle[a:b].tobytes()) >> 1 if b > a else None
            for a, b in zip([0, *ends], ends)]


def describe_sets(docs: DataFrame) -> DataFrame:
    """Every row's doc_id, version (a hash of its text), set_id (null without words), n_shingles,
    size band, and the spare of the set in that band and the next."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, max_bytes=BLOCK_BYTES):
            shingle, size = shingle_sets(batch["text"].to_pylist())
            (band, _, _, own), (_, _, _, following) = _parts(shingle, size)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "version": batch["version"],
                "set_id": pa.array(_set_ids(shingle, size), pa.int64()), "n_shingles": size,
                "own_band": band, "spare_own": own, "spare_next": following})
    return docs.withColumn("version", F.xxhash64("text")).mapInArrow(
        describe, "doc_id long, version long, set_id long, n_shingles long, own_band long, spare_own long,"
                  " spare_next long")


def shared_signatures(docs: DataFrame, ranges: int) -> DataFrame:
    """Signatures of at least two different sets: signature, band, set_id, with the smallest and
    largest set that have it (low, high) and their number (n_sets)."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, max_bytes=BLOCK_BYTES):
            shingle, size = shingle_sets(batch["text"].to_pylist())
            ids = _set_ids(shingle, size)
            once = np.zeros(len(ids), bool)
            once[list({s: i for i, s in enumerate(ids) if s is not None}.values())] = True
            if not once.any():
                continue
            keys, owners, at = signatures(shingle[np.repeat(once, size)], size[once])
            order = np.argsort(keys)
            keys, owners, at = keys[order], owners[order], at[order].astype(np.int16)
            sets = np.array(ids, object)[once].astype(np.int64)
            # 48 bits do: texts that match by chance are told apart when they are compared.
            for i, part in key_ranges(keys, ranges):
                used, index = np.unique(owners[part], return_inverse=True)
                yield pa.RecordBatch.from_pydict({
                    "range": pa.array([i], pa.int32()), "keys": [squeeze_sorted(keys[part] >> np.uint64(16))],
                    "owners": [squeeze(index.astype(np.uint32))], "bands": [squeeze(at[part])],
                    "sets": [sets[used].tobytes()]})

    def meet(table: pa.Table) -> pa.Table:
        keys = np.concatenate([unsqueeze_sorted(k) for k in table["keys"].to_pylist()])
        at = np.concatenate([unsqueeze(b, np.int16) for b in table["bands"].to_pylist()])
        sets = np.concatenate([np.frombuffer(s, np.int64)[unsqueeze(o, np.uint32)] for s, o in
                               zip(table["sets"].to_pylist(), table["owners"].to_pylist())])
        order = np.lexsort((sets, keys))
        keys, sets, at = keys[order], sets[order], at[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (sets[1:] != sets[:-1])  # equal sets met in other blocks
        keys, sets, at = keys[new], sets[new], at[new]
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        count = np.diff(starts, append=len(keys))
        n, low, high = (np.repeat(x, count) for x in (count, sets[starts], sets[starts + count - 1]))
        # Sets meet in the band of the larger one: a match in the next band of all of them adds nothing.
        own = np.repeat(np.logical_or.reduceat(at % 2 == 0, starts), count)
        kept = (n > 1) & own
        return pa.table({"signature": keys[kept].view(np.int64), "band": (at[kept] // 2).astype(np.int32),
                         "set_id": sets[kept], "low": low[kept], "high": high[kept], "n_sets": n[kept]})

    sent = docs.mapInArrow(send, "range int, keys binary, owners binary, bands binary, sets binary")
    return sent.groupBy("range").applyInArrow(
        meet, "signature long, band int, set_id long, low long, high long, n_sets long")


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets that are similar by full comparison."""
    @F.pandas_udf("boolean")
    def alike(left: pd.Series, right: pd.Series) -> pd.Series:
        result = []
        for a, b in zip(left, right):
            shingle, (n, _) = shingle_sets([a, b])
            result.append(similar(shingle[:n], shingle[n:]))
        return pd.Series(result, dtype=bool)

    return (pairs.join(texts.toDF("a", "left"), "a").join(texts.toDF("b", "right"), "b")
            .where(alike("left", "right")).select("a", "b"))


def similar_groups(docs: DataFrame, signatures_per_task: int = 1_000_000) -> DataFrame:
    """Groups of documents connected by similarity of at least three quarters.

    Returns one row per input row: doc_id, n_shingles and component_id, the smallest identifier
    in its group. Documents without words are alone. Rows without an identifier are only grouped
    with equal sets, and alone their component_id is null. Repeated rows are similar to each
    other. Other columns are ignored. An empty table gives an empty result.
    """
    return _grouped_versions(docs, signatures_per_task).drop("version")


def _grouped_versions(docs: DataFrame, signatures_per_task: int = 1_000_000) -> DataFrame:
    """The rows of `similar_groups` with the version (a hash of the text) of each."""
    docs = documents(docs)
    described = stored(describe_sets(docs), "shingle-sets")
    total = described.agg(F.sum("n_shingles")).first()[0] or 0
    sets = described.where("set_id IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_id").agg(
        F.min(F.struct("doc_id", "version")).alias("first"),
        *(F.first(c).alias(c) for c in ("own_band", "spare_own", "spare_next")))
    shared = stored(shared_signatures(docs, max(1, -(-total // signatures_per_task))), "signatures")

    # One text of each set that shares a signature with another.
    wanted = shared.select("set_id").distinct().join(sets, "set_id").select(
        "set_id", "first.doc_id", "first.version")
    texts = stored(docs.withColumn("version", F.xxhash64("text")).join(wanted, ["doc_id", "version"])
                   .select("set_id", "text").dropDuplicates(["set_id"]), "candidates", compression="zstd")

    shared = _with_spare(shared, sets)
    made_up = shared.where(f"n_sets > {COMMON} AND least <= 0").select("set_id").distinct()
    rare = stored(_rarest_shingles(texts.join(made_up, "set_id")), "rare-keys", compression="zstd")

    ends = shared.select("set_id", F.explode(F.array("low", "high")).alias("other"))
    # Of the sets with one key, the one with the fewest words of its own is closest to all others.
    centres = rare.join(rare.groupBy("key").agg(F.min(F.struct("n_own", "set_id")).alias("centre")), "key")
    near = stored(_verified(_most_shared(ends).unionByName(_most_shared(
        centres.select("set_id", F.col("centre.set_id").alias("other")))).distinct(), texts), "links")
    far = _verified(_pairs_across(shared, rare, components(near)), texts)
    roots = components(near.unionByName(far))

    grouped = described.join(roots, described["set_id"] == roots["node"], "left").withColumn(
        "group", F.coalesce("root", "set_id"))
    smallest = grouped.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "group", "left").select(
        "doc_id", "version", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _with_spare(shared: DataFrame, sets: DataFrame) -> DataFrame:
    """Add `least`: how many rare signatures a set has in common with any similar set of the band.

    A similar pair has at least `spare` non-empty parts in common, and no more common signatures
    among them than either set has.
    """
    band, own = F.col("band"), F.col("own_band")
    spare = F.when(band == own, F.col("spare_own")).when(band == own + 1, F.col("spare_next")).otherwise(0)
    common = shared.where(F.col("n_sets") > COMMON).groupBy("set_id", "band").agg(F.count("*").alias("n_common"))
    return stored(shared.join(sets, "set_id").join(common, ["set_id", "band"], "left").select(
        *shared.columns, (spare - F.coalesce("n_common", F.lit(0))).alias("least")), "signatures", compression="zstd")


def _most_shared(shares: DataFrame) -> DataFrame:
    """Each set (set_id) with the one that it shares most with (other), as pairs (a, b)."""
    best = (shares.where("set_id != other").groupBy("set_id", "other").count().groupBy("set_id")
            .agg(F.max_by("other", F.struct("count", "other")).alias("other")))
    return best.select(F.least("set_id", "other").alias("a"), F.greatest("set_id", "other").alias("b")).distinct()


def _pairs_across(shared: DataFrame, rare: DataFrame, roots: DataFrame) -> DataFrame:
    """Pairs of sets in different groups that share enough to be similar.

    A set that needs rare signatures in common with a similar one (see `_with_spare`) is paired by
    these. Two sets that do not are made up of common passages and meet by their rarest shingles.
    """
    def grouped(rows: DataFrame) -> DataFrame:
        return rows.join(roots.toDF("set_id", "root"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))

    left, right = _sides(grouped(shared.where(F.col("n_sets") <= COMMON)), "signature", "band", "least")
    by_parts = (left.join(right, "signature").where("set_a < set_b AND root_a != root_b")
                .groupBy("set_a", "set_b", "band_a")
                .agg(F.count("*").alias("n"), F.first(F.greatest("least_a", "least_b")).alias("least"))
                .where("n >= least").select("set_a", "set_b"))
    left, right = _sides(grouped(rare), "key", "rest", "size")
    # From the first shingle that two sets share on, enough must be left for them to be similar.
    enough = (F.least("rest_a", "rest_b") * (SIMILARITY.numerator + SIMILARITY.denominator)
              >= (F.col("size_a") + F.col("size_b")) * SIMILARITY.numerator)
    by_shingles = (left.join(right, "key").where(F.expr("set_a < set_b AND root_a != root_b") & enough)
                   .select("set_a", "set_b"))
    return by_parts.unionByName(by_shingles).distinct().toDF("a", "b")


def _sides(rows: DataFrame, key: str, *others: str) -> tuple[DataFrame, DataFrame]:
    """Both sides of a join by `key` of the rows whose key occurs in more than one group."""
    mixed = (rows.groupBy(key).agg(F.min("root").alias("low"), F.max("root").alias("high"))
             .where("low != high").select(key))
    rows = stored(rows.join(mixed, key, "left_semi").select(key, "set_id", "root", *others), "across", compression="zstd")
    left, right = (rows.toDF(key, *(f"{c}_{side}" for c in ("set", "root", *others))) for side in "ab")
    return left, right


@lru_cache(maxsize=1)
def _size_classes(largest: int = 1 << 40) -> np.ndarray:
    """Smallest set size of each class; sizes of one class differ by a tenth at most."""
    starts = [1]
    while starts[-1] <= largest:
        starts.append(max(starts[-1] + 1, starts[-1] * 11 // 10))
    return np.array(starts)


def _least_common(size: int, other: int) -> int:
    """How many shingles two similar sets of these sizes share at least."""
    return -(-(size + other) * SIMILARITY.numerator // (SIMILARITY.numerator + SIMILARITY.denominator))


def rare_keys(shingle: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a set, such that similar sets share one, and how many shingles it has from each key's on.

    The shingles come in order of their frequency, rarest first.
    If two sets must share c shingles, they share one of the rarest (size - c + 1) of each. How many
    that are depends on both sizes, so there are keys for every class of sizes that a similar set can
    have. A set that has a common passage but less in common than similar sets need has keys from its
    own words only.
    """
    starts, n = _size_classes(), len(shingle)
    smallest = -(-n * SIMILARITY.numerator // SIMILARITY.denominator)
    largest = n * SIMILARITY.denominator // SIMILARITY.numerator
    own, first, last = (int(np.searchsorted(starts, x, side="right")) - 1 for x in (n, smallest, largest))
    keys, rest = [], []
    for other in range(first, last + 1):
        count = n - _least_common(n, max(int(starts[other]), smallest)) + 1
        pair = np.uint64(min(own, other) << 16 | max(own, other))
        keys.append(mix(shingle[:count] ^ mix(np.array([pair]) + _SALT[0])))
        rest.append(n - np.arange(count))
    return np.concatenate(keys), np.concatenate(rest)


def _rarest_shingles(texts: DataFrame) -> DataFrame:
    """The `rare_keys` of each set (set_id, text): set_id, key, how many shingles
    it has from the key's on (rest), in all (size) and of its own (n_own)."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, max_bytes=BLOCK_BYTES):
            shingle, size = shingle_sets(batch["text"].to_pylist())
            yield pa.RecordBatch.from_pydict({"set_id": np.repeat(batch["set_id"].to_numpy(), size),
                                              "shingle": shingle.view(np.int64)})

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for set_id, ordered in zip(batch["set_id"].to_pylist(), batch["ordered"]):
                keys, rest = rare_keys(ordered.values.field("shingle").to_numpy().view(np.uint64))
                n_own = int((ordered.values.field("count").to_numpy() == 1).sum())
                yield pa.RecordBatch.from_pydict({"set_id": np.full(len(keys), set_id), "key": keys.view(np.int64),
                                                  "rest": rest, "size": np.full(len(keys), len(ordered)),
                                                  "n_own": np.full(len(keys), n_own)})

    shingles = stored(texts.select("set_id", "text").mapInArrow(spread, "set_id long, shingle long"), "shingles")
    ordered = (shingles.join(shingles.groupBy("shingle").count(), "shingle").groupBy("set_id")
               .agg(F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("ordered")))
    return ordered.mapInArrow(choose, "set_id long, key long, rest long, size long, n_own long")


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One document of each group of similar ones, the one with the smallest identifier, with all
    its columns. Documents without an identifier stay, and so do other texts under the identifier
    of a removed one."""
    later = _grouped_versions(docs).where("doc_id != component_id").select(
        F.col("doc_id").alias("later_id"), F.col("version").alias("later_version"))
    version = F.xxhash64(F.coalesce(docs["text"], F.lit("")))
    return docs.join(later, (docs["doc_id"] == later["later_id"]) & (version == later["later_version"]), "left_anti")
