"""K-means over vectors whose columns are spread over tasks, in exact integer arithmetic.

Vectors are cut into blocks of columns. A task that holds a block uses only the same columns of the
centroids: it computes partial distances, which are added up by vector to find the nearest
centroid, and then moves its own columns of the centroids to the mean of their vectors. Since
integers add up to the same sum in any order, the result does not depend on how rows are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.llm.common import stored

LARGEST = 1 << 26  # beyond it, squared distances could leave 64 bits
_NO_ID = -1 << 63
_IDS = -1  # the block that holds the identifiers of a chunk


def _usable(vectors: DataFrame, id_col: str, vector_col: str, dimensions: int) -> DataFrame:
    """Identifier and components of the vectors that are complete and finite."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where((F.size(vector_col) == dimensions) & finite)
            .select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector")))


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers in as few bytes as they need, after the code of their type."""
    low, high = int(values.min(initial=0)), int(values.max(initial=0))
    kind = np.promote_types(np.min_scalar_type(low), np.min_scalar_type(high))
    return kind.char.encode() + values.astype(kind).tobytes()


def _unpacked(data: bytes, columns: int) -> np.ndarray:
    return np.frombuffer(data, data[:1].decode(), offset=1).astype(np.int64).reshape(-1, columns)


def _column_blocks(vectors: DataFrame, scale: int, width: int, dimensions: int, rows: int) -> DataFrame:
    """Chunks of up to `rows` scaled vectors, cut into blocks of columns: chunk, block and data."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for whole in batches:
            for at in range(0, whole.num_rows, rows):
                batch = whole.slice(at, rows)
                scaled = np.floor(scale * batch["vector"].flatten().to_numpy())
                if np.abs(scaled).max() > LARGEST:
                    raise ValueError(f"a component lies beyond {LARGEST / scale}")
                data = scaled.astype(np.int32).reshape(-1, dimensions)
                ids = batch["vec_id"].fill_null(_NO_ID).to_numpy()
                blocks = {_IDS: ids.tobytes()} | {i // width: _packed(data[:, i:i + width])
                                                  for i in range(0, dimensions, width)}
                yield pa.RecordBatch.from_arrays(
                    [pa.array([chunk] * len(blocks), pa.int64()), pa.array(blocks, pa.int32()),
                     pa.array(blocks.values(), pa.binary())], names=["chunk", "block", "data"])
                chunk += 1
    return vectors.mapInArrow(cut, "chunk long, block int, data binary")


def _distances(shards: DataFrame, centroids: np.ndarray, width: int) -> DataFrame:
    """Squared distances of every chunk's vectors to all centroids, a part for each block of columns."""
    def partial(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        at = key[1].as_py() * width
        own = centroids[:, at:at + width]
        data = _unpacked(shard["data"][0].as_py(), own.shape[1])
        parts = np.stack([((data - c) ** 2).sum(axis=1) for c in own], axis=1)
        return pa.table({"chunk": shard["chunk"], "data": pa.array([_packed(parts)], pa.binary())})

    return shards.groupBy("chunk", "block").applyInArrow(partial, "chunk long, data binary")


def _added(parts: pa.Table, k: int) -> np.ndarray:
    """Distances of one chunk's vectors (rows) to all centroids (columns)."""
    return sum(_unpacked(part.as_py(), k) for part in parts["data"])


def _sums(shards: DataFrame, centroids: np.ndarray, width: int) -> DataFrame:
    """Sums of each column over the vectors nearest to each centroid: cluster, column and total. A
    further column counts the vectors."""
    k, dimensions = centroids.shape
    n_blocks = -(-dimensions // width)

    def nearest(key: tuple[pa.Scalar, ...], parts: pa.Table) -> pa.Table:
        cluster = _packed(_added(parts, k).argmin(axis=1))
        return pa.table({"chunk": pa.array([key[0].as_py()] * n_blocks, pa.int64()),
                         "block": pa.array(range(n_blocks), pa.int32()),
                         "cluster": pa.array([cluster] * n_blocks, pa.binary())})

    def sums(key: tuple[pa.Scalar, ...], shard: pa.Table, assigned: pa.Table) -> pa.Table:
        at = key[1].as_py() * width
        data = _unpacked(shard["data"][0].as_py(), min(width, dimensions - at))
        cluster = _unpacked(assigned["cluster"][0].as_py(), 1)[:, 0]
        order = np.argsort(cluster, kind="stable")
        starts = np.flatnonzero(np.diff(cluster[order], prepend=-1))
        found = cluster[order[starts]]
        total = np.add.reduceat(data[order], starts)
        column = np.arange(at, at + data.shape[1])
        if at == 0:  # one block also counts the vectors, as a further column
            total = np.column_stack([total, np.diff(starts, append=len(order))])
            column = np.append(column, dimensions)
        return pa.table({"cluster": pa.array(np.repeat(found, len(column)), pa.int32()),
                         "column": pa.array(np.tile(column, len(found)), pa.int32()),
                         "total": pa.array(total.ravel(), pa.int64())})

    # The blocks stay where they are: only the numbers of the nearest centroids travel.
    to_blocks = _distances(shards, centroids, width).groupBy("chunk").applyInArrow(
        nearest, "chunk long, block int, cluster binary")
    return (shards.groupBy("chunk", "block").cogroup(to_blocks.groupBy("chunk", "block"))
            .applyInArrow(sums, "cluster int, column int, total long")
            .groupBy("cluster", "column").agg(F.sum("total").alias("total")))


def _moved(shards: DataFrame, centroids: np.ndarray, width: int) -> np.ndarray:
    """Centroids at the rounded-down mean of their nearest vectors; those without vectors stay."""
    k, dimensions = centroids.shape
    table = np.zeros((k, dimensions + 1), np.int64)
    for cluster, column, total in _sums(shards, centroids, width).collect():
        table[cluster, column] = total
    filled = table[:, -1] > 0
    moved = centroids.copy()
    moved[filled] = table[filled, :-1] // table[filled, -1:]
    return moved


def cluster_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 8,
                    rounds: int = 10, dimensions: int = 64, scale: int = 1024, seed: int = 3,
                    width: int = 32) -> tuple[DataFrame, np.ndarray]:
    """Assign every vector to one of `k` clusters.

    Components are multiplied by `scale` and rounded down. Vectors that are missing, of another
    length, or hold a missing or non-finite component are left out; repeated rows count each. The
    first centroids are the `k` vectors whose identifiers have the smallest hash with `seed`; with
    fewer vectors there are fewer clusters. Ties go to the smaller cluster number.

    Returns vec_id, cluster and distance (squared), and the final centroids. These (`k` times
    `dimensions` numbers) are all that the driver holds. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    usable = _usable(vectors, id_col, vector_col, dimensions)
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = usable.orderBy(hashed.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    centroids = np.floor(scale * np.array([r[0] for r in first]).reshape(-1, dimensions)).astype(np.int64)
    if not len(first):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), centroids

    rows = max(1, min(4096, (1 << 22) // len(first)))  # bounds a chunk's table of distances
    blocks = stored(_column_blocks(usable, scale, width, dimensions, rows), "column-blocks")
    columns = blocks.where(F.col("block") != _IDS)
    n_shards, size = columns.agg(F.count("*"), F.sum(F.length("data"))).first()
    parts = min(n_shards, max(spark.sparkContext.defaultParallelism, size // (32 << 20)))
    shards = (columns.repartition(parts, "chunk", "block").sortWithinPartitions("chunk", "block")
              .persist(StorageLevel.DISK_ONLY))
    shards.count()  # only once they are kept do later plans know how they lie and leave them in place
    for _ in range(rounds):
        before, centroids = centroids, _moved(shards, centroids, width)
        if np.array_equal(before, centroids):
            break  # further rounds would change nothing

    def assign(ids: pa.Table, parts: pa.Table) -> pa.Table:
        vec_id = np.frombuffer(ids["data"][0].as_py(), np.int64)
        distances = _added(parts, len(first))
        return pa.table({"vec_id": pa.array(vec_id, mask=vec_id == _NO_ID),
                         "cluster": pa.array(distances.argmin(axis=1), pa.int32()),
                         "distance": pa.array(distances.min(axis=1), pa.int64())})

    result = stored(blocks.where(F.col("block") == _IDS).groupBy("chunk")
                    .cogroup(_distances(shards, centroids, width).groupBy("chunk"))
                    .applyInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    shards.unpersist()
    return result, centroids


def describe_clusters(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add to each vector its cluster's and the whole inertia (summed distances) and a digest of its
    centroid's components."""
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    sums = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())  # one row per centroid
    about = assigned.sparkSession.createDataFrame(
        [(i, sums.get(i, 0), sum(sums.values()), digest) for i, digest in digests],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
