"""Exact k-means over whole-number vectors that rescans only vectors whose bounds expire.

A vector stays in its cluster as long as its own centroid is nearer than any
other.  When it is scanned, the gap between these two distances is known.
From then on the gap shrinks by no more than the cluster's drift: how far its
own centroid and the fastest other one have moved.  Each cluster keeps a heap
of its vectors by gap plus the drift at the time of the scan, so the vectors
to look at after a round are at the top, and all others are passed over
without computing a distance.

Vectors lie in blocks of a few thousand with their heaps.  A round is one pass
over the blocks without a shuffle; what leaves them is the sum of each cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.plans import storage

#: Vectors in a block.
BLOCK = 8192
#: Gaps this small count as expired, so that rounding never hides a tie.
MARGIN = 1e-6

_BLOCKS = (
    "ids array<bigint>, width int, vectors binary, heap_gaps array<double>, heap_rows array<int>, heap_ends array<int>, "
    "sums array<bigint>, clusters array<int>, distances array<bigint>, rescanned bigint"
)


@dataclass(frozen=True)
class Clustering:
    """``vectors`` has a row for each vector with its ``cluster`` and squared
    ``distance``; ``centers`` are the centroids, and ``rescanned`` tells how
    many vectors each round compared with all centroids."""

    vectors: DataFrame
    centers: list[list[int]]
    rescanned: list[int]


def cluster_vectors(
    vectors: DataFrame, centers: list[list[int]], rounds: int, id_column: str = "vec_id", vector_column: str = "vector"
) -> Clustering:
    """Lloyd's rounds from the given centroids, then a last assignment.

    Vectors are arrays of whole numbers.  One goes to the nearest centroid by
    squared Euclidean distance, of equally near ones to the first.  A round
    then replaces each centroid by the floor of its vectors' mean, component by
    component; one without vectors stays.  Null vectors, those with a null
    component and those of another length than the centroids are left out.
    Distances must fit in 64 bits: with 64 components, these may reach 2^27.
    """
    spark, root = vectors.sparkSession, storage.job_root(vectors.sparkSession, "heap-kmeans")
    k, width = len(centers), len(centers[0]) if centers else 0
    vector = F.col(vector_column).cast("array<bigint>")
    usable = (F.size(vector) == width) & F.forall(vector, lambda x: x.isNotNull()) & F.lit(k > 0)
    rows = vectors.where(usable).select(F.col(id_column).cast("bigint").alias("id"), vector.alias("vector"))
    blocks = rows.mapInArrow(_packed, _BLOCKS)
    at, drift, rescanned = np.array(centers, dtype=np.int64).reshape(k, width), np.zeros(k), []
    for last in [False] * rounds + [True]:
        blocks = storage.cut_lineage(spark, blocks.mapInArrow(_assigned(at, drift, last), _BLOCKS), root)
        rescanned.append(blocks.agg(F.coalesce(F.sum("rescanned"), F.lit(0))).first()[0])
        if last or not k:
            break
        sums = np.zeros(k * (width + 1), dtype=np.int64)
        for place, total in blocks.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col")).collect():
            sums[place] = total
        counts, sums = sums[:k], sums[k:].reshape(k, width)
        moved = np.where(counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], at)
        steps = np.sqrt(((moved - at).astype(float) ** 2).sum(axis=1))
        drift = drift + steps + [max(np.delete(steps, c), default=0.0) for c in range(k)]
        at = moved
    found = blocks.select(F.explode(F.arrays_zip("ids", "clusters", "distances")).alias("v"))
    found = found.select(F.col("v.ids").alias(id_column), F.col("v.clusters").alias("cluster"), F.col("v.distances").alias("distance"))
    return Clustering(found, at.tolist(), rescanned)


def _row(**columns) -> pa.RecordBatch:
    """One block as a row; arrays become lists."""
    types = {"heap_gaps": pa.float64(), "heap_rows": pa.int32(), "heap_ends": pa.int32(), "clusters": pa.int32()}
    arrays = []
    for name, value in columns.items():
        if name == "width":
            arrays.append(pa.array([value], pa.int32()))
        elif name == "rescanned":
            arrays.append(pa.array([value], pa.int64()))
        elif name == "vectors":
            arrays.append(pa.array([value], pa.binary()))
        else:
            values = value if isinstance(value, pa.Array) else pa.array(value, types.get(name, pa.int64()))
            arrays.append(pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values))
    return pa.RecordBatch.from_arrays(arrays, names=list(columns))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors in blocks, in the smallest integers that hold them, without heaps yet."""
    held, rows = [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK)
            if rows + part.num_rows > BLOCK:
                yield _pack(held)
                held, rows = [], 0
            held.append(part)
            rows += part.num_rows
    if rows:
        yield _pack(held)


def _pack(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    ids = pa.concat_arrays([p.column("id") for p in parts])
    values = np.concatenate([p.column("vector").flatten().to_numpy() for p in parts])
    for kind in (np.int8, np.int16, np.int32, np.int64):
        if np.array_equal(values.astype(kind), values):
            break
    none = np.zeros(0, dtype=np.int64)
    return _row(
        ids=ids, width=np.dtype(kind).itemsize, vectors=values.astype(kind).tobytes(), heap_gaps=none, heap_rows=none,
        heap_ends=none, sums=none, clusters=none, distances=none, rescanned=0,
    )


def _squared(vectors: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Exact squared distances of all vectors to all centroids."""
    reach = int(np.abs(vectors).max(initial=0)) + int(np.abs(centers).max(initial=0))
    kind = np.float64 if reach * reach * centers.shape[1] < 1 << 52 else np.int64
    v, c = vectors.astype(kind), centers.astype(kind)
    return ((v * v).sum(axis=1)[:, None] - 2 * (v @ c.T) + (c * c).sum(axis=1)).astype(np.int64)


def _assigned(centers: np.ndarray, drift: np.ndarray, last: bool):
    """Brings the blocks' heaps and sums up to the given centroids; the last time, adds clusters and distances."""
    k, width = centers.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield block(batch.slice(row, 1))

    def block(batch: pa.RecordBatch) -> pa.RecordBatch:
        gaps, rows, ends, sums = (batch.column(c)[0].values.to_numpy() for c in ("heap_gaps", "heap_rows", "heap_ends", "sums"))
        data, size = batch.column("vectors")[0].as_py(), batch.column("width")[0].as_py()
        vectors = np.frombuffer(data, dtype=f"i{size}").reshape(-1, width)
        if len(ends):
            sums, heaps, popped = sums.copy(), [], []
            for c, (start, end) in enumerate(zip(np.append(0, ends), ends)):
                top = start + int(np.searchsorted(gaps[start:end], drift[c] + MARGIN, side="right"))
                heaps.append((gaps[top:end], rows[top:end]))
                popped.append(rows[start:top])
                _add(sums, c, vectors[rows[start:top]], -1)
            popped = np.concatenate(popped)
        else:
            sums, popped = np.zeros(k * (width + 1), dtype=np.int64), np.arange(len(vectors), dtype=np.int32)
            heaps = [(np.zeros(0), np.zeros(0, dtype=np.int32))] * k
        far = _squared(vectors[popped], centers)
        nearest = far.argmin(axis=1)
        each = np.arange(len(popped))
        own = far[each, nearest]
        far[each, nearest] = np.iinfo(np.int64).max
        fresh = np.sqrt(far.min(axis=1)) - np.sqrt(own) + drift[nearest] if k > 1 else np.full(len(popped), np.inf)
        for c in range(k):
            new = np.flatnonzero(nearest == c)
            new = new[np.argsort(fresh[new], kind="stable")]
            at = np.searchsorted(heaps[c][0], fresh[new])
            heaps[c] = np.insert(heaps[c][0], at, fresh[new]), np.insert(heaps[c][1], at, popped[new])
            _add(sums, c, vectors[popped[new]], 1)
        clusters = distances = np.zeros(0, dtype=np.int64)
        if last:
            clusters = np.zeros(len(vectors), dtype=np.int64)
            for c, (_, members) in enumerate(heaps):
                clusters[members] = c
            distances = ((vectors.astype(np.int64) - centers[clusters]) ** 2).sum(axis=1)
        return _row(
            ids=batch.column("ids").flatten(), width=size, vectors=b"" if last else data,
            heap_gaps=np.concatenate([g for g, _ in heaps]), heap_rows=np.concatenate([r for _, r in heaps]),
            heap_ends=np.cumsum([len(g) for g, _ in heaps]), sums=sums, clusters=clusters, distances=distances,
            rescanned=len(popped),
        )

    def _add(sums: np.ndarray, cluster: int, members: np.ndarray, sign: int) -> None:
        sums[cluster] += sign * len(members)
        sums[k + cluster * width : k + (cluster + 1) * width] += sign * members.sum(axis=0, dtype=np.int64)

    return assign
