"""Near copies among embeddings, by cross-polytope hashing and exact comparison.

1. Vectors are rotated by fast Hadamard transforms with random signs.  A
   vector's hash is the axis nearest to it; a bucket joins several hashes.
   Besides its own bucket a vector enters the next likeliest ones, those
   reached through its second or third nearest axes.  How many hashes a bucket
   joins follows from the number of vectors, so that buckets stay small, and
   how many tables there are from the chance that a pair at the threshold meets.
2. In each bucket short sign sketches rule out pairs that only met by chance.
   The others tie vectors into regions.  Vectors very close to one another are
   tied before the shuffle already, and only one of them enters the buckets.
3. Each region's vectors are compared exactly, once, so the links within it are
   complete.  In a large region, vectors within half the linking angle of its
   middle are all linked to each other, by the triangle inequality, and need
   no comparison.  The rest of it is dealt out in blocks over many tasks.

Equal vectors are one throughout, and a pair is never written as a row.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.llm.components import connected_components
from clickcredit.llm.sparse_join import join_few
from clickcredit.llm.word_arrays import mix
from clickcredit.plans import storage

#: Chance that a pair right at the threshold shares a bucket; closer pairs are surer.
RECALL = 0.99
#: Buckets that a vector enters in each table.
PROBES = 4
#: Vectors for each bucket, by which the number of joined hashes is chosen.
BUCKET = 4
#: Bits in a sketch.
SKETCH = 256
#: Vectors of a region that are compared by one task, and those they are compared with.
BLOCK, CHUNK = 1024, 1 << 15

_ENTRIES = "bucket bigint, id bigint, close_to bigint, " + ", ".join(f"s{i} bigint" for i in range(SKETCH // 64))


def rotated(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Vectors after three rounds of random signs and a Hadamard transform; the width is a power of two."""
    n, width = vectors.shape
    for sign in signs:
        vectors, half = vectors * sign, 1
        while half < width:
            pairs = vectors.reshape(n, width // (2 * half), 2, half)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
            half *= 2
        vectors = vectors / math.sqrt(width)
    return vectors


class Buckets:
    """Hash tables for unit vectors of up to ``width`` components, fixed by their arguments."""

    def __init__(self, width: int, joined: int, cosine: float):
        self.width, self.joined = 1 << max(2, (width - 1).bit_length()), joined
        self.random = np.random.default_rng(7)
        self.choices = [c for c in itertools.product(range(3), repeat=joined) if sum(c) <= 2]
        self.signs: list[np.ndarray] = []
        self.sketch_signs = [self._signs(1) for _ in range(-(-SKETCH // self.width))]
        a, b = (self.random.normal(size=(2000, self.width)) for _ in range(2))
        a /= np.linalg.norm(a, axis=1, keepdims=True)
        b -= (a * b).sum(axis=1, keepdims=True) * a
        b = cosine * a + math.sqrt(1 - cosine**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
        missed = np.ones(len(a))
        while missed.mean() > 1 - RECALL:
            self.signs.append(self._signs(joined))
            x, y = self._table(a, len(self.signs) - 1), self._table(b, len(self.signs) - 1)
            missed *= ~(x[:, :, None] == y[:, None, :]).any(axis=(1, 2))

    def _signs(self, count: int) -> np.ndarray:
        return self.random.choice([-1.0, 1.0], size=(count, 3, self.width))

    def _table(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """The likeliest buckets of each vector in one table, its own first."""
        axes, gaps = [], []
        for signs in self.signs[table]:
            turned = rotated(vectors, signs)
            near = np.argpartition(-np.abs(turned), 2, axis=1)[:, :3]
            size = np.take_along_axis(turned, near, axis=1)
            order = np.argsort(-np.abs(size), axis=1, kind="stable")
            near, size = np.take_along_axis(near, order, axis=1), np.take_along_axis(size, order, axis=1)
            axes.append(2 * near + (size < 0))
            gaps.append((np.abs(size[:, :1]) - np.abs(size)) ** 2)
        cost = np.stack([sum(g[:, c] for g, c in zip(gaps, choice)) for choice in self.choices], axis=1)
        best = np.argsort(cost, axis=1, kind="stable")[:, :PROBES]
        bucket = np.zeros(best.shape, dtype=np.int64)
        chosen = np.array(self.choices)
        for i, axis in enumerate(axes):
            bucket = bucket * (2 * self.width) + np.take_along_axis(axis, chosen[best, i], axis=1)
        return bucket * len(self.choices) * 64 + table

    def of(self, vectors: np.ndarray) -> np.ndarray:
        return np.concatenate([self._table(vectors, t) for t in range(len(self.signs))], axis=1)

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """Signs of ``SKETCH`` random directions, as 64-bit numbers."""
        bits = np.concatenate([rotated(vectors, s[0]) > 0 for s in self.sketch_signs], axis=1)[:, :SKETCH]
        return np.packbits(bits, axis=1).view(np.int64)


def near_embeddings(
    vectors: DataFrame, cosine: float = 0.93, id_column: str = "vec_id", vector_column: str = "embedding", group_column: str = "label"
) -> DataFrame:
    """Links between embeddings of the same group whose cosine is ``cosine`` or more.

    Returns a row for each input row: ``<id_column>``, ``n_links``, the number
    of other rows it is linked with, and ``component_id``, the smallest id that
    its links lead to.  A row without a group, with a null or zero vector, or
    with a null or non-finite component, is linked with nothing; so are vectors
    of different length.  Rows that repeat an id count as one row.  No link is
    made below the threshold.  One may be missed only where two vectors share
    no region, which is rare (see ``RECALL``) and rarer the closer they are.
    """
    spark, root = vectors.sparkSession, storage.job_root(vectors.sparkSession, "embedding-duplicates")
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists(vector, lambda x: x != 0) & F.col(group_column).isNotNull() & F.col(id_column).isNotNull()
    group = F.xxhash64(F.col(group_column), F.size(vector))
    # 128 bits that equal vectors of one group share.
    mark = F.unhex(F.concat(*(F.lpad(F.hex(F.xxhash64(F.lit(half), group, vector)), 16, "0") for half in (1, 2))))
    rows = vectors.select(
        F.col(id_column).alias("id"), F.col(vector_column).alias("vector"), group.alias("group"), F.when(usable, mark).alias("mark")
    )
    copies = rows.where("mark IS NOT NULL").groupBy("mark").agg(F.min("id").cast("bigint").alias("node"), F.count("*").alias("copies"))
    copies = storage.cut_lineage(spark, copies.where("copies > 1"), root)
    rows = join_few(rows, copies, "mark", "left")
    nodes = rows.where("mark IS NOT NULL AND node IS NULL").select(F.col("id").cast("bigint"), "group", F.lit(1).cast("bigint").alias("copies"), "vector")
    shared = rows.where("node IS NOT NULL").groupBy("mark").agg(*(F.any_value(c).alias(c) for c in ("node", "group", "copies", "vector")))
    nodes = nodes.unionByName(shared.select(F.col("node").alias("id"), "group", "copies", "vector"))

    links = _links(spark, nodes, cosine, root)
    found = links.select(F.col("id").alias("node"), "n_links", "component")
    out = join_few(rows.withColumn("node", F.coalesce("node", F.col("id").cast("bigint"))), found, "node", "left")
    return out.select(
        F.col("id").alias(id_column),
        (F.coalesce("n_links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )


def _links(spark, nodes: DataFrame, cosine: float, root: str) -> DataFrame:
    """``id``, ``n_links`` and ``component`` of the vectors that may have links to different ones."""
    count, width = nodes.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    buckets = Buckets(width, 1, cosine)
    joined = max(1, math.ceil(math.log(max(1, PROBES * count / BUCKET)) / math.log(2 * buckets.width)))
    buckets = Buckets(width, joined, cosine)
    angle = math.acos(cosine)
    entries = nodes.mapInArrow(_entering(buckets, math.cos(angle / 2)), _ENTRIES)
    # A vector tied to another before the shuffle may lie half the linking angle away from it.
    apart = SKETCH * 1.5 * angle / math.pi
    apart += 2 * math.sqrt(apart)
    met = entries.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_meeting(apart), "a bigint, b bigint")
    regions = connected_components(met).withColumnRenamed("component", "region")
    members = join_few(nodes, regions, "id", "left").where("region IS NOT NULL")
    members = storage.cut_lineage(spark, members, root)

    sizes = members.groupBy("region", "group").agg(F.count("*").alias("size"))
    large = storage.cut_lineage(spark, sizes.where(F.col("size") > BLOCK), root)
    rest = members.join(large, ["region", "group"], "left_anti")
    tasks = rest.select("region", "group", F.lit(0).cast("bigint").alias("part"), F.lit(0).alias("side"), "id", "copies", F.lit(False).alias("core"), "vector")
    core = None
    if not large.isEmpty():
        core, dealt = _dealt(spark, members.join(large, ["region", "group"]), math.cos(angle / 2 - 1e-7), root)
        tasks = tasks.unionByName(dealt)
    keys = ["region", "group", "part"]
    tasks = tasks.repartition(*keys).sortWithinPartitions(*keys, "side")
    linked = tasks.mapInArrow(_comparing(cosine), "region bigint, group bigint, id bigint, n_links bigint, component bigint")
    if core is None:
        return linked.groupBy("id").agg(F.sum("n_links").alias("n_links"), F.min("component").alias("component"))
    linked = storage.cut_lineage(spark, linked.unionByName(core), root)
    joined_up = connected_components(linked.select(F.col("id").alias("a"), F.col("component").alias("b")))
    counts = linked.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    return counts.join(joined_up, "id", "left").select("id", "n_links", F.coalesce("component", "id").alias("component"))


def _dealt(spark, members: DataFrame, close: float, root: str) -> tuple[DataFrame, DataFrame]:
    """Large regions: links among the vectors close to a region's middle, and blocks of work for all others."""
    keys = ["region", "group"]
    double = F.col("vector").cast("array<double>")
    norm = F.sqrt(F.aggregate(double, F.lit(0.0), lambda s, x: s + x * x))
    middles = members.select(*keys, F.posexplode(F.transform(double, lambda x: x / norm)).alias("axis", "x"))
    middles = middles.groupBy(*keys, "axis").agg(F.sum("x").alias("x"))
    middles = middles.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("axis", "x"))).alias("middle"))
    middles = middles.select(*keys, F.transform("middle", lambda p: p["x"]).alias("middle"))
    dot = F.aggregate(F.zip_with(double, "middle", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    length = F.sqrt(F.aggregate("middle", F.lit(0.0), lambda s, x: s + x * x))
    placed = members.join(middles, keys).withColumn("core", F.coalesce(dot / norm / length >= close, F.lit(False)))
    placed = storage.cut_lineage(spark, placed.drop("middle"), root)
    totals = placed.groupBy(*keys).agg(
        F.sum(F.when(F.col("core"), F.col("copies"))).alias("held"),
        F.min(F.when(F.col("core"), F.col("id"))).alias("first"),
        F.ceil(F.count_if(~F.col("core")) / BLOCK).alias("blocks"),
        F.ceil(F.count("*") / CHUNK).alias("chunks"),
    )
    placed = placed.join(totals, keys)
    core = placed.where("core").select(*keys, "id", (F.col("held") - F.col("copies")).alias("n_links"), F.col("first").alias("component"))
    block, chunk = F.pmod(F.xxhash64("id"), F.col("blocks")), F.pmod(F.xxhash64(F.lit(1), "id"), F.col("chunks"))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))
    columns = [F.lit(0).alias("side"), "id", "copies", "core", "vector"]
    own = placed.where("NOT core").select("*", every("chunks").alias("c")).select(*keys, (block * F.col("chunks") + F.col("c")).alias("part"), *columns)
    columns[0] = F.lit(1).alias("side")
    others = placed.where("blocks > 0").select("*", every("blocks").alias("b")).select(*keys, (F.col("b") * F.col("chunks") + chunk).alias("part"), *columns)
    return core, own.unionByName(others)


def _units(column: pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors of one length, or filled up to ``width``, scaled to length one."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(column), width or int(lengths.max(initial=0))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = values
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _entering(buckets: Buckets, close: float):
    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                yield entries(batch.slice(at, 4096))

    def entries(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, group = batch.column("id").to_numpy(), batch.column("group").to_numpy()
        vectors = _units(batch.column("vector"), buckets.width)
        held = mix(buckets.of(vectors).view(np.uint64) ^ mix(group.view(np.uint64))[:, None]).view(np.int64)
        first, place = np.unique(held[:, 0], return_index=True)
        leader = place[np.searchsorted(first, held[:, 0])]
        tied = ((vectors * vectors[leader]).sum(axis=1) >= close) & (leader != np.arange(len(ids)))
        alone, tied = np.flatnonzero(~tied), np.flatnonzero(tied)
        keys, which = held[alone], np.repeat(alone, held.shape[1])
        sketch = buckets.sketches(vectors)[np.append(which, tied)]
        close_to = np.append(np.zeros(len(which), np.int64), ids[leader[tied]])
        missing = np.append(np.ones(len(which), bool), np.zeros(len(tied), bool))
        columns = [np.append(keys.ravel(), held[tied, 1 % held.shape[1]]), ids[np.append(which, tied)]]
        return pa.RecordBatch.from_arrays(
            [*map(pa.array, columns), pa.array(close_to, mask=missing), *(pa.array(s) for s in np.ascontiguousarray(sketch.T))],
            names=["bucket", "id", "close_to", *(f"s{i}" for i in range(sketch.shape[1]))],
        )

    return enter


def _meeting(apart: float):
    """Ties between vectors of a bucket whose sketches differ in at most ``apart`` bits, without those that others imply."""

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            tied = batch.filter(pc.is_valid(batch.column("close_to")))
            yield pa.RecordBatch.from_arrays([tied.column("id"), tied.column("close_to")], names=["a", "b"])
            batch = batch.filter(pc.is_null(batch.column("close_to")))
            rows = np.stack([batch.column(c).to_numpy() for c in batch.schema.names if c != "close_to"], axis=1)
            rows = rows if held is None else np.concatenate([held, rows])
            if len(rows):
                # The last bucket may go on in the next batch.
                begin = int(np.searchsorted(rows[:, 0], rows[-1, 0]))
                yield from ties(rows[:begin])
                held = rows[begin:]
        if held is not None:
            yield from ties(held)

    def ties(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        bucket, ids, sketch = rows[:, 0], rows[:, 1], rows[:, 2:].view(np.uint64)
        root, later, shift = np.arange(len(rows)), np.arange(len(rows)), 0
        while True:
            shift += 1
            later = later[later >= shift]
            later = later[bucket[later] == bucket[later - shift]]
            if not len(later):
                return
            open_ = later[root[later] != root[later - shift]]
            bits = np.bitwise_count(sketch[open_] ^ sketch[open_ - shift]).sum(axis=1)
            near = open_[bits <= apart]
            if len(near):
                yield pa.RecordBatch.from_arrays([pa.array(ids[near]), pa.array(ids[near - shift])], names=["a", "b"])
                low, high = np.minimum(root[near], root[near - shift]), np.maximum(root[near], root[near - shift])
                root[high] = low
                while not np.array_equal(root, root[root]):
                    root = root[root]

    return meet


def _comparing(cosine: float):
    """Exact links of each part's own vectors (side 0) with its others (side 1), or with each other where it has none."""
    names = ["region", "group", "id", "n_links", "component"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            key = np.stack([batch.column(c).to_numpy() for c in ("region", "group", "part")], axis=1)
            cuts = np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(key)]):
                part = batch.slice(start, end - start)
                if held and any(held[0].column(c)[0] != part.column(c)[0] for c in ("region", "group", "part")):
                    yield links(pa.Table.from_batches(held))
                    held = []
                held.append(part)
        if held:
            yield links(pa.Table.from_batches(held))

    def links(part: pa.Table) -> pa.RecordBatch:
        part = part.combine_chunks()
        side, ids, copies = (part.column(c).to_numpy() for c in ("side", "id", "copies"))
        core = part.column("core").to_numpy()
        vectors = _units(part.column("vector").chunk(0))
        own, others = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        others = others if len(others) else own
        near = np.concatenate([vectors[own] @ vectors[others[i : i + 4096]].T >= cosine for i in range(0, len(others), 4096)], axis=1)
        near |= ids[own][:, None] == ids[others]
        counts = near @ copies[others] - np.isin(ids[own], ids[others]) * copies[own]
        first, second = _components(near, ids[own], ids[others])
        inner = core[others]
        ids = np.append(ids[own], ids[others[inner]])
        counts = np.append(counts, copies[own] @ near[:, inner])
        roots = np.append(first, second[inner])
        region, group = (pa.array(np.full(len(ids), part.column(c)[0].as_py())) for c in ("region", "group"))
        return pa.RecordBatch.from_arrays([region, group, pa.array(ids), pa.array(counts), pa.array(roots)], names=names)

    return compare


def _components(near: np.ndarray, own: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that rows and columns of a link matrix can reach."""
    first, second = own.copy(), others.copy()
    open_ = np.ones(len(own), dtype=bool)
    free = np.ones(len(others), dtype=bool)
    while open_.any():
        rows = new_rows = np.array([np.flatnonzero(open_)[0]])
        open_[rows] = False
        columns = np.zeros(0, dtype=np.int64)
        while len(new_rows):
            new_columns = np.flatnonzero(near[new_rows].any(axis=0) & free)
            free[new_columns] = False
            new_rows = np.flatnonzero(near[:, new_columns].any(axis=1) & open_)
            open_[new_rows] = False
            rows, columns = np.append(rows, new_rows), np.append(columns, new_columns)
        least = min(own[rows].min(), others[columns].min()) if len(columns) else own[rows].min()
        first[rows], second[columns] = least, least
    return first, second
