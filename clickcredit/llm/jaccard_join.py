"""Exact self-join of documents by the Jaccard similarity of their word shingles.

The distance one minus Jaccard is a metric, and the join works by pivots:

1. Two sets that are similar enough share an element among the first quarter
   of their elements, in any order common to all sets.  Rare elements come
   first in the order used, so that passages found in many documents bring
   few unrelated documents together.
2. The documents that share such an element form a region around a pivot, the
   one whose set has the smallest fingerprint.  A document on the border of
   several regions is replicated to each of them, so every similar pair meets.
3. Within a region the documents linked to the pivot are one component and
   need no comparison with each other.  For the others a new pivot is taken,
   and so on.  The triangle inequality over the distances to earlier pivots
   and a parity sketch, both exact bounds, rule out most distances.
4. A region too large for one task is dealt out over several, each with the
   pivot.  The documents that remain apart from the pivot are then compared
   with the rest of the region, block by block.

Every pair of different sets is thus compared, or known to be in one
component, or ruled out by a bound.  Equal sets are one node throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.llm import word_arrays as wa
from clickcredit.llm.components import connected_components
from clickcredit.plans import storage

#: Words in a shingle.
SHINGLE = 5
#: A shingle is common when so many documents hold it.
COMMON = 24
#: Bytes of text whose shingles share a bucket, which one task holds.
BUCKET_TEXT = 1 << 27
#: Largest number of common shingles that is sent to every task; beyond it only the more common ones are.
MAX_COMMON = 1 << 22
#: Shingles of this level or above (held by some 12,000 documents) are grouped by a join that Spark can split.
SPLIT_LEVEL = 4
#: A region is dealt out over several tasks' groups beyond so many documents or set elements.
REGION_DOCS, REGION_ELEMENTS = 256, 1 << 22
#: Slots of the bit table that says which documents' sets are needed.
SLOTS = 1 << 26

_STEP = np.uint64(0x9E3779B97F4A7C15)
_LEVEL_AT, _DOC_AT = np.uint64(45), np.uint64(48)
_HASH, _ELEMENT = np.uint64((1 << 45) - 1), np.uint64((1 << 48) - 1)


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Components of documents whose shingle sets have a Jaccard similarity of 0.75 or more.

    ASCII letters are compared in lower case; words are runs of anything but
    white space (space and the controls tab to carriage return).  A text of
    fewer than five words has its whole sequence as one shingle.

    Returns one row per input row: the id, ``n_shingles`` (size of the set) and
    ``component_id``, the smallest id that the document reaches by links.  A
    null or wordless text has an empty set and is linked with nothing.  Rows
    with a null id are left out of the join and come back with null columns;
    rows that repeat an id count as texts of one document.  Other columns of
    ``docs`` are not read.
    """
    spark = docs.sparkSession
    wa.limit_batches(spark)
    root = storage.job_root(spark, "jaccard-join")
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text").cast("long")), F.lit(0))).first()[0]
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_TEXT)
    levels = _common_shingles(docs, 4 * buckets)
    signatures = storage.cut_lineage(spark, docs.mapInArrow(_signing(levels), _SIGNATURES), root)
    nodes = signatures.where("n > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("sketch").alias("sketch")
    )
    nodes = storage.cut_lineage(spark, nodes, root)

    regions = _regions(docs, levels, nodes, 4 * buckets)
    close = regions.repartition("region", "part").sortWithinPartitions("region", "part", "n", "node")
    close = close.mapInArrow(_by_region(_possible), _MEMBERS).join(nodes.select("node", "doc_id"), "node")
    close = storage.cut_lineage(spark, close, root)
    found = storage.cut_lineage(spark, _joined(_with_sets(docs, close, levels)), root)
    links = found.select("node", "other")
    split = close.where("parts > 1")
    apart = found.where("apart").join(split.select("region").distinct(), "region", "left_semi")
    if not apart.isEmpty():
        again = _joined(_with_sets(docs, _apart_against_all(split, apart), levels))
        links = links.unionByName(again.select("node", "other"))
    links = links.where("node <> other")

    ids = nodes.select("node", "doc_id")
    links = links.join(ids.withColumnRenamed("doc_id", "a"), "node").join(
        ids.select(F.col("node").alias("other"), F.col("doc_id").alias("b")), "other"
    )
    # An id that comes with several different texts holds their nodes together.
    repeated = signatures.where("n > 0").join(ids.withColumnRenamed("doc_id", "b"), "node")
    links = links.select("a", "b").unionByName(repeated.select(F.col("doc_id").alias("a"), "b"))
    components = connected_components(links)
    return signatures.join(components, signatures.doc_id == components.id, "left").select(
        signatures.doc_id.alias(id_column),
        F.col("n").alias("n_shingles"),
        F.coalesce("component", "doc_id").alias("component_id"),
    )


def _elements(data: np.ndarray, offsets: np.ndarray, levels: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text in order, and where each text's begin.

    An element is 3 bits of commonness over 45 bits of hash, so plain integer
    order puts rare shingles first.
    """
    found = wa.words(data, offsets, wa.SPACED)
    counts = np.diff(found.first)
    hashes, texts = found.hashes, wa.text_of_word(found)
    if len(hashes) >= SHINGLE:
        last = len(hashes) - SHINGLE + 1
        shingles = hashes[:last].copy()
        for k in range(1, SHINGLE):
            shingles = shingles * _STEP + hashes[k : last + k]
        whole = texts[:last] == texts[SHINGLE - 1 :]
        shingles, owners = shingles[whole], texts[:last][whole]
    else:
        shingles, owners = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    if len(short):
        sequence = np.full(len(short), 7, dtype=np.uint64) * counts[short].astype(np.uint64)
        for k in range(SHINGLE - 1):
            has = counts[short] > k
            sequence[has] = wa.mix(sequence[has] * _STEP + hashes[found.first[short[has]] + k])
        shingles, owners = np.concatenate([shingles, sequence]), np.concatenate([owners, short])
    shingles = wa.mix(shingles) & _HASH
    if levels is not None:
        shingles |= levels[(shingles & np.uint64(len(levels) - 1)).astype(np.int64)].astype(np.uint64) << _LEVEL_AT
    keys = np.sort(shingles | (owners.astype(np.uint64) << _DOC_AT))
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    first = np.searchsorted(keys, np.arange(len(offsets), dtype=np.uint64) << _DOC_AT)
    return keys & _ELEMENT, first


def _common_shingles(docs: DataFrame, buckets: int) -> np.ndarray:
    """Table of commonness levels by the low bits of a shingle's hash.

    All documents are counted.  The table only sets the order of elements, so
    two shingles with the same low bits cost time and not links.
    """
    spark = docs.sparkSession

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in wa.text_slices(batch.column("text")):
                elements, _ = _elements(data, offsets, None)
                elements = np.sort(elements)
                cuts = np.searchsorted(elements, (np.arange(buckets + 1) * (1 << 45) // buckets).astype(np.uint64))
                # The table is looked up by low bits, so these are all that is counted.
                low = elements.astype(np.uint32)
                rows = [(b, low[i:j].tobytes()) for b, (i, j) in enumerate(zip(cuts, cuts[1:])) if j > i]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())],
                    ["bucket", "elements"],
                )

    def count(table: pa.Table) -> pa.Table:
        held = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in table.column("elements")])
        values, counts = np.unique(held, return_counts=True)
        common = counts >= COMMON
        level = np.minimum(7, 1 + np.log2(counts[common] / COMMON) // 3)
        return pa.table({"hash": values[common].astype(np.int64), "level": level.astype(np.int32)})

    common = docs.select("text").mapInArrow(shingles, "bucket int, elements binary").groupBy("bucket")
    common = storage.cut_lineage(
        spark, common.applyInArrow(count, "hash long, level int"), storage.job_root(spark, "jaccard-join")
    )
    sizes = {r["level"]: r["count"] for r in common.groupBy("level").count().collect()}
    least = next(k for k in range(1, 9) if sum(n for level, n in sizes.items() if level >= k) <= MAX_COMMON)
    found = common.where(F.col("level") >= least).toArrow()
    table = np.zeros(1 << max(16, int(16 * found.num_rows).bit_length()), dtype=np.uint8)
    np.maximum.at(table, found["hash"].to_numpy() & (len(table) - 1), found["level"].to_numpy().astype(np.uint8))
    return table


def _signed(elements: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Size and fingerprint of each set; equal sets are one node of the join."""
    n = np.diff(first)
    total = np.concatenate([[np.uint64(0)], np.cumsum(wa.mix(elements + _STEP), dtype=np.uint64)])
    return n, wa.mix(total[first[1:]] - total[first[:-1]] + n.astype(np.uint64)).view(np.int64)


_SIGNATURES = "doc_id long, n long, node long, sketch binary"


def _signing(levels: np.ndarray):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in wa.text_slices(batch.column("text")):
                elements, first = _elements(data, offsets, levels)
                n, node = _signed(elements, first)
                columns = [batch.column("doc_id").slice(at, len(offsets) - 1), n, node, _sketches(elements, n)]
                yield _batch(_SIGNATURES, columns)

    return scan


def _batch(schema: str, columns: list) -> pa.RecordBatch:
    """Columns as a batch in the shape of a Spark schema of longs, booleans and binaries."""
    kinds = {"long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}
    names, types = zip(*(field.split() for field in schema.split(", ")))
    arrays = [x if isinstance(x, pa.Array) else pa.array(x, kinds[t]) for x, t in zip(columns, types)]
    return pa.RecordBatch.from_arrays(arrays, list(names))


_LEADING = "bucket long, elements binary, nodes binary"


def _leading(levels: np.ndarray, buckets: int):
    """The leading elements of all sets with their nodes, packed in a row for
    each bucket of elements; in bucket -1 the very common ones."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in wa.text_slices(batch.column("text")):
                elements, first = _elements(data, offsets, levels)
                n, node = _signed(elements, first)
                owner = np.repeat(np.arange(len(n)), n)
                leading = np.arange(len(elements)) - first[owner] <= (n - (3 * n + 3) // 4)[owner]
                elements, nodes = elements[leading], node[owner[leading]]
                spread = wa.mix(elements)
                bucket = (spread % np.uint64(buckets)).astype(np.int64)
                bucket[elements >> _LEVEL_AT >= np.uint64(SPLIT_LEVEL)] = -1
                order = np.argsort(bucket, kind="stable")
                # Within a bucket 32 bits tell elements apart well enough; a clash only adds a member to a region.
                elements, nodes, bucket = (spread >> np.uint64(32)).astype(np.uint32)[order], nodes[order], bucket[order]
                cuts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]])) if len(bucket) else [0]
                packed = [[x[i:j].tobytes() for i, j in zip(cuts[:-1], cuts[1:])] for x in (elements, nodes)]
                yield _batch(_LEADING, [bucket[cuts[:-1]], *packed])

    return scan


def _bits(n: np.ndarray) -> np.ndarray:
    """Bits of the sketch of a set of ``n``: a power of two, at least ``n``."""
    return np.maximum(64, 2 ** np.ceil(np.log2(np.maximum(n, 1))).astype(np.int64))


def _sketches(elements: np.ndarray, n: np.ndarray) -> list[bytes]:
    """For each set, whether an odd number of elements fall on each bit.

    Two sets differ in at least as many elements as their sketches in bits.
    """
    size, owner = _bits(n), np.repeat(np.arange(len(n)), n)
    at = np.concatenate([[0], np.cumsum(size)])
    place = at[owner] + (wa.mix(elements) & (size[owner] - 1).astype(np.uint64)).astype(np.int64)
    odd = np.packbits(np.bincount(place, minlength=at[-1]).astype(np.uint8) & 1, bitorder="little")
    return [odd[i // 8 : j // 8].tobytes() for i, j in zip(at[:-1], at[1:])]


_PAIR = "pivot long, node long"


def _regions(docs: DataFrame, levels: np.ndarray, nodes: DataFrame, buckets: int) -> DataFrame:
    """Members of each region, with the part of the region that each is dealt to."""

    def pivots(table: pa.Table) -> pa.Table:
        element = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in table.column("elements")])
        node = np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in table.column("nodes")])
        order = np.argsort(element)
        element, node = element[order], node[order]
        begins = np.flatnonzero(np.concatenate([[True], element[1:] != element[:-1]]))
        pivot = np.repeat(np.minimum.reduceat(node, begins), np.diff(np.append(begins, len(node))))
        other = node != pivot
        pairs = np.unique(np.stack([pivot[other], node[other]], axis=1), axis=0)
        return pa.table({"pivot": pairs[:, 0], "node": pairs[:, 1]})

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for elements, held in zip(batch.column("elements"), batch.column("nodes")):
                element = np.frombuffer(elements.as_buffer(), np.uint32).astype(np.int64)
                yield _batch("element long, node long", [element, np.frombuffer(held.as_buffer(), np.int64)])

    spark, root = docs.sparkSession, storage.job_root(docs.sparkSession, "jaccard-join")
    packed = docs.mapInArrow(_leading(levels, buckets), _LEADING)
    pairs = packed.where("bucket >= 0").groupBy("bucket").applyInArrow(pivots, _PAIR)
    common = packed.where("bucket < 0").mapInArrow(unpacked, "element long, node long").distinct()
    common = storage.cut_lineage(spark, common, root)
    least = storage.cut_lineage(spark, common.groupBy("element").agg(F.min("node").alias("pivot")), root)
    common = common.join(least, "element").where("node <> pivot").select("pivot", "node")
    pairs = storage.cut_lineage(spark, pairs.unionByName(common).distinct(), root)

    facts = nodes.select("node", "n", "sketch")
    members = storage.cut_lineage(spark, pairs.join(facts.drop("sketch"), "node"), root)
    parts = members.groupBy("pivot").agg(
        F.ceil(F.greatest(F.count("*") / REGION_DOCS, F.sum("n") / REGION_ELEMENTS)).alias("parts")
    )
    parts = storage.cut_lineage(spark, parts, root)
    dealt = members.drop("n").join(parts, "pivot").select(
        F.col("pivot").alias("region"), F.pmod(F.xxhash64("node"), "parts").alias("part"), "parts", "node"
    )
    centres = parts.select(
        F.col("pivot").alias("region"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
        "parts",
        F.col("pivot").alias("node"),
    )
    dealt = dealt.unionByName(centres).join(facts, "node")
    return dealt.select("region", "part", "parts", "node", "n", "sketch")


_MEMBERS = "region long, part long, parts long, node long"


def _by_region(judge):
    """Applies ``judge`` to the rows of each region and part, which come in sorted order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(k).to_numpy() for k in ("region", "part")])
            cuts = np.concatenate([[0], np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1, [batch.num_rows]])
            if held and tuple(keys[:, 0]) != tuple(held[-1].column(k)[0].as_py() for k in ("region", "part")):
                yield from judge(pa.Table.from_batches(held))
                held = []
            for i, j in zip(cuts[:-1], cuts[1:]):
                held.append(batch.slice(i, j - i))
                if j < batch.num_rows:
                    yield from judge(pa.Table.from_batches(held))
                    held = []
        if held:
            yield from judge(pa.Table.from_batches(held))

    return run


def _most_apart(n: np.ndarray, m: int) -> np.ndarray:
    """Elements in which sets of ``n`` and ``m`` may differ at a similarity of 0.75."""
    return (n + m) // 7


def _possible(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Members that some other member may be similar to, judged by size and sketch.

    All members of a region in several parts, as their like may be in another part.
    """
    if table.column("parts")[0].as_py() > 1:
        yield from table.select(["region", "part", "parts", "node"]).combine_chunks().to_batches()
        return
    n = table.column("n").to_numpy()
    size = _bits(n)
    held = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("sketch")]
    kept = np.zeros(len(n), dtype=bool)
    for bits in np.unique(size):
        own = np.flatnonzero(size == bits)
        near = np.flatnonzero((size == bits) | (size == 2 * bits))
        folded = np.stack([held[i] if size[i] == bits else held[i][: bits // 64] ^ held[i][bits // 64 :] for i in near])
        for k, i in enumerate(own):
            later = near > i
            rest = folded[later]
            apart = np.bitwise_count(rest ^ folded[np.searchsorted(near, i)]).sum(axis=1, dtype=np.int64)
            close = near[later][apart <= _most_apart(n[near[later]], n[i])]
            if len(close):
                kept[close] = kept[i] = True
    if kept.any():
        yield from table.select(["region", "part", "parts", "node"]).filter(pa.array(kept)).combine_chunks().to_batches()


def _with_sets(docs: DataFrame, members: DataFrame, levels: np.ndarray) -> DataFrame:
    """Members with their sets, made anew from their documents' texts.

    A bit table of fixed size tells the scan which documents to look at; the
    few others that it lets through fall out in the join.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)) + 1
    bitmap = members.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
    bitmap = bitmap.agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    table = {r["bucket"]: r["bits"] for r in bitmap.collect()}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for batch in batches:
            bucket, bit = np.divmod(batch.column("slot").to_numpy() - 1, 32768)
            asked = [b in table and table[b][i >> 3] >> (i & 7) & 1 == 1 for b, i in zip((bucket + 1).tolist(), bit.tolist())]
            batch = batch.filter(pa.array(asked, pa.bool_()))
            for at, data, offsets in wa.text_slices(batch.column("text")):
                elements, first = _elements(data, offsets, levels)
                _, node = _signed(elements, first)
                packed = elements.view(np.uint8).reshape(-1, 8)[:, :6]
                ids = batch.column("doc_id").slice(at, len(offsets) - 1).to_pylist()
                new = [k for k, key in enumerate(zip(ids, node.tolist())) if key not in sent and not sent.add(key)]
                held = [packed[first[k] : first[k + 1]].tobytes() for k in new]
                yield _batch("doc_id long, node long, elements binary", [[ids[k] for k in new], node[new], held])

    sets = docs.select("doc_id", "text", slot.alias("slot"))
    sets = sets.mapInArrow(scan, "doc_id long, node long, elements binary")
    return members.join(sets, ["node", "doc_id"]).select("region", "part", "node", "elements")


def _unpacked(elements: pa.Scalar) -> np.ndarray:
    packed = np.frombuffer(elements.as_buffer(), np.uint8).reshape(-1, 6)
    return np.pad(packed, ((0, 0), (0, 2))).view(np.uint64).ravel()


_LINKS = "region long, part long, node long, other long, apart boolean"


def _joined(members: DataFrame) -> DataFrame:
    """Each member with the first member of its component in its region and part."""
    rows = members.repartition("region", "part").sortWithinPartitions("region", "part", "node")
    return rows.mapInArrow(_by_region(_components), _LINKS)


def _components(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Exact components of one group, pivot by pivot.

    The members come in order of node, and no member has a smaller node than
    the region's pivot.
    """
    node = table.column("node").to_numpy()
    sets = [_unpacked(x) for x in table.column("elements")]
    n = np.array([len(x) for x in sets])
    parent = np.arange(len(n))
    distances: list[np.ndarray] = []
    for i in range(len(n) - 1):
        rest = np.arange(i + 1, len(n))
        rest = rest[(parent[rest] != parent[i]) & (4 * np.minimum(n[rest], n[i]) >= 3 * np.maximum(n[rest], n[i]))]
        for known in distances:
            # A distance that was not taken is not a number, and rules nothing out.
            rest = rest[~(np.abs(known[rest] - known[i]) > 0.25 + 1e-9)]
        if not len(rest):
            continue
        both = np.concatenate([sets[k] for k in rest])
        place = np.minimum(np.searchsorted(sets[i], both), n[i] - 1)
        shared = np.add.reduceat((sets[i][place] == both).astype(np.int64), np.concatenate([[0], np.cumsum(n[rest])[:-1]]))
        union = n[rest] + n[i] - shared
        if len(distances) < 16:
            known = np.full(len(n), np.nan)
            known[rest], known[i] = 1 - shared / union, 0
            distances.append(known)
        for k in rest[100 * shared >= 75 * union]:
            low, high = sorted((parent[k], parent[i]))
            parent[parent == high] = low
    region, part = table.column("region").to_numpy(), table.column("part").to_numpy()
    yield _batch(_LINKS, [region, part, node, node[parent], node[parent] != region])


def _apart_against_all(members: DataFrame, apart: DataFrame) -> DataFrame:
    """Groups that compare what stayed apart from its region's pivot with the other parts.

    One group holds one part of the region and one block of the members of
    other parts that stayed apart, so no group outgrows two parts.
    """
    apart = apart.select("region", F.col("part").alias("own"), "node")
    shape = apart.groupBy("region").agg(F.ceil(F.count("*") / REGION_DOCS).alias("blocks"))
    shape = storage.cut_lineage(members.sparkSession, shape, storage.job_root(members.sparkSession, "jaccard-join"))
    block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    groups = members.join(shape, "region").withColumn("block", block)
    moved = members.withColumnRenamed("part", "own").join(apart, ["region", "own", "node"]).join(shape, "region")
    moved = moved.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    moved = moved.where("part <> own").drop("own").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    groups = groups.unionByName(moved).withColumn("part", F.expr("part * blocks + block"))
    return storage.cut_lineage(members.sparkSession, groups, storage.job_root(members.sparkSession, "jaccard-join"))
