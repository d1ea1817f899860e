"""Ranked full-text search for many queries at once, with bounds on pairs of terms.

``index_texts`` turns texts into blocks of posting lists.  ``search_texts``
answers a set of queries over all blocks.  In every block it first intersects
the posting lists of term pairs that several queries share, and keeps each
pair's highest joint impact.  A text with both terms can't gain more from them
than that, which is less than both terms' own maxima together.  A query reads
its terms from the strongest to the weakest.  Once the bound on the remaining
terms falls below the k-th best score so far, texts not met yet are skipped,
and of the others those stay that can still reach that score.  Nothing is
skipped that could be in the result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.llm import word_arrays as wa
from clickcredit.plans import storage

#: A block of the index is closed once it holds so many words, or so many texts.
BLOCK_WORDS, BLOCK_TEXTS = 1 << 20, 1 << 16
#: Characters of queries that are answered in one pass over the index.
QUERY_CHARS = 5_000_000
#: A text without an id is ranked behind equal ones, under this number.
NO_ID = (1 << 63) - 1

INDEX_SCHEMA = (
    "ids array<bigint>, sizes array<bigint>, "
    "terms array<bigint>, ends array<int>, places array<int>, counts array<int>"
)


def index_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Posting lists of all texts, one row per block of texts.

    Terms are runs of ASCII letters and digits and non-ASCII characters, in
    ASCII lower case, kept as 64-bit hashes.  ``ids`` and ``sizes`` hold each
    text's integer id and number of terms; term ``i`` of ``terms`` has the
    postings up to ``ends[i]``, each a text's place in the block and the
    term's count there.  Texts without terms are left out.
    """
    wa.limit_batches(docs.sparkSession)
    ids = F.coalesce(F.col(id_column).cast("bigint"), F.lit(NO_ID))
    return docs.select(ids.alias("id"), F.col(text_column).alias("text")).mapInArrow(_indexed, INDEX_SCHEMA)


def stored_index(index: DataFrame, root: str) -> DataFrame:
    """An index written below ``root``, for searches to read.

    Each block is a row group of its own.  Parquet would put all blocks of a
    file into one, which a task then holds as a whole when it writes or reads.
    """
    return storage.cut_lineage(index.sparkSession, index, root, **{"parquet.block.row.count.limit": "1"})


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, sizes, hashes, places, texts, words = [], [], [], [], 0, 0
    for batch in batches:
        names = batch.column("id").to_numpy()
        for at, data, offsets in wa.text_slices(batch.column("text")):
            found = wa.words(data, offsets, wa.ALPHANUMERIC)
            size = np.diff(found.first)
            held = np.flatnonzero(size)
            ids.append(names[at + held])
            sizes.append(size[held])
            hashes.append(found.hashes)
            places.append(np.repeat(np.arange(texts, texts + len(held), dtype=np.int32), size[held]))
            texts, words = texts + len(held), words + len(found.hashes)
            if words >= BLOCK_WORDS or texts >= BLOCK_TEXTS:
                yield _block(ids, sizes, hashes, places)
                ids, sizes, hashes, places, texts, words = [], [], [], [], 0, 0
    if words:
        yield _block(ids, sizes, hashes, places)


def _block(ids: list, sizes: list, hashes: list, places: list) -> pa.RecordBatch:
    terms, place = np.concatenate(hashes), np.concatenate(places)
    order = np.argsort(terms, kind="stable")
    terms, place = terms[order], place[order]
    starts = np.flatnonzero(np.concatenate([[True], (terms[1:] != terms[:-1]) | (place[1:] != place[:-1])]))
    counts = np.diff(np.append(starts, len(terms)))
    terms, place = terms[starts], place[starts]
    ends = np.flatnonzero(np.concatenate([terms[1:] != terms[:-1], [True]])) + 1
    columns = [
        (np.concatenate(ids), pa.int64()),
        (np.concatenate(sizes), pa.int64()),
        (terms[ends - 1].view(np.int64), pa.int64()),
        (ends, pa.int32()),
        (place, pa.int32()),
        (counts, pa.int32()),
    ]
    arrays = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x, t)) for x, t in columns]
    return pa.RecordBatch.from_arrays(arrays, names=["ids", "sizes", "terms", "ends", "places", "counts"])


@dataclass(frozen=True)
class Queries:
    """A block of queries: their ids, all their terms in order, and each query's terms as places in that order."""

    ids: pa.Array
    terms: np.ndarray
    own: list[np.ndarray]


def _query_blocks(queries: DataFrame, id_column: str, text_column: str) -> Iterator[Queries]:
    """Queries in blocks of bounded size; the texts of a repeated id are one query."""
    rows = queries.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text IS NOT NULL").distinct()
    chars = rows.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = 1 + chars // QUERY_CHARS
    for block in range(blocks):
        table = rows.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        by_id: dict[object, list[np.ndarray]] = {}
        for name, text in zip(table.column("id").to_pylist(), table.column("text").to_pylist()):
            data = text.encode()
            found = wa.words(np.frombuffer(data, dtype=np.uint8), np.array([0, len(data)]), wa.ALPHANUMERIC)
            by_id.setdefault(name, []).append(found.hashes)
        terms = [np.unique(np.concatenate(hashes)) for hashes in by_id.values()]
        every = np.unique(np.concatenate([np.zeros(0, np.uint64), *terms]))
        yield Queries(pa.array(list(by_id), table.schema.field("id").type), every, [np.searchsorted(every, t) for t in terms])


def search_texts(
    index: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "item_id", text_column: str = "text"
) -> DataFrame:
    """The ``k`` best texts of an index for each query: ``<id_column>``, ``rank``, ``doc_id`` and ``score``.

    The score is an integer form of BM25.  With N texts of L terms in all, a
    term found in df of them weighs ``w = floor(1000 ln((2N + 2) / (2df + 1)))``;
    a text of n terms that holds it tf times gains
    ``w * (10^9 tf div (1000 tf + 8m))``, where ``m = 10 + 90nN div L``.  Equal
    scores go by ascending id.  Texts that share no term with a query aren't
    ranked, and a query without terms, or with a null text, has no rows.
    ``index`` is read twice for each block of queries, so pass a written one
    (see :func:`stored_index`).
    """
    schema = f"query {queries.schema[id_column].dataType.simpleString()}, doc_id bigint, score bigint"
    texts, words = index.agg(F.sum(F.size("ids").cast("bigint")), F.sum(F.expr("aggregate(sizes, 0L, (n, x) -> n + x)"))).first()
    best = None
    for block in _query_blocks(queries, id_column, text_column):
        weights = np.zeros(len(block.terms), dtype=np.int64)
        for row in index.select("terms", "ends").mapInArrow(_holding(block.terms), "term int, texts bigint").groupBy("term").agg(F.sum("texts").alias("texts")).collect():
            weights[row.term] = math.floor(1000 * math.log((2 * texts + 2) / (2 * row.texts + 1)))
        found = index.mapInArrow(_ranking(block, weights, texts or 0, words or 1, k), schema)
        best = found if best is None else best.unionByName(found)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("query").alias(id_column), "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def _arrays(batch: pa.RecordBatch, row: int, *names: str) -> list[np.ndarray]:
    return [batch.column(name)[row].values.to_numpy() for name in names]


def _held(terms: np.ndarray, block_terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``terms`` a block holds, and where."""
    block_terms = block_terms.view(np.uint64)
    at = np.minimum(np.searchsorted(block_terms, terms), len(block_terms) - 1)
    held = np.flatnonzero(block_terms[at] == terms)
    return held, at[held]


def _holding(terms: np.ndarray):
    """In how many texts of each partition a term stands."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = np.zeros(len(terms), dtype=np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                block_terms, ends = _arrays(batch, row, "terms", "ends")
                held, at = _held(terms, block_terms)
                texts[held] += np.diff(ends, prepend=0)[at]
        held = np.flatnonzero(texts)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(texts[held])], names=["term", "texts"])

    return count


def _ranking(queries: Queries, weights: np.ndarray, texts: int, words: int, k: int):
    """The best texts of each partition for every query."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries.own)
        for batch in batches:
            for row in range(batch.num_rows):
                block = _Postings(batch, row, queries, weights, texts, words, k)
                best = [block.better(own, *top) for own, top in zip(queries.own, best)]
        query = np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best])
        ids, scores = (np.concatenate([np.zeros(0, np.int64), *(top[i] for top in best)]) for i in (0, 1))
        yield pa.RecordBatch.from_arrays(
            [queries.ids.take(pa.array(query)), pa.array(ids), pa.array(scores)], names=["query", "doc_id", "score"]
        )

    return rank


class _Postings:
    """Impacts of the queries' terms in one block of the index, with joint impacts of shared pairs."""

    def __init__(self, batch: pa.RecordBatch, row: int, queries: Queries, weights: np.ndarray, texts: int, words: int, k: int):
        self.k = k
        self.ids, sizes, terms, ends, places, counts = _arrays(batch, row, "ids", "sizes", "terms", "ends", "places", "counts")
        damping = 8 * (10 + 90 * sizes * texts // words)
        held, at = _held(queries.terms, terms)
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.highest = np.zeros(len(queries.terms), dtype=np.int64)
        for term, end, start in zip(held.tolist(), ends[at].tolist(), np.append(0, ends)[at].tolist()):
            place, count = places[start:end], counts[start:end].astype(np.int64)
            impact = weights[term] * (1_000_000_000 * count // (1000 * count + damping[place]))
            self.lists[term] = place, impact
            self.highest[term] = impact.max()
        pairs = Counter(pair for own in queries.own for pair in self._neighbours(self._by_strength(own)))
        self.joint = {pair: self._intersection(*pair) for pair, shared in pairs.items() if shared > 1}

    def _by_strength(self, own: np.ndarray) -> list[int]:
        own = own[self.highest[own] > 0]
        return own[np.lexsort((own, -self.highest[own]))].tolist()

    @staticmethod
    def _neighbours(terms: list[int]) -> Iterator[tuple[int, int]]:
        return zip(terms, terms[1:])

    def _intersection(self, a: int, b: int) -> tuple[int, int]:
        """The highest and the k-th highest joint impact of two terms over the texts that hold both."""
        (places, impacts), (others, more) = sorted((self.lists[a], self.lists[b]), key=lambda x: len(x[0]))
        at = np.minimum(np.searchsorted(others, places), len(others) - 1)
        both = others[at] == places
        joint = impacts[both] + more[at[both]]
        if not len(joint):
            return 0, 0
        return int(joint.max()), int(np.partition(joint, -self.k)[-self.k]) if len(joint) >= self.k else 0

    def better(self, own: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best texts for a query among those found before and this block's."""
        terms = self._by_strength(own)
        bar = int(scores[-1]) if len(scores) == self.k else 0
        rest = [0] * (len(terms) + 2)
        for i in range(len(terms) - 1, -1, -1):
            rest[i] = int(self.highest[terms[i]]) + rest[i + 1]
            joint = self.joint.get((terms[i], terms[i + 1])) if i + 1 < len(terms) else None
            if joint:
                alone = int(max(self.highest[terms[i]], self.highest[terms[i + 1]]))
                rest[i] = min(rest[i], max(joint[0], alone) + rest[i + 2])
                bar = max(bar, joint[1])
        if not terms or rest[0] < bar:
            return ids, scores
        total, met = np.zeros(len(self.ids), dtype=np.int64), None
        for i, term in enumerate(terms):
            places, impacts = self.lists[term]
            if met is None and rest[i] < bar:
                met = np.flatnonzero(total)
            if met is None:
                total[places] += impacts
                if len(places) >= self.k:
                    bar = max(bar, int(np.partition(total[places], -self.k)[-self.k]))
                continue
            met = met[total[met] + rest[i] >= bar]
            if not len(met):
                return ids, scores
            at = np.minimum(np.searchsorted(places, met), len(places) - 1)
            held = places[at] == met
            total[met[held]] += impacts[at[held]]
        met = np.flatnonzero(total) if met is None else met
        met = met[total[met] >= max(bar, 1)]
        ids, scores = np.append(ids, self.ids[met]), np.append(scores, total[met])
        order = np.lexsort((ids, -scores))[: self.k]
        return ids[order], scores[order]
