"""Language of a text by its nearest centroid among several per language.

A text is a vector of hashed three-byte sequences, weighted by TF-IDF and
scaled to length one.  The labelled texts of each language are clustered, so
that a language may have several kinds of text, and a text gets the language
of the centroid with the largest cosine.  A text farther from that centroid
than nearly all of its own texts is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.llm import word_arrays as wa
from clickcredit.plans import storage

#: Labelled texts of each language that the centroids are fitted on.
SAMPLE = 400
#: Centroids per language.
CLUSTERS = 3
#: Length of a text's vector.
BUCKETS = 4096
#: Name for texts without a letter.
UNDETERMINED = "und"

#: Bytes in ASCII lower case, with a space for ASCII characters that aren't letters.
_LETTERS = np.array([b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalpha() else 0x20 for b in range(256)], dtype=np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """Centroids by row with their languages, the cosine below which each
    rejects a text, and the weight of each bucket."""

    languages: list[str]
    centroids: np.ndarray
    least: np.ndarray
    weights: np.ndarray


def _counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Counts of each text's three-byte sequences around letters.

    ASCII letters count in lower case, all other ASCII characters and the
    text's ends as spaces, so that only words tell languages apart.
    """
    texts = len(offsets) - 1
    owner = np.repeat(np.arange(texts), np.diff(offsets))
    centre = np.arange(len(data)) + 2 * owner + 1
    padded = np.full(len(data) + 2 * texts + 1, 0x20, dtype=np.uint32)
    padded[centre] = _LETTERS[data]
    letter = padded[centre] != 0x20
    centre, owner = centre[letter], owner[letter]
    code = padded[centre - 1] << 16 | padded[centre] << 8 | padded[centre + 1]
    bucket = (code * np.uint32(2654435761)) >> np.uint32(20)
    return np.bincount(owner * BUCKETS + bucket, minlength=texts * BUCKETS).reshape(texts, BUCKETS)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return _unit(np.log1p(counts, dtype=np.float32) * weights)


def fit_languages(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang", sample: int = SAMPLE) -> LanguageModel:
    """Learns centroids from labelled texts.

    Of each language about ``sample`` distinct texts are used, those with the
    smallest hashes, and at least one; rows without a language or text are not.
    Without any row left the model knows no language.
    """
    spark, root = labelled.sparkSession, storage.job_root(labelled.sparkSession, "language-id")
    rows = labelled.select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text")).where(
        "lang IS NOT NULL AND text IS NOT NULL"
    )
    rows = rows.withColumn("place", F.xxhash64("text"))
    # Hashes are spread evenly, so those below this limit are a sample of about the wanted size.  All copies of a
    # text share its hash, so distinct ones count, and the smallest is always in.
    share = F.least(F.lit(1.0), sample / F.count("*"))
    limit = F.greatest((share * 2.0**64 - 2.0**63).cast("long"), F.min("place"))
    limits = rows.select("lang", "place").distinct().groupBy("lang").agg(limit.alias("limit"))
    limits = storage.cut_lineage(spark, limits, root)
    chosen = rows.join(limits, "lang").where("place <= limit").dropDuplicates(["lang", "place"]).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in wa.text_slices(batch.column("text"), 256):
                held = [x.astype(np.uint32).tobytes() for x in _counts(data, offsets)]
                yield pa.RecordBatch.from_arrays([batch.column("lang").slice(at, len(held)), pa.array(held, pa.binary())], ["lang", "counts"])

    counted = storage.cut_lineage(spark, chosen.mapInArrow(count, "lang string, counts binary"), root)

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, texts = np.zeros(BUCKETS, dtype=np.int64), 0
        for batch in batches:
            for held in batch.column("counts"):
                total += np.frombuffer(held.as_buffer(), np.uint32) > 0
                texts += 1
        yield pa.RecordBatch.from_arrays([pa.array([texts]), pa.array([total.tobytes()], pa.binary())], ["texts", "held"])

    parts = counted.mapInArrow(presence, "texts long, held binary").collect()
    held = sum((np.frombuffer(r.held, np.int64) for r in parts), np.zeros(BUCKETS, dtype=np.int64))
    weights = (np.log((1 + sum(r.texts for r in parts)) / (1 + held)) + 1).astype(np.float32)

    def cluster(table: pa.Table) -> pa.Table:
        counts = np.stack([np.frombuffer(x.as_buffer(), np.uint32) for x in table.column("counts")])
        centroids, least = _clustered(_vectors(counts, weights))
        return pa.table({
            "lang": [table.column("lang")[0].as_py()] * len(centroids),
            "centroid": pa.array([c.tobytes() for c in centroids], pa.binary()),
            "least": least,
        })

    found = counted.groupBy("lang").applyInArrow(cluster, "lang string, centroid binary, least double").collect()
    found.sort(key=lambda r: (r.lang, r.centroid))
    centroids = np.array([np.frombuffer(r.centroid, np.float32) for r in found], dtype=np.float32).reshape(-1, BUCKETS)
    return LanguageModel([r.lang for r in found], centroids, np.array([r.least for r in found]), weights)


def _clustered(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from far-apart starts; centroids with the cosine that 1% of their texts stay below, halved."""
    vectors = vectors[np.lexsort(vectors[:, :8].T)]
    centroids = _unit(vectors.mean(axis=0, keepdims=True))
    while len(centroids) < min(CLUSTERS, len(vectors)):
        centroids = np.vstack([centroids, vectors[np.argmin((vectors @ centroids.T).max(axis=1))]])
    for _ in range(10):
        nearest = np.argmax(vectors @ centroids.T, axis=1)
        centroids = _unit(np.stack([vectors[nearest == k].mean(axis=0) if (nearest == k).any() else c for k, c in enumerate(centroids)]))
    cosines = vectors @ centroids.T
    nearest = np.argmax(cosines, axis=1)
    kept = np.unique(nearest)
    least = [0.5 * float(np.quantile(cosines[nearest == k, k], 0.01)) for k in kept]
    return centroids[kept].astype(np.float32), np.array(least)


def identify_language(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Adds ``lang_pred``, ``score`` (the cosine, 0 to 1) and ``rejected`` to each row.

    The whole text counts.  A null text or one without a letter is ``und``
    with score 0 and rejected, as is every text if the model knows no
    language.  Columns of ``docs`` with these names are replaced.
    """

    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            best, score = np.zeros(len(column), dtype=np.int64), np.zeros(len(column))
            for at, data, offsets in wa.text_slices(column, 256):
                cosines = _vectors(_counts(data, offsets), model.weights) @ model.centroids.T
                best[at : at + len(cosines)] = np.argmax(cosines, axis=1)
                score[at : at + len(cosines)] = np.clip(cosines.max(axis=1), 0, 1)
            yield pa.StructArray.from_arrays(
                [pa.array([model.languages[k] for k in best], pa.string()), pa.array(score), pa.array(score < model.least[best])],
                ["lang", "score", "rejected"],
            )

    names = ("lang_pred", "score", "rejected")
    out = docs.select(*(c for c in docs.columns if c not in names), F.col(text_column).rlike(r"\p{L}").alias("_lettered"))
    found = F.arrow_udf(predict, "lang string, score double, rejected boolean")(text_column) if model.languages else F.lit(None).cast(
        "struct<lang: string, score: double, rejected: boolean>"
    )
    out = out.withColumn("_found", found)
    good = F.coalesce("_lettered", F.lit(False)) & F.col("_found").isNotNull()
    return out.select(
        *(c for c in out.columns if c not in ("_lettered", "_found")),
        F.when(good, F.col("_found.lang")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(good, F.col("_found.score")).otherwise(0.0).alias("score"),
        F.when(good, F.col("_found.rejected")).otherwise(True).alias("rejected"),
    )
