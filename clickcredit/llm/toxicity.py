"""Toxicity of texts by a recurrent network over all their overlapping windows.

Each word enters the network as two kinds of evidence, learned from labelled
texts: how much more often toxic texts hold this word, and how much more often
they hold its sequences of five characters, which also speaks for words never
seen.  A text is as toxic as its worst window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.llm import gated_network as network
from clickcredit.llm import word_arrays as wa

#: Labelled texts of each class that the model is fitted on, and the longest text among them.
SAMPLE, LONGEST = 3000, 100_000
#: Words in a window, and from one window's start to the next.
WINDOW, STRIDE = 32, 16
HIDDEN = 8
#: Texts that an unseen word or sequence counts as if it had been seen in, half as often in each class as usual.
DOUBT = 4.0
_SLOTS = 1 << 20
_FIVE = np.uint64((1 << 40) - 1)


@dataclass(frozen=True)
class ToxicityModel:
    """Evidence by hashed word and character sequence, the network, and the scale of its values."""

    words: np.ndarray
    sequences: np.ndarray
    network: network.Parameters
    slope: float
    shift: float


@dataclass(frozen=True)
class _Encoded:
    """Texts as slots in the two tables of evidence; ``begins`` says where each word's sequences begin."""

    words: np.ndarray
    sequences: np.ndarray
    begins: np.ndarray
    first: np.ndarray


def _encoded(data: np.ndarray, offsets: np.ndarray) -> _Encoded:
    found = wa.words(data, offsets, wa.ALPHANUMERIC)
    five = wa.mix(wa.eight_bytes(data) & _FIVE)
    # A word of under five bytes has one sequence, itself with what follows masked off.
    counts = np.maximum(found.ends - found.starts - 4, 1)
    begins = np.concatenate([[0], np.cumsum(counts)])
    owner = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(begins[-1]) - begins[owner] + found.starts[owner]
    slots = five[at]
    short = np.flatnonzero(found.ends - found.starts < 5)
    slots[begins[short]] = found.hashes[short]
    return _Encoded(
        (found.hashes % np.uint64(_SLOTS)).astype(np.int32), (slots % np.uint64(_SLOTS)).astype(np.int32), begins, found.first
    )


def _vectors(texts: _Encoded, words: np.ndarray, sequences: np.ndarray) -> np.ndarray:
    """Evidence of each word, and the mean and largest evidence of its sequences."""
    if not len(texts.words):
        return np.zeros((0, 3), dtype=np.float32)
    own = sequences[texts.sequences]
    most = np.maximum.reduceat(own, texts.begins[:-1])
    mean = np.add.reduceat(own, texts.begins[:-1]) / np.diff(texts.begins)
    return np.stack([words[texts.words], mean, most], axis=1).astype(np.float32)


def _windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word numbers of each window by step, which of them are there, and each window's text."""
    counts = np.diff(first)
    number = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(counts)), number)
    start = (np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)) * STRIDE
    step = np.arange(WINDOW)[:, None] + start
    there = step < counts[text]
    return np.where(there, step + first[text], first[text]), there.astype(np.float32), text


def _evidence(slots: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Log odds by slot that a text which holds it is toxic, against those of any text."""
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    counts = np.zeros((2, _SLOTS))
    for held, label in zip(slots, labels):
        counts[int(label), np.unique(held)] += 1
    toxic, clean = (counts[1] + DOUBT * share) / share, (counts[0] + DOUBT * (1 - share)) / (1 - share)
    return np.log(toxic / clean).astype(np.float32)


def fit_toxicity(labelled: DataFrame, text_column: str = "text", label_column: str = "toxic", id_column: str = "doc_id", texts: DataFrame | None = None) -> ToxicityModel:
    """Fits the model on up to ``SAMPLE`` texts of each class, chosen by the hash of their ids.

    ``labelled`` has the label, 0 or 1.  It may have ids alone if ``texts`` has
    the texts by id; only the chosen ones are then looked up.  Null labels, and
    texts that are null or longer than ``LONGEST`` characters, aren't learned
    from.  Without both labels present every text scores the share of toxic ones.
    """
    place = F.xxhash64(id_column)
    chosen = [labelled.where(F.col(label_column) == k).orderBy(place, id_column).limit(SAMPLE) for k in (0, 1)]
    rows = chosen[0].unionByName(chosen[1])
    if texts is not None:
        rows = texts.select(id_column, text_column).join(F.broadcast(rows.select(id_column, label_column)), id_column)
    rows = rows.where(F.length(text_column) <= LONGEST).select(id_column, F.col(text_column).alias("t"), F.col(label_column).alias("y")).toArrow()
    rows = rows.sort_by([(id_column, "ascending"), ("t", "ascending")])
    labels = rows["y"].to_numpy().astype(np.float32)
    column = rows["t"].combine_chunks()
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    encoded = [_encoded(data, offsets) for _, data, offsets in wa.text_slices(column, 1)]
    if len(set(labels.tolist())) < 2:
        flat = network.new_network(3, HIDDEN)
        share = float(np.clip(labels.mean() if len(labels) else 0, 0.01, 0.99))
        return ToxicityModel(np.zeros(_SLOTS, np.float32), np.zeros(_SLOTS, np.float32), flat, 0.0, float(np.log(share / (1 - share))))

    # A text's own label must not be part of its evidence, so each half is read with the other half's.
    # Both halves hold texts of both labels.
    half, vectors = np.zeros(len(labels), dtype=np.int64), [np.zeros(0)] * len(labels)
    for label in (0, 1):
        half[labels == label] = np.arange((labels == label).sum()) % 2
    for side in (0, 1):
        other = np.flatnonzero(half != side)
        tables = [_evidence([getattr(encoded[k], part) for k in other], labels[other]) for part in ("words", "sequences")]
        for k in np.flatnonzero(half == side):
            vectors[k] = _vectors(encoded[k], *tables)
    x, mask, owners = [], [], []
    for k, (text, own) in enumerate(zip(encoded, vectors)):
        if not len(own):
            continue
        words, there, _ = _windows(text.first)
        telling = (own[words].max(axis=2) * there).max(axis=0)
        picked = np.unique([np.argmax(telling), (7 * k) % len(telling)] if labels[k] == 0 else [np.argmax(telling)])
        x.append(own[words[:, picked]])
        mask.append(there[:, picked])
        owners += [k] * len(picked)
    x, mask, owners = np.concatenate(x, axis=1), np.concatenate(mask, axis=1), np.array(owners)
    positive = labels[owners]
    weights = np.where(positive == 1, 0.5 / max(positive.mean(), 1e-6), 0.5 / max(1 - positive.mean(), 1e-6)).astype(np.float32)
    fitted = network.trained(network.new_network(3, HIDDEN), x, mask, positive, weights, passes=max(12, min(60, 60_000 // len(owners))))
    worst = np.array([_worst(fitted, own, text.first)[0] for text, own in zip(encoded, vectors)])
    slope, shift = _scale(worst, labels)
    tables = [_evidence([getattr(text, part) for text in encoded], labels) for part in ("words", "sequences")]
    return ToxicityModel(*tables, fitted, slope, shift)


#: Value of a text without words.
_NONE = -8.0


def _worst(parameters: network.Parameters, vectors: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Largest value among the windows of each text."""
    words, there, text = _windows(first)
    worst = np.full(len(first) - 1, _NONE)
    for at in range(0, len(text), 4096):
        part = slice(at, at + 4096)
        np.maximum.at(worst, text[part], network.values(parameters, vectors[words[:, part]], there[:, part]))
    return worst


def _scale(worst: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn values into probabilities, by Newton's method on the log loss."""
    inputs, solution = np.stack([worst, np.ones_like(worst)], axis=1), np.array([1.0, 0.0])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ solution, -30, 30)))
        slope = inputs.T @ (chance - labels) + 0.05 * solution * [1, 0]
        curve = inputs.T @ (inputs * (chance * (1 - chance))[:, None]) + np.diag([0.05, 1e-6])
        solution = solution - np.clip(np.linalg.solve(curve, slope), -1, 1)
    return max(float(solution[0]), 0.0), float(solution[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """Adds ``toxicity``, 0 to 1, to each row; a null or wordless text gets the lowest score.

    All windows of the whole text count.  An input column ``toxicity`` is replaced.
    """

    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            out = np.zeros(len(column))
            for at, data, offsets in wa.text_slices(column):
                texts = _encoded(data, offsets)
                value = model.slope * _worst(model.network, _vectors(texts, model.words, model.sequences), texts.first) + model.shift
                out[at : at + len(value)] = 1 / (1 + np.exp(-np.clip(value, -30, 30)))
            yield pa.array(out)

    names = [c for c in docs.columns if c != "toxicity"]
    return docs.select(*names, F.arrow_udf(score, "double")(text_column).alias("toxicity"))
