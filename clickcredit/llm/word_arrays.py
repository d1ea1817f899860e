"""Words of many texts at once, as numpy arrays over an Arrow string column.

An Arrow batch keeps the UTF-8 bytes of all its texts in one buffer.  Words
are found and hashed over that buffer in a few array operations, with no
Python object per word, so a task's cost per text stays near that of reading
it.  Every function looks at whole texts; ``text_slices`` only groups whole
texts so that the working arrays stay small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

#: Bytes of text whose arrays are held at once; a longer single text is held alone.
SLICE_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

#: Words of a space-separated text: any byte but space and the controls tab to carriage return.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

#: Alphanumeric words: ASCII digits and letters and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_KEEP = np.array([(1 << (8 * k)) - 1 for k in range(8)] + [(1 << 64) - 1], dtype=np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD2 = np.uint64(0xBF58476D1CE4E5B9)
_HALF = np.uint64(32)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values; a bijection, so distinct values stay distinct."""
    x = (x ^ (x >> _HALF)) * _ODD
    x = (x ^ (x >> np.uint64(29))) * _ODD2
    return x ^ (x >> _HALF)


@dataclass(frozen=True)
class Words:
    """Words of consecutive texts: 64-bit hashes, byte spans in the texts'
    buffer, and for text ``i`` the words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_slices(column: pa.Array, most: int = 1 << 15) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cuts an Arrow string column into runs of at most ``most`` whole texts.

    Yields the index of the first text, the run's bytes and the texts' offsets
    in them (one more than there are texts).  A null text has no bytes.
    """
    column = column.cast(pa.large_binary())
    n = len(column)
    if n == 0:
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + n + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, side="right")) - 1)
        to = min(to, at + most)
        yield at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """At each byte and at the end, that byte and the next seven as one number, in ASCII lower case."""
    padded = np.zeros(len(data) + 8, dtype=np.uint8)
    np.take(_LOWER, data, out=padded[: len(data)])
    return np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))


def words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> Words:
    """Lower-cases ASCII letters and finds the maximal runs of ``letters`` in each text."""
    size = len(data)
    inside = np.zeros(size + 2, dtype=bool)
    inside[1:-1] = letters[data]
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edge = offsets[(offsets > 0) & (offsets < size)]
    begins[edge] = inside[edge + 1]
    ends[edge - 1] = inside[edge]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    eights = eight_bytes(data)
    lengths = ends - starts
    hashes = mix(eights[starts] & _KEEP[np.minimum(lengths, 8)])
    longer, done = np.flatnonzero(lengths > 8), 8
    while len(longer):
        part = eights[starts[longer] + done] & _KEEP[np.minimum(lengths[longer] - done, 8)]
        hashes[longer] = mix(hashes[longer] * _ODD + part + np.uint64(1))
        done += 8
        longer = longer[lengths[longer] > done]
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def text_of_word(found: Words) -> np.ndarray:
    """Index of the text that holds each word."""
    return np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))


def limit_batches(spark: SparkSession) -> None:
    """Has Spark hand texts to Python 1,000 at a time, unless the session sets another number.

    Spark's own 10,000 suit short rows; as many texts take a good part of an
    executor's memory, in the JVM and in Python.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, "1000")
