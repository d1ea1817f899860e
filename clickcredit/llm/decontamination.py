"""Finds and removes benchmark passages in training text with a suffix automaton.

A generalised suffix automaton holds every run of words of all benchmark
items.  Reading a document word by word, it knows after each word the longest
run ending there that some item contains.  The automaton is as large as the
benchmark, not as the corpus, and each document is read once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.llm import word_arrays as wa
from clickcredit.plans import storage

#: Benchmark words in one automaton; a larger benchmark is matched in several passes.
BLOCK_WORDS = 1_000_000
#: Words in a row that count as leaked.
WINDOW = 10


class ItemAutomaton:
    """Suffix automaton of items given as (id, text), for runs of ``window`` words.

    An item with fewer words is matched as a whole; one without words never.
    """

    def __init__(self, items: list[tuple[str | None, str]], window: int = WINDOW):
        self.window = window
        found = [_words_of(text.encode()) for _, text in items]
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *(w.hashes for w in found)]))
        self.slots = np.zeros(1 << max(12, (16 * len(self.vocabulary)).bit_length()), dtype=bool)
        self.slots[(self.vocabulary & np.uint64(len(self.slots) - 1)).astype(np.int64)] = True
        self.steps: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        sequences = [np.searchsorted(self.vocabulary, w.hashes).tolist() for w in found]
        for sequence in sequences:
            last = 0
            for word in sequence:
                last = self._extended(last, word)
        self.items: list[set[str]] = [set() for _ in self.steps]
        self.wholes: list[list[tuple[int, set[str]]]] = [[] for _ in self.steps]
        self.least = min([window, *(len(s) for s in sequences if s)])
        for (name, _), sequence in zip(items, sequences):
            self._label(set() if name is None else {name}, sequence)

    def _extended(self, last: int, word: int) -> int:
        """State of the run at ``last`` with ``word`` added; the state is made where it is missing."""
        known = self.steps[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state({}, 0, self.length[last] + 1)
        while last != -1 and word not in self.steps[last]:
            self.steps[last][word] = new
            last = self.link[last]
        if last != -1:
            known = self.steps[last][word]
            fits = self.length[known] == self.length[last] + 1
            self.link[new] = known if fits else self._split(last, word, known)
        return new

    def _split(self, last: int, word: int, known: int) -> int:
        """Gives the shorter runs of state ``known`` a state of their own."""
        new = self._state(dict(self.steps[known]), self.link[known], self.length[last] + 1)
        self.link[known] = new
        while last != -1 and self.steps[last].get(word) == known:
            self.steps[last][word] = new
            last = self.link[last]
        return new

    def _state(self, steps: dict[int, int], link: int, length: int) -> int:
        self.steps.append(steps)
        self.link.append(link)
        self.length.append(length)
        return len(self.steps) - 1

    def _label(self, name: set[str], sequence: list[int]) -> None:
        state = 0
        for k, word in enumerate(sequence, 1):
            state = self.steps[state][word]
            if k >= self.window:
                self.items[self._ending(state, self.window)] |= name
        if 0 < len(sequence) < self.window:
            self.wholes[self._ending(state, len(sequence))].append((len(sequence), name))

    def _ending(self, state: int, size: int) -> int:
        """State of the last ``size`` words of a run at ``state``."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def leaks(self, data: np.ndarray, offsets: np.ndarray) -> tuple[wa.Words, dict[int, tuple[list[list[int]], set[str]]]]:
        """Words of each text, and by text the runs of leaked words (first, end) and the items they come from."""
        found = wa.words(data, offsets, wa.ALPHANUMERIC)
        known = self.slots[(found.hashes & np.uint64(len(self.slots) - 1)).astype(np.int64)]
        maybe = np.flatnonzero(known)
        ids = np.full(len(known), -1)
        place = np.searchsorted(self.vocabulary, found.hashes[maybe])
        place[place == len(self.vocabulary)] = 0
        exact = self.vocabulary[place] == found.hashes[maybe] if len(maybe) else np.zeros(0, bool)
        ids[maybe[exact]] = place[exact]
        texts = np.where(ids >= 0, wa.text_of_word(found), -1)
        cuts = np.flatnonzero(np.concatenate([[True], texts[1:] != texts[:-1], [True]])) if len(texts) else np.zeros(1, int)
        long_enough = (np.diff(cuts) >= self.least) & (texts[cuts[:-1]] >= 0)
        by_text: dict[int, tuple[list[list[int]], set[str]]] = {}
        for begin, end in zip(cuts[:-1][long_enough].tolist(), cuts[1:][long_enough].tolist()):
            for first, last, names in self._matches(ids[begin:end].tolist()):
                runs, held = by_text.setdefault(int(texts[begin]), ([], set()))
                held |= names
                first, last = first + begin, last + begin
                while runs and runs[-1][1] >= first:
                    first = min(first, runs.pop()[0])
                runs.append([first, last])
        return found, by_text

    def _matches(self, words: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """Leaked runs (first, end) by their end, with the items that hold a window ending there."""
        state = length = 0
        for at, word in enumerate(words, 1):
            while state and word not in self.steps[state]:
                state = self.link[state]
                length = self.length[state]
            state = self.steps[state].get(word, 0)
            length = length + 1 if state else 0
            if length >= self.window:
                yield at - length, at, self.items[self._ending(state, self.window)]
            if self.least < self.window:
                shorter = state
                while shorter > 0:
                    for size, name in self.wholes[shorter]:
                        if size <= length:
                            yield at - size, at, name
                    shorter = self.link[shorter]


def _words_of(text: bytes) -> wa.Words:
    return wa.words(np.frombuffer(text, dtype=np.uint8), np.array([0, len(text)]), wa.ALPHANUMERIC)


def _blocks(benchmark: DataFrame, text_column: str) -> int:
    return 1 + benchmark.agg(F.coalesce(F.sum(F.length(text_column)), F.lit(0))).first()[0] // (5 * BLOCK_WORDS)


def _automata(benchmark: DataFrame, item_column: str, text_column: str, window: int) -> Iterator[ItemAutomaton]:
    """One automaton for each block of the benchmark; at least one."""
    wa.limit_batches(benchmark.sparkSession)
    items = benchmark.select(F.col(item_column).cast("string").alias("id"), F.col(text_column).alias("text"))
    items = items.where("text IS NOT NULL")
    blocks = _blocks(items, "text")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        yield ItemAutomaton([(r.id, r.text) for r in rows], window)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """Adds to each document which of its words repeat ``window`` or more benchmark words in a row.

    Words are runs of ASCII letters and digits and non-ASCII characters, in
    ASCII lower case.  New columns (they replace any of the same name):
    ``n_words``; ``leaks``, the leaked runs as word numbers ``start`` and
    ``end`` (exclusive), in order and apart from each other; and ``items``, the
    distinct ids of the items they come from, as sorted strings.  An item of
    fewer words leaks as a whole.  Null and wordless texts and items neither
    leak nor match; an item without an id matches but isn't listed.
    """
    names = [c for c in docs.columns if c not in ("n_words", "leaks", "items")]
    spark, first = docs.sparkSession, True
    out = docs.select(*names, F.expr("0L AS n_words"), F.expr(f"CAST(array() AS {_RUNS}) AS leaks"), F.expr("CAST(array() AS array<string>) AS items"))
    for automaton in _automata(benchmark, item_column, item_text_column, window):
        if not first:
            out = storage.cut_lineage(spark, out, storage.job_root(spark, "decontamination"))
        out, first = out.mapInArrow(_finding(automaton, text_column), out.schema), False
    return out


_RUNS = "array<struct<start: bigint, end: bigint>>"


def _finding(automaton: ItemAutomaton, text_column: str):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.zeros(batch.num_rows, dtype=np.int64)
            leaks, items = batch.column("leaks").to_pylist(), batch.column("items").to_pylist()
            for at, data, offsets in wa.text_slices(batch.column(text_column)):
                found, by_text = automaton.leaks(data, offsets)
                counts[at : at + len(offsets) - 1] = np.diff(found.first)
                for text, (runs, names) in by_text.items():
                    own = [[a - int(found.first[text]), b - int(found.first[text])] for a, b in runs]
                    leaks[at + text] = _merged(own + [[r["start"], r["end"]] for r in leaks[at + text]])
                    items[at + text] = sorted(names.union(items[at + text]))
            new = {"n_words": pa.array(counts), "leaks": leaks, "items": items}
            yield pa.RecordBatch.from_arrays(
                [pa.array(new[f.name], f.type) if f.name in new else batch.column(f.name) for f in batch.schema],
                schema=batch.schema,
            )

    return scan


def _merged(runs: list[list[int]]) -> list[dict[str, int]]:
    out: list[dict[str, int]] = []
    for start, end in sorted(runs):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(end, out[-1]["end"])
        else:
            out.append({"start": start, "end": end})
    return out


def remove_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window: int = WINDOW,
    max_coverage: float = 0.5,
) -> DataFrame:
    """Documents without the passages that ``find_leaks`` finds.

    Leaked runs of words are cut out of the text, again until none is left.  A
    document of which they cover more than ``max_coverage`` of the words is
    dropped.  All columns stay as they are but the text of documents with
    leaks; clean documents, and those without text, don't change.
    """
    if _blocks(benchmark, item_text_column) == 1:
        automaton = next(_automata(benchmark, item_column, item_text_column, window))
        return docs.mapInArrow(_cutting(automaton, text_column, max_coverage), docs.schema)

    # The leaks of all blocks are found before any is cut; texts that were cut are searched again.
    spark, root = docs.sparkSession, storage.job_root(docs.sparkSession, "decontamination")
    row = F.struct(*(F.lit(True).alias(c) if c == text_column else F.col(c) for c in docs.columns))
    rest = docs.select(row.alias("row"), F.col(text_column).alias("text"), F.expr("CAST(NULL AS bigint) AS total"), F.expr("0L AS removed"))
    done = None
    while True:
        found = find_leaks(rest, benchmark, "text", item_column, item_text_column, window)
        found = storage.cut_lineage(spark, found, root)
        clean = found.where("size(leaks) = 0")
        done = clean if done is None else done.unionByName(clean)
        found = found.where("size(leaks) > 0")
        if found.isEmpty():
            return done.select(*(F.col("text").alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns))
        found = found.withColumns({
            "total": F.coalesce("total", "n_words"),
            "removed": F.expr("aggregate(leaks, removed, (n, x) -> n + x.end - x.start)"),
        })
        found = found.where(F.col("removed") <= max_coverage * F.col("total"))
        rest = found.mapInArrow(_without_found, found.schema)


def _without_found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        place, texts = batch.schema.get_field_index("text"), []
        for text, leaks in zip(batch.column("text").to_pylist(), batch.column("leaks").to_pylist()):
            data = text.encode()
            texts.append(_without(data, _words_of(data), [[r["start"], r["end"]] for r in leaks]).decode())
        yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))


def _cutting(automaton: ItemAutomaton, text_column: str, max_coverage: float):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(text_column)
            changed: dict[int, str | None] = {}
            for at, data, offsets in wa.text_slices(column):
                _, by_text = automaton.leaks(data, offsets)
                for text in by_text:
                    changed[at + text] = _cut(automaton, data[offsets[text] : offsets[text + 1]].tobytes(), max_coverage)
            if changed:
                mask = np.zeros(len(column), dtype=bool)
                mask[list(changed)] = True
                texts = pa.array([changed[row] for row in sorted(changed)], column.type)
                texts = pc.replace_with_mask(column, pa.array(mask), texts)
                batch = batch.set_column(batch.schema.get_field_index(text_column), batch.schema.field(text_column), texts)
                kept = np.ones(len(mask), dtype=bool)
                kept[[row for row, text in changed.items() if text is None]] = False
                batch = batch.filter(pa.array(kept))
            yield batch

    return scan


def _cut(automaton: ItemAutomaton, text: bytes, max_coverage: float) -> str | None:
    """``text`` without leaked runs; None where they cover too much of it."""
    total, removed = None, 0
    while True:
        found, by_text = automaton.leaks(np.frombuffer(text, dtype=np.uint8), np.array([0, len(text)]))
        total = len(found.hashes) if total is None else total
        if not by_text:
            return text.decode()
        runs = by_text[0][0]
        removed += sum(end - start for start, end in runs)
        if removed > max_coverage * total:
            return None
        text = _without(text, found, runs)


def _without(text: bytes, words: wa.Words, runs: list[list[int]]) -> bytes:
    """``text`` without the runs of words (first, end)."""
    parts, at = [], 0
    for start, end in runs:
        parts.append(text[at : words.starts[start]])
        at = words.ends[end - 1]
    return b"".join([*parts, text[at:]])
