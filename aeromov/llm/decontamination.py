"""Finds and removes benchmark passages in training documents.

The benchmark items, as normalised words, form a generalised suffix automaton:
one state machine that knows every run of words of every item. A document's
words are streamed through it, which gives the longest run of benchmark words
ending at each word. Runs as long as the window (or as a whole shorter item)
are hits; hit spans can then be cut out of the text.

Tasks turn blocks of benchmark items of bounded size into automata and write them
to the shared folder. The documents then pass through the automata one after the
other. The driver hands on one automaton at a time, so neither it nor a worker's
automaton grows with the benchmark, and documents are never shuffled.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromov.llm.textbatch import WordReader, Words, blocks, letters_and_digits, lower_ascii, per_batch
from aeromov.session import new_run_dir

WINDOW = 10
BLOCK_WORDS = 200_000
WORD_BYTES = 6  # of an average word and the space after it


def benchmark_words() -> WordReader:
    """Words are runs of 0-9, a-z and characters outside ASCII, after lower-casing A-Z."""
    return WordReader(lower_ascii(), letters_and_digits())


class SuffixAutomaton:
    """All runs of words of some items; finds the items' windows in other texts."""

    def __init__(self, items: list[tuple[int | None, np.ndarray]], window: int):
        self.window = window
        items = [(name, words) for name, words in items if len(words)]
        self.vocabulary = np.unique(np.concatenate([words for _, words in items] or [np.zeros(0, np.uint64)]))
        self.size = len(self.vocabulary) + 1
        self.shortest = min([len(words) for _, words in items] + [window])
        self.steps: dict[int, int] = {}  # state * size + word: next state
        self.links, self.lengths, self.states = [-1], [0], [[]]
        sequences = [(name, np.searchsorted(self.vocabulary, words).tolist()) for name, words in items]
        for _, words in sequences:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self._name_items(sequences)

    def to_bytes(self) -> bytes:
        return pickle.dumps(vars(self))

    @classmethod
    def from_bytes(cls, data: bytes) -> SuffixAutomaton:
        automaton = cls.__new__(cls)
        vars(automaton).update(pickle.loads(data))
        return automaton

    def _add(self, length: int, link: int, copy: int | None = None) -> int:
        self.links.append(link)
        self.lengths.append(length)
        self.states.append([] if copy is None else list(self.states[copy]))
        return len(self.links) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """The state for the run that ends in ``word`` after ``state``, apart from longer runs in ``target``."""
        if self.lengths[state] + 1 == self.lengths[target]:
            return target
        clone = self._add(self.lengths[state] + 1, self.links[target], target)
        for next_word in self.states[clone]:
            self.steps[clone * self.size + next_word] = self.steps[target * self.size + next_word]
        self.links[target] = clone
        while state >= 0 and self.steps.get(state * self.size + word) == target:
            self.steps[state * self.size + word] = clone
            state = self.links[state]
        return clone

    def _extend(self, last: int, word: int) -> int:
        known = self.steps.get(last * self.size + word)
        if known is not None:
            return self._split(last, word, known)
        new, state = self._add(self.lengths[last] + 1, 0), last
        while state >= 0 and (known := self.steps.get(state * self.size + word)) is None:
            self.steps[state * self.size + word] = new
            self.states[state].append(word)
            state = self.links[state]
        if state >= 0:
            self.links[new] = self._split(state, word, known)
        return new

    def _name_items(self, sequences: list[tuple[int | None, list[int]]]) -> None:
        """Which items' windows end in each state: (window's words, item)."""
        found: dict[int, set[tuple[int, int | None]]] = {}
        for name, words in sequences:
            width, state, length = min(self.window, len(words)), 0, 0
            for word in words:
                state, length = self.steps[state * self.size + word], length + 1
                while self.lengths[self.links[state]] >= width:
                    state = self.links[state]
                if length >= width:
                    length = width
                    found.setdefault(state, set()).add((width, name))
        # a run ending in a state also ends in all states that it links to
        self.windows: dict[int, tuple[tuple[int, int | None], ...]] = {}
        for state in sorted(range(1, len(self.links)), key=self.lengths.__getitem__):
            if own := found.get(state, set()) | set(self.windows.get(self.links[state], ())):
                self.windows[state] = tuple(own)
        del self.states

    def scan(self, words: Words) -> dict[int, tuple[np.ndarray, set]]:
        """For each row with hits: whether each of its words is hit, and the items found."""
        if not len(self.vocabulary) or not len(words.hashes):
            return {}
        ids = np.searchsorted(self.vocabulary, words.hashes)
        known = self.vocabulary[np.minimum(ids, len(self.vocabulary) - 1)] == words.hashes
        # only runs of benchmark words as long as the shortest window can hold one
        opens, closes = known.copy(), known.copy()
        opens[1:] &= ~known[:-1]
        closes[:-1] &= ~known[1:]
        bounds = words.bounds[:-1][np.diff(words.bounds) > 0]
        opens[bounds] = known[bounds]
        closes[bounds[1:] - 1] = known[bounds[1:] - 1]
        firsts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        long = ends - firsts >= self.shortest
        found: dict[int, tuple[np.ndarray, set]] = {}
        rows = np.searchsorted(words.bounds, firsts[long], side="right") - 1
        steps, links, lengths, windows, size = self.steps, self.links, self.lengths, self.windows, self.size
        for row, first, end in zip(rows.tolist(), firsts[long].tolist(), ends[long].tolist()):
            state = length = 0
            for at, word in enumerate(ids[first:end].tolist(), first + 1):
                while (follows := steps.get(state * size + word)) is None:
                    state = links[state]
                    length = lengths[state]
                state, length = follows, length + 1
                if state in windows:
                    for width, name in windows[state]:
                        if width <= length:
                            if row not in found:
                                found[row] = np.zeros(words.bounds[row + 1] - words.bounds[row], bool), set()
                            hit, names = found[row]
                            hit[at - width - words.bounds[row] : at - words.bounds[row]] = True
                            names.add(name)
        return found


def write_automata(benchmark: DataFrame, window: int, block_words: int) -> DataFrame:
    """Automata of the benchmark's items, about ``block_words`` words each: ``number`` and ``automaton``, as bytes."""
    spark, folder = benchmark.sparkSession, new_run_dir(benchmark.sparkSession, "automata")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, items, size = benchmark_words(), [], 0
        automaton = lambda: pa.RecordBatch.from_pydict({"automaton": [SuffixAutomaton(items, window).to_bytes()]})
        for batch in batches:
            for name, text in zip(*(column.to_pylist() for column in batch.columns)):
                data = np.frombuffer((text or "").encode(), np.uint8)
                items.append((name, reader.read(data, np.array([0, len(data)])).hashes))
                size += len(items[-1][1])
                if size >= block_words:
                    yield automaton()
                    items, size = [], 0
        if size:
            yield automaton()

    items = benchmark.select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks_of_items = items.repartition(1 + size // (block_words * WORD_BYTES)).mapInArrow(build, "automaton binary")
    blocks_of_items.select(F.monotonically_increasing_id().alias("number"), "automaton").write.parquet(folder)
    return spark.read.schema("number bigint, automaton binary").parquet(folder)


def _edges(hit: np.ndarray) -> np.ndarray:
    """First and end of each run of true values."""
    return np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8))).reshape(-1, 2)


def find_benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """``documents`` with ``n_words``, ``hit_spans`` and ``items``.

    ``hit_spans`` lists (first word, end word) of the document's words that lie in
    any occurrence of a window: ``window`` consecutive words of an item, or all of
    a shorter one. ``items`` holds the ids of the items whose windows occur. Items
    with a null id mark words but aren't listed; null texts have no words. An empty
    benchmark hits nothing. Columns of ``documents`` with these names are replaced.
    """
    added = {"n_words": "bigint", "hit_spans": "array<array<int>>", "items": "array<bigint>"}
    documents = documents.select([c for c in documents.columns if c not in added])
    marked = documents.select(
        "*", *(F.lit(0 if kind == "bigint" else None).cast(kind).alias(name) for name, kind in added.items())
    )
    context, automata = documents.sparkSession.sparkContext, write_automata(benchmark, window, block_words)
    numbers = [row["number"] for row in automata.select("number").orderBy("number").collect()]
    for number in numbers or [None]:
        found = automata.where(F.col("number") == number).first() if numbers else None
        # its size is bounded by block_words
        given = context.broadcast(bytes(found["automaton"]) if found else SuffixAutomaton([], window).to_bytes())

        def start(given=given):
            automaton, reader = SuffixAutomaton.from_bytes(given.value), benchmark_words()

            def mark(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
                counts, spans, items = [], batch.column("hit_spans").to_pylist(), batch.column("items").to_pylist()
                for first, data, offsets in blocks(batch.column("text")):
                    words = reader.read(data, offsets)
                    counts.append(np.diff(words.bounds))
                    for row, (hit, names) in automaton.scan(words).items():
                        for a, b in spans[first + row] or ():
                            hit[a:b] = True
                        spans[first + row] = _edges(hit).tolist()
                        items[first + row] = sorted({*(items[first + row] or ()), *(names - {None})})
                values = (np.concatenate(counts), spans, items)
                arrays = [pa.array(v, batch.schema.field(n).type) for n, v in zip(added, values)]
                kept = [i for i, n in enumerate(batch.schema.names) if n not in added]
                names = [batch.schema.names[i] for i in kept]
                yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), *arrays], [*names, *added])

            return mark

        marked = marked.mapInArrow(per_batch(start), marked.schema)
    return marked.withColumns({n: F.coalesce(n, F.array().cast(added[n])) for n in ("hit_spans", "items")})


def remove_benchmark_passages(marked: DataFrame, span_limit: int = 0, coverage_limit: float = 1.0) -> DataFrame:
    """Cut hit spans of more than ``span_limit`` words out of ``text``.

    ``marked`` comes from ``find_benchmark_passages``. A document with more than
    ``coverage_limit`` of its words hit loses its whole text (it becomes empty).
    """

    def start():
        reader = benchmark_words()

        def cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            texts = batch.column("text").to_pylist()
            for row, spans in enumerate(batch.column("hit_spans").to_pylist()):
                if spans:
                    raw = texts[row].encode()
                    words = reader.read(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]))
                    if sum(b - a for a, b in spans) > coverage_limit * len(words.hashes):
                        texts[row] = ""
                        continue
                    for a, b in reversed(spans):
                        if b - a > span_limit:
                            raw = raw[: words.starts[a]] + raw[words.ends[b - 1] :]
                    texts[row] = raw.decode()
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

        return cut

    return marked.mapInArrow(per_batch(start), marked.schema)
