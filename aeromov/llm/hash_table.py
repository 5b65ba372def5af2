"""Counts of hashes in a table of fixed size, added up over all texts.

Many hashes share a place of the table, so a place says at most how often a hash occurs
and never too little. The table's size doesn't depend on the number of texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aeromov.llm.textbatch import blocks, per_batch

PART_BITS = 16  # places of one part of the table, which one task adds up
HASHES_AT_ONCE = 1 << 20
MOST_AT_ONCE = 255


def table_of_counts(
    texts: DataFrame,
    bits: int,
    start: Callable[[], Callable[[pa.RecordBatch, np.ndarray, np.ndarray], np.ndarray]],
    pack: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """A table of ``2 ** bits`` places, one part after another, each as ``pack`` makes it of its counts.

    ``start`` runs once a task. Its function takes a few rows of ``texts`` with the bytes
    and row offsets of their ``text`` column, and gives the hashes to count.
    """

    def parts_of(hashes: list[np.ndarray]) -> pa.RecordBatch:
        places, counts = np.unique(np.concatenate(hashes) >> np.uint64(64 - bits), return_counts=True)
        parts, firsts = np.unique(places >> np.uint64(PART_BITS), return_index=True)
        low = (places & np.uint64(2**PART_BITS - 1)).astype("<u2").tobytes()
        often = np.minimum(counts, MOST_AT_ONCE).astype(np.uint8).tobytes()
        ends = np.append(firsts, len(places)).astype(np.int32)
        binary = lambda data, width: pa.Array.from_buffers(pa.binary(), len(parts), [None, pa.py_buffer(ends * np.int32(width)), pa.py_buffer(data)])
        return pa.RecordBatch.from_arrays([pa.array(parts.astype(np.int32)), binary(low, 2), binary(often, 1)], ["part", "places", "counts"])

    def start_batches():
        hashes_of = start()

        def of_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            waiting: list[np.ndarray] = []
            for first, data, offsets in blocks(batch.column("text")):
                waiting.append(hashes_of(batch.slice(first, len(offsets) - 1), data, offsets))
                if sum(map(len, waiting)) >= HASHES_AT_ONCE:
                    yield parts_of(waiting)
                    waiting = []
            if waiting:
                yield parts_of(waiting)

        return of_batch

    def add_up(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2**PART_BITS)
        for batch in batches:
            places = np.frombuffer(b"".join(batch.column("places").to_pylist()), "<u2")
            counts = np.frombuffer(b"".join(batch.column("counts").to_pylist()), np.uint8)
            total += np.bincount(places, counts, len(total))
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([pack(total).tobytes()])], ["part", "packed"])

    empty = pack(np.zeros(2**PART_BITS))
    table = np.tile(empty, 2 ** (bits - PART_BITS))
    parts = texts.mapInArrow(per_batch(start_batches), "part int, places binary, counts binary")
    for row in parts.groupBy("part").applyInArrow(add_up, "part int, packed binary").toLocalIterator():
        table[row["part"] * len(empty) : (row["part"] + 1) * len(empty)] = np.frombuffer(row["packed"], empty.dtype)
    return table
