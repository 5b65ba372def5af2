"""Words and word n-grams of Arrow text columns as arrays of 64-bit hashes.

A text column is read in place as UTF-8 bytes, a bounded block of rows at a
time, so no Python object is made per word. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 20
WHITE_SPACE = b"\t\n\x0b\x0c\r "

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def lower_ascii() -> np.ndarray:
    """Byte table that lower-cases A-Z."""
    return np.frombuffer(bytes(range(256)).lower(), np.uint8)


def same_bytes() -> np.ndarray:
    """Byte table that changes nothing."""
    return np.arange(256, dtype=np.uint8)


def not_white_space() -> np.ndarray:
    """Bytes of words that white space (tab to carriage return, and space) separates."""
    keep = np.ones(256, bool)
    keep[list(WHITE_SPACE)] = False
    return keep


def letters_and_digits() -> np.ndarray:
    """Bytes of words made of 0-9, a-z and everything outside ASCII."""
    keep = np.zeros(256, bool)
    keep[48:58] = keep[97:123] = keep[128:] = True
    return keep


def mixed(values: np.ndarray) -> np.ndarray:
    """A well-spread bijection of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _STEP
    return values ^ (values >> np.uint64(32))


def spans(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the rows' offsets into them (one more than rows)."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), ends.astype(np.int64)


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) of consecutive whole rows, about ``block_bytes`` at a time."""
    data, ends = spans(column)
    first, rows = 0, len(ends) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + block_bytes, side="right")) - 1)
        yield first, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


@dataclass
class Words:
    """The words of a block of texts, in order."""

    hashes: np.ndarray  # of each word
    starts: np.ndarray  # byte offset of each word in the block
    ends: np.ndarray
    bounds: np.ndarray  # words of row r are bounds[r] : bounds[r + 1]

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


class WordReader:
    """Finds and hashes words: ``table`` maps bytes first, ``keep`` says which then belong to words."""

    def __init__(self, table: np.ndarray, keep: np.ndarray):
        self.keep = keep[table]
        values = mixed(table.astype(np.uint64) + np.uint64(1))
        self.values = np.where(self.keep, values, np.uint64(0))
        self._powers = self._inverses = np.ones(0, np.uint64)

    def _grow(self, size: int) -> None:
        if size > len(self._powers):
            size = max(size, 1 << 16)
            inverse = np.uint64(pow(int(_STEP), -1, 1 << 64))
            for name, base in (("_powers", _STEP), ("_inverses", inverse)):
                factors = np.full(size, base)
                factors[0] = 1
                setattr(self, name, np.multiply.accumulate(factors))

    def read(self, data: np.ndarray, offsets: np.ndarray) -> Words:
        kept = self.keep[data]
        # a word begins where its byte is kept and the one before isn't, or a row begins
        begins = kept.copy()
        begins[1:] &= ~kept[:-1]
        firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
        begins[firsts] = kept[firsts]
        starts = np.flatnonzero(begins)
        if not len(starts):
            none = np.zeros(0, np.int64)
            return Words(none.view(np.uint64), none, none, np.zeros(len(offsets), np.int64))
        finishes = kept.copy()
        finishes[:-1] &= ~kept[1:]
        lasts = offsets[1:][offsets[:-1] < offsets[1:]] - 1
        finishes[lasts] = kept[lasts]
        self._grow(len(data))
        sums = np.add.reduceat(self.values[data] * self._powers[: len(data)], starts)
        return Words(mixed(sums * self._inverses[starts]), starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, offsets))


def grams(words: Words, size: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a row, and the index of each run's first word.

    With ``short``, a row of fewer words (but not none) gives all its words as one run.
    """
    hashes, bounds, counts = words.hashes, words.bounds, np.diff(words.bounds)
    total = np.zeros(len(hashes), np.uint64)
    for k in range(min(size, len(hashes))):
        total[: len(hashes) - k] = total[: len(hashes) - k] * _STEP + hashes[k:]
    left = np.repeat(bounds[1:], counts) - np.arange(len(hashes))
    at = np.flatnonzero(left >= size)
    found = mixed(total[at])
    if short and (few := np.flatnonzero((counts > 0) & (counts < size))).size:
        firsts = bounds[few]
        whole = np.zeros(len(few), np.uint64)
        for k in range(size - 1):
            more = counts[few] > k
            whole[more] = whole[more] * _STEP + hashes[firsts[more] + k]
        at, found = np.concatenate([at, firsts]), np.concatenate([found, mixed(whole + counts[few].astype(np.uint64))])
        order = np.argsort(at, kind="stable")
        at, found = at[order], found[order]
    return found, at


def schema_with(documents: DataFrame, added: str) -> StructType:
    """The schema of ``documents`` with further columns, given as ``name type, name type``."""
    return StructType([*documents.schema.fields, *StructType.fromDDL(added).fields])


def per_batch(make: Callable[[], Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]]):
    """A function for ``mapInArrow``: ``make`` runs once a task and gives the function for each batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_batch = make()
        for batch in batches:
            if batch.num_rows:
                yield from of_batch(batch)

    return run
