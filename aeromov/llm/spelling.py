"""Groups spelling variants: frequent words and the rarer ones that one letter sets apart from them.

Two words that differ by one inserted, deleted or replaced letter have the first or the
last half of the shorter one in common. So the vocabulary is dealt into blocks by
halves, and only words of one block are compared.

A block holds one bitset for each letter at each position, with a bit per word. A word
is looked up in all others at once: reading it letter by letter, the search keeps the
set of words that agree so far, and the sets of those with one letter replaced, one
more or one less, where the letters stand one position further or one earlier.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromov.session import new_run_dir

BLOCK_WORDS = 4096
ASKED_AT_ONCE = 512
LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for each run of Latin letters in ``text``; only A-Z are lower-cased."""
    words = documents.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    return words.select("doc_id", F.translate("word", UPPER, LOWER).alias("word"))


def count_words(words: DataFrame, letters: int = 5, least: int = 3) -> DataFrame:
    """``word`` and ``n``, for words of at least ``letters`` letters that occur at least ``least`` times."""
    return words.where(F.length("word") >= letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


class PositionIndex:
    """Bitsets of words by letter and position."""

    def __init__(self, words: list[str]):
        self.lengths = np.array([len(word) for word in words])
        letters = self._letters(words)
        rows, positions = np.nonzero(np.arange(letters.shape[1]) < self.lengths[:, None])
        found = letters[rows, positions]
        self.alphabet = np.unique(found)
        # a row of bits for each letter at a position that some word has; row 0 is empty
        places = positions * len(self.alphabet) + np.searchsorted(self.alphabet, found)
        known, at = np.unique(places, return_inverse=True)
        self.row_of = np.zeros((letters.shape[1] + 2) * len(self.alphabet), np.int32)
        self.row_of[known] = np.arange(1, len(known) + 1)
        bits = np.zeros((len(known) + 1, -(-len(words) // 64) * 64), bool)
        bits[at + 1, rows] = True
        self.bits = np.packbits(bits, axis=1).view(np.uint64)

    @staticmethod
    def _letters(words: list[str]) -> np.ndarray:
        """Code points of the words, one word a row, filled up with zeros."""
        fixed = np.array(words, dtype=f"U{max(map(len, words))}")
        return fixed.view(np.uint32).reshape(len(words), -1)

    def _of_length(self, length: int) -> np.ndarray:
        marked = np.zeros(self.bits.shape[1] * 64, bool)
        marked[: len(self.lengths)] = self.lengths == length
        return np.packbits(marked).view(np.uint64)

    def near(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of places: in ``words``, which all have the same length, and of a word of the index one letter away."""
        letters = self._letters(words)
        length = letters.shape[1]
        code = np.minimum(np.searchsorted(self.alphabet, letters), len(self.alphabet) - 1)
        known = self.alphabet[code] == letters

        def having(step: int, position: int) -> np.ndarray:
            """Words with letter number ``step`` of each asked word at ``position``."""
            place = position * len(self.alphabet) + code[:, step]
            inside = known[:, step] & (0 <= position) & (place < len(self.row_of))
            return self.bits[np.where(inside, self.row_of[np.where(inside, place, 0)], 0)]

        same = np.full((len(words), self.bits.shape[1]), ~np.uint64(0))
        replaced, longer, shorter = np.zeros_like(same), np.zeros_like(same), np.zeros_like(same)
        for step in range(length):
            here = having(step, step)
            replaced = (replaced & here) | (same & ~here)
            longer = (longer | same) & having(step, step + 1)
            shorter = (shorter & having(step, step - 1)) | same
            same = same & here
        found = replaced & self._of_length(length)
        found |= (longer | same) & self._of_length(length + 1)
        found |= shorter & self._of_length(length - 1)
        asked, groups = np.nonzero(found)
        bits = np.unpackbits(found[asked, groups].view(np.uint8).reshape(-1, 8), axis=1)
        pair, bit = np.nonzero(bits)
        return asked[pair], groups[pair] * 64 + bit


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words in each share of a block. The words of its index come before those that are only looked up."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    index, known = None, []
    for (*_, indexed), part in groupby(rows, itemgetter(0, 1, 2, 3)):
        if indexed:
            known = [row[4:] for row in part]
            index = PositionIndex([word for word, _ in known])
            part = known
        else:
            part = (row[4:] for row in part)
        for _, asked in groupby(part, lambda row: len(row[0])):
            for some in batched(asked, ASKED_AT_ONCE):
                ours, theirs = index.near([word for word, _ in some])
                found = [(some[a][0], *known[b]) for a, b in zip(ours.tolist(), theirs.tolist())]
                columns = list(zip(*found)) or [(), (), ()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.int64())],
                    ["word", "near", "near_n"],
                )


def near_words(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``word``, ``near`` and ``near_n`` (its ``n``) for all words of ``words`` (``word``, ``n``) one letter apart.

    Each pair comes once from either side. ``words`` is read several times, so it should be a stored table.
    """
    length = F.length("word")
    halves = F.array_distinct(F.array((length / 2).cast("int"), ((length - 1) / 2).cast("int")))
    keys = words.where(length > 0).select("word", "n", F.explode(halves).alias("half"))
    sides = F.array(F.concat(F.lit("<"), F.expr("left(word, half)")), F.concat(F.lit(">"), F.expr("right(word, half)")))
    keys = keys.select("word", "n", "half", F.explode(sides).alias("side"))
    # one row for each word length, so this side of the join is small
    blocks = F.broadcast(keys.groupBy("half").agg(F.ceil(F.count("*") * 2 / block_words).alias("blocks")))
    dealt = keys.join(blocks, "half").withColumn("block", F.expr("pmod(xxhash64(side), blocks)"))
    # many words can share a half: a block of more than its size is indexed in shares, and all its words look into each
    full = dealt.groupBy("half", "block").agg(F.ceil(F.count("*") / block_words).alias("shares")).where("shares > 1")
    dealt = dealt.join(full, ["half", "block"], "left").withColumn("shares", F.coalesce("shares", F.lit(1)).cast("int"))
    asked = dealt.select("half", "block", "word", "n", "shares", F.explode(F.expr("sequence(0, shares - 1)")).alias("share"))
    asked = asked.withColumn("indexed", F.expr("pmod(hash(word), shares) = share"))
    asked = asked.repartition("half", "block", "share").sortWithinPartitions(
        "half", "block", "share", F.desc("indexed"), F.length("word")
    )
    found = asked.select("half", "block", "share", "indexed", "word", "n").mapInArrow(_compare, "word string, near string, near_n long")
    return found.distinct()  # two words can share both halves, or meet by chance


def group_variants(words: DataFrame) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for every word of ``words`` (``word``, ``n``; each once).

    A word's form is its most frequent near word (the first in code-point order of
    equally frequent ones), if that occurs at least twice as often; else null. ``root``
    is the last word that forms lead to: the word itself if it has none. ``n_near``
    counts the near words. Rows without a word are left out.
    """
    spark = words.sparkSession
    folder = new_run_dir(spark, "spelling")
    words.where("word is not null").select("word", F.col("n").cast("long").alias("n")).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near"), F.col("near_n")))
    known = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    follows = F.col("best.near_n") >= F.col("n") * 2
    formed = words.join(known, "word", "left").select(
        "word",
        F.when(follows, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(follows, F.col("best.near_n")).alias("form_n"),
    )
    formed.write.parquet(f"{folder}/forms")
    formed = spark.read.parquet(f"{folder}/forms")

    # each turn doubles how far a word looks ahead; forms grow at every step, so a chain is short and has an end
    roots, turn, moved = formed.where("form is not null").select("word", F.col("form").alias("root")), 0, True
    while moved:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        ).write.parquet(f"{folder}/roots-{turn}")
        roots = spark.read.parquet(f"{folder}/roots-{turn}")
        moved, turn = not roots.where("moved").isEmpty(), turn + 1
    return formed.join(roots.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
