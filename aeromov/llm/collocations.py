"""Finds word sequences that occur together far more often than their parts apart.

The words of each language form a weighted De Bruijn graph. From every word of a text
an edge leads along the longest sequence, up to four words, that may be frequent. Only
edges are counted over the corpus. A shorter sequence is a node on the way: it occurs
as often as all edges that begin with it, those included that end there because their
piece of text ends or goes on in a rare way.

Rare sequences never leave their task. A table of fixed size counts the pairs first,
then the triples whose pairs may be frequent, and so on. It shares places, so it lets
some rare sequences through, but it misses no frequent one.

A sequence that nearly always goes on, or begins, in the same way is no branching node:
it compacts into the longer sequence around it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeromov.llm.hash_table import table_of_counts
from aeromov.llm.substring_dedup import in_bitmap
from aeromov.llm.textbatch import WordReader, Words, blocks, grams, lower_ascii, mixed, per_batch
from aeromov.session import new_run_dir

LONGEST = 4
LEAST = 30
COMPACT_PERCENT = 80
TOP = 2000
TABLE_BITS = 27
NO_LANGUAGE = "und"
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"


class PieceReader:
    """Reads the words of texts, piece by piece."""

    def __init__(self):
        self.ends = np.zeros(256, bool)
        self.ends[list(PIECE_ENDS)] = True
        between = self.ends.copy()
        between[list(b" \t")] = True
        self.words = WordReader(lower_ascii(), ~between)

    def read(self, data: np.ndarray, offsets: np.ndarray, languages: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
        """The words with the bounds of pieces instead of rows, each word's row, and a number for its language."""
        words = self.words.read(data, offsets)
        rows = words.rows()
        piece = np.cumsum(self.ends[data])[words.starts]
        new = np.flatnonzero((piece[1:] != piece[:-1]) | (rows[1:] != rows[:-1])) + 1
        bounds = np.concatenate([[0], new, [len(rows)]]) if len(rows) else np.zeros(1, np.int64)
        known = languages.dictionary_encode()
        numbers = np.array([zlib.crc32(name.encode()) for name in known.dictionary.to_pylist()], np.uint64)
        return Words(words.hashes, words.starts, words.ends, bounds), rows, numbers[known.indices.to_numpy()][rows]


def _sequences(words: Words, languages: np.ndarray, size: int, shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first words of the sequences of ``size`` words that begin and end with a marked shorter one."""
    hashes, at = grams(words, size)
    both = shorter[at] & shorter[at + 1] if size > 1 else slice(None)
    hashes, at = hashes[both], at[both]
    return mixed(hashes ^ mixed(languages[at])), at


def _marked(words: Words, languages: np.ndarray, tables: list[np.ndarray], bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size from 1: where a sequence of that many words may be frequent, and the hashes there."""
    hashes, at = _sequences(words, languages, 1, np.zeros(0, bool))
    marked = np.ones(len(words.hashes), bool)
    yield marked, hashes
    for size, table in enumerate(tables, 2):
        hashes, at = _sequences(words, languages, size, marked)
        kept = in_bitmap(table, hashes, bits)
        marked, found = np.zeros(len(marked), bool), np.zeros(len(marked), np.uint64)
        marked[at[kept]], found[at[kept]] = True, hashes[kept]
        yield marked, found


def frequent_places(texts: DataFrame, longest: int, least: int, bits: int) -> list[Broadcast]:
    """For each size from 2, a bitmap of hashes that may occur ``least`` times."""
    tables: list[Broadcast] = []
    for size in range(2, longest + 1):

        def start(size=size, known=tuple(tables)):
            reader = PieceReader()

            def hashes_of(batch: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
                words, _, languages = reader.read(data, offsets, batch.column("lang"))
                *_, (marked, _) = _marked(words, languages, [table.value for table in known], bits)
                return _sequences(words, languages, size, marked)[0]

            return hashes_of

        table = table_of_counts(texts, bits, start, lambda counts: np.packbits(counts >= least))
        tables.append(texts.sparkSession.sparkContext.broadcast(table))
    return tables


def _texts_between(data: np.ndarray, words: Words, firsts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The words from each of ``firsts`` on, as many as ``sizes`` says, joined by one space."""
    lengths = words.ends - words.starts
    starts = np.cumsum(lengths + 1) - lengths - 1
    take = lambda begins, counts: np.arange(counts.sum()) + np.repeat(begins - np.cumsum(counts) + counts, counts)
    joined = np.full(int((lengths + 1).sum()), 32, np.uint8)
    joined[take(starts, lengths)] = lower_ascii()[data[take(words.starts, lengths)]]
    lasts = firsts + sizes - 1
    counts = starts[lasts] + lengths[lasts] - starts[firsts]
    ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(firsts), pa.py_buffer(ends), pa.py_buffer(joined[take(starts[firsts], counts)]))


def count_edges(texts: DataFrame, longest: int = LONGEST, least: int = LEAST, bits: int = TABLE_BITS) -> DataFrame:
    """``lang``, ``phrase`` and ``n``: how often the longest sequence that may be frequent begins at a word.

    Each word of ``texts`` (``lang``, ``text``) begins one. The phrases of a language
    that begin with a frequent phrase add up to its number of occurrences.
    """
    tables = frequent_places(texts, longest, least, bits)

    def start():
        reader = PieceReader()

        def of_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for first, data, offsets in blocks(batch.column("text")):
                names = batch.column("lang").slice(first, len(offsets) - 1)
                words, rows, languages = reader.read(data, offsets, names)
                sizes, edges = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.uint64)
                for marked, hashes in _marked(words, languages, [table.value for table in tables], bits):
                    sizes += marked
                    edges = np.where(marked, hashes, edges)
                _, at, counts = np.unique(edges, return_index=True, return_counts=True)
                phrases = _texts_between(data, words, at, sizes[at])
                yield pa.RecordBatch.from_arrays([names.take(pa.array(rows[at])), phrases, pa.array(counts)], ["lang", "phrase", "n"])

        return of_batch

    edges = texts.mapInArrow(per_batch(start), "lang string, phrase string, n long")
    return edges.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def find_collocations(
    documents: DataFrame,
    longest: int = LONGEST,
    least: int = LEAST,
    percent: int = COMPACT_PERCENT,
    top: int = TOP,
    bits: int = TABLE_BITS,
) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Texts are lower-cased (A-Z only) and cut into pieces at ``. , ; : ! ?`` and line
    ends, and into words at spaces and tabs. A phrase has 2 to ``longest`` words of one
    piece and occurs ``a >= least`` times. Cut in two, its parts occur ``l`` and ``r``
    times, which gives ``2000000 * a / (l + r)``, rounded down; the cut with the lowest
    score counts, the first of equal ones. A phrase gives way to any longer one around
    it that has ``percent`` of its occurrences. ``n`` is the number of words of the
    language. Null texts are empty; a null language is ``und``.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "collocations")
    texts = documents.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    count_edges(texts, longest, least, bits).write.parquet(f"{folder}/edges")
    edges = spark.read.parquet(f"{folder}/edges")
    totals = edges.groupBy("lang").agg(F.sum("n").alias("n"))

    words = F.split("phrase", " ")
    nodes = F.expr("transform(sequence(1, size(split(phrase, ' '))), size -> substring_index(phrase, ' ', size))")
    flow = edges.select("lang", F.explode(nodes).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.sum("n").alias("a"))
    flow.where(F.col("a") >= least).withColumn("size", F.size(words)).write.parquet(f"{folder}/phrases")
    phrases = spark.read.parquet(f"{folder}/phrases")

    inner = F.expr(
        "flatten(transform(sequence(2, size - 1), length -> transform(sequence(1, size - length + 1),"
        " first -> array_join(slice(split(phrase, ' '), first, length), ' '))))"
    )
    around = phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a")
    around = around.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = phrases.where("size > 1").join(around, ["lang", "phrase"], "left")
    kept = kept.where(F.coalesce(F.col("longer") * 100 < F.col("a") * percent, F.lit(True)))

    cuts = kept.select("lang", "phrase", "a", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.selectExpr(
        "lang", "phrase", "a", "k", "substring_index(phrase, ' ', k) as left", "substring_index(phrase, ' ', k - size) as right"
    )
    times = lambda side, name: phrases.select("lang", F.col("phrase").alias(side), F.col("a").alias(name))
    scored = cuts.join(times("left", "l"), ["lang", "left"]).join(times("right", "r"), ["lang", "right"])
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)")
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
