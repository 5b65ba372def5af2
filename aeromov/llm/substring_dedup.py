"""Removes passages that an earlier document already has.

Runs of ``WINDOW`` words are the edges of a De Bruijn graph over the corpus. A
document walks along edges. Its walk is cut at gaps and at edges whose hash says so,
and what lies between two cuts is a path: documents with the same words there have
the same paths. So the corpus is compared in steps that each touch less data:

1. edges that more than one document may have: bitmaps of fixed size with one place for
   many hashes let some through for nothing, but miss none;
2. paths of these edges: equal paths compact into one node with its first document, and
   go whole from all later ones;
3. the edges of the nodes: those that an earlier node also has go from the node's first
   document too.

Every path carries its place in the document, so the words to remove are known exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromov.llm.textbatch import WordReader, Words, blocks, grams, mixed, not_white_space, per_batch, same_bytes
from aeromov.session import new_run_dir

WINDOW = 13
ANCHOR = 6
BITMAP_BITS = 28  # a bitmap has 2 ** 28 places, 32 MB
PART_BITS = 16  # places of one part of the bitmap
PATH = 32  # edges of a path, on average


def edges_and_anchors(words: Words, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs of ``window`` words: their hashes, their anchors' hashes and their first words."""
    edges, at = grams(words, window)
    short, places = grams(words, anchor)
    lowest = np.full(len(words.hashes) + window, np.iinfo(np.uint64).max, np.uint64)
    lowest[places] = short
    anchors = lowest[at]
    for k in range(1, window - anchor + 1):
        anchors = np.minimum(anchors, lowest[at + k])
    return edges, anchors, at


def _paths(edges: np.ndarray, at: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First edge of each path, and the path's hash."""
    if not len(edges):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    new = (at[1:] != at[:-1] + 1) | (rows[1:] != rows[:-1]) | (edges[1:] % np.uint64(PATH) == 0)
    firsts = np.flatnonzero(np.concatenate([[True], new]))
    place = np.arange(len(edges)) - np.repeat(firsts, np.diff(np.append(firsts, len(edges))))
    return firsts, np.add.reduceat(mixed(edges + mixed(place.astype(np.uint64) + np.uint64(1))), firsts)


def in_bitmap(bitmap: np.ndarray, hashes: np.ndarray, bits: int) -> np.ndarray:
    """Whether the place of each hash is marked."""
    places = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    return (bitmap[places >> 3] >> (7 - (places & 7)).astype(np.uint8)) & 1 == 1


def shared_hashes(documents: DataFrame, bits: int, hashes_of: Callable[[Words], tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """A bitmap that marks every hash that two documents have, and a few others.

    ``hashes_of`` gives the hashes to look at, and the index of a word of the document of each.
    """

    def start():
        reader = WordReader(same_bytes(), not_white_space())

        def of_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            found = []
            for _, data, offsets in blocks(batch.column("text")):
                words = reader.read(data, offsets)
                hashes, at = hashes_of(words)
                places = (hashes >> np.uint64(64 - bits)) | (words.rows()[at].astype(np.uint64) << np.uint64(bits))
                found.append((np.unique(places) & np.uint64(2**bits - 1)).astype(np.uint32))
            # twice says as much as more often
            places, counts = np.unique(np.concatenate(found), return_counts=True)
            places = np.repeat(places, np.minimum(counts, 2))
            parts, firsts = np.unique(places >> PART_BITS, return_index=True)
            low = np.split((places & (2**PART_BITS - 1)).astype("<u2"), firsts[1:]) if len(parts) else []
            columns = [pa.array(parts.astype(np.int32)), pa.array([p.tobytes() for p in low], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["part", "places"])

        return of_batch

    def merge(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**PART_BITS, np.int64)
        for batch in batches:
            for places in batch.column("places"):
                counts += np.bincount(np.frombuffer(places.as_py(), "<u2"), minlength=len(counts))
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([np.packbits(counts > 1).tobytes()])], ["part", "bits"])

    parts = documents.select("text").mapInArrow(per_batch(start), "part int, places binary")
    bitmap = np.zeros(2 ** (bits - 3), np.uint8)
    size = 2 ** (PART_BITS - 3)
    for row in parts.groupBy("part").applyInArrow(merge, "part int, bits binary").toLocalIterator():
        bitmap[row["part"] * size : (row["part"] + 1) * size] = np.frombuffer(row["bits"], np.uint8)
    return bitmap


def repeated_places(documents: DataFrame, window: int = WINDOW, anchor: int = ANCHOR, bits: int = BITMAP_BITS) -> DataFrame:
    """``places`` of the runs that a document with a smaller id has too, by ``doc_id`` and ``text_key``.

    Places are pairs in one list: a run's first word, counted from 0, and how many runs begin there one after another.
    """
    spark = documents.sparkSession

    def anchors(words: Words) -> tuple[np.ndarray, np.ndarray]:
        return edges_and_anchors(words, window, anchor)[1:]

    anchor_bits = spark.sparkContext.broadcast(shared_hashes(documents, bits, anchors))

    def anchored(words: Words) -> tuple[np.ndarray, np.ndarray]:
        edges, hashes, at = edges_and_anchors(words, window, anchor)
        kept = in_bitmap(anchor_bits.value, hashes, bits)
        return edges[kept], at[kept]

    edge_bits = spark.sparkContext.broadcast(shared_hashes(documents, bits, anchored))
    anchor_bits.destroy()

    def marked(words: Words) -> tuple[np.ndarray, np.ndarray]:
        edges, at = grams(words, window)
        kept = in_bitmap(edge_bits.value, edges, bits)
        return edges[kept], at[kept]

    def marked_elsewhere(words: Words) -> tuple[np.ndarray, np.ndarray]:
        edges, at = marked(words)
        return mixed(edges), at

    # edges that only shared a place with others hardly meet them again at another place
    other_bits = spark.sparkContext.broadcast(shared_hashes(documents, bits, marked_elsewhere))

    def start():
        reader = WordReader(same_bytes(), not_white_space())

        def of_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for first, data, offsets in blocks(batch.column("text")):
                words = reader.read(data, offsets)
                edges, at = marked(words)
                kept = in_bitmap(other_bits.value, mixed(edges), bits)
                edges, at = edges[kept], at[kept]
                rows = words.rows()[at]
                firsts, paths = _paths(edges, at, rows)
                ends = pa.array(np.append(firsts, len(edges)).astype(np.int32))
                owners = pa.array(first + rows[firsts])
                columns = [
                    pa.array(paths.view(np.int64)),
                    batch.column("doc_id").take(owners),
                    batch.column("text_key").take(owners),
                    pa.array((at[firsts] - words.bounds[rows[firsts]]).astype(np.int32)),
                    pa.ListArray.from_arrays(ends, pa.array(edges.view(np.int64))),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["path", "doc_id", "text_key", "at", "edges"])

        return of_batch

    folder = new_run_dir(spark, "walks")
    walks = documents.mapInArrow(per_batch(start), "path long, doc_id long, text_key long, at int, edges array<long>")
    walks.withColumn("length", F.size("edges")).write.parquet(f"{folder}/walks")
    walks = spark.read.parquet(f"{folder}/walks")

    # equal paths compact into one node with its first document
    walks.groupBy("path").agg(F.min("doc_id").alias("first"), F.first("edges").alias("edges")).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    # edges join nodes that differ
    edges = nodes.select("path", "first", F.posexplode("edges").alias("step", "edge"))
    crossed = edges.groupBy("edge").agg(F.min("first").alias("earliest"), F.max("first").alias("latest")).where("earliest < latest")
    earlier = edges.join(crossed, "edge").where("earliest < first").groupBy("path").agg(F.collect_list("step").alias("steps"))

    found = walks.select("path", "doc_id", "text_key", "at", "length").join(nodes.select("path", "first"), "path")
    found = found.join(earlier, "path", "left").where("doc_id > first or steps is not null")
    single = F.flatten(F.transform("steps", lambda step: F.array(F.col("at") + step, F.lit(1))))
    places = F.when(F.col("doc_id") > F.col("first"), F.array("at", "length")).otherwise(single)
    return found.groupBy("doc_id", "text_key").agg(F.flatten(F.collect_list(places)).alias("places"))


def _pairs(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first and second value of each pair in a column of lists."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return np.repeat(np.arange(len(sizes)), sizes // 2), values[::2], values[1::2]


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` of every row of ``documents``.

    Words are separated by white space and compared as they are. A word goes when it
    lies in ``window`` consecutive words that also occur in a document with a smaller
    ``doc_id``, whatever else is removed. ``kept_text`` joins the other words by one
    space. Null texts have no words. Rows without an id stay whole, and nothing is
    removed because of them. ``anchor`` is the length of the anchoring runs, at most ``window``.
    """
    # rows that share an id may have different texts
    documents = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    known = repeated_places(documents.where("doc_id is not null"), window, anchor)

    def start():
        reader = WordReader(same_bytes(), not_white_space())

        def of_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            owners, runs, lengths = _pairs(batch.column("places"))
            totals, removed, texts = [], [], []
            for first, data, offsets in blocks(batch.column("text")):
                words = reader.read(data, offsets)
                own = slice(*np.searchsorted(owners, [first, first + len(offsets) - 1]))
                begins = words.bounds[owners[own] - first] + runs[own]
                steps = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(steps, begins, 1)
                np.add.at(steps, begins + lengths[own] + window - 1, -1)
                gone = np.cumsum(steps)[: len(words.hashes)] > 0
                raw = data.tobytes()
                sums = np.concatenate([[0], np.cumsum(gone)])
                removed.append(sums[words.bounds[1:]] - sums[words.bounds[:-1]])
                totals.append(np.diff(words.bounds))
                for row, count in enumerate(removed[-1].tolist()):
                    kept = raw[offsets[row] : offsets[row + 1]].split()
                    if count:
                        stays = np.flatnonzero(~gone[words.bounds[row] : words.bounds[row + 1]])
                        kept = [kept[i] for i in stays.tolist()]
                    texts.append(b" ".join(kept).decode())
            columns = [pa.array(np.concatenate(totals)), pa.array(np.concatenate(removed)), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_words", "n_removed", "kept_text"])

        return of_batch

    joined = documents.join(known, ["doc_id", "text_key"], "left").select("doc_id", "text", "places")
    return joined.mapInArrow(per_batch(start), "doc_id long, n_words long, n_removed long, kept_text string")
