"""Near duplicates by Jaccard similarity of word shingles, without comparing all pairs.

Two texts that are similar enough share a shingle among the first few of each
under any common order of all shingles. Candidates must pass this test under
several orders before their whole sets are compared. The orders put shingles
that many documents have last, so few texts meet by chance.

Equal sets are one class, compared once. Within the classes that share a
shingle, each is first compared with a few pivots only; groups of near copies
join up there. Then only pairs from different groups are left to compare, which
keeps the work in proportion to a group's size and loses no link between groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromov.llm.hash_table import table_of_counts
from aeromov.llm.textbatch import WordReader, blocks, grams, lower_ascii, mixed, not_white_space, per_batch
from aeromov.session import new_run_dir

SHINGLE = 5
PERCENT = 80  # least similarity
COUNT_BITS = 22  # of the places in the table that counts shingles
MOST_COUNTED = 2**20 - 1
ORDERS = (0x51ED270B9F1D6C3A, 0x2545F4914F6CDD1D)
PIVOTS = 4
MOST_TURNS = 100  # the number of turns grows with the logarithm of the longest chain of links


def shingle_sets(words: WordReader, data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each row, sorted, and the rows' bounds among them."""
    found = words.read(data, offsets)
    hashes, at = grams(found, size, short=True)
    rows = found.rows()[at]
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    if len(hashes):
        new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])])
        hashes, rows = hashes[new], rows[new]
    return hashes, np.searchsorted(rows, np.arange(len(offsets)))


def prefixes(hashes: np.ndarray, bounds: np.ndarray, seen: np.ndarray, order: int, percent: int) -> pa.Array:
    """The first shingles of each row under an order: two similar rows share at least one."""
    counts = np.diff(bounds)
    rows = np.repeat(np.arange(len(counts)), counts)
    rank = seen[hashes >> np.uint64(65 - len(seen).bit_length())].astype(np.uint64)
    key = (rank << np.uint64(44)) | (mixed(hashes ^ np.uint64(order)) >> np.uint64(20))
    ordered = hashes[np.lexsort((key, rows))]
    sizes = np.where(counts > 0, counts - -(-counts * percent // 100) + 1, 0)
    kept = np.arange(len(hashes)) - np.repeat(bounds[:-1], counts) < np.repeat(sizes, counts)
    return lists(ordered[kept], sizes)


def lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(np.int64)))


def set_keys(hashes: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Two 64-bit hashes of each row's set."""
    some, keys = np.flatnonzero(np.diff(bounds)), []
    for order in ORDERS:
        key = np.zeros(len(bounds) - 1, np.uint64)
        if len(some):
            key[some] = np.add.reduceat(mixed(mixed(hashes ^ np.uint64(order))), bounds[some])
        keys.append(key.view(np.int64))
    return keys


def shingle_counts(documents: DataFrame, size: int, bits: int = COUNT_BITS) -> np.ndarray:
    """How many documents have a shingle of each place in a table of ``2 ** bits`` places.

    Several shingles share a place. The counts only decide the order of shingles, never a result.
    """

    def start():
        words = WordReader(lower_ascii(), not_white_space())
        return lambda batch, data, offsets: shingle_sets(words, data, offsets, size)[0]

    return table_of_counts(documents.select("text"), bits, start, lambda counts: np.minimum(counts, MOST_COUNTED).astype(np.uint32))


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``id`` and smallest connected id, ``component``, of all ids in ``links`` (``a``, ``b``).

    Each turn hangs every id's neighbours under the smallest of them, first the larger
    ones and then the smaller; it ends when only stars are left. Turns are written to
    ``folder``.
    """
    spark = links.sparkSession
    state = None
    for turn in range(MOST_TURNS):
        both = links.select("a", "b").union(links.select("b", "a")).where("a != b")
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        small.where("a != b").distinct().write.parquet(f"{folder}/turn-{turn}")
        links = spark.read.parquet(f"{folder}/turn-{turn}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    else:
        raise RuntimeError(f"the links still change after {MOST_TURNS} turns")
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(links.select("b", "b").distinct())


def _close_sizes(a: Column, b: Column, percent: int) -> Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def similar_groups(documents: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``documents``.

    A text's words are separated by white space, with A-Z lower-cased; its set holds the
    distinct runs of ``size`` words, or all words of a shorter text as one. Two texts
    link when ``100 * common >= percent * all`` of their shingles. ``component_id`` is
    the smallest ``doc_id`` reachable over links. Null and empty texts link with
    nothing. Rows without an id link with nothing either and have a null component.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "similar")
    documents = documents.select("doc_id", "text")
    seen = spark.sparkContext.broadcast(shingle_counts(documents, size))

    def keep(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def start_rows():
        words = WordReader(lower_ascii(), not_white_space())

        def of_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for first, data, offsets in blocks(batch.column("text")):
                hashes, bounds = shingle_sets(words, data, offsets, size)
                columns = [*map(pa.array, (np.diff(bounds), *set_keys(hashes, bounds)))]
                columns += [prefixes(hashes, bounds, seen.value, order, percent) for order in ORDERS]
                ids = batch.column("doc_id").slice(first, len(bounds) - 1)
                yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", "n", "k1", "k2", "prefix", "second"])

        return of_batch

    rows = keep(documents.mapInArrow(per_batch(start_rows), "doc_id long, n long, k1 long, k2 long, prefix array<long>, second array<long>"), "rows")
    # texts with the same set are one class
    classes = rows.where("n > 0 and doc_id is not null").groupBy("k1", "k2").agg(
        F.min("doc_id").alias("doc_id"), *(F.first(c).alias(c) for c in ("n", "prefix", "second"))
    )
    classes = keep(classes.withColumn("id", F.monotonically_increasing_id()), "classes")

    postings = classes.select("id", "n", F.explode("prefix").alias("shingle"))
    shared = postings.groupBy("shingle").agg(F.count("*").alias("classes")).where("classes > 1")
    met = keep(postings.join(shared.select("shingle"), "shingle"), "met")

    def start_sets():
        words = WordReader(lower_ascii(), not_white_space())

        def of_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for first, data, offsets in blocks(batch.column("text")):
                hashes, bounds = shingle_sets(words, data, offsets, size)
                part = batch.slice(first, len(bounds) - 1)
                # another row with the same id may have another text
                same = pa.array(part.column("k1").to_numpy() == set_keys(hashes, bounds)[0])
                columns = [part.column("id"), lists(hashes, np.diff(bounds))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "shingles"]).filter(same)

        return of_batch

    read_sets: list[DataFrame] = []

    def links(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs (``a``, ``b``) that share an early shingle under the second order too, and are similar."""
        second = lambda side: classes.select(F.col("id").alias(side), *(F.col(c).alias(f"{side}_{c}") for c in ("n", "second")))
        passed = pairs.join(second("a"), "a").join(second("b"), "b").where(F.arrays_overlap("a_second", "b_second"))
        # after the last early shingle in common, at most the rest of the smaller set can be in common
        early = F.array_intersect("a_second", "b_second")
        rest = lambda side: F.col(f"{side}_n") - F.array_position(f"{side}_second", F.element_at("early", -1))
        most = F.size("early") + F.least(rest("a"), rest("b"))
        passed = passed.withColumn("early", early).where(most * (100 + percent) >= (F.col("a_n") + F.col("b_n")) * percent)
        passed = keep(passed.select("a", "b"), f"{name}-candidates")
        # written out, so that Spark knows the size and moves the texts only where the candidates are many
        ids = passed.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        for known in read_sets:
            ids = ids.join(known.select("id"), "id", "left_anti")
        wanted = keep(classes.select("id", "doc_id", "k1").join(ids, "id"), f"{name}-wanted")
        texts = documents.join(wanted, "doc_id").select("id", "k1", "text")
        # a repeated row gives its set twice, and then its links, which changes nothing
        read_sets.append(keep(texts.mapInArrow(per_batch(start_sets), "id long, shingles array<long>"), f"{name}-sets"))
        sets = reduce(DataFrame.union, read_sets)
        side = lambda at: sets.select(F.col("id").alias(at), F.col("shingles").alias(f"{at}_shingles"))
        both = passed.join(side("a"), "a").join(side("b"), "b")
        overlap = F.size(F.array_intersect("a_shingles", "b_shingles"))
        return keep(both.where(overlap * (100 + percent) >= (F.size("a_shingles") + F.size("b_shingles")) * percent).select("a", "b"), name)

    # a pivot for every shingle, out of few for the shingles of one group
    turn = F.pmod("shingle", F.lit(PIVOTS))
    pivots = met.groupBy("shingle").agg(F.min(F.struct(F.xxhash64("id", turn).alias("lot"), "id", "n")).alias("pivot"))
    pairs = met.join(pivots, "shingle").where((F.col("id") != F.col("pivot.id")) & _close_sizes(F.col("n"), F.col("pivot.n"), percent))
    pairs = pairs.select(F.least("id", "pivot.id").alias("a"), F.greatest("id", "pivot.id").alias("b")).distinct()
    first_links = links(pairs, "first-links")
    groups = connected_components(first_links, f"{folder}/first")

    # what is left: classes outside a shingle's largest group, against all of its other groups
    grouped = keep(met.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id")), "grouped")
    largest = grouped.groupBy("shingle", "component").agg(F.count("*").alias("members")).groupBy("shingle")
    largest = largest.agg(F.max(F.struct("members", "component")).alias("largest"), F.count("*").alias("groups")).where("groups > 1")
    open_ = grouped.join(largest.select("shingle", F.col("largest.component").alias("main")), "shingle")
    outside = open_.where("component != main").select("shingle", *(F.col(c).alias(f"out_{c}") for c in ("id", "n", "component")))
    pairs = outside.join(open_, "shingle").where(
        (F.col("component") != F.col("out_component"))
        & ((F.col("component") == F.col("main")) | (F.col("id") < F.col("out_id")))
        & _close_sizes(F.col("n"), F.col("out_n"), percent)
    )
    pairs = pairs.select(F.least("id", "out_id").alias("a"), F.greatest("id", "out_id").alias("b")).distinct()
    last_links = links(pairs, "last-links")
    if not last_links.isEmpty():
        stars = groups.select(F.col("id").alias("a"), F.col("component").alias("b"))
        groups = connected_components(stars.union(last_links), f"{folder}/last")

    named = classes.select("id", "k1", "k2", "doc_id").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    names = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_class = named.join(names, "component").select("k1", "k2", "component_id")
    return rows.select("doc_id", "n", "k1", "k2").join(of_class, ["k1", "k2"], "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") == 0, F.col("doc_id")).when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )
