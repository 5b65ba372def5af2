"""Mixes sources to target weights.

Every source gets a target: its share of all words by weight, but no more than a few
times what it has. Its documents are shuffled into one stream of words, again for each
time that the source is repeated, and the stream is cut into blocks of equal size.

A van der Corput sequence spreads the blocks over the mix: the points of the sequence
fall into the sources' stretches of [0, 1), which are as long as the numbers of their
blocks, so every stretch of the mix holds each source in proportion. A source's blocks
take its places one after another, by rank.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromov.functions.running import with_running_totals
from aeromov.session import new_run_dir

BLOCK_WORDS = 1 << 16
MOST_REPEATS = 3
SLOTS_AT_ONCE = 10_000


class Mix(NamedTuple):
    documents: DataFrame  # row, doc_id, source, size, source_size and target (its source's)
    runs: DataFrame  # slot, row, first_word, n_words: what stands at each place of the mix


def fill_targets(sources: DataFrame, most: int = MOST_REPEATS) -> DataFrame:
    """``sources`` (``source_size``, ``weight``) with ``target``; the targets add up to all sizes.

    What a source can't take, at ``most`` times its size, goes to the others by weight,
    until none is above. Null and negative weights count as 0.
    """
    weight, limit = F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)), F.col("source_size") * most
    share, capped = 0.0, -1
    while True:
        full = (limit < weight * share) if capped >= 0 else F.lit(False)
        now = sources.agg(
            F.coalesce(F.count_if(full), F.lit(0)).alias("capped"),
            F.coalesce(F.sum("source_size") - F.coalesce(F.sum(F.when(full, limit)), F.lit(0)), F.lit(0)).alias("left"),
            F.coalesce(F.sum(F.when(~full, weight)), F.lit(0.0)).alias("weights"),
        ).first()
        if now["capped"] == capped or not now["weights"]:
            return sources.withColumn("target", F.least(limit.cast("double"), weight * share))
        capped, share = now["capped"], now["left"] / now["weights"]


def mix_sources(documents: DataFrame, weights: DataFrame, most: int = MOST_REPEATS, block_words: int = BLOCK_WORDS) -> Mix:
    """A mix of all ``documents`` (``doc_id``, ``source``, ``text``) by ``weights`` (``source``, ``weight``).

    A document's size is its number of words separated by white space; null texts have
    none. A source without a weight isn't taken; a null source is a source of its own.
    Repeated rows are documents of their own, and other columns are ignored. The order
    depends on the ids alone, so another run over the same table gives the same mix.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "mix")
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")
    sized = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", size.alias("size"))
    sized.write.parquet(f"{folder}/sizes")
    sized = spark.read.parquet(f"{folder}/sizes")

    # null is a source too, and joins like one
    named = F.struct(F.col("source").isNull().alias("none"), F.coalesce("source", F.lit("")).alias("name"))
    known = weights.groupBy(named.alias("key")).agg(F.max("weight").cast("double").alias("weight"))
    sources = sized.groupBy(named.alias("key")).agg(F.sum("size").alias("source_size")).join(known, "key", "left")
    sources.write.parquet(f"{folder}/sources")
    sources = fill_targets(spark.read.parquet(f"{folder}/sources"), most).withColumn("words", F.round("target").cast("long"))
    repeats = F.when(F.col("words") > 0, F.ceil(F.col("words") / F.col("source_size"))).otherwise(0)
    sources = sources.withColumn("repeats", repeats).withColumn("blocks", F.ceil(F.col("words") / block_words))
    sources = with_running_totals(
        sources, [F.col("key")], number=F.lit(1), stream=F.col("repeats") * F.col("source_size"), first_block=F.col("blocks")
    )
    sources.write.parquet(f"{folder}/targets")
    sources = spark.read.parquet(f"{folder}/targets")

    given = sized.withColumn("key", named).join(sources, "key")
    turns = given.where("size > 0 and repeats > 0").select(
        "row", "doc_id", "size", "number", "stream", "words", F.explode(F.sequence(F.lit(1), F.col("repeats").cast("int"))).alias("turn")
    )
    shuffled = ["number", "turn", F.xxhash64("doc_id", "turn"), "doc_id", "row"]
    placed = with_running_totals(turns, [F.col(c) if isinstance(c, str) else c for c in shuffled], at=F.col("size"))
    placed = placed.withColumn("at", F.col("at") - F.col("stream")).where("at < words").withColumn("end", F.expr("least(at + size, words)"))
    cut = placed.withColumn("block", F.explode(F.expr(f"sequence(at div {block_words}, (end - 1) div {block_words})")))
    begin = F.greatest(F.col("at"), F.col("block") * block_words)
    cut = cut.select(
        "number",
        "block",
        "row",
        (begin - F.col("at")).alias("first_word"),
        (F.least(F.col("end"), (F.col("block") + 1) * block_words) - begin).alias("n_words"),
    )

    # the sequence reverses the bits of a place to get its point, and the bits of a point to get its place
    total = sources.agg(F.coalesce(F.sum("blocks"), F.lit(0))).first()[0]
    bits = max(1, (total - 1).bit_length())
    some = F.expr(f"sequence(0L, blocks - 1, {SLOTS_AT_ONCE}L)")
    points = sources.where("blocks > 0").select("number", "first_block", "blocks", F.explode(some).alias("some"))
    points = points.repartition("number", "some").select(
        "number", "first_block", F.explode(F.expr(f"sequence(some, least(some + {SLOTS_AT_ONCE}, blocks) - 1)")).alias("point")
    )
    slot = F.conv(F.reverse(F.lpad(F.bin(F.col("first_block") + F.col("point")), bits, "0")), 2, 10).cast("long")
    slots = with_running_totals(points.select("number", "first_block", slot.alias("slot")), [F.col("number"), F.col("slot")], rank=F.lit(1))
    slots = slots.select("number", "slot", (F.col("rank") - F.col("first_block")).alias("block"))

    return Mix(
        given.select("row", "doc_id", "source", "size", "source_size", "target"),
        cut.join(slots, ["number", "block"]).select("slot", "row", "first_word", "n_words"),
    )
