"""Mixes of small sources: exact targets, whole documents and an even spread."""

from collections import Counter, defaultdict

import pytest

from aeromov.llm.mixing import fill_targets, mix_sources


def plain_targets(sizes, weights, most):
    """Reshares what full sources can't take, one round after another."""
    targets, full = {}, set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        total = sum(weights[s] for s in sizes if s not in full)
        targets = {s: most * sizes[s] if s in full else left * weights[s] / total for s in sizes}
        over = {s for s in sizes if targets[s] > most * sizes[s]} - full
        if not over:
            return targets
        full |= over


def test_targets_are_filled_and_reshared(spark):
    sizes = {"a": 1, "b": 10, "c": 100, "d": 1000, "e": 5000, "f": 0}
    weights = {"a": 9.0, "b": 5.0, "c": 4.0, "d": 3.0, "e": 1.0, "f": 2.0}
    table = spark.createDataFrame([(s, sizes[s], weights[s]) for s in sizes], "source string, source_size long, weight double")
    got = {r.source: r.target for r in fill_targets(table).collect()}
    assert got == pytest.approx(plain_targets(sizes, weights, 3))
    assert got["a"] == 3 and sum(got.values()) == pytest.approx(6111)


@pytest.fixture(scope="module")
def documents(spark):
    # the longest text spans many blocks; one id comes twice, and texts are empty, null or white space only
    rows = [(i, "big", "w " * (i % 7)) for i in range(300)] + [(300 + i, "small", "x\ty\nz") for i in range(20)]
    rows += [(400, None, "n " * 2000), (401, "none", ""), (402, "none", None), (403, "none", " \n"), (5, "big", "again"), (None, "small", "no id")]
    return spark.createDataFrame([(*row, "other") for row in rows], "doc_id long, source string, text string, size string")


def test_each_source_takes_its_target_in_whole_passes(spark, documents):
    weights = spark.createDataFrame([("big", 1.0), ("small", 5.0), (None, 3.0), ("none", 1.0)], "source string, weight double")
    mix = mix_sources(documents, weights, block_words=50)
    rows = {r.row: r for r in mix.documents.collect()}
    assert len(rows) == documents.count()
    runs = mix.runs.collect()
    taken, words, slots = Counter(), defaultdict(Counter), defaultdict(set)
    for run in runs:
        document = rows[run.row]
        taken[document.source] += run.n_words
        words[run.row].update(range(run.first_word, run.first_word + run.n_words))
        slots[document.source].add(run.slot)
    for source in ("big", "small", None):
        target = next(r.target for r in rows.values() if r.source == source)
        assert abs(taken[source] - target) <= 0.5
    assert taken["none"] == 0
    for row, document in rows.items():
        counts = [words[row][i] for i in range(document.size)]
        assert max(words[row], default=-1) < document.size
        passes = document.target / max(document.source_size, 1)
        assert all(int(passes) <= n <= -(-passes // 1) for n in counts)
    # a place belongs to one source, and any half of the mix holds about half of each
    assert sum(map(len, slots.values())) == len(set().union(*slots.values()))
    middle = max(map(max, slots.values())) // 2
    for places in slots.values():
        assert abs(sum(place <= middle for place in places) - len(places) / 2) <= 2


def test_reruns_agree_and_empty_tables_work(spark, documents):
    weights = spark.createDataFrame([("big", 1.0), ("small", 2.0)], "source string, weight double")
    run = lambda docs: sorted(
        (r.slot, r.doc_id or -1, r.first_word, r.n_words) for mix in [mix_sources(docs, weights, block_words=20)] for r in mix.runs.join(mix.documents, "row").collect()
    )
    assert run(documents) == run(documents.repartition(7))
    assert run(documents.limit(0)) == []
    assert run(documents.where("text = ''")) == []
