"""Similar groups against all pairs of sets."""

import itertools
import random
import re

import pytest

from aeromov.llm.jaccard_join import connected_components, similar_groups
from aeromov.session import new_run_dir


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def plain(rows, size, percent):
    sets = [shingles(text, size) for _, text in rows]
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and sets[b] and None not in (rows[a][0], rows[b][0]) and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
    least = {}
    for (doc_id, _), g in zip(rows, group):
        if doc_id is not None:
            least[g] = min(least.get(g, doc_id), doc_id)
    return [(doc_id, len(s), None if doc_id is None else least[g]) for (doc_id, _), s, g in zip(rows, sets, group)]


@pytest.mark.parametrize("percent", [90, 60])
def test_groups_equal_all_pairs(spark, percent):
    random.seed(percent)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", " ", "one two", "ONE two", "one", "É é", "a b c"]
    for _ in range(12):
        base = random.choices(vocabulary, k=random.randint(5, 90))
        for _ in range(random.choice([1, 2, 25])):
            copy = list(base)
            for _ in range(random.randint(0, 4)):
                copy[random.randrange(len(copy))] = random.choice(vocabulary)
            texts.append(random.choice(["a common line of words ", ""]) + " ".join(copy))
    texts += random.sample(texts, 20) + ["x y " * 60_000]
    random.shuffle(texts)
    rows = [(random.choice([i, i, i, None, 3]), text) for i, text in enumerate(texts)]
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component_id string")
    got = similar_groups(documents, size=3, percent=percent)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(plain(rows, 3, percent), key=repr)


def test_no_documents(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(250, 200), (250, 225)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), new_run_dir(spark, "components"))
    least = {r.id: r.component for r in found.collect()}
    assert least == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {200: 200, 225: 200, 250: 200}
