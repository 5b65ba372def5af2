"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

from aeromov.llm.spelling import PositionIndex, count_words, group_variants, near_words, words_of


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts):
    near = {w: sorted((-counts[v], v) for v in counts if one_edit_apart(w, v)) for w in counts}
    form = {w: near[w][0][1] for w in counts if near[w] and -near[w][0][0] >= 2 * counts[w]}
    rows = []
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.append((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return sorted(rows)


def made_words(size):
    random.seed(size)
    words = {"".join(random.choices("abé", k=random.randint(1, 8))) for _ in range(size)}
    words |= {"x" * 700, "x" * 699 + "y", "x" * 701, "\U00010400abc", "\U00010401abc", "a\0", "a\0b"}
    return {word: random.choice([3, 3, 5, 6, 12, 40, 90]) for word in words}


def test_variants_equal_a_comparison_of_all_pairs(spark):
    counts = made_words(900)
    words = spark.createDataFrame([*counts.items(), (None, 9)], "word string, n int")
    assert sorted(map(tuple, group_variants(words).collect())) == plain_variants(counts)
    assert group_variants(words.limit(0)).count() == 0


def test_full_blocks_are_searched_in_shares(spark):
    counts = made_words(500)
    words = spark.createDataFrame([*counts.items()], "word string, n long")
    got = sorted((r.word, r.near, r.near_n) for r in near_words(words, block_words=16).collect())
    assert got == sorted((w, v, counts[v]) for w in counts for v in counts if one_edit_apart(w, v))


def test_a_word_of_unknown_letters_finds_what_replaces_them():
    index = PositionIndex(["house", "mouse", "hose", "houses"])
    asked, found = index.near(["ho*se", "*ouse", "zzzzz"])
    assert Counter(asked.tolist()) == {0: 2, 1: 2} and set(found.tolist()) == {0, 1, 2}


def test_words_are_runs_of_latin_letters(spark):
    rows = [(1, "Grüße, GRÜSSE x1y straße"), (2, "straße  Straße"), (3, ""), (4, None), (5, "long " * 30_000 + "été")]
    documents = spark.createDataFrame([(*row, "other") for row in rows], "doc_id long, text string, word string")
    got = Counter(r.word for r in words_of(documents).collect())
    assert got == {"grüße": 1, "grÜsse": 1, "x": 1, "y": 1, "straße": 3, "long": 30_000, "été": 1}
    assert {tuple(r) for r in count_words(words_of(documents)).collect()} == {("straße", 3)}
