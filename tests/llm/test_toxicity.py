"""Toxicity scores on made-up insults: held-out rows, spans, and forward-backward against all labellings."""

import itertools
import random

import numpy as np

from aeromov.llm import toxicity
from aeromov.llm.toxicity import fit_toxicity, score_toxicity

PLAIN = [a + b for a in ("lo", "ra", "mi", "te") for b in ("na", "sol", "per", "du", "ka")]
INSULTS = ["blargon", "snuzzel", "wumpf"]  # invented for this test


def text(toxic):
    words = random.choices(PLAIN, k=random.randint(5, 60))
    for _ in range(3 * toxic):
        words.insert(random.randrange(len(words)), random.choice(INSULTS) + random.choice(["", "a", "en"]))
    return " ".join(words)


def test_held_out_documents(spark):
    random.seed(6)
    rows = [(i, text(i % 5 == 0), "x") for i in range(600)]
    documents = spark.createDataFrame(rows + [(None, None, "x"), (-1, "", "x"), (-2, "é Wumpfen! lona", "x"), (-3, "lona " * 100_000, "x")],
                                      "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    scored = score_toxicity(documents, fit_toxicity(documents, labels)).collect()
    of = {r.doc_id: r for r in scored}
    right = [(of[i].score >= 0.3) == (i % 5 == 0) for i in range(300, 600)]
    assert len(scored) == len(rows) + 4 and sum(right) > 290
    assert all(of[i].score < 0.3 and not of[i].toxic_spans for i in (None, -1, -3))
    assert [list(s) for s in of[-2].toxic_spans] == [[2, 9]]


def test_words_late_in_long_documents_are_learned(spark):
    random.seed(7)
    rows = [(i, " ".join(random.choices(PLAIN, k=2000) + [random.choice(INSULTS)] * (i % 2))) for i in range(60)]
    documents = spark.createDataFrame([*rows, (-1, "lona wumpf rana")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, toxic int")
    (row,) = score_toxicity(documents, fit_toxicity(documents, labels)).where("doc_id = -1").collect()
    assert [list(s) for s in row.toxic_spans] == [[5, 10]]


def test_without_labels_nothing_is_toxic(spark):
    documents = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    (row,) = score_toxicity(documents, fit_toxicity(documents, labels)).collect()
    assert row.score < 0.3 and not row.toxic_spans


def test_marginals_equal_the_sum_over_all_labellings(monkeypatch):
    rng = np.random.default_rng(1)
    monkeypatch.setattr(toxicity, "PIECE", 3)  # so that texts are several pieces long
    for size in (1, 2, 3, 7, 10):
        own, moves = rng.normal(size=size), rng.normal(size=(2, 2))
        weights = {}
        for labels in itertools.product((0, 1), repeat=size):
            score = sum(o for o, y in zip(own, labels) if y) + sum(moves[a, b] for a, b in zip(labels, labels[1:]))
            weights[labels] = np.exp(score)
        exact = [sum(w for y, w in weights.items() if y[i]) / sum(weights.values()) for i in range(size)]
        chain = toxicity.Chain(np.zeros(0, np.uint64), np.zeros(0), 0.0, moves, np.zeros(3))
        assert np.allclose(chain.marginals(np.tile(own, 3), np.array([0, 0, size, 2 * size, 3 * size, 3 * size])), np.tile(exact, 3))
        pairs = lambda y: np.array([[sum(p == (a, b) for p in zip(y, y[1:])) for b in (0, 1)] for a in (0, 1)])
        moved = sum(w * pairs(y) for y, w in weights.items()) / sum(weights.values())
        assert np.allclose(toxicity.marginals_and_moves(own, np.array([0, size]), moves)[1], moved)
