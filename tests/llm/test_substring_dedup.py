"""Repeated passages against a search over all windows."""

import random
import re

import pytest

from aeromov.llm.substring_dedup import remove_repeated_passages


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain(rows, window):
    first = {}
    for doc_id, text in rows:
        words = words_of(text)
        for i in range(len(words) - window + 1) if doc_id is not None else ():
            run = tuple(words[i : i + window])
            first[run] = min(first.get(run, doc_id), doc_id)
    for doc_id, text in rows:
        words = words_of(text)
        gone = [False] * len(words)
        for i in range(len(words) - window + 1) if doc_id is not None else ():
            if first[tuple(words[i : i + window])] < doc_id:
                gone[i : i + window] = [True] * window
        yield doc_id, len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)


@pytest.mark.parametrize("window, anchor", [(13, 7), (4, 2), (3, 3)])
def test_removed_words_equal_a_plain_search(spark, window, anchor):
    random.seed(window)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "e f"]
    passages = [random.choices(vocabulary, k=random.randint(window - 1, 3 * window)) for _ in range(8)]
    texts = [None, "", "one", "x " * 30, "x " * 50_000]
    for _ in range(150):
        parts = [random.choice([random.choice(passages), random.choices(vocabulary, k=random.randint(0, 9))]) for _ in range(4)]
        texts.append(random.choice([" ", "\n ", "\t"]).join(word for part in parts for word in part))
    texts += texts[:20]
    rows = [(random.choice([i, i, i, None, 7]), text) for i, text in enumerate(texts)]
    random.shuffle(rows)
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, edges string")
    got = remove_repeated_passages(documents, window, anchor).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(plain(rows, window), key=repr)


def test_no_documents(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
