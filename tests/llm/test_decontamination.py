"""Benchmark passages against a search for every window."""

import random
import re

from aeromov.llm.decontamination import find_benchmark_passages, remove_benchmark_passages

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def words_of(text):
    return WORDS.findall((text or "").translate(UPPER))


def plain(text, items, window):
    words, found = words_of(text), set()
    hit = [False] * len(words)
    for name, item in items:
        item = words_of(item)
        width = min(window, len(item))
        windows = {tuple(item[i : i + width]) for i in range(len(item) - width + 1)} if width else ()
        for i in range(len(words) - width + 1):
            if tuple(words[i : i + width]) in windows:
                hit[i : i + width] = [True] * width
                found.add(name)
    return hit, sorted(found - {None})


def test_hits_equal_a_plain_search(spark):
    random.seed(2)
    text = lambda letters, size: " ".join(random.choices(letters, k=random.randrange(size)))
    for window, letters, block in ((2, "abC", 10), (4, "aB", 1000), (10, "aÉ", 7)):
        items = [(i, text(letters, 12)) for i in range(12)] + [(99, None), (None, text(letters, 9)), (3, "")]
        texts = [text([*letters, "x!", "ab-b"], 60) for _ in range(150)] + [None, "", "a " * 100_000]
        documents = spark.createDataFrame([(i % 50, t, [1]) for i, t in enumerate(texts)], "doc_id long, text string, items array<int>")
        benchmark = spark.createDataFrame(items, "item_id long, text string")
        found = find_benchmark_passages(documents, benchmark, window, block_words=block).collect()
        assert len(found) == len(texts)
        for row in found:
            hit, names = plain(row.text, items, window) if len(row.text or "") < 9999 else (None, None)
            if hit is not None:
                marked = [i for a, b in row.hit_spans for i in range(a, b)]
                assert (row.n_words, marked, row["items"]) == (len(hit), [i for i, h in enumerate(hit) if h], names)


def test_passages_are_cut_out(spark):
    documents = spark.createDataFrame([(1, "Keep, ONE two three; this"), (2, "one two three"), (3, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    found = find_benchmark_passages(documents, benchmark, 3)
    texts = lambda **limits: {r.doc_id: r.text for r in remove_benchmark_passages(found, **limits).collect()}
    assert texts() == {1: "Keep, ; this", 2: "", 3: None}
    assert texts(span_limit=3) == {1: "Keep, ONE two three; this", 2: "one two three", 3: None}
    assert texts(span_limit=3, coverage_limit=0.9) == {1: "Keep, ONE two three; this", 2: "", 3: None}
    assert {r.n_words for r in find_benchmark_passages(documents, benchmark.limit(0)).collect()} == {5, 3, 0}
