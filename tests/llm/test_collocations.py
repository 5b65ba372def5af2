"""Collocations against plain counts of all word sequences."""

import random
import re
from collections import Counter

from aeromov.llm.collocations import count_edges, find_collocations


def plain_collocations(rows, least, top):
    found, rows = [], [("und" if lang is None else lang, text) for lang, text in rows]
    for lang in {lang for lang, _ in rows}:
        counts, n = Counter(), 0
        for _, text in (row for row in rows if row[0] == lang):
            lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
            for piece in re.split(r"[.,;:!?\x0a-\x0d]", lowered):
                words = re.findall(r"[^ \t]+", piece)
                n += len(words)
                counts.update(tuple(words[i : i + size]) for size in range(1, 5) for i in range(len(words) - size + 1))
        phrases = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        scored = []
        for phrase, a in phrases.items():
            longer = (f for p, f in phrases.items() if len(p) > len(phrase) and f" {' '.join(phrase)} " in f" {' '.join(p)} ")
            if any(100 * f >= 80 * a for f in longer):
                continue
            cuts = [(counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, left, right = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
            scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(found)


def made_rows():
    random.seed(7)
    words = ["the", "The", "of", "new", "york", "city", "é", "É", "中", "a-b", "x", "\0", "of\x1fb", "rare"]
    marks = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\x0b", "! ", " ?", ";;"]
    rows = [(random.choice(["en", "en", "fr", None, ""]), "".join(w + random.choice(marks) for w in random.choices(words, range(14, 0, -1), k=random.randrange(40)))) for _ in range(300)]
    return rows + [("en", None), ("en", ""), ("xx", " . , "), ("en", "New York City " * 9000), ("fr", "one" + " two three" * 40)] + rows[:50]


def test_collocations_equal_plain_counts(spark):
    rows = made_rows()
    documents = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, n int").repartition(5)
    got = sorted(map(tuple, find_collocations(documents, least=5, top=60, bits=16).collect()))
    assert got == plain_collocations(rows, 5, 60)


def test_a_full_table_changes_no_count(spark):
    rows = [("en", " ".join(random.Random(i).choices("abcdefgh", k=50))) for i in range(60)]
    documents = spark.createDataFrame(rows, "lang string, text string")
    got = {(r.phrase, r.n) for r in count_edges(documents, least=1, bits=16).collect()}
    counts = Counter(" ".join(text.split()[i : i + 4]) for _, text in rows for i in range(50))
    assert got == set(counts.items())


def test_tables_without_words(spark):
    documents = spark.createDataFrame([("en", None), (None, " ,")], "lang string, text string")
    assert find_collocations(documents, bits=16).count() == 0
    assert find_collocations(documents.limit(0), bits=16).count() == 0
