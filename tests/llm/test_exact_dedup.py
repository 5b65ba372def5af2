"""Exact duplicates against plain grouping, over one and several stream batches."""

import random
import re

import pytest
from pyspark.errors import PySparkException

from aeromov.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates

SCHEMA = "doc_id long, text string, file string"


def rows_of(size):
    random.seed(size)
    texts = ["a b", "ab", "a\tb\n", "a b", "", None, " ", "é 中", "é中", "x" * 300_000, "x " * 300_000]
    rows = [(random.choice([None, *range(40)]), random.choice(texts), "f") for _ in range(size)]
    return rows + rows[:5]


@pytest.mark.parametrize("files_per_batch", [1, 100])
def test_groups_equal_plain_grouping(spark, files_per_batch):
    rows, groups = rows_of(60), {}
    for doc_id, text, _ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id is None, doc_id or 0))
    first = {bare: min(group) for bare, group in groups.items()}
    documents = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = find_exact_duplicates(documents, files_per_batch=files_per_batch).collect()
    got = sorted((repr(r.doc_id), repr(r.keep_id), r.group_size) for r in found)
    expected = []
    for doc_id, text, _ in rows:
        bare = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        keep = first[bare]
        expected.append((repr(doc_id), repr(None if keep[1] else keep[2]), len(groups[bare])))
    assert got == sorted(expected)
    assert sum(r.kept for r in found) == len(groups)


def test_dropping_keeps_one_row_of_each_text(spark):
    documents = spark.createDataFrame(rows_of(40), SCHEMA)
    left = drop_exact_duplicates(documents)
    assert left.columns == documents.columns
    bare = [re.sub(r"[\x20\x09-\x0D]", "", r.text or "") for r in left.collect()]
    assert sorted(bare) == sorted({re.sub(r"[\x20\x09-\x0D]", "", t or "") for _, t, _ in rows_of(40)})


def test_no_documents(spark):
    assert find_exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_texts_with_the_same_digest_are_compared(spark, monkeypatch):
    from aeromov.llm import exact_dedup

    # a digest this short makes different texts collide
    sha2 = exact_dedup.F.sha2
    monkeypatch.setattr(exact_dedup.F, "sha2", lambda text, bits: exact_dedup.F.substring(sha2(text, bits), 1, 1))
    documents = spark.createDataFrame([(i, f"text {i}", "f") for i in range(40)], SCHEMA)
    with pytest.raises(PySparkException, match="different texts"):
        find_exact_duplicates(documents)
