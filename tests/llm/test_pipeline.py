"""The corpus pipeline on a small made-up corpus with nulls, copies and clashing column names."""

import random
import sys
from pathlib import Path

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))

import corpus_pipeline
from aeromov.session import new_run_dir


def test_each_stage_drops_what_it_should(spark):
    random.seed(8)
    text = lambda size: " ".join("w" + str(random.randrange(5000)) for _ in range(size))
    toxic = {i: f"{text(20)} blargon {text(5)} snuzzel blargon" for i in range(100, 140)}  # invented insults
    leak, base = text(30), text(200)
    clean = {i: text(60) for i in range(200, 260)}
    texts = {1: base, 2: base.replace(" ", "\n"), 3: base + " end", 4: f"{text(9)} {leak} {text(9)}", 5: None, **clean, **toxic}
    folder = new_run_dir(spark, "corpus-test")
    rows = [(i, t, "x", "y") for i, t in texts.items()] + [(None, text(40), None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, score string, file string").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i in toxic)) for i in [*clean, *toxic]]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.drop_toxic(spark, docs, folder).columns == docs.columns
    assert corpus_pipeline.drop_copies(spark, docs, folder).columns == docs.columns
    left = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert left == {None, 1, 5, *clean}


def test_a_short_benchmark_item_drops_only_what_it_mostly_fills(spark):
    folder = new_run_dir(spark, "leaks-test")
    long = "one two three four five six seven eight nine ten eleven"
    spark.createDataFrame([(1, "Paris"), (2, "the capital"), (3, long)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    texts = ["We went to Paris, the capital, and stayed for a week.", "Paris!", "The capital: Paris", f"{'word ' * 90}{long[:-7]}", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, folder).collect()} == {0, 4, 5}
