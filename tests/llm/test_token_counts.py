"""Piece counts against the tokenizer library with the same vocabulary."""

import random

from tokenizers import Tokenizer, models, pre_tokenizers

from aeromov.llm.token_counts import WordCounts, count_tokens, default_model_path, pieces_of, read_pieces


def library(pieces):
    tokenizer = Tokenizer(models.Unigram(pieces, unk_id=0, byte_fallback=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    return lambda texts: [len(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_counts_equal_the_library(spark):
    random.seed(4)
    parts = ["the", "ing", "tion", " ", "  ", "\n", "é", "中", "😀", "a", "b", "1", "▁", "!", "qu", "<s>", "ß", "\0"]
    texts = ["".join(random.choices(parts, k=random.randrange(16))) for _ in range(3000)] + ["", "x" * 5000, "word " * 50_000]
    pieces = read_pieces(default_model_path())
    expected = dict(enumerate(library(pieces)(texts)))
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(-1, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = {r.doc_id: r.n_tokens for r in count_tokens(documents, pieces).collect()}
    assert got == expected | {-1: 0}
    assert count_tokens(documents.limit(0), pieces).count() == 0


def test_ties_between_equal_scores():
    random.seed(5)
    bytes_ = [(f"<0x{b:02X}>", -9.0) for b in range(256)]
    for _ in range(30):
        made = {"".join(random.choices("ab▁", k=random.randint(1, 4))) for _ in range(12)}
        pieces = [("<unk>", 0.0), *((p, -float(random.randint(1, 3))) for p in sorted(made)), *bytes_]
        texts = ["".join(random.choices("ab c", k=random.randrange(1, 12))) for _ in range(60)]
        counts = WordCounts(pieces)
        assert [counts.of_text(t) for t in texts] == library(pieces)(texts)


def test_counts_of_a_vocabulary_table(spark):
    random.seed(6)
    rows = [(0, "<unk>", 0.0, "unknown"), *((i, piece, -float(i % 3 + 1), "normal") for i, piece in enumerate(["a", "b", "▁", "▁a", "ab", "▁ab", "ba"], 1))]
    pieces = pieces_of(spark.createDataFrame(rows, "piece_id long, piece string, score double, kind string"))
    assert ("<unk>", 0.0) not in pieces and len(pieces) == 7
    tokenizer = Tokenizer(models.Unigram([(piece, score) for _, piece, score, _ in rows], unk_id=0))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    texts = ["".join(random.choices("aabb中é ", k=random.randrange(1, 14))) for _ in range(500)]
    counts = WordCounts(pieces)
    assert [counts.of_text(t) for t in texts] == [len(tokenizer.encode(t).ids) for t in texts]
