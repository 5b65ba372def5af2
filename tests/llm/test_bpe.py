"""BPE ids against the tokenizer library with the split pattern, and exact round trips."""

import random
from itertools import accumulate

import numpy as np
import tiktoken

from aeromov.llm import bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = ["'", "s", "t", "re", "ve", "ll", "d", "m", " ", "  ", "\n", " ", "é", "9", "!", "a", "\t", "😀", "\0", "中", "''", "<|endoftext|>"]


def test_ids_and_decoded_bytes(spark):
    random.seed(7)
    texts = ["".join(random.choices(PARTS, k=random.randrange(14))) for _ in range(4000)]
    texts += [None, "", "word " * 200_000, "x" * 50_000, *texts[:5]]
    ranks = bpe.read_ranks(bpe.default_ranks_path())
    library = tiktoken.Encoding("library", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, decoded string")
    rows = bpe.encode_texts(documents, bpe.default_ranks_path()).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
        tokens = library.decode_tokens_bytes(library.encode_ordinary(text))
        assert np.frombuffer(row.token_offsets, "<u4").tolist() == [0, *accumulate(map(len, tokens))][: len(tokens)]
    assert bpe.encode_texts(documents.limit(0), bpe.default_ranks_path()).count() == 0


def test_a_run_of_tokens_decodes_to_its_part_of_the_text():
    encoder = bpe.Encoder(bpe.read_ranks(bpe.default_ranks_path()), bpe.code_point_classes())
    data = "Añadir 12 cosas, y nada más".encode()
    (ids,) = encoder.encode(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
    offsets = encoder.offsets(ids)
    assert encoder.decode(ids[8:20], offsets[2:5]) == data[offsets[2] : offsets[5]]


def test_code_points_of_every_class_split_alike():
    ranks = bpe.read_ranks(bpe.default_ranks_path())
    library = tiktoken.Encoding("library", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder = bpe.Encoder(ranks, bpe.code_point_classes())
    points = [c for c in range(0, 0x110000, 7) if not 0xD800 <= c < 0xE000]
    for at in range(0, len(points), 4000):
        text = "".join(f"a{chr(c)}a 1{chr(c)} !{chr(c)}" for c in points[at : at + 4000])
        data = np.frombuffer(text.encode(), np.uint8)
        (ids,) = encoder.encode(data, np.array([0, len(data)]))
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
