"""Byte-level BPE encoding and decoding with a tiktoken rank file.

Texts are cut into the pieces of the usual split pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

without a regular expression: code points become classes (letter, number, white
space, other), and array operations over a whole block of texts find where
pieces begin. Every piece is then merged on its own, and merged pieces are kept,
so a frequent word costs one lookup. Each token keeps its place in the text, and
decoding puts the tokens' bytes back there.
"""

from __future__ import annotations

import base64
import os
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aeromov.llm.textbatch import blocks, per_batch, schema_with

OTHER, LETTER, NUMBER, SPACE, EDGE = range(5)
KEPT_PIECES = 400_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def code_point_classes() -> np.ndarray:
    """The class of every Unicode code point, by the Unicode version of the tokenizer library."""
    import tiktoken

    every = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    single_bytes = {bytes([b]): b for b in range(256)}
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        # only what the pattern matches is encoded, here as single bytes
        found = tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
        matched = bytes(found.encode_ordinary(every)).decode()
        classes[np.frombuffer(matched.encode("utf-32-le"), np.uint32)] = kind
    return classes


def piece_starts(points: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Whether each code point begins a piece. ``classes`` is EDGE between texts.

    Each code point acts on the splitter's state. All but one kind of these
    actions forget the state before them, so only the neighbours decide; the
    letters after an apostrophe need its position, which a running maximum (the
    composition of these actions) carries to them.
    """
    before = np.concatenate([[EDGE], classes[:-1]]).astype(np.uint8)
    after = np.concatenate([classes[1:], [EDGE]]).astype(np.uint8)
    blank = points == 32
    follows_blank = np.concatenate([[False], blank[:-1]]) & (before == SPACE)
    solid = classes < SPACE
    # white space begins a piece after other text; its last character does before other text
    starts = (classes == SPACE) & ((before != SPACE) | (after < SPACE))
    starts |= solid & (classes != before) & ~follows_blank
    starts |= classes == EDGE
    quotes = starts & (points == ord("'"))
    if quotes.any():
        index = np.arange(len(points))
        since = index - np.maximum.accumulate(np.where(quotes, index, -4))
        at = np.flatnonzero(quotes)
        padded = np.concatenate([points, [0, 0]])
        one, two = padded[at + 1], padded[at + 2]
        tail = np.isin(one, [ord(c) for c in "stmd"]).astype(np.int64)
        for first, second in ("re", "ve", "ll"):
            tail[(one == ord(first)) & (two == ord(second))] = 2
        tails = np.zeros(len(points), np.int64)
        tails[at] = tail
        tails = tails[np.maximum(index - since, 0)]
        starts &= ~((since > 0) & (since <= tails))
        starts |= (since == tails + 1) & (tails > 0)
    return starts


class Encoder:
    """Encodes and decodes blocks of texts; merged pieces are kept between calls."""

    def __init__(self, ranks: dict[bytes, int], classes: np.ndarray):
        import tiktoken

        # the pattern takes any text whole: a piece is merged as it stands
        merges = tiktoken.Encoding("pieces", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self.classes = classes
        tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.firsts = np.cumsum(self.sizes) - self.sizes

        class Pieces(dict):
            def __missing__(self, piece: bytes) -> bytes:
                ids = np.asarray(merges.encode_ordinary(piece.decode()), "<u4").tobytes()
                if len(self) >= KEPT_PIECES:
                    self.clear()
                if len(piece) <= 64:
                    self[piece] = ids
                return ids

        self.pieces = Pieces()

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        raw = data.tobytes()
        points = np.frombuffer(raw.decode("utf-8", "surrogatepass").encode("utf-32-le", "surrogatepass"), np.uint32)
        widths = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
        places = np.concatenate([[0], np.cumsum(widths)])
        firsts = np.searchsorted(places, offsets)
        # a text's edge stands before its first code point
        at = firsts[:-1]
        edged = np.insert(points, at, 0)
        classes = np.insert(self.classes[points], at, EDGE)
        starts = np.delete(piece_starts(edged, classes), at + np.arange(len(at)))
        cuts = places[np.flatnonzero(starts)]
        bounds = np.searchsorted(cuts, offsets).tolist()
        cuts = [*cuts.tolist(), len(raw)]
        of = self.pieces.__getitem__
        for a, b in zip(bounds, bounds[1:]):
            # a text ends where the next one's first piece begins
            yield b"".join([of(raw[i:j]) for i, j in zip(cuts[a:b], cuts[a + 1 : b + 1])])

    def offsets(self, ids: bytes) -> np.ndarray:
        """Where each token begins among the text's UTF-8 bytes."""
        sizes = self.sizes[np.frombuffer(ids, "<u4")]
        return np.cumsum(sizes) - sizes

    def decode(self, ids: bytes, offsets: np.ndarray) -> bytes:
        """UTF-8 bytes of a run of tokens, from their ids and offsets in the text."""
        tokens = np.frombuffer(ids, "<u4")
        if not len(tokens):
            return b""
        sizes, offsets = self.sizes[tokens], offsets - offsets[0]
        source = np.repeat(self.firsts[tokens] - offsets, sizes)
        return self.token_bytes[source + np.arange(len(source))].tobytes()


def encode_texts(documents: DataFrame, ranks_path: str) -> DataFrame:
    """``documents`` with ``token_ids``, ``token_offsets`` and ``decoded`` bytes.

    Ids and offsets are little-endian unsigned 32-bit integers; an offset says where a
    token begins among the text's UTF-8 bytes. ``text`` is encoded whole, however long,
    and without special tokens; null counts as empty and gives no ids. Any other columns
    stay as they are, except those with the added names, which are replaced.
    """
    added = ("token_ids", "token_offsets", "decoded")
    session = documents.sparkSession
    given = session.sparkContext.broadcast((read_ranks(ranks_path), code_point_classes()))
    documents = documents.select([c for c in documents.columns if c not in added])

    def start():
        encoder = Encoder(*given.value)

        def encode(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for first, data, offsets in blocks(batch.column("text")):
                ids = list(encoder.encode(data, offsets))
                offsets = [encoder.offsets(of_text) for of_text in ids]
                decoded = map(encoder.decode, ids, offsets)
                values = (ids, (places.astype("<u4").tobytes() for places in offsets), decoded)
                part = batch.slice(first, len(ids))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *(pa.array(v, pa.binary()) for v in values)], [*part.schema.names, *added]
                )

        return encode

    return documents.mapInArrow(per_batch(start), schema_with(documents, "token_ids binary, token_offsets binary, decoded binary"))


def default_ranks_path(name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """A rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
