"""Token counts of a unigram tokenizer, without making the tokens.

A unigram tokenizer cuts a word into the vocabulary pieces with the best total
score. An Aho-Corasick automaton lists the pieces that end at each character;
dynamic programming over them keeps the best score and its number of pieces,
and nothing else. Words are cut one by one, so a frequent word is counted once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from aeromov.llm.textbatch import per_batch, schema_with

MARK = "▁"  # stands for the space before a word
UNKNOWN_PENALTY = 10.0
KEPT_WORDS = 400_000


def read_pieces(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a sentencepiece model file, in the order of their ids."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


class WordCounts(dict):
    """Number of pieces of each word; counted when first asked for.

    The tie rules are those of the ``tokenizers`` library: of equal scores the
    longer last piece stays. A character that is no piece costs ``UNKNOWN_PENALTY``
    more than the worst piece. It counts as its UTF-8 bytes if these have pieces, such as
    ``<0x41>``; else a run of such characters counts as one unknown piece.
    """

    def __init__(self, pieces: list[tuple[str, float]]):
        import ahocorasick

        self.matches = ahocorasick.Automaton()
        for piece, score in pieces:
            if piece:
                self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.single = {piece for piece, _ in pieces if len(piece) == 1}
        self.byte_pieces = any(piece == "<0x41>" for piece, _ in pieces)
        self.unknown = min((score for _, score in pieces), default=0.0) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> int:
        scores: list[float | None] = [0.0] + [None] * len(word)
        counts = [0] * (len(word) + 1)
        unknown = [False] * (len(word) + 1)  # whether the best pieces end with an unknown one
        ends: list[list[tuple[int, float]]] = [[] for _ in word]
        for last, match in self.matches.iter(word):
            ends[last].append(match)
        for last, character in enumerate(word):
            best, count = None, 0
            for length, score in sorted(ends[last], reverse=True):
                before = last + 1 - length
                total = scores[before] + score
                if best is None or total > best:
                    best, count = total, counts[before] + 1
            if character not in self.single:
                total = scores[last] + self.unknown
                if best is None or total > best:
                    more = len(character.encode()) if self.byte_pieces else int(not unknown[last])
                    best, count, unknown[last + 1] = total, counts[last] + more, True
            scores[last + 1], counts[last + 1] = best, count
        if len(self) >= KEPT_WORDS:
            self.clear()
        if len(word) <= 64:
            self[word] = counts[-1]
        return counts[-1]

    def of_text(self, text: str) -> int:
        """Pieces of a whole text: each space opens a word, and so does the text's start."""
        if not text:
            return 0
        words = text.replace(MARK, " ").split(" ")
        if not words[0]:
            del words[0]
        return sum(self[MARK + word] for word in words)


def pieces_of(vocabulary: DataFrame) -> list[tuple[str, float]]:
    """Pieces and scores of a vocabulary table (``piece``, ``score``, ``kind``), without the unknown piece.

    A tokenizer's vocabulary is small: it is held whole in every task.
    """
    return [(row["piece"], row["score"]) for row in vocabulary.where("kind = 'normal'").select("piece", "score").collect()]


def count_tokens(documents: DataFrame, pieces: list[tuple[str, float]]) -> DataFrame:
    """``documents`` with ``n_tokens``, the number of pieces of ``text``; 0 for null and empty texts.

    A column of that name is replaced.
    """
    documents = documents.select([c for c in documents.columns if c != "n_tokens"])
    given = documents.sparkSession.sparkContext.broadcast(pieces)

    def start():
        counts = WordCounts(given.value)

        def count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            found = pa.array([counts.of_text(text) for text in batch.column("text").to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, "n_tokens"])

        return count

    return documents.mapInArrow(per_batch(start), schema_with(documents, "n_tokens bigint"))


def default_model_path(name: str = "piece_bpe_32k.model") -> str:
    """A model file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
