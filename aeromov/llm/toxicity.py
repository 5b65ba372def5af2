"""Toxic spans and document scores from a linear-chain conditional random field.

Only documents are labelled, so the training tokens are labelled first: a token
of a toxic document counts as toxic when its word or one of its stems stands in
many more toxic than clean documents. A two-label chain is fitted to these
tokens. Every document is one chain, however long: forward-backward gives each word's probability of
being toxic; these are summed up to a document score, and the words above one
half are the offending spans.

The model is fitted on the driver to a bounded number of labelled documents
(``Training``). Documents are read whole, in the fit and for their scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromov.llm.textbatch import WordReader, blocks, grams, letters_and_digits, lower_ascii, mixed, per_batch, schema_with

STEMS = (4, 5, 6, 7, 8)  # bytes
PIECE = 32  # words of a chain that are worked through at a time, side by side with all other pieces
SETTLED = 1e-9  # relative change of a piece's start that no longer counts
SLICE = 1 << 17  # words of whole documents that a step of the fit weighs at a time


@dataclass(frozen=True)
class Training:
    """Bounds and thresholds of the fit."""

    documents: int = 3000  # labelled documents at most, half of them toxic
    least_documents: int = 4  # toxic documents that a toxic word or stem needs
    least_share: float = 0.015  # of the toxic documents that it needs
    lift: float = 12.0  # times as frequent in toxic documents as in clean ones
    steps: int = 30


class TokenReader:
    """Words of a block of texts, with the features of each: its hash and its stems' hashes."""

    def __init__(self):
        self.words = WordReader(lower_ascii(), letters_and_digits())

    def read(self, data: np.ndarray, offsets: np.ndarray):
        words = self.words.read(data, offsets)
        features = np.zeros((len(words.hashes), 1 + len(STEMS)), np.uint64)
        if len(words.hashes):
            features[:, 0] = words.hashes
            terms = self.words.values[data] * self.words._powers[: len(data)]
            sums = np.concatenate([[np.uint64(0)], np.cumsum(terms, dtype=np.uint64)])
            sizes, back = words.ends - words.starts, self.words._inverses[words.starts]
            for column, size in enumerate(STEMS, 1):
                stem = (sums[np.minimum(words.starts + size, len(data))] - sums[words.starts]) * back
                features[:, column] = np.where(sizes >= size, mixed(stem + np.uint64(size)), np.uint64(0))
        return words, features


@dataclass
class Chain:
    """A two-label chain: toxic against clean log-odds of features, and of steps between labels."""

    vocabulary: np.ndarray  # sorted feature hashes
    weights: np.ndarray
    bias: float
    moves: np.ndarray  # log weight of moving from label a to label b
    calibration: np.ndarray  # of the document score: constant, largest probability, log of the sum

    def emissions(self, features: np.ndarray) -> np.ndarray:
        total = np.full(len(features), self.bias)
        if len(self.vocabulary):
            for column in features.T:
                at = np.minimum(np.searchsorted(self.vocabulary, column), len(self.vocabulary) - 1)
                total += np.where(self.vocabulary[at] == column, self.weights[at], 0.0)
        return total

    def marginals(self, emissions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return marginals_and_moves(emissions, bounds, self.moves)[0]

    def scores(self, marginals: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """A score in 0 to 1 for each row of words; a text without words has the lowest one."""
        return 1 / (1 + np.exp(-(summary(marginals, bounds) @ self.calibration)))


def summary(marginals: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Of each row: one, the largest probability, and the log of one plus the sum of the clear ones."""
    out = np.zeros((len(bounds) - 1, 3))
    out[:, 0] = 1
    some = np.flatnonzero(np.diff(bounds))
    if len(some):
        out[some, 1] = np.maximum.reduceat(marginals, bounds[some])
        out[some, 2] = np.log1p(np.add.reduceat(np.where(marginals > 0.1, marginals, 0), bounds[some]))
    return out


def running_odds(own: np.ndarray, bounds: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Toxic-to-clean odds of each word from its ``own`` odds and all words before it in its text.

    Texts are cut into pieces that are worked through side by side. A piece starts from
    the end of the one before it, so pieces are repeated until their starts no longer
    change. A start is soon forgotten, hence hardly any piece needs a third time.
    """
    counts, step = np.diff(bounds), np.exp(moves)
    pieces = -(-counts // PIECE)
    firsts, place = np.cumsum(pieces) - pieces, np.arange(len(own)) - np.repeat(bounds[:-1], counts)
    at = place % PIECE, np.repeat(firsts, counts) + place // PIECE
    grid = np.ones((PIECE, int(pieces.sum())))
    grid[at] = own
    odds, goes_on = grid.copy(), np.ones(grid.shape[1], bool)
    goes_on[firsts[counts > 0]] = False
    follow = lambda before: (step[0, 1] + before * step[1, 1]) / (step[0, 0] + before * step[1, 0])
    start, todo = np.where(goes_on, follow(0.0), 1.0), np.arange(grid.shape[1])
    while len(todo):
        part = grid[:, todo]
        part[0] *= start[todo]
        for t in range(1, PIECE):
            part[t] *= follow(part[t - 1])
        odds[:, todo] = part
        after = todo[todo + 1 < len(start)] + 1
        after = after[goes_on[after]]
        new = follow(odds[-1, after - 1])
        changed = np.abs(new - start[after]) > SETTLED * new
        start[after] = new
        todo = after[changed]
    return odds[at]


def neighbours(bounds: np.ndarray) -> np.ndarray:
    """The words that another word of the same text follows."""
    follows = np.ones(bounds[-1], bool)
    follows[bounds[1:][np.diff(bounds) > 0] - 1] = False
    return np.flatnonzero(follows)


def marginals_and_moves(emissions: np.ndarray, bounds: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's probability of being toxic, and the expected number of moves between the labels."""
    own, step = np.exp(np.clip(emissions, -30, 30)), np.exp(moves)
    forward = running_odds(own, bounds, moves)
    # the same from the end of each text: its own odds and all words after it
    backward = running_odds(own[::-1], bounds[-1] - bounds[::-1], moves.T)[::-1]
    odds = forward * backward / own
    first = neighbours(bounds)
    before, after = forward[first], backward[first + 1]
    joint = np.array([[np.full(len(first), step[0, 0]), step[0, 1] * after], [step[1, 0] * before, step[1, 1] * before * after]])
    return odds / (1 + odds), (joint / joint.sum((0, 1))).sum(2)


def label_tokens(features: np.ndarray, rows: np.ndarray, toxic: np.ndarray, training: Training) -> np.ndarray:
    """Whether each training token is toxic: it has a feature typical of toxic documents, and stands in one."""
    n_bad, n_good = max(1, toxic.sum()), max(1, (~toxic).sum())
    enough = max(training.least_documents, training.least_share * n_bad)
    found = np.zeros(len(features), bool)
    for column in features.T:  # one by one, which keeps the sorted copies small
        order = np.lexsort((rows, column))
        hashes, of = column[order], rows[order]
        first = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (of[1:] != of[:-1])])[: len(hashes)] & (hashes != 0)
        names, at = np.unique(hashes[first], return_inverse=True)
        bad = np.bincount(at, toxic[of[first]], len(names))
        good = np.bincount(at, ~toxic[of[first]], len(names))
        typical = names[(bad >= enough) & (bad / n_bad > training.lift * (good + 0.5) / n_good)]
        found |= np.isin(column, typical)
    return found & toxic[rows]


def slices(bounds: np.ndarray) -> list[tuple[slice, np.ndarray]]:
    """The words of consecutive whole documents, about ``SLICE`` at a time, with these documents' own bounds."""
    edges = np.unique(np.append(np.searchsorted(bounds, np.arange(0, max(1, bounds[-1]), SLICE)), len(bounds) - 1))
    return [(slice(bounds[a], bounds[b]), bounds[a : b + 1] - bounds[a]) for a, b in zip(edges[:-1], edges[1:])]


def fit(texts: list[str], toxic: np.ndarray, training: Training) -> Chain:
    """Fit a chain to documents and their labels. Without labels of both kinds every score is low."""
    reader, parts, counts = TokenReader(), [], []
    sketches = []
    for _, data, offsets in blocks(pa.array(texts, pa.string())):
        words, features = reader.read(data, offsets)
        parts.append(features)
        counts.append(np.diff(words.bounds))
        found, at = grams(words, 8, short=True)
        lowest = np.full(len(offsets) - 1, np.uint64(0))
        if len(found):
            rows = words.rows()[at]
            some = np.flatnonzero(np.diff(np.searchsorted(rows, np.arange(len(offsets)))))
            lowest[some] = np.minimum.reduceat(found, np.searchsorted(rows, some))
        sketches.append(lowest)
    none = np.zeros(0)
    if not parts or toxic.all() or not toxic.any():
        return Chain(none.astype(np.uint64), none, -9.0, np.zeros((2, 2)), np.array([-4.0, 0, 0]))
    # near copies, which share the lowest hash of their word runs, count once
    _, distinct = np.unique(np.concatenate(sketches), return_index=True)
    chosen = np.zeros(len(toxic), bool)
    chosen[distinct] = True
    first = 0
    for k, sizes in enumerate(counts):
        kept = chosen[first : first + len(sizes)]
        parts[k], counts[k] = parts[k][np.repeat(kept, sizes)], sizes[kept]
        first += len(sizes)
    features, counts, toxic = np.concatenate(parts), np.concatenate(counts), toxic[chosen]
    del parts, sketches
    bounds = np.concatenate([[0], np.cumsum(counts)])
    rows = np.repeat(np.arange(len(counts)), counts)
    labels = label_tokens(features, rows, toxic, training)

    # features of toxic tokens are the only ones with evidence to weigh
    vocabulary = np.unique(features[labels])
    vocabulary = vocabulary[vocabulary != 0]
    chain = Chain(vocabulary, np.zeros(len(vocabulary)), -4.0, np.zeros((2, 2)), np.zeros(3))
    tokens, places = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for column in features.T if len(vocabulary) else ():
        at = np.minimum(np.searchsorted(vocabulary, column), len(vocabulary) - 1)
        tokens.append(np.flatnonzero(vocabulary[at] == column))
        places.append(at[tokens[-1]])
    token, feature = np.concatenate(tokens), np.concatenate(places)
    del features, rows
    pairs = lambda a, b: np.array([[((1 - a) * (1 - b)).sum(), ((1 - a) * b).sum()], [(a * (1 - b)).sum(), (a * b).sum()]])
    first = neighbours(bounds)
    seen_pairs = pairs(labels[first].astype(float), labels[first + 1].astype(float))
    weigh = lambda: chain.bias + np.bincount(token, chain.weights[feature], len(labels))
    speed, speed_bias, speed_moves = np.full(len(vocabulary), 1e-6), 1e-6, np.full((2, 2), 1e-6)
    for _ in range(training.steps):
        emissions, error, moved = weigh(), np.zeros(len(labels)), np.zeros((2, 2))
        for words, within in slices(bounds):
            expected, expected_moves = marginals_and_moves(emissions[words], within, chain.moves)
            error[words] = labels[words] - expected
            moved += expected_moves
        slope = np.bincount(feature, error[token], len(vocabulary)) - 0.05 * chain.weights
        slope_moves = seen_pairs - moved - chain.moves
        speed, speed_bias, speed_moves = speed + slope**2, speed_bias + error.sum() ** 2, speed_moves + slope_moves**2
        chain.weights = chain.weights + 0.7 * slope / np.sqrt(speed)
        chain.bias += 0.7 * error.sum() / np.sqrt(speed_bias)
        chain.moves = chain.moves + 0.3 * slope_moves / np.sqrt(speed_moves)

    emissions = weigh()
    facts = np.concatenate([summary(chain.marginals(emissions[words], within), within) for words, within in slices(bounds)])
    chain.calibration = np.array([-2.0, 0.0, 0.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-(facts @ chain.calibration)))
        curve = (facts * (p * (1 - p))[:, None]).T @ facts + np.eye(3) * 0.5
        chain.calibration = chain.calibration + np.linalg.solve(curve, facts.T @ (toxic - p) - 0.5 * chain.calibration)
    return chain


def sample_labels(labels: DataFrame, training: Training) -> DataFrame:
    """At most half of ``training.documents`` label rows of each kind, chosen by a hash of the id."""
    kinds = [labels.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id") for kind in (0, 1)]
    return kinds[0].limit(training.documents // 2).unionByName(kinds[1].limit(training.documents // 2))


def fit_toxicity(documents: DataFrame, labels: DataFrame, training: Training = Training()) -> Chain:
    """Fit a chain to the documents (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``toxic``) marks."""
    chosen = sample_labels(labels.select("doc_id", "toxic"), training)
    text = F.coalesce("text", F.lit("")).alias("text")
    # the number of labels is bounded, so they are sent to the documents
    rows = documents.select("doc_id", text).join(F.broadcast(chosen), "doc_id").orderBy("doc_id").limit(2 * training.documents)
    found = rows.select("text", "toxic").toPandas()
    return fit(found["text"].tolist(), found["toxic"].to_numpy() == 1, training)


def score_toxicity(documents: DataFrame, chain: Chain) -> DataFrame:
    """``documents`` with ``score`` (0 to 1) and ``toxic_spans``.

    ``toxic_spans`` lists the (first, end) code points of each word that is more
    likely toxic than not. Null and empty texts have no spans and the lowest
    score. Columns of ``documents`` with these names are replaced.
    """
    added = ("score", "toxic_spans")
    documents = documents.select([c for c in documents.columns if c not in added])
    given = documents.sparkSession.sparkContext.broadcast(chain)

    def start():
        chain, reader = given.value, TokenReader()

        def score(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            scores, spans = [], [[] for _ in range(batch.num_rows)]
            for first, data, offsets in blocks(batch.column("text")):
                words, features = reader.read(data, offsets)
                marginals = chain.marginals(chain.emissions(features), words.bounds)
                scores.append(chain.scores(marginals, words.bounds))
                if len(toxic := np.flatnonzero(marginals > 0.5)):
                    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                    rows = np.searchsorted(words.bounds, toxic, side="right") - 1
                    begin = points[offsets[rows]]
                    for row, a, b in zip(rows, points[words.starts[toxic]] - begin, points[words.ends[toxic]] - begin):
                        spans[first + row].append([int(a), int(b)])
            arrays = [pa.array(np.concatenate(scores)), pa.array(spans, pa.list_(pa.list_(pa.int32())))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *arrays], [*batch.schema.names, *added])

        return score

    return documents.mapInArrow(per_batch(start), schema_with(documents, "score double, toxic_spans array<array<int>>"))
