"""Code length of texts under context-tree weighting.

Each byte is coded as eight binary decisions. For every decision a tree of contexts grows
backwards over the bytes before it (see ``byte_models``), and every node of the tree holds a
Krichevsky-Trofimov estimate from the zeros and ones seen there. From the deepest contexts up, a
node's weighted probability is the mean of its own estimate and the product of its children's.
From the root down, these weights say how far each depth is to be trusted for the next decision,
so the prediction mixes all depths.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.llm import byte_models

DEPTH = 6
LN_HALF = math.log(0.5)
_HALVES = np.array([math.lgamma(n + 0.5) for n in range(4096)])
_WHOLES = np.array([math.lgamma(n + 1.0) for n in range(4096)])


def _log_gamma(n: np.ndarray, shift: float, table: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function at n + shift: a table for small n, Stirling's series beyond."""
    small = table[np.minimum(n, len(table) - 1).astype(np.int64)]
    large = np.flatnonzero(n >= len(table))
    x = n[large] + shift
    small[large] = (x - 0.5) * np.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x)
    return small


def estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Natural logarithm of the Krichevsky-Trofimov probability of any order of these decisions."""
    return _log_gamma(zeros, 0.5, _HALVES) + _log_gamma(ones, 0.5, _HALVES) - _log_gamma(zeros + ones, 1.0, _WHOLES) - math.log(math.pi)


class _Decisions:
    """The nodes of one of the eight decisions at all levels, from ``top`` to the deepest contexts.

    ``weights`` are the weighted probabilities of the deepest nodes (one for each gram), where
    these have longer contexts elsewhere.
    """

    def __init__(self, found: list[np.ndarray], parents: list[np.ndarray], uses: list[np.ndarray], place: int, weights: np.ndarray | None = None):
        self.node, self.up, self.stop, self.one, children = [], [], [], [], None
        for level in range(len(found) - 1, -1, -1):
            grams = found[level]
            key = grams >> (8 - place)
            new = np.concatenate([[True], key[1:] != key[:-1]])
            starts, node = np.flatnonzero(new), np.cumsum(new) - 1
            if children is not None:
                self.up.insert(0, node[parents[level][first]])
                children = np.bincount(self.up[0], children, len(starts))
            ones = np.add.reduceat(uses[level] * (grams >> (7 - place) & 1), starts)
            both = np.add.reduceat(uses[level], starts)
            own = estimate(both - ones, ones)
            if children is None:
                weighted, stop = (own, np.ones(len(own))) if weights is None else (weights[starts], np.zeros(len(own)))
            else:
                weighted = np.logaddexp(own, children) + LN_HALF
                stop = np.exp(own + LN_HALF - weighted)
            self.node.insert(0, node)
            self.stop.insert(0, stop)
            self.one.insert(0, (ones + 0.5) / (both + 1))
            children, first = weighted, starts
        self.weights = weighted[self.node[0]]

    def mixed(self, mixed: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chance of a one at the deepest level's grams, and the trust left for longer contexts.

        Both start with what shorter contexts say of each gram at the top.
        """
        starts = np.flatnonzero(np.diff(self.node[0], prepend=-1))
        mixed, left = mixed[starts], left[starts]
        for level, (stop, one) in enumerate(zip(self.stop, self.one)):
            if level:
                mixed, left = mixed[self.up[level - 1]], left[self.up[level - 1]]
            mixed, left = mixed + left * stop * one, left * (1 - stop)
        return mixed[self.node[-1]], left[self.node[-1]]


def _uses(parents: list[np.ndarray], uses: np.ndarray) -> list[np.ndarray]:
    """Uses of the grams of every level."""
    found = [uses]
    for parent in parents[::-1]:
        found.insert(0, np.bincount(parent, found[0]))
    return found


class ContextTree:
    """A model for ``byte_models`` that mixes the contexts of all lengths.

    The trees of a shard take many times the memory of its grams, so they grow in runs, one after another.
    """

    def rise(self, grams: np.ndarray, uses: np.ndarray, depth: int) -> np.ndarray:
        sums = []
        for run in byte_models.runs(grams, depth):
            found, parents = byte_models.levels(grams[run], depth, byte_models.SHARED)
            each = _uses(parents, uses[run])
            sums.append(np.stack([each[0], *(_Decisions(found, parents, each, place).weights for place in range(8))]))
        return np.concatenate(sums, axis=1).ravel()

    def join(self, shards: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
        grams = np.concatenate([grams for grams, _ in shards])
        sums = np.concatenate([sums.reshape(9, -1) for _, sums in shards], axis=1)
        order = np.argsort(grams)
        found, parents = byte_models.levels(grams[order], byte_models.SHARED, 0)
        uses, above = _uses(parents, sums[0, order]), np.empty((16, len(grams)))
        for place in range(8):
            tree = _Decisions(found, parents, uses, place, sums[place + 1, order])
            above[2 * place:2 * place + 2, order] = tree.mixed(np.zeros(len(found[0])), np.ones(len(found[0])))
        return [part.ravel() for part in np.split(above, np.cumsum([len(grams) for grams, _ in shards])[:-1], axis=1)]

    def score(self, grams: np.ndarray, uses: np.ndarray, depth: int, above: np.ndarray) -> np.ndarray:
        above, scores, start = above.reshape(8, 2, -1), np.zeros(len(grams)), 0
        for run in byte_models.runs(grams, depth):
            found, parents = byte_models.levels(grams[run], depth, byte_models.SHARED)
            each, end = _uses(parents, uses[run]), start + len(found[0])
            for place in range(8):
                one, _ = _Decisions(found, parents, each, place).mixed(*above[place, :, start:end])
                scores[run] += np.log10(np.where(grams[run] >> (7 - place) & 1, one, 1 - one))
            start = end
        return scores


def score_texts(docs: DataFrame, doc_id: Column, text: Column, learn: Column, depth: int = DEPTH) -> DataFrame:
    """Log10 probabilities of all whole texts under a context tree learned where ``learn`` is true.

    See ``byte_models.score_documents`` for the columns. Code length per byte is
    ``-score * log2(10) / n_bytes``. ``depth`` is 2 to 7.
    """
    return byte_models.score_documents(docs, doc_id, text, learn, F.lit(""), depth, ContextTree(), count_words=True)
