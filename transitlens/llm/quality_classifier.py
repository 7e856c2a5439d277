"""Quality classes from perplexity under an n-gram model of trusted text.

The model is an interpolated modified Kneser-Ney model of bytes (see ``byte_models`` for its
grams), one for each language. Counts are sharded by context, and joined with the shorter contexts'
counts they give the discounted probabilities. A document whose perplexity lies above its
language's threshold is rejected. The threshold comes from a high quantile of trusted documents
that the model hasn't learned from.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.llm import byte_models
from transitlens.llm.staging import staged

DEPTH = 5
TRUSTED_DOCUMENTS = 20_000
QUANTILE = 0.99
MARGIN = 1.5


def continued(parents: list[np.ndarray], counts: np.ndarray) -> list[np.ndarray]:
    """Counts of every level: how many longer grams with a count end in each one."""
    found = [counts]
    for parent in parents[::-1]:
        found.insert(0, np.bincount(parent, found[0] > 0))
    return found


def tally(counts: np.ndarray) -> np.ndarray:
    """How many grams have a count of one, two, three and four."""
    return np.array([np.count_nonzero(counts == i) for i in range(1, 5)], float)


def discounts(n: np.ndarray) -> np.ndarray:
    """The discounts for counts of nought, one, two, and three or more, from how many grams have each count."""
    y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.0
    return np.array([0.0, *(min(i, max(0.0, i - (i + 1) * y * n[i] / n[i - 1])) if n[i - 1] else 0.5 for i in (1, 2, 3))])


def chances(grams: np.ndarray, counts: np.ndarray, discount: np.ndarray, below: np.ndarray) -> np.ndarray:
    """The probability of sorted grams, given that of the grams one byte shorter."""
    taken = discount[np.minimum(counts, 3).astype(int)]
    context = grams >> 8
    new = np.concatenate([[True], context[1:] != context[:-1]])
    starts, place = np.flatnonzero(new), np.cumsum(new) - 1
    total, freed = np.add.reduceat(counts, starts)[place], np.add.reduceat(taken, starts)[place]
    return np.where(total > 0, (counts - taken + freed * below) / np.maximum(total, 1), below)


class KneserNey:
    """An interpolated modified Kneser-Ney model for ``byte_models``."""

    def rise(self, grams: np.ndarray, uses: np.ndarray, depth: int) -> np.ndarray:
        counts = continued(byte_models.levels(grams, depth, byte_models.SHARED)[1], uses)
        return np.concatenate([*map(tally, counts[1:]), counts[0]])

    def join(self, shards: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
        grams = np.concatenate([grams for grams, _ in shards])
        longer = sum(sums[:len(sums) - len(grams)] for grams, sums in shards).reshape(-1, 4)
        order = np.argsort(grams)
        found, parents = byte_models.levels(grams[order], byte_models.SHARED, 0)
        counts = continued(parents, np.concatenate([sums[len(sums) - len(grams):] for grams, sums in shards])[order])
        chance = np.full(len(found[0]), 1 / 256)
        for level, count in enumerate(counts):
            chance = chances(found[level], count, discounts(tally(count)), chance[parents[level - 1]] if level else chance)
        above = np.empty(len(grams))
        above[order] = chance
        taken = np.concatenate([[], *map(discounts, longer)])
        return [np.concatenate([taken, part]) for part in np.split(above, np.cumsum([len(grams) for grams, _ in shards])[:-1])]

    def score(self, grams: np.ndarray, uses: np.ndarray, depth: int, above: np.ndarray) -> np.ndarray:
        found, parents = byte_models.levels(grams, depth, byte_models.SHARED)
        counts, taken, chance = continued(parents, uses), *np.split(above, [4 * len(parents)])
        for level, discount in enumerate(taken.reshape(-1, 4), 1):
            chance = chances(found[level], counts[level], discount, chance[parents[level - 1]])
        return np.log10(chance)


def classify(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", language: str = "lang",
             trusted_documents: int = TRUSTED_DOCUMENTS, depth: int = DEPTH) -> DataFrame:
    """One row per document: doc_id, lang, perplexity (per byte), threshold and kept.

    ``labels`` has a row (doc_id) for each trusted document. Half of at most ``trusted_documents``
    of them, chosen by a hash, train the model. All others set the thresholds.
    Null and empty texts have a perplexity too. A language without trusted documents has no
    threshold, and its documents are kept. Repeated rows are classified once each.
    """
    order = F.xxhash64("trusted_id")
    trusted = labels.select(labels[doc_id].alias("trusted_id")).where("trusted_id is not null").distinct()
    learned = staged(trusted.orderBy(order, "trusted_id").limit(trusted_documents).where(order % 2 == 0).withColumn("learn", F.lit(True)), "learned")
    rows = docs.select(*(F.col(c).alias(n) for c, n in ((doc_id, "id"), (text, "text"), (language, "lang"))))
    rows = rows.join(F.broadcast(learned), F.col("id") == F.col("trusted_id"), "left")
    scores = byte_models.score_documents(rows, F.col("id"), F.col("text"), F.col("learn"), F.col("lang"), depth, KneserNey())
    perplexity = F.pow(F.lit(10.0), -F.col("score") / F.col("n_bytes"))
    scores = staged(scores.select("doc_id", F.col("family").alias("lang"), perplexity.alias("perplexity")), "perplexity")
    others = trusted.join(F.broadcast(learned), "trusted_id", "left_anti")
    tested = scores.join(others, F.col("doc_id") == F.col("trusted_id"))
    thresholds = tested.groupBy("lang").agg((F.percentile_approx("perplexity", QUANTILE, 1000) * MARGIN).alias("threshold"))
    return scores.join(thresholds, "lang", "left").select(
        "doc_id", "lang", "perplexity", "threshold", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True)).alias("kept"))
