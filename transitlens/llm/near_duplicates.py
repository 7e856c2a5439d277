"""Classes of near-duplicate texts, by ProbMinHash signatures, banding and verification.

A text is a weighted set of shingles of five words. Every shingle is a Poisson process whose
rate is its weight: its arrivals fall into random registers, and each register keeps the
earliest one. A shingle stops once its next arrival comes later than all registers. Two texts
agree in a register with the probability Jaccard similarity of their sets.

Texts that agree in a whole band of registers share a bucket. A bucket's texts are compared with
its leader only, never with each other; what is in the leader's class afterwards is settled, and
the others go on with more leaders until every bucket is one class or has had all its leaders.
Two bits of every register tell cheaply which pairs are far apart: a pair at the limit differs
in more than ``MOST_DIFFERENT`` of 320 registers about once in 20,000 times, far less often than
it shares no bucket. All other comparisons are exact, and no pair is compared twice. Copies of a
text are told by a digest and take part once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.llm.staging import staged

WORDS = 5
SIMILARITY = 0.8
ROUNDING = 1e-9
BANDS, ROWS = 40, 8
MOST_DIFFERENT = 74
MORE_LEADERS, MOST_LEADERS = 16, 1_000
BYTES_AT_ONCE = 1 << 22
SKETCH = "uid long, doc_id string, digest binary, bands array<long>, bits array<long>, shingles binary"


def _mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles (hashes) and how often each occurs; a shorter text is one shingle."""
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(1, len(words) - WORDS + 1)
    joined = np.zeros(n, np.uint64)
    for i in range(min(WORDS, len(words))):
        joined = _mixed(joined * np.uint64(31) + hashes[i:i + n])
    return np.unique(joined >> np.uint64(32), return_counts=True)


def signature(elements: np.ndarray, weights: np.ndarray, registers: int = BANDS * ROWS) -> np.ndarray:
    """For each register the element that arrives first."""
    first, winner = np.full(registers, np.inf), np.zeros(registers, np.uint64)
    elements, now, turn = elements.astype(np.uint64), np.zeros(len(elements)), 0
    while len(elements):
        # A few arrivals at once where there are fewer elements than registers.
        turns = np.arange(turn, turn := turn + max(1, 2 * registers // len(elements)), dtype=np.uint64)
        random = _mixed(elements[:, None] + (turns + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
        waits = -np.log(((random >> np.uint64(11)).astype(float) + 0.5) / 2.0**53) / weights[:, None]
        times = now[:, None] + np.cumsum(waits, axis=1)
        latest_first = np.argsort(-times, axis=None)
        place = (_mixed(random) % np.uint64(registers)).ravel()[latest_first].astype(int)
        arrival, who = np.full(registers, np.inf), np.zeros(registers, np.uint64)
        arrival[place] = times.ravel()[latest_first]
        who[place] = np.repeat(elements, len(turns))[latest_first]
        winner = np.where(arrival < first, who, winner)
        first = np.minimum(arrival, first)
        going = times[:, -1] < first.max()
        elements, weights, now = elements[going], weights[going], times[going, -1]
    return winner


def register_bits(winner: np.ndarray) -> np.ndarray:
    """Two random bits of each register's element: all first bits in 64-bit integers, then all second ones."""
    salted = _mixed(winner + np.arange(1, len(winner) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return np.packbits(np.stack([salted & np.uint64(1), salted & np.uint64(2)]).astype(bool)).view(np.int64)


def packed(elements: np.ndarray, counts: np.ndarray) -> bytes:
    """The number of elements, the elements and, unless all are one, their counts."""
    return np.concatenate([[len(elements)], elements, counts if counts.max() > 1 else []]).astype("<u4").tobytes()


def _joined(sets: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Elements of all sets, each marked with its set's number, their counts, and each set's sum of counts."""
    arrays = [np.frombuffer(data, "<u4") for data in sets]
    sizes = np.array([a[0] for a in arrays], int)
    owners = np.repeat(np.arange(len(sets)), sizes)
    elements = np.concatenate([a[1:1 + n] for a, n in zip(arrays, sizes)])
    counts = np.concatenate([a[1 + n:] if len(a) > 1 + n else np.ones(n, "<u4") for a, n in zip(arrays, sizes)]).astype(float)
    return (owners.astype(np.uint64) << np.uint64(32)) | elements, counts, np.bincount(owners, counts, len(sets))


def similarities(a: Sequence[bytes], b: Sequence[bytes]) -> np.ndarray:
    """The probability Jaccard similarity of each pair of packed sets; plain Jaccard if all counts are one."""
    (in_a, v, sum_a), (in_b, w, sum_b) = _joined(a), _joined(b)
    place = np.minimum(np.searchsorted(in_b, in_a), len(in_b) - 1)
    common = in_b[place] == in_a
    pair, v, w = (in_a[common] >> np.uint64(32)).astype(int), v[common], w[place[common]]
    order = np.lexsort((v / w, pair))
    v, w = v[order], w[order]
    # Sums over the common elements of the same pair that come earlier in this order.
    starts = np.searchsorted(pair, pair)
    before = lambda x: (total := np.cumsum(x) - x) - total[starts]
    common_b = np.bincount(pair, w, len(a))
    from_a, from_b = sum_a[pair] - before(v), (sum_b - common_b)[pair] + before(w)
    return np.bincount(pair, 1 / (from_a / v + from_b / w), len(a))


def sketches(docs: DataFrame, doc_id: Column, text: Column) -> DataFrame:
    """Digest, band hashes and shingles of every text, written to the shared folder."""

    def sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        uid = TaskContext.get().partitionId() << 33
        for batch in batches:
            rows = []
            for text in batch.pop("text"):
                elements, counts = shingles(text)
                winner = signature(elements, counts)
                bands = winner.reshape(BANDS, ROWS)
                keys = [xxhash.xxh3_64_intdigest(band.tobytes(), seed=i) - (1 << 63) for i, band in enumerate(bands)]
                rows.append((xxhash.xxh3_128_digest(text.encode()), keys, register_bits(winner), packed(elements, counts)))
            out = pd.DataFrame(rows, columns=["digest", "bands", "bits", "shingles"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            out.insert(0, "uid", np.arange(uid, uid := uid + len(out)))
            yield out

    rows = docs.select(doc_id.cast("string").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    return staged(rows.mapInPandas(sketched, SKETCH), "sketches")


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node: (a, b) to (node, class)."""
    both = staged(links.select(F.col("a").alias("node"), F.col("b").alias("other"))
                  .union(links.select("b", "a")).distinct(), "links")
    classes = staged(both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("class")), "classes")
    while True:
        heard = both.join(classes.withColumnsRenamed({"node": "other"}), "other").groupBy("node").agg(F.min("class").alias("heard"))
        jumps = classes.select(F.col("node").alias("class"), F.col("class").alias("further"))
        step = classes.join(heard, "node").join(jumps, "class", "left")
        better = F.least("class", "heard", "further")
        step = staged(step.select("node", better.alias("class"), (better < F.col("class")).alias("moved")), "classes")
        classes = step.select("node", "class")
        if step.where("moved").isEmpty():
            return classes


def links(texts: DataFrame) -> DataFrame:
    """Classes of linked texts, (node, class), from (node, bands, bits, shingles)."""
    buckets = texts.select("node", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    pool = buckets.join(shared, "bucket").join(texts.select("node", "bits"), "node").withColumn("class", F.col("node"))
    pool = staged(pool, "pool")
    needed = staged(texts.join(pool.select("node").distinct(), "node").select("node", "shingles"), "candidates")
    found, met, leaders = None, None, 1

    @F.pandas_udf("double")
    def compared(a: pd.Series, b: pd.Series) -> pd.Series:
        ends = np.cumsum(a.str.len() + b.str.len()) // BYTES_AT_ONCE
        parts = [similarities(a[ends == end].to_list(), b[ends == end].to_list()) for end in ends.unique()]
        return pd.Series(np.concatenate([*parts, []]))

    differ = lambda i: F.col("bits")[i].bitwiseXOR(F.col("bits_a")[i])
    words = BANDS * ROWS // 64
    different = sum(F.bit_count(differ(i).bitwiseOR(differ(i + words))) for i in range(words))
    classes = texts.select("node", F.col("node").alias("class")).limit(0)
    while not pool.isEmpty():
        if leaders == 1:
            first = pool.groupBy("bucket").agg(F.min(F.struct("node", "class", "bits")).alias("first"))
        else:
            # Small classes first: once they have met the largest one, it is all that is left.
            sizes = pool.groupBy("bucket", "class").agg(F.count("*").alias("size"))
            order = Window.partitionBy("bucket").orderBy("size", "class", "node")
            ranked = pool.join(sizes, ["bucket", "class"]).withColumn("rank", F.row_number().over(order))
            first = ranked.where(F.col("rank") <= leaders).select("bucket", F.struct("node", "class", "bits").alias("first"))
        first = first.select("bucket", F.col("first.node").alias("a"), F.col("first.class").alias("class_a"), F.col("first.bits").alias("bits_a"))
        pairs = pool.join(first, "bucket").where((F.col("class") != F.col("class_a")) & (different <= MOST_DIFFERENT))
        pairs = pairs.select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b")).distinct()
        pairs = staged(pairs if met is None else pairs.join(met, ["a", "b"], "left_anti"), "pairs")
        met = pairs if met is None else met.union(pairs)
        sets = lambda side: needed.select(F.col("node").alias(side), F.col("shingles").alias(f"{side}_set"))
        near = pairs.join(sets("b"), "b").join(sets("a"), "a").where(compared("a_set", "b_set") >= SIMILARITY - ROUNDING).select("a", "b")
        near = near if found is None else near.union(found)
        found = staged(near, "near")
        classes = components(found)
        # Leaders have met all others of their bucket; a bucket with one class left is settled.
        rest = pool.drop("class").join(first.select("bucket", F.col("a").alias("node")), ["bucket", "node"], "left_anti")
        rest = rest.join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))
        open_buckets = rest.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high").select("bucket")
        pool, leaders = staged(rest.join(open_buckets, "bucket"), "pool"), min(leaders * MORE_LEADERS, MOST_LEADERS)
    return classes


def near_duplicates(docs: DataFrame, doc_id: Column, text: Column) -> DataFrame:
    """One row per document: doc_id, class_id and is_first.

    Two texts are linked if the similarity of their shingles is at least 0.8; linked texts and
    their copies form a class. ``class_id`` is the id of one document of the class, and exactly
    one row of the class has ``is_first``. Null texts count as empty, and all empty texts are
    copies of each other. Repeated rows are in the same class.
    """
    id_type = docs.select(doc_id).schema[0].dataType.simpleString()
    rows = sketches(docs, doc_id, text)
    nodes = staged(rows.groupBy("digest").agg(F.min("uid").alias("node")), "nodes")
    texts = rows.withColumnRenamed("uid", "node").join(nodes.select("node"), "node").select("node", "bands", "bits", "shingles")
    classes = nodes.join(links(texts), "node", "left").select("digest", F.coalesce("class", "node").alias("class"))
    members = rows.select("uid", "doc_id", "digest").join(classes, "digest")
    first = rows.select(F.col("uid").alias("class"), F.col("doc_id").alias("class_id"))
    return members.join(first, "class").select(
        F.col("doc_id").cast(id_type).alias("doc_id"), F.col("class_id").cast(id_type).alias("class_id"),
        (F.col("uid") == F.col("class")).alias("is_first"))
