"""Scoring of documents by models of the bytes in their running text.

A byte is predicted from up to seven bytes before it, across words. Such a byte and its context
fit one integer, a *gram*: the latest byte of the context highest, then the earlier ones (zeros
before the text's start), and the predicted byte lowest. Sorted grams therefore keep all longer
contexts of a shorter one side by side, and one pass over them serves every length.

Texts are read in blocks. A block lists its distinct grams once, however often they occur, dealt
into shards by the latest ``SHARED`` bytes of their contexts. All contexts from that length on
lie in one shard. The shorter ones, at most 65,536 for a group of texts whatever the size of the
corpus, are worked out together between two passes over the shards:

* ``rise`` sums up a shard for its contexts of ``SHARED`` bytes,
* ``join`` takes all sums of a group and gives every shard what the shorter contexts say,
* ``score`` gives each gram its log10 probability, also those that the model hasn't learned from.

The scores travel back to the blocks, which sum them over their texts. The texts themselves are
written once and never shuffled.
"""

from __future__ import annotations

import itertools
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.llm import vocabulary
from transitlens.llm.staging import staged, staged_by

BLOCK_BYTES = 8 << 20
SHARD_BYTES = 16 << 20
SHARED = 2
RUN_GRAMS = 1 << 18
BLOCKS = ("block long, family string, shard int, grams binary, words array<binary>, uses binary, "
          "ids array<string>, families array<string>, learned array<boolean>, texts binary")


class Model(Protocol):
    """What a model does with sorted distinct grams of ``depth`` context bytes and their uses."""

    def rise(self, grams: np.ndarray, uses: np.ndarray, depth: int) -> np.ndarray: ...

    def join(self, shards: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]: ...

    def score(self, grams: np.ndarray, uses: np.ndarray, depth: int, above: np.ndarray) -> np.ndarray: ...


def shortened(grams: np.ndarray, depth: int, to: int) -> np.ndarray:
    """Grams of ``depth`` context bytes with only the latest ``to`` of them."""
    return grams >> 8 * (depth - to + 1) << 8 | grams & 255


def merged(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct grams, and each given one's place among them.

    As ``np.unique`` with ``return_inverse``, in half the memory.
    """
    order = np.argsort(grams)
    grams = grams[order]
    new = np.concatenate([[True], grams[1:] != grams[:-1]])[:len(grams)]
    places = np.empty(len(order), np.int32)
    places[order] = np.cumsum(new, dtype=np.int32) - 1
    return grams[new], places


def levels(grams: np.ndarray, depth: int, top: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The distinct grams of ``top`` to ``depth`` context bytes, and each one's place among those one byte shorter."""
    found, parents = [grams], []
    for k in range(depth, top, -1):
        shorter, parent = merged(shortened(found[0], k, k - 1))
        found.insert(0, shorter)
        parents.insert(0, parent)
    return found, parents


def runs(grams: np.ndarray, depth: int, size: int = RUN_GRAMS) -> list[slice]:
    """Runs of about ``size`` sorted grams that part no context of ``SHARED`` bytes."""
    context = grams >> 8 * (depth + 1 - SHARED)
    cuts = np.searchsorted(context, context[size::size])
    cuts = np.unique([0, *cuts.tolist(), len(grams)]).tolist()
    return [slice(a, b) for a, b in zip(cuts, cuts[1:])]


def running_text(text: str) -> bytes:
    """Words between ASCII white space in lower case (A to Z only), a space after each and one more as the end."""
    return b" ".join([*text.encode().lower().split(), b"", b""])


def words_of(running: bytes) -> list[bytes]:
    """The words of a running text, then an empty one for its end."""
    return running[:-1].split(b" ")


def grams_of(texts: list[bytes], depth: int) -> np.ndarray:
    """The grams of all bytes of some running texts."""
    data = np.frombuffer(b"".join(bytes(depth) + text for text in texts), np.uint8).astype(np.int64)
    grams = data.copy()
    for back in range(1, depth + 1):
        grams[back:] |= data[:-back] << 8 * (depth + 1 - back)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.cumsum(sizes + depth) - sizes
    inside = np.ones(len(data), bool)
    inside[(starts[:, None] - np.arange(1, depth + 1)).ravel()] = False
    return grams[inside].view(np.uint64)


def distinct(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct grams and how often each occurs."""
    grams = np.sort(grams)
    first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])[:len(grams)])
    return grams[first], np.diff(first, append=len(grams))


def dealt(shard: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that puts sorted grams or words shard by shard, and the first place of each shard in it."""
    shard = shard.astype(np.uint16)
    return np.argsort(shard, kind="stable"), np.searchsorted(np.sort(shard), np.arange(shards + 1))


def gram_shards(grams: np.ndarray, depth: int, shards: int) -> np.ndarray:
    return (grams >> 8 * (depth + 1 - SHARED)) * 40503 % 65536 * shards >> 16


def word_shards(words: list[bytes], shards: int) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), np.int64, len(words)) * shards >> 32


def numbered_words(texts: list[bytes]) -> tuple[list[bytes], list[np.ndarray]]:
    """The sorted distinct words of some running texts, and the places of each text's words among them."""
    index = defaultdict(itertools.count().__next__)
    used = [np.fromiter(map(index.__getitem__, words_of(text)), np.int64) for text in texts]
    words, place = sorted(index), np.empty(len(index), np.int64)
    place[np.fromiter(map(index.__getitem__, words), np.int64, len(words))] = np.arange(len(words))
    return words, [place[numbers] for numbers in used]


def finder(grams: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """A function that gives the places of grams, all of them known, among the distinct ``grams``.

    Grams are hashed into a table; those that lose their slot to another one go to a further table.
    """
    tables, rest, multiplier = [], np.arange(len(grams), dtype=np.int32), 0x9E3779B97F4A7C15
    while len(rest):
        shift = 63 - len(rest).bit_length()
        slot = grams[rest] * np.uint64(multiplier) >> np.uint64(shift)
        table = np.zeros(1 << 64 - shift, np.int32)
        table[slot] = rest
        tables.append((np.uint64(multiplier), np.uint64(shift), table))
        rest, multiplier = rest[table[slot] != rest], multiplier * 0xBF58476D1CE4E5B9 % (1 << 64)

    def find(wanted: np.ndarray) -> np.ndarray:
        places = np.zeros(len(wanted), np.int32)
        left = slice(None)
        for multiplier, shift, table in tables:
            asked = wanted[left]
            found = table.take((asked * multiplier >> shift).view(np.int64))
            places[left] = found
            lost = np.flatnonzero(grams.take(found) != asked)
            if not len(lost):
                break
            left = lost if isinstance(left, slice) else left[lost]
        return places

    return find


def pack(grams: np.ndarray) -> bytes:
    """Sorted grams as eight planes of the bytes of their differences, which compress well."""
    return np.diff(grams, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(planes: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(planes, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel(), dtype=np.uint64)


def text_blocks(docs: DataFrame, doc_id: Column, text: Column, learn: Column, family: Column, depth: int, shards: int,
                count_words: bool) -> DataFrame:
    """Compressed texts, grams and, if asked for, words of all blocks, written to the shared folder by block."""

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        nothing = dict.fromkeys(c.split()[0] for c in BLOCKS.split(", "))
        block = TaskContext.get().partitionId() << 24
        for batch in (part for whole in batches for _, part in whole.groupby(whole["text"].str.len().cumsum() // BLOCK_BYTES)):
            texts, learned = np.array([*map(running_text, batch["text"]), None], object)[:-1], batch["learn"].to_numpy(bool)
            rows = [{"ids": batch["doc_id"].to_list(), "families": batch["family"].to_list(), "learned": learned.tolist(),
                     "texts": zstandard.compress(b"\n".join(texts), 3)}]
            for name in batch["family"].unique():
                ours = (batch["family"] == name).to_numpy()
                known, times = distinct(grams_of(texts[ours & learned].tolist(), depth))
                others, _ = distinct(grams_of(texts[ours & ~learned].tolist(), depth))
                grams, _ = distinct(np.concatenate([known, others]))
                uses = np.zeros(len(grams), np.int64)
                uses[np.searchsorted(grams, known)] = times
                order, cuts = dealt(gram_shards(grams, depth, shards), shards)
                rows += [{"family": name, "shard": s, "grams": pack(grams[order[a:b]]), "uses": vocabulary.pack(uses[order[a:b]])}
                         for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            if count_words:
                words, used = numbered_words(texts.tolist())
                uses = np.bincount(np.concatenate(used), np.repeat(learned, [*map(len, used)]), len(words))
                order, cuts = dealt(word_shards(words, shards), shards)
                rows += [{"shard": s, "words": [words[i] for i in order[a:b]], "uses": vocabulary.pack(uses[order[a:b]])}
                         for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            yield pd.DataFrame([nothing | {"block": block} | row for row in rows])
            block += 1

    rows = docs.select(doc_id.cast("string").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"),
                       F.coalesce(learn, F.lit(False)).alias("learn"), F.coalesce(family.cast("string"), F.lit("")).alias("family"))
    return staged_by(rows.mapInPandas(blocks, BLOCKS), "block", shards, "texts")


def gram_scores(blocks: DataFrame, depth: int, model: Model) -> DataFrame:
    """The blocks' grams scored by the model: block, family, shard and values (packed floats)."""
    lists = blocks.where("grams is not null").select("block", "family", "shard", "grams", "uses")

    def read(lists: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Distinct grams of a shard, their uses, and the places of each list's grams among them."""
        grams, places = merged(np.concatenate([unpack(planes) for planes in lists["grams"]]))
        places = np.split(places, np.cumsum([len(planes) // 8 for planes in lists["grams"]])[:-1])
        uses = np.zeros(len(grams))
        for place, packed in zip(places, lists["uses"]):
            uses[place] += vocabulary.unpack(packed)  # a list names each gram once
        return grams, uses, places

    def rise(lists: pd.DataFrame) -> pd.DataFrame:
        grams, uses = read(lists)[:2]
        short = np.unique(shortened(grams, depth, SHARED))
        return lists[["family", "shard"]].head(1).assign(grams=pack(short), sums=model.rise(grams, uses, depth).tobytes())

    def join(sums: pd.DataFrame) -> pd.DataFrame:
        found = model.join([(unpack(g), np.frombuffer(s)) for g, s in zip(sums["grams"], sums["sums"])])
        return sums[["family", "shard"]].assign(above=[x.astype(float).tobytes() for x in found])

    def score(lists: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        grams, uses, places = read(lists)
        scores = model.score(grams, uses, depth, np.frombuffer(above["above"].iloc[0])).astype("<f4")
        return lists[["block", "family", "shard"]].assign(values=[scores[place].tobytes() for place in places])

    shards = lists.groupBy("family", "shard")
    sums = shards.applyInPandas(rise, "family string, shard int, grams binary, sums binary")
    above = sums.groupBy("family").applyInPandas(join, "family string, shard int, above binary")
    return shards.cogroup(above.groupBy("family", "shard")).applyInPandas(
        score, "block long, family string, shard int, values binary")


def word_uses(blocks: DataFrame) -> DataFrame:
    """Corpus counts of the blocks' words; a row without a block has its shard's sum and number of learned words."""

    def count(lists: pd.DataFrame) -> pd.DataFrame:
        _, uses, entries = vocabulary.merged(lists)
        total = pd.DataFrame({"shard": lists["shard"].head(1), "tokens": int(uses.sum()), "kinds": int((uses > 0).sum())})
        return pd.concat([vocabulary.dealt(lists, entries, uses), total])[["block", "shard", "values", "tokens", "kinds"]]

    lists = vocabulary.vocabularies(blocks)
    return staged(lists.groupBy("shard").applyInPandas(count, "block long, shard int, values binary, tokens long, kinds long"), "word-uses")


def score_documents(docs: DataFrame, doc_id: Column, text: Column, learn: Column, family: Column, depth: int,
                    model: Model, count_words: bool = False) -> DataFrame:
    """One row per document: doc_id, family, counted, n_bytes (of the running text), n_words and score.

    The model learns from texts where ``learn`` is true, apart for each ``family`` (such as a
    language), and scores all. ``count_words`` adds n_known, the words that occur in learned texts,
    base_score, the log10 probability under the words' own counts, each raised by 0.1, and
    train_tokens, the number of learned words. The end of a text counts as a word. Null texts
    count as empty, and repeated rows are scored once each.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    shards = max(8, min(size // SHARD_BYTES, 1 << 16))
    blocks = text_blocks(docs, doc_id, text, learn, family, depth, shards, count_words)
    replies = gram_scores(blocks, depth, model)
    tokens = kinds = 0
    if count_words:
        counted = word_uses(blocks)
        tokens, kinds = counted.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("kinds"), F.lit(0))).first()
        replies = replies.unionByName(counted.where("block is not null").select("block", "shard", "values"), allowMissingColumns=True)
    id_type = docs.select(doc_id).schema[0].dataType.simpleString()
    schema = ("doc_id string, family string, counted boolean, n_bytes long, n_words long, n_known long, "
              "base_score double, score double")

    def total(block: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        block, replies = block.iloc[0], replies.sort_values("shard")
        texts = np.array([*zstandard.decompress(block["texts"]).split(b"\n"), None], object)[:-1]
        families = np.array([*block["families"], None], object)[:-1]
        out = pd.DataFrame({"doc_id": block["ids"], "family": families, "counted": block["learned"], "n_bytes": [*map(len, texts)],
                            "n_words": [text.count(b" ") for text in texts], "n_known": 0, "base_score": 0.0, "score": 0.0})
        for name, scores in replies.groupby("family"):
            ours = np.flatnonzero(families == name)
            used = grams_of(texts[ours].tolist(), depth)
            grams, _ = distinct(used)
            known, find = np.empty(len(grams)), finder(grams)
            known[dealt(gram_shards(grams, depth, shards), shards)[0]] = np.frombuffer(b"".join(scores["values"]), "<f4")
            ends = np.cumsum(out["n_bytes"].to_numpy()[ours])
            out.loc[ours, "score"] = [known[find(part)].sum() for part in np.split(used, ends[:-1])]
        if count_words:
            words, found = numbered_words(texts.tolist())
            uses = np.empty(len(words))
            uses[dealt(word_shards(words, shards), shards)[0]] = np.frombuffer(b"".join(replies.loc[replies["family"].isna(), "values"]), "<f8")
            base = np.log10((uses + 0.1) / (tokens + 0.1 * (kinds + 1)))
            out["n_known"] = [int((uses[f] > 0).sum()) for f in found]
            out["base_score"] = [base[f].sum() for f in found]
        return out

    rows = blocks.where("texts is not null").select("block", "ids", "families", "learned", "texts")
    scored = rows.groupBy("block").cogroup(replies.groupBy("block")).applyInPandas(total, schema)
    scored = scored.withColumns({"doc_id": F.col("doc_id").cast(id_type), "train_tokens": F.lit(tokens).cast("long")})
    return scored if count_words else scored.drop("n_known", "base_score", "train_tokens")
