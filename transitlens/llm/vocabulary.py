"""Values of distinct words, brought to the documents that use them.

Models that score a text word by word need each distinct word only once, but the words of a
corpus fit neither one task nor a broadcast. So the texts stay where they are read. Each block
of documents (one Arrow batch) writes a frequency list per document, and its distinct words
dealt into shards by a hash. All blocks' lists of one shard meet in one task, which gives every
word its value, and the values travel back to the blocks, where they are summed. A word appears
once per block however common it is, so no shard is hot.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.llm.staging import staged

BLOCKS = ("block long, doc_id string, tag string, counted boolean, n_bytes long, n_words long, frequencies binary, "
          "shard int, words array<binary>, uses binary")


def pack(values: np.ndarray) -> bytes:
    """Integers as four planes of bytes, which compress well where most are small."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack(planes: bytes) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel().astype(np.int64)


def word_blocks(docs: DataFrame, doc_id: Column, text: Column, split: Callable[[str, str], list[bytes]],
                counted: Column | None = None, tag: Column | None = None, block_bytes: int = 1 << 62) -> DataFrame:
    """Frequency lists and sharded vocabularies of all texts, written to the shared folder.

    ``split`` gives the words of a text (null counts as empty) with a certain ``tag``, any short
    text that is kept with the document. Documents where ``counted`` is not true get values too,
    but their words don't add to ``uses``, the corpus counts. A batch with more than
    ``block_bytes`` of text becomes several blocks.
    """
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = TaskContext.get().partitionId() << 24
        for batch in (part.reset_index(drop=True) for whole in batches
                      for _, part in whole.groupby(whole["n_bytes"].cumsum() // block_bytes)):
            index: dict[bytes, int] = {}
            lists = [np.fromiter((index.setdefault(w, len(index)) for w in split(*t)), np.int64)
                     for t in zip(batch["text"], batch["tag"])]
            lengths = np.array([len(x) for x in lists])
            words = np.array([*index, None], object)[:-1]
            shard = np.fromiter((zlib.crc32(w) for w in index), np.int64, len(index)) * shards >> 32
            order = np.argsort(words, kind="stable")  # neighbours share their first letters, which compress
            order = order[np.argsort(shard[order], kind="stable")]
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            doc = np.repeat(np.arange(len(lists)), lengths)
            used, times = np.unique((doc << 32) + place[np.concatenate(lists)], return_counts=True)
            ends = np.searchsorted(used >> 32, np.arange(len(lists) + 1))
            used &= (1 << 32) - 1
            packed = [pack(np.concatenate([np.diff(used[a:b], prepend=0), times[a:b]])) for a, b in zip(ends, ends[1:])]
            yield pd.DataFrame({"block": block, "doc_id": batch["doc_id"], "tag": batch["tag"], "counted": batch["counted"],
                                "n_bytes": batch["n_bytes"], "n_words": lengths, "frequencies": packed, "shard": None, "words": None, "uses": None})
            weight = np.repeat(batch["counted"].to_numpy(bool), np.diff(ends)) * times
            uses = np.bincount(used, weight, len(order)).astype(np.int64)
            cuts = np.searchsorted(shard[order], np.arange(shards + 1))
            full = np.flatnonzero(np.diff(cuts))
            if len(full):
                yield pd.DataFrame({"block": block, "doc_id": None, "tag": None, "counted": None, "n_bytes": None,
                                    "n_words": None, "frequencies": None,
                                    "shard": full, "words": [words[order[cuts[s]:cuts[s + 1]]] for s in full],
                                    "uses": [pack(uses[cuts[s]:cuts[s + 1]]) for s in full]})
            block += 1

    rows = docs.select(doc_id.cast("string").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"),
                       F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                       (F.lit("") if tag is None else F.coalesce(tag.cast("string"), F.lit(""))).alias("tag"),
                       (F.lit(True) if counted is None else F.coalesce(counted, F.lit(False))).alias("counted"))
    return staged(rows.mapInPandas(blocks, BLOCKS), "words")


def vocabularies(blocks: DataFrame) -> DataFrame:
    """The blocks' sharded vocabularies: block, shard, words and their packed corpus uses."""
    return blocks.where("words is not null").select("block", "shard", "words", "uses")


def documents(blocks: DataFrame) -> DataFrame:
    """The documents' frequency lists."""
    return blocks.where("frequencies is not null").select("block", "doc_id", "tag", "counted", "n_bytes", "n_words", "frequencies")


def merged(lists: pd.DataFrame) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Of all lists of one shard: the distinct words, their corpus counts, and each entry's word."""
    index: dict[bytes, int] = {}
    entries = np.fromiter((index.setdefault(w, len(index)) for words in lists["words"] for w in words), np.int64)
    uses = np.concatenate([unpack(x) for x in lists["uses"]])
    return list(index), np.bincount(entries, uses, len(index)).astype(np.int64), entries


def dealt(lists: pd.DataFrame, entries: np.ndarray, values: np.ndarray) -> pd.DataFrame:
    """The words' values (one row each) as packed doubles, for every block that asked for them."""
    cuts = np.cumsum([0, *(len(words) for words in lists["words"])])
    return pd.DataFrame({"block": lists["block"], "shard": lists["shard"],
                         "values": [values[entries[a:b]].astype("<f8").tobytes() for a, b in zip(cuts, cuts[1:])]})


def summed(blocks: DataFrame, values: DataFrame, width: int,
           total: Callable[[np.ndarray, np.ndarray], tuple], columns: str,
           id_type: str = "long") -> DataFrame:
    """One row per document: doc_id, tag, counted, n_bytes, n_words and what ``total`` makes of its words.

    ``values`` holds ``dealt`` rows of ``width`` values a word. ``total`` gets them with one row
    per distinct word of the document, and the words' frequencies; ``columns`` declares what it
    returns.
    """
    names = [c.split()[0] for c in columns.split(", ")]

    def sums(docs: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        replies = replies.sort_values("shard")
        known = np.frombuffer(b"".join(replies["values"]), "<f8").reshape(-1, width)
        rows = []
        for packed in docs["frequencies"]:
            steps, times = np.split(unpack(packed), 2)
            rows.append(total(known[np.cumsum(steps)], times))
        out = docs[["doc_id", "tag", "counted", "n_bytes", "n_words"]].reset_index(drop=True)
        return out.join(pd.DataFrame(rows, columns=names))

    return (documents(blocks).groupBy("block").cogroup(values.groupBy("block"))
            .applyInPandas(sums, f"doc_id string, tag string, counted boolean, n_bytes long, n_words long, {columns}")
            .withColumn("doc_id", F.col("doc_id").cast(id_type)))
