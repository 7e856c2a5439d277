"""Packing of tokenized documents into fixed windows.

Every document is cut into whole windows; what remains of it is shorter than a window. For
these rests a block of documents solves a small non-negative least-squares problem: the
columns are shallow combinations of lengths that fill a window, the unknowns say how often to
use each, and the target is the histogram of the rests. The rounded solution fills most windows
without a further cut. Greedy packing then cuts what is left over to close every gap.

A block is a run of documents of one partition with a bounded number of tokens, so packing needs
no shuffle and its memory doesn't grow with the input. The last tokens of a block form windows whose lengths are powers
of two, which need no padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.llm import bpe

STEPS = 64
TOKENS_A_BLOCK = 2_000_000
PIECES = "doc_id string, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


@lru_cache(maxsize=1)
def combinations(steps: int = STEPS) -> np.ndarray:
    """Counts of each length step (rows) in every way to fill a window with two or three rests."""
    ways = [(a, steps - a) for a in range(1, steps // 2 + 1)]
    ways += [(a, b, steps - a - b) for a in range(1, steps // 3 + 1) for b in range(a, (steps - a) // 2 + 1)]
    table = np.zeros((steps + 1, len(ways)))
    for column, way in enumerate(ways):
        np.add.at(table[:, column], list(way), 1)
    return table


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 with the smallest ||a x - b||, by the active-set method of Lawson and Hanson."""
    x, free = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[0]):
        gradient = a.T @ (b - a @ x)
        gradient[free] = 0
        best = int(gradient.argmax())
        if gradient[best] <= 1e-9 * max(1.0, b.max(initial=0)):
            break
        free[best] = True
        while free.any():
            trial = np.zeros_like(x)
            trial[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            below = free & (trial <= 1e-12)
            if not below.any():
                x = trial
                break
            step = (x[below] / np.maximum(x[below] - trial[below], 1e-300)).min()
            x += step * (trial - x)
            free &= x > 1e-12
            x[~free] = 0
    return x


def plan_windows(lengths: np.ndarray, window: int) -> list[list[tuple[int, int, int]]]:
    """Assign documents of the given token counts to windows; pieces are (document, start, length).

    Each token lies in exactly one piece. Windows are full, but for at most one of each power
    of two at the end.
    """
    windows = [[(d, s, window)] for d in np.flatnonzero(lengths >= window).tolist()
               for s in range(0, int(lengths[d]) - window + 1, window)]
    rests = lengths % window
    steps = -(-rests * STEPS // window)
    pools = [[] for _ in range(STEPS + 1)]
    for d in np.flatnonzero(rests).tolist():
        pools[steps[d]].append((d, int(lengths[d] - rests[d]), int(rests[d])))
    table = combinations()
    repeats = np.rint(non_negative_least_squares(table, np.array([len(p) for p in pools], float))).astype(int)
    open_windows = []
    for way in np.flatnonzero(repeats).tolist():
        parts = np.repeat(np.arange(STEPS + 1), table[:, way].astype(int)).tolist()
        for _ in range(repeats[way]):
            if any(len(pools[p]) < parts.count(p) for p in parts):
                break
            open_windows.append([pools[p].pop() for p in parts])
    left = sorted((piece for pool in pools for piece in pool), key=lambda p: p[2])
    while left or open_windows:
        current = open_windows.pop() if open_windows else []
        room = window - sum(p[2] for p in current)
        while room and (left or open_windows):
            if not left:
                left = open_windows.pop()
            d, start, length = left.pop()
            current.append((d, start, min(room, length)))
            if length > room:
                left.append((d, start + room, length - room))
            room -= min(room, length)
        windows += [current] if not room else _powers_of_two(current)
    return windows


def _powers_of_two(pieces: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    total, windows, pieces = sum(p[2] for p in pieces), [], pieces[::-1]
    for bit in reversed(range(total.bit_length())):
        if room := total & 1 << bit:
            windows.append([])
            while room:
                d, start, length = pieces.pop()
                taken = min(room, length)
                windows[-1].append((d, start, taken))
                if length > taken:
                    pieces.append((d, start + taken, length - taken))
                room -= taken
    return windows


def pack(docs: DataFrame, doc_id: Column, text: Column, tokenizer_file: str, end_id: int, window: int = 2048) -> DataFrame:
    """Encode all documents (see ``bpe``) and pack their ids into windows; one row per piece.

    ``end_id`` closes every document, so an empty or missing one still has one token. Other
    columns are dropped. Repeated rows are packed once each; ids keep their type, and a null id
    stays null. Documents are planned in blocks of ``TOKENS_A_BLOCK`` ids, however long they are.
    Sequence ids are unique and start in each partition at a multiple of 2**33.
    """
    end = np.array([end_id], "<u4").tobytes()
    names = [c.split()[0] for c in PIECES.split(", ")]

    def placed(names_of: list[str | None], texts: list[bytes], sequence: int) -> pd.DataFrame:
        rows = []
        for pieces in plan_windows(np.array([len(x) // 4 for x in texts], np.int64), window):
            offset = 0
            for d, start, length in pieces:
                crc = zlib.crc32(memoryview(texts[d])[4 * start:4 * (start + length)])
                rows.append((names_of[d], start, length, crc, len(texts[d]) // 4, sequence, offset))
                offset += length
            sequence += 1
        return pd.DataFrame(rows, columns=names)

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with bpe.encoder_of(tokenizer_file) as encoder:
            sequence = TaskContext.get().partitionId() << 33
            ids, texts, tokens = [], [], 0
            for batch in batches:
                for name, text in zip(batch["doc_id"], batch["text"]):
                    ids.append(name)
                    texts.append(encoder.encode(text) + end)
                    tokens += len(texts[-1]) // 4
                    if tokens >= TOKENS_A_BLOCK:
                        out = placed(ids, texts, sequence)
                        sequence = int(out["sequence_id"].iloc[-1]) + 1
                        yield out
                        ids, texts, tokens = [], [], 0
            if texts:
                yield placed(ids, texts, sequence)

    rows = docs.select(doc_id.alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType
    return rows.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(packed, PIECES).withColumn(
        "doc_id", F.col("doc_id").cast(kind))
