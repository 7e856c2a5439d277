"""Byte-pair encoding and decoding with word-end vocabularies.

The merge loop keeps a short word as two contiguous arrays: its parts, and the merge rank of
each adjacent pair. It scans for the smallest rank, deletes that boundary and refreshes the
ranks on both sides, until no pair can merge. Words beyond ``LONG_WORD`` symbols take a heap
instead, so that a text without spaces costs n log n steps. Both give the same ids.

Token ids travel as packed little-endian unsigned 32-bit integers in a binary column, the
layout of token files for training.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import struct
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from tokenizers import Tokenizer

LONG_WORD = 200
CACHED_WORDS = 500_000
_ID_BITS = 32
_ID_MASK = (1 << _ID_BITS) - 1
_NO_MERGE = 1 << 62


class _Memo(dict):
    """Remembers a function of one string; starts afresh when full, so memory stays bounded."""

    def __init__(self, function, size: int = CACHED_WORDS):
        super().__init__()
        self.function, self.size = function, size

    def __missing__(self, key: str):
        value = self.function(key)
        if len(self) >= self.size:
            self.clear()
        if len(key) <= LONG_WORD:
            self[key] = value
        return value


class WordEndBpe:
    """Encoder and decoder for a tokenizer file whose BPE model marks the last symbol of a word.

    The file's own normalizer and pre-tokenizer split a text, or its split pattern alone where
    a chunk is plain ASCII; the merges are done here.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, vocab = spec["model"], spec["model"]["vocab"]
        tokenizer = Tokenizer.from_file(path)
        self._normalize = tokenizer.normalizer.normalize_str
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self._ascii_words = regex.compile(pattern).findall
        self._suffix = model["end_of_word_suffix"]
        self._vocab = vocab
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        # A pair's rank and what it merges into, in one number that sorts by rank.
        self._ranks = {(vocab[a], vocab[b]): rank << _ID_BITS | vocab[a + b] for rank, (a, b) in enumerate(pairs)}
        self._added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._strings = {i: s for s, i in vocab.items()} | {i: s for s, i in self._added.items()}
        self._words = _Memo(self._encode_word)
        self._chunks = _Memo(self._encode_chunk)

    def encode(self, text: str | None) -> bytes:
        """Packed ids of a whole text; a missing text counts as empty."""
        if not text:
            return b""
        for special, token in self._added.items():
            if special in text:
                parts = [self.encode(part) for part in text.split(special)]
                return np.uint32(token).astype("<u4").tobytes().join(parts)
        return b"".join(map(self._chunks.__getitem__, text.replace("\n", " ").split(" ")))

    def decode(self, ids: bytes) -> str:
        """The tokens' strings, separated by spaces."""
        return " ".join(map(self._strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def forget(self) -> None:
        """Drop all remembered words and hand their memory back to the machine."""
        self._words.clear()
        self._chunks.clear()
        pa.system_memory_pool().release_unused()

    def _encode_chunk(self, chunk: str) -> bytes:
        if chunk.isascii() and chunk.isprintable():
            words = self._ascii_words(chunk.lower())
        else:
            words = [word for word, _ in self._split(self._normalize(chunk))]
        return b"".join(map(self._words.__getitem__, words))

    def _encode_word(self, word: str) -> bytes:
        symbols = [*word[:-1], word[-1] + self._suffix]
        parts = [self._vocab[s] for s in symbols]
        merge = self._merge_short if len(parts) <= LONG_WORD else self._merge_long
        parts = merge(parts)
        return struct.pack(f"<{len(parts)}I", *parts)

    def _merge_short(self, parts: list[int]) -> list[int]:
        rank_of = self._ranks.get
        ranks = [rank_of(pair, _NO_MERGE) for pair in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) < _NO_MERGE:
            i = ranks.index(lowest)
            parts[i] = lowest & _ID_MASK
            del parts[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = rank_of((parts[i], parts[i + 1]), _NO_MERGE)
            if i:
                ranks[i - 1] = rank_of((parts[i - 1], parts[i]), _NO_MERGE)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        after = [*range(1, len(parts)), -1]
        before = [*range(-1, len(parts) - 1)]
        heap = [(self._ranks[p], i, *p) for i, p in enumerate(zip(parts, parts[1:])) if p in self._ranks]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if j < 0 or parts[i] != left or parts[j] != right:
                continue
            parts[i], parts[j] = rank & _ID_MASK, -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (pair := (parts[a], parts[b])) in self._ranks:
                    heapq.heappush(heap, (self._ranks[pair], a, *pair))
        return [p for p in parts if p >= 0]


@lru_cache(maxsize=4)
def load(path: str) -> WordEndBpe:
    """The tokenizer of a file, read once per Python worker."""
    return WordEndBpe(path)


@contextmanager
def encoder_of(path: str) -> Iterator[WordEndBpe]:
    """The tokenizer of a file for one task.

    It forgets its words at the end, because a Python worker stays alive beside the tasks that follow.
    """
    encoder = load(path)
    try:
        yield encoder
    finally:
        encoder.forget()


def encode(text: Column, tokenizer_file: str) -> Column:
    """Packed token ids (binary) of a text column, without truncation or added special tokens.

    Null and empty texts give an empty value. ``tokenizer_file`` must exist on every executor.
    """

    @pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        with encoder_of(tokenizer_file) as encoder:
            for texts in batches:
                yield texts.map(encoder.encode)

    return encoded(F.coalesce(text, F.lit("")))


def decode(ids: Column, tokenizer_file: str) -> Column:
    """Text of a packed id column, special tokens included. Null counts as no ids."""

    @pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        with encoder_of(tokenizer_file) as encoder:
            for packed in batches:
                yield packed.map(encoder.decode)

    return decoded(F.coalesce(ids, F.lit(b"")))


def fingerprints(text: Column, tokenizer_file: str) -> Column:
    """Struct of n_tokens, ids_sha256 and decoded_sha256 of a text column; null counts as empty.

    Ids and decoded text never leave the Python worker, so a task needs only one of these.
    """

    @pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def read_back(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        with encoder_of(tokenizer_file) as encoder:
            sha256 = lambda data: hashlib.sha256(data).hexdigest()
            for texts in batches:
                rows = []
                for text in texts:
                    ids = encoder.encode(text)
                    rows.append((len(ids) // 4, sha256(ids), sha256(encoder.decode(ids).encode())))
                yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return read_back(F.coalesce(text, F.lit("")))


def token_count(ids: Column) -> Column:
    """Number of ids in a packed id column."""
    return (F.octet_length(ids) / 4).cast("long")
