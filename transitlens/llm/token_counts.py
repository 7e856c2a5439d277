"""Token counts of whole texts without their token ids.

A SentencePiece BPE model whose pieces hold the space marker only at their start never merges
across the start of a word. So a text has as many pieces as its pre-tokens (the spaces before a
word, and the word) have together. Each distinct pre-token of the corpus is split into pieces
once; a text's count is the sum over its pre-token frequencies.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from transitlens.llm import vocabulary

SPACE = "▁"
_RUNS = re.compile(b" *[^ ]+| +").findall


def pre_tokens(text: str) -> list[bytes]:
    """Pre-tokens of a text, each without the one space that every pre-token starts with."""
    if not text:
        return []
    data = text.encode().replace(SPACE.encode(), b" ")
    if b"  " in data or data[:1] == b" " or data[-1:] == b" ":
        return [run[1:] for run in _RUNS(b" " + data)]
    return data.split(b" ")


@lru_cache(maxsize=2)
def load(model_file: str) -> SentencePieceProcessor:
    """The model, read once per Python worker and checked for pieces that span two words."""
    model = SentencePieceProcessor(model_file=model_file)
    if any(SPACE in model.id_to_piece(i).lstrip(SPACE) for i in range(model.get_piece_size())):
        raise ValueError(f"{model_file} has pieces that span words; its pre-tokens can't be counted apart")
    return model


def count_tokens(docs: DataFrame, doc_id: Column, text: Column, model_file: str) -> DataFrame:
    """One row per input row: doc_id, n_bytes (UTF-8) and n_tokens, the pieces of the whole text.

    No begin or end marks are added. Null and empty texts have no tokens, repeated rows are
    counted once each, and other columns are dropped. ``model_file`` must exist on every executor.
    """
    blocks = vocabulary.word_blocks(docs, doc_id, text, lambda text, _: pre_tokens(text))

    def pieces(lists: pd.DataFrame) -> pd.DataFrame:
        words, _, entries = vocabulary.merged(lists)
        # A lone space mark is one piece; the library would take it for an empty text.
        counts = [len(ids) for ids in load(model_file).encode([w.decode() for w in words], num_threads=1)]
        values = np.array([n if w else 1 for w, n in zip(words, counts)], float)
        return vocabulary.dealt(lists, entries, values)

    counts = vocabulary.vocabularies(blocks).groupBy("shard").applyInPandas(pieces, "block long, shard int, values binary")
    totals = vocabulary.summed(blocks, counts, 1, lambda n, times: (int(n[:, 0] @ times),), "n_tokens long")
    return totals.select("doc_id", "n_bytes", "n_tokens")
