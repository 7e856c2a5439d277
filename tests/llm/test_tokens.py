"""Encoding, token counts and packing against the tokenizer libraries."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from transitlens.llm import bpe, packing, token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
WORDS, PIECES = os.path.join(FOLDER, "word_bpe_49k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
# Made-up texts with odd spacing, control strings and long words.
TEXTS = ["", None, " ", "a", "The cat's 12 hats.", "a  b   c ", "▁x▁ ▁", "\n\n\tA\r\n b\x1cc\x85d", "ΣΑΣ İstanbul é Å 한국어",
         "<|endoftext|>x<|startoftext|><|endoftext|>", "</s><s> <unk>", "x" * 3000, "abcdefg" * 200, "the the the", "the the the"]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("ids", F.lit("another column"))


def test_ids_and_text_equal_the_library(docs):
    library = Tokenizer.from_file(WORDS)
    rows = docs.withColumn("ids", bpe.encode(F.col("text"), WORDS)).withColumn("decoded", bpe.decode(F.col("ids"), WORDS))
    for row in rows.select("*", bpe.token_count(F.col("ids")).alias("n")).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.n == len(ids)
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    for row in docs.select("text", bpe.fingerprints(F.col("text"), WORDS).alias("found")).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        digests = [hashlib.sha256(x).hexdigest() for x in (np.array(ids, "<u4").tobytes(), decoded.encode())]
        assert tuple(row.found) == (len(ids), *digests)


def test_workers_keep_no_words_after_a_task(spark):
    def remembered(batches):
        encoder = bpe.load(WORDS)
        for batch in batches:
            yield batch.assign(id=len(encoder._words) + len(encoder._chunks))

    texts = spark.range(0, 1000, 1, 8).select("id", F.concat(F.lit("word"), "id").alias("text"))
    packing.pack(texts, F.col("id"), F.col("text"), WORDS, 1).collect()
    assert {r.id for r in spark.range(0, 8, 1, 8).mapInPandas(remembered, "id long").collect()} == {0}


def test_text_ids_are_kept(spark):
    named = spark.createDataFrame([("a1", "x y"), (None, "z")], "name string, text string")
    assert {p.doc_id for p in packing.pack(named, F.col("name"), F.col("text"), WORDS, 1).collect()} == {"a1", None}


def test_counts_equal_the_library(docs):
    library = SentencePieceProcessor(model_file=PIECES)
    counts = token_counts.count_tokens(docs, F.col("doc_id"), F.col("text"), PIECES).collect()
    assert {r.doc_id: r.n_tokens for r in counts} == {i: len(library.encode(t or "")) for i, t in enumerate(TEXTS)}


def test_empty_tables(docs):
    none = docs.limit(0)
    assert token_counts.count_tokens(none, F.col("doc_id"), F.col("text"), PIECES).count() == 0
    assert packing.pack(none, F.col("doc_id"), F.col("text"), WORDS, 1).count() == 0


@pytest.mark.parametrize("block", [100, packing.TOKENS_A_BLOCK])
def test_pieces_hold_every_token_once(docs, monkeypatch, block):
    monkeypatch.setattr(packing, "TOKENS_A_BLOCK", block)
    window = 64
    pieces = packing.pack(docs, F.col("doc_id"), F.col("text"), WORDS, 1, window).collect()
    encoder = bpe.load(WORDS)
    for i, text in enumerate(TEXTS):
        ids = encoder.encode(text) + np.array([1], "<u4").tobytes()
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        assert sum(p.length for p in own) == own[0].doc_tokens == len(ids) // 4
        assert all(p.ids_crc32 == zlib.crc32(ids[4 * p.start:4 * (p.start + p.length)]) for p in own)
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert all(n == window or n & (n - 1) == 0 and n < window for n in sequences.values())


def test_least_squares_finds_a_non_negative_solution():
    a, x = np.random.default_rng(0).random((12, 5)), np.array([0, 2.0, 0, 1.0, 3.0])
    assert packing.non_negative_least_squares(a, a @ x) == pytest.approx(x)
