"""Corpus jobs over the ``documents``, ``conversations`` and ``embeddings`` tables of a folder.

Each job takes the session and the folder, runs one operator over the whole table and returns
its result. Tokenizer files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.llm import (
    bpe, chat, conversation_repair, lm_scoring, merkle, near_duplicates, packing, quality_classifier, quality_rules,
    token_counts, vector_forest, vector_search,
)
from transitlens.llm import personal_data as personal_data_model

END_OF_TEXT = 1
TOKEN_LIMIT = 4096


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file, the same on all machines."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and fingerprints of every document's token ids and of their decoded text."""
    read_back = bpe.fingerprints(F.col("text"), tokenizer_file("word_bpe_49k.json"))
    return documents(spark, folder).select("doc_id", read_back.alias("found")).select("doc_id", "found.*")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of 4,096 tokens."""
    docs = documents(spark, folder)
    counts = token_counts.count_tokens(docs, F.col("doc_id"), F.col("text"), tokenizer_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of at most 2,048 tokens; one row per piece."""
    return packing.pack(documents(spark, folder), F.col("doc_id"), F.col("text"), tokenizer_file("word_bpe_49k.json"),
                        END_OF_TEXT)


def rated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    return quality_rules.rate(documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "character_distance", "word_distance")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors, by integer inner product, of every hundredth embedding."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    return vector_search.nearest(table.where(finite), F.col("vec_id"), whole, F.col("vec_id") % 100 == 0, 10)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Conversations in the default template, with fingerprints read back from the formatted text."""
    schema = ("conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long, rewrites_history boolean")

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sha256 = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            rows = []
            for conversation, formatted, spans, rewrites in batch.itertuples(index=False):
                turns = chat.read_turns(formatted)
                learned = "".join(chat.unescape(formatted[s["start"]:s["end"]]) for s in spans)
                rows.append((conversation, len(turns), sha256("".join(f"{role}\n{text}\n" for role, text in turns)),
                             len(learned), sha256(learned), len(formatted), rewrites))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])

    formatted = chat.format_conversations(conversations, *map(F.col, ("conv_id", "turn", "role", "text")))
    rows = formatted.select(F.col("conv_id").cast("string"), "formatted", "loss_spans", "rewrites_history")
    return rows.mapInPandas(digests, schema).withColumn("conv_id", F.col("conv_id").cast("long"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a model learned from nine tenths of them."""
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10, F.lit(1))
    scores = lm_scoring.score_texts(documents(spark, folder), F.col("doc_id"), F.col("text"), fold != 0)
    return scores.select("doc_id", (~F.col("counted")).alias("held_out"), F.col("n_words").alias("n_tokens"),
                         "n_known", "train_tokens", "base_score", "score")


def classified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of documents labelled as good, and the verdict."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1")
    return quality_classifier.classify(documents(spark, folder), labels)


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates that every document belongs to."""
    return near_duplicates.near_duplicates(documents(spark, folder), F.col("doc_id"), F.col("text"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data, and how much of each kind."""
    docs = documents(spark, folder)
    field = personal_data_model.learn(docs, F.col("text"))
    found = docs.select("doc_id", personal_data_model.find(F.col("text"), field).alias("found"))
    of = lambda kind: F.size(F.filter("found", lambda s: (s["kind"] == kind) & s["by_pattern"])).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = listed(F.filter("found", lambda s: s["by_pattern"]))
    return found.select("doc_id", *map(of, personal_data_model.KINDS), F.sha2(base.cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def document_proofs(docs: DataFrame) -> DataFrame:
    """Merkle manifest of all documents, checked against the texts received (column ``received``)."""
    leaf = lambda text: merkle.row_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), F.col(text))
    proofs = merkle.manifest(docs, F.col("source"), F.col("doc_id"), leaf("text"), leaf("received"))
    return proofs.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", "proof_sha256", "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"), "path_length")


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and fingerprint of the repaired text of every row of ``conversations``.

    Conversations without any turn left have no faults and need no edits.
    """
    found = conversation_repair.repair(turns, *map(F.col, ("conv_id", "turn", "role", "text")))
    lines = F.array_join(F.transform("repaired", lambda t: F.concat_ws(":", t["role"], t["text"])), "\n")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    rows = found.select("conv_id", *counts, "audit", F.sha2(lines, 256).alias("repaired_sha256"))
    every = conversations.select("conv_id").distinct().join(rows, "conv_id", "left")
    return every.fillna(0, counts).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest vectors found, by inner product, of every twentieth embedding."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    return vector_forest.neighbours(table, F.col("vec_id"), F.col("embedding"), F.col("vec_id") % 20 == 0, 20)
